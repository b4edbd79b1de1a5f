from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import SparkSession

from tapehouse import Frames, MarketData, TableNotLoaded
from tapehouse.catalog import table_named
from tapehouse.catalog.endpoints import ALIASES, ENDPOINTS
from tapehouse.catalog.financial import FINANCIAL_TABLES
from tapehouse.operators.selection import filter_dates, filter_equal, sort_and_paginate
from tests.builders import make_bar, make_factor, make_df, collect_rows, make_table_df

DAY = "20240102"
NEXT_DAY = "20240103"
LAST_DAY = "20240104"


def make_market_data(**tables) -> MarketData:
    return MarketData(
        Frames(
            SparkSession.active(),
            {name: make_table_df(name, rows) for name, rows in tables.items()},
        )
    )


@pytest.fixture(scope="module")
def market() -> MarketData:
    bars = [
        make_bar(code, day)
        for day in (LAST_DAY, NEXT_DAY, DAY)
        for code in (None, "B", "A")
    ]
    factors = [
        make_factor("A", day, value)
        for day, value in ((DAY, 1), (NEXT_DAY, 2), (LAST_DAY, 4))
    ]
    return make_market_data(
        daily_kline=bars,
        adj_factor=factors,
        income=[],
        etf_basic=[],
        stock_minute=[],
        news_items=[],
    )


@pytest.mark.parametrize("name", [*ENDPOINTS, *ALIASES])
def test_endpoint_applies_all_filters(name):
    """Check that the matching row is returned and rows that differ in a single filter column are excluded."""
    endpoint = ENDPOINTS[ALIASES.get(name, name)]
    request = {
        argument: argument == "is_open" or DAY
        for argument in (*endpoint.members, *endpoint.equals)
    }
    matching_row = {
        endpoint.columns.get(argument, argument): value
        for argument, value in request.items()
    }
    if endpoint.range_column:
        request["end_date"] = matching_row[endpoint.range_column] = DAY
    non_matching_rows = [
        matching_row | {column: value is not True and NEXT_DAY}
        for column, value in matching_row.items()
    ]

    result_df = make_market_data(
        **{endpoint.table: [*non_matching_rows, matching_row]}
    ).query(name, **request)
    assert result_df.dtypes == list(table_named(endpoint.table).columns.items())
    assert [row.asDict() for row in result_df.select(*matching_row).collect()] == [
        matching_row
    ]


def test_returns_requested_fields_in_table_sort_order(market):
    result_df = market.daily(start_date=NEXT_DAY, fields=" trade_date, ts_code ,")
    assert collect_rows(result_df) == [
        (day, code) for code in ("A", "B", None) for day in (NEXT_DAY, LAST_DAY)
    ]


def test_code_filter_accepts_string_list_or_dataframe(market):
    for codes in ("B, ,unknown", ["B"], make_df("wanted", [("B",), ("B",)])):
        assert collect_rows(
            market.daily(ts_code=codes, trade_date=DAY, fields="ts_code")
        ) == ["B"]
    assert market.daily(ts_code=[], trade_date=DAY).isEmpty()


def test_pagination_has_no_overlaps_or_gaps():
    market = make_market_data(
        daily_kline=[make_bar("A", DAY, close) for close in (5, 3, 4, 3, 1)]
    )

    def get_page(**pagination):
        return collect_rows(market.daily(trade_date=DAY, fields="close", **pagination))

    assert [
        get_page(limit=2),
        get_page(limit=2, offset=2),
        get_page(offset=4),
        get_page(limit=0),
    ] == [[5, 3], [4, 3], [1], []]


def test_descending_sort_puts_nulls_last():
    assert collect_rows(
        sort_and_paginate(
            make_df("x", [(None,), ("a",), ("b",), ("b",)]), ["-x"], offset=1
        )
    ) == ["b", "a", None]


def test_filters_work_on_any_dataframe():
    df = make_df("day kind", [(DAY, "a"), (NEXT_DAY, "a"), (NEXT_DAY, "b")])
    assert collect_rows(
        filter_equal(filter_dates(df, "day", start=NEXT_DAY), kind="a", day=None)
    ) == [(NEXT_DAY, "a")]


def test_stock_basic_returns_only_listed_stocks_by_default():
    market = make_market_data(
        basic=[
            {"ts_code": "A", "list_status": "L"},
            {"ts_code": "B", "list_status": "D"},
        ]
    )
    assert collect_rows(market.stock_basic(fields="ts_code")) == ["A"]
    assert collect_rows(market.stock_basic(list_status=None, fields="ts_code")) == [
        "A",
        "B",
    ]


@pytest.mark.parametrize("closed", [False, 0, "0"])
def test_is_open_filter_accepts_bool_int_or_string(closed):
    days = [
        {"exchange": "SSE", "cal_date": day, "is_open": day == DAY}
        for day in (DAY, NEXT_DAY)
    ]
    assert collect_rows(
        make_market_data(trade_cal=days).trade_cal(is_open=closed, fields="cal_date")
    ) == [NEXT_DAY]


def test_pro_bar_adjusts_relative_to_range_end_before_pagination(market):
    assert collect_rows(market.pro_bar("A", DAY, NEXT_DAY, adj="qfq"), "close") == [
        5,
        10,
    ]
    assert collect_rows(
        market.pro_bar("A", DAY, LAST_DAY, adj="qfq", limit=1), "close"
    ) == [2.5]
    assert collect_rows(
        market.query("pro_bar", ts_code="A", trade_date=LAST_DAY, adj="hfq"), "close"
    ) == [40]
    assert market.pro_bar("B", DAY, adj="hfq").isEmpty()


@pytest.mark.parametrize(
    ("kind", "prices", "sums", "instruments"),
    [
        ("stock", "get_price", "get_daily_sum", "all_instruments"),
        ("etf", "get_etf_price", "get_etf_daily_sum", "all_etf_instruments"),
    ],
)
def test_minute_endpoints(kind, prices, sums, instruments):
    bars = [
        {
            "order_book_id": code,
            "datetime": datetime(2024, 1, 2, 10, minute),
            "trade_date": DAY,
            "volume": minute,
        }
        for code, minute in (("B", 9), ("A", 2), ("A", 1))
    ]
    instrument_rows = [
        {"order_book_id": code, "type": code, "market": "cn"} for code in "BA"
    ]
    market = make_market_data(
        **{f"{kind}_minute": bars, f"{kind}_instruments": instrument_rows}
    )
    assert collect_rows(
        getattr(market, prices)(["A", "B"], DAY, DAY, fields="volume")
    ) == [1, 2, 9]
    assert collect_rows(getattr(market, sums)("A", ["volume"])) == [("A", DAY, 3)]
    assert collect_rows(
        getattr(market, instruments)(type="B", fields="order_book_id")
    ) == ["B"]


@pytest.mark.parametrize("table", FINANCIAL_TABLES, ids=lambda table: table.name)
def test_financial_date_range_filters_on_table_date_column(table):
    rows = [
        {"ts_code": "000001.SZ", table.date_column: day}
        for day in (LAST_DAY, NEXT_DAY, DAY)
    ]
    result_df = make_market_data(**{table.name: rows}).query(
        table.name, ts_code="000001.SZ,T600018.SH", end_date=NEXT_DAY
    )
    assert result_df.dtypes == list(table.columns.items())
    assert collect_rows(result_df, table.date_column) == [DAY, NEXT_DAY]


def test_financial_query_can_filter_on_any_column():
    segments = [
        {"end_date": day, "bz_code": segment_type}
        for day in (DAY, NEXT_DAY)
        for segment_type in "PDI"
    ]
    result_df = make_market_data(fina_mainbz=segments).fina_mainbz(
        period=DAY, type="P,I", fields="end_date,bz_code", limit=9
    )
    assert collect_rows(result_df) == [(DAY, "I"), (DAY, "P")]


@pytest.mark.parametrize(
    ("endpoint", "request_", "complaint"),
    [
        ("query", {"api_name": "get_price"}, "unknown endpoint"),
        ("daily", {"ts_code": "A"}, "needs a date"),
        ("daily", {"trade_date": DAY, "end_date": DAY}, "cannot be combined"),
        ("daily", {"start_date": NEXT_DAY, "end_date": DAY}, "after"),
        ("daily", {"trade_date": "2024-01-02"}, "YYYYMMDD"),
        (
            "daily",
            {"trade_date": DAY, "fields": "close,colour"},
            "unknown fields: colour",
        ),
        (
            "daily",
            {"trade_date": DAY, "colour": "red"},
            "cannot be filtered by: colour",
        ),
        ("trade_cal", {"is_open": "yes"}, "is_open"),
        ("etf_basic", {"mgr": "one", "mgr_name": "another"}, "conflicting"),
        ("pro_bar", {"trade_date": DAY, "adj": "both"}, "adj must be"),
        ("get_price", {"order_book_ids": "A", "adjust_type": "pre"}, "unadjusted"),
        (
            "get_daily_sum",
            {"order_book_ids": "A", "fields": ["colour"]},
            "unknown fields",
        ),
        ("income", {"ts_code": "../000001.SZ"}, "malformed stock codes"),
        ("income", {"ann_date": DAY, "start_date": DAY}, "cannot be combined"),
        ("income", {"period": "2024Q1"}, "YYYYMMDD"),
        ("income", {"limit": -1}, "negative"),
        ("income", {"colour": "red"}, "unknown filter columns"),
        ("news", {"start_date": DAY, "end_date": None}, "YYYYMMDD"),
        ("news", {"start_date": DAY, "end_date": DAY, "keyword": "医药"}, "at least 3"),
        (
            "major_news",
            {"start_date": DAY, "end_date": DAY, "fields": "channels"},
            "unknown fields",
        ),
    ],
)
def test_invalid_requests_raise_value_error(market, endpoint, request_, complaint):
    with pytest.raises(ValueError, match=complaint):
        getattr(market, endpoint)(**request_)


@pytest.mark.parametrize(
    ("endpoint", "option"),
    [
        ("pro_bar", {"asset": "I"}),
        ("pro_bar", {"freq": "W"}),
        ("pro_bar", {"ma": [5]}),
        ("get_price", {"frequency": "5m"}),
        ("get_price", {"time_slice": ("09:31", "10:00")}),
        ("all_instruments", {"date": DAY}),
    ],
)
def test_unsupported_options_raise_not_implemented_error(market, endpoint, option):
    with pytest.raises(NotImplementedError):
        getattr(market, endpoint)("A", **option)


def test_missing_table_raises_table_not_loaded(market):
    with pytest.raises(TableNotLoaded, match="opt_basic"):
        market.opt_basic()


@pytest.mark.parametrize("limit", [None, 0, 7])
def test_deep_pagination_matches_single_task_pagination(limit):
    df = make_df("a:l b:l", [(i % 5 or None, i) for i in range(60)])
    deep_page_df = sort_and_paginate(
        df, ["-a", "b"], limit, offset=45, max_rows_per_sort=10
    )
    assert collect_rows(deep_page_df) == collect_rows(
        sort_and_paginate(df, ["-a", "b"], limit, offset=45)
    )
