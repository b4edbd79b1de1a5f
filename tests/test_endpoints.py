"""Test every endpoint on a stored warehouse against explicitly listed filters, sort orders and range columns."""

from __future__ import annotations

from itertools import product

import pytest

from tapehouse import MarketData, Warehouse
from tapehouse.catalog import table_named
from tapehouse.catalog.endpoints import ENDPOINTS
from tapehouse.catalog.financial import FINANCIAL_TABLES
from tapehouse.session import run_concurrently
from tests.builders import make_table_df

BY_CODE = "ts_code trade_date"
INDUSTRY_FILTERS = "l1_code l2_code l3_code ts_code* is_new"

# Endpoint -> (table, filters, range column, sort order). A filter marked * accepts multiple values, and
# argument=column maps an argument to a differently named column. A sort key prefixed with - is descending.
EXPECTED = {
    "trade_cal": ("trade_cal", "exchange", "cal_date", "exchange cal_date"),
    "stock_basic": (
        "basic",
        "ts_code name market list_status exchange is_hs",
        None,
        "ts_code",
    ),
    "daily": ("daily_kline", "ts_code*", "trade_date", BY_CODE),
    "adj_factor": ("adj_factor", "ts_code*", "trade_date", BY_CODE),
    "daily_basic": ("daily_basic", "ts_code*", "trade_date", BY_CODE),
    "stock_st": ("stock_st", "ts_code*", "trade_date", BY_CODE),
    "suspend_d": ("suspend_d", "ts_code*", "trade_date", BY_CODE),
    "stk_holdertrade": (
        "stk_holdertrade",
        "ts_code* holder_type trade_type=in_de",
        "ann_date",
        "-ann_date ts_code holder_name",
    ),
    "stk_limit": ("stk_limit", "ts_code*", "trade_date", BY_CODE),
    "universe": (
        "universe",
        "universe ts_code*",
        "trade_date",
        "universe ts_code trade_date",
    ),
    "index_daily": ("index_daily", "ts_code*", "trade_date", BY_CODE),
    "index_weight": (
        "index_weight",
        "index_code",
        "trade_date",
        "index_code con_code trade_date",
    ),
    "sw_daily": ("sw_daily", "ts_code*", "trade_date", BY_CODE),
    "idx_anns": ("idx_anns", "src=source", "ann_date", "-ann_date source title"),
    "index_classify": (
        "sw_classify",
        "index_code level src parent_code",
        None,
        "industry_code",
    ),
    "index_member_all": ("sw_member", INDUSTRY_FILTERS, None, "ts_code l1_code"),
    "ci_index_member": ("ci_member", INDUSTRY_FILTERS, None, "ts_code l1_code"),
    "etf_basic": (
        "etf_basic",
        "ts_code* index_code list_date list_status exchange mgr=mgr_name",
        None,
        "ts_code",
    ),
    "etf_index": ("etf_index", "ts_code* pub_date base_date", None, "ts_code"),
    "fund_daily": ("fund_daily", "ts_code*", "trade_date", BY_CODE),
    "fund_adj": ("fund_adj", "ts_code*", "trade_date", BY_CODE),
    "etf_share_size": ("etf_share_size", "ts_code* exchange", "trade_date", BY_CODE),
    "etf_sh_cons": (
        "etf_sh_cons",
        "ts_code* con_code",
        "trade_date",
        "ts_code trade_date con_code",
    ),
    "fut_basic": ("fut_basic", "ts_code* exchange fut_code", None, "ts_code"),
    "fut_daily": ("fut_daily", "ts_code*", "trade_date", BY_CODE),
    "fut_holding": (
        "fut_holding",
        "symbol exchange",
        "trade_date",
        "trade_date symbol broker",
    ),
    "fut_wsr": (
        "fut_wsr",
        "symbol exchange",
        "trade_date",
        "trade_date symbol warehouse",
    ),
    "fut_settle": ("fut_settle", "ts_code* exchange", "trade_date", BY_CODE),
    "fut_mapping": ("fut_mapping", "ts_code*", "trade_date", BY_CODE),
    "ft_limit": ("ft_limit", "ts_code* exchange", "trade_date", BY_CODE),
    "fut_weekly": ("fut_weekly", "ts_code* exchange", "trade_date", BY_CODE),
    "fut_monthly": ("fut_monthly", "ts_code* exchange", "trade_date", BY_CODE),
    "fut_index_daily": ("fut_index_daily", "ts_code*", "trade_date", BY_CODE),
    "fut_weekly_detail": (
        "fut_weekly_detail",
        "exchange prd",
        "week_date",
        "week_date exchange prd",
    ),
    "opt_basic": (
        "opt_basic",
        "ts_code* exchange opt_code call_put name list_date",
        None,
        "ts_code",
    ),
    "opt_daily": ("opt_daily", "ts_code* exchange", "trade_date", BY_CODE),
    "income": (
        "income",
        "ts_code* period=end_date report_type*",
        "ann_date",
        "ts_code ann_date",
    ),
    "balancesheet": (
        "balancesheet",
        "ts_code* period=end_date",
        "ann_date",
        "ts_code ann_date",
    ),
    "cashflow": (
        "cashflow",
        "ts_code* period=end_date",
        "ann_date",
        "ts_code ann_date",
    ),
    "dividend": ("dividend", "ts_code* ann_date", "end_date", "ts_code end_date"),
    "forecast": (
        "forecast",
        "ts_code* period=end_date",
        "ann_date",
        "ts_code ann_date",
    ),
    "express": ("express", "ts_code* period=end_date", "ann_date", "ts_code ann_date"),
    "fina_indicator": (
        "fina_indicator",
        "ts_code* ann_date",
        "end_date",
        "ts_code end_date",
    ),
    "fina_audit": (
        "fina_audit",
        "ts_code* period=end_date",
        "ann_date",
        "ts_code ann_date",
    ),
    "fina_mainbz": (
        "fina_mainbz",
        "ts_code* type=bz_code*",
        "end_date",
        "ts_code end_date",
    ),
    "disclosure_date": (
        "disclosure_date",
        "ts_code* ann_date",
        "end_date",
        "ts_code end_date",
    ),
}

# Column -> (matching value, greater non-matching value). The matching value is the filter's default, if it has one.
VALUES = {
    "ts_code": ("000001.SZ", "000002.SZ"),
    "exchange": ("SSE", "SZSE"),
    "list_status": ("L", "P"),
}
DAYS = ("20240101", "20240108")


def parse_filters(name: str) -> list[tuple[str, str, bool]]:
    """Return (argument, column, is_multi_value) for each of the endpoint's filters."""
    specs = EXPECTED[name][1].split()
    return [
        (
            spec.rstrip("*").split("=")[0],
            spec.rstrip("*").split("=")[-1],
            spec.endswith("*"),
        )
        for spec in specs
    ]


def make_endpoint_rows(name: str) -> list[dict]:
    """Build a matching row, a non-matching row per filter, and every combination of the sort keys' two values."""
    _, _, range_column, order = EXPECTED[name]
    keys = order.replace("-", "").split()
    filter_columns = [
        *(column for _, column, _ in parse_filters(name)),
        *filter(None, [range_column]),
    ]
    matching_row = {"monday": DAYS[0]} | {
        column: VALUES.get(column, DAYS)[0] for column in (*keys, *filter_columns)
    }
    mismatches = [
        {column: VALUES.get(column, DAYS)[1]}
        for column in filter_columns
        if column not in keys
    ]
    grid = [
        dict(zip(keys, values, strict=True))
        for values in product(*(VALUES.get(key, DAYS)[::-1] for key in keys))
    ]
    return [matching_row | overrides for overrides in (*grid, *mismatches)]


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory) -> MarketData:
    store = Warehouse(spark, str(tmp_path_factory.mktemp("endpoints")))

    def write_table(name: str) -> None:
        table = table_named(EXPECTED[name][0])
        df = make_table_df(table.name, make_endpoint_rows(name))
        if table.log_of:
            store.append_load(
                table.name,
                df.select(*(table.columns.keys() & make_endpoint_rows(name)[0])),
            )
        elif table.has_slots:
            store.commit_partitions(
                table.name, df, df.select(*table.partition_by).collect()
            )
        else:
            (store.write_partitions if table.partition_by else store.write_snapshot)(
                table.name, df
            )

    run_concurrently(spark, write_table, EXPECTED)
    return MarketData(store)


def test_expectations_cover_every_endpoint():
    assert set(EXPECTED) == {*ENDPOINTS, *(table.name for table in FINANCIAL_TABLES)}


@pytest.mark.parametrize("name", EXPECTED)
def test_filters_range_and_order(market, name):
    _, _, range_column, order = EXPECTED[name]
    expected = make_endpoint_rows(name)
    filters = parse_filters(name)
    for key in reversed(order.split()):
        expected.sort(
            key=lambda row, column=key.lstrip("-"): row[column],
            reverse=key.startswith("-"),
        )
    keys = order.replace("-", "").split()
    unfiltered = {argument: None for argument, _, _ in filters} | (
        {"start_date": DAYS[0]} if range_column else {}
    )
    unfiltered_df = market.query(name, fields=keys, **unfiltered)
    assert [list(row) for row in unfiltered_df.collect()] == [
        [row[key] for key in keys] for row in expected
    ]

    request, target = (
        ({"end_date": DAYS[0]}, {range_column: DAYS[0]}) if range_column else ({}, {})
    )
    for argument, column, is_multi_value in filters:
        target[column] = VALUES.get(column, DAYS)[0]
        request[argument] = target[column] + ",000009.SZ" * is_multi_value
    df = market.query(name, fields=list(target), **request)
    assert [row.asDict() for row in df.collect()] == [
        target for row in expected if target.items() <= row.items()
    ]
