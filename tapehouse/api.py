"""Read API for all tables. Each query takes keyword arguments and returns a lazy DataFrame."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from functools import partial, partialmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.catalog import Table, table_named
from tapehouse.catalog.endpoints import ALIASES, ENDPOINTS, Endpoint
from tapehouse.catalog.financial import FINANCIAL_TABLES, STOCK_CODE_PATTERN
from tapehouse.functions.dates import ALL_DATES, DateRange, parse_date_arg
from tapehouse.functions.text import as_list
from tapehouse.operators.adjust import BAR_VALUES, adjust_hfq, adjust_qfq
from tapehouse.operators.arrivals import CODE_AND_DATE, keep_first_arrivals
from tapehouse.operators.financials import extra_value
from tapehouse.operators.minutes import compute_daily_sums
from tapehouse.operators.news_search import search_titles
from tapehouse.operators.selection import (
    filter_equal,
    filter_isin,
    validate_columns,
    sort_and_paginate,
    select_fields,
)
from tapehouse.sources import TableSource, Warehouse

Fields = str | Iterable[str] | None
Codes = str | Iterable[str] | DataFrame | None

_FINANCIAL_NAMES = frozenset(table.name for table in FINANCIAL_TABLES)
_ADJUSTMENTS = {"qfq": adjust_qfq, "hfq": adjust_hfq}
_OPEN_FLAGS = {None: None, True: True, False: False, "1": True, "0": False}

# News feed -> (default fields, optional fields returned only on request).
_NEWS_FIELDS = {
    "major_news": (
        ("title", "pub_time", "src", "news_id"),
        ("content", "first_seen_at"),
    ),
    "news": (
        ("datetime", "title", "content", "src", "news_id"),
        ("channels", "first_seen_at"),
    ),
}


def connect(spark: SparkSession, root: str) -> MarketData:
    """Open the warehouse stored under ``root`` for reading."""
    return MarketData(Warehouse(spark, root))


class MarketData:
    """Read interface for market data.

    Each table endpoint is exposed as a method of the same name, such as ``daily(ts_code=..., start_date=...)`` or
    ``income(ts_code=..., period=...)``; see :mod:`tapehouse.catalog.endpoints` for their filters. All
    accept ``fields``, ``limit`` and ``offset`` and return rows in the table's sort order. Dates are
    ``YYYYMMDD`` strings, and passing ``None`` disables a filter.
    """

    def __init__(self, source: TableSource):
        self._source = source

    def __getattr__(self, name: str) -> Callable[..., DataFrame]:
        if name in ENDPOINTS:
            return partial(self._serve, ENDPOINTS[name])
        if name in _FINANCIAL_NAMES:
            return partial(self._serve_financial, table_named(name))
        raise AttributeError(name)

    def __dir__(self) -> list[str]:
        return sorted({*super().__dir__(), *ENDPOINTS, *_FINANCIAL_NAMES})

    def query(self, api_name: str, **request) -> DataFrame:
        """Query an endpoint by name. Minute bar and minute instrument endpoints are not supported."""
        name = ALIASES.get(api_name, api_name)
        if name not in {*ENDPOINTS, *_FINANCIAL_NAMES, *_NEWS_FIELDS, "pro_bar"}:
            raise ValueError(f"unknown endpoint: {api_name}")
        return getattr(self, name)(**request)

    def trade_cal(
        self, *, is_open: bool | int | str | None = None, **request
    ) -> DataFrame:
        """Return an exchange's trading calendar (SSE by default). ``is_open`` accepts a boolean, 0, 1, '0' or '1'."""
        if is_open not in _OPEN_FLAGS:
            raise ValueError(f"is_open must be a boolean, 0 or 1, not {is_open!r}")
        return self._serve(
            ENDPOINTS["trade_cal"], is_open=_OPEN_FLAGS[is_open], **request
        )

    def universe(self, universe: str | None = None, **request) -> DataFrame:
        """Return the stored constituents of a stock universe, or of all universes if none is given."""
        return self._serve(ENDPOINTS["universe"], universe=universe, **request)

    def pro_bar(
        self,
        ts_code: Codes = None,
        start_date: str | None = None,
        end_date: str | None = None,
        *,
        adj: str | None = None,
        trade_date: str | None = None,
        asset: str = "E",
        freq: str = "D",
        ma: Iterable[int] | None = None,
        limit: int | None = None,
        offset: int | None = None,
    ) -> DataFrame:
        """Return one daily bar per stock and date: unadjusted, forward-adjusted ('qfq') or back-adjusted ('hfq').

        The date filter is applied before adjustment, so forward-adjusted prices are anchored to the end of the range,
        never to a later date. Pagination is applied after adjustment.
        """
        _reject_unsupported_args(
            asset=(asset, "E"), freq=(freq, "D"), ma=(ma or None, None)
        )
        if adj is not None and adj not in _ADJUSTMENTS:
            raise ValueError(f"adj must be None, 'qfq' or 'hfq', not {adj!r}")
        request = {
            "ts_code": ts_code,
            "trade_date": trade_date,
            "start_date": start_date,
            "end_date": end_date,
        }
        market = MarketData(
            self._source.prices_by_code(DateRange.of(trade_date, start_date, end_date))
        )
        bars_df = market._matching(ENDPOINTS["daily"], request)
        if adj is None:
            bars_df = keep_first_arrivals(bars_df, *BAR_VALUES)
        else:
            bars_df = _ADJUSTMENTS[adj](
                bars_df, market._matching(ENDPOINTS["adj_factor"], request)
            )
        return sort_and_paginate(bars_df, CODE_AND_DATE, limit, offset)

    def _minute_bars(
        self,
        name: str,
        /,
        order_book_ids: Codes,
        start_date: str | None = None,
        end_date: str | None = None,
        frequency: str = "1m",
        fields: Fields = None,
        *,
        adjust_type: str = "none",
        skip_suspended: bool | None = None,
        expect_df: bool = True,
        time_slice: object = None,
        market: str = "cn",
        limit: int | None = None,
        offset: int | None = None,
    ) -> DataFrame:
        """Return unadjusted one-minute bars, including extra source columns. ``skip_suspended`` is ignored."""
        _reject_unsupported_args(
            frequency=(frequency, "1m"), time_slice=(time_slice, None)
        )
        _reject_unsupported_args(market=(market, "cn"), expect_df=(expect_df, True))
        if adjust_type != "none":
            raise ValueError(
                "minute bars are stored unadjusted, so adjust_type must be 'none'"
            )
        bars_df = self._minute_rows(
            name, order_book_ids, DateRange(start_date, end_date)
        )
        return _paginate(bars_df, table_named(name), fields, limit, offset)

    def _minute_sums(
        self,
        name: str,
        /,
        order_book_ids: Codes,
        fields: str | Iterable[str],
        start_date: str | None = None,
        end_date: str | None = None,
    ) -> DataFrame:
        """Sum minute bar columns by instrument and date, keeping the original column names."""
        bars_df = self._minute_rows(
            name, order_book_ids, DateRange(start_date, end_date)
        )
        sums_df = compute_daily_sums(bars_df, validate_columns(bars_df, fields)).drop(
            "n_bars"
        )
        return sort_and_paginate(sums_df, ["order_book_id", "trade_date"])

    def _minute_instruments(
        self,
        name: str,
        /,
        type: str | None = None,
        date: str | None = None,
        market: str = "cn",
        fields: Fields = None,
        limit: int | None = None,
        offset: int | None = None,
    ) -> DataFrame:
        """Return the current list of instruments that have minute bars."""
        _reject_unsupported_args(date=(date, None), market=(market, "cn"))
        instruments_df = filter_equal(self._source.read(name), type=type, market=market)
        return _paginate(instruments_df, table_named(name), fields, limit, offset)

    get_price = partialmethod(_minute_bars, "stock_minute")
    get_etf_price = partialmethod(_minute_bars, "etf_minute")
    get_daily_sum = partialmethod(_minute_sums, "stock_minute")
    get_etf_daily_sum = partialmethod(_minute_sums, "etf_minute")
    all_instruments = partialmethod(_minute_instruments, "stock_instruments")
    all_etf_instruments = partialmethod(_minute_instruments, "etf_instruments")

    def _minute_rows(
        self, name: str, order_book_ids: Codes, dates: DateRange
    ) -> DataFrame:
        return filter_isin(
            self._source.minute_bars(name, dates), "order_book_id", order_book_ids
        )

    def _stories(
        self,
        feed: str,
        /,
        start_date: str,
        end_date: str,
        src: str | None = None,
        keyword: str | None = None,
        fields: Fields = None,
        *,
        as_of: datetime | str | None = None,
    ) -> DataFrame:
        """Return news items published in a date range, newest first. ``keyword`` is matched against titles.

        Pass ``as_of``, in exchange local time, for a point-in-time view of the items as fetched up to that time.
        """
        cutoff = datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of
        news_df = filter_equal(
            self._source.news_items(
                feed, DateRange(start_date, end_date), keyword, cutoff
            ),
            src=src,
        )
        if keyword:
            news_df = search_titles(news_df, keyword)
        default_fields, optional_fields = _NEWS_FIELDS[feed]
        sorted_df = sort_and_paginate(
            news_df.withColumn("datetime", F.col("pub_time")), ["-pub_time", "news_id"]
        )
        return select_fields(
            sorted_df.select(*default_fields, *optional_fields),
            fields or default_fields,
        )

    major_news = partialmethod(_stories, "major_news")
    news = partialmethod(_stories, "news")

    def _serve(
        self,
        endpoint: Endpoint,
        *,
        fields: Fields = None,
        limit: int | None = None,
        offset: int | None = None,
        **request,
    ) -> DataFrame:
        return _paginate(
            self._matching(endpoint, request),
            table_named(endpoint.table),
            fields,
            limit,
            offset,
        )

    def _matching(self, endpoint: Endpoint, request: Mapping[str, object]) -> DataFrame:
        """Return the rows matching the request's filters, pruning partitions where possible."""
        table = table_named(endpoint.table)
        arguments = {**endpoint.defaults, **request}
        dates = _pop_date_range(endpoint, arguments)
        isin_filters = {name: arguments.pop(name, None) for name in endpoint.members}
        equality_filters = _build_equality_filters(endpoint, arguments)

        key = equality_filters.get(table.key_column)
        scan_dates = dates if endpoint.range_column == table.date_column else ALL_DATES
        df = self._source.read(table.name, scan_dates, None if key is None else [key])
        if dates != scan_dates:
            df = df.where(dates.covers(endpoint.range_column))
        for column, values in isin_filters.items():
            df = filter_isin(df, column, values)
        return filter_equal(df, **equality_filters)

    def _serve_financial(
        self,
        table: Table,
        *,
        ts_code: Codes = None,
        start_date: str | None = None,
        end_date: str | None = None,
        period: str | None = None,
        fields: Fields = None,
        limit: int | None = None,
        offset: int | None = None,
        **isin_filters,
    ) -> DataFrame:
        """Query a financial table. ``end_date`` bounds its range column; ``period`` filters the ``end_date`` column.

        If ``fields`` is omitted, declared columns come first, then extra source columns. Extras are always strings.
        """
        single_date = (
            isin_filters.get("ann_date") if table.date_column == "ann_date" else None
        )
        dates = DateRange.of(single_date, start_date, end_date)
        isin_filters["end_date"] = period
        if table.name == "fina_mainbz" and "type" in isin_filters:
            isin_filters["bz_code"] = isin_filters.pop("type")
        if isinstance(ts_code, DataFrame):
            isin_filters["ts_code"], ts_code = ts_code, None

        df = self._source.read(
            table.name, dates, None if ts_code is None else _parse_stock_codes(ts_code)
        )
        fields = None if fields is None else as_list(fields)
        extras = self._undeclared_extras(
            table, df.columns, None if fields is None else [*fields, *isin_filters]
        )
        if fields is None:
            fields = [
                name for name in df.columns if name not in (*table.kept, "extras")
            ] + extras

        # Use temporary aliases for extra columns because Spark resolves column names case-insensitively.
        aliases = {name: f"_extra_{index}" for index, name in enumerate(extras)}
        df = df.withColumns(
            {alias: extra_value(name) for name, alias in aliases.items()}
        )
        for column, values in isin_filters.items():
            if column.endswith("date") and isinstance(values, str):
                parse_date_arg(values)
            df = (
                df
                if values is None
                else filter_isin(df, aliases.get(column, column), values)
            )
        page_df = _paginate(
            df, table, [aliases.get(name, name) for name in fields], limit, offset
        )
        original_names = {alias: name for name, alias in aliases.items()}
        return page_df.toDF(
            *(original_names.get(column, column) for column in page_df.columns)
        )

    def _undeclared_extras(
        self, table: Table, columns: list[str], requested_names: list[str] | None
    ) -> list[str]:
        """Return the table's extra field names not in ``columns``, limited to ``requested_names`` if given."""
        if requested_names is not None and set(requested_names) <= set(columns):
            return []
        names_df = filter_isin(
            self._source.extra_names(table.name), "name", requested_names
        )
        return sorted({row.name for row in names_df.collect()} - set(columns))


def _pop_date_range(endpoint: Endpoint, arguments: dict[str, object]) -> DateRange:
    """Remove the date filters from ``arguments`` and return them as a date range."""
    if endpoint.range_column is None:
        return ALL_DATES
    single_date = (
        arguments.pop(endpoint.range_column, None)
        if endpoint.takes_single_date
        else None
    )
    dates = DateRange.of(
        single_date, arguments.pop("start_date", None), arguments.pop("end_date", None)
    )
    if endpoint.needs_date and dates == ALL_DATES:
        raise ValueError(
            f"reading {endpoint.table} needs a date, a start_date or an end_date"
        )
    return dates


def _build_equality_filters(
    endpoint: Endpoint, arguments: Mapping[str, object]
) -> dict[str, object]:
    """Validate the filter arguments and return a mapping of column name to required value."""
    if unknown_args := set(arguments) - {*endpoint.equals, *endpoint.ignored}:
        raise ValueError(
            f"{endpoint.table} cannot be filtered by: {', '.join(sorted(unknown_args))}"
        )
    filters = {}
    for name in endpoint.equals:
        if (value := arguments.get(name)) is None:
            continue
        if name.endswith("_date"):
            parse_date_arg(value)
        column = endpoint.columns.get(name, name)
        if filters.setdefault(column, value) != value:
            raise ValueError(f"conflicting values for {column}")
    return filters


def _parse_stock_codes(codes: str | Iterable[str]) -> list[str]:
    code_list = as_list(codes)
    if malformed_codes := [
        code for code in code_list if not re.fullmatch(STOCK_CODE_PATTERN, code)
    ]:
        raise ValueError(f"malformed stock codes: {', '.join(malformed_codes)}")
    return code_list


def _reject_unsupported_args(**actual_and_supported: tuple[object, object]) -> None:
    for name, (actual, supported) in actual_and_supported.items():
        if actual != supported:
            raise NotImplementedError(f"only {name}={supported!r} is supported")


def _paginate(
    df: DataFrame, table: Table, fields: Fields, limit: int | None, offset: int | None
) -> DataFrame:
    """Sort, paginate and project. Break ties on ``seq``, or else all selected columns, so pages never overlap."""
    extras = [
        name
        for name in df.columns
        if table.open_schema and name not in table.stored_columns
    ]
    selected_columns = validate_columns(
        df, [*table.columns, *extras] if fields is None else fields
    )
    sort_keys = list(table.order)
    if limit is not None or offset:
        sort_keys += ["seq"] if "seq" in df.columns else selected_columns
    return select_fields(
        sort_and_paginate(df, sort_keys, limit, offset), selected_columns
    )
