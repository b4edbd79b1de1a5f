"""Table sources over raw vendor deliveries, before ingestion.

Deliveries are Parquet datasets named ``<dataset>.parquet`` in one directory. A table arrives either in a
dataset with the same name or in one shared with related tables, where ``feed`` identifies each row's
target table.

``fetched_at`` is a row's arrival time and ``seq``, where present, is its arrival sequence number.
A date can be redelivered, and a delivery can contain duplicate keys.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from copy import copy
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.catalog import (
    DAILY_BARS,
    MASTERS,
    MEMBERSHIPS,
    MINUTE_BARS,
    MINUTE_INSTRUMENTS,
    Load,
    Period,
    Table,
    table_named,
    tables_named,
)
from tapehouse.catalog.financial import FINANCIAL_TABLES
from tapehouse.errors import TableNotLoaded
from tapehouse.functions.dates import ALL_DATES, DateRange, at_or_before
from tapehouse.operators.arrivals import (
    keep_first_deliveries,
    keep_latest,
    filter_loadable_rows,
    union_shards,
)
from tapehouse.operators.calendar import iso_week_start
from tapehouse.operators.conform import cast_columns, conform, require_columns
from tapehouse.operators.financials import (
    filter_accepted_responses,
    project_records,
    replace_window,
    explode_response_records,
)
from tapehouse.operators.minutes import normalize_minute_bars
from tapehouse.operators.news import observe, is_published_between, upsert_news
from tapehouse.operators.news_search import search_fetched
from tapehouse.session import materialize_to_table
from tapehouse.sources import files
from tapehouse.sources.base import TableSource, filter_by_dates_and_keys

NEWS_DATASET = "news_raw"
SHARED_DATASETS = {
    "instruments": (*MASTERS, *MINUTE_INSTRUMENTS),
    "daily_bars": (*DAILY_BARS, "fut_weekly", "fut_monthly"),
    "adj_factors": ("adj_factor", "fund_adj"),
    "stock_notices": ("stock_st", "suspend_d", "stk_holdertrade"),
    "industry_members": MEMBERSHIPS,
    "minute_bars": MINUTE_BARS,
    "fin_responses": tuple(table.name for table in FINANCIAL_TABLES),
}
_SHARED_DATASET_OF = {
    name: dataset for dataset, names in SHARED_DATASETS.items() for name in names
}

# The minute source's instrument lists are embedded in the master feeds. Maps each to (feed, instrument type).
_INSTRUMENT_LISTS = {
    "stock_instruments": ("basic", "CS"),
    "etf_instruments": ("etf_basic", "ETF"),
}


class Deliveries(TableSource):
    """Source of all raw delivered rows, backed by a directory, DataFrames keyed by dataset name, or both."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        datasets: Mapping[str, DataFrame] | None = None,
    ):
        super().__init__(spark)
        self._folder = folder
        self._datasets = dict(datasets or {})
        self._requires_columns = True
        self._arrival_days = ALL_DATES

    def tolerant(self) -> Deliveries:
        clone = copy(self)
        clone._requires_columns = False
        return clone

    def as_of(self, day: str) -> Deliveries:
        """Return a point-in-time view as of the end of ``day``. Datasets without ``fetched_at`` are not filtered."""
        clone = copy(self)
        clone._arrival_days = DateRange(end=day)
        return clone

    def _path(self, dataset: str) -> str:
        return f"{self._folder}/{dataset}.parquet"

    def _has_dataset(self, dataset: str) -> bool:
        return dataset in self._datasets or (
            self._folder is not None and files.exists(self.spark, self._path(dataset))
        )

    def dataset_of(self, name: str) -> str:
        """Return the name of a table's dataset, preferring a dedicated dataset over a shared one."""
        return name if self._has_dataset(name) else _SHARED_DATASET_OF.get(name, name)

    def has(self, name: str) -> bool:
        return self._has_dataset(
            _SHARED_DATASET_OF.get(name, name)
        ) or self._has_dataset(name)

    def dataset(self, dataset: str) -> DataFrame:
        """Read a raw dataset, applying the :meth:`as_of` cutoff if one is set."""
        if dataset not in self._datasets:
            if not self._has_dataset(dataset):
                raise TableNotLoaded(dataset)
            # Minute deliveries gain columns over time, so merge the schemas of all files.
            merge_schema = dataset in ("minute_bars", *MINUTE_BARS)
            self._datasets[dataset] = self.spark.read.parquet(
                self._path(dataset), mergeSchema=merge_schema
            )
        df = self._datasets[dataset]
        has_cutoff = self._arrival_days != ALL_DATES and "fetched_at" in df.columns
        return (
            df.where(self._arrival_days.covers_moment("fetched_at"))
            if has_cutoff
            else df
        )

    def feed(self, name: str) -> DataFrame:
        """Return the raw rows for one table. For a financial table, each row is a response."""
        dataset = self.dataset_of(name)
        if dataset == name:
            return self.dataset(name)
        if name not in _INSTRUMENT_LISTS:
            return self.dataset(dataset).where(f"feed = '{name}'").drop("feed")
        master_feed, instrument_type = _INSTRUMENT_LISTS[name]
        instruments_df = self.feed(master_feed).where("order_book_id IS NOT NULL")
        return instruments_df.withColumns(
            {"type": F.lit(instrument_type), "market": F.lit("cn")}
        )

    def _rows(
        self, table: Table, dates: DateRange, keys: Sequence[str] | None
    ) -> DataFrame:
        df = _derive_table_columns(self.feed(table.name), table)
        return (
            conform(df, table)
            if self._requires_columns
            else cast_columns(df, table.stored_columns)
        )

    def present_columns(self, name: str, dates: DateRange = ALL_DATES) -> list[str]:
        return _derive_table_columns(self.feed(name), table_named(name)).columns

    def stack(self, names: Sequence[str], dates: DateRange = ALL_DATES) -> DataFrame:
        """Union several tables, scanning each shared dataset once rather than once per table."""
        scan_groups = defaultdict(list)
        for table in tables_named(names):
            shares_scan = (
                table.name not in _INSTRUMENT_LISTS and table.load is not Load.MIRROR
            )
            scan_groups[
                self.dataset_of(table.name) if shares_scan else table.name,
                table.date_column,
            ].append(table)
        return union_shards(
            [self._one_scan(tables, dates) for tables in scan_groups.values()]
        )

    def calendar(
        self, dates: DateRange = ALL_DATES, exchanges: Sequence[str] | None = None
    ) -> DataFrame:
        return AsLoaded(self).calendar(dates, exchanges)

    def _one_scan(self, tables: list[Table], dates: DateRange) -> DataFrame:
        first_table = tables[0]
        if len(tables) == 1:
            return super().stack([first_table.name], dates)
        feed_filter = F.col("feed").isin([table.name for table in tables])
        df = (
            self.dataset(self.dataset_of(first_table.name))
            .where(feed_filter)
            .withColumnRenamed("feed", "table_name")
        )
        columns = {"table_name": "string"}
        for table in tables:
            df = _derive_table_columns(df, table)
            require_columns(
                df.columns,
                table.name,
                table.required_on_delivery if self._requires_columns else [],
            )
            columns |= table.stored_columns
        return filter_by_dates_and_keys(
            cast_columns(df, columns, keep_others=first_table.open_schema),
            first_table,
            dates,
            None,
        )


def _derive_table_columns(df: DataFrame, table: Table) -> DataFrame:
    """Derive the table columns that are delivered under a different name or in a different format."""
    if table.load is Load.MINUTE:
        return normalize_minute_bars(df)
    if table.name in MINUTE_INSTRUMENTS and "status" not in df.columns:
        return df.withColumn("status", F.lit("Active"))
    if table.load is Load.MIRROR:
        return explode_response_records(df)
    if table.period is Period.ISO_WEEK:
        return df.withColumn(table.date_column, iso_week_start("week_date"))
    if (
        table.name == "etf_basic"
        and "csname" not in df.columns
        and "name" in df.columns
    ):
        return df.withColumn("csname", F.col("name"))
    if "notice_date" in df.columns:
        return df.withColumnRenamed("notice_date", table.date_column)
    return df


def _build_mirror(accepted_df: DataFrame, table: Table) -> DataFrame:
    return conform(
        replace_window(None, materialize_to_table(accepted_df, "responses"), table),
        table,
    )


class AsLoaded(TableSource):
    """View of deliveries with the load jobs' deduplication rules applied, without writing warehouse tables.

    Dated tables keep the first delivery of each date, the calendar and industry histories keep their latest
    records, financial tables return their mirror, and news keeps one item per story. Rows are not filtered by
    the calendar or by instrument lists.
    """

    def __init__(self, deliveries: Deliveries):
        super().__init__(deliveries.spark)
        self._deliveries = deliveries

    def has(self, name: str) -> bool:
        return self._deliveries.has(NEWS_DATASET if name == "news_items" else name)

    def _rows(
        self, table: Table, dates: DateRange, keys: Sequence[str] | None
    ) -> DataFrame:
        if table.name == "news_items":
            return upsert_news(None, observe(self._deliveries.dataset(NEWS_DATASET)))
        if table.load is Load.MIRROR:
            return _build_mirror(self._accepted(table), table)
        df = self._deliveries.read(table.name, dates, keys)
        if table.unique_by:
            return keep_latest(df, table.unique_by)
        return (
            df
            if table.period is None
            else keep_first_deliveries(filter_loadable_rows(df, table), table.load_unit)
        )

    def statements(self, name: str, *columns: str) -> DataFrame:
        """Select the given declared columns from a financial table's mirror.

        Unlike :meth:`read`, this prunes unused fields before materializing and searches the extras only when needed.
        """
        table = self._available(name)
        required_columns = {"ts_code", table.date_column, *columns}
        return _build_mirror(
            project_records(self._accepted(table), required_columns), table
        ).select(*columns)

    def _accepted(self, table: Table) -> DataFrame:
        return filter_accepted_responses(
            self._deliveries.feed(table.name), table.date_column
        )

    def stack(self, names: Sequence[str], dates: DateRange = ALL_DATES) -> DataFrame:
        """Union several tables, deduplicating in one pass if all are unfiltered dated tables sharing a load unit."""
        load_unit = table_named(names[0]).load_unit
        if all(
            table.period and table.load_unit == load_unit and table.takes_every_row
            for table in tables_named(names)
        ):
            return keep_first_deliveries(
                self._deliveries.stack(names, dates), ["table_name", *load_unit]
            )
        return super().stack(names, dates)

    def news_items(
        self,
        feed: str,
        days: DateRange,
        keyword: str | None = None,
        as_of: datetime | None = None,
    ) -> DataFrame:
        self._available("news_items")
        raw_df = self._deliveries.dataset(NEWS_DATASET).where(
            at_or_before("fetched_at", as_of)
        )
        items_df = (
            search_fetched(raw_df, keyword)
            if keyword
            else upsert_news(None, observe(raw_df))
        )
        return items_df.where((F.col("api") == feed) & is_published_between(days))

    def tolerant(self) -> AsLoaded:
        return AsLoaded(self._deliveries.tolerant())

    def present_columns(self, name: str, dates: DateRange = ALL_DATES) -> list[str]:
        return self._deliveries.present_columns(name, dates)

    def loaded_dates(self, names: Sequence[str]) -> DataFrame:
        return self._deliveries.loaded_dates(names)
