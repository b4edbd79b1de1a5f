"""Storage-agnostic interface through which queries and jobs read tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.catalog import Table, table_named, tables_named
from tapehouse.catalog.market import DEFAULT_EXCHANGE
from tapehouse.errors import TableNotLoaded
from tapehouse.functions.dates import ALL_DATES, DateRange
from tapehouse.operators.arrivals import union_shards
from tapehouse.operators.calendar import trading_days
from tapehouse.operators.conform import cast_columns
from tapehouse.operators.financials import get_extra_names
from tapehouse.operators.news import is_published_between
from tapehouse.operators.progress import NO_KEY
from tapehouse.session import create_literal_df


class TableSource(ABC):
    """Base class for sources that expose catalog tables as DataFrames with their declared types.

    Attributes:
        knows_empty_dates: Whether :meth:`loaded_dates` includes dates that were loaded without any rows.
    """

    knows_empty_dates = False

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def has(self, name: str) -> bool:
        """Return whether the table is available, even if it is empty."""

    @abstractmethod
    def _rows(
        self, table: Table, dates: DateRange, keys: Sequence[str] | None
    ) -> DataFrame:
        """Return the table's rows for the given dates and keys. Implementations may return a superset."""

    def _available(self, name: str) -> Table:
        table = table_named(name)
        if not self.has(name):
            raise TableNotLoaded(name)
        return table

    def read(
        self, name: str, dates: DateRange = ALL_DATES, keys: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a table, filtering its date column by ``dates`` and its key column by ``keys``."""
        table = self._available(name)
        return filter_by_dates_and_keys(
            self._rows(table, dates, keys), table, dates, keys
        )

    def stack(self, names: Sequence[str], dates: DateRange = ALL_DATES) -> DataFrame:
        """Union several tables, tagging each row with its ``table_name``."""
        return union_shards(
            {name: self.read(name, dates) for name in names}, tag="table_name"
        )

    def calendar(
        self, dates: DateRange = ALL_DATES, exchanges: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the trading calendar, with one row per exchange and day."""
        return self.read("trade_cal", dates, exchanges)

    def trading_days(self, dates: DateRange = ALL_DATES) -> DataFrame:
        """Return the default exchange's trading days in a date range, as ``trade_date``."""
        return trading_days(self.calendar(dates, [DEFAULT_EXCHANGE]))

    def present_columns(self, name: str, dates: DateRange = ALL_DATES) -> list[str]:
        """Return the columns present in the source data for these dates, excluding those null-filled on read."""
        return self.read(name, dates).columns

    def minute_bars(self, name: str, days: DateRange) -> DataFrame:
        """Return the minute bars whose timestamp falls within ``days``, regardless of request date."""
        return self.read(name).where(days.covers_moment("datetime"))

    def news_items(
        self,
        feed: str,
        days: DateRange,
        keyword: str | None = None,
        as_of: datetime | None = None,
    ) -> DataFrame:
        """Return a feed's items published within ``days``, optionally ``as_of`` a point in time.

        ``keyword`` is a pushdown hint: implementations may omit items that do not contain it.
        """
        if as_of is not None:
            raise NotImplementedError(
                "this source keeps no earlier versions of stories"
            )
        return self.read("news_items", keys=[feed]).where(is_published_between(days))

    def extra_names(self, name: str) -> DataFrame:
        """Return the distinct extra field names of a financial table, as ``name``."""
        return get_extra_names(self.read(name))

    def prices_by_code(self, dates: DateRange) -> TableSource:
        """Return the best source for per-code processing of stock bars and adjustment factors on these dates."""
        return self

    def tolerant(self) -> TableSource:
        """Return a view of this source for data quality checks, which must not fail on the errors they report."""
        return self

    def inspect(
        self,
        names: Sequence[str],
        dates: DateRange,
        expected_df: DataFrame,
        row_counts_df: DataFrame | None = None,
    ) -> DataFrame:
        """Inspect each ``table_name`` and ``trade_date`` in ``expected_df``. All must fall within ``dates``.

        Adds ``has_table``, ``error`` (set if the date is unreadable), ``n_rows`` (null if the date is missing or
        unreadable) and ``missing_columns`` (required columns only). Callers that have already read every column
        of the tolerant source can pass each date's ``n_rows`` as ``row_counts_df`` to avoid a second scan.
        """
        available_tables = [name for name in names if self.has(name)]

        def describe_table(name: str) -> tuple:
            present = (
                self.present_columns(name, dates) if name in available_tables else []
            )
            return (
                name,
                name in available_tables,
                None,
                [c for c in table_named(name).required if c not in present],
            )

        schema = "table_name string, has_table boolean, error string, missing_columns array<string>"
        if row_counts_df is None:
            df = (
                self.tolerant().stack(available_tables, dates)
                if available_tables
                else expected_df.limit(0)
            )
            row_counts_df = df.groupBy("table_name", "trade_date").agg(
                F.count("*").alias("n_rows")
            )
        metadata_df = expected_df.join(
            create_literal_df(self.spark, map(describe_table, names), schema),
            "table_name",
        )
        return metadata_df.join(row_counts_df, ["table_name", "trade_date"], "left")

    def loaded_dates(self, names: Sequence[str]) -> DataFrame:
        """Return the loaded ``date`` values for each ``table_name``. May contain duplicates."""
        return with_load_unit(self.stack(names), names).select("table_name", "date")


def filter_by_dates_and_keys(
    df: DataFrame, table: Table, dates: DateRange, keys: Sequence[str] | None
) -> DataFrame:
    """Filter a table's rows by its date column and its key column."""
    if dates != ALL_DATES:
        df = df.where(dates.covers(table.date_column))
    return df if keys is None else df.where(F.col(table.key_column).isin(list(keys)))


def with_load_unit(unioned_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add ``key`` and ``date`` to unioned tables, taken from each table's own key and date columns."""
    tables = tables_named(names)
    key = resolve_column_by_table({table.name: table.key_column for table in tables})
    date = resolve_column_by_table({table.name: table.date_column for table in tables})
    return unioned_df.withColumns({"key": F.coalesce(key, F.lit(NO_KEY)), "date": date})


def resolve_column_by_table(column_by_table: Mapping[str, str | None]) -> Column:
    """Build an expression that selects the string column mapped to each row's ``table_name``, or null if none is."""
    distinct_exprs = {
        column or "CAST(NULL AS string)" for column in column_by_table.values()
    }
    cases = " ".join(
        f"WHEN '{name}' THEN {column}"
        for name, column in column_by_table.items()
        if column
    )
    return F.expr(
        distinct_exprs.pop()
        if len(distinct_exprs) == 1
        else f"CASE table_name {cases} END"
    )


class Frames(TableSource):
    """DataFrame-backed source for querying or validating external data. Missing columns are filled with nulls."""

    def __init__(self, spark: SparkSession, frames: Mapping[str, DataFrame]):
        super().__init__(spark)
        self._frames = dict(frames)

    def has(self, name: str) -> bool:
        return name in self._frames

    def present_columns(self, name: str, dates: DateRange = ALL_DATES) -> list[str]:
        return self._frames[name].columns

    def _rows(
        self, table: Table, dates: DateRange, keys: Sequence[str] | None
    ) -> DataFrame:
        return cast_columns(self._frames[table.name], table.columns, keep_others=True)
