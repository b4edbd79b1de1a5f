"""Test data builders and helpers. All codes, prices and stories are synthetic."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from tapehouse import Deliveries, Warehouse
from tapehouse.catalog import table_named
from tapehouse.catalog.table import to_ddl_schema, parse_column_types
from tapehouse.functions.dates import parse_date_arg, shift_day
from tapehouse.session import create_literal_df
from tapehouse.sources import files

DEFAULT_FETCHED_AT = datetime(2024, 1, 31, 18)
NEXT_DAY_FETCHED_AT = DEFAULT_FETCHED_AT + timedelta(days=1)
NAN = float("nan")


def make_df(column_spec: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from rows. ``column_spec`` uses the catalog's column notation."""
    return create_literal_df(
        SparkSession.active(), rows, to_ddl_schema(parse_column_types(column_spec))
    )


def make_records_df(columns: Mapping[str, str], rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame from dicts. By default ``seq`` increments, ``fetched_at`` is fixed and the rest are null."""
    records = [
        {"seq": seq, "fetched_at": DEFAULT_FETCHED_AT, **row}
        for seq, row in enumerate(rows, 1)
    ]
    values = [[row.get(name) for name in columns] for row in records]
    return create_literal_df(SparkSession.active(), values, to_ddl_schema(columns))


def make_table_df(name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame from dicts, using a catalog table's schema."""
    return make_records_df(table_named(name).stored_columns, rows)


def deliveries(**tables: Iterable[Mapping]) -> Deliveries:
    """Build a ``Deliveries`` source from the rows given for each table."""
    return Deliveries(
        SparkSession.active(),
        datasets={name: make_table_df(name, rows) for name, rows in tables.items()},
    )


def make_bar(
    code: str | None, day: str, close: float | None = 10.0, **overrides
) -> dict:
    """Build a flat daily bar that passes all quality rules unless ``overrides`` violate one."""
    prices = dict.fromkeys(("open", "high", "low", "close", "pre_close"), close)
    activity = {"change": 0, "pct_chg": 0, "vol": 100, "amount": 100}
    return {"ts_code": code, "trade_date": day, **prices, **activity, **overrides}


def make_factor(code: str | None, day: str, value: float | None, **overrides) -> dict:
    """Build an adjustment factor record."""
    return {"ts_code": code, "trade_date": day, "adj_factor": value, **overrides}


def make_fetched_news(stories: Iterable[Mapping]) -> DataFrame:
    """Build fetched news rows. By default they come from a single request for the previous day's news flashes."""
    request = {
        "api": "news",
        "src": "wire",
        "run_id": 1,
        "fetch_id": 1,
        "pub_time": "2024-01-30 09:00:00",
    }
    window = {"win_start": "2024-01-30 00:00:00", "win_end": "2024-01-30 23:59:59"}
    column_spec = "seq:l fetch_id:l run_id:l api src win_start win_end error pub_time title content channels fetched_at:ts"
    return make_records_df(
        parse_column_types(column_spec),
        [{**request, **window, **story} for story in stories],
    )


def days_between(start: str, end: str) -> list[str]:
    """Return every date from ``start`` to ``end``, inclusive."""
    return [
        shift_day(start, offset)
        for offset in range((parse_date_arg(end) - parse_date_arg(start)).days + 1)
    ]


def weekdays(start: str, end: str) -> list[str]:
    """Return the Monday-to-Friday dates from ``start`` to ``end``, inclusive."""
    return [
        day for day in days_between(start, end) if parse_date_arg(day).weekday() < 5
    ]


def make_calendar_rows(
    start: str, end: str, exchange: str = "SSE", closed: Sequence[str] = ()
) -> list[dict]:
    """Build trading calendar rows in which every weekday is open except the ``closed`` dates."""
    open_days = set(weekdays(start, end)) - set(closed)
    return [
        {"exchange": exchange, "cal_date": day, "is_open": day in open_days}
        for day in days_between(start, end)
    ]


def collect_rows(df: DataFrame, *columns: str) -> list:
    """Collect rows as tuples, or as scalars if there is a single column, preserving their order."""
    rows = (df.select(*columns) if columns else df).collect()
    return [row[0] if len(row) == 1 else tuple(row) for row in rows]


def collect_sorted(df: DataFrame, *columns: str) -> list:
    """Like :func:`collect_rows`, but sorted with nulls first."""
    return collect_rows(df.orderBy(*(columns or df.columns)), *columns)


def get_data_file_mtimes(directory: str) -> dict[Path, int]:
    """Return the modification time of each Parquet file under a directory, to assert that none were rewritten."""
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


@contextmanager
def crash_before_write(name: str, after: int = 0) -> Iterator[None]:
    """Allow ``after`` writes to a table, simulate a crash on the next one, and assert that the block raises."""
    attempts = count()

    def inject_failure(write: Callable) -> Callable:
        def fail_or_write(store: Warehouse, table_name: str, *args) -> object:
            if table_name == name and next(attempts) >= after:
                raise RuntimeError("stopped by the test")
            return write(store, table_name, *args)

        return fail_or_write

    methods = ("write_partitions", "commit_partitions", "append_load")
    patches = {method: inject_failure(getattr(Warehouse, method)) for method in methods}
    with mock.patch.multiple(Warehouse, **patches), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


@contextmanager
def crash_on_commit(torn: bool = False) -> Iterator[None]:
    """Simulate a crash on commit and assert that the block raises. With ``torn``, leave a truncated commit file."""

    def failing_write(spark: SparkSession, path: str, text: str) -> None:
        if torn:
            Path(path).write_text(text[:40])
        raise OSError("stopped by the test")

    with mock.patch.object(files, "write_text", failing_write), pytest.raises(
        OSError, match="stopped by the test"
    ):
        yield


@contextmanager
def capture_read_paths() -> Iterator[list[str]]:
    """Capture the paths passed to Spark's Parquet reader within the block."""
    captured_paths = []
    original_read = DataFrameReader.parquet

    def capture_and_read(reader: DataFrameReader, *paths: str, **options) -> DataFrame:
        captured_paths.extend(paths)
        return original_read(reader, *paths, **options)

    with mock.patch.object(DataFrameReader, "parquet", capture_and_read):
        yield captured_paths


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string, before or after execution."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_operator_row_counts(collected_df: DataFrame, operator_type: str) -> list[int]:
    """Return the output row count of each matching operator, such as 'Scan' or 'Join', for a collected DataFrame."""
    nodes = [collected_df._jdf.queryExecution().executedPlan()]
    row_counts = []
    for node in nodes:
        name = node.nodeName()
        if operator_type in name:
            row_counts.append(node.metrics().apply("numOutputRows").value())
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            nodes.append(
                node.plan() if name.endswith("QueryStage") else node.executedPlan()
            )
        nodes.extend(map(node.children().apply, range(node.children().size())))
    return row_counts


@contextmanager
def override_spark_conf(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    """Override Spark session settings within the block and restore them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
