"""Load minute bars incrementally by day, backfill their history, and resample them to longer intervals."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.catalog import MINUTE_BARS, MINUTE_INSTRUMENTS
from tapehouse.errors import TableNotLoaded
from tapehouse.functions.dates import ALL_DATES, DateRange, shift_day
from tapehouse.jobs.dated import (
    TablePlan,
    compute_delivery_sizes,
    load_dated,
    plan_load,
    split_plan,
)
from tapehouse.jobs.recovery import register_stored_dates
from tapehouse.jobs.report import LoadReport
from tapehouse.operators.minutes import (
    filter_active_instrument_bars,
    compute_daily_factors,
    resample,
)
from tapehouse.operators.progress import EMPTY, FAILED, SKIPPED, SUCCESS, WRITTEN
from tapehouse.session import materialize
from tapehouse.sources import TableSource, Warehouse
from tapehouse.sources.inventory import compute_folder_stats
from tapehouse.sources.ledger import Ledger
from tapehouse.sources.reports import write_report

_NO_BARS_MESSAGE = "no bars of active instruments were delivered"

logger = logging.getLogger(__name__)


def filter_active_instruments(store: Warehouse, bars: DataFrame) -> DataFrame:
    """Filter ``bars`` to instruments marked active in the stored instrument tables."""
    instrument_tables = [name for name in MINUTE_INSTRUMENTS if store.has(name)]
    if not instrument_tables:
        raise TableNotLoaded(" or ".join(MINUTE_INSTRUMENTS))
    return filter_active_instrument_bars(bars, store.stack(instrument_tables))


def load_minute_bars(
    store: Warehouse, source: TableSource, ranges: Mapping[str, DateRange]
) -> list[LoadReport]:
    """Load the bars of active instruments for each table's range, writing each trading day once."""
    return load_dated(
        store, source, ranges, keep_codes=partial(filter_active_instruments, store)
    )


def extend_minute_bars(
    store: Warehouse, source: TableSource, name: str, end: str
) -> tuple[LoadReport, str | None]:
    """Load the trading days after the cursor through ``end``, stopping at the first day without bars to avoid a gap.

    That day is returned with the report and retried on the next run. Without a cursor, only ``end`` is due.
    """
    ledger = Ledger(store)
    cursor_date = ledger.cursor(name).last_date
    if cursor_date is not None and cursor_date >= end:
        return LoadReport(name, last_date=cursor_date), None
    plan = _plan_days(
        store,
        source,
        name,
        DateRange(shift_day(cursor_date, 1) if cursor_date else end, end),
        WRITTEN,
    )
    first_missing_date = (
        plan.where(F.col("status") == EMPTY).agg(F.min("date")).first()[0]
    )

    table_plan = _write_days(
        store,
        source,
        name,
        (
            plan
            if first_missing_date is None
            else plan.where(F.col("date") < first_missing_date)
        ),
    )
    table_plan.record(ledger)
    _advance_to_last_stored_day(ledger, name)
    return (
        table_plan.report._replace(last_date=ledger.cursor(name).last_date),
        first_missing_date,
    )


def backfill_minute_bars(
    store: Warehouse, source: TableSource, name: str, dates: DateRange
) -> DataFrame:
    """Backfill a date range, ensure every trading day has a manifest entry, and advance the cursor.

    A day is 'skipped' if another load stored readable bars for it, and 'failed' if it has no delivery or its partition
    cannot be read back. Failed days do not stop the run, and the next run retries only those. Resuming an interrupted
    run gives the same result as an uninterrupted one. Writes and returns a monthly report of the run's day counts by
    status and rows written.
    """
    ledger = Ledger(store)
    plan = _plan_days(store, source, name, dates, SUCCESS)
    table_plan = _write_days(store, source, name, plan)

    partitions = (
        store.stored_units(name, table_plan.written_span)
        if table_plan.report.written_days
        else ()
    )
    partition_stats = compute_folder_stats(
        store.spark, store.location(name), partitions
    )
    status = (
        F.when(F.col("status") == SKIPPED, SKIPPED)
        .when(F.col("error").isNull(), SUCCESS)
        .otherwise(FAILED)
    )
    daily_status = materialize(
        plan.join(
            partition_stats.selectExpr(
                "substring_index(folder, '=', -1) AS date", "n_bytes", "error"
            ),
            "date",
            "left",
        )
        .withColumn(
            "error",
            F.when(F.col("status") == EMPTY, _NO_BARS_MESSAGE).otherwise(
                F.col("error")
            ),
        )
        .withColumn("status", status)
    )
    size_columns = {
        column: F.when(F.col("status") == SUCCESS, F.col(column))
        for column in ("n_rows", "n_codes", "n_bytes")
    }
    ledger.record(
        name, daily_status.where(F.col("status") != SKIPPED).withColumns(size_columns)
    )
    _advance_to_last_stored_day(ledger, name)

    monthly_summary = daily_status.groupBy(
        F.substring("date", 1, 6).alias("month")
    ).agg(
        F.expr(f"count_if(status = '{SUCCESS}') AS synced_days"),
        F.expr(f"count_if(status = '{SKIPPED}') AS skipped_days"),
        F.expr(f"count_if(status = '{FAILED}') AS failed_days"),
        F.expr(f"sum(IF(status = '{SUCCESS}', n_rows, 0)) AS n_rows"),
    )
    logger.info(
        "the backfill of %s is summed up in %s",
        name,
        write_report(store.reports_folder, {"months": monthly_summary}),
    )
    return monthly_summary


def build_resampled_bars(
    store: Warehouse, source: TableSource | None = None, dates: DateRange = ALL_DATES
) -> None:
    """Resample the minute bars in ``source`` (default: ``store``) and write them by feed, interval and day."""
    store.write_partitions(
        "resampled_bars", resample(_read_all_feeds(source or store, dates), by=["feed"])
    )
    store.create("resampled_bars")


def build_intraday_factors(
    store: Warehouse, source: TableSource | None = None, dates: DateRange = ALL_DATES
) -> None:
    """Compute daily factors from the minute bars in ``source`` (default: ``store``) and write them by feed and day."""
    store.write_partitions(
        "intraday_factors",
        compute_daily_factors(_read_all_feeds(source or store, dates), by=["feed"]),
    )
    store.create("intraday_factors")


def _read_all_feeds(source: TableSource, dates: DateRange) -> DataFrame:
    bars = source.stack(list(filter(source.has, MINUTE_BARS)) or MINUTE_BARS, dates)
    return bars.withColumnRenamed("table_name", "feed")


def _plan_days(
    store: Warehouse,
    source: TableSource,
    name: str,
    dates: DateRange,
    recovered_status: str,
) -> DataFrame:
    register_stored_dates(store, name, dates, recovered_status)
    due = store.trading_days(dates).select(
        F.lit(name).alias("table_name"), F.col("trade_date").alias("date")
    )
    sizes = compute_delivery_sizes(
        source, [name], dates, partial(filter_active_instruments, store)
    )
    return materialize(plan_load(sizes, due, Ledger(store).finished(name)))


def _write_days(
    store: Warehouse, source: TableSource, name: str, plan: DataFrame
) -> TablePlan:
    (table_plan,) = split_plan(plan, [name])
    table_plan.write(store, source, partial(filter_active_instruments, store))
    return table_plan


def _advance_to_last_stored_day(ledger: Ledger, name: str) -> None:
    ledger.advance(
        [name],
        ledger.finished(name).selectExpr("table_name", "key", "date AS last_date"),
    )
