"""Table-level data quality audits of stored data."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.catalog import MINUTE_BARS, table_named, tables_named
from tapehouse.functions.dates import ALL_DATES, DateRange
from tapehouse.operators import audits, quality
from tapehouse.operators.arrivals import union_shards
from tapehouse.operators.conform import require_columns
from tapehouse.operators.redeliveries import diff_redeliveries
from tapehouse.session import materialize
from tapehouse.sources import Deliveries, TableSource, Warehouse
from tapehouse.sources.inventory import (
    inspect_partitions,
    list_data_files,
    list_folders,
)

# Datasets that have row sequence numbers and are expected to hold one row per code and date.
NUMBERED_DATASETS = ("daily_bars", "adj_factors", "daily_basic", "stk_limit")

_NON_NULL_BAR_COLUMNS = ("ts_code", "open", "high", "low", "close", "vol", "amount")
_IS_FAILURE = f"severity = '{quality.FAIL}'"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class AuditResult:
    """An audit's output ``rows`` and whether it ``failed``. Warnings alone do not fail an audit."""

    rows: DataFrame
    failed: bool


def _build_audit_result(
    target: str, df: DataFrame, failure_condition: str, needs_rows: bool = False
) -> AuditResult:
    """Build a result that fails if any row matches ``failure_condition``, or if ``needs_rows`` and ``df`` is empty."""
    df = materialize(df)
    failed = not df.where(failure_condition).isEmpty() or (needs_rows and df.isEmpty())
    if failed:
        logger.error("the audit of %s found failures", target)
    return AuditResult(df, failed)


def audit_minute_store(
    source: TableSource,
    names: Sequence[str] = MINUTE_BARS,
    dates: DateRange = ALL_DATES,
    min_rows: int = audits.MIN_MINUTE_ROWS,
) -> AuditResult:
    """Audit minute bars by date. Missing columns raise immediately; invalid or missing dates fail the audit."""
    for table in tables_named(names):
        require_columns(
            source.present_columns(table.name, dates), table.name, table.required
        )
    daily_results_df = audits.audit_minute_days(
        source.stack(names, dates), source.trading_days(dates), dates, min_rows
    )
    return _build_audit_result(
        ", ".join(names),
        daily_results_df,
        "verdict IN ('error', 'missing')",
        needs_rows=True,
    )


def audit_daily_store(
    source: TableSource, expected_dates: DateRange, name: str = "daily_kline"
) -> AuditResult:
    """Find missing trading days, unexpected dates, year-over-year row count drops, and nulls on the latest date."""
    counts_df = materialize(audits.count_rows_per_date(source.read(name)))
    findings = [
        audits.reconcile_calendar(counts_df, source.trading_days(expected_dates)),
        audits.find_row_count_drops(counts_df),
    ]
    if latest_date := counts_df.agg(F.max("trade_date")).first()[0]:
        latest_range = DateRange.of(latest_date)
        require_columns(
            source.present_columns(name, latest_range), name, table_named(name).required
        )
        findings.append(
            audits.audit_nulls(source.read(name, latest_range), _NON_NULL_BAR_COLUMNS)
        )
    return _build_audit_result(name, union_shards(findings), _IS_FAILURE)


def audit_files(
    spark: SparkSession, path: str, partition_column: str = "trade_date"
) -> AuditResult:
    """Find misnamed date partitions and missing, empty or undersized data files, using only names and sizes."""
    return _build_audit_result(
        path,
        audits.file_audit(list_data_files(list_folders(spark, path)), partition_column),
        "true",
    )


def audit_partitions(
    store: Warehouse,
    names: Sequence[str],
    expected_df: DataFrame,
    read_pages: bool = True,
) -> AuditResult:
    """Find the partitions in ``expected_df`` that are missing, unreadable, empty or lack required columns."""
    locations = {table_named(name): store.location(name) for name in names}
    inspected_df = materialize(inspect_partitions(locations, expected_df, read_pages))
    return _build_audit_result(
        ", ".join(names),
        quality.aggregate_findings(quality.check_partitions(inspected_df)),
        _IS_FAILURE,
    )


def find_missed_corrections(
    deliveries: Deliveries, datasets: Sequence[str] = NUMBERED_DATASETS
) -> DataFrame:
    """Diff later deliveries against the stored first deliveries for each available dataset."""

    def diff_dataset(dataset: str) -> DataFrame:
        df = deliveries.dataset(dataset)
        table_name = F.col("feed") if "feed" in df.columns else F.lit(dataset)
        return diff_redeliveries(df.withColumn("table_name", table_name))

    return union_shards(
        map(diff_dataset, list(filter(deliveries.has, datasets)) or datasets)
    )
