"""Data quality checks and audits on loaded data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapehouse.catalog import DAILY_BARS
from tapehouse.jobs import audits as audit_jobs
from tapehouse.jobs.quality import FACTOR_TABLES, QualityReport, run_quality
from tapehouse.operators import audits
from tapehouse.plans.setting import (
    PERIOD,
    RUN_DATE,
    FULL_PERIOD,
    get_deduplicated_source,
    rename_table_name_to_feed,
    create_loaded_warehouse,
)
from tapehouse.session import new_scratch_path
from tapehouse.sources import Deliveries


def _run_quality_checks(spark: SparkSession, folder: str, **request) -> QualityReport:
    return run_quality(
        get_deduplicated_source(spark, folder),
        new_scratch_path(spark, "reports"),
        **request,
    )


def quality_check_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full quality check on the five daily bar tables and return the findings."""
    return _run_quality_checks(
        spark, folder, table=DAILY_BARS, mode="full", **FULL_PERIOD
    ).findings


def quality_check_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Return findings from a full check of stock and ETF adjustment factors, including coverage and return jumps."""
    return _run_quality_checks(
        spark, folder, table=FACTOR_TABLES, mode="full", **FULL_PERIOD
    ).findings


def quality_check_all(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full quality check on all bars and adjustment factors and return a summary per table."""
    return _run_quality_checks(
        spark, folder, all_tables=True, mode="full", **FULL_PERIOD
    ).summary


def quality_check_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily quality check for the latest nightly load and return the findings."""
    return _run_quality_checks(
        spark, folder, all_tables=True, mode="daily", date=RUN_DATE
    ).findings


def quality_check_stored_etfs(spark: SparkSession, folder: str) -> DataFrame:
    """Load ETF bars and adjustment factors into a warehouse, check the stored files and return the findings."""
    store = create_loaded_warehouse(
        spark, folder, ["trade_cal", "fund_daily", "fund_adj"]
    )
    return run_quality(
        store, store.reports_folder, market="etf", mode="full", **FULL_PERIOD
    ).findings


def audit_minute_store(spark: SparkSession, folder: str) -> DataFrame:
    """Audit minute bars by day for date mismatches, null keys, out-of-session times, low row counts and gaps."""
    return rename_table_name_to_feed(
        audit_jobs.audit_minute_store(get_deduplicated_source(spark, folder)).rows
    )


def audit_daily_store(spark: SparkSession, folder: str) -> DataFrame:
    """Audit daily stock bars for missing or unexpected dates, year-over-year row count drops and recent nulls."""
    return audit_jobs.audit_daily_store(
        get_deduplicated_source(spark, folder), PERIOD
    ).rows


def limit_band_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the price limits within the expected band around the previous close for each day."""
    return audits.audit_limit_bands(
        get_deduplicated_source(spark, folder).read("stk_limit")
    )


def audit_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the corrections that loads miss: codes added or dropped and values changed in a date's latest delivery."""
    return audit_jobs.find_missed_corrections(Deliveries(spark, folder))
