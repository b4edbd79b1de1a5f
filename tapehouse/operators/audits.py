"""Table-level audits against the trading calendar, session hours and expected price bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.functions.dates import ALL_DATES, DateRange
from tapehouse.functions.numbers import round_half_even
from tapehouse.operators.calendar import build_date_spine, filter_by_days
from tapehouse.operators.quality import FAIL, WARN
from tapehouse.session import materialize

# End times of a session's first and last bars. Bars during the lunch break are not flagged.
SESSION = ("09:31:00", "15:00:00")
MIN_MINUTE_ROWS = 100_000
MIN_FILE_BYTES = 500

# Ratio of limit price to previous close, covering the 10% and 20% bands with a 1% tolerance.
UP_BAND = (1.09, 1.21)
DOWN_BAND = (0.79, 0.91)


def audit_minute_days(
    bars: DataFrame,
    trading_days: DataFrame,
    date_range: DateRange = ALL_DATES,
    min_rows: int = MIN_MINUTE_ROWS,
) -> DataFrame:
    """Report row counts, time range, invalid row counts and a ``verdict`` per ``table_name`` and requested day.

    The verdict is 'missing' for a trading day without rows; 'error' if any row has the wrong date, has
    a null key or is outside the session; 'warn' for fewer than ``min_rows`` rows; and 'ok' otherwise.
    Data is expected throughout ``date_range``, whose unset bounds default to the table's first and last day.
    """
    time_of_day = "datetime - CAST(CAST(datetime AS date) AS timestamp_ntz)"
    session_start, session_end = (
        f"INTERVAL '{time}' HOUR TO SECOND" for time in SESSION
    )
    error_conditions = {
        "wrong_date_rows": "trade_date != req_date",
        "null_key_rows": "order_book_id IS NULL OR datetime IS NULL",
        "out_of_session_rows": f"{time_of_day} NOT BETWEEN {session_start} AND {session_end}",
    }
    aggregated = bars.groupBy("table_name", "req_date").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("order_book_id").alias("symbols"),
        F.min("datetime").alias("min_datetime"),
        F.max("datetime").alias("max_datetime"),
        *[
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in error_conditions.items()
        ],
    )
    daily_stats = materialize(aggregated)
    date_bounds = daily_stats.groupBy("table_name").agg(
        F.coalesce(F.lit(date_range.start), F.min("req_date")).alias("start_date"),
        F.coalesce(F.lit(date_range.end), F.max("req_date")).alias("end_date"),
    )
    expected_days = filter_by_days(
        build_date_spine(date_bounds).selectExpr("table_name", "day AS req_date"),
        trading_days,
        "req_date",
    )
    verdict = f"""CASE WHEN n_rows = 0 THEN 'missing' WHEN {" + ".join(error_conditions)} > 0 THEN 'error'
        WHEN n_rows < {min_rows:d} THEN 'warn' ELSE 'ok' END"""
    all_days = daily_stats.join(expected_days, ["table_name", "req_date"], "full")
    return all_days.fillna(0, ["n_rows", "symbols", *error_conditions]).withColumn(
        "verdict", F.expr(verdict)
    )


def count_rows_per_date(df: DataFrame) -> DataFrame:
    """Return ``n_rows`` per ``trade_date``, the input to the calendar and row-count audits."""
    return df.groupBy("trade_date").agg(F.count("*").alias("n_rows"))


def reconcile_calendar(
    counts: DataFrame, expected_days: DataFrame, max_missing: int = 10
) -> DataFrame:
    """Report missing and unexpected days. Missing days are only warnings if there are at most ``max_missing``."""
    missing_days = expected_days.join(counts, "trade_date", "left_anti")
    severity = F.when(
        missing_days.agg(F.count("*")).scalar() <= max_missing, WARN
    ).otherwise(FAIL)
    missing_day_problems = _build_problem_rows(
        missing_days.withColumn("n_rows", F.expr("0L")),
        "missing_day",
        "trade_date",
        severity,
    )
    extra_day_problems = _build_problem_rows(
        counts.join(expected_days, "trade_date", "left_anti"), "extra_day", "trade_date"
    )
    return missing_day_problems.unionByName(extra_day_problems)


def find_row_count_drops(counts: DataFrame, min_ratio: float = 0.5) -> DataFrame:
    """Find years whose first stored date has fewer than ``min_ratio`` times the rows of the previous stored year's first date."""
    # There is only one row per year, so a single window partition stays small.
    prev_count = F.lag("n_rows").over(
        Window.partitionBy(F.length("trade_date")).orderBy("trade_date")
    )
    drops = (
        counts.groupBy(F.substring("trade_date", 1, 4))
        .agg(
            F.min("trade_date").alias("trade_date"),
            F.min_by("n_rows", "trade_date").alias("n_rows"),
        )
        .withColumn("is_drop", F.col("n_rows") < prev_count * min_ratio)
        .where("is_drop")
    )
    return _build_problem_rows(drops, "row_count_drop", "trade_date")


def audit_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report one problem for each of ``columns`` that contains nulls."""
    null_counts = df.agg(
        *[F.count_if(F.isnull(column)).alias(column) for column in columns]
    )
    return _build_problem_rows(
        null_counts.unpivot([], list(columns), "column", "n_rows").where("n_rows > 0"),
        "null_values",
        "column",
    )


def _build_problem_rows(
    df: DataFrame, problem: str, subject_column: str, severity: Column | str = FAIL
) -> DataFrame:
    return df.select(
        F.lit(problem).alias("problem"),
        F.col(subject_column).alias("subject"),
        "n_rows",
        F.lit(severity).alias("severity"),
    )


def audit_limit_bands(limits: DataFrame) -> DataFrame:
    """Count the price limits per day within the expected band around the previous close, skipping rows without one."""

    def count_in_band(column: str, band: tuple[float, float]) -> Column:
        return F.count_if(
            round_half_even(F.try_divide(column, "pre_close"), 4).between(*band)
        )

    return (
        limits.where("pre_close IS NOT NULL")
        .groupBy("trade_date")
        .agg(
            F.count("*").alias("n_rows"),
            count_in_band("up_limit", UP_BAND).alias("up_normal"),
            count_in_band("down_limit", DOWN_BAND).alias("down_normal"),
        )
    )


def file_audit(
    listing: DataFrame, partition_column: str, min_bytes: int = MIN_FILE_BYTES
) -> DataFrame:
    """Report the first ``problem`` of each invalid partition ``folder`` in the output of ``list_data_files``."""
    has_valid_name = F.col("folder").rlike(rf"^\Q{partition_column}\E=[0-9]{{8}}\z")
    problem = (
        F.when(~has_valid_name, "misnamed")
        .when(F.col("smallest").isNull(), "missing_file")
        .when(F.col("smallest") == 0, "zero_bytes")
        .when(F.col("smallest") < min_bytes, "undersized")
    )
    folders = listing.groupBy("folder").agg(F.min("n_bytes").alias("smallest"))
    return folders.select("folder", problem.alias("problem")).where(
        "problem IS NOT NULL"
    )
