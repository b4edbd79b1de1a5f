"""Run data quality checks on bar and adjustment factor tables, and write a report."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.catalog import table_named
from tapehouse.functions.dates import ALL_DATES, DateRange
from tapehouse.functions.logic import decode
from tapehouse.operators import quality
from tapehouse.operators.arrivals import union_shards
from tapehouse.operators.calendar import get_expected_dates
from tapehouse.operators.quality import PARTITION_KEY
from tapehouse.session import create_literal_df, materialize, materialize_to_table
from tapehouse.sources import TableSource
from tapehouse.sources.reports import write_quality_report

logger = logging.getLogger(__name__)


class Target(NamedTuple):
    """Check settings for a table. Factor tables also set the ``bars`` they adjust and the maximum plausible return."""

    market: str
    bars: str | None = None
    return_limit: float | None = None


TARGETS = {
    "daily_kline": Target("stock"),
    "index_daily": Target("index"),
    "fund_daily": Target("etf"),
    "fut_daily": Target("futures"),
    "opt_daily": Target("options"),
    "adj_factor": Target("stock", "daily_kline", 0.35),
    "fund_adj": Target("etf", "fund_daily", 0.5),
}
FACTOR_TABLES = tuple(name for name, target in TARGETS.items() if target.bars)


@dataclass(frozen=True)
class QualityReport:
    """A run's ``findings``, per-table ``summary`` and report ``folder``. Warnings alone do not fail the run."""

    findings: DataFrame
    summary: DataFrame
    folder: str
    failed: bool


def select_targets(
    table: str | Sequence[str] | None = None,
    market: str | None = None,
    all_tables: bool = False,
) -> list[str]:
    """Return the names of the tables to check. Exactly one of the three selectors must be given."""
    if [table is not None, market is not None, all_tables].count(True) != 1:
        raise ValueError("give exactly one of table, market and all_tables")
    if table is None:
        names = [
            name
            for name, target in TARGETS.items()
            if all_tables or target.market == market
        ]
    else:
        names = [table] if isinstance(table, str) else list(table)
    if not names or not set(names) <= set(TARGETS):
        raise ValueError(f"no quality rules for {table or market!r}")
    return names


def run_quality(
    source: TableSource,
    reports_folder: str,
    *,
    table: str | Sequence[str] | None = None,
    market: str | None = None,
    all_tables: bool = False,
    mode: str = "daily",
    date: str | None = None,
    start_date: str | None = None,
    end_date: str | None = None,
) -> QualityReport:
    """Check the selected tables and write the report to a new folder under ``reports_folder``.

    'daily' mode checks a single ``date`` in isolation. 'full' mode checks every trading day of the table's
    market from ``start_date`` to ``end_date``. Rows are scanned once and aggregated into metrics shared by
    all rules. Value rules skip unreadable or missing partitions.
    """
    names = select_targets(table, market, all_tables)
    dates = _resolve_check_dates(mode, date, start_date, end_date)
    expected = materialize(
        expected_partitions(source, names, dates, use_calendar=mode == "full")
    )
    metrics = materialize_to_table(
        _compute_metrics(source.tolerant(), names, dates), "quality-tallies"
    )
    row_counts = (
        _split_metrics_by_table(metrics.where("rule IS NULL"))
        .groupBy(*PARTITION_KEY)
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    partitions = materialize(source.inspect(names, dates, expected, row_counts))
    value_violations = _find_value_violations(
        metrics, names, partitions.where("n_rows > 0").select(*PARTITION_KEY)
    )
    violations = union_shards([quality.check_partitions(partitions), *value_violations])
    findings = materialize(
        quality.drop_inapplicable_findings(
            quality.aggregate_findings(violations), partitions
        )
    )

    summary = quality.summarize_quality(
        _build_targets_df(source, names), partitions, findings
    )
    folder = write_quality_report(findings, summary, reports_folder, mode, names, dates)
    failed = not findings.where(F.col("severity") == quality.FAIL).isEmpty()
    logger.info("the quality report is in %s", folder)
    if failed:
        logger.error("the quality check of %s found failures", ", ".join(names))
    return QualityReport(findings, summary, folder, failed)


def _resolve_check_dates(
    mode: str, date: str | None, start_date: str | None, end_date: str | None
) -> DateRange:
    dates = DateRange.of(date, start_date, end_date)
    if mode not in ("daily", "full"):
        raise ValueError(f"mode must be 'daily' or 'full', not {mode!r}")
    if mode == "daily" and date is None:
        raise ValueError("daily mode takes one date and no range")
    if mode == "full" and (date is not None or not dates.is_closed):
        raise ValueError("full mode takes a start date and an end date")
    return dates


def _build_targets_df(source: TableSource, names: Sequence[str]) -> DataFrame:
    rows = [(name, TARGETS[name].market) for name in names]
    return create_literal_df(source.spark, rows, "table_name string, market string")


def expected_partitions(
    source: TableSource,
    names: Sequence[str],
    dates: DateRange,
    use_calendar: bool = True,
) -> DataFrame:
    """Return the (``table_name``, ``trade_date``) partitions expected to have rows in the date range."""
    calendar = (
        source.calendar(dates) if use_calendar and source.has("trade_cal") else None
    )
    return get_expected_dates(
        source.spark, calendar, {name: TARGETS[name].market for name in names}, dates
    )


def _compute_metrics(
    source: TableSource, names: Sequence[str], dates: DateRange
) -> DataFrame:
    """Compute metrics for the named tables that exist, and for the bars adjusted by any named factor tables."""

    def union_tables(requested: set[str], value_col: str) -> DataFrame:
        available = [name for name in TARGETS if name in requested and source.has(name)]
        schema = (
            f"table_name string, ts_code string, trade_date string, {value_col} double"
        )
        return (
            source.stack(available, dates)
            if available
            else create_literal_df(source.spark, [], schema)
        )

    factors = union_tables(set(names) & set(FACTOR_TABLES), "adj_factor")
    bars = union_tables({TARGETS[name].bars or name for name in names}, "close")
    return quality.aggregate_row_stats(
        bars, factors.withColumn("table_name", bar_table_for_factors())
    )


def bar_table_for_factors() -> Column:
    """Map the factor table in ``table_name`` to the bar table it adjusts."""
    return decode("table_name", {name: TARGETS[name].bars for name in FACTOR_TABLES})


def _factor_table_for_bars() -> Column:
    """Map the bar table in ``table_name`` to its factor table, or null if it has none."""
    return decode("table_name", {TARGETS[name].bars: name for name in FACTOR_TABLES})


def _split_metrics_by_table(metrics: DataFrame) -> DataFrame:
    """Unpivot bar and factor metrics into separate rows, each with its ``table_name`` and ``n_rows``."""
    unpivoted = F.stack(
        F.lit(2), "table_name", "n_bars", _factor_table_for_bars(), "n_factors"
    ).alias("table_name", "n_rows")
    return metrics.select("trade_date", "ts_code", "rule", "example", unpivoted).where(
        "n_rows > 0"
    )


def _find_value_violations(
    metrics: DataFrame, names: Sequence[str], partitions: DataFrame
) -> list[DataFrame]:
    """Return violations of the value rules that apply to the named tables, within the given partitions."""

    def filter_to_partitions(df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(partitions), PARTITION_KEY, "left_semi")

    invalid = metrics.where("rule IS NOT NULL OR n_bars > 1 OR n_factors > 1")
    violations = [
        quality.check_row_stats(filter_to_partitions(_split_metrics_by_table(invalid)))
    ]
    if set(names) & set(FACTOR_TABLES):
        pairs = filter_to_partitions(
            metrics.where("rule IS NULL").withColumn(
                "table_name", _factor_table_for_bars()
            )
        )
        violations += [
            quality.check_factor_jumps(pairs),
            quality.check_factor_coverage(pairs),
            quality.check_return_jumps(pairs, return_limit()),
        ]
    return violations


def find_bar_violations(bars: DataFrame) -> DataFrame:
    """Return row-level and duplicate key violations in daily bars."""
    return quality.check_rows(bars, quality.BAR_RULES).unionByName(
        quality.check_duplicate_keys(bars)
    )


def find_factor_load_violations(factors: DataFrame, bars: DataFrame) -> DataFrame:
    """Return violations in newly loaded factors, checking each date in isolation.

    Coverage counts only bars fetched before the factors. ``bars`` must carry the ``table_name`` of their factor table.
    """
    fetch_times = factors.groupBy(*PARTITION_KEY).agg(
        F.min("fetched_at").alias("factors_at")
    )
    earlier_bars = bars.join(F.broadcast(fetch_times), PARTITION_KEY).where(
        "fetched_at < factors_at"
    )
    coverage_violations = quality.check_factor_coverage(
        quality.align_factors_with_bars(factors, earlier_bars)
    )
    factor_violations = [
        quality.check_rows(factors, [quality.POSITIVE_FACTOR]),
        quality.check_duplicate_keys(factors),
    ]
    return union_shards([*factor_violations, coverage_violations])


def read_bars_for_factors(
    source: TableSource, factor_tables: Sequence[str], dates: DateRange = ALL_DATES
) -> DataFrame:
    """Read the available bars for the given factor tables, with ``table_name`` set to the factor table."""
    bar_to_factor = {
        TARGETS[name].bars: name
        for name in factor_tables
        if source.has(TARGETS[name].bars)
    }
    if not bar_to_factor:
        return create_literal_df(
            source.spark, [], f"table_name string, {table_named('daily_kline').schema}"
        )
    return source.stack(list(bar_to_factor), dates).withColumn(
        "table_name", decode("table_name", bar_to_factor)
    )


def return_limit() -> Column:
    """Map the factor table in ``table_name`` to its maximum plausible adjusted return."""
    return decode(
        "table_name", {name: TARGETS[name].return_limit for name in FACTOR_TABLES}
    )
