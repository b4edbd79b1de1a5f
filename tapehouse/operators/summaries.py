"""Summary statistics for profiling a table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.logic import decode
from tapehouse.operators.arrivals import keep_first_arrivals

# Display labels for status codes: limit up, limit down, normal; full-day suspension, temporary suspension.
LIMIT_STATUS_LABELS = {1: "涨停", -1: "跌停", 0: "正常"}
SUSPEND_TYPE_LABELS = {"S": "全天停牌", "R": "临时停牌"}


def count_by_category(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows per combination of ``keys`` as ``n_rows``, excluding rows with a null key."""
    return df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count("*").alias("n_rows"))


def count_by_label(
    df: DataFrame, column: str, labels: Mapping[object, str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per ``label`` of a status column as ``n_rows``, excluding null and unmapped codes."""
    return count_by_category(
        df.withColumn("label", decode(column, labels)), [*by, "label"]
    )


def approx_cap_cutoffs(
    valuation: DataFrame, percentiles: Sequence[int] = (2, 5, 20)
) -> DataFrame:
    """Compute approximate daily market cap percentiles, with a rank error of at most 0.01% of the day's stocks.

    Uses one mergeable sketch per day to avoid the sort that exact ranks require.
    """
    cutoffs = F.percentile_approx(
        "total_mv", [percentile / 100 for percentile in percentiles], 10_000
    )
    return (
        keep_first_arrivals(valuation, "total_mv")
        .where("total_mv IS NOT NULL")
        .groupBy("trade_date")
        .agg(
            F.count("*").alias("n_stocks"),
            F.map_from_arrays(F.lit(list(percentiles)), cutoffs).alias("cutoffs"),
        )
        .select(
            "trade_date", "n_stocks", F.explode("cutoffs").alias("percent", "cutoff")
        )
        .select("trade_date", F.col("percent").cast("bigint"), "n_stocks", "cutoff")
    )
