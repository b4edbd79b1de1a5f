"""Exact ranks and cutoffs for daily cross-sections that are too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tapehouse.functions.logic import null_to_false
from tapehouse.functions.text import quote_identifier
from tapehouse.session import materialize

# Maximum number of rows to sort in a single task.
MAX_ROWS_PER_SORT = 1_000_000

_BINS_PER_DOUBLING = 16


def flag_smallest(
    df: DataFrame,
    value_col: str,
    fractions: Mapping[str, float],
    max_rows_per_sort: int = MAX_ROWS_PER_SORT,
) -> DataFrame:
    """Add a flag column per entry of ``fractions``, marking each day's ``floor(fraction * n)`` smallest rows.

    ``n`` is the number of rows in a ``trade_date`` with a non-null ``value_col``. Ties are broken by
    ascending ``ts_code``. ``df`` is read three times, so it should be materialized.

    Avoids a full shuffle or sort: a daily histogram locates the bin containing each cutoff,
    only those bins are ranked, and the cutoffs (one row per day) are broadcast-joined back.
    """
    has_value = F.col(value_col).isNotNull()
    binned = df.where(has_value).select(
        "trade_date", _log_bin(F.col(value_col)).alias("bin"), value_col, "ts_code"
    )
    bin_metrics = Observation()
    cutoff_bins = materialize(
        _find_cutoff_bins(binned, fractions).observe(
            bin_metrics, F.max("size").alias("largest")
        )
    )
    candidates = binned.join(F.broadcast(cutoff_bins), ["trade_date", "bin"])

    group = ["trade_date", "flag"]
    order_by = [value_col, "ts_code"]
    if (bin_metrics.get["largest"] or 0) <= max_rows_per_sort:
        # Repartition by day so the ranking and the cutoff aggregation share one shuffle.
        by_day = candidates.repartition("trade_date")
        ranked = by_day.withColumn(
            "rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
        )
    else:
        ranked = rank_large_groups(candidates, group, order_by)

    sort_key = F.struct(*order_by)
    cutoff_exprs = [
        F.max(F.when(F.col("flag") == flag, sort_key)).alias(flag) for flag in fractions
    ]
    cutoffs = materialize(
        ranked.where("rank = place").groupBy("trade_date").agg(*cutoff_exprs)
    )
    flags = {
        flag: has_value & null_to_false(sort_key <= F.col(flag)) for flag in fractions
    }
    return df.join(F.broadcast(cutoffs), "trade_date", "left").withColumns(flags)


def _log_bin(value: Column) -> Column:
    """Return a monotonically non-decreasing logarithmic bin index. Doubles span about 33,000 bins."""
    return F.floor(F.signum(value) * F.log2(F.abs(value) + 1) * _BINS_PER_DOUBLING)


def _find_cutoff_bins(binned: DataFrame, fractions: Mapping[str, float]) -> DataFrame:
    """Return the cutoff row's ``bin``, bin ``size`` and rank within the bin (``place``) per day and ``flag``."""
    running_window = Window.partitionBy("trade_date").orderBy("bin")
    day_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        binned.groupBy("trade_date", "bin")
        .agg(F.count("*").alias("size"))
        .withColumns(
            {
                "through": F.sum("size").over(running_window),
                "total": F.sum("size").over(day_window),
            }
        )
        .select(
            "*",
            F.explode(
                F.map_from_arrays(
                    F.lit(list(fractions)), F.lit(list(fractions.values()))
                )
            ),
        )
        .selectExpr(
            "trade_date",
            "bin",
            "size",
            "key AS flag",
            "floor(total * value) - (through - size) AS place",
        )
        .where("place BETWEEN 1 AND size")
    )


def rank_large_groups(
    df: DataFrame, group: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add a ``rank`` by ``order_by`` within each group. Groups can be any size, but their number must be bounded.

    Range partitioning splits each group, including runs of tied values, into even slices. A row's rank
    is its position in its slice plus the sizes of the group's preceding slices. Partition boundaries
    are sampled, so the data is checkpointed before counting.
    """
    partitioned = materialize(
        df.repartitionByRange(*group, *order_by)
        .sortWithinPartitions(*group, *order_by)
        .withColumns(
            {
                "slice": F.spark_partition_id(),
                "position": F.monotonically_increasing_id(),
            }
        )
    )
    cumulative_size = F.sum("slice_size").over(
        Window.partitionBy(*group).orderBy("slice")
    )
    # Safe to broadcast: at most one row per group plus one per partition.
    offsets = (
        partitioned.groupBy(*group, "slice")
        .agg(F.count("*").alias("slice_size"), F.max("position").alias("last_position"))
        .select(
            *group, "slice", (cumulative_size - F.col("last_position")).alias("shift")
        )
    )
    with_offsets = partitioned.join(F.broadcast(offsets), [*group, "slice"])
    return with_offsets.selectExpr(
        *map(quote_identifier, df.columns), "position + shift AS rank"
    )
