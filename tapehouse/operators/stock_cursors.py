"""Per-stock cursors that track contiguous financial history and determine what to fetch next.

Each fetch window is modeled as a step: a cursor that has reached day ``needs`` advances to day ``gives``.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.catalog.financial import HISTORY_START
from tapehouse.functions.dates import format_day, parse_day
from tapehouse.session import add_library_to_worker_path

# Sentinel day number for a cursor that has never advanced.
_NO_CURSOR = -(1 << 62)

# Sequence numbers are unique, so a block spanning 2^16 of them holds at most that many responses.
_BLOCK_BITS = 16
_ROWS_PER_BATCH = 10_000


def advance_stock_cursors(cursors: DataFrame | None, accepted: DataFrame) -> DataFrame:
    """Return each stock's ``last_date``, the end of its contiguous history after the ``accepted`` responses.

    Windows are applied in arrival order. A window advances the cursor if it begins at the start of history or at most
    one day after the cursor. This is a sequential fold and a single stock can have very many responses, so it runs in
    two stages: each block of responses is compacted to a few equivalent steps, which are then compacted across blocks.
    """

    def to_epoch_day(column: str) -> Column:
        return F.unix_date(parse_day(column)).cast("bigint")

    required_day = F.when(F.col("win_start") <= HISTORY_START, _NO_CURSOR).otherwise(
        to_epoch_day("win_start") - 1
    )
    windows = accepted.select(
        "ts_code",
        F.shiftright("seq", _BLOCK_BITS),
        "seq",
        required_day,
        to_epoch_day("win_end"),
    )
    steps = _compact_steps(windows).select(
        "ts_code", F.lit(0).cast("bigint"), "block", "needs", "gives"
    )
    if cursors is not None:
        sentinel = F.lit(_NO_CURSOR)
        cursor_day = F.coalesce(to_epoch_day("last_date"), sentinel)
        steps = steps.union(
            cursors.select("ts_code", F.lit(0), sentinel, sentinel, cursor_day)
        )
    last_day = F.date_from_unix_date(
        F.nullif(F.col("gives"), F.lit(_NO_CURSOR)).cast("int")
    )
    steps_from_start = _compact_steps(steps).where(F.col("needs") == _NO_CURSOR)
    return steps_from_start.select("ts_code", format_day(last_day).alias("last_date"))


def _compact_steps(steps: DataFrame) -> DataFrame:
    """Reduce the ordered steps of each stock and block to a minimal equivalent set.

    A block's output steps share one ``turn`` in the next stage. Applying them in descending ``needs`` order prevents
    chaining, so they have the same effect as the original block. Rows are streamed, and a task holds at most one step
    per calendar day.
    """
    output_cols = ["ts_code", "block", "needs", "gives"]

    def compact_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        groups = groupby(rows, itemgetter(0, 1))
        compacted = (
            (*key, *step)
            for key, group in groups
            for step in compose_steps(row[2:] for row in group)
        )
        for chunk in batched(compacted, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_arrays(
                list(zip(*chunk, strict=True)), output_cols
            )

    add_library_to_worker_path(steps.sparkSession)
    partitioned = (
        steps.toDF("ts_code", "block", "turn", "needs", "gives")
        .dropna()
        .repartition("ts_code", "block")
    )
    ordered = drop_noop_steps(partitioned).sortWithinPartitions(
        "ts_code", "block", "turn", F.desc("needs")
    )
    return ordered.select(*output_cols).mapInArrow(
        compact_partition, "ts_code string, block bigint, needs bigint, gives bigint"
    )


def drop_noop_steps(steps: DataFrame) -> DataFrame:
    """Drop steps that clearly cannot advance a cursor, so refetches and retries never reach the Python workers.

    A step is a no-op if it ends within an earlier step of its block that requires no cursor, or if its range is
    contained in that of the previous step. The first step of a block is always kept.
    """
    window = Window.partitionBy("ts_code", "block").orderBy("turn", F.desc("needs"))
    required_day = F.col("needs")
    target_day = F.col("gives")
    covered_until = F.max(F.when(required_day == _NO_CURSOR, target_day)).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_previous = (required_day >= F.lag(required_day).over(window)) & (
        target_day <= F.lag(target_day).over(window)
    )
    return (
        steps.withColumn("is_idle", (target_day <= covered_until) | is_within_previous)
        .where("is_idle IS NOT TRUE")
        .drop("is_idle")
    )


def compose_steps(steps: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Compose ``(required_day, target_day)`` steps into an equivalent list in which both values increase.

    Applying only the last step that a cursor qualifies for has the same effect as applying every input step in order.
    """
    required_days = [_NO_CURSOR]
    target_days = [_NO_CURSOR]
    for required_day, target_day in steps:
        if required_day <= target_day:
            lo = bisect_left(target_days, required_day)
            hi = bisect_right(target_days, target_day)
            required_day = (
                min(required_day, required_days[lo]) if lo < hi else required_day
            )
            if hi == len(required_days) or required_day < required_days[hi]:
                required_days[lo:hi], target_days[lo:hi] = [required_day], [target_day]
    return list(zip(required_days, target_days, strict=True))


def get_refresh_windows(stocks: DataFrame, cursors: DataFrame, end: str) -> DataFrame:
    """Return the next fetch window for each out-of-date stock. Stocks without a cursor start at ``HISTORY_START``."""
    next_start = F.coalesce(
        format_day(F.date_add(parse_day("last_date"), 1)), F.lit(HISTORY_START)
    )
    return (
        stocks.select("ts_code")
        .join(cursors, "ts_code", "left")
        .where(F.col("last_date").isNull() | (F.col("last_date") < end))
        .select(
            "ts_code",
            "last_date",
            next_start.alias("next_start"),
            F.lit(end).alias("next_end"),
        )
    )
