"""Landing directories: delivered Parquet files, read as a streaming source."""

from __future__ import annotations

import math
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import batched, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapehouse.sources import files

_QUERY_ID_PROPERTY = "sql.streaming.queryId"
_BACKLOG_FILES = 8


@dataclass(frozen=True)
class Landing:
    """A landing ``folder`` for deliveries, and the ``checkpoint`` location of the stream that reads it.

    By default a stream processes the available files and stops, which suits a scheduled run. A ``trigger``
    such as ``{"processingTime": "1 minute"}`` keeps it running. With ``max_bytes``, a backlog is processed
    oldest first, in micro-batches of whole files that stay within that size unless a single file exceeds it.
    """

    folder: str
    checkpoint: str
    trigger: Mapping[str, object] = field(
        default_factory=lambda: {"availableNow": True}
    )
    max_bytes: int | None = None

    def require_whole_drops(self, stream_name: str) -> None:
        """Reject ``max_bytes`` for an order-dependent stream, since the files within one drop are unordered."""
        if self.max_bytes is not None:
            raise ValueError(
                f"{stream_name} must be taken in whole drops, so their batches cannot be bounded by size"
            )

    def drop(self, df: DataFrame) -> None:
        """Write rows to the landing directory. They are staged under a hidden name, so they appear atomically."""
        dir_name = f"drop-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.folder}/_{dir_name}")
        files.publish_atomically(
            df.sparkSession, f"{self.folder}/_{dir_name}", f"{self.folder}/{dir_name}"
        )

    def start(
        self,
        spark: SparkSession,
        schema: str,
        batch_handler: Callable[[DataFrame, str], None],
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> StreamingQuery:
        """Start from the checkpoint, apply any ``transform``, and pass each micro-batch to ``batch_handler``.

        ``batch_handler`` also receives an ID that is unique to the batch and stable across replays.
        """

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_handler(
                batch_df,
                f"{spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)}-{batch_id}",
            )

        read_options = (
            {} if self.max_bytes is None else {"maxBytesPerTrigger": self.max_bytes}
        )
        stream_df = (
            spark.readStream.schema(schema)
            .options(**read_options)
            .parquet(self.folder, recursiveFileLookup=True)
        )
        writer = (
            transform(stream_df) if transform else stream_df
        ).writeStream.foreachBatch(handle_batch)
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**self.trigger)
            .start()
        )


def replay(
    history_df: DataFrame,
    order_col: Column,
    landing: Landing,
    start_query: Callable[[], StreamingQuery],
    n_intervals: int = 2,
) -> None:
    """Replay historical deliveries through a stream, to backfill its tables or to test it.

    The history is split into ``n_intervals`` equal ranges of the integer ``order_col``, so rows with the
    same value land together. After each interval lands, the stream is started and run to completion.
    """
    min_value, max_value = history_df.agg(
        F.coalesce(F.min(order_col), F.lit(0)), F.coalesce(F.max(order_col), F.lit(0))
    ).first()
    boundaries = [
        min_value + (max_value + 1 - min_value) * i // n_intervals
        for i in range(n_intervals + 1)
    ]
    for interval_start, next_start in pairwise(boundaries):
        landing.drop(
            history_df.where(order_col.between(interval_start, next_start - 1))
        )
        start_query().awaitTermination()


def replay_backlog(
    history_df: DataFrame,
    order_cols: Sequence[Column | str],
    landing: Landing,
    start_query: Callable[[Landing], StreamingQuery],
) -> None:
    """Simulate a backlog by landing the history as files sorted by ``order_cols``. A delivery may span files.

    The stream runs after each half of the files lands, with micro-batches limited to a third of the history.
    """
    spark = history_df.sparkSession
    staging_dir = f"{landing.folder}/_backlog-{uuid.uuid4().hex}"
    n_files = max(_BACKLOG_FILES, spark.sparkContext.defaultParallelism)
    history_df.repartitionByRange(n_files, *order_cols).sortWithinPartitions(
        *order_cols
    ).write.parquet(staging_dir)
    rate_limited_landing = replace(
        landing, max_bytes=files.get_size_bytes(spark, staging_dir) // 3 + 1
    )
    paths = sorted(files.matches(spark, f"{staging_dir}/part-*"))
    for file_group in batched(
        enumerate(paths, time.time_ns() // 1_000_000 - len(paths)),
        math.ceil(len(paths) / 2),
    ):
        for mtime_ms, path in file_group:
            files.set_modification_time(spark, path, mtime_ms)
            files.publish_atomically(
                spark, path, f"{landing.folder}/{path.rpartition('/')[2]}"
            )
        start_query(rate_limited_landing).awaitTermination()


def arrival_time_seconds() -> Column:
    """Return ``fetched_at`` as epoch seconds, for replaying deliveries in arrival order."""
    return F.expr("(fetched_at - TIMESTAMP_NTZ '1970-01-01') DIV INTERVAL 1 SECOND")
