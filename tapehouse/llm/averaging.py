"""Data-parallel training: each task trains a replica of the weights on its partition, and Spark averages them."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tapehouse.llm.batches import Columns, to_binary_array, map_batches

# Weights are averaged in blocks of this size so that no single task receives every replica in full.
_BLOCK_SIZE = 1024


def train_and_average_weights(
    df: DataFrame,
    weights: np.ndarray,
    train_fn: Callable[[np.ndarray, Iterator[pa.RecordBatch]], int],
) -> np.ndarray:
    """Train a copy of the float32 ``weights`` on each partition and return the weighted average.

    ``train_fn`` updates its copy in place and returns its example count, which weights that copy in the average. If no
    partition has examples, the weights are unchanged. A retried task starts from the same weights, so no update is
    applied twice.
    """
    broadcast_weights = df.sparkSession.sparkContext.broadcast(weights)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        local_weights = broadcast_weights.value.copy()
        if n_examples := train_fn(local_weights, batches):
            blocks = to_binary_array(
                local_weights,
                np.r_[0 : len(local_weights) : _BLOCK_SIZE, len(local_weights)],
            )
            yield {
                "block": np.arange(len(blocks)),
                "examples": np.full(len(blocks), n_examples),
                "weights": blocks,
            }

    replicas = map_batches(
        df, train_partition, "block long, examples long, weights binary"
    )
    averaged = weights.copy()
    for block, mean in map_batches(
        replicas.repartition("block"), _block_means, "block long, mean binary"
    ).collect():
        averaged[block * _BLOCK_SIZE : (block + 1) * _BLOCK_SIZE] = np.frombuffer(
            mean, np.float32
        )
    broadcast_weights.destroy()
    return averaged


def _block_means(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    weighted_sums = defaultdict(float)
    example_counts = Counter()
    for batch in batches:
        for row in batch.to_pylist():
            weighted_sums[row["block"]] += (
                np.frombuffer(row["weights"], np.float32).astype(np.float64)
                * row["examples"]
            )
            example_counts[row["block"]] += row["examples"]
    means = [
        (total / example_counts[block]).astype(np.float32).tobytes()
        for block, total in weighted_sums.items()
    ]
    yield {"block": list(weighted_sums), "mean": means}
