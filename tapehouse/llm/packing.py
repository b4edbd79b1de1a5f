"""Pack documents into training sequences in order, choosing cuts that minimize padding and truncation cost."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.batches import (
    Columns,
    to_binary_array,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    small_batches,
)
from tapehouse.llm.frames import row_key, sanitize_text
from tapehouse.llm.sampling import hash_fraction
from tapehouse.llm.subwords import Encoder, Vocabulary
from tapehouse.session import add_library_to_worker_path, materialize_to_table

# Shard boundaries are estimated from about _KEYS_PER_SHARD sampled keys per shard, so the driver collects at most
# about half a million keys.
MAX_SHARDS = 32_768
_KEYS_PER_SHARD = 16

_SEQUENCES_PER_SHARD = 1 << 40


@dataclass(frozen=True)
class PackingRules:
    """Sequence length and cut penalties, measured in padding tokens. Cuts at document boundaries have no penalty.

    A span with no sentence boundary that exceeds ``max_sentence`` tokens (or the sequence length) may also be cut
    every ``forced_step`` tokens. Each task packs about ``shard_bytes`` of text and buffers about ``block_tokens``.
    """

    length: int = 2048
    end_id: int = 1
    sentence_cut_penalty: int = 16
    forced_cut_penalty: int = 64
    max_sentence: int = 128
    forced_step: int = 16
    shard_bytes: int = 8 << 20
    block_tokens: int = 4 << 20

    def __post_init__(self) -> None:
        if (
            min(
                self.length,
                self.max_sentence,
                self.forced_step,
                self.shard_bytes,
                self.block_tokens,
            )
            < 1
        ):
            raise ValueError("lengths and sizes must be positive")


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, rules: PackingRules = PackingRules()
) -> DataFrame:
    """Concatenate documents in ``doc_id`` order, each followed by ``end_id``, and split them into sequences.

    Returns one row per document segment in a sequence: ``doc_id``; ``start``, the token offset in the document;
    ``length``; ``doc_tokens``; ``sequence_id``; ``offset`` in the sequence; and ``ids`` as little-endian 32-bit
    integers. Sequence ids increase in document order but are not consecutive. Padding is left to the consumer.

    Cuts are optimal within each block of millions of tokens; only the cut at the end of a block is forced. The result
    is independent of input order and partitioning.

    Null or empty text yields only ``end_id``. Long texts span as many sequences as needed, with no tokens dropped.
    Null ids sort first, ties are broken by text hash, and duplicate rows are packed once per occurrence. Empty input
    gives empty output. Other columns are ignored.
    """
    keyed_df = docs.select(row_key().alias("key"), sanitize_text().alias("text"))
    boundaries = _compute_shard_boundaries(keyed_df, rules.shard_bytes)
    sharded_df = keyed_df.withColumn(
        "shard", _shard_id(keyed_df, boundaries)
    ).repartitionById(len(boundaries) + 1, F.col("shard"))

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard, shard_batches in groupby(
            batches, lambda batch: batch["shard"][0].as_py()
        ):
            encoder = vocabulary.encoder()
            next_sequence_id = shard * _SEQUENCES_PER_SHARD
            for doc_ids, documents in _blocks(shard_batches, encoder, rules):
                segments = _pack_block(
                    doc_ids, documents, encoder, rules, next_sequence_id
                )
                next_sequence_id = int(segments["sequence_id"][-1]) + 1
                yield segments

    id_type = keyed_df.schema["key"].dataType["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return map_batches(
        sharded_df.sortWithinPartitions("key").select("shard", "key.doc_id", "text"),
        pack_shard,
        schema,
    )


def find_min_cost_cuts(
    positions: Sequence[int], penalties: Sequence[int], length: int
) -> list[int]:
    """Select the ``positions`` that minimize padding plus cut penalties, always including the first and last.

    Total padding is ``length`` per sequence minus the token count, which is constant. The optimal path to a position
    therefore extends the lowest-cost position at most ``length`` before it. A monotonic queue tracks this sliding
    window minimum, so the search runs in linear time. Ties go to the later position.
    """
    predecessors = [0] * len(positions)
    queue = deque([(0, positions[0], 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position - length:
            queue.popleft()
        min_cost, _, predecessors[index] = queue[0]
        cost = min_cost + length + penalties[index]
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, index))

    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


def find_split_candidates(
    doc_offsets: np.ndarray, sentence_ends: np.ndarray, rules: PackingRules
) -> tuple[list, list]:
    """Return the sorted positions where a sequence may end and the penalty for cutting at each."""
    boundaries = np.union1d(doc_offsets, sentence_ends)
    gaps = np.diff(boundaries)
    step = min(rules.forced_step, rules.length)
    n_forced_cuts = np.where(
        gaps > min(rules.max_sentence, rules.length), (gaps - 1) // step, 0
    )
    step_indices = concat_ranges(0, n_forced_cuts + 1)
    positions = np.r_[
        np.repeat(boundaries[:-1], n_forced_cuts + 1) + step * step_indices,
        boundaries[-1],
    ]
    penalties = np.r_[
        np.where(
            step_indices > 0, rules.forced_cut_penalty, rules.sentence_cut_penalty
        ),
        0,
    ]
    penalties[np.searchsorted(positions, doc_offsets)] = 0
    return positions.tolist(), penalties.tolist()


def _blocks(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, rules: PackingRules
) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Yield blocks of whole documents as (document ids, token arrays), flushing once ``block_tokens`` is reached."""
    doc_ids, documents, buffered_tokens = [], [], 0
    for batch in small_batches(batches):
        ids, offsets = encoder.encode(batch["text"])
        for doc_id, tokens in zip(
            batch["doc_id"].to_pylist(), np.split(ids, offsets[1:-1]), strict=True
        ):
            doc_ids.append(doc_id)
            documents.append(tokens)
            buffered_tokens += len(tokens) + 1
            if buffered_tokens >= rules.block_tokens:
                yield doc_ids, documents
                doc_ids, documents, buffered_tokens = [], [], 0
    if documents:
        yield doc_ids, documents


def _pack_block(
    doc_ids: list,
    documents: list[np.ndarray],
    encoder: Encoder,
    rules: PackingRules,
    first_sequence_id: int,
) -> Columns:
    text_tokens = np.concatenate(documents)
    text_ends = lengths_to_offsets([len(tokens) for tokens in documents])[1:]
    doc_offsets = np.r_[0, text_ends + np.arange(1, len(documents) + 1)]
    sentence_ends = encoder.sentence_ends(text_tokens)
    sentence_ends += np.searchsorted(text_ends, sentence_ends, "right")
    cuts = np.array(
        find_min_cost_cuts(
            *find_split_candidates(doc_offsets, sentence_ends, rules), rules.length
        )
    )

    segment_offsets = np.union1d(doc_offsets, cuts)
    starts = segment_offsets[:-1]
    doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    sequence_indices = np.searchsorted(cuts, starts, "right") - 1
    return {
        "doc_id": [doc_ids[index] for index in doc_indices],
        "start": starts - doc_offsets[doc_indices],
        "length": np.diff(segment_offsets),
        "doc_tokens": np.diff(doc_offsets)[doc_indices],
        "sequence_id": first_sequence_id + sequence_indices,
        "offset": starts - cuts[sequence_indices],
        "ids": to_binary_array(
            np.insert(text_tokens, text_ends, rules.end_id), segment_offsets
        ),
    }


def _sort_key(doc_id: object, text_hash: int) -> tuple:
    return (False, 0, text_hash) if doc_id is None else (True, doc_id, text_hash)


def _compute_shard_boundaries(keyed_df: DataFrame, shard_bytes: int) -> list[tuple]:
    """Return boundary keys that range-partition the documents into shards of roughly equal size.

    Spark's range partitioning weights rows equally and resamples on every run. Here keys are sampled by hash, with
    probability proportional to text size, so the same documents always produce the same shards.
    """
    sizes_df = materialize_to_table(
        keyed_df.select("key", (F.octet_length("text") + 1).alias("size")),
        "document-sizes",
    )
    total_bytes = sizes_df.agg(F.sum("size")).first()[0] or 1
    n_shards = min(math.ceil(total_bytes / shard_bytes), MAX_SHARDS)
    sampled_df = sizes_df.where(
        hash_fraction("key") * total_bytes
        < F.col("size") * float(n_shards * _KEYS_PER_SHARD)
    )
    keys = sorted(
        _sort_key(*row) for row in sampled_df.select("key.*").distinct().collect()
    )
    return (
        sorted({keys[len(keys) * shard // n_shards] for shard in range(1, n_shards)})
        if keys
        else []
    )


def _shard_id(keyed_df: DataFrame, boundaries: list[tuple]) -> Column:
    add_library_to_worker_path(keyed_df.sparkSession)

    def lookup_shard_ids(doc_ids: pa.Array, text_hashes: pa.Array) -> pa.Array:
        keys = map(_sort_key, doc_ids.to_pylist(), text_hashes.to_pylist())
        return pa.array([bisect_right(boundaries, key) for key in keys], pa.int32())

    return F.arrow_udf(lookup_shard_ids, "int")("key.doc_id", "key.text_hash")
