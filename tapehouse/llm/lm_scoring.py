"""Score documents with a causal self-attention language model trained on the corpus's subword ids.

The network predicts each subword from the preceding tokens and trains on every token of every training document.
Corpus counts are used only to build the hierarchical softmax tree and initialize the model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.attention import Architecture, AttentionNetwork, ContextWindows
from tapehouse.llm.averaging import train_and_average_weights
from tapehouse.llm.batches import (
    LONG_SLICE_BYTES,
    Columns,
    annotate,
    to_binary_array,
    flatten_bytes,
    map_batches,
    small_batches,
)
from tapehouse.llm.sampling import hash_fraction
from tapehouse.llm.subwords import Vocabulary
from tapehouse.llm.tree_softmax import Tree

# One epoch in four phases, each given as (cumulative fraction of documents, learning rate multiplier). Model replicas
# are averaged after each phase; the short early phases let them converge on a common starting point.
SCHEDULE = ((0.02, 1.0), (0.12, 1.0), (0.45, 1.0), (1.0, 0.7))

_TOKENS_PER_STEP = 3840
_TOKENS_PER_TRAINER = 4 << 20


@dataclass(frozen=True)
class SymbolTable:
    """The model vocabulary: one symbol per subword seen in training, plus end-of-text and unseen-subword symbols."""

    of_id: np.ndarray
    tree: Tree
    n_unseen: int

    END = 0
    UNSEEN = 1

    @classmethod
    def from_counts(cls, counts: np.ndarray, documents: int, arity: int) -> SymbolTable:
        """Assign symbol ids and build the softmax tree from counts with add-one smoothing."""
        is_seen = counts > 0
        n_unseen = len(counts) - int(is_seen.sum())
        smoothed = np.r_[documents + 1, min(n_unseen, 1), counts[is_seen] + 1]
        id_to_symbol = np.where(is_seen, cls.UNSEEN + np.cumsum(is_seen), cls.UNSEEN)
        return cls(
            id_to_symbol.astype(id_type(len(smoothed))),
            Tree.from_counts(smoothed, arity),
            n_unseen,
        )

    def targets(self, ids: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return a batch's target symbols, with ``END`` appended to each document, and the document offsets."""
        subwords, offsets = _unpack_ids(ids, len(self.of_id))
        return np.insert(
            self.of_id.take(subwords), offsets[1:], self.END
        ), offsets + np.arange(len(offsets))


@dataclass(frozen=True)
class AttentionModel:
    """A trained model. Its size depends on the tokenizer's vocabulary, not on the corpus."""

    shape: Architecture
    symbols: SymbolTable
    weights: np.ndarray

    def log10_probabilities(self, ids: pa.BinaryArray) -> np.ndarray:
        """Return the log10 probability of each document, including its end-of-text symbol."""
        network = AttentionNetwork(self.shape, self.symbols.tree, self.weights)
        symbols, offsets = self.symbols.targets(ids)
        windows = ContextWindows(offsets, self.shape.context, self.shape.stride)
        inputs, targets, mask = _build_examples(symbols, windows)
        scores = [
            network.log10_probabilities(inputs[s], targets[s], mask[s]).sum(axis=1)
            for s in _minibatch_slices(inputs)
        ]
        unseen_counts = np.diff(
            np.flatnonzero(symbols == SymbolTable.UNSEEN).searchsorted(offsets)
        )
        return np.bincount(
            windows.document, np.concatenate(scores)
        ) - unseen_counts * math.log10(self.symbols.n_unseen or 1)


def id_type(vocabulary_size: int) -> np.dtype:
    """Return the smallest little-endian dtype that can hold every vocabulary id."""
    return np.min_scalar_type(vocabulary_size - 1).newbyteorder("<")


def with_subword_ids(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add an ``ids`` column with each full text's subword ids, packed as :func:`id_type`. Null text yields no ids.

    Training and scoring read the result several times, so materialize it.
    """

    def encode(texts: pa.StringArray) -> Columns:
        ids, offsets = vocabulary.encoder().encode(texts)
        return {"ids": to_binary_array(ids.astype(id_type(vocabulary.size)), offsets)}

    return annotate(docs, encode, "ids binary", slice_bytes=LONG_SLICE_BYTES)


def train_attention_model(
    encoded_df: DataFrame,
    vocabulary_size: int,
    architecture: Architecture = Architecture(),
    schedule: Sequence[tuple[float, float]] = SCHEDULE,
    spread_by: Sequence[str] = ("doc_id",),
) -> AttentionModel:
    """Train on ``ids`` for one epoch, running Adagrad in each task and averaging the weights between phases.

    Duplicate rows are trained on once per occurrence. Empty input still yields a valid probability distribution.
    Rows are hash-partitioned across trainers, whose number depends on the token count, so input partitioning does
    not affect the weights. The ``spread_by`` columns salt the hash so duplicate texts do not all go to one trainer.
    """
    encoded_df = encoded_df.select(
        _ids_or_empty().alias("ids"),
        F.xxhash64(_ids_or_empty(), *spread_by).alias("turn"),
    )
    counts, n_documents = _count_subwords(encoded_df, vocabulary_size)
    symbol_table = SymbolTable.from_counts(counts, n_documents, architecture.arity)
    model = AttentionModel(
        architecture,
        symbol_table,
        AttentionNetwork(architecture, symbol_table.tree).weights,
    )
    row_fraction = hash_fraction("turn")
    phase_start = 0.0
    for phase_end, lr_scale in schedule:
        n_trainers = max(
            math.ceil((phase_end - phase_start) * counts.sum() / _TOKENS_PER_TRAINER), 1
        )
        trainer_id = F.pmod("turn", F.lit(n_trainers)).cast("int")
        phase_df = encoded_df.where(
            (row_fraction >= phase_start) & (row_fraction < phase_end)
        ).repartitionById(n_trainers, trainer_id)
        model = _train_phase(model, phase_df.sortWithinPartitions("turn"), lr_scale)
        phase_start = phase_end
    return model


def score_documents(encoded_df: DataFrame, model: AttentionModel) -> DataFrame:
    """Add ``score``, the log10 probability of a row's ``ids``, and ``n_subwords``. Both include the end-of-text symbol.

    Null or empty text is scored on that symbol alone. Long texts use overlapping windows, with each token scored once.
    Subwords unseen in training share a small probability. Identical texts get the same score regardless of document
    id. Returns one row per input row, so empty input gives empty output. Existing columns with these names are replaced.
    """
    broadcast_model = encoded_df.sparkSession.sparkContext.broadcast(model)

    def score_batch(ids: pa.BinaryArray) -> Columns:
        _, offsets = _unpack_ids(ids, len(broadcast_model.value.symbols.of_id))
        return {
            "score": broadcast_model.value.log10_probabilities(ids),
            "n_subwords": np.diff(offsets) + 1,
        }

    return annotate(
        encoded_df, score_batch, "score double, n_subwords long", _ids_or_empty()
    )


def _ids_or_empty() -> Column:
    return F.coalesce("ids", F.lit(b""))


def _unpack_ids(
    ids: pa.BinaryArray, vocabulary_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's subword ids as a flat array, along with the document offsets."""
    (data, byte_offsets), dtype = flatten_bytes(ids), id_type(vocabulary_size)
    return data.view(dtype), byte_offsets // dtype.itemsize


def _build_examples(
    symbols: np.ndarray, windows: ContextWindows
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's inputs, targets and loss mask. The end symbol also serves as a document's start token."""
    return windows.cut(np.roll(symbols, 1)), windows.cut(symbols), windows.counted()


def _minibatch_slices(windows: np.ndarray) -> Iterator[slice]:
    batch_size = max(_TOKENS_PER_STEP // windows.shape[1], 1)
    return (
        slice(start, start + batch_size) for start in range(0, len(windows), batch_size)
    )


def _count_subwords(
    encoded_df: DataFrame, vocabulary_size: int
) -> tuple[np.ndarray, int]:
    """Return the frequency of each subword id and the document count, which is aggregated under one extra id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(vocabulary_size + 1, np.int64)
        for batch in small_batches(batches, "ids"):
            counts[:-1] += np.bincount(
                _unpack_ids(batch["ids"], vocabulary_size)[0], minlength=vocabulary_size
            )
            counts[-1] += len(batch)
        yield {"id": np.flatnonzero(counts), "count": counts[counts > 0]}

    totals = np.zeros(vocabulary_size + 1, np.int64)
    for subword_id, total in (
        map_batches(encoded_df, count_partition, "id long, count long")
        .groupBy("id")
        .sum("count")
        .collect()
    ):
        totals[subword_id] = total
    return totals[:-1], int(totals[-1])


def _train_phase(
    model: AttentionModel, encoded_df: DataFrame, lr_scale: float
) -> AttentionModel:
    architecture = model.shape
    symbol_table = model.symbols

    def train_partition(weights: np.ndarray, batches: Iterator[pa.RecordBatch]) -> int:
        network = AttentionNetwork(architecture, symbol_table.tree, weights)
        rng = np.random.default_rng(0)
        n_tokens = 0
        for batch in small_batches(batches, "ids"):
            symbols, offsets = symbol_table.targets(batch["ids"])
            windows = ContextWindows(
                offsets, architecture.context, stride=architecture.context
            )
            order = rng.permutation(len(windows))
            inputs, targets, mask = (
                rows.take(order, axis=0) for rows in _build_examples(symbols, windows)
            )
            for minibatch in _minibatch_slices(inputs):
                network.learn(
                    inputs[minibatch], targets[minibatch], mask[minibatch], lr_scale
                )
            n_tokens += len(symbols)
        return n_tokens

    return replace(
        model,
        weights=train_and_average_weights(encoded_df, model.weights, train_partition),
    )
