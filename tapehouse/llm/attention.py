"""A small causal self-attention language model in numpy: context windows, forward pass, gradients and optimiser."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tapehouse.llm.batches import concat_ranges
from tapehouse.llm.tree_softmax import (
    PathDecisions,
    Tree,
    exponentiate,
    row_sums,
    transpose_contiguous,
)

# Knuth's multiplicative hash constant for 32-bit integers.
_HASH_MULTIPLIER = np.uint32(2654435761)

# Per-layer learning rates, and the initial Adagrad accumulator value, which limits each row's first updates.
_LEARNING_RATES = {
    "token": 0.3,
    "pair": 0.3,
    "position": 0.1,
    "query": 0.3,
    "value": 0.1,
    "output": 0.5,
}
_ADAGRAD_INITIAL_ACCUMULATOR = 1.0


@dataclass(frozen=True)
class Architecture:
    """Model dimensions. Scoring windows hold ``context`` tokens and start ``stride`` apart, so they overlap.

    Token bigrams are hashed into ``2 ** pair_bits`` embeddings. ``arity`` is the output tree's branching factor.
    """

    width: int = 16
    context: int = 16
    stride: int = 12
    pair_bits: int = 16
    arity: int = 16

    def __post_init__(self) -> None:
        if not 1 <= self.stride <= self.context:
            raise ValueError(
                "the stride must be positive and no longer than the context"
            )
        if min(self.width, self.arity) < 2 or not 1 <= self.pair_bits <= 32:
            raise ValueError(
                "width and arity must be at least 2, and pair_bits from 1 to 32"
            )


class ContextWindows:
    """Sliding context windows over concatenated documents delimited by ``offsets``.

    A document's first window scores all its positions. Each later window advances by ``stride`` and scores only the
    positions the previous one did not cover, so every token is scored exactly once. Positions past the end of a
    document are masked out, and causal attention prevents scored positions from attending to them.
    """

    def __init__(self, offsets: np.ndarray, context: int, stride: int):
        lengths = np.diff(offsets)
        windows_per_doc = 1 + -(-np.maximum(lengths - context, 0) // stride)
        window_offsets = concat_ranges(0, windows_per_doc) * stride
        self.document = np.repeat(np.arange(len(lengths)), windows_per_doc)
        self._context = context
        self._start = offsets[self.document] + window_offsets
        self._first = np.where(window_offsets > 0, context - stride, 0)
        self._end = lengths[self.document] - window_offsets

    def __len__(self) -> int:
        return len(self._start)

    def cut(self, tokens: np.ndarray) -> np.ndarray:
        """Return one row of tokens per window."""
        return sliding_window_view(np.pad(tokens, (0, self._context)), self._context)[
            self._start
        ]

    def counted(self) -> np.ndarray:
        """Return the loss mask, which marks the scored positions of each window."""
        positions = np.arange(self._context)
        return (positions >= self._first[:, None]) & (positions < self._end[:, None])


class _AttentionActivations(NamedTuple):
    """Forward-pass activations of the attention layer at every position in a batch of windows."""

    pairs: np.ndarray
    embedded: np.ndarray
    queries: np.ndarray
    keys: np.ndarray
    attention: np.ndarray
    attended: np.ndarray
    hidden: np.ndarray


class SparseGradient(NamedTuple):
    """A layer's sparse gradient: the distinct indices of its non-zero ``rows`` and their ``values``."""

    rows: np.ndarray
    values: np.ndarray


class AttentionNetwork:
    """Embeddings, one masked self-attention layer with a residual connection, and a hierarchical softmax output.

    Each input is the sum of a token embedding, a position embedding and a hashed bigram embedding of the token and its
    predecessor in the window (Roy et al., 2022), so a narrow network need not use attention to learn spelling. With a
    single head, only the product of the query and key projections matters, so they are fused into one matrix. The last
    hidden unit is fixed at 1 to provide the output bias. Inputs are batches of windows.

    Training uses row-wise Adagrad (Duchi et al., 2011), so a step updates only the rows used by its batch. The layers
    and Adagrad accumulators are views into the flat ``weights`` array, which is what tasks exchange.
    """

    def __init__(
        self,
        architecture: Architecture,
        tree: Tree,
        weights: np.ndarray | None = None,
        seed: int = 0,
    ):
        shapes = {
            "token": (len(tree.depths), architecture.width),
            "pair": (1 << architecture.pair_bits, architecture.width),
            "position": (architecture.context, architecture.width),
            "query": (architecture.width, architecture.width),
            "value": (architecture.width, architecture.width),
            "output": (len(tree.shares), architecture.width, architecture.arity),
        }
        ends = np.cumsum(
            [
                *map(math.prod, shapes.values()),
                *(n_rows for n_rows, *_ in shapes.values()),
            ]
        )
        self.weights = np.zeros(ends[-1], np.float32) if weights is None else weights
        views = iter(np.split(self.weights, ends[:-1]))
        self.layers = {
            name: next(views).reshape(shape) for name, shape in shapes.items()
        }
        self._squares = {name: next(views) for name in shapes}
        self._tree = tree
        self._pair_bits = architecture.pair_bits
        self._causal = np.tri(architecture.context, dtype=self.weights.dtype)
        # Without scaling, attention saturates on its initial pattern before the other layers provide a useful signal.
        self._query_scale = 1 / architecture.width
        if weights is None:
            self._initialise(architecture.width, seed)

    def log10_probabilities(
        self, inputs: np.ndarray, targets: np.ndarray, loss_mask: np.ndarray
    ) -> np.ndarray:
        """Return each target's log10 probability given the inputs up to its position; 0 outside ``loss_mask``."""
        return (
            self._choose(self._attend(inputs), targets, loss_mask)
            .log10_probabilities()
            .reshape(inputs.shape)
        )

    def learn(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        loss_mask: np.ndarray,
        lr_scale: float = 1.0,
    ) -> None:
        """Apply one Adagrad update for the batch, with the learning rates multiplied by ``lr_scale``."""
        for name, (rows, values) in self.gradient(inputs, targets, loss_mask).items():
            layer = self.layers[name]
            accumulator = self._squares[name]
            grads = values.reshape(len(rows), -1)
            accumulator[rows] = total = (
                accumulator.take(rows)
                + np.einsum("ij,ij->i", grads, grads) / grads.shape[1]
            )
            grads *= (-lr_scale * _LEARNING_RATES[name] / np.sqrt(total))[:, None]
            values += layer.take(rows, axis=0)
            layer[rows] = values

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, loss_mask: np.ndarray
    ) -> dict[str, SparseGradient]:
        """Return each layer's gradient of the cross-entropy loss, in bits, summed over the ``loss_mask`` positions."""
        activations = self._attend(inputs)
        batch_shape = activations.embedded.shape
        flat_shape = activations.hidden.shape
        nodes, d_output, d_residual = self._choose(
            activations, targets, loss_mask
        ).gradient()
        d_residual *= 1 - np.square(activations.hidden, out=activations.hidden)

        d_value = activations.attended.T @ d_residual
        d_attended = (d_residual @ transpose_contiguous(self.layers["value"])).reshape(
            batch_shape
        )
        d_scores = d_attended @ activations.keys
        d_scores -= row_sums(d_scores * activations.attention)
        d_scores *= activations.attention
        d_scores *= math.log(2)
        d_queries = (d_scores @ activations.embedded).reshape(flat_shape)
        d_query = (
            activations.embedded.reshape(flat_shape).T @ d_queries * self._query_scale
        )

        d_residual += d_queries @ transpose_contiguous(
            self.layers["query"] * self._query_scale
        )
        d_embedded = d_residual.reshape(batch_shape)
        d_embedded += activations.attention.mT @ d_attended
        d_embedded += d_scores.mT @ activations.queries
        dense_grads = {
            "position": d_embedded.sum(axis=0),
            "query": d_query,
            "value": d_value,
        }
        grad_columns = transpose_contiguous(d_residual)
        return {
            "token": _sum_gradients_by_row(inputs.ravel(), grad_columns),
            "pair": _sum_gradients_by_row(activations.pairs.ravel(), grad_columns),
            **{
                name: SparseGradient(np.arange(len(values)), values)
                for name, values in dense_grads.items()
            },
            "output": SparseGradient(nodes, d_output),
        }

    def _attend(self, inputs: np.ndarray) -> _AttentionActivations:
        pairs = inputs.astype(np.uint32)
        pairs[:, 1:] += (pairs[:, :-1] + 1) << 16
        pairs *= _HASH_MULTIPLIER
        pairs = (pairs >> (32 - self._pair_bits)).astype(
            np.min_scalar_type(len(self.layers["pair"]) - 1)
        )
        embedded = self.layers["token"].take(inputs, axis=0)
        embedded += self.layers["pair"].take(pairs, axis=0)
        embedded += self.layers["position"]
        flat_shape = (inputs.size, -1)
        queries = (
            embedded.reshape(flat_shape) @ (self.layers["query"] * self._query_scale)
        ).reshape(embedded.shape)
        keys = transpose_contiguous(embedded)

        attention = exponentiate(queries @ keys)
        attention *= self._causal
        attention *= 1 / row_sums(attention)
        attended = (attention @ embedded).reshape(flat_shape)
        hidden = attended @ self.layers["value"]
        hidden += embedded.reshape(flat_shape)
        np.tanh(hidden, out=hidden)
        hidden[:, -1] = 1
        return _AttentionActivations(
            pairs, embedded, queries, keys, attention, attended, hidden
        )

    def _choose(
        self,
        activations: _AttentionActivations,
        targets: np.ndarray,
        loss_mask: np.ndarray,
    ) -> PathDecisions:
        return PathDecisions(
            self._tree,
            self.layers["output"],
            activations.hidden,
            targets.ravel(),
            loss_mask.ravel(),
        )

    def _initialise(self, width: int, seed: int) -> None:
        """Initialise the weights so the model predicts unigram frequencies and unseen bigrams contribute nothing."""
        rng = np.random.default_rng(seed)
        for name in ("token", "position", "query", "value"):
            self.layers[name][:] = rng.normal(0, 0.2, self.layers[name].shape)
        self.layers["output"][:] = self._tree.initial_weights(width)
        for accumulator in self._squares.values():
            accumulator[:] = _ADAGRAD_INITIAL_ACCUMULATOR


def _sum_gradients_by_row(rows: np.ndarray, grad_columns: np.ndarray) -> SparseGradient:
    """Sum gradients by embedding row. Each array in ``grad_columns`` has one entry per input position."""
    order = rows.argsort(kind="stable")
    sorted_rows = rows.take(order)
    is_group_start = np.concatenate([[True], sorted_rows[1:] != sorted_rows[:-1]])
    group_ids = np.empty_like(order)
    group_ids[order] = np.cumsum(is_group_start) - 1
    unique_rows = sorted_rows[is_group_start].astype(np.intp)
    sums = np.zeros((len(grad_columns), len(unique_rows)), grad_columns.dtype)
    for total, column in zip(sums, grad_columns, strict=True):
        np.add.at(total, group_ids, column)
    return SparseGradient(unique_rows, transpose_contiguous(sums))
