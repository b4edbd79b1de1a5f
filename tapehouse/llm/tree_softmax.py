"""Hierarchical softmax over a Huffman tree of the vocabulary (Morin and Bengio, 2005).

Each node has its own weights and receives the same hidden state, so every decision on the path depends on context.
A symbol's exact probability needs a few dozen logits instead of one per vocabulary entry. Logits are base 2.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

from tapehouse.llm.batches import lengths_to_offsets, concat_ranges

# Clipping logits prevents overflow at a fraction of the cost of subtracting each short row's maximum.
_LOGIT_LIMIT = 60.0

# Probability of the unused branches that pad the deepest node, far below the precision of the other probabilities.
_SPARE_SHARE = 2.0**-40

# Each node's decisions are packed into blocks of this size so that one batched matmul covers all nodes.
_BLOCK_SIZE = 16


@dataclass(frozen=True)
class Tree:
    """A Huffman tree, indexed with the symbols (leaves) first and then the internal nodes.

    Branch ``node * arity + child`` connects an internal node to one of its children. ``above`` holds the incoming
    branch of each symbol and node (-1 for the root); ``depths`` holds each symbol's path length; ``shares`` has one
    row per internal node with each child's fraction of that node's count.
    """

    above: np.ndarray
    depths: np.ndarray
    shares: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, arity: int) -> Tree:
        """Build the Huffman tree that minimizes expected path length for these counts. Ties are broken by symbol id."""
        n_symbols = len(counts)
        n_nodes = max(-(-(n_symbols - 1) // (arity - 1)), 1)
        n_padding = n_nodes * (arity - 1) + 1 - n_symbols
        heap = sorted(zip(counts.tolist(), range(n_symbols), strict=True))
        parent_branches = np.full(n_symbols + n_nodes, -1)
        shares = np.zeros((n_nodes, arity))
        for node in range(n_nodes):
            child_counts, children = np.array(
                [
                    heapq.heappop(heap)
                    for _ in range(arity if node else arity - n_padding)
                ]
            ).T
            parent_branches[children.astype(int)] = node * arity + np.arange(
                len(children)
            )
            shares[node, : len(children)] = child_counts / child_counts.sum()
            heapq.heappush(heap, (child_counts.sum(), n_symbols + node))

        depths = np.zeros(len(parent_branches), np.int8)
        for child in reversed(range(len(parent_branches) - 1)):
            depths[child] = depths[n_symbols + parent_branches[child] // arity] + 1
        return cls(
            parent_branches, depths[:n_symbols], np.maximum(shares, _SPARE_SHARE)
        )

    def initial_weights(self, hidden_size: int) -> np.ndarray:
        """Return weights that yield the unigram distribution for any hidden state, whose last (bias) unit must be 1."""
        weights = np.zeros(
            (len(self.shares), hidden_size, self.shares.shape[1]), np.float32
        )
        weights[:, -1] = np.log2(self.shares)
        return weights

    def paths(self, symbols: np.ndarray) -> list[np.ndarray]:
        """Return the branches from ``symbols`` up to the root, one array per step, omitting paths already completed."""
        steps, branches = [], self.above.take(symbols)
        while len(branches):
            steps.append(branches)
            branches = self.above.take(
                len(self.depths) + branches // self.shares.shape[1]
            )
            branches = branches[branches >= 0]
        return steps


class PathDecisions:
    """Forward pass along the paths to ``targets`` for the rows of ``hidden`` selected by ``mask``.

    ``mask`` must select at least one row.
    """

    def __init__(
        self,
        tree: Tree,
        weights: np.ndarray,
        hidden: np.ndarray,
        targets: np.ndarray,
        mask: np.ndarray,
    ):
        n_nodes, hidden_size, arity = weights.shape
        rows = np.flatnonzero(mask)
        # Sort by descending target depth so that each step toward the root applies to a prefix of the rows.
        self._rows = rows.take(
            np.argsort(-tree.depths.take(targets.take(rows)), kind="stable")
        )
        steps = tree.paths(targets.take(self._rows))
        self._step_ends = np.cumsum([len(step) for step in steps])
        self._row_of_choice = np.concatenate(
            [self._rows[: len(step)] for step in steps]
        )
        self._n_rows = len(hidden)

        branches = np.concatenate(steps)
        nodes = branches // arity
        visit_counts = np.bincount(nodes)
        self._nodes = np.flatnonzero(visit_counts)
        block_counts = -(-visit_counts[self._nodes] // _BLOCK_SIZE)
        self._first_blocks = lengths_to_offsets(block_counts)
        node_order = nodes.astype(np.min_scalar_type(n_nodes)).argsort(kind="stable")
        self._slots = np.empty_like(node_order)
        self._slots[node_order] = concat_ranges(
            self._first_blocks[:-1] * _BLOCK_SIZE, visit_counts[self._nodes]
        )
        self._cells = (self._slots - nodes) * arity + branches

        slot_to_row = np.zeros(self._first_blocks[-1] * _BLOCK_SIZE, np.intp)
        slot_to_row[self._slots] = self._row_of_choice
        self._states = hidden.take(slot_to_row, axis=0).reshape(
            -1, _BLOCK_SIZE, hidden_size
        )
        self._weights = weights.take(self._nodes.repeat(block_counts), axis=0)
        self._odds = exponentiate(self._states @ self._weights)
        self._totals = row_sums(self._odds).take(self._slots)

    def log10_probabilities(self) -> np.ndarray:
        """Return the log10 probability of each row's target, or 0 for masked-out rows."""
        return np.bincount(
            self._row_of_choice,
            np.log10(self._odds.take(self._cells) / self._totals),
            self._n_rows,
        )

    def gradient(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the visited nodes and the loss gradients with respect to their weights and to ``hidden``.

        The loss is the total negative log-likelihood in bits. This overwrites the forward-pass buffer in place, so the
        instance cannot be reused afterwards.
        """
        d_logits = self._odds
        scale = np.zeros((*d_logits.shape[:2], 1), d_logits.dtype)
        scale.ravel()[self._slots] = 1 / self._totals
        d_logits *= scale
        d_logits.ravel()[self._cells] -= 1

        d_blocks = self._states.mT @ d_logits
        block_offsets = self._first_blocks
        d_weights = d_blocks.take(block_offsets[:-1], axis=0)
        for node in np.flatnonzero(np.diff(block_offsets) > 1).tolist():
            np.add.reduce(
                d_blocks[block_offsets[node] : block_offsets[node + 1]],
                out=d_weights[node],
            )

        d_slots = (d_logits @ transpose_contiguous(self._weights)).reshape(
            scale.size, -1
        )
        d_rows, *d_ancestors = np.split(
            d_slots.take(self._slots, axis=0), self._step_ends[:-1]
        )
        for d_step in d_ancestors:
            d_rows[: len(d_step)] += d_step
        d_hidden = np.zeros((self._n_rows, d_rows.shape[1]), d_rows.dtype)
        d_hidden[self._rows] = d_rows
        return self._nodes, d_weights, d_hidden


def exponentiate(logits: np.ndarray) -> np.ndarray:
    """Compute ``2 ** logits`` in place, clipping extreme logits first."""
    if max(logits.max(), -logits.min()) > _LOGIT_LIMIT:
        np.clip(logits, -_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits)
    return np.exp2(logits, out=logits)


def transpose_contiguous(matrices: np.ndarray) -> np.ndarray:
    """Return a contiguous transpose. Small matmuls run several times faster on a copy than on a transposed view."""
    return np.ascontiguousarray(matrices.mT)


def row_sums(rows: np.ndarray) -> np.ndarray:
    """Sum over the last axis, keeping that dimension. On short rows a matmul with ones is much faster than ``sum``."""
    length = rows.shape[-1]
    return (rows.reshape(-1, length) @ np.ones(length, rows.dtype)).reshape(
        *rows.shape[:-1], 1
    )
