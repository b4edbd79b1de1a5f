"""Minimal acyclic acceptors and their composition with a single-edit transducer, vectorised over arrays of states."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tapehouse.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)

FINAL_STATE = 0

# A code point takes 21 bits, so it can be packed into one integer with a state id.
_LABEL_BITS = 21
_LABEL_MASK = (1 << _LABEL_BITS) - 1


@dataclass(frozen=True)
class Acceptor:
    """A minimal deterministic automaton: no two states accept the same set of suffixes.

    The arcs of state ``s`` span ``first_arc[s]:first_arc[s + 1]``, sorted by label. For each arc, ``skips`` counts the
    words reachable through earlier arcs of the same state, so its sum along a path is the index of that path's word.
    """

    first_arc: np.ndarray
    keys: np.ndarray
    targets: np.ndarray
    skips: np.ndarray

    def arcs_from(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all outgoing arcs of ``states``, and the index in ``states`` of each arc's source."""
        degrees = self.first_arc[states + 1] - self.first_arc[states]
        return concat_ranges(self.first_arc[states], degrees), np.repeat(
            np.arange(len(states)), degrees
        )

    def arcs_labelled(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`arcs_from`, but return only each state's arc with the given label, if any."""
        lookup_keys = states << _LABEL_BITS | labels
        arcs = np.minimum(np.searchsorted(self.keys, lookup_keys), len(self.keys) - 1)
        indices = np.flatnonzero(self.keys[arcs] == lookup_keys)
        return arcs[indices], indices

    def labels(self, arcs: np.ndarray) -> np.ndarray:
        """Return the code point that labels each arc."""
        return self.keys[arcs] & _LABEL_MASK


def build_minimal_acceptor(
    symbols: np.ndarray, lengths: np.ndarray, is_set_start: np.ndarray
) -> tuple[Acceptor, np.ndarray]:
    """Build one acceptor for several word sets and return it with the initial state of each set.

    ``symbols`` holds the concatenated words, and ``is_set_start`` marks the first word of each set. Words in a set must
    be sorted, distinct and of equal, non-zero length. The trie is minimised bottom-up (Revuz, 1992): at each height,
    nodes with identical arcs are merged into one state.
    """
    starts = lengths_to_offsets(lengths)[:-1]
    prefix_lengths = np.where(
        is_set_start, -1, _common_prefix_lengths(symbols, lengths)
    )
    word_states = np.full(len(lengths), FINAL_STATE)
    levels = []
    n_states = 1
    suffix_counts = np.ones(1, np.int64)

    # Each word represents the highest trie node that it is the first to pass through.
    words = np.arange(len(lengths))
    depths = lengths - 1
    while len(words):
        node_starts = np.flatnonzero(prefix_lengths[words] < depths)
        arcs = word_states[words] << _LABEL_BITS | symbols[starts[words] + depths]
        nodes = to_binary_array(arcs, np.r_[node_starts, len(arcs)]).dictionary_encode()
        words = words[node_starts]
        depths = depths[node_starts]
        word_states[words] = n_states + nodes.indices.to_numpy()
        words = words[depths > 0]
        depths = depths[depths > 0] - 1

        content, byte_offsets = flatten_bytes(nodes.dictionary)
        arcs, offsets = content.view(np.int64), byte_offsets // arcs.itemsize
        word_offsets = lengths_to_offsets(
            suffix_counts[(arcs >> _LABEL_BITS) - (n_states - len(suffix_counts))]
        )
        degrees = np.diff(offsets)
        levels.append(
            (
                degrees,
                arcs,
                word_offsets[:-1] - np.repeat(word_offsets[offsets[:-1]], degrees),
            )
        )
        n_states = n_states + len(degrees)
        suffix_counts = np.diff(word_offsets[offsets])

    degrees, arcs, skips = map(np.concatenate, zip(*levels, strict=True))
    keys = (
        np.repeat(np.arange(1, n_states), degrees) << _LABEL_BITS | arcs & _LABEL_MASK
    )
    return (
        Acceptor(
            np.r_[0, lengths_to_offsets(degrees)], keys, arcs >> _LABEL_BITS, skips
        ),
        word_states[is_set_start],
    )


def _common_prefix_lengths(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each word's common prefix length with the previous word. Valid only where their lengths are equal."""
    word_lengths = np.repeat(lengths, lengths)
    differs = symbols != symbols[np.arange(len(symbols)) - word_lengths]
    return np.minimum.reduceat(
        np.where(differs, concat_ranges(0, lengths), word_lengths),
        lengths_to_offsets(lengths)[:-1],
    )


class Tape(NamedTuple):
    """A batch of paths through an acceptor: the current state and lowest reachable word index of each."""

    states: np.ndarray
    words: np.ndarray

    def only(self, indices: np.ndarray) -> Tape:
        """Select the paths at ``indices``, which may contain repeats."""
        return Tape(self.states[indices], self.words[indices])

    def along(self, acceptor: Acceptor, arcs: np.ndarray, indices: np.ndarray) -> Tape:
        """Select the paths at ``indices`` and advance each along its arc."""
        return Tape(acceptor.targets[arcs], self.words[indices] + acceptor.skips[arcs])


Transition = Callable[[Acceptor, Tape, Tape], tuple[Tape, Tape]]


def copy(acceptor: Acceptor, read: Tape, written: Tape) -> tuple[Tape, Tape]:
    """Apply the transducer's identity arcs ``a:a``."""
    in_arcs, indices = acceptor.arcs_from(read.states)
    out_arcs, matched = acceptor.arcs_labelled(
        written.states[indices], acceptor.labels(in_arcs)
    )
    return read.along(acceptor, in_arcs[matched], indices[matched]), written.along(
        acceptor, out_arcs, indices[matched]
    )


def replace(acceptor: Acceptor, read: Tape, written: Tape) -> tuple[Tape, Tape]:
    """Apply the substitution arcs ``a:b`` with ``a < b``; those with ``a > b`` would give the same pairs reversed."""
    return _diverge(acceptor, read, written, np.less)[:2]


def insert(acceptor: Acceptor, read: Tape, written: Tape) -> tuple[Tape, Tape]:
    """Apply the insertion arcs ``a:ba``, which are deletions in reverse.

    Requiring ``a != b`` avoids matching a doubled letter twice.
    """
    read, written, labels = _diverge(acceptor, read, written, np.not_equal)
    out_arcs, matched = acceptor.arcs_labelled(written.states, labels)
    return read.only(matched), written.along(acceptor, out_arcs, matched)


def _diverge(
    acceptor: Acceptor, read: Tape, written: Tape, predicate: np.ufunc
) -> tuple[Tape, Tape, np.ndarray]:
    in_arcs, indices = acceptor.arcs_from(read.states)
    out_arcs, in_arc_indices = acceptor.arcs_from(written.states[indices])
    is_allowed = predicate(
        acceptor.labels(in_arcs)[in_arc_indices], acceptor.labels(out_arcs)
    )
    out_arcs = out_arcs[is_allowed]
    in_arc_indices = in_arc_indices[is_allowed]
    in_arcs = in_arcs[in_arc_indices]
    indices = indices[in_arc_indices]
    return (
        read.along(acceptor, in_arcs, indices),
        written.along(acceptor, out_arcs, indices),
        acceptor.labels(in_arcs),
    )


def accepted_pairs(
    acceptor: Acceptor, edit: Transition, read: Tape, written: Tape
) -> Iterator[np.ndarray]:
    """Yield the word index pairs accepted by the acceptor-transducer-acceptor composition from these initial states.

    The transducer has two states, both with identity arcs. ``edit`` leads from the first to the second, which is final.
    The product automaton is expanded lazily, one symbol at a time, so only reachable states are built.
    """
    unedited = read, written
    edited = read.only(slice(0)), written.only(slice(0))
    while len(unedited[0].states) or len(edited[0].states):
        successors = zip(
            copy(acceptor, *edited), edit(acceptor, *unedited), strict=True
        )
        edited = [Tape(*np.concatenate(tapes, axis=1)) for tapes in successors]
        unedited = copy(acceptor, *unedited)
        is_accepted = (edited[0].states == FINAL_STATE) & (
            edited[1].states == FINAL_STATE
        )
        yield np.stack([tape.words[is_accepted] for tape in edited])
