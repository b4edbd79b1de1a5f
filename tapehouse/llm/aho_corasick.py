"""An Aho-Corasick automaton over word IDs, stored in three flat arrays and vectorized across chunks of a text."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tapehouse.llm.batches import lengths_to_offsets

ROOT = 0

_LANE_WORDS = 128


class Automaton:
    """Multi-pattern matcher whose patterns are the slices of ``words`` given by ``starts`` and ``lengths``.

    States are numbered by depth, then by parent and word, so one sorted array of (parent, word) keys encodes the whole
    goto function and each state takes 13 bytes. ``final_states`` holds the accepting state of each pattern.
    """

    def __init__(self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self._n_words = int(words.max(initial=0)) + 1
        self.final_states = np.full(len(starts), ROOT)
        levels = [np.array([-1])]
        for depth in range(lengths.max(initial=0)):
            active = np.flatnonzero(lengths > depth)
            arcs = (
                self.final_states[active] * self._n_words
                + words[starts[active] + depth]
            )
            arcs, arc_indices = np.unique(arcs, return_inverse=True)
            self.final_states[active] = sum(map(len, levels)) + arc_indices
            levels.append(arcs)
        self._arcs = np.concatenate(levels)
        self._first_of_depth = lengths_to_offsets(list(map(len, levels)))
        del levels

        self._failure = np.full(len(self._arcs), ROOT, np.int32)
        self._has_output = np.zeros(len(self._arcs), bool)
        self._has_output[self.final_states] = True
        for start, end in pairwise(self._first_of_depth[2:]):
            parents, last_words = np.divmod(self._arcs[start:end], self._n_words)
            self._failure[start:end] = self._step(self._failure[parents], last_words)
            self._has_output[start:end] |= self._has_output[self._failure[start:end]]

    def depths(self, states: np.ndarray) -> np.ndarray:
        """Return the trie depth of each state, in words."""
        return np.searchsorted(self._first_of_depth, states, "right") - 1

    def outputs(self, text: np.ndarray) -> np.ndarray:
        """Return a two-row array pairing each match's end position with the failure-path states down to that match.

        Negative IDs mark words that occur in no pattern. A state depends only on as many preceding words as the
        longest pattern has, so the text is split into lanes that overlap by that length and advance in lockstep.
        """
        overlap = len(self._first_of_depth) - 2
        padded = np.pad(text, (overlap, _LANE_WORDS), constant_values=-1)
        lanes = sliding_window_view(padded, overlap + _LANE_WORDS)[::_LANE_WORDS]
        state_history = [np.full(len(lanes), ROOT)]
        for words in np.ascontiguousarray(lanes.T):
            state_history.append(self._step(state_history[-1], words))
        states = np.column_stack(state_history[overlap + 1 :]).ravel()

        matches = [np.empty((2, 0), np.int64)]
        positions = np.arange(len(states))
        while (has_output := self._has_output[states]).any():
            matches.append(np.stack([positions[has_output], states[has_output]]))
            positions = positions[has_output]
            states = self._failure[states[has_output]]
        return np.hstack(matches)

    def _step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance each state by one word, following failure links until an arc matches or the root has no match."""
        next_states = np.full(len(states), ROOT)
        active = np.flatnonzero(words >= 0)
        states = states[active]
        while len(active):
            arc_keys = states.astype(np.int64) * self._n_words + words[active]
            children = np.searchsorted(self._arcs, arc_keys, "right") - 1
            has_arc = self._arcs[children] == arc_keys
            next_states[active[has_arc]] = children[has_arc]
            needs_fallback = ~has_arc & (states != ROOT)
            active = active[needs_fallback]
            states = self._failure[states[needs_fallback]]
        return next_states
