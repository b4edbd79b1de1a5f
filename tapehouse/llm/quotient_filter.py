"""Counting quotient filters (Pandey, Bender, Johnson and Patro, 2017) for exact counts of word-id n-grams.

An n-gram's ids are packed into one integer and mixed with an invertible hash. The leading bits of the result identify
a key range, the next bits are the quotient, and all remaining bits are stored as the remainder. Counts are therefore
exact and the ids can be recovered. Filters are bulk-built and immutable, so they have no empty slots. Keys are stored
in order, so filters can be merged as sorted runs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

FILTER_SCHEMA = """n_keys long, occupieds binary, run_ends binary, remainders binary, overflows binary, counted binary,
    counts binary"""

_WORD_BITS = 64

# The odd multipliers of the SplitMix64 finaliser.
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class KeyCounts(NamedTuple):
    """Keys and their counts. ``overflows`` holds the high bits of keys wider than 64 bits."""

    keys: np.ndarray
    overflows: np.ndarray
    counts: np.ndarray

    def only(self, indices: np.ndarray | slice) -> KeyCounts:
        """Return the entries selected by ``indices``."""
        return KeyCounts(*(column[indices] for column in self))

    def summed(self, kind: str | None = None) -> KeyCounts:
        """Sort by key and sum the counts of duplicate keys. Use ``kind="stable"`` to merge presorted runs."""
        ordered = self.only(np.argsort(self.keys, kind=kind))
        same_key = ordered.keys[1:] == ordered.keys[:-1]
        if (same_key & (ordered.overflows[1:] != ordered.overflows[:-1])).any():
            ordered = ordered.only(np.lexsort((ordered.overflows, ordered.keys)))
        is_duplicate = same_key & (ordered.overflows[1:] == ordered.overflows[:-1])
        group_starts = np.flatnonzero(np.r_[True, ~is_duplicate][: len(self.keys)])
        return KeyCounts(
            ordered.keys[group_starts],
            ordered.overflows[group_starts],
            np.add.reduceat(ordered.counts, group_starts),
        )


@dataclass(frozen=True)
class KeySpace:
    """An invertible mapping from n-grams of ``size`` ids, each ``id_bits`` wide, to uniformly distributed keys."""

    size: int
    id_bits: int

    def __post_init__(self) -> None:
        if self.size * self.id_bits > 2 * _WORD_BITS:
            raise ValueError(
                f"{self.size} ids of {self.id_bits} bits do not fit in a key"
            )

    @property
    def bits(self) -> int:
        """The key width in bits, excluding the overflow."""
        return min(self.size * self.id_bits, _WORD_BITS)

    def count(self, columns: Sequence[np.ndarray]) -> KeyCounts:
        """Count n-grams, given one array of ids per n-gram position."""
        keys = overflows = np.zeros(len(columns[0]), np.uint64)
        for ids in columns:
            overflows = overflows << self.id_bits | keys >> (_WORD_BITS - self.id_bits)
            keys = keys << self.id_bits | ids.astype(np.uint64)
        keys = keys + overflows * _MULTIPLIERS[0]
        for multiplier in _MULTIPLIERS:
            keys = self._fold(keys) * multiplier & _mask(self.bits)
        return KeyCounts(keys, overflows, np.ones(len(keys), np.uint64)).summed()

    def ids(self, key_counts: KeyCounts) -> np.ndarray:
        """Decode the keys back to n-grams, returning one row of ids per key."""
        keys = key_counts.keys
        overflows = key_counts.overflows
        columns = []
        for multiplier in reversed(_MULTIPLIERS):
            keys = self._fold(
                keys * pow(multiplier, -1, 1 << _WORD_BITS) & _mask(self.bits)
            )
        keys = keys - overflows * _MULTIPLIERS[0]
        for _ in range(self.size):
            columns.append(keys & _mask(self.id_bits))
            keys = keys >> self.id_bits | overflows << (_WORD_BITS - self.id_bits)
            overflows = overflows >> self.id_bits
        return np.column_stack(columns[::-1]).astype(np.int64)

    def _fold(self, keys: np.ndarray) -> np.ndarray:
        """XOR the upper half of each key into the lower half. This operation is its own inverse."""
        return keys ^ keys >> (self.bits + 1) // 2


class QuotientFilter(NamedTuple):
    """A counting quotient filter for one key range.

    The ``occupieds`` bitmap marks the quotients in use, and ``run_ends`` marks the last slot of each quotient's run.
    Most keys occur once, so only slots marked in ``counted`` store a counter, sized to fit the largest count.
    """

    n_keys: int
    occupieds: bytes
    run_ends: bytes
    remainders: bytes
    overflows: bytes
    counted: bytes
    counts: bytes

    @classmethod
    def of(cls, key_counts: KeyCounts, bits: int) -> QuotientFilter:
        """Build a filter from one or more sorted, distinct keys that differ only in their low ``bits`` bits."""
        remainder_bits = _remainder_bits(bits, len(key_counts.keys))
        quotients = (key_counts.keys & _mask(bits)) >> remainder_bits
        occupieds = np.zeros(1 << (bits - remainder_bits), bool)
        occupieds[quotients] = True
        run_ends = np.append(quotients[1:] != quotients[:-1], True)
        has_counter = key_counts.counts > 1
        return cls(
            len(key_counts.keys),
            np.packbits(occupieds).tobytes(),
            np.packbits(run_ends).tobytes(),
            _pack_integers(key_counts.keys & _mask(remainder_bits)),
            _pack_integers(key_counts.overflows),
            np.packbits(has_counter).tobytes(),
            _pack_integers(key_counts.counts[has_counter]),
        )

    def tally(self, key_range: int, bits: int) -> KeyCounts:
        """Decode the filter to sorted key counts. The k-th run of slots belongs to the k-th occupied quotient."""
        quotients = np.repeat(
            _find_set_bits(self.occupieds),
            np.diff(_find_set_bits(self.run_ends), prepend=-1),
        )
        keys = quotients.astype(np.uint64) << _remainder_bits(
            bits, self.n_keys
        ) | _unpack_integers(self.remainders, self.n_keys)
        counts = np.ones(self.n_keys, np.uint64)
        counter_slots = _find_set_bits(self.counted)
        counts[counter_slots] = _unpack_integers(self.counts, len(counter_slots))
        return KeyCounts(
            keys | key_range << bits,
            _unpack_integers(self.overflows, self.n_keys),
            counts,
        )


def build_range_filters(
    key_counts: KeyCounts, bits: int
) -> Iterator[tuple[int, QuotientFilter]]:
    """Split sorted, aggregated key counts into one filter per non-empty range of ``2 ** bits`` keys."""
    key_ranges = key_counts.keys >> bits
    range_starts = np.flatnonzero(
        np.r_[True, key_ranges[1:] != key_ranges[:-1]][: len(key_ranges)]
    )
    for start, end in pairwise([*range_starts, len(key_ranges)]):
        yield int(key_ranges[start]), QuotientFilter.of(
            key_counts.only(slice(start, end)), bits
        )


def merge_filters(
    filters: Sequence[QuotientFilter], key_range: int, bits: int
) -> KeyCounts:
    """Merge filters for the same key range, summing the counts per key."""
    runs = [quotient_filter.tally(key_range, bits) for quotient_filter in filters]
    return KeyCounts(*map(np.concatenate, zip(*runs, strict=True))).summed("stable")


def _mask(bits: int) -> int:
    return (1 << bits) - 1


def _remainder_bits(bits: int, n_keys: int) -> int:
    return max(bits - n_keys.bit_length(), 0)


def _find_set_bits(bitmap: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool))


def _pack_integers(values: np.ndarray) -> bytes:
    """Pack integers using the smallest byte width that fits the largest value."""
    width = (int(values.max(initial=0)).bit_length() + 7) // 8
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _unpack_integers(packed: bytes, n_values: int) -> np.ndarray:
    padded = np.zeros((n_values, 8), np.uint8)
    if packed:
        padded[:, : len(packed) // n_values] = np.frombuffer(packed, np.uint8).reshape(
            n_values, -1
        )
    return padded.view("<u8").ravel()
