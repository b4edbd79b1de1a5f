"""Bit-sliced Hamming distance search, comparing one fingerprint with 64 others per machine word."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import zip_longest

import numpy as np

from tapehouse.llm.batches import bounded_slices, concat_ranges

BITS = 64
LANES = 64
_PLANES_PER_CHECK = 8
_BLOCKS_PER_BATCH = 1 << 14

_LOW_LANE_MASKS = np.array([(1 << count) - 1 for count in range(LANES + 1)], np.uint64)


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit word into a row of 64 bits, least significant first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose into bit planes: lane ``n`` of ``planes[b, k]`` is bit ``b`` of fingerprint ``64 k + n``."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    return np.packbits(
        np.ascontiguousarray(unpack_bits(padded).T), axis=1, bitorder="little"
    ).view("<u8")


def find_pairs_within_radius(
    fingerprints: np.ndarray, starts: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare each signed fingerprint ``i`` with ``fingerprints[starts[i]:ends[i]]``.

    Yields the indices of pairs with a Hamming distance of at most ``radius``, in batches of bounded size.
    """
    planes = to_bit_planes(fingerprints)
    first_block = starts // LANES
    n_blocks = np.where(ends > starts, (ends - 1) // LANES - first_block + 1, 0)
    for chunk in bounded_slices(n_blocks, _BLOCKS_PER_BATCH):
        query = np.repeat(np.arange(chunk.start, chunk.stop), n_blocks[chunk])
        block = concat_ranges(first_block[chunk], n_blocks[chunk])
        low, high = (
            np.clip(bounds[query] - block * LANES, 0, LANES)
            for bounds in (starts, ends)
        )
        lane_masks = _LOW_LANE_MASKS[high] & ~_LOW_LANE_MASKS[low]
        matched, match_masks = _filter_lanes_within_radius(
            planes, fingerprints[query], block, lane_masks, radius
        )
        hit, lane = np.nonzero(unpack_bits(match_masks))
        yield query[matched][hit], block[matched][hit] * LANES + lane


def _filter_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with its block, and return the indices and lane masks of the comparisons with a match.

    ``counters[k]`` holds bit ``k`` of all 64 distances. The counters are biased to overflow exactly when a distance
    exceeds the radius. Overflow masks out a lane, and blocks with no active lanes are pruned early.
    """
    width = radius.bit_length()
    bias = (1 << width) - 1 - radius
    counters = [
        np.full(len(lane_masks), _LOW_LANE_MASKS[LANES * (bias >> level & 1)])
        for level in range(width)
    ]
    indices = np.arange(len(lane_masks))
    for start_bit in range(0, BITS, _PLANES_PER_CHECK):
        # An arithmetic shift broadcasts one query bit to all lanes.
        differences = [
            planes[bit][blocks]
            ^ (queries << (BITS - 1 - bit) >> (BITS - 1)).view(np.uint64)
            for bit in range(start_bit, start_bit + _PLANES_PER_CHECK)
        ]
        for overflow in _carry_save_add(counters, differences):
            lane_masks = lane_masks & ~overflow
        active = np.flatnonzero(lane_masks)
        indices, queries, blocks, lane_masks = (
            indices[active],
            queries[active],
            blocks[active],
            lane_masks[active],
        )
        counters = [counter[active] for counter in counters]
        if not len(active):
            break
    return indices, lane_masks


def _carry_save_add(
    counters: list[np.ndarray], addends: list[np.ndarray]
) -> list[np.ndarray]:
    """Add one-bit addends to ``counters`` in place with a carry-save adder tree, and return the overflow carries."""
    for level, counter in enumerate(counters):
        carries = []
        for left, right in zip_longest(
            addends[::2], addends[1::2], fillvalue=np.uint64(0)
        ):
            partial_sum = counter ^ left
            carries.append((counter & left) | (partial_sum & right))
            counter = partial_sum ^ right
        counters[level], addends = counter, carries
    return addends
