"""Build suffix arrays over token ids and find repeated n-grams by comparing adjacent suffixes."""

from __future__ import annotations

import numpy as np


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order, using prefix doubling (Larsson and Sadakane, 2007).

    A suffix's rank is the position of the first suffix it is still tied with. Each pass doubles the compared prefix
    length and sorts only the tied suffixes. In natural-language text, few ties remain after two passes.
    """
    n_tokens = len(tokens)
    suffix_array = np.arange(n_tokens)
    rank = np.zeros(n_tokens + 1, np.int64)
    tied_indices = np.arange(n_tokens)
    keys = tokens
    prefix_length = 1
    while len(tied_indices):
        sort_order = np.argsort(keys)
        starts = suffix_array[tied_indices[sort_order]]
        keys = keys[sort_order]
        is_group_start = np.r_[True, keys[1:] != keys[:-1]]
        suffix_array[tied_indices] = starts
        rank[starts] = 1 + np.maximum.accumulate(tied_indices * is_group_start)

        is_tied = ~(is_group_start & np.r_[is_group_start[1:], True])
        tied_indices = tied_indices[is_tied]
        starts = starts[is_tied]
        keys = (
            rank[starts] * (n_tokens + 1)
            + rank[np.minimum(starts + prefix_length, n_tokens)]
        )
        prefix_length *= 2
    return suffix_array


def count_ngram_owners(
    tokens: np.ndarray, owner_ids: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one start position for each distinct n-gram, and the number of distinct owners that contain it.

    ``owner_ids`` gives each token's owner and must be sorted ascending. N-grams never cross owner boundaries. Suffixes
    that start with the same n-gram are adjacent in the suffix array. Longer repeats appear as overlapping n-grams.
    """
    suffixes = build_suffix_array(tokens)
    suffixes = suffixes[suffixes + ngram_size <= len(tokens)]
    suffixes = suffixes[owner_ids[suffixes] == owner_ids[suffixes + ngram_size - 1]]
    if not len(suffixes):
        return suffixes, suffixes

    matches = np.arange(1, len(suffixes))
    for offset in reversed(range(ngram_size)):
        matches = matches[
            tokens[suffixes[matches] + offset] == tokens[suffixes[matches - 1] + offset]
        ]
    is_group_start = np.ones(len(suffixes), bool)
    is_group_start[matches] = False
    return suffixes[is_group_start], count_owners(
        np.cumsum(is_group_start) - 1, owner_ids[suffixes], int(is_group_start.sum())
    )


def count_owners(
    group_ids: np.ndarray, owner_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    """Count the distinct owners in each group."""
    stride = int(owner_ids.max(initial=0)) + 1
    pair_keys = np.sort(group_ids * stride + owner_ids)
    return np.bincount(
        pair_keys[np.diff(pair_keys, prepend=-1) > 0] // stride, minlength=n_groups
    )
