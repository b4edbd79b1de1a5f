"""Tokenization and character n-gram hashing for batches of texts. Each distinct word is processed once per batch."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapehouse.llm.batches import flatten_bytes, lengths_to_offsets, concat_ranges

SparseVector = tuple[np.ndarray, np.ndarray]

_DITTO = "\t" * 3

# 2 ** 64 divided by the golden ratio, the standard multiplier for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedBatch:
    """A batch of texts tokenized on ASCII whitespace.

    ``vocabulary`` holds the distinct words. For each token, in order, ``index`` is its vocabulary index and
    ``owner`` is the index of its source text.
    """

    def __init__(self, texts: pa.StringArray):
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.not_equal(tokens, "")
        encoded = tokens.filter(is_word).dictionary_encode()
        self.n_texts = len(texts)
        self.vocabulary = encoded.dictionary
        self.index = encoded.indices.to_numpy().astype(np.intp)
        self.owner = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()

    def mark_repeats(self) -> None:
        """Replace consecutive repeats of a word with a sentinel token that cannot collide with a real word."""
        repeat_positions = 1 + np.flatnonzero(
            (self.index[1:] == self.index[:-1]) & (self.owner[1:] == self.owner[:-1])
        )
        self.index[repeat_positions] = len(self.vocabulary)
        self.vocabulary = pa.concat_arrays(
            [self.vocabulary, pa.array([_DITTO], self.vocabulary.type)]
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.bincount(self.owner, minlength=self.n_texts)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, given per vocabulary entry, over the tokens of each text."""
        return np.bincount(self.owner, values[self.index], self.n_texts).astype(
            np.float64, copy=False
        )


@dataclass(frozen=True)
class NgramHashing:
    """Feature hashing of each word and its character n-grams into ``2 ** bits`` buckets.

    Averaging features cannot detect consecutive repeats of an arbitrary word. With ``mark_repeats``, all such
    repeats map to a single sentinel token that a model can learn.
    """

    shortest: int
    longest: int
    bits: int
    mark_repeats: bool = False

    @property
    def buckets(self) -> int:
        return 1 << self.bits

    def of_words(self, vocabulary: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and hash bucket of each feature. Words are padded with spaces to mark their boundaries."""
        padded = pc.binary_join_element_wise(" ", vocabulary.cast(pa.string()), " ", "")
        lengths = pc.utf8_length(padded).to_numpy()
        utf32_bytes = flatten_bytes(padded)[0].tobytes().decode().encode("utf-32-le")
        code_points = np.frombuffer(utf32_bytes, "<u4").astype(np.uint64)
        word_ids = np.repeat(np.arange(len(padded)), lengths)

        positional_hashes = mix64(
            mix64(code_points) + concat_ranges(0, lengths).astype(np.uint64)
        )
        feature_word_ids = [np.arange(len(padded))]
        hashes = [np.add.reduceat(positional_hashes, lengths_to_offsets(lengths)[:-1])]
        rolling_hashes = np.ones(len(code_points) + 1, np.uint64)
        for size in range(1, self.longest + 1):
            rolling_hashes = mix64(rolling_hashes[:-1] + code_points[size - 1 :])
            if size >= self.shortest:
                within_word = word_ids[: len(rolling_hashes)] == word_ids[size - 1 :]
                feature_word_ids.append(word_ids[size - 1 :][within_word])
                hashes.append(rolling_hashes[within_word])
        return np.concatenate(feature_word_ids), (
            np.concatenate(hashes) >> np.uint64(64 - self.bits)
        ).view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    return (values ^ (values >> np.uint64(29))) * _HASH_MULTIPLIER


class NgramBags:
    """Bag-of-n-grams features for a batch of texts, as the relative frequency of each hash bucket per text."""

    def __init__(self, texts: pa.StringArray, hashing: NgramHashing):
        self._words = TokenizedBatch(texts)
        if hashing.mark_repeats:
            self._words.mark_repeats()
        self._word, self._bucket = hashing.of_words(self._words.vocabulary)
        self._per_word = np.bincount(self._word, minlength=len(self._words.vocabulary))
        self.sizes = self._words.totals(self._per_word)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the mean feature weight of each text, or 0 for a text without words."""
        word_weights = np.bincount(
            self._word, weights[self._bucket], len(self._per_word)
        )
        return self._words.totals(word_weights) / np.maximum(self.sizes, 1)

    def vectors(self) -> Iterator[SparseVector]:
        """Yield a sparse vector per text: its distinct buckets and their relative frequencies."""
        buckets_by_word = self._bucket[np.argsort(self._word, kind="stable")].astype(
            np.int32
        )
        offsets = lengths_to_offsets(self._per_word)
        for word_ids in np.split(
            self._words.index, lengths_to_offsets(self._words.counts())[1:-1]
        ):
            buckets, counts = np.unique(
                buckets_by_word[
                    concat_ranges(offsets[word_ids], self._per_word[word_ids])
                ],
                return_counts=True,
            )
            yield buckets, (counts / max(counts.sum(), 1)).astype(np.float32)
