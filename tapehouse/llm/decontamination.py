"""Detect benchmark contamination in documents with an Aho-Corasick automaton."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from functools import lru_cache, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.aho_corasick import Automaton
from tapehouse.llm.batches import (
    Columns,
    annotate,
    lengths_to_offsets,
    concat_ranges,
    translate_bytes,
)
from tapehouse.llm.frames import join_lookup, row_key, unique_column_name, sanitize_text
from tapehouse.llm.text_stats import total
from tapehouse.llm.words import TokenizedBatch
from tapehouse.session import materialize_to_table

# Maximum bytes of benchmark text per broadcast. In each task, the automaton uses about 25 bytes per byte of text.
MAX_AUTOMATON_TEXT = 32 << 20

# A word is a sequence of ASCII letters, digits and any non-ASCII characters.
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()

_SPANS_TYPE = "array<struct<first_word: long, end_word: long, start: long, end: long>>"
_FINDINGS_SCHEMA = f"n_words long, item_ids array<string>, spans {_SPANS_TYPE}"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    max_automaton_text: int = MAX_AUTOMATON_TEXT,
) -> DataFrame:
    """Flag the spans of each document that match ``window`` consecutive words of a benchmark item.

    An item consists of an ``item_id`` and its concatenated ``fields``, such as question and answer. Items shorter
    than ``window`` words must match in full. Matching ignores ASCII case, punctuation and whitespace.

    All windows are compiled into one automaton, and each text is scanned once without a shuffle. The benchmark's size
    is checked before it is broadcast. If it exceeds ``max_automaton_text`` bytes, it is split into chunks of about
    that size, with one scan per chunk. The result is the same either way.

    Adds ``n_words``; ``item_ids``, the matched ids as sorted strings; ``spans``, the matched ranges as zero-based,
    end-exclusive word offsets (``first_word``, ``end_word``) and character offsets into the original text (``start``,
    ``end``); ``n_hit``, the number of words in those spans; and ``contaminated``.

    A null or empty text or field has no words, and an item without words matches nothing. Rows that share an item id
    are reported as one item, and a null item id as an empty string. Every document row gets its own result regardless
    of length, including duplicates and rows with a null id. Empty input returns no rows, and an empty benchmark
    produces no matches. Existing columns with the same names as the output columns are overwritten.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select(
        sanitize_text("item_id").alias("item_id"),
        F.concat_ws(" ", *map(sanitize_text, fields)).alias("text"),
    ).distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length("text") + F.octet_length("item_id"))).first()[0]
        or 1
    )
    n_chunks = math.ceil(total_bytes / max_automaton_text)
    scanned_df = (
        _scan(docs, items, window)
        if n_chunks == 1
        else _scan_in_parts(docs, items, window, n_chunks)
    )
    n_hit = total(
        F.transform("spans", lambda span: span["end_word"] - span["first_word"])
    )
    return scanned_df.withColumns({"n_hit": n_hit, "contaminated": F.size("spans") > 0})


class BenchmarkMatcher:
    """An Aho-Corasick matcher over all word windows of the benchmark items, with words encoded as token ids."""

    def __init__(self, items: Sequence[tuple[str, str]], window: int):
        self._item_ids = [item_id for item_id, _ in items]
        words = _normalize_words(pa.array([text for _, text in items], pa.string()))
        word_counts = words.counts()
        n_windows = np.maximum(word_counts - window + 1, word_counts > 0)
        item_indices = np.repeat(np.arange(len(items)), n_windows)
        starts = concat_ranges(lengths_to_offsets(word_counts)[:-1], n_windows)
        self._vocabulary = words.vocabulary
        self._automaton = Automaton(
            words.index, starts, np.minimum(word_counts, window)[item_indices]
        )
        self._final_states, self._owners = np.divmod(
            np.unique(self._automaton.final_states * len(items) + item_indices),
            max(len(items), 1),
        )

    def scan(self, texts: pa.StringArray) -> Columns:
        """Return the word count, matched item ids and merged match spans for each text."""
        words = _normalize_words(texts)
        token_ids = (
            pc.index_in(words.vocabulary, self._vocabulary).fill_null(-1).to_numpy()
        )
        word_counts = words.counts()
        positions, states = self._automaton.outputs(
            np.insert(token_ids[words.index], lengths_to_offsets(word_counts)[:-1], -1)
        )
        is_final = self._pattern_rows(states)[1] > 0
        sorted_indices = np.flatnonzero(is_final)[np.argsort(positions[is_final])]
        positions = positions[sorted_indices]
        states = states[sorted_indices]

        item_ids = [[]] * len(texts)
        spans = [[]] * len(texts)
        text_starts = lengths_to_offsets(word_counts + 1)
        match_offsets = np.searchsorted(positions, text_starts)
        for i in np.flatnonzero(np.diff(match_offsets)):
            match_slice = slice(match_offsets[i], match_offsets[i + 1])
            item_indices = self._owners[
                concat_ranges(*self._pattern_rows(np.unique(states[match_slice])))
            ]
            item_ids[i] = sorted(
                {self._item_ids[item_idx] for item_idx in np.unique(item_indices)}
            )
            end_words = positions[match_slice] - text_starts[i]
            spans[i] = _matches_to_spans(
                texts[i].as_py(),
                end_words - self._automaton.depths(states[match_slice]),
                end_words,
            )
        return {"n_words": word_counts, "item_ids": item_ids, "spans": spans}

    def _pattern_rows(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the offset into ``_owners`` and the item count for the pattern that ends at each state."""
        offsets = np.searchsorted(self._final_states, states)
        return offsets, np.searchsorted(self._final_states, states, "right") - offsets


def _normalize_words(texts: pa.StringArray) -> TokenizedBatch:
    return TokenizedBatch(translate_bytes(texts, _NORMALIZATION_TABLE))


def _matches_to_spans(
    text: str, first_words: np.ndarray, end_words: np.ndarray
) -> list[tuple[int, int, int, int]]:
    """Merge overlapping or adjacent matches and map them to character offsets in the original text."""
    char_spans = [word.span() for word in islice(_WORD.finditer(text), end_words.max())]
    start_counts, end_counts = (
        np.bincount(bounds, minlength=len(char_spans) + 1)
        for bounds in (first_words, end_words)
    )
    word_spans = (
        np.flatnonzero(np.diff(np.cumsum(start_counts - end_counts) > 0, prepend=False))
        .reshape(-1, 2)
        .tolist()
    )
    return [
        (first, end, char_spans[first][0], char_spans[end - 1][1])
        for first, end in word_spans
    ]


@lru_cache(maxsize=1)
def _build_matcher(items: tuple[tuple[str, str], ...], window: int) -> BenchmarkMatcher:
    return BenchmarkMatcher(items, window)


def _scan(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    broadcast_items = docs.sparkSession.sparkContext.broadcast(
        tuple(sorted(map(tuple, items.collect())))
    )

    def scan_texts(texts: pa.StringArray) -> Columns:
        return _build_matcher(broadcast_items.value, window).scan(texts)

    return annotate(docs, scan_texts, _FINDINGS_SCHEMA)


def _scan_in_parts(
    docs: DataFrame, items: DataFrame, window: int, n_chunks: int
) -> DataFrame:
    """Scan once per benchmark chunk, merging only the matches of later chunks into the first chunk's full result."""
    first_chunk, *other_chunks = (
        items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_chunks)) == n)
        for n in range(n_chunks)
    )
    keyed_df = docs.select(row_key().alias("key"), "text")
    match_dfs = [
        materialize_to_table(
            _scan(keyed_df, chunk, window).where(F.size("spans") > 0).drop("text"),
            "hits",
        )
        for chunk in other_chunks
    ]
    matches_agg = F.struct(
        *(F.flatten(F.collect_set(name)).alias(name) for name in ("item_ids", "spans"))
    )
    doc_matches_df = (
        reduce(DataFrame.unionByName, match_dfs)
        .groupBy("key")
        .agg(matches_agg.alias("value"))
    )

    scanned_df = _scan(docs, first_chunk, window)
    matches_col = unique_column_name(scanned_df, "more_hits")

    def merge_arrays(name: str) -> Column:
        return F.sort_array(
            F.array_distinct(F.coalesce(F.concat(name, F.col(matches_col)[name]), name))
        )

    joined_df = join_lookup(
        scanned_df, row_key(), materialize_to_table(doc_matches_df, "hits"), matches_col
    )
    return joined_df.withColumns(
        {
            "item_ids": merge_arrays("item_ids"),
            "spans": _merge_spans(merge_arrays("spans")),
        }
    ).drop(matches_col)


def _merge_spans(sorted_spans: Column) -> Column:
    def merge_or_append(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        merged_span = last.withField(
            "end_word", F.greatest(last["end_word"], span["end_word"])
        )
        merged_span = merged_span.withField("end", F.greatest(last["end"], span["end"]))
        updated_spans = F.array_append(F.slice(acc, 1, F.size(acc) - 1), merged_span)
        return F.when(span["first_word"] <= last["end_word"], updated_spans).otherwise(
            F.array_append(acc, span)
        )

    return F.aggregate(sorted_spans, F.array().cast(_SPANS_TYPE), merge_or_append)
