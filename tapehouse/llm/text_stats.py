"""Per-document text statistics as built-in Spark expressions. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
CONTROL_WHITESPACE_PATTERN = r"[\x09-\x0D]"
NON_SYMBOL_PATTERN = r"[^#*$%&|<>]+"
REPEAT_NGRAM_SIZE = 5


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    Spark would otherwise re-evaluate the expression at every reference, even per array element.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def total(numbers: Column) -> Column:
    """Return the sum of an integer array."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def split_words(text: Column) -> Column:
    """Split text into words. Splitting on a single character is much faster than matching each word."""
    return F.array_remove(
        F.split(F.regexp_replace(text, CONTROL_WHITESPACE_PATTERN, " "), " "), ""
    )


def compute_text_stats(text: Column) -> Column:
    """Return a struct of counts for a non-null text.

    - ``n_words``: number of words.
    - ``word_chars``: code points in words.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by any 5-gram that occurs more than once.
    """

    def build_stats(bound_text: Column, words: Column) -> Column:
        lines = F.filter(
            F.split(bound_text, "\n"), lambda line: line.rlike(WORD_CHAR_PATTERN)
        )
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.length(F.regexp_replace(bound_text, NON_SYMBOL_PATTERN, "")),
            "n_dup_lines": evaluate_once(lines, _count_duplicates),
            "n_repeat_words": F.when(
                F.size(words) > REPEAT_NGRAM_SIZE,
                evaluate_once(_hash_ngrams(words), _count_repeated_ngram_words),
            ).otherwise(0),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return evaluate_once(
        text,
        lambda bound_text: evaluate_once(
            split_words(bound_text), lambda words: build_stats(bound_text, words)
        ),
    )


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _hash_ngrams(words: Column) -> Column:
    """Return a 64-bit hash of each word 5-gram. Hashes are only compared within a single text."""

    def combine_hashes(word_hashes: Column) -> Column:
        first_hashes = F.slice(
            word_hashes, 1, F.size(word_hashes) - REPEAT_NGRAM_SIZE + 1
        )
        offsets = range(1, REPEAT_NGRAM_SIZE)
        return F.transform(
            first_hashes,
            lambda first, i: F.xxhash64(
                first, *(F.get(word_hashes, i + n) for n in offsets)
            ),
        )

    return evaluate_once(
        F.transform(words, lambda word: F.xxhash64(word)), combine_hashes
    )


def _count_repeated_ngram_words(windows: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes duplicates adjacent; most texts have none."""

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_windows, i - 1)["window"],
                F.get(sorted_windows, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return total(
            F.transform(
                starts,
                lambda start, i: F.least(
                    start - F.get(starts, i - 1), F.lit(REPEAT_NGRAM_SIZE)
                ),
            )
        )

    indexed_windows = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("window"), start.alias("start")),
    )
    n_covered = evaluate_once(
        evaluate_once(F.sort_array(indexed_windows), find_repeated_starts),
        count_covered_words,
    )
    return F.when(_count_duplicates(windows) > 0, n_covered).otherwise(0)
