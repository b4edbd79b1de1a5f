"""Group rare spelling variants under frequent words at edit distance 1.

Neighbor pairs are found by composing the vocabulary's minimal acceptor, a single-edit transducer and the acceptor
again. No task holds the full automaton. It is partitioned by the span of a word that may contain the edit and by the
prefix and suffix around that span, and each partition is a pair of initial states in its task's acceptor. An edit is
located at the first position where two words differ, so every pair is accepted in exactly one partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.automata import (
    Tape,
    accepted_pairs,
    insert,
    build_minimal_acceptor,
    replace,
)
from tapehouse.llm.batches import Columns, flatten_bytes, map_batches, rebatch_by_group
from tapehouse.llm.frames import ascii_lower, sanitize_text
from tapehouse.session import materialize_to_table

WORD_PATTERN = "[A-Za-zÀ-ÿ]+"

_WORD_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class VariantConfig:
    """Thresholds for grouping spelling variants.

    Words need at least ``min_length`` code points and ``min_count`` occurrences. A preferred form must be at least
    ``min_ratio`` times as frequent as its variant. Partitions with more than ``partition_words`` words are split, which
    does not affect the results.
    """

    min_length: int = 6
    min_count: int = 5
    min_ratio: int = 5
    partition_words: int = 512

    def __post_init__(self) -> None:
        if self.min_ratio <= 1:
            raise ValueError("a form must be more common than its variants")


def extract_word_occurrences(docs: DataFrame, pattern: str = WORD_PATTERN) -> DataFrame:
    """Return a ``doc_id`` and ``word`` row for every match of ``pattern`` in the full, ASCII-lowercased text."""
    matches = F.regexp_extract_all(ascii_lower(sanitize_text()), F.lit(pattern), 0)
    return docs.select("doc_id", F.explode(matches).alias("word"))


def group_variants(
    occurrences: DataFrame, config: VariantConfig = VariantConfig()
) -> DataFrame:
    """Count each ``word`` and map those that meet the length and count thresholds to their canonical spelling.

    Two words are neighbors if they differ by one code point insertion, deletion or substitution; ``n_near`` counts a
    word's neighbors. Its ``form`` is the most frequent neighbor, provided that neighbor's count ``form_n`` is at least
    ``min_ratio`` times the word's count ``n``; otherwise both are null. ``root`` is the end of the ``form`` chain.

    Ties are broken by ascending code-point order. Null words and words containing a space are skipped, as are null and
    empty texts. Duplicate rows are all counted, long words are not truncated, and other columns are ignored. Empty
    input gives empty output.
    """
    is_word = (F.length("word") >= max(config.min_length, 1)) & ~F.col("word").contains(
        " "
    )
    counts = occurrences.where(is_word).groupBy("word").agg(F.count("*").alias("n"))
    words = materialize_to_table(
        counts.where(F.col("n") >= config.min_count), "vocabulary"
    )

    best_neighbor = F.min(
        F.when(
            F.col("near").isNotNull(),
            F.struct((-F.col("near_n")).alias("rarity"), "near"),
        )
    )
    neighbor_stats = _find_edit_neighbors(words, config.partition_words).unionByName(
        words, allowMissingColumns=True
    )
    totals = neighbor_stats.groupBy("word", "n").agg(
        F.expr("coalesce(sum(n_near), 0) AS n_near"), best_neighbor.alias("best")
    )
    form = F.when(-F.col("best.rarity") >= config.min_ratio * F.col("n"), F.col("best"))
    forms = materialize_to_table(
        totals.withColumns({"form": form["near"], "form_n": -form["rarity"]}).drop(
            "best"
        ),
        "forms",
    )
    return _propagate_roots(forms).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def _propagate_roots(forms: DataFrame) -> DataFrame:
    """Propagate each root to its variants, one tree level at a time.

    Counts drop by a factor of at least ``min_ratio`` per level, so the trees are shallow. A form has no more variants
    than neighbors, so there are no hot join keys.
    """
    levels = [forms.where("form IS NULL").withColumn("root", F.col("word"))]
    while not levels[-1].isEmpty():
        levels.append(
            materialize_to_table(
                forms.join(levels[-1].selectExpr("word AS form", "root"), "form"),
                "roots",
            )
        )
    return reduce(DataFrame.unionByName, levels)


def _find_edit_neighbors(words: DataFrame, partition_words: int) -> DataFrame:
    """Return the neighbor count and most frequent neighbor (``near``) for each word and partition with a match."""
    members = _partition_words(words, partition_words)
    span = F.expr("substring(word || ' ', start + 1, width + extra)").alias("stretch")
    candidates = members.select(
        "partition",
        _prefix_and_suffix().alias("surroundings"),
        "width",
        "extra",
        span,
        "word",
        "n",
    )

    def find_neighbors(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for table in rebatch_by_group(batches, ["partition"], _WORD_BATCH_SIZE):
            yield _aggregate_neighbor_pairs(pa.concat_batches(table.to_batches()))

    ordered = candidates.repartition("partition").sortWithinPartitions(
        *candidates.columns[:5]
    )
    return map_batches(
        ordered,
        find_neighbors,
        "word string, n long, n_near long, near string, near_n long",
    )


def _prefix_and_suffix() -> Column:
    """Return the text before and after the edit span. Words are padded with a space to allow insertion at the end."""
    return F.expr(
        "left(word, start) || ' ' || substring(word || ' ', start + width + extra + 1)"
    )


def _partition_words(words: DataFrame, partition_words: int) -> DataFrame:
    """Assign each word to every ``partition`` in which it may have neighbors.

    A word appears both as the shorter word of a pair and, with one ``extra`` letter, as the longer. The edit span
    begins at ``start``, and ``width`` is its length in the shorter word. Oversized partitions are split by repeatedly
    halving the span; at width 1, the partition size is bounded by the alphabet size.
    """
    exploded = words.withColumn("extra", F.explode(F.array(F.lit(0), F.lit(1))))
    members = _split_partitions(
        exploded.withColumns(
            {"start": F.lit(0), "width": F.expr("length(word) + 1 - extra")}
        )
    )
    completed = []
    while True:
        sizes = members.where("width > 1").groupBy("partition").count()
        oversized = materialize_to_table(
            sizes.where(F.col("count") > partition_words).select("partition"), "crowded"
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, completed, members)
        completed.append(members.join(oversized, "partition", "left_anti"))
        members = materialize_to_table(
            _split_partitions(members.join(oversized, "partition", "left_semi")),
            "partitions",
        )


def _split_partitions(members: DataFrame) -> DataFrame:
    half_width = F.shiftright("width", 1)
    halves = [
        (F.col("start"), half_width),
        (F.col("start") + half_width, F.col("width") - half_width),
    ]
    spans = F.array(
        *(
            F.struct(start.alias("start"), width.alias("width"))
            for start, width in halves
        )
    )
    split_members = members.select("word", "n", "extra", F.inline(spans)).where(
        "width > 0"
    )
    return split_members.withColumn(
        "partition", F.xxhash64(_prefix_and_suffix(), "width")
    )


def _aggregate_neighbor_pairs(batch: pa.RecordBatch) -> Columns:
    """Build an acceptor for a batch of complete partitions, enumerate neighbor pairs and aggregate them per word."""

    def mark_run_starts(column: str) -> np.ndarray:
        return np.r_[
            True,
            pc.not_equal(batch[column][1:], batch[column][:-1]).to_numpy(
                zero_copy_only=False
            ),
        ]

    is_partition_start = mark_run_starts("surroundings") | mark_run_starts("width")
    is_set_start = is_partition_start | mark_run_starts("extra")
    spans = batch["stretch"]
    symbols = np.frombuffer(
        flatten_bytes(spans)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    acceptor, initial_states = build_minimal_acceptor(
        symbols, pc.utf8_length(spans).to_numpy(), is_set_start
    )

    word_sets = Tape(initial_states, np.flatnonzero(is_set_start))
    shorter_sets = word_sets.only(batch["extra"].to_numpy()[is_set_start] == 0)
    longer_indices = np.flatnonzero(~is_partition_start[is_set_start])
    pairs = np.hstack(
        [
            np.empty((2, 0), np.int64),
            *accepted_pairs(acceptor, replace, shorter_sets, shorter_sets),
            *accepted_pairs(
                acceptor,
                insert,
                word_sets.only(longer_indices - 1),
                word_sets.only(longer_indices),
            ),
        ]
    )

    word_indices = pairs.ravel()
    neighbor_indices = pairs[::-1].ravel()
    frequency_order = pc.sort_indices(
        batch, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    best_ranks = np.full(len(batch), len(batch))
    np.minimum.at(
        best_ranks, word_indices, np.argsort(frequency_order)[neighbor_indices]
    )
    matched_indices, n_near = np.unique(word_indices, return_counts=True)
    words = batch.take(matched_indices)
    neighbors = batch.take(frequency_order[best_ranks[matched_indices]])
    return {
        "word": words["word"],
        "n": words["n"],
        "n_near": n_near,
        "near": neighbors["word"],
        "near_n": neighbors["n"],
    }
