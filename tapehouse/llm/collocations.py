"""Collocation mining: find the phrases with the strongest word association in each language."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.llm.phrase_counts import PhraseCounts, ShardingConfig, count_phrases
from tapehouse.llm.skew import salted_join
from tapehouse.operators.ranking import rank_large_groups

SCORE_SCALE = 1_000_000

# Each language's candidates are hashed into this many buckets, and only each bucket's top k reach the final ranking.
_TOP_K_BUCKETS = 4096


@dataclass(frozen=True)
class CollocationRules:
    """Thresholds for selecting the ``top`` collocations per language.

    Candidates have 2 to ``longest`` words and occur at least ``min_count`` times. A candidate is dropped if a longer
    one contains it and accounts for at least ``nested_percent`` percent of its occurrences.
    """

    longest: int = 3
    min_count: int = 10
    nested_percent: int = 50
    top: int = 2000
    sharding: ShardingConfig = ShardingConfig()

    def __post_init__(self) -> None:
        if self.longest < 2:
            raise ValueError("a phrase has at least two words")


def mine_collocations(
    docs: DataFrame, rules: CollocationRules = CollocationRules()
) -> DataFrame:
    """Rank the phrases of each ``lang`` by the strength of association between their parts.

    Whole texts are ASCII-lowercased and tokenised on spaces and tabs; no phrase spans a line break or any of
    ``.,;:!?``. ``a`` is the phrase count, including overlapping occurrences. Splitting a phrase in two gives parts with
    counts ``l`` and ``r``, and a ``score`` of ``floor(1000000 * a * a / (l * r))``, computed exactly. The
    lowest-scoring split is used. ``n`` is the language's total word count.

    Ties between splits go to the first. ``rank`` orders by descending score, then descending ``a``, then the phrase's
    bytes. A null language becomes 'und', and a null or empty text has no words. Rows are not deduplicated, with or
    without an id. Other columns are ignored. Empty input returns no rows.
    """
    counts = count_phrases(docs, rules.longest, rules.min_count, rules.sharding)
    subphrases = _explode_subphrases(counts.phrases, rules.longest)
    parent_counts = (
        subphrases.where("size > 1")
        .groupBy(F.col("part").alias("ids"))
        .agg(F.max("a").alias("longer"))
    )
    candidates = _score_phrases(subphrases, counts, rules.longest).join(
        parent_counts, "ids", "left"
    )
    non_nested = candidates.where(
        F.col("longer").isNull()
        | (100 * F.col("longer") < rules.nested_percent * F.col("a"))
    )
    ranked = _select_top_k(non_nested.drop("ids", "longer"), rules.top).join(
        counts.totals, "lang"
    )
    return ranked.select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def score_split(
    phrase_count: Column, left_count: Column, right_count: Column
) -> Column:
    """Compute the association score of a split, using decimals to stay exact when the products exceed 64 bits."""
    phrase_count, left_count, right_count = (
        count.cast("decimal(19, 0)")
        for count in (phrase_count, left_count, right_count)
    )
    return F.call_function(
        "div", phrase_count * phrase_count * SCORE_SCALE, left_count * right_count
    )


def _explode_subphrases(phrases: DataFrame, max_words: int) -> DataFrame:
    """Explode each phrase into its shorter subphrases. ``part`` holds ``size`` ids starting at offset ``skipped``."""
    spans = [
        (offset, size)
        for size in range(1, max_words)
        for offset in range(max_words - size + 1)
    ]
    span_array = F.array(
        *(
            F.struct(F.lit(offset).alias("skipped"), F.lit(size).alias("size"))
            for offset, size in spans
        )
    )
    return (
        phrases.select("ids", F.col("f").alias("a"), F.inline(span_array))
        .where("size < size(ids) AND skipped + size <= size(ids)")
        .withColumn("part", F.expr("slice(ids, skipped + 1, size)"))
    )


def _score_phrases(
    subphrases: DataFrame, counts: PhraseCounts, max_words: int
) -> DataFrame:
    """Return each phrase's text and lowest-scoring split.

    A subphrase is at least as frequent as its phrase, so the join always finds its count.
    """
    words = counts.words.select(F.array("id").alias("part"), "f", "lang", "word")
    ngram_counts = words.unionByName(
        counts.phrases.withColumnRenamed("ids", "part"), allowMissingColumns=True
    )

    def get_subphrase_value(column: str, offset: int, size: int | Column) -> Column:
        return F.max(
            F.when(
                (F.col("skipped") == offset) & (F.col("size") == size), F.col(column)
            )
        )

    def split_after(size: int) -> Column:
        left = get_subphrase_value("f", 0, size)
        right = get_subphrase_value("f", size, F.size("ids") - size)
        score = score_split(F.col("a"), left, right).alias("score")
        return F.when(
            F.size("ids") > size,
            F.struct(score, F.lit(size), left.alias("l"), right.alias("r")),
        )

    grouped = salted_join(subphrases, ngram_counts, "part", spread_by="ids").groupBy(
        "ids", "a"
    )
    return grouped.agg(
        F.max("lang").alias("lang"),
        F.concat_ws(
            " ",
            *(get_subphrase_value("word", offset, 1) for offset in range(max_words)),
        ).alias("phrase"),
        F.array_min(F.array(*map(split_after, range(1, max_words)))).alias("cut"),
    ).select("ids", "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    sort_order = [F.desc("score"), F.desc("a"), "phrase"]
    window = Window.partitionBy(
        "lang", F.pmod(F.xxhash64("phrase"), F.lit(_TOP_K_BUCKETS))
    ).orderBy(*sort_order)
    bucket_top_k = candidates.withColumn("place", F.row_number().over(window)).where(
        F.col("place") <= k
    )
    return rank_large_groups(bucket_top_k, ["lang"], sort_order).where(
        F.col("rank") <= k
    )
