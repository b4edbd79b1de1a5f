"""An inverted trigram index over news titles, with index-only keyword search.

A trigram is three consecutive code points of a lowercased title. Each posting also stores the trigram's position, so a
keyword matches exactly where all its trigrams align, and matches do not need to be verified against the title.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.operators.news_search import MIN_KEYWORD_LENGTH, validate_keyword

_STORY_COLUMNS = ("news_id", "api", "pub_time")


def extract_trigrams(column: str) -> Column:
    """Return an array of the column's trigrams, in order and including duplicates."""
    return F.regexp_extract_all(
        F.lower(column), F.lit(f"(?s)(?=(.{{{MIN_KEYWORD_LENGTH}}}))."), 1
    )


def get_keyword_trigrams(keyword: str) -> list[str]:
    """Return a keyword's distinct trigrams for filtering index reads. Raises if the keyword has no trigrams."""
    lowered = validate_keyword(keyword).lower()
    return sorted(
        {
            lowered[end - MIN_KEYWORD_LENGTH : end]
            for end in range(MIN_KEYWORD_LENGTH, len(lowered) + 1)
        }
    )


def title_postings(news_items: DataFrame) -> DataFrame:
    """Build one posting per ``trigram`` and ``position`` in each title."""
    postings = news_items.select(
        *_STORY_COLUMNS,
        F.posexplode(extract_trigrams("title")).alias("position", "trigram"),
    )
    return postings.withColumn("position", F.col("position").cast("bigint"))


def plan_searches(keywords: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the rarest ``trigram``, its ``offset`` and ``n_postings`` for each distinct ``keyword``.

    ``n_postings`` is the sum of the document frequencies of the keyword's distinct trigrams. Keywords that are null or
    too short are skipped.
    """
    valid_keywords = keywords.select("keyword").where(
        F.length("keyword") >= MIN_KEYWORD_LENGTH
    )
    trigrams = valid_keywords.select(
        "keyword", F.posexplode(extract_trigrams("keyword")).alias("offset", "trigram")
    )
    doc_frequencies = postings.groupBy("trigram").agg(
        F.count_distinct("news_id").alias("n_stories")
    )
    return (
        trigrams.groupBy("keyword", "trigram")
        .agg(F.min("offset").alias("offset"))
        .join(doc_frequencies, "trigram", "left")
        .fillna(0, ["n_stories"])
        .groupBy("keyword")
        .agg(
            F.expr("sum(n_stories) AS n_postings"),
            F.expr("min(struct(n_stories, offset, trigram)) AS rarest"),
        )
        .select("keyword", "n_postings", "rarest.trigram", "rarest.offset")
    )


def match_keywords(searches: DataFrame, postings: DataFrame) -> DataFrame:
    """Intersect postings to return one row per planned ``keyword`` and story whose title contains it.

    Only a keyword's rarest trigram generates candidates. Its other trigrams are checked by joining on story and
    position, so a trigram common to most titles and keywords causes neither join fan-out nor a hot key.
    """
    candidates = searches.join(postings, "trigram").select(
        "keyword", *_STORY_COLUMNS, F.expr("position - offset AS start")
    )
    required_trigrams = candidates.select(
        "*", F.posexplode(extract_trigrams("keyword")).alias("offset", "trigram")
    )
    return (
        required_trigrams.withColumn("position", F.expr("start + offset"))
        .join(postings, ["news_id", "position", "trigram"], "left_semi")
        .groupBy(*candidates.columns)
        .count()
        .where(F.col("count") == F.size(extract_trigrams("keyword")))
        .select("keyword", *_STORY_COLUMNS)
        .distinct()
    )


def summarize_watch_list(searches: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``n_postings``, ``n_matches`` and ``newest_id`` (the latest match, lowest ID on ties) per keyword."""
    by_pub_time = matches.groupBy("keyword", "pub_time").agg(
        F.expr("count(*) AS n"), F.expr("min(news_id) AS news_id")
    )
    match_stats = by_pub_time.groupBy("keyword").agg(
        F.expr("sum(n) AS n_matches"), F.expr("max_by(news_id, pub_time) newest_id")
    )
    return (
        searches.select("keyword", "n_postings")
        .join(match_stats, "keyword", "left")
        .fillna(0, ["n_matches"])
    )
