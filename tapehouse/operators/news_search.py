"""Search news titles for a single keyword or for all stock names at once. Content is never searched."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.text import contains_ignoring_case
from tapehouse.operators.news import (
    add_news_identifiers,
    normalize_news,
    story_key,
    upsert_news,
)

MIN_KEYWORD_LENGTH = 3


def validate_keyword(keyword: str) -> str:
    """Return the keyword, or raise ``ValueError`` if it is too short."""
    if len(keyword) < MIN_KEYWORD_LENGTH:
        raise ValueError(f"a keyword needs at least {MIN_KEYWORD_LENGTH} characters")
    return keyword


def search_titles(items: DataFrame, keyword: str) -> DataFrame:
    """Return the items whose title contains ``keyword`` as a literal substring, ignoring case."""
    return items.where(contains_ignoring_case("title", validate_keyword(keyword)))


def search_fetched(fetched: DataFrame, keyword: str) -> DataFrame:
    """Run :func:`search_titles` on fetched rows, prefiltering so only candidates are hashed and merged into items.

    All rows of a story share its key, and its title is either that key or empty, so filtering on the key keeps
    every row of a matching story.
    """
    stories = normalize_news(fetched).withColumn("story_key", story_key())
    candidates = stories.where(contains_ignoring_case("story_key", keyword))
    return search_titles(upsert_news(None, add_news_identifiers(candidates)), keyword)


def find_stock_mentions(items: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return one row per item and stock whose name appears anywhere in the title, ignoring case.

    Uses two equi-joins to avoid a cross join of titles and names. The first matches the characters at each
    title position against name prefixes to get candidate lengths; the second matches the substring of each
    length against the full names. A prefix shared by many names still yields only one candidate per length.
    The substring kept for each position is limited to the length of the longest name.
    """
    names = stocks.where(F.length("name") >= MIN_KEYWORD_LENGTH).selectExpr(
        "ts_code", "lower(name) AS keyword"
    )
    prefixes = names.selectExpr(
        f"left(keyword, {MIN_KEYWORD_LENGTH}) AS beginning", "length(keyword) AS size"
    )
    story_columns = ("news_id", "src", "pub_time")
    return (
        items.selectExpr(*story_columns, "lower(title) AS title")
        .where(F.length("title") >= MIN_KEYWORD_LENGTH)
        .withColumn(
            "position",
            F.explode(F.expr(f"sequence(1, length(title) - {MIN_KEYWORD_LENGTH - 1})")),
        )
        .select(
            *story_columns,
            F.substring(
                "title", "position", prefixes.agg(F.max("size")).scalar()
            ).alias("ahead"),
        )
        .withColumn("beginning", F.expr(f"left(ahead, {MIN_KEYWORD_LENGTH})"))
        .join(prefixes.distinct(), "beginning")
        .selectExpr(*story_columns, "left(ahead, size) AS keyword")
        .join(names, "keyword")
        .select("news_id", "ts_code", "src", "pub_time")
        .distinct()
    )
