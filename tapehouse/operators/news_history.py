"""Change log of news stories, supporting both current and point-in-time reads of items.

An entry has the columns of an item and is effective from its ``last_seen_at``. A version entry holds a story's full
state after a fetch that changed it. A sighting entry has no title or text and only records the latest unchanged fetch.

Observations are first merged per story and fetch time, so a story's window partition has one row per poll of its
source, regardless of how many duplicates were fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.operators.arrivals import keep_latest
from tapehouse.operators.news import (
    TEXT_COLUMNS,
    observations_to_entries,
    merge_entries,
    publication_day,
)

_TRACKED_COLUMNS = ("content", "channels")


def _story_window() -> Window:
    return Window.partitionBy("news_id").orderBy("last_seq")


def _differs_from_previous() -> Column:
    state = F.struct(*_TRACKED_COLUMNS)
    return ~state.eqNullSafe(F.lag(state).over(_story_window()))


def build_log_entries(items: DataFrame, observations: DataFrame) -> DataFrame:
    """Build the log entries that newer ``observations`` add to stored ``items``. ``is_new`` marks a story's first."""
    fetch_entries = merge_entries(
        observations_to_entries(observations).withColumn(
            "moment", F.col("last_seen_at")
        ),
        "moment",
    )
    timeline = fetch_entries.unionByName(
        items.withColumn("moment", F.lit(None)).select(*fetch_entries.columns)
    )
    running_window = _story_window().rowsBetween(Window.unboundedPreceding, 0)
    is_stored = F.col("moment").isNull()
    unbounded_window = _story_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    states = timeline.withColumns(
        {
            "title": F.first("title").over(running_window),
            **{
                name: F.last(name, ignorenulls=True).over(running_window)
                for name in _TRACKED_COLUMNS
            },
            "is_new": (F.row_number().over(running_window) == 1)
            & ~F.bool_or(is_stored).over(unbounded_window),
            "is_last": F.lead("last_seq").over(_story_window()).isNull(),
        }
    )
    return (
        states.withColumn("is_version", _differs_from_previous())
        .where(~is_stored & F.expr("is_version OR is_last"))
        .withColumns(
            {name: F.when(F.col("is_version"), F.col(name)) for name in TEXT_COLUMNS}
        )
        .withColumn("pub_day", publication_day())
        .drop("moment", "is_version", "is_last")
    )


def compact_log_entries(entries: DataFrame) -> DataFrame:
    """Compact the log to the entries that reads depend on: all versions and each story's latest sighting."""
    latest_sightings = keep_latest(
        entries.where("title IS NULL"), ["news_id"], "last_seq"
    )
    return entries.where("title IS NOT NULL").unionByName(latest_sightings)


def build_version_history(entries: DataFrame) -> DataFrame:
    """Build each story's SCD Type 2 history, with versions numbered from 1 and valid over ``[valid_from, valid_to)``.

    ``kind`` is 'new' for the first version, 'filled' if null content was populated, 'revised' if existing content
    changed, and 'retagged' otherwise. If two loads share a fetch time, the later state is used, and no version is
    created if it reverts the earlier change.
    """
    states = keep_latest(
        entries.where("title IS NOT NULL"), ["news_id", "last_seen_at"], "last_seq"
    )
    kind_expr = """CASE WHEN version = 1 THEN 'new' WHEN content <=> earlier THEN 'retagged'
        WHEN earlier IS NULL THEN 'filled' ELSE 'revised' END AS kind"""
    window_columns = {
        "version": F.row_number().over(_story_window()).cast("bigint"),
        "earlier": F.lag("content").over(_story_window()),
        "valid_to": F.lead("last_seen_at").over(_story_window()),
    }
    return (
        states.withColumn("is_version", _differs_from_previous())
        .where("is_version")
        .withColumns(window_columns)
        .selectExpr(
            "news_id",
            "version",
            kind_expr,
            "last_seen_at AS valid_from",
            "valid_to",
            "pub_time",
            *TEXT_COLUMNS,
        )
    )
