"""Deduplicate repeated news fetches into one item per story, with a history of content revisions.

A fetched row has an arrival sequence number ``seq``, request metadata (``fetch_id``, ``run_id``, ``api``,
``src``, window, ``error``) and a story (``pub_time``, ``title``, ``content``, ``channels``). A failed or
empty request produces one row with a null ``pub_time``. An observation is a normalized story row with
identifiers added; an item is the aggregate of all observations of one story.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.functions.dates import (
    DateRange,
    format_day,
    parse_timestamp_ntz,
    parse_date_arg,
    extract_day,
)
from tapehouse.functions.text import blank_to_null
from tapehouse.session import materialize

# Maximum rows returned per request, for long articles and for news flashes.
ARTICLE_ROW_CAP = 400
FLASH_ROW_CAP = 1500

# Sentinel publication day for stories with a malformed timestamp.
UNKNOWN_DAY = "00010101"

TEXT_COLUMNS = ("title", "content", "channels")

# A story without a title is identified by this many leading characters of its content.
_UNTITLED_KEY_LENGTH = 200
_ID_LENGTH = 16
_STORY_COLUMNS = ("news_id", "api", "src", "pub_time")
_RUN_KEY = ("run_id", "api", "src")
_SOURCE_DAY_KEY = ["api", "src", "day"]

# Sequence numbers are unique, so each block holds at most 2^16 observations.
_BLOCK_BITS = 16

_BITMAP_WORDS = 1 << 21


def row_cap() -> Column:
    """Return the maximum number of rows per request for the row's ``api``."""
    return F.when(F.col("api") == "major_news", ARTICLE_ROW_CAP).otherwise(
        FLASH_ROW_CAP
    )


def normalize_news(fetched: DataFrame) -> DataFrame:
    """Keep the rows that contain a story, add missing seconds to ``pub_time`` and convert blank text to null.

    Text is not trimmed or case-folded.
    """
    pub_time = F.col("pub_time")
    normalized_columns = {name: blank_to_null(name) for name in TEXT_COLUMNS}
    normalized_columns["pub_time"] = F.when(
        F.length(pub_time) == 16, F.concat(pub_time, F.lit(":00"))
    ).otherwise(pub_time)
    return fetched.where(pub_time.isNotNull()).withColumns(normalized_columns)


def story_key() -> Column:
    """Return the key of a story within one source and timestamp: the title, falling back to a content prefix."""
    return F.coalesce(
        "title", F.substring("content", 1, _UNTITLED_KEY_LENGTH), F.lit("")
    )


def add_news_identifiers(stories: DataFrame) -> DataFrame:
    """Add ``news_id`` (a hash of API, source, time and story key) and ``content_hash``. A null title becomes ''."""
    return stories.withColumns(
        {
            "news_id": F.substring(
                F.sha1(F.concat_ws("|", "api", "src", "pub_time", story_key())),
                1,
                _ID_LENGTH,
            ),
            "content_hash": F.sha1("content"),
            "title": F.coalesce("title", F.lit("")),
        }
    )


def observe(fetched: DataFrame) -> DataFrame:
    """Convert fetched rows to observations by normalizing them and adding identifiers."""
    return add_news_identifiers(normalize_news(fetched))


def upsert_news(items: DataFrame | None, observations: DataFrame) -> DataFrame:
    """Upsert newer ``observations`` into the stored ``items``, returning one item per story.

    Keeps the first title and the latest non-null value of each of content and channels. A stored item is
    just an aggregate of earlier observations, so the upsert is idempotent.
    """
    entries = observations_to_entries(observations)
    return entries_to_items(
        entries
        if items is None
        else entries.unionByName(items.select(*entries.columns))
    )


def observations_to_entries(observations: DataFrame) -> DataFrame:
    """Convert each observation to an entry: an item built from that single observation."""
    return observations.selectExpr(
        *_STORY_COLUMNS,
        *TEXT_COLUMNS,
        "fetched_at AS first_seen_at",
        "fetched_at AS last_seen_at",
        "seq first_seq",
        "seq last_seq",
    )


def merge_entries(entries: DataFrame, *by: str) -> DataFrame:
    """Merge entries into one row per story and any additional grouping columns in ``by``."""
    return entries.groupBy(*_STORY_COLUMNS, *by).agg(
        F.expr("min_by(title, first_seq) AS title"),
        F.expr("max_by(content, IF(content IS NULL, NULL, last_seq)) AS content"),
        F.expr("max_by(channels, IF(channels IS NULL, NULL, last_seq)) AS channels"),
        F.expr("min(first_seen_at) AS first_seen_at"),
        F.expr("max(last_seen_at) AS last_seen_at"),
        F.expr("min(first_seq) AS first_seq"),
        F.expr("max(last_seq) AS last_seq"),
    )


def entries_to_items(entries: DataFrame) -> DataFrame:
    """Merge entries into one item per story, adding ``content_hash`` and ``pub_day``."""
    return merge_entries(entries).withColumns(
        {"content_hash": F.sha1("content"), "pub_day": publication_day()}
    )


def publication_day() -> Column:
    """Return the ``YYYYMMDD`` day of ``pub_time``, or ``UNKNOWN_DAY`` if it is malformed."""
    return F.coalesce(extract_day("pub_time"), F.lit(UNKNOWN_DAY))


def is_published_between(date_range: DateRange) -> Column:
    """Return a predicate for whether ``pub_time``, compared as a string, is within the inclusive date range."""
    return F.col("pub_time").between(
        f"{parse_date_arg(date_range.start)} 00:00:00",
        f"{parse_date_arg(date_range.end)} 23:59:59",
    )


def mark_changes(items: DataFrame | None, observations: DataFrame) -> DataFrame:
    """Mark each observation with whether its story ``is_new`` and the version it ``replaced``, if any.

    An observation replaces the story's previous content if the two differ; filling in null content is not a
    replacement. A version is a struct of ``seq``, ``is_stored`` and ``content_hash``, without the text.

    A pinned story can be fetched any number of times, so partitioning by story alone could cause skew. The
    first pass finds the previous version within each block of sequence numbers. The second links the blocks
    using at most two rows from each: the first row and the first row with content.
    """
    passthrough_columns = (*_RUN_KEY, "fetched_at")
    timeline = observations.select(
        "news_id",
        "seq",
        "content_hash",
        F.lit(False).alias("is_stored"),
        *passthrough_columns,
    )
    if items is not None:
        stored = items.selectExpr(
            "news_id", "last_seq AS seq", "content_hash", "true AS is_stored"
        )
        timeline = timeline.unionByName(stored, allowMissingColumns=True)

    def last_non_null(column: str, window: Window, frame_end: int) -> Column:
        return F.last(column, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    has_content = F.col("content_hash").isNotNull()
    block_window = Window.partitionBy("news_id", "block").orderBy("seq", "is_stored")
    within_blocks = timeline.withColumns(
        {
            "block": F.shiftright("seq", _BLOCK_BITS),
            "version": F.when(
                has_content, F.struct("seq", "is_stored", "content_hash")
            ),
        }
    ).withColumns(
        {
            "opens_block": F.row_number().over(block_window) == 1,
            "previous": last_non_null("version", block_window, -1),
            "closing_version": last_non_null(
                "version", block_window, Window.unboundedFollowing
            ),
        }
    )
    is_first_content = has_content & F.col("previous").isNull()
    across_blocks = within_blocks.withColumns(
        {
            "block": F.when(~(F.col("opens_block") | is_first_content), F.col("block")),
            "closing_version": F.when(is_first_content, F.col("closing_version")),
        }
    ).withColumns(
        {
            "is_new": F.col("opens_block") & (F.row_number().over(block_window) == 1),
            "previous": F.coalesce(
                "previous", last_non_null("closing_version", block_window, -1)
            ),
        }
    )
    replaced_expr = (
        "IF(content_hash != previous.content_hash, previous, NULL) AS replaced"
    )
    return across_blocks.where("NOT is_stored").selectExpr(
        "news_id", "seq", *passthrough_columns, "is_new", replaced_expr
    )


def news_revisions(
    changes: DataFrame, items: DataFrame | None, observations: DataFrame
) -> DataFrame:
    """Return the previous content and its replacement time for each row of ``changes`` that replaced a version.

    Revisions are rare, so the content rows are prefiltered before the shuffle.
    """
    contents = observations.selectExpr(
        "seq AS old_seq", "false AS is_stored", "content"
    )
    if items is not None:
        contents = contents.unionByName(
            items.selectExpr("last_seq AS old_seq", "true AS is_stored", "content")
        )
    revision_columns = (
        "seq",
        "news_id",
        "fetched_at",
        "replaced.seq AS old_seq",
        "replaced.is_stored",
    )
    revisions = materialize(
        changes.where("replaced IS NOT NULL").selectExpr(*revision_columns)
    )
    # Force a sort-merge join: repeated text compresses so well that Spark would broadcast it based on file size.
    candidates = _prefilter_by_bitmap(
        contents.where("content IS NOT NULL"), revisions
    ).hint("merge")
    return revisions.join(candidates, ["old_seq", "is_stored"]).selectExpr(
        "seq",
        "news_id",
        "content",
        "sha1(content) AS content_hash",
        "fetched_at AS replaced_at",
    )


def _prefilter_by_bitmap(df: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Keep rows whose ``old_seq`` is in ``lookup_keys`` using a bounded broadcast bitmap. May keep false positives."""
    word_index = f"pmod(shiftright(old_seq, 6), {_BITMAP_WORDS})"
    bit_mask = "shiftleft(1L, int(old_seq & 63))"
    bitmap = lookup_keys.groupBy(F.expr(f"{word_index} AS word")).agg(
        F.expr(f"bit_or({bit_mask}) AS bits")
    )
    return df.join(
        F.broadcast(bitmap),
        F.expr(f"word = {word_index} AND bits & {bit_mask} != 0"),
        "left_semi",
    )


def compute_news_load_stats(changes: DataFrame, requests: DataFrame) -> DataFrame:
    """Count new, previously seen and revised stories per run and source. Revised stories also count as seen.

    Every run in ``requests`` gets a row, even if it returned no stories.
    """
    return (
        changes.unionByName(requests.select(*_RUN_KEY), allowMissingColumns=True)
        .groupBy(*_RUN_KEY)
        .agg(
            F.expr("count(is_new) AS n_rows"),
            F.expr("count_if(is_new) AS n_new"),
            F.expr("count_if(NOT is_new) AS n_seen"),
            F.expr("count(replaced) AS n_revised"),
        )
    )


def build_fetch_log(fetched: DataFrame) -> DataFrame:
    """Return one row per request with its story count, error, and whether it hit the row cap and may be truncated."""
    return (
        fetched.groupBy(
            "api", "src", extract_day("win_start").alias("day"), "run_id", "fetch_id"
        )
        .agg(
            F.expr("min(win_start) AS win_start"),
            F.expr("max(win_end) AS win_end"),
            F.expr("count(pub_time) AS n_rows"),
            F.expr("max(error) AS error"),
            F.expr("min(fetched_at) AS fetched_at"),
            F.expr("max(seq) AS last_seq"),
        )
        .withColumn("saturated", F.col("n_rows") >= row_cap())
    )


def compute_news_day_status(fetch_log: DataFrame) -> DataFrame:
    """Count runs, failed requests and saturated requests per source and day, and flag whether the day is ``done``.

    A run completes a day if none of its requests failed and it started after that day ended. ``n_rows`` is
    the story count of the latest such run. A request may have several log rows, written by different loads.
    """
    window_stats = (
        fetch_log.groupBy(*_SOURCE_DAY_KEY, "fetch_id")
        .agg(F.expr("count(error) > 0 AS failed"), F.expr("sum(n_rows) AS n_rows"))
        .groupBy(*_SOURCE_DAY_KEY)
        .agg(
            F.count_if("failed").alias("failed_windows"),
            F.count_if(F.col("n_rows") >= row_cap()).alias("saturated_windows"),
        )
    )
    completes_day = F.expr("count(error) = 0") & (
        format_day(F.min("fetched_at")) > F.col("day")
    )
    run_stats = (
        fetch_log.groupBy(*_SOURCE_DAY_KEY, "run_id")
        .agg(
            completes_day.alias("finishes"),
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("max(last_seq) AS last_seq"),
        )
        .groupBy(*_SOURCE_DAY_KEY)
        .agg(
            F.expr("count(*) AS n_runs"),
            F.expr("bool_or(finishes) AS done"),
            F.expr("max_by(n_rows, IF(finishes, last_seq, NULL)) AS n_rows"),
        )
    )
    return run_stats.join(window_stats, _SOURCE_DAY_KEY).select(
        *_SOURCE_DAY_KEY,
        "n_runs",
        "failed_windows",
        "saturated_windows",
        "done",
        "n_rows",
    )


def find_late_arrivals(
    items: DataFrame, max_delay_seconds: int = 2 * 86_400
) -> DataFrame:
    """Return items first seen long after publication. These cause look-ahead bias in backtests that use ``pub_time``."""
    delay = F.expr("(first_seen_at - published) DIV INTERVAL 1 SECOND")
    return (
        items.withColumn("published", parse_timestamp_ntz("pub_time"))
        .select(*_STORY_COLUMNS, "first_seen_at", delay.alias("delay_seconds"))
        .where(F.col("delay_seconds") > max_delay_seconds)
    )
