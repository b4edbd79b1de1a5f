"""Incrementally load the news tables and their title index, search them, and rebuild them from the raw archive."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.catalog import table_named
from tapehouse.functions.dates import DateRange
from tapehouse.jobs.upkeep import merge_small_loads
from tapehouse.operators.news import (
    build_fetch_log,
    entries_to_items,
    mark_changes,
    compute_news_day_status,
    compute_news_load_stats,
    news_revisions,
    observe,
    publication_day,
)
from tapehouse.operators.news_history import (
    build_log_entries,
    build_version_history,
    compact_log_entries,
)
from tapehouse.operators.title_index import (
    match_keywords,
    plan_searches,
    title_postings,
    extract_trigrams,
    summarize_watch_list,
)
from tapehouse.session import materialize, run_concurrently, materialize_to_table
from tapehouse.sources import Warehouse
from tapehouse.sources.archive import archive_raw, read_archive
from tapehouse.sources.layout import hash_bucket_column
from tapehouse.sources.ledger import Cursor, Ledger


def archive_folder(store: Warehouse) -> str:
    """Return the path of the warehouse's raw news archive."""
    return f"{store.root}/news_archive"


def sync_news(store: Warehouse, fetched: DataFrame) -> DataFrame:
    """Ingest the rows fetched since the last run, and return their counts per run and source.

    The rows are archived and the status of each requested day is recomputed; both steps are idempotent.
    The changed stories, their revisions, the title index, the request log and the cursor are committed atomically.
    """
    cursor = Ledger(store).cursor("news_items")
    if cursor.last_seq is not None:
        fetched = fetched.where(F.col("seq") > cursor.last_seq)
    requests = materialize(build_fetch_log(fetched))
    last_seq, days = requests.agg(F.max("last_seq"), F.collect_set("day")).first()
    first_day = min(days, default=None)
    last_day = max(days, default=None)

    if last_seq is not None:
        merge_small_loads(store, "news_items")
        archived_seqs = read_archive(
            store.spark, archive_folder(store), DateRange(first_day, last_day)
        ).select("seq")
        archive_raw(
            fetched.join(archived_seqs, "seq", "left_anti"), archive_folder(store)
        )
    with store.one_commit() as staged:
        changes = merge_stories(staged, fetched)
        if last_seq is not None:
            staged.append_load("news_fetches", requests)
            previous_requests = store.scan("news_fetches").where(
                F.col("day").isin(days) | F.col("day").isNull()
            )
            store.write_partitions(
                "news_days",
                compute_news_day_status(previous_requests.unionByName(requests)),
            )
            Ledger(staged).advance_to("news_items", Cursor(last_day, last_seq))
    return compute_news_load_stats(changes, requests)


def merge_stories(staged: Warehouse, fetched: DataFrame) -> DataFrame:
    """Merge rows that arrived after all stored data into the news tables, and return them with their changes marked.

    Only the affected publication-day partitions are read, and writes are append-only. ``staged`` should be a
    view from :meth:`~tapehouse.sources.Warehouse.one_commit` in which the caller also checkpoints its progress.
    """
    observations = observe(fetched)
    days = observations.agg(F.collect_set(publication_day())).first()[0]
    return _write_stories(
        staged,
        entries_to_items(staged.scan_folders("news_items", pub_day=days)),
        observations,
    )


def rebuild_news(store: Warehouse, archive_path: str | None = None) -> None:
    """Rebuild the stories, their revisions and the title index from the raw archive alone, replacing existing data."""
    observations = materialize_to_table(
        observe(read_archive(store.spark, archive_path or archive_folder(store))),
        "observations",
    )
    with store.one_commit() as staged:
        _write_stories(
            staged,
            entries_to_items(store.scan_folders("news_items", pub_day=[])),
            observations,
            replacing=True,
        )
        Ledger(staged).advance_to(
            "news_items", Cursor(*observations.agg(F.max("day"), F.max("seq")).first())
        )


def _write_stories(
    staged: Warehouse,
    items: DataFrame,
    observations: DataFrame,
    replacing: bool = False,
) -> DataFrame:
    to_materialize = (
        mark_changes(items, observations),
        build_log_entries(items, observations),
    )
    changes, entries = run_concurrently(
        staged.spark,
        lambda df: materialize_to_table(df, "news-changes"),
        to_materialize,
    )
    loads = {
        "news_items": entries.drop("is_new"),
        "news_revisions": news_revisions(changes, items, observations),
        "title_postings": title_postings(entries.where("is_new")),
    }
    staged.append_loads(loads, replacing)
    return changes


def compact_news(store: Warehouse) -> None:
    """Compact all loads of the news tables into one so that reads open fewer files. Query results are unchanged."""
    loads = {name: store.scan(name) for name in ("news_revisions", "title_postings")}
    with store.one_commit() as staged:
        staged.append_loads(
            loads | {"news_items": compact_log_entries(store.scan("news_items"))},
            replacing=True,
        )


def story_versions(store: Warehouse) -> DataFrame:
    """Return every version of each stored story with its validity interval."""
    return build_version_history(store.scan("news_items"))


class SearchResults(NamedTuple):
    """One row per keyword and story in ``matches``, and one per keyword, matched or not, in ``summary``."""

    matches: DataFrame
    summary: DataFrame


def search_watch_list(store: Warehouse, keywords: DataFrame) -> SearchResults:
    """Search the title index for each ``keyword`` in a watch list of any size, skipping null or too-short keywords.

    Only the index partitions for the keywords' trigrams are read, in a single scan filtered to those trigrams.
    """
    trigrams = keywords.select(
        F.explode(extract_trigrams("keyword")).alias("trigram")
    ).distinct()
    buckets = trigrams.agg(
        F.collect_set(hash_bucket_column(table_named("title_postings")))
    ).first()[0]
    postings = store.scan_folders("title_postings", bucket=buckets).join(
        trigrams, "trigram", "left_semi"
    )
    postings = materialize_to_table(postings, "postings")
    searches = materialize_to_table(plan_searches(keywords, postings), "searches")
    matches = match_keywords(searches, postings)
    return SearchResults(matches, summarize_watch_list(searches, matches))
