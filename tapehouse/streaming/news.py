"""Incrementally update news items and their revisions as fetches arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tapehouse.jobs.news import merge_stories
from tapehouse.jobs.upkeep import merge_small_loads
from tapehouse.sources import Warehouse
from tapehouse.sources.ledger import Cursor, Ledger
from tapehouse.streaming.landing import Landing

LANDED_SCHEMA = """seq bigint, run_id bigint, api string, src string, pub_time string, title string, content string,
    channels string, fetched_at timestamp_ntz"""


def stream_news(store: Warehouse, landing: Landing) -> StreamingQuery:
    """Merge fetches into the stored news items. Fetches must land in arrival order and can revise a story of any age.

    Each micro-batch's changes are committed atomically with its ID, so a replayed batch is detected and skipped.
    Earlier loads are compacted periodically, so a long-running stream does not accumulate directories to read.
    """
    landing.require_whole_drops("news fetches")

    def merge_batch(batch_df: DataFrame, load_id: str) -> None:
        if store.last_commit("news_items").batch == load_id:
            return
        merge_small_loads(store, "news_items")
        with store.one_commit() as transaction:
            changes_df = merge_stories(transaction, batch_df)
            Ledger(transaction).advance_to(
                "news_items",
                Cursor(last_seq=changes_df.selectExpr("max(seq)").first()[0]),
            )
            transaction.note_batch("news_items", load_id)

    return landing.start(store.spark, LANDED_SCHEMA, merge_batch)
