"""Plans for archiving, deduplicating, querying and searching fetched news."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.api import MarketData
from tapehouse.catalog import table_named
from tapehouse.functions.dates import format_day
from tapehouse.jobs import news as news_jobs
from tapehouse.operators import news, news_search, news_windows
from tapehouse.operators.arrivals import union_shards
from tapehouse.plans.setting import (
    get_deduplicated_source,
    create_warehouse,
    create_market_data,
)
from tapehouse.session import create_literal_df, new_scratch_path
from tapehouse.sources import Deliveries, Warehouse
from tapehouse.sources.archive import archive_raw, read_archive
from tapehouse.sources.deliveries import NEWS_DATASET

_QUERY_DATE_RANGE = ("20241209", "20250131")
_WATCH_LIST_KEYWORDS = ("etf", "100%_", "成交明显放大")


def _read_fetched_news(spark: SparkSession, folder: str) -> DataFrame:
    return Deliveries(spark, folder).dataset(NEWS_DATASET)


def _create_archive(spark: SparkSession, folder: str) -> str:
    raw_news = _read_fetched_news(spark, folder)
    archive_path = new_scratch_path(spark, "archive")
    archive_raw(raw_news, archive_path)
    return archive_path


def _load_monthly(store: Warehouse, folder: str) -> Iterator[str]:
    """Load news in one batch per fetch month, oldest first, yielding each month after it is stored."""
    raw_news = _read_fetched_news(store.spark, folder)
    fetch_month = F.substring(format_day("fetched_at"), 1, 6)
    for load_month in sorted(raw_news.agg(F.collect_set(fetch_month)).first()[0]):
        news_jobs.sync_news(store, raw_news.where(fetch_month == load_month))
        yield load_month


def _load_news_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    store = create_warehouse(spark)
    news_jobs.sync_news(store, _read_fetched_news(spark, folder))
    return store


def read_stored_items(store: Warehouse) -> DataFrame:
    """Read news items from the warehouse, excluding internal metadata columns."""
    return store.read("news_items").select(*table_named("news_items").columns)


def sync_news(spark: SparkSession, folder: str) -> DataFrame:
    """Archive, merge and log all fetches, then return one stored item per story."""
    return read_stored_items(_load_news_warehouse(spark, folder))


def news_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every story version with its validity interval, after monthly loads and compaction."""
    store = create_warehouse(spark)
    if list(_load_monthly(store, folder)):
        news_jobs.compact_news(store)
    return news_jobs.story_versions(store)


def index_news_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize title index matches for instrument names and watch list keywords after each monthly load."""
    store = create_warehouse(spark)
    instrument_names = Deliveries(spark, folder).dataset("instruments").select("name")
    keywords = create_literal_df(
        spark, zip(_WATCH_LIST_KEYWORDS), "keyword string"
    ).union(instrument_names)

    def summarize_matches(month: str) -> DataFrame:
        return news_jobs.search_watch_list(store, keywords).summary.select(
            F.lit(month).alias("load_month"), "*"
        )

    return union_shards(
        [summarize_matches(month) for month in _load_monthly(store, folder)]
        or [summarize_matches("").limit(0)]
    )


def search_stored_news(spark: SparkSession, folder: str) -> DataFrame:
    """Return eight weeks of ETF news flashes with their content, using the stored title index."""
    return MarketData(_load_news_warehouse(spark, folder)).news(
        *_QUERY_DATE_RANGE, keyword="ETF"
    )


def query_news_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored news flashes as of mid-January, excluding later stories and revisions."""
    return MarketData(_load_news_warehouse(spark, folder)).news(
        *_QUERY_DATE_RANGE, as_of="2025-01-15 12:00:00"
    )


def archive_raw_news(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip all fetched stories through the compressed archive, which must be lossless."""
    metadata_columns = (
        "seq",
        "api",
        "src",
        "day",
        "fetched_at",
        "win_start",
        "win_end",
    )
    archived_news = read_archive(spark, _create_archive(spark, folder))
    return archived_news.select(
        *metadata_columns, "pub_time", "title", "content", "channels"
    )


def rebuild_news_from_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the news store using only the raw archive and return its items."""
    store = create_warehouse(spark)
    news_jobs.rebuild_news(store, _create_archive(spark, folder))
    return read_stored_items(store)


def news_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the previous content for each story revision."""
    observations = news.observe(_read_fetched_news(spark, folder))
    return news.news_revisions(
        news.mark_changes(None, observations), None, observations
    )


def news_load_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, previously seen and revised stories per run and source."""
    raw_news = _read_fetched_news(spark, folder)
    return news.compute_news_load_stats(
        news.mark_changes(None, news.observe(raw_news)),
        raw_news.where("pub_time IS NULL"),
    )


def news_fetch_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return each news request with its story count, error and a flag for possible truncation at the row limit."""
    return news.build_fetch_log(_read_fetched_news(spark, folder)).drop("last_seq")


def news_day_status(spark: SparkSession, folder: str) -> DataFrame:
    """Report fetch completeness and failed or truncated requests per source and day."""
    return news.compute_news_day_status(
        news.build_fetch_log(_read_fetched_news(spark, folder))
    )


def query_major_news(spark: SparkSession, folder: str) -> DataFrame:
    """Return eight weeks of long-form articles from all sources, newest first."""
    return create_market_data(spark, folder).major_news(*_QUERY_DATE_RANGE)


def query_news_flashes(spark: SparkSession, folder: str) -> DataFrame:
    """Return eight weeks of news flashes from one source with their latest content, newest first."""
    return create_market_data(spark, folder).news(*_QUERY_DATE_RANGE, src="lanqiwire")


def search_news_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return all stories whose title mentions ETFs."""
    matches = news_search.search_fetched(_read_fetched_news(spark, folder), "etf")
    return matches.select("news_id", "api", "src", "pub_time", "title")


def news_stock_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each (story, stock) pair where the stock's name appears in the title."""
    source = get_deduplicated_source(spark, folder)
    return news_search.find_stock_mentions(
        source.read("news_items"), source.read("basic")
    )


def news_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Find stories first seen over two days after publication, which would cause look-ahead bias in backtests."""
    return news.find_late_arrivals(
        get_deduplicated_source(spark, folder).read("news_items")
    )


def split_news_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the request windows needed to fully refetch each source and day."""
    return news_windows.split_windows(
        get_deduplicated_source(spark, folder).read("news_items")
    )
