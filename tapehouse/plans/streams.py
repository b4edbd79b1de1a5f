"""Replay recorded deliveries through the streaming jobs, restarting partway through, and return the stored output."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapehouse.jobs.quality import FACTOR_TABLES, TARGETS
from tapehouse.operators.quality import PARTITION_KEY
from tapehouse.plans.news import read_stored_items
from tapehouse.plans.setting import (
    rename_table_name_to_feed,
    create_loaded_warehouse,
    create_warehouse,
)
from tapehouse.session import new_scratch_path
from tapehouse.sources import Deliveries, Warehouse
from tapehouse.sources.deliveries import NEWS_DATASET
from tapehouse.streaming import bars, jumps, minutes, news
from tapehouse.streaming.landing import (
    Landing,
    arrival_time_seconds,
    replay,
    replay_backlog,
)

_FACTORS_AND_BARS = (*FACTOR_TABLES, *(TARGETS[name].bars for name in FACTOR_TABLES))


def _create_landing(spark: SparkSession) -> Landing:
    base_dir = new_scratch_path(spark, "stream")
    return Landing(f"{base_dir}/landing", f"{base_dir}/checkpoint")


def _replay_stream(
    warehouse: Warehouse,
    start_stream: Callable[[Warehouse, Landing], StreamingQuery],
    history_df: DataFrame,
    order_col: Column,
) -> None:
    landing = _create_landing(warehouse.spark)
    replay(history_df, order_col, landing, partial(start_stream, warehouse, landing))


def stream_load_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bars stored by a stream that loads each trading day once per feed, on arrival."""
    warehouse = create_loaded_warehouse(spark, folder, "trade_cal")
    feeds = ["daily_kline", "fund_daily", "fut_daily", "opt_daily"]
    history_df = Deliveries(spark, folder).dataset("daily_bars")
    _replay_stream(
        warehouse,
        partial(bars.stream_load, names=feeds),
        history_df,
        arrival_time_seconds(),
    )
    value_columns = ("open", "high", "low", "close", "vol", "amount")
    return rename_table_name_to_feed(warehouse.stack(feeds)).select(
        "seq", "feed", "ts_code", "trade_date", *value_columns
    )


def stream_load_and_check(spark: SparkSession, folder: str) -> DataFrame:
    """Stream bars without a trading-day filter, validate each load and return the data quality findings."""
    warehouse = create_warehouse(spark)
    history_df = Deliveries(spark, folder).dataset("daily_bars")
    _replay_stream(
        warehouse,
        partial(bars.stream_load, trading_days_only=False, check=True),
        history_df,
        arrival_time_seconds(),
    )
    return warehouse.read("load_findings").drop("load_id")


def stream_factor_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Stream bars and adjustment factors, validate each load and return the findings for the factor tables."""
    warehouse = create_warehouse(spark)
    history_df = rename_table_name_to_feed(
        Deliveries(spark, folder).stack(_FACTORS_AND_BARS)
    )
    start_stream = partial(
        bars.stream_load, names=_FACTORS_AND_BARS, trading_days_only=False, check=True
    )
    _replay_stream(warehouse, start_stream, history_df, arrival_time_seconds())
    return (
        warehouse.read("load_findings")
        .where(F.col("table_name").isin(*FACTOR_TABLES))
        .drop("load_id")
    )


def stream_split_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Replay a backlog with deliveries split across micro-batches and count rows, codes and findings per stored date."""
    warehouse = create_loaded_warehouse(spark, folder, "trade_cal")
    table_names = ["stock_st", "suspend_d", "adj_factor", "index_weight"]
    history_df = rename_table_name_to_feed(Deliveries(spark, folder).stack(table_names))
    start_stream = partial(bars.stream_load, warehouse, names=table_names, check=True)
    replay_backlog(
        history_df,
        ["fetched_at", "ts_code", "con_code"],
        _create_landing(spark),
        start_stream,
    )

    count_aggs = (
        F.expr("count(*) AS n_rows"),
        F.expr("count(DISTINCT coalesce(ts_code, con_code)) AS n_codes"),
    )
    counts_df = (
        warehouse.stack(table_names)
        .fillna("", ["index_code"])
        .groupBy("table_name", "index_code", "trade_date")
        .agg(*count_aggs)
    )
    finding_aggs = (F.expr("count(*) AS n_findings"), F.expr("sum(n_bad) AS n_bad"))
    findings_df = (
        warehouse.read("load_findings").groupBy(*PARTITION_KEY).agg(*finding_aggs)
    )
    return (
        counts_df.join(findings_df, PARTITION_KEY, "left")
        .fillna(0)
        .select(*counts_df.columns, "n_findings", "n_bad")
    )


def stream_minute_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Stream minute bars and return the final daily totals, including late-arriving deliveries."""
    warehouse = create_warehouse(spark)
    history_df = Deliveries(spark, folder).dataset("minute_bars")
    _replay_stream(
        warehouse,
        minutes.stream_minute_sums,
        history_df.select(*minutes.LANDED_COLUMNS),
        arrival_time_seconds(),
    )
    return minutes.get_current_minute_sums(warehouse)


def stream_news_items(spark: SparkSession, folder: str) -> DataFrame:
    """Stream news fetches and return the final items with their stored revision counts."""
    warehouse = create_warehouse(spark)
    _replay_stream(
        warehouse,
        news.stream_news,
        Deliveries(spark, folder).dataset(NEWS_DATASET),
        F.col("seq"),
    )
    revision_counts_df = (
        warehouse.read("news_revisions")
        .groupBy("news_id")
        .agg(F.count("*").alias("n_revisions"))
    )
    return (
        read_stored_items(warehouse)
        .join(revision_counts_df, "news_id", "left")
        .fillna(0, ["n_revisions"])
    )


def stream_return_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """Stream bars and factors in batches of complete trade dates and return the detected adjusted-return jumps."""
    warehouse = create_warehouse(spark)
    history_df = rename_table_name_to_feed(
        Deliveries(spark, folder).stack(_FACTORS_AND_BARS)
    ).select(*jumps.LANDED_COLUMNS)
    _replay_stream(
        warehouse,
        jumps.stream_return_jumps,
        history_df,
        F.col("trade_date").cast("bigint"),
    )
    return warehouse.read("return_jumps").drop("load_id")
