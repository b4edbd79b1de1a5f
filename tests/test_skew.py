"""Data skew tests: when a hot key holds at least a third of the rows, no single task may receive all of them."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from tapehouse.operators import adjust, news
from tapehouse.operators.backtest import evaluate_factors
from tapehouse.operators.calendar import flag_instrument_days
from tapehouse.operators.minutes import filter_active_instrument_bars
from tapehouse.operators.news_history import build_log_entries
from tapehouse.operators.selection import filter_isin
from tests.builders import (
    make_calendar_rows,
    get_data_file_mtimes,
    make_fetched_news,
    collect_sorted,
    override_spark_conf,
    make_table_df,
)

N_ROWS = 300_000


@pytest.fixture
def small_tasks(spark):
    """Scale the AQE advisory partition size down to suit the test data."""
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    yield
    spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")


def get_plan_operators(df, capsys):
    """Return the physical plan's operators, from the root down to the scans."""
    df.explain()
    return [line.lstrip(" +-:") for line in capsys.readouterr().out.splitlines()]


def test_duplicate_bars_are_partially_aggregated_before_shuffle(spark, capsys):
    value_exprs = [
        f"double(id + 1) AS {name}" for name in (*adjust.BAR_VALUES, "adj_factor")
    ]
    key_exprs = ["string(id % 2) AS ts_code", "string(20240102 + id % 2) AS trade_date"]
    duplicates = spark.range(N_ROWS).selectExpr("id AS seq", *key_exprs, *value_exprs)
    adjusted = adjust.adjust_hfq(duplicates, duplicates)

    operators = get_plan_operators(adjusted, capsys)
    for scan_index in (i for i, op in enumerate(operators) if op.startswith("Range")):
        first_wide_op = next(
            op
            for op in reversed(operators[:scan_index])
            if re.match("Exchange|.*Aggregate", op)
        )
        assert "partial_min_by" in first_wide_op
    assert collect_sorted(adjusted, "close") == [1, 4]


def test_news_windows_partition_hot_key_by_block(spark, capsys):
    observations = spark.range(N_ROWS).selectExpr(
        "string(id % 3 = 0) AS news_id",
        "id AS seq",
        "string(id DIV 1000) AS content_hash",
        *("1 AS run_id", "'news' AS api", "'wire' AS src", "NULL AS fetched_at"),
    )
    changes = news.mark_changes(None, observations)

    shuffles = [
        op for op in get_plan_operators(changes, capsys) if op.startswith("Exchange")
    ]
    assert shuffles
    assert all("block" in shuffle for shuffle in shuffles)
    assert collect_sorted(
        changes.selectExpr("count_if(is_new)", "count(replaced)").toDF("new", "revised")
    ) == [(2, 2 * 299)]


def test_skewed_date_partition_is_written_by_multiple_tasks(spark, store, small_tasks):
    bars = spark.range(N_ROWS, numPartitions=12).selectExpr(
        "string(id) AS ts_code",
        "string(IF(id % 3 = 0, 20240131, 20240101 + id % 29)) AS trade_date",
    )
    store.write_partitions("daily_kline", bars)
    files_per_date = Counter(
        path.parent.name for path in get_data_file_mtimes(store.location("daily_kline"))
    )
    assert files_per_date["trade_date=20240131"] > 1
    assert store.read("daily_kline").count() == N_ROWS


def filter_requested_bars(bars, master):
    return filter_isin(bars, "order_book_id", master)


def flag_bars(bars, master):
    dated_bars = bars.selectExpr(
        "id", "order_book_id AS ts_code", "'20240102' AS trade_date"
    )
    listings = master.selectExpr("order_book_id AS ts_code", "'SSE' AS exchange")
    return flag_instrument_days(
        dated_bars,
        listings,
        make_table_df("trade_cal", make_calendar_rows("20240101", "20240105")),
    )


@pytest.mark.parametrize(
    "join", [filter_active_instrument_bars, filter_requested_bars, flag_bars]
)
def test_skewed_join_with_large_master_is_split_across_tasks(spark, small_tasks, join):
    bars = spark.range(N_ROWS, numPartitions=12).selectExpr(
        "id", "string(IF(id % 3 > 0, 0, id)) AS order_book_id"
    )
    master = spark.range(N_ROWS).selectExpr("string(id) AS order_book_id")
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
    }
    with override_spark_conf(spark, skew_join_conf):
        partition_ids = (
            join(bars, master)
            .selectExpr("id", "spark_partition_id() AS task")
            .toPandas()["task"]
        )
    assert (
        len(partition_ids) == N_ROWS and partition_ids.value_counts().max() < N_ROWS / 4
    )


def test_mean_rank_join_splits_tied_values_by_block(spark, capsys):
    exposures = spark.range(90_000).selectExpr(
        "string(id) AS ts_code",
        "'20240102' AS trade_date",
        "double(id) AS forward_return",
        "greatest(id, 30000D) size",
    )
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        factor_metrics = evaluate_factors(exposures, ["size"])
        joins = [
            op
            for op in get_plan_operators(factor_metrics, capsys)
            if op.startswith("SortMergeJoin")
        ]
        assert joins and all("block" in join for join in joins)
        assert collect_sorted(factor_metrics, "rank_ic") == [
            pytest.approx((26 / 27) ** 0.5, abs=1e-5)
        ]


def test_duplicate_stories_are_partially_aggregated_before_versioning(spark, capsys):
    story = make_fetched_news([{"title": "pinned"}])
    duplicates = story.drop("seq", "content").join(
        spark.range(N_ROWS).selectExpr("id AS seq", "string(id) AS content")
    )
    entries = build_log_entries(
        news.upsert_news(None, news.observe(story.limit(0))), news.observe(duplicates)
    )
    operators = [
        op
        for op in get_plan_operators(entries, capsys)
        if re.match("Exchange|.*Aggregate", op)
    ]
    assert "partial_" in operators[-1]
    assert collect_sorted(entries, "content", "is_new") == [(str(N_ROWS - 1), True)]
