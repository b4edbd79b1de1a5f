"""Test that the storage layout avoids shuffles, file listings and row group reads, and that write metrics are exact."""

from __future__ import annotations

import shutil
from datetime import datetime
from unittest import mock

import duckdb
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tapehouse import Deliveries, MarketData, Warehouse, sync
from tapehouse.jobs import dated
from tapehouse.jobs.prices import refresh_bucketed_prices
from tapehouse.sources import files
from tapehouse.sources.day_index import DayIndex
from tapehouse.sources.layout import row_counts_metric
from tests.builders import (
    make_bar,
    make_calendar_rows,
    get_data_file_mtimes,
    deliveries,
    make_factor,
    collect_sorted,
    get_physical_plan,
    get_operator_row_counts,
    override_spark_conf,
    make_table_df,
)

DAYS = ("20240130", "20240131", "20240201", "20240202")


def prices(*days: str) -> Deliveries:
    bars = [
        make_bar(code, day, close)
        for code in "ABCDE"
        for day in days
        for close in (10, 99)
    ]
    factors = [
        make_factor(code, day, 1 + DAYS.index(day))
        for code in "ABCD"
        for day in days
        if day != DAYS[1]
    ]
    return deliveries(
        trade_cal=make_calendar_rows(DAYS[0], DAYS[-1]),
        daily_kline=bars,
        adj_factor=factors,
    )


def test_bucketed_prices_are_adjusted_without_a_shuffle_and_never_served_stale(
    spark, store
):
    def read_adjusted(end: str = DAYS[-1], codes: str | None = None):
        return MarketData(Warehouse(spark, store.root)).pro_bar(
            codes, DAYS[0], end, adj="qfq"
        )

    sync(store, prices(*DAYS[:3]), start_date=DAYS[0], today=DAYS[2])
    expected = collect_sorted(read_adjusted())
    assert refresh_bucketed_prices(store, buckets=4) == ["202401", "202402"]
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(read_adjusted())
    assert (
        "Window" in plan
        and plan.count("Bucketed: true") == 2
        and "hashpartitioning" not in plan
    )
    assert "SelectedBucketsCount: 1 out of 4" in get_physical_plan(
        read_adjusted(codes="A")
    )
    assert collect_sorted(read_adjusted()) == expected

    sync(store, prices(DAYS[3]), today=DAYS[3])
    assert "Bucketed: true" not in get_physical_plan(read_adjusted())
    assert "Bucketed: true" in get_physical_plan(read_adjusted(DAYS[1]))
    expected = collect_sorted(read_adjusted())
    jan_mtimes = get_data_file_mtimes(
        f"{store.bucketed('daily_kline').folder}/month=202401"
    )
    assert (refresh_bucketed_prices(store), refresh_bucketed_prices(store)) == (
        ["202402"],
        [],
    )
    assert jan_mtimes and jan_mtimes == get_data_file_mtimes(
        f"{store.bucketed('daily_kline').folder}/month=202401"
    )

    # Simulate a new session, whose catalog has none of the bucketed tables.
    for table in spark.catalog.listTables(pattern="*_by_code_*"):
        spark.sql(f"DROP TABLE {table.name}")
    assert "Bucketed: true" in get_physical_plan(read_adjusted())
    assert collect_sorted(read_adjusted()) == expected


def minute_bars(*day_pairs: tuple[int, int]):
    rows = [
        {
            "req_date": f"202401{req_day}",
            "trade_date": f"202401{bar_day}",
            "datetime": datetime(2024, 1, bar_day, 10),
        }
        for req_day, bar_day in day_pairs
    ]
    return make_table_df("stock_minute", [row | {"order_book_id": "A"} for row in rows])


def get_requested_days(store: Warehouse, day: str) -> list[str]:
    return collect_sorted(MarketData(store).get_price("A", day, day, fields="req_date"))


def test_single_day_query_lists_only_matching_directories(spark, store, tmp_path):
    store.write_partitions(
        "stock_minute", minute_bars((10, 10), (11, 11), (12, 12), (12, 11))
    )
    store.append("stock_minute", minute_bars((15, 11), (16, 16)))
    with mock.patch.object(files, "matches", wraps=files.matches) as matches_spy:
        assert get_requested_days(store, "20240111") == [
            "20240111",
            "20240112",
            "20240115",
        ]
    patterns = [
        call.args[1].removeprefix(store.root) for call in matches_spy.call_args_list
    ]
    assert patterns == [
        "/stock_minute/req_date=20240111",
        "/_day_index/stock_minute/20240111/*",
    ]

    unindexed_root = shutil.copytree(
        store.root, tmp_path / "copy", ignore=shutil.ignore_patterns("_day_index")
    )
    for _ in range(2):
        assert get_requested_days(Warehouse(spark, unindexed_root), "20240111") == [
            "20240111",
            "20240112",
            "20240115",
        ]
        Warehouse(spark, unindexed_root).write_partitions(
            "stock_minute", minute_bars((17, 17))
        )


def test_load_interrupted_before_indexing_is_indexed_on_retry(spark, store):
    datasets = {
        "trade_cal": make_table_df(
            "trade_cal", make_calendar_rows("20240110", "20240111")
        ),
        "stock_instruments": make_table_df(
            "stock_instruments", [{"order_book_id": "A", "status": "Active"}]
        ),
        "stock_minute": minute_bars((10, 10), (11, 10)),
    }
    sync(store, Deliveries(spark, datasets=datasets), today="20240110")
    with mock.patch.object(DayIndex, "add", side_effect=OSError), pytest.raises(
        OSError
    ):
        sync(
            store,
            Deliveries(spark, datasets=datasets),
            "stock_minute",
            today="20240111",
        )
    sync(store, Deliveries(spark, datasets=datasets), "stock_minute", today="20240111")
    assert get_requested_days(store, "20240110") == ["20240110", "20240111"]


def test_bloom_filter_skips_row_groups_that_statistics_cannot_prune(spark, store):
    exprs = (
        "'20240110' AS req_date",
        "'20240110' AS trade_date",
        "TIMESTAMP_NTZ '2024-01-10 10:00:00' AS datetime",
    )
    store.write_partitions(
        "stock_minute",
        spark.range(0, 400_000, 2).selectExpr("string(id) AS order_book_id", *exprs),
    )
    metadata = f"parquet_metadata('{store.location('stock_minute')}/**/*.parquet')"
    bloom_columns = duckdb.sql(
        f"SELECT DISTINCT path_in_schema FROM {metadata} WHERE bloom_filter_offset > 0"
    )
    assert bloom_columns.fetchall() == [("order_book_id",)]

    def count_returned_and_scanned(code: str) -> tuple[int, int]:
        result_df = MarketData(store).get_price(code, "20240110", "20240110", limit=10)
        return len(result_df.collect()), sum(get_operator_row_counts(result_df, "Scan"))

    n_returned, n_scanned = count_returned_and_scanned("2468")
    assert n_returned == 1 and n_scanned < 50_000
    assert count_returned_and_scanned("2467") == (0, 0)
    with override_spark_conf(spark, {"parquet.filter.bloom.enabled": "false"}):
        assert count_returned_and_scanned("2467")[1] > 0


def test_write_metrics_stay_exact_when_tasks_are_retried(spark, store):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("stopped by the test")

    def inject_task_failure(df, *_):
        return df.mapInArrow(fail_first_attempt, df.schema)

    df = spark.range(0, 50_000, 1, 2).selectExpr(
        "string(id) AS ts_code", "string(20240110 + id % 3) AS trade_date"
    )
    with mock.patch(
        "tapehouse.sources.layout.spread_over_folders", inject_task_failure
    ):
        assert store.write_snapshot("basic", df) == 50_000
        metrics = store.write_partitions(
            "adj_factor", df, {"days": row_counts_metric(F.col("trade_date"), 3)}
        )
    assert sorted(metrics["days"]) == [
        ("20240110", 16_667),
        ("20240111", 16_667),
        ("20240112", 16_666),
    ]


def test_load_fails_if_source_changes_after_planning_and_recovers_on_retry(store):
    truncate_source = mock.patch.object(dated, "_rows_of", lambda df, *_: df.limit(1))
    with truncate_source, pytest.raises(RuntimeError, match="10 rows were planned"):
        sync(store, prices(DAYS[0]), "trade_cal, daily_kline", today=DAYS[0])
    sync(store, prices(DAYS[0]), "daily_kline", today=DAYS[0])
    assert store.read("daily_kline").count() == 10
