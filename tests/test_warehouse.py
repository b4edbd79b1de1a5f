from __future__ import annotations

import threading
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tapehouse import DateRange, MarketData, TableNotLoaded
from tapehouse.catalog import table_named
from tapehouse.catalog.table import parse_column_types
from tapehouse.session import (
    MAX_CONCURRENT_JOBS,
    run_concurrently,
    new_scratch_path,
    get_shared_dir,
)
from tapehouse.sources.evolving import read_with_schema_evolution
from tests.builders import make_bar, make_df, collect_sorted, make_table_df


def with_injected_failure(df):
    """Return a version of the DataFrame that raises an error when evaluated."""
    return df.repartition(2).withColumn(
        "ts_code", F.raise_error(F.concat("ts_code")).cast("string")
    )


def test_read_prunes_date_partitions_and_columns(store, capsys):
    store.write_partitions(
        "daily_kline",
        make_table_df(
            "daily_kline", [make_bar("A", f"2024010{day}") for day in range(1, 6)]
        ),
    )
    result_df = MarketData(store).daily(
        ts_code="A,B", start_date="20240102", end_date="20240103", fields="close"
    )
    assert sorted(path.split("/")[-2] for path in result_df.inputFiles()) == [
        "trade_date=20240102",
        "trade_date=20240103",
    ]
    result_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "PushedFilters: [In(ts_code, [A,B])]" in plan
    assert "ReadSchema: struct<ts_code:string,close:double>" in plan


def test_read_prunes_key_partitions(store):
    index_codes = ["399300.SZ", "000905.SH", "an odd/name=*"]
    weights = [{"index_code": code, "trade_date": "20240131"} for code in index_codes]
    store.write_partitions("index_weight", make_table_df("index_weight", weights))
    market = MarketData(store)
    assert len(market.index_weight(index_code=index_codes[0]).inputFiles()) == 1
    assert (
        collect_sorted(market.index_weight(index_code=index_codes[2]), "index_code")
        == index_codes[2:]
    )
    assert market.index_weight(index_code="unknown").isEmpty()
    assert market.index_weight().count() == 3


def test_read_distinguishes_unloaded_table_from_empty_date_range(store):
    with pytest.raises(TableNotLoaded):
        store.read("daily_kline")
    store.write_partitions(
        "daily_kline", make_table_df("daily_kline", [make_bar("A", "20240102")])
    )
    empty_df = store.read("daily_kline", DateRange("20250101"))
    assert empty_df.isEmpty()
    assert dict(empty_df.dtypes) == table_named("daily_kline").stored_columns


def test_minute_and_news_reads_raise_when_table_not_loaded(store):
    with pytest.raises(TableNotLoaded, match="stock_minute"):
        MarketData(store).get_price("A")
    with pytest.raises(TableNotLoaded, match="news_items"):
        MarketData(store).news("20240102", "20240102")


def test_failed_partition_write_preserves_existing_data(store):
    store.write_partitions(
        "daily_kline", make_table_df("daily_kline", [make_bar("A", "20240102")])
    )
    with pytest.raises(PySparkException):
        store.write_partitions(
            "daily_kline",
            with_injected_failure(
                make_table_df("daily_kline", [make_bar("B", "20240102")])
            ),
        )
    assert collect_sorted(store.read("daily_kline"), "ts_code") == ["A"]


def test_read_ignores_uncommitted_snapshot(store):
    store.write_snapshot("basic", make_table_df("basic", [{"ts_code": "A"}]))
    make_table_df("basic", [{"ts_code": "half written"}]).write.parquet(
        f"{store.root}/basic/edition-000002"
    )
    assert collect_sorted(store.read("basic"), "ts_code") == ["A"]
    store.write_snapshot("basic", make_table_df("basic", [{"ts_code": "C"}]))
    assert collect_sorted(store.read("basic"), "ts_code") == ["C"]


def test_schema_evolution_merges_added_columns(spark, tmp_path):
    make_df("b:d a", [(1, "old")]).write.parquet(f"{tmp_path}/1")
    make_df("extra a b:d", [("", "new", 2)]).write.parquet(f"{tmp_path}/2")
    merged_df = read_with_schema_evolution(
        spark, f"{tmp_path}/*", parse_column_types("a b:d never:l")
    )
    assert merged_df.dtypes == [
        ("a", "string"),
        ("b", "double"),
        ("never", "bigint"),
        ("extra", "string"),
    ]
    assert collect_sorted(merged_df) == [("new", 2, None, ""), ("old", 1, None, None)]


def test_scratch_paths_are_unique_and_under_shared_dir(spark):
    first = new_scratch_path(spark, "x")
    second = new_scratch_path(spark, "x")
    assert first != second
    assert first.startswith(get_shared_dir(spark))


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session)


def test_run_concurrently_cancels_pending_jobs_on_failure(spark):
    started = []

    def job(job_id):
        started.append(job_id)
        if job_id == 0:
            raise KeyError(job_id)
        threading.Event().wait(0.5)

    with pytest.raises(KeyError):
        run_concurrently(spark, job, range(10 * MAX_CONCURRENT_JOBS))
    assert len(started) < 10 * MAX_CONCURRENT_JOBS
