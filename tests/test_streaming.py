"""Streaming tests covering micro-batches, restarts and replays. A batch whose handler failed is replayed on restart."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import partial
from unittest import mock

import pytest

from tapehouse import sync
from tapehouse.catalog import table_named
from tapehouse.sources.ledger import Ledger
from tapehouse.streaming import bars, jumps, minutes, news
from tapehouse.streaming.landing import Landing
from tests.builders import (
    NEXT_DAY_FETCHED_AT,
    NAN,
    make_bar,
    make_calendar_rows,
    deliveries,
    make_factor,
    make_fetched_news,
    collect_sorted,
    make_records_df,
    override_spark_conf,
    crash_before_write,
    make_table_df,
)

MONDAY = "20240108"
TUESDAY = "20240109"
WEDNESDAY = "20240110"
SATURDAY = "20240113"


@pytest.fixture
def landing(tmp_path) -> Landing:
    return Landing(str(tmp_path / "landing"), str(tmp_path / "checkpoint"))


class CrashBeforeCommit(Landing):
    """Landing source that processes each batch fully, then fails before the checkpoint commit."""

    def start(self, spark, schema, handle, transform=None):
        def handle_and_fail(batch, load_id):
            handle(batch, load_id)
            raise RuntimeError("stopped by the test")

        return super().start(spark, schema, handle_and_fail, transform)


def run_and_replay_batch(start_stream, store, landing, **options):
    """Process the landed files, crash before the checkpoint commit, then restart to replay the same batch."""
    with pytest.raises(Exception, match="stopped by the test"):
        start_stream(
            store, CrashBeforeCommit(landing.folder, landing.checkpoint), **options
        ).awaitTermination()
    start_stream(store, landing, **options).awaitTermination()


def make_stock_bars(*rows):
    return make_table_df("daily_kline", rows).selectExpr("*", "'daily_kline' AS feed")


def test_late_dates_are_loaded_and_checked_exactly_once(store, landing):
    sync(store, deliveries(trade_cal=make_calendar_rows("20240101", "20240131")))
    landing.drop(
        make_stock_bars(make_bar("A", TUESDAY, vol=0), make_bar("A", SATURDAY, vol=0))
    )
    run_and_replay_batch(
        bars.stream_load, store, landing, names=["daily_kline"], check=True
    )
    landing.drop(
        make_stock_bars(
            make_bar("B", TUESDAY, vol=0, fetched_at=NEXT_DAY_FETCHED_AT),
            make_bar("A", MONDAY, low=0, fetched_at=NEXT_DAY_FETCHED_AT),
        )
    )
    with crash_before_write("cursors"):
        bars.stream_load(store, landing, ["daily_kline"], check=True).awaitTermination()
    bars.stream_load(store, landing, ["daily_kline"], check=True).awaitTermination()

    assert collect_sorted(store.read("daily_kline"), "trade_date", "ts_code") == [
        (MONDAY, "A"),
        (TUESDAY, "A"),
    ]
    findings = collect_sorted(
        store.read("load_findings"), "trade_date", "rule", "n_bad"
    )
    assert findings == [(MONDAY, "positive_prices", 1), (TUESDAY, "positive_vol", 1)]


def test_load_continues_after_quality_check_failure(store, landing, caplog):
    landing.drop(make_stock_bars(make_bar("A", SATURDAY)))
    with mock.patch.object(
        bars, "check_load", side_effect=RuntimeError("broken check")
    ):
        bars.stream_load(
            store, landing, ["daily_kline"], trading_days_only=False, check=True
        ).awaitTermination()
    assert store.read("daily_kline").count() == 1
    assert "broken check" in caplog.text
    assert collect_sorted(store.read("load_checks"), "tables", "error") == [
        ("daily_kline", "RuntimeError('broken check')")
    ]


def test_factors_are_checked_against_previously_loaded_bars(store, landing):
    table_names = ["daily_kline", "adj_factor"]
    early_bars = [make_bar(code, MONDAY) for code in "AB"]
    late_bars = [make_bar("B", TUESDAY, fetched_at=NEXT_DAY_FETCHED_AT)]
    factors = [
        make_factor("A", day, value, fetched_at=NEXT_DAY_FETCHED_AT)
        for day, value in ((MONDAY, 1), (TUESDAY, 0), (TUESDAY, 1))
    ]
    for batch in (
        deliveries(daily_kline=early_bars, adj_factor=[]),
        deliveries(daily_kline=late_bars, adj_factor=factors),
    ):
        landing.drop(batch.stack(table_names).withColumnRenamed("table_name", "feed"))
        bars.stream_load(
            store, landing, table_names, trading_days_only=False, check=True
        ).awaitTermination()
    assert collect_sorted(
        store.read("load_findings"), "trade_date", "rule", "n_bad"
    ) == [
        (MONDAY, "adjustment_market_coverage", 1),
        (TUESDAY, "duplicate_key", 2),
        (TUESDAY, "positive_adj_factor", 1),
    ]
    assert collect_sorted(store.read("load_checks"), "error") == [None, None]


def test_delivery_split_across_batches_loads_all_rows(store, landing):
    delivery = make_stock_bars(
        make_bar("A", MONDAY), make_bar("A", MONDAY), make_bar("B", MONDAY)
    )
    for predicate in ("seq = 1", "seq > 1"):
        landing.drop(delivery.where(predicate))
        run_and_replay_batch(
            bars.stream_load,
            store,
            landing,
            names=["daily_kline"],
            trading_days_only=False,
        )
    assert collect_sorted(store.read("daily_kline"), "seq") == [1, 2, 3]
    assert collect_sorted(
        Ledger(store).manifest("daily_kline"), "status", "n_rows"
    ) == [("written", 3)]


def test_size_limited_backlog_preserves_identical_rows_across_batches(store, landing):
    st_df = make_table_df(
        "stock_st", [{"ts_code": "A", "trade_date": MONDAY}]
    ).selectExpr("*", "'stock_st' AS feed")
    for _ in range(2):
        landing.drop(st_df)
    query = bars.stream_load(
        store, replace(landing, max_bytes=1), ["stock_st"], trading_days_only=False
    )
    query.awaitTermination()
    assert (query.lastProgress.batchId, store.read("stock_st").count()) == (1, 2)

    landing.drop(st_df)
    with crash_before_write("manifest"):
        bars.stream_load(
            store, landing, ["stock_st"], trading_days_only=False
        ).awaitTermination()
    run_and_replay_batch(
        bars.stream_load, store, landing, names=["stock_st"], trading_days_only=False
    )
    assert collect_sorted(store.read("stock_st"), "ts_code") == ["A"] * 3
    assert collect_sorted(Ledger(store).manifest("stock_st"), "n_rows", "n_codes") == [
        (3, 1)
    ]


def test_findings_are_recomputed_when_more_rows_or_earlier_delivery_arrive(
    store, landing
):
    def load_and_get_findings(*factors, crash_table: str | None = None) -> list:
        landing.drop(
            make_table_df("adj_factor", factors).selectExpr("*", "'adj_factor' AS feed")
        )
        start_stream = partial(
            bars.stream_load,
            store,
            landing,
            ["adj_factor"],
            trading_days_only=False,
            check=True,
        )
        if crash_table:
            with crash_before_write(crash_table):
                start_stream().awaitTermination()
        start_stream().awaitTermination()
        return collect_sorted(store.read("load_findings"), "rule", "n_bad")

    assert load_and_get_findings(
        make_factor("A", MONDAY, 0, fetched_at=NEXT_DAY_FETCHED_AT)
    ) == [("positive_adj_factor", 1)]
    updated_findings = load_and_get_findings(
        make_factor("A", MONDAY, 1, fetched_at=NEXT_DAY_FETCHED_AT, seq=2)
    )
    assert updated_findings == [("duplicate_key", 2), ("positive_adj_factor", 1)]
    assert (
        load_and_get_findings(
            make_factor("A", MONDAY, 5),
            make_factor("B", MONDAY, 6),
            crash_table="adj_factor",
        )
        == []
    )
    assert collect_sorted(store.read("adj_factor"), "adj_factor") == [5, 6]
    assert collect_sorted(store.read("load_checks"), "error") == [None] * 3


def test_other_dated_tables_can_share_landing_folder(store, landing):
    rows = [
        make_bar("A", MONDAY, feed="daily_basic"),
        make_factor("B", MONDAY, 2, feed="adj_factor"),
    ]
    columns = (
        {"feed": "string"}
        | table_named("daily_basic").stored_columns
        | table_named("adj_factor").stored_columns
    )
    landing.drop(make_records_df(columns, rows))
    bars.stream_load(
        store, landing, ["daily_basic", "adj_factor"], trading_days_only=False
    ).awaitTermination()
    stored = collect_sorted(
        store.stack(["adj_factor", "daily_basic"]), "table_name", "ts_code"
    )
    assert stored == [("adj_factor", "B"), ("daily_basic", "A")]
    with pytest.raises(ValueError, match="basic"):
        bars.stream_load(store, landing, ["basic"])


def test_minute_sums_include_late_dates_without_double_counting(store, landing):
    def ingest_and_replay(*rows):
        base_bar = {
            "feed": "stock_minute",
            "order_book_id": "A",
            "datetime": datetime(2024, 1, 8, 10),
        }
        landing.drop(
            make_records_df(minutes.LANDED_COLUMNS, [base_bar | row for row in rows])
        )
        run_and_replay_batch(minutes.stream_minute_sums, store, landing)

    ingest_and_replay(
        *[{"req_date": TUESDAY, "volume": volume} for volume in (1, NAN)],
        {"req_date": WEDNESDAY, "datetime": None},
    )
    ingest_and_replay(
        *[
            {"req_date": day, "volume": 10, "fetched_at": NEXT_DAY_FETCHED_AT}
            for day in (MONDAY, TUESDAY, WEDNESDAY)
        ]
    )
    sums = collect_sorted(
        minutes.get_current_minute_sums(store),
        "trade_date",
        "n_bars",
        "volume",
        "num_trades",
    )
    assert sums == [(MONDAY, 3, 11, None)]


def test_minute_sums_accept_size_limited_batches_but_ordered_streams_reject_them(
    store, landing
):
    base_bar = {
        "feed": "stock_minute",
        "order_book_id": "A",
        "datetime": datetime(2024, 1, 8, 10),
        "req_date": MONDAY,
    }
    for overrides in (
        {"volume": 99, "fetched_at": NEXT_DAY_FETCHED_AT},
        {"volume": 1},
        {"volume": 1},
    ):
        landing.drop(make_records_df(minutes.LANDED_COLUMNS, [base_bar | overrides]))
    limited_landing = replace(landing, max_bytes=1)
    minutes.stream_minute_sums(store, limited_landing).awaitTermination()
    assert collect_sorted(
        minutes.get_current_minute_sums(store), "n_bars", "volume"
    ) == [(2, 2)]
    for start_stream in (news.stream_news, jumps.stream_return_jumps):
        with pytest.raises(ValueError, match="whole drops"):
            start_stream(store, limited_landing)


def test_news_batch_replay_creates_no_spurious_revisions(store, landing):
    stories = make_fetched_news(
        [
            {"title": "made-up story", "content": text}
            for text in ("A", "B", None, "A", "C")
        ]
    )
    for predicate in ("seq <= 3", "seq > 3"):
        landing.drop(stories.where(predicate))
        run_and_replay_batch(news.stream_news, store, landing)
    assert collect_sorted(store.read("news_revisions"), "seq", "content") == [
        (2, "A"),
        (4, "B"),
        (5, "A"),
    ]
    assert collect_sorted(store.read("news_items"), "content") == ["C"]


def test_jump_is_emitted_once_when_code_skips_a_batch(store, landing):
    for code, day, close in (
        ("A", MONDAY, 10),
        ("B", TUESDAY, 10),
        ("A", WEDNESDAY, 20),
    ):
        rows = [
            make_bar(code, day, close, feed="daily_kline"),
            make_factor(code, day, 1, feed="adj_factor"),
        ]
        landing.drop(make_records_df(jumps.LANDED_COLUMNS, rows))
        run_and_replay_batch(jumps.stream_return_jumps, store, landing)
    assert collect_sorted(store.read("return_jumps").drop("load_id")) == [
        ("adj_factor", "A", WEDNESDAY, MONDAY, 20, 10, 1)
    ]
    assert collect_sorted(jumps.read_last_close_state(store.spark, landing)) == [
        ("adj_factor", "A", WEDNESDAY, 20),
        ("adj_factor", "B", TUESDAY, 10),
    ]


def test_batch_updates_state_only_for_its_codes_and_keeps_first_duplicate(
    store, landing
):
    def run_batch(day: str, codes: str, closes: list[float]):
        rows = [
            make_bar(code, day, close, feed="daily_kline")
            for code in codes
            for close in closes
        ]
        landing.drop(
            make_records_df(
                jumps.LANDED_COLUMNS,
                rows + [make_factor(code, day, 1, feed="adj_factor") for code in codes],
            )
        )
        query = jumps.stream_return_jumps(store, landing)
        query.awaitTermination()
        return query.lastProgress.stateOperators[0]

    run_batch(MONDAY, "ABC", [10])
    with override_spark_conf(
        store.spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        state_metrics = run_batch(TUESDAY, "B", [30, *[10] * 500])
    assert (state_metrics.numRowsTotal, state_metrics.numRowsUpdated) == (3, 1)
    assert collect_sorted(store.read("return_jumps"), "ts_code", "adjusted_return") == [
        ("B", 2)
    ]
