from __future__ import annotations

import shutil
from datetime import datetime
from pathlib import Path

import pytest

from tapehouse import (
    DateRange,
    Deliveries,
    MarketData,
    MissingColumns,
    TableNotLoaded,
    Warehouse,
    sync,
)
from tapehouse.jobs.minutes import backfill_minute_bars
from tapehouse.jobs.report import LoadReport
from tapehouse.operators.arrivals import add_delivery_metadata
from tapehouse.sources.ledger import Ledger
from tests.builders import (
    NEXT_DAY_FETCHED_AT,
    NAN,
    make_bar,
    make_calendar_rows,
    get_data_file_mtimes,
    deliveries,
    make_factor,
    crash_on_commit,
    collect_sorted,
    crash_before_write,
    make_table_df,
)

MONDAY, TUESDAY, WEDNESDAY, THURSDAY, FRIDAY, SATURDAY = (
    f"202401{day:02d}" for day in range(8, 14)
)


@pytest.fixture
def store(store) -> Warehouse:
    """Return a warehouse with the trading calendar loaded."""
    sync(store, deliveries(trade_cal=make_calendar_rows("20240101", "20240229")))
    return store


def cursor(store, table_name):
    last_date = Ledger(store).cursor(table_name).last_date
    assert collect_sorted(Ledger(store).status([table_name])) == [
        (table_name, last_date)
    ]
    return last_date


def test_writes_each_trading_day_once_from_first_delivery(store):
    first_rows = [
        make_bar("A", MONDAY),
        make_bar("A", MONDAY, NAN),
        make_bar(None, MONDAY),
    ]
    later_rows = [
        make_bar("B", MONDAY, fetched_at=NEXT_DAY_FETCHED_AT),
        make_bar("A", WEDNESDAY, fetched_at=NEXT_DAY_FETCHED_AT),
        make_bar("A", SATURDAY),
    ]
    reports = sync(
        store,
        deliveries(daily_kline=first_rows + later_rows),
        "stock",
        MONDAY,
        SATURDAY,
    )
    assert reports == [
        LoadReport(
            "daily_kline", written_days=2, empty_days=3, n_rows=4, last_date=FRIDAY
        )
    ]
    assert collect_sorted(
        store.read("daily_kline"), "trade_date", "ts_code", "close"
    ) == [
        (MONDAY, None, 10),
        (MONDAY, "A", None),
        (MONDAY, "A", 10),
        (WEDNESDAY, "A", 10),
    ]


def test_rerun_fills_gaps_and_preserves_existing_partitions_and_cursor(store):
    sync(
        store,
        deliveries(daily_kline=[make_bar("A", MONDAY)]),
        "daily_kline",
        MONDAY,
        FRIDAY,
    )
    mtimes_before = get_data_file_mtimes(store.location("daily_kline"))
    corrected_source = deliveries(
        daily_kline=[make_bar("A", MONDAY, 99), make_bar("A", TUESDAY, 11)]
    )
    reports = sync(store, corrected_source, "daily_kline", MONDAY, TUESDAY)
    assert reports == [
        LoadReport(
            "daily_kline", written_days=1, skipped_days=1, n_rows=1, last_date=FRIDAY
        )
    ]
    assert (
        mtimes_before.items()
        < get_data_file_mtimes(store.location("daily_kline")).items()
    )
    assert collect_sorted(store.read("daily_kline"), "close") == [10, 11]
    assert cursor(store, "daily_kline") == FRIDAY


def test_load_without_start_date_resumes_after_cursor(store):
    source = deliveries(
        daily_kline=[
            make_bar("A", day) for day in (MONDAY, TUESDAY, WEDNESDAY, THURSDAY)
        ]
    )
    sync(store, source, "daily_kline", TUESDAY, TUESDAY)
    sync(store, source, "daily_kline", today=WEDNESDAY)
    assert collect_sorted(store.read("daily_kline"), "trade_date") == [
        TUESDAY,
        WEDNESDAY,
    ]
    assert sync(store, source, "daily_kline", today=WEDNESDAY) == [
        LoadReport("daily_kline", last_date=WEDNESDAY)
    ]


def test_empty_suspension_list_counts_as_loaded(store):
    notice = {"ts_code": "A", "trade_date": MONDAY, "suspend_type": "R"}
    sync(store, deliveries(suspend_d=[notice]), "suspend_d", MONDAY, MONDAY)
    assert collect_sorted(
        Ledger(store).manifest("suspend_d"), "date", "status", "n_rows"
    ) == [(MONDAY, "empty", 0)]
    (report,) = sync(
        store,
        deliveries(suspend_d=[notice | {"suspend_type": "S"}]),
        "suspend_d",
        MONDAY,
        MONDAY,
    )
    assert report.skipped_days == 1
    assert MarketData(store).suspend_d(trade_date=MONDAY).isEmpty()


def test_holder_trades_load_on_weekends_and_drop_only_exact_duplicates(store):
    trade = {"ts_code": "A", "ann_date": SATURDAY, "holder_name": "Fund One"}
    trades = [trade, trade | {"avg_price": NAN}, trade | {"holder_name": "Fund One "}]
    sync(store, deliveries(stk_holdertrade=trades), "stk_holdertrade", FRIDAY, SATURDAY)
    assert collect_sorted(store.read("stk_holdertrade"), "holder_name") == [
        "Fund One",
        "Fund One ",
    ]


def test_weekly_tables_load_only_scheduled_dates(store):
    source = deliveries(
        fut_weekly=[make_bar("A", WEDNESDAY), make_bar("A", FRIDAY)],
        fut_weekly_detail=[{"prd": "CU", "week_date": FRIDAY}],
    )
    sync(store, source, "futures", TUESDAY, SATURDAY)
    assert collect_sorted(store.read("fut_weekly"), "trade_date") == [FRIDAY]
    assert collect_sorted(
        MarketData(store).fut_weekly_detail(start_date=FRIDAY), "prd"
    ) == ["CU"]
    assert cursor(store, "fut_weekly_detail") == MONDAY


def test_index_weights_load_incrementally_with_cursor_per_index(store):
    snapshots = [
        ("399300.SZ", "20240131"),
        ("399300.SZ", "20240229"),
        ("000905.SH", "20240229"),
        ("other", "20240131"),
    ]
    weights = deliveries(
        index_weight=[
            {"index_code": index_code, "trade_date": day}
            for index_code, day in snapshots
        ]
    )
    sync(store, weights, "index_weight", today="20240131")
    sync(store, weights, "index_weight", today="20240229", indices=["399300.SZ"])
    assert cursor(store, "index_weight") == "20240131"
    sync(store, weights, "index_weight", today="20240229")
    assert cursor(store, "index_weight") == "20240229"
    assert collect_sorted(
        store.read("index_weight"), "index_code", "trade_date"
    ) == sorted(snapshots[:3])


def test_calendar_upsert_sets_cursor_to_earliest_exchange_end_date(store):
    update = [
        {"exchange": "SSE", "cal_date": MONDAY, "is_open": None, "seq": 1000},
        {"exchange": "SSE", "cal_date": "20240331", "is_open": False, "seq": 1001},
        {"exchange": "SHFE", "cal_date": "20240315", "is_open": True, "seq": 1002},
    ]
    for _ in range(2):
        (report,) = sync(store, deliveries(trade_cal=update))
        assert (report.n_rows, report.last_date, cursor(store, "trade_cal")) == (
            62,
            "20240315",
            "20240315",
        )
    assert collect_sorted(store.trading_days(DateRange(MONDAY, TUESDAY))) == [TUESDAY]


@pytest.mark.parametrize("torn", [False, True])
def test_failed_commit_preserves_previous_calendar_and_cursor(store, torn):
    calendar_before = collect_sorted(store.calendar())
    update = deliveries(trade_cal=make_calendar_rows("20240301", "20240302"))
    with crash_on_commit(torn):
        sync(store, update)
    assert (collect_sorted(store.calendar()), cursor(store, "trade_cal")) == (
        calendar_before,
        "20240229",
    )
    sync(store, update)
    assert (store.calendar().count(), cursor(store, "trade_cal")) == (
        len(calendar_before) + 2,
        "20240302",
    )


def test_adding_exchange_with_shorter_calendar_moves_cursor_back(store):
    assert cursor(store, "trade_cal") == "20240229"
    (report,) = sync(
        store, deliveries(trade_cal=make_calendar_rows(MONDAY, FRIDAY, "GFEX"))
    )
    assert report.last_date == cursor(store, "trade_cal") == FRIDAY


def test_master_table_is_overwritten_even_by_empty_delivery(store):
    sync(store, deliveries(basic=[{"ts_code": "A"}, {"ts_code": "B"}]), today=FRIDAY)
    sync(store, deliveries(basic=[{"ts_code": "B"}]), today=SATURDAY)
    assert (collect_sorted(store.read("basic"), "ts_code"), cursor(store, "basic")) == (
        ["B"],
        SATURDAY,
    )
    sync(store, deliveries(basic=[]), today=SATURDAY)
    assert store.read("basic").isEmpty()


def test_ignores_industry_deliveries_from_non_trading_or_earlier_days(store):
    def make_industry_delivery(day, *is_new_flags):
        return deliveries(
            sw_member=[
                {"is_new": is_new, "fetched_at": datetime(2024, 1, day, 18)}
                for is_new in is_new_flags
            ]
        )

    for source in (
        make_industry_delivery(12, "Y", "N"),
        make_industry_delivery(13, "Y"),
        make_industry_delivery(11, "Y"),
    ):
        sync(store, source)
        assert (
            collect_sorted(store.read("sw_member"), "is_new"),
            cursor(store, "sw_member"),
        ) == (["N"], FRIDAY)


@pytest.mark.parametrize("stop_at", ["adj_factor", "manifest", "cursors"])
def test_rerun_completes_interrupted_load(store, stop_at):
    days = (MONDAY, TUESDAY)
    source = deliveries(
        daily_kline=[make_bar("A", day) for day in days],
        adj_factor=[make_factor("A", day, 1) for day in days],
    )
    with crash_before_write(stop_at):
        sync(store, source, today=TUESDAY)
    reports = {
        report.table_name: report for report in sync(store, source, today=TUESDAY)
    }
    for table_name in reports:
        assert (
            collect_sorted(store.read(table_name), "trade_date"),
            cursor(store, table_name),
        ) == (list(days), TUESDAY)


@pytest.mark.parametrize(
    ("stop_at", "after", "close"),
    [("daily_kline", 0, 99), ("manifest", 1, 10), ("cursors", 0, 10)],
)
def test_rerun_with_only_later_delivery_preserves_written_partition(
    store, stop_at, after, close
):
    with crash_before_write(stop_at, after):
        sync(store, deliveries(daily_kline=[make_bar("A", MONDAY, 10)]), today=MONDAY)
    (report,) = sync(
        store,
        deliveries(
            daily_kline=[make_bar("A", MONDAY, 99, fetched_at=NEXT_DAY_FETCHED_AT)]
        ),
        today=MONDAY,
    )
    assert (collect_sorted(store.read("daily_kline"), "close"), report.n_rows) == (
        [close],
        int(close == 99),
    )
    assert collect_sorted(
        Ledger(store).manifest("daily_kline"), "status", "n_rows"
    ) == [("written", 1)]


def test_reloads_partially_written_partition(store):
    source = deliveries(daily_kline=[make_bar("A", MONDAY), make_bar("B", MONDAY)])
    with crash_before_write("daily_kline"):
        sync(store, source, today=MONDAY)
    store.write_partitions("daily_kline", source.read("daily_kline").limit(1))
    sync(store, source, today=MONDAY)
    assert collect_sorted(store.read("daily_kline"), "ts_code") == ["A", "B"]


def test_no_new_writes_start_after_table_failure(store):
    source = deliveries(
        daily_kline=[make_bar("A", MONDAY)],
        adj_factor=[make_factor("A", MONDAY, 1)],
        stock_minute=[],
    )
    with pytest.raises(TableNotLoaded, match="instruments"):
        sync(store, source, today=MONDAY)
    assert not store.has("daily_kline") and not store.has("adj_factor")


def test_imports_external_parquet_table(spark, store, tmp_path):
    external_df = make_table_df(
        "daily_kline", [make_bar("A", MONDAY), make_bar("A", TUESDAY)]
    ).drop("seq", "fetched_at")
    external_df.selectExpr("*", "trade_date AS date").write.partitionBy("date").parquet(
        str(tmp_path / "old")
    )
    delivery_df = add_delivery_metadata(
        spark.read.parquet(str(tmp_path / "old")), NEXT_DAY_FETCHED_AT
    )
    sync(store, Deliveries(spark, datasets={"daily_kline": delivery_df}), today=TUESDAY)
    assert collect_sorted(store.read("daily_kline"), "trade_date", "fetched_at") == [
        (MONDAY, NEXT_DAY_FETCHED_AT),
        (TUESDAY, NEXT_DAY_FETCHED_AT),
    ]
    assert MarketData(store).pro_bar("A", MONDAY).count() == 2


def test_rejects_invalid_loads(spark, store, tmp_path):
    source = deliveries(daily_kline=[make_bar("A", MONDAY)])
    with pytest.raises(ValueError, match="unknown tables"):
        sync(store, source, "daily_kline, bonds")
    with pytest.raises(ValueError, match="after"):
        sync(store, source, "daily_kline", TUESDAY, MONDAY)
    with pytest.raises(ValueError, match="YYYYMMDD"):
        sync(store, source, "daily_kline", "2024-01-08")
    with pytest.raises(TableNotLoaded, match="adj_factor"):
        sync(store, source, "adj_factor")
    with pytest.raises(TableNotLoaded, match="trade_cal"):
        sync(Warehouse(spark, tmp_path / "empty"), source)
    with pytest.raises(MissingColumns, match="amount"):
        sync(
            store,
            Deliveries(
                spark,
                datasets={"daily_kline": source.read("daily_kline").drop("amount")},
            ),
        )


def make_minute_deliveries(spark, *bars):
    instruments = [
        {"order_book_id": "A", "status": "Active"},
        {"order_book_id": "B", "status": "Delisted"},
    ]
    rows = [
        {"req_date": day, "order_book_id": code, "datetime": timestamp}
        for day, code, timestamp in bars
    ]
    datasets = {
        "stock_instruments": make_table_df("stock_instruments", instruments),
        "stock_minute": make_table_df("stock_minute", rows).selectExpr(
            "*", "1.5D AS iopv"
        ),
    }
    return Deliveries(spark, datasets=datasets)


def test_active_instrument_minute_bars_keep_extra_columns_and_are_queried_by_trade_date(
    spark, store
):
    noon = datetime(2024, 1, 8, 12)
    source = make_minute_deliveries(
        spark,
        (TUESDAY, "A", None),
        *[(TUESDAY, code, noon) for code in ("A", "B", None)],
    )
    with pytest.raises(TableNotLoaded, match="instruments"):
        sync(store, source, "stock_minute", MONDAY, FRIDAY)
    sync(store, source, "minute", MONDAY, FRIDAY)
    assert collect_sorted(store.read("stock_minute"), "req_date", "trade_date") == [
        (TUESDAY, None),
        (TUESDAY, MONDAY),
    ]
    assert collect_sorted(
        MarketData(store).get_price("A,B", MONDAY, MONDAY), "datetime", "iopv"
    ) == [(noon, 1.5)]


def test_backfill_records_every_day_and_retries_only_failures(spark, store):
    def run_backfill(*days):
        source = make_minute_deliveries(spark, *[(day, "A", None) for day in days])
        monthly_summary_df = backfill_minute_bars(
            store, source, "stock_minute", DateRange(MONDAY, WEDNESDAY)
        )
        return collect_sorted(monthly_summary_df), collect_sorted(
            Ledger(store).manifest("stock_minute"),
            "date",
            "status",
            "n_rows",
            "n_codes",
        )

    initial_source = make_minute_deliveries(spark, (MONDAY, "A", None))
    sync(store, initial_source, "stock_instruments")
    store.write_partitions("stock_minute", initial_source.read("stock_minute"))

    completed_entries = [(MONDAY, "skipped", None, None), (TUESDAY, "success", 2, 1)]
    assert run_backfill(TUESDAY, TUESDAY) == (
        [("202401", 1, 1, 1, 2)],
        [*completed_entries, (WEDNESDAY, "failed", None, None)],
    )
    assert (
        Ledger(store)
        .manifest("stock_minute")
        .where("n_bytes > 0 OR error IS NOT NULL")
        .count()
        == 2
    )
    assert run_backfill(TUESDAY, WEDNESDAY) == (
        [("202401", 1, 2, 0, 1)],
        [*completed_entries, (WEDNESDAY, "success", 1, 1)],
    )
    assert cursor(store, "stock_minute") == WEDNESDAY


def test_backfill_resumed_after_crash_before_manifest_matches_clean_run(
    spark, store, tmp_path
):
    source = make_minute_deliveries(spark, (MONDAY, "A", None), (TUESDAY, "A", None))
    sync(store, source, "stock_instruments")
    clean_store = Warehouse(spark, shutil.copytree(store.root, tmp_path / "clean"))

    def run_backfill(target_store):
        backfill_minute_bars(
            target_store, source, "stock_minute", DateRange(MONDAY, WEDNESDAY)
        )
        return collect_sorted(Ledger(target_store).manifest("stock_minute")), cursor(
            target_store, "stock_minute"
        )

    with crash_before_write("manifest", after=1):
        run_backfill(store)
    mtimes_before = get_data_file_mtimes(store.location("stock_minute"))
    assert run_backfill(store) == run_backfill(clean_store)
    assert mtimes_before and mtimes_before == get_data_file_mtimes(
        store.location("stock_minute")
    )


def test_backfill_repairs_or_reports_corrupt_partitions_instead_of_skipping(
    spark, store
):
    source = make_minute_deliveries(
        spark, (MONDAY, "A", datetime(2024, 1, 8, 10)), (TUESDAY, "A", None)
    )
    sync(store, source, "stock_instruments")
    for day in (MONDAY, TUESDAY):
        partition_dir = Path(
            store.location("stock_minute"), f"req_date={day}", f"trade_date={day}"
        )
        partition_dir.mkdir(parents=True)
        # Deliberately write a corrupt Parquet file.
        (partition_dir / "part-0.parquet").write_bytes(b"junk")
    backfill_minute_bars(store, source, "stock_minute", DateRange(MONDAY, TUESDAY))
    statuses = collect_sorted(Ledger(store).manifest("stock_minute"), "date", "status")
    assert statuses == [(MONDAY, "success"), (TUESDAY, "failed")]
    assert store.read("stock_minute", DateRange(MONDAY, MONDAY)).count() == 1
