from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest

from tapehouse import AsLoaded, DateRange, MissingColumns, sync
from tapehouse.jobs.audits import (
    audit_daily_store,
    audit_files,
    audit_minute_store,
    audit_partitions,
)
from tapehouse.operators.audits import audit_limit_bands
from tests.builders import (
    make_bar,
    make_calendar_rows,
    deliveries,
    make_df,
    collect_sorted,
    make_table_df,
)

CALENDAR = make_calendar_rows("20231201", "20240131")


def run_minute_audit(*bars, **options):
    rows = [
        {"req_date": day, "order_book_id": code, "datetime": timestamp}
        for day, code, timestamp in bars
    ]
    source = AsLoaded(deliveries(trade_cal=CALENDAR, stock_minute=rows))
    return audit_minute_store(source, ["stock_minute"], min_rows=2, **options)


def test_minute_audit_reports_verdict_per_day():
    audit = run_minute_audit(
        *[
            ("20240105", "A", datetime(2024, 1, 5, *time))
            for time in ((9, 31), (12, 0), (15, 0))
        ],
        ("20240109", "A", datetime(2024, 1, 9, 10)),
        ("20240110", "A", datetime(2024, 1, 10, 15, 0, 0, 1)),
        ("20240110", None, datetime(2024, 1, 9, 9, 30)),
        ("20240110", "B", None),
    )
    assert audit.failed
    assert collect_sorted(
        audit.rows.drop("table_name", "min_datetime", "max_datetime")
    ) == [
        ("20240105", 3, 1, 0, 0, 0, "ok"),
        ("20240108", 0, 0, 0, 0, 0, "missing"),
        ("20240109", 1, 1, 0, 0, 0, "warn"),
        ("20240110", 3, 2, 1, 2, 2, "error"),
    ]


def test_low_row_count_alone_does_not_fail_minute_audit():
    assert not run_minute_audit(("20240109", "A", datetime(2024, 1, 9, 10))).failed


def test_empty_minute_table_fails_audit():
    assert run_minute_audit().failed


def test_explicit_date_range_reports_missing_days_outside_stored_range():
    audit = run_minute_audit(
        ("20240109", "A", datetime(2024, 1, 9, 10)),
        dates=DateRange("20240108", "20240110"),
    )
    assert collect_sorted(audit.rows.where("verdict = 'missing'"), "req_date") == [
        "20240108",
        "20240110",
    ]


def test_audits_validate_stored_schema_before_data(store):
    sync(store, deliveries(trade_cal=CALENDAR))
    minute_bar = {"req_date": "20240102", "trade_date": "20240102"}
    store.write_partitions(
        "stock_minute", make_table_df("stock_minute", [minute_bar]).drop("volume")
    )
    store.write_partitions(
        "daily_kline",
        make_table_df("daily_kline", [make_bar("A", "20240102")]).drop("amount"),
    )
    with pytest.raises(MissingColumns, match="volume"):
        audit_minute_store(store, ["stock_minute"])
    with pytest.raises(MissingColumns, match="amount"):
        audit_daily_store(store, DateRange("20240102", "20240102"))


def test_daily_bars_are_audited_against_calendar_and_prior_years():
    bars = [make_bar(code, "20231229") for code in "ABC"] + [
        make_bar("A", "20231230"),
        make_bar(None, "20240102", vol=None),
    ]
    source = AsLoaded(deliveries(trade_cal=CALENDAR, daily_kline=bars))
    assert collect_sorted(
        audit_daily_store(source, DateRange("20231229", "20240102")).rows
    ) == [
        ("extra_day", "20231230", 1, "fail"),
        ("missing_day", "20240101", 0, "warn"),
        ("null_values", "ts_code", 1, "fail"),
        ("null_values", "vol", 1, "fail"),
        ("row_count_drop", "20240102", 1, "fail"),
    ]


@pytest.mark.parametrize(("end", "failed"), [("20240115", False), ("20240116", True)])
def test_daily_audit_tolerates_up_to_ten_missing_days(end, failed):
    source = AsLoaded(
        deliveries(trade_cal=CALENDAR, daily_kline=[make_bar("A", "20240101")])
    )
    assert audit_daily_store(source, DateRange("20240101", end)).failed is failed


def test_price_limit_band_boundaries_are_inclusive():
    limits = [
        ("1", 100, 109, 79),
        ("1", 100, 121.004, 91.006),
        ("1", 0, 11, 9),
        ("1", 10, None, 9),
        ("2", None, 11, 9),
    ]
    assert collect_sorted(
        audit_limit_bands(
            make_df("trade_date pre_close:d up_limit:d down_limit:d", limits)
        )
    ) == [("1", 4, 2, 2)]


def test_file_audit_detects_invalid_partitions_from_names_and_sizes(spark, tmp_path):
    # Dummy data files: only their names and sizes matter.
    file_sizes = {
        "date=20240101/a.parquet": 500,
        "date=20240101/.a.parquet.crc": 8,
        "date=20240101/_temporary/0/b.parquet": 0,
        "date=20240102/_SUCCESS": 0,
        "date=20240103/a.parquet": 0,
        "date=20240103/b.parquet": 20,
        "date=20240104/deeper=1/a.parquet": 499,
        "date=2024015/a.parquet": 0,
        "_staging/a.parquet": 0,
    }
    root = tmp_path / "a store 库"
    for relative_path, size in file_sizes.items():
        (root / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (root / relative_path).write_bytes(b"x" * size)
    assert collect_sorted(audit_files(spark, str(root), "date").rows) == [
        ("date=20240102", "missing_file"),
        ("date=20240103", "zero_bytes"),
        ("date=20240104", "undersized"),
        ("date=2024015", "misnamed"),
    ]


@pytest.mark.parametrize(
    ("read_pages", "rules"), [(True, ["readable_parquet"]), (False, [])]
)
def test_corrupt_page_with_valid_footer_is_detected_only_when_reading_pages(
    store, read_pages, rules
):
    store.write_partitions(
        "daily_kline", make_table_df("daily_kline", [make_bar("A", "20240102")])
    )
    (parquet_path,) = Path(store.location("daily_kline")).rglob("*.parquet")
    content = parquet_path.read_bytes()
    # Deliberately corrupt the first Parquet page, leaving the footer intact.
    parquet_path.write_bytes(content[:4] + b"\xff" * 20 + content[24:])
    expected_partitions_df = make_df(
        "table_name trade_date", [("daily_kline", "20240102")]
    )
    assert (
        collect_sorted(
            audit_partitions(
                store, ["daily_kline"], expected_partitions_df, read_pages
            ).rows,
            "rule",
        )
        == rules
    )
