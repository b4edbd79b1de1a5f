from __future__ import annotations

from datetime import datetime
from pathlib import Path
from unittest import mock

from tapehouse import Deliveries, sync
from tapehouse.jobs import schedule
from tests.builders import (
    make_bar,
    make_calendar_rows,
    deliveries,
    collect_sorted,
    make_table_df,
)

MONDAY, TUESDAY, WEDNESDAY, THURSDAY = (f"202401{day:02d}" for day in range(8, 12))
STATUS_COLUMNS = ("table_name", "written_days", "last_date", "failed")


def fetched_on(day: int) -> dict:
    return {"fetched_at": datetime(2024, 1, day, 18)}


def test_missing_date_blocks_minute_loads_but_not_daily_loads(store):
    fetch_days = {MONDAY: 8, TUESDAY: 9, WEDNESDAY: 12, THURSDAY: 11}
    source = deliveries(
        trade_cal=make_calendar_rows(MONDAY, THURSDAY),
        stock_instruments=[{"order_book_id": "A", "status": "Active"}],
        stk_limit=[
            {"trade_date": day, **fetched_on(fetch_day)}
            for day, fetch_day in fetch_days.items()
        ],
        stock_minute=[
            {"order_book_id": "A", "req_date": day, **fetched_on(fetch_day)}
            for day, fetch_day in fetch_days.items()
        ],
    )
    sync(store, source, ["trade_cal", "stock_instruments"])

    def run_load(day):
        return collect_sorted(
            schedule.run_evening_load(
                store, source.as_of(day), day, ["stk_limit", "stock_minute"]
            ),
            *STATUS_COLUMNS,
        )

    assert run_load(MONDAY) == [
        ("stk_limit", 1, MONDAY, False),
        ("stock_minute", 1, MONDAY, False),
    ]
    assert run_load(THURSDAY) == [
        ("stk_limit", 2, THURSDAY, False),
        ("stock_minute", 1, TUESDAY, True),
    ]
    assert run_load("20240112") == [
        ("stk_limit", 0, THURSDAY, False),
        ("stock_minute", 2, THURSDAY, False),
    ]


def test_run_continues_after_table_and_quality_check_failures(spark, store):
    sync(store, deliveries(trade_cal=make_calendar_rows(MONDAY, MONDAY)))
    bars = make_table_df("daily_kline", [make_bar("A", MONDAY)])
    source = Deliveries(spark, datasets={"daily_kline": bars, "adj_factor": bars})
    with mock.patch.object(
        schedule, "run_quality", side_effect=RuntimeError("broken check")
    ) as mock_run_quality:
        status = schedule.run_evening_load(
            store, source, MONDAY, ["adj_factor", "daily_kline"]
        )

    assert collect_sorted(status, *STATUS_COLUMNS) == [
        ("adj_factor", 0, None, True),
        ("daily_kline", 1, MONDAY, False),
    ]
    assert mock_run_quality.call_args.kwargs == {
        "table": ["adj_factor", "daily_kline"],
        "date": MONDAY,
    }
    report_text = "".join(
        path.read_text() for path in Path(store.reports_folder).rglob("*.csv")
    )
    assert "lacks required columns" in report_text and "broken check" in report_text
