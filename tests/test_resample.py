from __future__ import annotations

from datetime import datetime

import pytest

from tapehouse.operators.minutes import resample
from tests.builders import deliveries, collect_sorted


def minute_bars(*bars):
    rows = [
        {
            "order_book_id": "A",
            "req_date": "20240310",
            "datetime": datetime(2024, 3, 10, *time_parts),
            "volume": 1,
        }
        | dict.fromkeys(("open", "high", "low", "close"), price)
        for time_parts, price in bars
    ]
    return deliveries(stock_minute=rows).read("stock_minute")


def test_hourly_bars_are_session_aligned_and_right_closed():
    off_session = [((9, 30), 99), ((11, 30, 0, 1), 99), ((13, 0), 99), ((15, 1), 99)]
    first_hour = [
        ((9, 30, 0, 1), None),
        ((9, 31), 2),
        ((9, 31), 3),
        ((10, 0), 9),
        ((10, 29), 4),
        ((10, 30), None),
    ]
    hourly_df = resample(
        minute_bars(*off_session, *first_hour, ((11, 30), 5), ((13, 1), None)), [60]
    )
    actual = collect_sorted(
        hourly_df, "bar_end", "n_bars", "open", "high", "low", "close", "volume"
    )
    assert [(f"{bar_end:%H:%M}", *values) for bar_end, *values in actual] == [
        ("10:30", 6, 3, 9, 2, 4, 6),
        ("11:30", 1, 5, 5, 5, 5, 1),
        ("14:00", 1, None, None, None, None, 1),
    ]


def test_rejects_interval_that_would_span_session_break():
    with pytest.raises(ValueError, match="divide a session"):
        resample(minute_bars(), [5, 45])
