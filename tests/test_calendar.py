from __future__ import annotations

from tapehouse import DateRange
from tapehouse.catalog import Period
from tapehouse.operators import calendar, progress
from tests.builders import make_calendar_rows, make_df, collect_sorted, make_table_df

NEW_YEAR = DateRange("20241223", "20250107")


def make_year_end_calendar():
    return make_table_df(
        "trade_cal",
        make_calendar_rows("20241201", "20250131", closed=["20250101", "20250103"]),
    )


def test_unknown_days_count_as_open_and_null_flags_as_closed():
    calendar_df = make_df(
        "exchange cal_date is_open:b",
        [("SSE", "1", True), ("SSE", "2", False), ("SSE", "3", None)],
    )
    df = make_df(
        "trade_date exchange",
        [("1", "SSE"), ("2", "SSE"), ("3", "SSE"), ("4", "SSE"), ("5", None)],
    )
    flagged_rows = collect_sorted(
        calendar.flag_trading_day(df, calendar_df),
        "trade_date",
        "in_calendar",
        "is_open",
    )
    assert [row[1:] for row in flagged_rows] == [
        (True, True),
        (True, False),
        (True, False),
        (False, True),
        (False, True),
    ]


def test_period_ends_handle_year_boundary_and_partial_periods():
    assert collect_sorted(
        calendar.get_week_end_days(make_year_end_calendar(), NEW_YEAR)
    ) == ["20241227", "20250102", "20250107"]
    assert collect_sorted(
        calendar.get_month_end_days(make_year_end_calendar(), NEW_YEAR)
    ) == ["20241231", "20250107"]
    marked_df = calendar.mark_period_ends(make_year_end_calendar(), NEW_YEAR)
    assert collect_sorted(marked_df.where("is_week_end"), "cal_date") == [
        "20241227",
        "20250102",
        "20250107",
    ]


def test_due_dates_for_each_period_type(spark):
    dates = DateRange("20250101", "20250106")
    due_df = calendar.get_due_dates(
        spark,
        make_year_end_calendar(),
        {period.name: (period, dates) for period in Period},
    )
    assert {
        name: collect_sorted(due_df.where(due_df.table_name == name), "date")
        for name in Period.__members__
    } == {
        "TRADING_DAY": ["20250102", "20250106"],
        "WEEK_END": ["20250102", "20250106"],
        "MONTH_END": ["20250106"],
        "NATURAL_DAY": [f"2025010{day}" for day in range(1, 7)],
        "ISO_WEEK": ["20241230", "20250106"],
        "AS_DELIVERED": [],
    }


def test_market_data_is_expected_when_any_of_its_exchanges_is_open(spark):
    calendar_df = make_df(
        "exchange cal_date is_open:b",
        [("SZSE", "20240102", True), ("SHFE", "20240103", True)],
    )
    markets = {"s": "stock", "f": "futures", "o": "options"}
    dates = DateRange("20240102", "20240104")
    expected_dates_df = calendar.get_expected_dates(spark, calendar_df, markets, dates)
    assert collect_sorted(expected_dates_df) == [
        ("f", "20240103"),
        ("o", "20240102"),
        ("o", "20240103"),
        ("s", "20240102"),
    ]
    assert calendar.get_expected_dates(spark, None, markets, dates).count() == 9


def make_date_ranges(*ranges):
    invalid_ranges = [
        ("20240120", "20240119"),
        (None, "20240101"),
        ("20191340", "20240101"),
    ]
    return make_df("start_date end_date", [*ranges, *invalid_ranges])


def test_month_windows_are_clipped_at_both_ends():
    windows_df = calendar.build_month_windows(
        make_date_ranges(("20240131", "20240302"))
    )
    assert collect_sorted(windows_df, "win_start", "win_end", "n_days") == [
        ("20240131", "20240131", 1),
        ("20240201", "20240229", 29),
        ("20240301", "20240302", 2),
    ]


def test_week_windows_include_single_day_final_week():
    windows_df = calendar.build_week_windows(make_date_ranges(("20241226", "20241230")))
    assert collect_sorted(windows_df, "week", "monday") == [
        ("202452", "20241223"),
        ("202501", "20241230"),
    ]


def test_date_spine_includes_every_calendar_day():
    assert collect_sorted(
        calendar.build_date_spine(make_date_ranges(("20240228", "20240301"))), "day"
    ) == ["20240228", "20240229", "20240301"]


def test_pending_dates_distinguish_gaps_from_new_dates():
    due_df = make_df(
        "table_name date", [("a", "1"), ("a", "2"), ("a", "3"), ("b", "1")]
    )
    pending_df = progress.get_pending_dates(
        due_df, make_df("table_name date", [("a", "2")])
    )
    assert collect_sorted(pending_df) == [
        ("a", "1", False),
        ("a", "3", True),
        ("b", "1", True),
    ]


def test_latest_common_date_can_precede_latest_date_of_every_table():
    loaded_df = make_df(
        "table_name date", [("a", "1"), ("a", "2"), ("a", "2"), ("b", "1"), ("b", "3")]
    )
    assert progress.get_latest_common_date(loaded_df, ["a", "b"]) == "1"
    assert progress.get_latest_common_date(loaded_df, ["a", "c"]) is None
