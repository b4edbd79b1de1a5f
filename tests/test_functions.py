from __future__ import annotations

from datetime import date, datetime

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tapehouse.functions.dates import (
    DateRange,
    format_day,
    iso_week,
    parse_day,
    parse_timestamp_ntz,
    parse_date_arg,
)
from tapehouse.functions.numbers import round_half_even, parse_strict_double
from tapehouse.functions.text import as_list, contains_ignoring_case
from tests.builders import make_df, collect_rows

days = st.dates(date(1990, 1, 1), date(2100, 1, 1)).map(
    lambda day: day.strftime("%Y%m%d")
)


def evaluate(column, values, type_suffix=""):
    return collect_rows(
        make_df(f"x{type_suffix}", [(value,) for value in values]).select(column)
    )


@pytest.mark.parametrize(
    "value",
    ["2024-01-02", "20240230", "2024012", "２０２４０１０２", "", None, 20240102],
)
def test_rejects_malformed_date_arguments(value):
    with pytest.raises(ValueError, match="YYYYMMDD"):
        parse_date_arg(value)


def test_date_range_rejects_reversed_bounds_and_date_combined_with_bounds():
    with pytest.raises(ValueError, match="after"):
        DateRange("20240103", "20240102")
    with pytest.raises(ValueError, match="cannot be combined"):
        DateRange.of("20240102", start="20240101")


@given(days, days, days)
def test_prefixes_match_exactly_the_range(bound_a, bound_b, day):
    start, end = sorted((bound_a, bound_b))
    for candidate in (day, start, end):
        assert candidate.startswith(tuple(DateRange(start, end).prefixes())) == (
            start <= candidate <= end
        )
        assert candidate.startswith(tuple(DateRange(start).prefixes())) == (
            start <= candidate
        )


def test_parse_day_returns_null_for_invalid_dates():
    inputs = [
        "20240229",
        "20230229",
        "20191340",
        "",
        "2024011",
        "202401021",
        "2024-1-2",
        "20240102\n",
        None,
    ]
    assert evaluate(parse_day("x"), inputs) == [date(2024, 2, 29)] + [None] * 8


def test_format_day_ignores_session_time_zone():
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 12, 31, 23, 59, 59),
        None,
    ]
    assert evaluate(format_day("x"), timestamps, ":ts") == [
        "20240310",
        "20241231",
        None,
    ]


def test_iso_week_handles_year_boundaries():
    assert evaluate(iso_week(parse_day("x")), ["20241230", "20210103", "20240104"]) == [
        "202501",
        "202053",
        "202401",
    ]


def test_parse_timestamp_ntz_returns_null_for_incomplete_or_invalid_input():
    inputs = [
        "2024-03-10 02:30:00",
        "2024-03-10 02:30",
        "2024-02-30 00:00:00",
        "2024-01-01 24:00:00",
        "soon",
    ]
    assert (
        evaluate(parse_timestamp_ntz("x"), inputs)
        == [datetime(2024, 3, 10, 2, 30)] + [None] * 4
    )


def test_round_half_even_matches_numpy(spark):
    rounded = (
        spark.range(-50_000, 50_000)
        .select(round_half_even(F.col("id") / 1000, 2))
        .toArrow()[0]
    )
    np.testing.assert_array_equal(
        rounded.to_numpy(), np.round(np.arange(-50_000, 50_000) / 1000, 2)
    )


def test_parse_strict_double_accepts_only_well_formed_numbers():
    assert evaluate(
        parse_strict_double(F.col("x")), ["-1.5", "+2", "1.0e+06", "3E2"]
    ) == [-1.5, 2, 1e6, 300]
    invalid_inputs = ["", "-", "1.", ".5", " 1", "1\n", "NaN", "1d", "１", None]
    assert set(evaluate(parse_strict_double(F.col("x")), invalid_inputs)) == {None}


def test_as_list_accepts_strings_collections_and_scalars():
    assert as_list(" a, b ,,") == as_list(("a", "b")) == ["a", "b"]
    assert as_list(1) == [1]


def test_keyword_matching_is_literal_and_case_insensitive():
    assert evaluate(contains_ignoring_case("x", "etf"), ["一只Etf", "ＥＴＦ"]) == [
        True,
        False,
    ]
    assert evaluate(
        contains_ignoring_case("x", r"a.*\E%😀"), [r"A.*\e%😀", "abcE%😀"]
    ) == [True, False]
