"""Test the sketch-based plans against exact counts and ranks."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right

import pytest

from tapehouse.operators.minutes import estimate_monthly_profile
from tapehouse.operators.summaries import approx_cap_cutoffs
from tapehouse.plans import markets
from tapehouse.plans.shared_sql import STOCK_VALUATIONS
from tests.builders import make_df, collect_sorted
from tests.comparison import run_sql


def assert_close_in_rank(cutoffs, values_by_day):
    assert len(cutoffs) == 3 * len(values_by_day)
    for day, percentile, n_stocks, cutoff in cutoffs:
        values = sorted(values_by_day[day])
        assert n_stocks == len(values)
        assert cutoff in values
        tolerance = 1 + n_stocks / 1000
        target_rank = n_stocks * percentile / 100
        assert (
            bisect_left(values, cutoff) + 1 - tolerance
            <= target_rank
            <= bisect_right(values, cutoff) + tolerance
        )


def test_cutoffs_are_within_rank_tolerance_for_large_tiny_and_tied_groups():
    rng = random.Random(8)
    values = {
        "large": [rng.lognormvariate(12, 2) for _ in range(120_000)],
        "tiny": [3.0],
        "tied": [1.0] * 70,
    }
    rows = [
        (day, str(i), value)
        for day in values
        for i, value in enumerate([*values[day], None])
    ]
    assert_close_in_rank(
        collect_sorted(
            approx_cap_cutoffs(make_df("trade_date ts_code total_mv:d", rows))
        ),
        values,
    )


def test_cutoffs_are_within_rank_tolerance_on_sample_data(spark, data_root):
    sql = f"SELECT trade_date, list(total_mv) FROM {STOCK_VALUATIONS} WHERE total_mv IS NOT NULL GROUP BY ALL"
    values = dict(
        zip(*run_sql(data_root / "sf0.01", sql).to_pydict().values(), strict=True)
    )
    assert_close_in_rank(
        collect_sorted(markets.approx_cap_cutoffs(spark, str(data_root / "sf0.01"))),
        values,
    )


def test_distinct_estimates_are_within_tolerance_and_ignore_duplicates_and_order(spark):
    bars_df = spark.range(300_000, numPartitions=1).selectExpr(
        "'20240102' AS req_date",
        "IF(id % 100 = 0, NULL, CAST(id % 30000 AS string)) AS order_book_id",
        "IF(id < 30000, NULL, TIMESTAMP_NTZ '2024-01-02' + id * INTERVAL 1 SECOND) AS datetime",
    )
    estimates = collect_sorted(
        estimate_monthly_profile(bars_df), "approx_symbols", "approx_bars"
    )
    assert estimates == [pytest.approx((29_700, 267_300), rel=0.05)]
    duplicated_df = bars_df.union(bars_df).repartition(5)
    assert (
        collect_sorted(
            estimate_monthly_profile(duplicated_df), "approx_symbols", "approx_bars"
        )
        == estimates
    )


def test_monthly_profile_approximates_exact_counts_on_sample_data(spark, data_root):
    sql = """SELECT feed, left(req_date, 6), count(*), count(DISTINCT order_book_id),
        count(DISTINCT order_book_id || datetime::VARCHAR) FROM minute_bars GROUP BY ALL ORDER BY ALL"""
    exact_rows = zip(
        *run_sql(data_root / "sf0.01", sql).to_pydict().values(), strict=True
    )
    estimated_rows = collect_sorted(
        markets.approx_minute_profile(spark, str(data_root / "sf0.01"))
    )
    for estimate, exact in zip(estimated_rows, exact_rows, strict=True):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)
