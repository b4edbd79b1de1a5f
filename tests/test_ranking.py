from __future__ import annotations

import math
import random

import pytest

from tapehouse.operators.ranking import (
    MAX_ROWS_PER_SORT,
    flag_smallest,
    rank_large_groups,
)
from tests.builders import make_df, collect_sorted

SHARES = {"none": 0.0, "few": 0.02, "half": 0.5, "every": 1.0}


def make_cross_sections():
    """Generate daily cross-sections with skewed sizes, about a third of values tied, and some edge cases."""
    rng = random.Random(7)
    edge_values = [None, 0.0, -3.5, 1e300, math.inf, -math.inf]
    return [
        (
            day,
            f"{i:04d}",
            rng.choice([7.0, rng.lognormvariate(2, 3), rng.choice(edge_values)]),
        )
        for day, size in (("1", 1), ("2", 49), ("3", 900))
        for i in range(size)
    ]


@pytest.mark.parametrize(
    "max_rows_per_sort",
    [MAX_ROWS_PER_SORT, 5],
    ids=["one sort per bin", "range partitioned"],
)
def test_flag_smallest_matches_full_sort(max_rows_per_sort):
    rows = make_cross_sections()
    flagged_df = flag_smallest(
        make_df("trade_date ts_code x:d", rows), "x", SHARES, max_rows_per_sort
    )
    assert flagged_df.dropna(subset=list(SHARES)).count() == len(rows)
    for flag, fraction in SHARES.items():
        expected = []
        for day in "123":
            sorted_rows = sorted(
                (value, code)
                for row_day, code, value in rows
                if row_day == day and value is not None
            )
            expected += [
                (day, code)
                for _, code in sorted_rows[: math.floor(len(sorted_rows) * fraction)]
            ]
        assert collect_sorted(
            flagged_df.where(flag), "trade_date", "ts_code"
        ) == sorted(expected)


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that small inputs keep multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_ranks_are_consecutive_across_partitions(many_slices):
    rows = [row for row in make_cross_sections() if row[2] is not None]
    ranked_df = rank_large_groups(make_df("day code x:d", rows), ["day"], ["x", "code"])
    expected = [
        (day, rank, code)
        for day in "123"
        for rank, (_, code) in enumerate(
            sorted((x, code) for row_day, code, x in rows if row_day == day), 1
        )
    ]
    assert collect_sorted(ranked_df, "day", "rank", "code") == expected
