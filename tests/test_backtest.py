from __future__ import annotations

import pytest

from tapehouse.operators.backtest import (
    backtest_pools,
    compute_benchmark_navs,
    evaluate_factors,
)
from tests.builders import make_df, collect_sorted

DAYS = ["20240102", "20240110", "20240201", "20240205", "20240301", "20240304"]


def test_backtest_forward_fills_prices_rebalances_monthly_and_holds_cash_when_empty():
    quotes = [
        ("A", "20231229", 10),
        ("A", DAYS[1], 20),
        ("A", DAYS[2], 5),
        ("B", DAYS[0], 4),
        ("B", "20240203", 8),
    ]
    prices_df = make_df(
        "ts_code trade_date adj_close:d",
        [*quotes, ("B", DAYS[5], 80), ("C", DAYS[1], 1)],
    )
    holdings = [("A", DAYS[0]), ("B", DAYS[0]), ("C", DAYS[0]), ("B", DAYS[2])]
    members_df = make_df(
        "ts_code trade_date universe", [(*holding, "pool") for holding in holdings]
    )
    navs_df = backtest_pools(
        members_df, prices_df, make_df("trade_date", zip(DAYS)), ["pool", "empty"]
    )

    expected = [
        (2, 1, 1),
        (2, 1.5, 1.5),
        (1, 0.75, 1.5),
        (1, 1.5, 1.5),
        (0, 1.5, 1.5),
        (0, 1.5, 1.5),
    ]
    assert [
        row[2:] for row in collect_sorted(navs_df.where("universe = 'pool'"))
    ] == expected
    assert [row[2:] for row in collect_sorted(navs_df.where("universe = 'empty'"))] == [
        (0, 1, 1)
    ] * 6


def test_benchmark_nav_requires_close_on_or_before_first_day():
    closes = [
        ("X", "20231229", 50),
        ("X", DAYS[1], 0),
        ("X", DAYS[2], 100),
        ("late", DAYS[1], 7),
    ]
    bars_df = make_df("ts_code trade_date close:d", closes)
    days_df = make_df("trade_date", zip(DAYS[:3]))
    assert collect_sorted(
        compute_benchmark_navs(bars_df, "X", days_df), "benchmark_nav"
    ) == [1, 1, 2]
    assert (
        collect_sorted(
            compute_benchmark_navs(bars_df, "late", days_df), "benchmark_nav"
        )
        == [None] * 3
    )


def test_ties_share_a_rank_but_not_a_quintile():
    stocks = [
        ("A", 1, 7, 0.1),
        ("B", 2, 7, 0.3),
        ("C", 2, 7, 0.2),
        ("D", None, 7, 0.4),
        ("E", 9, 9, None),
    ]
    exposures_df = make_df(
        "ts_code x:d flat:d forward_return:d trade_date",
        [(*stock, DAYS[0]) for stock in stocks],
    )
    assert [
        row[1:] for row in collect_sorted(evaluate_factors(exposures_df, ["x", "flat"]))
    ] == [
        ("flat", 4, None, 0.1, 0.3, 0.2, 0.4, None),
        ("x", 3, pytest.approx(0.75**0.5), 0.1, 0.3, None, 0.2, None),
    ]
