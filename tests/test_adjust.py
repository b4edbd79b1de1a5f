from __future__ import annotations

import pytest

from tapehouse.operators import adjust
from tests.builders import make_bar, make_factor, collect_sorted, make_table_df

DAYS = ["20240102", "20240103", "20240104", "20240105"]


def make_price_history(closes, factors, code="A.SZ"):
    bars_df = make_table_df(
        "daily_kline",
        [make_bar(code, day, close) for day, close in zip(DAYS, closes, strict=False)],
    )
    return bars_df, make_table_df(
        "adj_factor",
        [
            make_factor(code, day, value)
            for day, value in zip(DAYS, factors, strict=False)
        ],
    )


def collect_closes(df):
    return [
        close for _, _, close in collect_sorted(df, "ts_code", "trade_date", "close")
    ]


def test_forward_adjustment_preserves_last_bar_and_recomputes_changes():
    bars_df = make_table_df(
        "daily_kline",
        [
            make_bar("A.SZ", DAYS[0], 33, open=30, high=36, low=27, pre_close=30),
            make_bar("A.SZ", DAYS[1], 12, open=11, high=13, low=10, pre_close=11),
        ],
    )
    adjusted_df = adjust.adjust_qfq(bars_df, make_price_history([], [1, 3])[1])
    assert collect_sorted(adjusted_df.drop("ts_code")) == [
        (DAYS[0], 10, 12, 9, 11, 10, 1, 10, 100, 100),
        (DAYS[1], 11, 13, 10, 12, 11, 1, 9.09, 100, 100),
    ]


def test_base_factor_is_computed_per_code():
    (bars_df, factors_df), (other_bars_df, other_factors_df) = make_price_history(
        [8, 9], [1, 2]
    ), make_price_history([30, 31], [10, 30], "B.SZ")
    assert collect_closes(
        adjust.adjust_qfq(
            bars_df.union(other_bars_df), factors_df.union(other_factors_df)
        )
    ) == [4, 9, 10, 31]


def test_missing_factor_is_backfilled_or_bar_is_dropped():
    assert collect_closes(
        adjust.adjust_hfq(*make_price_history([10, 10, 10, 10], [1, None, 2]))
    ) == [10, 20, 20]


def test_factor_without_matching_bar_is_not_used_for_backfill_or_base():
    assert collect_closes(
        adjust.adjust_qfq(*make_price_history([10, 10], [2, None, 8]))
    ) == [10]


def test_prices_round_half_to_even():
    assert collect_closes(
        adjust.adjust_hfq(*make_price_history([0.125, 0.375], [1, 1]))
    ) == [0.12, 0.38]


def test_division_by_zero_returns_null():
    assert collect_closes(adjust.adjust_qfq(*make_price_history([10, 10], [1, 0]))) == [
        None,
        None,
    ]
    assert collect_sorted(
        adjust.adjust_hfq(*make_price_history([10], [0])), "close", "pct_chg"
    ) == [(0, None)]


def test_reconciliation_with_derived_factors_detects_late_published_factor():
    prices = [(20, 20), (10, 10), (10, 0), (11, 10)]
    bars_df = make_table_df(
        "daily_kline",
        [
            make_bar("A.SZ", d, c, pre_close=p)
            for d, (c, p) in zip(DAYS, prices, strict=True)
        ],
    )
    derived_df = adjust.derive_factors(bars_df)
    assert collect_sorted(derived_df, "trade_date", "derived_factor") == list(
        zip(DAYS, [1, 2, 2, 2], strict=True)
    )

    differences_df = adjust.reconcile_factors(
        derived_df, make_price_history([], [3, 3, 6, -1])[1]
    )
    assert collect_sorted(adjust.find_factor_mismatches(differences_df)) == [
        ("A.SZ", DAYS[1], 2, 1, 100)
    ]
    assert collect_sorted(adjust.summarize_reconciliation(differences_df)) == [
        ("A.SZ", 3, 100, 33.333333, 1)
    ]


def test_non_unit_factors_include_nulls_and_are_limited_to_earliest():
    non_unit_df = adjust.find_non_unit_factors(
        make_price_history([], [1, None, 2, 2])[1], earliest=2
    )
    assert collect_sorted(non_unit_df) == [
        ("A.SZ", DAYS[1], None, 4, 3),
        ("A.SZ", DAYS[2], 2, 4, 3),
    ]


@pytest.mark.parametrize(
    ("closes", "factors", "code", "jumps"),
    [
        ([8, 12], [1, 1], "A.SZ", [(DAYS[1], DAYS[0], 0.5)]),
        ([8, 4], [1, 2], "A.SZ", []),
        ([8, 24], [1, 1], "A.BJ", []),
        ([8, 0, None, 4], [1, 1, 1, 1], "A.SZ", [(DAYS[3], DAYS[0], -0.5)]),
    ],
    ids=["jump", "matched split", "wide limits", "across unusable days"],
)
def test_return_jumps(closes, factors, code, jumps):
    jumps_df = adjust.return_jumps(
        adjust.compute_adjusted_closes(*make_price_history(closes, factors, code)), 0.35
    )
    assert (
        collect_sorted(jumps_df, "trade_date", "prev_trade_date", "adjusted_return")
        == jumps
    )
