from __future__ import annotations

import numpy as np
import pytest

from tapehouse.operators import derivatives, indices, industry, research, summaries
from tests.builders import make_bar, make_factor, make_df, collect_sorted, make_table_df


def test_neutralize_matches_least_squares_with_industry_dummies():
    rng = np.random.default_rng(5)
    industries = [*rng.choice(["banks", "mines", None], 60), "alone"]
    sizes = rng.normal(12, 1, 61)
    factor_values = rng.normal(1, 0.3, 61)
    rows = [
        ("1", f"{i:02d}", industries[i], factor_values[i], sizes[i]) for i in range(61)
    ]
    rows += [("2", "A", "banks", 1.0, 9.0), ("2", "B", "banks", 3.0, 9.0)]
    result_df = research.neutralize(
        make_df("trade_date ts_code industry factor:d size:d", rows)
    )

    design_matrix = np.column_stack(
        [
            sizes,
            *(
                [stock_industry == name for stock_industry in industries]
                for name in set(industries)
            ),
        ]
    )
    expected = [*design_matrix @ np.linalg.lstsq(design_matrix, factor_values)[0], 2, 2]
    assert [
        row[2] for row in collect_sorted(result_df, "trade_date", "ts_code", "fitted")
    ] == pytest.approx(expected)


def test_market_models_match_linear_fit_and_require_enough_days_and_market_variance():
    rng = np.random.default_rng(6)
    index_returns = [*rng.normal(size=30), *[0.1] * 25]
    stock_returns = rng.normal(size=55)
    days_by_code = {
        "fitted": range(30),
        "too short": range(19),
        "flat market": range(30, 55),
    }
    stock_bars = [
        make_bar(code, str(day), pct_chg=stock_returns[day])
        for code, days in days_by_code.items()
        for day in days
    ]
    bars_df = make_table_df("daily_kline", stock_bars)
    index_df = make_table_df(
        "index_daily",
        [
            make_bar("399300.SZ", str(d), pct_chg=pct)
            for d, pct in enumerate(index_returns)
        ],
    )
    beta, alpha = np.polyfit(index_returns[:30], stock_returns[:30], 1)
    assert collect_sorted(research.fit_market_models(bars_df, index_df)) == [
        ("fitted", 30, pytest.approx(alpha), pytest.approx(beta))
    ]


def test_tracking_error_skips_days_missing_from_fund_or_index():
    bars_df = make_table_df(
        "fund_daily",
        [
            make_bar("E", day, close)
            for day, close in zip("1234", [10, 99, 6, 6], strict=True)
        ],
    )
    factors_df = make_table_df(
        "fund_adj",
        [
            make_factor("E", day, value)
            for day, value in zip("1234", [1, 1, 2, 2], strict=True)
        ],
    )
    index_df = make_table_df(
        "index_daily",
        [
            make_bar("X", day, level)
            for day, level in zip("134", [100, 110, 121], strict=True)
        ],
    )
    tracking_errors_df = research.compute_tracking_errors(
        make_df("ts_code index_code", [("E", "X")]), bars_df, factors_df, index_df
    )
    assert collect_sorted(tracking_errors_df) == [
        ("E", "X", 2, pytest.approx(0), pytest.approx(np.std([0.1, -0.1], ddof=1)))
    ]


def test_forward_return_uses_next_valid_bar():
    bars_df = make_table_df(
        "daily_kline",
        [
            make_bar("A", "1", 10),
            make_bar("A", "2", 0),
            make_bar("A", "3", 6),
            make_bar("B", "1", 10),
        ],
    )
    factors_df = make_table_df(
        "adj_factor",
        [
            make_factor(*key, 2 if key == "A3" else 1)
            for key in ("A1", "A2", "A3", "B1")
        ],
    )
    pools_df = make_df(
        "ts_code trade_date universe",
        [("A", "1", "p"), ("B", "1", "p"), ("A", "2", "p")],
    )
    returns = collect_sorted(
        research.compute_pool_forward_returns(pools_df, bars_df, factors_df)
    )
    assert returns == [("1", "p", 2, 1, pytest.approx(0.2)), ("2", "p", 1, 0, None)]


def test_index_replication_uses_latest_prior_weight_snapshot():
    snapshots = [
        ("X", "A", "1", 3),
        ("X", "B", "1", 1),
        ("X", "C", "1", -1),
        ("X", "B", "2", 1),
        ("Y", "A", "3", 1),
    ]
    stock_bars = [
        make_bar(code, day, pct_chg=pct)
        for day in "1234"
        for code, pct in (("A", 4), ("B", 8), ("C", 50))
    ]
    replicated_df = indices.replicate_indices(
        make_table_df("index_daily", [make_bar("X", day) for day in "124"]),
        make_table_df("daily_kline", stock_bars),
        make_df("index_code con_code trade_date weight:d", snapshots),
    )
    assert collect_sorted(replicated_df, "trade_date", "n_used", "replicated_pct") == [
        ("2", 2, 5),
        ("4", 1, 8),
    ]


def test_later_industry_membership_takes_precedence_during_overlap():
    memberships_df = make_df(
        "seq:l ts_code in_date out_date l1_code",
        [
            (1, "A", "2", None, "long"),
            (2, "A", "4", "5", "superseded"),
            (3, "A", "4", "5", "short"),
            (4, "A", None, None, "undated"),
        ],
    )
    result_df = industry.attach_industry(
        make_df("ts_code trade_date", [("A", day) for day in "12456"]), memberships_df
    )
    assert [row[1] for row in collect_sorted(result_df, "trade_date", "l1_code")] == [
        None,
        "long",
        "short",
        "short",
        "long",
    ]


def test_main_contract_rolls_to_highest_open_interest():
    open_interest_rows = [
        ("B", "1", 5),
        ("A", "1", 5),
        ("B", "2", 6),
        ("A", "2", None),
        ("B", "3", 1),
    ]
    bars_df = make_table_df(
        "fut_daily",
        [make_bar(code, day, oi=oi) for code, day, oi in open_interest_rows],
    )
    main_contracts_df = derivatives.select_main_contracts(
        bars_df, make_df("ts_code fut_code", [("A", "CU"), ("B", "CU")])
    )
    assert collect_sorted(main_contracts_df, "trade_date", "ts_code", "rolled") == [
        ("1", "A", False),
        ("2", "B", True),
        ("3", "B", False),
    ]


def test_put_call_ratio_is_null_without_call_volume():
    bars_df = make_table_df(
        "opt_daily",
        [
            make_bar("call", "1", vol=None),
            make_bar("put", "1", vol=4),
            make_bar("odd", "1"),
        ],
    )
    contracts_df = make_df(
        "ts_code opt_code call_put",
        [("call", "U", "C"), ("put", "U", "P"), ("odd", "U", "c")],
    )
    activity_df = derivatives.summarize_option_activity(bars_df, contracts_df)
    assert collect_sorted(
        activity_df, "n_contracts", "call_vol", "put_vol", "put_call_ratio"
    ) == [(2, 0, 4, None)]


def test_count_by_label_ignores_unmapped_statuses():
    statuses_df = make_df("status:l", [(1,), (1,), (7,), (None,)])
    assert collect_sorted(
        summaries.count_by_label(statuses_df, "status", {1: "up", -1: "down"})
    ) == [("up", 2)]
