"""Tests for intraday factors, event studies, the risk model, implied volatility and redeliveries on synthetic prices."""

from __future__ import annotations

import math
import random
from datetime import datetime
from itertools import product
from statistics import NormalDist

import numpy as np
import pytest

from tapehouse.functions.dates import shift_day
from tapehouse.operators.events import run_event_study
from tapehouse.operators.minutes import compute_daily_factors
from tapehouse.operators.redeliveries import diff_redeliveries
from tapehouse.operators.risk import risk_model
from tapehouse.operators.volatility import compute_implied_volatilities
from tapehouse.plans import studies
from tapehouse.plans.shared_sql import STOCK_BARS
from tests.builders import NAN, make_df, collect_sorted
from tests.comparison import run_sql

DAY = "20240110"


def test_intraday_factors_for_multi_bar_and_single_bar_days():
    rows = [
        ("A", 9, 30, 99, 99, 99, None),
        ("A", 9, 31, 10, 100, 1000, 8),
        ("A", 9, 31, 10, NAN, 5, 1),
        ("A", 13, 1, 20, None, 77, 0),
        ("A", 14, 31, 5, 300, 1500, 5),
        ("B", 15, 0, 7, 0, 0, None),
    ]
    bar_rows = [
        (code, DAY, DAY, datetime(2024, 1, 10, hour, minute), *values)
        for code, hour, minute, *values in rows
    ]
    bars = make_df(
        "order_book_id req_date trade_date datetime:ts close:d volume:d total_turnover:d iopv:d",
        bar_rows,
    )
    assert collect_sorted(compute_daily_factors(bars)) == [
        pytest.approx(
            ("A", DAY, 3, 6.25, math.sqrt(5) * math.log(2), 0.8, 0.75, 0.75, 0.125)
        ),
        ("B", DAY, 1, None, None, None, 0, None, None),
    ]


def test_event_study_rolls_forward_to_trading_day_and_skips_events_outside_calendar():
    trading_days = ["20240104", "20240105", "20240108", "20240109"]
    event_dates = [
        "20240105",
        "20240106",
        "20240103",
        "20240109",
        "2024010",
        "20240100",
    ]
    events = make_df(
        "event_type ts_code date", [("news", "A", date) for date in event_dates]
    )
    returns = make_df(
        "ts_code trade_date abnormal:d",
        [("A", day, 10**i) for i, day in enumerate(trading_days)],
    )
    study = run_event_study(
        events, returns, make_df("trade_date", zip(trading_days)), before=1, after=5
    )
    assert collect_sorted(study.drop("event_type")) == [
        (-1, 2, 10, 0, 10),
        (0, 2, 100, 0, 110),
        (1, 2, 1000, 0, 1110),
    ]


def test_diff_redeliveries_compares_first_and_latest_delivery():
    deliveries = {
        1: [("A", 1, NAN), ("A", 9, 9), ("B", 1, 1)],
        2: [("A", 5, 5)],
        3: [("A", 2, None), ("C", 1, 1)],
    }
    rows = [
        ("t", DAY, datetime(2024, 2, day), *row)
        for day, rows in deliveries.items()
        for row in rows
    ]
    deliveries_df = make_df(
        "table_name trade_date fetched_at:ts ts_code n:l x:d seq:l",
        [(*row, seq) for seq, row in enumerate(rows)],
    )
    assert collect_sorted(
        diff_redeliveries(deliveries_df).drop("table_name", "trade_date", "fresh_at")
    ) == [
        ("A", "n", "changed", 1, 2),
        ("B", "", "dropped", None, None),
        ("C", "", "added", None, None),
    ]


def test_risk_model_matches_svd_on_sample_data(spark, data_root):
    data_dir = data_root / "sf0.01"
    returns = (
        run_sql(data_dir, f"FROM {STOCK_BARS}")
        .to_pandas()
        .pivot(index="ts_code", columns="trade_date")["pct_chg"]
    )
    returns = returns.dropna(thresh=60).dropna(axis=1, how="all").astype(float)
    matrix = returns.sub(returns.mean(axis=1), axis=0).fillna(0).to_numpy() / math.sqrt(
        returns.shape[1] - 1
    )
    left_vectors, singular_values, _ = np.linalg.svd(matrix, full_matrices=False)
    loadings = (left_vectors * singular_values * np.sign(left_vectors.sum(axis=0)))[
        :, :5
    ]
    total_variance = (matrix**2).sum(axis=1)

    model = (
        studies.fit_risk_model(spark, str(data_dir))
        .toPandas()
        .set_index("ts_code")
        .sort_index()
    )
    assert list(model.index) == list(returns.index)
    expected = np.column_stack(
        [
            returns.count(axis=1),
            loadings,
            total_variance,
            total_variance - (loadings**2).sum(axis=1),
        ]
    )
    np.testing.assert_allclose(model, expected, rtol=0, atol=1e-6)


def test_risk_model_zeroes_factors_beyond_rank_and_is_empty_without_eligible_stocks():
    returns = [
        (code, str(day), scale * (-1) ** day)
        for code, scale in (("A", 1), ("B", -3))
        for day in range(4)
    ]
    bars = make_df("ts_code trade_date pct_chg:d", returns)
    base_stddev = math.sqrt(4 / 3)
    assert collect_sorted(risk_model(bars, n_factors=2, min_days=4)) == [
        pytest.approx(("A", 4, -base_stddev, 0, 4 / 3, 0), abs=1e-6),
        pytest.approx(("B", 4, 3 * base_stddev, 0, 12, 0), abs=1e-6),
    ]
    assert risk_model(bars).isEmpty()


def reference_option_price(
    is_fund: bool, call_put: str, spot: float, strike: float, years: float, sigma: float
) -> float:
    carry, norm_cdf = 0.02 * is_fund, NormalDist().cdf
    d1 = (math.log(spot / strike) + (carry + sigma**2 / 2) * years) / (
        sigma * math.sqrt(years)
    )
    pv_forward = spot * math.exp((carry - 0.02) * years)
    pv_strike = strike * math.exp(-0.02 * years)
    call_price = pv_forward * norm_cdf(d1) - pv_strike * norm_cdf(
        d1 - sigma * math.sqrt(years)
    )
    return call_price if call_put == "C" else call_price - pv_forward + pv_strike


def solve_implied_volatilities(options: list[tuple]) -> list[tuple]:
    """Compute implied volatilities for (settlement price, ``opt_code``, call/put, strike, delisting date) tuples."""
    bars = make_df(
        "ts_code trade_date settle:d",
        [(f"{n:04}", DAY, option[0]) for n, option in enumerate(options)],
    )
    contract_rows = [(f"{n:04}", *option[1:]) for n, option in enumerate(options)]
    contracts = make_df(
        "ts_code opt_code call_put exercise_price:d delist_date", contract_rows
    )
    funds = make_df(
        "ts_code trade_date close:d", [("fund", DAY, 100), ("blank", DAY, None)]
    )
    futures = make_df(
        "ts_code trade_date settle:d", [("future", DAY, 100), ("blank", DAY, 100)]
    )
    return [
        row[2:]
        for row in collect_sorted(
            compute_implied_volatilities(bars, contracts, funds, futures)
        )
    ]


def test_implied_volatility_and_greeks_match_reference_model():
    rng = random.Random(2)
    options = []
    expected = []
    step = 1e-4
    for is_fund, call_put, days, sigma in product(
        (True, False), "CP", (1, 30, 900), (0.02, 0.3, 1.5, 4.5)
    ):
        years = days / 365
        strike = 100 * math.exp(rng.uniform(-1, 1) * min(sigma * math.sqrt(years), 1))
        points = [
            (100, sigma),
            (100 + step, sigma),
            (100 - step, sigma),
            (100, sigma + step),
            (100, sigma - step),
        ]
        price, *bumped_prices = (
            reference_option_price(is_fund, call_put, spot, strike, years, vol)
            for spot, vol in points
        )
        options.append(
            (
                price,
                "OPfund" if is_fund else "OPfuture",
                call_put,
                strike,
                shift_day(DAY, days),
            )
        )
        greeks = (bumped_prices[0] - bumped_prices[1]) / (2 * step), (
            bumped_prices[2] - bumped_prices[3]
        ) / (2 * step)
        expected.append(
            (
                "ok",
                pytest.approx(sigma, rel=1e-9),
                *(pytest.approx(greek, rel=1e-3) for greek in greeks),
            )
        )
    assert solve_implied_volatilities(options) == expected


def test_options_with_missing_or_out_of_range_inputs_get_status_and_null_values():
    valid_option = {
        "settle": 5,
        "opt_code": "OPfund",
        "side": "C",
        "strike": 100,
        "expiry": "20240701",
    }
    no_input_cases = [
        {"settle": 0},
        {"opt_code": "fund"},
        {"opt_code": "OPblank"},
        {"strike": None},
        {"expiry": DAY},
    ]
    invalid_cases = [
        *no_input_cases,
        {"expiry": "20191340"},
        {"settle": 101},
        {"strike": 50},
        {"side": "c"},
    ]
    statuses = ["no_input"] * 6 + ["out_of_range"] * 2
    assert solve_implied_volatilities(
        [tuple((valid_option | overrides).values()) for overrides in invalid_cases]
    ) == [(s, None, None, None) for s in statuses]


def test_sample_implied_volatilities_are_within_solver_bounds(spark, data_root):
    result = studies.compute_option_implied_volatility(
        spark, str(data_root / "sf0.01")
    ).toPandas()
    assert not result.duplicated(["ts_code", "trade_date"]).any()
    assert (result.status == "ok").any() and result.implied_vol.between(0.01, 5).equals(
        result.status == "ok"
    )
