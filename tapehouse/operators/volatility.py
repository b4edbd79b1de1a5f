"""Implied volatility, delta and vega of European options on ETFs and futures, from their settlement prices."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.dates import parse_day
from tapehouse.functions.logic import decode, null_to_false
from tapehouse.operators.arrivals import (
    CODE_AND_DATE,
    keep_first_arrivals,
    outer_join_first_arrivals,
)
from tapehouse.session import add_library_to_worker_path

MIN_VOLATILITY, MAX_VOLATILITY = 0.01, 5.0

_TOLERANCE = 1e-13
_MAX_NEWTON_ITERATIONS = 20
_erfc = np.vectorize(math.erfc, otypes=[float])


def compute_implied_volatilities(
    bars: DataFrame,
    contracts: DataFrame,
    fund_bars: DataFrame,
    futures_bars: DataFrame,
    rate: float = 0.02,
) -> DataFrame:
    """Return a ``status`` for each call or put bar, with ``implied_vol``, ``delta`` and ``vega`` when it is 'ok'.

    ETF options use Black-Scholes on the ETF's close; all others use Black-76 on the future's settlement price.
    ``rate`` is the continuously compounded annual risk-free rate. The status is 'no_input' unless the option price,
    underlying price, strike and time to expiry (the delisting date) are all positive, and 'out_of_range' if no
    volatility strictly between 1% and 500% matches the option price.
    """
    add_library_to_worker_path(bars.sparkSession)
    contract_terms = contracts.select(
        "ts_code",
        decode("call_put", {"C": 1.0, "P": -1.0}).alias("side"),
        F.expr(
            "IF(startswith(opt_code, 'OP'), substring(opt_code, 3), NULL) AS underlying"
        ),
        F.col("exercise_price").alias("strike"),
        parse_day("delist_date").alias("expiry"),
    )
    underlying_prices = outer_join_first_arrivals(
        {"funds": (fund_bars, ["close"]), "futures": (futures_bars, ["settle"])}
    ).selectExpr(
        "ts_code AS underlying",
        "trade_date",
        "n_funds > 0 AS is_fund",
        "IF(n_funds > 0, close, settle) AS spot",
    )
    has_valid_inputs = null_to_false(
        "settle > 0 AND spot > 0 AND strike > 0 AND years > 0"
    )
    discount_factor = F.exp(-rate * F.col("years"))
    carry_factor = F.when(F.col("is_fund"), F.exp(rate * F.col("years"))).otherwise(1.0)

    # Mark the UDF as nondeterministic so Spark does not duplicate the call for each extracted struct field.
    solver_udf = F.arrow_udf(
        _solve_vol_and_greeks, "volatility double, delta double, vega double"
    ).asNondeterministic()
    fit = solver_udf(
        F.when(has_valid_inputs, F.try_divide("settle", discount_factor)),
        "side",
        F.col("spot") * carry_factor,
        "strike",
        "years",
    )
    status = (
        F.when(~has_valid_inputs, "no_input")
        .when(F.expr("fit.volatility IS NULL"), "out_of_range")
        .otherwise("ok")
    )
    return (
        keep_first_arrivals(bars, "settle")
        .join(contract_terms.where("side IS NOT NULL"), "ts_code")
        .join(underlying_prices, ["underlying", "trade_date"], "left")
        .withColumn("years", F.datediff("expiry", parse_day("trade_date")) / 365)
        .withColumn("fit", fit)
        .select(
            *CODE_AND_DATE,
            status.alias("status"),
            F.col("fit.volatility").alias("implied_vol"),
            (F.col("fit.delta") * carry_factor * discount_factor).alias("delta"),
            (F.col("fit.vega") * discount_factor).alias("vega"),
        )
    )


def _normal_cdf(x: np.ndarray) -> np.ndarray:
    return _erfc(-x / math.sqrt(2)) / 2


class _OptionBatch(NamedTuple):
    """Option inputs in forward terms, where Black-Scholes equals Black-76. ``side`` is 1 for calls, -1 for puts."""

    price: np.ndarray
    side: np.ndarray
    forward: np.ndarray
    strike: np.ndarray
    years: np.ndarray

    def only(self, indexer: np.ndarray) -> _OptionBatch:
        return _OptionBatch(*(column[indexer] for column in self))

    def at(
        self, volatility: np.ndarray | float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the pricing error (model minus market), forward delta and vega at the given volatility."""
        total_vol = volatility * np.sqrt(self.years)
        d1 = np.log(self.forward / self.strike) / total_vol + total_vol / 2
        delta, signed_exercise_prob = (
            self.side * _normal_cdf(self.side * d) for d in (d1, d1 - total_vol)
        )
        vega = self.forward * np.sqrt(self.years / math.tau) * np.exp(-d1 * d1 / 2)
        return (
            self.forward * delta - self.strike * signed_exercise_prob - self.price,
            delta,
            vega,
        )


@np.errstate(all="ignore")
def _solve_vol_and_greeks(
    price: pa.Array,
    side: pa.Array,
    forward: pa.Array,
    strike: pa.Array,
    years: pa.Array,
) -> pa.Array:
    """Return each option's implied volatility, delta and vega, or nulls if its price is null or out of range."""
    options = _OptionBatch(
        *(
            column.to_numpy(zero_copy_only=False)
            for column in (price, side, forward, strike, years)
        )
    )
    in_range = (options.at(MIN_VOLATILITY)[0] < 0) & (options.at(MAX_VOLATILITY)[0] > 0)
    volatility = np.full(len(price), np.nan)
    volatility[in_range] = _find_roots(options.only(in_range))
    columns = [
        pa.array(values, mask=~in_range)
        for values in (volatility, *options.at(volatility)[1:])
    ]
    return pa.StructArray.from_arrays(columns, ["volatility", "delta", "vega"])


def _find_roots(options: _OptionBatch) -> np.ndarray:
    """Solve for implied volatility using a bracketed Newton's method.

    Falls back to bisection when a step leaves the bracket or the Newton iteration limit is reached.
    """
    n_options = len(options.price)
    low = np.full(n_options, MIN_VOLATILITY)
    high = np.full(n_options, MAX_VOLATILITY)
    roots = np.full(n_options, 0.3)
    active_indices = np.arange(n_options)
    n_iterations = 0
    while len(active_indices):
        guess = roots[active_indices]
        price_error, _, vega = options.only(active_indices).at(guess)
        low = np.where(price_error < 0, guess, low)
        high = np.where(price_error < 0, high, guess)
        newton_guess = guess - price_error / vega
        use_newton = (
            (low <= newton_guess)
            & (newton_guess <= high)
            & (n_iterations < _MAX_NEWTON_ITERATIONS)
        )
        roots[active_indices] = np.where(use_newton, newton_guess, (low + high) / 2)
        not_converged = np.abs(roots[active_indices] - guess) > _TOLERANCE
        active_indices = active_indices[not_converged]
        low = low[not_converged]
        high = high[not_converged]
        n_iterations = n_iterations + 1
    return roots
