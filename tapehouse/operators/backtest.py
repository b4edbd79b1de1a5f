"""Backtest the stock pools as equal-weight portfolios, and test how well factors predict returns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.operators.arrivals import (
    CODE_AND_DATE,
    keep_first_arrivals,
    union_shards,
)
from tapehouse.operators.calendar import trade_date_array
from tapehouse.operators.ranking import rank_large_groups
from tapehouse.session import materialize

_NUM_QUINTILES = 5
_BLOCK_BITS = 14
_CROSS_SECTION_KEY = ["trade_date", "factor"]


def get_rebalance_days(days: DataFrame) -> DataFrame:
    """Return the earliest date in ``days`` for each month."""
    months = days.groupBy(F.substring("trade_date", 1, 6).alias("month"))
    return months.agg(F.min("trade_date").alias("trade_date")).drop("month")


def backtest_pools(
    members: DataFrame, prices: DataFrame, days: DataFrame, pools: Sequence[str]
) -> DataFrame:
    """Compute ``n_held``, ``nav`` (starting at 1) and running peak NAV per day and pool, ignoring trading costs.

    On each date from :func:`get_rebalance_days`, the portfolio is weighted equally across that day's ``members`` that
    have a price, or held in cash if there are none. Holdings are fixed between rebalances. A stock's price is its
    latest ``adj_close`` on or before the day.
    """
    periods = materialize(_build_holding_periods(days))
    grouped_growth = _compute_holding_growth(members, prices, periods).groupBy(
        "universe", "bought_on", "trade_date"
    )
    portfolios = grouped_growth.agg(
        F.count("*").alias("n_held"), F.avg("growth").alias("growth")
    )

    # Consecutive periods share a rebalance day. Its sale row compounds the old period's growth and is then dropped.
    running_window = (
        Window.partitionBy("universe")
        .orderBy("trade_date", "bought_on")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    realized_growth = F.product(F.expr("IF(is_sale, growth, 1D)")).over(running_window)
    return (
        periods.withColumn("universe", F.explode(F.lit(list(pools))))
        .join(portfolios, ["universe", "bought_on", "trade_date"], "left")
        .withColumns(
            {
                "n_held": F.coalesce("n_held", F.lit(0)),
                "growth": F.coalesce("growth", F.lit(1.0)),
            }
        )
        .withColumn("nav", realized_growth * F.col("growth"))
        .where("NOT is_sale")
        .select(
            "trade_date",
            "universe",
            "n_held",
            "nav",
            F.max("nav").over(running_window).alias("peak_nav"),
        )
    )


def _build_holding_periods(days: DataFrame) -> DataFrame:
    """Map each day to its ``bought_on`` date, adding a sale row for the previous period on rebalance days."""
    rebalance_dates = trade_date_array(get_rebalance_days(days))
    bought_on_expr = "array_max(filter(starts, start -> start < trade_date OR (start = trade_date AND NOT is_sale)))"
    candidates = days.select(
        "trade_date",
        rebalance_dates.alias("starts"),
        F.explode(F.lit([False, True])).alias("is_sale"),
    )
    valid_days = candidates.where("NOT is_sale OR array_contains(starts, trade_date)")
    return valid_days.selectExpr(
        "trade_date", "is_sale", f"{bought_on_expr} AS bought_on"
    ).dropna()


def _compute_holding_growth(
    members: DataFrame, prices: DataFrame, periods: DataFrame
) -> DataFrame:
    """Compute price / purchase price per holding and day, once per stock regardless of how many pools hold it."""
    holdings = members.groupBy("ts_code", F.col("trade_date").alias("bought_on"))
    holding_days = holdings.agg(F.collect_set("universe").alias("pools")).join(
        F.broadcast(periods), "bought_on"
    )
    stock_window = Window.partitionBy("ts_code").orderBy("trade_date", "bought_on")
    purchase_price = F.last(
        F.expr("IF(trade_date = bought_on, price, NULL)"), ignorenulls=True
    ).over(stock_window)
    return (
        union_shards([prices.select(*CODE_AND_DATE, "adj_close"), holding_days])
        .withColumn("price", F.last("adj_close", ignorenulls=True).over(stock_window))
        .withColumn("growth", F.col("price") / purchase_price)
        .where("growth IS NOT NULL")
        .select(
            "trade_date", "bought_on", "growth", F.explode("pools").alias("universe")
        )
    )


def compute_benchmark_navs(
    index_bars: DataFrame, index_code: str, days: DataFrame
) -> DataFrame:
    """Divide an index's latest positive close as of each day by that of the first day; null if either is missing."""
    closes = keep_first_arrivals(
        index_bars.where(F.col("ts_code") == index_code), "close"
    ).where("close > 0")
    requested_days = days.select(
        "trade_date", F.lit(index_code).alias("ts_code"), F.lit(True).alias("is_asked")
    )
    index_window = Window.partitionBy("ts_code").orderBy("trade_date", "is_asked")
    return (
        union_shards([closes, requested_days])
        .withColumn("level", F.last("close", ignorenulls=True).over(index_window))
        .where("is_asked")
        .select(
            "trade_date",
            (F.col("level") / F.first("level").over(index_window)).alias(
                "benchmark_nav"
            ),
        )
    )


def evaluate_factors(exposures: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Compute the Spearman correlation with ``forward_return`` and mean quintile returns per day and factor.

    Stocks missing either value are excluded. The correlation uses average ranks for ties and is null if either side
    is constant. Quintile ties are broken by code. No single task ranks an entire cross-section.
    """
    observations = exposures.unpivot(
        [*CODE_AND_DATE, "forward_return"], list(factors), "factor", "value"
    ).dropna()
    ranked = _with_mean_rank(
        _with_mean_rank(observations, "forward_return").drop("rank"), "value"
    )
    group_sizes = ranked.groupBy(*_CROSS_SECTION_KEY).agg(
        F.count("*").alias("n_stocks")
    )

    rank_cols = ("value_rank", "forward_return_rank")
    correlation = F.try_divide(
        F.covar_pop(*rank_cols),
        F.sqrt(F.var_pop(rank_cols[0]) * F.var_pop(rank_cols[1])),
    )
    quintile = F.expr(f"{_NUM_QUINTILES} * (rank - 1) DIV n_stocks")
    quintile_means = [
        F.avg(F.when(quintile == n, F.col("forward_return"))).alias(f"q{n + 1}_return")
        for n in range(_NUM_QUINTILES)
    ]
    cross_sections = ranked.join(F.broadcast(group_sizes), _CROSS_SECTION_KEY).groupBy(
        *_CROSS_SECTION_KEY, "n_stocks"
    )
    return cross_sections.agg(F.round(correlation, 9).alias("rank_ic"), *quintile_means)


def _with_mean_rank(df: DataFrame, column: str) -> DataFrame:
    """Add ``rank``, ordered by ``column`` then code, and ``<column>_rank``, which averages the ranks of ties.

    The join key for tie bounds includes a rank block, which spreads very common values across tasks to avoid skew.
    """
    ranked = rank_large_groups(df, _CROSS_SECTION_KEY, [column, "ts_code"]).withColumn(
        "block", F.shiftright("rank", _BLOCK_BITS)
    )
    tie_keys = [*_CROSS_SECTION_KEY, column, "block"]
    value_window = Window.partitionBy(*_CROSS_SECTION_KEY, column)
    ties = (
        ranked.groupBy(*tie_keys)
        .agg(F.min("rank").alias("low"), F.max("rank").alias("high"))
        .withColumns(
            {
                "low": F.min("low").over(value_window),
                "high": F.max("high").over(value_window),
            }
        )
        .where("low < high")
    )
    mean_rank = F.expr("coalesce((low + high) / 2, rank)")
    return (
        ranked.join(ties, tie_keys, "left")
        .withColumn(f"{column}_rank", mean_rank)
        .drop("block", "low", "high")
    )
