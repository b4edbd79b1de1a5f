"""Research tables built from the stock pools and adjusted prices.

Regressions are solved from grouped moments, so no cross-section or time series is ever collected.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.operators.adjust import compute_adjusted_closes
from tapehouse.operators.arrivals import CODE_AND_DATE, keep_first_arrivals
from tapehouse.operators.industry import attach_industry

BROAD_INDEX = "399300.SZ"


def _window_by_code() -> Window:
    return Window.partitionBy("ts_code").orderBy("trade_date")


def assemble_panel(members: DataFrame, industry_intervals: DataFrame) -> DataFrame:
    """Return each pool member's daily adjusted close, valuation and industry. ``members`` must have ``adj_factor``."""
    panel = members.selectExpr(
        "trade_date", "ts_code", "close * adj_factor AS adj_close", "total_mv", "pb"
    )
    return attach_industry(panel, industry_intervals)


def compute_forward_returns(bars: DataFrame, adj_factors: DataFrame) -> DataFrame:
    """Compute the adjusted ``forward_return`` to the next bar for each code and date."""
    forward_return = (
        F.lead("adj_close").over(_window_by_code()) / F.col("adj_close") - 1
    )
    return compute_adjusted_closes(bars, adj_factors).select(
        *CODE_AND_DATE, forward_return.alias("forward_return")
    )


def add_rolling_features(prices: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add moving averages, 20-bar momentum and 20-bar volatility of ``adj_close``, each null until its window is full.

    All windows are trailing, row-based and partitioned by code, so they share one shuffle and one sort.
    """
    window = Window.partitionBy(*by, "ts_code").orderBy("trade_date")

    def rolling_agg(
        periods: int, agg_func: Callable[[str], Column], column: str
    ) -> Column:
        is_full = F.lag(column, periods - 1).over(window).isNotNull()
        return F.when(
            is_full, agg_func(column).over(window.rowsBetween(1 - periods, 0))
        )

    def pct_change(periods: int) -> Column:
        return F.try_divide("adj_close", F.lag("adj_close", periods).over(window)) - 1

    features = {
        f"ma{periods}": rolling_agg(periods, F.avg, "adj_close")
        for periods in (5, 20, 60)
    }
    features |= {
        "momentum20": pct_change(20),
        "volatility20": rolling_agg(20, F.stddev_samp, "last_return"),
    }
    return (
        prices.withColumn("last_return", pct_change(1))
        .withColumns(features)
        .drop("last_return")
    )


def compute_pool_forward_returns(
    pools: DataFrame, bars: DataFrame, adj_factors: DataFrame
) -> DataFrame:
    """Compute the equal-weighted mean of members' adjusted next-bar returns for each day and pool."""
    return (
        pools.join(compute_forward_returns(bars, adj_factors), CODE_AND_DATE, "left")
        .groupBy("trade_date", "universe")
        .agg(
            F.count("*").alias("n_members"),
            F.count("forward_return").alias("n_returns"),
            F.avg("forward_return").alias("mean_return"),
        )
    )


def compute_book_to_price(members: DataFrame) -> DataFrame:
    """Compute book-to-price (``factor``) and log market cap (``size``) for pool members with positive valuations."""
    valid_members = members.where("pb > 0 AND total_mv > 0")
    return valid_members.selectExpr(
        "trade_date", "ts_code", "industry", "1 / pb AS factor", "ln(total_mv) AS size"
    )


def neutralize(exposures: DataFrame) -> DataFrame:
    """Regress ``factor`` on ``size`` for each day, with one intercept per ``industry``, and return the residuals.

    With per-industry intercepts, the OLS slope is the pooled within-industry covariance divided by
    the pooled variance (Frisch-Waugh-Lovell). If size has no variance, the slope is irrelevant and
    the fitted value is the industry mean. A null industry is treated as its own group.
    """
    window = Window.partitionBy("trade_date")
    models = (
        exposures.groupBy("trade_date", "industry")
        .agg(
            F.avg("size").alias("mean_size"),
            F.avg("factor").alias("mean_factor"),
            F.regr_sxy("factor", "size").alias("covariation"),
            F.regr_sxx("factor", "size").alias("variation"),
        )
        .withColumn(
            "slope",
            F.try_divide(
                F.sum("covariation").over(window), F.sum("variation").over(window)
            ),
        )
        .withColumnsRenamed({"trade_date": "model_date", "industry": "model_industry"})
    )
    return (
        exposures.join(
            models, F.expr("trade_date = model_date AND industry <=> model_industry")
        )
        .withColumn(
            "fitted", F.expr("mean_factor + coalesce(slope, 0D) * (size - mean_size)")
        )
        .selectExpr(
            "trade_date",
            "ts_code",
            "factor",
            "fitted",
            "round(factor - fitted, 6) AS residual",
        )
    )


def fit_market_models(
    bars: DataFrame,
    index_bars: DataFrame,
    index_code: str = BROAD_INDEX,
    min_days: int = 20,
) -> DataFrame:
    """Estimate each stock's ``alpha`` and ``beta`` by OLS regression of its daily returns on the index's."""
    # Safe to broadcast: a single index has one row per day.
    market_returns = keep_first_arrivals(
        index_bars.where(F.col("ts_code") == index_code), "pct_chg"
    ).selectExpr("trade_date", "pct_chg AS market_pct")
    return (
        keep_first_arrivals(bars, "pct_chg")
        .join(F.broadcast(market_returns), "trade_date")
        .where("pct_chg IS NOT NULL AND market_pct IS NOT NULL")
        .groupBy("ts_code")
        .agg(
            F.count("*").alias("n_days"),
            F.regr_intercept("pct_chg", "market_pct").alias("alpha"),
            F.regr_slope("pct_chg", "market_pct").alias("beta"),
            F.expr("min(market_pct) < max(market_pct) AS market_moved"),
        )
        .where(F.col("market_moved") & (F.col("n_days") >= min_days))
        .drop("market_moved")
    )


def compute_tracking_errors(
    etfs: DataFrame, bars: DataFrame, adj_factors: DataFrame, index_bars: DataFrame
) -> DataFrame:
    """Compute the mean and sample standard deviation of each ETF's adjusted return minus its index's return.

    Returns are measured between dates on which both the ETF and the index have a close.
    """
    index_levels = (
        keep_first_arrivals(index_bars, "close")
        .where("close > 0")
        .toDF("index_code", "trade_date", "level")
    )

    def gross_return(column: str) -> Column:
        return F.col(column) / F.lag(column).over(_window_by_code())

    return (
        compute_adjusted_closes(bars, adj_factors)
        .join(etfs.select("ts_code", "index_code"), "ts_code")
        .join(index_levels, ["index_code", "trade_date"])
        .withColumn("difference", gross_return("adj_close") - gross_return("level"))
        .groupBy("ts_code", "index_code")
        .agg(
            F.count("difference").alias("n_days"),
            F.avg("difference").alias("mean_diff"),
            F.stddev_samp("difference").alias("tracking_error"),
        )
        .where("n_days >= 2")
    )
