"""Cross-table research plans: intraday factors, event studies, a risk model and implied volatilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapehouse.jobs.minutes import build_intraday_factors
from tapehouse.operators import events, risk, volatility
from tapehouse.operators.news_search import find_stock_mentions
from tapehouse.plans.setting import PERIOD, get_deduplicated_source, create_warehouse
from tapehouse.sources import AsLoaded, Deliveries


def compute_intraday_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute, store and return daily factors from all minute bars.

    The factors cover VWAP, volatility, drawdown, late-session volume and ETF premium.
    """
    warehouse = create_warehouse(spark)
    build_intraday_factors(warehouse, get_deduplicated_source(spark, folder))
    return warehouse.read("intraday_factors")


def compute_event_study_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute market-adjusted abnormal returns around shareholder trades, earnings announcements and news mentions."""
    deliveries = Deliveries(spark, folder)
    source = AsLoaded(deliveries)
    mentions_df = find_stock_mentions(source.read("news_items"), source.read("basic"))
    events_df = events.build_company_events(
        source.read("stk_holdertrade", PERIOD), source.read("income"), mentions_df
    )
    returns_df = events.compute_abnormal_returns(
        deliveries.read("daily_kline"), deliveries.read("index_daily")
    )
    return events.run_event_study(events_df, returns_df, source.trading_days())


def fit_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a five-factor statistical risk model and return each stock's factor loadings and residual variance."""
    return risk.risk_model(Deliveries(spark, folder).read("daily_kline"))


def compute_option_implied_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily implied volatility, delta and vega for all ETF and futures options."""
    input_dfs = map(
        Deliveries(spark, folder).read,
        ("opt_daily", "opt_basic", "fund_daily", "fut_daily"),
    )
    return volatility.compute_implied_volatilities(*input_dfs)
