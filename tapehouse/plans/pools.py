"""Plans for daily stock universes, their eligibility criteria and downstream research."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.api import MarketData
from tapehouse.catalog import MASTERS
from tapehouse.jobs import universes
from tapehouse.operators import backtest, indices, research, universe
from tapehouse.operators.adjust import compute_adjusted_prices
from tapehouse.operators.arrivals import CODE_AND_DATE
from tapehouse.plans.setting import (
    FIRST_DATE,
    FOURTH_QUARTER,
    PERIOD,
    get_deduplicated_source,
    create_loaded_warehouse,
    create_warehouse,
)
from tapehouse.sources import Deliveries


def build_universes(spark: SparkSession, folder: str) -> DataFrame:
    """Build the six universes for each trading day with complete inputs and return the stored members."""
    store = create_warehouse(spark)
    universes.build_universes(store, Deliveries(spark, folder))
    return store.read("universe")


def build_universes_from_store(spark: SparkSession, folder: str) -> DataFrame:
    """Load the stock tables, then build the six universes from the warehouse only, as the daily workflow does."""
    input_tables = [
        "trade_cal",
        *MASTERS,
        "daily_kline",
        "daily_basic",
        "stk_limit",
        "stock_st",
        "suspend_d",
        "index_weight",
    ]
    store = create_loaded_warehouse(spark, folder, input_tables)
    universes.build_universes(store)
    return store.read("universe")


def build_universes_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Build universes through 2024, extend them to the latest date covered by all inputs and return their sizes."""
    store = create_warehouse(spark)
    deliveries = Deliveries(spark, folder)
    universes.build_universes(
        store, deliveries, start_date=FIRST_DATE, end_date="20241231"
    )
    incremental_result = universes.build_universes(
        store, deliveries, start_date=FIRST_DATE
    )
    return incremental_result.counts.withColumn(
        "end_date", F.lit(incremental_result.end_date).cast("string")
    )


def query_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Query the tradable CSI 300 members for the fourth quarter from a warehouse with all six universes."""
    store = create_warehouse(spark)
    universes.build_universes(store, Deliveries(spark, folder))
    return MarketData(store).universe("univ_trade_hs300", **FOURTH_QUARTER)


def universe_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Return the eligibility flags that explain universe inclusion or exclusion for each stock and day."""
    deliveries = Deliveries(spark, folder)
    detail = universe.build_universe_detail(
        universes.read_pool_inputs(deliveries), universes.buildable_days(deliveries)
    )
    return detail.select("trade_date", "ts_code", *universe.FLAGS)


def trailing_liquidity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each stock's trailing 20-bar mean traded amount per trading day, including during suspensions."""
    deliveries = Deliveries(spark, folder)
    return universe.compute_trailing_liquidity(
        deliveries.read("daily_kline"), deliveries.trading_days(PERIOD)
    )


def index_members_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Return index constituents and weights from the latest snapshot as of each trading day."""
    source = get_deduplicated_source(spark, folder)
    return indices.get_index_members_asof(
        source.read("index_weight"), source.trading_days(PERIOD)
    )


def research_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Build, store and return the daily panel of universe members with adjusted close, valuation and industry."""
    store = create_warehouse(spark)
    universes.build_research_panel(store, Deliveries(spark, folder))
    return store.read("research_panel")


def universe_forward_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each universe's daily benchmark as the mean adjusted next-bar return of its members."""
    deliveries = Deliveries(spark, folder)
    members = universes.select_pools(deliveries, universes.buildable_days(deliveries))
    return research.compute_pool_forward_returns(
        members, deliveries.read("daily_kline"), deliveries.read("adj_factor")
    )


def neutralize_value_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Neutralize book-to-price for size and industry within each day's research universe."""
    deliveries = Deliveries(spark, folder)
    inputs = universes.read_pool_inputs(deliveries)
    days = universes.buildable_days(deliveries)
    members = universe.filter_research_universe(
        universe.build_universe_detail(inputs, days, every_stock=False)
    )
    return research.neutralize(research.compute_book_to_price(members))


def backtest_universes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each universe's daily NAV with equal weights and monthly rebalancing, benchmarked to the CSI 300."""
    deliveries = Deliveries(spark, folder)
    days = universes.buildable_days(deliveries)
    members = universes.select_pools(deliveries, backtest.get_rebalance_days(days))
    prices = compute_adjusted_prices(
        deliveries.read("daily_kline"), deliveries.read("adj_factor")
    )
    benchmark = backtest.compute_benchmark_navs(
        deliveries.read("index_daily"), research.BROAD_INDEX, days
    )
    return backtest.backtest_pools(members, prices, days, universe.POOLS).join(
        benchmark, "trade_date"
    )


def evaluate_stock_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate how well valuation, size and turnover predict forward returns in each day's research universe."""
    deliveries = Deliveries(spark, folder)
    factors = ("pb", "pe_ttm", "total_mv", "turnover_rate")
    passthrough_inputs = {
        "ratios": (deliveries.read("daily_basic"), ["pe_ttm", "turnover_rate"])
    }
    inputs = replace(universes.read_pool_inputs(deliveries), carried=passthrough_inputs)
    days = universes.buildable_days(deliveries)
    members = universe.filter_research_universe(
        universe.build_universe_detail(inputs, days, every_stock=False)
    )
    returns = research.compute_forward_returns(
        deliveries.read("daily_kline"), deliveries.read("adj_factor")
    )
    return backtest.evaluate_factors(members.join(returns, CODE_AND_DATE), factors)
