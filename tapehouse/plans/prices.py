"""Plans for market-wide price adjustment and adjustment factor validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapehouse.api import MarketData
from tapehouse.functions.dates import ALL_DATES
from tapehouse.jobs.factors import validate_factors
from tapehouse.jobs.prices import write_bucketed_prices
from tapehouse.jobs.quality import (
    FACTOR_TABLES,
    bar_table_for_factors,
    read_bars_for_factors,
    return_limit,
)
from tapehouse.operators import adjust, research
from tapehouse.operators.arrivals import union_shards
from tapehouse.plans.setting import (
    FOURTH_QUARTER,
    rename_table_name_to_feed,
    create_warehouse,
)
from tapehouse.session import new_scratch_path
from tapehouse.sources import Deliveries
from tapehouse.sources.bucketed import PRICE_TABLES


def _read_bars_and_factors(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    deliveries = Deliveries(spark, folder)
    return deliveries.read("daily_kline"), deliveries.read("adj_factor")


def adjusted_bars_qfq(spark: SparkSession, folder: str) -> DataFrame:
    """Return forward-adjusted daily bars for all stocks. Each stock's latest bar keeps its raw price."""
    return adjust.adjust_qfq(*_read_bars_and_factors(spark, folder))


def adjusted_bars_hfq(spark: SparkSession, folder: str) -> DataFrame:
    """Return back-adjusted daily bars for all stocks, multiplying prices by the cumulative factor."""
    return adjust.adjust_hfq(*_read_bars_and_factors(spark, folder))


def adjusted_bars_bucketed(spark: SparkSession, folder: str) -> DataFrame:
    """Return forward-adjusted bars for all stocks, using tables bucketed by stock code to avoid a shuffle."""
    store = create_warehouse(spark)
    write_bucketed_prices(store, Deliveries(spark, folder))
    return adjust.adjust_qfq(
        *(store.bucketed(name).read(ALL_DATES) for name in PRICE_TABLES)
    )


def adjusted_bars_page(spark: SparkSession, folder: str) -> DataFrame:
    """Return the same page of fourth-quarter bars with raw, forward-adjusted and back-adjusted prices."""
    market_data = MarketData(Deliveries(spark, folder))
    pages = {
        adj
        or "none": market_data.pro_bar(
            adj=adj, offset=100, limit=1000, **FOURTH_QUARTER
        )
        for adj in (None, "qfq", "hfq")
    }
    return union_shards(pages, tag="adj")


def derive_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each stock's cumulative adjustment factor using only its prices."""
    return adjust.derive_factors(Deliveries(spark, folder).read("daily_kline"))


def validate_adj_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Report the deviation between published and price-derived adjustment factors per stock."""
    return validate_factors(
        Deliveries(spark, folder), new_scratch_path(spark, "reports")
    )


def factor_mismatch_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days when a stock's published and derived factors differ, with both rebased factors."""
    bars, factors = _read_bars_and_factors(spark, folder)
    return adjust.find_factor_mismatches(
        adjust.reconcile_factors(adjust.derive_factors(bars), factors)
    )


def non_unit_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Count the days when each stock's adjustment factor differs from 1 and list the earliest five."""
    return adjust.find_non_unit_factors(Deliveries(spark, folder).read("adj_factor"))


def adjusted_return_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the days when a stock's or ETF's adjusted return exceeds the outlier threshold."""
    deliveries = Deliveries(spark, folder)
    group_columns = ["table_name"]
    closes = adjust.compute_adjusted_closes(
        read_bars_for_factors(deliveries, FACTOR_TABLES),
        deliveries.stack(FACTOR_TABLES),
        group_columns,
    )
    return adjust.return_jumps(closes, return_limit(), group_columns)


def rolling_price_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily moving averages, momentum and volatility from the adjusted close of each stock and ETF."""
    deliveries = Deliveries(spark, folder)
    group_columns = ["table_name"]
    prices = adjust.compute_adjusted_prices(
        read_bars_for_factors(deliveries, FACTOR_TABLES),
        deliveries.stack(FACTOR_TABLES),
        group_columns,
    )
    return rename_table_name_to_feed(
        research.add_rolling_features(prices, group_columns).withColumn(
            "table_name", bar_table_for_factors()
        )
    )
