"""Representative queries against the read API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.api import MarketData
from tapehouse.catalog import MEMBERSHIPS, MINUTE_INSTRUMENTS
from tapehouse.jobs.dated import load_arrivals
from tapehouse.operators.arrivals import union_shards
from tapehouse.operators.industry import build_industry_tree
from tapehouse.plans.setting import (
    FOURTH_QUARTER,
    FULL_PERIOD,
    create_loaded_warehouse,
    create_warehouse,
    create_market_data,
)
from tapehouse.sources import Deliveries, Frames


def query_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Query each dated endpoint by name and return its row count, code count and date range for one quarter."""
    market = create_market_data(spark, folder)
    endpoints = [
        *(
            "daily",
            "index_daily",
            "fund_daily",
            "fut_daily",
            "fut_weekly",
            "fut_monthly",
            "opt_daily",
        ),
        *(
            "adj_factor",
            "fund_adj",
            "stock_st",
            "suspend_d",
            "daily_basic",
            "stk_limit",
        ),
    ]
    # Cast dates to integers because min/max on strings forces a sort-based aggregation.
    summary_exprs = (
        "count(*) AS n_rows",
        "count(DISTINCT ts_code) AS n_codes",
        "string(min(int(trade_date))) AS first_date",
        "string(max(int(trade_date))) AS last_date",
    )
    results = {
        name: market.query(name, fields="ts_code,trade_date", **FOURTH_QUARTER)
        for name in endpoints
    }
    return union_shards(
        {name: df.selectExpr(*summary_exprs) for name, df in results.items()},
        tag="api_name",
    )


def query_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return selected fields from one quarter of stored unadjusted bars for all Shenzhen-listed stocks."""
    warehouse = create_warehouse(spark)
    deliveries = Deliveries(spark, folder)
    load_arrivals(warehouse, deliveries, ["daily_kline"])
    codes_df = MarketData(deliveries).stock_basic(exchange="SZSE", fields="ts_code")
    fields = "trade_date, ts_code, close, pct_chg, vol, amount"
    return MarketData(warehouse).daily(
        ts_code=codes_df, fields=fields, **FOURTH_QUARTER
    )


def query_valuation_page(spark: SparkSession, folder: str) -> DataFrame:
    """Return one page of daily valuations from September 2024 onward, in the table's default sort order."""
    fields = "seq, ts_code, trade_date, turnover_rate, pe_ttm, pb, total_mv"
    return create_market_data(spark, folder).daily_basic(
        start_date="20240901", fields=fields, offset=500, limit=1000
    )


def query_holder_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Return one page of sales by corporate shareholders, ordered by announcement date descending."""
    fields = "ann_date, ts_code, holder_name, change_vol"
    return create_market_data(spark, folder).stk_holdertrade(
        holder_type="C",
        trade_type="DE",
        fields=fields,
        offset=5,
        limit=100,
        **FULL_PERIOD,
    )


def query_masters(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the stock, ETF, contract and minute-instrument master tables by attribute and union the results."""
    market = create_market_data(spark, folder)
    listing_fields = ["ts_code", "name", "exchange", "list_date", "delist_date"]
    fields_with_id = [*listing_fields, "order_book_id"]
    results = {
        "stock_basic": market.stock_basic(exchange="SSE", fields=fields_with_id),
        "etf_basic": market.etf_basic(index_code="399300.SZ", fields=fields_with_id),
        "fut_basic": market.fut_basic(exchange="SHFE", fields=listing_fields),
        "opt_basic": market.opt_basic(
            exchange="SSE", call_put="C", fields=listing_fields
        ),
        "all_instruments": market.all_instruments(fields=fields_with_id),
    }
    return union_shards(results, tag="api_name")


def query_industry_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current industry memberships of all stocks under both classification systems."""
    market = create_market_data(spark, folder)
    fields = [
        "ts_code",
        "l1_code",
        "l1_name",
        "l2_code",
        "l3_code",
        "in_date",
        "out_date",
    ]
    memberships = {
        name: market.query(name, is_new="Y", fields=["seq", *fields])
        for name in MEMBERSHIPS
    }
    return union_shards(memberships, tag="feed").select("seq", "feed", *fields)


def query_industry_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Return the level-3 Shenwan industries and their parent codes, derived from membership records."""
    tree_df = build_industry_tree(
        Deliveries(spark, folder).read("sw_member")
    ).withColumn("industry_code", F.col("index_code"))
    market = MarketData(Frames(spark, {"sw_classify": tree_df}))
    return market.index_classify(
        level="L3", fields="index_code, industry_name, level, parent_code"
    )


def query_minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return one month of minute bars for all Shanghai-listed stocks and ETFs, including the extra ``iopv`` column."""
    market = create_market_data(spark, folder)
    ids_df = (
        Deliveries(spark, folder)
        .dataset("instruments")
        .where("exchange = 'SSE'")
        .select("order_book_id")
    )
    fields = "order_book_id, datetime, trade_date, open, high, low, close, volume, total_turnover, iopv"
    endpoints = {"stock_minute": market.get_price, "etf_minute": market.get_etf_price}
    results = {
        feed: endpoint(ids_df, "20241209", "20250110", fields=fields)
        for feed, endpoint in endpoints.items()
    }
    return union_shards(results, tag="feed")


def query_stored_minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return one month of stored minute bars for all active stocks.

    The day index locates the bars regardless of their request date.
    """
    market = MarketData(
        create_loaded_warehouse(
            spark, folder, ["trade_cal", *MINUTE_INSTRUMENTS, "stock_minute"]
        )
    )
    return market.get_price(
        None,
        "20241209",
        "20250110",
        fields="order_book_id, datetime, req_date, close, volume",
    )


def query_minute_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily volume and turnover for all stocks and ETFs from the minute endpoints."""
    market = create_market_data(spark, folder)
    endpoints = {
        "stock_minute": market.get_daily_sum,
        "etf_minute": market.get_etf_daily_sum,
    }
    return union_shards(
        {
            feed: endpoint(None, "volume, total_turnover")
            for feed, endpoint in endpoints.items()
        },
        tag="feed",
    )


def query_minute_instruments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minute source's stored stock and ETF lists, with the status it reports for each instrument."""
    market = MarketData(create_loaded_warehouse(spark, folder, MINUTE_INSTRUMENTS))
    fields = "order_book_id, symbol, type, market, status"
    return market.all_instruments(fields=fields).union(
        market.all_etf_instruments(fields=fields)
    )


def query_index_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return four months of stored CSI 300 constituent snapshots."""
    market = MarketData(create_loaded_warehouse(spark, folder, "index_weight"))
    return market.index_weight(
        index_code="399300.SZ", start_date="20240930", end_date="20250131"
    )


def query_trade_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Shanghai Stock Exchange trading days for the full period."""
    return create_market_data(spark, folder).trade_cal(is_open="1", **FULL_PERIOD)
