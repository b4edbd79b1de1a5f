"""Cross-instrument aggregations for industries, indices, ETFs, futures, options and minute bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapehouse.catalog import MEMBERSHIPS, MINUTE_BARS
from tapehouse.jobs.minutes import build_resampled_bars
from tapehouse.operators import (
    derivatives,
    indices,
    industry,
    minutes,
    research,
    summaries,
)
from tapehouse.operators.arrivals import keep_first_deliveries, union_shards
from tapehouse.plans.setting import (
    get_deduplicated_source,
    rename_table_name_to_feed,
    create_warehouse,
)
from tapehouse.sources import AsLoaded, Deliveries


def industry_daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily stock bars by level-1 industry, using point-in-time membership."""
    deliveries = Deliveries(spark, folder)
    return industry.compute_industry_returns(
        deliveries.read("daily_kline"), AsLoaded(deliveries).read("sw_member")
    )


def top_industries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten level-1 industries by current member count for each classification."""
    return industry.get_top_industries(
        rename_table_name_to_feed(
            get_deduplicated_source(spark, folder).stack(MEMBERSHIPS)
        ),
        "feed",
    )


def index_replication(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each index's daily return with the weighted return of its constituents."""
    deliveries = Deliveries(spark, folder)
    weights = AsLoaded(deliveries).read("index_weight")
    return indices.replicate_indices(
        deliveries.read("index_daily"), deliveries.read("daily_kline"), weights
    )


def fit_stock_betas(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each stock's alpha and beta against the broad market index."""
    deliveries = Deliveries(spark, folder)
    return research.fit_market_models(
        deliveries.read("daily_kline"), deliveries.read("index_daily")
    )


def etf_tracking_error(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each ETF's tracking error against its index, using adjusted prices."""
    deliveries = Deliveries(spark, folder)
    return research.compute_tracking_errors(
        *map(deliveries.read, ("etf_basic", "fund_daily", "fund_adj", "index_daily"))
    )


def futures_main_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Build a continuous series per futures product by highest daily open interest, flagging rolls."""
    deliveries = Deliveries(spark, folder)
    return derivatives.select_main_contracts(
        deliveries.read("fut_daily"), deliveries.read("fut_basic")
    )


def option_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Sum call and put volume and open interest per underlying and day."""
    deliveries = Deliveries(spark, folder)
    return derivatives.summarize_option_activity(
        deliveries.read("opt_daily"), deliveries.read("opt_basic")
    )


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count stocks by exchange and listing status, and risk warnings by day and type."""
    source = get_deduplicated_source(spark, folder)
    counts = {
        "master": summaries.count_by_category(
            source.read("basic"), ["exchange", "list_status"]
        ),
        "st_type": summaries.count_by_category(
            source.read("stock_st"), ["trade_date", "type_name"]
        ),
    }
    return union_shards(
        {name: df.toDF("group_1", "group_2", "n_rows") for name, df in counts.items()},
        "tally",
    )


def decoded_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count stocks by price-limit status and suspension notices by type per day, using decoded labels."""
    deliveries = Deliveries(spark, folder)
    status_inputs = {
        "limit_status": (deliveries.read("daily_basic"), summaries.LIMIT_STATUS_LABELS),
        "suspend_type": (deliveries.read("suspend_d"), summaries.SUSPEND_TYPE_LABELS),
    }
    counts = {
        column: summaries.count_by_label(
            keep_first_deliveries(df, ["trade_date"]), column, labels, by=["trade_date"]
        )
        for column, (df, labels) in status_inputs.items()
    }
    return union_shards(counts, tag="tally")


def approx_cap_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the daily 2nd, 5th and 20th market cap percentiles used as universe cutoffs."""
    return summaries.approx_cap_cutoffs(Deliveries(spark, folder).read("daily_basic"))


def minute_daily_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Sum volume, turnover and trade counts from stock and ETF minute bars per instrument and day."""
    return minutes.compute_daily_sums(
        rename_table_name_to_feed(
            get_deduplicated_source(spark, folder).stack(MINUTE_BARS)
        ),
        by=["feed"],
    ).drop("n_bars")


def resample_minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Build, store and return 5, 15, 30 and 60-minute bars for all stocks and ETFs."""
    store = create_warehouse(spark)
    build_resampled_bars(store, get_deduplicated_source(spark, folder))
    return store.read("resampled_bars").drop("trade_date")


def minute_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the time range and the row, day and instrument counts of each minute bar table."""
    return minutes.profile_minute_bars(
        rename_table_name_to_feed(
            get_deduplicated_source(spark, folder).stack(MINUTE_BARS)
        ),
        by=["feed"],
    )


def approx_minute_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Cheaply estimate distinct instrument and bar counts per month from raw minute deliveries."""
    return minutes.estimate_monthly_profile(
        Deliveries(spark, folder).dataset("minute_bars"), by=["feed"]
    )


def reconcile_minute_with_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile summed minute bar volume against daily bar volume."""
    deliveries = Deliveries(spark, folder)
    return minutes.reconcile_volumes(
        AsLoaded(deliveries).stack(MINUTE_BARS),
        deliveries.stack(["daily_kline", "fund_daily"]),
        deliveries.dataset("instruments"),
    )
