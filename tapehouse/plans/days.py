"""Plans for trading calendars and the date windows used in load requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapehouse.functions.dates import DateRange
from tapehouse.operators import calendar
from tapehouse.plans.setting import FIRST_DATE, RUN_DATE
from tapehouse.sources import Deliveries


def period_end_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return each exchange's trading days through 2025-02-26, flagging the last one of each week and month."""
    return calendar.mark_period_ends(
        Deliveries(spark, folder).calendar(), DateRange(FIRST_DATE, "20250226")
    )


def trading_day_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each raw bar falls on a trading day of its instrument's exchange."""
    deliveries = Deliveries(spark, folder)
    bars = deliveries.dataset("daily_bars").select("seq", "ts_code", "trade_date")
    return calendar.flag_instrument_days(
        bars, deliveries.dataset("instruments"), deliveries.calendar()
    )


def month_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Split each instrument's listing period into calendar-month windows for a backfill."""
    listing_periods = calendar.get_listing_periods(
        Deliveries(spark, folder).dataset("instruments"), RUN_DATE
    )
    return calendar.build_month_windows(listing_periods).drop("start_date", "end_date")


def week_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Split each futures and option contract's listing period into ISO weeks for weekly load requests."""
    listing_periods = calendar.get_listing_periods(
        Deliveries(spark, folder).stack(["fut_basic", "opt_basic"]), RUN_DATE
    )
    return calendar.build_week_windows(listing_periods).drop("start_date", "end_date")
