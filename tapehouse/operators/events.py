"""Event studies: abnormal stock returns in the trading days around company events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.functions.dates import date_sequence, format_day, parse_day, extract_day
from tapehouse.functions.logic import decode
from tapehouse.operators.arrivals import (
    CODE_AND_DATE,
    keep_first_arrivals,
    union_shards,
)
from tapehouse.operators.research import BROAD_INDEX

_TRADE_EVENT_TYPES = {"IN": "holder_buy", "DE": "holder_sell"}


def build_company_events(
    holder_trades: DataFrame, income: DataFrame, mentions: DataFrame
) -> DataFrame:
    """Union shareholder trades, earnings announcements and news into distinct ``event_type, ts_code, date`` rows."""
    event_sources = (
        holder_trades.select(
            decode("in_de", _TRADE_EVENT_TYPES), "ts_code", "ann_date"
        ),
        income.select(F.lit("earnings"), "ts_code", "ann_date"),
        mentions.select(F.lit("news"), "ts_code", extract_day("pub_time")),
    )
    return (
        union_shards(df.toDF("event_type", "ts_code", "date") for df in event_sources)
        .dropna()
        .distinct()
    )


def compute_abnormal_returns(
    bars: DataFrame, index_bars: DataFrame, index_code: str = BROAD_INDEX
) -> DataFrame:
    """Compute each stock's daily return minus the index return, in percent, on days when both are available."""
    index_returns = keep_first_arrivals(
        index_bars.where(F.col("ts_code") == index_code), "pct_chg"
    )
    market_returns = F.broadcast(
        index_returns.selectExpr("trade_date", "pct_chg AS market_pct")
    )
    joined = keep_first_arrivals(bars, "pct_chg").join(market_returns, "trade_date")
    return joined.selectExpr(*CODE_AND_DATE, "pct_chg - market_pct AS abnormal").where(
        "abnormal IS NOT NULL"
    )


def run_event_study(
    events: DataFrame,
    returns: DataFrame,
    days: DataFrame,
    before: int = 10,
    after: int = 20,
) -> DataFrame:
    """Compute abnormal return count, mean, stddev and running sum of means per event type and ``day_offset``.

    Day 0 is the first trading day in ``days`` after the event date, the earliest on which the event is guaranteed to
    be tradable. Events outside the calendar or with a malformed date are skipped. Events join to returns on stock and
    day number, and a stock has few events per day, so the join has no hot keys.
    """
    numbered_days = days.agg(
        F.sort_array(F.collect_set("trade_date")).alias("days")
    ).selectExpr("posexplode(days) AS (number, trade_date)", "days")
    event_dates = date_sequence(
        parse_day(F.expr("get(days, number - 1)")),
        F.date_sub(parse_day("trade_date"), 1),
    )
    day_zero_lookup = numbered_days.select(
        "number", F.explode(event_dates).alias("date")
    ).withColumn("date", format_day("date"))
    event_windows = (
        events.join(F.broadcast(day_zero_lookup), "date")
        .withColumn(
            "day_offset",
            F.explode(F.sequence(F.lit(-before), F.lit(after)).cast("array<bigint>")),
        )
        .withColumn("number", F.expr("number + day_offset"))
    )
    return (
        event_windows.join(
            returns.join(F.broadcast(numbered_days.drop("days")), "trade_date"),
            ["ts_code", "number"],
        )
        .groupBy("event_type", "day_offset")
        .agg(
            F.count("*").alias("n_events"),
            F.avg("abnormal").alias("mean_ar"),
            F.std("abnormal").alias("std_ar"),
        )
        .withColumn(
            "cum_ar",
            F.sum("mean_ar").over(
                Window.partitionBy("event_type").orderBy("day_offset")
            ),
        )
    )
