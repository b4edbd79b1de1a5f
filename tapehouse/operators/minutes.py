"""Operators for one-minute bars. These are the largest tables, so every operator aggregates before a shuffle or join."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.functions.dates import format_day, parse_day
from tapehouse.functions.text import quote_identifier
from tapehouse.operators.arrivals import CODE_AND_DATE, keep_first_arrivals
from tapehouse.operators.conform import cast_columns, require_columns

ACTIVITY_COLUMNS = ("volume", "total_turnover", "num_trades")
SHARES_PER_LOT = 100
BAR_LENGTHS = (5, 15, 30, 60)

# The two trading sessions open at 09:30 and 13:00 (in minutes since midnight) and last two hours each.
_MORNING_OPEN = 570
_AFTERNOON_OPEN = 780
_SESSION_MINUTES = 120
_LAST_HALF_HOUR_START = _AFTERNOON_OPEN + _SESSION_MINUTES - 30

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14


def normalize_minute_bars(bars: DataFrame) -> DataFrame:
    """Require the ID and timestamp columns and derive ``trade_date`` from the timestamp. Other columns pass through."""
    require_columns(bars.columns, "a minute delivery", ["order_book_id", "datetime"])
    typed_bars = bars.withColumn("datetime", F.col("datetime").cast("timestamp_ntz"))
    return typed_bars.withColumn("trade_date", format_day("datetime"))


def get_active_instruments(instruments: DataFrame) -> DataFrame:
    """Return the instrument IDs with status 'Active', or all IDs if there is no status column."""
    active = (
        instruments.where("status = 'Active'")
        if "status" in instruments.columns
        else instruments
    )
    return active.select("order_book_id")


def filter_active_instrument_bars(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return the bars of active instruments, dropping null and unknown IDs."""
    return bars.join(get_active_instruments(instruments), "order_book_id", "left_semi")


def compute_daily_sums(
    bars: DataFrame,
    fields: Sequence[str] = ACTIVITY_COLUMNS,
    by: Sequence[str] = (),
    keep_keyless: bool = False,
) -> DataFrame:
    """Compute ``n_bars`` and the sum of each field per instrument and day.

    Bars with a null ID or timestamp are dropped, or grouped under null keys if ``keep_keyless`` is set.
    """
    if not keep_keyless:
        bars = bars.where("order_book_id IS NOT NULL AND datetime IS NOT NULL")
    sums = [F.sum(quote_identifier(field)).alias(field) for field in fields]
    grouped = bars.groupBy(
        *by, "order_book_id", F.to_date("datetime").alias("trade_date")
    )
    return grouped.agg(F.count("*").alias("n_bars"), *sums).withColumn(
        "trade_date", format_day("trade_date")
    )


def resample(
    bars: DataFrame, lengths: Sequence[int] = BAR_LENGTHS, by: Sequence[str] = ()
) -> DataFrame:
    """Resample to the given ``lengths`` in minutes. Bars are labeled by ``bar_end`` and never span the lunch break.

    Only bars with an ID and a timestamp within the requested day's sessions are included. Nulls are ignored, and
    timestamp ties for open and close resolve to the highest price. The minute bars are aggregated once, to the
    greatest common divisor of the lengths, and every length is rolled up from that result.
    """
    if not lengths or any(
        length < 1 or _SESSION_MINUTES % length for length in lengths
    ):
        raise ValueError(
            f"bar lengths must divide a session of {_SESSION_MINUTES} minutes"
        )

    def aggregate_bars(df: DataFrame) -> DataFrame:
        bucketed = df.withColumn(
            "minute", F.expr("minute + pmod(opens - minute, minutes)")
        )
        return bucketed.groupBy(
            *by, "order_book_id", "trade_date", "minutes", "opens", "minute"
        ).agg(
            *(F.max(name).alias(name) for name in ("open", "high", "close")),
            F.min("low").alias("low"),
            *(
                F.sum(name).alias(name)
                for name in ("n_bars", "volume", "total_turnover")
            ),
        )

    session_bars = _filter_session_bars(bars).withColumns(
        {
            "minutes": F.lit(math.gcd(*lengths)),
            "n_bars": F.lit(1),
            "open": _price_with_precedence(-_micros_of_day(), "open"),
            "close": _price_with_precedence(_micros_of_day(), "close"),
        }
    )
    rolled_up = aggregate_bars(
        aggregate_bars(session_bars).withColumn(
            "minutes", F.explode(F.lit(sorted(set(lengths))).cast("array<long>"))
        )
    )
    bar_end = parse_day("trade_date").cast("timestamp_ntz") + F.make_dt_interval(
        mins=F.col("minute").cast("int")
    )
    value_columns = (
        "n_bars",
        "open.open",
        "high",
        "low",
        "close.close",
        "volume",
        "total_turnover",
    )
    return rolled_up.select(
        *by,
        "order_book_id",
        "minutes",
        bar_end.alias("bar_end"),
        *value_columns,
        "trade_date",
    )


def _micros_of_day() -> Column:
    return F.expr(
        "(datetime - CAST(to_date(datetime) AS timestamp_ntz)) DIV INTERVAL '0.000001' SECOND"
    )


def _filter_session_bars(bars: DataFrame) -> DataFrame:
    """Keep bars with an ID in the requested day's sessions, adding ``minute`` and the session start ``opens``."""
    return (
        bars.where("order_book_id IS NOT NULL AND trade_date = req_date")
        .withColumn("minute", F.ceil(_micros_of_day() / 60e6))
        .withColumn(
            "opens",
            F.when(F.col("minute") > _AFTERNOON_OPEN, _AFTERNOON_OPEN).otherwise(
                _MORNING_OPEN
            ),
        )
        .where(F.expr("minute - opens").between(1, _SESSION_MINUTES))
    )


def _price_with_precedence(precedence: Column, price_column: str) -> Column:
    return F.when(
        F.col(price_column).isNotNull(),
        F.struct(precedence.alias("precedence"), price_column),
    )


def compute_daily_factors(bars: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute factors per instrument and day. Bars are filtered as in :func:`resample` and need a positive close.

    ``vwap`` is turnover divided by volume. ``realized_vol`` is the square root of the sum of squared log returns,
    including those across lunch and gaps, and ``downside_share`` is the share of that sum from negative returns.
    ``max_drawdown`` is the largest decline from the day's running maximum close, ``late_volume_share`` is the share of
    volume in the last half hour, and ``premium`` is the mean premium of the close over an ETF's ``iopv``. A ratio is
    null if its denominator is zero or null.

    Bars are deduplicated by timestamp, keeping the maximum, so repeated deliveries do not grow a window partition.
    """
    day_key = [*by, "order_book_id", "trade_date"]
    value_columns = ("close", "volume", "total_turnover", "iopv")
    day_window = Window.partitionBy(*day_key).orderBy("datetime")
    window_columns = {
        "step": F.log(F.col("close") / F.lag("close").over(day_window)),
        "peak": F.max("close").over(day_window),
    }
    factor_exprs = (
        "count(*) AS n_bars",
        """try_divide(sum(total_turnover) FILTER (WHERE volume IS NOT NULL),
            sum(volume) FILTER (WHERE total_turnover IS NOT NULL)) AS vwap""",
        "sqrt(sum(step * step)) AS realized_vol",
        "try_divide(sum(IF(step < 0, step * step, 0)), sum(step * step)) AS downside_share",
        "max(1 - close / peak) AS max_drawdown",
        f"try_divide(sum(IF(minute > {_LAST_HALF_HOUR_START}, coalesce(volume, 0), 0)), sum(volume)) AS late_volume_share",
        "avg(IF(iopv > 0, close / iopv - 1, NULL)) AS premium",
    )
    return (
        _filter_session_bars(
            cast_columns(bars, dict.fromkeys(value_columns, "double"), keep_others=True)
        )
        .where("close > 0")
        .groupBy(*day_key, "datetime", "minute")
        .agg(F.max(F.struct(*value_columns)).alias("bar"))
        .select(*day_key, "datetime", "minute", "bar.*")
        .withColumns(window_columns)
        .groupBy(*day_key)
        .agg(*map(F.expr, factor_exprs))
    )


def profile_minute_bars(bars: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the row count, timestamp range, partition range and exact distinct counts of days and instruments.

    Two distinct counts make Spark triple its input, so bars are pre-aggregated per instrument and day.
    """
    instrument_days = bars.groupBy(
        *by, "req_date", "order_book_id", F.to_date("datetime").alias("day")
    ).agg(
        F.count("*").alias("n_rows"),
        F.min("datetime").alias("earliest"),
        F.max("datetime").alias("latest"),
    )
    return instrument_days.groupBy(*by).agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("earliest").alias("min_datetime"),
        F.max("latest").alias("max_datetime"),
        F.min("req_date").alias("first_partition"),
        F.max("req_date").alias("last_partition"),
        F.count_distinct("day").alias("trade_dates"),
        F.count_distinct("order_book_id").alias("symbols"),
    )


def estimate_monthly_profile(bars: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows and estimate distinct instruments and bars per requested month. Only HLL sketches are shuffled."""

    def build_sketch(*columns: str) -> Column:
        all_not_null = F.expr(
            " AND ".join(f"{column} IS NOT NULL" for column in columns)
        )
        return F.hll_sketch_agg(
            F.when(all_not_null, F.xxhash64(*columns)), _SKETCH_BITS
        )

    def estimate_cardinality(column: str) -> Column:
        # A self-union estimates from the registers only; the original sketch's estimate depends on row order.
        return F.hll_sketch_estimate(F.hll_union(column, column))

    sketches = {
        "approx_symbols": build_sketch("order_book_id"),
        "approx_bars": build_sketch("order_book_id", "datetime"),
    }
    return (
        bars.groupBy(*by, F.substring("req_date", 1, 6).alias("month"))
        .agg(
            F.count("*").alias("n_rows"),
            *[column.alias(name) for name, column in sketches.items()],
        )
        .withColumns({name: estimate_cardinality(name) for name in sketches})
    )


def reconcile_volumes(
    minute_bars: DataFrame, daily_bars: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Compare total minute volume with daily bar volume per instrument and day, both in shares."""
    daily_volumes = keep_first_arrivals(daily_bars, "vol").withColumn(
        "daily_volume", F.col("vol") * SHARES_PER_LOT
    )
    verdict_expr = """CASE WHEN volume IS NULL OR daily_volume IS NULL THEN 'unknown'
        WHEN abs(volume - daily_volume) < 1 THEN 'match' ELSE 'mismatch' END AS verdict"""
    return (
        compute_daily_sums(minute_bars, ["volume"])
        .join(instruments.select("order_book_id", "ts_code"), "order_book_id")
        .join(daily_volumes, CODE_AND_DATE, "left")
        .selectExpr(
            *CODE_AND_DATE,
            "n_bars",
            "volume AS minute_volume",
            "daily_volume",
            verdict_expr,
        )
    )
