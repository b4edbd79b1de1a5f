"""Trading-calendar logic and date windows.

A calendar has one row per exchange and day, with a boolean ``is_open``. Its size is bounded by
exchanges times days regardless of market data volume, so sets of days are always broadcast.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapehouse.catalog import Period
from tapehouse.catalog.market import DEFAULT_EXCHANGE, STOCK_EXCHANGES
from tapehouse.functions.dates import (
    ALL_DATES,
    DateRange,
    date_sequence,
    format_day,
    iso_week,
    parse_day,
    parse_date_arg,
)
from tapehouse.functions.logic import matching_labels
from tapehouse.operators.arrivals import keep_latest, union_shards
from tapehouse.session import repartition_across_cores


def merge_calendar(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert calendar rows by exchange and day, keeping the highest ``seq`` so that replays are idempotent."""
    return keep_latest(existing.unionByName(updates), ["exchange", "cal_date"])


def get_calendar_coverage(calendar: DataFrame) -> DataFrame:
    """Return ``n_days`` and ``last_date`` per exchange. All exchanges are covered through the minimum ``last_date``."""
    return calendar.groupBy("exchange").agg(
        F.count("*").alias("n_days"), F.max("cal_date").alias("last_date")
    )


def trading_days(
    calendar: DataFrame, dates: DateRange = ALL_DATES, exchange: str = DEFAULT_EXCHANGE
) -> DataFrame:
    """Return an exchange's trading days in a date range, as ``trade_date``."""
    predicate = (F.col("exchange") == exchange) & dates.covers("cal_date")
    return (
        calendar.where(predicate).where("is_open").selectExpr("cal_date AS trade_date")
    )


def filter_by_days(
    df: DataFrame, days: DataFrame, column: str = "trade_date"
) -> DataFrame:
    """Keep rows whose ``column`` is in ``days``, a single-column DataFrame of distinct dates."""
    return df.join(
        F.broadcast(days.toDF("listed_day")),
        F.expr(f"{column} = listed_day"),
        "left_semi",
    )


def trade_date_array(days: DataFrame) -> Column:
    """Collect the distinct ``trade_date`` values of ``days`` into one array, for expanding rows by day."""
    return days.agg(F.collect_set("trade_date")).scalar()


def flag_trading_day(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``in_calendar`` and ``is_open`` for each row's ``exchange`` and ``trade_date``.

    Days missing from the calendar default to open, so that a stale calendar never blocks a load.
    """
    calendar_lookup = calendar.selectExpr(
        "exchange", "cal_date AS trade_date", "is_open <=> true AS is_open"
    )
    return df.join(
        F.broadcast(calendar_lookup), ["exchange", "trade_date"], "left"
    ).selectExpr(
        *df.columns,
        "is_open IS NOT NULL AS in_calendar",
        "coalesce(is_open, true) AS is_open",
    )


def flag_instrument_days(
    df: DataFrame, instruments: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Look up each code's ``exchange`` in the instrument master (null if missing) and apply :func:`flag_trading_day`."""
    with_exchange = df.join(
        instruments.select("ts_code", "exchange"), "ts_code", "left"
    )
    return flag_trading_day(with_exchange.select(*df.columns, "exchange"), calendar)


def mark_period_ends(calendar: DataFrame, dates: DateRange = ALL_DATES) -> DataFrame:
    """Return every exchange's trading days, flagging the last of each ISO week and month.

    The date filter is applied first, so the last day of a partial week or month is also flagged.
    """

    def is_period_end(period: str) -> Column:
        period_window = Window.partitionBy(
            "exchange", F.trunc(parse_day("cal_date"), period)
        )
        return F.col("cal_date") == F.max("cal_date").over(period_window)

    open_days = calendar.where("is_open").where(dates.covers("cal_date"))
    return open_days.select(
        "exchange",
        "cal_date",
        is_period_end("week").alias("is_week_end"),
        is_period_end("month").alias("is_month_end"),
    )


def get_week_end_days(
    calendar: DataFrame, dates: DateRange, exchange: str = DEFAULT_EXCHANGE
) -> DataFrame:
    """Return the last trading day of each ISO week within the range, as ``trade_date``."""
    return _get_period_end_days("week", trading_days(calendar, dates, exchange))


def get_month_end_days(
    calendar: DataFrame, dates: DateRange, exchange: str = DEFAULT_EXCHANGE
) -> DataFrame:
    """Return the last trading day of each month within the range, as ``trade_date``."""
    return _get_period_end_days("month", trading_days(calendar, dates, exchange))


def _get_period_end_days(period: str, days: DataFrame) -> DataFrame:
    periods = days.groupBy(F.trunc(parse_day("trade_date"), period))
    return periods.agg(F.max("trade_date").alias("trade_date")).select("trade_date")


def generate_calendar_days(spark: SparkSession, dates: DateRange) -> DataFrame:
    """Generate every calendar day in a closed range, as ``trade_date``."""
    start = parse_date_arg(dates.start)
    end = parse_date_arg(dates.end)
    offsets = spark.range((end - start).days + 1, numPartitions=1)
    return offsets.select(
        format_day(F.date_add(F.lit(start), F.col("id").cast("int"))).alias(
            "trade_date"
        )
    )


def get_due_dates(
    spark: SparkSession,
    calendar: DataFrame | None,
    schedules: Mapping[str, tuple[Period, DateRange]],
) -> DataFrame:
    """Return one row per ``table_name`` and due ``date``, given each table's period and closed date range.

    Tables without a fixed schedule have no due dates.
    """
    tables_by_schedule = defaultdict(list)
    for name, schedule in schedules.items():
        tables_by_schedule[schedule].append(name)
    return union_shards(
        _get_due_dates_for_period(spark, calendar, *schedule)
        .select(F.explode(F.lit(names)), "trade_date")
        .toDF("table_name", "date")
        for schedule, names in tables_by_schedule.items()
    )


def _get_due_dates_for_period(
    spark: SparkSession, calendar: DataFrame | None, period: Period, dates: DateRange
) -> DataFrame:
    match period:
        case Period.TRADING_DAY:
            return trading_days(calendar, dates)
        case Period.WEEK_END:
            return get_week_end_days(calendar, dates)
        case Period.MONTH_END:
            return get_month_end_days(calendar, dates)
        case Period.NATURAL_DAY:
            return generate_calendar_days(spark, dates)
        case Period.ISO_WEEK:
            return (
                generate_calendar_days(spark, dates)
                .select(iso_week_start("trade_date").alias("trade_date"))
                .distinct()
            )
    return generate_calendar_days(spark, dates).limit(0)


def iso_week_start(date_column: str) -> Column:
    """Return the Monday of the ISO week for a ``YYYYMMDD`` column, in the same format."""
    return format_day(F.trunc(parse_day(date_column), "week"))


def get_expected_dates(
    spark: SparkSession,
    calendar: DataFrame | None,
    markets: Mapping[str, str],
    dates: DateRange,
) -> DataFrame:
    """Return, per ``table_name``, each ``trade_date`` on which any exchange in its market is open.

    ``markets`` maps table names to markets. Futures use the non-stock exchanges, and options use
    all exchanges. Without a calendar, every day is expected.
    """
    if calendar is None:
        return generate_calendar_days(spark, dates).select(
            F.explode(F.lit(list(markets))).alias("table_name"), "trade_date"
        )
    is_stock_exchange = F.col("exchange").isin(*STOCK_EXCHANGES)
    exchange_filters = {"futures": ~is_stock_exchange, "options": F.lit(True)}
    tables = matching_labels(
        {
            name: exchange_filters.get(market, is_stock_exchange)
            for name, market in markets.items()
        }
    )
    open_days = calendar.where("is_open").where(dates.covers("cal_date"))
    return open_days.select(
        F.explode(tables).alias("table_name"), F.col("cal_date").alias("trade_date")
    ).distinct()


def get_listing_periods(instruments: DataFrame, default_end_date: str) -> DataFrame:
    """Return each instrument's ``start_date`` and ``end_date`` (``default_end_date`` if no valid delisting date)."""
    end = F.when(parse_day("delist_date").isNotNull(), F.col("delist_date")).otherwise(
        default_end_date
    )
    return instruments.select(
        "ts_code", F.col("list_date").alias("start_date"), end.alias("end_date")
    )


def build_date_spine(ranges: DataFrame) -> DataFrame:
    """Explode each range into one row per calendar ``day`` from ``start_date`` to ``end_date``."""
    days = date_sequence(parse_day("start_date"), parse_day("end_date"))
    return ranges.withColumn("day", F.explode(days)).withColumn(
        "day", format_day("day")
    )


def build_month_windows(ranges: DataFrame) -> DataFrame:
    """Split each range at month boundaries into ``win_start``, ``win_end`` and ``n_days``."""
    start = F.greatest("period_start", "first_day")
    end = F.least(F.last_day("period_start"), "last_day")
    window_cols = {
        "win_start": format_day(start),
        "win_end": format_day(end),
        "n_days": (F.datediff(end, start) + 1).cast("bigint"),
    }
    return (
        _explode_periods(ranges, "month")
        .withColumns(window_cols)
        .select(*ranges.columns, *window_cols)
    )


def build_week_windows(ranges: DataFrame) -> DataFrame:
    """Explode each range into the ISO weeks it overlaps, adding the ``week`` label and its ``monday``."""
    week_cols = {
        "week": iso_week(F.col("period_start")),
        "monday": format_day("period_start"),
    }
    return (
        _explode_periods(ranges, "week")
        .withColumns(week_cols)
        .select(*ranges.columns, *week_cols)
    )


def _explode_periods(ranges: DataFrame, period: str) -> DataFrame:
    """Explode each range into one row per period, dropping malformed and reversed ranges."""
    bounds = {"first_day": parse_day("start_date"), "last_day": parse_day("end_date")}
    period_starts = F.expr(
        f"sequence(trunc(first_day, '{period}'), last_day, INTERVAL 1 {period})"
    )
    valid_ranges = (
        repartition_across_cores(ranges)
        .withColumns(bounds)
        .where("first_day <= last_day")
    )
    return valid_ranges.withColumn("period_start", F.explode(period_starts))
