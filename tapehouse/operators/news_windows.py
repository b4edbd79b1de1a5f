"""Plan request windows small enough that a news source's responses are not truncated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.dates import format_day, parse_timestamp_ntz
from tapehouse.operators.news import row_cap

LAST_SECOND = 86_399
MIN_SPAN_SECONDS = 60

# Bisecting a day eleven times brings every window within the minimum span.
_MAX_SPLIT_DEPTH = 11
_SOURCE_DAY_KEY = ("api", "src", "day")


def split_windows(items: DataFrame) -> DataFrame:
    """Bisect each source's day until every window has fewer items than the row cap or spans at most a minute.

    Window bounds are inclusive seconds since midnight and cover the day without gaps or overlaps. A window
    that still reaches the cap is flagged as ``saturated``.

    Split points do not depend on the data, so no iteration is needed: a single aggregation counts both
    halves of every candidate window. If a window reaches the cap, so do all its ancestors, so the result is
    the unsplit halves of the windows that reach the cap, plus the whole days that are below it.
    """
    published_at = parse_timestamp_ntz("pub_time")
    second_of_day = (
        F.hour(published_at) * 3600
        + F.minute(published_at) * 60
        + F.second(published_at)
    )
    counts_per_second = (
        items.where(published_at.isNotNull())
        .groupBy(
            "api",
            "src",
            format_day(published_at).alias("day"),
            second_of_day.alias("second"),
        )
        .agg(F.count("*").alias("n_items"))
    )
    enclosing_half_expr = """transform(slice(path, -1, 1), w -> IF(
        second <= (w.low + w.high) DIV 2,
        struct(w.low AS low, (w.low + w.high) DIV 2 AS high),
        struct((w.low + w.high) DIV 2 + 1 AS low, w.high AS high)))"""
    enclosing_windows_expr = f"""aggregate(
        sequence(2, {_MAX_SPLIT_DEPTH}),
        array(struct(0L AS low, {LAST_SECOND}L AS high)),
        (path, depth) -> concat(path, {enclosing_half_expr}))"""
    window_counts = (
        counts_per_second.selectExpr("*", f"inline({enclosing_windows_expr})")
        .withColumn("middle", F.expr("(low + high) DIV 2"))
        .groupBy(*_SOURCE_DAY_KEY, "low", "middle", "high")
        .agg(
            F.expr("sum(n_items) AS n_whole"),
            F.expr("sum(IF(second <= middle, n_items, 0)) AS n_early"),
        )
        .withColumn("cap", row_cap())
    )
    final_windows_expr = f"""CASE
        WHEN n_whole >= cap THEN filter(
            array(
                struct(low AS start_second, middle AS end_second, n_early AS n_items),
                struct(middle + 1 AS start_second, high AS end_second, n_whole - n_early AS n_items)),
            half -> half.n_items < cap OR half.end_second - half.start_second <= {MIN_SPAN_SECONDS})
        WHEN high - low = {LAST_SECOND} THEN array(struct(low AS start_second, high AS end_second, n_whole AS n_items))
        END"""
    windows = window_counts.selectExpr(
        *_SOURCE_DAY_KEY, "cap", f"inline({final_windows_expr})"
    )
    return windows.withColumn("saturated", F.expr("n_items >= cap")).drop("cap")
