"""Point-in-time index constituents and index return replication."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.operators.arrivals import keep_first_arrivals
from tapehouse.operators.calendar import trade_date_array

_SNAPSHOT_KEY = ["index_code", "snapshot_date"]


def get_index_members_asof(weights: DataFrame, days: DataFrame) -> DataFrame:
    """Return each index's constituents and weights as of each of ``days``, using its latest snapshot regardless of age.

    Each snapshot fully replaces the previous one, so a stock missing from it is no longer a member.
    Duplicate constituents keep their highest weight.

    Days are matched against distinct snapshot dates only. Constituents are exploded by day after
    the last shuffle.
    """
    snapshots = weights.withColumnRenamed("trade_date", "snapshot_date")
    constituents = (
        snapshots.where("con_code IS NOT NULL")
        .groupBy(*_SNAPSHOT_KEY, "con_code")
        .agg(F.max("weight").alias("weight"))
    )
    next_date = F.lead("snapshot_date").over(
        Window.partitionBy("index_code").orderBy("snapshot_date")
    )
    effective_days = (
        snapshots.select(*_SNAPSHOT_KEY)
        .distinct()
        .withColumns({"next_date": next_date, "days": trade_date_array(days)})
        .selectExpr(
            *_SNAPSHOT_KEY,
            "filter(days, day -> day >= snapshot_date AND (day >= next_date) IS NOT TRUE) AS days",
        )
    )
    return constituents.join(effective_days, _SNAPSHOT_KEY).select(
        "index_code",
        F.explode("days").alias("trade_date"),
        "con_code",
        "snapshot_date",
        "weight",
    )


def join_index_members(
    panel: DataFrame, weights: DataFrame, days: DataFrame, from_next_day: bool = False
) -> DataFrame:
    """Join panel rows on ``days`` to each index containing their stock that day, adding ``index_code`` and ``weight``.

    Membership changes only on snapshot dates, so constituents are listed once per interval between
    snapshots rather than once per day, and each day is mapped to its interval.
    """
    interval_panel, constituents = _assign_membership_intervals(
        panel, weights, days, from_next_day
    )
    return interval_panel.join(constituents, ["ts_code", "stretch"]).drop("stretch")


def attach_indices(panel: DataFrame, weights: DataFrame, days: DataFrame) -> DataFrame:
    """Add ``indices`` to each panel row on ``days``: the indices containing its stock that day, or null if none."""
    interval_panel, constituents = _assign_membership_intervals(
        panel, weights, days, from_next_day=False
    )
    memberships = constituents.groupBy("ts_code", "stretch").agg(
        F.collect_set("index_code").alias("indices")
    )
    return interval_panel.join(memberships, ["ts_code", "stretch"], "left").drop(
        "stretch"
    )


def _assign_membership_intervals(
    panel: DataFrame, weights: DataFrame, days: DataFrame, from_next_day: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the panel with each row's membership interval (``stretch``), and the index constituents per interval."""
    snapshot_days = weights.select("trade_date")
    members = get_index_members_asof(weights, snapshot_days)
    interval_expr = f"array_max(filter(changes, day -> day {'<' if from_next_day else '<='} trade_date)) AS stretch"
    interval_lookup = days.withColumn(
        "changes", trade_date_array(snapshot_days)
    ).selectExpr("trade_date", interval_expr)
    constituents = members.selectExpr(
        "con_code AS ts_code", "trade_date AS stretch", "index_code", "weight"
    )
    return panel.join(F.broadcast(interval_lookup), "trade_date"), constituents


def replicate_indices(
    index_bars: DataFrame, stock_bars: DataFrame, weights: DataFrame
) -> DataFrame:
    """Pair each index's daily return with the weighted mean return of its constituents.

    Weights come from the latest snapshot before the day, since a snapshot reflects its own day's
    close. Constituents without a positive weight or without a return for that day are excluded.
    """
    index_returns = keep_first_arrivals(index_bars, "pct_chg").toDF(
        "index_code", "trade_date", "index_pct"
    )
    stock_returns = keep_first_arrivals(stock_bars, "pct_chg").where(
        "pct_chg IS NOT NULL"
    )
    return (
        join_index_members(
            stock_returns,
            weights,
            index_bars.select("trade_date").distinct(),
            from_next_day=True,
        )
        .where("weight > 0")
        .groupBy("index_code", "trade_date")
        .agg(
            F.count("*").alias("n_used"),
            F.expr("sum(weight * pct_chg) / sum(weight) AS replicated_pct"),
        )
        .join(index_returns, ["index_code", "trade_date"])
    )
