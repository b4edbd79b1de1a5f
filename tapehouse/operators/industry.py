"""Industry hierarchies and stock membership history.

A membership interval is the period, from ``in_date`` to ``out_date``, in which a stock belongs to a level-3 industry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.operators.arrivals import keep_first_arrivals, keep_latest


def build_industry_tree(members: DataFrame) -> DataFrame:
    """Derive the three-level industry hierarchy from membership rows, with each node's name and parent."""
    nodes = members.selectExpr(
        """stack(3,
            l1_code, l1_name, 'L1', CAST(NULL AS string),
            l2_code, l2_name, 'L2', l1_code,
            l3_code, l3_name, 'L3', l2_code
        ) AS (index_code, industry_name, level, parent_code)""",
        "seq",
    )
    return keep_latest(
        nodes.where("index_code IS NOT NULL"), ["level", "index_code"]
    ).drop("seq")


def get_top_industries(
    memberships: DataFrame, tree_column: str, k: int = 10
) -> DataFrame:
    """Return the top ``k`` level-1 industries in each hierarchy by current member count."""
    rank_window = Window.partitionBy(tree_column).orderBy(
        F.desc("n_members"), "l1_code", "l1_name"
    )
    return (
        memberships.where(
            "is_new = 'Y' AND ts_code IS NOT NULL AND l1_name IS NOT NULL"
        )
        .groupBy(tree_column, "l1_code", "l1_name")
        .agg(F.count("*").alias("n_members"))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= k)
        .select(
            tree_column,
            F.col("place").cast("bigint"),
            "l1_code",
            "l1_name",
            "n_members",
        )
    )


def attach_industry(panel: DataFrame, memberships: DataFrame) -> DataFrame:
    """Add the ``l1_code`` of the membership interval covering each row's stock and date, or null if there is none.

    Overlaps are resolved by latest start date, then latest arrival. Each stock's intervals are collected
    into one small array, so the join does not fan out and the panel is never regrouped. Intervals are
    deduplicated on start and end date, so the array size is bounded by the calendar.
    """
    histories = (
        memberships.where("ts_code IS NOT NULL AND in_date IS NOT NULL")
        .groupBy("ts_code", "in_date", "out_date")
        .agg(F.max(F.struct("in_date", "seq", "out_date", "l1_code")).alias("spell"))
        .groupBy("ts_code")
        .agg(F.collect_list("spell").alias("spells"))
    )
    active_intervals = "filter(spells, s -> s.in_date <= trade_date AND (s.out_date IS NULL OR s.out_date >= trade_date))"
    return panel.join(histories, "ts_code", "left").selectExpr(
        *panel.columns, f"array_max({active_intervals}).l1_code AS l1_code"
    )


def compute_industry_returns(bars: DataFrame, memberships: DataFrame) -> DataFrame:
    """Aggregate bars into stock count, mean return and total amount per level-1 industry and day."""
    return (
        attach_industry(keep_first_arrivals(bars, "pct_chg", "amount"), memberships)
        .groupBy("l1_code", "trade_date")
        .agg(
            F.count("l1_code").alias("n_stocks"),
            F.avg("pct_chg").alias("mean_pct_chg"),
            F.sum("amount").alias("amount"),
        )
        .where("n_stocks > 0")
    )
