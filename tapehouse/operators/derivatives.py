"""Daily roll-ups of futures and option contracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.functions.logic import null_to_false
from tapehouse.operators.arrivals import keep_first_arrivals


def select_main_contracts(bars: DataFrame, contracts: DataFrame) -> DataFrame:
    """Build each product's continuous series by highest daily open interest; ``rolled`` flags a contract change."""
    products = contracts.where("fut_code IS NOT NULL").select("ts_code", "fut_code")
    main_contract = F.expr(
        "min(struct(-oi AS standing, ts_code, close, settle, oi)) AS main"
    )
    previous_code = F.lag("ts_code").over(
        Window.partitionBy("fut_code").orderBy("trade_date")
    )
    return (
        keep_first_arrivals(bars, "close", "settle", "oi")
        .where("oi IS NOT NULL")
        .join(products, "ts_code")
        .groupBy("fut_code", "trade_date")
        .agg(main_contract)
        .select(
            "fut_code",
            "trade_date",
            "main.ts_code",
            "main.close",
            "main.settle",
            "main.oi",
        )
        .withColumn("rolled", null_to_false(previous_code != F.col("ts_code")))
    )


def summarize_option_activity(bars: DataFrame, contracts: DataFrame) -> DataFrame:
    """Aggregate call and put volume and open interest per underlying and day, and add the put-call volume ratio."""
    options = contracts.where("opt_code IS NOT NULL AND call_put IN ('C', 'P')").select(
        "ts_code", "opt_code", "call_put"
    )

    def sum_for_type(column: str, option_type: str) -> Column:
        return F.expr(
            f"coalesce(sum({column}) FILTER (WHERE call_put = '{option_type}'), 0D)"
        )

    return (
        keep_first_arrivals(bars, "vol", "oi")
        .join(options, "ts_code")
        .groupBy("opt_code", "trade_date")
        .agg(
            F.count("*").alias("n_contracts"),
            sum_for_type("vol", "C").alias("call_vol"),
            sum_for_type("vol", "P").alias("put_vol"),
            sum_for_type("oi", "C").alias("call_oi"),
            sum_for_type("oi", "P").alias("put_oi"),
        )
        .withColumn("put_call_ratio", F.try_divide("put_vol", "call_vol"))
    )
