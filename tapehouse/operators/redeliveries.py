"""Detect upstream corrections that are missed when each date is loaded only once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tapehouse.functions.text import quote_identifier
from tapehouse.operators.conform import cast_columns
from tapehouse.operators.quality import PARTITION_KEY

_SIDES = ("stored", "fresh")


def diff_redeliveries(df: DataFrame) -> DataFrame:
    """Compare the latest delivery of each ``table_name`` and ``trade_date`` with the first (stored) delivery.

    A code present in only one delivery produces a row with ``kind`` 'added' or 'dropped'. A code present in both
    produces a 'changed' row, with both values, for each numeric column that differs. Each delivery is deduplicated by
    code, keeping the lowest ``seq``. Null codes are skipped and NaN is treated as null. Only rows from redelivered
    dates are shuffled.
    """
    value_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name != "seq"
    ]
    fetch_times = df.groupBy(*PARTITION_KEY).agg(
        F.min("fetched_at").alias("stored_at"), F.max("fetched_at").alias("fresh_at")
    )

    def get_first_values(side: str) -> Column:
        seq_expr = f"IF(fetched_at = {side}_at, seq, NULL)"
        values = F.array(
            *(
                F.expr(f"double(min_by({quote_identifier(name)}, {seq_expr}))")
                for name in value_cols
            )
        )
        return F.when(F.expr(f"count({seq_expr}) > 0"), values).alias(side)

    mismatched = (
        cast_columns(df, {}, keep_others=True)
        .join(F.broadcast(fetch_times.where("stored_at < fresh_at")), PARTITION_KEY)
        .where("ts_code IS NOT NULL AND fetched_at IN (stored_at, fresh_at)")
        .groupBy(*PARTITION_KEY, "ts_code", "fresh_at")
        .agg(*map(get_first_values, _SIDES))
        .where("NOT stored <=> fresh")
    )
    zipped = F.arrays_zip(
        F.lit(value_cols).alias("name"),
        *(F.col(side).alias(f"{side}_value") for side in _SIDES),
    )
    kind_expr = "CASE WHEN stored IS NULL THEN 'added' WHEN fresh IS NULL THEN 'dropped' ELSE 'changed' END AS kind"
    diff_exprs = (
        "coalesce(name, '') AS column_name",
        kind_expr,
        "stored_value",
        "fresh_value",
    )
    diffs = mismatched.select("*", F.inline_outer(zipped)).where(
        "name IS NULL OR NOT stored_value <=> fresh_value"
    )
    return diffs.selectExpr(*PARTITION_KEY, "ts_code", *diff_exprs, "fresh_at")
