"""Salted joins for attaching group aggregates back to their rows when the join key is skewed.

Each row gets one of 64 salts. The aggregation records each group's salts in a bitmask, and its result is
replicated only for those salts. A hot key is therefore spread across 64 tasks, which adaptive query execution
may split further, while a single-row group needs no replication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_SALTS = 64


def hash_salt(*columns: Column | str) -> Column:
    """Compute a row's salt from columns that vary within a group. The salt is deterministic across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(NUM_SALTS)).cast("int")


def collect_salt_mask(salt: Column) -> Column:
    """Aggregate the salts of a group into a bitmask."""
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), salt))


def explode_salt_mask(mask_col: str) -> Column:
    """Explode a bitmask into one row per salt."""
    return F.explode(
        F.filter(
            F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)),
            lambda salt: F.getbit(mask_col, salt) == 1,
        )
    )


def with_group_total(
    df: DataFrame, key: str, agg_expr: Column, spread_by: str
) -> DataFrame:
    """Add an aliased aggregate to the rows of each non-null ``key``, like a window function but salted against skew."""
    salted = df.withColumn("salt", hash_salt(spread_by))
    aggregated = salted.groupBy(key).agg(
        agg_expr, collect_salt_mask(F.col("salt")).alias("salts")
    )
    return salted.join(
        aggregated.withColumn("salt", explode_salt_mask("salts")).drop("salts"),
        [key, "salt"],
    ).drop("salt")


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with one row per ``key``, salting to spread hot keys across tasks."""
    salted = df.withColumn("salt", hash_salt(spread_by))
    salt_masks = salted.groupBy(key).agg(
        collect_salt_mask(F.col("salt")).alias("salts")
    )
    replicated = (
        lookup.join(salt_masks, key)
        .withColumn("salt", explode_salt_mask("salts"))
        .drop("salts")
    )
    return salted.join(replicated, [key, "salt"]).drop("salt")
