"""Shared DataFrame helpers for the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def row_key() -> Column:
    """Build a join key that distinguishes documents even with null or duplicate ids. Identical rows share a key."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64(sanitize_text()).alias("text_hash")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def join_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join ``lookup_df`` on ``key`` and add its ``value`` as ``output_col``. Unmatched rows get null."""
    key_col = unique_column_name(df, f"{output_col}_key")
    renamed_df = lookup_df.select(
        F.col("key").alias(key_col), F.col("value").alias(output_col)
    )
    return df.withColumn(key_col, key).join(renamed_df, key_col, "left").drop(key_col)
