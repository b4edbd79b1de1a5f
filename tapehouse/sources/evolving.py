"""Read Parquet files with an evolving schema as a single table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tapehouse.operators.conform import cast_columns
from tapehouse.sources import files


def read_with_schema_evolution(
    spark: SparkSession, path: str, declared_columns: Mapping[str, str]
) -> DataFrame:
    """Read the files under a path or glob, merging schemas by column name regardless of order.

    ``declared_columns`` come first, cast to their declared types, followed by all other columns found in any file.
    Columns missing from a file are null for its rows.
    """
    paths = list(files.matches(spark, path)) or [path]
    return cast_columns(
        spark.read.parquet(*paths, mergeSchema=True), declared_columns, keep_others=True
    )
