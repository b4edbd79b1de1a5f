"""Physical table layout: partitioning and file options for writes, and partition pruning for reads."""

from __future__ import annotations

import zlib
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tapehouse.catalog import Table
from tapehouse.functions.dates import ALL_DATES, NO_YEAR, DateRange, year_of
from tapehouse.sources import files
from tapehouse.sources.commits import SLOT

BUCKET, RANGE_YEAR = "bucket", "range_year"

# Named aggregate expressions to observe during a write, and their resulting values.
Metrics = Mapping[str, Column]
MetricValues = dict[str, Any]

# Keep row groups small for effective data skipping. Each gets the smallest Bloom filter that fits its codes.
_LOOKUP_OPTIONS = {
    "parquet.block.size": 32 << 20,
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.max.bytes": 256 << 10,
}
_BLOOM_FILTER_SIZES = 9


def hash_bucket_column(table: Table) -> Column:
    """Build the bucket number expression for a table that is hash-partitioned by key."""
    return (F.crc32(table.key_column) % table.buckets).cast("int")


def with_partition_columns(df: DataFrame, table: Table) -> DataFrame:
    """Add the table's derived partition columns, if it has any."""
    if table.buckets:
        df = df.withColumn(BUCKET, hash_bucket_column(table))
    return (
        df.withColumn(RANGE_YEAR, year_of(table.date_column))
        if RANGE_YEAR in table.partition_by
        else df
    )


def build_partition_globs(
    table: Table, dates: DateRange, keys: Sequence[str] | None
) -> dict[str, str]:
    """Build a glob for each partition column that can be pruned by the given dates and keys."""
    patterns = (
        {table.date_column: files.build_dates_glob(dates)} if table.date_column else {}
    )
    if RANGE_YEAR in table.partition_by and dates != ALL_DATES:
        patterns[RANGE_YEAR] = files.build_names_glob(
            [*(f"{prefix[:4]}*" for prefix in dates.prefixes()), NO_YEAR]
        )
    if keys is not None and table.buckets:
        patterns[BUCKET] = files.build_names_glob(
            zlib.crc32(key.encode()) % table.buckets for key in keys
        )
    elif keys is not None:
        patterns[table.key_column] = files.build_names_glob(keys)
    return patterns


def spread_over_folders(df: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns before a write, splitting skewed partitions across several tasks."""
    return df.hint("rebalance", *partition_columns)


def write_rows(
    table: Table, df: DataFrame, path: str, mode: str, metrics: Metrics | None = None
) -> MetricValues:
    """Write ``df`` in the table's layout and return the observed ``metrics``. Partition overwrites are dynamic.

    Files are sorted by instrument code and have Bloom filters on it, so reading a few codes skips most row groups.
    Metrics are observed after the last shuffle, where Spark counts each task once even if it is retried.
    """
    partition_columns = (
        [*table.partition_by, SLOT] if table.has_slots else list(table.partition_by)
    )
    options = {"partitionOverwriteMode": "dynamic"}
    observation = Observation()
    df = (
        df.coalesce(1)
        if table.is_small
        else spread_over_folders(df, table.partition_by)
    )
    if metrics:
        df = df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    if code_column := table.code_column:
        df = df.sortWithinPartitions(
            *partition_columns,
            *(table.order if table.order[:1] == (code_column,) else [code_column]),
        )
        options |= _LOOKUP_OPTIONS | {
            f"parquet.bloom.filter.enabled#{code_column}": True,
            f"parquet.bloom.filter.candidates.number#{code_column}": _BLOOM_FILTER_SIZES,
        }
    df.write.partitionBy(partition_columns).options(**options).parquet(path, mode=mode)
    return observation.get if metrics else {}


def row_counts_metric(key: Column, n_keys: int) -> Column:
    """Build a metric that counts rows per ``key``. Counts are exact, as the sketch fits all ``n_keys`` plus null."""
    return F.call_function(
        "approx_top_k", key, F.lit(n_keys + 1), F.lit(2 * n_keys + 16)
    )
