"""Deduplicate rows that are delivered more than once.

Deduplication uses aggregates instead of ranking windows. Partial aggregation reduces each key to one
row per task before the shuffle, so a heavily skewed key costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.catalog import Table
from tapehouse.functions.text import quote_identifier
from tapehouse.session import materialize

CODE_AND_DATE = ["ts_code", "trade_date"]


def add_delivery_metadata(
    df: DataFrame, fetched_at: datetime, first_seq: int = 0
) -> DataFrame:
    """Add ``seq`` and ``fetched_at`` to mark rows from another store or a downloader as one delivery.

    Sequence numbers increase from ``first_seq`` and may have gaps. They depend on the partitioning,
    so the result is checkpointed to keep them stable.
    """
    fetch_timestamp = F.lit(fetched_at.isoformat()).cast("timestamp_ntz")
    return materialize(
        df.withColumns(
            {
                "seq": F.monotonically_increasing_id() + first_seq,
                "fetched_at": fetch_timestamp,
            }
        )
    )


def keep_first_deliveries(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep all rows with the earliest ``fetched_at`` per ``keys`` (a date, or a table or index and a date)."""
    first_deliveries = df.groupBy(*keys).agg(F.min("fetched_at").alias("fetched_at"))
    return filter_by_deliveries(df, first_deliveries, keys)


def filter_by_deliveries(
    df: DataFrame, deliveries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows that match one of ``deliveries`` on ``keys`` and ``fetched_at``.

    Dates and table names are bounded by the calendar and the catalog, so deliveries keyed by them are
    broadcast to avoid shuffling ``df``. Other keys are unbounded, so Spark picks the join strategy by size.
    """
    lookup_df = deliveries.select(*keys, "fetched_at")
    if set(keys[:-1]) <= {"table_name"}:
        lookup_df = F.broadcast(lookup_df)
    return df.join(lookup_df, [*keys, "fetched_at"], "left_semi").selectExpr(
        *map(quote_identifier, df.columns)
    )


def keep_first_arrivals(
    df: DataFrame, *value_columns: str, by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by code and date, taking ``value_columns`` from the row with the lowest ``seq``.

    Null codes are dropped. ``by`` lists additional key columns. Input without a ``seq`` column is
    assumed to be unique already.
    """
    keys = [*by, *CODE_AND_DATE]
    valid_df = df.where("ts_code IS NOT NULL")
    if "seq" not in df.columns:
        return valid_df.select(*keys, *value_columns)
    return valid_df.groupBy(*keys).agg(
        *[
            F.expr(f"min_by({name}, seq) AS {name}")
            for name in map(quote_identifier, value_columns)
        ]
    )


def outer_join_first_arrivals(
    tables: Mapping[str, tuple[DataFrame, Sequence[str]]], by: Sequence[str] = ()
) -> DataFrame:
    """Combine the first arrivals of several tables into one row per code and date present in any of them.

    ``tables`` maps a label to a DataFrame and its value columns. ``n_<label>`` counts that table's rows
    for the key, and null codes are grouped together. This acts as a full outer join of
    :func:`keep_first_arrivals` results, with a single shuffle and no sort for any number of tables.
    """
    keys = [*by, *CODE_AND_DATE]
    projections, agg_exprs = [], []
    for label, (df, value_columns) in tables.items():
        projections.append(
            df.selectExpr(
                *keys,
                *value_columns,
                f"{'seq' if 'seq' in df.columns else '0L'} AS seq_{label}",
            )
        )
        agg_exprs.append(f"count(seq_{label}) AS n_{label}")
        agg_exprs.extend(
            f"min_by({name}, seq_{label}) AS {name}" for name in value_columns
        )
    return union_shards(projections).groupBy(*keys).agg(*map(F.expr, agg_exprs))


def keep_latest(
    df: DataFrame, keys: Sequence[str], sequence_column: str = "seq"
) -> DataFrame:
    """Keep the entire latest row per key, including its null values. Null keys are treated as equal."""
    value_columns = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), sequence_column).alias("latest")
    )
    return latest_df.selectExpr(
        *[
            (
                quote_identifier(name)
                if name in keys
                else f"latest.{quote_identifier(name)}"
            )
            for name in df.columns
        ]
    )


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows that are identical in every column."""
    return df.distinct()


def filter_loadable_rows(df: DataFrame, table: Table) -> DataFrame:
    """Apply the table's ``accepts`` filter, if any, and drop exact duplicates if ``drops_repeats`` is set."""
    accepted_df = df.where(table.accepts) if table.accepts else df
    return drop_exact_duplicates(accepted_df) if table.drops_repeats else accepted_df


def union_shards(
    shards: Iterable[DataFrame] | Mapping[str, DataFrame], tag: str | None = None
) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    If ``tag`` is set, ``shards`` must map labels to DataFrames, and each row gets its shard's label in that column.
    """
    if tag is not None:
        shards = [
            df.select(F.lit(label).alias(tag), "*") for label, df in shards.items()
        ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), shards
    )
