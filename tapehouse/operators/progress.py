"""Track which dates have been loaded and which are still pending.

A cursor is the ``last_date`` processed for a ``table_name`` and ``key``; the key is '' unless the table
is loaded per index or exchange. A manifest has one entry per ``table_name``, ``key`` and ``date``.
Both are bounded in size by the calendar and the catalog, so they are updated in one task without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.operators.arrivals import keep_latest, union_shards

NO_KEY = ""
MANIFEST_KEY = ["table_name", "key", "date"]

# Manifest statuses. A date is retried only if it failed or its write started but was never confirmed complete.
WRITTEN = "written"
EMPTY = "empty"
SKIPPED = "skipped"
SUCCESS = "success"
FAILED = "failed"
STARTED = "started"


def is_finished() -> Column:
    """Return a predicate matching manifest entries that do not need a retry."""
    return ~F.col("status").isin(FAILED, STARTED)


def advance_cursors(cursors: DataFrame, completed: DataFrame) -> DataFrame:
    """Advance cursors to the ``completed`` positions. They never move backwards, so a backfill leaves them unchanged."""
    return (
        cursors.unionByName(completed, allowMissingColumns=True)
        .coalesce(1)
        .groupBy("table_name", "key")
        .agg(F.max("last_date").alias("last_date"), F.max("last_seq").alias("last_seq"))
    )


def update_manifest(manifest: DataFrame, entries: DataFrame) -> DataFrame:
    """Upsert ``entries`` into the manifest, keeping the latest entry per table, key and date."""
    combined = union_shards({0: manifest, 1: entries}, tag="turn").coalesce(1)
    return keep_latest(combined, MANIFEST_KEY, "turn").drop("turn")


def get_changed_months(manifest: DataFrame, previous_manifest: DataFrame) -> list[str]:
    """Return the sorted ``YYYYMM`` months with entries added or changed since ``previous_manifest``."""
    return sorted(
        manifest.subtract(previous_manifest)
        .agg(F.collect_set(F.substring("date", 1, 6)))
        .first()[0]
    )


def get_load_status(tables: DataFrame, cursors: DataFrame) -> DataFrame:
    """Return the ``last_date`` of each ``table_name``: the minimum of its cursors, or null if it was never loaded."""
    min_cursors = cursors.groupBy("table_name").agg(
        F.min("last_date").alias("last_date")
    )
    return tables.join(min_cursors, "table_name", "left")


def get_pending_dates(due_dates: DataFrame, loaded_dates: DataFrame) -> DataFrame:
    """Return the ``due_dates`` missing from ``loaded_dates``. Both inputs have ``table_name`` and ``date``.

    ``after_cursor`` distinguishes new dates, which the next incremental load picks up, from gaps that need a backfill.
    """
    cursors = loaded_dates.groupBy("table_name").agg(F.max("date").alias("last_date"))
    return (
        due_dates.join(loaded_dates, ["table_name", "date"], "left_anti")
        .join(cursors, "table_name", "left")
        .selectExpr(
            "table_name",
            "date AS due_date",
            "coalesce(date > last_date, true) AS after_cursor",
        )
    )


def get_common_dates(loaded_dates: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Return the dates loaded for all ``tables``, as ``trade_date``."""
    return (
        loaded_dates.where(F.col("table_name").isin(*tables))
        .groupBy(F.col("date").alias("trade_date"))
        .agg(F.collect_set("table_name").alias("tables"))
        .where(F.size("tables") == len(tables))
        .drop("tables")
    )


def get_latest_common_date(
    loaded_dates: DataFrame, tables: Sequence[str]
) -> str | None:
    """Return the latest date loaded for all ``tables``, which may be earlier than each table's own latest date."""
    return get_common_dates(loaded_dates, tables).agg(F.max("trade_date")).first()[0]
