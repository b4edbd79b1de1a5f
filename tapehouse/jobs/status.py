"""Track each table's load progress and find its missing dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.catalog import Table
from tapehouse.catalog.market import DEFAULT_EXCHANGE
from tapehouse.functions.dates import DateRange
from tapehouse.operators.calendar import get_due_dates
from tapehouse.operators.progress import MANIFEST_KEY, get_pending_dates
from tapehouse.operators.universe import INDEX_POOLS
from tapehouse.sources import TableSource, Warehouse
from tapehouse.sources.base import with_load_unit
from tapehouse.sources.ledger import Ledger


def advance_cursors_from_source(
    store: Warehouse, source: TableSource, names: Sequence[str]
) -> None:
    """Advance the cursors of dated tables to the latest dates in ``source``, for example after an external load.

    The calendar gets one cursor per exchange, and index weights get one per pool index.
    """
    # max() on a string column uses a sort-based aggregate, so deduplicate the dates first.
    latest_dates = (
        with_load_unit(source.stack(names), names)
        .select(*MANIFEST_KEY)
        .distinct()
        .groupBy("table_name", "key")
        .agg(F.max("date").alias("last_date"))
        .where(
            (F.col("table_name") != "index_weight") | F.col("key").isin(*INDEX_POOLS)
        )
    )
    Ledger(store).advance(names, latest_dates)


def find_missing_dates(
    source: TableSource, tables: Sequence[Table], loaded: DataFrame, dates: DateRange
) -> DataFrame:
    """Return each table's due dates in the range that are missing from ``loaded``, using the source's calendar."""
    schedules = {table.name: (table.period, dates) for table in tables}
    return get_pending_dates(
        get_due_dates(
            source.spark, source.calendar(dates, [DEFAULT_EXCHANGE]), schedules
        ),
        loaded.distinct(),
    )
