"""Maintain copies of stock bars and factors bucketed by code, so that market-wide price adjustment needs no shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import functions as F

from tapehouse.functions.dates import ALL_DATES, DateRange, shift_day
from tapehouse.operators.arrivals import CODE_AND_DATE, keep_first_arrivals
from tapehouse.session import run_concurrently
from tapehouse.sources import TableSource, Warehouse
from tapehouse.sources.bucketed import PRICE_TABLES, get_bucketed_copy_name
from tapehouse.sources.ledger import Ledger


def refresh_bucketed_prices(store: Warehouse, buckets: int | None = None) -> list[str]:
    """Refresh the bucketed copies for the months that changed since the last run, and return those months.

    ``pro_bar`` reads the copies for any range in which they are up to date. ``buckets`` caps the parallelism of
    those reads; it is fixed by the first run and defaults to the cluster's core count.
    """
    ledger = Ledger(store)
    months = store.months_to_bucket()
    if months:
        write_bucketed_prices(store, store, months, buckets)
        for name in PRICE_TABLES:
            ledger.record(get_bucketed_copy_name(name), ledger.finished(name))
    return months


def write_bucketed_prices(
    store: Warehouse,
    source: TableSource,
    months: Sequence[str] | None = None,
    buckets: int | None = None,
) -> None:
    """Write the first arrival per code and date in ``source`` to the bucketed copies for ``months`` (default: all)."""
    dates, month_filter = ALL_DATES, F.lit(True)
    if months is not None:
        dates = DateRange(f"{min(months)}01", shift_day(f"{max(months)}01", 30))
        month_filter = F.substring("trade_date", 1, 6).isin(*months)

    def write_table(name: str) -> None:
        bucketed_copy = store.bucketed(name)
        value_columns = [
            column
            for column in bucketed_copy.table.columns
            if column not in CODE_AND_DATE
        ]
        deduplicated = keep_first_arrivals(
            source.read(name, dates).where(month_filter), *value_columns
        )
        bucketed_copy.write_months(
            deduplicated, buckets or store.spark.sparkContext.defaultParallelism
        )

    run_concurrently(store.spark, write_table, PRICE_TABLES)
