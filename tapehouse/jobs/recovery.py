"""Reconcile the manifest with the stored files after an interrupted load or an external write."""

from __future__ import annotations

from pyspark.sql import functions as F

from tapehouse.catalog import Load, table_named
from tapehouse.functions.dates import DateRange
from tapehouse.functions.logic import null_to_false
from tapehouse.operators.progress import NO_KEY, SKIPPED, STARTED, WRITTEN
from tapehouse.session import create_literal_df
from tapehouse.sources import Warehouse
from tapehouse.sources.inventory import compute_folder_stats
from tapehouse.sources.ledger import Ledger


def register_stored_dates(
    store: Warehouse,
    name: str,
    dates: DateRange,
    status: str = WRITTEN,
    load_id: str | None = None,
) -> None:
    """Mark dates in the range as finished if their files are complete, so later loads do not overwrite them.

    A date whose write was started gets ``status`` if its footer row count matches the manifest. Any other date is
    marked 'skipped' if all its files are readable and contain rows. The remaining dates are reloaded, as are those
    started by the batch ``load_id`` itself. Usually every stored date is already finished and no file is opened.
    """
    ledger = Ledger(store)
    units = store.stored_units(name, dates)
    if not units:
        return
    finished = set(
        ledger.finished(name)
        .where(dates.covers("date"))
        .select("key", "date")
        .collect()
    )
    keyed_units = {folder: (NO_KEY, *unit)[-2:] for folder, unit in units.items()}
    if not (
        pending := [
            (folder, *unit)
            for folder, unit in keyed_units.items()
            if unit not in finished
        ]
    ):
        return
    if table_named(name).load is Load.MINUTE:
        store.day_index(name).add_stored(dates)

    stats = compute_folder_stats(
        store.spark, store.location(name), (folder for folder, _, _ in pending)
    )
    valid = stats.where("error IS NULL AND n_rows > 0").selectExpr(
        "folder", "n_rows AS n_found", "n_bytes AS size"
    )
    is_started = F.col("status").isNotNull()
    complete = (
        create_literal_df(
            store.spark, pending, "folder string, key string, date string"
        )
        .join(valid, "folder")
        .join(
            ledger.manifest(name).where(F.col("status") == STARTED),
            ["key", "date"],
            "left",
        )
        .where(~is_started | (F.col("n_found") == F.col("n_rows")))
        .where(~null_to_false(F.col("load_id") == F.lit(load_id)))
        .withColumns(
            {
                "status": F.when(is_started, status).otherwise(SKIPPED),
                "n_bytes": F.when(is_started, F.col("size")),
            }
        )
    )
    ledger.record(name, complete.drop("folder", "n_found", "size"))
