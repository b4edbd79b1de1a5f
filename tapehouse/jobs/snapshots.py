"""Load reference tables: the trading calendar, security masters and industry classifications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.catalog import Table
from tapehouse.catalog.market import DEFAULT_EXCHANGE
from tapehouse.functions.dates import format_day
from tapehouse.jobs.report import LoadReport
from tapehouse.operators.arrivals import keep_latest
from tapehouse.operators.calendar import (
    get_calendar_coverage,
    flag_trading_day,
    merge_calendar,
)
from tapehouse.session import abort_if_sibling_failed, materialize_to_table
from tapehouse.sources import Warehouse
from tapehouse.sources.ledger import Cursor, Ledger


def load_calendar(store: Warehouse, df: DataFrame) -> LoadReport:
    """Upsert calendar deliveries. Each exchange has a cursor; the earliest is the last date covered by all of them.

    The calendar and the cursors are committed atomically, so a failure at any point leaves the old calendar intact.
    """
    calendar = materialize_to_table(
        merge_calendar(store.scan("trade_cal"), df), "calendar"
    )
    coverage = get_calendar_coverage(calendar.coalesce(1))
    exchanges = coverage.collect()
    cursors = coverage.selectExpr(
        "'trade_cal' AS table_name", "exchange AS key", "last_date"
    )
    with store.one_commit() as staged:
        staged.commit_partitions(
            "trade_cal", calendar, [(row.exchange,) for row in exchanges]
        )
        Ledger(staged).advance(["trade_cal"], cursors)
    last_common_date = min((row.last_date for row in exchanges), default=None)
    return LoadReport(
        "trade_cal",
        n_rows=sum(row.n_days for row in exchanges),
        last_date=last_common_date,
    )


def load_snapshot(
    store: Warehouse, table: Table, df: DataFrame, as_of: str
) -> LoadReport:
    """Overwrite a table with ``df`` and set its cursor to ``as_of``.

    Stored rows missing from ``df`` are deleted, so it must contain the batches of all exchanges. A
    deliveries dataset already does; combine separate DataFrames with ``union_shards``.
    """
    abort_if_sibling_failed()
    n_rows = store.write_snapshot(table.name, df)
    Ledger(store).advance_to(table.name, Cursor(as_of))
    return LoadReport(table.name, n_rows=n_rows, last_date=as_of)


def load_latest_pull(store: Warehouse, table: Table, df: DataFrame) -> LoadReport:
    """Overwrite a table with the latest pull (rows with the same ``fetched_at``) made on a trading day.

    Sources return incomplete data on non-trading days, so those pulls are ignored. Pulls dated
    before the stored cursor are also ignored.
    """
    pulls = df.select("fetched_at").distinct()
    dated_pulls = pulls.withColumns(
        {"exchange": F.lit(DEFAULT_EXCHANGE), "trade_date": format_day("fetched_at")}
    )
    valid_pulls = flag_trading_day(
        dated_pulls, store.scan("trade_cal", keys=[DEFAULT_EXCHANGE])
    ).where("is_open")
    pulled_at, pull_date = valid_pulls.selectExpr(
        "CAST(max(fetched_at) AS string)", "max(trade_date)"
    ).first()

    cursor = Ledger(store).cursor(table.name).last_date
    if pull_date is None or pull_date < (cursor or pull_date):
        return LoadReport(table.name, last_date=cursor)
    latest = df.where(F.col("fetched_at") == F.lit(pulled_at).cast("timestamp_ntz"))
    return load_snapshot(
        store,
        table,
        keep_latest(latest, table.unique_by) if table.unique_by else latest,
        pull_date,
    )
