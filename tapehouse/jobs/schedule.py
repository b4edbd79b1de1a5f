"""Scheduled evening job that updates the stock tables after each market close."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tapehouse.catalog import Load, Table, tables_named
from tapehouse.functions.dates import DateRange, parse_date_arg
from tapehouse.jobs.dated import load_dated
from tapehouse.jobs.minutes import extend_minute_bars
from tapehouse.jobs.quality import TARGETS, run_quality
from tapehouse.session import create_literal_df, run_concurrently
from tapehouse.sources import TableSource, Warehouse
from tapehouse.sources.ledger import Ledger
from tapehouse.sources.reports import write_report

DAILY_STOCK_TABLES = (
    "daily_kline",
    "adj_factor",
    "daily_basic",
    "stock_st",
    "suspend_d",
    "stk_limit",
)
EVENING_TABLES = (*DAILY_STOCK_TABLES, "stock_minute")

logger = logging.getLogger(__name__)


class LoadOutcome(NamedTuple):
    """The number of days and rows written to one table, and the ``error`` that stopped its load, if any."""

    table_name: str
    written_days: int = 0
    n_rows: int = 0
    error: str | None = None


def run_evening_load(
    store: Warehouse,
    source: TableSource,
    run_date: str,
    names: Sequence[str] = EVENING_TABLES,
) -> DataFrame:
    """Load each table from its cursor through ``run_date``, check that day's bars and factors, and return the status.

    The job runs unattended, so unlike in ``sync``, a failed table does not stop the others. Quality findings and
    errors raised by the check do not abort it either. The status and any such error are also written to the
    warehouse's reports folder.
    """
    parse_date_arg(run_date)
    tables = tables_named(names)
    if undated := [table.name for table in tables if table.period is None]:
        raise ValueError(
            f"only dated tables are loaded every evening, not {', '.join(undated)}"
        )
    status = build_run_status(
        store,
        run_concurrently(
            store.spark, partial(_load_table, store, source, run_date), tables
        ),
    )

    report_dfs = {"status": status}
    try:
        if tables_to_check := [name for name in names if name in TARGETS]:
            run_quality(
                store, store.reports_folder, table=tables_to_check, date=run_date
            )
    except Exception as error:
        logger.exception("the check of %s could not run", run_date)
        report_dfs["failed_check"] = create_literal_df(
            store.spark, [(repr(error),)], "error string"
        )
    logger.info(
        "the run of %s is summed up in %s",
        run_date,
        write_report(store.reports_folder, report_dfs),
    )
    return status


def build_run_status(store: Warehouse, outcomes: Sequence[LoadOutcome]) -> DataFrame:
    """Return one row per table with its load outcome, its stored cursor as ``last_date`` and a ``failed`` flag."""
    cursors = Ledger(store).cursors({outcome.table_name: None for outcome in outcomes})
    rows = [
        (*fields, cursors[fields[0]].last_date, error is not None, error)
        for *fields, error in outcomes
    ]
    schema = "table_name string, written_days bigint, n_rows bigint, last_date string, failed boolean, error string"
    return create_literal_df(store.spark, rows, schema)


def _load_table(
    store: Warehouse, source: TableSource, run_date: str, table: Table
) -> LoadOutcome:
    try:
        if table.load is Load.MINUTE:
            report, missing = extend_minute_bars(store, source, table.name, run_date)
        else:
            (report,), missing = (
                load_dated(store, source, {table.name: DateRange(end=run_date)}),
                None,
            )
    except Exception as error:
        logger.exception("the load of %s failed", table.name)
        return LoadOutcome(table.name, error=repr(error))
    return LoadOutcome(
        table.name,
        report.written_days,
        report.n_rows,
        missing and f"no bars have arrived for {missing}",
    )
