"""Entry point for loading a table, a market group or the whole warehouse."""

from __future__ import annotations

import logging
import operator
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import chain

from tapehouse.catalog import DELIVERED_TABLES, GROUPS, Load, Table
from tapehouse.functions.dates import DateRange, market_today, parse_date_arg
from tapehouse.functions.text import as_list
from tapehouse.jobs.dated import load_dated
from tapehouse.jobs.financials import load_mirror
from tapehouse.jobs.minutes import load_minute_bars
from tapehouse.jobs.report import LoadReport
from tapehouse.jobs.snapshots import load_calendar, load_latest_pull, load_snapshot
from tapehouse.operators.universe import INDEX_POOLS
from tapehouse.session import run_concurrently, fail_fast_scope
from tapehouse.sources import Deliveries, Warehouse

ALL = "all"

# Each mirror load runs up to six concurrent writes, each holding plans, buffers and threads on the Spark driver.
# A second load uses the cores the first leaves idle; any more mostly just increase driver memory usage.
_MAX_CONCURRENT_MIRRORS = 2

logger = logging.getLogger(__name__)


def sync(
    store: Warehouse,
    deliveries: Deliveries,
    selection: str | Sequence[str] = ALL,
    start_date: str | None = None,
    end_date: str | None = None,
    *,
    today: str | None = None,
    table_starts: Mapping[str, str] | None = None,
    indices: Sequence[str] = tuple(INDEX_POOLS),
) -> list[LoadReport]:
    """Load the selected tables from ``deliveries`` and return a report for each.

    The calendar and master tables load first because the other loads depend on them. Within each of the
    two stages, tables load concurrently (financial tables two at a time). After a failure, no other table
    starts writing and finished tables are left intact; a rerun loads only what is missing.

    Args:
        selection: Table names, market groups or 'all'. Groups skip tables that have no deliveries.
        start_date: The first date to load for dated tables. By default, each resumes after its cursor.
        end_date: The last date to load for dated tables. Defaults to ``today``.
        today: The run date. Defaults to the current date in the exchanges' time zone.
        table_starts: Per-table overrides for ``start_date``.
        indices: The indices whose constituent weights are loaded.
    """
    today = today or market_today()
    parse_date_arg(today)
    tables = select_tables(deliveries, selection)
    start_dates = table_starts or {}
    ranges = {
        table.name: DateRange(
            start_dates.get(table.name, start_date), end_date or today
        )
        for table in tables
    }

    def get_date_ranges(load_type: Load) -> dict[str, DateRange]:
        return {
            table.name: ranges[table.name]
            for table in tables
            if table.load is load_type
        }

    def build_table_tasks(*load_types: Load) -> list[Callable[[], list[LoadReport]]]:
        return [
            partial(_load_table, store, deliveries, table, today)
            for table in tables
            if table.load in load_types
        ]

    upstream_tasks = build_table_tasks(Load.CALENDAR, Load.SNAPSHOT)
    downstream_tasks = [
        partial(
            load_dated,
            store,
            deliveries,
            get_date_ranges(Load.DATED),
            {"index_weight": indices},
        ),
        partial(load_minute_bars, store, deliveries, get_date_ranges(Load.MINUTE)),
        *build_table_tasks(Load.PULL),
        partial(
            _load_mirrors,
            store,
            deliveries,
            [table for table in tables if table.load is Load.MIRROR],
        ),
    ]
    reports = []
    with fail_fast_scope():
        for stage in (upstream_tasks, downstream_tasks):
            for report in chain.from_iterable(
                run_concurrently(store.spark, operator.call, stage)
            ):
                logger.info("loaded %s", report)
                reports.append(report)
    return reports


def select_tables(
    deliveries: Deliveries, selection: str | Sequence[str]
) -> list[Table]:
    """Resolve table and group names to tables, in catalog order. Raise ``ValueError`` for unknown names."""
    names = set(as_list(selection))
    if unknown := names - {ALL, *GROUPS, *(table.name for table in DELIVERED_TABLES)}:
        raise ValueError(f"unknown tables or groups: {', '.join(sorted(unknown))}")
    return [
        table
        for table in DELIVERED_TABLES
        if table.name in names
        or (names & {ALL, table.group} and deliveries.has(table.name))
    ]


def _load_table(
    store: Warehouse, deliveries: Deliveries, table: Table, today: str
) -> list[LoadReport]:
    match table.load:
        case Load.CALENDAR:
            return [load_calendar(store, deliveries.read(table.name))]
        case Load.SNAPSHOT:
            return [load_snapshot(store, table, deliveries.read(table.name), today)]
    return [load_latest_pull(store, table, deliveries.read(table.name))]


def _load_mirrors(
    store: Warehouse, deliveries: Deliveries, tables: Sequence[Table]
) -> list[LoadReport]:
    def load(table: Table) -> LoadReport:
        return load_mirror(store, table, deliveries.feed(table.name))

    return run_concurrently(store.spark, load, tables, _MAX_CONCURRENT_MIRRORS)
