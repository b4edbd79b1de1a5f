"""Load date-partitioned tables, writing each date once from its earliest delivery.

A load makes two passes regardless of the number of dates. The first reads only the key columns and plans
all dates of all tables at once. The second writes each table's selected deliveries in a single job.
Deliveries are recorded in the manifest before the write, so a later run can detect partially written dates.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.catalog import Period, Table, table_named, tables_named
from tapehouse.catalog.market import DEFAULT_EXCHANGE
from tapehouse.functions.dates import ALL_DATES, DateRange, shift_day
from tapehouse.jobs.recovery import register_stored_dates
from tapehouse.jobs.report import LoadReport
from tapehouse.operators.arrivals import (
    filter_loadable_rows,
    filter_by_deliveries,
    union_shards,
)
from tapehouse.operators.calendar import trade_date_array, get_due_dates
from tapehouse.operators.progress import (
    EMPTY,
    MANIFEST_KEY,
    NO_KEY,
    SKIPPED,
    STARTED,
    WRITTEN,
)
from tapehouse.session import abort_if_sibling_failed, materialize, run_concurrently
from tapehouse.sources import TableSource, Warehouse
from tapehouse.sources.base import resolve_column_by_table, with_load_unit
from tapehouse.sources.ledger import Cursor, Ledger

# Filters any DataFrame that has the table's code column to the requested instruments.
CodeFilter = Callable[[DataFrame], DataFrame]

# Origin of a streamed row, used to distinguish identical rows within a delivery. Stored but not exposed to readers.
LINEAGE_COLUMNS = {"landed_file": "string", "landed_row": "bigint"}


@dataclass(frozen=True)
class TablePlan:
    """Load plan for one table: its planned ``dates``, their totals, and the date range to write."""

    dates: DataFrame
    report: LoadReport
    written_span: DateRange

    @property
    def table(self) -> Table:
        """The target table."""
        return table_named(self.report.table_name)

    def write(
        self,
        store: Warehouse,
        source: TableSource,
        keep_codes: CodeFilter | None = None,
        load_id: str | None = None,
    ) -> None:
        """Mark the selected deliveries as started in the manifest, then write them.

        If the written row count differs from the plan, the source changed between the two passes. The load then
        fails, and the next one retries those dates.
        """
        table = self.table
        abort_if_sibling_failed()
        if not self.report.n_rows:
            store.create(table.name)
            return
        selected = self.dates.where(F.col("status") == WRITTEN)
        Ledger(store).record(
            table.name,
            _to_manifest_entries(selected, table, load_id).withColumn(
                "status", F.lit(STARTED)
            ),
        )
        rows = _rows_of(source.read(table.name, self.written_span), selected, table)
        abort_if_sibling_failed()
        metrics = store.write_partitions(
            table.name,
            keep_codes(rows) if keep_codes else rows,
            {"n_rows": F.count("*")},
        )
        if metrics["n_rows"] != self.report.n_rows:
            raise RuntimeError(
                f"{table.name}: {self.report.n_rows} rows were planned, but {metrics['n_rows']} written"
            )

    def record(self, ledger: Ledger, load_id: str | None = None) -> None:
        """Record the written dates in the manifest, along with empty dates if the table tracks them."""
        table = self.table
        if self.report.written_days or (
            self.report.empty_days and table.records_empty_dates
        ):
            statuses = [WRITTEN, EMPTY] if table.records_empty_dates else [WRITTEN]
            ledger.record(
                table.name,
                _to_manifest_entries(
                    self.dates.where(F.col("status").isin(statuses)), table, load_id
                ),
            )


def _to_manifest_entries(
    dates: DataFrame, table: Table, load_id: str | None
) -> DataFrame:
    entries = dates.withColumn("load_id", F.lit(load_id).cast("string"))
    return entries if table.counts_codes else entries.drop("n_codes")


def _rows_of(df: DataFrame, deliveries: DataFrame, table: Table) -> DataFrame:
    """Return the loadable rows that belong to ``deliveries``, which uses the manifest's column names."""
    column_mapping = dict(zip(("date", "key"), reversed(table.load_unit), strict=False))
    return filter_loadable_rows(
        filter_by_deliveries(
            df, deliveries.withColumnsRenamed(column_mapping), table.load_unit
        ),
        table,
    )


def load_dated(
    store: Warehouse,
    source: TableSource,
    ranges: Mapping[str, DateRange],
    keys: Mapping[str, Sequence[str]] | None = None,
    keep_codes: CodeFilter | None = None,
) -> list[LoadReport]:
    """Load the due dates in each table's range from ``source``.

    Each range must have an end. Without a start, it resumes the day after the cursor or begins at the table's
    first date. ``keys`` restricts a keyed table to the given keys, whose cursors advance to the end of the range.
    """
    ledger, keys = Ledger(store), keys or {}
    cursors = (
        ledger.cursors({name: keys.get(name) for name in ranges}) if ranges else {}
    )
    reports = {
        name: LoadReport(name, last_date=cursor.last_date)
        for name, cursor in cursors.items()
    }
    start_dates = {
        name: dates.start or _get_resume_date(name, cursors[name])
        for name, dates in ranges.items()
    }
    ranges = {
        name: DateRange(start_dates[name], dates.end)
        for name, dates in ranges.items()
        if start_dates[name] <= dates.end
    }
    if not ranges:
        return list(reports.values())

    # Look back six days, because a week that starts before the range is due on its Monday.
    scan_start = shift_day(min(dates.start for dates in ranges.values()), -6)
    scan_range = DateRange(scan_start, max(dates.end for dates in ranges.values()))
    sizes = compute_delivery_sizes(source, list(ranges), scan_range, keep_codes)
    run_concurrently(
        store.spark, lambda name: register_stored_dates(store, name, scan_range), ranges
    )
    plan = materialize(_plan_ranges(store, sizes, ranges, keys))

    def load_table(table_plan: TablePlan) -> LoadReport:
        table_plan.write(store, source, keep_codes)
        table_plan.record(ledger)
        name = table_plan.table.name
        report = table_plan.report
        new_cursor_date = ranges[name].end if name in keys else report.last_date
        if new_cursor_date is None or new_cursor_date <= (
            cursors[name].last_date or ""
        ):
            return report._replace(last_date=cursors[name].last_date)
        ledger.advance_to(name, Cursor(new_cursor_date), keys.get(name, [NO_KEY]))
        return report._replace(last_date=new_cursor_date)

    load_reports = run_concurrently(
        store.spark, load_table, split_plan(plan, list(ranges))
    )
    return list(
        (reports | {report.table_name: report for report in load_reports}).values()
    )


def load_arrivals(
    store: Warehouse,
    source: TableSource,
    names: Sequence[str],
    load_id: str | None = None,
    trading_days_only: bool = False,
) -> list[LoadReport]:
    """Load all dates in ``source``, including late-arriving ones, and tag their manifest entries with ``load_id``.

    With ``trading_days_only``, tables that follow the trading calendar skip non-trading days.
    A report's ``last_date`` is the latest incoming date, which may be earlier than the cursor.
    Deliveries may be split across batches, and batches may arrive out of order: additional rows for a delivery
    stored by another batch are appended to it, and an earlier delivery replaces it.
    """
    ledger, is_due = Ledger(store), F.lit(True)
    if trading_days_only:
        non_calendar_tables = [
            table.name
            for table in tables_named(names)
            if not table.period.needs_calendar
        ]
        is_due = F.col("table_name").isin(non_calendar_tables) | F.array_contains(
            trade_date_array(store.trading_days()), F.col("date")
        )
    sizes = materialize(
        compute_delivery_sizes(source, names).withColumn("is_due", is_due)
    )
    date_bounds = F.min("date"), F.max("date")
    date_range = DateRange(*sizes.agg(*date_bounds).first())
    register_dates = partial(
        register_stored_dates, store, dates=date_range, load_id=load_id
    )
    run_concurrently(store.spark, register_dates, names if date_range.is_closed else ())
    earliest_arrivals = sizes.groupBy(*MANIFEST_KEY).agg(
        F.min("fetched_at").alias("arriving")
    )
    matched_entries = materialize(
        ledger.finished(*names).join(earliest_arrivals, MANIFEST_KEY)
    )
    plan = materialize(
        plan_load(
            sizes,
            None,
            matched_entries.where("load_id IS NULL OR fetched_at <= arriving"),
        )
    )
    split_deliveries = matched_entries.where(
        "load_id IS NOT NULL AND fetched_at = arriving"
    )
    append_ranges = {
        row[0]: DateRange(*row[1:])
        for row in split_deliveries.groupBy("table_name").agg(*date_bounds).collect()
    }

    def load_table(table_plan: TablePlan) -> LoadReport:
        if table_plan.table.name in append_ranges:
            _append_missing_rows(
                store,
                source,
                table_plan.table,
                split_deliveries,
                append_ranges[table_plan.table.name],
                load_id,
            )
        table_plan.write(store, source, load_id=load_id)
        table_plan.record(ledger, load_id)
        if table_plan.report.last_date is not None:
            ledger.advance_to(
                table_plan.table.name, Cursor(table_plan.report.last_date)
            )
        return table_plan.report

    return run_concurrently(store.spark, load_table, split_plan(plan, names))


def _append_missing_rows(
    store: Warehouse,
    source: TableSource,
    table: Table,
    split_deliveries: DataFrame,
    date_range: DateRange,
    load_id: str | None,
) -> None:
    """Idempotently append the missing rows of deliveries split across batches, and update their manifest counts."""
    entries = split_deliveries.where(F.col("table_name") == table.name)
    incoming_rows = _rows_of(source.read(table.name, date_range), entries, table)
    if LINEAGE_COLUMNS.keys() <= set(incoming_rows.columns):
        missing_rows = incoming_rows.join(
            store.scan_hidden(table.name, date_range, LINEAGE_COLUMNS),
            list(LINEAGE_COLUMNS),
            "left_anti",
        )
    else:
        existing_rows = _rows_of(store.read(table.name, date_range), entries, table)
        missing_rows = incoming_rows.select(*existing_rows.columns).exceptAll(
            existing_rows
        )
    store.append(table.name, missing_rows)

    join_keys = [*MANIFEST_KEY, "fetched_at"]
    updated_sizes = compute_delivery_sizes(store, [table.name], date_range).join(
        entries.select(*join_keys, "status"), join_keys
    )
    Ledger(store).record(
        table.name, _to_manifest_entries(updated_sizes, table, load_id)
    )


def _get_resume_date(name: str, cursor: Cursor) -> str:
    return (
        shift_day(cursor.last_date, 1)
        if cursor.last_date
        else table_named(name).first_date
    )


def _plan_ranges(
    store: Warehouse,
    sizes: DataFrame,
    ranges: Mapping[str, DateRange],
    keys: Mapping[str, Sequence[str]],
) -> DataFrame:
    def build_table_filter(name: str) -> Column:
        key_filter = F.col("key").isin(*keys[name]) if name in keys else F.lit(True)
        return (F.col("table_name") == name) & ranges[name].covers("date") & key_filter

    periods = {name: table_named(name).period for name in ranges}
    needs_calendar = any(period.needs_calendar for period in periods.values())
    calendar = store.calendar(exchanges=[DEFAULT_EXCHANGE]) if needs_calendar else None
    due = get_due_dates(
        store.spark,
        calendar,
        {name: (period, ranges[name]) for name, period in periods.items()},
    )

    as_delivered_filters = [
        build_table_filter(name)
        for name, period in periods.items()
        if period is Period.AS_DELIVERED
    ]
    sizes = sizes.withColumn("is_due", reduce(or_, as_delivered_filters, F.lit(False)))
    return plan_load(sizes, due, Ledger(store).finished(*ranges))


def compute_delivery_sizes(
    source: TableSource,
    names: Sequence[str],
    dates: DateRange = ALL_DATES,
    keep_codes: CodeFilter | None = None,
) -> DataFrame:
    """Return the loadable ``n_rows`` and ``n_codes`` per ``table_name``, ``key``, ``date`` and ``fetched_at``.

    ``keep_codes`` runs after aggregating to one row per instrument and delivery, so its joins never shuffle raw rows.
    """
    tables = tables_named(names)
    filtered_tables = [table for table in tables if not table.takes_every_row]
    shards = [
        filter_loadable_rows(source.stack([table.name], dates), table)
        for table in filtered_tables
    ]
    if unfiltered_names := [table.name for table in tables if table.takes_every_row]:
        shards.append(source.stack(unfiltered_names, dates))
    code_columns = {
        table.name: table.code_column if table.counts_codes else None
        for table in tables
    }
    n_codes = (
        F.count_distinct(resolve_column_by_table(code_columns))
        if any(code_columns.values())
        else F.lit(0).cast("bigint")
    )
    group_keys = [*MANIFEST_KEY, "fetched_at"]
    rows = with_load_unit(union_shards(shards), names).withColumn("count", F.lit(1))
    if keep_codes is not None:
        rows = keep_codes(
            rows.groupBy(*group_keys, *{table.code_column for table in tables}).count()
        )
    return rows.groupBy(*group_keys).agg(
        F.sum("count").alias("n_rows"), n_codes.alias("n_codes")
    )


def plan_load(
    sizes: DataFrame, due: DataFrame | None, finished: DataFrame
) -> DataFrame:
    """Return one row per table, key and due date, with its ``status`` and its earliest delivery's time and size.

    A date is due if it is in ``due`` or any of its ``sizes`` rows has ``is_due`` set. Its status is skipped if it
    is in ``finished``, empty if it has no delivery, and written otherwise.
    """
    inputs = [
        sizes.withColumn("delivery", F.struct("fetched_at", "n_rows", "n_codes")),
        finished.withColumns({"is_finished": F.lit(True), "is_due": F.lit(False)}),
    ]
    if due is not None:
        inputs.append(due.withColumn("is_due", F.lit(True)))
    return (
        union_shards(inputs)
        .fillna(NO_KEY, ["key"])
        .groupBy(*MANIFEST_KEY)
        .agg(
            F.min("delivery").alias("first"),
            *[F.bool_or(flag).alias(flag) for flag in ("is_due", "is_finished")],
        )
        .where("is_due")
        .selectExpr(
            *MANIFEST_KEY,
            f"CASE WHEN is_finished THEN '{SKIPPED}' WHEN first IS NULL THEN '{EMPTY}' ELSE '{WRITTEN}' END AS status",
            "first.fetched_at",
            "coalesce(first.n_rows, 0) AS n_rows",
            "coalesce(first.n_codes, 0) AS n_codes",
        )
    )


def split_plan(plan: DataFrame, names: Sequence[str]) -> list[TablePlan]:
    """Split a materialized plan by table. The totals, one row per table, are collected in a single job."""
    written_filter = f"FILTER (WHERE status = '{WRITTEN}')"
    totals = plan.groupBy("table_name").agg(
        *[
            F.expr(f"count_if(status = '{status}')")
            for status in (WRITTEN, EMPTY, SKIPPED)
        ],
        F.expr(f"coalesce(sum(n_rows) {written_filter}, 0)"),
        F.expr("max(date)"),
        F.expr(f"min(date) {written_filter}"),
        F.expr(f"max(date) {written_filter}"),
    )
    summaries = {name: (LoadReport(name), ALL_DATES) for name in names}
    for *report_fields, first_written, last_written in totals.collect():
        summaries[report_fields[0]] = LoadReport(*report_fields), DateRange(
            first_written, last_written
        )
    return [
        TablePlan(plan.where(F.col("table_name") == name), *summary)
        for name, summary in summaries.items()
    ]
