"""Incrementally load the financial mirror tables and plan the next fetch requests."""

from __future__ import annotations

import logging
import operator
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

from tapehouse.catalog import Table, table_named
from tapehouse.catalog.financial import HISTORY_START, MirrorLogs
from tapehouse.functions.dates import NO_YEAR, parse_date_arg
from tapehouse.jobs.report import LoadReport
from tapehouse.jobs.upkeep import merge_small_loads
from tapehouse.operators.arrivals import keep_latest, union_shards
from tapehouse.operators.conform import conform
from tapehouse.operators.financials import (
    ACCEPTED,
    UNREADABLE,
    get_added_records,
    compute_date_changes,
    mark_invalid_numeric_extras,
    get_extra_names,
    find_numeric_rejections,
    explode_response_records,
    parse_records_strict,
    tombstones,
    validate_window,
    apply_tombstones,
)
from tapehouse.operators.stock_cursors import advance_stock_cursors, get_refresh_windows
from tapehouse.session import (
    abort_if_sibling_failed,
    run_concurrently,
    materialize_to_table,
)
from tapehouse.sources import Warehouse
from tapehouse.sources.layout import RANGE_YEAR, hash_bucket_column
from tapehouse.sources.ledger import Cursor, Ledger
from tapehouse.sources.reports import write_report

logger = logging.getLogger(__name__)


def load_mirror(
    store: Warehouse, table: Table, responses: DataFrame, strict: Iterable[str] = ()
) -> LoadReport:
    """Apply the responses received since the last run. ``n_rows`` counts the records accepted from them.

    Cost scales with the size of the change. A run reads only the bucket and year partitions for the requested stocks
    and windows. Writes are append-only: new records, plus tombstones that hide superseded records on read. Both are
    committed atomically with the cursors, so a failed run leaves the mirror unchanged. A run occasionally compacts
    the small loads of earlier runs first.

    Three audit tables describe the run. ``rejected_responses`` lists the responses that were not applied, with the
    reason. ``unreadable_numbers`` lists every unparseable value in a numeric column: it is stored as null or, in a
    ``strict`` column, rejects its response and preserves the existing data. ``mirror_changes`` has per-stock counts.
    """
    cursor = Ledger(store).cursor(table.name)
    logs = MirrorLogs.of(table.name)
    if cursor.last_seq is not None:
        responses = responses.where(F.col("seq") > cursor.last_seq)
    validated, batch_stats = _validate_responses(responses, table, strict)
    abort_if_sibling_failed()
    store.create(table.name)
    if batch_stats.last_seq is None:
        return LoadReport(table.name, last_date=cursor.last_date)

    merge_small_loads(store, table.name)
    accepted = validated.where(F.col("verdict") == ACCEPTED)
    records, previous_state = _read_affected_records(
        store, table, validated, batch_stats
    )
    changes = materialize_to_table(
        compute_date_changes(records, accepted, table), "date-changes"
    )
    write_audit_table = partial(_write_run_table, store, table, cursor.next_load_id)

    def report_validation_errors() -> None:
        if batch_stats.n_rejected:
            write_audit_table(
                "rejected_responses", validated.where(F.col("verdict") != ACCEPTED)
            )
            logger.warning(
                "%d %s responses were rejected; see rejected_responses",
                batch_stats.n_rejected,
                table.name,
            )
        if batch_stats.n_unreadable:
            write_audit_table(
                "unreadable_numbers",
                validated.select("*", F.inline("bad_numbers").alias("column", "text")),
            )
            logger.warning(
                "%d %s numbers cannot be read; see unreadable_numbers",
                batch_stats.n_unreadable,
                table.name,
            )

    def write_stock_state(staged: Warehouse) -> None:
        stock_state = materialize_to_table(
            _compute_stock_state(previous_state, validated, changes), "stocks"
        )
        write_audit_table("mirror_changes", stock_state)
        last_seq_column = F.lit(batch_stats.last_seq).cast("bigint").alias("last_seq")
        staged.append_load(
            logs.stocks,
            stock_state.select("ts_code", "last_date", "n_stored", last_seq_column),
        )

    def write_records(staged: Warehouse) -> None:
        loads = {logs.tombstones: tombstones(changes, table)}
        if batch_stats.n_rows:
            new_extra_names = get_extra_names(explode_response_records(accepted)).join(
                store.scan(logs.extras), "name", "left_anti"
            )
            loads |= {
                table.name: get_added_records(accepted, changes, table),
                logs.extras: new_extra_names,
            }
        staged.append_loads(loads)

    with store.one_commit() as staged:
        writes = (
            report_validation_errors,
            partial(write_stock_state, staged),
            partial(write_records, staged),
            partial(
                Ledger(staged).advance_to,
                table.name,
                Cursor(batch_stats.last_date, batch_stats.last_seq),
            ),
        )
        run_concurrently(store.spark, operator.call, writes)
    last_date = max(
        filter(None, (cursor.last_date, batch_stats.last_date)), default=None
    )
    return LoadReport(table.name, n_rows=batch_stats.n_rows, last_date=last_date)


def _validate_responses(
    responses: DataFrame, table: Table, strict: Iterable[str]
) -> tuple[DataFrame, Row]:
    """Return the responses with a ``verdict``, materialized for reuse, and the metrics observed during that write."""
    is_accepted = F.col("verdict") == ACCEPTED
    observation = Observation()
    validated = mark_invalid_numeric_extras(
        validate_window(responses, table.date_column), table, strict
    ).observe(
        observation,
        F.max("seq").alias("last_seq"),
        F.min(F.when(is_accepted, F.col("win_start"))).alias("first_date"),
        F.max(F.when(is_accepted, F.col("win_end"))).alias("last_date"),
        F.min("ts_code").alias("first_code"),
        F.max("ts_code").alias("last_code"),
        F.collect_set(hash_bucket_column(table)).alias("buckets"),
        F.count_if(~is_accepted).alias("n_rejected"),
        F.sum(F.array_size("bad_numbers")).alias("n_unreadable"),
        F.sum(F.when(is_accepted, F.col("n_kept")).otherwise(0)).alias("n_rows"),
    )
    return materialize_to_table(validated, "responses"), Row(**observation.get)


def _read_affected_records(
    store: Warehouse, table: Table, validated: DataFrame, batch_stats: Row
) -> tuple[DataFrame, DataFrame]:
    """Return the records that this run's windows may replace, and the latest state of each requested stock.

    A window from the start of history reads all year partitions, so that its stock's records can be recounted.
    """
    logs, year_filter = MirrorLogs.of(table.name), {RANGE_YEAR: []}
    if batch_stats.first_date is not None:
        years = [
            f"{year:04d}"
            for year in range(
                int(batch_stats.first_date[:4]), int(batch_stats.last_date[:4]) + 1
            )
        ]
        year_filter = (
            {RANGE_YEAR: [*years, NO_YEAR]}
            if batch_stats.first_date > HISTORY_START
            else {}
        )

    def scan_partitions(name: str, **partition_filters: Sequence[object]) -> DataFrame:
        return store.scan_folders(name, **partition_filters).where(
            F.col("ts_code").between(batch_stats.first_code, batch_stats.last_code)
        )

    requested_codes = validated.select("ts_code").distinct()
    records, tombstone_rows = (
        scan_partitions(name, bucket=batch_stats.buckets, **year_filter)
        for name in (table.name, logs.tombstones)
    )
    records = apply_tombstones(records, tombstone_rows, table)
    return records.join(requested_codes, "ts_code", "semi"), _get_latest_stock_entries(
        scan_partitions(logs.stocks).join(requested_codes, "ts_code", "semi")
    )


def _get_latest_stock_entries(stock_entries: DataFrame) -> DataFrame:
    return keep_latest(stock_entries, ["ts_code"], "last_seq")


def _write_run_table(
    store: Warehouse, table: Table, load_id: str, name: str, rows: DataFrame
) -> None:
    audit_rows = rows.withColumns(
        {"table_name": F.lit(table.name), "load_id": F.lit(load_id)}
    )
    store.write_partitions(name, audit_rows.select(*table_named(name).columns))


def _compute_stock_state(
    previous_state: DataFrame, validated: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return this run's response and record counts and the updated cursor for each requested stock.

    ``n_stored`` is a running total. A full refresh recounts the stock and discards its old cursor on a count mismatch.
    """
    is_accepted = F.col("verdict") == ACCEPTED
    aggregations = {
        "n_accepted": F.count_if(is_accepted),
        "n_rejected": F.count_if(~is_accepted),
        "n_unreadable": F.count_if(F.col("verdict") == UNREADABLE),
        "starts_over": F.count_if(is_accepted & (F.col("win_start") <= HISTORY_START))
        > 0,
        **{
            name: F.coalesce(F.sum(name), F.lit(0))
            for name in ("n_before", "n_removed", "n_added", "n_stored")
        },
    }
    combined = union_shards(
        [validated.select("ts_code", "verdict", "win_start"), changes, previous_state]
    )
    totals = combined.groupBy("ts_code").agg(
        *(expr.alias(name) for name, expr in aggregations.items()),
        F.max("last_date").alias("last_date"),
    )
    totals = materialize_to_table(totals, "stock-totals")
    valid_cursors = totals.where("n_before = n_stored OR NOT starts_over").select(
        "ts_code", "last_date"
    )
    updated_totals = totals.withColumn(
        "n_stored", F.expr("IF(starts_over, n_before, n_stored) - n_removed + n_added")
    )
    cursors = advance_stock_cursors(valid_cursors, validated.where(is_accepted))
    return updated_totals.drop("last_date").join(cursors, "ts_code", "left")


def read_current_records(store: Warehouse, name: str) -> DataFrame:
    """Read a mirror with tombstones applied, returning only the columns that have been loaded."""
    return apply_tombstones(
        store.scan(name), store.scan(MirrorLogs.of(name).tombstones), table_named(name)
    )


def compact_mirror(store: Warehouse, name: str) -> None:
    """Compact all loads of a mirror into one, dropping superseded records so that reads need no tombstone join."""
    logs = MirrorLogs.of(name)
    compacted_loads = {
        name: read_current_records(store, name),
        logs.tombstones: store.scan(logs.tombstones).limit(0),
        logs.stocks: _get_latest_stock_entries(store.scan(logs.stocks)),
        logs.extras: store.scan(logs.extras),
    }
    with store.one_commit() as staged:
        staged.append_loads(compacted_loads, replacing=True)


def stock_cursors(store: Warehouse, name: str) -> DataFrame:
    """Return each stock's ``last_date`` in a financial table, excluding stocks with missing records or tombstones."""
    actual_counts = read_current_records(store, name).groupBy("ts_code").count()
    cursors = _get_latest_stock_entries(store.scan(MirrorLogs.of(name).stocks)).join(
        actual_counts, "ts_code", "left"
    )
    return cursors.where("coalesce(count, 0) = n_stored").select("ts_code", "last_date")


def plan_next_requests(store: Warehouse, name: str, end: str) -> DataFrame:
    """Return the next window to fetch for each stock in the security master that is not mirrored through ``end``."""
    parse_date_arg(end)
    return get_refresh_windows(store.read("basic"), stock_cursors(store, name), end)


def conform_records(
    responses: DataFrame, table: Table, extras: Sequence[str], reports_folder: str
) -> DataFrame:
    """Return records in the table's declared schema, with ``extras`` as columns and their numbers parsed strictly.

    A response with an unparseable number yields no records, and is reported with the column name and raw value.
    """
    folder = write_report(
        reports_folder,
        {"refused_responses": find_numeric_rejections(responses, table, extras)},
    )
    logger.info("refused %s responses are listed in %s", table.name, folder)
    return conform(parse_records_strict(responses, table, extras), table)
