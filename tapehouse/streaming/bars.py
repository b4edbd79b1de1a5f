"""Stream daily bars or other dated tables into the warehouse, with quality checks on each load of bars or factors."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapehouse.catalog import DAILY_BARS, Load, Table, table_named, tables_named
from tapehouse.catalog.table import to_ddl_schema
from tapehouse.functions.dates import DateRange
from tapehouse.jobs.dated import LINEAGE_COLUMNS, load_arrivals
from tapehouse.jobs.quality import (
    FACTOR_TABLES,
    TARGETS,
    find_bar_violations,
    read_bars_for_factors,
    find_factor_load_violations,
)
from tapehouse.operators.arrivals import union_shards
from tapehouse.operators.quality import PARTITION_KEY, aggregate_findings
from tapehouse.session import create_literal_df
from tapehouse.sources import Frames, Warehouse
from tapehouse.sources.ledger import Ledger
from tapehouse.streaming.landing import Landing

logger = logging.getLogger(__name__)


def build_landing_schema(tables: Sequence[Table]) -> str:
    """Return the schema of a landing directory shared by several tables, where ``feed`` identifies each row's table."""
    columns = {
        name: dtype for table in tables for name, dtype in table.stored_columns.items()
    }
    return to_ddl_schema({"feed": "string", **columns})


def stream_load(
    store: Warehouse,
    landing: Landing,
    names: Sequence[str] = DAILY_BARS,
    *,
    trading_days_only: bool = True,
    check: bool = False,
) -> StreamingQuery:
    """Load the first delivery for each table and date, even if it arrives late or spans several micro-batches.

    With ``check``, every bar or factor partition a batch added to is validated in full, and its findings are
    overwritten in ``load_findings``. Neither findings nor check errors stop the load. Every check writes a row to
    ``load_checks``, with an ``error`` if it could not run, so an unchecked load is not mistaken for a clean one.
    """
    tables = tables_named(names)
    if unsupported_tables := [
        table.name for table in tables if table.load is not Load.DATED
    ]:
        raise ValueError(
            f"only daily and periodic tables can be streamed, not {', '.join(unsupported_tables)}"
        )
    tables_to_check = [name for name in names if check and name in TARGETS]
    if check and not tables_to_check:
        raise ValueError(f"no quality rules for {', '.join(names)}")
    for name in [*names, "load_findings"] if tables_to_check else names:
        store.create(name)

    def load_batch(batch: DataFrame, load_id: str) -> None:
        landed = Frames(
            store.spark,
            {table.name: _select_table_rows(table, batch) for table in tables},
        )
        load_arrivals(store, landed, names, load_id, trading_days_only)
        if tables_to_check:
            check_rows = [
                (
                    load_id,
                    ",".join(tables_to_check),
                    _try_check(store, tables_to_check, load_id),
                )
            ]
            store.write_partitions(
                "load_checks",
                create_literal_df(
                    store.spark, check_rows, table_named("load_checks").schema
                ),
            )

    return landing.start(
        store.spark, build_landing_schema(tables), load_batch, _with_file_metadata
    )


def _with_file_metadata(landed: DataFrame) -> DataFrame:
    return landed.select("*", "_metadata.file_path", "_metadata.row_index").toDF(
        *landed.columns, *LINEAGE_COLUMNS
    )


def _select_table_rows(table: Table, batch: DataFrame) -> DataFrame:
    """Select a table's rows, keeping lineage columns only if needed to tell source duplicates from replayed rows."""
    lineage_cols = [] if "seq" in table.kept or table.drops_repeats else LINEAGE_COLUMNS
    return batch.where(F.col("feed") == table.name).select(
        *table.stored_columns, *lineage_cols
    )


def _try_check(store: Warehouse, names: Sequence[str], load_id: str) -> str | None:
    """Run a load's quality checks. Return the error if they raise, otherwise ``None``."""
    try:
        check_load(store, names, load_id)
    except Exception as error:
        logger.exception("the check of load %s failed; its rows are stored", load_id)
        return repr(error)
    return None


def check_load(store: Warehouse, names: Sequence[str], load_id: str) -> None:
    """Validate the partitions a load wrote. They are looked up in the manifest, so a replay checks the same ones."""
    manifest_df = Ledger(store).finished(*names).where(F.col("load_id") == load_id)
    loaded_tables, days = manifest_df.agg(
        F.collect_set("table_name"), F.collect_set("date")
    ).first()
    if not days:
        return
    date_range = DateRange(min(days), max(days))
    is_loaded_day = F.col("trade_date").isin(days)
    partitions_df = F.broadcast(
        manifest_df.selectExpr("table_name", "date AS trade_date")
    )

    def read_loaded_partitions(tables: Sequence[str]) -> DataFrame:
        return (
            store.stack(tables, date_range)
            .where(is_loaded_day)
            .join(partitions_df, PARTITION_KEY, "left_semi")
        )

    violation_dfs = []
    if bar_tables := [name for name in loaded_tables if name not in FACTOR_TABLES]:
        violation_dfs.append(find_bar_violations(read_loaded_partitions(bar_tables)))
    if factor_tables := [name for name in loaded_tables if name in FACTOR_TABLES]:
        bars_df = read_bars_for_factors(store, factor_tables, date_range).where(
            is_loaded_day
        )
        violation_dfs.append(
            find_factor_load_violations(read_loaded_partitions(factor_tables), bars_df)
        )
    findings_df = aggregate_findings(union_shards(violation_dfs)).withColumn(
        "load_id", F.lit(load_id)
    )
    store.rebuild_partitions("load_findings", findings_df, partitions_df, date_range)
