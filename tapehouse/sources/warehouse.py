"""Parquet warehouse: one directory of partitioned files per table, under a common root."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import copy
from datetime import datetime
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tapehouse.catalog import Load, Table, table_named
from tapehouse.catalog.financial import MirrorLogs
from tapehouse.catalog.table import to_ddl_schema
from tapehouse.functions.dates import ALL_DATES, DateRange, at_or_before
from tapehouse.functions.text import quote_identifier
from tapehouse.operators.arrivals import union_shards
from tapehouse.operators.conform import cast_columns
from tapehouse.operators.financials import apply_tombstones
from tapehouse.operators.news import (
    UNKNOWN_DAY,
    entries_to_items,
    publication_day,
    is_published_between,
)
from tapehouse.operators.progress import is_finished, get_changed_months
from tapehouse.operators.title_index import (
    match_keywords,
    plan_searches,
    get_keyword_trigrams,
)
from tapehouse.session import create_literal_df, run_concurrently, materialize_to_table
from tapehouse.sources import files
from tapehouse.sources.base import Frames, TableSource, filter_by_dates_and_keys
from tapehouse.sources.bucketed import (
    PRICE_TABLES,
    BucketedCopy,
    get_bucketed_copy_name,
)
from tapehouse.sources.commits import LOAD, SLOT, Commit, read_commit, write_commit
from tapehouse.sources.day_index import DayIndex, cross_day_partitions_metric
from tapehouse.sources.inventory import inspect_partitions
from tapehouse.sources.layout import (
    MetricValues,
    Metrics,
    build_partition_globs,
    with_partition_columns,
    write_rows,
)

_EDITION_PREFIX = "edition-"
_COMPLETE_MARKER = "_COMPLETE"


class Warehouse(TableSource):
    """Tables stored under ``root``, on any file system that Spark supports.

    Dated and keyed tables are Hive-partitioned directories. A write stages its files and then overwrites only
    the partitions it has rows for. News and mirror tables are merge-on-read change logs; they, the calendar
    and the ledger are updated through commits (see :mod:`~tapehouse.sources.commits`). A full refresh writes
    a new numbered snapshot (an edition), which becomes visible once complete; older editions are retained.
    Each table must have a single writer at a time.
    """

    knows_empty_dates = True

    def __init__(
        self, spark: SparkSession, root: str, skip_corrupt_files: bool = False
    ):
        super().__init__(spark)
        self.root = str(root).rstrip("/")
        self._skip_corrupt_files = skip_corrupt_files
        self._held_back: dict[str, list[Commit]] | None = None

    @property
    def reports_folder(self) -> str:
        """Default output directory for job reports."""
        return f"{self.root}/reports"

    def tolerant(self) -> Warehouse:
        return Warehouse(self.spark, self.root, skip_corrupt_files=True)

    def location(self, name: str) -> str:
        """Return the directory that holds a table's current data."""
        table_dir = f"{self.root}/{name}"
        if not table_named(name).has_editions:
            return table_dir
        edition_dirs = (
            _get_edition_dir(table_dir, number)
            for number in self._edition_numbers(table_dir)
        )
        complete_dirs = (
            path
            for path in edition_dirs
            if files.exists(self.spark, f"{path}/{_COMPLETE_MARKER}")
        )
        return next(complete_dirs, _get_edition_dir(table_dir, 0))

    def _edition_numbers(self, table_dir: str) -> list[int]:
        edition_dirs = files.matches(self.spark, f"{table_dir}/{_EDITION_PREFIX}*")
        return sorted(
            (int(path.rpartition(_EDITION_PREFIX)[2]) for path in edition_dirs),
            reverse=True,
        )

    def has(self, name: str) -> bool:
        return files.exists(self.spark, self.location(name))

    def _rows(
        self, table: Table, dates: DateRange, keys: Sequence[str] | None
    ) -> DataFrame:
        df = self._open(table, build_partition_globs(table, dates, keys))
        if table.load is Load.MIRROR:
            df = apply_tombstones(
                df, self.scan(MirrorLogs.of(table.name).tombstones, dates, keys), table
            )
        return (
            entries_to_items(df).select(*table.stored_columns)
            if table.name == "news_items"
            else _to_read_schema(df, table)
        )

    def minute_bars(self, name: str, days: DateRange) -> DataFrame:
        if days == ALL_DATES:
            return self.read(name)
        table = self._available(name)
        return _to_read_schema(
            self._read_files(table, self.day_index(name).folders_of(days)), table
        )

    def day_index(self, name: str) -> DayIndex:
        """Return the index used to look up a minute table's partitions by bar date."""
        return DayIndex(
            self.spark, f"{self.root}/_day_index/{name}", self.location(name)
        )

    def news_items(
        self,
        feed: str,
        days: DateRange,
        keyword: str | None = None,
        as_of: datetime | None = None,
    ) -> DataFrame:
        """Read news items. A ``keyword`` is looked up eagerly in the title index to prune days with no match."""
        table = self._available("news_items")
        if keyword:
            matches_df = self._title_matches(feed, days, keyword)
            match_days = matches_df.agg(F.collect_set(publication_day())).first()[0]
            entries_df = self.scan_folders(
                table.name, api=[feed], pub_day=match_days
            ).join(matches_df, "news_id", "semi")
        else:
            entries_df = self._open(
                table,
                {"api": feed, "pub_day": files.build_dates_glob(days, UNKNOWN_DAY)},
            )
        return entries_to_items(
            entries_df.where(
                is_published_between(days) & at_or_before("last_seen_at", as_of)
            )
        )

    def _title_matches(self, feed: str, days: DateRange, keyword: str) -> DataFrame:
        in_scope = (F.col("api") == feed) & is_published_between(days)
        postings_df = self.scan(
            "title_postings", keys=get_keyword_trigrams(keyword)
        ).where(in_scope)
        search_df = plan_searches(
            create_literal_df(self.spark, [(keyword,)], "keyword string"), postings_df
        )
        return materialize_to_table(
            match_keywords(search_df, postings_df), "title-matches"
        )

    def extra_names(self, name: str) -> DataFrame:
        return self.scan(MirrorLogs.of(name).extras)

    def bucketed(self, name: str) -> BucketedCopy:
        """Return the copy of a stock bar or factor table that is bucketed by code."""
        return BucketedCopy(
            self.spark, table_named(name), f"{self.root}/{get_bucketed_copy_name(name)}"
        )

    def months_to_bucket(self) -> list[str]:
        """Return the months whose stock bars or factors have changed since their bucketed copies were written."""
        bucketed_df = self.scan(
            "manifest", keys=list(map(get_bucketed_copy_name, PRICE_TABLES))
        )
        baseline_df = bucketed_df.replace(
            {get_bucketed_copy_name(name): name for name in PRICE_TABLES},
            subset="table_name",
        )
        return get_changed_months(self.scan("manifest", keys=PRICE_TABLES), baseline_df)

    def prices_by_code(self, dates: DateRange) -> TableSource:
        copies = {name: self.bucketed(name) for name in PRICE_TABLES}
        if not all(bucketed.buckets for bucketed in copies.values()) or any(
            map(dates.meets_month, self.months_to_bucket())
        ):
            return self
        return Frames(
            self.spark,
            {name: bucketed.read(dates) for name, bucketed in copies.items()},
        )

    def scan(
        self, name: str, dates: DateRange = ALL_DATES, keys: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a table's raw rows, including marker rows and unmerged log entries; empty if it was never written."""
        table = table_named(name)
        return filter_by_dates_and_keys(
            self._open(table, build_partition_globs(table, dates, keys)),
            table,
            dates,
            keys,
        )

    def scan_folders(
        self, name: str, **partition_values: Collection[object]
    ) -> DataFrame:
        """Like :meth:`scan`, but read only partitions matching one of the literal values given for each column."""
        table = table_named(name)
        globs = {
            col: files.build_names_glob(values)
            for col, values in partition_values.items()
        }
        return (
            self._open(table, globs)
            if all(partition_values.values())
            else self._read_files(table, [])
        )

    def stored_units(self, name: str, dates: DateRange) -> dict[str, tuple[str, ...]]:
        """Return the partition values of a dated table's load units in ``dates``, keyed by table-relative path."""
        table = table_named(name)
        globs = dict.fromkeys(table.load_unit, "*") | build_partition_globs(
            table, dates, None
        )
        path_glob = "/".join(
            [self.location(name), *(f"{col}={value}" for col, value in globs.items())]
        )
        units = (
            path.split("/")[-len(globs) :]
            for path in files.matches(self.spark, path_glob)
        )
        return {
            "/".join(parts): tuple(unquote(part.partition("=")[2]) for part in parts)
            for parts in units
        }

    def scan_hidden(
        self, name: str, dates: DateRange, columns: Mapping[str, str]
    ) -> DataFrame:
        """Read job-internal columns from a table's files. They are null for files that lack them."""
        table = table_named(name)
        schema = to_ddl_schema(columns)
        if not (paths := self._find(table, build_partition_globs(table, dates, None))):
            return create_literal_df(self.spark, [], schema)
        return self._reader(table).schema(schema).parquet(*paths).select(*columns)

    def _find(self, table: Table, globs: Mapping[str, str]) -> list[str]:
        """Return the partition paths that match the glob for each partition column."""
        partition_cols = (
            [LOAD, *table.partition_by] if table.log_of else table.partition_by
        )
        all_globs = {col: globs.get(col, "*") for col in partition_cols}
        return files.resolve_partition_paths(
            self.spark, self.location(table.name), all_globs
        )

    def _reader(self, table: Table) -> DataFrameReader:
        return self.spark.read.options(
            basePath=self.location(table.name),
            ignoreCorruptFiles=self._skip_corrupt_files,
        )

    def _open(self, table: Table, globs: Mapping[str, str]) -> DataFrame:
        if table.log_of:
            return self._open_log(table, globs)
        if table.has_slots:
            return self._open_slots(table, globs)
        return self._read_files(table, self._find(table, globs))

    def _read_files(self, table: Table, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_literal_df(self.spark, [], table.schema)
        reader = self._reader(table)
        if not table.open_schema:
            return (
                reader.schema(table.schema)
                .parquet(*paths)
                .selectExpr(*map(quote_identifier, table.stored_columns))
            )
        # Without an explicit schema, Spark infers the date partition values as numbers.
        date_cols = {
            col: F.lpad(F.col(col).cast("string"), 8, "0") for col in table.partition_by
        }
        return reader.parquet(*paths, mergeSchema=True).withColumns(date_cols)

    def _open_log(self, table: Table, globs: Mapping[str, str]) -> DataFrame:
        """Read committed loads. An open schema may declare hundreds of columns, so only delivered ones are selected."""
        commit = self.last_commit(table.log_of)
        columns = {
            name: table.stored_columns[name] for name in table.required_on_delivery
        }
        columns |= commit.columns.get(table.name, {})
        loads = commit.loads.get(table.name)
        if not (
            paths := loads
            and self._find(table, {LOAD: files.build_names_glob(loads), **globs})
        ):
            return create_literal_df(self.spark, [], to_ddl_schema(columns))
        partition_cols = dict.fromkeys((LOAD, *table.partition_by), "string")
        return (
            self._reader(table)
            .schema(to_ddl_schema(partition_cols | columns))
            .parquet(*paths)
            .selectExpr(*map(quote_identifier, columns))
        )

    def _open_slots(self, table: Table, globs: Mapping[str, str]) -> DataFrame:
        """Read the active slots. Inactive slots are skipped by partition pruning."""
        if not (paths := self._find(table, globs)):
            return self._read_files(table, [])
        owners = [table.name]
        if _is_partitioned_by_table(table):
            path_glob = (
                f"{self.location(table.name)}/table_name={globs.get('table_name', '*')}"
            )
            owners = [
                partition_dir.rpartition("=")[2]
                for partition_dir in files.matches(self.spark, path_glob)
            ]
        active_paths = [
            f"{path}/{slot}"
            for owner in owners
            for path, slot in self.last_commit(owner).slots.items()
        ]
        slots_df = (
            self._reader(table).schema(f"{table.schema}, {SLOT} int").parquet(*paths)
        )
        return slots_df.where(
            _matches_partition_paths(table, [*table.partition_by, SLOT], active_paths)
        ).select(*table.stored_columns)

    def last_commit(self, owner: str) -> Commit:
        """Return the latest committed state of a table and of the tables that share its commits."""
        return read_commit(self.spark, self._commit_record(owner))

    def _commit_record(self, owner: str) -> str:
        return f"{self.root}/_commits/{owner}"

    def present_columns(self, name: str, dates: DateRange = ALL_DATES) -> list[str]:
        table = table_named(name)
        if not (paths := self._find(table, build_partition_globs(table, dates, None))):
            return super().present_columns(name, dates)
        return self._reader(table).parquet(*paths, mergeSchema=True).columns

    def inspect(
        self,
        names: Sequence[str],
        dates: DateRange,
        expected_df: DataFrame,
        scanned_df: DataFrame | None = None,
    ) -> DataFrame:
        """Inspect partitions as the base class does, but directly from the Parquet files.

        With ``scanned_df``, only footers are read. A scan that ignores corrupt files stops at a corrupt page,
        so a scanned row count below the footer count indicates corruption.
        """
        locations = {table_named(name): self.location(name) for name in names}
        inventory_df = inspect_partitions(
            locations, expected_df, read_pages=scanned_df is None
        )
        if scanned_df is None:
            return inventory_df
        n_missing = F.expr("nullif(n_rows - coalesce(n_scanned, 0), 0)")
        error_message = F.concat(
            n_missing, F.lit(" rows lie in or after damaged pages")
        )
        result_cols = {
            "error": F.coalesce("error", error_message),
            "n_rows": F.when(n_missing.isNull(), F.col("n_rows")),
        }
        joined_df = inventory_df.join(
            scanned_df.withColumnRenamed("n_rows", "n_scanned"),
            ["table_name", "trade_date"],
            "left",
        )
        return joined_df.withColumns(result_cols).drop("n_scanned")

    def loaded_dates(self, names: Sequence[str]) -> DataFrame:
        return (
            self.scan("manifest", keys=names)
            .where(is_finished())
            .select("table_name", "date")
        )

    def create(self, name: str) -> None:
        """Create an empty partitioned table if it does not exist."""
        files.ensure_dir(self.spark, self.location(name))

    def write_snapshot(self, name: str, df: DataFrame) -> int:
        """Write a full snapshot and return its row count. Readers see the old edition until the write completes."""
        table = table_named(name)
        table_dir = f"{self.root}/{name}"
        if not table.has_editions:
            raise ValueError(
                f"table {name} is written by partition, not replaced whole"
            )
        edition_dir = _get_edition_dir(
            table_dir, max(self._edition_numbers(table_dir), default=0) + 1
        )
        metric_values = write_rows(
            table, df, edition_dir, "errorifexists", {"n_rows": F.count("*")}
        )
        files.make_marker(self.spark, f"{edition_dir}/{_COMPLETE_MARKER}")
        return metric_values["n_rows"]

    def write_partitions(
        self, name: str, df: DataFrame, metrics: Metrics | None = None
    ) -> MetricValues:
        """Overwrite only the partitions present in ``df`` and return the ``metrics`` of the written rows."""
        return self._write_in_place(table_named(name), df, "overwrite", metrics or {})

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table's partitions."""
        self._write_in_place(table_named(name), df, "append", {})

    def _write_in_place(
        self, table: Table, df: DataFrame, mode: str, metrics: Metrics
    ) -> MetricValues:
        if not table.partition_by or table.has_slots or table.log_of:
            raise ValueError(f"table {table.name} is replaced whole or by commit")
        cross_day_metrics = (
            {"strays": cross_day_partitions_metric()}
            if table.load is Load.MINUTE
            else {}
        )
        metric_values = write_rows(
            table, df, self.location(table.name), mode, {**metrics, **cross_day_metrics}
        )
        if cross_day_metrics:
            self.day_index(table.name).add(metric_values.pop("strays"))
        return metric_values

    def commit_partitions(
        self, name: str, df: DataFrame, partitions: Sequence[tuple]
    ) -> None:
        """Overwrite and commit the ``partitions`` present in ``df``, each given as a tuple of partition values."""
        table = table_named(name)
        owners = {
            _get_partition_path(table, values): (
                values[0] if _is_partitioned_by_table(table) else name
            )
            for values in partitions
        }
        prev_commits = {
            owner: self.last_commit(owner) for owner in set(owners.values())
        }
        slots = {
            path: prev_commits[owner].spare_slot(path) for path, owner in owners.items()
        }
        slot_col = _matches_partition_paths(
            table, table.partition_by, filter(slots.get, slots)
        ).cast("int")
        write_rows(
            table, df.withColumn(SLOT, slot_col), self.location(name), "overwrite"
        )
        for owner in prev_commits:
            self._commit(
                owner,
                Commit({path: slots[path] for path in owners if owners[path] == owner}),
            )

    def load_sizes(self, name: str) -> Mapping[str, int]:
        """Return the row count of each committed load of a log."""
        return self.last_commit(table_named(name).log_of).loads.get(name, {})

    def append_load(self, name: str, df: DataFrame, replacing: bool = False) -> None:
        """Append rows to a log as a new load directory and commit. With ``replacing``, it supersedes earlier loads."""
        self._write_load(name, df, self.load_sizes(name) if replacing else ())

    def merge_loads(self, name: str, load_ids: Collection[str]) -> int:
        """Compact the given loads of a log into one load with the same rows, commit it, and return its row count."""
        if not load_ids or not set(load_ids) <= set(self.load_sizes(name)):
            raise ValueError(f"only committed loads of {name} can be merged")
        return self._write_load(
            name,
            self._open_log(table_named(name), {LOAD: files.build_names_glob(load_ids)}),
            load_ids,
        )

    def _write_load(
        self, name: str, df: DataFrame, replaced_ids: Collection[str]
    ) -> int:
        table = table_named(name)
        prev_commit = self.last_commit(table.log_of)
        load_id = f"{prev_commit.number + 1:06d}-{uuid.uuid4().hex[:8]}"
        load_dir = f"{self.location(name)}/{LOAD}={load_id}"
        output_df = with_partition_columns(df, table)
        loads = {
            prev_id: size
            for prev_id, size in prev_commit.loads.get(name, {}).items()
            if prev_id not in replaced_ids
        }
        if n_rows := write_rows(
            table, output_df, load_dir, "errorifexists", {"n_rows": F.count("*")}
        )["n_rows"]:
            loads[load_id] = n_rows
        columns = (
            {name: {**prev_commit.columns.get(name, {}), **dict(df.dtypes)}}
            if table.open_schema
            else {}
        )
        self._commit(table.log_of, Commit(columns=columns, loads={name: loads}))
        return n_rows

    def append_loads(
        self, loads: Mapping[str, DataFrame], replacing: bool = False
    ) -> None:
        """Run :meth:`append_load` concurrently per log. Logs of the same table require a :meth:`one_commit` view."""
        run_concurrently(
            self.spark,
            lambda name: self.append_load(name, loads[name], replacing),
            loads,
        )

    def note_batch(self, owner: str, batch_id: str) -> None:
        """Record in a commit that a micro-batch has been applied to a table."""
        self._commit(owner, Commit(batch=batch_id))

    @contextmanager
    def one_commit(self) -> Iterator[Warehouse]:
        """Yield a view that defers commits until the block succeeds. Each table commits atomically with its ledger."""
        view = copy(self)
        view._held_back = {}
        yield view
        for owner, changes in view._held_back.items():
            self._commit(owner, reduce(Commit.then, changes))

    def _commit(self, owner: str, change: Commit) -> None:
        if self._held_back is None:
            write_commit(self.spark, self._commit_record(owner), change)
        else:
            self._held_back.setdefault(owner, []).append(change)

    def rebuild_partitions(
        self,
        name: str,
        df: DataFrame,
        partitions_df: DataFrame,
        dates: DateRange,
        metrics: Metrics | None = None,
    ) -> MetricValues:
        """Like :meth:`write_partitions`, but also clear those in ``partitions_df`` and ``dates`` that get no rows.

        Dynamic partition overwrite skips partitions with no new rows, so each existing one is given a
        marker row, which is filtered out on read.
        """
        partition_cols = list(table_named(name).partition_by)
        markers_df = (
            self.scan(name, dates)
            .select(*partition_cols)
            .distinct()
            .join(partitions_df, partition_cols, "left_semi")
        )
        return self.write_partitions(name, union_shards([df, markers_df]), metrics)


def _is_partitioned_by_table(table: Table) -> bool:
    """Return whether the table is partitioned by table name, so each partition shares the named table's commits."""
    return table.key_column == "table_name"


def _get_partition_path(table: Table, partition: tuple) -> str:
    return "/".join(map(str, (table.name, *partition)))


def _matches_partition_paths(
    table: Table, partition_cols: Sequence[str], paths: Iterable[str]
) -> Column:
    """Return a predicate for rows whose path, built from the table name and ``partition_cols``, is in ``paths``."""
    table_paths = [path for path in paths if path.partition("/")[0] == table.name]
    return F.concat_ws("/", F.lit(table.name), *partition_cols).isin(table_paths)


def _get_edition_dir(table_dir: str, number: int) -> str:
    return f"{table_dir}/{_EDITION_PREFIX}{number:06d}"


def _to_read_schema(df: DataFrame, table: Table) -> DataFrame:
    """Drop marker rows and include every declared column, even if it is missing from all files."""
    if table.open_schema:
        df = cast_columns(df, table.stored_columns, keep_others=True)
    return df.where(f"{table.marker_column} IS NOT NULL") if table.marker_column else df
