"""Track the warehouse's load progress with cursors and manifests.

Jobs record a pending write in the manifest, write the data, mark it as written and advance the cursor last.
Anything the ledger reports as finished is therefore persisted, and after an interruption the ledger identifies
which of the existing files are complete.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.catalog import table_named
from tapehouse.operators.progress import (
    NO_KEY,
    advance_cursors,
    is_finished,
    get_load_status,
    update_manifest,
)
from tapehouse.session import create_literal_df
from tapehouse.sources.warehouse import Warehouse


class Cursor(NamedTuple):
    """A table's high-water mark: the last loaded date and, for tables fed by a log, the last sequence number."""

    last_date: str | None = None
    last_seq: int | None = None

    @property
    def next_load_id(self) -> str:
        """The ID of the load starting at this cursor. A retry reuses the ID and so overwrites its earlier output."""
        return "first" if self.last_seq is None else f"after-{self.last_seq}"


class Ledger:
    """Reads and updates the cursors and manifests stored in a warehouse."""

    def __init__(self, warehouse: Warehouse):
        self._store = warehouse

    def cursor(self, name: str) -> Cursor:
        """Return a table's cursor, or the earliest one if the table has a cursor per key."""
        return self.cursors({name: None})[name]

    def cursors(
        self, keys_by_table: Mapping[str, Sequence[str] | None]
    ) -> dict[str, Cursor]:
        """Return each table's earliest cursor across the given keys, or across all its keys if none are given.

        A key without a cursor counts as never loaded. Only one row is stored per table and key, so all are
        collected at once.
        """
        cursors_by_table = defaultdict(dict)
        for row in self._store.scan("cursors", keys=list(keys_by_table)).collect():
            cursors_by_table[row.table_name][row.key] = Cursor(
                row.last_date, row.last_seq
            )

        def get_earliest_cursor(name: str, keys: Sequence[str] | None) -> Cursor:
            candidates = [
                cursors_by_table[name].get(key, Cursor())
                for key in keys or cursors_by_table[name]
            ]
            return min(
                candidates, key=lambda cursor: cursor.last_date or "", default=Cursor()
            )

        return {
            name: get_earliest_cursor(name, keys)
            for name, keys in keys_by_table.items()
        }

    def advance_to(
        self, name: str, cursor: Cursor, keys: Sequence[str] = (NO_KEY,)
    ) -> None:
        """Advance one table's cursors for the given keys to ``cursor``."""
        rows = [(name, key, *cursor) for key in keys]
        self.advance(
            [name],
            create_literal_df(self._store.spark, rows, table_named("cursors").schema),
        )

    def advance(self, names: Sequence[str], completed_df: DataFrame) -> None:
        """Advance these tables' cursors to the positions in ``completed_df`` (``table_name, key, last_date``)."""
        cursors_df = advance_cursors(
            self._store.scan("cursors", keys=names), completed_df
        )
        self._store.commit_partitions(
            "cursors", cursors_df, [(name,) for name in names]
        )

    def status(self, names: Sequence[str]) -> DataFrame:
        """Return each table's ``last_date``, which is null if the table was never loaded."""
        tables_df = create_literal_df(
            self._store.spark, [(name,) for name in names], "table_name string"
        )
        return get_load_status(tables_df, self._store.scan("cursors", keys=names))

    def manifest(self, *names: str) -> DataFrame:
        """Return the manifest entries for these tables."""
        return self._store.scan("manifest", keys=names)

    def finished(self, *names: str) -> DataFrame:
        """Return the manifest entries for these tables that are finished and need no retry."""
        return self.manifest(*names).where(is_finished())

    def record(self, name: str, entries_df: DataFrame) -> None:
        """Upsert manifest entries: ``date``, ``status``, a ``key`` if the table has one, and any counts."""
        key = F.col("key") if "key" in entries_df.columns else F.lit(NO_KEY)
        updates_df = entries_df.withColumns({"table_name": F.lit(name), "key": key})
        self._store.commit_partitions(
            "manifest", update_manifest(self.manifest(name), updates_df), [(name,)]
        )
