"""Exceptions that callers may want to handle separately."""

from __future__ import annotations

from collections.abc import Iterable


class TableNotLoaded(FileNotFoundError):
    """Raised when a table required by a read or job has never been loaded or delivered."""

    def __init__(self, table_name: str):
        super().__init__(f"table {table_name} is not available; load it first")
        self.table_name = table_name


class MissingColumns(ValueError):
    """Raised when data is missing columns that its table requires."""

    def __init__(self, table_name: str, columns: Iterable[str]):
        self.columns = list(columns)
        super().__init__(
            f"{table_name} lacks required columns: {', '.join(self.columns)}"
        )
