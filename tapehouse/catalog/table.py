"""What the warehouse knows about a table: columns, layout and the way it is loaded."""

from __future__ import annotations

from dataclasses import dataclass, field
from enum import Enum

_TYPE_SUFFIXES = {
    "": "string",
    "d": "double",
    "l": "bigint",
    "b": "boolean",
    "ts": "timestamp_ntz",
}


def parse_column_types(names: str) -> dict[str, str]:
    """Column names with their types: text, unless marked ``:d``, ``:l``, ``:b`` or ``:ts``."""
    parts = (word.partition(":") for word in names.split())
    return {name: _TYPE_SUFFIXES[suffix] for name, _, suffix in parts}


def to_ddl_schema(columns: dict[str, str]) -> str:
    """Column names and types as a DDL string."""
    return ", ".join(f"`{name}` {kind}" for name, kind in columns.items())


class Load(Enum):
    """How deliveries become a stored table."""

    CALENDAR = "upserted by exchange and day"
    SNAPSHOT = "replaced whole"
    PULL = "replaced whole by the latest pull made on a trading day"
    DATED = "written once per date"
    MINUTE = "written once per date, for active instruments"
    MIRROR = "date windows replaced per stock"
    DERIVED = "written by a job of the warehouse itself"


class Period(Enum):
    """The dates on which a dated table is due."""

    TRADING_DAY = "every trading day"
    WEEK_END = "the last trading day of each week"
    MONTH_END = "the last trading day of each month"
    NATURAL_DAY = "every day"
    ISO_WEEK = "the Monday of each week"
    AS_DELIVERED = "whatever dates arrive"

    @property
    def needs_calendar(self) -> bool:
        """Whether the due dates depend on the trading calendar."""
        return self in (Period.TRADING_DAY, Period.WEEK_END, Period.MONTH_END)


@dataclass(frozen=True, eq=False)
class Table:
    """The description of one table.

    Attributes:
        columns: Names and types in output order.
        optional: Declared columns that a delivery may lack; they are then null.
        kept: Columns that are stored too, but served only when asked for by name.
        order: Default sort keys; a leading ``-`` means descending.
        date_column: The day by which the table is loaded and scanned.
        key_column: The key by which a scan can be narrowed to some folders.
        code_column: The instrument, by which rows are sorted inside files.
        partition_by: The folder levels.
        buckets: If set, keys share this many folders by hash.
        accepts: A condition on the delivered rows that belong in the table.
        records_empty_dates: Whether a due date without rows counts as loaded.
        drops_repeats: Whether fully equal rows of a delivery collapse to one.
        unique_by: Columns of which only the last arrival is kept.
        open_schema: Whether columns beyond the declared ones are stored and served.
        has_editions: Whether the table can be replaced whole.
        has_slots: Whether partitions are rewritten in place, and so must change by commit, all or nothing.
        log_of: If set, the table only gains loads, each of which counts from a commit of the named table.
        is_small: Whether the calendar and the catalog bound its size, so that one task can write it.
        counts_codes: Whether the manifest records each date's distinct instruments, at the cost of a shuffle.
        marker_column: Rows in which this is null only mark a key as present but empty.
    """

    name: str
    group: str
    load: Load
    columns: dict[str, str]
    order: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    kept: dict[str, str] = field(default_factory=dict)
    date_column: str | None = None
    key_column: str | None = None
    code_column: str | None = None
    partition_by: tuple[str, ...] = ()
    buckets: int | None = None
    period: Period | None = None
    first_date: str | None = None
    accepts: str | None = None
    records_empty_dates: bool = False
    drops_repeats: bool = False
    unique_by: tuple[str, ...] = ()
    open_schema: bool = False
    has_editions: bool = False
    has_slots: bool = False
    log_of: str | None = None
    is_small: bool = False
    counts_codes: bool = False
    marker_column: str | None = None

    @property
    def required(self) -> list[str]:
        """The declared columns that every delivery and every stored file must have."""
        return [name for name in self.columns if name not in self.optional]

    @property
    def required_on_delivery(self) -> list[str]:
        """The required columns, and those by which a load tells deliveries apart."""
        return [name for name in self.stored_columns if name not in self.optional]

    @property
    def stored_columns(self) -> dict[str, str]:
        """Declared and kept columns with their types."""
        return self.columns | self.kept

    @property
    def schema(self) -> str:
        """The stored columns as a DDL string."""
        return to_ddl_schema(self.stored_columns)

    @property
    def takes_every_row(self) -> bool:
        """Whether a chosen delivery is stored just as it came."""
        return not (self.accepts or self.drops_repeats)

    @property
    def load_unit(self) -> list[str]:
        """The columns that identify what is written once: the date, or a key and the date."""
        return [name for name in (self.key_column, self.date_column) if name]
