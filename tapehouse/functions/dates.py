"""Helpers for ``YYYYMMDD`` date strings, the format used in files, arguments and results.

These strings sort chronologically, so filters compare them directly and are pushed down to the Parquet
scan. They are parsed only for date arithmetic. Nothing here depends on the session time zone.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

MARKET_ZONE = "Asia/Shanghai"

# Sentinel for date strings that do not start with a four-digit year.
NO_YEAR = "none"


def parse_date_arg(value: object) -> date:
    """Parse a date argument, raising ``ValueError`` unless it is a valid ``YYYYMMDD`` string."""
    if isinstance(value, str) and re.fullmatch(r"[0-9]{8}", value):
        try:
            return date(int(value[:4]), int(value[4:6]), int(value[6:]))
        except ValueError:
            pass
    raise ValueError(f"invalid date {value!r}: expected YYYYMMDD")


def shift_day(date_str: str, days: int) -> str:
    """Add ``days`` calendar days to ``date_str``."""
    return (parse_date_arg(date_str) + timedelta(days)).isoformat().replace("-", "")


def market_today() -> str:
    """Return today's date in the market time zone."""
    return datetime.now(ZoneInfo(MARKET_ZONE)).strftime("%Y%m%d")


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range; either end may be unbounded."""

    start: str | None = None
    end: str | None = None

    def __post_init__(self) -> None:
        for bound in (self.start, self.end):
            if bound is not None:
                parse_date_arg(bound)
        if self.is_closed and self.start > self.end:
            raise ValueError(f"start date {self.start} is after end date {self.end}")

    @classmethod
    def of(
        cls,
        single_date: str | None = None,
        start: str | None = None,
        end: str | None = None,
    ) -> DateRange:
        """Create a range from either a single date or start and end bounds."""
        if single_date is None:
            return cls(start, end)
        if start is not None or end is not None:
            raise ValueError(
                "a single date cannot be combined with start_date or end_date"
            )
        return cls(single_date, single_date)

    @property
    def is_closed(self) -> bool:
        """Whether both bounds are set."""
        return self.start is not None and self.end is not None

    def covers(self, column: str) -> Column:
        """Return a predicate that checks whether the date in ``column`` is within the range."""
        bounds = ((">=", self.start), ("<=", self.end))
        return F.expr(
            " AND ".join(f"`{column}` {op} '{bound}'" for op, bound in bounds if bound)
            or "true"
        )

    def covers_moment(self, column: str) -> Column:
        """Return a predicate that checks whether the timestamp in ``column`` falls on a date within the range."""
        bounds = ((">=", self.start, "00:00:00"), ("<=", self.end, "23:59:59.999999"))
        predicates = [
            f"`{column}` {op} TIMESTAMP_NTZ '{parse_date_arg(bound)} {time}'"
            for op, bound, time in bounds
            if bound
        ]
        return F.expr(" AND ".join(predicates) or "true")

    def meets_month(self, month: str) -> bool:
        """Return whether the range overlaps a ``YYYYMM`` month."""
        return (self.start or month)[:6] <= month <= (self.end or month)[:6]

    def prefixes(self, parent_prefix: str = "") -> list[str]:
        """Return the minimal set of digit prefixes that covers exactly this range, for use in path globs."""
        lower_bound = self.start or "0" * 8
        upper_bound = self.end or "9" * 8
        prefix_min = parent_prefix.ljust(8, "0")
        prefix_max = parent_prefix.ljust(8, "9")
        if prefix_max < lower_bound or prefix_min > upper_bound:
            return []
        if lower_bound <= prefix_min and prefix_max <= upper_bound:
            return [parent_prefix]
        return [
            prefix
            for digit in "0123456789"
            for prefix in self.prefixes(parent_prefix + digit)
        ]


ALL_DATES = DateRange()


def at_or_before(column: str, cutoff: datetime | None) -> Column:
    """Return a predicate for ``timestamp_ntz`` values at or before ``cutoff``; always true if ``cutoff`` is None."""
    return (
        F.lit(True)
        if cutoff is None
        else F.col(column) <= F.lit(cutoff.isoformat()).cast("timestamp_ntz")
    )


def parse_day(column: Column | str) -> Column:
    """Parse a ``YYYYMMDD`` string as a date, returning null if it is malformed."""
    dash = F.lit("-")
    iso_date = F.overlay(F.overlay(column, dash, 7, 0), dash, 5, 0)
    return F.when(F.regexp_like(column, F.lit(r"^[0-9]{8}\z")), iso_date).try_cast(
        "date"
    )


def format_day(column: Column | str) -> Column:
    """Format a date or ``timestamp_ntz`` column as ``YYYYMMDD``."""
    date_col = F.to_date(column)
    return F.lpad(
        (
            F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)
        ).cast("string"),
        8,
        "0",
    )


def year_of(column: str) -> Column:
    """Extract the leading four-digit year from a possibly malformed date string, falling back to ``NO_YEAR``."""
    return F.when(
        F.col(column).rlike("^[0-9]{4}"), F.substring(column, 1, 4)
    ).otherwise(NO_YEAR)


def years_between(start_column: str, end_column: str) -> Column:
    """Return every value :func:`year_of` can produce for a string that sorts between two columns of valid dates."""
    years = F.sequence(
        *(
            F.substring(column, 1, 4).try_cast("int")
            for column in (start_column, end_column)
        )
    )
    return F.array_append(
        F.transform(years, lambda year: F.lpad(year.cast("string"), 4, "0")), NO_YEAR
    )


def date_sequence(start: Column, end: Column) -> Column:
    """Return the array of dates from ``start`` to ``end``; reversed bounds give null, not a descending sequence."""
    return F.when(start <= end, F.sequence(start, end))


def iso_week(date_col: Column) -> Column:
    """Format a date's ISO week as ``YYYYWW``, using the ISO week-numbering year."""
    return F.format_string(
        "%04d%02d", F.extract(F.lit("YEAROFWEEK"), date_col), F.weekofyear(date_col)
    )


def parse_timestamp_ntz(column: str) -> Column:
    """Parse a ``YYYY-MM-DD HH:MM:SS`` string as ``timestamp_ntz``, returning null for anything else."""
    pattern = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
    return F.when(F.col(column).rlike(pattern), F.col(column)).try_cast("timestamp_ntz")


def extract_day(column: str) -> Column:
    """Extract a leading ``YYYY-MM-DD`` date as ``YYYYMMDD``, returning null if there is none."""
    date_prefix = F.substring(column, 1, 10)
    return F.when(
        date_prefix.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}"),
        F.replace(date_prefix, F.lit("-")),
    )
