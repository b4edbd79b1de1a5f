"""String helpers for request arguments and news feeds."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders that the news feeds use for missing values.
BLANK_TEXTS = ("", "None")


def as_list(values: object) -> list:
    """Convert a comma-separated string (trimmed, blanks dropped), an iterable or a scalar to a list."""
    if isinstance(values, str):
        return list(filter(None, map(str.strip, values.split(","))))
    return list(values) if isinstance(values, Iterable) else [values]


def quote_identifier(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def blank_to_null(column: str) -> Column:
    """Replace the feeds' missing-value placeholders with null."""
    text = F.col(column)
    return F.when(~text.isin(*BLANK_TEXTS), text)


def contains_ignoring_case(column: str, keyword: str) -> Column:
    """Match the keyword as a case-insensitive literal substring. Character width and accents are not normalized."""
    escaped_keyword = "".join(f"\\x{{{ord(character):x}}}" for character in keyword)
    return F.regexp_like(column, F.lit(f"(?iu){escaped_keyword}"))
