"""Column expressions for boolean flags, labels and lookups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_to_false(condition: Column | str) -> Column:
    """Convert a condition to a non-nullable boolean, treating a null result as false."""
    return F.coalesce(
        F.expr(condition) if isinstance(condition, str) else condition, F.lit(False)
    )


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, preserving input order."""
    return F.array_compact(
        F.array(*[F.when(condition, label) for label, condition in conditions.items()])
    )


def decode(column: str, mapping: Mapping[object, object]) -> Column:
    """Map each code in a column to its value in ``mapping``, returning null for unmapped codes."""
    code = F.col(column)
    return F.coalesce(*[F.when(code == key, value) for key, value in mapping.items()])
