"""Rounding and number parsing for market data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The number format used in financial reports: digits with an optional sign, fraction and exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def round_half_even(value: Column, decimal_places: int) -> Column:
    """Scale, round half to even and scale back, all in double precision.

    This matches NumPy and pandas, so prices agree to the cent with research that uses them.
    Spark's ``round`` and ``bround`` use decimal arithmetic and differ on many ties.
    """
    scale = float(10**decimal_places)
    return F.rint(value * scale) / scale


def parse_strict_double(text: Column) -> Column:
    """Parse a strictly numeric string as a double, or return null. A plain cast would also accept 'NaN' or '1d'."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
