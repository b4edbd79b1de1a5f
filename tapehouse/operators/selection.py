"""Filtering, sorting, pagination and projection for table reads."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.dates import DateRange
from tapehouse.functions.text import as_list, quote_identifier
from tapehouse.operators.ranking import MAX_ROWS_PER_SORT, rank_large_groups


def validate_columns(
    df: DataFrame, names: str | Iterable[str], label: str = "fields"
) -> list[str]:
    """Return ``names`` as a list, raising ``ValueError`` if any is not a column of ``df``."""
    requested_cols = as_list(names)
    if unknown_cols := [name for name in requested_cols if name not in df.columns]:
        raise ValueError(f"unknown {label}: {', '.join(unknown_cols)}")
    return requested_cols


def select_fields(df: DataFrame, fields: str | Iterable[str] | None) -> DataFrame:
    """Select ``fields`` (a list or comma-separated string) in the given order. ``None`` selects all columns."""
    return (
        df
        if fields is None
        else df.selectExpr(*map(quote_identifier, validate_columns(df, fields)))
    )


def filter_equal(df: DataFrame, /, **filters: object) -> DataFrame:
    """Keep rows whose columns equal the given values. Filters set to ``None`` are ignored."""
    for column in validate_columns(df, filters, "filter columns"):
        if filters[column] is not None:
            df = df.where(df[column] == filters[column])
    return df


def filter_isin(df: DataFrame, column: str, values: object) -> DataFrame:
    """Keep rows whose ``column`` is in a list, comma-separated string or single-column DataFrame.

    ``None`` disables the filter. A DataFrame is applied as a semi join, so it can hold any number of values.
    """
    validate_columns(df, [column], "filter columns")
    if values is None:
        return df
    if isinstance(values, DataFrame):
        return df.join(
            values.toDF("wanted_value"),
            df[column] == F.col("wanted_value"),
            "left_semi",
        )
    return df.where(df[column].isin(as_list(values)))


def filter_dates(
    df: DataFrame,
    column: str,
    on: str | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Keep rows on a single date or within an inclusive, optionally open-ended date range."""
    validate_columns(df, [column], "filter columns")
    return df.where(DateRange.of(on, start, end).covers(column))


def sort_and_paginate(
    df: DataFrame,
    order_by: Sequence[str],
    limit: int | None = None,
    offset: int | None = None,
    max_rows_per_sort: int = MAX_ROWS_PER_SORT,
) -> DataFrame:
    """Sort with nulls last, then apply ``offset`` and ``limit``. A key like ``-name`` sorts descending.

    A page is planned as a per-partition top-k rather than a full sort. Without a limit, the skipped rows are
    removed with ``exceptAll``, because Spark would otherwise move all remaining rows to one task. Pages that end
    beyond ``max_rows_per_sort`` use distributed ranking.
    """
    if min(limit or 0, offset or 0) < 0:
        raise ValueError("limit and offset must not be negative")
    sort_keys = [
        F.desc_nulls_last(key[1:]) if key.startswith("-") else F.asc_nulls_last(key)
        for key in order_by
    ]
    n_skipped = offset or 0
    if n_skipped + (limit or 0) > max_rows_per_sort:
        position = F.col("rank") - n_skipped
        page = rank_large_groups(df, [], sort_keys).where(
            position > 0 if limit is None else position.between(1, limit)
        )
        return page.orderBy("rank").drop("rank")
    if limit is not None:
        return df.orderBy(*sort_keys).offset(n_skipped).limit(limit)
    if offset:
        df = df.exceptAll(df.orderBy(*sort_keys).limit(offset))
    return df.orderBy(*sort_keys)
