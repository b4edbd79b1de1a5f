"""Conform incoming rows to their table's declared schema."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame

from tapehouse.catalog import Table
from tapehouse.errors import MissingColumns
from tapehouse.functions.text import quote_identifier


def require_columns(
    available: Collection[str], table_name: str, required: Iterable[str]
) -> None:
    """Raise ``MissingColumns`` listing every ``required`` column that is not in ``available``, if any."""
    if missing := [name for name in required if name not in available]:
        raise MissingColumns(table_name, missing)


def conform(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's declared columns and cast them to their declared types.

    Missing required columns raise an error, and missing optional columns become typed nulls.
    Undeclared columns are dropped unless the table has an open schema.
    """
    require_columns(df.columns, table.name, table.required_on_delivery)
    return cast_columns(df, table.stored_columns, keep_others=table.open_schema)


def cast_columns(
    df: DataFrame, columns: Mapping[str, str], keep_others: bool = False
) -> DataFrame:
    """Select ``columns`` cast to the given types, followed by the remaining columns if ``keep_others`` is set.

    NaN becomes null, since Spark orders NaN above every number and would let it pass ``> 0``.
    Native dates become ``YYYYMMDD`` strings, and '1' and '0' become booleans.
    """
    source_types = dict(df.dtypes)
    target_types = dict(columns)
    if keep_others:
        target_types |= {
            name: dtype for name, dtype in source_types.items() if name not in columns
        }
    return df.selectExpr(
        *[
            f"{_build_cast_expr(quote_identifier(name), source_types.get(name), dtype)} AS {quote_identifier(name)}"
            for name, dtype in target_types.items()
        ]
    )


def _build_cast_expr(column: str, source_type: str | None, target_type: str) -> str:
    if source_type is None:
        return f"CAST(NULL AS {target_type})"
    if target_type == "double":
        return f"nanvl(CAST({column} AS double), CAST(NULL AS double))"
    if source_type == target_type:
        return column
    if target_type == "boolean":
        return (
            f"CASE CAST({column} AS string) WHEN '1' THEN true WHEN '0' THEN false END"
        )
    if target_type == "string" and source_type in (
        "date",
        "timestamp",
        "timestamp_ntz",
    ):
        return f"date_format(CAST({column} AS date), 'yyyyMMdd')"
    return f"CAST({column} AS {target_type})"
