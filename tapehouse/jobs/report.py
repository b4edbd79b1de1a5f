"""Summary reports for table loads."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tapehouse.session import create_literal_df


class LoadReport(NamedTuple):
    """The result of loading one table. Day counts apply only to dated tables; ``last_date`` is the cursor."""

    table_name: str
    written_days: int = 0
    empty_days: int = 0
    skipped_days: int = 0
    n_rows: int = 0
    last_date: str | None = None


def reports_to_df(spark: SparkSession, reports: Iterable[LoadReport]) -> DataFrame:
    """Convert load reports to a DataFrame with one row per report."""
    count_fields = (
        "written_days bigint, empty_days bigint, skipped_days bigint, n_rows bigint"
    )
    return create_literal_df(
        spark, reports, f"table_name string, {count_fields}, last_date string"
    )
