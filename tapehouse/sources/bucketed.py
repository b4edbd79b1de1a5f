"""Copies of dated tables, bucketed and sorted by code so that per-code joins and windows avoid a shuffle.

Spark only reads bucketing metadata from a catalog. Each session registers the copies as external tables, so
the in-memory catalog is enough and no metastore is needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha1

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.catalog import Table
from tapehouse.catalog.table import to_ddl_schema
from tapehouse.functions.dates import DateRange
from tapehouse.sources import files

PRICE_TABLES = ("daily_kline", "adj_factor")


def get_bucketed_copy_name(name: str) -> str:
    """Return the name of a table's bucketed copy, as used in paths and in the manifest."""
    return f"{name}_by_code"


@dataclass(frozen=True)
class BucketedCopy:
    """Bucketed copy of a ``table`` with one row per code and date, stored in ``folder`` and partitioned by month."""

    spark: SparkSession
    table: Table
    folder: str

    @property
    def buckets(self) -> int | None:
        """The number of buckets, fixed by the first write, or None if nothing has been written."""
        path = f"{self.folder}/_BUCKETS"
        return (
            int(text)
            if files.exists(self.spark, path)
            and (text := files.read_text(self.spark, path))
            else None
        )

    def write_months(self, df: DataFrame, num_buckets: int) -> None:
        """Overwrite the month partitions present in ``df``, writing one file per bucket in each."""
        if self.buckets is None:
            files.write_text(self.spark, f"{self.folder}/_BUCKETS", str(num_buckets))
        output_df = df.select(
            *self.table.columns, F.substring("trade_date", 1, 6).alias("month")
        )
        output_df.repartition(self.buckets, "ts_code").write.insertInto(
            self._declared(), overwrite=True
        )

    def read(self, dates: DateRange) -> DataFrame:
        """Read a date range. Filtering the result by code benefits from bucket pruning."""
        month_filter = F.col("month").between(
            (dates.start or "0")[:6], (dates.end or "999999")[:6]
        )
        return (
            self.spark.table(self._declared())
            .where(month_filter & dates.covers("trade_date"))
            .drop("month")
        )

    def _declared(self) -> str:
        """Register the copy in the session catalog, recover partitions written by any session, and return its name."""
        location = files.qualify_path(self.spark, self.folder)
        name = f"{get_bucketed_copy_name(self.table.name)}_{sha1(location.encode()).hexdigest()[:16]}"
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {name} ({to_ddl_schema(self.table.columns)}, month string) USING parquet
            OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (month)
            CLUSTERED BY (ts_code) SORTED BY (ts_code, trade_date) INTO {self.buckets} BUCKETS LOCATION {{folder}}""",
            folder=files.matches(self.spark, self.folder)[0],
        )
        self.spark.catalog.recoverPartitions(name)
        return name
