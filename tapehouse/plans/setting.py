"""Date ranges and data sources shared by the plans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tapehouse.api import MarketData
from tapehouse.catalog import MINUTE_BARS, table_named
from tapehouse.functions.dates import DateRange
from tapehouse.jobs.sync import sync
from tapehouse.session import new_scratch_path
from tapehouse.sources import AsLoaded, Deliveries, Warehouse

FIRST_DATE = "20240801"
FIRST_MINUTE_DATE = "20241202"
RUN_DATE = "20250228"
PERIOD = DateRange(FIRST_DATE, RUN_DATE)
FULL_PERIOD = {"start_date": FIRST_DATE, "end_date": RUN_DATE}
FOURTH_QUARTER = {"start_date": "20241001", "end_date": "20241231"}

# Load the full history of index weights because an old snapshot can still be in effect.
_TABLE_START_DATES = dict.fromkeys(MINUTE_BARS, FIRST_MINUTE_DATE) | {
    "index_weight": table_named("index_weight").first_date
}


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the session's shared directory."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def create_loaded_warehouse(
    spark: SparkSession, folder: str, selection: str | Sequence[str]
) -> Warehouse:
    """Create a warehouse and load the selected tables for the plan period."""
    warehouse = create_warehouse(spark)
    sync(
        warehouse,
        Deliveries(spark, folder),
        selection,
        FIRST_DATE,
        today=RUN_DATE,
        table_starts=_TABLE_START_DATES,
    )
    return warehouse


def get_deduplicated_source(spark: SparkSession, folder: str) -> AsLoaded:
    """Return a source that deduplicates the deliveries in ``folder`` using the same rules as a load."""
    return AsLoaded(Deliveries(spark, folder))


def create_market_data(spark: SparkSession, folder: str) -> MarketData:
    """Create a read API backed directly by the deduplicated deliveries in ``folder``."""
    return MarketData(get_deduplicated_source(spark, folder))


def rename_table_name_to_feed(df: DataFrame) -> DataFrame:
    """Rename the ``table_name`` column of unioned tables to ``feed`` to match the delivery schema."""
    return df.withColumnRenamed("table_name", "feed")
