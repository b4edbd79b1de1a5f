"""Raw news archive that stores every fetched story unmodified as gzipped JSON Lines.

Sources edit and retract stories, so fetches are not reproducible. The archive is
append-only, and the news tables can be rebuilt from it alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.functions.dates import ALL_DATES, DateRange, extract_day
from tapehouse.session import create_literal_df
from tapehouse.sources import files
from tapehouse.sources.layout import spread_over_folders

_PARTITION_COLUMNS = ("api", "src", "day")
_ENVELOPE_COLUMNS = ("seq", "run_id", "fetched_at", "win_start", "win_end")
_STORY_COLUMNS = ("pub_time", "title", "content", "channels")
_SCHEMA = """seq bigint, run_id bigint, fetched_at timestamp_ntz, win_start string, win_end string,
    row struct<pub_time: string, title: string, content: string, channels: string>,
    api string, src string, day string"""
_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def archive_raw(fetched: DataFrame, archive_dir: str) -> None:
    """Append fetched stories, partitioned by feed, source and requested day. Empty responses are skipped."""
    records_df = fetched.where("pub_time IS NOT NULL").select(
        *_ENVELOPE_COLUMNS,
        F.struct(*_STORY_COLUMNS).alias("row"),
        "api",
        "src",
        extract_day("win_start").alias("day"),
    )
    writer = spread_over_folders(records_df, _PARTITION_COLUMNS).write.partitionBy(
        *_PARTITION_COLUMNS
    )
    writer.options(**_FORMAT_OPTIONS).json(
        archive_dir, mode="append", compression="gzip"
    )


def read_archive(
    spark: SparkSession, archive_dir: str, date_range: DateRange = ALL_DATES
) -> DataFrame:
    """Read the archived stories for ``date_range``, one row per JSON line."""
    if paths := files.resolve_partition_paths(
        spark,
        archive_dir,
        {"api": "*", "src": "*", "day": files.build_dates_glob(date_range)},
    ):
        records_df = (
            spark.read.schema(_SCHEMA)
            .options(basePath=archive_dir, mode="FAILFAST", **_FORMAT_OPTIONS)
            .json(paths)
        )
    else:
        records_df = create_literal_df(spark, [], _SCHEMA)
    # Partition paths do not distinguish empty strings from nulls, and feed and source are never null.
    return records_df.fillna("", ["api", "src"]).select(
        *_PARTITION_COLUMNS, *_ENVELOPE_COLUMNS, "row.*"
    )
