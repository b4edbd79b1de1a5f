"""List and inspect data files directly on the executors.

Spark's readers ignore zero-byte files, and either fail on a corrupt file or silently skip it. Audits
need both reported as rows, so these tasks list and open files with Arrow. The task functions are
self-contained, so executors do not need this package installed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.catalog import Table
from tapehouse.session import repartition_across_cores, create_literal_df
from tapehouse.sources import files

_HIDDEN_PREFIXES = (".", "_")
_FOLDER_FIELDS = {"root": pa.string(), "folder": pa.string()}


def list_folders(spark: SparkSession, root: str) -> DataFrame:
    """List the non-hidden directories directly under ``root``, as ``root`` and ``folder``."""

    def list_subdirectories(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["root"].to_pylist():
                filesystem, path = fs.FileSystem.from_uri(uri)
                records = [
                    {"root": uri, "folder": entry.base_name}
                    for entry in filesystem.get_file_info(fs.FileSelector(path))
                    if not entry.is_file
                    and not entry.base_name.startswith(_HIDDEN_PREFIXES)
                ]
                yield pa.RecordBatch.from_pylist(records, pa.schema(_FOLDER_FIELDS))

    roots_df = create_literal_df(
        spark, [(files.to_arrow_uri(spark, root),)], "root string"
    )
    return roots_df.mapInArrow(list_subdirectories, "root string, folder string")


def list_data_files(folders_df: DataFrame) -> DataFrame:
    """Return one row per data file under each ``root`` and ``folder``, with its ``path`` and ``n_bytes``.

    A directory that is missing or has no data files yields one row with nulls. Checksum files, markers and
    staging directories are excluded.
    """

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {**_FOLDER_FIELDS, "path": pa.string(), "n_bytes": pa.int64()}
        )
        for batch in batches:
            for folder in batch.to_pylist():
                filesystem, root = fs.FileSystem.from_uri(folder["root"])
                selector = fs.FileSelector(
                    f"{root}/{folder['folder']}", allow_not_found=True, recursive=True
                )
                records = [
                    {**folder, "path": entry.path, "n_bytes": entry.size}
                    for entry in filesystem.get_file_info(selector)
                    if entry.is_file
                    and not any(
                        part.startswith(_HIDDEN_PREFIXES)
                        for part in entry.path.removeprefix(root).split("/")
                    )
                ]
                yield pa.RecordBatch.from_pylist(records or [folder], schema)

    return repartition_across_cores(folders_df.select("root", "folder")).mapInArrow(
        list_files, "root string, folder string, path string, n_bytes bigint"
    )


def inspect_data_files(files_df: DataFrame, read_pages: bool = True) -> DataFrame:
    """Return each listed file's ``n_rows`` and ``columns``, or the ``error`` raised while reading it.

    With ``read_pages=False`` only footers are read, which is much cheaper but misses corrupt data pages.
    """

    def inspect_file(file: dict) -> dict:
        if file["path"] is None:
            return file
        try:
            with pq.ParquetFile(
                file["path"], filesystem=fs.FileSystem.from_uri(file["root"])[0]
            ) as parquet:
                batches = parquet.iter_batches(use_threads=False)
                n_rows = (
                    sum(batch.num_rows for batch in batches)
                    if read_pages
                    else parquet.metadata.num_rows
                )
                return {**file, "n_rows": n_rows, "columns": parquet.schema_arrow.names}
        except (pa.ArrowException, OSError) as error:
            return {**file, "error": f"{file['path']}: {error}"}

    def inspect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size_fields = {"n_bytes": pa.int64(), "n_rows": pa.int64()}
        schema = pa.schema(
            {
                **_FOLDER_FIELDS,
                **size_fields,
                "columns": pa.list_(pa.string()),
                "error": pa.string(),
            }
        )
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [inspect_file(file) for file in batch.to_pylist()], schema
            )

    return repartition_across_cores(files_df).mapInArrow(
        inspect_batches,
        "root string, folder string, n_bytes bigint, n_rows bigint, columns array<string>, error string",
    )


def compute_folder_stats(
    spark: SparkSession, root: str, folders: Iterable[str]
) -> DataFrame:
    """Compute ``n_rows``, ``n_bytes`` and any read ``error`` per ``folder`` under ``root``, reading only footers."""
    uri = files.to_arrow_uri(spark, root)
    files_df = list_data_files(
        create_literal_df(
            spark, [(uri, folder) for folder in folders], "root string, folder string"
        )
    )
    agg_exprs = (
        "sum(n_rows) AS n_rows",
        "sum(n_bytes) AS n_bytes",
        "min(error) AS error",
    )
    return (
        inspect_data_files(files_df, read_pages=False)
        .groupBy("folder")
        .agg(*map(F.expr, agg_exprs))
    )


def inspect_partitions(
    locations: Mapping[Table, str], expected_df: DataFrame, read_pages: bool = True
) -> DataFrame:
    """Inspect the partition files for each ``table_name`` and ``trade_date`` in ``expected_df``.

    Adds ``has_table``, ``error`` (set if a file is unreadable), ``n_rows`` (null unless files exist
    and all are readable) and ``missing_columns`` (required columns missing from any file).
    """
    spark = expected_df.sparkSession

    def describe_table(table: Table) -> tuple:
        required_columns = [
            name for name in table.required if name not in table.partition_by
        ]
        return (
            table.name,
            files.to_arrow_uri(spark, locations[table]),
            files.exists(spark, locations[table]),
            required_columns,
        )

    schema = "table_name string, root string, has_table boolean, required array<string>"
    metadata_df = F.broadcast(
        create_literal_df(spark, map(describe_table, locations), schema)
    )
    folders_df = expected_df.join(metadata_df, "table_name").withColumn(
        "folder", F.expr("'trade_date=' || trade_date")
    )
    return (
        inspect_data_files(list_data_files(folders_df), read_pages)
        .join(metadata_df, "root")
        .groupBy(
            "table_name",
            F.substring_index("folder", "=", -1).alias("trade_date"),
            "has_table",
        )
        .agg(
            F.expr("min(error) AS error"),
            F.expr("IF(count(error) = 0, sum(n_rows), NULL) AS n_rows"),
            F.expr(
                "sort_array(array_distinct(flatten(collect_set(array_except(required, columns))))) missing_columns"
            ),
        )
    )
