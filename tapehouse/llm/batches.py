"""Helpers for running numpy and Arrow code inside Spark tasks on batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapehouse.llm.frames import unique_column_name, sanitize_text
from tapehouse.session import add_library_to_worker_path

Columns = Mapping[str, Any]

# Intermediate arrays are roughly 20x the size of the input text, so a task processes about this much text at a time.
SLICE_BYTES = 3 << 20

# For operations that need less memory and run once per distinct word: larger slices have fewer distinct words per byte.
LONG_SLICE_BYTES = 9 << 20


def annotate(
    docs: DataFrame,
    annotate_fn: Callable[[pa.Array], Columns],
    schema: str,
    input_col: Column | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns that ``annotate_fn`` computes from whole texts, or from another non-null ``input_col`` of bytes.

    No other column is sent from the JVM to Python.
    """
    add_library_to_worker_path(docs.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def annotate_texts(texts: pa.Array) -> pa.Array:
        batches = [
            pa.RecordBatch.from_pydict(annotate_fn(texts[chunk]), arrow_schema)
            for chunk in text_slices(texts, slice_bytes)
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # Mark the UDF nondeterministic so Spark does not inline it into a downstream filter and evaluate it twice.
    annotate_udf = F.arrow_udf(annotate_texts, spark_schema).asNondeterministic()
    result_col = unique_column_name(docs, "description")
    annotated = docs.withColumn(
        result_col, annotate_udf(sanitize_text() if input_col is None else input_col)
    )
    return annotated.withColumns(
        {name: F.col(result_col)[name] for name in spark_schema.names}
    ).drop(result_col)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` once per partition. It must yield mappings of column name to values."""
    add_library_to_worker_path(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in func(batches)
        )

    return df.mapInArrow(map_partition, spark_schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group as a single table. The caller is responsible for bounding group size."""
    add_library_to_worker_path(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.Table.from_pydict(func(group), arrow_schema), spark_schema
    )


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like :func:`map_groups`, but also pass a possibly empty table of the ``right_df`` rows with the same key."""
    add_library_to_worker_path(left_df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    cogrouped = left_df.groupBy(key).cogroup(right_df.groupBy(key))
    return cogrouped.applyInArrow(
        lambda left, right: pa.Table.from_pydict(func(left, right), arrow_schema),
        spark_schema,
    )


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    """Yield slices of whole texts totalling at most ``slice_bytes``. An oversized text gets its own slice."""
    return bounded_slices(pc.binary_length(texts).to_numpy(), slice_bytes)


def small_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``slice_bytes`` of text in ``column``, or one oversized row."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in text_slices(batch[column], slice_bytes)
    )


def find_group_starts(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of equal integer keys."""
    values = np.stack([table[key].to_numpy() for key in keys])
    return np.flatnonzero(np.r_[True, (values[:, 1:] != values[:, :-1]).any(axis=0)])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], target_rows: int
) -> Iterator[pa.Table]:
    """Combine batches sorted by ``keys`` into tables of about ``target_rows`` rows without splitting any group."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= target_rows:
            table = pa.Table.from_batches(buffered)
            if last_group_start := int(find_group_starts(table, keys)[-1]):
                yield table[:last_group_start]
                buffered = table[last_group_start:].to_batches()
    if any(map(len, buffered)):
        yield pa.Table.from_batches(buffered)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null string or binary values, and their offsets starting at 0."""
    binary_values = values.cast(pa.large_binary())
    _, offset_buffer, data = binary_values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary_values.offset : binary_values.offset + len(binary_values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array whose elements are the raw bytes of ``values`` between consecutive offsets."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def translate_bytes(texts: pa.StringArray, table: bytes) -> pa.StringArray:
    """Apply a byte translation table to non-null texts. The table must leave non-ASCII bytes unchanged."""
    content, offsets = flatten_bytes(texts)
    return to_binary_array(
        np.frombuffer(content.tobytes().translate(table), np.uint8), offsets
    ).cast(pa.string())


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.r_[0, np.cumsum(lengths, dtype=np.int64)]


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
