"""Spark session helpers: shared scratch space, lineage truncation and concurrent jobs."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import CancelledError, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from threading import Event
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

_FAILURE_EVENT: ContextVar[Event | None] = ContextVar("shared_failure", default=None)

_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# In local mode, fixed overhead dominates: excess tasks, directory access and listing, repeated codegen and plan descriptions.
_LOCAL_SPARK_CONF = {
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession.

    If ``master`` is omitted, the launcher's setting applies. Passing a local master also applies local-mode tuning.
    """
    builder = SparkSession.builder.appName("tapehouse").config(map=_SPARK_CONF)
    if master is not None:
        builder = builder.master(master).config(
            map=_LOCAL_SPARK_CONF if master.startswith("local") else {}
        )
    return builder.config(map=extra_conf or {}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may fall back on a temporary folder: on a cluster that folder would
    exist on one machine alone.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tapehouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/tapehouse-{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that the result survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new Parquet table in the shared directory and read it back.

    The table survives executor loss. Unlike a checkpoint, it is compressed, supports column pruning and
    has accurate size statistics, so a join broadcasts it only if it is small.
    """
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add this library to the Python workers' ``PYTHONPATH`` so that a source checkout runs without installation."""
    worker_env = spark.sparkContext.environment
    paths = [
        *worker_env.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[1]),
    ]
    worker_env["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition a small but compute-intensive DataFrame that size-based partitioning would under-parallelize."""
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(num_partitions, *df.columns)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so that the plan needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run ``job`` on independent items in up to ``max_workers`` threads, so small tables do not leave the cluster idle.

    After a failure, no new jobs start. The error is re-raised once the running jobs finish.
    """
    failure_event = _FAILURE_EVENT.get() or Event()

    def run_job(item: Item) -> Result:
        if failure_event.is_set():
            raise CancelledError
        try:
            return job(item)
        except Exception:
            failure_event.set()
            raise

    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(run_job), item
            )
            for item in items
        ]
    if errors := [error for future in futures if (error := future.exception())]:
        raise min(errors, key=lambda error: isinstance(error, CancelledError))
    return [future.result() for future in futures]


@contextmanager
def fail_fast_scope() -> Iterator[None]:
    """Stop all :func:`run_concurrently` calls in this scope, including nested ones, when any of them fails."""
    token = _FAILURE_EVENT.set(Event())
    try:
        yield
    finally:
        _FAILURE_EVENT.reset(token)


def abort_if_sibling_failed() -> None:
    """Raise ``CancelledError`` if another job in the same fail-fast scope has failed. Jobs call this before writing."""
    failure_event = _FAILURE_EVENT.get()
    if failure_event is not None and failure_event.is_set():
        raise CancelledError
