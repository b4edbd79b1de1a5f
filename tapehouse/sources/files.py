"""Hadoop FileSystem utilities that work with any storage Spark supports. None of them delete files."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tapehouse.functions.dates import DateRange

# Hadoop collapses repeated slashes, so this separator cannot occur in a path.
_SEPARATOR = "\n////"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob. They are fetched as one string to avoid a Py4J call per path."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, pattern)
    if not (statuses := filesystem.globStatus(hadoop_path)):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString(_SEPARATOR)
        .split(_SEPARATOR)
    )


def resolve_partition_paths(
    spark: SparkSession, folder: str, patterns: Mapping[str, str]
) -> list[str]:
    """Return the paths to read given a glob per partition column, or an empty list if no partition matches.

    Spark lists every file under a path before partition pruning, so reads of a few dates start from these paths.
    """
    segments = [f"{column}={pattern}" for column, pattern in patterns.items()]
    depth = max(
        (level for level, pattern in enumerate(patterns.values(), 1) if pattern != "*"),
        default=0,
    )
    if depth:
        return matches(spark, "/".join([folder, *segments[:depth]]))
    return [folder] if matches(spark, "/".join([folder, *segments[:1]])) else []


def ensure_dir(spark: SparkSession, folder: str) -> None:
    """Create a directory if it does not exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, folder)
    filesystem.mkdirs(hadoop_path)


def make_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    filesystem.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing content."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(filesystem.create(hadoop_path, True)) as stream:
        stream.write(bytearray(text.encode()))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file. Returns an empty string on the checksum or EOF errors caused by an interrupted write."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    try:
        with closing(filesystem.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode(errors="replace")
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() in (
            "ChecksumException",
            "EOFException",
        ):
            return ""
        raise


def publish_atomically(spark: SparkSession, staged: str, path: str) -> None:
    """Rename a staged file or directory to its final path so that it appears atomically."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, staged)
    if not filesystem.rename(hadoop_path, _get_filesystem_and_path(spark, path)[1]):
        raise OSError(f"could not rename {staged} to {path}")


def set_modification_time(spark: SparkSession, path: str, millisecond: int) -> None:
    """Set a newly written file's modification time, which a streaming file source uses to order its backlog."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    filesystem.setTimes(hadoop_path, millisecond, -1)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a URI that Arrow file systems accept."""
    return re.sub(r"^s3[an]:", "s3:", qualify_path(spark, path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, which resolves the same way on every node."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def build_names_glob(names: Iterable[object]) -> str:
    """Build a glob matching these names. Falls back to ``*`` if there are none or any has special characters."""
    alternatives = sorted({str(name) for name in names})
    if not alternatives or not all(
        re.fullmatch(r"[A-Za-z0-9_.*-]+", alternative) for alternative in alternatives
    ):
        return "*"
    return (
        alternatives[0]
        if len(alternatives) == 1
        else "{" + ",".join(alternatives) + "}"
    )


def build_dates_glob(dates: DateRange, *extra_dates: str) -> str:
    """Build a glob matching exactly the ``YYYYMMDD`` dates in a range, plus any ``extra_dates``."""
    return build_names_glob(
        [*(f"{prefix}*"[:8] for prefix in dates.prefixes()), *extra_dates]
    )
