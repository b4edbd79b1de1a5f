"""Index mapping each trade date to the partitions that contain its minute bars.

Minute bars are partitioned by request date first, and some have a different trade date. Without an index, finding
one day's bars requires listing every request date partition.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tapehouse.functions.dates import ALL_DATES, DateRange
from tapehouse.sources import files

_COMPLETE_MARKER = "_COMPLETE"


def cross_day_partitions_metric() -> Column:
    """Build a metric that collects the distinct ``(trade_date, req_date)`` pairs whose dates differ.

    The size of the result is bounded by the calendar.
    """
    return F.collect_set(
        F.when(
            F.col("trade_date") != F.col("req_date"), F.array("trade_date", "req_date")
        )
    )


@dataclass(frozen=True)
class DayIndex:
    """Partition index, stored in ``folder``, for the minute table in ``table_folder``.

    Each entry is an empty marker file ``<trade_date>/<req_date>``, so adding one is idempotent and lookups run no
    Spark job. Partitions whose two dates match need no entry.
    """

    spark: SparkSession
    folder: str
    table_folder: str

    def folders_of(self, days: DateRange) -> list[str]:
        """Return the partition paths for these trade dates. Searches the whole table if the index is incomplete."""
        pattern = files.build_dates_glob(days)
        if not self._is_complete():
            return files.matches(self.spark, self._bars(pattern, "*"))
        req_dates = [
            path.rpartition("=")[2]
            for path in files.matches(
                self.spark, f"{self.table_folder}/req_date={pattern}"
            )
        ]
        cross_day_partitions = [
            path.split("/")[-2:]
            for path in files.matches(self.spark, f"{self.folder}/{pattern}/*")
        ]
        candidate_paths = (
            self._bars(trade_date, req_date)
            for trade_date, req_date in [
                *zip(req_dates, req_dates, strict=True),
                *cross_day_partitions,
            ]
        )
        return [path for path in candidate_paths if files.exists(self.spark, path)]

    def add(self, cross_day_partitions: Iterable[tuple[str, str]]) -> None:
        """Index the partitions reported by :func:`cross_day_partitions_metric` during a write.

        The first call also backfills all existing partitions.
        """
        self._enter(cross_day_partitions)
        if not self._is_complete():
            self.add_stored(ALL_DATES)
            files.make_marker(self.spark, f"{self.folder}/{_COMPLETE_MARKER}")

    def add_stored(self, req_dates: DateRange) -> None:
        """List and index the existing partitions for these request dates, e.g. after an interrupted write."""
        paths = files.matches(
            self.spark, self._bars("[0-9]*", files.build_dates_glob(req_dates))
        )
        self._enter(
            [segment.partition("=")[2] for segment in path.split("/")[:-3:-1]]
            for path in paths
        )

    def _enter(self, date_pairs: Iterable[tuple[str, str]]) -> None:
        for trade_date, req_date in date_pairs:
            if trade_date != req_date:
                files.make_marker(self.spark, f"{self.folder}/{trade_date}/{req_date}")

    def _is_complete(self) -> bool:
        return files.exists(self.spark, f"{self.folder}/{_COMPLETE_MARKER}")

    def _bars(self, trade_date: str, req_date: str) -> str:
        return f"{self.table_folder}/req_date={req_date}/trade_date={trade_date}"
