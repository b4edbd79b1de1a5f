"""Detect implausible daily adjusted returns incrementally, without reading historical data."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tapehouse.catalog import table_named
from tapehouse.catalog.table import to_ddl_schema, parse_column_types
from tapehouse.functions.logic import decode
from tapehouse.jobs.quality import FACTOR_TABLES, TARGETS
from tapehouse.operators.adjust import WIDE_LIMIT_SUFFIX
from tapehouse.session import add_library_to_worker_path
from tapehouse.sources import Warehouse
from tapehouse.streaming.landing import Landing

LANDED_COLUMNS = parse_column_types(
    "seq:l feed ts_code trade_date close:d adj_factor:d"
)

_SERIES_KEYS = ["table_name", "ts_code"]
_STATE_SCHEMA = "trade_date string, adj_close double"


def stream_return_jumps(store: Warehouse, landing: Landing) -> StreamingQuery:
    """Write each micro-batch's jumps to ``return_jumps``. Bars and factors must arrive as complete dates, in order.

    Spark's state store holds each code's last date and adjusted close. A batch updates only the state of its own
    codes. State is versioned with the checkpoint, so a replay emits the same jumps and overwrites its own output.
    Dates on or before the last date in state are ignored.
    """
    landing.require_whole_drops("return jumps")

    def write_jumps(jumps_df: DataFrame, load_id: str) -> None:
        store.write_partitions(
            "return_jumps", jumps_df.withColumn("load_id", F.lit(load_id))
        )

    return landing.start(
        store.spark, to_ddl_schema(LANDED_COLUMNS), write_jumps, track_jumps
    )


def track_jumps(landed: DataFrame) -> DataFrame:
    """Detect return jumps in a stream of bars and factors. Each chunk is deduplicated before the shuffle."""
    add_library_to_worker_path(landed.sparkSession)
    factor_table_by_feed = {
        feed: name for name in FACTOR_TABLES for feed in (name, TARGETS[name].bars)
    }
    is_factor = F.col("feed").isin(*FACTOR_TABLES)
    values_df = landed.where(
        F.col("feed").isin(*factor_table_by_feed)
        & ~F.col("ts_code").endswith(WIDE_LIMIT_SUFFIX)
    ).select(
        decode("feed", factor_table_by_feed).alias("table_name"),
        *("ts_code", "trade_date", "seq"),
        is_factor.alias("is_factor"),
        F.when(is_factor, F.col("adj_factor")).otherwise(F.col("close")).alias("value"),
    )
    grouped = values_df.mapInPandas(
        lambda chunks: map(_deduplicate_arrivals, chunks), values_df.schema
    ).groupBy(*_SERIES_KEYS)
    output_schema = to_ddl_schema(table_named("return_jumps").columns)
    return grouped.applyInPandasWithState(
        _detect_series_jumps,
        output_schema,
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )


def read_last_close_state(spark: SparkSession, landing: Landing) -> DataFrame:
    """Read each code's last ``trade_date`` and ``adj_close`` from the state store in the stream's checkpoint."""
    return (
        spark.read.format("statestore")
        .load(landing.checkpoint)
        .select("key.*", "value.groupState.*")
    )


def _deduplicate_arrivals(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.sort_values("seq").drop_duplicates(
        [*_SERIES_KEYS, "trade_date", "is_factor"]
    )


def _detect_series_jumps(
    series: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Yield one code's jumps in a micro-batch. At most one chunk plus two rows per date are held in memory."""
    rows = next(chunks)
    for chunk in chunks:
        rows = _deduplicate_arrivals(pd.concat([rows, chunk]))
    last_date, last_close = state.get if state.exists else ("", np.nan)
    dates, closes = _compute_adjusted_closes(rows)
    is_valid = (closes > 0) & (dates > last_date)
    dates = np.append(last_date, dates[is_valid])
    closes = np.append(last_close, closes[is_valid])
    if is_valid.any():
        state.update((str(dates[-1]), float(closes[-1])))

    returns = closes[1:] / closes[:-1] - 1
    if len(
        jump_idx := np.flatnonzero(np.abs(returns) > TARGETS[series[0]].return_limit)
    ):
        values = (
            *series,
            dates[jump_idx + 1],
            dates[jump_idx],
            closes[jump_idx + 1],
            closes[jump_idx],
            returns[jump_idx],
        )
        yield pd.DataFrame(
            dict(zip(table_named("return_jumps").columns, values, strict=True))
        )


def _compute_adjusted_closes(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted dates that have both a bar and a factor, and their adjusted closes.

    Each adjusted close is the product of the first close and the first factor to arrive for that date.
    """
    arrival_order = np.argsort(rows["seq"].to_numpy())
    dates, is_factor, values = (
        rows[name].to_numpy()[arrival_order]
        for name in ("trade_date", "is_factor", "value")
    )
    common_dates, bar_idx, factor_idx = np.intersect1d(
        dates[~is_factor], dates[is_factor], return_indices=True
    )
    return common_dates, values[~is_factor][bar_idx] * values[is_factor][factor_idx]
