"""Incrementally aggregate minute bars into daily sums as deliveries arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapehouse.catalog.table import to_ddl_schema, parse_column_types
from tapehouse.jobs.dated import load_arrivals
from tapehouse.operators.conform import cast_columns
from tapehouse.operators.minutes import ACTIVITY_COLUMNS, compute_daily_sums
from tapehouse.session import materialize
from tapehouse.sources import Frames, Warehouse
from tapehouse.streaming.landing import Landing

LANDED_COLUMNS = parse_column_types(
    "req_date feed order_book_id datetime:ts volume:d total_turnover:d num_trades:d fetched_at:ts"
)


def stream_minute_sums(store: Warehouse, landing: Landing) -> StreamingQuery:
    """Aggregate each micro-batch by delivery, instrument and day, keeping the first delivery for each request date.

    Sums are stored by request date and never incremented in place, so replays do not double-count and
    a late-arriving date does not rewrite other dates.
    """

    def aggregate_batch(batch_df: DataFrame, load_id: str) -> None:
        # Keep bars with null keys: a delivery containing only those still counts as the first for its date.
        sums_df = compute_daily_sums(
            cast_columns(batch_df, LANDED_COLUMNS),
            by=["feed", "req_date", "fetched_at"],
            keep_keyless=True,
        )
        # The batch ID prevents identical partial sums from being deduplicated when a delivery spans several batches.
        sums_df = materialize(sums_df.withColumn("batch_id", F.lit(load_id)))
        load_arrivals(
            store,
            Frames(store.spark, {"minute_sums": sums_df}),
            ["minute_sums"],
            load_id,
        )

    return landing.start(store.spark, to_ddl_schema(LANDED_COLUMNS), aggregate_batch)


def get_current_minute_sums(store: Warehouse) -> DataFrame:
    """Return the current totals by feed, instrument and day. A day's bars can span several request dates."""
    return (
        store.read("minute_sums")
        .where("order_book_id IS NOT NULL AND trade_date IS NOT NULL")
        .groupBy("feed", "order_book_id", "trade_date")
        .agg(*[F.sum(name).alias(name) for name in ("n_bars", *ACTIVITY_COLUMNS)])
    )
