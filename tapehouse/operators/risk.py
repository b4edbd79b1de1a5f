"""A statistical risk model based on principal component analysis (PCA) of daily stock returns.

The returns matrix has one row per stock and one column per day. It is decomposed through its day-by-day Gram matrix,
whose size is bounded by the calendar. This avoids pairwise stock joins and collecting per-stock data to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.operators.arrivals import keep_first_arrivals
from tapehouse.session import create_literal_df, materialize_to_table

_STOCKS_PER_BATCH = 1024
_WEIGHTS_SCHEMA = "trade_date string, weights array<double>"


def risk_model(bars: DataFrame, n_factors: int = 5, min_days: int = 60) -> DataFrame:
    """Compute each stock's ``loading_1`` to ``loading_<n_factors>``, ``total_var`` and residual ``specific_var``.

    The covariance of two stocks is the dot product of their loadings. Only stocks with at least ``min_days`` returns
    are included. Returns are demeaned per stock, and missing days count as 0. Each factor's sign is chosen so that its
    loadings have a non-negative sum, and factors beyond the matrix rank are 0. Results are rounded to six decimals.
    """
    window = Window.partitionBy("ts_code")
    return_stats = {
        "n_days": F.count("*").over(window),
        "move": F.col("pct_chg") - F.avg("pct_chg").over(window),
    }
    returns = (
        keep_first_arrivals(bars, "pct_chg")
        .where("pct_chg IS NOT NULL")
        .withColumns(return_stats)
    )
    demeaned = materialize_to_table(
        returns.where(F.col("n_days") >= min_days).drop("pct_chg"), "moves"
    )
    days = sorted(demeaned.agg(F.collect_set("trade_date")).first()[0])

    loading_cols = [f"loading_{i}" for i in range(1, n_factors + 1)]
    dof = max(len(days) - 1, 1)
    weights = _compute_factor_weights(
        *_compute_gram_matrix_and_sums(demeaned, days), n_factors
    ) / np.sqrt(dof)
    weights_df = create_literal_df(
        bars.sparkSession, zip(days, weights, strict=True), _WEIGHTS_SCHEMA
    )
    loadings = (
        F.expr(f"sum(move * weights[{i}]) AS {name}")
        for i, name in enumerate(loading_cols)
    )
    model = (
        demeaned.join(F.broadcast(weights_df), "trade_date")
        .groupBy("ts_code", "n_days")
        .agg(*loadings, F.expr(f"sum(move * move) / {dof} AS total_var"))
        .withColumn(
            "specific_var",
            F.col("total_var")
            - sum(F.col(name) * F.col(name) for name in loading_cols),
        )
    )
    return model.withColumns(
        {
            name: F.round(name, 6)
            for name in (*loading_cols, "total_var", "specific_var")
        }
    )


def _compute_gram_matrix_and_sums(
    demeaned: DataFrame, days: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the day-by-day Gram matrix and the daily sums of demeaned returns across all stocks."""
    n_days = len(days)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((n_days + 1, n_days))
        for batch in batches:
            for start in range(0, len(batch), _STOCKS_PER_BATCH):
                histories = batch["history"][start : start + _STOCKS_PER_BATCH]
                dates, values = histories.flatten().flatten()
                matrix = np.zeros((len(histories), n_days))
                row_indices = np.repeat(
                    np.arange(len(histories)), histories.value_lengths()
                )
                matrix[row_indices, pc.index_in(dates, pa.array(days)).to_numpy()] = (
                    values
                )
                totals += np.vstack([matrix.T @ matrix, matrix.sum(axis=0)])
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "total": totals[totals != 0]}
        )

    histories = demeaned.groupBy("ts_code").agg(
        F.collect_list(F.struct("trade_date", "move")).alias("history")
    )
    cells = (
        histories.mapInArrow(compute_partial_sums, "cell bigint, total double")
        .groupBy("cell")
        .sum("total")
        .toArrow()
    )
    totals = np.zeros((n_days + 1, n_days))
    totals.flat[cells[0].to_numpy()] = cells[1].to_numpy()
    return totals[:-1], totals[-1]


def _compute_factor_weights(
    gram_matrix: np.ndarray, daily_sums: np.ndarray, n_factors: int
) -> np.ndarray:
    """Return the leading right singular vectors as columns, with normalized signs."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    tolerance = eigenvalues.max(initial=0) * len(eigenvalues) * np.finfo(float).eps
    components = eigenvectors[:, eigenvalues > tolerance][:, ::-1][:, :n_factors]
    weights = components * np.where(daily_sums @ components < 0, -1, 1)
    return np.pad(weights, [(0, 0), (0, n_factors - weights.shape[1])])
