"""Split- and dividend-adjusted prices, and validation of the adjustment factors.

Inputs are first deduplicated by code and date, so a per-code window holds at most one row per
calendar day regardless of how often a code was delivered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.functions.numbers import round_half_even
from tapehouse.operators.arrivals import (
    CODE_AND_DATE,
    keep_first_arrivals,
    outer_join_first_arrivals,
)

PRICES = ("open", "high", "low", "close", "pre_close")
BAR_VALUES = (*PRICES, "change", "pct_chg", "vol", "amount")
FACTOR_TOLERANCE_PCT = 0.01

# Beijing listings have price limits so wide that a large move does not indicate a bad factor.
WIDE_LIMIT_SUFFIX = ".BJ"


def _history_window(*by: str) -> Window:
    return Window.partitionBy("ts_code", *by).orderBy("trade_date")


def _cumulative_window(window: Window) -> Window:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def attach_factors(bars: DataFrame, factors: DataFrame) -> DataFrame:
    """Add each bar's ``adj_factor`` and a ``base_factor`` taken from its code's last retained bar.

    A missing factor is backfilled from the code's next bar that has one; if there is none, the bar is
    dropped. Sorting by descending date lets both lookups share one cumulative window. If the inputs
    are bucketed by code, neither the join nor the window needs a shuffle.
    """
    backfill_window = _cumulative_window(
        Window.partitionBy("ts_code").orderBy(F.desc("trade_date"))
    )
    factor_exprs = {
        "adj_factor": F.last("adj_factor", ignorenulls=True).over(backfill_window),
        "base_factor": F.first("adj_factor", ignorenulls=True).over(backfill_window),
    }
    joined = outer_join_first_arrivals(
        {"bars": (bars, BAR_VALUES), "factors": (factors, ["adj_factor"])}
    )
    valid_bars = joined.where("ts_code IS NOT NULL AND n_bars > 0").drop(
        "n_bars", "n_factors"
    )
    return valid_bars.withColumns(factor_exprs).where("adj_factor IS NOT NULL")


def adjust_hfq(bars: DataFrame, factors: DataFrame) -> DataFrame:
    """Return back-adjusted (hfq) bars, with prices multiplied by the cumulative factor."""
    return _rescale(attach_factors(bars, factors), F.col("adj_factor"))


def adjust_qfq(bars: DataFrame, factors: DataFrame) -> DataFrame:
    """Return forward-adjusted (qfq) bars. Each code's last bar keeps its raw price, so results depend on the date range."""
    return _rescale(
        attach_factors(bars, factors), F.try_divide("adj_factor", "base_factor")
    )


def _rescale(bars: DataFrame, multiplier: Column) -> DataFrame:
    """Scale prices and round to cents, then recompute changes from the rounded prices to keep each bar consistent."""
    return (
        bars.withColumns(
            {price: round_half_even(F.col(price) * multiplier, 2) for price in PRICES}
        )
        .withColumn("change", round_half_even(F.expr("close - pre_close"), 2))
        .withColumn(
            "pct_chg", round_half_even(F.try_divide("change", "pre_close") * 100, 2)
        )
        .drop("adj_factor", "base_factor")
    )


def compute_adjusted_closes(
    bars: DataFrame, factors: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the unrounded ``adj_close`` for each code and date where close times factor is positive."""
    join_keys = [*by, *CODE_AND_DATE]
    joined = keep_first_arrivals(bars, "close", by=by).join(
        keep_first_arrivals(factors, "adj_factor", by=by), join_keys
    )
    return joined.selectExpr(*join_keys, "close * adj_factor AS adj_close").where(
        "adj_close > 0"
    )


def compute_adjusted_prices(
    bars: DataFrame, factors: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`compute_adjusted_closes`, but require both close and factor to be positive, as for a tradable price."""
    joined = outer_join_first_arrivals(
        {"bars": (bars, ["close"]), "factors": (factors, ["adj_factor"])}, by
    )
    valid_bars = joined.where("ts_code IS NOT NULL AND close > 0 AND adj_factor > 0")
    return valid_bars.selectExpr(*by, *CODE_AND_DATE, "close * adj_factor AS adj_close")


def return_jumps(
    closes: DataFrame, threshold: Column | float, by: Sequence[str] = ()
) -> DataFrame:
    """Find days where the absolute return since the code's previous adjusted close exceeds ``threshold``.

    A split with a correct factor leaves the adjusted close unchanged, so a jump indicates a late,
    missing or incorrect factor.
    """
    window = _history_window(*by)
    return (
        closes.where(~F.col("ts_code").endswith(WIDE_LIMIT_SUFFIX))
        .select(
            *by,
            *CODE_AND_DATE,
            F.lag("trade_date").over(window).alias("prev_trade_date"),
            "adj_close",
            F.lag("adj_close").over(window).alias("prev_adj_close"),
        )
        .withColumn("adjusted_return", F.expr("adj_close / prev_adj_close - 1"))
        .where(F.abs("adjusted_return") > threshold)
    )


def derive_factors(bars: DataFrame) -> DataFrame:
    """Derive each stock's cumulative adjustment factor from prices alone.

    On an ex-date, ``pre_close`` is adjusted below the previous close. Their ``ratio`` is that day's
    adjustment, and ``derived_factor`` is the cumulative product. An invalid ratio defaults to 1.
    """
    lagged_close = F.lag("close").over(_history_window())
    ratio = F.when(
        (lagged_close > 0) & (F.col("pre_close") > 0), lagged_close / F.col("pre_close")
    ).otherwise(1.0)
    ratios = keep_first_arrivals(bars, "close", "pre_close").select(
        *CODE_AND_DATE, ratio.alias("ratio")
    )
    return ratios.withColumn(
        "derived_factor", F.product("ratio").over(_cumulative_window(_history_window()))
    )


def reconcile_factors(derived: DataFrame, factors: DataFrame) -> DataFrame:
    """Compare derived and published factors after rebasing both to 1 on their first common date."""
    published = keep_first_arrivals(factors, "adj_factor").where("adj_factor > 0")

    def rebase(column: str) -> Column:
        return F.try_divide(
            column, F.first(column).over(_cumulative_window(_history_window()))
        )

    return (
        derived.join(published, CODE_AND_DATE)
        .select(
            *CODE_AND_DATE,
            rebase("derived_factor").alias("derived"),
            rebase("adj_factor").alias("published"),
        )
        .withColumn(
            "diff_pct", F.expr("try_divide(abs(derived - published), published) * 100")
        )
    )


def find_factor_mismatches(
    differences: DataFrame, threshold: float = FACTOR_TOLERANCE_PCT
) -> DataFrame:
    """Return the reconciled days whose factors differ by more than ``threshold`` percent."""
    return differences.where(F.col("diff_pct") > threshold)


def summarize_reconciliation(
    differences: DataFrame, threshold: float = FACTOR_TOLERANCE_PCT
) -> DataFrame:
    """Summarize each code's days compared, maximum and mean difference, and days above ``threshold``."""
    return differences.groupBy("ts_code").agg(
        F.count("*").alias("n_days"),
        F.round(F.max("diff_pct"), 6).alias("max_diff_pct"),
        F.round(F.avg("diff_pct"), 6).alias("mean_diff_pct"),
        F.count_if(F.col("diff_pct") > threshold).alias("days_above"),
    )


def find_non_unit_factors(factors: DataFrame, earliest: int = 5) -> DataFrame:
    """Return each code's first ``earliest`` days with a factor that is null or not 1, plus its day counts."""
    full_window = _history_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_non_unit = F.expr("NOT (adj_factor <=> 1)")
    count_exprs = {
        "n_days": F.count("*").over(full_window),
        "n_non_unit": F.count_if(is_non_unit).over(full_window),
        "place": F.count_if(is_non_unit).over(_cumulative_window(_history_window())),
    }
    with_counts = keep_first_arrivals(factors, "adj_factor").withColumns(count_exprs)
    return with_counts.where(is_non_unit & (F.col("place") <= earliest)).drop("place")
