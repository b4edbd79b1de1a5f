"""The six daily stock pools and their eligibility criteria.

All days are evaluated in a single query plan. Flags are never null: a comparison with a missing value
evaluates to false.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.functions.dates import format_day, parse_day
from tapehouse.functions.logic import null_to_false, matching_labels
from tapehouse.operators.arrivals import (
    CODE_AND_DATE,
    keep_first_arrivals,
    outer_join_first_arrivals,
)
from tapehouse.operators.calendar import trade_date_array
from tapehouse.operators.indices import attach_indices
from tapehouse.operators.ranking import flag_smallest
from tapehouse.session import materialize_to_table

RESEARCH_POOL = "univ_research_base"
TRADE_POOL = "univ_trade_base"
SMALLCAP_POOL = "univ_trade_smallcap"
INDEX_POOLS = {
    "399300.SZ": "univ_trade_hs300",
    "000905.SH": "univ_trade_zz500",
    "000852.SH": "univ_trade_zz1000",
}
POOLS = (RESEARCH_POOL, TRADE_POOL, SMALLCAP_POOL, *INDEX_POOLS.values())

FLAGS = (
    "is_common",
    "is_listed",
    "is_old_enough",
    "is_st",
    "is_suspended",
    "is_liquid",
    "passes_research_mv",
    "passes_trade_mv",
    "locked_up",
    "locked_down",
)
_HAS_VALID_MEAN = "recent.oldest_date >= lookback_start AND NOT isnan(recent.mean)"
_IN_RESEARCH = "is_common AND is_listed AND is_old_enough AND NOT is_st AND is_liquid AND passes_research_mv"
_IN_TRADE = f"{_IN_RESEARCH} AND passes_trade_mv AND NOT (is_suspended OR locked_up OR locked_down)"


@dataclass(frozen=True)
class PoolRules:
    """Pool eligibility thresholds. Amounts are in thousands of yuan; floors and shares are fractions."""

    min_age_days: int = 183
    liquidity_bars: int = 20
    liquidity_lookback_days: int = 90
    min_mean_amount: float = 10_000
    research_cap_floor: float = 0.02
    trade_cap_floor: float = 0.05
    smallcap_share: float = 0.20


DEFAULT_RULES = PoolRules()


@dataclass(frozen=True)
class PoolInputs:
    """Input tables for the eligibility criteria. ``bars`` must cover the liquidity lookback period.

    ``carried`` lists extra tables and columns to include in the universe detail, in the format that
    ``outer_join_first_arrivals`` accepts.
    """

    master: DataFrame
    bars: DataFrame
    valuation: DataFrame
    limits: DataFrame
    risk_warnings: DataFrame
    suspensions: DataFrame
    carried: Mapping[str, tuple[DataFrame, Sequence[str]]] = field(default_factory=dict)


def build_cross_section(
    inputs: PoolInputs, days: DataFrame, every_stock: bool = True
) -> DataFrame:
    """Join bars, valuations, limits, risk warnings and suspensions into one row per code and date in a single shuffle.

    With ``every_stock``, each stock in the master gets a row for each of ``days``, even if no input has one.
    """
    bars = inputs.bars.withColumn(
        "is_one_price", F.expr("open = high AND high = low AND low = close")
    )
    tables = {
        "bars": (bars, ["close", "amount", "is_one_price"]),
        "valuations": (inputs.valuation, ["total_mv", "pb"]),
        "limits": (inputs.limits, ["up_limit", "down_limit"]),
        "risk_warnings": (inputs.risk_warnings, []),
        "suspensions": (inputs.suspensions, []),
        **inputs.carried,
    }
    if every_stock:
        grid = inputs.master.withColumn("days", trade_date_array(days)).select(
            "ts_code", F.explode("days").alias("trade_date")
        )
        tables["grid"] = (grid, [])
    return outer_join_first_arrivals(tables).where("ts_code IS NOT NULL")


def add_recent_bar_stats(
    section: DataFrame, rules: PoolRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``recent``, each code's trailing bar statistics, forward-filled over dates without a bar."""
    has_bar = F.expr("n_bars > 0")
    bar_window = Window.partitionBy("ts_code", has_bar).orderBy("trade_date")
    fill_window = (
        Window.partitionBy("ts_code")
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Repartition by code so both windows and the downstream join with the master share one shuffle.
    return (
        section.repartition("ts_code")
        .withColumn("recent", F.when(has_bar, _recent_bar_stats(bar_window, rules)))
        .withColumn("recent", F.last("recent", ignorenulls=True).over(fill_window))
    )


def _recent_bar_stats(window: Window, rules: PoolRules) -> Column:
    """Return the ``mean`` amount and ``oldest_date`` of the trailing bars. The mean is NaN if any amount is missing."""
    total = F.sum(F.expr("coalesce(amount, double('NaN'))")).over(
        window.rowsBetween(1 - rules.liquidity_bars, 0)
    )
    oldest_date = F.lag("trade_date", rules.liquidity_bars - 1).over(window)
    return F.struct(
        (total / rules.liquidity_bars).alias("mean"), oldest_date.alias("oldest_date")
    )


def _with_lookback(days: DataFrame, rules: PoolRules) -> DataFrame:
    """Add ``day`` and ``lookback_start``, so date arithmetic runs once per day rather than per stock and day."""
    parsed_days = days.withColumn("day", parse_day("trade_date"))
    return parsed_days.withColumn(
        "lookback_start", format_day(F.date_sub("day", rules.liquidity_lookback_days))
    )


def flag_common_share(stocks: DataFrame) -> DataFrame:
    """Add ``is_common``: a mainland listing that is neither a B share nor a depositary receipt."""
    is_mainland = null_to_false("right(ts_code, 3) IN ('.SH', '.SZ', '.BJ')")
    is_b_share_or_cdr = null_to_false(
        "left(symbol, 3) IN ('200', '900')"
    ) | null_to_false(F.col("market").rlike(r"(?i)^CDR\z"))
    return stocks.withColumn("is_common", is_mainland & ~is_b_share_or_cdr)


def flag_listing(
    section: DataFrame, min_age_days: int = DEFAULT_RULES.min_age_days
) -> DataFrame:
    """Add ``is_listed`` (listed and not yet delisted) and ``is_old_enough``. Malformed dates are treated as null."""
    return section.withColumns(
        {
            "is_listed": null_to_false("listed_on <= day")
            & ~null_to_false("delisted_on <= day"),
            "is_old_enough": null_to_false(
                F.datediff("day", "listed_on") >= min_age_days
            ),
        }
    )


def flag_st_suspended(section: DataFrame) -> DataFrame:
    """Add ``is_st`` and ``is_suspended``: whether the stock has a risk warning or a suspension record that day."""
    return section.selectExpr(
        "*", "n_risk_warnings > 0 AS is_st", "n_suspensions > 0 AS is_suspended"
    )


def flag_one_price_limit(section: DataFrame) -> DataFrame:
    """Add ``locked_up`` and ``locked_down``: the stock traded at one price all day, within 0.01 of the price limit."""
    flags = {
        f"locked_{side}": null_to_false(
            f"is_one_price AND abs(close - {side}_limit) < 0.01D"
        )
        for side in ("up", "down")
    }
    return section.withColumns(flags)


def flag_liquid(
    section: DataFrame, min_mean_amount: float = DEFAULT_RULES.min_mean_amount
) -> DataFrame:
    """Add ``is_liquid``: whether the mean amount of the trailing bars is at least ``min_mean_amount``.

    Every trailing bar must have an amount and fall within the lookback period. A bar on the current
    day is not required, because a suspension would otherwise drop the stock from the research pool.
    """
    return section.withColumn(
        "is_liquid",
        null_to_false(
            F.expr(_HAS_VALID_MEAN) & (F.col("recent.mean") >= min_mean_amount)
        ),
    )


def flag_cap_floor(section: DataFrame, rules: PoolRules = DEFAULT_RULES) -> DataFrame:
    """Flag whether each stock is above the research and trading market cap percentile floors.

    All stocks with a market cap are ranked, before any other criteria are applied.
    """
    floors = {
        "passes_research_mv": rules.research_cap_floor,
        "passes_trade_mv": rules.trade_cap_floor,
    }
    flagged = flag_smallest(section, "total_mv", floors)
    return flagged.withColumns(
        {flag: F.expr(f"total_mv IS NOT NULL AND NOT {flag}") for flag in floors}
    )


def compute_trailing_liquidity(
    bars: DataFrame, days: DataFrame, rules: PoolRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the statistics behind ``is_liquid`` for each code, on each of ``days`` where they are defined.

    A bar's trailing mean is forward-filled until the code's next bar, or until its oldest bar leaves the lookback.
    """
    window = Window.partitionBy("ts_code").orderBy("trade_date")
    last_day = F.least(
        F.lead("bar_day").over(window) - 1,
        F.date_add("bar_day", rules.liquidity_lookback_days),
    )
    return (
        keep_first_arrivals(bars, "amount")
        .withColumn("bar_day", parse_day("trade_date"))
        .withColumns({"recent": _recent_bar_stats(window, rules), "last_day": last_day})
        .selectExpr(
            "ts_code",
            "recent",
            "explode(sequence(0, datediff(last_day, bar_day))) AS age",
            "bar_day",
        )
        .join(
            F.broadcast(_with_lookback(days, rules)),
            F.expr("day = date_add(bar_day, age)"),
        )
        .where(_HAS_VALID_MEAN)
        .selectExpr(
            *CODE_AND_DATE, "recent.mean AS avg_amount_20d", "recent.oldest_date"
        )
        .withColumn("is_liquid", F.col("avg_amount_20d") >= rules.min_mean_amount)
    )


def build_universe_detail(
    inputs: PoolInputs,
    days: DataFrame,
    rules: PoolRules = DEFAULT_RULES,
    every_stock: bool = True,
) -> DataFrame:
    """Build one row per day and stock with all :data:`FLAGS`, close, valuation, industry and any ``carried`` columns.

    Covers the stocks in the master, regardless of status. A stock without a market cap is in no pool
    and does not affect any rank, so it is omitted for that day unless ``every_stock`` is set.

    The rows are materialized so the inputs are read once and the cutoff search scans only the columns it needs.
    """
    listing_dates = {
        "listed_on": parse_day("list_date"),
        "delisted_on": parse_day("delist_date"),
    }
    stocks = (
        flag_common_share(inputs.master)
        .withColumns(listing_dates)
        .select("ts_code", "industry", "is_common", *listing_dates)
    )
    section = (
        build_cross_section(inputs, days, every_stock)
        .transform(flag_st_suspended)
        .transform(flag_one_price_limit)
        .transform(add_recent_bar_stats, rules)
        .where("true" if every_stock else "total_mv IS NOT NULL")
        .join(F.broadcast(_with_lookback(days, rules)), "trade_date")
        .join(stocks, "ts_code")
        .transform(flag_listing, rules.min_age_days)
        .transform(flag_liquid, rules.min_mean_amount)
    )
    extra_cols = [name for _, columns in inputs.carried.values() for name in columns]
    flag_cols = [flag for flag in FLAGS if flag in section.columns]
    detail = section.select(
        *CODE_AND_DATE, "close", "total_mv", "pb", "industry", *extra_cols, *flag_cols
    )
    return flag_cap_floor(materialize_to_table(detail, "pool-conditions"), rules)


def filter_research_universe(detail: DataFrame) -> DataFrame:
    """Keep listed, liquid common shares that meet the minimum age and market cap floor and have no risk warning."""
    return detail.where(_IN_RESEARCH)


def is_tradable() -> Column:
    """Return whether a stock is in the research pool, above the trading cap floor and not suspended or limit-locked."""
    return F.expr(_IN_TRADE)


def flag_smallcap(
    detail: DataFrame, fraction: float = DEFAULT_RULES.smallcap_share
) -> DataFrame:
    """Add ``is_small``, marking the smallest ``fraction`` (rounded down) of each day's tradable stocks by market cap."""
    with_tradable_mv = detail.withColumn(
        "tradable_mv", F.when(is_tradable(), F.col("total_mv"))
    )
    return flag_smallest(with_tradable_mv, "tradable_mv", {"is_small": fraction}).drop(
        "tradable_mv"
    )


def select_pool_members(
    detail: DataFrame,
    weights: DataFrame,
    days: DataFrame,
    pools: Sequence[str] = POOLS,
    rules: PoolRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the members of ``pools`` as ``trade_date, universe, ts_code``.

    Every pool is a subset of the research pool. Once the cutoffs are known, one pass assigns each row to all its pools.
    An index pool contains the tradable stocks in that index's latest snapshot.
    """
    candidates = filter_research_universe(detail)
    conditions = {
        RESEARCH_POOL: F.lit(True),
        TRADE_POOL: is_tradable(),
        SMALLCAP_POOL: F.col("is_small"),
    }
    conditions |= {
        pool: is_tradable() & F.array_contains("indices", index)
        for index, pool in INDEX_POOLS.items()
    }
    if SMALLCAP_POOL in pools:
        candidates = flag_smallcap(candidates, rules.smallcap_share)
    if index_codes := [index for index, pool in INDEX_POOLS.items() if pool in pools]:
        candidates = attach_indices(
            candidates, weights.where(F.col("index_code").isin(index_codes)), days
        )
    pool_names = matching_labels({pool: conditions[pool] for pool in pools})
    return candidates.select(
        "trade_date", F.explode(pool_names).alias("universe"), "ts_code"
    )
