"""Build and store the daily stock pools and the research panel derived from them."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

from tapehouse.catalog import table_named
from tapehouse.errors import TableNotLoaded
from tapehouse.functions.dates import ALL_DATES, DateRange, parse_date_arg, shift_day
from tapehouse.operators.arrivals import keep_latest, filter_loadable_rows, union_shards
from tapehouse.operators.progress import (
    EMPTY,
    SKIPPED,
    WRITTEN,
    get_common_dates,
    get_latest_common_date,
)
from tapehouse.operators.research import assemble_panel
from tapehouse.operators.universe import (
    DEFAULT_RULES,
    INDEX_POOLS,
    POOLS,
    PoolInputs,
    PoolRules,
    select_pool_members,
    filter_research_universe,
    build_universe_detail,
)
from tapehouse.session import create_literal_df, materialize
from tapehouse.sources import TableSource, Warehouse
from tapehouse.sources.layout import row_counts_metric
from tapehouse.sources.ledger import Ledger

BUILT, LACKS_INPUT = "built", "lacks_input"

_DAILY_INPUTS = ("daily_kline", "daily_basic", "stk_limit")
_SPARSE_INPUTS = ("stock_st", "suspend_d")

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BuildReport:
    """The result of a universe build.

    Attributes:
        days: One row per trading day with its ``action`` ('built', 'skipped' or 'lacks_input') and ``lacking`` tables.
        counts: One row per pool and built or skipped day, with ``n_members`` (including zeros) and the ``action``.
        end_date: The requested end date or, by default, the latest date common to all inputs.
    """

    days: DataFrame
    counts: DataFrame
    end_date: str


def required_inputs(source: TableSource) -> tuple[str, ...]:
    """Return the tables that must be loaded for a date before it can be built.

    Sparse tables are required only if the source records its loads; otherwise an empty date looks like a missing one.
    """
    return (
        (*_DAILY_INPUTS, *_SPARSE_INPUTS) if source.knows_empty_dates else _DAILY_INPUTS
    )


def buildable_days(source: TableSource, dates: DateRange = ALL_DATES) -> DataFrame:
    """Return the trading days in the range for which all required inputs are loaded."""
    inputs = required_inputs(source)
    return materialize(
        source.trading_days(dates).join(
            get_common_dates(source.loaded_dates(inputs), inputs), "trade_date"
        )
    )


def read_pool_inputs(
    source: TableSource, dates: DateRange = ALL_DATES, rules: PoolRules = DEFAULT_RULES
) -> PoolInputs:
    """Read the inputs for a date range. Bars include a lookback window so liquidity does not depend on the range."""
    lookback = DateRange(
        dates.start and shift_day(dates.start, -rules.liquidity_lookback_days),
        dates.end,
    )
    return PoolInputs(
        master=source.read("basic"),
        bars=source.read("daily_kline", lookback),
        valuation=source.read("daily_basic", dates),
        limits=source.read("stk_limit", dates),
        risk_warnings=source.read("stock_st", dates),
        suspensions=filter_loadable_rows(
            source.read("suspend_d", dates), table_named("suspend_d")
        ),
    )


def select_pools(
    source: TableSource,
    days: DataFrame,
    dates: DateRange = ALL_DATES,
    pools: Sequence[str] = POOLS,
    rules: PoolRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the members of ``pools`` on ``days``, which must fall within ``dates``.

    Index pools are empty if the source has no index weights.
    """
    detail = build_universe_detail(
        read_pool_inputs(source, dates, rules), days, rules, every_stock=False
    )
    if source.has("index_weight"):
        weights = source.read(
            "index_weight", DateRange(end=dates.end), list(INDEX_POOLS)
        )
    else:
        weights = create_literal_df(
            source.spark, [], table_named("index_weight").schema
        )
    return select_pool_members(detail, weights, days, pools, rules)


def build_universes(
    store: Warehouse,
    source: TableSource | None = None,
    *,
    date: str | None = None,
    start_date: str | None = None,
    end_date: str | None = None,
    incremental: bool = True,
    pools: Sequence[str] = POOLS,
    rules: PoolRules = DEFAULT_RULES,
) -> BuildReport:
    """Build the pools for a single ``date`` or a date range, and write them partitioned by pool and date.

    Inputs are read from ``source``, which defaults to ``store``. By default, the range starts after the
    last day with all pools built and ends at the latest date common to all inputs. An incremental build
    skips fully built days; a single ``date`` is always rebuilt. Days with missing inputs are reported but
    not built. The build raises if an input was never loaded, if the inputs have no common end date, or if
    the given start is after that date. An up-to-date store is not an error.
    """
    source, ledger = source or store, Ledger(store)
    requested = DateRange.of(date, start_date, end_date)
    if unknown := set(pools) - set(POOLS):
        raise ValueError(f"unknown pools: {', '.join(sorted(unknown))}")
    inputs = required_inputs(source)
    for name in ("trade_cal", "basic", *inputs):
        if not source.has(name):
            raise TableNotLoaded(name)

    # These date lists are bounded by the calendar's size, so process each in a single task to avoid a shuffle.
    loaded = materialize(source.loaded_dates(inputs).distinct()).coalesce(1)
    built_pools = (
        ledger.manifest("universe").selectExpr("key AS table_name", "date").coalesce(1)
    )
    built_days = get_common_dates(
        built_pools.where(F.lit(incremental and date is None)), pools
    )
    end = requested.end or get_latest_common_date(loaded, inputs)
    if end is None:
        raise ValueError(f"no date is loaded in all of {', '.join(inputs)}")
    start = DateRange(requested.start, end).start or _get_resume_date(store, built_days)
    candidates = source.trading_days().where(F.col("trade_date").between(start, end))
    days, build_range = _materialize_plan(
        _plan_days(candidates, loaded, inputs, built_days)
    )

    new_days = days.where(F.col("action") == BUILT).select("trade_date")
    if build_range.is_closed:
        _write_pools(
            store,
            select_pools(source, new_days, build_range, pools, rules),
            new_days,
            build_range,
            pools,
        )
    else:
        store.create("universe")

    pool_sizes = ledger.manifest("universe").selectExpr(
        "date AS trade_date", "key AS universe", "n_rows AS n_members"
    )
    processed_days = days.where(F.col("action") != LACKS_INPUT).drop("lacking")
    # Materialize so the report stays readable after the next build replaces the manifest file.
    counts = materialize(
        pool_sizes.where(F.col("universe").isin(*pools)).join(
            processed_days, "trade_date"
        )
    )
    return BuildReport(days, counts, end)


def _get_resume_date(store: Warehouse, built_days: DataFrame) -> str:
    last_date = store.has("universe") and built_days.agg(F.max("trade_date")).first()[0]
    return shift_day(last_date, 1) if last_date else table_named("universe").first_date


def _plan_days(
    days: DataFrame, loaded: DataFrame, inputs: Sequence[str], built_days: DataFrame
) -> DataFrame:
    date_dfs = {
        "due": days,
        "loaded": loaded.withColumnRenamed("date", "trade_date"),
        "built": built_days,
    }
    action = f"CASE WHEN is_complete THEN '{SKIPPED}' WHEN size(lacking) > 0 THEN '{LACKS_INPUT}' ELSE '{BUILT}' END"
    return (
        union_shards(date_dfs, tag="fact")
        .groupBy("trade_date")
        .agg(
            F.expr("bool_or(fact = 'due') AS is_due"),
            F.expr("bool_or(fact = 'built') AS is_complete"),
            F.array_except(F.lit(list(inputs)), F.collect_set("table_name")).alias(
                "lacking"
            ),
        )
        .where("is_due")
        .selectExpr("trade_date", f"{action} AS action", "lacking")
    )


def _materialize_plan(plan: DataFrame) -> tuple[DataFrame, DateRange]:
    """Materialize the build plan, log a summary, and return the planned days with the date range to build."""
    metric_exprs = (
        f"min(IF(action = '{BUILT}', trade_date, NULL)) AS first_new",
        f"max(IF(action = '{BUILT}', trade_date, NULL)) AS last_new",
        f"count_if(action = '{BUILT}') AS n_new",
        f"count_if(action = '{SKIPPED}') AS n_skipped",
        f"count_if(action = '{LACKS_INPUT}') AS n_lacking",
        f"min(IF(action = '{LACKS_INPUT}', trade_date, NULL)) AS first_lacking",
        f"max(IF(action = '{LACKS_INPUT}', trade_date, NULL)) AS last_lacking",
    )
    observation = Observation()
    days = materialize(plan.observe(observation, *map(F.expr, metric_exprs)))
    metrics = Row(**observation.get)
    logger.info(
        "building pools for %d days and skipping %d", metrics.n_new, metrics.n_skipped
    )
    if metrics.n_lacking:
        missing_stats = metrics.n_lacking, metrics.first_lacking, metrics.last_lacking
        logger.warning(
            "%d trading days from %s to %s lack an input and get no pools",
            *missing_stats,
        )
    return days, DateRange(metrics.first_new, metrics.last_new)


def _write_pools(
    store: Warehouse,
    members: DataFrame,
    days: DataFrame,
    dates: DateRange,
    pools: Sequence[str],
) -> None:
    """Write and count the members, then record every partition in the manifest so that empty pools count as built."""
    partitions = days.select(
        "trade_date", F.explode(F.lit(list(pools))).alias("universe")
    )
    max_partitions = len(pools) * (
        (parse_date_arg(dates.end) - parse_date_arg(dates.start)).days + 1
    )
    partition_key = F.when(
        F.col("ts_code").isNotNull(), F.concat_ws(" ", *partitions.columns)
    )
    metrics = store.rebuild_partitions(
        "universe",
        members,
        partitions,
        dates,
        {"sizes": row_counts_metric(partition_key, max_partitions)},
    )
    row_counts = [
        (*key.split(), n_rows) for key, n_rows in metrics["sizes"] if key is not None
    ]
    written = create_literal_df(
        store.spark, row_counts, "trade_date string, universe string, n_rows bigint"
    )
    all_partitions = union_shards([partitions, written]).coalesce(1)
    pool_sizes = all_partitions.groupBy(*partitions.columns).agg(
        F.expr("coalesce(sum(n_rows), 0) AS n_rows")
    )
    status = f"IF(n_rows = 0, '{EMPTY}', '{WRITTEN}') AS status"
    Ledger(store).record(
        "universe",
        pool_sizes.selectExpr(
            "universe AS key", "trade_date AS date", status, "n_rows"
        ),
    )


def build_research_panel(
    store: Warehouse,
    source: TableSource | None = None,
    dates: DateRange = ALL_DATES,
    rules: PoolRules = DEFAULT_RULES,
) -> None:
    """Write the research pool's members with adjusted close, valuation and industry, partitioned by date."""
    source = source or store
    factors = {"factors": (source.read("adj_factor", dates), ["adj_factor"])}
    days = buildable_days(source, dates)
    inputs = replace(read_pool_inputs(source, dates, rules), carried=factors)
    members = filter_research_universe(
        build_universe_detail(inputs, days, rules, every_stock=False)
    )
    panel = assemble_panel(
        members,
        keep_latest(source.read("sw_member"), table_named("sw_member").unique_by),
    )
    store.rebuild_partitions("research_panel", panel, days, dates)
