"""DuckDB subqueries shared by the plans' SQL reference queries.

The reference queries express each result as directly as possible, using windows, recursion and all-pairs
joins. They are not meant to scale, and share no logic with the Spark plans they validate.
"""

from __future__ import annotations


def _nan_to_null_sql(dataset: str, columns: str) -> str:
    replacements = ", ".join(
        f"IF(isnan({column}), NULL, {column}) AS {column}" for column in columns.split()
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {dataset})"


def first_delivery_sql(
    relation: str, partition_by: str, condition: str = "true"
) -> str:
    """Build a subquery that filters by ``condition`` and keeps each partition's earliest rows by ``fetched_at``."""
    return f"(SELECT * FROM {relation} WHERE {condition} QUALIFY fetched_at = min(fetched_at) OVER (PARTITION BY {partition_by}))"


def first_arrival_sql(relation: str, feed: str | None = None) -> str:
    """Build a subquery that deduplicates by code and date, keeping the lowest ``seq``, optionally for one feed."""
    condition = f"feed = '{feed}'" if feed else "true"
    return f"""(SELECT * FROM {relation} WHERE {condition} AND ts_code IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY ts_code, trade_date ORDER BY seq) = 1)"""


def to_date_sql(expr: str) -> str:
    """Build an expression that parses a ``YYYYMMDD`` string as a date, returning null if it is invalid."""
    return f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{8}}') THEN try_strptime({expr}, '%Y%m%d')::DATE END)"


IN_PERIOD = "BETWEEN '20240801' AND '20250228'"
IN_QUARTER = "BETWEEN '20241001' AND '20241231'"
POOL_INDICES = "('399300.SZ', '000905.SH', '000852.SH')"
BAR_FEEDS = "('daily_kline', 'index_daily', 'fund_daily', 'fut_daily', 'opt_daily')"

BARS = _nan_to_null_sql(
    "daily_bars",
    "open high low close pre_close change pct_chg vol amount pre_settle settle oi",
)
FACTORS = _nan_to_null_sql("adj_factors", "adj_factor discount_rate")
VALUATIONS = _nan_to_null_sql(
    "daily_basic", "close turnover_rate pe_ttm pb total_mv circ_mv"
)
LIMITS = _nan_to_null_sql("stk_limit", "pre_close up_limit down_limit")
NOTICES = _nan_to_null_sql(
    "stock_notices",
    "change_vol change_ratio after_share after_ratio avg_price total_share",
)
WEIGHTS = _nan_to_null_sql("index_weight", "weight")
MINUTES = _nan_to_null_sql(
    "minute_bars", "open high low close volume total_turnover num_trades iopv"
)

STOCK_BARS = first_arrival_sql(BARS, "daily_kline")
STOCK_FACTORS = first_arrival_sql(FACTORS, "adj_factor")
STOCK_VALUATIONS = first_arrival_sql(VALUATIONS)
STORED_WEIGHTS = first_delivery_sql(WEIGHTS, "index_code, trade_date")
STORED_MINUTES = f"(SELECT *, strftime(datetime, '%Y%m%d') trade_date FROM {first_delivery_sql(MINUTES, 'feed, req_date')})"
STORED_NOTICES = first_delivery_sql(
    NOTICES, "feed, notice_date", "feed != 'suspend_d' OR suspend_type = 'S'"
)

CALENDAR = "(SELECT * FROM trade_cal QUALIFY seq = max(seq) OVER (PARTITION BY exchange, cal_date))"
TRADING_DAYS = (
    f"(SELECT cal_date FROM {CALENDAR} WHERE exchange = 'SSE' AND is_open = '1')"
)
PERIOD_DAYS = f"(SELECT cal_date FROM {TRADING_DAYS} WHERE cal_date {IN_PERIOD})"

DATED_ROWS = """(
    SELECT feed AS table_name, ts_code, trade_date AS day, fetched_at FROM daily_bars
    UNION ALL SELECT feed, ts_code, trade_date, fetched_at FROM adj_factors
    UNION ALL SELECT 'daily_basic', ts_code, trade_date, fetched_at FROM daily_basic
    UNION ALL SELECT 'stk_limit', ts_code, trade_date, fetched_at FROM stk_limit
    UNION ALL SELECT feed, ts_code, notice_date, fetched_at FROM stock_notices
        WHERE feed != 'suspend_d' OR suspend_type = 'S')"""
STORED_DATED_ROWS = first_delivery_sql(DATED_ROWS, "table_name, day")

INDUSTRY_MEMBERSHIPS = """(SELECT * FROM industry_members
    QUALIFY row_number() OVER (PARTITION BY feed, ts_code, l3_code, in_date ORDER BY seq DESC) = 1)"""


def industry_lookup_sql(alias: str) -> str:
    """Build a correlated subquery for the level-1 industry of each row in ``alias`` as of its trade date."""
    return f"""(SELECT s.l1_code FROM {INDUSTRY_MEMBERSHIPS} s
        WHERE s.feed = 'sw_member' AND s.ts_code = {alias}.ts_code AND s.in_date <= {alias}.trade_date
            AND coalesce(s.out_date >= {alias}.trade_date, true)
        ORDER BY s.in_date DESC, s.seq DESC LIMIT 1)"""
