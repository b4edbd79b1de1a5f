"""DuckDB SQL reference queries for the price plans."""

from tapehouse.plans.shared_sql import (
    BARS,
    FACTORS,
    IN_QUARTER,
    STOCK_BARS,
    STOCK_FACTORS,
    first_arrival_sql,
)

_PRICE_COLUMNS = ("open", "high", "low", "close", "pre_close")
_BAR_COLUMNS = "ts_code, trade_date, open, high, low, close, pre_close, change, pct_chg, vol, amount"


def _round_to_cents(expr: str) -> str:
    return f"(round_even(({expr}) * 100, 0) / 100)"


def _build_adjusted_bars_sql(multiplier: str, dates: str = "IS NOT NULL") -> str:
    prices = ", ".join(
        f"{_round_to_cents(f'{price} * ({multiplier})')} AS {price}"
        for price in _PRICE_COLUMNS
    )
    change = _round_to_cents("close - pre_close")
    return f"""
    WITH bars AS (SELECT {_BAR_COLUMNS} FROM {STOCK_BARS} WHERE trade_date {dates}),
    known AS (SELECT ts_code, trade_date, adj_factor, arg_max(adj_factor, trade_date) OVER (PARTITION BY ts_code) base
        FROM bars JOIN {STOCK_FACTORS} USING (ts_code, trade_date) WHERE adj_factor IS NOT NULL),
    scaled AS (SELECT b.ts_code, b.trade_date, {prices}, vol, amount
        FROM bars b ASOF JOIN known k ON b.ts_code = k.ts_code AND b.trade_date <= k.trade_date)
    SELECT * EXCLUDE (vol, amount), {change} AS change,
        {_round_to_cents(f"{change} / nullif(pre_close, 0) * 100")} AS pct_chg, vol, amount
    FROM scaled"""


_FORWARD_ADJ_MULTIPLIER = "adj_factor / nullif(base, 0)"

ADJUSTED_BARS_QFQ = _build_adjusted_bars_sql(_FORWARD_ADJ_MULTIPLIER)
ADJUSTED_BARS_HFQ = _build_adjusted_bars_sql("adj_factor")
ADJUSTED_BARS_BUCKETED = ADJUSTED_BARS_QFQ

_PAGINATION_CLAUSE = "ORDER BY ts_code, trade_date LIMIT 1000 OFFSET 100"

ADJUSTED_BARS_PAGE = f"""
(SELECT 'none' AS adj, {_BAR_COLUMNS} FROM {STOCK_BARS} WHERE trade_date {IN_QUARTER} {_PAGINATION_CLAUSE})
UNION ALL (SELECT 'qfq', * FROM ({_build_adjusted_bars_sql(_FORWARD_ADJ_MULTIPLIER, IN_QUARTER)}) {_PAGINATION_CLAUSE})
UNION ALL (SELECT 'hfq', * FROM ({_build_adjusted_bars_sql("adj_factor", IN_QUARTER)}) {_PAGINATION_CLAUSE})"""

DERIVE_FACTORS = f"""
SELECT *, product(ratio) OVER (PARTITION BY ts_code ORDER BY trade_date) AS derived_factor
FROM (SELECT b.ts_code, b.trade_date, IF(p.close > 0 AND b.pre_close > 0, p.close / b.pre_close, 1) AS ratio
    FROM {STOCK_BARS} b ASOF LEFT JOIN {STOCK_BARS} p ON b.ts_code = p.ts_code AND b.trade_date > p.trade_date)"""

_RECONCILED_FACTORS = f"""(
SELECT *, abs(derived - published) / published * 100 AS diff_pct
FROM (SELECT ts_code, trade_date,
        derived_factor / arg_min(derived_factor, trade_date) OVER (PARTITION BY ts_code) AS derived,
        adj_factor / arg_min(adj_factor, trade_date) OVER (PARTITION BY ts_code) AS published
    FROM ({DERIVE_FACTORS}) JOIN {STOCK_FACTORS} USING (ts_code, trade_date) WHERE adj_factor > 0))"""

VALIDATE_ADJ_FACTORS = f"""
SELECT ts_code, count(*) AS n_days, round(max(diff_pct), 6) AS max_diff_pct, round(avg(diff_pct), 6) AS mean_diff_pct,
    count(*) FILTER (diff_pct > 0.01) AS days_above
FROM {_RECONCILED_FACTORS} GROUP BY ts_code"""

FACTOR_MISMATCH_DAYS = f"SELECT * FROM {_RECONCILED_FACTORS} WHERE diff_pct > 0.01"

NON_UNIT_FACTORS = f"""
SELECT ts_code, trade_date, adj_factor, n_days, count(*) OVER (PARTITION BY ts_code) AS n_non_unit
FROM (SELECT *, count(*) OVER (PARTITION BY ts_code) AS n_days FROM {STOCK_FACTORS})
WHERE adj_factor IS DISTINCT FROM 1 QUALIFY row_number() OVER (PARTITION BY ts_code ORDER BY trade_date) <= 5"""


def build_return_jumps_sql(bars: str, factors: str) -> str:
    """Build a query that finds stock and ETF adjusted-return jumps in the given bars and factors."""
    return " UNION ALL ".join(
        f"""(SELECT '{factor_feed}' AS table_name, ts_code, trade_date, lag(trade_date) OVER w AS prev_trade_date,
            adj_close, lag(adj_close) OVER w AS prev_adj_close, adj_close / prev_adj_close - 1 AS adjusted_return
        FROM (SELECT ts_code, trade_date, close * adj_factor AS adj_close
            FROM {first_arrival_sql(bars, bar_feed)} JOIN {first_arrival_sql(factors, factor_feed)} USING (ts_code, trade_date))
        WHERE adj_close > 0 AND ts_code NOT LIKE '%.BJ'
        WINDOW w AS (PARTITION BY ts_code ORDER BY trade_date) QUALIFY abs(adjusted_return) > {threshold})"""
        for factor_feed, bar_feed, threshold in (
            ("adj_factor", "daily_kline", 0.35),
            ("fund_adj", "fund_daily", 0.5),
        )
    )


ADJUSTED_RETURN_JUMPS = build_return_jumps_sql(BARS, FACTORS)


def _build_adjusted_close_sql(bar_feed: str, factor_feed: str) -> str:
    return f"""SELECT b.feed, ts_code, trade_date, close * adj_factor AS adj_close
    FROM {first_arrival_sql(BARS, bar_feed)} b JOIN {first_arrival_sql(FACTORS, factor_feed)} USING (ts_code, trade_date)
    WHERE close > 0 AND adj_factor > 0"""


ROLLING_PRICE_FEATURES = f"""
SELECT feed, ts_code, trade_date, adj_close, IF(len(past) >= 5, list_avg(past[-5:]), NULL) AS ma5,
    IF(len(past) >= 20, list_avg(past[-20:]), NULL) AS ma20, IF(len(past) = 60, list_avg(past), NULL) AS ma60,
    adj_close / past[-21] - 1 AS momentum20,
    IF(len(past) > 20, list_stddev_samp([past[-n] / past[-n - 1] - 1 FOR n IN range(1, 21)]), NULL) AS volatility20
FROM (SELECT *, list(adj_close) OVER (PARTITION BY feed, ts_code ORDER BY trade_date ROWS 59 PRECEDING) AS past
    FROM ({_build_adjusted_close_sql("daily_kline", "adj_factor")} UNION ALL {_build_adjusted_close_sql("fund_daily", "fund_adj")}))"""
