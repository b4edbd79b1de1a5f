"""DuckDB SQL reference queries for the streaming plans.

A stream's final output matches the batch result regardless of micro-batch boundaries.
"""

from tapehouse.plans.checks_sql import build_findings_sql
from tapehouse.plans.markets_sql import MINUTE_SUMS_WITH_COUNTS
from tapehouse.plans.news_sql import NEWS_REVISIONS, SYNC_NEWS
from tapehouse.plans.prices_sql import ADJUSTED_RETURN_JUMPS
from tapehouse.plans.shared_sql import (
    BAR_FEEDS,
    BARS,
    FACTORS,
    STORED_DATED_ROWS,
    STORED_WEIGHTS,
    TRADING_DAYS,
    first_delivery_sql,
)

STREAM_LOAD_BARS = f"""
SELECT seq, feed, ts_code, trade_date, open, high, low, close, vol, amount
FROM {first_delivery_sql(BARS, "feed, trade_date")}
WHERE feed IN ('daily_kline', 'fund_daily', 'fut_daily', 'opt_daily') AND trade_date IN {TRADING_DAYS}"""

STREAM_LOAD_AND_CHECK = build_findings_sql(
    f"(SELECT DISTINCT feed, trade_date FROM daily_bars WHERE feed IN {BAR_FEEDS})"
)

STREAM_FACTOR_CHECKS = f"""
WITH factors AS {first_delivery_sql(FACTORS, "feed, trade_date")},
codes AS (SELECT DISTINCT f.feed, f.trade_date, b.ts_code,
        (f.feed, f.trade_date, b.ts_code) IN (SELECT (feed, trade_date, ts_code) FROM factors WHERE ts_code NOT NULL)
            AS covered
    FROM (SELECT DISTINCT feed, trade_date, fetched_at FROM factors WHERE ts_code NOT NULL) f
    JOIN {first_delivery_sql(BARS, "feed, trade_date")} b ON b.trade_date = f.trade_date AND b.fetched_at < f.fetched_at
        AND b.feed = IF(f.feed = 'adj_factor', 'daily_kline', 'fund_daily') AND b.ts_code NOT NULL),
offenders(table_name, trade_date, rule, severity) AS (
    (SELECT feed, trade_date, 'duplicate_key', 'fail' FROM factors
        QUALIFY count(*) OVER (PARTITION BY feed, trade_date, ts_code) > 1)
    UNION ALL SELECT feed, trade_date, 'positive_adj_factor', 'fail' FROM factors WHERE coalesce(adj_factor, 0) <= 0
    UNION ALL (SELECT feed, trade_date, 'adjustment_market_coverage', 'warn' FROM codes
        QUALIFY avg(covered::INT) OVER (PARTITION BY feed, trade_date) < 0.95 AND NOT covered))
SELECT *, count(*) AS n_bad FROM offenders GROUP BY ALL"""

STREAM_SPLIT_DELIVERIES = f"""
WITH kept(table_name, index_code, trade_date, code) AS (
    SELECT table_name, '', day, ts_code FROM {STORED_DATED_ROWS}
        WHERE table_name IN ('stock_st', 'suspend_d', 'adj_factor') AND day IN {TRADING_DAYS}
    UNION ALL SELECT 'index_weight', index_code, trade_date, con_code FROM {STORED_WEIGHTS}),
findings AS (SELECT table_name, trade_date, count(*) AS n, sum(n_bad)::BIGINT AS bad FROM ({STREAM_FACTOR_CHECKS})
    WHERE severity = 'fail' GROUP BY ALL)
SELECT table_name, index_code, trade_date, count(*) AS n_rows, count(DISTINCT code) AS n_codes,
    coalesce(n, 0) AS n_findings, coalesce(bad, 0) AS n_bad
FROM kept LEFT JOIN findings USING (table_name, trade_date) GROUP BY ALL"""

STREAM_MINUTE_SUMS = MINUTE_SUMS_WITH_COUNTS

STREAM_NEWS_ITEMS = f"""
SELECT *, (SELECT count(*) FROM ({NEWS_REVISIONS}) r WHERE r.news_id = i.news_id) AS n_revisions FROM ({SYNC_NEWS}) i"""

STREAM_RETURN_JUMPS = ADJUSTED_RETURN_JUMPS
