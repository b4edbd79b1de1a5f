"""DuckDB SQL reference queries for the read plans."""

from tapehouse.plans.loads_sql import SYNC_HOLDER_TRADES
from tapehouse.plans.markets_sql import MINUTE_DAILY_SUMS
from tapehouse.plans.shared_sql import (
    BARS,
    CALENDAR,
    IN_PERIOD,
    IN_QUARTER,
    PERIOD_DAYS,
    INDUSTRY_MEMBERSHIPS,
    STORED_DATED_ROWS,
    STORED_MINUTES,
    STORED_WEIGHTS,
    VALUATIONS,
    first_delivery_sql,
)

QUERY_BY_NAME = f"""
SELECT api_name, count(day) AS n_rows, count(DISTINCT ts_code) AS n_codes, min(day) AS first_date, max(day) AS last_date
FROM (SELECT unnest(['daily', 'index_daily', 'fund_daily', 'fut_daily', 'fut_weekly', 'fut_monthly', 'opt_daily',
    'adj_factor', 'fund_adj', 'stock_st', 'suspend_d', 'daily_basic', 'stk_limit']) AS api_name)
LEFT JOIN {STORED_DATED_ROWS} ON api_name = replace(table_name, '_kline', '') AND day {IN_QUARTER} GROUP BY api_name"""

QUERY_DAILY_BARS = f"""
SELECT trade_date, ts_code, close, pct_chg, vol, amount
FROM {first_delivery_sql(BARS, "trade_date", "feed = 'daily_kline'")}
WHERE trade_date {IN_QUARTER}
    AND ts_code IN (SELECT ts_code FROM instruments WHERE feed = 'basic' AND exchange = 'SZSE' AND list_status = 'L')"""

QUERY_VALUATION_PAGE = f"""
SELECT seq, ts_code, trade_date, turnover_rate, pe_ttm, pb, total_mv FROM {first_delivery_sql(VALUATIONS, "trade_date")}
WHERE trade_date >= '20240901' ORDER BY ts_code NULLS LAST, trade_date, seq LIMIT 1000 OFFSET 500"""

QUERY_HOLDER_TRADES = f"""
SELECT ann_date, ts_code, holder_name, change_vol FROM ({SYNC_HOLDER_TRADES}) WHERE holder_type = 'C' AND in_de = 'DE'
ORDER BY ann_date DESC, ts_code NULLS LAST, holder_name NULLS LAST, change_vol NULLS LAST LIMIT 100 OFFSET 5"""

QUERY_MASTERS = """
SELECT api_name, ts_code, name, exchange, list_date, delist_date, order_book_id FROM (
    SELECT 'stock_basic' AS api_name, * FROM instruments WHERE feed = 'basic' AND exchange = 'SSE' AND list_status = 'L'
    UNION ALL SELECT 'etf_basic', * FROM instruments WHERE feed = 'etf_basic' AND index_code = '399300.SZ'
    UNION ALL SELECT 'fut_basic', * FROM instruments WHERE feed = 'fut_basic' AND exchange = 'SHFE'
    UNION ALL SELECT 'opt_basic', * FROM instruments WHERE feed = 'opt_basic' AND exchange = 'SSE' AND call_put = 'C'
    UNION ALL SELECT 'all_instruments', * FROM instruments WHERE feed = 'basic' AND order_book_id IS NOT NULL)"""

QUERY_INDUSTRY_MEMBERS = f"""
SELECT seq, feed, ts_code, l1_code, l1_name, l2_code, l3_code, in_date, out_date FROM {INDUSTRY_MEMBERSHIPS} WHERE is_new = 'Y'"""

QUERY_INDUSTRY_TREE = """
SELECT l3_code AS index_code, l3_name AS industry_name, 'L3' AS level, l2_code AS parent_code
FROM industry_members WHERE feed = 'sw_member' AND l3_code IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY l3_code)"""

QUERY_MINUTE_BARS = f"""
SELECT feed, order_book_id, datetime, trade_date, open, high, low, close, volume, total_turnover, iopv
FROM {STORED_MINUTES} WHERE trade_date BETWEEN '20241209' AND '20250110'
    AND order_book_id IN (SELECT order_book_id FROM instruments WHERE exchange = 'SSE')"""

QUERY_STORED_MINUTE_BARS = f"""
SELECT order_book_id, datetime, req_date, close, volume FROM {STORED_MINUTES}
WHERE feed = 'stock_minute' AND trade_date BETWEEN '20241209' AND '20250110'
    AND req_date >= '20241202' AND req_date IN {PERIOD_DAYS}
    AND order_book_id IN (SELECT order_book_id FROM instruments WHERE status = 'Active')"""

QUERY_MINUTE_SUMS = f"SELECT * EXCLUDE (num_trades) FROM ({MINUTE_DAILY_SUMS})"

QUERY_MINUTE_INSTRUMENTS = """
SELECT order_book_id, symbol, IF(feed = 'basic', 'CS', 'ETF') AS type, 'cn' AS market, status
FROM instruments WHERE feed IN ('basic', 'etf_basic') AND order_book_id IS NOT NULL"""

QUERY_INDEX_WEIGHTS = f"""
SELECT index_code, con_code, trade_date, weight FROM {STORED_WEIGHTS}
WHERE index_code = '399300.SZ' AND trade_date BETWEEN '20240930' AND '20250131'"""

QUERY_TRADE_CALENDAR = f"""
SELECT exchange, cal_date, true AS is_open, pretrade_date FROM {CALENDAR} c
WHERE exchange = 'SSE' AND c.is_open = '1' AND cal_date {IN_PERIOD}"""
