"""DuckDB reference queries for the load plans."""

from tapehouse.plans.financials_sql import SYNC_FINANCIAL_MIRROR
from tapehouse.plans.shared_sql import (
    BAR_FEEDS,
    BARS,
    CALENDAR,
    DATED_ROWS,
    IN_PERIOD,
    MINUTES,
    PERIOD_DAYS,
    POOL_INDICES,
    STORED_DATED_ROWS,
    STORED_NOTICES,
    STORED_WEIGHTS,
    to_date_sql,
    first_delivery_sql,
)

SYNC_TRADE_CALENDAR = f"""
SELECT exchange, cal_date, CASE is_open WHEN '1' THEN true WHEN '0' THEN false END AS is_open, pretrade_date,
    (SELECT min(reach) FROM (SELECT max(cal_date) AS reach FROM trade_cal GROUP BY exchange)) AS covered_to
FROM {CALENDAR}"""

SYNC_INSTRUMENT_MASTERS = """
SELECT ts_code, feed AS table_name, symbol, name, exchange, list_status, list_date, delist_date FROM instruments"""

SYNC_DAILY_BARS = f"""
SELECT seq, feed, ts_code, trade_date, open, high, low, close, pre_close, change, pct_chg, vol, amount, settle, oi
FROM {first_delivery_sql(BARS, "feed, trade_date")}
WHERE feed IN {BAR_FEEDS} AND trade_date {IN_PERIOD} AND (feed = 'index_daily' OR trade_date IN {PERIOD_DAYS})"""

SYNC_STOCK_LISTS = f"""
SELECT f.feed, cal_date AS trade_date, IF(count(n.feed) = 0, 'empty', 'written') AS status,
    count(n.feed) AS n_rows, count(DISTINCT ts_code) AS n_codes
FROM (VALUES ('stock_st'), ('suspend_d')) f(feed) JOIN {PERIOD_DAYS} ON true
LEFT JOIN {STORED_NOTICES} n ON n.feed = f.feed AND notice_date = cal_date GROUP BY f.feed, cal_date"""

SYNC_HOLDER_TRADES = f"""
SELECT DISTINCT ts_code, notice_date AS ann_date, holder_name, holder_type, in_de, change_vol, change_ratio,
    after_share, after_ratio, avg_price, total_share
FROM {STORED_NOTICES} WHERE feed = 'stk_holdertrade' AND notice_date {IN_PERIOD}"""

_PERIOD_ENDS = f"""(
    SELECT 'fut_weekly' AS table_name, max(cal_date) AS day FROM {PERIOD_DAYS} GROUP BY yearweek({to_date_sql("cal_date")})
    UNION ALL SELECT 'fut_monthly', max(cal_date) FROM {PERIOD_DAYS} GROUP BY left(cal_date, 6))"""

SYNC_FUTURES_PERIODS = f"""
SELECT seq, feed, ts_code, trade_date, exchange, open, high, low, close, settle, vol, amount, oi
FROM {first_delivery_sql(BARS, "feed, trade_date")} JOIN {_PERIOD_ENDS} ON feed = table_name AND trade_date = day"""

SYNC_INDEX_WEIGHTS = f"""
SELECT index_code, con_code, trade_date, weight FROM {STORED_WEIGHTS}
WHERE index_code IN {POOL_INDICES} AND trade_date BETWEEN '20160101' AND '20250228'"""

SYNC_INDUSTRY_MEMBERS = f"""
SELECT * EXCLUDE (fetched_at)
FROM (SELECT * FROM industry_members
    WHERE strftime(fetched_at, '%Y%m%d') NOT IN
        (SELECT cal_date FROM {CALENDAR} WHERE exchange = 'SSE' AND is_open IS DISTINCT FROM '1')
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY feed))
QUALIFY seq = max(seq) OVER (PARTITION BY feed, ts_code, l3_code, in_date)"""

_IS_ACTIVE = (
    "order_book_id IN (SELECT order_book_id FROM instruments WHERE status = 'Active')"
)

SYNC_MINUTE_BARS = f"""
SELECT feed, req_date, order_book_id, datetime, strftime(datetime, '%Y%m%d') AS trade_date, open, high, low, close,
    volume, total_turnover, num_trades, iopv
FROM {first_delivery_sql(MINUTES, "feed, req_date", _IS_ACTIVE)}
WHERE req_date >= '20241202' AND req_date IN {PERIOD_DAYS}"""

# File sizes are omitted because they depend on the storage format.
BACKFILL_MINUTE_HISTORY = f"""
SELECT cal_date AS trade_date,
    CASE WHEN count(feed) = 0 THEN 'failed' WHEN cal_date <= '20241204' THEN 'skipped' ELSE 'success' END AS status,
    IF(status = 'success', count(feed), NULL) AS n_rows,
    IF(status = 'success', count(DISTINCT order_book_id), NULL) AS symbols
FROM {PERIOD_DAYS} LEFT JOIN ({SYNC_MINUTE_BARS}) ON req_date = cal_date AND feed = 'stock_minute'
WHERE cal_date >= '20241202' GROUP BY cal_date"""

SYNC_STOCK_GROUP = f"""
WITH days AS (
    SELECT t.table_name, cal_date, count(day) AS n
    FROM (VALUES ('daily_kline'), ('adj_factor'), ('daily_basic'), ('stock_st'), ('suspend_d'), ('stk_limit'))
        t(table_name) JOIN {PERIOD_DAYS} ON true
    LEFT JOIN {STORED_DATED_ROWS} r ON r.table_name = t.table_name AND day = cal_date GROUP BY ALL),
runs AS (
    SELECT 1::BIGINT AS run_no, *, false AS was_stored FROM days WHERE cal_date <= '20241231'
    UNION ALL SELECT 2, *, cal_date <= '20241231' AND (n > 0 OR table_name IN ('stock_st', 'suspend_d'))
    FROM days WHERE cal_date >= '20241001')
SELECT run_no, table_name, count(*) FILTER (NOT was_stored AND n > 0) AS written_days,
    count(*) FILTER (NOT was_stored AND n = 0) AS empty_days, count(*) FILTER (was_stored) AS skipped_days,
    sum(IF(was_stored, 0, n))::BIGINT AS n_rows, max(cal_date) AS last_date
FROM runs GROUP BY run_no, table_name"""

SYNC_ALL_TABLES = f"""
SELECT table_name, count(*) AS n_rows FROM (
    SELECT 'trade_cal' AS table_name FROM {CALENDAR}
    UNION ALL SELECT feed FROM instruments
    UNION ALL SELECT feed FROM ({SYNC_DAILY_BARS})
    UNION ALL SELECT table_name FROM {STORED_DATED_ROWS} WHERE day IN {PERIOD_DAYS}
        AND table_name IN ('adj_factor', 'fund_adj', 'daily_basic', 'stk_limit', 'stock_st', 'suspend_d')
    UNION ALL SELECT 'stk_holdertrade' FROM ({SYNC_HOLDER_TRADES})
    UNION ALL SELECT feed FROM ({SYNC_FUTURES_PERIODS})
    UNION ALL SELECT 'index_weight' FROM ({SYNC_INDEX_WEIGHTS})
    UNION ALL SELECT feed FROM ({SYNC_INDUSTRY_MEMBERS})
    UNION ALL SELECT feed FROM ({SYNC_FINANCIAL_MIRROR})
    UNION ALL SELECT feed FROM ({SYNC_MINUTE_BARS}))
GROUP BY table_name"""

LOAD_STATUS = f"""
SELECT table_name, min(reach) AS last_date FROM (
    SELECT table_name, max(day) AS reach FROM {DATED_ROWS} WHERE table_name != 'suspend_d' GROUP BY table_name
    UNION ALL SELECT feed, max(notice_date) FROM stock_notices WHERE feed = 'suspend_d' GROUP BY feed
    UNION ALL SELECT feed, max(req_date) FROM minute_bars GROUP BY feed
    UNION ALL SELECT 'index_weight', max(trade_date) FROM index_weight WHERE index_code IN {POOL_INDICES}
        GROUP BY index_code
    UNION ALL SELECT 'trade_cal', max(cal_date) FROM trade_cal GROUP BY exchange
    UNION ALL SELECT unnest(['daily_basic', 'stk_limit', 'index_weight', 'trade_cal', 'fut_holding']), NULL)
GROUP BY table_name"""

PENDING_DATES = f"""
WITH loaded AS (SELECT DISTINCT table_name, day FROM {DATED_ROWS} WHERE fetched_at < TIMESTAMP '2025-02-26'),
due AS (
    SELECT * FROM {_PERIOD_ENDS}
    UNION ALL SELECT unnest(['daily_basic', 'stk_limit', 'daily_kline', 'fund_daily', 'fut_daily', 'opt_daily',
        'adj_factor', 'fund_adj']), cal_date FROM {PERIOD_DAYS}
    UNION ALL SELECT 'stk_holdertrade', strftime(d, '%Y%m%d')
    FROM generate_series(DATE '2024-08-01', DATE '2025-02-28', INTERVAL 1 DAY) days(d))
SELECT table_name, day AS due_date,
    NOT EXISTS (SELECT 1 FROM loaded l WHERE l.table_name = p.table_name AND l.day > p.day) AS after_cursor
FROM (SELECT * FROM due EXCEPT SELECT * FROM loaded) p"""

RUN_DAILY_SCHEDULE = f"""
WITH RECURSIVE runs(n, run_date, last_run) AS (VALUES (1, '20250221', ''), (2, '20250224', '20250221'),
    (3, '20250227', '20250224'), (4, '20250228', '20250227')),
arrived AS (
    SELECT run_date, table_name, day, count(*) AS size
    FROM (SELECT table_name, day, fetched_at FROM {STORED_DATED_ROWS} WHERE day IN {PERIOD_DAYS}
        UNION ALL SELECT feed, req_date, fetched_at FROM {first_delivery_sql(MINUTES, "feed, req_date", _IS_ACTIVE)}
        WHERE req_date >= '20241202' AND req_date IN {PERIOD_DAYS})
    JOIN runs ON strftime(fetched_at, '%Y%m%d') <= run_date GROUP BY ALL),
minute_days AS (
    SELECT n, run_date, list(cal_date) FILTER (size NOT NULL) AS present, list(cal_date) FILTER (size IS NULL) AS absent
    FROM (SELECT * FROM runs JOIN {PERIOD_DAYS} ON cal_date <= run_date)
    LEFT JOIN (SELECT run_date, day AS cal_date, size FROM arrived WHERE table_name = 'stock_minute')
    USING (run_date, cal_date) GROUP BY ALL),
minute_runs(n, run_date, reached_before, hole, last_date) AS (
    SELECT n, run_date, '', NULL::VARCHAR, list_max(present) FROM minute_days WHERE n = 1
    UNION ALL
    SELECT n, run_date, start, hole,
        coalesce(list_max([d FOR d IN present IF d > start AND d < coalesce(hole, '9')]), last_date)
    FROM (SELECT *, list_min([d FOR d IN absent IF d > start]) AS hole
        FROM (SELECT m.*, last_date, coalesce(last_date, (m.run_date::INT - 1)::VARCHAR) AS start
            FROM minute_runs r JOIN minute_days m ON m.n = r.n + 1))),
handled AS (
    SELECT run_date, 'stock_minute' AS table_name, reached_before, last_date, hole NOT NULL AS failed FROM minute_runs
    UNION ALL
    SELECT run_date, unnest(['daily_kline', 'adj_factor', 'daily_basic', 'stock_st', 'suspend_d', 'stk_limit']),
        last_run, (SELECT max(cal_date) FROM {PERIOD_DAYS} WHERE cal_date <= run_date), false
    FROM runs)
SELECT h.run_date, h.table_name, count(day) AS written_days, coalesce(sum(size), 0)::BIGINT AS n_rows, last_date, failed
FROM handled h LEFT JOIN arrived a
    ON a.run_date = h.run_date AND a.table_name = h.table_name AND day > reached_before AND day <= last_date
GROUP BY ALL"""
