"""DuckDB SQL equivalents of the market aggregation plans."""

from tapehouse.plans.shared_sql import (
    BARS,
    FACTORS,
    INDUSTRY_MEMBERSHIPS,
    STOCK_BARS,
    STORED_MINUTES,
    STORED_NOTICES,
    STORED_WEIGHTS,
    first_arrival_sql,
    first_delivery_sql,
    industry_lookup_sql,
)

_INDEX_BARS = first_arrival_sql(BARS, "index_daily")

INDUSTRY_DAILY_RETURNS = f"""
SELECT l1_code, trade_date, count(*) AS n_stocks, avg(pct_chg) AS mean_pct_chg, sum(amount) AS amount
FROM (SELECT *, {industry_lookup_sql("b")} AS l1_code FROM {STOCK_BARS} b) WHERE l1_code IS NOT NULL GROUP BY ALL"""

TOP_INDUSTRIES = f"""
SELECT feed, row_number() OVER (PARTITION BY feed ORDER BY count(*) DESC, l1_code, l1_name) AS place,
    l1_code, l1_name, count(*) AS n_members
FROM {INDUSTRY_MEMBERSHIPS} WHERE is_new = 'Y' AND ts_code IS NOT NULL AND l1_name IS NOT NULL
GROUP BY feed, l1_code, l1_name QUALIFY place <= 10"""

INDEX_REPLICATION = f"""
WITH members AS (SELECT index_code, trade_date AS snapshot_date, con_code, max(weight) AS weight
    FROM {STORED_WEIGHTS} WHERE weight > 0 GROUP BY ALL),
quotes AS (SELECT ts_code AS index_code, trade_date, pct_chg AS index_pct,
    (SELECT max(w.trade_date) FROM index_weight w WHERE w.index_code = i.ts_code AND w.trade_date < i.trade_date)
        AS snapshot_date FROM {_INDEX_BARS} i)
SELECT index_code, q.trade_date, count(*) AS n_used, weighted_avg(pct_chg, weight) AS replicated_pct, index_pct
FROM quotes q JOIN members USING (index_code, snapshot_date)
JOIN {STOCK_BARS} b ON b.ts_code = con_code AND b.trade_date = q.trade_date WHERE pct_chg IS NOT NULL GROUP BY ALL"""

FIT_STOCK_BETAS = f"""
SELECT b.ts_code, count(*) AS n_days, regr_intercept(b.pct_chg, i.pct_chg) AS alpha,
    covar_pop(b.pct_chg, i.pct_chg) / var_pop(i.pct_chg) AS beta
FROM {STOCK_BARS} b JOIN {_INDEX_BARS} i ON i.trade_date = b.trade_date AND i.ts_code = '399300.SZ'
WHERE b.pct_chg IS NOT NULL AND i.pct_chg IS NOT NULL
GROUP BY b.ts_code HAVING count(*) >= 20 AND count(DISTINCT i.pct_chg) > 1"""

ETF_TRACKING_ERROR = f"""
WITH kept AS (SELECT ts_code, index_code, trade_date, b.close * adj_factor AS worth, level
    FROM instruments e JOIN {first_arrival_sql(BARS, "fund_daily")} b USING (ts_code)
    JOIN {first_arrival_sql(FACTORS, "fund_adj")} USING (ts_code, trade_date)
    JOIN (SELECT ts_code AS index_code, trade_date, close AS level FROM {_INDEX_BARS}) USING (index_code, trade_date)
    WHERE e.feed = 'etf_basic' AND worth > 0 AND level > 0),
steps AS (SELECT a.ts_code, a.index_code, a.worth / b.worth - a.level / b.level AS gap
    FROM kept a ASOF JOIN kept b ON a.ts_code = b.ts_code AND a.trade_date > b.trade_date)
SELECT ts_code, index_code, count(*) AS n_days, avg(gap) AS mean_diff, stddev_samp(gap) AS tracking_error
FROM steps GROUP BY ALL HAVING count(*) >= 2"""

FUTURES_MAIN_CONTRACTS = f"""
SELECT *, coalesce(ts_code != lag(ts_code) OVER (PARTITION BY fut_code ORDER BY trade_date), false) AS rolled
FROM (SELECT fut_code, trade_date, ts_code, close, settle, oi
    FROM {first_arrival_sql(BARS, "fut_daily")} JOIN instruments i USING (ts_code)
    WHERE i.feed = 'fut_basic' AND fut_code IS NOT NULL AND oi IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fut_code, trade_date ORDER BY oi DESC, ts_code) = 1)"""

OPTION_ACTIVITY = f"""
SELECT opt_code, trade_date, count(*) AS n_contracts,
    sum(IF(call_put = 'C', coalesce(vol, 0), 0)) AS call_vol, sum(IF(call_put = 'P', coalesce(vol, 0), 0)) AS put_vol,
    sum(IF(call_put = 'C', coalesce(oi, 0), 0)) AS call_oi, sum(IF(call_put = 'P', coalesce(oi, 0), 0)) AS put_oi,
    put_vol / nullif(call_vol, 0) AS put_call_ratio
FROM {first_arrival_sql(BARS, "opt_daily")} JOIN instruments i USING (ts_code)
WHERE i.feed = 'opt_basic' AND opt_code IS NOT NULL AND call_put IN ('C', 'P') GROUP BY opt_code, trade_date"""

CATEGORY_COUNTS = f"""
SELECT *, count(*) AS n_rows FROM (
    SELECT 'master' AS tally, exchange AS group_1, list_status AS group_2 FROM instruments WHERE feed = 'basic'
    UNION ALL SELECT 'st_type', notice_date, type_name FROM {STORED_NOTICES} WHERE feed = 'stock_st')
WHERE group_1 IS NOT NULL AND group_2 IS NOT NULL GROUP BY ALL"""

DECODED_STATUS_COUNTS = f"""
SELECT *, count(*) AS n_rows FROM (
    SELECT 'limit_status' AS tally, trade_date,
        CASE limit_status WHEN 1 THEN '涨停' WHEN -1 THEN '跌停' WHEN 0 THEN '正常' END AS label
    FROM {first_delivery_sql("daily_basic", "trade_date")}
    UNION ALL SELECT 'suspend_type', notice_date, CASE suspend_type WHEN 'S' THEN '全天停牌' WHEN 'R' THEN '临时停牌' END
    FROM {first_delivery_sql("stock_notices", "notice_date", "feed = 'suspend_d'")})
WHERE label IS NOT NULL GROUP BY ALL"""

MINUTE_SUMS_WITH_COUNTS = f"""
SELECT feed, order_book_id, trade_date, count(*) AS n_bars, sum(volume) AS volume,
    sum(total_turnover) AS total_turnover, sum(num_trades) AS num_trades
FROM {STORED_MINUTES} WHERE order_book_id IS NOT NULL AND datetime IS NOT NULL GROUP BY ALL"""

MINUTE_DAILY_SUMS = f"SELECT * EXCLUDE (n_bars) FROM ({MINUTE_SUMS_WITH_COUNTS})"

MINUTE_PROFILE = f"""
SELECT feed, count(*) AS n_rows, min(datetime) AS min_datetime, max(datetime) AS max_datetime,
    min(req_date) AS first_partition, max(req_date) AS last_partition, count(DISTINCT trade_date) AS trade_dates,
    count(DISTINCT order_book_id) AS symbols
FROM {STORED_MINUTES} GROUP BY feed"""

_STOCK_AND_ETF_BARS = first_arrival_sql(
    f"(SELECT * FROM {BARS} WHERE feed IN ('daily_kline', 'fund_daily'))"
)

RECONCILE_MINUTE_WITH_DAILY = f"""
SELECT ts_code, trade_date, n_bars, volume AS minute_volume, 100 * vol AS daily_volume,
    CASE abs(volume - 100 * vol) < 1 WHEN true THEN 'match' WHEN false THEN 'mismatch' ELSE 'unknown' END AS verdict
FROM (SELECT ts_code, trade_date, count(*) AS n_bars, sum(volume) AS volume
    FROM {STORED_MINUTES} JOIN instruments USING (order_book_id) WHERE datetime IS NOT NULL GROUP BY ALL)
LEFT JOIN {_STOCK_AND_ETF_BARS} USING (ts_code, trade_date)"""

RESAMPLE_MINUTE_BARS = f"""
SELECT feed, order_book_id, minutes::BIGINT AS minutes,
    time_bucket(to_minutes(minutes), datetime - INTERVAL 1 MICROSECOND, datetime::DATE + opens) + to_minutes(minutes)
        AS bar_end,
    count(*) AS n_bars, first(open ORDER BY datetime, open DESC) FILTER (open NOT NULL) AS open, max(high) AS high,
    min(low) AS low, last(close ORDER BY datetime, close) FILTER (close NOT NULL) AS close, sum(volume) AS volume,
    sum(total_turnover) AS total_turnover
FROM {STORED_MINUTES}
JOIN (VALUES (TIME '09:30', TIME '11:30'), (TIME '13:00', TIME '15:00')) sessions(opens, closes)
    ON datetime::TIME > opens AND datetime::TIME <= closes
JOIN (VALUES (5), (15), (30), (60)) lengths(minutes) ON true
WHERE order_book_id NOT NULL AND trade_date = req_date GROUP BY ALL"""
