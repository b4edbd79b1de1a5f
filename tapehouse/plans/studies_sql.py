"""DuckDB SQL reference queries for the research plans that can be expressed in SQL."""

from tapehouse.plans.financials_sql import SYNC_FINANCIAL_MIRROR
from tapehouse.plans.loads_sql import SYNC_HOLDER_TRADES
from tapehouse.plans.news_sql import NEWS_STOCK_MENTIONS
from tapehouse.plans.shared_sql import (
    BARS,
    STOCK_BARS,
    STORED_MINUTES,
    TRADING_DAYS,
    to_date_sql,
    first_arrival_sql,
)

INTRADAY_FACTORS = f"""
WITH bars AS (SELECT * FROM {STORED_MINUTES}
    WHERE order_book_id NOT NULL AND trade_date = req_date AND close > 0
        AND (datetime::TIME > '09:30' AND datetime::TIME <= '11:30'
            OR datetime::TIME > '13:00' AND datetime::TIME <= '15:00')
    QUALIFY row_number() OVER (PARTITION BY feed, order_book_id, datetime
        ORDER BY close DESC, volume DESC NULLS LAST, total_turnover DESC NULLS LAST, iopv DESC NULLS LAST) = 1),
steps AS (SELECT *, ln(close / lag(close) OVER day) AS r, max(close) OVER day AS peak
    FROM bars WINDOW day AS (PARTITION BY feed, order_book_id, trade_date ORDER BY datetime))
SELECT feed, order_book_id, trade_date, count(*) AS n_bars,
    sum(total_turnover) FILTER (volume NOT NULL) / nullif(sum(volume) FILTER (total_turnover NOT NULL), 0) AS vwap,
    sqrt(sum(r * r)) AS realized_vol, sum(IF(r < 0, r * r, 0)) / nullif(sum(r * r), 0) AS downside_share,
    max(1 - close / peak) AS max_drawdown,
    coalesce(sum(volume) FILTER (datetime::TIME > '14:30'), 0) / nullif(sum(volume), 0) AS late_volume_share,
    avg(close / iopv - 1) FILTER (iopv > 0) AS premium
FROM steps GROUP BY ALL"""

EVENT_STUDY_RETURNS = f"""
WITH days AS (SELECT cal_date, row_number() OVER (ORDER BY cal_date) AS n FROM {TRADING_DAYS}),
happenings(event_type, ts_code, day) AS (
    SELECT IF(in_de = 'IN', 'holder_buy', 'holder_sell'), ts_code, ann_date FROM ({SYNC_HOLDER_TRADES})
        WHERE in_de IN ('IN', 'DE')
    UNION SELECT 'earnings', ts_code, ann_date FROM ({SYNC_FINANCIAL_MIRROR}) WHERE feed = 'income'
    UNION SELECT 'news', ts_code, replace(pub_time[:10], '-', '') FROM ({NEWS_STOCK_MENTIONS})
        WHERE pub_time LIKE '____-__-__%'),
placed AS (SELECT *, (SELECT min(n) FROM days WHERE cal_date > day) AS zero FROM happenings
    WHERE {to_date_sql("day")} NOT NULL AND day >= (SELECT min(cal_date) FROM days)),
moves AS (SELECT s.ts_code, n, s.pct_chg - m.pct_chg AS ar
    FROM {STOCK_BARS} s JOIN {first_arrival_sql(BARS, "index_daily")} m USING (trade_date)
    JOIN days ON cal_date = trade_date WHERE m.ts_code = '399300.SZ' AND ar NOT NULL)
SELECT *, sum(mean_ar) OVER (PARTITION BY event_type ORDER BY day_offset) AS cum_ar
FROM (SELECT event_type, n - zero AS day_offset, count(*) AS n_events, avg(ar) AS mean_ar, stddev_samp(ar) AS std_ar
    FROM placed JOIN moves USING (ts_code) WHERE n - zero BETWEEN -10 AND 20 GROUP BY ALL)"""
