"""DuckDB reference queries for the calendar plans."""

from tapehouse.plans.shared_sql import CALENDAR, to_date_sql

PERIOD_END_DAYS = f"""
SELECT exchange, cal_date, yearweek(day) IS DISTINCT FROM yearweek(lead(day) OVER w) AS is_week_end,
    last_day(day) IS DISTINCT FROM last_day(lead(day) OVER w) AS is_month_end
FROM (SELECT *, {to_date_sql("cal_date")} AS day FROM {CALENDAR})
WHERE is_open = '1' AND cal_date BETWEEN '20240801' AND '20250226' WINDOW w AS (PARTITION BY exchange ORDER BY day)"""

TRADING_DAY_FLAGS = f"""
SELECT b.seq, ts_code, trade_date, i.exchange, c.seq IS NOT NULL AS in_calendar,
    c.seq IS NULL OR c.is_open IS NOT DISTINCT FROM '1' AS is_open
FROM daily_bars b LEFT JOIN instruments i USING (ts_code)
LEFT JOIN {CALENDAR} c ON c.exchange = i.exchange AND cal_date = trade_date"""

_LISTED_DAYS = f"""(SELECT feed, ts_code, unnest(generate_series(
    {to_date_sql("list_date")}, coalesce({to_date_sql("delist_date")}, DATE '2025-02-28'), INTERVAL 1 DAY)) AS day
    FROM instruments)"""

MONTH_WINDOWS = f"""
SELECT ts_code, strftime(min(day), '%Y%m%d') AS win_start, strftime(max(day), '%Y%m%d') AS win_end, count(*) AS n_days
FROM {_LISTED_DAYS} GROUP BY ts_code, last_day(day)"""

WEEK_WINDOWS = f"""
SELECT DISTINCT ts_code, yearweek(day)::VARCHAR AS week, strftime(date_trunc('week', day), '%Y%m%d') AS monday
FROM {_LISTED_DAYS} WHERE feed IN ('fut_basic', 'opt_basic')"""
