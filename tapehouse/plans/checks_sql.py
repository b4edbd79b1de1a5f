"""DuckDB reference queries for the quality and audit plans. Free-text messages and samples are omitted."""

from tapehouse.plans.prices_sql import build_return_jumps_sql
from tapehouse.plans.shared_sql import (
    BAR_FEEDS,
    BARS,
    CALENDAR,
    FACTORS,
    IN_PERIOD,
    LIMITS,
    PERIOD_DAYS,
    STORED_DATED_ROWS,
    STORED_MINUTES,
    TRADING_DAYS,
    first_delivery_sql,
)

_TARGETS = """(VALUES ('daily_kline', 'stock'), ('adj_factor', 'stock'), ('index_daily', 'index'),
    ('fund_daily', 'etf'), ('fund_adj', 'etf'), ('fut_daily', 'futures'), ('opt_daily', 'options'))
    targets(feed, market)"""
_OPEN_DATES = f"""(SELECT DISTINCT feed, cal_date AS trade_date FROM {_TARGETS} JOIN {CALENDAR}
    ON market = 'options' OR (market = 'futures') != (exchange IN ('SSE', 'SZSE'))
    WHERE is_open = '1' AND cal_date {IN_PERIOD})"""
_FAIL_SEVERITY_RULES = "('duplicate_key', 'positive_prices', 'ohlc_relationship', 'pct_chg_consistency', 'positive_adj_factor')"


def build_findings_sql(dates: str, row_filter: str = "true") -> str:
    """Build a query applying all rules to rows matching ``row_filter`` for the given ``(feed, trade_date)`` pairs."""
    partition_keys = "feed, trade_date"
    return f"""
    WITH dates AS {dates},
    bars AS (SELECT * FROM {first_delivery_sql(BARS, partition_keys, row_filter)} SEMI JOIN dates USING ({partition_keys})),
    factors AS (SELECT * FROM {first_delivery_sql(FACTORS, partition_keys, row_filter)} SEMI JOIN dates USING ({partition_keys})),
    keyed AS (SELECT feed, trade_date, ts_code FROM bars UNION ALL SELECT feed, trade_date, ts_code FROM factors),
    coverage AS (
        SELECT DISTINCT IF(b.feed = 'daily_kline', 'adj_factor', 'fund_adj') AS factor_feed, b.trade_date, b.ts_code,
            f.ts_code IS NOT NULL AS covered
        FROM bars b LEFT JOIN factors f ON f.feed = IF(b.feed = 'daily_kline', 'adj_factor', 'fund_adj')
            AND f.trade_date = b.trade_date AND f.ts_code = b.ts_code
        WHERE b.feed IN ('daily_kline', 'fund_daily') AND b.ts_code IS NOT NULL),
    offenders(table_name, trade_date, rule) AS (
        SELECT feed, trade_date, 'missing_partition' FROM dates ANTI JOIN keyed USING (feed, trade_date)
        UNION ALL (SELECT feed, trade_date, 'duplicate_key' FROM keyed
            QUALIFY count(*) OVER (PARTITION BY feed, trade_date, ts_code) > 1)
        UNION ALL SELECT feed, trade_date, 'positive_vol' FROM bars WHERE coalesce(vol, 0) <= 0
        UNION ALL SELECT feed, trade_date, 'positive_amount' FROM bars WHERE coalesce(amount, 0) <= 0
        UNION ALL SELECT feed, trade_date, 'positive_prices' FROM bars
            WHERE least(coalesce(open, 0), coalesce(high, 0), coalesce(low, 0), coalesce(close, 0)) <= 0
        UNION ALL SELECT feed, trade_date, 'ohlc_relationship' FROM bars
            WHERE high < open OR high < close OR high < low OR low > open OR low > close
        UNION ALL SELECT feed, trade_date, 'pct_chg_consistency' FROM bars
            WHERE pre_close > 0 AND abs((close / pre_close - 1) * 100 - pct_chg) > 0.01
        UNION ALL SELECT feed, trade_date, 'positive_adj_factor' FROM factors WHERE coalesce(adj_factor, 0) <= 0
        UNION ALL (SELECT feed, trade_date, 'adj_factor_jump'
            FROM (SELECT * FROM factors WHERE ts_code IS NOT NULL
                QUALIFY seq = min(seq) OVER (PARTITION BY feed, ts_code, trade_date))
            WINDOW w AS (PARTITION BY feed, ts_code ORDER BY trade_date)
            QUALIFY lag(adj_factor) OVER w > 0 AND abs(adj_factor / lag(adj_factor) OVER w - 1) > 0.5)
        UNION ALL (SELECT factor_feed, trade_date, 'adjustment_market_coverage' FROM coverage c
            WHERE trade_date IN (SELECT trade_date FROM factors f WHERE feed = factor_feed AND f.ts_code IS NOT NULL)
            QUALIFY NOT covered AND avg(covered::INT) OVER (PARTITION BY factor_feed, trade_date) < 0.95)
        UNION ALL SELECT table_name, trade_date, 'adjusted_return_jump' FROM ({build_return_jumps_sql("bars", "factors")}))
    SELECT *, IF(rule IN {_FAIL_SEVERITY_RULES}, 'fail', 'warn') AS severity, count(*) AS n_bad FROM offenders GROUP BY ALL"""


QUALITY_CHECK_BARS = (
    f"SELECT * FROM ({build_findings_sql(_OPEN_DATES)}) WHERE table_name IN {BAR_FEEDS}"
)
QUALITY_CHECK_FACTORS = f"SELECT * FROM ({build_findings_sql(_OPEN_DATES)}) WHERE table_name NOT IN {BAR_FEEDS}"
QUALITY_CHECK_DAILY = build_findings_sql(
    f"(SELECT feed, '20250228' AS trade_date FROM {_TARGETS})"
)

QUALITY_CHECK_STORED_ETFS = f"""
SELECT * FROM ({build_findings_sql(_OPEN_DATES, f"trade_date IN {TRADING_DAYS}")}) WHERE table_name LIKE 'fund%'"""

QUALITY_CHECK_ALL = f"""
SELECT feed AS table_name, market, coalesce(days, 0) AS n_partitions, coalesce(total, 0) AS n_rows,
    (days IS NOT NULL AND warnings IS NULL)::BIGINT AS passed,
    coalesce(warnings, 0) AS n_warn, coalesce(failures, 0) AS n_fail
FROM {_TARGETS}
LEFT JOIN (SELECT feed, count(DISTINCT day) AS days, count(*) AS total
    FROM {STORED_DATED_ROWS} JOIN {_OPEN_DATES} ON feed = table_name AND trade_date = day GROUP BY feed) USING (feed)
LEFT JOIN (SELECT table_name AS feed, count(*) FILTER (severity = 'warn') AS warnings,
    count(*) FILTER (severity = 'fail') AS failures FROM ({build_findings_sql(_OPEN_DATES)}) GROUP BY ALL) USING (feed)"""

AUDIT_MINUTE_STORE = f"""
WITH days AS (
    SELECT feed, req_date FROM minute_bars
    UNION SELECT feed, cal_date FROM (SELECT feed, min(req_date) a, max(req_date) b FROM minute_bars GROUP BY feed)
        JOIN {TRADING_DAYS} ON cal_date BETWEEN a AND b)
SELECT feed, req_date, count(fetched_at) AS n_rows, count(DISTINCT order_book_id) AS symbols,
    min(datetime) AS min_datetime, max(datetime) AS max_datetime,
    count(*) FILTER (trade_date != req_date) AS wrong_date_rows,
    count(fetched_at) FILTER (order_book_id IS NULL OR datetime IS NULL) AS null_key_rows,
    count(*) FILTER (datetime::TIME < TIME '09:31:00' OR datetime::TIME > TIME '15:00:00') AS out_of_session_rows,
    CASE WHEN n_rows = 0 THEN 'missing' WHEN wrong_date_rows + null_key_rows + out_of_session_rows > 0 THEN 'error'
        WHEN n_rows < 100000 THEN 'warn' ELSE 'ok' END AS verdict
FROM days LEFT JOIN {STORED_MINUTES} USING (feed, req_date) GROUP BY feed, req_date"""

AUDIT_DAILY_STORE = f"""
WITH bars AS {first_delivery_sql(BARS, "trade_date", "feed = 'daily_kline'")},
sizes AS (SELECT trade_date, count(*) AS n FROM bars GROUP BY trade_date)
SELECT 'missing_day' AS problem, cal_date AS subject, 0::BIGINT AS n_rows,
    IF(count(*) OVER () <= 10, 'warn', 'fail') AS severity
FROM {PERIOD_DAYS} WHERE cal_date NOT IN (SELECT trade_date FROM sizes)
UNION ALL SELECT 'extra_day', trade_date, n, 'fail' FROM sizes WHERE trade_date NOT IN {PERIOD_DAYS}
UNION ALL (SELECT 'row_count_drop', trade_date, n, 'fail' FROM sizes
    WHERE trade_date IN (SELECT min(trade_date) FROM sizes GROUP BY left(trade_date, 4))
    QUALIFY 2 * n < lag(n) OVER (ORDER BY trade_date))
UNION ALL SELECT 'null_values', name, count(*), 'fail'
FROM (SELECT unnest(['ts_code', 'open', 'high', 'low', 'close', 'vol', 'amount']) AS name,
        unnest([length(ts_code), open, high, low, close, vol, amount]) AS cell
    FROM bars WHERE trade_date = (SELECT max(trade_date) FROM sizes))
WHERE cell IS NULL GROUP BY name"""

LIMIT_BAND_AUDIT = f"""
SELECT trade_date, count(*) AS n_rows,
    count(*) FILTER (round_even(up_limit / nullif(pre_close, 0) * 10000, 0) BETWEEN 10900 AND 12100) AS up_normal,
    count(*) FILTER (round_even(down_limit / nullif(pre_close, 0) * 10000, 0) BETWEEN 7900 AND 9100) AS down_normal
FROM {first_delivery_sql(LIMITS, "trade_date")} WHERE pre_close IS NOT NULL GROUP BY trade_date"""


def _build_redelivery_diff_sql(dataset: str, table_name_expr: str, columns: str) -> str:
    column_structs = ", ".join(
        f"{{name: '{name}', value: IF(isnan({name}), NULL, {name})::DOUBLE}}"
        for name in columns.split()
    )
    return f"""(
    WITH marked AS (SELECT {table_name_expr} AS table_name, trade_date, ts_code, fetched_at, [{column_structs}] AS cells,
            min(fetched_at) OVER day AS stored_at, max(fetched_at) OVER day AS fresh_at
        FROM {dataset} WINDOW day AS (PARTITION BY table_name, trade_date)
        QUALIFY ts_code NOT NULL AND stored_at < fresh_at
            AND seq = min(seq) OVER (PARTITION BY table_name, trade_date, ts_code, fetched_at)),
    flat AS (SELECT * EXCLUDE (cells), unnest(cells, recursive := true) FROM marked)
    SELECT DISTINCT table_name, trade_date, ts_code, IF(s.name = f.name, name, '') AS column_name,
        CASE WHEN s.name IS NULL THEN 'added' WHEN f.name IS NULL THEN 'dropped' ELSE 'changed' END AS kind,
        IF(kind = 'changed', s.value, NULL) AS stored_value, IF(kind = 'changed', f.value, NULL) AS fresh_value,
        fresh_at
    FROM (FROM flat WHERE fetched_at = stored_at) s
    FULL JOIN (FROM flat WHERE fetched_at = fresh_at) f USING (table_name, trade_date, ts_code, name, fresh_at)
    WHERE kind != 'changed' OR s.value IS DISTINCT FROM f.value)"""


_VALUATION_NUMERIC_COLUMNS = "close turnover_rate pe_ttm pb total_share float_share total_mv circ_mv limit_status"

AUDIT_REDELIVERIES = f"""
{_build_redelivery_diff_sql("daily_bars", "feed", "open high low close pre_close change pct_chg vol amount pre_settle settle oi")}
UNION ALL {_build_redelivery_diff_sql("adj_factors", "feed", "adj_factor discount_rate")}
UNION ALL {_build_redelivery_diff_sql("daily_basic", "'daily_basic'", _VALUATION_NUMERIC_COLUMNS)}
UNION ALL {_build_redelivery_diff_sql("stk_limit", "'stk_limit'", "pre_close up_limit down_limit")}"""
