"""DuckDB SQL equivalents of the stock universe plans."""

from tapehouse.plans.shared_sql import (
    BARS,
    IN_QUARTER,
    LIMITS,
    PERIOD_DAYS,
    STOCK_BARS,
    STOCK_FACTORS,
    STOCK_VALUATIONS,
    STORED_WEIGHTS,
    TRADING_DAYS,
    to_date_sql,
    first_arrival_sql,
    first_delivery_sql,
    industry_lookup_sql,
)

_COMPLETE_DATES = """(SELECT trade_date FROM daily_bars WHERE feed = 'daily_kline'
    INTERSECT SELECT trade_date FROM daily_basic INTERSECT SELECT trade_date FROM stk_limit)"""
_DAYS = f"(SELECT cal_date FROM {TRADING_DAYS} WHERE cal_date IN {_COMPLETE_DATES})"
_DAY = to_date_sql("cal_date")
_POOL_DAYS = f"""(SELECT cal_date AS trade_date, unnest(['univ_research_base', 'univ_trade_base', 'univ_trade_smallcap',
    'univ_trade_hs300', 'univ_trade_zz500', 'univ_trade_zz1000']) AS universe FROM {_DAYS})"""


def _build_liquidity_sql(days: str) -> str:
    return f"""
    SELECT ts_code, cal_date AS trade_date, avg(amount) AS avg_amount_20d, min(bar_date) AS oldest_date,
        avg(amount) >= 10000 AS is_liquid
    FROM (SELECT ts_code, cal_date, trade_date AS bar_date, amount
        FROM {days} JOIN {STOCK_BARS} ON trade_date BETWEEN strftime({_DAY} - 90, '%Y%m%d') AND cal_date
        QUALIFY row_number() OVER (PARTITION BY ts_code, cal_date ORDER BY trade_date DESC) <= 20)
    GROUP BY ts_code, cal_date HAVING count(amount) = 20"""


def _has_notice(condition: str) -> str:
    return f"""EXISTS (SELECT 1 FROM stock_notices n
        WHERE n.ts_code = i.ts_code AND notice_date = cal_date AND {condition})"""


TRAILING_LIQUIDITY = _build_liquidity_sql(PERIOD_DAYS)

_ONE_PRICE = "b.open = b.high AND b.high = b.low AND b.low = b.close"
_DETAIL = f"""(
SELECT cal_date AS trade_date, i.ts_code,
    regexp_matches(i.ts_code, '[.](SH|SZ|BJ)$') AND NOT regexp_matches(coalesce(symbol, ''), '^(200|900)')
        AND upper(market) IS DISTINCT FROM 'CDR' AS is_common,
    coalesce({to_date_sql("list_date")} <= {_DAY}, false)
        AND coalesce({to_date_sql("delist_date")} > {_DAY}, true) AS is_listed,
    coalesce({to_date_sql("list_date")} <= {_DAY} - 183, false) AS is_old_enough,
    {_has_notice("n.feed = 'stock_st'")} AS is_st,
    {_has_notice("n.feed = 'suspend_d' AND suspend_type = 'S'")} AS is_suspended,
    coalesce(q.is_liquid, false) AS is_liquid,
    total_mv NOT NULL AND row_number() OVER by_size > floor(0.02 * count(total_mv) OVER by_day) AS passes_research_mv,
    total_mv NOT NULL AND row_number() OVER by_size > floor(0.05 * count(total_mv) OVER by_day) AS passes_trade_mv,
    coalesce({_ONE_PRICE} AND abs(b.close - up_limit) < 0.01, false) AS locked_up,
    coalesce({_ONE_PRICE} AND abs(b.close - down_limit) < 0.01, false) AS locked_down,
    total_mv, pb, industry, b.close
FROM instruments i JOIN {_DAYS} ON i.feed = 'basic'
LEFT JOIN {STOCK_BARS} b ON b.ts_code = i.ts_code AND b.trade_date = cal_date
LEFT JOIN {STOCK_VALUATIONS} v ON v.ts_code = i.ts_code AND v.trade_date = cal_date
LEFT JOIN {first_arrival_sql(LIMITS)} l ON l.ts_code = i.ts_code AND l.trade_date = cal_date
LEFT JOIN ({_build_liquidity_sql(_DAYS)}) q ON q.ts_code = i.ts_code AND q.trade_date = cal_date
WINDOW by_day AS (PARTITION BY cal_date), by_size AS (PARTITION BY cal_date ORDER BY total_mv NULLS LAST, i.ts_code))"""

UNIVERSE_DETAIL = f"SELECT * EXCLUDE (total_mv, pb, industry, close) FROM {_DETAIL}"

_RESEARCH = f"""(SELECT * FROM {_DETAIL}
    WHERE is_common AND is_listed AND is_old_enough AND NOT is_st AND is_liquid AND passes_research_mv)"""

BUILD_UNIVERSES = f"""
WITH research AS {_RESEARCH},
trade AS (SELECT * FROM research WHERE passes_trade_mv AND NOT is_suspended AND NOT locked_up AND NOT locked_down)
SELECT trade_date, 'univ_research_base' AS universe, ts_code FROM research
UNION ALL SELECT trade_date, 'univ_trade_base', ts_code FROM trade
UNION ALL (SELECT trade_date, 'univ_trade_smallcap', ts_code FROM trade
    QUALIFY 5 * row_number() OVER (PARTITION BY trade_date ORDER BY total_mv, ts_code)
        <= count(*) OVER (PARTITION BY trade_date))
UNION ALL SELECT DISTINCT t.trade_date, pool, ts_code
FROM trade t JOIN index_weight w ON con_code = ts_code
JOIN (VALUES ('399300.SZ', 'univ_trade_hs300'), ('000905.SH', 'univ_trade_zz500'), ('000852.SH', 'univ_trade_zz1000'))
    p(index_code, pool) USING (index_code)
WHERE w.trade_date = (SELECT max(x.trade_date) FROM index_weight x
    WHERE x.index_code = w.index_code AND x.trade_date <= t.trade_date)"""

_IS_LOADED_DAY = f"trade_date IN {PERIOD_DAYS}"

# Reuse BUILD_UNIVERSES, shadowing the input tables with CTEs that select only their stored rows.
BUILD_UNIVERSES_FROM_STORE = f"""
WITH daily_bars AS {first_delivery_sql("main.daily_bars", "feed, trade_date", _IS_LOADED_DAY)},
daily_basic AS {first_delivery_sql("main.daily_basic", "trade_date", _IS_LOADED_DAY)},
stk_limit AS {first_delivery_sql("main.stk_limit", "trade_date", _IS_LOADED_DAY)},
stock_notices AS {first_delivery_sql("main.stock_notices", "feed, notice_date", "feed = 'stock_st' OR suspend_type = 'S'")},
index_weight AS {first_delivery_sql("main.index_weight", "index_code, trade_date", "trade_date >= '20160101'")}
SELECT * FROM ({BUILD_UNIVERSES})"""

BUILD_UNIVERSES_INCREMENTAL = f"""
SELECT trade_date, universe, count(ts_code) AS n_members, IF(trade_date <= '20241231', 'skipped', 'built') AS action,
    (SELECT max(trade_date) FROM {_COMPLETE_DATES}) AS end_date
FROM {_POOL_DAYS} LEFT JOIN ({BUILD_UNIVERSES}) USING (trade_date, universe)
WHERE trade_date >= '20240801' GROUP BY trade_date, universe"""

QUERY_UNIVERSE = f"""
SELECT * FROM ({BUILD_UNIVERSES}) WHERE universe = 'univ_trade_hs300' AND trade_date {IN_QUARTER}"""

INDEX_MEMBERS_ASOF = f"""
SELECT t.index_code, cal_date AS trade_date, con_code, snapshot_date, max(weight) AS weight
FROM (SELECT index_code, cal_date, max(trade_date) AS snapshot_date
    FROM index_weight JOIN {PERIOD_DAYS} ON trade_date <= cal_date GROUP BY ALL) t
JOIN {STORED_WEIGHTS} w ON w.index_code = t.index_code AND w.trade_date = snapshot_date
WHERE con_code IS NOT NULL GROUP BY t.index_code, cal_date, con_code, snapshot_date"""

RESEARCH_PANEL = f"""
SELECT trade_date, ts_code, close * adj_factor AS adj_close, total_mv, pb, {industry_lookup_sql("m")} AS l1_code
FROM {_RESEARCH} m LEFT JOIN {STOCK_FACTORS} USING (ts_code, trade_date)"""

_FORWARD_RETURN_CTES = f"""worth AS (SELECT ts_code, trade_date, close * adj_factor AS amount
    FROM {STOCK_BARS} JOIN {STOCK_FACTORS} USING (ts_code, trade_date) WHERE close * adj_factor > 0),
gains AS (SELECT a.ts_code, a.trade_date, b.amount / a.amount - 1 AS gain
    FROM worth a ASOF JOIN worth b ON a.ts_code = b.ts_code AND a.trade_date < b.trade_date)"""

UNIVERSE_FORWARD_RETURNS = f"""
WITH {_FORWARD_RETURN_CTES}
SELECT trade_date, universe, count(*) AS n_members, count(gain) AS n_returns, avg(gain) AS mean_return
FROM ({BUILD_UNIVERSES}) LEFT JOIN gains USING (ts_code, trade_date) GROUP BY trade_date, universe"""

NEUTRALIZE_VALUE_FACTOR = f"""
WITH centred AS (
    SELECT trade_date, ts_code, 1 / pb AS factor, 1 / pb - avg(1 / pb) OVER peers AS y,
        ln(total_mv) - avg(ln(total_mv)) OVER peers AS x
    FROM {_RESEARCH} WHERE pb > 0 AND total_mv > 0 WINDOW peers AS (PARTITION BY trade_date, industry))
SELECT trade_date, ts_code, factor,
    factor - y + x * IF(sum(x * x) OVER by_day < 1e-20, 0, sum(x * y) OVER by_day / sum(x * x) OVER by_day) AS fitted,
    round(factor - fitted, 6) AS residual
FROM centred WINDOW by_day AS (PARTITION BY trade_date)"""

BACKTEST_UNIVERSES = f"""
WITH prices AS (SELECT ts_code, trade_date AS since, close * adj_factor AS price
    FROM {STOCK_BARS} JOIN {STOCK_FACTORS} USING (ts_code, trade_date) WHERE close > 0 AND adj_factor > 0),
periods AS (SELECT min(cal_date) AS bought, coalesce(lead(min(cal_date)) OVER (ORDER BY min(cal_date)), '9') AS sold
    FROM {_DAYS} GROUP BY left(cal_date, 6)),
holdings AS (SELECT universe, trade_date AS bought, m.ts_code, 1 / price / count(*) OVER portfolio AS shares
    FROM ({BUILD_UNIVERSES}) m ASOF JOIN prices p ON m.ts_code = p.ts_code AND trade_date >= since
    WINDOW portfolio AS (PARTITION BY universe, trade_date)),
worth AS (SELECT universe, bought, sold, cal_date, count(*) AS n_held, sum(shares * price) AS growth
    FROM (SELECT * FROM holdings JOIN periods USING (bought) JOIN {_DAYS} ON cal_date BETWEEN bought AND sold) h
    ASOF JOIN prices p ON h.ts_code = p.ts_code AND cal_date >= since GROUP BY ALL),
navs AS (SELECT trade_date, d.universe, coalesce(max(n_held) FILTER (sold > trade_date), 0) AS n_held,
        coalesce(product(growth), 1) AS nav
    FROM {_POOL_DAYS} d LEFT JOIN worth w ON w.universe = d.universe AND cal_date = least(sold, trade_date)
    GROUP BY ALL),
levels AS (SELECT cal_date AS trade_date, close FROM {_DAYS}
    ASOF LEFT JOIN (SELECT * FROM {first_arrival_sql(BARS, "index_daily")} WHERE ts_code = '399300.SZ' AND close > 0)
    ON cal_date >= trade_date)
SELECT trade_date, universe, n_held, nav, max(nav) OVER (PARTITION BY universe ORDER BY trade_date) AS peak_nav,
    close / (SELECT close FROM levels ORDER BY trade_date LIMIT 1) AS benchmark_nav
FROM navs JOIN levels USING (trade_date)"""

_QUINTILE_RETURNS = ", ".join(
    f"avg(gain) FILTER (quintile = {n}) AS q{n}_return" for n in range(1, 6)
)

EVALUATE_STOCK_FACTORS = f"""
WITH {_FORWARD_RETURN_CTES},
observed AS (SELECT trade_date, ts_code, gain, unnest(['pb', 'pe_ttm', 'total_mv', 'turnover_rate']) AS factor,
        unnest([pb, pe_ttm, total_mv, turnover_rate]) AS x
    FROM {STOCK_VALUATIONS} JOIN gains USING (ts_code, trade_date) SEMI JOIN {_RESEARCH} USING (ts_code, trade_date)),
ranked AS (SELECT *, (rank() OVER by_value + count(*) OVER by_value) / 2 AS x_rank,
        (rank() OVER by_gain + count(*) OVER by_gain) / 2 AS gain_rank,
        5 * (row_number() OVER (test ORDER BY x, ts_code) - 1) // count(*) OVER test + 1 AS quintile
    FROM observed WHERE x NOT NULL AND gain NOT NULL
    WINDOW test AS (PARTITION BY trade_date, factor), by_value AS (PARTITION BY trade_date, factor ORDER BY x),
        by_gain AS (PARTITION BY trade_date, factor ORDER BY gain))
SELECT trade_date, factor, count(*) AS n_stocks,
    IF(min(x) < max(x) AND min(gain) < max(gain), round(corr(x_rank, gain_rank), 9), NULL) AS rank_ic,
    {_QUINTILE_RETURNS}
FROM ranked GROUP BY trade_date, factor"""
