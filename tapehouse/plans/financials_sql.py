"""DuckDB reference queries for the financial plans."""

from tapehouse.plans.shared_sql import STOCK_VALUATIONS, to_date_sql

_RECORDS = """(SELECT *, CASE WHEN feed = 'dividend' THEN r.end_date ELSE r.ann_date END AS range_date
    FROM (SELECT seq, feed, ts_code, win_start, win_end, unnest(records) AS r,
        generate_subscripts(records, 1) AS record_no FROM fin_responses))"""

VALIDATE_FINANCIAL_RESPONSES = f"""
SELECT seq, any_value(p.feed) AS feed, any_value(p.ts_code) AS ts_code,
    CASE WHEN bool_or(error IS NOT NULL OR records IS NULL) THEN 'failed'
        WHEN bool_or(record_no > 0 AND r.ts_code IS DISTINCT FROM p.ts_code) THEN 'bad_code'
        WHEN bool_or(record_no > 0 AND range_date IS NULL) THEN 'null_date'
        ELSE 'accepted' END AS verdict,
    count(record_no) AS n_records,
    CASE WHEN verdict = 'accepted' THEN count(*) FILTER (range_date BETWEEN p.win_start AND p.win_end)
        ELSE 0 END AS n_kept
FROM fin_responses p LEFT JOIN {_RECORDS} USING (seq) GROUP BY seq"""

_ACCEPTED_RESPONSES = f"""(SELECT seq, feed, ts_code, win_start, win_end FROM fin_responses
    WHERE seq IN (SELECT seq FROM ({VALIDATE_FINANCIAL_RESPONSES}) WHERE verdict = 'accepted'))"""


def _nan_to_null(field: str) -> str:
    return f"IF(isnan(r.{field}), NULL, r.{field}) AS {field}"


def _extract_extra_field(name: str) -> str:
    return f"list_filter(r.extras, lambda e: e.name = '{name}')[1].value"


SYNC_FINANCIAL_MIRROR = f"""
SELECT feed, ts_code, seq AS response_seq, r.ann_date AS ann_date, r.end_date AS end_date,
    r.report_type AS report_type, r.update_flag AS update_flag, {_nan_to_null("revenue")}, {_nan_to_null("n_income")},
    {_nan_to_null("total_assets")}, {_nan_to_null("total_liab")}, {_nan_to_null("cash_div_tax")}, r.div_proc AS div_proc
FROM {_RECORDS} x
WHERE seq = (SELECT max(a.seq) FROM {_ACCEPTED_RESPONSES} a
    WHERE a.feed = x.feed AND a.ts_code = x.ts_code AND x.range_date BETWEEN a.win_start AND a.win_end)"""

_DAY_AFTER_CURSOR = f"strftime({to_date_sql('last_date')} + 1, '%Y%m%d')"

FINANCIAL_REFRESH_WINDOWS = f"""
WITH RECURSIVE steps AS (SELECT *, row_number() OVER (PARTITION BY feed, ts_code ORDER BY seq) AS n FROM {_ACCEPTED_RESPONSES}),
walk(feed, ts_code, n, last_date) AS (
    SELECT unnest(['income', 'balancesheet', 'dividend']), ts_code, 0::BIGINT, NULL::VARCHAR
    FROM instruments WHERE feed = 'basic'
    UNION ALL
    SELECT w.feed, w.ts_code, s.n,
        CASE WHEN win_start <= '20000101' OR win_start <= {_DAY_AFTER_CURSOR}
            THEN greatest(last_date, win_end) ELSE last_date END
    FROM walk w JOIN steps s ON s.feed = w.feed AND s.ts_code = w.ts_code AND s.n = w.n + 1)
SELECT feed, ts_code, last_date, coalesce({_DAY_AFTER_CURSOR}, '20000101') AS next_start, '20250228' AS next_end
FROM walk QUALIFY n = max(n) OVER (PARTITION BY feed, ts_code) AND coalesce(last_date < '20250228', true)"""

_NUMBER_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"

REFUSED_FINANCIAL_NUMBERS = f"""
SELECT seq, ts_code, e.name AS "column", e.value AS text
FROM (SELECT * FROM (SELECT seq, ts_code, record_no, unnest(r.extras) AS e, generate_subscripts(r.extras, 1) AS place
        FROM {_RECORDS} WHERE feed = 'income')
    QUALIFY place = min(place) OVER (PARTITION BY seq, record_no, e.name))
WHERE e.name IN ('rd_exp', 'ebit', 'ebitda') AND NOT regexp_full_match(e.value, '{_NUMBER_PATTERN}')
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY record_no, place) = 1"""

CONFORM_FINANCIAL_COLUMNS = f"""
SELECT seq AS response_seq, record_no, r.ts_code AS ts_code, r.end_date AS end_date, {_nan_to_null("revenue")},
    {_extract_extra_field("rd_exp")}::DOUBLE AS rd_exp, {_extract_extra_field("ebit")}::DOUBLE AS ebit, {_extract_extra_field("ebitda")}::DOUBLE AS ebitda,
    {_extract_extra_field("carbon_cost")} AS carbon_cost
FROM {_RECORDS} WHERE feed = 'income' AND seq NOT IN (SELECT seq FROM ({REFUSED_FINANCIAL_NUMBERS}))"""

QUERY_FINANCIAL_TABLES = f"""
SELECT feed, ts_code, ann_date, end_date, report_type, update_flag, revenue, n_income, total_assets, cash_div_tax
FROM ({SYNC_FINANCIAL_MIRROR})
WHERE (feed = 'income' AND ann_date BETWEEN '20240101' AND '20250228' AND report_type IN ('1', '4'))
    OR (feed = 'balancesheet' AND end_date = '20240630')
    OR (feed = 'dividend' AND end_date BETWEEN '20230101' AND '20241231')"""

FINANCIALS_ASOF_PANEL = f"""
SELECT v.ts_code, trade_date, total_mv, end_date, ann_date, revenue, n_income
FROM {STOCK_VALUATIONS} v
LEFT JOIN (SELECT * FROM ({SYNC_FINANCIAL_MIRROR}) WHERE feed = 'income' AND report_type = '1' AND end_date NOT NULL) s
    ON s.ts_code = v.ts_code AND ann_date < trade_date
QUALIFY row_number() OVER (PARTITION BY v.ts_code, trade_date
    ORDER BY end_date DESC, ann_date DESC, update_flag DESC NULLS LAST, n_income DESC NULLS LAST,
        revenue DESC NULLS LAST) = 1"""

_HAS_INVALID_NUMBER = " OR ".join(
    f"NOT regexp_full_match({_extract_extra_field(name)}, '{_NUMBER_PATTERN}')"
    for name in ("rd_exp", "ebit", "ebitda")
)

REFRESH_FINANCIAL_MIRROR = f"""
WITH RECURSIVE inside AS (SELECT * FROM {_RECORDS} WHERE range_date BETWEEN win_start AND win_end),
judged AS (SELECT seq, feed, ts_code, win_start, win_end, strftime(fetched_at, '%Y%m%d') AS run_date,
        seq IN (SELECT seq FROM {_ACCEPTED_RESPONSES}) AS is_valid,
        seq IN (SELECT seq FROM inside WHERE {_HAS_INVALID_NUMBER}) AS has_bad_number,
        row_number() OVER (PARTITION BY feed, ts_code ORDER BY seq) AS n
    FROM fin_responses),
steps AS (SELECT *, is_valid AND NOT has_bad_number AS applies FROM judged),
lives AS (SELECT s.feed, s.ts_code, s.run_date AS added,
        (SELECT min(run_date) FROM steps l WHERE l.applies AND l.feed = s.feed AND l.ts_code = s.ts_code
            AND l.seq > s.seq AND range_date BETWEEN l.win_start AND l.win_end) AS removed
    FROM steps s JOIN inside USING (seq) WHERE s.applies),
walk(feed, ts_code, n, last_date) AS (
    SELECT DISTINCT feed, ts_code, 0::BIGINT, NULL::VARCHAR FROM steps
    UNION ALL
    SELECT w.feed, w.ts_code, s.n,
        CASE WHEN applies AND (win_start <= '20000101' OR win_start <= {_DAY_AFTER_CURSOR})
            THEN greatest(last_date, win_end) ELSE last_date END
    FROM walk w JOIN steps s ON s.feed = w.feed AND s.ts_code = w.ts_code AND s.n = w.n + 1),
runs AS (SELECT run_date, feed, ts_code, count(*) FILTER (applies) AS n_accepted,
        count(*) FILTER (NOT applies) AS n_rejected, count(*) FILTER (is_valid AND has_bad_number) AS n_unreadable,
        max(last_date) AS last_date
    FROM steps JOIN walk USING (feed, ts_code, n) GROUP BY ALL)
SELECT run_date, feed, ts_code, n_accepted, n_rejected, n_unreadable,
    count(*) FILTER (added < run_date AND removed = run_date) AS n_removed,
    count(*) FILTER (added = run_date AND coalesce(removed > run_date, true)) AS n_added,
    count(*) FILTER (added <= run_date AND coalesce(removed > run_date, true)) AS n_stored, last_date
FROM runs LEFT JOIN lives USING (feed, ts_code) GROUP BY ALL"""


def _build_latest_filings_sql(
    feed: str, first_tiebreaker: str, second_tiebreaker: str
) -> str:
    return f"""(SELECT *, left(end_date, 4)::INT AS y, end_date[5:6]::INT // 3 AS q FROM ({SYNC_FINANCIAL_MIRROR})
    WHERE feed = '{feed}' AND report_type = '1' AND regexp_full_match(end_date, '[0-9]{{4}}(0331|0630|0930|1231)')
    QUALIFY row_number() OVER (PARTITION BY ts_code, end_date
        ORDER BY ann_date DESC, update_flag DESC NULLS LAST, {first_tiebreaker} DESC NULLS LAST, {second_tiebreaker} DESC NULLS LAST) = 1)"""


FINANCIALS_TRAILING_YEAR = f"""
WITH income AS {_build_latest_filings_sql("income", "n_income", "revenue")}
SELECT s.ts_code, s.end_date, s.ann_date, s.revenue - IF(s.q = 1, 0, before.revenue) AS q_revenue,
    s.n_income - IF(s.q = 1, 0, before.n_income) AS q_n_income,
    IF(s.q = 4, s.revenue, s.revenue + annual.revenue - year_ago.revenue) AS ttm_revenue,
    IF(s.q = 4, s.n_income, s.n_income + annual.n_income - year_ago.n_income) AS ttm_n_income,
    IF(b.total_assets > b.total_liab, ttm_n_income / (b.total_assets - b.total_liab), NULL) AS roe_ttm
FROM income s
LEFT JOIN income before ON before.ts_code = s.ts_code AND before.y = s.y AND before.q = s.q - 1
LEFT JOIN income annual ON annual.ts_code = s.ts_code AND annual.y = s.y - 1 AND annual.q = 4
LEFT JOIN income year_ago ON year_ago.ts_code = s.ts_code AND year_ago.y = s.y - 1 AND year_ago.q = s.q
LEFT JOIN {_build_latest_filings_sql("balancesheet", "total_assets", "total_liab")} b
    ON b.ts_code = s.ts_code AND b.end_date = s.end_date"""

_TEXT_FIELDS = [
    "ts_code",
    "ann_date",
    "end_date",
    "report_type",
    "update_flag",
    "div_proc",
    "ex_date",
]
_NUMERIC_FIELDS = "basic_eps revenue operate_profit n_income total_assets total_liab stk_div cash_div_tax".split()
_POPULATED_FIELDS = ", ".join(
    [f"IF(r.{name} NOT NULL, '{name}', NULL)" for name in _TEXT_FIELDS]
    + [f"IF(NOT isnan(r.{name}), '{name}', NULL)" for name in _NUMERIC_FIELDS]
)

FINANCIAL_COLUMN_COVERAGE = f"""
WITH inside AS (SELECT *, coalesce(r.end_date, '') AS period FROM {_RECORDS}
    WHERE range_date BETWEEN win_start AND win_end),
applied AS (SELECT * FROM {_ACCEPTED_RESPONSES}
    WHERE seq NOT IN (SELECT seq FROM inside WHERE feed = 'income' AND ({_HAS_INVALID_NUMBER}))),
kept AS (SELECT * FROM inside x WHERE seq = (SELECT max(a.seq) FROM applied a
    WHERE a.feed = x.feed AND a.ts_code = x.ts_code AND x.range_date BETWEEN a.win_start AND a.win_end)),
filled(feed, period, ts_code, column_name) AS (
    SELECT feed, period, ts_code, unnest([{_POPULATED_FIELDS}]) FROM kept
    UNION ALL SELECT feed, period, ts_code, e.name
    FROM (SELECT *, unnest(r.extras) AS e, generate_subscripts(r.extras, 1) AS place FROM kept)
    QUALIFY place = min(place) OVER (PARTITION BY seq, record_no, e.name)
        AND e.value NOT NULL AND e.name NOT IN {tuple(_TEXT_FIELDS + _NUMERIC_FIELDS)})
SELECT feed, period, column_name, n_records, count(ts_code) AS n_filled, count(DISTINCT ts_code) AS n_stocks
FROM (SELECT feed, period, count(*) AS n_records FROM kept GROUP BY ALL)
JOIN (SELECT DISTINCT feed, column_name FROM filled WHERE column_name NOT NULL) USING (feed)
LEFT JOIN filled USING (feed, period, column_name) GROUP BY ALL"""
