"""DuckDB SQL equivalents of the news plans."""

_OBSERVATIONS = """(
SELECT *, left(sha1(api || '|' || src || '|' || pub_time || '|' || coalesce(title, content[:200], '')), 16) AS news_id
FROM (SELECT * REPLACE (
        IF(length(pub_time) = 16, pub_time || ':00', pub_time) AS pub_time, nullif(nullif(title, ''), 'None') AS title,
        nullif(nullif(content, ''), 'None') AS content, nullif(nullif(channels, ''), 'None') AS channels)
    FROM news_raw WHERE pub_time IS NOT NULL))"""
_REQUEST_DAY = "strftime(win_start::TIMESTAMP, '%Y%m%d')"
_IN_QUERY_DATE_RANGE = (
    "pub_time BETWEEN '2024-12-09 00:00:00' AND '2025-01-31 23:59:59'"
)

SYNC_NEWS = f"""
SELECT news_id, first(api ORDER BY seq) AS api, first(src ORDER BY seq) AS src,
    first(pub_time ORDER BY seq) AS pub_time,
    coalesce(first(title ORDER BY seq), '') AS title, arg_max(content, seq) AS content,
    arg_max(channels, seq) AS channels, sha1(arg_max(content, seq)) AS content_hash,
    min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at
FROM {_OBSERVATIONS} GROUP BY news_id"""

REBUILD_NEWS_FROM_ARCHIVE = SYNC_NEWS

_TIMED_ITEMS = f"""(SELECT *, try_strptime(pub_time, '%Y-%m-%d %H:%M:%S') AS published FROM ({SYNC_NEWS})
    WHERE strftime(published, '%Y-%m-%d %H:%M:%S') = pub_time)"""

ARCHIVE_RAW_NEWS = f"""
SELECT seq, api, src, {_REQUEST_DAY} AS day, fetched_at, win_start, win_end, pub_time, title, content, channels
FROM news_raw WHERE pub_time IS NOT NULL"""

NEWS_REVISIONS = f"""
SELECT seq, news_id, earlier AS content, sha1(earlier) AS content_hash, fetched_at AS replaced_at
FROM (SELECT *, lag(content) OVER (PARTITION BY news_id ORDER BY seq) AS earlier
    FROM {_OBSERVATIONS} WHERE content IS NOT NULL) o WHERE o.content != earlier"""

NEWS_LOAD_STATS = f"""
SELECT run_id, api, src, count(pub_time) AS n_rows,
    count(*) FILTER (seq IN (SELECT min(seq) FROM {_OBSERVATIONS} GROUP BY news_id)) AS n_new,
    count(pub_time) FILTER (seq NOT IN (SELECT min(seq) FROM {_OBSERVATIONS} GROUP BY news_id)) AS n_seen,
    count(*) FILTER (seq IN (SELECT seq FROM ({NEWS_REVISIONS}))) AS n_revised
FROM news_raw GROUP BY run_id, api, src"""

NEWS_FETCH_LOG = f"""
SELECT api, src, day, run_id, fetch_id, min(win_start) AS win_start, max(win_end) AS win_end,
    count(pub_time) AS n_rows, max(error) AS error, min(fetched_at) AS fetched_at,
    n_rows >= IF(api = 'major_news', 400, 1500) AS saturated
FROM (SELECT *, {_REQUEST_DAY} AS day FROM news_raw) GROUP BY api, src, day, run_id, fetch_id"""

NEWS_DAY_STATUS = f"""
WITH marked AS (
    SELECT *, count(pub_time) OVER request >= IF(api = 'major_news', 400, 1500) AS saturated,
        count(error) OVER run = 0 AND strftime(min(fetched_at) OVER run, '%Y%m%d') > day AS finishes,
        count(pub_time) OVER run AS run_rows
    FROM (SELECT *, {_REQUEST_DAY} AS day FROM news_raw)
    WINDOW request AS (PARTITION BY api, src, day, fetch_id), run AS (PARTITION BY api, src, day, run_id))
SELECT api, src, day, count(DISTINCT run_id) AS n_runs,
    count(DISTINCT fetch_id) FILTER (error IS NOT NULL) AS failed_windows,
    count(DISTINCT fetch_id) FILTER (saturated) AS saturated_windows, bool_or(finishes) AS done,
    arg_max(run_rows, seq) FILTER (finishes) AS n_rows
FROM marked GROUP BY api, src, day"""

QUERY_MAJOR_NEWS = f"""
SELECT title, pub_time, src, news_id FROM ({SYNC_NEWS}) WHERE api = 'major_news' AND {_IN_QUERY_DATE_RANGE}"""

QUERY_NEWS_FLASHES = f"""
SELECT pub_time AS datetime, title, content, src, news_id FROM ({SYNC_NEWS})
WHERE api = 'news' AND src = 'lanqiwire' AND {_IN_QUERY_DATE_RANGE}"""

SEARCH_NEWS_TITLES = f"SELECT news_id, api, src, pub_time, title FROM ({SYNC_NEWS}) WHERE title ILIKE '%etf%'"

NEWS_STOCK_MENTIONS = f"""
SELECT news_id, ts_code, src, pub_time FROM ({SYNC_NEWS})
JOIN instruments ON feed = 'basic' AND length(name) >= 3 AND contains(lower(title), lower(name))"""

NEWS_LATE_ARRIVALS = f"""
SELECT news_id, api, src, pub_time, first_seen_at, date_sub('second', published, first_seen_at) AS delay_seconds
FROM {_TIMED_ITEMS} WHERE delay_seconds > 172800"""

SPLIT_NEWS_WINDOWS = f"""
WITH RECURSIVE windows(api, src, day, cap, low, high, seconds) AS (
    SELECT api, src, strftime(published, '%Y%m%d'), IF(api = 'major_news', 400, 1500), 0::BIGINT, 86399::BIGINT,
        list(epoch(published)::BIGINT % 86400)
    FROM {_TIMED_ITEMS} GROUP BY ALL
    UNION ALL
    SELECT api, src, day, cap, half[1], half[2], list_filter(seconds, lambda s: s BETWEEN half[1] AND half[2])
    FROM (SELECT *, unnest([[low, (low + high) // 2], [(low + high) // 2 + 1, high]]) AS half
        FROM windows WHERE len(seconds) >= cap AND high - low > 60))
SELECT api, src, day, low AS start_second, high AS end_second, len(seconds) AS n_items, len(seconds) >= cap AS saturated
FROM windows WHERE len(seconds) < cap OR high - low <= 60"""

SEARCH_STORED_NEWS = f"""
SELECT pub_time AS datetime, title, content, src, news_id FROM ({SYNC_NEWS})
WHERE api = 'news' AND title ILIKE '%etf%' AND {_IN_QUERY_DATE_RANGE}"""

QUERY_NEWS_AS_OF = f"""
SELECT pub_time AS datetime, coalesce(first(title ORDER BY seq), '') AS title, arg_max(content, seq) AS content,
    src, news_id
FROM {_OBSERVATIONS} WHERE api = 'news' AND fetched_at <= '2025-01-15 12:00:00' AND {_IN_QUERY_DATE_RANGE}
GROUP BY news_id, src, pub_time"""

NEWS_VERSION_HISTORY = f"""
WITH states AS (
    SELECT news_id, valid_from, first(pub_time ORDER BY seq) AS pub_time, coalesce(first(title ORDER BY seq), '') title,
        arg_max(content, seq) AS content, arg_max(channels, seq) AS channels
    FROM (SELECT DISTINCT news_id, fetched_at AS valid_from FROM {_OBSERVATIONS}) JOIN {_OBSERVATIONS} USING (news_id)
    WHERE fetched_at <= valid_from GROUP BY news_id, valid_from),
versions AS (SELECT * FROM states
    QUALIFY [content, channels]
        IS DISTINCT FROM lag([content, channels]) OVER (PARTITION BY news_id ORDER BY valid_from))
SELECT news_id, row_number() OVER story AS version,
    CASE WHEN version = 1 THEN 'new' WHEN content IS NOT DISTINCT FROM lag(content) OVER story THEN 'retagged'
        WHEN lag(content) OVER story IS NULL THEN 'filled' ELSE 'revised' END AS kind,
    valid_from, lead(valid_from) OVER story AS valid_to, pub_time, title, content, channels
FROM versions WINDOW story AS (PARTITION BY news_id ORDER BY valid_from)"""

INDEX_NEWS_TITLES = f"""
WITH keywords AS (
    SELECT keyword, list_distinct([lower(keyword)[i:i + 2] FOR i IN range(1, length(lower(keyword)) - 1)]) AS parts
    FROM (SELECT name AS keyword FROM instruments UNION SELECT unnest(['etf', '100%_', '成交明显放大']))
    WHERE length(keyword) >= 3)
SELECT load_month, keyword, coalesce(sum(len([1 FOR p IN parts IF contains(lower(title), p)])), 0)::BIGINT n_postings,
    count(*) FILTER (contains(lower(title), lower(keyword))) AS n_matches,
    first(news_id ORDER BY pub_time DESC, news_id) FILTER (contains(lower(title), lower(keyword))) AS newest_id
FROM (SELECT DISTINCT strftime(fetched_at, '%Y%m') AS load_month FROM news_raw)
LEFT JOIN ({SYNC_NEWS}) ON strftime(first_seen_at, '%Y%m') <= load_month CROSS JOIN keywords
GROUP BY load_month, keyword"""
