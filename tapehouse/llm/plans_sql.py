"""DuckDB equivalents of the corpus plans expressible in SQL. They compare strings where the plans compare hashes."""

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_BENCHMARK_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

LINE_RULE_VERDICTS = rf"""
WITH docs AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '{_WORD_PATTERN}') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS run FROM words
), repeated AS (
    SELECT doc_id, place FROM windows WHERE place >= 5 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place - back) AS n FROM repeated, range(5) AS steps(back) GROUP BY doc_id
), lines AS (
    SELECT doc_id, source, md5(body) AS content, line, len(regexp_extract_all(line, '{_WORD_PATTERN}')) AS size,
           trim(regexp_replace(regexp_replace(lower(line), '[^\pL\pM\pN]+', ' ', 'g'), '[0-9]+', '0', 'g')) AS form
    FROM (SELECT doc_id, source, body, unnest(string_split(body, chr(10))) AS line FROM docs)
), marked AS (
    SELECT *, form <> '' AND count(DISTINCT content) OVER (PARTITION BY source, form)
              > greatest(10, 0.01 * count(DISTINCT content) OVER (PARTITION BY source)) AS goes
    FROM lines
), per_document AS (
    SELECT doc_id, count(line) FILTER (size > 0) - count(DISTINCT line) FILTER (size > 0) AS n_dup_lines,
           count(*) FILTER (goes) AS n_removed_lines, coalesce(sum(size) FILTER (goes), 0)::BIGINT AS n_removed_words
    FROM marked GROUP BY doc_id
), judged AS (
    SELECT *, len(words) AS n_words, coalesce(n, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           n_removed_words > 0 AND (n_words - n_removed_words < 10 OR 100 * n_removed_words > 70 * n_words) AS depleted
    FROM docs JOIN per_document USING (doc_id) LEFT JOIN covered USING (doc_id)
)
SELECT doc_id, n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND NOT depleted AS kept, n_removed_lines, n_removed_words, depleted
FROM judged
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS latest,
           strlen(payload) >= 1000 AND latest <> page_id AS is_revisit
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(is_revisit, 'revisit', 'response') AS record_type, if(is_revisit, latest, NULL) AS refers_to
FROM payloads
"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{_BENCHMARK_WORD_PATTERN}') AS words FROM documents
), items AS (
    SELECT coalesce(item_id::VARCHAR, '') AS item, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{_BENCHMARK_WORD_PATTERN}') AS words
    FROM benchmark
), windows AS (
    SELECT item, words[place:place + 9] AS run
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 8, 2))) AS place FROM items WHERE len(words) > 0)
), ahead AS (
    SELECT doc_id, place, word, list(word) OVER (
               PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS coming
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
), hits AS (
    SELECT doc_id, item, unnest(range(place, place + len(run))) AS hit
    FROM ahead JOIN windows ON word = run[1] WHERE coming[1:len(run)] = run
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
"""

TOP_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT lang, unnest(regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^.,;:!?\x0A-\x0D]+')) AS piece FROM documents)
), places AS (
    SELECT lang, unnest(words) AS word, unnest(words[2:]) AS second_word, unnest(words[3:]) AS third_word FROM pieces
), counts AS (
    SELECT lang, [word] AS words, count(*) AS f FROM places GROUP BY ALL
    UNION ALL SELECT lang, [word, second_word], count(*) FROM places WHERE second_word IS NOT NULL GROUP BY ALL
    UNION ALL SELECT lang, [word, second_word, third_word], count(*) FROM places
    WHERE third_word IS NOT NULL GROUP BY ALL
), cuts AS (
    SELECT whole.lang, whole.words, k, front.words AS first_part, back.words AS rest,
           whole.f AS a, front.f AS l, back.f AS r,
           (1000000::HUGEINT * whole.f * whole.f // (front.f::HUGEINT * back.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts WHERE f >= 10) AS whole
    JOIN counts AS front ON front.lang = whole.lang AND front.words = whole.words[:k]
    JOIN counts AS back ON back.lang = whole.lang AND back.words = whole.words[k + 1:]
), absorbed AS (
    SELECT lang, first_part AS words FROM cuts WHERE 100 * a >= 50 * l
    UNION SELECT lang, rest FROM cuts WHERE 100 * a >= 50 * r
), weakest AS (
    SELECT *, array_to_string(words, ' ') AS phrase FROM cuts ANTI JOIN absorbed USING (lang, words)
    QUALIFY row_number() OVER (PARTITION BY lang, words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest JOIN (SELECT lang, count(*) AS n FROM places GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
