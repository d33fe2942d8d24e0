"""DuckDB reference implementations of two corpus queries, used to compute expected results in tests."""

URL_VERDICTS = """
WITH rules(site, start, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
           ('org', '/fr/', 'allow')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, site || start AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules ON (host = site OR ends_with(host, '.' || site)) AND starts_with(path, start)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || start) DESC) = 1
"""

QUALITY = r"""
WITH docs AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), lines AS (
    SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS size,
           regexp_replace(regexp_replace(lower(line), '[\x20\x09-\x0D]', '', 'g'), '[0-9]', '0', 'g') AS plain
    FROM (SELECT doc_id, source, md5(body) AS digest, unnest(string_split(body, chr(10))) AS line FROM docs)
    WHERE size > 0
), frequent AS (
    SELECT l.source, plain
    FROM lines l JOIN (SELECT source, count(DISTINCT body) AS texts FROM docs GROUP BY ALL) h
        ON l.source IS NOT DISTINCT FROM h.source
    GROUP BY l.source, plain, texts HAVING count(DISTINCT digest) > greatest(5, least(0.01 * texts, 200))
), by_line AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS repeats, count(f.plain) AS lost_lines,
           sum(size) FILTER (f.plain IS NOT NULL) AS lost_words
    FROM lines l LEFT JOIN frequent f ON l.source IS NOT DISTINCT FROM f.source AND l.plain = f.plain
    GROUP BY doc_id
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS triple
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1
), by_word AS (
    SELECT doc_id, count(DISTINCT covered) AS covered
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(repeats, 0) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND 100 * coalesce(lost_words, 0) <= 50 * n_words AS kept,
       coalesce(lost_lines, 0) AS n_removed_lines, coalesce(lost_words, 0)::BIGINT AS n_removed_words
FROM docs LEFT JOIN by_line USING (doc_id) LEFT JOIN by_word USING (doc_id)
"""
