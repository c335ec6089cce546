"""DuckDB SQL reference implementations of the corpus queries with exact results, used in tests."""

from string import ascii_lowercase, ascii_uppercase


def _words_sql(text: str) -> str:
    return rf"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"


def _with_removals(symbols_sql: str, length: int) -> str:
    """Build a WITH clause whose ``marked`` CTE lists each ``symbol`` with a ``removed`` flag."""
    window_spec = "PARTITION BY doc_id ORDER BY place"
    return f"""
    WITH spelt AS (
        SELECT doc_id, unnest(symbols) AS symbol, generate_subscripts(symbols, 1) AS place,
               len(symbols) AS size
        FROM (SELECT doc_id, {symbols_sql} AS symbols FROM documents)),
    windows AS (
        SELECT *, md5(string_agg(symbol, ' ') OVER (
            {window_spec} ROWS BETWEEN CURRENT ROW AND {length - 1} FOLLOWING)) AS ahead
        FROM spelt),
    counted AS (
        SELECT *, place + {length - 1} <= size AND count(*) OVER (PARTITION BY ahead) > 1 AS twice
        FROM windows),
    covered AS (
        SELECT *, bool_or(twice) OVER ({window_spec} ROWS {length - 1} PRECEDING) AS removed
        FROM counted),
    marked AS (
        SELECT doc_id, symbol, place, removed,
               removed AND NOT lag(removed, 1, false) OVER ({window_spec}) AS opens_span
        FROM documents LEFT JOIN covered USING (doc_id))
    """


def _retained_text_sql(separator: str) -> str:
    return f"coalesce(string_agg(symbol, '{separator}' ORDER BY place) FILTER (NOT removed), '')"


REPEATED_BYTES_SQL = f"""{_with_removals("regexp_extract_all(hex(text), '..')", 200)}
SELECT doc_id, count(symbol) AS n_bytes, count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (opens_span) AS n_spans, sha256(unhex({_retained_text_sql("")})) AS kept_sha256
FROM marked GROUP BY doc_id
"""

REPEATED_WORDS_SQL = f"""{_with_removals(_words_sql("text"), 35)}
SELECT doc_id, count(symbol) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256({_retained_text_sql(" ")}) AS kept_sha256
FROM marked GROUP BY doc_id
"""

_LOWER_CASE_WORDS = _words_sql(
    f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"
)

SIMILAR_DOCUMENT_CLASSES_SQL = f"""
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT doc_id, list_sort(list_distinct(list_transform(
        range(greatest(len(words) - 2, sign(len(words)))),
        lambda skipped: array_to_string(words[skipped + 1:skipped + 3], ' ')))) AS shingles
    FROM (SELECT doc_id, {_LOWER_CASE_WORDS} AS words FROM documents)),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other FROM postings a JOIN postings b USING (shingle)
    GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS one FROM sets
    UNION SELECT doc_id, other FROM reached JOIN links USING (one))
SELECT doc_id, len(shingles) AS n_shingles, component_id,
       if(n_shingles > 0, min(doc_id) OVER (PARTITION BY shingles), doc_id) AS representative_id
FROM sets JOIN (SELECT doc_id, min(one) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

ARCHIVED_PAGES_SQL = f"""
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           nullif(min(page_id) OVER (PARTITION BY payload), page_id) AS refers_to
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(list_transform(
           regexp_extract_all(bits, '.....'),
           lambda five: '{ascii_uppercase}234567'[('0b' || five)::INT + 1]), '') AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""
