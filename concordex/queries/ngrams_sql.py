"""DuckDB SQL equivalents of the queries in :mod:`concordex.queries.ngrams`."""

from concordex.queries.pages_sql import DISPLAY_TEXTS
from concordex.queries.shared_sql import (
    CHANGED_ARTICLES,
    ngram_occurrences,
    ngram_table,
    words,
)

HASHED_NGRAMS = f"SELECT * FROM {ngram_table(5)}"

DOCUMENT_RECORDS = f"""
    SELECT doc_id, list({{'hash': hash, 'occurs': occurs}} ORDER BY first_pos) AS hashes, count(*) AS n_hashes,
        sum(len(occurs))::BIGINT AS n_occurrences, max(len(occurs)) AS max_occurrences
    FROM {ngram_table(10)} GROUP BY doc_id"""

REQUESTED_DOCUMENT_RECORDS = f"""
    SELECT doc_id, count(hash) > 0 AS found,
        coalesce(list({{'hash': hash, 'occurs': occurs}} ORDER BY first_pos) FILTER (hash IS NOT NULL), []) AS hashes,
        count(hash) AS n_hashes, coalesce(sum(len(occurs)), 0)::BIGINT AS n_occurrences
    FROM (SELECT doc_id FROM reuse_reviews UNION SELECT doc_id FROM article_changes)
    LEFT JOIN {ngram_table(5, table=CHANGED_ARTICLES)} USING (doc_id) GROUP BY doc_id"""

_QUERY_NGRAMS = " UNION ALL ".join(
    ngram_occurrences(n, "search_queries", "query_id", "query_text") for n in (5, 7, 10)
)
SEARCHED_NGRAMS = f"""
    SELECT query_id, pos AS query_pos, doc_id, n, occurs
    FROM (SELECT *, md5(ngram) AS hash FROM ({_QUERY_NGRAMS}) QUALIFY n = max(n) OVER (PARTITION BY query_id))
    JOIN {ngram_table(5, 7, 10)} USING (n, hash)"""

_RECORD_SIZES_TEMPLATE = "SELECT doc_id, count(*) AS n_hashes, sum(len(occurs))::BIGINT AS n_occurrences FROM {} GROUP BY doc_id"
RECORDS_AFTER_INSERT = f"""
    SELECT coalesce(a.doc_id, p.doc_id) AS doc_id,
        CASE WHEN a.doc_id IS NULL THEN 'inserted' WHEN p.doc_id IS NULL THEN 'untouched' ELSE 'refused' END AS outcome,
        coalesce(a.n_hashes, p.n_hashes) AS n_hashes, coalesce(a.n_occurrences, p.n_occurrences) AS n_occurrences
    FROM ({_RECORD_SIZES_TEMPLATE.format(ngram_table(5))}) a
    FULL JOIN ({_RECORD_SIZES_TEMPLATE.format(ngram_table(5, table=f"({DISPLAY_TEXTS})"))}) p ON a.doc_id = p.doc_id"""

RECORD_CHANGES = f"""
    WITH compared AS (
        SELECT doc_id, hash, old.occurs AS was, new.occurs AS became
        FROM {ngram_table(7)} old FULL JOIN {ngram_table(7, table=CHANGED_ARTICLES)} new USING (doc_id, hash))
    SELECT doc_id, count(hash) FILTER (was IS NULL) AS n_added, count(hash) FILTER (became IS NULL) AS n_removed,
        count(hash) FILTER (was <> became) AS n_moved, count(hash) FILTER (was = became) AS n_kept
    FROM (SELECT DISTINCT doc_id FROM article_changes) LEFT JOIN compared USING (doc_id) GROUP BY doc_id"""

BOILERPLATE = f"""
    SELECT ngram, count(DISTINCT doc_id) AS n_docs, count(*) AS n_occurrences, min(doc_id) AS first_doc_id
    FROM {ngram_occurrences(5)} GROUP BY ngram HAVING n_docs > 20"""

SELECTIVITY = f"""
    WITH by_length AS (
        SELECT n, count(*) FILTER (n_words >= n) AS n_docs, count(*) FILTER (n_words < n) AS n_short_docs
        FROM (VALUES (5), (7), (10)) sizes(n) LEFT JOIN (SELECT len({words()}) AS n_words FROM articles) ON true
        GROUP BY n),
    by_ngram AS (
        SELECT n, count(*) AS holders, sum(len(occurs)) AS starts FROM {ngram_table(5, 7, 10)} GROUP BY n, hash)
    SELECT n, n_docs, n_short_docs, coalesce(sum(starts), 0)::BIGINT AS n_occurrences,
        coalesce(sum(holders), 0)::BIGINT AS n_rows, count(holders) AS n_distinct,
        count(*) FILTER (holders > 1) AS n_shared, coalesce(max(holders), 0) AS max_docs
    FROM by_length LEFT JOIN by_ngram USING (n) GROUP BY ALL"""
