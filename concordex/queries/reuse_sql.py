"""DuckDB SQL equivalents of the queries in :mod:`concordex.queries.reuse`."""

from concordex.queries.shared_sql import ngram_table, postings, token_spans, words


def _ngrams_with_counts(n: int, table: str = "articles", key: str = "doc_id") -> str:
    return f"""(SELECT {key}, hash, occurs, count(*) OVER (PARTITION BY {key}) AS n_hashes,
        count(*) OVER (PARTITION BY hash) AS holders FROM {ngram_table(n, table=table, key=key)})"""


MATCHES = f"""(
    SELECT submission_id, doc_id, hash, s.occurs, s.n_hashes, a.occurs AS doc_occurs, a.n_hashes AS doc_hashes
    FROM {_ngrams_with_counts(5, "submissions", "submission_id")} s JOIN {_ngrams_with_counts(5)} a USING (hash)
    WHERE a.holders <= 20)"""


def _covered_positions(positions_col: str) -> str:
    return f"""(SELECT DISTINCT submission_id, doc_id, unnest(range(first_pos, first_pos + 5))::INT AS pos
        FROM (SELECT submission_id, doc_id, unnest({positions_col}) AS first_pos FROM {MATCHES}))"""


SOURCE_SHORTLIST = f"""
    SELECT submission_id, doc_id,
        (row_number() OVER (PARTITION BY submission_id ORDER BY count(*) DESC, doc_id))::INT AS place,
        count(*) AS n_shared
    FROM {postings("submissions", "submission_id")}
    JOIN (FROM {postings()} QUALIFY count(*) OVER (PARTITION BY word) <= 20) USING (word)
    GROUP BY submission_id, doc_id HAVING n_shared >= 2 QUALIFY place <= 10"""

SOURCE_OVERLAP = f"""
    SELECT submission_id, doc_id, count(*) AS n_shared, count(*) / n_hashes AS submission_share,
        count(*) / doc_hashes AS article_share
    FROM {MATCHES} GROUP BY submission_id, doc_id, n_hashes, doc_hashes"""

SOURCES_AT_SUBMISSION_TIME = f"""
    WITH version AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY doc_id, changed_at NULLS FIRST, change_id) AS version_id
        FROM (SELECT DISTINCT doc_id, change_id, changed_at, if(deleted, NULL, text) AS text FROM article_changes
            UNION ALL SELECT doc_id, NULL, NULL, text FROM articles)),
    held AS MATERIALIZED (
        SELECT doc_id, version_id, change_id, hash
        FROM {ngram_table(5, table="version", key="version_id")} JOIN version USING (version_id)),
    shared AS MATERIALIZED (
        SELECT submission_id, held.*
        FROM {ngram_table(5, table="submissions", key="submission_id")} JOIN held USING (hash)
        WHERE hash IN (SELECT hash FROM held GROUP BY hash HAVING count(DISTINCT doc_id) <= 20)),
    seen AS (
        SELECT submission_id, max(version_id) AS last_id,
            max(version_id) FILTER (changed_at IS NULL OR changed_at <= submitted_at) AS version_id
        FROM (SELECT DISTINCT submission_id, doc_id FROM shared)
        JOIN submissions USING (submission_id) JOIN version USING (doc_id) GROUP BY submission_id, doc_id)
    SELECT submission_id, s.doc_id, s.change_id, count(*) AS n_shared, count(*) - count(latest.hash) AS n_gone
    FROM shared s JOIN seen USING (submission_id, version_id)
    LEFT JOIN held latest ON latest.version_id = last_id AND latest.hash = s.hash GROUP BY ALL"""

VERBATIM_PASSAGES = f"""
    WITH hit AS (
        SELECT submission_id, doc_id, i, unnest(doc_occurs) AS j FROM (SELECT *, unnest(occurs) AS i FROM {MATCHES})),
    passage AS (
        SELECT submission_id, doc_id, min(i) AS submission_pos, min(j) AS doc_pos, (count(*) + 4)::INT AS n_words
        FROM (SELECT *, i - row_number() OVER (PARTITION BY submission_id, doc_id, i - j ORDER BY i) AS run FROM hit)
        GROUP BY submission_id, doc_id, i - j, run),
    own AS {token_spans("submissions", "submission_id")},
    source AS {token_spans()}
    SELECT p.*, a.start_char AS submission_start, b.end_char AS submission_end,
        c.start_char AS doc_start, d.end_char AS doc_end
    FROM passage p
    JOIN own a ON a.submission_id = p.submission_id AND a.pos = submission_pos
    JOIN own b ON b.submission_id = p.submission_id AND b.pos = submission_pos + n_words - 1
    JOIN source c ON c.doc_id = p.doc_id AND c.pos = doc_pos
    JOIN source d ON d.doc_id = p.doc_id AND d.pos = doc_pos + n_words - 1"""

EDITED_PASSAGES = f"""
    WITH stepped AS (
        SELECT *, pos - lag(pos) OVER (PARTITION BY submission_id, doc_id ORDER BY pos) - 1 AS gap
        FROM {_covered_positions("occurs")})
    SELECT submission_id, doc_id, min(pos) AS first_pos, max(pos) AS last_pos, count(*) AS n_covered,
        count(*) FILTER (gap BETWEEN 1 AND 10) AS n_gaps
    FROM (SELECT *, count(*) FILTER (gap > 10) OVER (PARTITION BY submission_id, doc_id ORDER BY pos) AS stretch
        FROM stepped)
    GROUP BY submission_id, doc_id, stretch HAVING n_covered >= 10"""

REUSE_SHARES = f"""
    SELECT submission_id, n_words, count(DISTINCT pos) AS n_reused,
        count(DISTINCT pos) / greatest(n_words, 1) AS reuse_share, count(DISTINCT doc_id) AS n_sources
    FROM (SELECT submission_id, len({words()}) AS n_words FROM submissions)
    LEFT JOIN {_covered_positions("occurs")} USING (submission_id) GROUP BY submission_id, n_words"""

COPIED_ARTICLES = f"""
    SELECT doc_id, count(DISTINCT submission_id) AS n_submissions, count(DISTINCT author_id) AS n_authors,
        count(DISTINCT pos) AS n_covered, max(depth) AS peak_submissions,
        first(pos ORDER BY depth DESC, pos) AS peak_pos
    FROM (SELECT *, count(*) OVER (PARTITION BY doc_id, pos) AS depth FROM {_covered_positions("doc_occurs")})
    JOIN submissions USING (submission_id) GROUP BY doc_id"""

PEER_OVERLAP = f"""
    WITH telling AS (
        SELECT s.*, author_id, submitted_at
        FROM {_ngrams_with_counts(7, "submissions", "submission_id")} s JOIN submissions USING (submission_id)
        WHERE holders <= 20 AND hash NOT IN (SELECT hash FROM {ngram_table(7)}))
    SELECT a.submission_id AS earlier_id, b.submission_id AS later_id, count(*) AS n_shared,
        count(*) / b.n_hashes AS later_share
    FROM telling a JOIN telling b USING (hash)
    WHERE (a.submitted_at, a.submission_id) < (b.submitted_at, b.submission_id)
        AND coalesce(a.author_id <> b.author_id, true)
    GROUP BY earlier_id, later_id, b.n_hashes"""

ARTICLE_OVERLAP = f"""
    WITH rare AS (FROM {_ngrams_with_counts(10)} WHERE holders <= 20)
    SELECT a.doc_id AS doc_a, b.doc_id AS doc_b, count(*) AS n_shared, count(*) / a.n_hashes AS share_a,
        count(*) / b.n_hashes AS share_b
    FROM rare a JOIN rare b USING (hash) WHERE a.doc_id < b.doc_id GROUP BY doc_a, doc_b, a.n_hashes, b.n_hashes"""

ARTICLE_CLUSTERS = f"""
    WITH RECURSIVE link AS MATERIALIZED (
        SELECT unnest([doc_a, doc_b]) AS here, unnest([doc_b, doc_a]) AS there FROM ({ARTICLE_OVERLAP})),
    reach AS (
        SELECT here AS doc_id, here AS reached FROM link
        UNION SELECT doc_id, there FROM reach JOIN link ON reached = here)
    SELECT doc_id, min(reached) AS family_id, count(DISTINCT reached) AS family_size FROM reach GROUP BY doc_id"""

FLAG_QUALITY = f"""
    WITH judged AS (
        SELECT submission_id, doc_id, last(copied ORDER BY reviewed_at, review_id) AS verdict
        FROM reuse_reviews SEMI JOIN submissions USING (submission_id) SEMI JOIN articles USING (doc_id)
        WHERE copied IS NOT NULL GROUP BY ALL),
    shared AS (
        SELECT submission_id, doc_id, n, count(*) AS n_shared
        FROM judged JOIN {ngram_table(5, 7, 10, table="submissions", key="submission_id")} USING (submission_id)
        JOIN {ngram_table(5, 7, 10)} USING (doc_id, n, hash) GROUP BY ALL),
    flags AS (
        SELECT n, min_shared, verdict, coalesce(n_shared, 0) >= min_shared AS flagged
        FROM (SELECT n, unnest([1, 5, 10, 20]) AS min_shared FROM (VALUES (5), (7), (10)) sizes(n))
        LEFT JOIN judged ON true LEFT JOIN shared USING (submission_id, doc_id, n))
    SELECT n, min_shared, count(*) FILTER (flagged AND verdict) AS true_pos,
        count(*) FILTER (flagged AND NOT verdict) AS false_pos, count(*) FILTER (NOT flagged AND verdict) AS false_neg,
        count(*) FILTER (NOT flagged AND NOT verdict) AS true_neg,
        true_pos / nullif(true_pos + false_pos, 0) AS flag_precision,
        true_pos / nullif(true_pos + false_neg, 0) AS flag_recall
    FROM flags GROUP BY n, min_shared"""
