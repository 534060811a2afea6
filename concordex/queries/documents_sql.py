"""DuckDB SQL reference queries for :mod:`concordex.queries.documents`."""

from concordex.queries.shared_sql import (
    CHANGED_ARTICLES,
    occurrences,
    postings,
    token_spans,
)

TOKEN_SPANS = f"SELECT doc_id, pos, token, lower(token) AS word, start_char, end_char FROM {token_spans()}"

KEY_SPELLINGS = f"""
    SELECT *, row_number() OVER (PARTITION BY word ORDER BY n_occurrences DESC, spelling) = 1 AS is_usual
    FROM (SELECT lower(token) AS word, token AS spelling, count(*) AS n_occurrences, count(DISTINCT doc_id) AS n_docs
        FROM {token_spans()} GROUP BY token)
    QUALIFY count(*) OVER (PARTITION BY word) > 1"""

KEYWORDS = f"""
    WITH posting AS {postings()},
    weighted AS (
        SELECT doc_id, word, len(positions)
            * ln((SELECT count(DISTINCT doc_id) FROM posting) / count(*) OVER (PARTITION BY word)) AS weight
        FROM posting)
    SELECT doc_id, word, (row_number() OVER (PARTITION BY doc_id ORDER BY round(weight, 9) DESC, word))::INT AS place,
        weight
    FROM weighted QUALIFY place <= 10"""

WORD_RANKING = f"""
    SELECT *, row_number() OVER ranking AS place,
        sum(n_occurrences) OVER ranking / sum(n_occurrences) OVER () AS running_share
    FROM (SELECT word, count(*) AS n_occurrences, count(DISTINCT doc_id) AS n_docs FROM {occurrences()} GROUP BY word)
    WINDOW ranking AS (ORDER BY n_occurrences DESC, word)"""

EXPORTED_DOCUMENTS = "SELECT doc_id, title, text FROM articles"

MERGED_DOCUMENTS = f"SELECT * FROM {CHANGED_ARTICLES}"
