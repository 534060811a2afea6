"""DuckDB SQL equivalents of the queries in :mod:`concordex.queries.search`."""

from concordex.queries.shared_sql import occurrences, postings, token_spans, words

_PHRASES = occurrences("search_queries", "query_id", "query_text")
_TERMS = f"""(SELECT *, count(*) OVER (PARTITION BY query_id) AS n_terms
    FROM (SELECT DISTINCT query_id, word FROM {_PHRASES}))"""

ALL_WORDS_MATCHES = f"""
    SELECT query_id, doc_id, len(list_filter(held, lambda word: list_contains(wanted, word))) AS n_hits
    FROM (SELECT query_id, {words("query_text")} AS wanted, {words("excluded_text")} AS unwanted FROM search_queries)
    JOIN (SELECT doc_id, {words()} AS held FROM articles)
        ON len(wanted) > 0 AND list_has_all(held, wanted) AND NOT list_has_any(held, unwanted)"""

PHRASE_MATCHES = f"""
    SELECT query_id, doc_id, list_sort(list(first_pos)) AS starts
    FROM (SELECT query_id, doc_id, d.pos - q.pos AS first_pos, n_words
        FROM (SELECT *, count(*) OVER (PARTITION BY query_id) AS n_words FROM {_PHRASES}) q
        JOIN {occurrences()} d USING (word) GROUP BY ALL HAVING count(*) = n_words)
    GROUP BY ALL"""

NEARBY_MATCHES = f"""
    WITH hit AS (FROM {_TERMS} JOIN {occurrences()} USING (word)),
    reach AS (
        SELECT query_id, doc_id, a.pos AS first_pos, a.n_terms, b.word, min(b.pos) AS nearest
        FROM hit a JOIN hit b USING (query_id, doc_id)
        WHERE a.n_terms > 1 AND b.pos BETWEEN a.pos AND a.pos + 19 GROUP BY ALL)
    SELECT query_id, doc_id, first_pos, max(nearest) - first_pos + 1 AS n_words
    FROM reach GROUP BY query_id, doc_id, first_pos, n_terms HAVING count(*) = n_terms
    QUALIFY row_number() OVER (PARTITION BY query_id, doc_id ORDER BY n_words, first_pos) = 1"""

RELEVANCE_RANKING = f"""
    WITH counted AS (
        SELECT word, doc_id, len(positions) AS tf, count(*) OVER (PARTITION BY word) AS df,
            sum(len(positions)) OVER (PARTITION BY doc_id) AS n_words
        FROM {postings()}),
    corpus AS (SELECT count(DISTINCT doc_id) AS n, sum(tf) / count(DISTINCT doc_id) AS mean_words FROM counted),
    scored AS (
        SELECT query_id, doc_id, sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf
            / (tf + 1.2 * (0.25 + 0.75 * n_words / mean_words))) AS score
        FROM {_TERMS} JOIN counted USING (word), corpus GROUP BY ALL)
    SELECT query_id, doc_id,
        (row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, doc_id))::INT AS place, score
    FROM scored QUALIFY place <= 10"""

SNIPPETS = f"""
    WITH hit AS (
        SELECT query_id, doc_id, starts[1] AS first_pos, starts[1] + len({words("query_text")}) - 1 AS last_pos
        FROM ({PHRASE_MATCHES}) JOIN search_queries USING (query_id)),
    located AS (
        SELECT query_id, doc_id, min(start_char) AS shown_from, max(end_char) AS shown_to,
            min(start_char) FILTER (pos = first_pos) AS start_char, min(end_char) FILTER (pos = last_pos) AS end_char
        FROM hit JOIN {token_spans()} USING (doc_id) WHERE pos BETWEEN first_pos - 5 AND last_pos + 5
        GROUP BY query_id, doc_id)
    SELECT query_id, doc_id, start_char, end_char, substr(text, shown_from + 1, shown_to - shown_from) AS snippet
    FROM located JOIN articles USING (doc_id)"""
