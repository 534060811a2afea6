"""Shared DuckDB SQL fragments for words, postings, n-grams, update requests and article changes."""

TOKEN = r"[\p{L}\p{N}]+"


def words(text_col: str = "text") -> str:
    return f"list_transform(regexp_extract_all(coalesce({text_col}, ''), '{TOKEN}'), lambda token: lower(token))"


def occurrences(
    table: str = "articles", key: str = "doc_id", text_col: str = "text"
) -> str:
    """Return a subquery with columns ``(key, pos, word)``."""
    return f"""(SELECT {key}, (generate_subscripts(w, 1) - 1)::INT AS pos, unnest(w) AS word
        FROM (SELECT {key}, {words(text_col)} AS w FROM {table}))"""


def postings(table: str = "articles", key: str = "doc_id") -> str:
    """Return a subquery with columns ``(word, key, positions)``."""
    return f"(SELECT word, {key}, list_sort(list(pos)) AS positions FROM {occurrences(table, key)} GROUP BY ALL)"


def ngram_occurrences(
    n: int, table: str = "articles", key: str = "doc_id", text_col: str = "text"
) -> str:
    """Return a subquery with columns ``(n, key, pos, ngram)``."""
    return f"""(SELECT {n} AS n, {key}, pos, string_agg(word, ' ') OVER run AS ngram
        FROM {occurrences(table, key, text_col)}
        WINDOW run AS (PARTITION BY {key} ORDER BY pos ROWS BETWEEN CURRENT ROW AND {n - 1} FOLLOWING)
        QUALIFY count(*) OVER run = {n})"""


def ngram_table(*sizes: int, table: str = "articles", key: str = "doc_id") -> str:
    """Return a subquery with columns ``(n, key, first_pos, hash, occurs)``."""
    union_sql = " UNION ALL ".join(ngram_occurrences(n, table, key) for n in sizes)
    return f"""(SELECT n, {key}, min(pos) AS first_pos, md5(ngram) AS hash, list_sort(list(pos)) AS occurs
        FROM ({union_sql}) GROUP BY n, {key}, ngram)"""


def token_spans(table: str = "articles", key: str = "doc_id") -> str:
    """Return a subquery with columns ``(key, pos, token, start_char, end_char)``."""
    return rf"""(SELECT {key}, (row_number() OVER (PARTITION BY {key} ORDER BY i) - 1)::INT AS pos, run AS token,
            (reach - length(run))::INT AS start_char, reach::INT AS end_char
        FROM (SELECT *, sum(length(run)) OVER (PARTITION BY {key} ORDER BY i) AS reach
            FROM (SELECT {key}, generate_subscripts(runs, 1) AS i, unnest(runs) AS run
                FROM (SELECT {key}, regexp_extract_all(text, '{TOKEN}|[^\p{{L}}\p{{N}}]+') AS runs FROM {table})))
        WHERE regexp_matches(run, '{TOKEN}'))"""


STORED_PAIRS = """(SELECT word, segment_id, pair.doc_id, pair.positions
    FROM (SELECT word, segment_id, unnest(doc_list) AS pair FROM stored_index)
    WHERE word IS NOT NULL AND pair.doc_id IS NOT NULL AND pair.positions IS NOT NULL)"""

STORED_POSTINGS = f"(SELECT DISTINCT word, doc_id, positions FROM {STORED_PAIRS})"

ACCEPTED_REQUESTS = """(SELECT * REPLACE (lower(word) AS word) FROM index_updates
    WHERE word IS NOT NULL AND positions IS NOT NULL)"""

LAST_CHANGES = """(SELECT * FROM article_changes
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY changed_at DESC, change_id DESC) = 1)"""

CHANGED_ARTICLES = f"""(SELECT doc_id, title, text, change_id FROM {LAST_CHANGES} WHERE NOT deleted
    UNION ALL SELECT doc_id, title, text, NULL FROM articles ANTI JOIN article_changes USING (doc_id))"""
