"""DuckDB SQL equivalents of the queries in :mod:`concordex.queries.index`."""

from concordex.queries.shared_sql import (
    ACCEPTED_REQUESTS,
    CHANGED_ARTICLES,
    STORED_PAIRS,
    STORED_POSTINGS,
    postings,
    token_spans,
)

_STORED_OR_FRESH = f"""(
    SELECT word, doc_id, positions, bool_or(old) AS is_stored, bool_or(NOT old) AS is_fresh
    FROM (SELECT *, true AS old FROM {STORED_POSTINGS} UNION ALL SELECT *, false FROM {postings()}) GROUP BY ALL)"""
_DOC_LIST = (
    "list({'doc_id': doc_id, 'positions': positions} ORDER BY doc_id) AS doc_list"
)
_ORDINAL = "(row_number() OVER (PARTITION BY word ORDER BY doc_id) - 1)"

ARTICLE_POSTINGS = f"SELECT * FROM {postings()}"

POSTINGS_BY_ORIGIN = f"""
    SELECT word, doc_id, positions,
        CASE WHEN NOT is_fresh THEN 'stored' WHEN NOT is_stored THEN 'added' ELSE 'both' END AS origin
    FROM {_STORED_OR_FRESH}"""

POSTINGS_AFTER_REQUESTS = f"""
    SELECT word, doc_id, positions, bool_and(requested) AS is_new
    FROM (SELECT *, false AS requested FROM {STORED_POSTINGS}
        UNION ALL SELECT word, doc_id, positions, true FROM {ACCEPTED_REQUESTS})
    GROUP BY ALL"""

ENTRIES_OF_LISTED_WORDS = f"""
    SELECT word, chunk_no, list(struct_pack(doc_id, positions) ORDER BY doc_id, positions) AS doc_list
    FROM (SELECT *, ((row_number() OVER (PARTITION BY word ORDER BY doc_id, positions) - 1) // 100000)::INT AS chunk_no
        FROM ({POSTINGS_AFTER_REQUESTS}) WHERE word IN (SELECT lower(word) FROM lookup_words))
    GROUP BY ALL"""

ENTRIES_IN_INSERTION_ORDER = f"""
    WITH inserted AS (
        FROM (SELECT *, NULL AS sent_at, NULL AS update_id FROM {postings(CHANGED_ARTICLES)}
            UNION ALL SELECT word, doc_id, positions, sent_at, update_id FROM {ACCEPTED_REQUESTS})
        QUALIFY row_number() OVER (PARTITION BY word, doc_id, positions ORDER BY sent_at NULLS FIRST, update_id) = 1),
    placed AS (
        SELECT *, row_number() OVER (PARTITION BY word ORDER BY sent_at NULLS FIRST, update_id, doc_id) - 1 AS place
        FROM inserted),
    chunks AS (
        SELECT word, (place // 100000)::INT AS chunk_no, list(struct_pack(doc_id, positions) ORDER BY place) AS doc_list
        FROM placed GROUP BY ALL)
    SELECT list_id, word, chunk_no, doc_list, count(DISTINCT word) OVER (PARTITION BY list_id) AS n_found
    FROM chunks JOIN (SELECT DISTINCT list_id, lower(word) AS word FROM lookup_words) USING (word)"""

ENTRY_SIZES_AROUND_REBUILD = f"""
    SELECT word, count(*) FILTER (is_stored) AS n_before, count(*) FILTER (is_fresh) AS n_after
    FROM {_STORED_OR_FRESH} GROUP BY word"""

POSTINGS_AFTER_CHANGES = f"SELECT * FROM {postings(CHANGED_ARTICLES)}"

NESTED_INDEX = f"""
    SELECT word, chunk_no, {_DOC_LIST}
    FROM (SELECT *, ({_ORDINAL} // 100000)::INT AS chunk_no FROM {postings()}) GROUP BY ALL"""

COMPACTED_BLOCKS = f"""
    WITH newest AS (
        FROM {STORED_PAIRS} SEMI JOIN articles USING (doc_id)
        QUALIFY row_number() OVER (PARTITION BY word, doc_id ORDER BY segment_id DESC, positions DESC) = 1)
    SELECT word, block_no, min(doc_id) AS first_doc_id, max(doc_id) AS last_doc_id, {_DOC_LIST}
    FROM (SELECT *, ({_ORDINAL} // 128)::INT AS block_no FROM newest) GROUP BY ALL"""

POSTING_COPIES = f"""
    SELECT word, doc_id, positions, count(*) AS n_copies, count(DISTINCT segment_id) AS n_segments
    FROM {STORED_PAIRS} GROUP BY ALL"""

WORD_POSTINGS = f"""
    SELECT word, doc_id, positions, title FROM {STORED_POSTINGS} LEFT JOIN articles USING (doc_id) WHERE word = 'dal'"""

WORD_LIST_POSTINGS = f"""
    SELECT DISTINCT list_id, p.* FROM {STORED_POSTINGS} p JOIN lookup_words l ON p.word = lower(l.word)"""

FOUND_AND_MISSING_WORDS = f"""
    WITH entry AS (SELECT word FROM stored_index UNION SELECT word FROM {ACCEPTED_REQUESTS})
    SELECT list_id, count(wanted) AS n_keys, count(word) AS n_found,
        coalesce(list(wanted ORDER BY wanted) FILTER (wanted IS NOT NULL AND word IS NULL), []) AS missing_words
    FROM (SELECT DISTINCT list_id, lower(word) AS wanted FROM lookup_words) LEFT JOIN entry ON word = wanted
    GROUP BY list_id"""

# DuckDB's levenshtein counts bytes, so the single-edit check is implemented explicitly on characters.
WORDS_WITHIN_ONE_EDIT = f"""
    SELECT term, word, (term <> word)::INT AS distance, n_docs
    FROM (SELECT DISTINCT lower(word) AS term FROM lookup_words WHERE word <> '')
    JOIN (SELECT word, count(*) AS n_docs FROM {postings()} GROUP BY word) ON abs(length(term) - length(word)) <= 1
    WHERE list_bool_or(list_transform(range(greatest(length(term), length(word))), lambda i:
        left(term, i) = left(word, i)
        AND substr(term, i + 1 + (length(term) >= length(word))::INT)
            = substr(word, i + 1 + (length(word) >= length(term))::INT)))"""

FORMAT_VIOLATIONS = """
    WITH entries AS (
        SELECT segment_id, count(*) AS n_entries, count(*) FILTER (word IS NULL) AS n_no_word,
            count(*) FILTER (doc_list IS NULL) AS n_no_list, count(*) FILTER (len(doc_list) = 0) AS n_empty_list
        FROM stored_index GROUP BY segment_id)
    SELECT entries.*, count(listed) AS n_pairs,
        count(listed) FILTER (pair.doc_id IS NULL OR pair.positions IS NULL) AS n_incomplete,
        count(listed) FILTER (len(pair.positions) = 0) AS n_empty_positions,
        count(listed) FILTER (list_bool_or(list_transform(
            range(1, len(pair.positions)), lambda i: pair.positions[i + 1] <= pair.positions[i]))) AS n_unordered
    FROM entries LEFT JOIN (SELECT segment_id, true AS listed, unnest(doc_list) AS pair FROM stored_index)
        USING (segment_id)
    GROUP BY ALL"""

ENTRY_SIZES = f"""
    SELECT word, count(*) AS n_postings, count(DISTINCT doc_id) AS n_docs,
        sum(len(positions))::BIGINT AS n_positions, max(len(positions)) AS max_positions
    FROM ({POSTINGS_AFTER_REQUESTS}) GROUP BY word"""

REQUEST_OUTCOMES = f"""
    SELECT update_id, word,
        CASE WHEN is_stored OR row_number() OVER (PARTITION BY word, doc_id, positions ORDER BY sent_at, update_id) > 1
                THEN 'unchanged'
            WHEN has_entry OR row_number() OVER (PARTITION BY word ORDER BY sent_at, update_id) > 1 THEN 'appended'
            ELSE 'created' END AS outcome
    FROM (SELECT DISTINCT * FROM {ACCEPTED_REQUESTS})
    LEFT JOIN (SELECT *, true AS is_stored FROM {STORED_POSTINGS}) USING (word, doc_id, positions)
    LEFT JOIN (SELECT DISTINCT word, true AS has_entry FROM stored_index) USING (word)
    UNION ALL
    SELECT DISTINCT update_id, lower(word), 'rejected' FROM index_updates WHERE word IS NULL OR positions IS NULL"""

STALENESS = f"""
    SELECT coalesce(a.doc_id, p.doc_id) AS doc_id, count(*) FILTER (is_stored AND is_fresh) AS n_current,
        count(*) FILTER (NOT is_fresh) AS n_stale, count(*) FILTER (NOT is_stored) AS n_missing,
        a.doc_id IS NULL AS is_orphan
    FROM articles a FULL JOIN {_STORED_OR_FRESH} p ON a.doc_id = p.doc_id GROUP BY ALL"""

SPANS_OF_LISTED_WORDS = f"""
    SELECT lower(token) AS word, doc_id, pos, start_char, end_char FROM {token_spans()}
    WHERE lower(token) IN (SELECT lower(l.word) FROM lookup_words l)"""
