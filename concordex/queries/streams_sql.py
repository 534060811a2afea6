"""DuckDB batch queries that compute the final results of :mod:`concordex.queries.streams` from the full feeds."""

from concordex.queries.reuse_sql import MATCHES
from concordex.queries.shared_sql import ACCEPTED_REQUESTS, LAST_CHANGES, postings

REQUESTED_POSTINGS = f"""
    SELECT word, doc_id, positions, min(sent_at) AS first_sent_at FROM {ACCEPTED_REQUESTS} GROUP BY ALL"""

HOURLY_RATES = """
    SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start, count(*) AS n_requests,
        sum(deliveries - 1)::BIGINT AS n_redelivered, count(*) FILTER (word IS NULL OR positions IS NULL) AS n_rejected,
        coalesce(sum(len(positions)) FILTER (word IS NOT NULL), 0)::BIGINT AS n_positions
    FROM (SELECT update_id, word, positions, sent_at, count(*) AS deliveries FROM index_updates GROUP BY ALL)
    GROUP BY hour_start"""

LATEST_STATES = f"""
    SELECT doc_id, change_id, changed_at, deleted,
        CASE WHEN NOT deleted THEN title END AS title, CASE WHEN NOT deleted THEN text END AS text
    FROM {LAST_CHANGES}"""

LIVE_POSTINGS = f"""
    SELECT word, doc_id, positions, change_id FROM {postings(f"({LATEST_STATES})", "doc_id, change_id")}"""

CHANGE_BURSTS = """
    WITH marked AS (
        SELECT *, epoch_us(changed_at) - epoch_us(lag(changed_at) OVER in_time) > 30 * 60 * 1000000 AS opens
        FROM (SELECT DISTINCT doc_id, changed_at, change_id FROM article_changes)
        WINDOW in_time AS (PARTITION BY doc_id ORDER BY changed_at, change_id))
    SELECT doc_id, min(changed_at) AS first_at, max(changed_at) AS last_at, count(*) AS n_changes,
        last(change_id ORDER BY changed_at, change_id) AS last_change_id
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY doc_id ORDER BY changed_at, change_id) AS burst
        FROM marked)
    GROUP BY doc_id, burst"""

MAIN_SOURCES = f"""
    SELECT submission_id, count(DISTINCT hash) AS n_matched, count(DISTINCT doc_id) AS n_sources,
        first(doc_id ORDER BY n_shared DESC, doc_id) AS best_doc_id, coalesce(max(n_shared), 0) AS best_shared
    FROM submissions
    LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY submission_id, doc_id) AS n_shared FROM {MATCHES})
        USING (submission_id)
    GROUP BY submission_id"""
