"""Build and extend the store's inverted index.

The index is a set of postings, and an upsert inserts only the missing ones, which makes every job here idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count, element_at, explode

from concordex.functions.text import index_key, words
from concordex.operators import postings
from concordex.operators.joins import lookup_join, broadcast_prefilter
from concordex.operators.lookups import get_list_keys
from concordex.operators.postings import FIRST_REQUEST_COLUMNS, POSTING_COLUMNS
from concordex.sources.inputs import SCHEMAS, repartition_if_small
from concordex.sources.scratch import materialize, materialize_measured, measure
from concordex.sources.store import Store
from concordex.sources.table import Table

PAIRS_PER_CHUNK = 100_000
PAIRS_PER_BLOCK = 128

DOC_LIST_FIELD = "doc_list ARRAY<STRUCT<doc_id: BIGINT, positions: ARRAY<INT>>>"
NESTED_INDEX_SCHEMA = f"word STRING, chunk_no INT, {DOC_LIST_FIELD}"
INDEX_BLOCKS_SCHEMA = f"word STRING, block_no INT, first_doc_id BIGINT, last_doc_id BIGINT, {DOC_LIST_FIELD}"
REJECTED_REQUESTS_SCHEMA = f"{SCHEMAS['index_updates']}, reason STRING"


def upsert_postings(store: Store, incoming: DataFrame) -> DataFrame:
    """Deduplicate the postings, insert those missing from the index, and return the inserted rows.

    The same word and document with different positions is a separate posting; existing postings are never deleted.
    """
    return _append_missing_postings(
        store,
        incoming.select(*POSTING_COLUMNS).distinct(),
        incoming.select("doc_id").distinct(),
    )


def index_documents(store: Store, documents: DataFrame | None = None) -> DataFrame:
    """Upsert the postings of ``documents`` (default: all stored documents) and return the inserted rows."""
    documents = (
        repartition_if_small(store.documents.read()) if documents is None else documents
    )
    return _append_missing_postings(
        store, postings.build_postings(documents), documents.select("doc_id")
    )


def _append_missing_postings(
    store: Store, incoming: DataFrame, doc_ids: DataFrame
) -> DataFrame:
    """Append the postings missing from the index. ``incoming`` must be distinct and limited to ``doc_ids``."""
    if store.index.exists():
        incoming = incoming.join(
            broadcast_prefilter(store.index.read(), doc_ids, "doc_id"),
            POSTING_COLUMNS,
            "left_anti",
        )
    return store.index.append(incoming).select(*POSTING_COLUMNS)


def rebuild_index(store: Store, documents: DataFrame | None = None) -> DataFrame:
    """Rebuild the entire index from ``documents``. Readers see the old index until the new one is committed."""
    documents = (
        repartition_if_small(store.documents.read()) if documents is None else documents
    )
    return store.index.overwrite(postings.build_postings(documents)).select(
        *POSTING_COLUMNS
    )


def drop_index(store: Store) -> None:
    """Drop the index and reset its tracking of applied changes."""
    store.index.drop()


def rejected_requests_table(store: Store) -> Table:
    """Return the quarantine table for upsert requests with a missing word or positions."""
    return store.table("rejected_requests", REJECTED_REQUESTS_SCHEMA)


def quarantine_requests(store: Store, requests: DataFrame) -> None:
    """Append invalid ``requests`` to the quarantine table, skipping duplicates."""
    quarantine = rejected_requests_table(store)
    quarantine.append(
        postings.filter_rejected_requests(requests)
        .distinct()
        .join(quarantine.read(), "update_id", "left_anti")
    )


def apply_requests(store: Store, requests: DataFrame) -> DataFrame:
    """Upsert ``(word, doc_id, positions)`` requests, quarantine invalid ones, and return the inserted postings."""
    quarantine_requests(store, requests)
    return _append_missing_postings(
        store,
        postings.get_requested_postings(requests),
        requests.select("doc_id").distinct(),
    )


def read_index_entries(
    store: Store, lookup_words: DataFrame, pairs_per_chunk: int = PAIRS_PER_CHUNK
) -> DataFrame:
    """Look up ``lookup_words (word)`` in the live index, ignoring case; return current entries in serving format."""
    keys = materialize_measured(
        lookup_words.select(index_key("word").alias("word")).distinct()
    )
    return _nest_postings(store.index.holding(keys), pairs_per_chunk)


def read_entries_for_lists(
    store: Store, word_lists: DataFrame, pairs_per_chunk: int = PAIRS_PER_CHUNK
) -> DataFrame:
    """Return the live entries for ``word_lists (list_id, word)`` in insertion order, with each list's match count.

    Postings built from document text come first, ordered by document. Postings added by requests follow, ordered by
    request time and id. Each entry is read and nested once, regardless of how many lists reference it.
    """
    keys = materialize(get_list_keys(word_lists))
    index_rows = store.index.holding(measure(keys.select("word").distinct()))
    flat_postings = materialize(
        index_rows.select(*POSTING_COLUMNS, *FIRST_REQUEST_COLUMNS)
    )
    matched_keys = keys.join(flat_postings.select("word").distinct(), "word")
    keys_with_counts = matched_keys.join(
        matched_keys.groupBy("list_id").agg(count("*").alias("n_found")), "list_id"
    )
    chunks = postings.group_into_blocks(
        flat_postings, pairs_per_chunk, FIRST_REQUEST_COLUMNS
    ).withColumnRenamed("block_no", "chunk_no")
    return lookup_join(chunks, keys_with_counts, "word").select(
        "list_id", "word", "chunk_no", "doc_list", "n_found"
    )


def read_postings_for_searches(store: Store, searches: DataFrame) -> DataFrame:
    """Read the postings for ``searches (query_text, excluded_text)``, scanning only the buckets of their words."""
    search_text = concat_ws(
        " ",
        *[name for name in ("query_text", "excluded_text") if name in searches.columns],
    )
    return store.index.holding(
        measure(searches.select(explode(words(search_text)).alias("word")).distinct())
    )


def _nest_postings(flat_postings: DataFrame, pairs_per_chunk: int) -> DataFrame:
    blocks = postings.group_into_blocks(
        materialize(flat_postings.select(*POSTING_COLUMNS)), pairs_per_chunk
    )
    return blocks.withColumnRenamed("block_no", "chunk_no")


def publish_nested_index(
    store: Store, flat_postings: DataFrame, pairs_per_chunk: int = PAIRS_PER_CHUNK
) -> DataFrame:
    """Write postings in serving format: one record per word, with long posting lists split into chunks."""
    chunks = _nest_postings(flat_postings, pairs_per_chunk)
    return store.table("nested_index", NESTED_INDEX_SCHEMA).overwrite(
        chunks.sortWithinPartitions("word", "chunk_no")
    )


def compact_into_blocks(
    store: Store,
    entries: DataFrame,
    documents: DataFrame,
    pairs_per_block: int = PAIRS_PER_BLOCK,
) -> DataFrame:
    """Compact the segments of a nested index into sorted blocks that readers can skip by document id range."""
    blocks = postings.group_into_blocks(
        materialize(postings.get_latest_postings(entries, documents)), pairs_per_block
    )
    doc_ids = col("doc_list.doc_id")
    blocks_with_bounds = blocks.withColumns(
        {"first_doc_id": element_at(doc_ids, 1), "last_doc_id": element_at(doc_ids, -1)}
    )
    return store.table("index_blocks", INDEX_BLOCKS_SCHEMA).overwrite(
        blocks_with_bounds.sortWithinPartitions("word", "block_no")
    )
