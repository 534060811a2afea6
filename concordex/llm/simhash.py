"""Near-duplicate detection with SimHash (Charikar, 2002), grouping documents by fingerprint Hamming distance."""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct
from xxhash import xxh64_intdigest

from concordex.llm.batches import make_row_udf
from concordex.llm.gray_index import find_spanning_edges
from concordex.llm.steps import (
    checkpointed,
    document_id,
    document_key,
    join_results,
    with_document_key,
    row_hash,
    text_bytes,
    unpack_rows,
)
from concordex.operators.graphs import connected_components
from concordex.operators.groups import first_per_group
from concordex.operators.joins import lookup_join
from concordex.sources.scratch import materialize, materialize_measured

HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash. A bit is set if it is set in the XXH64 of more than half the shingles.

    The text is split on ASCII whitespace, with A-Z lowercased. Text with fewer than ``shingle_words`` words forms a
    single shingle, and text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


@checkpointed
def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group ``docs (doc_id, text, ...)`` into connected components of fingerprints within ``max_distance`` bits.

    Returns one row per input row, including duplicates, with ``doc_id``, ``text_hash`` (distinguishes rows that share
    an id), ``fingerprint``, ``component_id`` (the group's smallest id, or null if all its ids are null) and
    ``is_first`` (true for the document with that id; ties go to the lowest text hash, and null ids sort last).
    Null texts and texts with no words have fingerprint zero and are grouped like any other. Empty input returns an
    empty DataFrame.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprint_col = make_row_udf(
        partial(fingerprint, shingle_words=shingle_words), "long"
    )(text_bytes())
    document = struct(*document_key(), col("doc_id").cast("long").alias("doc_id"))
    doc_fingerprints = materialize(
        docs.select(document.alias("document"), fingerprint_col.alias("fingerprint"))
    )
    distinct_fingerprints = materialize_measured(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("document").alias("first"), count("*").alias("n_rows")
        )
    )

    components = materialize(
        connected_components(find_spanning_edges(distinct_fingerprints, max_distance))
    )
    duplicate_groups = materialize_measured(
        join_results(
            distinct_fingerprints.rows,
            components.withColumnRenamed("node", "fingerprint"),
            "fingerprint",
            "left",
        )
        .filter(col("component").isNotNull() | (col("n_rows") > 1))
        .select(
            "fingerprint",
            "first",
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    canonical_docs = duplicate_groups.bounding(
        duplicate_groups.rows.groupBy("component").agg(F.min("first").alias("first"))
    )
    canonical_by_fingerprint = duplicate_groups.bounding(
        lookup_join(duplicate_groups.rows.drop("first"), canonical_docs, "component")
    )

    canonical_doc = coalesce("first", "document")
    return lookup_join(
        doc_fingerprints, canonical_by_fingerprint, "fingerprint", "left"
    ).select(
        "document.doc_id",
        "document.text_hash",
        "fingerprint",
        canonical_doc["doc_id"].alias("component_id"),
        (canonical_doc == col("document")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep only the first row of each group from :func:`near_duplicate_groups`, preserving all columns."""
    key_cols = ["id", "text_hash"]
    canonical_docs = near_duplicate_groups(docs, shingle_words, max_distance).filter(
        "is_first"
    )
    distinct_docs = first_per_group(with_document_key(docs), key_cols, [row_hash()])
    return unpack_rows(
        join_results(
            distinct_docs,
            canonical_docs.select(document_id(), "text_hash"),
            key_cols,
            "left_semi",
        )
    )
