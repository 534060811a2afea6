"""Positional inverted index and phrase search for a training corpus.

The index is split into segments, each covering a few megabytes of whole documents. Word positions are numbered
consecutively across the documents in a segment. As a result, building the index needs no shuffle, posting lists stay
short even for common words, and all segments can be searched in parallel.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    broadcast,
    col,
    explode,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    size,
    xxhash64,
)

from concordex.llm.batches import (
    slices_by_size,
    positions_within_groups,
    iter_text_chunks,
)
from concordex.llm.records import Batches
from concordex.llm.steps import ascii_lower, checkpointed, text_bytes
from concordex.sources.scratch import materialize, materialize_measured

SEGMENT_BYTES = 8 << 20
PHRASE_BLOCK_BYTES = 32 << 20

# A word is a run of digits, letters a-z and non-ASCII characters, after lowercasing A-Z.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD_BYTES = frozenset((string.digits + string.ascii_letters).encode()) | frozenset(
    range(128, 256)
)
NORMALIZATION_TABLE = bytes(
    byte if byte in WORD_BYTES else ord(" ") for byte in range(256)
).lower()

# Sentinel term whose posting list holds the start position of each document in a segment.
DOCUMENT_STARTS_TERM = ""
POSTINGS_SCHEMA = """
    segment long, term string, positions array<int>,
    documents array<struct<doc_id: long, text_hash: long, n_words: long>>"""

# Phrases as broadcast to tasks: their distinct terms and, per phrase length, the item IDs and a matrix of term IDs.
PhraseBlock = tuple[pa.Array, list[tuple[pa.Array, np.ndarray]]]


def tokenize(text: Column) -> Column:
    """Split text into words, using the same normalization as the index."""
    return regexp_extract_all(ascii_lower(text), lit(WORD), 0)


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Materialize and return the postings for every word in ``docs (doc_id, text, …)``.

    The result is a plain table, so it can be saved and reused for new benchmarks.
    """

    def index_partition(batches: Batches) -> Batches:
        for chunk_no, chunk in enumerate(iter_text_chunks(batches, segment_bytes)):
            yield _build_segment(
                chunk, TaskContext.get().partitionId() << 32 | chunk_no
            )

    texts = docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), text_bytes()
    )
    return materialize(texts.mapInArrow(index_partition, POSTINGS_SCHEMA))


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return ``(segment, doc_no, doc_id, text_hash, n_words)`` for each indexed input row."""
    doc_lists = index.filter(col("term") == DOCUMENT_STARTS_TERM)
    exploded = posexplode("documents").alias("doc_no", "doc")
    return doc_lists.select("segment", exploded).select("segment", "doc_no", "doc.*")


def find_phrases(
    index: DataFrame,
    phrases: DataFrame,
    slop: int = 0,
    block_bytes: int = PHRASE_BLOCK_BYTES,
) -> DataFrame:
    """Return the word spans ``(segment, doc_no, item_id, start, end)`` that match ``phrases (item_id, words)``.

    With ``slop`` 0, the phrase must match exactly. Otherwise each word may be up to ``slop`` positions from its
    expected position relative to the phrase's rarest word in the segment. Matches never cross document boundaries, and
    empty phrases match nothing. Phrases are searched in blocks of about ``block_bytes``, broadcast one at a time.
    """
    queries = materialize_measured(
        phrases.select("item_id", "words").filter(size("words") > 0).distinct()
    )
    n_blocks = max(math.ceil(queries.n_bytes / block_bytes), 1)
    block_no = pmod(xxhash64("item_id", "words"), lit(n_blocks))
    matches = [
        _search_block(index, queries.rows.filter(block_no == k), slop)
        for k in range(n_blocks)
    ]
    return reduce(DataFrame.union, matches)


def _build_segment(chunk: pa.RecordBatch, segment: int) -> pa.RecordBatch:
    texts = chunk["text"].to_pylist()
    data = np.frombuffer(b" ".join(texts).translate(NORMALIZATION_TABLE), np.uint8)
    in_word = data != ord(" ")
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2).T
    )
    offsets = np.concatenate([[0], np.cumsum(ends - starts)], dtype=np.int32)
    words = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(data[in_word])
    )
    doc_offsets = np.searchsorted(
        starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
    )

    encoded = words.dictionary_encode()
    term_ids = encoded.indices.to_numpy()
    n_terms = len(encoded.dictionary)
    positions = np.sort(term_ids.astype(np.int64) << 32 | np.arange(len(words))).astype(
        np.int32
    )
    list_offsets = np.cumsum(
        np.concatenate([[0, len(texts)], np.bincount(term_ids)]), dtype=np.int32
    )
    documents = pa.StructArray.from_arrays(
        [chunk["doc_id"], chunk["text_hash"], np.diff(doc_offsets)],
        ["doc_id", "text_hash", "n_words"],
    )
    return pa.record_batch(
        {
            "segment": np.full(1 + n_terms, segment),
            "term": pa.concat_arrays(
                [pa.array([DOCUMENT_STARTS_TERM]), encoded.dictionary]
            ),
            "positions": pa.ListArray.from_arrays(
                list_offsets, np.concatenate([doc_offsets[:-1], positions], dtype="i4")
            ),
            "documents": pa.ListArray.from_arrays(
                np.minimum(list_offsets, len(texts)), documents
            ),
        }
    )


@checkpointed
def _search_block(index: DataFrame, phrases: DataFrame, slop: int) -> DataFrame:
    block = index.sparkSession.sparkContext.broadcast(
        _build_phrase_block(phrases.toArrow())
    )
    terms = phrases.select(
        explode(array_append("words", DOCUMENT_STARTS_TERM)).alias("term")
    ).distinct()
    posting_lists = index.select("segment", "term", "positions").join(
        broadcast(terms), "term", "left_semi"
    )

    def search_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_segment_matches(pa.Table.from_batches(batches), block.value, slop)

    item_type = phrases.schema["item_id"].dataType.simpleString()
    schema = f"segment long, doc_no int, item_id {item_type}, start int, end int"
    return posting_lists.groupBy("segment").applyInArrow(search_segment, schema)


def _build_phrase_block(phrases: pa.Table) -> PhraseBlock:
    words = phrases["words"].combine_chunks()
    item_ids = phrases["item_id"].combine_chunks()
    encoded = words.flatten().dictionary_encode()
    lengths = words.value_lengths().to_numpy()
    term_ids = encoded.indices.to_numpy()
    phrase_lengths = np.repeat(lengths, lengths)
    by_length = [
        (item_ids.filter(lengths == n), term_ids[phrase_lengths == n].reshape(-1, n))
        for n in np.unique(lengths)
    ]
    return encoded.dictionary, by_length


def _find_segment_matches(
    posting_lists: pa.Table, block: PhraseBlock, slop: int
) -> Batches:
    """Find matches in one segment by intersecting each phrase's posting lists, shortest first."""
    query_terms, by_length = block
    terms = posting_lists["term"].combine_chunks()
    positions = posting_lists["positions"].combine_chunks()
    doc_starts = positions[terms.index(DOCUMENT_STARTS_TERM).as_py()].values.to_numpy()
    # Terms missing from the segment map to an extra, empty posting list at the end.
    term_to_list = (
        pc.index_in(query_terms, terms)
        .fill_null(len(terms))
        .to_numpy()
        .astype(np.int64)
    )
    sizes = np.append(positions.value_lengths().to_numpy(), 0)
    postings = (
        np.repeat(np.arange(len(sizes)) << 32, sizes) | positions.flatten().to_numpy()
    )
    intersect = partial(
        _intersect_postings,
        postings=postings,
        sizes=sizes,
        doc_starts=doc_starts,
        slop=slop,
    )

    for item_ids, term_ids in by_length:
        candidates = np.flatnonzero((sizes[term_to_list] > 0)[term_ids].all(axis=1))
        list_nos = term_to_list[term_ids[candidates]]
        for batch_slice in slices_by_size(sizes[list_nos].min(axis=1), len(postings)):
            phrase_no, doc_no, first, last = intersect(list_nos[batch_slice])
            yield pa.record_batch(
                {
                    "segment": np.full(
                        len(phrase_no), posting_lists["segment"][0].as_py()
                    ),
                    "doc_no": doc_no.astype(np.int32),
                    "item_id": item_ids.take(candidates[batch_slice][phrase_no]),
                    "start": (first - doc_starts[doc_no]).astype(np.int32),
                    "end": (last + 1 - doc_starts[doc_no]).astype(np.int32),
                }
            )


def _intersect_postings(
    list_nos: np.ndarray,
    postings: np.ndarray,
    sizes: np.ndarray,
    doc_starts: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, ...]:
    """Return the phrase number, document number, and first and last position of each match.

    Each row of ``list_nos`` holds the posting list numbers of one phrase. ``postings`` is sorted, and packs the list
    number into the upper 32 bits and the position into the lower 32 bits.
    """
    by_rarity = np.argsort(sizes[list_nos], axis=1, kind="stable")
    rarest = list_nos[np.arange(len(list_nos)), by_rarity[:, 0]]
    phrase_no = np.repeat(np.arange(len(list_nos)), sizes[rarest])
    first = last = (
        postings[
            np.searchsorted(postings, rarest << 32)[phrase_no]
            + positions_within_groups(sizes[rarest])
        ]
        & 0xFFFFFFFF
    )
    phrase_start = first - by_rarity[phrase_no, 0]
    doc_no = np.searchsorted(doc_starts, first, "right") - 1
    doc_ends = np.append(doc_starts[1:], 2**31 - 1)

    for offsets in by_rarity.T[1:]:
        base = list_nos[phrase_no, offsets[phrase_no]] << 32
        expected = phrase_start + offsets[phrase_no]
        min_pos = np.maximum(expected - slop, doc_starts[doc_no])
        max_pos = expected + slop
        position = (
            postings.take(np.searchsorted(postings, base + min_pos), mode="clip") - base
        )
        is_match = (
            (min_pos <= position)
            & (position <= max_pos)
            & (position < doc_ends[doc_no])
        )
        phrase_no = phrase_no[is_match]
        phrase_start = phrase_start[is_match]
        doc_no = doc_no[is_match]
        first = np.minimum(first, position)[is_match]
        last = np.maximum(last, position)[is_match]
    return phrase_no, doc_no, first, last
