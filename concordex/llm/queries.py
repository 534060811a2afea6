"""Predefined reports. Each applies one operator to a full table in ``data_dir``, as the pipeline would."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    format_string,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from concordex.llm.chain_crf import ChainCrf
from concordex.llm.decontamination import contamination
from concordex.llm.html_text import with_main_text
from concordex.llm.mixing import cyclic_weights, plan_mix
from concordex.llm.quality import train_quality_model, with_quality
from concordex.llm.simhash import near_duplicate_groups
from concordex.llm.substring_dedup import remove_repeated_windows
from concordex.llm.suffix_dedup import remove_repeated_bytes
from concordex.llm.tables import read_table, read_texts
from concordex.llm.top_k import quantize, top_inner_products
from concordex.llm.toxicity import learn_lexicon, with_toxicity
from concordex.sources.inputs import repartition_if_small

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
VECTOR_SCALE = 64
QUERY_STRIDE = 20
N_NEIGHBOURS = 20
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_REPEATS = 2
TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.7
MIN_REPEAT_BYTES = 200
BENCHMARK_WINDOW_WORDS = 13
CONTAMINATION_RATIO_DENOMINATOR = 20
MIN_REPEAT_WORDS = 20
N_FOLDS, HELD_OUT_FOLD = 4, 2


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_texts(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours of every 20th embedding by quantized inner product, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), VECTOR_SCALE).alias("vector")
    )
    return top_inner_products(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors, N_NEIGHBOURS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(
        repartition_if_small(docs),
        cyclic_weights(docs, SOURCE_WEIGHTS),
        MIX_SHARE,
        MAX_REPEATS,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon learned without the held-out labels."""
    lexicon = learn_lexicon(
        read_table(spark, data_dir, "documents"),
        _training_labels(spark, data_dir, "toxic"),
    )
    return _score_report(
        with_toxicity(read_texts(spark, data_dir), lexicon), TOXICITY_THRESHOLD
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model trained without the held-out labels."""
    return _score_report(
        with_quality(read_texts(spark, data_dir), quality_model(spark, data_dir)),
        QUALITY_THRESHOLD,
    )


def repeated_byte_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bytes removed per document by 200-byte substring deduplication, with a digest of the remaining bytes."""
    n_removed = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_bytes(read_texts(spark, data_dir), MIN_REPEAT_BYTES).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, with a digest of the matched item ids."""
    docs = read_texts(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination(
        docs, benchmark, BENCHMARK_WINDOW_WORDS, CONTAMINATION_RATIO_DENOMINATOR
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    pages = with_main_text(repartition_if_small(read_table(spark, data_dir, "pages")))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def repeated_window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report words removed per document by 20-word window deduplication, with a digest of the remaining words."""
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = sha2(coalesce(normalized_text, lit("")), 256).alias("kept_sha256")
    deduplicated = remove_repeated_windows(
        read_texts(spark, data_dir), MIN_REPEAT_WORDS
    )
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def quality_model(spark: SparkSession, data_dir: str) -> ChainCrf:
    """Train the quality model on the labelled documents, excluding the held-out fold."""
    return train_quality_model(
        read_table(spark, data_dir, "documents"),
        _training_labels(spark, data_dir, "quality"),
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(HELD_OUT_FOLD)


def _training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~_is_held_out())
        .select("doc_id", col(label_col).alias("label"))
    )


def _score_report(scored_docs: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_docs.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )
