"""Draw a bounded sample of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, bool_or, broadcast, col, lit, pmod, xxhash64

from concordex.llm.steps import limit_arrow_batch_size, text_bytes
from concordex.operators.groups import first_per_group

N_HASH_BUCKETS = 1 << 52


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Return ``(doc_id, text, label)`` for at most ``max_documents`` documents, sampled by a hash of ``doc_id``.

    ``labels`` is ``(doc_id, label)`` with labels of 0 or 1. Rows with nulls and documents with conflicting labels are
    dropped. The result is deduplicated to one text per id, and ``text`` is returned as UTF-8 bytes.
    """
    limit_arrow_batch_size(docs.sparkSession)
    valid_labels = labels.select("doc_id", (col("label") > 0).alias("label")).dropna()
    hash_bucket = pmod(xxhash64("doc_id"), lit(N_HASH_BUCKETS))
    # Downsample first so the input to the single task that applies the limit stays close to the sample size.
    candidates = valid_labels.filter(
        hash_bucket
        < N_HASH_BUCKETS * (2 * max_documents / max(valid_labels.count(), 1))
    )
    sampled_labels = (
        candidates.groupBy("doc_id")
        .agg(bool_and("label").alias("label"), bool_or("label").alias("any_label"))
        .filter(col("label") == col("any_label"))
        .orderBy(hash_bucket, "doc_id")
        .limit(max_documents)
    )
    labelled_docs = docs.select("doc_id", text_bytes()).join(
        broadcast(sampled_labels.drop("any_label")), "doc_id"
    )
    return first_per_group(labelled_docs, ["doc_id"], ["text"])
