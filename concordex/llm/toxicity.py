"""Toxicity scoring with a weighted lexicon, matched against normalized text by an Aho-Corasick automaton."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if, desc, exp, explode
from xxhash import xxh32_intdigest

from concordex.llm.batches import make_row_udf, splitmix64
from concordex.llm.folding import folded, folded_variants
from concordex.llm.labelled import labelled_sample
from concordex.llm.steps import limit_arrow_batch_size, text_bytes
from concordex.operators.groups import first_per_group
from concordex.sources.scratch import materialize, short_lived_scratch

# Common abusive English terms. Terms that are rarely benign have higher weights.
SEED_TERMS = {
    "asshole": 1.0,
    "bastard": 0.8,
    "bitch": 0.9,
    "clown": 0.5,
    "disgusting": 0.5,
    "dumb": 0.5,
    "fuck": 1.0,
    "go to hell": 1.0,
    "i hate you": 1.0,
    "idiot": 1.0,
    "imbecile": 1.0,
    "jerk": 0.5,
    "kill yourself": 2.0,
    "loser": 0.7,
    "moron": 1.0,
    "pathetic": 0.6,
    "scum": 0.9,
    "shit": 0.7,
    "shut up": 0.6,
    "stupid": 0.8,
    "trash": 0.5,
    "worthless": 0.6,
}
# Phrases in which the seed terms are harmless.
SEED_EXCEPTIONS = (
    "circus clown",
    "clown fish",
    "dumb terminal",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash can",
)

# Added to every word count so that a low-weight term does not give a very short text a high score.
LENGTH_SMOOTHING = 50
# The density (weight / sqrt(length)) at which the score is 1 - 1/e. One term of weight 1 in 200 words scores about 0.3.
DENSITY_SCALE = 0.17

# A learned weight is the posterior probability that a word is abusive, given these assumptions.
PRIOR_LOG_ODDS = -7.0
TOXIC_SHARE_WITH_ABUSIVE_WORD = 0.97
MIN_WEIGHT = 0.05
N_SIGNATURES = 3


class Lexicon(NamedTuple):
    """Weighted words or phrases, and exception phrases in which they are ignored. Entries need not be normalized."""

    terms: Mapping[str, float] = SEED_TERMS
    exceptions: Sequence[str] = SEED_EXCEPTIONS


class LexiconScorer:
    """Score text using a single automaton for a lexicon's terms and exceptions. Matches whole words only."""

    def __init__(self, lexicon: Lexicon) -> None:
        self._automaton = ahocorasick.Automaton()
        sorted_terms = sorted(lexicon.terms.items(), key=lambda item: item[1])
        for phrase, weight in [
            *sorted_terms,
            *((phrase, None) for phrase in lexicon.exceptions),
        ]:
            if (term := folded(phrase)).strip():
                self._automaton.add_word(term, (term, weight))
        self._automaton.make_automaton()

    def __call__(self, text: bytes) -> float:
        if not len(self._automaton):
            return 0.0
        return 1 - math.exp(
            -max(
                0.0, *map(self._density, folded_variants(text.decode(errors="replace")))
            )
            / DENSITY_SCALE
        )

    def _density(self, folded_text: str) -> float:
        """Return the total term weight divided by sqrt(length). Repeated terms are scaled logarithmically."""
        matches = [
            (end - len(term), end, term, weight)
            for end, (term, weight) in self._automaton.iter(folded_text)
        ]
        exception_spans = sorted(
            (start, end) for start, end, _, weight in matches if weight is None
        )
        max_exception_ends = [-1, *accumulate((end for _, end in exception_spans), max)]
        counts = Counter(
            (term, weight)
            for start, end, term, weight in matches
            if weight is not None
            and max_exception_ends[bisect_right(exception_spans, (start, math.inf))]
            < end
        )
        total = sum(
            weight * (1 + math.log(count)) for (_, weight), count in counts.items()
        )
        return total / math.sqrt(folded_text.count(" ") - 1 + LENGTH_SMOOTHING)


def with_toxicity(docs: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 to ``docs (text, …)``, replacing any existing column of that name.

    The score depends only on the full text, so duplicate rows get the same score. Text that is null, empty or has no
    matching terms scores 0. Empty input gives an empty result. No shuffle is required.
    """
    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn(
        "score", make_row_udf(LexiconScorer(lexicon), "double")(text_bytes())
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed_lexicon: Lexicon = Lexicon(),
    max_documents: int = 20_000,
    max_terms: int = 20_000,
) -> Lexicon:
    """Extend ``seed_lexicon`` with words that distinguish toxic from clean texts, in any language.

    Trains on up to ``max_documents`` of ``docs (doc_id, text)`` with ``labels (doc_id, label)``, where 1 means toxic,
    and adds up to ``max_terms`` of the highest-weighted words. Returns ``seed_lexicon`` if either class is missing.
    """
    with short_lived_scratch(docs.sparkSession):
        digest = make_row_udf(
            _words_and_signatures, "words array<string>, signatures array<long>"
        )("text")
        sample = labelled_sample(docs, labels, max_documents).select(
            "doc_id", "label", digest.alias("digest")
        )
        # Deduplicate by MinHash: near-duplicates of one toxic text would make all its rare words look abusive.
        for k in range(N_SIGNATURES):
            with_signature = sample.withColumn("signature", col("digest.signatures")[k])
            sample = first_per_group(with_signature, ["label", "signature"], ["doc_id"])
        observation = Observation()
        counts = [
            count_if("label").alias("n_toxic"),
            count_if(~col("label")).alias("n_clean"),
        ]
        sample = materialize(
            sample.select("label", "digest.words").observe(observation, *counts)
        )
        if not all(observation.get.values()):
            return seed_lexicon

        toxic_share = observation.get["n_toxic"] / sum(observation.get.values())
        abusive_share = max(TOXIC_SHARE_WITH_ABUSIVE_WORD, toxic_share)
        log_odds = (
            PRIOR_LOG_ODDS
            + col("n_toxic") * math.log(abusive_share / toxic_share)
            + col("n_clean") * math.log((1 - abusive_share) / (1 - toxic_share))
        )
        word_counts = (
            sample.select("label", explode("words").alias("word"))
            .groupBy("word")
            .agg(*counts)
        )
        weights = word_counts.select("word", (1 / (1 + exp(-log_odds))).alias("weight"))
        top_terms = (
            weights.filter(col("weight") >= MIN_WEIGHT)
            .orderBy(desc("weight"), "word")
            .take(max_terms)
        )
    return seed_lexicon._replace(
        terms={
            **seed_lexicon.terms,
            **{
                word: max(w, seed_lexicon.terms.get(word, 0.0)) for word, w in top_terms
            },
        }
    )


def _words_and_signatures(text: bytes) -> tuple[list[str], list[int]]:
    """Return the distinct normalized words of a text and the MinHash signatures of its word bigrams."""
    words = folded(text.decode(errors="replace")).split()
    hashes = np.fromiter(
        map(
            xxh32_intdigest, map(str.encode, map(" ".join, pairwise(["", *words, ""])))
        ),
        np.int64,
    )
    return list(dict.fromkeys(words)), [
        int(splitmix64(hashes + (k << 32)).min() >> 1) for k in range(N_SIGNATURES)
    ]
