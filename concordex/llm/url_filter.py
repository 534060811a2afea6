"""Allow or block URLs by host and path rules and a URL blocklist, using only built-in DataFrame functions.

Rules and blocklisted URLs share one lookup table, and each URL is expanded into the few lookup keys that could match
it. A blocked Bloom filter discards nearly all keys before any shuffle, and an exact join removes the false positives.
Even when the lookup table is too large to broadcast, little more than the true matches reaches the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    inline,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from concordex.llm.bloom import MAX_BLOCKS, BlockedBloomFilter
from concordex.llm.steps import ascii_lower, join_results, unpack_rows
from concordex.operators.joins import lookup_join
from concordex.sources.scratch import materialize_measured

URL_PARTS = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAMETER = r"^(utm_[a-z]+|ref|fbclid|gclid)(=|\z)"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?``, ``#`` or the end. Empty if absent."""
    return ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to ``?``, ``#`` or the end. Empty if absent."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, user info, leading ``www.``, default port, trailing dot and slashes, tracking parameters and
    fragment. The remaining query parameters are sorted.
    """
    host = regexp_replace(
        substring_index(url_host(url), "@", -1), r"^www\.|\.?(:80|:443)?\z", ""
    )
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(
        _extract_url_part(url, 1) != "",
        concat_ws("?", concat(host, rtrim(url_path(url), lit("/"))), query),
    )


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Create a DataFrame from a small list of ``(verdict, host, path)`` rules."""
    rule = explode(
        lit([list(rule) for rule in rules]).cast("array<array<string>>")
    ).alias("rule")
    fields = [
        col("rule")[k].alias(name) for k, name in enumerate(("verdict", "host", "path"))
    ]
    return spark.range(1, numPartitions=1).select(rule).select(*fields)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocked_urls: DataFrame | None = None,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` and a ``verdict`` to each row of ``pages (url, …)``.

    A rule in ``rules (verdict, host, path)`` matches URLs on its host or any subdomain by path prefix. The longest
    rule takes precedence; ties go to the longer host, then to ``block``. If no rule matches, ``rule`` is null and the
    verdict is ``block`` if ``blocked_urls (url)`` contains the same canonical URL, otherwise ``allow``.

    Output columns replace existing columns of the same name. A URL that is null or lacks ``://`` gets an empty host
    and path and is allowed. Rules and blocklist entries with nulls are ignored. Duplicate rows get the same verdict.
    Any input may be empty.
    """
    rule_key = concat(ascii_lower(col("host")), "path")
    entries = rules.select(
        rule_key.alias("entry"), lit(True).alias("is_rule"), "verdict"
    )
    if blocked_urls is not None:
        entries = entries.union(
            blocked_urls.select(canonical_url(col("url")), lit(False), lit("block"))
        )
    host_length = length(substring_index("entry", "/", 1))
    observation = Observation()
    path_lengths = collect_set(
        when(col("is_rule"), length("entry") - host_length)
    ).alias("path_lengths")
    lookup = materialize_measured(
        entries.dropna().distinct().observe(observation, path_lengths)
    )

    bloom = BlockedBloomFilter.of(lookup.rows, col("entry"), lookup.n_rows, max_blocks)
    candidates = bloom.passing(
        _url_lookup_keys(pages, observation.get["path_lengths"]), col("entry")
    )
    precedence = struct("is_rule", length("entry"), host_length, "verdict", "entry")
    matches = (
        lookup_join(candidates, lookup, ["entry", "is_rule"])
        .groupBy("url")
        .agg(F.max(precedence).alias("hit"))
    )

    return unpack_rows(
        join_results(
            pages.select(struct("*").alias("row"), "url"), matches, "url", "left"
        ),
        host=url_host(col("url")),
        path=url_path(col("url")),
        rule=when(col("hit.is_rule"), col("hit.entry")),
        verdict=coalesce("hit.verdict", lit("allow")),
    )


def _url_lookup_keys(pages: DataFrame, path_lengths: Sequence[int]) -> DataFrame:
    """Return the lookup keys ``(url, entry, is_rule)`` for each URL.

    The keys are the canonical URL and each host suffix combined with each path prefix of a length in ``path_lengths``.
    """
    url = col("url")
    labels = col("labels")
    path = col("path")

    def make_key(text: Column, is_rule: bool) -> Column:
        return struct(text.alias("entry"), lit(is_rule).alias("is_rule"))

    hosts = transform(
        labels, lambda _, k: array_join(F.slice(labels, k + 1, size(labels)), ".")
    )
    lengths = F.filter(
        lit(sorted(path_lengths)).cast("array<int>"), lambda n: n <= length(path)
    )
    rule_keys = transform(
        hosts,
        lambda host: transform(
            lengths, lambda n: make_key(concat(host, left(path, n)), True)
        ),
    )
    parts = pages.select(
        "url", split(url_host(url), r"\.").alias("labels"), url_path(url).alias("path")
    )
    return parts.select(
        "url",
        inline(array_append(flatten(rule_keys), make_key(canonical_url(url), False))),
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), URL_PARTS, group)
