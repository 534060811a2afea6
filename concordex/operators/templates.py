"""Expand the template calls in articles from the dump's template pages, so that the text they produce is indexed.

Dependencies are resolved from the template call graph, and each article is joined with only the templates it needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from concordex.functions import transclusion
from concordex.functions.text import null_to_empty
from concordex.functions.wikitext import (
    COMMENT,
    normalize_page_title,
    apply_regex_rules,
)
from concordex.operators.groups import first_per_group
from concordex.operators.joins import lookup_join
from concordex.operators.pages import WIKITEXT, get_article_wikitexts
from concordex.sources.scratch import (
    MeasuredDataFrame,
    materialize,
    materialize_measured,
)

TEMPLATE_NAMESPACE = 10

# Strip content shown only on the template's own page, and the tags that mark content for transclusion.
NOINCLUDE_RULE = (r"(?s)<noinclude>.*?(?:</noinclude>|\z)|</?includeonly>", "")
ONLYINCLUDE_RULE = (r"(?s)\A.*?<onlyinclude>|</onlyinclude>.*?(?:<onlyinclude>|\z)", "")
TEMPLATE_CALL_PATTERN = r"(?<!\{)\{\{\s*+([^{}|#\n]++)"

EXPANSION_RESULT_SCHEMA = "wikitext string, n_expanded bigint, n_unresolved bigint, problem string, lacking array<string>"
PARSED_BODIES_PER_TASK = 4096

# Pickle the helper module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(transclusion)


def extract_template_bodies(pages: DataFrame) -> DataFrame:
    """Return ``(name, body, redirect)`` for each template, deduplicated by name, keeping the lowest page id."""
    templates = pages.where(col("ns") == TEMPLATE_NAMESPACE).select(
        "id",
        normalize_page_title(regexp_replace("title", "^[^:]*:", "")).alias("name"),
        apply_regex_rules(
            null_to_empty(WIKITEXT), COMMENT, ONLYINCLUDE_RULE, NOINCLUDE_RULE
        ).alias("body"),
        col("redirect._title").alias("redirect"),
    )
    return first_per_group(templates, ["name"], ["id"]).drop("id")


def resolve_template_dependencies(templates: DataFrame) -> MeasuredDataFrame:
    """Return the reflexive transitive closure of the static template call graph as ``(name, needed)`` rows.

    Each iteration doubles the path length covered.
    """
    calls = array_append(
        _extract_template_names(concat_ws("{{", "body", "redirect")), col("name")
    )
    closure = materialize_measured(
        templates.select("name", explode(array_distinct(calls)).alias("needed"))
    )
    while True:
        two_hop_paths = lookup_join(
            closure.rows.toDF("name", "via"),
            closure.bounding(closure.rows.toDF("via", "needed")),
            "via",
        )
        next_closure = materialize_measured(
            closure.rows.unionByName(two_hop_paths.drop("via")).distinct()
        )
        if next_closure.n_rows == closure.n_rows:
            return closure
        closure = next_closure


def expand_articles(pages: DataFrame) -> DataFrame:
    """Expand templates and return ``(doc_id, title, wikitext, n_expanded, n_unresolved, problem)`` for every article.

    Arguments, defaults, ``#if``, ``#ifeq`` and template redirects are resolved to any depth. A call is unresolved, and
    produces no text, if its template is missing or recursive, or if it is another parser function. On runaway
    expansion, a page keeps its original wikitext and ``problem`` is set; pages are never partially expanded.
    """
    templates = materialize_measured(extract_template_bodies(pages))
    articles = get_article_wikitexts(pages).withColumn(
        "wikitext", apply_regex_rules(col("wikitext"), COMMENT)
    )
    has_calls = col("wikitext").contains("{{")
    zero = lit(0).cast("long")
    result = articles.where(~has_calls).withColumns(
        {"n_expanded": zero, "n_unresolved": zero, "problem": lit(None).cast("string")}
    )
    for expanded in _with_joined_templates(articles.where(has_calls), templates):
        result = result.unionByName(
            expanded.select("doc_id", "title", "result.*").drop("lacking")
        )
    return result


def _extract_template_names(wikitext: Column) -> Column:
    names = regexp_extract_all(wikitext, lit(TEMPLATE_CALL_PATTERN), 1)
    return transform(
        names,
        lambda name: normalize_page_title(
            regexp_replace(name, transclusion.NAMESPACE_PREFIX, "")
        ),
    )


def _with_joined_templates(
    articles: DataFrame, templates: MeasuredDataFrame
) -> Iterator[DataFrame]:
    """Yield the articles expanded in each pass. One pass is enough unless a template name is built from arguments."""
    dependencies = resolve_template_dependencies(templates.rows)
    is_final = size("result.lacking") == 0
    pending = articles.withColumn(
        "names", array_distinct(_extract_template_names(col("wikitext")))
    )
    while True:
        calls = materialize(pending.select("doc_id", explode("names").alias("name")))
        calls = lookup_join(calls, dependencies, "name", "left")
        required_templates = materialize(
            calls.select("doc_id", coalesce("needed", "name").alias("name")).distinct()
        )
        templates_by_doc = (
            lookup_join(required_templates, templates, "name", "left")
            .groupBy(col("doc_id").alias("caller"))
            .agg(collect_list(struct("name", "body", "redirect")).alias("known"))
        )
        observation = Observation()
        expanded = materialize(
            pending.join(
                templates_by_doc.hint("merge"),
                col("doc_id").eqNullSafe(col("caller")),
                "left",
            )
            .select(
                *pending.columns,
                _make_expansion_udf()("wikitext", "known").alias("result"),
            )
            .observe(observation, count_if(~is_final).alias("n_pending"))
        )
        yield expanded.where(is_final)
        if not observation.get["n_pending"]:
            return
        pending = (
            expanded.where(~is_final)
            .withColumn("names", concat("names", "result.lacking"))
            .drop("result")
        )


def _make_expansion_udf() -> Callable[..., Column]:
    """Create an Arrow UDF that expands each row's wikitext using the templates joined to it."""
    result_type = DataType.fromDDL(EXPANSION_RESULT_SCHEMA)

    def expand_page(
        wikitext: str, templates: list[dict] | None, parse: Callable[[str], list]
    ) -> tuple:
        page = transclusion.Expansion(
            wikitext,
            {t["name"]: (t["body"], t["redirect"]) for t in templates or ()},
            parse,
        )
        return (
            page.wikitext,
            page.n_expanded,
            page.n_unresolved,
            page.problem,
            sorted(page.lacking),
        )

    def expand_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        parse = lru_cache(PARSED_BODIES_PER_TASK)(transclusion.nest)
        for wikitexts, templates in batches:
            rows = zip(wikitexts.to_pylist(), templates.to_pylist())
            yield pa.array(
                [expand_page(*row, parse) for row in rows], to_arrow_type(result_type)
            )

    return arrow_udf(expand_batches, result_type)
