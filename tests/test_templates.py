"""Tests for expanding template calls using the template pages of a dump."""

import pytest

from concordex.queries.pages import expand_templates
from tests.support import brute_force
from tests.support.frames import assert_same_rows, collect_dicts, read_table_rows
from tests.support.odd_tables import build_wiki_page, write_tables

TEMPLATES = {
    "Gruß": "Hallo {{{1|Welt}}}<noinclude> Anleitung</noinclude>",
    "Ort": "{{{name}}}{{#if:{{{land|}}}|, {{Land|{{{land}}}}}}}",
    "Land": "Anleitung <onlyinclude>in {{{1}}}</onlyinclude> Anleitung",
    "Wahl": "{{ {{{1}}} |du}}",
    "Gleich": "{{#ifeq:{{{1}}}|ja|so|anders}}",
    "Hin": "hin {{Her}}",
    "Her": "her {{Hin}}",
}

# Maps wikitext to (expected text, expanded call count, unresolved call count).
ARTICLES = {
    None: ("", 0, 0),
    "'''ohne''' Aufruf": ("ohne Aufruf", 0, 0),
    "{{Gruß}} und {{gruß|[[Ida|sie]]}}": ("Hallo Welt und Hallo sie", 2, 0),
    "{{Ort| name = Aue |land=Sachsen}}; {{Ort|name=Hof}}": (
        "Aue, in Sachsen; Hof",
        3,
        0,
    ),
    "{{Gruß|{{Gruß|{{Gruß}}}}}}": ("Hallo Hallo Hallo Welt", 3, 0),
    "{{Wahl|Gruß}}": ("Hallo du", 2, 0),
    "{{Gleich|ja}} {{Gleich|nein}}": ("so anders", 2, 0),
    "{{Moin|du}}": ("Hallo du", 1, 0),
    "a{{Fehlt|x}}b<!-- {{Gruß}} -->": ("ab", 0, 1),
    "{{Hin}}": ("hin her ", 2, 1),
    "{{offen {{Gruß}}": ("{{offen Hallo Welt", 1, 0),
}


@pytest.fixture(params=["broadcast", "joined"])
def expanded(spark, tmp_path, request):
    if request.param == "joined":
        request.getfixturevalue("no_broadcasts")

    def run(templates, wikitexts, *other_pages):
        pages = [
            build_wiki_page(k, f"A{k}", wikitext)
            for k, wikitext in enumerate(wikitexts)
        ]
        pages += [
            build_wiki_page(100 + k, f"Vorlage:{name}", templates[name], ns=10)
            for k, name in enumerate(templates)
        ]
        return expand_templates(
            spark, write_tables(tmp_path, wiki_pages=[*pages, *other_pages])
        ).drop("title")

    return run


def test_expands_template_calls(expanded):
    redirect = build_wiki_page(
        99, "Vorlage:Moin", ns=10, redirect={"_title": "Vorlage:Gruß"}
    )
    result_df = expanded(TEMPLATES, ARTICLES, redirect)
    assert_same_rows(
        result_df,
        [(k, *expected, None) for k, expected in enumerate(ARTICLES.values())],
    )


def test_long_chains_large_bodies_and_deep_nesting_expand_in_full(expanded):
    body = "wort " * 62_000 + "ende"
    chain = {f"T{k}": f"{{{{T{k + 1}}}}}" for k in range(500)} | {
        "T500": body,
        "K": "({{{1|k}}})",
    }
    result_df = expanded(
        chain, ["a {{T0}} b {{K}}", "{{T494}}", "{{K|" * 5000 + "x" + "}}" * 5000]
    )
    nested_text = "(" * 5000 + "x" + ")" * 5000
    assert_same_rows(
        result_df,
        [
            (0, f"a {body} b (k)", 502, 0, None),
            (1, body, 7, 0, None),
            (2, nested_text, 5000, 0, None),
        ],
    )


def test_page_over_expansion_limit_is_flagged_and_not_partially_expanded(expanded):
    exponential_wikitext = "{{Doppelt|a}} davor " + "{{Doppelt|" * 60 + "x" + "}}" * 60
    result_df = expanded(
        {"Doppelt": "{{{1}}}{{{1}}}"}, [exponential_wikitext, "{{Doppelt|a}}"]
    )
    oversized_row, valid_row = result_df.orderBy("doc_id").collect()
    assert (oversized_row.n_expanded, oversized_row.problem) == (0, "too_much_text")
    assert oversized_row.text == brute_force.display_text(exponential_wikitext)
    assert tuple(valid_row) == (1, "aa", 1, 0, None)


def test_templates_with_computed_names_are_joined_before_page_is_flagged(
    spark, expanded, monkeypatch
):
    monkeypatch.setattr(
        type(spark.sparkContext),
        "broadcast",
        lambda *_: pytest.fail("templates left the table"),
    )
    exponential_wikitext = "{{Doppelt|" * 60 + "x" + "}}" * 60
    templates = {
        "Gruß": "Hallo",
        "Wahl": TEMPLATES["Wahl"],
        "Doppelt": "{{{1}}}{{{1}}}",
    }
    null_id_page = (None, *build_wiki_page(1, "B", "{{Gruß}}")[1:])
    result_df = expanded(
        templates,
        ["{{#if:{{Wahl|Gruß}}|gut|" + exponential_wikitext + "}}"],
        null_id_page,
    )
    assert_same_rows(result_df, [(0, "gut", 2, 0, None), (None, "Hallo", 1, 0, None)])


def test_expansion_only_adds_to_the_plain_text(spark, sample_dir):
    wikitexts = {
        page["id"]: ((page["revision"] or {}).get("text") or {}).get("_value") or ""
        for page in read_table_rows(sample_dir, "wiki_pages")
        if page["ns"] == 0
    }
    rows = collect_dicts(expand_templates(spark, sample_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(wikitexts)
    plain_texts = {
        doc_id: brute_force.display_text(wikitext)
        for doc_id, wikitext in wikitexts.items()
    }
    assert all(
        row["text"] == plain_texts[row["doc_id"]]
        for row in rows
        if "{{" not in wikitexts[row["doc_id"]]
    )
    assert sum(len(row["text"]) for row in rows) > sum(map(len, plain_texts.values()))
