"""Test main text extraction on synthetic pages with and without semantic markup."""

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from concordex.llm import queries
from concordex.llm.html_text import main_text, with_main_text
from tests.llm.corpus import read_columns, generate_text
from tests.support.frames import assert_same_rows, create_df, get_query_plan

FIRST, SECOND, REMARK = (
    " ".join(generate_text(60, seed).split()) for seed in (1, 2, 3)
)
NAV_LINKS_HTML = "<div><a href=/a>Home</a> | <a href='/b'>All the other pages</a></div>"


def test_page_texts_match_article_paragraphs(spark, corpus_dir):
    expected = []
    for page_id, url, html in read_columns(
        corpus_dir, "pages", "page_id", "url", "html"
    ):
        article = (html or "").partition("<article>")[2].partition("</article>")[0]
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(part).split())
                    for part in re.split("<[^>]*>", article)
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, corpus_dir), expected)


def test_classifies_short_blocks_by_neighbours_without_semantic_markup():
    html = f"""{NAV_LINKS_HTML}<div>Log in</div>{NAV_LINKS_HTML}<div><h2>Title</h2></div>
        <div><p>{FIRST}<p>Short.<p>{SECOND}<p>The end.</div><div>Share this</div>
        <div>{"keyword " * 30}</div><div>2020 Somebody</div>"""
    assert main_text(html) == f"Title\n{FIRST}\nShort.\n{SECOND}\nThe end."


def test_removes_boilerplate_that_resembles_prose():
    html = f"""<body class="sidebar-left"><header><h1>Site</h1></header><div id="cookieNotice">{REMARK}</div>
        <form><main><article class="post tag-social"><header><h1>Headline</h1><p>By somebody</header>
        <p>{FIRST}<span class="ad">Buy!</span><div class='ad-slot'>{REMARK}</div><p>Yes.<p class=promo>Sale<p>{SECOND}
        {NAV_LINKS_HTML}<p hidden>{REMARK}</p><form><p>{REMARK}<button>Send</button></form>
        <section id="comments"><article><p>{REMARK}</article></section></article><div>{REMARK}</div></main></form>
        <aside><article>{REMARK}</article></aside><footer>{REMARK}</footer>"""
    assert main_text(html) == f"Headline\n{FIRST}\nYes.\n{SECOND}"


def test_drops_prose_after_unmarked_article_unless_markup_matches():
    section = f'<div class="x1"><p>{FIRST}<p>{"1 | " * 30}<p>End.</div>'
    comments = (
        '<div class="x2"><h3>2 opinions</h3>' + f"<div><b>Ida</b><p>{REMARK}</div>" * 2
    )
    assert (
        main_text(NAV_LINKS_HTML + section * 2 + comments).split("\n")
        == [FIRST, ("1 | " * 30).strip(), "End."] * 2
    )


@pytest.mark.parametrize(
    "opening",
    [
        '<form id="page"><article>',
        '<form id="page"><nav>Menu</nav><div>',
        '<div class="content-sidebar-wrap"><aside>Elsewhere</aside><article>',
        '<div class="page comments-open"><article class="post share-enabled">',
        "<nav><a href=/>Never closed</a><article>",
    ],
)
def test_extracts_article_inside_boilerplate_like_wrapper(opening):
    assert (
        main_text(f"{opening}<p>{FIRST}<p>{SECOND}<footer>2020 Somebody")
        == f"{FIRST}\n{SECOND}"
    )


@pytest.mark.parametrize(
    "html",
    [
        f"<form><p>{REMARK}<button>Send</button></form>",
        f"<header><nav>Menu</nav><p>{REMARK}</header>",
        f'<div class="sidebar"><article>Read on</article></div><footer>{REMARK}</footer>',
        f'<section id="comments"><article><p>{REMARK}</article></section>',
    ],
    ids=["form", "header", "teaser", "comments"],
)
def test_boilerplate_only_page_returns_empty_text(html):
    assert main_text(NAV_LINKS_HTML + html) == ""


def test_decodes_character_references_with_thousands_of_digits():
    assert (
        main_text(f"<article>a &#{'9' * 5000}; &#{'0' * 5000}228; &#0;")
        == "a \ufffd ä \ufffd"
    )


def test_parses_deeply_nested_and_unmatched_tags_in_linear_time():
    assert (
        main_text(
            "<article><i>"
            + "<div>" * 30_000
            + "<b>" * 30_000
            + "</i>" * 30_000
            + "text"
        )
        == "text"
    )


def test_short_teaser_is_not_selected_as_main_content():
    assert (
        main_text(
            f"<div><p>{FIRST}<p>{SECOND}</div>{NAV_LINKS_HTML}<article>Read on</article>"
        )
        == f"{FIRST}\n{SECOND}"
    )


@pytest.mark.parametrize(
    ("inside", "text"),
    [
        ("a&amp;lt;b &#x1F600;&#228; &copy 1 < 2", "a&lt;b 😀ä © 1 < 2"),
        ("un<b>bro</b>ken \n\t&nbsp; words", "unbroken words"),
        ("one<br>line<br> <br/>next", "one line\nnext"),
        (
            'a<script>x = "</p><article>"</script>b<STYLE>p{}</style><!-- <p>c -->d',
            "abd",
        ),
        ('<p title="a > b">see <a href="x">it</a> here</P>', "see it here"),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>1<td>2</table>",
            "a\nb\nc\n1\n2",
        ),
        ("<svg><path d='1'/><text>x</text></svg>a<svg/>b</i></div>", "ab"),
        ("text <!-- never closed", "text"),
        ('text <img alt="never closed', "text"),
    ],
)
def test_strips_markup_inside_article(inside, text):
    assert main_text(f"<title>Page</title><article>{inside}") == text


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<article> <p> </p> <li> <td> <b> </b> <a href> <br> <svg> <!-- < > = ' & x".split()
        )
    )
)
def test_arbitrary_markup_yields_trimmed_lines(parts):
    text = main_text(" ".join(parts))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_overwrites_existing_text_column_without_shuffle(spark):
    pages = with_main_text(
        create_df(spark, "html string, text int", [("<article>a", 1), (None, 2)])
    )
    assert_same_rows(pages, [("<article>a", "a"), (None, "")])
    assert "Exchange" not in get_query_plan(pages)
