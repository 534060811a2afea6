"""Small input tables covering edge cases. All text, names, addresses and malformed records are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from xml.sax.saxutils import escape

import pyarrow.parquet as pq

from concordex.sources.inputs import SCHEMAS
from tests.support.frames import create_arrow_table

BASE_TIMESTAMP = datetime(2025, 3, 3, tzinfo=timezone.utc)
MAX_ID = 2**63 - 1

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "... !?",
    "Haus",
    "Das Haus, das HAUS.",
    "Gärten 42 ß ½ x² STRAẞE snake_case co-op café Sil­be 5 km",
    "𐌰𐌲𐌻 🌿 柯渚𠮟 Вода Θέμα 🌿🌿 𠂉x",
    '  "quoted"\\ back\\slash\ttab\r\nline next\x00nul  ',
    "la " * 40,
    "ein kleines rotes Haus am See\n" * 12,
    "w" * 1200 + " short",
]

EDGE_CASE_WIKITEXTS = [
    None,
    "",
    "  \n ",
    " '''Haus''' [[Gebäude|Bau]] und [[haus]] [[ haus_boot#Bug |x]]<ref name=a>Beleg</ref><ref name=b/> & <b>so</b> ",
    "{{a|" * 9
    + "tief"
    + "}}" * 9
    + " danach {{offen [[offen {| offen <!-- offen &nbsp;&nbsp; }}}",
    "== Kopf ==\n{|\n| Zelle [[P1]]\n|}\n=== Zwei ===\n[[Datei:x.png|mini|Mit [[P2]] darin]] [[kategorie:K]]",
    "<!-- [[P3]] --> [[P1]] [[P1]] [[p1|eins]] [[]] [[#Abschnitt]] [[P6]] [https://wiki.example/a Netz] ]]]",
    "𐌰𐌲𐌻 🌿 }} eins zwei drei vier fünf sechs sieben acht neun zehn elf",
]


def timestamp_at(minutes: float) -> datetime:
    return BASE_TIMESTAMP + timedelta(minutes=minutes)


def generate_text(seed: int, n_words: int, vocab_size: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def build_page_xml(
    page_id,
    text="",
    *,
    ns=0,
    title="Titel",
    revision=1,
    saved_at="2025-01-02T03:04:05Z",
    extra="",
) -> str:
    return (
        f"<page>\n  <title>{escape(title)}</title><ns>{ns}</ns><id>{page_id}</id>{extra}\n"
        f"  <revision><id>{revision}</id><timestamp>{saved_at}</timestamp>"
        "<contributor><username>Ida</username><id>77</id></contributor><minor/>"
        f'<text bytes="{len(text.encode())}" xml:space="preserve">{escape(text)}</text></revision>\n</page>\n'
    )


def build_dump_xml(pages: list[str]) -> str:
    return "".join(dump_pieces(pages))


def dump_pieces(pages: list[str]) -> list[str]:
    return [
        '<mediawiki xml:lang="de">\n<siteinfo><sitename>Probe</sitename></siteinfo>\n',
        *pages,
        "</mediawiki>\n",
    ]


def build_wiki_page(page_id, title, wikitext="", *, ns=0, redirect=None) -> tuple:
    return (
        page_id,
        ns,
        title,
        redirect,
        {"id": 1, "saved_at": timestamp_at(page_id % 97), "text": {"_value": wikitext}},
    )


def write_tables(output_dir, **rows) -> str:
    """Write every input table to ``output_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, rows.get(name, [])),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)


def build_edge_case_tables() -> dict[str, list[tuple]]:
    return {
        "dump_pieces": _build_dump_piece_rows(),
        "wiki_pages": _build_wiki_page_rows(),
        "wiki_namespaces": [
            (0, None),
            (1, "Diskussion"),
            (10, "Vorlage"),
            (-1, "Spezial"),
        ],
        "articles": _build_article_rows(),
        "article_changes": _build_change_rows(),
        "stored_index": _build_stored_index_rows(),
        "index_updates": _build_request_rows(),
        "submissions": _build_submission_rows(),
        "reuse_reviews": _build_verdict_rows(),
        "search_queries": _build_search_rows(),
        "lookup_words": [
            *[
                (1, word)
                for word in (
                    "Dal",
                    "dal",
                    "DAL",
                    "haus",
                    " haus",
                    "",
                    None,
                    "unbekannt",
                )
            ],
            *[
                (2, word)
                for word in ("hous", "ahus", "w1", "x", "𐌰𐌻", "w" * 1199, "w1")
            ],
            (3, None),
        ],
    }


def _build_dump_piece_rows() -> list[tuple]:
    split_page = build_page_xml(
        60, "ein Satz, der auf zwei Zeilen der Tabelle verteilt ist"
    )
    first_file_pages = [
        *[
            build_page_xml(k, text or "", title=f" T{k} & <Co> ")
            for k, text in enumerate(EDGE_CASE_WIKITEXTS)
        ],
        build_page_xml(20, "abgeschnitten")[:90],
        build_page_xml(
            21, "nach dem Schnitt &amp; " + generate_text(1, 30), saved_at="gestern"
        ),
        build_page_xml(22, "a # b").replace("#", "&"),
        build_page_xml(23).replace("</title>", "</titel>"),
        build_page_xml("x24"),
        build_page_xml(2**63),
        build_page_xml(25).replace("<id>25</id>", ""),
        build_page_xml(26, ns="null"),
        build_page_xml(27, "Gespräch", ns=1),
        build_page_xml(30, "alt " + generate_text(2, 12), revision=5),
        build_page_xml(31, "gleich " + generate_text(3, 12)),
        build_page_xml(32, "b", revision=""),
        build_page_xml(33, "z", title="A"),
    ]
    second_file_pages = [
        build_page_xml(30, "neu " + generate_text(4, 12), revision=10),
        build_page_xml(31, "gleich " + generate_text(3, 12)),
        build_page_xml(31, "gleich " + generate_text(3, 12)),
        build_page_xml(32, "a", revision=-4),
        build_page_xml(33, "z", title="B"),
        build_page_xml(
            MAX_ID, "la " * 20, saved_at="2025-01-02T03:04:05+02:00"
        ).replace('bytes="60"', 'bytes="7"'),
        build_page_xml(
            -5,
            "#WEITERLEITUNG [[Haus]]",
            title="",
            extra='<redirect title="Haus &amp; Hof"/>',
        ),
        build_page_xml(40, "anonym").replace(
            "<username>Ida</username><id>77</id>", "<ip>192.0.2.1</ip>"
        ),
        "<page><ns>0</ns><id>41</id></page>",
        split_page[:-40],
        split_page[-40:],
    ]
    files = {
        "a.xml": dump_pieces(first_file_pages),
        "b c+ü%20[1]{2}.xml": dump_pieces(second_file_pages),
        "_cut.xml": dump_pieces(
            [
                build_page_xml(50, generate_text(5, 11)),
                build_page_xml(51, "Ende fehlt")[:-20],
            ]
        )[:-1],
        "headless.xml": [build_page_xml(52)[:30], build_page_xml(53, "ohne Kopf")],
        "no-pages.xml": dump_pieces([]),
    }
    pieces = [(name, piece) for name, content in files.items() for piece in content]
    return [(3 * i, name, piece) for i, (name, piece) in enumerate(pieces)][::-1]


def _build_wiki_page_rows() -> list[tuple]:
    redirect_chain = [(f"K{k}", f"K{k + 1}") for k in range(6)] + [("K6", "Haus")]
    redirect_cycles = [
        ("Selbst", "Selbst"),
        ("Hin", "Her"),
        ("Her", "Hin"),
        ("Hinein", "Hin"),
    ]
    broken_redirects = [
        ("Leer", None),
        ("Weg", "Fehlt"),
        ("Zum Weg", "Weg"),
        ("Fremd", "Diskussion:Haus"),
    ]
    return [
        *[
            build_wiki_page(k, f"P{k}", text)
            for k, text in enumerate(EDGE_CASE_WIKITEXTS)
        ],
        *[
            build_wiki_page(
                200 + k,
                title,
                f"#WEITERLEITUNG [[{target}]]",
                redirect={"_title": target},
            )
            for k, (title, target) in enumerate(
                redirect_chain + redirect_cycles + broken_redirects
            )
        ],
        build_wiki_page(100, "A100", generate_text(100, 60)),
        build_wiki_page(101, "Umbenannt", generate_text(101, 60)),
        build_wiki_page(MAX_ID, "Haus", "[[P3]] [[Haus]]"),
        build_wiki_page(2**40, "Haus", "[[P3]] [[P5]] {{Gruß|Welt}}"),
        build_wiki_page(300, "Diskussion:Haus", "[[Haus]]", ns=1),
        build_wiki_page(301, "Vorlage:Gruß", "Hallo {{{1}}}", ns=10),
        (302, 0, "Ohne Version", None, None),
        (303, 77, "Ohne Text", None, {"id": 4}),
    ]


def _build_article_rows() -> list[tuple]:
    text_in_20_docs = generate_text(20, 12, 10**6)
    text_in_21_docs = generate_text(21, 12, 10**6)
    texts = {
        **dict(enumerate(EDGE_CASE_TEXTS)),
        **{100 + k: generate_text(100 + k, 60) for k in range(12)},
        **{
            400
            + k: f"dal {generate_text(400 + k, 8)}. {text_in_20_docs if k else ''} s{k} {text_in_21_docs}"
            for k in range(21)
        },
        **{
            500 + k: f"{generate_text(500 + k, 15)}; {generate_text(501 + k, 15)}"
            for k in range(9)
        },
        **{600 + k: f"Dal s{k}" for k in range(150)},
        -3: generate_text(100, 60).upper(),
        MAX_ID: f"🌿 {generate_text(102, 30)}",
    }
    return [
        (doc_id, None if doc_id % 7 == 0 else f"A{doc_id % 500}", text)
        for doc_id, text in texts.items()
    ]


def _build_change_rows() -> list[tuple]:
    rng = random.Random(1)
    changes = [
        (100, 0, False, "erst"),
        (100, 30, False, generate_text(100, 40)),
        (100, 60.01, False, "neu " + generate_text(100, 50)),
        (101, 5, True, "trotzdem Text"),
        (102, 5, True, None),
        (102, 90, False, generate_text(102, 70)),
        (103, 7, False, "früher"),
        (103, 7, True, None),
        (104, 50, False, None),
        (104, 0, False, "verspätet"),
        (104, 25, False, "verbindet zwei Schübe"),
        (900, 1, True, None),
        (901, 1, False, EDGE_CASE_TEXTS[7]),
        *[
            (105, rng.randrange(900), rng.random() < 0.2, generate_text(k, 9))
            for k in range(40)
        ],
    ]
    rows = [
        (k, doc_id, timestamp_at(minutes), is_deleted, f"C{k}", text)
        for k, (doc_id, minutes, is_deleted, text) in enumerate(changes)
    ]
    return rows + rows[::3]


def _build_stored_index_rows() -> list[tuple]:
    return [
        ("dal", 1, [(600 + k, [0]) for k in range(150)]),
        (
            "dal",
            2,
            [
                (600, [0]),
                (600, [0]),
                (601, [3]),
                (602, []),
                (999, [1]),
                (None, [1]),
                (603, None),
                None,
            ],
        ),
        ("haus", 1, [(5, [1, 3]), (5, [3, 1]), (5, [3]), (4, [0, 0])]),
        ("haus", 1, [(5, [1, 3]), (5, [3, 1]), (5, [3]), (4, [0, 0])]),
        ("das", 2, [(5, [0, 2]), (MAX_ID, list(range(2000)))]),
        ("", 2, [(4, [7])]),
        ("leer", 3, []),
        ("ohne", 3, None),
        (None, 3, [(4, [0])]),
        (None, 4, None),
    ]


def _build_request_rows() -> list[tuple]:
    rng = random.Random(2)
    words = [
        "dal",
        "Dal",
        "DAL",
        "dal",
        "haus",
        " haus",
        "",
        None,
        "leer",
        "Neu",
        "ÄRGER",
    ]
    position_lists = [[0], [0], [1, 3], [3, 1], [], None, list(range(300))]
    rows = [
        (
            k,
            rng.choice(words),
            rng.choice([5, 600, 601, MAX_ID]),
            rng.choice(position_lists),
            timestamp_at(rng.randrange(20) * 15),
        )
        for k in range(200)
    ]
    return rows + rows[::4] + rows[:1] * 100


def _build_submission_rows() -> list[tuple]:
    source_words = generate_text(105, 60).split()
    shared_passage = generate_text(7, 20, 10**6)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(100, 60),
        generate_text(104, 58).upper().replace(" ", ",  "),
        " ".join(
            [
                *source_words[:12],
                *["anders"] * 10,
                *source_words[14:22],
                *["anders"] * 11,
                *source_words[30:45],
            ]
        ),
        f'🌿 Er schreibt: „{generate_text(106, 20)}“ und dann {generate_text(107, 25)} "offen',
        f"{generate_text(20, 12, 10**6)} {generate_text(21, 12, 10**6)} {generate_text(503, 15)} {generate_text(102, 30)}",
        "ein kleines rotes Haus am See " * 3
        + "und "
        + "rotes Haus am See ein kleines " * 4,
        *[f"{shared_passage} p{k}" for k in range(5)],
        *[generate_text(8, 9, 10**6)] * 21,
    ]
    return [
        (k, [None, 1, 2][k % 3], timestamp_at(-(k // 2)), text)
        for k, text in enumerate(texts)
    ]


def _build_verdict_rows() -> list[tuple]:
    reviews = [
        (12, 100, False, 1),
        (12, 100, True, 2),
        (12, 100, None, 3),
        (13, 104, False, 1),
        (13, 104, True, 1),
        (14, 105, True, 1),
        (15, 106, False, 1),
        (15, 107, True, 1),
        (16, 400, False, 1),
        (16, 401, None, 1),
        (0, 0, True, 1),
        (1, 100, False, 1),
        (12, 999, True, 1),
        (999, 100, True, 1),
    ]
    return [
        (k, submission_id, doc_id, is_copied, timestamp_at(minutes))
        for k, (submission_id, doc_id, is_copied, minutes) in enumerate(reviews)
    ]


def _build_search_rows() -> list[tuple]:
    queries = [
        *[
            (text, None)
            for text in (
                None,
                "",
                "?!",
                "DAL",
                ' "das  Haus" ',
                "haus das",
                "la la",
                "la " * 11,
                "𠂉x",
            )
        ],
        *[(generate_text(100, n), None) for n in (2, 5, 8, 12)],
        ("See kleines", ""),
        ("haus", "see, unbekannt"),
        ("haus", "HAUS"),
        ("dal unbekannt", None),
        (" ".join(generate_text(101, 60).split()[::19][:2]), None),
        (" ".join(generate_text(101, 60).split()[::20][:2]), None),
        (generate_text(21, 7, 10**6), None),
    ]
    return [(k, *query) for k, query in enumerate(queries)]
