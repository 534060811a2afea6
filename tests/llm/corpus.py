"""Helpers for building small test corpora. All texts, URLs and labels are synthetic."""

from __future__ import annotations

import math
import random

import pyarrow.parquet as pq

from concordex.llm.tables import SCHEMAS
from tests.support.frames import create_arrow_table, read_table_rows

SYLLABLES = "ba ke mi do ru sa ve ni to fu gä hé".split()
COMMON_WORDS = "the of and to in is".split()


def generate_text(n_words: int, seed: object) -> str:
    """Generate sentences of synthetic words, one per line. Texts with different seeds share no long passage."""
    rng = random.Random(str(seed))

    def generate_word() -> str:
        return (
            rng.choice(COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )

    lines = [
        " ".join(generate_word() for _ in range(min(15, n_words - offset)))
        for offset in range(0, n_words, 15)
    ]
    return "\n".join(f"{line.capitalize()}." for line in lines)


def write_corpus(output_dir, **tables: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)


def read_columns(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return [
        tuple(row[column] for column in columns)
        for row in read_table_rows(data_dir, table)
    ]


def documents(
    texts: list[tuple], sources: tuple = ("a", "B", None, "é", "")
) -> list[tuple]:
    return [
        (
            doc_id,
            text,
            None if i % 7 == 0 else "en",
            sources[i % len(sources)],
            None if text is None else len(text),
        )
        for i, (doc_id, text) in enumerate(texts)
    ]


def odd_corpus() -> dict[str, list[tuple]]:
    shared_passage = generate_text(70, "shared")
    benchmark_item = generate_text(30, "item")
    original = generate_text(900, "original")
    texts = [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "one"),
        (5, "Two WORDS"),
        (6, "two\u00a0words \x1c İ\x00x 😀"),
        (7, original),
        (8, original),
        (9, original.replace(".", "!", 1)),
        (-10, f"  {generate_text(40, 1)} {shared_passage}\n{generate_text(30, 2)} "),
        (2**40, f"{generate_text(25, 3)}ä {shared_passage} ö{generate_text(25, 4)}"),
        (12, f"{shared_passage} ü{generate_text(10, 5)} {shared_passage}"),
        (13, "a" * 199),
        (14, "b" * 200),
        (15, "c" * 201),
        (16, "la " * 300),
        (17, generate_text(40_000, "long") + " " + benchmark_item),
        (18, f"{generate_text(20, 6)} {benchmark_item.upper()}"),
        (19, generate_text(60, 7)),
        (19, generate_text(60, 7)),
        (20, generate_text(60, 8)),
        (20, generate_text(60, 9)),
        (None, generate_text(60, 10)),
        (None, f"{generate_text(5, 11)} {shared_passage}"),
        (None, None),
        (21, "short"),
        (22, "item, then a SHORT-item"),
    ]
    rng = random.Random(0)
    vectors = [
        (i, [rng.uniform(-0.05, 0.05) for _ in range(4)]) for i in range(-25, 70)
    ]
    return {
        "documents": documents(texts) + documents([(23, generate_text(50, 12))]) * 3,
        "labels": [
            (7, 1, 0),
            (7, 1, 0),
            (16, 0, 1),
            (1, 0, 0),
            (19, 1, 1),
            (19, 0, 0),
            (None, 1, 1),
            (20, None, None),
        ],
        "benchmark": [
            (10, benchmark_item),
            (9, benchmark_item),
            (9, benchmark_item),
            (3, "Short item"),
            (4, None),
            (5, "?!"),
            (None, "la la"),
        ],
        "embeddings": [
            *vectors,
            *vectors[25:27],
            (80, None),
            (100, [1.0, None, 0.0, 0.0]),
            (120, [math.nan, 0.0, 0.0, 0.0]),
            (140, [-math.inf, 0.0, 0.0, 0.0]),
            (160, []),
            (180, [0.5]),
            (None, [1.0, 1.0, 1.0, 1.0]),
        ],
        "pages": [
            (1, None, None),
            (2, "", ""),
            (None, "no scheme", "<nav>only a menu</nav>"),
            *[
                (
                    3,
                    "http://a.example.org/",
                    "<article><p>Twice &amp; again 😀</article>",
                )
            ]
            * 2,
            (
                4,
                "http://a.example.org/long",
                f"<article>{'<p><b>A very long page.<br>' * 20_000}</article>",
            ),
        ],
    }
