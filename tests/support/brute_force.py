"""Pure Python reference implementations of the jobs, independent of the library code."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from dataclasses import dataclass
from datetime import datetime, timezone
from xml.etree import ElementTree

import regex

from tests.support.frames import read_table_rows

TOKEN_PATTERN = regex.compile(r"[\p{L}\p{N}]+")

PRE_TEMPLATE_REPLACEMENTS = [
    (r"<!--[\s\S]*?-->", ""),
    (r"<ref[^<>]*/>", ""),
    (r"<ref[^<>]*>[^<]*</ref>", ""),
]
TEMPLATE_PATTERN = r"\{\{[^{}]*\}\}"
POST_TEMPLATE_REPLACEMENTS = [
    (r"\{\|[\s\S]*?\|\}", ""),
    (
        r"\[\[(Datei|File|Image|Bild|Kategorie|Category):([^\[\]]|\[\[[^\[\]]*\]\])*\]\]",
        "",
    ),
    (r"\[\[[^\[\]|]*\|([^\[\]|]*)\]\]", r"\1"),
    (r"\[\[([^\[\]|]*)\]\]", r"\1"),
    (r"\[https?://[^\s\]]+\s+([^\]]*)\]", r"\1"),
    (r"'{2,5}", ""),
    (r"(^|\n)={2,6} *([^=\n]+?) *={2,6}", r"\1\2"),
    (r"<[^<>]+>", ""),
]


def words(text: str | None) -> list[str]:
    return [token.lower() for token in TOKEN_PATTERN.findall(text or "")]


def spans(text: str | None) -> list[tuple[int, int, int]]:
    return [
        (pos, *match.span())
        for pos, match in enumerate(TOKEN_PATTERN.finditer(text or ""))
    ]


def ngrams(text: str | None, n: int) -> list[str]:
    tokens = words(text)
    return [" ".join(tokens[start : start + n]) for start in range(len(tokens) - n + 1)]


def collect_positions(terms: list[str]) -> dict[str, list[int]]:
    positions = defaultdict(list)
    for pos, term in enumerate(terms):
        positions[term].append(pos)
    return dict(positions)


def build_postings(texts: dict[int, str | None]) -> list[tuple]:
    return [
        (word, doc_id, positions)
        for doc_id, text in texts.items()
        for word, positions in collect_positions(words(text)).items()
    ]


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def build_ngram_rows(texts: dict[int, str | None], n: int) -> list[tuple]:
    """Return one ``(n, doc_id, first_pos, hash, occurs)`` row per distinct n-gram in each document."""
    return [
        (n, doc_id, positions[0], md5(ngram), positions)
        for doc_id, text in texts.items()
        for ngram, positions in collect_positions(ngrams(text, n)).items()
    ]


def read_texts_by_id(data_dir: str, table_name: str) -> dict[int, str | None]:
    return {
        next(iter(row.values())): row["text"]
        for row in read_table_rows(data_dir, table_name)
    }


def compute_covered_positions(data_dir: str) -> dict[int, dict[int, set[int]]]:
    """Return submission positions covered by shared non-boilerplate 5-grams, keyed by submission and article."""
    doc_ids_by_ngram = defaultdict(set)
    for doc_id, text in read_texts_by_id(data_dir, "articles").items():
        for ngram in ngrams(text, 5):
            doc_ids_by_ngram[ngram].add(doc_id)
    covered = {}
    for submission_id, text in read_texts_by_id(data_dir, "submissions").items():
        covered[submission_id] = defaultdict(set)
        for start, ngram in enumerate(ngrams(text, 5)):
            for doc_id in (
                doc_ids_by_ngram[ngram] if len(doc_ids_by_ngram[ngram]) <= 20 else ()
            ):
                covered[submission_id][doc_id].update(range(start, start + 5))
    return covered


def display_text(wikitext: str | None) -> str:
    text = wikitext or ""
    for pattern, replacement in PRE_TEMPLATE_REPLACEMENTS:
        text = re.sub(pattern, replacement, text, flags=re.ASCII)
    while re.search(TEMPLATE_PATTERN, text):
        text = re.sub(TEMPLATE_PATTERN, "", text)
    for pattern, replacement in POST_TEMPLATE_REPLACEMENTS:
        text = re.sub(pattern, replacement, text, flags=re.ASCII)
    return text


@dataclass
class DumpRecord:
    file_name: str
    problem: str | None
    page_id: int | None = None
    ns: int | None = None
    title: str | None = None
    redirect_title: str | None = None
    revision_id: int | None = None
    saved_at: datetime | None = None
    contributor: str | None = None
    wikitext: str = ""
    declared_bytes: int | None = None

    @property
    def text(self) -> str:
        return display_text(self.wikitext)


def read_dump_files(data_dir: str) -> dict[str, str]:
    files = defaultdict(str)
    for piece in sorted(
        read_table_rows(data_dir, "dump_pieces"), key=lambda row: row["piece_id"]
    ):
        files[piece["file_name"]] += piece["raw_xml"]
    return dict(files)


def records(files: dict[str, str]) -> list[DumpRecord]:
    """Parse all page records from the dump files, ordered by file name."""
    return [
        _parse_record(name, chunk)
        for name in sorted(files)
        for chunk in files[name].split("<page>")[1:]
    ]


def select_latest_articles(all_records: list[DumpRecord]) -> dict[int, DumpRecord]:
    def revision_sort_key(record: DumpRecord) -> tuple:
        return (
            record.revision_id is not None,
            record.revision_id or 0,
            record.wikitext,
            record.title or "",
        )

    revisions_by_page = defaultdict(list)
    for record in all_records:
        if not record.problem and record.ns == 0:
            revisions_by_page[record.page_id].append(record)
    return {
        page_id: max(revisions, key=revision_sort_key)
        for page_id, revisions in revisions_by_page.items()
    }


def _parse_record(file_name: str, chunk: str) -> DumpRecord:
    body, closing_tag, _ = chunk.partition("</page>")
    try:
        page = ElementTree.fromstring(f"<page>{body}{closing_tag}")
    except ElementTree.ParseError:
        return DumpRecord(file_name, "malformed")

    def get_attribute(path: str, name: str) -> str | None:
        return next((element.get(name) for element in page.findall(path)), None)

    page_id = _parse_bigint(page.findtext("id"))
    ns = _parse_bigint(page.findtext("ns"))
    return DumpRecord(
        file_name,
        "bad_id" if page_id is None else "bad_ns" if ns is None else None,
        page_id,
        ns,
        page.findtext("title") or None,
        get_attribute("redirect", "title") or None,
        _parse_bigint(page.findtext("revision/id")),
        _parse_timestamp(page.findtext("revision/timestamp")),
        page.findtext("revision/contributor/username")
        or page.findtext("revision/contributor/ip")
        or None,
        page.findtext("revision/text") or "",
        _parse_bigint(get_attribute("revision/text", "bytes")),
    )


def _parse_bigint(text: str | None) -> int | None:
    is_integer = re.fullmatch(r"\s*[+-]?\d+\s*", text or "", re.ASCII)
    return int(text) if is_integer and -(2**63) <= int(text) < 2**63 else None


def _parse_timestamp(text: str | None) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat((text or "").replace("Z", "+00:00"))
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
