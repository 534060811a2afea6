"""Test the XML dump reader. All pages, including the corrupt ones, are synthetic."""

import bz2
import random

import pytest

from concordex.operators.records import validate_files
from concordex.sources.dump import filter_invalid_records, read_dump, filter_valid_pages
from concordex.sources.dump_pieces import PART_SIZE_SETTING, write_dump
from concordex.sources.inputs import read_table
from tests.support import brute_force
from tests.support.frames import assert_same_rows, settings
from tests.support.odd_tables import build_dump_xml, build_page_xml, generate_text

FIELDS = "file_name page_id ns title redirect_title revision_id saved_at contributor wikitext declared_bytes".split()
MALFORMED_XML_FRAGMENTS = [
    "&",
    "<",
    ">",
    "<x>",
    "</x>",
    "\x01",
    "&nbsp;",
    "&#0;",
    "]]>",
    "<!-- a -- b -->",
    "<x a='1' a='2'/>",
    '"',
]


def assert_matches_xml_parser(chunks_df, files):
    expected = brute_force.records(files)
    assert_same_rows(
        filter_valid_pages(chunks_df).select(*FIELDS),
        [
            [getattr(record, field) for field in FIELDS]
            for record in expected
            if not record.problem
        ],
    )
    assert_same_rows(
        filter_invalid_records(chunks_df).select("file_name", "problem"),
        [(record.file_name, record.problem) for record in expected if record.problem],
    )


def write_and_read_dump(spark, dump_dir, xml):
    (dump_dir / "dump.xml").write_bytes(xml.encode())
    return read_dump(spark, str(dump_dir)), {"dump.xml": xml}


def test_parses_xml_edge_cases(spark, tmp_path):
    page_template = build_page_xml(1, "TEXT", title="TITLE", extra="EXTRA")
    replacements = [
        *[
            ("TEXT", text)
            for text in (
                "&#228;&#x1F33F;&amp;amp;",
                "a\r\nb&#13;",
                " \n ",
                "<![CDATA[<b> & ]]>x",
            )
        ],
        *[
            ("TEXT", text)
            for text in (
                "null",
                "a<!-- c -->b",
                "&quot;&apos;",
                "x" * 400_000,
                "&lt;" * 100_000,
            )
        ],
        *[("TITLE", title) for title in (" ", "007", "null", "1.50")],
        *[
            ("EXTRA", extra)
            for extra in (
                "<redirect/>",
                '<redirect title=""/>',
                "<redirect title=' a&#10;b '/>",
            )
        ],
        *[
            ("EXTRA", extra)
            for extra in (
                "<other><id>9</id><title>x</title></other>",
                "<?note x?>",
                "<pages/>",
            )
        ],
        ("EXTRA", '<redirect title="Ziel">\n</redirect>'),
        *[
            ("<id>1</id>E", f"<id>{raw_id}</id>E")
            for raw_id in ("+7", "-0", "007", "1.0", "1e3", "7L", "٧", "")
        ],
        ("<username>Ida</username>", "<username/><ip>192.0.2.9</ip>"),
        (
            "<contributor><username>Ida</username><id>77</id></contributor>",
            '<contributor deleted="deleted"/>',
        ),
        ("<username>Ida</username><id>77</id>", "\n  "),
        ("<username>Ida</username><id>77</id>", "only text"),
        (
            'bytes="4" xml:space="preserve">TEXT</text>',
            "deleted='deleted' bytes = '9' />",
        ),
        ('bytes="4"', 'bytes="viele"'),
        ("2025-01-02T03:04:05Z", "2025-02-30T03:04:05Z"),
        ("2025-01-02T03:04:05Z", "2025-01-02T03:04:05.250-03:30"),
        ("2025-01-02T03:04:05Z", "2025"),
    ]
    pages = [
        page_template.replace(old, new).replace("EXTRA", "")
        for old, new in replacements
    ]
    pages += [
        "<page><id>2</id><revision/><ns>-1</ns></page>",
        "<page></page>",
        "<page>",
        "<page>\n</page>",
    ]
    assert_matches_xml_parser(
        *write_and_read_dump(spark, tmp_path, build_dump_xml(pages))
    )


def test_corrupt_records_do_not_affect_valid_records(spark, tmp_path):
    rng = random.Random(0)

    def corrupt(page):
        offset = rng.randrange(len("<page>"), len(page))
        return page[:offset] + rng.choice(MALFORMED_XML_FRAGMENTS) + page[offset:]

    def truncate(page):
        return page[: rng.randrange(len("<page>"), len(page))]

    pages = [
        rng.choice([corrupt, corrupt, truncate, str])(
            build_page_xml(k, generate_text(k, 5))
        )
        for k in range(3000)
    ]
    assert_matches_xml_parser(
        *write_and_read_dump(spark, tmp_path, build_dump_xml(pages))
    )


@pytest.mark.parametrize("bytes_per_stream", [None, 7001, 250_000])
def test_single_file_is_split_across_tasks(spark, tmp_path, bytes_per_stream):
    pages = [
        build_page_xml(k, f"ü🌿 {generate_text(k, 30_000 if k == 700 else k % 90)}")
        for k in range(1500)
    ]
    xml = build_dump_xml(
        [page[:50] if k % 9 == 0 else page for k, page in enumerate(pages)]
    )
    file_name, data = "dump.xml", xml.encode()
    if bytes_per_stream:
        streams = [
            data[start : start + bytes_per_stream]
            for start in range(0, len(data), bytes_per_stream)
        ]
        file_name, data = "dump.xml.bz2", b"".join(
            bz2.compress(stream, 1) for stream in streams
        )
    (tmp_path / file_name).write_bytes(data)

    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(len(data) // 37)}):
        chunks_df = read_dump(spark, str(tmp_path / file_name))
        assert chunks_df.select("split_start").distinct().count() > 5
        assert_matches_xml_parser(chunks_df, {file_name: xml})
        assert validate_files(chunks_df).first().is_complete


def test_multipart_dump_matches_unsplit_dump(spark, odd_dir, tmp_path):
    pieces_df = read_table(spark, odd_dir, "dump_pieces")
    write_dump(pieces_df, str(tmp_path / "whole"))
    parallelism_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, {PART_SIZE_SETTING: "200", **parallelism_conf}):
        write_dump(pieces_df, str(tmp_path / "parts"))
    unsplit_df, multipart_df = (
        read_dump(spark, str(tmp_path / name)) for name in ("whole", "parts")
    )

    assert len(multipart_df.inputFiles()) > 5 * len(unsplit_df.inputFiles())
    assert_matches_xml_parser(multipart_df, brute_force.read_dump_files(odd_dir))
    assert_same_rows(validate_files(multipart_df), validate_files(unsplit_df))
