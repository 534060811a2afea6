"""Test dump load reports, recovery after interruption and idempotency. All pages are synthetic."""

from itertools import count

import pytest

from concordex.plans import extract
from concordex.plans.extract import DumpLoad, insert_documents
from concordex.sources.inputs import SCHEMAS
from concordex.sources.store import Store
from tests.support.frames import (
    Stopped,
    assert_same_rows,
    create_df,
    get_query_plan,
    stop_at_commit,
)
from tests.support.odd_tables import build_dump_xml, build_page_xml

FILES = {
    "a.xml": [
        build_page_xml(1, "alt", revision=1),
        build_page_xml(2, "'''zwei''' Wörter"),
        build_page_xml(3)[:40],
    ],
    "b[1].xml": [build_page_xml(4, "Gespräch", ns=1), build_page_xml("keine")],
    "c.xml": [
        build_page_xml(1, "ganz neu hier", revision=2),
        build_page_xml(2, "'''zwei''' Wörter"),
    ],
}
DOCUMENTS = [(1, "ganz neu hier"), (2, "zwei Wörter")]
EXPECTED_LOAD_SUMMARY = [
    ("a.xml", 3, 1, 1, 2),
    ("b[1].xml", 2, 1, 0, 0),
    ("c.xml", 2, 0, 1, 3),
]


@pytest.fixture
def dump(tmp_path):
    (tmp_path / "dump").mkdir()
    for file_name, pages in FILES.items():
        (tmp_path / "dump" / file_name).write_bytes(build_dump_xml(pages).encode())
    return str(tmp_path / "dump")


def assert_loaded(load):
    assert_same_rows(load.store.documents.read().select("doc_id", "text"), DOCUMENTS)
    assert_same_rows(load.account(), EXPECTED_LOAD_SUMMARY)


def test_rerun_is_idempotent_and_preserves_reports(store, dump):
    assert DumpLoad(store, dump).run().count() == 2
    load = DumpLoad(store, dump)
    assert load.run().count() == 0

    assert_loaded(load)
    assert_same_rows(
        load.quarantine.read().drop("raw_xml"),
        [("a.xml", "malformed"), ("b[1].xml", "bad_id")],
    )
    assert_same_rows(
        load.repeats.read().select("doc_id", "file_name"), [(1, "a.xml"), (2, "c.xml")]
    )
    assert load.refused.read().count() == 0


def test_restart_reads_only_unprocessed_files(store, dump, monkeypatch):
    DumpLoad(store, dump).parse(max_files=2)
    assert not store.documents.exists()

    original_read_dump = extract.read_dump
    opened_paths = []
    monkeypatch.setattr(
        extract,
        "read_dump",
        lambda spark, *paths: opened_paths.extend(paths)
        or original_read_dump(spark, *paths),
    )
    load = DumpLoad(store, dump)
    load.run()
    assert [path.rpartition("/")[2] for path in opened_paths] == ["c.xml"]
    assert_loaded(load)


def test_load_recovers_from_interruption_at_any_commit(
    spark, dump, tmp_path, monkeypatch
):
    for n_commits in count():
        store = Store(spark, str(tmp_path / f"store-{n_commits}"))
        try:
            with stop_at_commit(monkeypatch, n_commits):
                load = DumpLoad(store, dump)
                load.parse(bytes_per_commit=load.files[0].size + load.files[1].size)
                DumpLoad(store, dump).run()
        except Stopped:
            assert not store.documents.exists()
            restarted_load = DumpLoad(store, dump)
            restarted_load.run()
            assert_loaded(restarted_load)
        else:
            break
    assert n_commits >= 4


def test_existing_doc_id_is_rejected_and_reported(spark, store, dump):
    insert_documents(store, create_df(spark, SCHEMAS["articles"], [(1, None, None)]))
    load = DumpLoad(store, dump)
    load.run()
    assert_same_rows(
        store.documents.read().select("doc_id", "text", "viewindex"),
        [(1, None, []), (2, "zwei Wörter", [(0, 0, 4), (1, 5, 11)])],
    )
    assert_same_rows(load.refused.read().select("doc_id"), [(1,)])


def test_revision_deduplication_does_not_shuffle_wikitext(store, dump):
    assert "Exchange hashpartitioning" not in get_query_plan(
        DumpLoad(store, dump).articles()
    )


def test_missing_dump_raises_file_not_found(store, tmp_path):
    with pytest.raises(FileNotFoundError):
        DumpLoad(store, str(tmp_path / "nowhere"))


def test_reloads_modified_file_in_subdirectory(store, tmp_path):
    (tmp_path / "dump" / "sub folder").mkdir(parents=True)
    for n_pages in (1, 2):
        pages = [build_page_xml(k) for k in range(n_pages)]
        (tmp_path / "dump" / "sub folder" / "a%20b.xml").write_bytes(
            build_dump_xml(pages).encode()
        )
        DumpLoad(store, str(tmp_path / "dump")).run()
        assert store.documents.read().count() == n_pages
