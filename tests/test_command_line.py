"""Test the store CLI commands and the runner for built-in queries."""

import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from concordex import cli
from concordex.operators.postings import POSTING_COLUMNS
from concordex.plans.export import export_json_lines, read_export
from concordex.queries import runner
from concordex.queries.pages import article_projection
from tests.support.brute_force import md5
from tests.support.frames import assert_same_rows
from tests.support.odd_tables import (
    timestamp_at,
    build_dump_xml,
    build_page_xml,
    write_tables,
)


@pytest.fixture
def run(spark, store):
    return lambda *command: cli.run_command(
        spark, cli.parse_arguments(["--store", store.path, *map(str, command)])
    )


@pytest.fixture
def dump(tmp_path):
    (tmp_path / "dump.xml").write_bytes(
        build_dump_xml(
            [build_page_xml(1, "Das [[Haus]]"), build_page_xml(2, "Hof", title="")]
        ).encode()
    )
    return tmp_path / "dump.xml"


@pytest.mark.parametrize(
    "arguments",
    [
        "--index",
        "--store=",
        "--store=s",
        "--store=s -e",
        "--store=s -n",
        "--store=s -n 0",
        "--store=s -i -n 5",
    ],
)
def test_rejects_incomplete_or_conflicting_arguments(arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments.split())
    assert exc_info.value.code == 2


@pytest.mark.parametrize(
    "command",
    [
        "--index",
        "--ngrams=5",
        "--rebuild-index",
        "--extract=/no/such/dump",
        "--refresh=/no/such/dump",
        "--records 5 1",
    ],
)
def test_missing_input_raises_without_writing(run, tmp_path, command):
    with pytest.raises(FileNotFoundError):
        run(*command.split())
    assert not list(tmp_path.iterdir())


def test_store_lifecycle(run, store, dump, tmp_path, capsys):
    def assert_index_equals(*postings):
        assert_same_rows(store.index.read().select(*POSTING_COLUMNS), postings)

    write_tables(
        tmp_path,
        index_updates=[(1, "Extra", 9, [4], timestamp_at(0))],
        article_changes=[(1, 1, timestamp_at(0), False, "Neu", "Bau")],
    )
    run("-e", dump)
    run("-i")
    assert_index_equals(("das", 1, [0]), ("haus", 1, [1]), ("hof", 2, [0]))

    run("--upsert", tmp_path / "index_updates.parquet")
    run("--merge", tmp_path / "article_changes.parquet")
    run("--compact")
    assert_index_equals(("bau", 1, [0]), ("hof", 2, [0]), ("extra", 9, [4]))
    assert set(store.index.unused_folders()) < set(capsys.readouterr().out.splitlines())

    run("--drop-index")
    assert_index_equals()
    run("--rebuild-index")
    assert_index_equals(("bau", 1, [0]), ("hof", 2, [0]))


def test_export_replaces_previous_export_at_same_path(
    spark, run, store, dump, tmp_path
):
    def read_json_lines(directory):
        return [
            json.loads(line)
            for path in Path(directory).rglob("*.json")
            for line in path.read_bytes().splitlines()
        ]

    export_dir = str(tmp_path / "exports")
    run("--extract", dump)
    run("--export", export_dir)
    assert_same_rows(
        read_export(spark, export_dir), [(1, "Titel", "Das Haus"), (2, None, "Hof")]
    )

    previous_export_dir = export_json_lines(
        store.documents.read().filter("doc_id = 2"), export_dir
    )
    assert read_json_lines(export_dir) == [{"_id": 2, "title": None, "text": "Hof"}]
    assert len(read_json_lines(previous_export_dir)) == 2

    with pytest.raises(PySparkException):
        export_json_lines(
            store.documents.read().withColumn(
                "text", raise_error("lost").cast("string")
            ),
            export_dir,
        )
    assert len(read_json_lines(export_dir)) == 1


def test_export_does_not_overwrite_unrelated_files(run, dump, tmp_path):
    run("--extract", dump)
    run("--export", tmp_path / "exports")
    (tmp_path / "exports" / "notes.txt").write_text("mine")
    for existing_path in (tmp_path / "exports", tmp_path, dump):
        with pytest.raises(FileExistsError):
            run("--export", existing_path)
    assert (tmp_path / "exports" / "notes.txt").exists()


def test_lookup_returns_upserted_entries(run, tmp_path, capsys):
    def upsert(batch_name, *postings):
        (tmp_path / batch_name).mkdir()
        requests = [
            (k, *posting, timestamp_at(0)) for k, posting in enumerate(postings)
        ]
        run(
            "--upsert",
            f"{write_tables(tmp_path / batch_name, index_updates=requests)}/index_updates.parquet",
        )

    def lookup(*words):
        run("--lookup", *words)
        entries = map(json.loads, capsys.readouterr().out.splitlines())
        return {
            entry["word"]: [tuple(posting.values()) for posting in entry["doc_list"]]
            for entry in entries
        }

    upsert(
        "first",
        ("Haus", 7, [1, 5]),
        ("haus", 3, [2]),
        ("leer", 7, []),
        ("lang", 8, list(range(2000))),
    )
    assert lookup("LEER", "lang", "fehlt") == {
        "leer": [(7, [])],
        "lang": [(8, list(range(2000)))],
    }
    upsert("second", ("HAUS", 7, [1, 5]), ("Haus", 5, [9]))
    assert lookup("Haus") == {"haus": [(3, [2]), (5, [9]), (7, [1, 5])]}


def test_entries_and_records_reflect_refresh(run, dump, tmp_path, capsys):
    def run_and_parse_output(*command):
        run(*command)
        return [
            tuple(json.loads(line).values())
            for line in capsys.readouterr().out.splitlines()
        ]

    for command in (["-e", dump], ["-i"], ["-n", 2]):
        run(*command)
    (tmp_path / "newer.xml").write_bytes(
        build_dump_xml([build_page_xml(1, "Ein Hof")]).encode()
    )
    assert run_and_parse_output("--refresh", tmp_path / "newer.xml") == [("edited", 1)]
    assert run_and_parse_output("--entries", "HOF", "Haus") == [
        (
            "hof",
            0,
            [{"doc_id": 1, "positions": [1]}, {"doc_id": 2, "positions": [0]}],
            1,
        )
    ]
    assert run_and_parse_output("--records", 2, 1, 2, 2**40) == [
        (1, True, [{"hash": md5("ein hof"), "occurs": [0]}], 1, 1),
        (2, False, [], 0, 0),
        (2**40, False, [], 0, 0),
    ]


def test_runner_writes_query_result(spark, odd_dir, tmp_path):
    runner.run_query(
        spark,
        runner.parse_arguments(["article_projection", odd_dir, f"{tmp_path}/result"]),
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/result"), article_projection(spark, odd_dir)
    )


def test_runner_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        runner.parse_arguments(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and query.__doc__
        for name, query in runner.discover_queries().items()
    )
