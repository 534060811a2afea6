"""Command-line interface. Each invocation takes a store path and exactly one command."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, struct, to_json

from concordex.functions.ngrams import validate_ngram_size
from concordex.plans import changes, export, hashing, indexing, refresh
from concordex.plans.extract import DumpLoad
from concordex.session import build_session
from concordex.sources.inputs import SCHEMAS
from concordex.sources.store import Store


def location(text: str) -> str:
    if not text.strip():
        raise ValueError("empty location")
    return text


def size(text: str) -> int:
    return validate_ngram_size(int(text))


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the arguments. If invalid, exit with a usage message before Spark starts or anything is written."""
    parser = argparse.ArgumentParser(
        prog="concordex",
        description="Load a wiki dump, index it and hash its n-grams.",
        epilog="Every command can be stopped at any point and run again.",
    )
    parser.add_argument(
        "--store", required=True, type=location, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--by-hash",
        action="store_true",
        help="with --ngrams: sort them by hash, for fast lookups",
    )
    add_command = parser.add_mutually_exclusive_group(required=True).add_argument
    add_command(
        "-e",
        "--extract",
        metavar="DUMP",
        type=location,
        help="load the articles of XML files, plain or bzip2",
    )
    add_command(
        "-i",
        "--index",
        action="store_true",
        help="add the documents' postings to the inverted index",
    )
    add_command(
        "-n",
        "--ngrams",
        metavar="N",
        type=size,
        help="add the documents' hashed n-grams of size N",
    )
    add_command(
        "--upsert",
        metavar="REQUESTS",
        type=location,
        help="add the postings that a Parquet table asks for",
    )
    add_command(
        "--merge",
        metavar="CHANGES",
        type=location,
        help="apply a Parquet table of changes to all tables",
    )
    add_command(
        "--refresh",
        metavar="DUMP",
        type=location,
        help="bring all tables in line with a newer dump",
    )
    add_command(
        "--lookup",
        metavar="WORD",
        nargs="+",
        help="print the index entries of some words as JSON lines",
    )
    add_command(
        "--entries",
        metavar="WORD",
        nargs="+",
        help="the same in order of insertion, with the number found",
    )
    add_command(
        "--records",
        metavar=("N", "ID"),
        nargs="+",
        type=int,
        help="print some documents' n-grams of size N",
    )
    add_command(
        "--rebuild-index",
        action="store_true",
        help="replace the index by that of the documents",
    )
    add_command("--drop-index", action="store_true", help="empty the index")
    add_command(
        "--compact",
        action="store_true",
        help="merge each table's segments, and print the folders no longer used",
    )
    add_command(
        "--export",
        metavar="FOLDER",
        type=location,
        help="write JSON lines; print where the old export went",
    )
    args = parser.parse_args(argv)
    if args.records and (args.records[0] < 1 or len(args.records) < 2):
        parser.error(
            "--records needs a size of at least 1 and at least one document id"
        )
    return args


def run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the command parsed by :func:`parse_arguments`. The caller manages the Spark session."""
    store = Store(spark, args.store)
    requires_documents = args.index or args.ngrams or args.rebuild_index or args.export
    if requires_documents and not store.documents.exists():
        raise FileNotFoundError(
            f"no documents in {store.path}; load a dump with --extract first"
        )

    if args.extract:
        DumpLoad(store, args.extract).run()
    elif args.index:
        indexing.index_documents(store)
    elif args.ngrams:
        hashing.insert_ngrams(store, args.ngrams, by_hash=args.by_hash)
    elif args.upsert:
        indexing.apply_requests(
            store, spark.read.schema(SCHEMAS["index_updates"]).parquet(args.upsert)
        )
    elif args.merge:
        changes.merge_into_store(
            store, spark.read.schema(SCHEMAS["article_changes"]).parquet(args.merge)
        )
    elif args.refresh:
        actions_df = refresh.refresh_from_dump(store, args.refresh)
        _print_rows(actions_df.groupBy("action").count(), "action")
    elif args.lookup:
        _print_rows(
            indexing.read_index_entries(
                store, _values_to_df(spark, "word", args.lookup)
            ),
            "word",
            "chunk_no",
        )
    elif args.entries:
        word_list_df = _values_to_df(spark, "word", args.entries).withColumn(
            "list_id", lit(0)
        )
        _print_rows(
            indexing.read_entries_for_lists(store, word_list_df).drop("list_id"),
            "word",
            "chunk_no",
        )
    elif args.records:
        n, *doc_ids = args.records
        if not store.ngrams(n).exists():
            raise FileNotFoundError(
                f"no n-grams of size {n} in {store.path}; add them with --ngrams first"
            )
        _print_rows(
            hashing.serve_records(store, n, _values_to_df(spark, "doc_id", doc_ids)),
            "doc_id",
        )
    elif args.rebuild_index:
        indexing.rebuild_index(store)
    elif args.drop_index:
        indexing.drop_index(store)
    elif args.compact:
        for table in (
            store.documents,
            store.index,
            *[store.ngrams(n, by_hash=True) for n in store.ngram_sizes()],
        ):
            table.compact()
            for folder in table.unused_folders():
                print(folder)
    elif previous_export_path := export.export_json_lines(
        store.documents.read(), args.export
    ):
        print(previous_export_path)


def _values_to_df(spark: SparkSession, col_name: str, values: list) -> DataFrame:
    return spark.range(1, numPartitions=1).select(explode(lit(values)).alias(col_name))


def _print_rows(df: DataFrame, *sort_cols: str) -> None:
    for (line,) in (
        df.orderBy(*sort_cols).select(to_json(struct("*"))).toLocalIterator()
    ):
        print(line)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    with build_session() as spark:
        run_command(spark, args)
