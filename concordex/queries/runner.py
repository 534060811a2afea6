"""Run a predefined query from the command line and write its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from concordex.queries import (
    documents,
    dumps,
    estimates,
    index,
    learning,
    ngrams,
    pages,
    reuse,
    search,
    streams,
)
from concordex.session import build_session

QUERY_MODULES = (
    dumps,
    pages,
    documents,
    index,
    ngrams,
    search,
    reuse,
    streams,
    estimates,
    learning,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments. Each query is a subcommand that uses its docstring as help text."""
    parser = argparse.ArgumentParser(prog="concordex-query", description=__doc__)
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for name, query in discover_queries().items():
        description = inspect.getdoc(query) or name
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "output", help="a folder for the result, which must not exist yet"
        )
        subparser.set_defaults(query=query)
    return parser.parse_args(argv)


def run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    args.query(spark, args.data_dir).write.parquet(args.output)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    with build_session() as spark:
        run_query(spark, args)
