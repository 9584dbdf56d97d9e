"""Command-line interface: ``python -m tallyloom NAME --input DIR [--output DIR]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal, InvalidOperation

from pyspark.sql import DataFrame

from tallyloom.catalog import QUERIES
from tallyloom.session import build_session
from tallyloom.sources.folders import Folder, OutputConflictError
from tallyloom.sources.schemas import SchemaError
from tallyloom.sources.tables import Query

_PARSERS = {
    int: int,
    float: float,
    str: str,
    date: date.fromisoformat,
    Decimal: Decimal,
    tuple: lambda text: tuple(map(int, text.split(","))),
}


def main(
    argv: Sequence[str] | None = None, queries: Mapping[str, Query] = QUERIES
) -> None:
    """Parse the command-line arguments and run the selected query from ``queries``."""
    parser = _build_parser(queries)
    args = parser.parse_args(argv)
    query = queries[args.name]
    try:
        options = _parse_options(query, args.set)
    except (ValueError, InvalidOperation) as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyloom").setLevel(logging.INFO)
    try:
        result = _run_query(query, args.input, args.output, options)
    except (FileNotFoundError, OutputConflictError, SchemaError) as error:
        raise SystemExit(f"tallyloom: {error}") from error
    result.show(args.show, truncate=60)


def _build_parser(queries: Mapping[str, Query]) -> argparse.ArgumentParser:
    help_lines = [
        f"  {name:34}{query.__doc__.splitlines()[0]}" for name, query in queries.items()
    ]
    parser = argparse.ArgumentParser(
        prog="tallyloom",
        description="Run an analysis or a job over a folder of input tables.",
        epilog="\n".join(["names:", *help_lines]).replace("``", ""),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the names below"
    )
    parser.add_argument("--input", required=True, help="the folder of the input tables")
    parser.add_argument("--output", help="where to store the results")
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="such as year=2021, cutoff=2021-03-31 or customers=7,12",
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print (default: 20)"
    )
    return parser


def _parse_options(query: Query, settings: Sequence[str]) -> dict[str, object]:
    """Parse ``KEY=VALUE`` strings into keyword arguments, inferring types from the defaults."""
    parsers = {
        name: _PARSERS[type(parameter.default)]
        for name, parameter in inspect.signature(query).parameters.items()
        if type(parameter.default) in _PARSERS
    }
    options = {}
    for setting in settings:
        name, _, raw_value = setting.partition("=")
        if name not in parsers:
            raise ValueError(
                f"{query.__name__} takes {', '.join(parsers) or 'no parameters'}"
            )
        options[name] = parsers[name](raw_value)
    return options


def _run_query(
    query: Query, data_dir: str, output_dir: str | None, options: Mapping
) -> DataFrame:
    spark = build_session()
    if "output_dir" in inspect.signature(query).parameters:
        return query(spark, data_dir, output_dir, **options)
    if output_dir is None:
        return query(spark, data_dir, **options)
    target = Folder(spark, output_dir)
    if target.exists():
        raise OutputConflictError(f"{target.path} already exists")
    return target.store(query(spark, data_dir, **options))
