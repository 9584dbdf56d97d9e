"""The command line: ``python -m tallyloom.llm NAME --input DIR [--output DIR]``."""

from tallyloom.catalog import discover_queries
from tallyloom.cli import main
from tallyloom.llm import queries

if __name__ == "__main__":
    main(queries=discover_queries(queries))
