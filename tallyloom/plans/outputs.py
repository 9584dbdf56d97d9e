"""Helpers for reserving job output directories and writing result tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyloom.sources.folders import Folder
from tallyloom.sources.scratch import new_run_dir
from tallyloom.sources.tables import Tables
from tallyloom.sources.views import register_temp_view


def reserve_output_dir(
    tables: Tables,
    output_dir: str | None,
    run: str,
    *input_tables: str,
    **parameters: object,
) -> Folder:
    """Validate the schemas of ``input_tables``, then reserve the output directory for ``run``.

    Raises ``OutputConflictError`` if the same run was previously started there with different
    input files or ``parameters``.
    """
    for table in input_tables:
        tables.check_every_file(table)
    output = Folder(tables.spark, output_dir or new_run_dir(tables.spark, run))
    settings = "".join(
        f"; {name}: {value}" for name, value in sorted(parameters.items())
    )
    output.claim(run, tables.fingerprint(*input_tables) + settings)
    return output


def create_table(
    output: Folder, name: str, df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` idempotently as table ``name``, read it back and register it as a temp view."""
    return register_temp_view(name, (output / name).store(df, partition_by))
