"""Small synthetic text corpora for tests."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "north": "ka ri to mu sen dal vor ne".split(),
    "south": "pé li añ zu bo ché ta ol".split(),
    "east": "gh wy ix qua fr ub shy ek".split(),
}

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score row member fingerprint removed n_words shard position matches secrets term copy "
    "count size label tags id ids start"
).split()


def generate_text(rng: Random, num_words: int, language: str = "north") -> str:
    """Generate random sentences in which short words are common and long ones are rare."""

    def generate_word() -> str:
        syllables = rng.choices(SYLLABLES[language], k=rng.choice([1, 1, 2, 2, 3, 4]))
        return "".join(syllables) + rng.choices(["", ",", ".", ".\n"], [40, 3, 3, 1])[0]

    return " ".join(generate_word() for _ in range(num_words)).replace("\n ", "\n")


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, blanks, very long text, unusual characters and duplicate rows/ids."""
    rng = Random(0)
    duplicate_text = generate_text(rng, 60)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\v\f\r "),
        (4, "one"),
        (5, duplicate_text),
        (5, duplicate_text),
        (6, duplicate_text),
        (7, generate_text(rng, 40)),
        (7, generate_text(rng, 40)),
        (None, generate_text(rng, 30)),
        (None, None),
        (-8, "İstanbul ÉCOLE naïve 🙂 \u00a0 \u2028 \x00 \x1c 日本語 " * 4),
        (2**63 - 1, generate_text(rng, 60_000)),
        (9, "x" * 50_000),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int | None = None
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` in ``num_partitions`` partitions (default 1)."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    df = spark.createDataFrame(table)
    return df.repartition(num_partitions) if num_partitions else df.coalesce(1)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def make_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(make_documents_df(spark, make_edge_case_rows(), 2))
