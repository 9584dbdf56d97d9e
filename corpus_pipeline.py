"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input data directory. All
stages except the last return documents and pass any extra columns through unchanged, regardless of
their names. Text is never truncated, null text is treated as empty, and an empty input produces an
empty result.

    python corpus_pipeline.py run --input DIR --output DIR
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom import cli
from tallyloom.llm import (
    markov,
    mixing,
    packing,
    quality,
    queries,
    secret_scan,
    simhash,
)
from tallyloom.llm.corpus import read_documents, read_labels
from tallyloom.sources.folders import Folder
from tallyloom.sources.scratch import new_run_dir
from tallyloom.sources.tables import Tables


def drop_low_quality(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled subset.

    Predictions depend only on the text, so duplicate rows are kept or dropped together. If there
    are no labels, all documents are kept.
    """
    model = queries.fit_quality_model(documents, read_labels(spark, data_dir))
    return quality.filter_by_quality(documents, model)


def drop_near_duplicates(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents with SimHash, keeping the smallest id in each cluster.

    Exact duplicates collapse to one row, as do all documents with no words. Null ids sort last.
    """
    return simhash.deduplicate(documents)


def mask_secrets(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Redact secrets from the text and recompute ``n_chars``.

    No rows are dropped. Null text stays null and gets a null ``n_chars``.
    """
    redacted = secret_scan.redact(
        documents, markov.fit(markov.build_labelled_samples(documents))
    )
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def mix_languages(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Downsample languages that exceed their target weights. Documents are never upsampled.

    The language classifier is trained on rows with an id and a ``lang``, and predicts from the text
    alone. If there are no such rows, all documents are kept. Duplicate rows are kept or dropped
    together.
    """
    return mixing.resample(
        documents, queries.fit_language_mixture(documents, max_rate=1.0)
    )


def pack_sequences(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Tokenise and pack the documents, returning their chunks with ids and sequence positions.

    Every row is packed. Null or empty text produces only the end-of-document token.
    """
    return queries.piece_manifest(
        packing.pack_documents(documents, queries.default_tokenizer_path())
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, writing each stage's output as Parquet.

    Rerunning with the same ``output_dir`` resumes after the last completed stage.
    """
    output = Folder(spark, output_dir or new_run_dir(spark, "corpus"))
    output.claim(
        "corpus_pipeline", Tables(spark, sf_dir).fingerprint("documents", "labels")
    )
    df = read_documents(spark, sf_dir)
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        stage_output = output / f"{stage_number}_{name}"
        if not stage_output.is_published():
            stage_output.publish(stage(spark, df, sf_dir))
        df = spark.read.parquet(stage_output.path)
    return df


if __name__ == "__main__":
    cli.main(queries={"run": run})
