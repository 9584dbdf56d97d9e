"""Run the corpus operators with default settings on a directory of ``documents`` and ``labels``.

Where an operator's output is as large as the corpus, the query returns digests of it instead, which
can be used to compare runs.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm import (
    domains,
    imatch,
    licences,
    markov,
    mixing,
    packing,
    quality,
    search,
    secret_scan,
    sharding,
    simhash,
    substrings,
)
from tallyloom.llm.corpus import read_documents, read_labels, text, utf8_text
from tallyloom.sources.folders import Folder
from tallyloom.sources.scratch import checkpoint_to_shared_dir, new_run_dir

TOKENIZER_NAME = "byte_bpe_50k.json"
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}


def is_held_out() -> Column:
    """Return whether a document is in the one-third holdout set used to evaluate the classifier."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def fit_quality_model(documents: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Fit a quality classifier on the labels outside the holdout set.

    Text length is the only metadata feature, to avoid learning a bias towards a language or source.
    """
    extractor = quality.FeatureExtractor(metadata=("length(coalesce(text, ''))",))
    return quality.fit(documents, labels.filter(~is_held_out()), extractor)


def fit_language_mixture(
    documents: DataFrame,
    weights: Mapping[str, float] = LANGUAGE_WEIGHTS,
    max_rate: float = 4.0,
) -> mixing.Mixture:
    """Fit a mixture using the ``lang`` column, where populated, as the domain label."""
    model = domains.fit(
        documents, documents.select("doc_id", F.col("lang").alias("domain"))
    )
    return mixing.fit(documents, model, weights, max_rate=max_rate)


def default_tokenizer_path() -> str:
    """Return the path to ``TOKENIZER_NAME``, using the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise FileNotFoundError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_NAME}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    documents = read_documents(spark, data_dir)
    scored = quality.score(
        documents, fit_quality_model(documents, read_labels(spark, data_dir))
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 20
) -> DataFrame:
    """Return each document's count of words removed as duplicates and a digest of the rest."""
    deduplicated = substrings.remove_repeats(read_documents(spark, data_dir), window)
    normalised_text = F.trim(F.regexp_replace(text(), r"\s{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def licence_report(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Report each document's detected licence, if any, and its notices as ``name:start:end``."""
    scanned = licences.detect_licences(
        read_documents(spark, data_dir), threshold=threshold
    )
    spans = _format_spans(F.col("matches"), "licence").alias("spans")
    return scanned.select("doc_id", "licence", "category", "dice", spans)


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, radius: int = 3
) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    config = simhash.SimHashConfig(radius=radius)
    groups = simhash.find_near_duplicates(read_documents(spark, data_dir), config)
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, with a digest of the pattern matches.

    A pattern's span covers the full match, so an assignment's span starts at the variable name.
    """
    documents = read_documents(spark, data_dir)
    model = markov.fit(markov.build_labelled_samples(documents))
    scanned = secret_scan.find_secrets(documents, model, whole_assignments=True)

    def count_secrets(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda span: span.kind == kind)).cast("long")

    pattern_matches = F.filter("secrets", lambda span: span.kind != "random")
    return scanned.select(
        "doc_id",
        *(
            count_secrets(kind).alias(f"n_{kind}")
            for kind in ("assign", "access", "hex")
        ),
        F.sha2(_format_spans(pattern_matches, "kind"), 256).alias("base_sha256"),
        _format_spans(F.col("secrets"), "kind").alias("spans"),
        count_secrets("random").alias("n_random"),
    )


def shard_manifest(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Return each document's size, checksum, shard and position within the shard (``slot``)."""
    documents = read_documents(spark, data_dir)
    store = sharding.SlotMapStore(Folder(spark, new_run_dir(spark, "slot-map")))
    entries = sharding.assign_shards(
        documents, sharding.rebalance(documents, store, shards)
    ).select(
        "doc_id",
        sharding.record_size().alias("size"),
        F.crc32(utf8_text()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "virtual_slot",
    )
    # grown_shard is null: placement with an extra shard depends on all document sizes, not just id.
    return sharding.add_shard_positions(entries, shards).select(
        *entries.columns[:-1],
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def mixing_rates(
    spark: SparkSession, data_dir: str, max_rate: float = 4.0
) -> DataFrame:
    """Return each document's predicted language, rate and copy count in the default mixture."""
    mixture = fit_language_mixture(read_documents(spark, data_dir), max_rate=max_rate)
    domain_scores = F.arrays_zip(F.map_values("posteriors"), F.map_keys("posteriors"))
    top_domain = F.array_max(domain_scores).cast(
        "struct<posterior: double, domain: string>"
    )
    return mixing.document_rates(mixture).select(
        "doc_id",
        *(top_domain[name].alias(name) for name in ("domain", "posterior")),
        "tokens",
        "rate",
        "copies",
    )


def similar_documents(
    spark: SparkSession, data_dir: str, k: int = 10, every: int = 20
) -> DataFrame:
    """Return the top ``k`` BM25 matches for each document whose id is divisible by ``every``."""
    documents = read_documents(spark, data_dir)
    query_documents = documents.filter(F.col("doc_id") % every == 0)
    queries = query_documents.select(F.col("doc_id").alias("query_id"), "text")
    return search.search(
        checkpoint_to_shared_dir(search.build_index(documents)), queries, k
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's I-Match signatures, using a lexicon built from the same corpus."""
    documents = read_documents(spark, data_dir)
    return imatch.compute_fingerprints(documents, imatch.build_lexicon(documents))


def packed_pieces(
    spark: SparkSession, data_dir: str, capacity: int = 1024, tokenizer_file: str = ""
) -> DataFrame:
    """Return each document piece's position in the training sequences and its checksum."""
    documents = read_documents(spark, data_dir)
    pieces = packing.pack_documents(
        documents, tokenizer_file or default_tokenizer_path(), capacity
    )
    return piece_manifest(pieces).drop("ids")


def piece_manifest(pieces: DataFrame) -> DataFrame:
    """Add a checksum of each piece's token ids to the output of ``packing.pack_documents``."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _format_spans(spans: Column, name: str) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span[name], span.start, span.end)
    )
    return F.array_join(formatted, ",")
