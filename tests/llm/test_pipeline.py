"""The corpus pipeline: stage outputs, resuming interrupted runs, edge cases and the CLI."""

import runpy
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tallyloom.llm import queries
from tallyloom.llm.corpus import read_documents, read_labels
from tallyloom.llm.tokens import TOKEN_ID_DTYPE
from tests.llm.corpora import make_documents_df, make_edge_case_documents_df
from tests.support import get_sample_dir, get_parquet_mtimes


def read_stage_outputs(spark, output_dir):
    stages = enumerate(corpus_pipeline.STAGES, 1)
    return [
        spark.read.parquet(str(output_dir / f"{number}_{name}"))
        for number, (name, _) in stages
    ]


def test_interrupted_run_resumes_and_applies_every_stage(spark, tmp_path, stop_at):
    data_dir = get_sample_dir("sf0.01")
    stop_at("3_secret_scan")
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, data_dir, str(tmp_path))
    mtimes_before_resume = get_parquet_mtimes(tmp_path)
    pieces = corpus_pipeline.run(spark, data_dir, str(tmp_path)).collect()
    assert (
        mtimes_before_resume
        and mtimes_before_resume.items() < get_parquet_mtimes(tmp_path).items()
    )

    stage_dfs = [
        read_documents(spark, data_dir),
        *read_stage_outputs(spark, tmp_path)[:-1],
    ]
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs)
    raw, filtered, deduped, masked, mixed = (
        {row.doc_id: row for row in df.collect()} for df in stage_dfs
    )
    labels = read_labels(spark, data_dir).collect()
    assert np.mean([(row.doc_id in filtered) == row.quality for row in labels]) > 0.98
    assert set(filtered.values()) < set(raw.values())
    assert len({row.text for row in deduped.values()}) == len(deduped) < len(filtered)
    assert len(deduped) > 0.98 * len({row.text for row in filtered.values()})
    changed_ids = {doc_id for doc_id in deduped if masked[doc_id] != deduped[doc_id]}
    assert (
        changed_ids
        == {doc_id for doc_id, row in deduped.items() if 'token = "' in row.text}
        != set()
    )
    assert all(row.n_chars == len(row.text) for row in masked.values())
    assert set(mixed.values()) < set(masked.values())
    english_words = sum(
        len(row.text.split()) for row in mixed.values() if row.lang == "en"
    )
    total_words = sum(len(row.text.split()) for row in mixed.values())
    assert english_words / total_words == pytest.approx(
        queries.LANGUAGE_WEIGHTS["en"], abs=0.05
    )

    tokenizer = Tokenizer.from_file(queries.default_tokenizer_path())
    ids = dict.fromkeys(mixed, b"")
    for piece in sorted(pieces):
        ids[piece.doc_id] += piece.ids
    for doc_id, row in mixed.items():
        assert (
            tokenizer.decode(np.frombuffer(ids[doc_id], TOKEN_ID_DTYPE)[:-1].tolist())
            == row.text
        )


@pytest.mark.parametrize("is_empty", [False, True], ids=["odd", "empty"])
def test_pipeline_handles_unlabelled_edge_case_and_empty_corpora(
    spark, tmp_path, is_empty
):
    docs_df = (
        make_documents_df(spark, []) if is_empty else make_edge_case_documents_df(spark)
    )
    null_column_types = {"lang": "string", "source": "string", "n_chars": "long"}
    docs_df = docs_df.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in null_column_types.items()}
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = docs_df.selectExpr("doc_id", "int(NULL) AS quality")
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    pieces_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    expected_ids = set() if is_empty else {1, 4, 5, 7, 9, None, -8, 2**63 - 1}
    assert {piece.doc_id for piece in pieces_df.collect()} == expected_ids
    assert all(
        df.dtypes == docs_df.dtypes
        for df in read_stage_outputs(spark, tmp_path / "out")[:-1]
    )


def test_cli_writes_corpus_query_output(spark, tmp_path, monkeypatch):
    path_args = [
        "--input",
        get_sample_dir("sf0.001"),
        "--output",
        str(tmp_path / "out"),
    ]
    monkeypatch.setattr(sys, "argv", ["llm", "document_fingerprints", *path_args])
    runpy.run_module("tallyloom.llm", run_name="__main__")
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert output_df.count() == read_documents(spark, get_sample_dir("sf0.001")).count()
