"""Top-k search, checked against brute-force BM25 scoring."""

import math
import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from tallyloom.llm import queries, search, wand
from tallyloom.llm.corpus import read_documents
from tallyloom.sources.scratch import checkpoint_to_shared_dir
from tests.llm.corpora import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import get_sample_dir


def count_terms(text):
    return Counter(re.findall(r"[^\W_]+", (text or "").replace("İ", "I").lower()))


def reference_bm25_top_k(rows, query_rows, k, k1=1.2, b=0.75):
    bags = [(doc_id, count_terms(text)) for doc_id, text in rows if doc_id is not None]
    doc_freqs = Counter(term for _, bag in bags for term in bag)
    idf = {
        term: math.log(1 + (len(bags) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    avg_doc_length = sum(bag.total() for _, bag in bags) / len(bags)

    def score(query, bag):
        length_norm = k1 * (1 - b + b * bag.total() / avg_doc_length)
        shared_terms = query.keys() & bag.keys()
        return math.fsum(
            query[t] * idf[t] * bag[t] * (k1 + 1) / (bag[t] + length_norm)
            for t in shared_terms
        )

    for query_id, query in (
        (query_id, count_terms(text)) for query_id, text in query_rows
    ):
        ranked = sorted((-score(query, bag), doc_id) for doc_id, bag in bags)[:k]
        if hits := [
            (doc_id, pytest.approx(-neg_score, rel=1e-5))
            for neg_score, doc_id in ranked
            if neg_score
        ]:
            yield query_id, hits


def collect_hits(hits_df):
    hits = defaultdict(list)
    for row in sorted(hits_df.collect(), key=lambda row: row.rank):
        hits[row.query_id].append((row.doc_id, row.score))
        assert row.rank == len(hits[row.query_id])
    return hits


def make_queries_df(spark, rows):
    return make_documents_df(spark, rows).withColumnRenamed("doc_id", "query_id")


def make_multilingual_corpus(num_docs):
    rng = Random(0)
    languages = rng.choices(list(SYLLABLES), k=num_docs)
    return list(
        enumerate(
            generate_text(rng, rng.randint(5, 120), language) for language in languages
        )
    )


@pytest.mark.parametrize(("shard_size", "k"), [(10**6, 10), (900, 3), (900, 500)])
def test_top_k_is_exact_for_any_shard_size(spark, shard_size, k):
    rows = make_multilingual_corpus(300)
    rows += [(1000 - n, rows[20][1]) for n in range(40)]
    query_rows = [*rows[:300:20], (-1, "KA, ka; zu"), (-2, "unheard")]
    index_df = checkpoint_to_shared_dir(
        search.build_index(make_documents_df(spark, rows, 3), shard_size)
    )
    assert (index_df.count() > 10) == (shard_size == 900)
    hits_df = search.search(index_df, make_queries_df(spark, query_rows), k)
    assert collect_hits(hits_df) == dict(reference_bm25_top_k(rows, query_rows, k))


def test_block_max_and_seeded_thresholds_prune_most_documents_without_changing_results():
    bags = [wand.bag_of(text.encode()) for _, text in make_multilingual_corpus(3000)]
    shard = wand.build_inverted_index(list(enumerate(bags)))
    terms, counts = map(np.concatenate, zip(*bags[:60]))
    idfs = np.log(3000 / shard.list_sizes[shard.terms.searchsorted(terms)])
    sizes = np.array([len(bag.terms) for bag in bags[:60]])

    def search_top_five(k, thresholds):
        searcher = wand.Searcher(shard, shard.lengths.mean(), 1.2, 0.75, block=4)
        results = list(
            searcher.search(wand.QueryBlock(sizes, terms, counts, idfs, thresholds), k)
        )
        return [list(zip(ids, scores))[:5] for ids, scores in results], searcher.scored

    exhaustive_hits, num_scored_exhaustive = search_top_five(3000, [0] * 60)
    pruned_hits, num_scored_pruned = search_top_five(5, [0] * 60)
    seeded_hits, num_scored_seeded = search_top_five(
        5, [hits[-1][1] for hits in exhaustive_hits]
    )
    assert exhaustive_hits == pruned_hits == seeded_hits
    assert num_scored_seeded < num_scored_pruned < 0.3 * num_scored_exhaustive


def test_appended_indexes_are_searched_as_one_corpus(spark, tmp_path):
    rows = make_multilingual_corpus(80)
    for batch in (rows[:15], rows[15:]):
        search.build_index(make_documents_df(spark, batch)).write.mode(
            "append"
        ).parquet(str(tmp_path))
    index_df = spark.read.parquet(str(tmp_path))
    hits_df = search.search(
        index_df, make_queries_df(spark, rows[:5]), 4, 2.0, 0.3, block=16
    )
    assert collect_hits(hits_df) == dict(
        reference_bm25_top_k(rows, rows[:5], 4, 2.0, 0.3)
    )


def test_edge_case_documents_and_queries_match_brute_force(spark):
    index_df = checkpoint_to_shared_dir(
        search.build_index(make_edge_case_documents_df(spark))
    )
    min_text_by_id = {
        n: min(text or "" for m, text in make_edge_case_rows() if m == n)
        for n, _ in make_edge_case_rows()
    }
    hits_df = search.search(
        index_df,
        make_edge_case_documents_df(spark).withColumnRenamed("doc_id", "query_id"),
        4,
    )
    assert collect_hits(hits_df) == dict(
        reference_bm25_top_k(make_edge_case_rows(), min_text_by_id.items(), 4)
    )


@pytest.mark.parametrize(
    ("rows", "asked"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None), (2, "")], [(1, "a")])],
)
def test_empty_corpus_or_queries_return_no_hits(spark, rows, asked):
    index_df = search.build_index(make_documents_df(spark, rows))
    assert search.search(index_df, make_queries_df(spark, asked)).collect() == []


def test_similar_documents_match_brute_force_on_sample_data(spark):
    rows = (
        read_documents(spark, get_sample_dir("sf0.01"))
        .select("doc_id", "text")
        .collect()
    )
    expected = dict(
        reference_bm25_top_k(rows, [row for row in rows if row.doc_id % 20 == 0], 10)
    )
    assert (
        collect_hits(queries.similar_documents(spark, get_sample_dir("sf0.01")))
        == expected
    )
