"""Sequence packing: the largest differencing method, the tokeniser cache, and lossless round trips."""

import os
import zlib
from collections import defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyloom.llm import differencing, packing, queries
from tallyloom.llm.corpus import read_documents
from tallyloom.llm.tokens import TOKEN_ID_DTYPE, Encoder
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows, get_physical_plan, get_sample_dir


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(queries.default_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def get_validated_sequence_lengths(pieces, capacity):
    """Return each sequence's length, asserting that it has no gaps and fits within ``capacity``."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def reference_differencing(lengths, num_windows):
    partitions = [[length] + [0] * (num_windows - 1) for length in lengths]
    while len(partitions) > 1:
        partitions.sort(key=lambda loads: max(loads) - min(loads))
        first, second = sorted(partitions.pop()), sorted(partitions.pop(), reverse=True)
        partitions.append([a + b for a, b in zip(first, second)])
    return sorted(load for load in partitions[0] if load)


def test_differencing_matches_reference_and_worked_example():
    assert [load for load, _ in differencing.partition([8, 7, 6, 5, 4], 2)] == [14, 16]
    rng = Random(0)
    for _ in range(200):
        lengths = rng.sample(range(1, 10**9), rng.randint(1, 30))
        num_windows = rng.randint(2, 9)
        windows = differencing.partition(lengths, num_windows)
        assert [load for load, _ in windows] == reference_differencing(
            lengths, num_windows
        )
        assert all(
            load == sum(lengths[item] for item in items) for load, items in windows
        )
        assert sorted(item for _, items in windows for item in items) == list(
            range(len(lengths))
        )


def test_window_count_increases_until_all_windows_fit_capacity():
    assert len(differencing.pack_windows([8, 7, 6, 5, 4], 16)) == 2
    assert len(differencing.pack_windows([8, 7, 6, 5, 4], 15)) == 3
    assert len(differencing.pack_windows([4] * 50, 11)) == 25
    assert differencing.pack_windows([], 15) == []


@pytest.mark.parametrize("name", [queries.TOKENIZER_NAME, "word_bpe_49k.json"])
def test_cached_encoder_matches_plain_tokenizer(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    parts = [*"   \n\t\x1c\x85\xa0 \u3000", "'s", "'", "word"]
    parts += ["é", "日本", "🙂", "12", "…", "!", "\x00", "a" * 40]
    rng = Random(1)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = Encoder(tokenizer_json, max_bytes=2000)
    for _ in range(100):
        texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(40)]
        texts += ["", " ", "a \n <|endoftext|>  b"]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() for ids in encoder.encode(texts)
        ] == expected
    assert encoder.encode([""]) == [b""] and encoder.encode([]) == []


def test_every_token_of_edge_case_rows_is_packed_exactly_once(spark, ids_of):
    docs_df = make_edge_case_documents_df(spark)
    pieces = packing.pack_documents(
        docs_df, queries.default_tokenizer_path(), capacity=64, pool_size=4
    ).collect()
    get_validated_sequence_lengths(pieces, 64)
    packed = [
        (piece.doc_id, piece.doc_tokens, piece.start + pos, token)
        for piece in pieces
        for pos, token in enumerate(np.frombuffer(piece.ids, TOKEN_ID_DTYPE).tolist())
    ]
    encoded = [(doc_id, ids_of(text)) for doc_id, text in make_edge_case_rows()]
    expected = [
        (doc_id, len(ids), pos, token)
        for doc_id, ids in encoded
        for pos, token in enumerate(ids)
    ]
    assert sorted(packed, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize(
    "tokens, copies", [(531, 1100), (350, 300), (1000, 300), (3, 9000)]
)
def test_duplicate_texts_pack_with_under_one_percent_padding(
    spark, ids_of, tokens, copies
):
    text = " ".join(["a"] * (tokens - 1))
    docs_df = make_documents_df(spark, [(n, text) for n in range(copies)])
    ids = ids_of(text)
    assert len(ids) == tokens
    pieces = packing.pack_documents(
        docs_df, queries.default_tokenizer_path(), pool_size=1050
    ).collect()
    lengths = get_validated_sequence_lengths(pieces, 1024)
    assert sum(lengths) > 0.99 * 1024 * (len(lengths) - 1)
    assert len(pieces) <= copies + 2 * len(lengths)
    reassembled = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            len(reassembled[piece.doc_id]),
            tokens,
        )
        assert len(piece.ids) == piece.length * TOKEN_ID_DTYPE.itemsize
        reassembled[piece.doc_id] += np.frombuffer(piece.ids, TOKEN_ID_DTYPE).tolist()
    assert reassembled == dict.fromkeys(range(copies), ids)


def test_short_documents_are_not_split_when_filler_share_is_zero(spark):
    docs_df = make_documents_df(spark, [(n, " ".join(["a"] * 530)) for n in range(20)])
    pieces = packing.pack_documents(
        docs_df, queries.default_tokenizer_path(), pool_size=8, filler_share=0
    ).collect()
    assert [piece.length for piece in pieces] == [531] * 20


def test_packing_is_independent_of_row_order_within_partition(spark):
    rows = [(n, generate_text(Random(n), n)) for n in range(80)]
    forward_df, reversed_df = (
        packing.pack_documents(
            make_documents_df(spark, ordered_rows),
            queries.default_tokenizer_path(),
            capacity=128,
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert_rows(forward_df, reversed_df.collect())
    assert "Exchange" not in get_physical_plan(forward_df)


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    pieces = [(1, 3, [4]), (1, 0, [1, 2, 3]), (2, 0, [5, 6, 7])]
    rows = [
        (n, offset, len(ids), np.array(ids, TOKEN_ID_DTYPE).tobytes())
        for n, offset, ids in pieces
    ]
    pieces_df = spark.createDataFrame(
        rows, "sequence_id long, offset long, length long, ids binary"
    )
    first, second = sorted(
        packing.assemble_sequences(pieces_df, capacity=6, pad_id=9).collect()
    )
    assert (first.offsets, np.frombuffer(first.ids, TOKEN_ID_DTYPE).tolist()) == (
        [0, 3],
        [1, 2, 3, 4],
    )
    assert (second.n_tokens, np.frombuffer(second.ids, TOKEN_ID_DTYPE).tolist()) == (
        3,
        [5, 6, 7, 9, 9, 9],
    )


def test_empty_input_returns_no_sequences(spark):
    assert (
        packing.pack_documents(
            make_documents_df(spark, []), queries.default_tokenizer_path()
        ).collect()
        == []
    )


def test_sample_data_packs_losslessly_with_under_one_percent_padding(spark, ids_of):
    pieces = queries.packed_pieces(spark, get_sample_dir("sf0.01")).collect()
    lengths = get_validated_sequence_lengths(pieces, 1024)
    assert sum(lengths) > 0.99 * 1024 * len(lengths)
    rows = read_documents(spark, get_sample_dir("sf0.01")).collect()
    ids = {row.doc_id: np.array(ids_of(row.text), TOKEN_ID_DTYPE) for row in rows}
    packed_counts = defaultdict(int)
    for doc_id, start, length, checksum, num_tokens, *_ in sorted(pieces):
        assert (start, num_tokens) == (packed_counts[doc_id], len(ids[doc_id]))
        assert checksum == zlib.crc32(ids[doc_id][start : start + length])
        assert num_tokens > 1024 or length == num_tokens
        packed_counts[doc_id] += length
    assert packed_counts == {doc_id: len(tokens) for doc_id, tokens in ids.items()}
