"""Pack tokenised documents into training sequences with little padding.

Long documents are chunked, and each full-length chunk becomes its own sequence. The remaining
pieces are pooled and partitioned into near-equal sequences by Karmarkar-Karp differencing. Shorter
documents are split only if padding would otherwise be 1% or more.
Each task packs its own partition, so every text is tokenised once and no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyloom.llm.corpus import doc_id, iter_text_batches, utf8_text
from tallyloom.llm.differencing import pack_windows
from tallyloom.llm.tokens import TOKEN_ID_DTYPE, Encoder

_PIECE_INT_COLUMNS = (
    "sequence_id",
    "offset",
    "doc_id",
    "start",
    "length",
    "doc_tokens",
)
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _PIECE_INT_COLUMNS), ("ids", pa.binary())]
)
_BATCH_BYTES = 6 << 20
_PIECES_PER_BATCH = 1024
_FILLERS_PER_SEQUENCE = 32
_MAX_PADDING_RATIO = 0.01
_SEQUENCES_PER_PARTITION = 1 << 33


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes

    def cut(self, length: int) -> Iterator[_Piece]:
        for offset in range(0, self.length, length):
            ids = self.ids[
                offset
                * TOKEN_ID_DTYPE.itemsize : (offset + length)
                * TOKEN_ID_DTYPE.itemsize
            ]
            yield self._replace(
                start=self.start + offset,
                length=len(ids) // TOKEN_ID_DTYPE.itemsize,
                ids=ids,
            )

    def split(self, length: int) -> tuple[_Piece, _Piece]:
        head = self.ids[: length * TOKEN_ID_DTYPE.itemsize]
        tail = self.ids[length * TOKEN_ID_DTYPE.itemsize :]
        return (
            self._replace(length=length, ids=head),
            self._replace(
                start=self.start + length, length=self.length - length, ids=tail
            ),
        )


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = 1024,
    eos_id: int = 0,
    pool_size: int = 4096,
    filler_share: float = 0.06,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    Each document is encoded as the token ids of its full text followed by ``eos_id``, so a null or
    empty text yields only that id. A piece holds ``length`` of its document's ``doc_tokens`` ids,
    beginning at ``start`` and stored in ``ids`` as little-endian 32-bit integers. It is placed at
    ``offset`` in sequence ``sequence_id``, with no gaps between pieces. Sequence ids are unique but
    not consecutive.

    Differencing balances sequences to within roughly the length of the shortest pieces, so the
    tails of some long documents, up to ``filler_share`` of a pool's tokens, are split into short
    fillers. If padding is still 1% or more, e.g. for duplicates of one text, some sequences are
    split to fill the others, including whole documents if necessary. This keeps padding below 1%,
    excluding each task's last sequence, provided ``pool_size`` is at least ``capacity``. Setting
    ``filler_share`` to 0 disables both kinds of split, and padding then ranges from a few percent
    to nearly half.

    All rows are packed, including duplicates and rows with a null id. Other columns are ignored.
    Each task buffers at most ``pool_size`` pieces; larger pools reduce padding slightly.
    ``tokenizer_file`` is read on the driver and broadcast to the executors.
    """
    if capacity < 1 or pool_size < 1:
        raise ValueError("capacity and pool_size must be positive")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = Encoder(tokenizer_bc.value["definition"])
        pieces = _tokenize_into_pieces(
            batches, tokenizer_bc.value["encoder"], capacity, eos_id
        )
        first_id = TaskContext.get().partitionId() * _SEQUENCES_PER_PARTITION
        rows = _assign_offsets(
            _pack_sequences(pieces, capacity, pool_size, filler_share), first_id
        )
        while batch_rows := list(islice(rows, _PIECES_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*batch_rows))), _PIECE_SCHEMA)

    # Sort within partitions so that a retried task produces the same sequences.
    texts = documents.select(doc_id(), utf8_text()).sortWithinPartitions(
        "doc_id", "text"
    )
    return texts.mapInArrow(pack_partition, from_arrow_schema(_PIECE_SCHEMA))


def _tokenize_into_pieces(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, capacity: int, eos_id: int
) -> Iterator[_Piece]:
    eos_bytes = np.array([eos_id], TOKEN_ID_DTYPE).tobytes()
    for batch, texts in iter_text_batches(batches, _BATCH_BYTES):
        encoded = encoder.encode([text.decode(errors="replace") for text in texts])
        for document_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
            num_tokens = len(ids) // TOKEN_ID_DTYPE.itemsize + 1
            yield from _Piece(
                document_id, 0, num_tokens, num_tokens, ids + eos_bytes
            ).cut(capacity)


def _pack_sequences(
    pieces: Iterable[_Piece], capacity: int, pool_size: int, filler_share: float
) -> Iterator[list[_Piece]]:
    pool = []
    for piece in pieces:
        if piece.length == capacity:
            yield [piece]
            continue
        pool.append(piece)
        if len(pool) == pool_size:
            sequences = _partition_pool(pool, capacity, filler_share)
            pool = []
            if filler_share and _is_underfilled(sequences, capacity):
                sequences, pool = _fill_sequences(sequences, capacity)
            if len(pool) >= pool_size:
                sequences, pool = [*sequences, pool], []
            yield from sequences
    sequences = _partition_pool(pool, capacity, filler_share)
    remaining = []
    # The last pool cannot carry pieces over, so splitting only helps if it saves a whole sequence.
    if filler_share and _is_underfilled(sequences, capacity, min_padding=capacity):
        sequences, remaining = _fill_sequences(sequences, capacity)
    yield from filter(None, [*sequences, remaining])


def _partition_pool(
    pool: list[_Piece], capacity: int, filler_share: float
) -> list[list[_Piece]]:
    pieces, filler_budget = [], filler_share * _count_tokens(pool)
    for piece in sorted(pool, key=lambda piece: piece.length):
        if piece.start and piece.length <= filler_budget:
            pieces += piece.cut(max(capacity // _FILLERS_PER_SEQUENCE, 1))
            filler_budget -= piece.length
        else:
            pieces.append(piece)
    windows = pack_windows([piece.length for piece in pieces], capacity)
    return [[pieces[index] for index in indices] for indices in windows]


def _count_tokens(pieces: Iterable[_Piece]) -> int:
    return sum(piece.length for piece in pieces)


def _is_underfilled(
    sequences: list[list[_Piece]], capacity: int, min_padding: int = 1
) -> bool:
    total_capacity = capacity * len(sequences)
    return total_capacity - sum(map(_count_tokens, sequences)) >= max(
        _MAX_PADDING_RATIO * total_capacity, min_padding
    )


def _fill_sequences(
    sequences: list[list[_Piece]], capacity: int
) -> tuple[list[list[_Piece]], list[_Piece]]:
    """Fill as many sequences to capacity as possible and return them with the remaining pieces.

    Pieces are redistributed from the sequences with the fewest tokens in unsplit documents. Fillers
    are split to fit each gap exactly, so a sequence needs at most one split and no rebalancing.
    """

    def get_keep_priority(pieces: list[_Piece]) -> tuple[int, int]:
        unsplit = (piece for piece in pieces if piece.length == piece.doc_tokens)
        return _count_tokens(unsplit), _count_tokens(pieces)

    num_full = sum(map(_count_tokens, sequences)) // capacity
    ranked = sorted(map(list, sequences), key=get_keep_priority, reverse=True)
    full = ranked[:num_full]
    remaining = [piece for pieces in ranked[num_full:] for piece in pieces]
    for pieces in full:
        gap = capacity - _count_tokens(pieces)
        while gap:
            filler = remaining.pop()
            if filler.length > gap:
                filler, tail = filler.split(gap)
                remaining.append(tail)
            pieces.append(filler)
            gap -= filler.length
    return full, remaining


def _assign_offsets(
    sequences: Iterable[list[_Piece]], first_id: int
) -> Iterator[tuple]:
    for sequence_id, pieces in enumerate(sequences, first_id):
        offset = 0
        for piece in pieces:
            yield sequence_id, offset, *piece
            offset += piece.length


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Aggregate the output of ``pack_documents`` into one row per sequence.

    The columns are ``sequence_id``, ``n_tokens``, ``offsets`` and ``ids``. ``offsets`` holds the
    start of each piece, for building an attention mask. ``ids`` is padded to ``capacity`` with
    ``pad_id``, unless ``n_tokens`` is a power of two and the sequence can be batched as is.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    padded_ids = F.rpad(
        ids,
        padded_length.cast("int") * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array([pad_id], TOKEN_ID_DTYPE).tobytes()),
    )
    offsets = F.col("pieces.offset").alias("offsets")
    return sequences.select("sequence_id", "n_tokens", offsets, padded_ids.alias("ids"))
