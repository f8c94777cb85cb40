"""Cost-balanced packing of documents into training sequences.

With attention masked between documents, a sequence costs the sum of `n + n**2 / parity_length` over
its pieces of n tokens. Sequences with the same token count can therefore vary widely in cost, and
a training step waits for the most expensive one. To balance the cost, pieces are assigned longest
first, each to the lowest-cost sequence with enough remaining capacity.

Documents are hash-partitioned by row, which mixes the sources and makes the result independent of
the input partitioning. Each task packs one bounded pool of documents at a time.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline, spark_partition_id

from touchline.functions import named
from touchline.llm.frames import Columns, quoted_col, map_blocks, clean_text_col
from touchline.llm.lots import with_salt
from touchline.llm.tokens import TOKEN_BLOCK_BYTES, TokenizerConfig

PARTITION_DOCUMENTS = 8192
SEQUENCES_PER_BATCH = 256

SEQUENCE_DDL = (
    "sequence_id long, n_tokens long, cost double, ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)

Document = tuple[int | None, np.ndarray]


class Piece(NamedTuple):
    """A slice of `length` tokens at offset `start` of the document at pool index `document`."""

    document: int
    start: int
    length: int


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings.

    capacity: maximum number of tokens per sequence.
    parity_length: length at which attention costs as much as all the linear layers.
    pool_tokens: number of tokens balanced together. Padding per pool is less than one sequence.
    pad_id: token id used to pad a sequence to capacity, unless its length is a power of two.
    """

    capacity: int = 2048
    parity_length: int = 12_288
    pool_tokens: int = 4 * 1024**2
    pad_id: int = 0

    def __post_init__(self) -> None:
        if min(self.capacity, self.parity_length, self.pool_tokens) < 1:
            raise ValueError("capacity, parity_length and pool_tokens must be positive")

    def cost(self, length: int) -> float:
        """Return a piece's linear plus quadratic cost, in units of one token's linear cost."""
        return length + length * length / self.parity_length

    def padded_length(self, length: int) -> int:
        """Return the stored length of a sequence of `length` tokens, including padding."""
        return length if length.bit_count() == 1 else self.capacity


def pack_sequences(
    docs: DataFrame,
    tokenization: TokenizerConfig,
    packing: PackingConfig = PackingConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize and pack all documents without truncation, returning one row per sequence.

    `ids` holds the padded tokens as little-endian unsigned 32-bit integers, `n_tokens` is the count
    excluding padding, and `pieces` maps the tokens to their source documents. `sequence_id` is
    unique but not consecutive.

    A null or empty text produces only the end token, and a long text spans multiple sequences.
    Rows with null or duplicate ids are packed normally, and ties are broken by id and text. Other
    columns are ignored, and empty input produces no sequences.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is None:
            return
        sequence_ids = count(first_batch["part"][0].as_py() << 32)
        for pool in _iter_document_pools(
            tokenization.documents(chain([first_batch], batches)), packing.pool_tokens
        ):
            plan = balance_sequences([len(ids) for _, ids in pool], packing)
            for start in range(0, len(plan), SEQUENCES_PER_BATCH):
                chunk = plan[start : start + SEQUENCES_PER_BATCH]
                rows = [
                    (next(sequence_ids), *_assemble_sequence(pieces, pool, packing))
                    for pieces in chunk
                ]
                yield list(zip(*rows, strict=True))

    texts = docs.select(
        quoted_col(doc_id).cast("long").alias("doc_id"),
        clean_text_col(text).alias("text"),
    )
    n_partitions = max(math.ceil(texts.count() / PARTITION_DOCUMENTS), 1)
    partitioned = with_salt(texts).repartition(n_partitions, "doc_id", "text", "lot")
    sorted_docs = partitioned.sortWithinPartitions("doc_id", "text")
    with_partition_id = sorted_docs.withColumn("part", spark_partition_id())
    return map_blocks(
        with_partition_id, pack_partition, SEQUENCE_DDL, TOKEN_BLOCK_BYTES
    )


def explode_packed_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with its token `ids` and their CRC-32."""
    piece_ids = expr("substring(ids, int(4 * offset + 1), int(4 * length))")
    pieces = sequences.select("sequence_id", "ids", inline("pieces")).withColumn(
        "ids", piece_ids
    )
    return pieces.select(
        *("doc_id", "start", "length"),
        *named(ids_crc32="crc32(ids)"),
        *("doc_tokens", "sequence_id", "offset", "ids"),
    )


def balance_sequences(
    lengths: Sequence[int], packing: PackingConfig
) -> list[list[Piece]]:
    """Distribute documents of the given lengths across the minimum number of sequences.

    Documents are assigned longest first to the lowest-cost sequence with enough space. A document
    that fits in no sequence is split: its prefix fills the sequence with the most free space, and
    the remainder is requeued.
    """
    sequences: list[list[Piece]] = [
        [] for _ in range(-(-sum(lengths) // packing.capacity))
    ]
    free_space = [packing.capacity] * len(sequences)
    costs = [0.0] * len(sequences)
    pending = sorted(
        (-length, doc_index, 0) for doc_index, length in enumerate(lengths) if length
    )
    # Piece lengths never increase, so a sequence stays eligible until it is assigned a piece.
    space_heap = [(-packing.capacity, seq_index) for seq_index in range(len(sequences))]
    cost_heap: list[tuple[float, int]] = []
    while pending:
        neg_length, doc_index, start = heapq.heappop(pending)
        length = -neg_length
        while space_heap and free_space[space_heap[0][1]] >= length:
            _, seq_index = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (costs[seq_index], seq_index))
        _, seq_index = heapq.heappop(cost_heap or space_heap)
        n_packed = min(length, free_space[seq_index])
        sequences[seq_index].append(Piece(doc_index, start, n_packed))
        free_space[seq_index] -= n_packed
        costs[seq_index] += packing.cost(n_packed)
        if free_space[seq_index]:
            heapq.heappush(space_heap, (-free_space[seq_index], seq_index))
        if n_packed < length:
            heapq.heappush(pending, (n_packed - length, doc_index, start + n_packed))
    return sequences


def _iter_document_pools(
    documents: Iterable[Document], pool_tokens: int
) -> Iterator[list[Document]]:
    pool, n_tokens = [], 0
    for document in documents:
        pool.append(document)
        n_tokens += len(document[1])
        if n_tokens >= pool_tokens or len(pool) >= 2 * PARTITION_DOCUMENTS:
            yield pool
            pool, n_tokens = [], 0
    if pool:
        yield pool


def _assemble_sequence(
    pieces: list[Piece], pool: list[Document], packing: PackingConfig
) -> tuple:
    """Build the `n_tokens`, `cost`, `ids` and `pieces` values for one sequence."""
    *offsets, n_tokens = accumulate((piece.length for piece in pieces), initial=0)
    tokens = np.full(packing.padded_length(n_tokens), packing.pad_id, "<u4")
    piece_records = []
    for (doc_index, start, length), offset in zip(pieces, offsets, strict=True):
        doc_id, ids = pool[doc_index]
        tokens[offset : offset + length] = ids[start : start + length]
        piece_records.append((doc_id, start, length, len(ids), offset))
    return (
        n_tokens,
        sum(packing.cost(piece.length) for piece in pieces),
        tokens.tobytes(),
        piece_records,
    )
