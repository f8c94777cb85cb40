"""Tests that packing emits each token exactly once, limits padding and balances sequence costs."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from statistics import pstdev

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    encode_text,
)
from touchline.llm import queries
from touchline.llm.packing import (
    PackingConfig,
    Piece,
    balance_sequences,
    pack_sequences,
)
from touchline.llm.tables import get_corpus_tokenization


def brute_force_balance(lengths: list[int], config: PackingConfig) -> list[list[Piece]]:
    """Apply the greedy rule of `balance_sequences` by scanning every sequence for each piece."""
    sequences = [[] for _ in range(-(-sum(lengths) // config.capacity))]
    pending = [Piece(i, 0, length) for i, length in enumerate(lengths)]

    def remaining_capacity(sequence):
        return config.capacity - sum(piece.length for piece in sequence)

    while pending:
        pending.sort(key=lambda piece: (-piece.length, piece.document, piece.start))
        document, start, length = pending.pop(0)
        if candidates := [
            sequence for sequence in sequences if remaining_capacity(sequence) >= length
        ]:
            target = min(
                candidates,
                key=lambda pieces: sum(config.cost(p.length) for p in pieces),
            )
        else:
            target = max(sequences, key=remaining_capacity)
            pending.append(
                Piece(
                    document,
                    start + remaining_capacity(target),
                    length - remaining_capacity(target),
                )
            )
        target.append(Piece(document, start, min(length, remaining_capacity(target))))
    return sequences


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 40), max_size=30))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(lengths):
    config = PackingConfig(capacity=16, parity_length=8)
    assert balance_sequences(lengths, config) == brute_force_balance(lengths, config)


def test_balancing_has_lower_cost_variance_than_concatenation():
    rng, config = random.Random(1), PackingConfig()
    lengths = [min(int(rng.lognormvariate(5, 1)) + 1, 1000) for _ in range(3000)]
    balanced_costs = [
        sum(config.cost(p.length) for p in pieces)
        for pieces in balance_sequences(lengths, config)
    ]
    token_doc_ids = np.repeat(np.arange(len(lengths)), lengths)
    chunks = token_doc_ids[: len(token_doc_ids) // 2048 * 2048].reshape(-1, 2048)
    baseline_costs = [
        sum(map(config.cost, Counter(chunk.tolist()).values())) for chunk in chunks
    ]
    assert pstdev(balanced_costs) < 0.75 * pstdev(baseline_costs)
    assert max(balanced_costs) < max(baseline_costs)


def test_packs_edge_case_rows_losslessly_regardless_of_partitioning(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *[(50, generate_text(40, 1))] * 3,
        (50, "other"),
    ]
    config = PackingConfig(capacity=500, pool_tokens=2000, pad_id=9)
    baseline, repartitioned = (
        pack_sequences(docs, get_corpus_tokenization(1), config).collect()
        for docs in (
            documents(spark, rows),
            documents(spark, rows[::-1]).repartition(3),
        )
    )
    assert baseline == repartitioned
    assert len({sequence.sequence_id for sequence in baseline}) == len(baseline)

    packed_tokens = Counter()
    for sequence in baseline:
        ids, offset = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            piece_tokens = enumerate(ids[offset : offset + piece.length], piece.start)
            packed_tokens.update(
                (piece.doc_id, piece.doc_tokens, *token) for token in piece_tokens
            )
            offset += piece.length
        assert offset == sequence.n_tokens and set(ids[offset:]) <= {9}
    encoded = [(doc_id, encode_text(text, 1)) for doc_id, text in rows]
    expected_tokens = (
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )
    assert packed_tokens == Counter(expected_tokens)


def test_sequence_ids_stay_unique_when_partitions_share_a_task(spark, monkeypatch):
    monkeypatch.setattr("touchline.llm.packing.PARTITION_DOCUMENTS", 3)
    sequences = pack_sequences(
        documents(spark, ["text"] * 12), get_corpus_tokenization(1)
    )
    sequence_ids = [row.sequence_id for row in sequences.coalesce(1).collect()]
    assert len(set(sequence_ids)) == len(sequence_ids) > 1


@pytest.mark.parametrize(
    ("texts", "stored"), [([], []), (["a b c"], [4]), (["a b"], [2048])]
)
def test_pads_sequence_unless_length_is_power_of_two(spark, texts, stored):
    sequences = pack_sequences(
        documents(spark, texts), get_corpus_tokenization(1)
    ).collect()
    assert [len(sequence.ids) // 4 for sequence in sequences] == stored


def test_packs_corpus_into_minimum_number_of_sequences(spark, small_corpus):
    ids_by_doc = {
        row["doc_id"]: encode_text(row["text"], 1)
        for row in read_rows(small_corpus, "documents")
    }
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for piece in sorted(
        queries.packed_sequence_pieces(spark, str(small_corpus)).collect()
    ):
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        token_ids = ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(np.array(token_ids, "<u4").tobytes())
        doc_offsets[piece.doc_id] += piece.length
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert (
        max(sequence_lengths.values())
        == 2048
        > 2048 * len(sequence_lengths) - sequence_lengths.total()
    )
