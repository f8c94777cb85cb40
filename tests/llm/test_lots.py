"""Tests that salting spreads skewed IDs and duplicate rows across tasks without losing rows."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from tests.llm.support import documents, generate_text, encode_text
from tests.support import to_sorted_tuples
from touchline.llm import lots, packing
from touchline.llm.tables import get_corpus_tokenization
from touchline.llm.token_files import read_token_files, write_token_files

NULL_ID_ROWS = [(None, generate_text(6, n)) for n in range(200)]
DUPLICATE_ROWS = [(7, generate_text(6, 900))] * 203
SKEWED_ROWS = [
    *NULL_ID_ROWS,
    *DUPLICATE_ROWS,
    (7, "other"),
    (3, "before"),
    (9, "after"),
    (9, "after"),
]


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch, configure):
    monkeypatch.setattr(lots, "LOT_ROWS", 5)
    monkeypatch.setattr(packing, "PARTITION_DOCUMENTS", 25)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_salting_is_deterministic_preserves_rows_and_caps_bucket_size(spark):
    baseline, repartitioned = (
        to_sorted_tuples(lots.with_salt(docs.select("doc_id", "text")))
        for docs in (
            documents(spark, SKEWED_ROWS),
            documents(spark, SKEWED_ROWS[::-1]).repartition(3),
        )
    )
    assert baseline == repartitioned
    assert Counter((doc_id, text) for doc_id, text, _ in baseline) == Counter(
        SKEWED_ROWS
    )
    assert max(Counter((doc_id, salt) for doc_id, _, salt in baseline).values()) == 5
    assert {salt for doc_id, _, salt in baseline if doc_id in (3, 9)} == {0}


def test_skewed_ids_are_split_across_shards_and_round_trip(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    manifest = write_token_files(
        documents(spark, SKEWED_ROWS), output_dir, get_corpus_tokenization(2)
    )
    assert max(shard.n_documents for shard in manifest.collect()) < 100

    stored_rows = read_token_files(spark, output_dir).orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == [*[None] * 200, 3, *[7] * 204, 9, 9]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]
    actual = Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    )
    assert actual == Counter(
        (doc_id, *encode_text(text, 2)) for doc_id, text in SKEWED_ROWS
    )
    filtered_df = read_token_files(spark, output_dir, spark.range(7, 8).toDF("doc_id"))
    assert filtered_df.orderBy("start").collect() == [
        row for row in stored_rows if row.doc_id == 7
    ]


def test_packing_spreads_duplicate_rows_across_partitions(spark):
    sequences = packing.pack_sequences(
        documents(spark, DUPLICATE_ROWS), get_corpus_tokenization(1)
    )
    tokens_by_partition = Counter()
    for sequence in sequences.collect():
        tokens_by_partition[sequence.sequence_id >> 32] += sequence.n_tokens
    assert tokens_by_partition.total() == sum(
        len(encode_text(text, 1)) for _, text in DUPLICATE_ROWS
    )
    assert max(tokens_by_partition.values()) < tokens_by_partition.total() / 3
