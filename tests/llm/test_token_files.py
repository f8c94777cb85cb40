"""Test that token files round-trip token IDs exactly and read only the requested documents."""

from __future__ import annotations

import io
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer, normalizers

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    encode_text,
)
from tests.support import to_sorted_tuples
from touchline.llm import queries, tokens
from touchline.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from touchline.llm.tables import TOKENIZER_FILE, get_corpus_tokenization
from touchline.llm.token_files import read_token_files, write_token_files
from touchline.llm.tokens import TokenizerConfig
from touchline.session import create_report_df


def ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def collect_token_rows(df) -> list[tuple]:
    return [
        (row.doc_id, row.start, bytes(row.ids)) for row in df.orderBy("start").collect()
    ]


@pytest.mark.parametrize("file", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(file, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_BYTES", 500)
    texts = [text or "" for text in EDGE_CASE_TEXTS] + ["a <|endoftext|>b", " ́e   'll"]
    texts += ["İstanbul, İzmir. Ǆ ᾈ plain words, here."]
    batches = [
        pa.record_batch({"doc_id": [1, 2], "text": [text, text[:40]]}) for text in texts
    ]
    actual = [
        ids.tolist() for _, ids in TokenizerConfig.in_folder(file, 7).documents(batches)
    ]
    assert actual == [
        encode_text(part, 7, file) for text in texts for part in (text, text[:40])
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("abesIJZ.,' ", max_size=60) | st.text("abIJ.,é\u030cΣ ", max_size=60))
def test_plain_word_ids_match_full_tokenizer(text):
    batch = pa.record_batch({"doc_id": [1], "text": [text]})
    ((_, ids),) = get_corpus_tokenization(2).documents([batch])
    assert ids.tolist() == encode_text(text, 2)


def test_bare_model_is_not_used_with_different_normalizer_or_added_tokens():
    default, cased, extended = (
        Tokenizer.from_file(get_corpus_tokenization(2).path) for _ in range(3)
    )
    cased.normalizer = normalizers.NFC()
    extended.add_tokens(["tirvakski"])
    assert tokens._bare_model(default)
    assert tokens._bare_model(cased) is None and tokens._bare_model(extended) is None


def test_edge_cases_round_trip_in_id_order_and_support_lookup_by_id(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(None, "no id"), (-5, "first"), *enumerate(EDGE_CASE_TEXTS)]
    rows += [(20, text) for text in sorted(generate_text(30, n // 2) for n in range(8))]
    rows += [(30 + 2 * n, generate_text(20, n)) for n in range(30)]
    folder = str(tmp_path / "token files")
    end_id = 70_000
    docs_df = documents(spark, rows[::-1])
    manifest_df = write_token_files(
        docs_df, folder, get_corpus_tokenization(end_id), shard_tokens=200
    )
    assert manifest_df.count() > 8

    encoded_docs = [encode_text(text, end_id) for _, text in rows]
    offsets = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (row[0], offset, ids_to_bytes(ids))
        for row, offset, ids in zip(rows, offsets, encoded_docs)
    ]
    assert collect_token_rows(read_token_files(spark, folder)) == expected

    requested_ids = [None, -9, -5, 8, 20, 20, 31, 40, 88, 1000]
    requested_df = create_report_df(
        spark, [[doc_id] for doc_id in requested_ids], "doc_id long"
    )
    actual = collect_token_rows(read_token_files(spark, folder, requested_df))
    assert actual == [row for row in expected if row[0] in requested_ids[1:]]


def test_corrupt_frame_fails_only_reads_that_include_it(spark, tmp_path):
    texts = [generate_text(200, n) for n in range(3)]
    write_token_files(
        documents(spark, texts), str(tmp_path), get_corpus_tokenization(2)
    )
    (shard,) = tmp_path.glob("*.zst")
    content = bytearray(shard.read_bytes())
    reader = zstandard.ZstdDecompressor().stream_reader(
        bytes(content), read_across_frames=True
    )
    assert np.frombuffer(reader.read(), "<u2").tolist() == sum(
        (encode_text(t, 2) for t in texts), []
    )

    # Flip one bit in the first document's frame to simulate corruption.
    content[100] ^= 1
    shard.write_bytes(content)
    last_doc_df = read_token_files(
        spark, str(tmp_path), create_report_df(spark, [[2]], "doc_id long")
    )
    assert bytes(last_doc_df.first().ids) == ids_to_bytes(encode_text(texts[2], 2))
    with pytest.raises(PySparkException, match="CorruptFileError"):
        read_token_files(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("kept", [slice(0, 3), slice(0, -1), slice(1, None)])
def test_rejects_truncated_file(kept):
    stream = io.BytesIO()
    writer = FrameWriter(stream, level=1)
    writer.add(b"content")
    writer.finish(b"note")
    reader = FrameReader(pa.BufferReader(stream.getvalue()))
    assert (reader.frame(0), reader.note()) == (b"content", b"note")
    with pytest.raises(CorruptFileError):
        FrameReader(pa.BufferReader(stream.getvalue()[kept]))


def test_empty_input_writes_empty_corpus_and_rejects_overwrite(spark, tmp_path):
    args = documents(spark, []), str(tmp_path), get_corpus_tokenization(2)
    assert write_token_files(*args).count() == 0
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(*args)


def test_index_lists_every_document(spark, small_corpus):
    expected, offset = [], 0
    for row in sorted(
        read_rows(small_corpus, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = encode_text(row["text"], 2)
        expected.append(
            (row["doc_id"], offset, len(ids), zlib.crc32(ids_to_bytes(ids)))
        )
        offset += len(ids)
    assert (
        to_sorted_tuples(queries.token_file_index(spark, str(small_corpus))) == expected
    )
