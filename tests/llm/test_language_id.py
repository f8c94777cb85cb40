"""Tests for language identification with held-out texts, edge cases and saturated Bloom filters."""

from __future__ import annotations

import zlib
from statistics import mean

import numpy as np
import pytest

from tests.llm.support import SYLLABLES, documents, generate_text, read_rows
from tests.support import index_by_key, to_sorted_tuples
from touchline.llm import queries
from touchline.llm.language_id import (
    SLOT_BITS,
    LanguageFilters,
    identify_language,
    filter_by_language,
    train_language_filters,
)
from touchline.session import create_report_df


def train_filters(spark, rows) -> LanguageFilters:
    return train_language_filters(
        create_report_df(spark, rows, "lang string, text string").coalesce(2)
    )


@pytest.fixture(scope="module")
def filters(spark):
    rows = [(language, generate_text(3000, 1, language)) for language in SYLLABLES]
    return train_filters(
        spark, [*rows, rows[0], (None, "qqqq wwww"), ("empty", None), ("digits", "123")]
    )


def test_classifies_unseen_and_edge_case_texts(spark, filters):
    cases = [
        (generate_text(5, 2, language).upper(), language) for language in SYLLABLES
    ]
    cases += [
        (generate_text(300, 3, "north") + generate_text(50_000, 4, "east"), "east")
    ] * 2
    cases += [
        (None, "und"),
        ("", "und"),
        ("12 + 34 ́ \U0001f600", "und"),
        ("字", "north"),
    ]
    predictions = identify_language(
        documents(spark, [text for text, _ in cases]), filters
    ).collect()
    assert filters.languages[0] == "north" and set(filters.languages) == set(SYLLABLES)
    assert [row.lang_pred for row in predictions] == [language for _, language in cases]
    assert [round(row.score, 1) for row in predictions] == [1] * 5 + [0] * 4
    assert identify_language(documents(spark, []), filters).collect() == []


def test_keeps_only_accepted_languages(spark, filters):
    docs = documents(
        spark,
        [generate_text(20, 5), generate_text(20, 5, "south"), "qqqq wwww", None, "!!!"],
    )
    assert to_sorted_tuples(filter_by_language(docs, filters)) == to_sorted_tuples(
        docs.filter("doc_id < 2")
    )
    assert to_sorted_tuples(
        filter_by_language(docs, filters, languages=["south"]), "doc_id"
    ) == [(1,)]


def test_supports_zero_or_more_than_eight_languages(spark):
    rows = [(f"lang{i}", f"{chr(ord('a') + i) * 6} " * 5) for i in range(20)]
    docs = documents(spark, [text for _, text in rows])
    predictions = identify_language(docs, train_filters(spark, rows)).collect()
    assert [row.lang_pred for row in predictions] == [language for language, _ in rows]
    empty_filters = train_filters(spark, [])
    assert set(
        to_sorted_tuples(identify_language(docs, empty_filters), "lang_pred")
    ) == {("und",)}
    assert to_sorted_tuples(
        filter_by_language(documents(spark, ["a", "1", None]), empty_filters), "text"
    ) == [("a",)]


def test_keeps_text_with_rare_ngrams_regardless_of_training_size(spark):
    rare_text = "Quixotic gnomes fetch bewitched hedgehogs"
    for n_copies in (1, 40):
        trained_filters = train_filters(
            spark,
            [("north", rare_text), *[("north", generate_text(3000, 1))] * n_copies],
        )
        assert to_sorted_tuples(
            filter_by_language(documents(spark, [rare_text, "wwww"]), trained_filters),
            "text",
        ) == [(rare_text,)]


def test_filter_size_scales_with_distinct_ngram_count(spark):
    # Synthetic text of random CJK ideographs.
    text = "".join(map(chr, np.random.default_rng(0).integers(0x4E00, 0x9FA0, 620_000)))
    train_text = text[:600_000]
    held_out_text = text[600_000:]
    trained_filters = train_filters(
        spark, [("wide", train_text), ("north", generate_text(3000, 1))]
    )
    assert (
        trained_filters.slots.shape[1] > 1 << SLOT_BITS
        and trained_filters.false_positive_rates.max() < 0.15
    )
    predictions = identify_language(
        documents(spark, [train_text, generate_text(3000, 1), held_out_text]),
        trained_filters,
    ).collect()
    # One hash occurs in both texts and is assigned to the language where it is far more frequent.
    expected = [("wide", pytest.approx(1, abs=2e-6)), ("north", 1)]
    assert [(row.lang_pred, row.score) for row in predictions[:2]] == expected
    assert predictions[2].score < 0.02


def test_corrects_for_false_positives_in_saturated_filter():
    rng = np.random.default_rng(0)
    saturated_slots = (rng.random((1, 1 << SLOT_BITS)) < 0.8).astype(np.uint8)
    shares = LanguageFilters(("any",), saturated_slots, np.array([0.8**3])).shares
    assert shares(rng.integers(0, 2**32, 100_000, np.uint32)) == pytest.approx(
        [0], abs=0.02
    )


def test_identifies_language_of_held_out_documents(spark, corpus):
    predictions = index_by_key(queries.document_languages(spark, str(corpus)), "doc_id")
    docs = read_rows(corpus, "documents")
    held_out_docs = [
        row for row in docs if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    ]
    assert len(predictions) == len(docs) and all(
        0 <= row.score <= 1 for row in predictions.values()
    )
    assert {doc_id for doc_id, row in predictions.items() if row.held_out} == {
        row["doc_id"] for row in held_out_docs
    }
    assert (
        mean(
            predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out_docs
        )
        > 0.98
    )
