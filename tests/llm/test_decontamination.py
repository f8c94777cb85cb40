"""Tests that segment-index search agrees with a dynamic-programming edit-distance reference."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    read_rows,
)
from tests.support import index_by_key, get_physical_plan, to_sorted_tuples
from touchline.llm import frames, queries
from touchline.llm.decontamination import (
    EditBudget,
    SegmentIndex,
    find_benchmark_matches,
    contamination_report,
    drop_contaminated,
    infix_distance,
    normalise_text,
)
from touchline.session import create_report_df

WORDS = st.sampled_from(["a", "b", "ab", "c"])
BENCHMARK_ITEM = generate_text(30, 1, "south")
CJK_BENCHMARK_ITEM = "今天的天气很好我们一起去公园散步"


def reference_infix_distance(pattern: list[str], words: list[str]) -> int:
    row = [0] * (len(words) + 1)
    for prefix_length, pattern_word in enumerate(pattern, start=1):
        prev_row, row = row, [prefix_length]
        for i, word in enumerate(words):
            row.append(
                min(
                    prev_row[i] + (word != pattern_word),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return min(row)


def items(spark, *rows):
    return create_report_df(spark, rows, "item_id long, text string").coalesce(1)


@settings(deadline=None, database=None)
@given(st.lists(WORDS, min_size=1, max_size=80), st.lists(WORDS, max_size=100))
def test_bit_parallel_distance_matches_reference(pattern, words):
    assert infix_distance(pattern, words) == reference_infix_distance(pattern, words)


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(WORDS, min_size=1, max_size=12),
    st.lists(WORDS, max_size=60),
    st.integers(0, 60),
)
def test_segment_index_finds_all_matches_within_edit_budget(item, words, percent):
    budget = EditBudget(percent, min_words=1)
    matches = SegmentIndex([normalise_text(" ".join(item))], budget).search(
        normalise_text(" ".join(words))
    )
    distance = reference_infix_distance(item, words)
    assert list(matches) == [(0, len(item), distance)] * (
        distance <= budget.edits(len(item))
    )


@pytest.mark.parametrize("block_chars", [10_000, 100])
def test_matches_items_within_edit_budget_regardless_of_block_size(spark, block_chars):
    texts = [
        f"{generate_text(50_000, 2)} {BENCHMARK_ITEM.upper().replace(' ', ',  ')}",
        f"before {replace_random_words(BENCHMARK_ITEM, 6, 1)} after",
        f"before {replace_random_words(BENCHMARK_ITEM, 7, 1)} after",
        f"他说{CJK_BENCHMARK_ITEM.replace('好', '差')}了",
        "too short to count",
    ]
    benchmark_rows = [
        (7, BENCHMARK_ITEM),
        (3, BENCHMARK_ITEM + "!"),
        (None, CJK_BENCHMARK_ITEM),
        (4, texts[-1]),
        (5, None),
        (6, ""),
    ]
    docs = documents(spark, [*texts, *EDGE_CASE_TEXTS])
    matches_df = find_benchmark_matches(
        docs, items(spark, *benchmark_rows), block_chars=block_chars
    )
    assert to_sorted_tuples(matches_df, "doc_id", "item_id", "distance") == [
        (0, 3, 0),
        (1, 3, 6),
        (3, None, 1),
    ]


@pytest.mark.parametrize(
    ("block_chars", "broadcast_keys"), [(10_000, 0), (100, 0), (100, 1000)]
)
def test_rows_with_null_or_duplicate_ids_are_matched_by_text(
    spark, monkeypatch, block_chars, broadcast_keys
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", broadcast_keys)
    clean_rows = [(None, "clean"), (1, "clean"), (2, None)]
    docs = documents(
        spark,
        [*clean_rows, (None, BENCHMARK_ITEM), (1, BENCHMARK_ITEM), (1, BENCHMARK_ITEM)],
    )
    benchmark_df = items(spark, (9, BENCHMARK_ITEM))
    clean_df = drop_contaminated(docs, benchmark_df, block_chars=block_chars)
    assert to_sorted_tuples(clean_df) == to_sorted_tuples(documents(spark, clean_rows))
    report = to_sorted_tuples(
        contamination_report(docs, benchmark_df), "doc_id", "n_items"
    )
    assert report == [(None, 0), (None, 1), (1, 0), (1, 1), (1, 1), (2, 0)]


def test_single_benchmark_block_filters_without_join_or_shuffle(spark):
    docs = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            f"before {replace_random_words(BENCHMARK_ITEM, 6, 1)} after",
        ],
    )
    clean_df = drop_contaminated(docs, items(spark, (None, BENCHMARK_ITEM)))
    plan = get_physical_plan(clean_df)
    assert "Join" not in plan and "Exchange" not in plan
    assert to_sorted_tuples(clean_df) == to_sorted_tuples(
        documents(spark, EDGE_CASE_TEXTS)
    )


def test_handles_empty_inputs(spark):
    assert (
        drop_contaminated(documents(spark, [BENCHMARK_ITEM]), items(spark)).count() == 1
    )
    assert (
        contamination_report(
            documents(spark, []), items(spark, (1, BENCHMARK_ITEM))
        ).count()
        == 0
    )


def test_flags_exactly_the_documents_containing_benchmark_items(spark, corpus):
    benchmark_texts = [
        normalise_text(row["text"]) for row in read_rows(corpus, "benchmark")
    ]
    texts = {
        row["doc_id"]: normalise_text(row["text"])
        for row in read_rows(corpus, "documents")
    }
    expected = {
        doc_id: any(item in text for item in benchmark_texts)
        for doc_id, text in texts.items()
    }
    rows_by_id = index_by_key(
        queries.benchmark_contamination(spark, str(corpus)), "doc_id"
    )
    assert any(expected.values())
    assert {doc_id: row.contaminated for doc_id, row in rows_by_id.items()} == expected
