"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

from __future__ import annotations

import string
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    read_rows,
    split_words,
)
from tests.support import to_sorted_tuples
from touchline.llm import frames, near_duplicates, queries
from touchline.llm.minhash import compute_signature
from touchline.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)

LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_duplicate_groups(texts: dict[int, str | None]) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words((text or "").translate(LOWER_ASCII))
        starts = range(max(len(words) - 4, bool(words)))
        shingles[doc_id] = {" ".join(words[start : start + 5]) for start in starts}
    roots = {doc_id: doc_id for doc_id in texts}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if left and 4 * min(len(left), len(right)) >= 3 * max(len(left), len(right)):
            intersection_size = len(left & right)
            if 100 * intersection_size >= 75 * (
                len(left) + len(right) - intersection_size
            ):
                merged_roots = {roots[left_id], roots[right_id]}
                roots = {
                    node: min(merged_roots) if root in merged_roots else root
                    for node, root in roots.items()
                }
    return sorted(
        (node, len(shingles[node]), roots[node], roots[node] == node) for node in texts
    )


@pytest.mark.parametrize("size", [8, 100, 4000])
def test_minhash_agreement_estimates_jaccard_similarity(size):
    rng = np.random.default_rng(1)
    agreement_rates = []
    for _ in range(200):
        union = rng.integers(0, 2**64, size, np.uint64)
        left = np.sort(union[size // 8 :])
        right = np.sort(union[: -size // 8])
        agreement_rates.append(
            np.mean(compute_signature(left, 240) == compute_signature(right, 240))
        )
    assert np.mean(agreement_rates) == pytest.approx(
        len(np.intersect1d(left, right)) / size, abs=0.01
    )


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    words = [f"w{i}" for i in range(104)]
    boundary_texts = [" ".join(words), " ".join(words[:79]), " ".join(words[26:])]
    short_texts = [
        "a b c",
        "A  b\nC",
        "a b",
        "É",
        "é",
        "1 2 3 4 5 6 7",
        "1 2 3 4 5 6 7 8",
    ]
    texts = [
        *boundary_texts,
        *short_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1] + " more",
    ]
    actual = to_sorted_tuples(find_near_duplicate_groups(documents(spark, texts)))
    assert actual == brute_force_duplicate_groups(dict(enumerate(texts)))
    assert [row[2] for row in actual[:10]] == [0, 0, 2, 3, 3, 5, 6, 7, 8, 8]


@pytest.mark.parametrize("block_shingles", [1_000_000, 4000])
def test_hub_selection_and_blocking_preserve_connected_components(
    spark, block_shingles
):
    base_text = generate_text(120, 1)
    boilerplate = generate_text(90, 2)
    edit_chain = [generate_text(100, 3)]
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], 2, step))
    outlier = replace_random_words(base_text, 7, 500)
    variants = [
        outlier,
        *(replace_random_words(base_text, 1 + i % 5, i) for i in range(120)),
        replace_random_words(outlier, 1, 501),
    ]
    boilerplate_texts = [
        f"{boilerplate} {generate_text(4 + i, i + 10)}" for i in range(70)
    ]
    texts = [
        *variants,
        *boilerplate_texts,
        *edit_chain[::-1],
        *[generate_text(30, 4)] * 40,
    ]
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), block_shingles=block_shingles
    )
    assert to_sorted_tuples(groups_df) == brute_force_duplicate_groups(
        dict(enumerate(texts))
    )


def test_skips_blockwise_comparison_of_groups_below_threshold(spark, monkeypatch):
    max_group_sizes = []
    original_links_in_cells = near_duplicates._links_in_cells

    def spy_links_in_cells(members, *args):
        max_group_sizes.append(
            members.groupBy("constellation").count().agg({"count": "max"}).first()[0]
        )
        return original_links_in_cells(members, *args)

    monkeypatch.setattr(near_duplicates, "_links_in_cells", spy_links_in_cells)
    # Two clusters that share 80% of their words, giving a Jaccard similarity of 2/3.
    texts = [
        f"{generate_text(160, 1)} {generate_text(38, 2 + i % 2)} copy{i}"
        for i in range(120)
    ]
    actual = to_sorted_tuples(
        find_near_duplicate_groups(documents(spark, texts), block_shingles=6000)
    )
    assert actual == brute_force_duplicate_groups(dict(enumerate(texts)))
    assert {component for _, _, component, _ in actual} == {0, 1}
    assert max_group_sizes == [len(texts), None]


@pytest.mark.parametrize("broadcast_keys", [0, 1000])
def test_deduplication_handles_null_and_duplicate_ids(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", broadcast_keys)
    text_a = generate_text(30, 1)
    text_b = generate_text(30, 2)
    expected_rows = [(None, text_a), (1, text_a), (1, text_b), (4, None), (5, None)]
    docs = documents(
        spark, [*expected_rows, (1, text_a), (2, text_a), (3, text_b), (3, text_b)]
    )
    assert to_sorted_tuples(drop_near_duplicates(docs)) == to_sorted_tuples(
        documents(spark, expected_rows)
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0


def test_corpus_groups_match_brute_force(spark, corpus):
    expected = brute_force_duplicate_groups(
        {r["doc_id"]: r["text"] for r in read_rows(corpus, "documents")}
    )
    assert not all(is_canonical for *_, is_canonical in expected)
    assert (
        to_sorted_tuples(queries.near_duplicate_components(spark, str(corpus)))
        == expected
    )
