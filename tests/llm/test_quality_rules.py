"""Test quality metrics and likelihood ratios against Python references, and verdicts against labels."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import pairwise
from statistics import mean

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    split_words,
)
from tests.support import index_by_key
from touchline.llm import queries
from touchline.llm.quality_rules import (
    QualityThresholds,
    apply_quality_rules,
    learn_log_ratios,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def plain_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    window_counts = Counter(windows)
    repeated_positions = {
        n + i
        for n, window in enumerate(windows)
        if window_counts[window] > 1
        for i in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def ngrams(text: str) -> list:
    tokens = re.findall(r"[a-zA-Z0-9é]+|[^a-zA-Z0-9é\s]+", text)
    return [*tokens, *pairwise(tokens)]


def test_metrics_match_reference_for_edge_cases_and_boundary_values(spark):
    unique_words = [f"w{n}" for n in range(40)]
    at_limit, over_limit = (
        " ".join([*"abcde", *unique_words[:n], *"abcde"]) for n in (40, 39)
    )
    texts = [
        at_limit,
        over_limit,
        " ".join(unique_words[:10]),
        " ".join(unique_words[:9]),
        "<a|b> #",
    ]
    texts += EDGE_CASE_TEXTS * 2
    docs_df = documents(spark, texts).selectExpr("*", "'mine' AS kept")
    neutral_ratios = learn_log_ratios(docs_df.filter("false"), docs_df)
    verdicts = apply_quality_rules(
        docs_df, neutral_ratios, QualityThresholds(min_log_ratio=0)
    ).collect()
    assert [tuple(row[name] for name in METRIC_COLUMNS) for row in verdicts] == list(
        map(plain_counts, texts)
    )
    assert [row.kept for row in verdicts[:5]] == [True, False, True, False, False]
    assert apply_quality_rules(docs_df.filter("false"), neutral_ratios).collect() == []


def test_score_is_mean_log_ratio_of_smoothed_multinomials(spark):
    trusted = ["the café is open.", "the door is shut, the café too"]
    raw = [*trusted, "BUY!! now$$$ the$$$ BUY!!", "is"]
    counts = [
        Counter(gram for text in texts for gram in ngrams(text))
        for texts in (trusted, raw)
    ]
    smoothing = 2 / counts[0].total()

    def log_ratio(gram) -> float:
        trusted_prob, raw_prob = (
            counter[gram] / counter.total() + smoothing for counter in counts
        )
        return math.log(trusted_prob / raw_prob)

    docs_df = documents(spark, raw)
    verdicts = apply_quality_rules(
        docs_df, learn_log_ratios(documents(spark, trusted), docs_df)
    ).collect()
    expected = [mean(map(log_ratio, ngrams(text))) for text in raw]
    assert [row.log_ratio for row in verdicts] == pytest.approx(expected)


def test_keeps_all_documents_in_clean_corpus(spark):
    docs_df = documents(spark, [generate_text(100, n) for n in range(100)])
    verdicts_df = apply_quality_rules(
        docs_df, learn_log_ratios(docs_df.filter("doc_id < 20"), docs_df)
    )
    assert all(row.kept for row in verdicts_df.collect())


def test_corpus_verdicts_agree_with_labels(spark, corpus):
    verdicts = index_by_key(queries.quality_rule_verdicts(spark, str(corpus)), "doc_id")
    for row in read_rows(corpus, "documents"):
        assert verdicts[row["doc_id"]][1:7] == plain_counts(row["text"])
    assert not any(row.kept and row.base_failed for row in verdicts.values())
    labelled = [
        (row["quality"], verdicts[row["doc_id"]]) for row in read_rows(corpus, "labels")
    ]
    assert all(row.kept or row.base_failed for quality, row in labelled if quality)
    assert (
        mean(
            row.kept for quality, row in labelled if not quality and not row.base_failed
        )
        < 0.1
    )
