"""Quality filtering with fixed repetition thresholds and a hashed n-gram likelihood ratio.

Two multinomials over hashed token unigrams and bigrams are estimated, one on trusted texts and one
on the raw corpus, as in Xie et al., "Data Selection for Language Models via Importance
Resampling" (2023). A text's score is the mean log ratio of its n-grams. A fixed threshold is used
instead of resampling, so identical texts always get the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.functions import named
from touchline.llm.frames import (
    Columns,
    map_blocks,
    clean_text_col,
    with_text_udf_columns,
)
from touchline.llm.text import TextSpans, Utf8Block

BUCKET_BITS = 17
REPEAT_WINDOW = 5
SYMBOLS = list(b"#*$%&|<>")

_RESULT_DDL = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, log_ratio double"
)
# UTF-8 leading bytes of non-whitespace characters.
_WORD_CHARACTERS = [
    b for b in range(256) if not bytes([b]).isspace() and b & 0xC0 != 0x80
]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that a text must meet to be kept.

    min_words: minimum word count.
    max_repeat_percent: maximum percentage of words covered by word 5-grams that occur repeatedly.
    min_log_ratio: minimum score, in nats per n-gram. Zero means equally likely under the trusted
        and raw distributions; the margin below zero protects clean texts when the two are similar.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    min_log_ratio: float = -0.25


def learn_log_ratios(
    trusted_docs: DataFrame, raw_docs: DataFrame, text: str = "text", prior: float = 2.0
) -> np.ndarray:
    """Estimate log(p_trusted / p_raw) for each n-gram bucket from all texts in both DataFrames.

    Both distributions are smoothed by the same mass, `prior` n-grams per bucket of the smaller
    corpus, so rare buckets stay near zero. If either has no tokens, all log ratios are zero.
    """
    counts = [_count_ngram_buckets(docs, text) for docs in (trusted_docs, raw_docs)]
    totals = [histogram.sum() for histogram in counts]
    if not min(totals):
        return np.zeros(1 << BUCKET_BITS)
    smoothing = prior / min(totals)
    return np.log(
        (counts[0] / totals[0] + smoothing) / (counts[1] / totals[1] + smoothing)
    )


def apply_quality_rules(
    docs: DataFrame,
    log_ratios: np.ndarray,
    thresholds: QualityThresholds = QualityThresholds(),
    text: str = "text",
) -> DataFrame:
    """Add counts, the `log_ratio` score and pass/fail flags, computed on each full text.

    Words are split on ASCII whitespace. The counts are `n_words`, `word_chars` (code points in
    words), `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier line) and
    `n_repeat_words`. `base_failed` flags texts that are too short or too repetitive, and `kept`
    flags texts that pass both checks and score at least `min_log_ratio`.

    A null or empty text gets all zeros and fails. All rows are returned, including duplicates, and
    existing columns with these names are overwritten.
    """
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def evaluate_batch(texts: pa.Array) -> Columns:
        block = Utf8Block(texts)
        words = block.words()
        byte_counts = block.byte_counts()
        ngrams = _extract_ngrams(block)
        n_repeat_words = words.covered_by_repeats(REPEAT_WINDOW)
        failed = words.counts < thresholds.min_words
        failed |= 100 * n_repeat_words > thresholds.max_repeat_percent * words.counts
        log_ratio_sum = sum(
            spans.totals(broadcast_ratios.value[_buckets(spans)]) for spans in ngrams
        )
        score = log_ratio_sum / np.maximum(sum(spans.counts for spans in ngrams), 1)
        return (
            words.counts,
            byte_counts[:, _WORD_CHARACTERS].sum(axis=1),
            byte_counts[:, SYMBOLS].sum(axis=1),
            block.lines().repeats(),
            n_repeat_words,
            failed,
            ~failed & (score >= thresholds.min_log_ratio),
            score,
        )

    return with_text_udf_columns(docs, text, evaluate_batch, _RESULT_DDL)


def _count_ngram_buckets(docs: DataFrame, text: str) -> np.ndarray:
    """Count n-grams per hash bucket. Each task emits at most one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        histogram = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for ngrams in _extract_ngrams(Utf8Block(batch["text"])):
                np.add.at(histogram, _buckets(ngrams), 1)
        nonzero_buckets = np.flatnonzero(histogram)
        yield nonzero_buckets, histogram[nonzero_buckets]

    partial_counts = map_blocks(
        docs.select(clean_text_col(text).alias("text")),
        count_partition,
        "bucket int, n long",
    )
    totals = partial_counts.groupBy("bucket").agg(*named(n="sum(n)")).toArrow()
    return np.bincount(
        totals["bucket"].to_numpy(), totals["n"].to_numpy(), 1 << BUCKET_BITS
    )


def _extract_ngrams(block: Utf8Block) -> tuple[TextSpans, TextSpans]:
    """Return token unigrams and bigrams. A token is a run of alphanumerics or ASCII punctuation."""
    data = block.data
    is_letter = ((data | 0x20) - np.uint8(ord("a")) < 26) | (data >= 0x80)
    is_alphanumeric = is_letter | (data - np.uint8(ord("0")) < 10)
    byte_classes = (~block.is_space).view(np.uint8) + is_alphanumeric
    boundaries = np.flatnonzero(np.diff(byte_classes, prepend=np.uint8(0)) != 0)
    start_indices = np.flatnonzero(byte_classes[boundaries])
    tokens = block.pieces(boundaries[start_indices], boundaries[start_indices + 1])
    return tokens, tokens.ngrams(2)


def _buckets(ngrams: TextSpans) -> np.ndarray:
    return (ngrams.hashes >> np.uint64(64 - BUCKET_BITS)).view(np.int64)
