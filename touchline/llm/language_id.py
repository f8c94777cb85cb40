"""Language identification using bit-sliced Bloom filters over character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share their hash functions
and are stored with one bit per language in each slot, so ANDing a few probes returns a bitmask of
all languages that contain an n-gram. A text's hits are counted per language, and each count is
corrected for that filter's false positive rate.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc

from touchline.functions import named
from touchline.llm.frames import (
    Columns,
    quoted_col,
    map_blocks,
    apply_text_udf,
    clean_text_col,
    with_struct_fields,
)
from touchline.llm.text import SPACE, normalize_text
from touchline.session import materialize, create_report_df

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MIN_SCORE = 0.25
NGRAM_LENGTH = 4
# Filters have at least 2^SLOT_BITS slots and grow to provide SLOTS_PER_GRAM per distinct n-gram.
SLOT_BITS = 20
SLOTS_PER_GRAM = 4
COUNT_BLOCK_BYTES = 4 * 1024**2

# Odd multipliers for the n-gram hash and the filter probes. The probe multipliers are below 2^31
# so that Spark and numpy compute the same slots without overflow.
_GRAM_MULTIPLIER = np.uint32(0x9E3779B1)
_PROBE_MULTIPLIERS = (0x27D4EB2F, 0x165667B1, 0x7FEB352D)


@dataclass(frozen=True)
class LanguageFilters:
    """Trained languages and their Bloom filters, in descending order of training text size.

    Bit b of `slots[p]` belongs to language 8 * p + b. The number of slots is a power of two.
    """

    languages: tuple[str, ...]
    slots: np.ndarray
    false_positive_rates: np.ndarray

    def shares(self, ngrams: np.ndarray) -> np.ndarray:
        """Estimate the fraction of `ngrams` in each language, corrected for false positives."""
        masks = np.full((len(self.slots), len(ngrams)), 0xFF, np.uint8)
        slot_bits = (self.slots.shape[1] - 1).bit_length()
        for multiplier in _PROBE_MULTIPLIERS:
            masks &= self.slots.take(
                ngrams * np.uint32(multiplier) >> (32 - slot_bits), axis=1
            )
        false_positive_rates = self.false_positive_rates
        hit_rates = _popcounts(masks, len(self.languages)) / len(ngrams)
        return (hit_rates - false_positive_rates) / np.maximum(
            1 - false_positive_rates, 1e-9
        )


def train_language_filters(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    min_contrast: float = 0.2,
) -> LanguageFilters:
    """Train one Bloom filter per language on the full text of every labelled document.

    A filter includes every n-gram, however rare, whose relative frequency in that language is at
    least `min_contrast` times its highest in any language. This excludes quotations and mislabelled
    text. Filters are sized for the language with the most distinct n-grams, which bounds their load
    factor. Rows with a null language or no letters are ignored, and duplicate rows each count.
    """
    labelled_docs = docs.select(
        quoted_col(lang).cast("string").alias("lang"),
        clean_text_col(text).alias("text"),
    )
    partial_counts = map_blocks(
        labelled_docs.dropna(),
        _count_ngrams,
        "lang string, gram long, n long",
        COUNT_BLOCK_BYTES,
    )
    ngram_counts = materialize(
        partial_counts.groupBy("lang", "gram").agg(*named(n="sum(n)"))
    )
    language_totals = ngram_counts.groupBy("lang").agg(
        *named(total="sum(n)", grams="count(*)")
    )
    ranked_languages = language_totals.orderBy(desc("total"), "lang").take(
        MAX_LANGUAGES + 1
    )
    if len(ranked_languages) > MAX_LANGUAGES:
        raise ValueError(f"Column {lang} names more than {MAX_LANGUAGES} languages")

    required_slots = SLOTS_PER_GRAM * max(
        (row.grams for row in ranked_languages), default=1
    )
    # Cap at 32 bits, where every possible hash already has its own slot.
    slot_bits = min(max((required_slots - 1).bit_length(), SLOT_BITS), 32)
    language_rows = [
        (row.lang, row.total, index) for index, row in enumerate(ranked_languages)
    ]
    language_lookup = create_report_df(
        docs.sparkSession, language_rows, "lang string, total long, number int"
    )
    probe_exprs = ", ".join(
        f"shiftright(gram * {multiplier} & {2**32 - 1}, {32 - slot_bits})"
        for multiplier in _PROBE_MULTIPLIERS
    )
    # Pack eight slots into each long to keep the collected data close to the size of the filters.
    packed_slots = (
        ngram_counts.join(broadcast(language_lookup), "lang")
        .select("*", *named(highest="max(n / total) OVER (PARTITION BY gram)"))
        .filter(f"n / total >= {min_contrast}D * highest")
        .select("number", *named(slot=f"explode(array({probe_exprs}))"))
        .groupBy(*named(cell=f"(shiftleft(number div 8, {slot_bits}) + slot) div 8"))
        .agg(*named(masks="bit_or(shiftleft(1L, int(slot % 8 * 8 + number % 8)))"))
        .toArrow()
    )
    slots = np.zeros(((len(ranked_languages) + 7) // 8, 1 << slot_bits), np.uint8)
    slots.view("<i8").put(
        packed_slots["cell"].to_numpy(), packed_slots["masks"].to_numpy()
    )
    false_positive_rates = (
        _popcounts(slots, len(ranked_languages)) / (1 << slot_bits)
    ) ** len(_PROBE_MULTIPLIERS)
    return LanguageFilters(
        tuple(row.lang for row in ranked_languages), slots, false_positive_rates
    )


def identify_language(
    docs: DataFrame, filters: LanguageFilters, text: str = "text"
) -> DataFrame:
    """Add `lang_pred` and `score`, the fraction of the full text's n-grams found in that language.

    Texts that are null or have no letters get `und` and 0, as do all texts if no language was
    trained. Ties go to the language with more training text. All rows are preserved, including
    duplicates, and existing columns with these two names are overwritten.
    """
    return with_struct_fields(docs, _predict_language(docs.sparkSession, filters, text))


def filter_by_language(
    docs: DataFrame,
    filters: LanguageFilters,
    min_score: float = MIN_SCORE,
    languages: Sequence[str] | None = None,
    text: str = "text",
) -> DataFrame:
    """Return the input rows, unchanged, predicted as one of `languages` with at least `min_score`.

    All trained languages are accepted by default. Texts that are null or have no letters are
    dropped. If no language was trained or specified, all other rows are kept.
    """
    if languages is None and not filters.languages:
        return docs.filter(clean_text_col(text).rlike(r"\p{L}"))
    allowed_languages = list(filters.languages if languages is None else languages)
    prediction = _predict_language(docs.sparkSession, filters, text)
    return docs.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def _predict_language(
    spark: SparkSession, filters: LanguageFilters, text: str
) -> Column:
    broadcast_filters = spark.sparkContext.broadcast(filters)

    def predict_batch(texts: pa.Array) -> Columns:
        model = broadcast_filters.value
        labels = [UNDETERMINED] * len(texts)
        scores = np.zeros(len(texts))
        for index, content in enumerate(texts.to_pylist()):
            if model.languages and any(map(str.isalpha, content)):
                language_scores = model.shares(_hash_ngrams(content)).clip(0, 1)
                labels[index], scores[index] = (
                    model.languages[language_scores.argmax()],
                    language_scores.max(),
                )
        return labels, scores

    return apply_text_udf(spark, text, predict_batch, "lang_pred string, score double")


def _hash_ngrams(text: str) -> np.ndarray:
    """Return 32-bit hashes of the normalized text's character n-grams; always at least one."""
    code_points = normalize_text(text, keep_digits=False)
    if len(code_points) < NGRAM_LENGTH:
        code_points = np.pad(
            code_points, (0, NGRAM_LENGTH - len(code_points)), constant_values=SPACE
        )
    n_ngrams = len(code_points) - NGRAM_LENGTH + 1
    hashes = code_points[:n_ngrams] * _GRAM_MULTIPLIER
    for offset in range(1, NGRAM_LENGTH):
        hashes += code_points[offset : offset + n_ngrams]
        hashes *= _GRAM_MULTIPLIER
    return hashes ^ (hashes >> 15)


def _count_ngrams(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for block in blocks:
        for lang in block["lang"].unique():
            texts = block["text"].filter(pc.equal(block["lang"], lang)).to_pylist()
            if hash_arrays := [
                _hash_ngrams(text) for text in texts if any(map(str.isalpha, text))
            ]:
                ngrams, counts = np.unique(
                    np.concatenate(hash_arrays), return_counts=True
                )
                yield pa.repeat(lang, len(ngrams)), ngrams, counts


def _popcounts(masks: np.ndarray, languages: int) -> np.ndarray:
    """Count the masks that have each language's bit set."""
    return np.array(
        [np.count_nonzero(masks[i // 8] & (1 << i % 8)) for i in range(languages)]
    )
