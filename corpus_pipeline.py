"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus table directory.
Every stage except the last preserves its input columns, including extra columns of any name.
All stages return an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from touchline.llm.decontamination import drop_contaminated
from touchline.llm.language_id import filter_by_language, train_language_filters
from touchline.llm.near_duplicates import drop_near_duplicates
from touchline.llm.packing import pack_sequences, explode_packed_pieces
from touchline.llm.secret_scan import PLACEHOLDER, redact_secrets
from touchline.llm.tables import (
    SEQUENCE_END_ID,
    get_corpus_tokenization,
    read_corpus_table,
)
from touchline.session import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language filters on the labelled documents and drop documents in unknown languages.

    Texts that are null or contain no letters are dropped. Documents with a null `lang` are still
    classified by their text. If no document has a `lang`, every text containing a letter is kept.
    """
    return filter_by_language(docs, train_language_filters(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each group.

    Repeated rows are collapsed to one. Rows with no words or a null ID are always kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` for texts that contain the redaction placeholder.

    No rows are dropped. All other rows, including those with null text, are unchanged.
    """
    redacted_length = when(col("text").contains(PLACEHOLDER), length("text"))
    return redact_secrets(docs).withColumn(
        "n_chars", redacted_length.otherwise(col("n_chars"))
    )


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences and return the pieces with their token IDs.

    Null or empty texts encode to just the end token. Long texts are split across sequences.
    """
    return explode_packed_pieces(
        pack_sequences(docs, get_corpus_tokenization(SEQUENCE_END_ID))
    )


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result as Parquet to the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
