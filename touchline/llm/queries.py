"""Queries that run each text operator with its production settings on the corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from touchline.functions import named
from touchline.llm.decontamination import contamination_report
from touchline.llm.frames import filter_by_keys
from touchline.llm.html_extraction import extract_main_text
from touchline.llm.language_id import identify_language, train_language_filters
from touchline.llm.licence_scan import scan_licences
from touchline.llm.near_duplicates import find_near_duplicate_groups
from touchline.llm.packing import pack_sequences, explode_packed_pieces
from touchline.llm.quality_classifier import (
    fit_quality_model,
    score_quality,
    with_text_statistics,
)
from touchline.llm.quality_rules import apply_quality_rules, learn_log_ratios
from touchline.llm.secret_scan import (
    ENTROPY_KIND,
    SECRET_PATTERNS,
    SecretRules,
    find_secrets,
)
from touchline.llm.tables import (
    FILE_END_ID,
    SEQUENCE_END_ID,
    get_corpus_tokenization,
    read_corpus_table,
)
from touchline.llm.token_files import read_token_files, write_token_files
from touchline.session import materialize, create_temp_dir

GOOD_QUALITY_THRESHOLD = 0.3


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip all documents through token files and return their offsets and checksums."""
    output_dir = create_temp_dir(spark)
    write_token_files(
        _read_document_texts(spark, sf_dir),
        output_dir,
        get_corpus_tokenization(FILE_END_ID),
    )
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", *named(ids_crc32="crc32(ids)")
    )


def packed_sequence_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into cost-balanced 2,048-token sequences and return one row per segment."""
    sequences = pack_sequences(
        _read_document_texts(spark, sf_dir), get_corpus_tokenization(SEQUENCE_END_ID)
    )
    return explode_packed_pieces(sequences).drop("ids")


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep per group."""
    return find_near_duplicate_groups(_read_document_texts(spark, sf_dir))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a quality model trained on 80% of the labels."""
    held_out = _is_held_out(folds=5, fold=0)
    features_df = materialize(
        with_text_statistics(_read_document_texts(spark, sf_dir)).drop("text")
    )
    train_labels = read_corpus_table(spark, sf_dir, "labels").filter(~held_out)
    model = fit_quality_model(features_df.join(train_labels, "doc_id"), label="quality")
    scored_df = score_quality(features_df, model, GOOD_QUALITY_THRESHOLD)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the licences whose notice or text appears in each document."""
    return scan_licences(_read_document_texts(spark, sf_dir)).drop("text")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language with filters trained on 75% of the documents."""
    held_out = _is_held_out(folds=4, fold=2)
    docs = read_corpus_table(spark, sf_dir, "documents")
    predictions = identify_language(
        docs, train_language_filters(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret counts and spans, plus a digest of the known-pattern spans."""

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    counts = {
        f"n_{kind}": f"bigint(size(filter(secrets, s -> s.kind = '{kind}')))"
        for kind, *_ in SECRET_PATTERNS
    }
    pattern_spans = format_spans_sql(
        f"filter(secrets, s -> s.kind <> '{ENTROPY_KIND}')"
    )
    return find_secrets(
        _read_document_texts(spark, sf_dir), SecretRules(whole_matches=True)
    ).select(
        "doc_id",
        *named(
            **counts,
            base_sha256=f"sha2({pattern_spans}, 256)",
            spans=format_spans_sql("secrets"),
        ),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, allowing edits to up to 20% of its words."""
    items = read_corpus_table(spark, sf_dir, "benchmark")
    return contamination_report(_read_document_texts(spark, sf_dir), items)


def quality_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate each document on repetition limits and similarity to documents labelled good."""
    docs = _read_document_texts(spark, sf_dir)
    good_ids = (
        read_corpus_table(spark, sf_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
    )
    reference_docs = filter_by_keys(docs, col("doc_id"), good_ids, "semi")
    return apply_quality_rules(docs, learn_log_ratios(reference_docs, docs)).drop(
        "text"
    )


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text using the consensus HTML container for its host."""
    return extract_main_text(read_corpus_table(spark, sf_dir, "pages"))


def _read_document_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")


def _is_held_out(folds: int, fold: int) -> Column:
    return crc32(col("doc_id").cast("string")) % folds == fold
