"""Schemas and tokenizer settings for the corpus tables, stored as `<folder>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.llm.tokens import TokenizerConfig
from touchline.sources.tables import get_table_path

SCHEMAS = {
    "benchmark": "item_id long, text string",
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
}

TOKENIZER_FILE = "word_bpe_49k.json"
# End-of-document (EOS) token ids for token files and packed sequences.
FILE_END_ID = 2
SEQUENCE_END_ID = 1


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(folder, name))


def get_corpus_tokenization(end_id: int) -> TokenizerConfig:
    """Return the config for the corpus tokenizer in `TOKENIZER_DIR`."""
    return TokenizerConfig.in_folder(TOKENIZER_FILE, end_id)
