"""Helpers for building synthetic texts and small corpus tables."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Sequence
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from touchline.llm.tables import SCHEMAS, TOKENIZER_FILE
from touchline.session import create_report_df

SYLLABLES = {
    "north": "ka ku tir vak ski sko lok rik pöl ny".split(),
    "south": "ba bel do dia ma mem za zu ñe ju".split(),
    "east": "да бо ви гу же зо ли мы ре ся".split(),
}
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "_work node hub count cell words bucket redacted host ids start Score a.b".split()
)


def generate_text(n_words: int, seed: int, language: str = "north") -> str:
    """Generate sentences of random words in a synthetic language."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 9 + [". ", ".\n"]) for word in words
    ).strip()


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace `n_edits` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 + 34",
    "Ünï cödé é İ ΣΑΣ 字字 \U0001f600\x00 it's\x1cthe END",
    "same line\nsame line\n\n \nsame line\r\n" * 3,
    "y" * 3000,
    generate_text(50_000, seed=99),
]


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: Sequence) -> DataFrame:
    """Build a DataFrame from texts or (id, text) pairs, adding columns to test name collisions."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    docs = create_report_df(spark, pairs, "doc_id long, text string")
    return docs.coalesce(2).withColumns(
        {name: lit("mine") for name in INTERNAL_COLUMN_NAMES}
    )


def write_table(folder: Path, name: str, rows: Sequence[dict]) -> None:
    """Write a corpus table as Parquet, filling omitted columns with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    pq.write_table(pa.Table.from_pylist(list(rows), schema), folder / f"{name}.parquet")


def read_rows(folder: Path, name: str) -> list[dict]:
    """Read all rows of a corpus table as dicts."""
    return pq.read_table(folder / f"{name}.parquet").to_pylist()


def encode_text(text: str | None, end_id: int, file: str = TOKENIZER_FILE) -> list[int]:
    """Encode text directly with the tokenizer and append the end token ID."""
    return [*_tokenizer(file).encode(text or "", add_special_tokens=False).ids, end_id]


@cache
def _tokenizer(file: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))
