"""Tests for the text operator CLI."""

from __future__ import annotations

from tests.llm.support import write_table
from tests.support import to_sorted_tuples
from touchline.llm.__main__ import main


def test_writes_query_result_to_output_path(spark, tmp_path):
    write_table(tmp_path, "documents", [{"doc_id": 1, "text": "All rights reserved."}])
    main(["document_licences", str(tmp_path), "--output", str(tmp_path / "out")])
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert to_sorted_tuples(output_df, "doc_id", "licence") == [
        (1, "All-Rights-Reserved")
    ]
