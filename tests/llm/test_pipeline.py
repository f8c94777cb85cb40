"""End-to-end tests that the packed sequences reflect every pipeline stage."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    encode_text,
    write_table,
)
from touchline.session import materialize

BENCHMARK_ITEM = generate_text(30, 77)
# Fake credential for testing.
TEXT_WITH_SECRET = f"{generate_text(40, 5)} password=hunter2hunter2 end"


def test_packs_only_filtered_deduplicated_and_redacted_documents(spark, tmp_path):
    valid_texts = [
        generate_text(200, 1),
        generate_text(3000, 2, "south"),
        generate_text(50, 3),
        TEXT_WITH_SECRET,
    ]
    rejected_texts = [
        valid_texts[0],
        replace_random_words(valid_texts[1], 5, 1),
        f"{generate_text(50, 4)} {replace_random_words(BENCHMARK_ITEM, 2, 1)}",
        "123",
        None,
    ]
    languages = [
        "north",
        "south",
        None,
        "north",
        "north",
        "south",
        "north",
        "north",
        "north",
    ]
    rows = [
        {"doc_id": doc_id, "text": text, "lang": language}
        for doc_id, (text, language) in enumerate(
            zip([*valid_texts, *rejected_texts], languages, strict=True)
        )
    ]
    write_table(tmp_path, "documents", rows)
    write_table(tmp_path, "benchmark", [{"item_id": 0, "text": BENCHMARK_ITEM}])

    ids_by_doc = defaultdict(list)
    for piece in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    redacted_texts = [
        text.replace("hunter2hunter2", "[REDACTED]") for text in valid_texts
    ]
    assert ids_by_doc == {
        doc_id: encode_text(text, 1) for doc_id, text in enumerate(redacted_texts)
    }


def test_each_stage_handles_edge_case_rows_and_empty_input(spark, tmp_path):
    write_table(tmp_path, "benchmark", [{"item_id": 0, "text": BENCHMARK_ITEM}, {}])
    docs = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            (None, generate_text(20, 1)),
            (30, TEXT_WITH_SECRET),
            (30, TEXT_WITH_SECRET),
        ],
    )
    docs = docs.withColumns({"lang": lit("north"), "n_chars": lit(None).cast("long")})
    stage_outputs = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert stage(spark, docs.filter("false"), str(tmp_path)).count() == 0
        stage_outputs[name] = materialize(stage(spark, docs, str(tmp_path)))
    packed_df = stage_outputs.pop("packing")
    assert all(result.dtypes == docs.dtypes for result in stage_outputs.values())
    assert {name: result.count() for name, result in stage_outputs.items()} == {
        "language_id": 8,
        "near_dedup": 11,
        "decontamination": 12,
        "secret_scan": 12,
    }
    redacted_rows = stage_outputs["secret_scan"].filter("n_chars IS NOT NULL").collect()
    assert [(row.doc_id, row.n_chars - len(row.text)) for row in redacted_rows] == [
        (30, 0)
    ] * 2
    assert packed_df.filter("start = 0").count() == 12
