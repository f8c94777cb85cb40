"""Tests for pruned licence matching against a brute-force scan of every passage and window."""

from __future__ import annotations

import re
from itertools import pairwise

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    read_rows,
)
from tests.support import index_by_key, get_physical_plan
from touchline.llm import queries
from touchline.llm.licence_scan import scan_licences
from touchline.llm.licence_templates import TEMPLATES, LICENCE_TEXTS, Template

# The standard BSD-2-Clause file with a fictitious copyright holder.
BSD_FILE = """Copyright (c) Example Holder and individual contributors.
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

    1. Redistributions of source code must retain the above copyright notice,
       this list of conditions and the following disclaimer.

    2. Redistributions in binary form must reproduce the above copyright
       notice, this list of conditions and the following disclaimer in the
       documentation and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""


def word_bigrams(text: str) -> list[tuple[str, str]]:
    return list(
        pairwise(re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens")))
    )


def bigram_set(text: str) -> set[tuple[str, str]]:
    return set(word_bigrams(text))


def brute_force_licence_matches(text: str) -> list[tuple[str, float]]:
    bigrams = word_bigrams(text)
    candidates = []
    selected = []
    for name, template_text in TEMPLATES:
        template_bigrams = bigram_set(template_text)
        width = len(word_bigrams(template_text))
        if template_bigrams.isdisjoint(bigrams):
            continue
        for start in range(len(bigrams) - width + 1):
            window_bigrams = set(bigrams[start : start + width])
            if (
                dice := 2
                * len(window_bigrams & template_bigrams)
                / (len(window_bigrams) + len(template_bigrams))
            ) >= 0.75:
                candidates.append((name, dice, set(range(start, start + width))))
    for name, dice, span in sorted(
        candidates, key=lambda w: (-w[1], -len(w[2]), w[0], min(w[2]))
    ):
        if all(2 * len(span & other_span) < len(span) for *_, other_span in selected):
            selected.append((name, dice, span))
    return [(name, dice) for name, dice, _ in selected]


def licences_by_all_templates(text: str | None) -> list[tuple[str, float]]:
    templates = [(name, bigram_set(template_text)) for name, template_text in TEMPLATES]
    separators = (r"\n\s*\n", r"\n", r"(?<=[.!?])\s+")
    best_scores = {}
    for passage in {
        text or "",
        *(part for separator in separators for part in re.split(separator, text or "")),
    }:
        bigrams = bigram_set(passage)
        neg_dice, name = min(
            (-2 * len(bigrams & t) / (len(bigrams) + len(t)), name)
            for name, t in templates
        )
        if -neg_dice >= 0.75:
            best_scores[name] = max(best_scores.get(name, 0), -neg_dice)
    for name, dice in brute_force_licence_matches(text or ""):
        best_scores[name] = max(best_scores.get(name, 0), dice)
    return sorted(best_scores.items(), key=lambda match: (-match[1], match[0]))


def test_pruned_scan_matches_brute_force(spark):
    edited_texts = [
        replace_random_words(text, n, n)
        for text in LICENCE_TEXTS.values()
        for n in (1, 3)
    ]
    truncated_texts = [
        " ".join(text.split()[: len(text.split()) * 2 // 3]) for _, text in TEMPLATES
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *edited_texts,
        *truncated_texts,
        *(f"{generate_text(30, 1)}\n\n{text}" for _, text in TEMPLATES),
    ]
    scanned_df = scan_licences(documents(spark, texts))
    actual = [list(map(tuple, row.licences)) for row in scanned_df.collect()]
    assert actual == list(map(licences_by_all_templates, texts))
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(scanned_df))


def test_detects_notices_at_any_position(spark):
    cases = [
        ("Some words first. RELEASED under the MIT licence! And after.", "MIT"),
        (
            f"{generate_text(30_000, 1)}\nLicensed under the GNU General Public License version 2",
            "GPL-2.0",
        ),
        ("# SPDX-License-Identifier: BSD-3-Clause\nimport os", "BSD-3-Clause"),
        ("Licensed under CC BY-SA 4.0.\nAll rights reserved.", "All-Rights-Reserved"),
        (
            "He was released under the terms of his parole, and his licence was returned.",
            None,
        ),
    ] * 2
    docs = documents(spark, [(None, text) for text, _ in cases]).selectExpr(
        "*", "1 AS Licence"
    )
    scanned_df = scan_licences(docs)
    assert [row.licence for row in scanned_df.collect()] == [
        licence for _, licence in cases
    ]
    assert scanned_df.columns == [*docs.columns[:-1], "licence", "dice", "licences"]


def scan(spark, texts) -> list[list[tuple[str, float]]]:
    rows = scan_licences(documents(spark, texts)).collect()
    return [list(map(tuple, row.licences)) for row in rows]


def test_detects_licence_text_spanning_paragraphs(spark):
    third_clause = f"    3. {LICENCE_TEXTS['BSD-3-Clause']}\n\nTHIS SOFTWARE IS"
    assert scan(
        spark, [BSD_FILE, BSD_FILE.replace("THIS SOFTWARE IS", third_clause)]
    ) == [
        [("BSD-2-Clause", 1), ("All-Rights-Reserved", 1)],
        [("BSD-3-Clause", 1), ("All-Rights-Reserved", 1), ("BSD-2-Clause", 1)],
    ]


def test_notice_inside_sentence_matches_only_its_own_licence(spark):
    sentence = (
        "This project and all of its manuals are {} as the file next to them explains."
    )
    texts = [
        sentence.format(" ".join(re.findall(r"\w+", text))) for _, text in TEMPLATES
    ]
    dual_licence_text = sentence.format(
        "licensed under the MIT License released under the ISC License " * 200
    )
    expected = [[(name, 1)] for name, _ in TEMPLATES]
    assert scan(spark, [*texts, dual_licence_text]) == [
        *expected,
        [("ISC", 1), ("MIT", 1)],
    ]


def test_pruning_preserves_sliding_window_matches(spark):
    # Corrupt the notices with synthetic word substitutions.
    edited_texts = [
        replace_random_words(text, 1 + len(text.split()) // 12, i)
        for i, (_, text) in enumerate(TEMPLATES)
    ]
    texts = [
        f"{generate_text(i % 3 * 4, i)} {text} {generate_text(i % 2 * 90, i)} {edited_texts[i - 20]} {generate_text(i % 5, i)}"
        for i, text in enumerate(edited_texts)
    ]
    assert scan(spark, texts) == list(map(licences_by_all_templates, texts))


def test_handles_empty_inputs_and_rejects_invalid_templates(spark):
    assert scan_licences(documents(spark, [])).collect() == []
    assert (
        scan_licences(documents(spark, ["All rights reserved."]), []).first().licences
        == []
    )
    with pytest.raises(ValueError):
        scan_licences(documents(spark, []), [Template("Short", "word")])


def test_detected_licences_match_corpus_notices(spark, corpus):
    licence_by_phrase = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "General Public License": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "rights reserved": "All-Rights-Reserved",
    }
    rows_by_id = index_by_key(queries.document_licences(spark, str(corpus)), "doc_id")
    assert {row.licence for row in rows_by_id.values()} == {
        None,
        *licence_by_phrase.values(),
    }
    for row in read_rows(corpus, "documents"):
        expected = {
            licence
            for phrase, licence in licence_by_phrase.items()
            if phrase in row["text"]
        }
        assert {
            match.licence for match in rows_by_id[row["doc_id"]].licences
        } == expected
