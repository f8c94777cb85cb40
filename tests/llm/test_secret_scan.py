"""Test secret detection against reference regexes and a direct Shannon entropy calculation.

All keys, tokens and passwords in this file are fake test data.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    write_table,
)
from tests.support import index_by_key, to_sorted_tuples
from touchline.llm import queries
from touchline.llm.secret_scan import (
    SecretRules,
    find_secrets,
    redact_secrets,
    window_entropies,
)

HEX_SECRET = "9f3c01ab77de42c58e6b0d1f"
RANDOM_KEY = "q7ZxT2mK9vLp4RwB8nYc1HdJ5sGf"
ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def reference_secret_spans(text: str) -> list[tuple[str, int, int]]:
    assignments = re.finditer(ASSIGNMENT_PATTERN, text, re.ASCII | re.IGNORECASE)
    spans = [("assign", *match.span()) for match in assignments if len(match[2]) >= 6]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_text(text: str) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for kind, start, end in SecretRules().scan(pa.array([text]))[0]
    ]


@settings(deadline=None, database=None)
@given(st.text("abc1", max_size=40), st.integers(1, 12))
def test_incremental_entropy_matches_full_recomputation(text, window):
    windows = (text[start : start + window] for start in range(len(text) - window + 1))
    distributions = (
        [count / window for count in Counter(chars).values()] for chars in windows
    )
    expected = [-sum(p * math.log2(p) for p in probs) for probs in distributions]
    assert list(window_entropies(text, window)) == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    "alphabet",
    [
        "0123456789ABCDEF",
        string.ascii_uppercase + string.digits,
        string.ascii_lowercase + string.digits,
        string.ascii_letters + string.digits + "+/",
    ],
)
def test_detects_random_keys_for_each_alphabet(alphabet):
    rng = random.Random(1)
    keys = ["".join(rng.choices(alphabet, k=32)) for _ in range(300)]
    assert sum(scan_text(f"é {key}.") == [("entropy", key)] for key in keys) >= 294


@pytest.mark.parametrize(
    "harmless",
    [
        "Donaudampfschifffahrtsgesellschaft AbstractSingletonProxyFactoryBean",
        "https://site.test/questions/12345/how-to-fix-a-broken-pipe",
        "A1A1A1A1A1A1A1A1A1A1A1A1A1A1A1A1",
        "3F2504E0-4F89-41D3-9A0C-0305E82C3301",
        f"integrity=sha384-{RANDOM_KEY} data:image/png;base64,{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    ],
)
def test_harmless_strings_are_not_flagged(harmless):
    assert scan_text(harmless) == []


def test_sliding_window_detects_padded_key_and_known_patterns_bypass_allowlist():
    padded = "x" * 500 + RANDOM_KEY + "x" * 500
    assert scan_text(padded) == [("entropy", padded)]
    assert scan_text(f"token={RANDOM_KEY}EXAMPLE") == [
        ("assign", f"{RANDOM_KEY}EXAMPLE")
    ]


def test_secret_findings_match_reference_regexes(spark, corpus, tmp_path):
    tricky_texts = [
        f'\U0001f600 Api_Key" : "{HEX_SECRET}" {HEX_SECRET[1:]} AKIA{"Z" * 16} AKIA{"Z" * 15}',
        "token=token=abcdef secret=12345 passwd = 'pass.word' toKen=abcdefg",
        "token=token: abcdefg",
        f"{generate_text(50_000, 1)} {RANDOM_KEY} password:{HEX_SECRET}",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *tricky_texts,
        *(row["text"] for row in read_rows(corpus, "documents")),
    ]
    write_table(
        tmp_path, "documents", [{"doc_id": n, "text": t} for n, t in enumerate(texts)]
    )
    findings = index_by_key(queries.secret_findings(spark, str(tmp_path)), "doc_id")
    for doc_id, text in enumerate(texts):
        spans = reference_secret_spans(text or "")
        counts = Counter(s[0] for s in spans)
        serialized_spans = ",".join("%s:%d:%d" % s for s in spans)
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert findings[doc_id][1:5] == (
            counts["assign"],
            counts["access"],
            counts["hex"],
            digest,
        )
        assert (
            re.sub(r"entropy:\d+:\d+,", "", findings[doc_id].spans) == serialized_spans
        )
    assert sum("entropy" in row.spans for row in findings.values()) == 1


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    write_table(
        tmp_path,
        "documents",
        [{"doc_id": 1, "text": f'é token = "{HEX_SECRET}" secret=12345'}],
    )
    finding = queries.secret_findings(spark, str(tmp_path)).first()
    serialized_spans = "assign:2:35,hex:11:35"
    assert finding[1:] == (
        1,
        0,
        1,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_redaction_replaces_only_secrets(spark):
    raw_text = f'é token = "{HEX_SECRET}" and {RANDOM_KEY}'
    expected_text = 'é token = "[REDACTED]" and [REDACTED]'
    redacted_df = redact_secrets(
        documents(spark, [*EDGE_CASE_TEXTS, (None, raw_text), (None, raw_text)])
    )
    assert to_sorted_tuples(redacted_df) == to_sorted_tuples(
        documents(spark, [*EDGE_CASE_TEXTS, *[(None, expected_text)] * 2])
    )
    assert not any(row.secrets for row in find_secrets(redacted_df).collect())
    assert find_secrets(documents(spark, [])).collect() == []
