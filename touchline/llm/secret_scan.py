"""Detect credentials in text using known patterns and Shannon entropy.

Known patterns are always reported. In addition, every long run of one character class is a
candidate. A candidate is reported if any sliding window over it reaches the entropy threshold for
that class, unless an allow list match covers it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from touchline.llm.frames import (
    Columns,
    quoted_col,
    apply_text_udf,
    with_text_udf_columns,
)

ENTROPY_KIND = "entropy"
PLACEHOLDER = "[REDACTED]"
SPANS_DDL = "secrets array<struct<kind: string, start: long, end: long>>"


class SecretPattern(NamedTuple):
    """A regex for a known secret format. Its last group is the secret if it meets `min_length`."""

    kind: str
    pattern: str
    min_length: int


class CharacterClass(NamedTuple):
    """An alphabet and its thresholds for entropy-based detection.

    A candidate is a run of at least `window` characters that matches every pattern in `needs`.
    """

    alphabet: str
    window: int
    min_bits: float
    needs: tuple[str, ...]

    @property
    def run(self) -> str:
        """The regex matching at least `window` consecutive characters of the alphabet."""
        return f"[{self.alphabet}]{{{self.window},}}"


class Span(NamedTuple):
    """The location of a finding, as code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int


# Credential assignments, cloud access key ids and long lowercase hexadecimal strings.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]+)", 20),
    SecretPattern("hex", r"([0-9a-f]{24,})", 24),
)

# Hexadecimal, base36 in either case, and base64. About 99% of random windows reach `min_bits`.
CHARACTER_CLASSES = (
    CharacterClass("0-9a-fA-F", 24, 3.0, ("[0-9]", "[a-fA-F]")),
    CharacterClass("0-9A-Z", 20, 3.4, ("[0-9][A-Z]+[0-9]",)),
    CharacterClass("0-9a-z", 24, 3.6, ("[0-9][a-z]+[0-9]",)),
    CharacterClass(
        "0-9A-Za-z+/_-", 24, 3.9, ("(?:[a-z][A-Z].*?){2}", "[0-9][A-Za-z]|[A-Z]{3}")
    ),
)

# Known false positives: UUIDs, integrity hashes, data URIs, alphabet literals and placeholders.
ALLOW_LIST = (
    r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    r"sha(?:1|256|384|512)[-:][0-9A-Za-z+/]+",
    r";base64,[0-9A-Za-z+/]+",
    r"(?i)[\w+/-]{0,64}(?:abcdefghij|0123456789)[\w+/-]*",
    r"(?i)[\w+/-]{0,64}(?:example|placeholder|dummy|changeme)[\w+/-]*",
)


@dataclass(frozen=True)
class SecretRules:
    """Secret detection rules. Entropy findings inside an allow list match are suppressed.

    With `whole_matches`, the span of a known pattern is the full regex match, so an assignment's
    span starts at its keyword. Otherwise it covers only the secret value, which suits redaction.
    """

    shapes: Sequence[SecretPattern] = SECRET_PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST
    whole_matches: bool = False

    def scan(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's findings sorted by start; ties follow pattern order, entropy last."""
        findings: list[list[Span]] = [[] for _ in range(len(texts))]
        for rule in self.shapes:
            for row, match in _iter_regex_matches(texts, rule.pattern):
                start, end = match.span(match.re.groups)
                if end - start >= rule.min_length:
                    offsets = match.span() if self.whole_matches else (start, end)
                    findings[row].append(Span(rule.kind, *offsets))
        high_entropy_runs: dict[int, set[tuple[int, int]]] = {}
        for char_class in self.classes:
            for row, match in _iter_regex_matches(
                texts, char_class.run, *char_class.needs
            ):
                if _is_high_entropy(match[0], char_class):
                    high_entropy_runs.setdefault(row, set()).add(match.span())
        for row, runs in high_entropy_runs.items():
            findings[row] += self._unexplained(texts[row].as_py(), runs, findings[row])
        return [sorted(spans, key=lambda span: span.start) for spans in findings]

    def _unexplained(
        self, text: str, runs: set[tuple[int, int]], pattern_spans: list[Span]
    ) -> list[Span]:
        """Return the runs not contained in a known secret, an allow list match or a longer run."""
        exclusions = [(span.start, span.end) for span in pattern_spans]
        exclusions += [
            match.span()
            for rule in self.allow_list
            for match in re.finditer(rule, text)
        ]
        intervals = [(start, -end, False) for start, end in exclusions]
        intervals += [(start, -end, True) for start, end in runs]
        findings, max_end = [], 0
        for start, negated_end, is_run in sorted(intervals):
            if is_run and -negated_end > max_end:
                findings.append(Span(ENTROPY_KIND, start, -negated_end))
            max_end = max(max_end, -negated_end)
        return findings


def find_secrets(
    docs: DataFrame, rules: SecretRules = SecretRules(), text_col: str = "text"
) -> DataFrame:
    """Add a `secrets` array of (`kind`, `start`, `end`) findings from scanning the full text.

    Null and empty texts get an empty array. Findings of different kinds may overlap. All rows are
    preserved, including duplicates, and an existing `secrets` column is replaced.
    """
    return with_text_udf_columns(
        docs, text_col, lambda texts: [rules.scan(texts)], SPANS_DDL
    )


def redact_secrets(
    docs: DataFrame,
    rules: SecretRules = SecretRules(),
    text_col: str = "text",
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace each secret in `text_col` with the placeholder, merging overlapping spans.

    Texts without secrets (including nulls) and all other columns are unchanged.
    """

    def redact(texts: pa.Array) -> Columns:
        findings = zip(texts, rules.scan(texts), strict=True)
        return [
            [
                _redact_spans(t.as_py(), spans, placeholder) if spans else None
                for t, spans in findings
            ]
        ]

    redacted = apply_text_udf(docs.sparkSession, text_col, redact, "redacted string")[
        "redacted"
    ]
    return docs.withColumn(text_col, coalesce(redacted, quoted_col(text_col)))


def window_entropies(candidate: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy, in bits per character, of each sliding window over a string.

    For character counts c, the entropy is log2(window) - sum(c * log2(c)) / window. Each step
    changes two counts, so the sum is updated in constant time.
    """
    increments = _entropy_increments(window)
    counts = Counter()
    total = 0.0
    for position, incoming_char in enumerate(candidate):
        if position >= window:
            outgoing_char = candidate[position - window]
            counts[outgoing_char] -= 1
            total -= increments[counts[outgoing_char]]
        total += increments[counts[incoming_char]]
        counts[incoming_char] += 1
        if position >= window - 1:
            yield math.log2(window) - total / window


@cache
def _entropy_increments(window: int) -> list[float]:
    """Return the increase in c * log2(c) from c to c + 1 for each count below `window`."""
    return [
        (c + 1) * math.log2(c + 1) - c * math.log2(max(c, 1)) for c in range(window)
    ]


def _is_high_entropy(candidate: str, char_class: CharacterClass) -> bool:
    return all(re.search(pattern, candidate) for pattern in char_class.needs) and any(
        entropy >= char_class.min_bits
        for entropy in window_entropies(candidate, char_class.window)
    )


def _iter_regex_matches(
    texts: pa.Array, pattern: str, *prefilters: str
) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) pairs, prefiltering texts with Arrow's linear-time regex engine."""
    row_indices = pa.array(range(len(texts)), pa.int32())
    for required_pattern in (*prefilters, pattern):
        has_match = pc.match_substring_regex(texts, required_pattern)
        row_indices = row_indices.filter(has_match)
        texts = texts.filter(has_match)
    for row, text in zip(row_indices.to_pylist(), texts.to_pylist(), strict=True):
        for match in re.finditer(pattern, text, re.ASCII):
            yield row, match


def _redact_spans(text: str, spans: Sequence[Span], placeholder: str) -> str:
    parts, position = [], 0
    for _, start, end in spans:
        if start >= position:
            parts += [text[position:start], placeholder]
        position = max(position, end)
    return "".join([*parts, text[position:]])
