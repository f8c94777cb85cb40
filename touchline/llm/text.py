"""Split batches of text into words, lines and n-grams, as arrays of offsets and 64-bit hashes."""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

SPACE = ord(" ")
_SURROGATES = slice(0xD800, 0xE000)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so every output bit depends on every input bit."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> np.uint64(31)
    return mixed


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return an order-sensitive hash for each window of `n` consecutive hashes."""
    count = max(len(hashes) - n + 1, 0)
    combined = hashes[:count].copy()
    for shift in range(1, n):
        combined *= GOLDEN_RATIO_64
        combined += hashes[shift : shift + count]
    return mix64(combined)


@dataclass(frozen=True)
class TextSpans:
    """Hashed spans of a batch of texts, in order. The spans of text i start at `bounds[i]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each span belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-span values by text."""
        return np.bincount(self.owners, values, len(self.counts))

    def window_starts(self, n: int) -> np.ndarray:
        """Return the start index of every window of `n` spans within a single text."""
        end_text_indices = self.owners[n - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_indices)] == end_text_indices)

    def ngrams(self, n: int) -> TextSpans:
        """Return all n-grams of spans that do not cross a text boundary."""
        starts = self.window_starts(n)
        return TextSpans(
            ngram_hashes(self.hashes, n)[starts], starts.searchsorted(self.bounds)
        )

    def equal_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return index pairs linking duplicate spans in a text; n equal spans give n - 1 pairs."""
        keys = self.hashes + self.owners.astype(np.uint64) * GOLDEN_RATIO_64
        order = keys.argsort()
        keys = keys[order]
        duplicate_indices = np.flatnonzero(keys[1:] == keys[:-1])
        return order[duplicate_indices], order[duplicate_indices + 1]

    def repeats(self) -> np.ndarray:
        """Count the duplicate spans in each text, excluding first occurrences."""
        return np.bincount(
            self.owners[self.equal_pairs()[0]], minlength=len(self.counts)
        )

    def covered_by_repeats(self, n: int) -> np.ndarray:
        """Count the spans in each text covered by an n-gram that is repeated in that text."""
        starts = self.window_starts(n)[np.concatenate(self.ngrams(n).equal_pairs())]
        covered = np.zeros(len(self.hashes), bool)
        for shift in range(n):
            covered[starts + shift] = True
        return np.bincount(self.owners[covered], minlength=len(self.counts))


class Utf8Block:
    """A batch of texts in one UTF-8 byte array, each terminated by a newline."""

    def __init__(self, texts: pa.Array):
        terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        _, offsets, content = terminated.buffers()
        self.offsets = np.frombuffer(offsets, np.int32, len(terminated) + 1).astype(
            np.int64
        )
        self.data = np.frombuffer(content, np.uint8, self.offsets[-1])

    @cached_property
    def is_space(self) -> np.ndarray:
        """A mask of ASCII whitespace bytes: space, and tab through carriage return."""
        return (self.data == SPACE) | ((self.data >= 0x09) & (self.data <= 0x0D))

    @cached_property
    def word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """The start and end byte offsets of whitespace-delimited words."""
        boundaries = np.flatnonzero(np.diff(self.is_space, prepend=True))
        return boundaries[0::2], boundaries[1::2]

    def words(self) -> TextSpans:
        """Return hashed spans for the whitespace-delimited words."""
        return self.pieces(*self.word_spans)

    def lines(self) -> TextSpans:
        """Return hashed spans for the non-blank lines, without trimming whitespace."""
        ends = np.flatnonzero(self.data == ord("\n"))
        starts = np.concatenate([[0], ends[:-1] + 1])
        has_words = np.diff(self.word_spans[0].searchsorted(ends), prepend=0) > 0
        return self.pieces(starts[has_words], ends[has_words])

    def byte_counts(self) -> np.ndarray:
        """Return a histogram of the 256 byte values for each text."""
        texts = np.split(self.data, self.offsets[1:-1])
        return np.stack([np.bincount(text[:-1], minlength=256) for text in texts])

    def pieces(self, starts: np.ndarray, ends: np.ndarray) -> TextSpans:
        """Hash ascending, non-empty byte ranges, eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        chunk_counts = (ends - starts + 7) >> 3
        chunk_ends = np.cumsum(chunk_counts)
        span_ids = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        offsets = (starts - 8 * (chunk_ends - chunk_counts))[span_ids] + 8 * np.arange(
            len(span_ids)
        )
        remaining_bytes = ends[span_ids] - offsets
        chunks = uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        prefix_sums = np.cumsum(
            mix64(chunks + remaining_bytes.astype(np.uint64) * GOLDEN_RATIO_64)
        )
        hashes = np.diff(prefix_sums[chunk_ends - 1], prepend=np.uint64(0))
        return TextSpans(hashes, starts.searchsorted(self.offsets))


def normalize_text(text: str, keep_digits: bool) -> np.ndarray:
    """Return the lowercased words as code points, with one space between them and at each end."""
    code_points = _normalization_table(keep_digits).take(
        np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    )
    keep_mask = code_points != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[0] = True
    return code_points[keep_mask]


@cache
def _normalization_table(keep_digits: bool) -> np.ndarray:
    """Build a code point lookup table mapping word characters to lowercase and others to space."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[_SURROGATES] = SPACE
    non_word_pattern = r"[^\pL\pM\pN]" if keep_digits else r"[^\pL\pM]"
    all_chars = pa.array([code_points.tobytes().decode("utf-32-le")])
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(all_chars, non_word_pattern, " ")
    )
    return np.frombuffer(normalized[0].as_py().encode("utf-32-le"), "<u4")
