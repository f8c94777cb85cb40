"""Find benchmark items in documents, allowing word substitutions, insertions and deletions.

If an item occurs with at most k edits and is split into k + 1 segments, at least one segment
matches exactly. All segments are searched in one pass, and the window around each hit is verified
with the algorithm from Myers, "A Fast Bit-Vector Algorithm for Approximate String Matching"
(1999). This finds every occurrence within the edit budget, with no false positives.

Texts are compared as lowercase alphanumeric words, so punctuation, case and line breaks do not
count as edits. In scripts written without spaces, each character counts as a word.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, length, struct, xxhash64

from touchline.functions import named
from touchline.llm.frames import (
    Columns,
    quoted_col,
    filter_by_keys,
    map_blocks,
    apply_text_udf,
    clean_text_col,
    with_text_udf_columns,
)
from touchline.llm.text import normalize_text
from touchline.operators.lookup import lookup_join
from touchline.operators.stacking import union_by_name
from touchline.session import materialize

ITEM_BLOCK_CHARS = 2_000_000

# Takes a text and yields (item ID, word count, minimum edit distance) for each item found in it.
SearchFn = Callable[[str], Iterator[tuple[int | None, int, int]]]

# Thai and Lao, kana, and the CJK ideographs.
_MIN_UNSPACED_CODE_POINT = 0x0E00
_UNSPACED_SCRIPT_PATTERN = re.compile("[฀-໿぀-ヿ㐀-鿿]")


@dataclass(frozen=True)
class EditBudget:
    """Edit distance tolerance for matching a benchmark item.

    percent: word edits allowed as a percentage of the item's word count, rounded down.
    min_words: shorter items are skipped because they occur in clean texts by chance.
    """

    percent: int = 20
    min_words: int = 5

    def __post_init__(self) -> None:
        if not 0 <= self.percent < 100 or self.min_words < 1:
            raise ValueError("percent must be from 0 to 99, and min_words positive")

    def edits(self, n_words: int) -> int:
        """Return the maximum number of edits allowed for an item of `n_words` words."""
        return n_words * self.percent // 100


def find_benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    budget: EditBudget = EditBudget(),
    doc_id: str = "doc_id",
    text: str = "text",
    block_chars: int = ITEM_BLOCK_CHARS,
) -> DataFrame:
    """Return one row per input row and matching item, with the minimum word edit `distance`.

    `items` has `item_id` and `text`; items are deduplicated by normalised text, keeping the
    smallest ID. They are broadcast in blocks of about `block_chars` characters, with one document
    scan per block, and no document text is shuffled. The result has `doc_id`, `text_hash` (which
    distinguishes rows that share an ID), `item_id`, `item_words` and `distance`.

    Null and empty texts never match on either side, and long texts are searched in full. Null
    and duplicate IDs are reported unchanged. Other columns are ignored, and the result is empty
    if either input is empty.
    """
    return _find_block_matches(
        docs, _split_item_blocks(items, block_chars), budget, doc_id, text
    )


def contamination_report(
    docs: DataFrame,
    items: DataFrame,
    budget: EditBudget = EditBudget(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the closest item, if any, for each input row.

    Ties are broken by the smallest item ID. Edge cases are handled as in `find_benchmark_matches`.
    """
    matches_df = find_benchmark_matches(docs, items, budget, doc_id, text)
    summary_df = matches_df.groupBy("doc_id", "text_hash").agg(
        *named(
            n_items="count(DISTINCT struct(item_id))",
            best="min(struct(distance, item_id))",
        )
    )
    doc_keys_df = docs.select(inline(array(_row_key(doc_id, text))))
    return lookup_join(
        doc_keys_df, summary_df, ["doc_id", "text_hash"], match_nulls=True
    ).select(
        "doc_id",
        *named(contaminated="n_items IS NOT NULL", n_items="coalesce(n_items, 0)"),
        "best.item_id",
        "best.distance",
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    budget: EditBudget = EditBudget(),
    doc_id: str = "doc_id",
    text: str = "text",
    block_chars: int = ITEM_BLOCK_CHARS,
) -> DataFrame:
    """Drop the rows in which `find_benchmark_matches` finds an item, preserving all columns.

    If the items fit in one block, this is a plain filter with one scan and no shuffle, however
    many rows are dropped. Otherwise, rows that match any block are removed with an anti join.
    """
    blocks = _split_item_blocks(items, block_chars)
    if len(blocks) > 1:
        matched_keys_df = _find_block_matches(
            docs, blocks, budget, doc_id, text
        ).select(struct("doc_id", "text_hash"))
        return filter_by_keys(docs, _row_key(doc_id, text), matched_keys_df, "anti")

    search = _make_search_fn(blocks[0], budget)

    def is_clean(texts: pa.Array) -> Columns:
        return [[not any(search(content)) for content in texts.to_pylist()]]

    return docs.filter(
        apply_text_udf(docs.sparkSession, text, is_clean, "clean boolean")["clean"]
    )


def normalise_text(text: str) -> str:
    """Return the text as lowercase, space-separated words with a leading and trailing space."""
    code_points = normalize_text(text, keep_digits=True)
    normalised = code_points.tobytes().decode("utf-32-le")
    if code_points.max() >= _MIN_UNSPACED_CODE_POINT:
        normalised = " ".join(
            ["", *_UNSPACED_SCRIPT_PATTERN.sub(r" \g<0> ", normalised).split(), ""]
        )
    return normalised


def infix_distance(pattern: Sequence[str], words: Iterable[str]) -> int:
    """Return the minimum edit distance between `pattern` and any contiguous span of `words`.

    Bit i of `vert_pos` or `vert_neg` marks a delta of +1 or -1 from row i to row i + 1 in the
    current distance matrix column, so each word updates a whole column in a few integer operations.
    """
    match_masks: dict[str, int] = {}
    for index, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << index
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) - 1
    vert_pos, vert_neg = all_rows_mask, 0
    min_distance = distance = len(pattern)
    for word in words:
        match_mask = match_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_mask) - bool(horiz_neg & last_row_mask)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & all_rows_mask
        vert_neg = horiz_pos << 1 & diag_zero & all_rows_mask
    return min_distance


class SegmentIndex:
    """Aho-Corasick index of the segments of a block of normalised items, for single-pass search."""

    def __init__(self, items: Sequence[str], budget: EditBudget):
        self._items, self._budget = items, budget
        self._automaton = ahocorasick.Automaton()
        postings_by_segment: dict[str, list[tuple[int, int]]] = {}
        for item_index, item in enumerate(items):
            words = item.split()
            if len(words) >= budget.min_words:
                n_segments = budget.edits(len(words)) + 1
                for start, end in pairwise(
                    len(words) * i // n_segments for i in range(n_segments + 1)
                ):
                    postings_by_segment.setdefault(
                        f" {' '.join(words[start:end])} ", []
                    ).append((item_index, end))
        for segment, postings in postings_by_segment.items():
            self._automaton.add_word(segment, postings)
        self._automaton.make_automaton()

    def search(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield (index, word count, minimum edit distance) per item found in a normalised text."""
        candidate_starts = self._origins(text)
        words = text.split() if candidate_starts else []
        for item_index, starts in candidate_starts.items():
            item_words = self._items[item_index].split()
            max_edits = self._budget.edits(len(item_words))
            windows = _merge_windows(
                (max(pos - max_edits, 0), pos + len(item_words) + max_edits)
                for pos in sorted(starts)
            )
            distance = min(
                infix_distance(item_words, words[start:end]) for start, end in windows
            )
            if distance <= max_edits:
                yield item_index, len(item_words), distance

    def _origins(self, text: str) -> dict[int, set[int]]:
        """Map each item with a segment hit to its candidate start word offsets, assuming no edits."""
        candidate_starts: dict[int, set[int]] = {}
        char_offset = word_offset = 0
        for match_end, postings in (
            self._automaton.iter(text) if len(self._automaton) else ()
        ):
            word_offset += text.count(" ", char_offset, match_end)
            char_offset = match_end
            for item_index, segment_end in postings:
                candidate_starts.setdefault(item_index, set()).add(
                    word_offset - segment_end
                )
        return candidate_starts


def _split_item_blocks(items: DataFrame, block_chars: int) -> list[DataFrame]:
    """Normalise and deduplicate the items, then hash-partition them into one or more blocks."""
    items = items.select(col("item_id").cast("long"), "text")
    items = with_text_udf_columns(items, "text", _normalise_batch, "words string")
    items = materialize(items.groupBy("words").agg(*named(item_id="min(item_id)")))
    n_blocks = max(
        math.ceil((items.agg(F.sum(length("words"))).first()[0] or 0) / block_chars), 1
    )
    return [
        items.filter(f"pmod(xxhash64(words), {n_blocks}) = {block_id}")
        for block_id in range(n_blocks)
    ]


def _make_search_fn(items: DataFrame, budget: EditBudget) -> SearchFn:
    """Broadcast one block of items and return a function that tasks call to search for them."""
    broadcast_items = items.sparkSession.sparkContext.broadcast(
        items.toArrow().to_pydict()
    )

    def search(text: str) -> Iterator[tuple[int | None, int, int]]:
        # A reused Python worker caches the broadcast value, so it builds the index only once.
        block = broadcast_items.value
        if "index" not in block:
            block["index"] = SegmentIndex(block["words"], budget)
        for item_index, n_words, distance in block["index"].search(
            normalise_text(text)
        ):
            yield block["item_id"][item_index], n_words, distance

    return search


def _find_block_matches(
    docs: DataFrame,
    blocks: Sequence[DataFrame],
    budget: EditBudget,
    doc_id: str,
    text: str,
) -> DataFrame:
    keyed_df = docs.select(
        inline(array(_row_key(doc_id, text))), clean_text_col(text).alias("text")
    )
    return union_by_name(
        _search_rows(keyed_df, _make_search_fn(items, budget)) for items in blocks
    )


def _search_rows(df: DataFrame, search: SearchFn) -> DataFrame:
    def search_blocks(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in blocks:
            texts = enumerate(block["text"].to_pylist())
            if matches := [
                (row_index, *match)
                for row_index, text in texts
                for match in search(text)
            ]:
                row_indices, *match_cols = map(list, zip(*matches, strict=True))
                yield block["doc_id"].take(row_indices), block["text_hash"].take(
                    row_indices
                ), *match_cols

    ddl = "doc_id long, text_hash long, item_id long, item_words int, distance int"
    return map_blocks(df, search_blocks, ddl)


def _row_key(doc_id: str, text: str) -> Column:
    return struct(
        quoted_col(doc_id).cast("long").alias("doc_id"),
        xxhash64(quoted_col(text)).alias("text_hash"),
    )


def _normalise_batch(texts: pa.Array) -> Columns:
    return [[normalise_text(text) for text in texts.to_pylist()]]


def _merge_windows(windows: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping windows. Both starts and ends must be in ascending order."""
    merged: list[list[int]] = []
    for start, end in windows:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = end
        else:
            merged.append([start, end])
    return merged
