"""Detect licence notices by the Dice coefficient of word bigrams, using only Spark SQL functions.

A notice may be a whole file, a paragraph, a line or one sentence, so each of those is a passage
that is compared with the templates. A passage of n distinct bigrams can reach a Dice coefficient t
with a template of m only if m * t / (2 - t) <= n <= m * (2 - t) / t, and only if enough of its
bigrams occur in any template. These bounds prune templates before any sets are intersected.

A notice may also span paragraphs or appear inside a sentence, so each template is also compared
with sliding windows of the same word count. Only windows with too few of its bigrams are skipped.

All matching is per row: the templates are literals in the query plan, and there is no shuffle.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Sequence
from itertools import pairwise

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_position,
    array_sort,
    arrays_overlap,
    ceil,
    coalesce,
    concat,
    concat_ws,
    exists,
    flatten,
    from_json,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from touchline.llm.frames import clean_text_col, with_struct_fields
from touchline.llm.licence_templates import SUBSUMED_BY, TEMPLATES, Template

MIN_DICE_PERCENT = 75

_WORD_PATTERN = r"[\p{L}\p{N}]+"
_PASSAGE_DELIMITERS = (r"\n\s*\n", r"\n", r"(?<=[.!?])\s+")
_TEMPLATES_DDL = (
    "array<struct<licence: string, size: int, width: int, bigrams: array<string>>>"
)
_MATCHES_DDL = "array<struct<licence: string, dice: double>>"


def scan_licences(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_dice_percent: int = MIN_DICE_PERCENT,
    text: str = "text",
) -> DataFrame:
    """Add `licences`, the licences matched by a passage or window with a Dice coefficient of at
    least `min_dice_percent`, best first. Licences subsumed by another matched licence sort last.
    `licence` and `dice` hold the top match, or null if there is none.

    Matching ignores case, punctuation, whitespace and the two spellings of "licence". A passage
    matches only its best template, a window is dropped if a better one covers at least half of it,
    and ties are broken by licence name. Null and empty texts match nothing, and long texts are
    scanned in full. All rows are preserved, including duplicates, and existing columns with these
    three names are overwritten.
    """
    if not 0 < min_dice_percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    licence_bigrams = [
        (template.licence, _template_bigrams(template.text)) for template in templates
    ]
    if not all(bigrams for _, bigrams in licence_bigrams):
        raise ValueError("A template needs at least two words")
    prefilter_words = sorted(
        _select_prefilter_words(
            [set(bigrams) for _, bigrams in licence_bigrams], min_dice_percent
        )
    )
    vocabulary = sorted(
        {bigram for _, bigrams in licence_bigrams for bigram in bigrams}
    )
    template_records = [
        {
            "licence": name,
            "size": len(set(bigrams)),
            "width": len(bigrams),
            "bigrams": sorted(set(bigrams)),
        }
        for name, bigrams in licence_bigrams
    ]
    templates_col = from_json(lit(json.dumps(template_records)), _TEMPLATES_DDL)

    def has_prefilter_word(passage: Column) -> Column:
        return exists(_words(passage), lambda word: word.isin(prefilter_words))

    def find_matches(full_text: Column) -> Column:
        passages = concat(
            array(full_text),
            *(split(full_text, delimiter) for delimiter in _PASSAGE_DELIMITERS),
        )
        passages = F.filter(array_distinct(passages), has_prefilter_word)
        bigram_sets = transform(
            passages, lambda passage: array_distinct(_bigrams(passage))
        )
        passage_matches = array_compact(
            transform(
                bigram_sets,
                _make_passage_matcher(templates_col, vocabulary, min_dice_percent),
            )
        )
        windows = _let(
            _bigrams(full_text),
            _make_window_matcher(templates_col, vocabulary, min_dice_percent),
        )
        window_matches = flatten(
            transform(
                _let(sort_array(windows), _group_overlapping_windows),
                _suppress_overlapping_windows,
            )
        )
        ranked = _let(
            array_sort(concat(passage_matches, window_matches)), _deduplicate_by_licence
        )
        ranked = _let(ranked, _sort_subsumed_licences_last)
        return when(has_prefilter_word(full_text), ranked).otherwise(
            array().cast(_MATCHES_DDL)
        )

    def summarise_matches(found: Column) -> Column:
        top_match = get(found, 0)
        return struct(
            top_match["licence"].alias("licence"),
            top_match["dice"].alias("dice"),
            found.alias("licences"),
        )

    normalised_text = replace(lower(clean_text_col(text)), lit("licenc"), lit("licens"))
    return with_struct_fields(
        docs, _let(_let(normalised_text, find_matches), summarise_matches)
    )


def _make_passage_matcher(
    templates: Column, vocabulary: list[str], min_dice_percent: int
) -> Callable:
    """Build a function mapping a passage's bigrams to its best (`rank`, `licence`) match or null."""

    def match_passage(bigrams: Column) -> Column:
        def meets_threshold(overlap: Column, template: Column) -> Column:
            return 200 * overlap.cast("long") >= min_dice_percent * total_size(template)

        def total_size(template: Column) -> Column:
            return size(bigrams).cast("long") + template["size"]

        def find_best_match(vocab_bigrams: Column) -> Column:
            def is_candidate(template: Column) -> Column:
                return meets_threshold(
                    least(size(vocab_bigrams), template["size"]), template
                )

            def score_template(template: Column) -> Column:
                overlap = size(array_intersect(vocab_bigrams, template["bigrams"]))
                rank = (-2 * overlap / total_size(template)).alias("rank")
                match = struct(rank, template["licence"].alias("licence"))
                return when(meets_threshold(overlap, template), match)

            return array_min(
                transform(F.filter(templates, is_candidate), score_template)
            )

        return _let(
            F.filter(bigrams, lambda bigram: bigram.isin(vocabulary)), find_best_match
        )

    return match_passage


def _make_window_matcher(
    templates: Column, vocabulary: list[str], min_dice_percent: int
) -> Callable:
    """Build a function mapping a text's ordered bigrams to all windows matching a template of the
    same width, as (`start`, `width`, `rank`, `licence`). Starts and widths are measured in bigrams.
    """

    def find_matching_windows(bigrams: Column) -> Column:
        def match_template(vocab_positions: Column, template: Column) -> Column:
            width = template["width"]
            template_bigrams = template["bigrams"]
            min_hits = ceil(
                min_dice_percent * template["size"] / (200 - min_dice_percent)
            ).cast("int")

            def find_candidate_starts(hits: Column) -> Column:
                # Start offsets of the windows that have enough hits and whose first hit is `hit`.
                def find_starts_for_hit(hit: Column, i: Column) -> Column:
                    after_previous_hit = get(hits, i - 1) + 1
                    last_required_hit = get(hits, i + min_hits - 1)
                    min_start = greatest(
                        lit(0), after_previous_hit, last_required_hit - width + 1
                    )
                    max_start = least(hit, size(bigrams) - width)
                    return when(
                        last_required_hit.isNotNull() & (min_start <= max_start),
                        sequence(min_start, max_start),
                    )

                return flatten(array_compact(transform(hits, find_starts_for_hit)))

            def match_window_at(start: Column) -> Column:
                def score_window(window: Column) -> Column:
                    overlap = size(array_intersect(window, template_bigrams)).cast(
                        "long"
                    )
                    total_size = size(window).cast("long") + template["size"]
                    match = struct(
                        start.alias("start"),
                        width.alias("width"),
                        (-2 * overlap / total_size).alias("rank"),
                        template["licence"].alias("licence"),
                    )
                    return when(200 * overlap >= min_dice_percent * total_size, match)

                return _let(
                    array_distinct(F.slice(bigrams, start + 1, width)), score_window
                )

            hits = F.filter(
                vocab_positions,
                lambda pos: array_contains(template_bigrams, get(bigrams, pos)),
            )
            return array_compact(
                transform(_let(hits, find_candidate_starts), match_window_at)
            )

        def match_all_templates(vocab_positions: Column) -> Column:
            return flatten(
                transform(
                    templates,
                    lambda template: match_template(vocab_positions, template),
                )
            )

        positions = transform(
            bigrams, lambda bigram, i: when(bigram.isin(vocabulary), i)
        )
        return _let(array_compact(positions), match_all_templates)

    return find_matching_windows


def _group_overlapping_windows(windows: Column) -> Column:
    """Split windows, sorted by start, at gaps no window can span to reduce pairwise comparisons."""

    def find_group_starts(max_width: Column) -> Column:
        def mark_group_start(window: Column, i: Column) -> Column:
            gap = window["start"] - get(windows, i - 1)["start"]
            return when((i == 0) | (gap >= max_width), i)

        return array_compact(transform(windows, mark_group_start))

    def split_groups(group_starts: Column) -> Column:
        def slice_group(start: Column, i: Column) -> Column:
            end = coalesce(get(group_starts, i + 1), size(windows))
            return F.slice(windows, start + 1, end - start)

        return transform(group_starts, slice_group)

    return _let(_let(array_max(windows["width"]), find_group_starts), split_groups)


def _suppress_overlapping_windows(windows: Column) -> Column:
    """Apply non-maximum suppression and return (`rank`, `licence`) for each remaining window.

    Windows are visited by best score, then greatest width, and dropped if a selected window covers
    at least half of them. Otherwise a notice would also match every similarly worded licence.
    """

    def to_sort_key(window: Column) -> Column:
        return struct(
            window["rank"].alias("rank"),
            (-window["width"]).alias("narrowness"),
            window["licence"].alias("licence"),
            window["start"].alias("start"),
            (window["start"] + window["width"]).alias("end"),
        )

    def append_unless_covered(acc: Column, window: Column) -> Column:
        start, end = window["start"], window["end"]

        def covers_half(other: Column) -> Column:
            overlap = least(end, other["end"]) - greatest(start, other["start"])
            return 2 * overlap >= end - start

        return when(exists(acc, covers_half), acc).otherwise(concat(acc, array(window)))

    def select_windows(ranked: Column) -> Column:
        return aggregate(ranked, F.slice(ranked, 1, 0), append_unless_covered)

    return transform(
        _let(sort_array(transform(windows, to_sort_key)), select_windows),
        lambda window: struct(
            window["rank"].alias("rank"), window["licence"].alias("licence")
        ),
    )


def _deduplicate_by_licence(ranked: Column) -> Column:
    best_matches = F.filter(
        ranked,
        lambda match, i: array_position(ranked["licence"], match["licence"]) == i + 1,
    )
    return transform(
        best_matches,
        lambda match: struct(
            match["licence"].alias("licence"), (-match["rank"]).alias("dice")
        ),
    )


def _sort_subsumed_licences_last(found: Column) -> Column:
    def is_subsumed(match: Column) -> Column:
        condition = lit(False)
        for name, subsuming_licences in SUBSUMED_BY.items():
            condition |= (match["licence"] == name) & arrays_overlap(
                found["licence"], lit(subsuming_licences)
            )
        return condition

    return concat(
        F.filter(found, lambda match: ~is_subsumed(match)), F.filter(found, is_subsumed)
    )


def _words(passage: Column) -> Column:
    return regexp_extract_all(passage, lit(_WORD_PATTERN), 0)


def _bigrams(passage: Column) -> Column:
    """Return a passage's word bigrams in order. The passage must contain at least one word."""

    def pair_adjacent_words(words: Column) -> Column:
        next_words = F.slice(words, 2, size(words) - 1)
        return transform(
            next_words, lambda word, i: concat_ws(" ", get(words, i), word)
        )

    return _let(_words(passage), pair_adjacent_words)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `body`; Spark does no subexpression elimination inside lambdas."""
    return get(transform(array(value), body), 0)


def _template_bigrams(text: str) -> list[str]:
    words = regex.findall(_WORD_PATTERN, text.lower().replace("licenc", "licens"))
    return [" ".join(pair) for pair in pairwise(words)]


def _select_prefilter_words(
    bigram_sets: Sequence[set[str]], min_dice_percent: int
) -> set[str]:
    """Select words such that every match contains at least one, so other texts can be skipped.

    A match shares at least t / (2 - t) of a template's bigrams. Long words, which tend to be rare,
    are added until fewer bigrams than that remain uncovered.
    """
    prefilter_words: set[str] = set()
    for bigrams in bigram_sets:
        uncovered = [
            pair for pair in map(str.split, bigrams) if prefilter_words.isdisjoint(pair)
        ]
        while (200 - min_dice_percent) * len(uncovered) >= min_dice_percent * len(
            bigrams
        ):
            counts = Counter(word for pair in uncovered for word in pair)
            prefilter_words.add(
                max((len(word), count, word) for word, count in counts.items())[2]
            )
            uncovered = [pair for pair in uncovered if prefilter_words.isdisjoint(pair)]
    return prefilter_words
