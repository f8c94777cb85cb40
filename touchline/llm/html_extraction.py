"""Extract the main text of web pages using per-host consensus on the content container.

Scoring a page in isolation can pick a teaser or a long comment thread over a short article. Pages
from the same host share a template, so each page votes for the path of its top-scoring container,
and its text is then extracted using the host's consensus paths.

Each page is parsed once. Votes are partially aggregated, the number of consensus paths per host is
bounded, and the final extraction slices the stored blocks, so no step collects all of a host's
pages.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, lower, nullif, regexp_extract

from touchline.functions import named
from touchline.llm.frames import Columns, quoted_col, with_text_udf_columns
from touchline.llm.page_outline import parse_outline
from touchline.operators.lookup import lookup_join
from touchline.session import materialize

MIN_VOTES = 2
MIN_VOTE_PERCENT = 10

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#]*@)?(?:www\.)?([^/?#:\s]+)"
_OUTLINE_DDL = (
    "blocks array<string>, best_path long, best_score long, "
    "containers array<struct<path: long, first: int, count: int>>"
)


def extract_main_text(
    pages: DataFrame,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    min_votes: int = MIN_VOTES,
    min_vote_percent: int = MIN_VOTE_PERCENT,
) -> DataFrame:
    """Return `page_id`, `url`, `text`, `n_chars` and `by_consensus` for each input row.

    A consensus path needs at least `min_votes` and `min_vote_percent` of its host's votes. Each
    page uses the highest-ranked consensus path it contains, falling back to its own top-scoring
    container. Ties go to the path with more text. Blocks are joined with newlines, with character
    references decoded and whitespace collapsed.

    Null, empty and boilerplate-only pages produce empty text. Long or deeply nested pages are
    parsed in full. A page without a host uses its own top-scoring container. Null and duplicate
    ids pass through, and each duplicate row casts a vote. Other columns are ignored, and empty
    input returns no rows.
    """
    if not 0 < min_vote_percent <= 100:
        raise ValueError("min_vote_percent must be from 1 to 100")
    pages_with_host = pages.select(
        quoted_col(page_id).alias("page_id"),
        quoted_col(url).alias("url"),
        nullif(regexp_extract(lower(quoted_col(url)), _HOST_PATTERN, 1), lit("")).alias(
            "host"
        ),
        quoted_col(html).alias("html"),
    )
    outlines = materialize(
        with_text_udf_columns(
            pages_with_host, "html", _parse_outlines, _OUTLINE_DDL
        ).drop("html")
    )
    # Materialize so Spark knows the lookup's size before deciding whether to shuffle the pages.
    consensus_paths = materialize(
        _select_consensus_paths(outlines, min_votes, min_vote_percent)
    )
    consensus_path_expr = "get(array_intersect(winners, containers.path), 0)"
    containers_expr = (
        "filter(containers, each -> each.path = coalesce(agreed_path, best_path))"
    )
    blocks_expr = f"flatten(transform({containers_expr}, each -> slice(blocks, each.first + 1, each.count)))"
    return (
        lookup_join(outlines, consensus_paths, ["host"])
        .select("*", *named(agreed_path=consensus_path_expr))
        .select("*", *named(text=rf"array_join({blocks_expr}, '\n')"))
        .select(
            *("page_id", "url", "text"),
            *named(
                n_chars="bigint(length(text))", by_consensus="agreed_path IS NOT NULL"
            ),
        )
    )


def _parse_outlines(pages: pa.Array) -> Columns:
    rows = []
    for html in pages.to_pylist():
        blocks, containers = parse_outline(html)
        best_container = max(containers, key=lambda container: container.score)
        container_spans = [container[:3] for container in containers]
        rows.append(
            (
                blocks,
                best_container.path if blocks else None,
                round(best_container.score),
                container_spans,
            )
        )
    return list(zip(*rows, strict=True))


def _select_consensus_paths(
    outlines: DataFrame, min_votes: int, min_percent: int
) -> DataFrame:
    """Return each host's consensus paths as `winners`, best first; `min_percent` caps the count."""
    path_votes = (
        outlines.filter("host IS NOT NULL AND best_path IS NOT NULL")
        .groupBy("host", "best_path")
        .agg(*named(votes="count(*)", weight="sum(best_score)"))
    )
    host_totals = path_votes.groupBy("host").agg(*named(turnout="sum(votes)"))
    ranked_paths_expr = (
        "sort_array(collect_list(struct(votes, weight, best_path)), false).best_path"
    )
    return (
        lookup_join(path_votes, host_totals, ["host"])
        .filter(f"votes >= {min_votes} AND 100 * votes >= {min_percent} * turnout")
        .groupBy("host")
        .agg(*named(winners=ranked_paths_expr))
    )
