"""Tests for main-text extraction from synthetic pages, with and without host-level consensus."""

from __future__ import annotations

import html
import re

import pytest

from tests.llm.support import generate_text, read_rows
from tests.support import index_by_key, to_sorted_tuples
from touchline.llm import queries
from touchline.llm.html_extraction import extract_main_text
from touchline.session import create_report_df

LONG_TEXT = " ".join(generate_text(80, 1).split())
BOILERPLATE_PAGE = f"""<html><head><title>Site</title><script>a = "</p>";</script></head>
<body class="nav-open"><header><h1>Site</h1></header><div id="cookieNotice">{LONG_TEXT}</div>
<div class="page has-sidebar"><ul><li><a href="/">Home</a><li><a href="/a">About</a></ul>
<div class="post post-17"><h2>Tom &amp; Jerry&#33;</h2><p>One <b>bo</b>ld\n\t <a href="/x">link</a>.
<span class="ad">Buy <span>it</span> now</span><div class="ad-slot">{LONG_TEXT}</div><!-- no -->
<p hidden>No<p>Two &lt;p&gt;<form><label>Mail</label><input></form><ul><li>a<li>b</ul>
<section id="comments"><article><p>{LONG_TEXT}</p></article></section></div>
<aside>{LONG_TEXT}</aside></div><footer>{LONG_TEXT}</footer>"""
EXTRACTION_CASES = [
    (BOILERPLATE_PAGE, "Tom & Jerry!\nOne bold link.\nTwo <p>\na\nb"),
    (
        "<article><h1>T</h1><section><p>a a a<p>b b b</section><section><p>c<p>d</section>",
        "T\na a a\nb b b\nc\nd",
    ),
    ("<form><div class='sidebar-wrap'><main><p>Inside</main></div></form>", "Inside"),
    ("<form><nav>Menu</nav><article><p>Inside</article></form>", "Inside"),
    (
        "<div class='sidebar-right'><div id='story'><h1>Title</h1><p>Inside",
        "Title\nInside",
    ),
    (
        f"<div>A notice</div><div><p>{LONG_TEXT}<p>end</div><div>Small print</div>",
        f"{LONG_TEXT}\nend",
    ),
    (
        f"<div class='part'><p>{LONG_TEXT}<p>and</div>Buy<div class='part'>end",
        f"{LONG_TEXT}\nand\nend",
    ),
    ("<h2 id='related-work'>Related work</h2><p>None", "Related work\nNone"),
    (
        "<div class='css-1ad3f'><p>Kept<div class='ad300x250'>Buy</div><p>too",
        "Kept\ntoo",
    ),
    ("<div class='story ad-free'><p>Kept<div id='ad2'>Buy</div><p>too", "Kept\ntoo"),
    ("<article><header><h1>Title</h1><p>Share this</header><p>Body", "Title\nBody"),
    ("<article><header hidden><h1>Title</h1></header><p>Body", "Body"),
    (
        f"<article><h1>T</h1><p>Lead<div class='entry'><p>{LONG_TEXT}<p>end",
        f"T\nLead\n{LONG_TEXT}\nend",
    ),
    (
        f"<div class='k'><h1>T</h1><p>{LONG_TEXT}</div><div class='m'>"
        + f"<div>Al<p>{LONG_TEXT}</div>" * 2,
        f"T\n{LONG_TEXT}",
    ),
    ("<p>Before <button><div>Press</div></button> after", "Before after"),
    ("just <i>text</i> <![odd[x]]>", "just text"),
    ("<div>" * 5000 + "deep", "deep"),
    (f"<p>{LONG_TEXT}" * 2000, "\n".join([LONG_TEXT] * 2000)),
    ("<nav>Menu</nav><footer>Foot</footer>", ""),
    ("", ""),
    (None, ""),
]


def extract_pages(spark, rows):
    pages_df = create_report_df(
        spark, rows, "page_id long, url string, html string"
    ).coalesce(2)
    return extract_main_text(
        pages_df.selectExpr("*", "1 AS text", "2 AS host", "3 AS blocks")
    )


def test_pages_without_host_are_extracted_without_consensus(spark):
    rows = [(i, None, page) for i, (page, _) in enumerate(EXTRACTION_CASES)]
    actual = to_sorted_tuples(
        extract_pages(spark, rows), "page_id", "text", "n_chars", "by_consensus"
    )
    assert actual == [
        (i, text, len(text), False) for i, (_, text) in enumerate(EXTRACTION_CASES)
    ]


@pytest.mark.parametrize("broadcast_bytes", [-1, 10_000_000])
def test_host_consensus_selects_article_over_longer_teaser(
    spark, configure, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})

    def build_page(index: int, article: str) -> str:
        teaser = (
            "<div class='k'><p>a teaser of middling length<p>and one more of them</div>"
        )
        return f"<div class='z-{index} v{index}'><p>{article}<p>{article}</div>{teaser}"

    rows = [
        (i, f"https://www.Site.test:80/{i}", build_page(i, LONG_TEXT)) for i in range(8)
    ]
    rows += [(None, "http://site.test/short", build_page(8, "Hi"))] * 2
    rows += [
        (9, "http://site.test/blank", build_page(9, "")),
        (10, "site.test/other", "<main>Own"),
    ]
    rows += [(11, "http://alone.test/", build_page(11, "Hi"))]
    actual = to_sorted_tuples(
        extract_pages(spark, rows), "page_id", "text", "by_consensus"
    )
    assert actual == [
        *[(None, "Hi\nHi", True)] * 2,
        *((i, f"{LONG_TEXT}\n{LONG_TEXT}", True) for i in range(8)),
        (9, "", True),
        (10, "Own", False),
        (11, "a teaser of middling length\nand one more of them", False),
    ]


@pytest.mark.parametrize("with_host", [False, True])
def test_merges_article_split_across_siblings_without_id_or_class(spark, with_host):
    first_html = f"<h1>T</h1><p>{'a' * 1000}</p>"
    second_html = f"<h2>U</h2><p>{'b' * 800}</p>"
    first_text = f"T\n{'a' * 1000}"
    full_text = f"{first_text}\nU\n{'b' * 800}"
    cases = [
        ("<main><section>{}</section><section>{}</section></main>", full_text),
        ("<main><div>{}</div><div>{}</div></main>", full_text),
        ("<div id='content'><div>{}</div><div>{}</div></div>", full_text),
        ("<section><div>{}</div></section><section><div>{}</div></section>", full_text),
        (
            "<div><section>{}</section><section>{}</section></div><div><section>Small print",
            full_text,
        ),
        ("<main><article>{}</article><article>{}</article></main>", first_text),
    ]
    rows = [
        (
            i,
            f"http://site{i}.test/" if with_host else None,
            layout.format(first_html, second_html),
        )
        for i, (layout, _) in enumerate(cases)
    ]
    actual = to_sorted_tuples(
        extract_pages(spark, rows * 2), "page_id", "text", "by_consensus"
    )
    assert actual == sorted(
        [(i, text, with_host) for i, (_, text) in enumerate(cases)] * 2
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_pages(spark, []).count() == 0


def test_extracts_article_from_every_corpus_page(spark, corpus):
    rows_by_id = index_by_key(queries.page_main_texts(spark, str(corpus)), "page_id")
    for page in read_rows(corpus, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert rows_by_id[page["page_id"]][1:4] == (page["url"], text, len(text))
