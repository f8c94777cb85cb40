"""Parse an HTML page into text blocks and candidate main-content containers.

Boilerplate such as menus, ads and comments is detected by tag, role, class or id and removed. A
container is identified by its path from the root, normalised to be the same on every page of a
template: tags and class names are included, while positions and numbers are ignored. Generated
names such as `css-1ad3f` distinguish containers but are excluded from keyword matching.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import xxhash


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML tags grouped by their role in the page structure.
CONTAINER_TAGS = _name_set("article body center div main section table td")
PARAGRAPH_TAGS = _name_set(
    "address caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary"
)
GROUPING_TAGS = _name_set(
    "blockquote details dl fieldset figure form hgroup ol tbody tfoot th thead tr ul"
)
BOILERPLATE_TAGS = _name_set("aside dialog footer header menu nav")
IGNORED_TAGS = _name_set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video"
)
VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
BLOCK_TAGS = CONTAINER_TAGS | PARAGRAPH_TAGS | GROUPING_TAGS | BOILERPLATE_TAGS
HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# ARIA roles and class/id keywords that indicate boilerplate or content.
BOILERPLATE_ROLES = _name_set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search"
)
BOILERPLATE_WORDS = _name_set(
    "ad ads adv advert advertisement advertisements advertising adverts aside banner breadcrumb "
    "breadcrumbs comment commentlist comments consent cookie cookies copyright disclaimer foot "
    "footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices "
    "pager pagination popup promo related replies reply respond share sharing sidebar sidenav "
    "signup social sponsor sponsored submenu subnav subscribe toolbar topbar topnav trending widget"
)
CONTENT_WORDS = _name_set("article body content entry main post story text")
# A name containing one of these describes a layout or topic, e.g. "has-sidebar" or "tag-cookies".
QUALIFIER_WORDS = _name_set("category enabled format free has no tag with without")
# A letter after a digit indicates a generated name, except in dimensions such as 300x250.
_GENERATED_NAME_PATTERN = re.compile(r"[0-9](?!x[0-9]+$)[A-Za-z]")

# Fraction of a score propagated to the parent container, and multipliers for content markers.
SCORE_DECAY = 0.6
ARTICLE_BONUS = 2.0
CONTENT_BONUS = 1.5
MAX_LINK_DENSITY = 0.7


class Container(NamedTuple):
    """An element spanning `count` blocks from index `first`; `named` if it has a class or id.

    Containers with the same `series` are parts of the same text.
    """

    path: int
    first: int
    count: int
    score: float
    named: bool
    series: int


class _ElementFeatures(NamedTuple):
    """Features of an element's tag and attributes. `step` is its normalised path segment."""

    step: str
    bonus: float
    furniture: bool
    may_wrap_page: bool
    is_header: bool


@dataclass(slots=True)
class _Element:
    tag: str
    path: int
    marks: _ElementFeatures
    first_block: int
    first_container: int
    series: int = 0
    # Child count per path segment, excluding children that are parts of the same text.
    steps: dict[str, int] = field(default_factory=dict)
    score: float = 0.0
    # Score contributed by paragraphs and headings that are direct children.
    own_score: float = 0.0
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    holds_main: bool = False
    holds_content: bool = False
    # Text of the first descendant <h1>, and whether any <h1> is a direct child.
    title: Sequence[str] = ()
    owns_title: bool = False


def parse_outline(html: str) -> tuple[list[str], list[Container]]:
    """Return a page's text blocks and containers, both in order.

    Among unnamed containers with the same path, only the highest-scoring one and the others in its
    series are returned, as there is no evidence that the rest contain the same kind of text.
    """
    parser = _OutlineParser()
    parser.feed(html)
    parser.close()
    while parser.open:
        parser.leave()
    best_by_path = {c.path: c for c in sorted(parser.containers, key=lambda c: c.score)}
    candidates = [
        c
        for c in parser.containers
        if c.named or c.series == best_by_path[c.path].series
    ]
    return parser.blocks, candidates


class _OutlineParser(HTMLParser):
    """Collects text blocks, discarding those of elements later classified as boilerplate."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[str] = []
        self.containers: list[Container] = []
        self.open = [_Element("body", 0, _extract_element_features("body", ()), 0, 0)]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._in_link = False
        self._link_chars = 0
        # Nesting depth of inline boilerplate, which is skipped without ending the enclosing block.
        self._muted = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr"):
                self._end_block()
            return
        if tag in BLOCK_TAGS:
            self._end_block()
            while self.open[-1].tag == "p" or self.open[-1].tag in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self.leave()
        parent = self.open[-1]
        if tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
            parent.links += self._in_link
        features = _extract_element_features(
            tag, tuple(attribute for attribute in attrs if attribute[0] != "href")
        )
        # Track an inline element only if it is boilerplate or its end tag could close an ancestor.
        if tag in BLOCK_TAGS or features.furniture or self._open_tags[tag]:
            path = xxhash.xxh64_intdigest(features.step, parent.path) >> 1
            start_indices = len(self.blocks), len(self.containers)
            self.open.append(
                _Element(
                    tag,
                    path,
                    features,
                    *start_indices,
                    _assign_series(tag, features, parent),
                )
            )
            self._open_tags[tag] += 1
            self._muted += features.furniture and tag not in BLOCK_TAGS

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag in HEADING_TAGS and self.open[-1].tag in HEADING_TAGS:
            tag = self.open[-1].tag
        if self._open_tags[tag]:
            while self.leave() != tag:
                pass
        elif tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._muted:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do; the base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def leave(self) -> str:
        """Close the innermost open element and return its tag."""
        element = self.open[-1]
        if element.tag in BLOCK_TAGS:
            self._end_block()
        self.open.pop()
        self._open_tags[element.tag] -= 1
        self._muted -= element.marks.furniture and element.tag not in BLOCK_TAGS
        if self.open and _is_boilerplate(element):
            self._take_back(element)
            return element.tag
        if element.tag == "h1":
            element.title = element.title or self.blocks[element.first_block :]
        if element.tag in CONTAINER_TAGS:
            self._add_container(element)
        if self.open:
            _propagate_to_parent(element, self.open[-1])
        return element.tag

    def _take_back(self, element: _Element) -> None:
        """Discard an element's blocks and containers, keeping the title of an article header."""
        del self.blocks[element.first_block :]
        del self.containers[element.first_container :]
        if element.marks.is_header and self._open_tags["article"]:
            self.blocks += element.title
            self.open[-1].title = self.open[-1].title or element.title

    def _add_container(self, element: _Element) -> None:
        first, (path_segment, bonus, *_) = element.first_block, element.marks
        count = len(self.blocks) - first
        # As a fallback for uninformative names, paragraphs next to the title get double weight.
        score = max(
            element.score * bonus,
            element.score + element.owns_title * element.own_score,
        )
        is_named = "." in path_segment
        self.containers.append(
            Container(element.path, first, count, score, is_named, element.series)
        )
        # Skip the decay for a single-block wrapper, which is effectively a paragraph, and for the
        # children of an article, so that the article keeps its title and lead.
        is_article_child = self.open and self.open[-1].tag == "article"
        element.score *= (
            SCORE_DECAY if (count > 1 or bonus > 1) and not is_article_child else 1
        )

    def _end_block(self) -> None:
        if self._muted or not self._parts:
            return
        element = self.open[-1]
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(text)
            link_chars = min(self._link_chars, len(text))
            element.score += len(text) - 0.9 * link_chars
            element.chars += len(text)
            element.link_chars += link_chars
        self._parts, self._link_chars = [], 0


def _assign_series(tag: str, features: _ElementFeatures, parent: _Element) -> int:
    """Return the series id of a parent's next child: a path hash that includes sibling positions.

    Position is ignored for parts of the same text: sibling sections, and the children of an element
    marked as content. An article always gets its own series.
    """
    position = 0
    if tag == "article" or (tag != "section" and parent.marks.bonus == 1):
        position = parent.steps[features.step] = parent.steps.get(features.step, 0) + 1
    return xxhash.xxh64_intdigest(f"{features.step} {position}", parent.series)


def _propagate_to_parent(element: _Element, parent: _Element) -> None:
    """Merge a closed element's score, counts, flags and title into its parent."""
    parent.score += element.score
    parent.own_score += element.score if element.tag in PARAGRAPH_TAGS else 0
    parent.chars += element.chars
    parent.link_chars += element.link_chars
    parent.links += element.links
    parent.holds_main |= element.holds_main or element.tag == "main"
    parent.holds_content |= element.holds_content or element.marks.bonus > 1
    parent.title = parent.title or element.title
    parent.owns_title |= element.tag == "h1"


def _is_boilerplate(element: _Element) -> bool:
    """Return whether an element is boilerplate or a link list, excluding whole-page wrappers."""
    features, tag = element.marks, element.tag
    wrapper_signals = (
        bool(element.title) + element.holds_content + (tag in ("article", "form"))
    )
    if element.holds_main or (features.may_wrap_page and wrapper_signals > 1):
        return False
    is_list = (
        features.bonus == 1
        and tag in ("div", "ol", "section", "td", "ul")
        and element.links > 1
    )
    return features.furniture or (
        is_list and element.link_chars > MAX_LINK_DENSITY * element.chars
    )


@lru_cache(maxsize=4096)
def _extract_element_features(
    tag: str, attrs: tuple[tuple[str, str | None], ...]
) -> _ElementFeatures:
    values = {name: value or "" for name, value in attrs}
    classes = values.get("class", "").split()
    role = values.get("role", "").lower()
    names = [
        name for name in (*classes, values.get("id", "")) if _has_no_qualifiers(name)
    ]
    parts = (part for name in names for part in re.findall("[A-Za-z0-9]+", name))
    words = {
        word
        for part in parts
        if not _GENERATED_NAME_PATTERN.search(part)
        for word in _words(part)
    }
    label = next(filter(None, map(_words, names)), [])

    is_hidden = "hidden" in values or values.get("aria-hidden") == "true"
    is_hidden |= "display:none" in values.get("style", "").replace(" ", "").lower()
    # A heading's id is a slug of its text, e.g. "related-work", and does not indicate its role.
    is_exempt = tag == "main" or tag in HEADING_TAGS
    likely_boilerplate = tag == "form" or not (
        is_exempt or BOILERPLATE_WORDS.isdisjoint(words)
    )
    known_boilerplate = (
        is_hidden
        or tag in BOILERPLATE_TAGS
        or tag in IGNORED_TAGS
        or role in BOILERPLATE_ROLES
    )
    if tag == "article" or values.get("itemprop") == "articleBody":
        bonus = ARTICLE_BONUS
    else:
        bonus = CONTENT_BONUS if "main" in (tag, role) or words & CONTENT_WORDS else 1.0
    is_header = not is_hidden and "header" in (tag, *words)
    return _ElementFeatures(
        ".".join([tag, *label]),
        bonus,
        known_boilerplate or likely_boilerplate,
        not known_boilerplate,
        is_header,
    )


def _words(name: str) -> list[str]:
    return [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)]


def _has_no_qualifiers(name: str) -> bool:
    return QUALIFIER_WORDS.isdisjoint(_words(name))
