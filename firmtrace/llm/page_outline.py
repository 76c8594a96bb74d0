"""Parsing of a web page into a tree of layout nodes (branches) and their text blocks.

Plain paragraphs, headings and list items are treated as content of the enclosing branch, so the outline does
not depend on article length. Other elements are identified by tag, labels and position among matching siblings.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

from xxhash import xxh3_64_intdigest

# Branch classes, inferred from the tag or role, or less reliably from a class or id keyword (*_LABEL).
# FURNITURE means boilerplate.
PLAIN, ARTICLE, ARTICLE_LABEL, FURNITURE, FURNITURE_LABEL = range(5)

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT_BLOCKS = _HEADINGS | frozenset(
    "p pre blockquote li dt dd caption figcaption summary address".split()
)
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside dialog".split())
_CONTAINER_TAGS = _BOILERPLATE_TAGS | frozenset(
    "main article section div center form fieldset details figure hgroup ul ol dl table tr td th".split()
)
_TABLE_PARTS = frozenset("tr td th".split())
_LINE_BREAKS = frozenset("br hr".split())
_VOID_TAGS = _LINE_BREAKS | frozenset(
    "area base col embed img input link meta source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "title script style noscript noframes noembed template svg canvas audio video iframe object "
    "select datalist textarea button".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}}

_BOILERPLATE_ROLES = frozenset(
    "navigation menu banner contentinfo complementary search dialog alert".split()
)
# Only these keywords apply to inline elements, where "comment" or "header" usually styles article content.
_ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "nav navbar navigation topnav sidenav menu submenu toolbar topbar breadcrumb breadcrumbs pagination "
    "header masthead footer copyright sidebar aside widget related share sharing social "
    "cookie cookies consent gdpr notice banner popup modal newsletter subscribe signup "
    "comment comments reply replies".split()
)
_ARTICLE_WORDS = frozenset("article main content post entry story".split())
_LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Labels such as "has-sidebar" or "tag-social" describe the page, not the element itself.
_STATE_LABEL = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")
# A letter after a digit indicates a generated name, such as "3ad9", which could match a keyword by accident.
_GENERATED_LABEL = re.compile(r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9]++[a-z][A-Za-z0-9]*+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

OUTLINE_SCHEMA = """struct<
    branches: array<struct<path: long, parent: int, mark: int, has_title: boolean>>,
    styles: array<long>,
    blocks: array<struct<branch: int, text: string, link_chars: int>>
>"""


def outline(html: str) -> tuple[list[tuple], list[int], list[tuple]]:
    """Parse HTML into an ``OUTLINE_SCHEMA`` value. Parents precede their children, and blocks are in document order.

    ``path`` identifies a branch consistently across a site's pages. Its style is a hash of its child sequence.
    """
    parser = _OutlineParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    branches = [
        (branch.path, branch.parent, branch.mark, branch.has_title)
        for branch in parser.branches.values()
    ]
    return (
        branches,
        [_hash(" ".join(branch.children)) for branch in parser.branches.values()],
        parser.blocks,
    )


@dataclass
class _Branch:
    index: int
    path: int
    parent: int
    mark: int = PLAIN
    in_article: bool = False
    has_title: bool = False
    children: list[str] = field(default_factory=list)


@dataclass
class _Element:
    tag: str
    branch: _Branch
    names_so_far: dict[str, int] = field(default_factory=dict)


class _OutlineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.branches = {0: _Branch(index=0, path=0, parent=-1)}
        self.blocks: list[tuple[int, str, int]] = []
        self._open = [_Element("", self.branches[0])]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link, self._link_chars = False, 0
        self._skipped_tag, self._skipped = "", Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = (
            tag in _TEXT_BLOCKS
            or tag in _CONTAINER_TAGS
            or ("-" in tag and _is_custom_container(tag, dict(attrs)))
        )
        if (
            is_block
            and self._skipped
            and self._skipped_tag not in _SKIPPED_TAGS
            and self._ends_innermost(tag)
        ):
            self._skipped.clear()
        if self._skipped:
            self._skipped[tag] += 1
        elif tag in _VOID_TAGS:
            if tag in _LINE_BREAKS:
                self.end_block()
        elif is_block:
            self.end_block()
            while self._ends_innermost(tag):
                self._close()
            self._open.append(_Element(tag, self._branch_for(tag, dict(attrs))))
            self._open_tags[tag] += 1
        elif tag in _SKIPPED_TAGS or (
            attrs and tag not in ("html", "body") and _is_inline_noise(dict(attrs))
        ):
            self._skipped_tag, self._skipped = tag, Counter([tag])
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._skipped[tag]:
            self._skipped[tag] -= 1
            if not self._skipped[self._skipped_tag]:
                self._skipped.clear()
        elif self._open_tags[tag]:
            self.end_block()
            self._skipped.clear()
            self._in_link = False
            while self._close() != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif tag == "p":
            self.end_block()

    def handle_data(self, data: str) -> None:
        if not self._skipped:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, as browsers do. The base class raises on unrecognized sections."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    (
                        self._open[-1].branch.index,
                        text,
                        min(self._link_chars, len(text)),
                    )
                )
            self._pieces, self._link_chars = [], 0

    def _ends_innermost(self, tag: str) -> bool:
        """Check whether a block start tag implicitly closes the innermost block and its unclosed inline elements."""
        return self._open[-1].tag == "p" or self._open[-1].tag in _IMPLIED_END_TAGS.get(
            tag, ()
        )

    def _close(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        return tag

    def _branch_for(self, tag: str, attributes: dict[str, str | None]) -> _Branch:
        parent_element = self._open[-1]
        words = _label_words(attributes, tag) if attributes or "-" in tag else []
        parent = parent_element.branch
        mark = _classify_element(tag, attributes, words, parent.in_article)
        name = ".".join([tag, *words])
        parent.children.append(name)
        is_text = tag in _HEADINGS or (tag in _TEXT_BLOCKS and not words)
        if (is_text or (tag in _TABLE_PARTS and parent.in_article)) and mark not in (
            FURNITURE,
            FURNITURE_LABEL,
        ):
            parent.has_title |= tag == "h1"
            return parent
        parent_element.names_so_far[name] = (
            1 if tag == "article" else parent_element.names_so_far.get(name, 0) + 1
        )
        path = _hash(f"{name} {mark} {parent_element.names_so_far[name]}", parent.path)
        if path not in self.branches:
            in_article = parent.in_article or mark in (ARTICLE, ARTICLE_LABEL)
            self.branches[path] = _Branch(
                len(self.branches), path, parent.index, mark, in_article
            )
        return self.branches[path]


def _label_words(attributes: dict[str, str | None], tag: str = "") -> list[str]:
    """Extract the words from an element's class and id, and from its tag name if it is a custom element."""
    labels = " ".join(
        filter(
            None,
            [
                attributes.get("class"),
                attributes.get("id"),
                tag if "-" in tag else None,
            ],
        )
    )
    cleaned_labels = _GENERATED_LABEL.sub("", _STATE_LABEL.sub("", labels))
    return sorted({word.lower() for word in _LABEL_WORD.findall(cleaned_labels)})


def _is_custom_container(tag: str, attributes: dict[str, str | None]) -> bool:
    """Check whether a custom element, such as ``<cookie-banner>``, marks an article or boilerplate section.

    Other custom elements are treated as inline.
    """
    return (
        _classify_element(
            tag, attributes, _label_words(attributes, tag), in_article=False
        )
        != PLAIN
    )


def _is_inline_noise(attributes: dict[str, str | None]) -> bool:
    # Ignore ids: on inline elements they are usually anchors that repeat the heading text.
    classes = attributes.get("class")
    return _is_hidden(attributes) or bool(
        classes and _ADVERT_WORDS.intersection(_label_words({"class": classes}))
    )


def _classify_element(
    tag: str, attributes: dict[str, str | None], words: list[str], in_article: bool
) -> int:
    exemptions = {"header"} if in_article else set()
    if (
        tag in _BOILERPLATE_TAGS - exemptions
        or attributes.get("role") in _BOILERPLATE_ROLES
        or _is_hidden(attributes)
    ):
        return FURNITURE
    if tag == "form" or (
        tag not in _HEADINGS and _BOILERPLATE_WORDS.intersection(words) - exemptions
    ):
        return FURNITURE_LABEL
    if tag in ("main", "article") or attributes.get("role") in ("main", "article"):
        return ARTICLE
    return ARTICLE_LABEL if _ARTICLE_WORDS.intersection(words) else PLAIN


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )


def _hash(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1
