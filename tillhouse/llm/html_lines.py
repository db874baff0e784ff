"""Parses HTML into lines of text with per-line markup counts, using an event-based parser."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Tag names, grouped by their role on a page.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("article body center div main section td".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BLOCK_TAGS = (
    CONTAINER_TAGS
    | PROSE_TAGS
    | _BOILERPLATE_TAGS
    | frozenset("address details dl figure html ol summary table tr ul".split())
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional in HTML.
_IMPLIED_END_TAGS = {
    tag: group for group in ({"li"}, {"dd", "dt"}, {"td", "th"}) for tag in group
} | {"tr": {"td", "th", "tr"}}

# Words in a class, id or role that mark boilerplate, and class prefixes that only describe a page's layout or topic.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog discussion foot footer header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sharing side sidebar social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)
_DESCRIPTIVE_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_REFERENCE_PATTERN = re.compile("&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """A block element spanning lines ``first`` (inclusive) to ``end`` (exclusive). ``furniture`` flags boilerplate."""

    tag: str
    classes: str
    parent: "Element | None"
    first: int
    end: int = 0
    furniture: bool = False


class Line(NamedTuple):
    """The text between two block boundaries, with counts of tags since the previous line and of link characters."""

    text: str
    tags: int
    link_chars: int
    element: Element


def parse_html_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Parse a page into lines and block elements. Parents precede their children, and the first element is the root."""
    parser = _LineParser()
    parser.feed(_OVERLONG_REFERENCE_PATTERN.sub("\ufffd", html.removeprefix("\ufeff")))
    parser.close()
    return parser.lines, parser.elements


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.elements = [Element("body", "", None, 0)]
        self._block = self.elements[0]
        self._open: list[tuple[str, bool]] = []
        self._open_counts: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._tags = self._link_chars = self._unread = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._unread:
            while self._block.tag == "p" or self._block.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close(self._block.tag)
        attributes = {name: value or "" for name, value in attrs}
        in_code = self._open_counts["pre"] or self._open_counts["code"]
        is_boilerplate = tag in _BOILERPLATE_TAGS or (
            not in_code
            and tag not in _VOID_TAGS
            and _has_boilerplate_marker(tag, attributes)
        )
        is_block = (tag in _BLOCK_TAGS or is_boilerplate) and not self._unread
        if is_block:
            self._end_line()
            effective_tag = (
                "article"
                if attributes.get("itemprop") == "articleBody"
                or attributes.get("role") == "article"
                else tag
            )
            self._block = Element(
                effective_tag,
                attributes.get("class", ""),
                self._block,
                len(self.lines),
                furniture=is_boilerplate,
            )
            self.elements.append(self._block)
        self._tags += 1
        if tag in ("br", "hr"):
            self.handle_data(" ")
        elif tag not in _VOID_TAGS:
            self._open.append((tag, is_block))
            self._open_counts[tag] += 1
            self._unread += tag in _SKIPPED_TAGS

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if self._open_counts[tag]:
            self._close(tag)
        elif tag == "p":
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        if not self._unread:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._open_counts["a"] else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat ``<![...]>`` as a comment, as browsers do. Older parsers raise an error on it."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        while self._open:
            self._close(self._open[-1][0])
        self._end_line()
        self._block.end = len(self.lines)

    def _close(self, tag: str) -> None:
        """Close the innermost element with this tag, along with any unclosed descendants."""
        closed_tag = None
        while closed_tag != tag:
            closed_tag, is_block = self._open.pop()
            self._open_counts[closed_tag] -= 1
            self._unread -= closed_tag in _SKIPPED_TAGS
            if is_block:
                self._end_line()
                self._block.end = len(self.lines)
                self._block = self._block.parent

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.lines.append(
                Line(text, self._tags, min(self._link_chars, len(text)), self._block)
            )
            self._tags = 0
        self._pieces, self._link_chars = [], 0


def _has_boilerplate_marker(tag: str, attributes: dict[str, str]) -> bool:
    if not attributes or tag in ("html", "body", "main", "h1"):
        return False
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    if is_hidden or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")):
        return True
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    ).split()
    words = (
        word
        for name in names
        if not name.startswith(_DESCRIPTIVE_PREFIXES)
        for word in _NAME_WORD_PATTERN.findall(name)
    )
    return any(word.lower() in _BOILERPLATE_WORDS for word in words)
