"""Parse an HTML page into blocks of visible text and the elements that contain them."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Element classification from tag and attribute names: content, possible boilerplate, boilerplate.
PLAIN, DOUBTFUL, FURNITURE = 0, 1, 2

# HTML tags grouped by how they are rendered.
_IGNORED_TAGS = set("template noscript svg iframe select button".split())
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = HEADING_TAGS | set(
    "p pre blockquote address ul ol li dl dt dd figure figcaption hr caption summary legend".split()
)
_CONTAINER_TAGS = set(
    "html body main article section div center details hgroup table tr td th "
    "nav menu header footer aside form fieldset dialog".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _CONTAINER_TAGS
_AUTO_CLOSED_TAGS = set("li dt dd td th".split())
# Tag names, and words in a class, id or role, that indicate boilerplate around an article.
_BOILERPLATE_TAGS = set("nav menu header footer aside form dialog".split())
_BOILERPLATE_WORDS = set(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead banner "
    "footer contentinfo sidebar complementary related share social "
    "ad ads advert adverts advertisement advertising sponsor sponsored promo "
    "notice cookie cookies consent newsletter subscribe popup modal dialog "
    "comment comments reply replies".split()
)
# Words that only describe the position or layout of boilerplate, as in "site-footer" or "ad-slot".
_LAYOUT_WORDS = set(
    "site page main primary top bottom left right inline user reader post posts article articles "
    "area bar block box buttons container form item links list section slot unit "
    "widget wrapper".split()
)

# Matches a comment, a raw-text element, a tag or a declaration, any of which may be truncated.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (script|style|title|textarea)(?=[\s/>]).*?(?:</\1[^>]*+>|\Z)
        | (/?[a-z][^\s/>]*+)((?:[^=>]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
        | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile(
    r"(?:class|id|role|style)\s*=|hidden", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# These references are not valid code points, and the longest exceed Python's int conversion limit.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,}")


class Block(NamedTuple):
    """A paragraph, heading, table cell or other run of text that starts on a new line."""

    markup: str
    """The block-level tags since the previous block, each followed by a space."""
    text: str
    tag: str
    element: int
    mostly_links: bool


class Element(NamedTuple):
    """A container, or a paragraph flagged as boilerplate, spanning ``blocks[start:stop]``."""

    parent: int
    kind: str
    """The tag name and class, used to match similar siblings."""
    role: str
    mark: int
    start: int
    stop: int


class Page(NamedTuple):
    """A page's blocks in order. The first element is the root, and parents precede children."""

    blocks: list[Block]
    elements: list[Element]


class _OpenElement(NamedTuple):
    """An unclosed element and the state that its descendants inherit."""

    name: str = ""
    tag: str = ""
    element: int = 0
    in_article: bool = False
    in_link: bool = False
    unseen: bool = False


def parse_page(html: str | None) -> Page:
    """Parse HTML leniently, decoding character references and collapsing whitespace."""
    parser = _PageParser()
    tokens = _MARKUP_PATTERN.split((html or "").removeprefix("\N{BYTE ORDER MARK}"))
    parser.add_text(tokens[0])
    for name, attributes, text in zip(tokens[2::4], tokens[3::4], tokens[4::4]):
        if name and name[0] == "/":
            parser.end_tag(name[1:].lower())
        elif name:
            parser.start_tag(name.lower(), attributes)
        if text:
            parser.add_text(text)
    return parser.finish()


class _PageParser:
    def __init__(self) -> None:
        self._blocks: list[Block] = []
        self._elements = [(0, "", "", PLAIN, 0)]
        self._stops = {}
        self._open = [_OpenElement()]
        self._open_names = Counter()
        self._tags = []
        self._pieces = []
        self._link_chars = 0

    def start_tag(self, name: str, attributes: str) -> None:
        if name == "br":
            self._pieces.append(" ")
        elif name in _BLOCK_TAGS:
            self._end_block(f"<{name}> ")
            self._close("p")
            if name in _AUTO_CLOSED_TAGS and self._open[-1].tag in _AUTO_CLOSED_TAGS:
                self._close(self._open[-1].tag)
        if name not in _VOID_TAGS and not (
            name in _IGNORED_TAGS and attributes.endswith("/")
        ):
            self._open.append(self._opened(name, attributes))
            self._open_names[name] += 1

    def end_tag(self, name: str) -> None:
        if name in _BLOCK_TAGS:
            self._end_block(f"</{name}> ")
        self._close(name)

    def add_text(self, text: str) -> None:
        if not self._open[-1].unseen:
            text = (
                unescape(_OVERLONG_CHARREF_PATTERN.sub("&#0", text))
                if "&" in text
                else text
            )
            self._pieces.append(text)
            self._link_chars += len(text.strip()) if self._open[-1].in_link else 0

    def finish(self) -> Page:
        self._end_block("")
        stops = (
            self._stops.get(i, len(self._blocks)) for i in range(len(self._elements))
        )
        return Page(
            self._blocks,
            [Element(*fields, stop) for fields, stop in zip(self._elements, stops)],
        )

    def _end_block(self, next_tag: str) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            parent = self._open[-1]
            mostly_links = 3 * self._link_chars > 2 * len(text)
            markup = "".join(self._tags)
            self._blocks.append(
                Block(markup, text, parent.tag, parent.element, mostly_links)
            )
            self._tags = []
        self._pieces, self._link_chars = [], 0
        self._tags.append(next_tag)

    def _close(self, name: str) -> None:
        """Close the innermost open element with this name, if any, and its unclosed descendants."""
        while self._open_names.get(name):
            closed = self._open.pop()
            self._open_names[closed.name] -= 1
            if closed.element != self._open[-1].element:
                self._stops[closed.element] = len(self._blocks)
            if closed.name == name:
                return

    def _opened(self, name: str, raw_attributes: str) -> _OpenElement:
        _, tag, element, in_article, in_link, is_hidden = self._open[-1]
        matches = (
            _ATTRIBUTE_PATTERN.findall(raw_attributes)
            if raw_attributes and _RELEVANT_ATTRIBUTE_PATTERN.search(raw_attributes)
            else ()
        )
        attributes = {
            key.lower(): value.strip("\"'") for key, value in reversed(matches)
        }
        mark = FURNITURE if name in _BOILERPLATE_TAGS else PLAIN
        if attributes:
            mark = mark or self._mark(name, attributes)
            has_hidden_style = _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
            is_hidden |= "hidden" in attributes or bool(has_hidden_style)
        if name in _CONTAINER_TAGS or (mark and name in _BLOCK_TAGS):
            role = attributes.get("role", name)
            kind = f"{name} {attributes.get('class', '')}"
            if role == "article":
                # Treat a nested article as a comment on the outer article.
                mark = FURNITURE if in_article else mark
                in_article = True
            role = role if role in ("article", "main") else ""
            self._elements.append((element, kind, role, mark, len(self._blocks)))
            element = len(self._elements) - 1
        if name in _BLOCK_TAGS:
            return _OpenElement(name, name, element, in_article, in_link, is_hidden)
        is_hidden |= name in _IGNORED_TAGS or mark == FURNITURE
        return _OpenElement(
            name,
            tag,
            element,
            in_article,
            in_link or "href" in raw_attributes.lower(),
            is_hidden,
        )

    def _mark(self, name: str, attributes: dict[str, str]) -> int:
        """Classify an element by its class, role and id.

        A label is definite boilerplate only if its other words are all layout words:
        "related-posts" qualifies, but "related-work" does not.
        """
        if (
            name in ("html", "body", "main")
            or self._open_names["pre"]
            or self._open_names["code"]
        ):
            return PLAIN
        # Ignore ids on headings and inline elements: they are anchors derived from the text.
        keys = (
            ("class", "role", "id")
            if name in _BLOCK_TAGS - HEADING_TAGS
            else ("class", "role")
        )
        mark = PLAIN
        for label in " ".join(attributes.get(key, "") for key in keys).split():
            words = (
                set(map(str.lower, _NAME_WORD_PATTERN.findall(label))) - _LAYOUT_WORDS
            )
            if not words.isdisjoint(_BOILERPLATE_WORDS):
                mark = max(mark, FURNITURE if words <= _BOILERPLATE_WORDS else DOUBTFUL)
        return mark
