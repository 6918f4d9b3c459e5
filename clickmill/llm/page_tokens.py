"""Parse an HTML page into block elements, text blocks and a token sequence covering both.

A token is identified by its role: the path of tag names and classes from the root, plus the content
for a text block. Malformed markup is parsed leniently, as in browsers.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import xxhash

# Paragraph-level elements, and structural elements that contain other blocks.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | frozenset(
    "p pre address figcaption caption summary legend".split()
)
LISTS = frozenset(
    "ul ol dl li dt dd table thead tbody tfoot tr th blockquote figure details".split()
)
CONTAINERS = frozenset(
    "body main article section div td center hgroup fieldset".split()
)
# Tag names, and keywords in a class, id or role attribute, that indicate boilerplate.
BOILERPLATE_ELEMENTS = frozenset(
    "nav header footer aside form menu dialog button select label".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar
    navigation menu breadcrumb breadcrumbs pagination pager masthead header footer contentinfo
    sidebar complementary widget related share sharing social newsletter subscribe cookie cookies
    consent notice alert popup modal comment comments replies""".split()
)
BLOCKS = PARAGRAPHS | LISTS | CONTAINERS | BOILERPLATE_ELEMENTS
BREAKS = frozenset(("br", "hr"))
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Elements nested deeper than this become siblings, as in browsers.
MAX_DEPTH = 256

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|template|svg|iframe)(?=[\s>])
      (?:[^>]*/>|.*?(?:</\1\s*>|\Z))
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_DIGITS = re.compile(r"\d+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass
class Element:
    """A block-level HTML element."""

    name: str
    role: int  # start tag token; the end tag token is role + 1
    parent: int  # index of the parent element; -1 for the root
    is_marked: bool  # flagged as boilerplate by its tag name or attributes


@dataclass
class Block:
    """The text between two block boundaries."""

    text: str
    token: int
    position: int  # index in the page's token sequence
    element: int
    linked: int  # number of link text characters


@dataclass
class Page:
    """Elements and blocks in document order. Paragraph elements emit only text tokens."""

    elements: list[Element] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)
    tokens: list[int] = field(default_factory=list)


def is_markup(token):
    """Return whether a token, or a column of tokens, represents a tag rather than text."""
    return token % 4 < 2


def parse(source: str) -> Page:
    """Parse an HTML page, skipping comments, scripts, styles and similar non-content markup."""
    parser, end = _PageParser(), 0
    for match in _MARKUP.finditer(source):
        if match.start() > end:
            parser.text(source[end : match.start()])
        end = match.end()
        _, closing, name, attributes = match.groups()
        if name:
            parser.tag(name.lower(), bool(closing), attributes)
    parser.text(source[end:])
    return parser.finish()


class _PageParser:
    """Builds a :class:`Page` from a stream of tags and text."""

    def __init__(self) -> None:
        self.page = Page([Element("body", 0, -1, False)], [], [0])
        self.open = [0]
        self.pieces = []
        self.linked = 0
        self.in_link = False

    def text(self, raw: str) -> None:
        fragment = html.unescape(_shorten_char_references(raw))
        self.pieces.append(fragment)
        self.linked += len(fragment) * self.in_link

    def tag(self, name: str, closing: bool, attributes: str) -> None:
        if name == "a":
            self.in_link = not closing and "href" in attributes.lower()
        elif name in BREAKS:
            self._end_block()
        elif name in BLOCKS and name != "body":
            self._end_block()
            if closing:
                self._close(name)
            else:
                self._open(name, attributes)

    def finish(self) -> Page:
        self._end_block()
        while self.open:
            self._pop()
        return self.page

    def _open(self, name: str, attributes: str) -> None:
        elements = self.page.elements
        tags_to_close = ("p", *IMPLIED_END_TAGS.get(name, ()))
        while (
            elements[self.open[-1]].name in tags_to_close or len(self.open) > MAX_DEPTH
        ):
            self._pop()
        label, is_marked = (
            _classify_element(name, attributes) if attributes else ("", False)
        )
        # By convention, a nested article is a comment on the enclosing article.
        is_marked |= name == "article" and any(
            elements[i].name == name for i in self.open
        )
        role = _token(f"{name}.{label}", elements[self.open[-1]].role)
        elements.append(
            Element(
                name, role, self.open[-1], is_marked or name in BOILERPLATE_ELEMENTS
            )
        )
        self.open.append(len(elements) - 1)
        if name not in PARAGRAPHS:
            self.page.tokens.append(role)

    def _close(self, name: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.page.elements[self.open[depth]].name == name:
                while len(self.open) > depth:
                    self._pop()
                return

    def _pop(self) -> None:
        element, self.in_link = self.page.elements[self.open.pop()], False
        if element.name not in PARAGRAPHS:
            self.page.tokens.append(element.role + 1)

    def _end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            page = self.page
            element = self.open[-1]
            link_chars = min(self.linked, len(text))
            token = _token(text, page.elements[element].role) + 2
            page.blocks.append(
                Block(text, token, len(page.tokens), element, link_chars)
            )
            page.tokens.append(token)
        self.pieces, self.linked = [], 0


def _token(content: str, parent_role: int) -> int:
    """Return a 63-bit hash with the two lowest bits reserved for the token type."""
    return xxhash.xxh3_64_intdigest(content.encode(), parent_role) >> 3 << 2


def _shorten_char_references(raw: str) -> str:
    """Truncate overlong numeric character references, which Python refuses to convert."""
    return re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", raw) if "&#" in raw else raw


def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's first class (or id) without digits, and whether it is boilerplate."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    is_hidden = "hidden" in values or bool(_INVISIBLE.search(values.get("style", "")))
    keywords = BOILERPLATE_KEYWORDS.intersection(
        map(str.lower, _NAME_WORD.findall(names))
    )
    has_keyword = bool(keywords - {"header"} if tag in HEADINGS else keywords)
    return _DIGITS.sub("", "".join(names.split()[:1])), is_hidden or has_keyword
