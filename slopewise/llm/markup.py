"""Tokenize an HTML page into start tags, end tags and text blocks.

A token is an integer hash that includes the DOM path, so the same tag or text under another path gets another token.
Tag tokens are non-negative and text tokens are negative. Inline tags, comments, scripts and styles emit no tokens.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from enum import IntEnum
from html import unescape
from typing import NamedTuple

import xxhash

# Sentinel token emitted once at the start of every page.
PAGE_START = 0

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>?
      | <(?P<raw>script|style|title|textarea)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Truncate long references to avoid Python's integer parsing limit. Eight digits already exceed the Unicode range.
_DECIMAL_REFERENCE_PATTERN = re.compile(r"(?<=&#)0*([0-9]{1,8})[0-9]*")

# HTML block-level elements, void elements, and elements implicitly closed by another start tag. As in a browser,
# unknown elements are treated as inline.
_BLOCK_TAGS = frozenset(
    "address article aside audio blockquote body br canvas caption center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html iframe legend li main menu nav "
    "noscript object ol p pre search section summary table tbody td template tfoot th thead tr ul video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th", "tr", "tbody"),
    "th": ("td", "th", "tr", "tbody"),
    "tr": ("tr", "tbody"),
    "thead": ("tbody",),
    "head": (
        "body",
        "article",
        "div",
        "h1",
        "header",
        "main",
        "nav",
        "p",
        "section",
        "table",
    ),
}

# Tags that never contain the main content, and tags whose class, id and role are ignored as boilerplate signals.
_BOILERPLATE_TAGS = frozenset(
    "annotation aside audio button canvas dialog footer head iframe menu nav noscript object search select svg "
    "template video".split()
)
_NON_BOILERPLATE_TAGS = frozenset(
    "body h1 h2 h3 h4 h5 h6 html main tfoot th thead".split()
)

# Keywords in a class, id or role: those that indicate boilerplate, ambiguous ones that can also be article topics, and
# those that only describe an element's container type or position.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts breadcrumb breadcrumbs comment comments contentinfo disqus footer masthead "
    "nav navbar newsletter pager pagination popup promo sidebar signup sponsored toolbar topbar widget".split()
)
_AMBIGUOUS_WORDS = frozenset(
    "advertising alert banner complementary consent cookie cookies gdpr header menu modal navigation notice "
    "recommended related replies reply share sharing social sponsor subscribe".split()
)
_LAYOUT_WORDS = frozenset(
    "area article articles bar block bottom box button buttons container content form global icons inner item items "
    "left link links list main page panel post posts primary right section site slot stories thread tools top unit "
    "wrap wrapper".split()
)


class BoilerplateSignal(IntEnum):
    """Boilerplate signal strength, e.g. `share-price` (HINTS), `has-sidebar` (SUGGESTS), `share-buttons` (TELLS)."""

    NEUTRAL = 0
    HINTS = 1
    SUGGESTS = 2
    TELLS = 3


@dataclass(eq=False)
class Element:
    """A block-level element. `barred` excludes it from the main content; `naming` is its boilerplate signal."""

    tag: str
    label: str
    token: int
    parent: Element | None
    barred: bool = False
    naming: BoilerplateSignal = BoilerplateSignal.NEUTRAL


class TextBlock(NamedTuple):
    """The text between two block-level tags. `plain` is the approximate number of characters outside links."""

    element: Element
    text: str
    token: int
    plain: int


@dataclass
class Page:
    """A parsed page. All lists are in document order, so parents precede children. The first element is the root."""

    tokens: list[int] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)
    blocks: list[TextBlock] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse any string as HTML, ignoring unmatched end tags and closing unclosed elements with their parent."""
    parser, position = _PageParser(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        parser.add_text(html[position : match.start()])
        position = match.end()
        closing, tag, attributes = match.group("closing", "tag", "attributes")
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(html[position:])
    parser.close_from(0)
    return parser.page


def _classify_tag(tag: str, attributes: str) -> tuple[str, bool, BoilerplateSignal]:
    """Return a tag's label, exclusion flag and boilerplate signal. Labels omit numbers, which vary between pages."""
    signal = (
        BoilerplateSignal.TELLS
        if tag == "form"
        else BoilerplateSignal.HINTS if tag == "header" else BoilerplateSignal.NEUTRAL
    )
    if not attributes:
        return tag, tag in _BOILERPLATE_TAGS, signal
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    label = [tag]
    for attribute in ("class", "id", "role"):
        for name in values.get(attribute, "").split():
            words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
            label = label + words
            signal = max(
                signal, _get_boilerplate_signal(set(words) - _LAYOUT_WORDS, attribute)
            )
    is_excluded = tag in _BOILERPLATE_TAGS or bool(is_hidden)
    return (
        " ".join(label),
        is_excluded,
        BoilerplateSignal.NEUTRAL if tag in _NON_BOILERPLATE_TAGS else signal,
    )


def _get_boilerplate_signal(words: set[str], attribute: str) -> BoilerplateSignal:
    """Rate how strongly the words of a class, id or role indicate boilerplate.

    One keyword within a longer id is a weak signal, because ids are often generated from headings. So is `header` on
    its own, because articles and tables also have headers.
    """
    keywords = words & _BOILERPLATE_WORDS | words & _AMBIGUOUS_WORDS
    if not keywords:
        return BoilerplateSignal.NEUTRAL
    if keywords == words != {"header"}:
        return BoilerplateSignal.TELLS
    return (
        BoilerplateSignal.SUGGESTS
        if attribute != "id" and keywords & _BOILERPLATE_WORDS
        else BoilerplateSignal.HINTS
    )


class _OpenTag(NamedTuple):
    """An open tag, with the block element that its text belongs to."""

    tag: str
    element: Element
    linked: bool
    muted: bool


class _PageParser:
    def __init__(self) -> None:
        root = Element("", "", PAGE_START, None)
        self.page = Page([PAGE_START], [root])
        self._frames = [_OpenTag("", root, False, False)]
        self._depths = defaultdict(list, {"": [0]})
        self._siblings = Counter()
        self._texts, self._linked = [], 0

    def add_text(self, text: str) -> None:
        if text and not self._frames[-1].muted:
            text = unescape(
                _DECIMAL_REFERENCE_PATTERN.sub(r"\1", text) if "&#" in text else text
            )
            self._texts.append(text)
            self._linked += len(text) * self._frames[-1].linked

    def open(self, tag: str, attributes: str) -> None:
        inline = tag not in _BLOCK_TAGS or (
            self._frames[-1].muted and (self._depths["svg"] or self._depths["select"])
        )
        if not inline:
            self._end_block()
            while tag != "br" and (
                (open_tag := self._frames[-1].element.tag) == "p"
                or tag in _IMPLICITLY_CLOSED_BY.get(open_tag, ())
            ):
                self.close_from(self._depths[open_tag][-1])
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and attributes[-2:-1] in ("", " ", '"', "'")
        ):
            return
        _, element, in_link, skip_text = self._frames[-1]
        label, is_excluded, signal = _classify_tag(tag, attributes)
        if inline:
            skip_text = (
                skip_text
                or is_excluded
                or (
                    signal == BoilerplateSignal.TELLS
                    and not (self._depths["pre"] or self._depths["code"])
                )
            )
        else:
            element = Element(
                tag, label, self._role(element, label), element, is_excluded, signal
            )
            self.page.elements.append(element)
            self.page.tokens.append(element.token)
        self._depths[tag].append(len(self._frames))
        self._frames.append(_OpenTag(tag, element, in_link or tag == "a", skip_text))

    def close(self, tag: str) -> None:
        depths = self._depths[tag]
        if depths:
            frame = self._frames[depths[-1]]
            if (
                tag in _BLOCK_TAGS
                or frame.muted
                or frame.element is self._frames[-1].element
            ):
                self.close_from(depths[-1])
        elif tag in ("p", "br"):
            self._end_block()

    def close_from(self, depth: int) -> None:
        while len(self._frames) > depth:
            tag, element, _, _ = self._frames[-1]
            if len(self._frames) == 1 or element is not self._frames[-2].element:
                self._end_block()
                self.page.tokens.append(element.token + 1)
            self._frames.pop()
            self._depths[tag].pop()

    def _role(self, parent: Element, label: str) -> int:
        """Hash an element's DOM path to an even token. Unnamed `div` and `td` tags are distinguished by position."""
        if label in ("div", "td"):
            self._siblings[parent] += 1
            label += str(self._siblings[parent])
        return (xxhash.xxh64_intdigest(label.encode(), parent.token) >> 2) << 1

    def _end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            element = self._frames[-1].element
            token = ~(xxhash.xxh64_intdigest(text.encode(), element.token) >> 1)
            self.page.blocks.append(
                TextBlock(element, text, token, max(len(text) - self._linked, 0))
            )
            self.page.tokens.append(token)
        self._texts, self._linked = [], 0
