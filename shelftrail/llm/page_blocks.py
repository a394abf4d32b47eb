"""Parse a web page into text blocks, each linked to its element in the DOM tree."""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import NamedTuple

from shelftrail.functions.markup import (
    VOID_TAGS,
    decode_text,
    read_attributes,
    split_markup,
)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Inline elements in the HTML standard; every other element starts a new block.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark math mi mn "
    "mo mrow nobr picture q rp rt ruby s samp small source span strike strong sub sup svg time tt u var wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist noscript object option select svg video".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class, id or role keywords that identify boilerplate and article content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs "
    "comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer "
    "discussion disqus foot footer gdpr login masthead menu menubar modal nav navbar navigation newsletter notice "
    "pager pagination popup promo recommended related replies reply respond responses share sharing side sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar trending widget widgets".split()
)
_ARTICLE_TAGS = frozenset({"article", "main"})
_ARTICLE_WORDS = frozenset("article content entry post story".split())
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_STATE_NAME = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """An HTML element with flags derived from its markup. ``depth`` counts only block-level elements."""

    tag: str
    parent: Element | None
    depth: int = 0
    is_furniture: bool = False
    is_article: bool = False
    is_unread: bool = False
    is_link: bool = False


class Block(NamedTuple):
    """Decoded, whitespace-normalized text between two block boundaries, with its link density."""

    text: str
    link_share: float
    element: Element


class Page:
    """A page's ``blocks`` and block-level ``elements``, both in document order. Malformed HTML never raises."""

    def __init__(self, html: str) -> None:
        self.blocks: list[Block] = []
        self.elements = [Element("", None)]
        self._open = [self.elements[0]]
        self._places: dict[str, list[int]] = {}
        self._parts: list[str] = []
        self._link_length = 0
        self._after_break = False
        texts, tags, attribute_strings = split_markup(html.removeprefix("\ufeff"))
        self._add_text(texts[0])
        for tag, raw_attributes, text in zip(tags, attribute_strings, texts[1:]):
            if tag and tag[0] == "/":
                self._end(tag[1:].lower())
            elif tag:
                self._start(tag.lower(), raw_attributes)
            if text:
                self._add_text(text)
        self._end_block()

    @property
    def _container(self) -> Element:
        """The innermost open block-level element."""
        innermost = self._open[-1]
        return (
            innermost.parent
            if innermost.tag in _INLINE_TAGS or innermost.is_unread
            else innermost
        )

    def _add_text(self, text: str) -> None:
        innermost = self._open[-1]
        if not innermost.is_unread:
            self._parts.append(decoded := decode_text(text))
            self._after_break &= decoded.isspace()
            if innermost.is_link:
                self._link_length += len(decoded.strip())

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.blocks.append(
                Block(text, min(self._link_length / len(text), 1.0), self._container)
            )
        self._parts, self._link_length = [], 0

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag == "br":
            # A single <br> is whitespace; two in a row start a new paragraph.
            if self._after_break:
                self._end_block()
            self._parts.append(" ")
            self._after_break = True
            return
        if tag == "a":
            self._end("a")
        elif tag not in _INLINE_TAGS and not self._open[-1].is_unread:
            self._end_block()
            while (
                self._container.tag == "p"
                or self._container.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._end(self._container.tag)
        if tag in VOID_TAGS or (
            raw_attributes.endswith("/")
            and (tag in _SKIPPED_TAGS or self._open[-1].is_unread)
        ):
            return
        element = self._described(tag, raw_attributes)
        self._places.setdefault(tag, []).append(len(self._open))
        self._open.append(element)
        if self._container is element:
            self.elements.append(element)

    def _end(self, tag: str) -> None:
        container = self._container
        stack_indices = self._places.get(
            container.tag if tag in HEADINGS and container.tag in HEADINGS else tag
        )
        if not stack_indices:
            if tag == "p" and not self._open[-1].is_unread:
                self._end_block()
            return
        stack_index = stack_indices[-1]
        if tag not in _INLINE_TAGS and not self._open[stack_index].is_unread:
            self._end_block()
        elif self._open[stack_index].parent is not container:
            # A nested block is still open. Leave it open, but stop counting its text as link text.
            if tag == "a" and self._open[stack_index].is_link:
                for element in self._open[stack_index:]:
                    element.is_link = False
            return
        while len(self._open) > stack_index:
            self._places[self._open.pop().tag].pop()

    def _described(self, tag: str, raw_attributes: str) -> Element:
        innermost = self._open[-1]
        container = self._container
        element = Element(
            tag,
            container,
            container.depth + 1,
            tag in _BOILERPLATE_TAGS,
            tag in _ARTICLE_TAGS,
        )
        element.is_unread = innermost.is_unread or tag in _SKIPPED_TAGS
        element.is_link = innermost.is_link
        if raw_attributes:
            attributes = read_attributes(raw_attributes)
            names = _STATE_NAME.sub(
                "", " ".join(attributes.get(name, "") for name in _NAMING_ATTRIBUTES)
            )
            words = set(map(str.lower, _NAME_WORD.findall(names)))
            is_article = not words.isdisjoint(_ARTICLE_WORDS) or (
                "main" in words and "header" not in words
            )
            element.is_furniture |= not words.isdisjoint(_BOILERPLATE_WORDS) or (
                "header" in words and not is_article
            )
            element.is_article |= is_article
            element.is_link |= tag == "a" and "href" in attributes
            element.is_unread |= "hidden" in attributes or bool(
                _HIDING_STYLE.search(attributes.get("style", ""))
            )
        return element
