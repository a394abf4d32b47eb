"""Extract text and attributes from HTML using tag, class and attribute selectors.

Spark has no HTML parser, so this step runs in Python on Arrow batches. It only extracts raw values;
all cleaning is done with Spark expressions. Pages make up most of the input, so each page is
tokenized with a single regular expression and only the requested values are decoded.
"""

from __future__ import annotations

import html
import html.entities
import re
import sys
from bisect import bisect_right
from collections.abc import Mapping, Set
from functools import cache
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from shelftrail.session import register_module_by_value

register_module_by_value(__name__)

# Element categories from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADINGS | frozenset(
    "address article aside blockquote dd details div dl dt fieldset figcaption figure footer form "
    "header li main menu nav ol p pre section table ul".split()
)
_TABLE_SCOPE_TAGS = frozenset("caption table td th".split())
_LIST_ITEM_SCOPE_TAGS = _BLOCK_TAGS - {"address", "div", "p"}

_NON_RENDERED_TAGS = "iframe|noembed|noframes|script|style|template|textarea|title|xmp"
_TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))                  # a comment
      | ({_NON_RENDERED_TAGS})[\s/>].*?(?:</\1\b[^>]*+>?|\Z)  # an element that shows no content
      | (/?[a-z][^\s/>]*+)({_TAG_REST})>            # a tag and its attributes
      | [a-z].*                                     # a tag that the page ends in
      | [!?/][^>]*+>?                               # a doctype or the like
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# Unlike in HTML, tags inside SVG or MathML can be self-closing.
_FOREIGN_ELEMENT = re.compile(
    r"<(svg|math)[\s>].*?(?:</\1\b|\Z)", re.ASCII | re.DOTALL | re.IGNORECASE
)
_SELF_CLOSING_NON_RENDERED = re.compile(
    rf"<(?:{_NON_RENDERED_TAGS})(?:\s[^<>]*)?/>", re.ASCII | re.IGNORECASE
)
_LONG_NUMERIC_ENTITY = re.compile(r"&#([0-9]{8,})")
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&(#?[0-9A-Za-z]+[;=]?)")
_SELECTOR_STEP = re.compile(
    r'(?=\S)([\w-]*)(?:\.([\w-]+))?(?:\[([\w-]+)="([^"]*)"\])?(?:\s+|$)'
)

# A parsed selector: one (tag, class, attribute, value) per element, outermost first. '' is a wildcard.
_SelectorSteps = tuple[tuple[str, str, str, str], ...]


class FieldSelector(NamedTuple):
    """Selects an attribute (text by default) of a block's first match. An empty selector targets the block."""

    selector: str = ""
    attribute: str | None = None


def split_markup(markup: str) -> tuple[list[str], list[str | None], list[str | None]]:
    """Tokenize HTML into undecoded text segments and the names and raw attributes of the tags between them.

    End tag names start with '/'. Comments and non-rendered elements have None for both name and attributes.
    """
    markup = markup.replace("\r\n", "\n").replace("\r", "\n")
    if "/>" in markup and _SELF_CLOSING_NON_RENDERED.search(markup):
        markup = _FOREIGN_ELEMENT.sub(
            lambda match: _SELF_CLOSING_NON_RENDERED.sub("", match[0]), markup
        )
    # The result alternates between one text segment and the pattern's three capture groups.
    parts = _MARKUP.split(markup)
    return parts[::4], parts[2::4], parts[3::4]


def decode_text(text: str) -> str:
    """Decode character references. Out-of-range code points become U+FFFD, regardless of digit count."""
    if "&#" in text:
        text = _LONG_NUMERIC_ENTITY.sub(
            lambda match: "&#0" + match[1].lstrip("0")[:8], text
        )
    return html.unescape(text)


def _decode_entity(entity: re.Match) -> str:
    """Decode an entity in an attribute only if it is complete, so '&copy=1' in a URL is preserved."""
    is_complete = entity[1].startswith("#") or entity[1] in html.entities.html5
    return decode_text(entity[0]) if is_complete else entity[0]


def read_attributes(source: str) -> dict[str, str]:
    """Return a tag's decoded attributes keyed by lowercase name, keeping the first of any duplicates."""
    attributes: dict[str, str] = {}
    for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(source):
        value = double_quoted or single_quoted or unquoted
        attributes.setdefault(
            name.lower(), _ENTITY.sub(_decode_entity, value) if "&" in value else value
        )
    return attributes


class _Element:
    """An HTML element with raw attributes in ``source``, spanning the page's text segments ``[start, end)``."""

    __slots__ = ("tag", "source", "parent", "start", "end")

    def __init__(
        self, tag: str, source: str, parent: _Element | None, start: int
    ) -> None:
        self.tag = tag
        self.source = source
        self.parent = parent
        self.start = start
        self.end = start if tag in VOID_TAGS else sys.maxsize


class _Page:
    """A page's elements in document order, with browser-style recovery from unclosed and unmatched tags."""

    def __init__(self, markup: str) -> None:
        self.texts, tags, sources = split_markup(markup)
        self.elements: list[_Element] = []
        self.attributes = cache(read_attributes)
        self._matches: dict[_SelectorSteps, list[_Element]] = {}
        self._open: _Element | None = None
        self._paragraph_began = False
        for position, (tag, source) in enumerate(zip(tags, sources), start=1):
            if tag and tag[0] == "/":
                self._end_tag(tag[1:].lower(), position)
            elif tag:
                self._start_tag(tag.lower(), source, position)

    def find(self, steps: _SelectorSteps) -> list[_Element]:
        if steps not in self._matches:
            css_class = steps[-1][1]
            candidates = [
                element for element in self.elements if css_class in element.source
            ]
            self._matches[steps] = [
                element for element in candidates if self._is_match(element, steps)
            ]
        return self._matches[steps]

    def pick(
        self, block: _Element, steps: _SelectorSteps, attribute: str | None
    ) -> str | None:
        element = block
        if steps:
            matches = self.find(steps)
            first_idx = bisect_right(matches, block.start, key=attrgetter("start"))
            if first_idx == len(matches) or matches[first_idx].start >= block.end:
                return None
            element = matches[first_idx]
        if attribute:
            return self.attributes(element.source).get(attribute)
        return "".join(map(decode_text, self.texts[element.start : element.end]))

    def _is_match(self, element: _Element, steps: _SelectorSteps) -> bool:
        if not self._fits(element, *steps[-1]):
            return False
        remaining_steps = len(steps) - 1
        ancestor = element.parent
        while remaining_steps and ancestor:
            remaining_steps -= self._fits(ancestor, *steps[remaining_steps - 1])
            ancestor = ancestor.parent
        return not remaining_steps

    def _fits(
        self, element: _Element, tag: str, css_class: str, attribute: str, value: str
    ) -> bool:
        return (
            (not tag or tag == element.tag)
            and (
                not css_class
                or css_class in self.attributes(element.source).get("class", "").split()
            )
            and (
                not attribute or self.attributes(element.source).get(attribute) == value
            )
        )

    def _start_tag(self, tag: str, source: str, position: int) -> None:
        if tag in ("a", "li"):
            self._close(
                {tag}, _BLOCK_TAGS if tag == "a" else _LIST_ITEM_SCOPE_TAGS, position
            )
        if tag in _BLOCK_TAGS:
            if self._paragraph_began:
                self._close({"p"}, _BLOCK_TAGS, position)
            self._paragraph_began = tag == "p"
        element = _Element(tag, source, self._open, position)
        self.elements.append(element)
        if tag not in VOID_TAGS:
            self._open = element

    def _end_tag(self, tag: str, position: int) -> None:
        if self._open and self._open.tag == tag:
            self._open.end, self._open = position, self._open.parent
        elif tag not in ("body", "html"):
            is_structural = tag in _BLOCK_TAGS or tag in _TABLE_SCOPE_TAGS
            self._close(
                _HEADINGS if tag in _HEADINGS else {tag},
                _TABLE_SCOPE_TAGS if is_structural else _BLOCK_TAGS,
                position,
            )

    def _close(self, tags: Set[str], scope_tags: Set[str], position: int) -> None:
        """Close the innermost open element in ``tags``, unless one of ``scope_tags`` is reached first."""
        target = self._open
        while target and target.tag not in tags:
            target = None if target.tag in scope_tags else target.parent
        while target and self._open is not target.parent:
            self._open.end, self._open = position, self._open.parent


def select_blocks(
    page: Column | str, block_selector: str, fields: Mapping[str, FieldSelector]
) -> Column:
    """Extract one struct of ``fields`` for each element of the HTML ``page`` that matches ``block_selector``.

    A selector is a chain of descendant steps of the form ``tag.class[attribute="value"]``, where each
    part is optional. Entities are decoded; comments, scripts, frames and templates are ignored. A null
    page returns null, and malformed HTML never raises an error.
    """
    block_steps = tuple(_SELECTOR_STEP.findall(block_selector))
    field_specs = [
        (tuple(_SELECTOR_STEP.findall(field.selector)), field.attribute)
        for field in fields.values()
    ]
    arrow_type = pa.list_(pa.struct([(name, pa.string()) for name in fields]))

    def extract_blocks(content: bytes | None) -> list[tuple] | None:
        if content is None:
            return None
        parsed = _Page(content.decode(errors="replace"))
        return [
            tuple(parsed.pick(block, *spec) for spec in field_specs)
            for block in parsed.find(block_steps)
        ]

    @arrow_udf("array<struct<" + ",".join(f"`{name}`:string" for name in fields) + ">>")
    def html_blocks(pages: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_blocks(content.as_py())
                for content in pages.cast(pa.large_binary())
            ],
            arrow_type,
        )

    return html_blocks(page)
