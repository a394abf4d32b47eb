"""Parse source code and configuration assignments from text, regardless of language.

The lexer anchors on assignment operators instead of tokenizing from the start of the text, so an
apostrophe in the prose or comments around a snippet is not mistaken for an opening quote.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

# Every assignment contains one of these markers, so callers can prefilter most prose. RE2-compatible.
ASSIGNMENT_MARKERS = r"""[=:]|</|\(\s*["']|#define|ENV|--[A-Za-z]"""

_TARGET = re.compile(
    r"""
      \b(?:key|name)[ \t]*[=:][ \t]*["']?(?P<entry>[\w.:-]++)["']?[\s,]++value[ \t]*[=:]  # name: X, value: ...
    | <(?P<element>[\w.:-]++)>                                                            # <name>...
    | \b(?:define|setdefault|getOrDefault|(?:get|put|set)(?:env|Property)?)
      \(\s*+["'](?P<defined>[\w.:-]++)["']\s*+,                                           # getenv("NAME", ...
    | \b(?:set|with)_?(?P<setter>\w++)\((?=\s*+["']|\w++\))                               # setName(...
    | (?:\#define|(?m:^)ENV)[ \t]++(?P<declared>\w++)(?=[ \t]++[^\s=])                    # ENV NAME ...
    | (?<![\w.-])--(?P<option>[A-Za-z][\w-]*+)(?=[ \t]++[^\s=:-])                         # --name ...
    | ://[\w.%+-]*+:(?P<in_url>[^\s/@"'<>]++)@                                            # ://user:...@
    | (?<![\w.-])(?P<name>[\w.-]++)(?:["']\]?)?
      (?=(?::[ \t]*&?[\w.]++(?:\[\w*+\])?(?=[ \t]+=[ \t])|\[\w*+\]|[ \t]+string)?         # a declared type
      [ \t]*+(?P<sign>:=|=>|[+?.]?=(?!=)|:(?!:|//)))
    """,
    re.ASCII | re.VERBOSE,
)
_TERM = re.compile(
    r"""[ \t]*+(?:[(\[]\s*+)?(?:
        (?P<prefix>[rRbBuUfFL@$]{0,2})(?:
            (?P<fence>\"\"\"|''')(?P<block>(?s:.*?))(?P=fence)
          | (?P<quote>["'`])(?P<line>(?:\\.|(?!(?P=quote))[^\\\n])*+)(?P=quote)
        )
      | (?:\$\{?|\*)?(?P<reference>[A-Za-z_][\w.]*+)\}?(?![^\s,;)\]+|])
    )""",
    re.ASCII | re.VERBOSE,
)
_JOIN_OPERATOR = re.compile(
    r"""[ \t]*+(?:(?:\+|\.\.?|\|\||\?\?|or\b|\\)\s*+|(?=["']))"""
)
_UNQUOTED_VALUE = re.compile(
    r"""(?![ \t]++\*\w)[ \t]*+(?:(?:Bearer|Basic)[ \t]++)?([^\s"'`,;<>(){}\[\]]++)(?![(\[{"'`])"""
)
_LINE_END = re.compile(r"[ \t]*+(?:$|[\r\n#]|</|--\w)")
# A YAML value can have an anchor as a second name, or be an indented block scalar below its key.
_YAML_ANCHOR = re.compile(r"[ \t]++&(\w++)(?=[ \t]++[^\s=])", re.ASCII)
_YAML_BLOCK_SCALAR = re.compile(
    r"[ \t]++[|>][+-]?[ \t]*+\r?\n( ++)(?P<lines>[^\r\n]++(?:\r?\n\1[^\r\n]*+)*+)"
)
# Multi-target forms: unpacking at the start of a line (a, b = x, y) and chained assignment (a = b = x).
_UNPACKING = re.compile(
    r"""^[ \t]*+(?:(?:const|let|local|my|var)[ \t]++)?[(\[]?
    (?P<names>\$?[\w.]++(?:,[ \t]*+\$?[\w.]++)++)[)\]]?[ \t]*+:?=(?!=)""",
    re.ASCII | re.MULTILINE | re.VERBOSE,
)
_COMMA = re.compile(r"[ \t]*+,\s*+")
_CHAINED_ASSIGNMENT = re.compile(r"[ \t]++=[ \t]")
_INTERPOLATED = re.compile(r"(?:\$\{?|\{)([A-Za-z_][\w.]*)", re.ASCII)
_NAME_PREFIX = re.compile(r"\A(?:-+|self\.|this\.|cls\.)")


class Assignment(NamedTuple):
    """An assignment target, with the literal spans and referenced names that make up its value."""

    name: str
    literals: list[tuple[int, int]]
    references: list[str]


def parse_assignments(text: str) -> Iterator[Assignment]:
    """Yield assignments in evaluation order, including those nested in another assignment's quoted value."""
    cursor = 0
    for unpacking in _UNPACKING.finditer(text):
        names = [
            _strip_name_prefix(name.strip(" \t$"))
            for name in unpacking["names"].split(",")
        ]
        values = (
            _values(text, unpacking.end(), len(names))
            if unpacking.start() >= cursor
            else []
        )
        if len(values) == len(names):
            yield from _parse_single_assignments(text, cursor, unpacking.start())
            yield from (
                Assignment(name, *_parts(terms)) for name, terms in zip(names, values)
            )
            cursor = unpacking.end()
    yield from _parse_single_assignments(text, cursor, len(text))


def _parse_single_assignments(text: str, start: int, end: int) -> Iterator[Assignment]:
    """Yield the single-target assignments whose target lies between ``start`` and ``end``."""
    unquoted_end = chain_end = block_scalar_end = 0
    pending: list[Assignment] = []
    for target in _TARGET.finditer(text, start, end):
        if target["in_url"]:
            yield Assignment(
                "password",
                [target.span("in_url")],
                _INTERPOLATED.findall(target["in_url"]),
            )
            continue
        name = _strip_name_prefix(target["name"] or target[target.lastgroup])
        value_start = max(target.end(), target.end("sign"))
        if anchor := _YAML_ANCHOR.match(text, value_start):
            value_start = anchor.end()
        # Limit an assignment nested in another's chain of terms to one term, to avoid parsing the chain twice.
        terms = list(
            islice(
                _iter_terms(text, value_start), 1 if value_start < chain_end else None
            )
        )
        chain_end = max(chain_end, terms[-1].end() if terms else 0)
        literals, references = _parts(terms)
        if (
            terms
            and terms[0].start("reference") > value_start
            and _CHAINED_ASSIGNMENT.match(text, terms[0].end())
        ):
            pending.append(Assignment(name, literals, references))
            continue
        if value_start >= block_scalar_end and (
            block_scalar := _YAML_BLOCK_SCALAR.match(text, value_start)
        ):
            literals = [block_scalar.span("lines")]
            block_scalar_end = block_scalar.end()
        if (
            not literals
            and target.start() >= unquoted_end
            and (unquoted := _UNQUOTED_VALUE.match(text, value_start))
        ):
            unquoted_end = unquoted.end()
            is_unspaced = target["sign"] == "=" and unquoted.start(1) == value_start
            if is_unspaced or _LINE_END.match(text, unquoted_end):
                literals.append(unquoted.span(1))
        if target["sign"] in ("+=", ".="):
            references.append(name)
        if anchor:
            yield Assignment(anchor[1], literals, references)
        yield Assignment(name, literals, references)
        while pending:
            yield pending.pop()


def _values(text: str, pos: int, max_values: int) -> list[list[re.Match]]:
    """Parse up to ``max_values`` comma-separated values and return the terms of each."""
    values = []
    while len(values) < max_values and (terms := list(_iter_terms(text, pos))):
        values.append(terms)
        if not (comma := _COMMA.match(text, terms[-1].end())):
            break
        pos = comma.end()
    return values


def _strip_name_prefix(name: str) -> str:
    return _NAME_PREFIX.sub("", name)


def _iter_terms(text: str, pos: int) -> Iterator[re.Match]:
    """Yield the terms of an expression joined by concatenation or fallback operators."""
    while term := _TERM.match(text, pos):
        yield term
        if not (join_operator := _JOIN_OPERATOR.match(text, term.end())):
            return
        pos = join_operator.end()


def _parts(terms: list[re.Match]) -> tuple[list[tuple[int, int]], list[str]]:
    """Return the spans of the quoted literals in ``terms`` and the names the terms reference."""
    literals, references = [], []
    for term in terms:
        if term["reference"]:
            references.append(term["reference"])
        else:
            group_name = "block" if term["fence"] else "line"
            literals.append(term.span(group_name))
            references += _INTERPOLATED.findall(term[group_name])
    return literals, list(map(_strip_name_prefix, references))
