"""Find and mask passwords, keys and tokens in documents.

Fixed regex patterns detect the simplest forms. In addition, assignments are tokenized into names and
literals, constants are propagated between variables, and each literal is scored by the most sensitive
variable name it flows into.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce

from shelftrail.llm.assignments import ASSIGNMENT_MARKERS, parse_assignments
from shelftrail.llm.corpus import sanitized_text

MIN_SCORE = 0.5
MASK = "[SECRET]"

# Maps each kind to a regex whose first group captures the secret, and the secret's minimum length.
_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
PATTERN_KINDS = tuple(_PATTERNS)
KINDS = (*PATTERN_KINDS, "literal", "propagated")

# Confidence that a variable holds a secret, keyed by name suffix.
_SENSITIVE_SUFFIXES = {
    "password|passwd|passphrase|secret": 1.0,
    "(api|access|secret|private|signing|encryption|master|account|client|ssh|license)_?key": 1.0,
    "token|credential|authorization|bearer|(^|_)(pwd|pass|pw)": 0.9,
    "connection_?string|(^|_)(auth|dsn|salt)": 0.7,
    "(^|_)key": 0.5,
}
_QUALIFIERS = (
    r"s?(_(\d+|value|string|str|text|hex|b_64|base_64|prod|dev|live|old|new))*$"
)
_WORD_BREAK = re.compile(r"[^A-Za-z0-9]+|(?<=[a-z])(?=[A-Z])|(?<=[A-Za-z])(?=[0-9])")

# Placeholders and references that are not actual secrets.
_PLACEHOLDER = re.compile(
    r"""\$\w+|\$?\{.*\}|\$\(.*\)|<.*>|\[.*\]|%\w+%|%\(\w+\)s|(.)\1*+|your[\W_].*
    |(?:os|process|self|this|config|settings)\..*|/(?:etc|home|opt|run|tmp|usr|var)/.*
    |none|null|true|false|undefined|string|required|optional|example|change_?me|redacted|placeholder""",
    re.IGNORECASE | re.VERBOSE,
)
_CHARACTER_CLASSES = tuple(
    map(re.compile, (r"[^\W\d_]", r"[a-z][A-Z]", r"\d", r"[^\w\s.,-]"))
)

_PREFILTER_PATTERN = "|".join(
    [ASSIGNMENT_MARKERS, *(pattern for pattern, _ in _PATTERNS.values())]
)
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "score": pa.float64(),
        "match_start": pa.int64(),
    }
)


class Span(NamedTuple):
    """The location of a secret, as code point offsets with an exclusive end.

    The full match runs from ``match_start`` to ``end``. An 'assign' match starts at its keyword,
    such as ``token`` in ``token = "..."``; all other kinds start at the secret itself.
    """

    kind: str
    start: int
    end: int
    score: float
    match_start: int


def find_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add a ``secrets`` column with one :class:`Span` per secret in ``text``, sorted by start and kind.

    The 'assign', 'access' and 'hex' kinds are leftmost regex matches, non-overlapping within a kind, and
    score 1. A 'literal' is assigned directly to a sensitive name, and a 'propagated' one via other variables.
    Both are included if they score at least ``min_score`` and no regex match has the same span.

    Null or empty text has no secrets, and long text is not truncated. Rows are scanned independently and
    other columns are ignored. An existing ``secrets`` column is overwritten. Requires no shuffle.
    """

    @arrow_udf(
        "array<struct<kind: string, start: bigint, end: bigint, score: double, match_start: bigint>>"
    )
    def secret_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scan(text, min_score) if text else [] for text in _prefilter_texts(texts)],
            pa.list_(_SPAN_TYPE),
        )

    return docs.withColumn("secrets", secret_spans(sanitized_text()))


def mask_secrets(
    docs: DataFrame, min_score: float = MIN_SCORE, mask: str = MASK
) -> DataFrame:
    """Replace each secret :func:`find_secrets` detects in ``text`` with ``mask``, merging overlapping spans.

    All rows and other columns are preserved. Null text and text without secrets are unchanged.
    """

    @arrow_udf("string")
    def masked_text(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                text and _mask_spans(text, scan(text, min_score), mask)
                for text in _prefilter_texts(texts)
            ],
            pa.string(),
        )

    return docs.withColumn("text", coalesce(masked_text(sanitized_text()), "text"))


def scan(text: str, min_score: float = MIN_SCORE) -> list[Span]:
    """Return the spans of all secrets detected in ``text``."""
    spans = [
        Span(kind, *match.span(1), 1.0, match.start())
        for kind, (pattern, min_length) in _PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]
    seen = {(span.start, span.end) for span in spans}
    for span in _score_literals(text):
        if span.score >= min_score and (span.start, span.end) not in seen:
            seen.add((span.start, span.end))
            spans.append(span)
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def _prefilter_texts(texts: pa.Array) -> Iterator[str | None]:
    """Yield each text, or None if the prefilter regex rules out any secret in it."""
    is_candidate = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return (text.as_py() if flag else None for text, flag in zip(texts, is_candidate))


def _score_literals(text: str) -> Iterator[Span]:
    """Score literals by resolving each reference to its latest assignment and propagating sensitivity backward."""
    assignments = []
    dependencies = []
    latest_index = {}
    for index, assignment in enumerate(parse_assignments(text)):
        dependencies.append(
            [
                latest_index[name]
                for name in assignment.references
                if name in latest_index
            ]
        )
        # An unquoted value that names an earlier constant is a reference, not a literal.
        resolved = {name for name in assignment.references if name in latest_index}
        assignments.append(
            assignment._replace(
                literals=[
                    (a, b) for a, b in assignment.literals if text[a:b] not in resolved
                ]
            )
        )
        latest_index[assignment.name] = index

    propagated = [0.0] * len(assignments)
    for index in reversed(range(len(assignments))):
        name_sensitivity = _score_name_sensitivity(assignments[index].name)
        if not (sensitivity := max(name_sensitivity, propagated[index])):
            continue
        for dependency in dependencies[index]:
            propagated[dependency] = max(propagated[dependency], sensitivity)
        kind = "literal" if name_sensitivity == sensitivity else "propagated"
        for start, end in assignments[index].literals:
            yield Span(
                kind,
                start,
                end,
                sensitivity * _score_secret_likelihood(text[start:end]),
                start,
            )


def _score_name_sensitivity(name: str) -> float:
    normalized = _WORD_BREAK.sub("_", name).strip("_").lower()
    weights = (
        weight
        for suffix, weight in _SENSITIVE_SUFFIXES.items()
        if re.search(f"({suffix}){_QUALIFIERS}", normalized)
    )
    return max(weights, default=0.0)


def _score_secret_likelihood(literal: str) -> float:
    """Return 0 for a placeholder, 0.6 for a plain word, and up to 1 for a long mix of letters, digits and symbols."""
    if len(literal) < 4 or _PLACEHOLDER.fullmatch(literal):
        return 0.0
    is_mixed = (
        sum(1 for char_class in _CHARACTER_CLASSES if char_class.search(literal)) > 1
    )
    return (
        0.6
        + 0.2 * is_mixed
        + 0.2 * (is_mixed and len(literal) >= 16 and " " not in literal)
    )


def _mask_spans(text: str, spans: list[Span], mask: str) -> str | None:
    """Return ``text`` with ``spans`` masked, or None if there are no spans."""
    parts, offset = [], 0
    for span in spans:
        if span.start >= offset:
            parts += [text[offset : span.start], mask]
        offset = max(offset, span.end)
    return "".join([*parts, text[offset:]]) if spans else None
