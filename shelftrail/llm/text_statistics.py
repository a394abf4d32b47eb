"""Language-independent text statistics for distinguishing prose from spam, lists, all-caps text and noise."""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from shelftrail.llm.characters import CharacterTable, code_points

_UPPER, _LETTER, _DIGIT, _SPACE, _PUNCTUATION, _SYMBOL = _KINDS = range(6)
_PROSE_PUNCTUATION = frozenset(".,;:?'\"()-‘’“”«»–—…。、，")
_SENTENCE_ENDS = tuple('.!?"”»…。')


class TextStatistics(NamedTuple):
    """Word, line and character statistics. Shares range from 0 to 1, and all fields are 0 for empty text."""

    words: float
    mean_word_length: float
    distinct_word_share: float
    top_word_share: float
    words_per_line: float
    short_line_share: float
    repeated_line_share: float
    finished_line_share: float
    letter_share: float
    upper_case_share: float
    digit_share: float
    punctuation_share: float
    symbol_share: float


def text_statistics(text: Column) -> Column:
    """Compute :class:`TextStatistics` over the full text as a struct. The text must be non-null."""
    arrow_type = pa.struct(dict.fromkeys(TextStatistics._fields, pa.float64()))

    @arrow_udf(
        "struct<"
        + ", ".join(f"{name}: double" for name in TextStatistics._fields)
        + ">"
    )
    def statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        char_classes = CharacterTable(_kind_of)
        for texts in batches:
            yield pa.array(
                [
                    tuple(_compute_statistics(text.as_py(), char_classes))
                    for text in texts
                ],
                arrow_type,
            )

    return statistics(text)


def _kind_of(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _UPPER if category == "Lu" else _LETTER
    if category[0] == "N":
        return _DIGIT
    if character.isspace():
        return _SPACE
    return _PUNCTUATION if character in _PROSE_PUNCTUATION else _SYMBOL


def _compute_statistics(text: str, char_classes: CharacterTable) -> TextStatistics:
    class_counts = np.bincount(
        char_classes(code_points(text)), minlength=len(_KINDS)
    ).tolist()
    n_letters = class_counts[_UPPER] + class_counts[_LETTER]
    word_counts = Counter(text.split())
    lines = list(filter(None, map(str.strip, text.splitlines())))
    n_characters = len(text) or 1
    n_words = word_counts.total() or 1
    n_lines = len(lines) or 1
    return TextStatistics(
        words=float(word_counts.total()),
        mean_word_length=(len(text) - class_counts[_SPACE]) / n_words,
        distinct_word_share=len(word_counts) / n_words,
        top_word_share=max(word_counts.values(), default=0) / n_words,
        words_per_line=word_counts.total() / n_lines,
        short_line_share=sum(len(line.split(maxsplit=3)) <= 3 for line in lines)
        / n_lines,
        repeated_line_share=(len(lines) - len(set(lines))) / n_lines,
        finished_line_share=sum(line.endswith(_SENTENCE_ENDS) for line in lines)
        / n_lines,
        letter_share=n_letters / n_characters,
        upper_case_share=class_counts[_UPPER] / (n_letters or 1),
        digit_share=class_counts[_DIGIT] / n_characters,
        punctuation_share=class_counts[_PUNCTUATION] / n_characters,
        symbol_share=class_counts[_SYMBOL] / n_characters,
    )
