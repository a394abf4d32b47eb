"""Weighted string similarity from 0 to 100, based on Ratcliff-Obershelp matching.

The score is the weighted maximum of the full-string, token sort and token set ratios. Strings of very
different lengths are compared by their best-matching substring (partial ratio), at a lower weight.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa

from shelftrail.session import register_module_by_value

register_module_by_value(__name__)

# Score weights, and the length-ratio thresholds at which each partial ratio weight applies.
_TOKEN_RATIO_WEIGHT = 0.95
_STRETCH_FROM, _STRETCH_WEIGHT = 1.5, 0.9
_TINY_STRETCH_ABOVE, _TINY_STRETCH_WEIGHT = 8, 0.6

RANKED_NAME_SCHEMA = (
    "name string, minus_score bigint, minus_length bigint, brand string"
)

# Maximum number of (brand, name offset) pairs per batch when computing upper bounds.
_MAX_CELLS_PER_BATCH = 2**20


def comparable(text: str) -> str:
    """Normalize text for matching: drop non-ASCII Latin-1 characters, replace punctuation with spaces and lowercase."""
    return re.sub(r"\W", " ", re.sub("[\x80-\xff]", "", text)).lower().strip()


def _whole(one: str, other: str) -> int:
    return (
        round(100 * SequenceMatcher(None, one, other).ratio()) if one != other else 100
    )


def _partial_ratio(one: str, other: str) -> int:
    shorter, longer = sorted((one, other), key=len)
    starts = {
        max(block.b - block.a, 0)
        for block in SequenceMatcher(None, shorter, longer).get_matching_blocks()
    }
    return max(
        _whole(shorter, longer[start : start + len(shorter)]) for start in starts
    )


def _partial_ratio_weight(name: str, brand: str) -> float | None:
    length_ratio = max(len(name), len(brand)) / min(len(name), len(brand))
    if length_ratio < _STRETCH_FROM:
        return None
    return (
        _TINY_STRETCH_WEIGHT if length_ratio > _TINY_STRETCH_ABOVE else _STRETCH_WEIGHT
    )


def _token_comparison_pairs(name: str, brand: str) -> set[tuple[str, str]]:
    shared_tokens = sorted(set(name.split()) & set(brand.split()))
    intersection = " ".join(shared_tokens)
    left, right = (
        " ".join(shared_tokens + sorted(set(text.split()).difference(shared_tokens)))
        for text in (name, brand)
    )
    token_sort_pair = " ".join(sorted(name.split())), " ".join(sorted(brand.split()))
    return {
        pair
        for pair in (
            token_sort_pair,
            (intersection, left),
            (intersection, right),
            (left, right),
        )
        if all(pair)
    }


def weighted_ratio(name: str, brand: str) -> int:
    """Return the similarity score of two strings normalized with :func:`comparable`."""
    if not name or not brand:
        return 0
    partial_weight = _partial_ratio_weight(name, brand)
    scorer = _partial_ratio if partial_weight else _whole
    token_score = (
        max(scorer(*pair) for pair in _token_comparison_pairs(name, brand))
        * _TOKEN_RATIO_WEIGHT
    )
    weighted_score = (
        max(_partial_ratio(name, brand), token_score) * partial_weight
        if partial_weight
        else token_score
    )
    return round(max(_whole(name, brand), weighted_score))


class BrandIndex:
    """Index of per-brand character counts, used to compute vectorized upper bounds on match scores."""

    def __init__(self, brands: Iterable[str]) -> None:
        # The sort order breaks score ties: longest brand first, then lexicographic.
        self.brands = sorted(brands, key=lambda brand: (-len(brand), brand))
        self.forms = list(map(comparable, self.brands))
        self.sizes = np.array(list(map(len, self.forms)))
        self.letter_counts = defaultdict(lambda: np.zeros(len(self.brands), np.int32))
        self.having_word = defaultdict(list)
        self.is_irregular = np.array(
            [
                len(" ".join(set(normalized.split()))) != len(normalized)
                for normalized in self.forms
            ]
        )
        for idx, normalized in enumerate(self.forms):
            for char, count in Counter(normalized).items():
                self.letter_counts[char][idx] = count
            for token in set(normalized.split()):
                self.having_word[token].append(idx)

    def best(self, name: str) -> tuple[int, int, str]:
        """Return the best match for a name as ``(-score, -length, brand)``, pruning brands by upper bound."""
        text = comparable(re.sub(r"\W", " ", name.lower()))
        upper_bounds = self.ceilings(text)
        best_match = (1, 0)
        for idx in np.argsort(-upper_bounds, kind="stable").tolist():
            if (-upper_bounds[idx], idx) > best_match:
                break
            best_match = min(best_match, (-weighted_ratio(text, self.forms[idx]), idx))
        brand = self.brands[best_match[1]]
        return best_match[0], -len(brand), brand

    def ceilings(self, text: str) -> np.ndarray:
        """Compute an upper bound on each brand's score by matching characters regardless of order."""
        if not text:
            return np.zeros(len(self.brands))
        tokens = text.split()
        variants = {" ".join(sorted(tokens)), " ".join(sorted(set(tokens)))}
        length_ratio = np.maximum(self.sizes, len(text)) / np.clip(
            self.sizes, 1, len(text)
        )
        use_partial = length_ratio >= _STRETCH_FROM
        token_bounds = np.max(
            [
                np.where(use_partial, self._stretch(variant), self._whole(variant))
                for variant in variants
            ],
            axis=0,
        )
        # Shared or duplicate tokens and consecutive spaces produce comparisons these two variants don't cover.
        token_bounds[self.is_irregular] = 100
        token_bounds[
            [idx for token in tokens for idx in self.having_word.get(token, ())]
        ] = 100
        token_bounds = token_bounds * _TOKEN_RATIO_WEIGHT
        partial_weight = np.where(
            length_ratio > _TINY_STRETCH_ABOVE, _TINY_STRETCH_WEIGHT, _STRETCH_WEIGHT
        )
        weighted_bounds = np.where(
            use_partial,
            np.maximum(self._stretch(text), token_bounds) * partial_weight,
            token_bounds,
        )
        return np.round(np.maximum(self._whole(text), weighted_bounds))

    def _whole(self, text: str) -> np.ndarray:
        shared_chars = self.letter_counts.keys() & text
        overlap = sum(
            np.minimum(self.letter_counts[char], text.count(char))
            for char in shared_chars
        )
        return np.round(100 * (2 * overlap / (self.sizes + len(text))))

    def _stretch(self, text: str) -> np.ndarray:
        """Compute upper bounds on the partial ratio, using 100 for brands at least as long as the text."""
        code_points = np.array(list(map(ord, text)))
        starts = np.arange(len(text))
        shared_chars = self.letter_counts.keys() & text
        prefix_counts = {
            char: np.concatenate([[0], np.cumsum(code_points == ord(char))])
            for char in shared_chars
        }
        bounds = np.full(len(self.brands), 100.0)
        batch_size = max(_MAX_CELLS_PER_BATCH // len(text), 1)
        shorter_indices = np.flatnonzero(self.sizes < len(text))
        for batch in (
            shorter_indices[offset : offset + batch_size]
            for offset in range(0, len(shorter_indices), batch_size)
        ):
            window_sizes, size_indices = np.unique(
                self.sizes[batch], return_inverse=True
            )
            ends = np.minimum(starts + window_sizes[:, None], len(text))
            overlap = np.zeros((len(batch), len(text)), np.int32)
            for char in shared_chars:
                window_counts = (
                    prefix_counts[char][ends] - prefix_counts[char][:-1]
                ).astype(np.int32)
                overlap += np.minimum(
                    window_counts[size_indices], self.letter_counts[char][batch, None]
                )
            combined_lengths = np.maximum(window_sizes[:, None] + ends - starts, 1)[
                size_indices
            ]
            bounds[batch] = np.round(100 * (2 * overlap / combined_lengths).max(axis=1))
        return bounds


def best_weighted(names: pa.Table, brands: pa.Table) -> pa.Table:
    """Match each ``name`` to the best ``entry`` in ``brands``, returning a table with ``RANKED_NAME_SCHEMA``."""
    index = BrandIndex(brands["entry"].to_pylist())
    matches = [
        (name, *index.best(name)) for name in names["name"].to_pylist() if index.brands
    ]
    columns = {
        "name": pa.string(),
        "minus_score": pa.int64(),
        "minus_length": pa.int64(),
        "brand": pa.string(),
    }
    return pa.Table.from_struct_array(pa.array(matches, pa.struct(columns)))
