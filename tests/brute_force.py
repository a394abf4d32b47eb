"""Brute-force reference implementations for verifying the distributed algorithms."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from difflib import SequenceMatcher


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance in code points."""
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, start=1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


def normalize_text(text: str | None) -> str:
    """Lowercase the text, and trim and collapse spaces."""
    return " ".join(word for word in (text or "").lower().split(" ") if word)


def find_closest_brand(
    name: str, brands: Iterable[str]
) -> tuple[str | None, int | None]:
    """Return the best-matching brand and its score by comparing each brand with a normalized name's word n-grams."""
    words = name.split(" ")

    def score_brand(brand: str) -> int:
        n = brand.count(" ") + 1
        ngrams = {
            " ".join(words[start : start + n])
            for start in range(max(len(words) - n + 1, 1))
        }
        max_lengths = {ngram: max(len(ngram), len(brand)) for ngram in ngrams}
        return max(
            100
            * (max_lengths[ngram] - edit_distance(ngram, brand))
            // max_lengths[ngram]
            for ngram in ngrams
        )

    brand_scores = [(brand, score_brand(brand)) for brand in brands]
    return min(
        brand_scores,
        key=lambda pair: (-pair[1], -len(pair[0]), pair[0]),
        default=(None, None),
    )


def weighted_score(name: str, brand: str) -> int:
    """Return the 0-100 similarity as the maximum of the weighted full, partial and token-based ratios."""

    def ratio(s1: str, s2: str) -> int:
        return round(100 * SequenceMatcher(None, s1, s2).ratio()) if s1 and s2 else 0

    def partial_ratio(s1: str, s2: str) -> int:
        shorter, longer = (s1, s2) if len(s1) <= len(s2) else (s2, s1)
        blocks = SequenceMatcher(None, shorter, longer).get_matching_blocks()
        return max(
            ratio(shorter, longer[max(b - a, 0) :][: len(shorter)])
            for a, b, _ in blocks
        )

    def token_ratio(scorer: Callable[[str, str], int]) -> float:
        tokens1 = set(left.split())
        tokens2 = set(right.split())
        common = " ".join(sorted(tokens1 & tokens2))
        combined1, combined2 = (
            f"{common} {' '.join(sorted(diff))}".strip()
            for diff in (tokens1 - tokens2, tokens2 - tokens1)
        )
        token_sort_score = scorer(
            " ".join(sorted(left.split())), " ".join(sorted(right.split()))
        )
        token_set_scores = (
            scorer(common, combined1),
            scorer(common, combined2),
            scorer(combined1, combined2),
        )
        return 0.95 * max(token_sort_score, *token_set_scores)

    def preprocess(text: str) -> str:
        filtered_chars = (char for char in text if not 128 <= ord(char) < 256)
        return (
            "".join(
                char if char.isalnum() or char == "_" else " "
                for char in filtered_chars
            )
            .lower()
            .strip()
        )

    left, right = preprocess(name), preprocess(brand)
    if not left or not right:
        return 0
    length_ratio = max(len(left), len(right)) / min(len(left), len(right))
    if length_ratio < 1.5:
        return round(max(ratio(left, right), token_ratio(ratio)))
    scale = 0.6 if length_ratio > 8 else 0.9
    return round(
        max(
            ratio(left, right),
            scale * partial_ratio(left, right),
            scale * token_ratio(partial_ratio),
        )
    )


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def walk(successors: dict, start: object) -> list:
    """Return the path from ``start``, stopping at a terminal node, a dangling link or a cycle."""
    path = [start]
    while successors[path[-1]] in successors and successors[path[-1]] not in path:
        path.append(successors[path[-1]])
    return path
