"""Extract the main text of web pages by labelling their blocks with a minimum cut.

A classifier gives each block its log-odds of being content, which become its capacity from the
source or to the sink. Adjacent and sibling blocks are connected by edges whose weight grows
with their proximity in the element tree. Maximum flow then finds the labelling that best
balances both terms: a short line inside an article is kept, and a long one inside a menu is dropped.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from shelftrail.llm.corpus import bounded_sample, sanitized_text
from shelftrail.llm.min_cut import minimum_cut
from shelftrail.llm.page_blocks import HEADINGS, Block, Element, Page

MAX_TRAINING_PAGES = 1_000
MAX_TRAINING_BLOCKS = 100_000

# In log-odds. The classifier's score is clipped to the limit before the markup score is added.
_IN_ARTICLE = 1.5
_IN_FURNITURE = -10.0
_CLASSIFIER_LIMIT = 4.0
# Cost of giving adjacent blocks different labels, indexed by the tree distance between their elements.
_NEIGHBOUR_COSTS = (1.5, 1.5, 1.5, 0.6, 0.3, 0.1)
_SIBLING_COST = 1.0
_LINK_ONLY_THRESHOLD = 0.9
_CAPACITY_UNIT = 0.01

_PRIOR_STRENGTH = 0.05
_NEWTON_STEPS = 10
_SENTENCE_ENDS = tuple('.!?:"”»…。')
_BOILERPLATE_NOTICE = re.compile(
    r"©|all rights reserved|cookies|privacy policy|terms of (use|service)|newsletter|^advertisement$"
)
_MAX_NOTICE_LENGTH = 250
# Length beyond this cap does not indicate content: comments and teasers can be as long as paragraphs.
_LENGTH_FEATURE_CAP = 120
_MAX_HEADLINE_DISTANCE = 3
_PARAGRAPH_LENGTH = 60
_ARTICLE_FACTOR = 4
_GRANDPARENT_SHARE = 0.6
# Article and section titles often link to themselves.
_SECTION_TITLES = ("h1", "h2")


class BlockFeatures(NamedTuple):
    """The feature vector of a block; also used to hold the classifier's weights."""

    constant: float
    log_length: float
    ends_sentence: float
    link_share: float
    is_headline: float
    sounds_like_notice: float
    in_densest_part: float


# Initial weights. Training is regularized towards them, so they dominate where examples are scarce.
PRIOR_WEIGHTS = BlockFeatures(-5.0, 0.5, 0.7, -5.0, 5.5, -1.5, 4.5)


class _BlockSignals(NamedTuple):
    """A block's features and markup-derived label; ``is_content`` is None if the markup gives no signal."""

    features: BlockFeatures
    is_content: bool | None


def fit_block_classifier(
    pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_blocks: int = MAX_TRAINING_BLOCKS,
) -> BlockFeatures:
    """Fit a logistic regression on at most ``max_blocks`` blocks from at most ``max_pages`` pages (``page_id, html``).

    Labels come from pages with semantic markup for articles, menus, footers or adverts. The fitted
    weights can then be applied to pages without such markup. Returns the prior if no blocks are labelled.
    """

    def extract_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                row
                for html in batch["html"]
                for row in _build_training_examples(Page(html.as_py()))
            ]
            yield pa.record_batch({"row": pa.array(rows, pa.list_(pa.float64()))})

    sample = bounded_sample(
        pages.select("page_id", sanitized_text("html").alias("html")),
        ["page_id"],
        max_pages,
    )
    blocks = (
        sample.mapInArrow(extract_examples, "row array<double>")
        .limit(max_blocks)
        .toArrow()
    )
    if not len(blocks):
        return PRIOR_WEIGHTS
    examples = (
        blocks["row"].combine_chunks().flatten().to_numpy().reshape(len(blocks), -1)
    )
    return BlockFeatures(
        *_fit_logistic_weights(examples, np.array(PRIOR_WEIGHTS)).tolist()
    )


def extract_main_text(
    pages: DataFrame, weights: BlockFeatures = PRIOR_WEIGHTS
) -> DataFrame:
    """Add a ``text`` column with the :func:`main_text` of each row's ``html``.

    Null or empty pages, and pages without content, produce an empty string. Long pages are not truncated.
    Rows are processed independently, regardless of other columns; an existing ``text`` column is replaced.
    No shuffle is required.
    """

    @arrow_udf("string")
    def page_text(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html.as_py(), weights) for html in htmls], pa.string()
        )

    return pages.withColumn("text", page_text(sanitized_text("html")))


def main_text(html: str, weights: BlockFeatures = PRIOR_WEIGHTS) -> str:
    """Return a page's content blocks in document order, separated by blank lines. Ties count as boilerplate."""
    page = Page(html)
    capacities = [
        round(_log_odds(signals, weights) / _CAPACITY_UNIT)
        for signals in _extract_block_signals(page)
    ]
    edges = (
        (u, v, round(cost / _CAPACITY_UNIT))
        for u, v, cost in _smoothness_edges(page.blocks)
    )
    return "\n\n".join(
        block.text
        for block, is_content in zip(page.blocks, minimum_cut(capacities, edges))
        if is_content
    )


def _build_training_examples(page: Page) -> list[list[float]]:
    """Return each labelled block's features, label and sample weight, normalized so that pages count equally."""
    labelled = [
        signals
        for signals in _extract_block_signals(page)
        if signals.is_content is not None
    ]
    return [
        [*map(float, features), float(label), 1 / len(labelled)]
        for features, label in labelled
    ]


def _fit_logistic_weights(examples: np.ndarray, prior: np.ndarray) -> np.ndarray:
    features = examples[:, :-2]
    labels = examples[:, -2]
    sample_weights = examples[:, -1] / examples[:, -1].sum()
    weights = prior.copy()
    for _ in range(_NEWTON_STEPS):
        predicted = 1 / (1 + np.exp(-features @ weights))
        gradient = (
            sample_weights * (predicted - labels)
        ) @ features + _PRIOR_STRENGTH * (weights - prior)
        hessian = (features.T * sample_weights * predicted * (1 - predicted)) @ features
        weights -= (
            np.linalg.solve(hessian + _PRIOR_STRENGTH * np.eye(len(prior)), gradient)
            / 2
        )
    return weights


def _log_odds(signals: _BlockSignals, weights: BlockFeatures) -> float:
    classifier_score = sum(
        weight * value for weight, value in zip(weights, signals.features)
    )
    markup_score = (
        0.0
        if signals.is_content is None
        else _IN_ARTICLE if signals.is_content else _IN_FURNITURE
    )
    return (
        max(-_CLASSIFIER_LIMIT, min(classifier_score, _CLASSIFIER_LIMIT)) + markup_score
    )


def _extract_block_signals(page: Page) -> Iterator[_BlockSignals]:
    labels = _label_elements_by_markup(page)
    densest_subtree = _find_densest_subtree(page, labels)
    headline = _find_headline(page.blocks, densest_subtree)
    for text, link_density, element in page.blocks:
        features = BlockFeatures(
            constant=1.0,
            log_length=math.log(min(len(text), _LENGTH_FEATURE_CAP)),
            ends_sentence=text.endswith(_SENTENCE_ENDS),
            link_share=link_density,
            is_headline=element is headline,
            sounds_like_notice=len(text) < _MAX_NOTICE_LENGTH
            and bool(_BOILERPLATE_NOTICE.search(text.lower())),
            in_densest_part=element in densest_subtree,
        )
        yield _BlockSignals(features, labels[element])


def _label_elements_by_markup(page: Page) -> dict[Element, bool | None]:
    """Label each element: False inside boilerplate such as menus, otherwise True inside an article, otherwise None.

    A wrapper containing most of the page and its ``h1`` or ``main`` is not boilerplate, regardless of its name.
    Neither is a heading in an article's own header. A wrapper around an article does not count as an article.
    """
    text_lengths: Counter[Element] = Counter()
    for block in page.blocks:
        text_lengths[block.element] += len(block.text)
    h1_or_main_ancestors = set()
    article_ancestors = set()
    for element in reversed(page.elements[1:]):
        text_lengths[element.parent] += text_lengths[element]
        if element.tag in ("h1", "main") or element in h1_or_main_ancestors:
            h1_or_main_ancestors.add(element.parent)
        if not element.is_furniture and (
            element.tag == "article" or element in article_ancestors
        ):
            article_ancestors.add(element.parent)

    root = page.elements[0]
    labels: dict[Element, bool | None] = {root: None}
    for element in page.elements[1:]:
        parent = element.parent
        is_wrapper = element in h1_or_main_ancestors and (
            element.tag == "article" or 2 * text_lengths[element] > text_lengths[root]
        )
        if element.tag in HEADINGS and parent.tag == "header" and labels[parent.parent]:
            labels[element] = True
        elif labels[parent] is False or (element.is_furniture and not is_wrapper):
            labels[element] = False
        else:
            is_article = element.tag == "article" or (
                element.is_article and element not in article_ancestors
            )
            labels[element] = is_article or labels[parent]
    return labels


def _find_densest_subtree(
    page: Page, labels: dict[Element, bool | None]
) -> set[Element]:
    """Return the subtree of the element with the most non-link text close below it, or of its enclosing article.

    Text scores higher inside a marked-up article and around the first paragraph after a headline.
    Entries that start with a link, such as comments and teasers, do not add to their parent list's score.
    """
    scores: Counter[Element] = Counter()
    after_headline = False
    lead_container = None
    starts_with_link = {}
    for text, link_density, element in page.blocks:
        if labels[element] is not False:
            non_link_length = len(text) * (1 - link_density)
            container = element.parent or element
            score = non_link_length * (_ARTICLE_FACTOR if labels[element] else 1)
            scores[container] += score
            if not starts_with_link.setdefault(
                container,
                link_density >= _LINK_ONLY_THRESHOLD
                and element.tag not in _SECTION_TITLES,
            ):
                scores[container.parent or container] += score * _GRANDPARENT_SHARE
            if (
                after_headline
                and not lead_container
                and non_link_length >= _PARAGRAPH_LENGTH
            ):
                lead_container = container
            after_headline |= element.tag == "h1"
    for element in (
        {lead_container, lead_container.parent or lead_container}
        if lead_container
        else ()
    ):
        scores[element] *= _ARTICLE_FACTOR
    if not +scores:
        return set()
    densest = ancestor = max(scores, key=scores.get)
    while ancestor and ancestor.tag != "article":
        ancestor = ancestor.parent
    subtree = {ancestor or densest}
    subtree.update(element for element in page.elements if element.parent in subtree)
    return subtree


def _find_headline(
    blocks: list[Block], densest_subtree: set[Element]
) -> Element | None:
    """Return the ``h1`` nearest the start of the densest subtree, if at most two blocks (e.g. bylines) lie between."""
    start = next(
        (
            index
            for index, block in enumerate(blocks)
            if block.element in densest_subtree
        ),
        0,
    )
    distances = {
        block.element: abs(index - start)
        for index, block in enumerate(blocks)
        if block.element.tag == "h1"
    }
    nearest = min(distances, key=distances.get, default=None)
    return nearest if nearest and distances[nearest] <= _MAX_HEADLINE_DISTANCE else None


def _smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
    """Yield weighted edges between adjacent and sibling blocks, bypassing any link-only ``div`` (typically an advert)."""
    last_index_by_parent: dict[Element | None, int] = {}
    prev_index = None
    for index, (_, link_density, element) in enumerate(blocks):
        if element.tag == "div" and link_density >= _LINK_ONLY_THRESHOLD:
            continue
        if prev_index is not None:
            yield prev_index, index, _NEIGHBOUR_COSTS[
                _tree_distance(blocks[prev_index].element, element)
            ]
        if last_index_by_parent.get(element.parent, prev_index) != prev_index:
            yield last_index_by_parent[element.parent], index, _SIBLING_COST
        last_index_by_parent[element.parent] = prev_index = index


def _tree_distance(left: Element, right: Element) -> int:
    """Return the tree distance between two elements, capped at the last index of ``_NEIGHBOUR_COSTS``."""
    distance = 0
    while left is not right and distance < len(_NEIGHBOUR_COSTS) - 1:
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
        distance += 1
    return distance
