"""Extract the main text of web pages using minimum-cut labelling.

A linear classifier scores each block of a page with its log-odds of being content, which sets the
capacity of its source or sink edge. Smoothness edges connect adjacent and sibling blocks, so a
two-word paragraph is kept with its article and a long teaser is dropped with its menu.

The classifier is weakly supervised and needs no manual labels: it is trained on pages whose markup
identifies the article, and generalizes to pages without such markup.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, lit

from creditloom.llm.html_blocks import (
    ARTICLE_RANK,
    Block,
    Element,
    parse_blocks,
    tree_distance,
)
from creditloom.llm.learning import fit_logistic
from creditloom.llm.min_cut import find_min_cut_source_side
from creditloom.llm.rows import content_hash, pack_rows, uniform, unpack_rows
from creditloom.llm.texts import apply_row_udf, to_utf8_bytes

# Common phrases in legal and advertising notices.
_NOTICE_PATTERN = re.compile(
    r"©|all rights reserved|uses? cookies|privacy policy|terms of (?:use|service)|^advertisement$"
)
_SENTENCE_ENDS = tuple('.!?…。！？"”')
_LONG_BLOCK_CHARS = 400
_CHARS_PER_WORD = 6
# Article markup is trusted only if it encloses at least this fraction of the non-boilerplate text.
_MIN_ARTICLE_SHARE = 0.2
# Weight multiplier for text near the headline when there is no trusted article markup.
_HEADLINE_FACTOR = 5
# Log-odds are scaled and rounded to integer capacities so that the cut is exact.
_CAPACITY_SCALE = 100
# Cap the log-odds from text features alone, because reader comments can look just like an article.
_MAX_TEXT_LOG_ODDS = 3.7

# The ExtractionWeights fields for a block's text features, in feature order.
_TEXT_WEIGHT_NAMES = ("bias", "log_words", "ends_sentence", "link_share", "notice")
_EXAMPLES_SCHEMA = (
    "ARRAY<STRUCT<features: ARRAY<DOUBLE>, is_content: BOOLEAN, weight: DOUBLE>>"
)
# Regularization towards the initial weights. It grows with the sample size because markup labels are noisy.
_BASE_PENALTY, _PENALTY_PER_PAGE = 5.0, 0.05


@dataclass(frozen=True)
class ExtractionWeights:
    """Classifier weights (in content log-odds) and smoothness penalties for labelling related blocks differently."""

    bias: float = -1.6
    log_words: float = 1.0
    ends_sentence: float = 1.0
    link_share: float = -5.0
    notice: float = -3.5
    inside_marked_article: float = 3.5
    inside_inferred_article: float = 1.0
    outside_article: float = -5.0
    inside_boilerplate: float = -15.0
    adjacent: float = 0.6
    siblings: float = 1.0


def extract_main_text(
    pages: DataFrame,
    html_column: str = "html",
    costs: ExtractionWeights = ExtractionWeights(),
) -> DataFrame:
    """Add a ``text`` column with each page's article blocks, one per line in document order. Does not shuffle.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments are removed.
    Character references are decoded, and whitespace and line breaks within a block collapse to a single
    space. Long pages are never truncated. The text is empty if the page is null, empty or all
    boilerplate. A block is dropped if both labels have equal cost. Use ``fit_extraction_weights`` to
    tune ``costs`` for a crawl.
    """
    text = apply_row_udf(
        lambda html: extract_page_text(html.decode(errors="replace"), costs),
        "STRING",
        to_utf8_bytes(html_column),
    )
    return unpack_rows(pack_rows(pages, text=text), "text")


def fit_extraction_weights(
    pages: DataFrame,
    html_column: str = "html",
    sample_pages: int = 1000,
    initial_weights: ExtractionWeights = ExtractionWeights(),
    seed: int = 42,
) -> ExtractionWeights:
    """Fit the text feature weights by logistic regression; markup and smoothness weights keep their initial values.

    About ``sample_pages`` rows are sampled by hash, and block labels are derived from their markup. The
    content and boilerplate classes are balanced within each page, so neither long pages nor long menus
    dominate. Duplicate rows count separately. Null and empty pages are ignored, as are pages with no
    marked article or only one class. If no usable pages remain, ``initial_weights`` is returned.
    """
    sampled = pages.filter(
        uniform(content_hash(pages), lit(seed)) * pages.count() < sample_pages
    )
    examples = apply_row_udf(
        lambda html: _extract_labelled_blocks(html.decode(errors="replace")),
        _EXAMPLES_SCHEMA,
        to_utf8_bytes(html_column),
    )
    # Safe to collect: rounding the features leaves fewer than 4,000 combinations.
    grouped_examples = (
        sampled.select(inline(examples))
        .groupBy("features", "is_content")
        .sum("weight")
        .collect()
    )
    if not grouped_examples:
        return initial_weights
    features, labels, sample_weights = map(
        np.array, zip(*sorted(grouped_examples), strict=True)
    )
    penalty = _BASE_PENALTY + _PENALTY_PER_PAGE * sample_weights[labels].sum()
    coefficients = fit_logistic(
        features,
        labels,
        sample_weights,
        np.array(_get_text_weights(initial_weights)),
        penalty,
    )
    return replace(
        initial_weights,
        **dict(zip(_TEXT_WEIGHT_NAMES, coefficients.round(3).tolist(), strict=True)),
    )


def _extract_labelled_blocks(html: str) -> list[tuple[list[float], bool, float]]:
    """Return a page's training examples as (rounded features, markup-derived label, class-balanced weight)."""
    blocks, elements = parse_blocks(html)
    boilerplate = _find_boilerplate(elements)
    article = (
        _find_marked_article(
            [block for block in blocks if block.element not in boilerplate], elements
        )
        - boilerplate
    )
    labels = [block.element in article for block in blocks]
    if len(class_counts := Counter(labels)) < 2:
        return []
    rounded_features = (
        tuple(round(value, 1) for value in _extract_text_features(block))
        for block in blocks
    )
    example_counts = Counter(zip(rounded_features, labels, strict=True))
    return [
        (list(features), label, n / class_counts[label])
        for (features, label), n in example_counts.items()
    ]


def extract_page_text(html: str, costs: ExtractionWeights) -> str:
    """Return the content blocks of a single page, joined by newlines."""
    blocks, elements = parse_blocks(html)
    terminal_capacities = [
        round(_CAPACITY_SCALE * log_odds)
        for log_odds in _content_log_odds(blocks, elements, costs)
    ]
    edges = (
        (src, dst, round(_CAPACITY_SCALE * penalty))
        for src, dst, penalty in _iter_smoothness_edges(blocks, costs)
    )
    return "\n".join(
        block.text
        for block, is_content in zip(
            blocks, find_min_cut_source_side(terminal_capacities, edges), strict=True
        )
        if is_content
    )


def _collect_subtrees(
    elements: list[Element], is_root: Callable[[Element], bool]
) -> set[Element]:
    subtree_elements: set[Element] = set()
    for element in elements:
        if element.parent in subtree_elements or is_root(element):
            subtree_elements.add(element)
    return subtree_elements


def _find_boilerplate(elements: list[Element]) -> set[Element]:
    """Return the elements marked as boilerplate and their descendants.

    A form or a class like ``sidebar-layout`` that contains the headline and most of the text is treated
    as a page wrapper, not boilerplate. If one article contains the headline, articles without one are
    treated as comments or teasers.
    """
    has_main_article = any(
        element.tag == "article" and element.has_headline for element in elements
    )

    def is_boilerplate(element: Element) -> bool:
        is_page_wrapper = (
            element.has_headline and 2 * element.n_chars > elements[0].n_chars
        )
        is_side_article = (
            has_main_article and element.tag == "article" and not element.has_headline
        )
        return (
            element.declared_boilerplate
            or is_side_article
            or (element.suspected_boilerplate and not is_page_wrapper)
        )

    return _collect_subtrees(elements, is_boilerplate)


def _find_marked_article(blocks: list[Block], elements: list[Element]) -> set[Element]:
    """Return the elements in the highest-ranked article markup that encloses the headline or enough text, if any."""
    chars_by_rank = Counter()
    for block in blocks:
        for rank in range(block.element.article_rank + 1):
            chars_by_rank[rank] += block.n_plain_chars
    best_rank = max(
        (
            rank
            for rank, size in chars_by_rank.items()
            if size >= _MIN_ARTICLE_SHARE * chars_by_rank[0]
        ),
        default=0,
    )
    if any(
        block.element.tag == "h1" and block.element.article_rank == ARTICLE_RANK
        for block in blocks
    ):
        best_rank = ARTICLE_RANK
    return {element for element in elements if element.article_rank >= best_rank > 0}


def _infer_article(blocks: list[Block], elements: list[Element]) -> set[Element]:
    """Return the subtree of the element with the most text in its children and, at half weight, its grandchildren."""
    scores, headline_containers = Counter(), set()
    for block in blocks:
        parent = block.element.parent or block.element
        scores[parent] += block.n_plain_chars
        scores[parent.parent or parent] += block.n_plain_chars / 2
        if block.element.tag == "h1" and block.n_plain_chars:
            while parent.parent and parent.n_chars <= block.element.n_chars:
                parent = parent.parent
            headline_containers.add(parent)
    for element in headline_containers:
        scores[element] *= _HEADLINE_FACTOR
    article_root = max(scores, key=scores.get, default=None)
    return _collect_subtrees(elements, lambda element: element is article_root)


def _get_text_weights(costs: ExtractionWeights) -> list[float]:
    return [getattr(costs, name) for name in _TEXT_WEIGHT_NAMES]


def _extract_text_features(block: Block) -> tuple[float, ...]:
    is_short = len(block.text) < _LONG_BLOCK_CHARS
    return (
        1.0,
        math.log1p(min(len(block.text), _LONG_BLOCK_CHARS) / _CHARS_PER_WORD),
        float(block.text.endswith(_SENTENCE_ENDS)),
        block.link_share,
        float(is_short and bool(_NOTICE_PATTERN.search(block.text.lower()))),
    )


def _content_log_odds(
    blocks: list[Block], elements: list[Element], costs: ExtractionWeights
) -> Iterator[float]:
    boilerplate = _find_boilerplate(elements)
    candidate_blocks = [block for block in blocks if block.element not in boilerplate]
    article = _find_marked_article(candidate_blocks, elements)
    article_weight = costs.inside_marked_article
    if not article:
        article = _infer_article(candidate_blocks, elements)
        article_weight = costs.inside_inferred_article
    text_weights = _get_text_weights(costs)
    for block in blocks:
        yield (
            min(
                math.sumprod(text_weights, _extract_text_features(block)),
                _MAX_TEXT_LOG_ODDS,
            )
            + (article_weight if block.element in article else costs.outside_article)
            + costs.inside_boilerplate * (block.element in boilerplate)
        )


def _iter_smoothness_edges(
    blocks: list[Block], costs: ExtractionWeights
) -> Iterator[tuple[int, int, float]]:
    """Yield edges between adjacent blocks, down-weighted by DOM distance, and between consecutive siblings."""
    for i, (block, next_block) in enumerate(pairwise(blocks)):
        yield i, i + 1, costs.adjacent / max(
            tree_distance(block.element, next_block.element) - 1, 1
        )
    last_index_by_parent: dict[Element | None, int] = {}
    for i, block in enumerate(blocks):
        if block.element.parent in last_index_by_parent:
            yield last_index_by_parent[block.element.parent], i, costs.siblings
        last_index_by_parent[block.element.parent] = i
