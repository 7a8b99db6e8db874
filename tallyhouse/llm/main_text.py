"""Extract the main text of web pages using tag-path ratios (based on Wu et al., 2013 and 2016).

An article's paragraphs share a tag path that has more text and punctuation, both in total and per
block, than the paths of menus and ads. These four features are fused into one score per path. Scores
are then smoothed over the path tree, so that headings, lists and quotes inherit the score of the
surrounding paragraphs. The main text consists of the blocks whose paths score close to the page maximum.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.batches import map_batches, sanitize_text
from tallyhouse.llm.markup import TextBlock, TagPath, parse_page

_PUNCTUATION = re.compile("[.,;:!?。，、；：！？،؟।]")

# Structural elements that only group other blocks.
_GROUPING_TAGS = frozenset(["div", "section", "center"])

# Minimum fraction of the top score for a path to count as content.
_THRESHOLD = 0.25
# Fraction of a score that propagates one level up the tree.
_DECAY = 0.5
# Multipliers applied to each of the four features inside a semantic content element,
# plus an additional multiplier inside an element that contains the headline.
_TAG_WEIGHTS = {"main": 4.0, "article": 8.0}
_HEADLINE_WEIGHT = 2.0
# Paths above this link density are treated as link lists.
_MAX_LINK_DENSITY = 0.6


@dataclass(slots=True)
class _PathStats:
    """Text statistics for a single tag path."""

    n_blocks: int = 0
    n_chars: int = 0
    n_linked: int = 0
    n_marks: int = 0

    @property
    def fused(self) -> float:
        length = self.n_chars - self.n_linked
        n_punct = self.n_marks + 1
        return length * (length / self.n_blocks) * n_punct * (n_punct / self.n_blocks)

    @property
    def is_links(self) -> bool:
        return self.n_linked > _MAX_LINK_DENSITY * self.n_chars


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add a ``text`` column with each page's headline and article blocks, space-joined in document order.

    Character references are decoded and whitespace is collapsed. Malformed HTML is parsed on a best-effort
    basis. Null, empty and boilerplate-only pages produce an empty string.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(map(main_text, batch.to_pylist()), pa.string())

    return pages.withColumn(
        "text", map_batches(sanitize_text(html), lambda: extract_batch, "string")
    )


def main_text(markup: str) -> str:
    """Extract the main text of a single page."""
    paths, blocks = parse_page(markup)
    weights = _weights(paths)
    path_stats = _compute_path_stats(blocks)
    scores = {
        path: weights[path] * stats.fused
        for path, stats in path_stats.items()
        if not stats.is_links
    }
    min_score = _THRESHOLD * max(scores.values(), default=0)
    smoothed = _smooth_scores(paths, scores)
    content_paths = {
        path
        for path, stats in path_stats.items()
        if weights[path]
        and smoothed[path] >= min_score > 0
        and not (stats.is_links and path.tag != "h1")
    }
    return " ".join(block.text for block in blocks if block.path in content_paths)


def _compute_path_stats(blocks: list[TextBlock]) -> dict[TagPath, _PathStats]:
    path_stats: dict[TagPath, _PathStats] = defaultdict(_PathStats)
    for block in blocks:
        stats = path_stats[block.path]
        stats.n_blocks += 1
        stats.n_chars += len(block.text)
        stats.n_linked += block.n_linked
        stats.n_marks += len(_PUNCTUATION.findall(block.text))
    return path_stats


def _weights(paths: list[TagPath]) -> dict[TagPath, float]:
    """Weight each path by its tags: 0 for boilerplate, and above 1 for semantic content elements."""
    tag_weights = {paths[0]: 1.0}
    headline_paths = {path.parent for path in paths if path.tag == "h1"}
    for path in paths[1:]:
        inherited = 0.0 if path.is_furniture else tag_weights[path.parent]
        tag_weights[path] = inherited and max(
            inherited, _TAG_WEIGHTS.get(path.tag, 1.0)
        )
        if path.parent in headline_paths:
            headline_paths.add(path)
    return {
        path: (weight * (_HEADLINE_WEIGHT if path in headline_paths else 1)) ** 4
        for path, weight in tag_weights.items()
    }


def _smooth_scores(
    paths: list[TagPath], scores: dict[TagPath, float]
) -> dict[TagPath, float]:
    """Propagate each path's score across its container: the enclosing article or single enclosing element.

    Scores also propagate upward with decay, to include a headline just outside the container.
    """
    root, descendants = paths[0], paths[1:]
    containers = {root: root}
    for path in descendants:
        outer = containers[path.parent]
        is_inherited = outer.tag == "article" or (
            path.parent.n_elements > 1 and outer is not root
        )
        containers[path] = (
            path if path.tag == "article" else outer if is_inherited else path.parent
        )

    smoothed = dict.fromkeys(paths, 0.0)
    for path, score in scores.items():
        for node in (path, containers[path]):
            smoothed[node] = max(smoothed[node], score)
    decayed = dict(smoothed)
    for path in reversed(descendants):
        decayed[path.parent] = max(decayed[path.parent], _DECAY * decayed[path])
    for path in descendants:
        decayed[path] = max(decayed[path], _DECAY * decayed[path.parent])
        if path.tag == "h1":
            smoothed[path] = max(smoothed[path], decayed[path.parent])
        # The root contains the whole page, so top-level grouping elements do not inherit its score.
        if path.parent is not root or path.tag not in _GROUPING_TAGS:
            smoothed[path] = max(smoothed[path], smoothed[path.parent])
    return smoothed
