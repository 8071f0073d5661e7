"""Extract the main text from web pages.

Boosted trees score how likely each DOM node is to contain main text. Each page is then decoded as a
whole by selecting the highest-scoring set of nodes in which every node's parent is also selected.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from zonemarts.llm.batches import replace_column
from zonemarts.llm.boosting import BoostedTrees
from zonemarts.llm.dom import HINT, KIND, Forest
from zonemarts.llm.page_layouts import generate_labelled_pages

DEFAULT_TRAINING_PAGES = 2500


def extract_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """Replace ``html`` with its main ``text`` and that text's ``n_chars``, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a blank line. Each input row yields one output row based on the entire page, even if it is
    malformed; the text is empty for null HTML and for pages without an article. Other columns pass
    through unless their names collide with an output column. Empty input returns no rows.
    """
    model = model or default_extractor()

    def extract_batch(htmls: pa.Array) -> list[list]:
        texts = extract_main_text_batch(
            [html or "" for html in htmls.to_pylist()], model
        )
        return [texts, list(map(len, texts))]

    return replace_column(pages, "html", extract_batch, "text string, n_chars long")


def train_extractor(examples: Iterable[tuple[str, str]]) -> BoostedTrees:
    """Train an extractor on ``(html, expected_text)`` pairs."""
    htmls, expected_texts = zip(*examples)
    forest = Forest(htmls)
    tree = _TreeAggregator(forest)
    is_main = [
        not text.isspace()
        and " ".join(text.split()) in expected_texts[tree.pages[node]]
        for node, _, _, text in forest.runs
    ]
    return BoostedTrees.fit(
        _build_features(forest, tree), tree.total_of_runs(is_main) > 0
    )


@cache
def default_extractor() -> BoostedTrees:
    """Return the default extractor for unlabelled crawls, trained on ``page_layouts`` pages."""
    return train_extractor(generate_labelled_pages(DEFAULT_TRAINING_PAGES))


def extract_main_text_batch(htmls: list[str], model: BoostedTrees) -> list[str]:
    forest = Forest(htmls)
    tree = _TreeAggregator(forest)
    is_selected = decode_tree(
        forest.parents, model.log_odds(_build_features(forest, tree)).tolist()
    )
    blocks_by_page: list[list[str]] = [[] for _ in htmls]
    for _, runs in groupby(
        (run for run in forest.runs if is_selected[run[0]]), itemgetter(1)
    ):
        nodes, _, _, fragments = zip(*runs)
        if text := " ".join("".join(fragments).split()):
            blocks_by_page[tree.pages[nodes[0]]].append(text)
    return ["\n\n".join(blocks) for blocks in blocks_by_page]


def decode_tree(parents: list[int], log_odds: list[float]) -> list[bool]:
    """Return a mask of selected nodes. Parents must precede children, and a root is its own parent.

    A node's gain is its score plus the positive gains of its children.
    """
    gains = list(log_odds)
    for node in reversed(range(len(parents))):
        if gains[node] > 0 and parents[node] != node:
            gains[parents[node]] += gains[node]
    is_selected = [gain > 0 for gain in gains]
    for node, parent in enumerate(parents):
        is_selected[node] &= is_selected[parent]
    return is_selected


class _TreeAggregator:
    """Vectorized subtree and ancestor sums for all nodes in a forest."""

    def __init__(self, forest: Forest) -> None:
        self.parents = np.array(forest.parents)
        self.ends = np.array(forest.ends)
        self.nodes = np.arange(len(self.parents))
        self.pages = np.searchsorted(forest.roots, self.nodes, side="right") - 1
        self.roots = np.array(forest.roots)[self.pages]
        self._run_nodes = np.array([run[0] for run in forest.runs], int)

    def total(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = np.append(0, values.cumsum())
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def total_of_runs(self, values: list | np.ndarray) -> np.ndarray:
        return self.total(np.bincount(self._run_nodes, values, len(self.nodes)))

    def total_above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return (
            values - np.bincount(self.ends, values, len(self.nodes) + 1)[:-1]
        ).cumsum()

    def total_before(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the preceding nodes on the same page."""
        prefix_sums = values.cumsum() - values
        return prefix_sums - prefix_sums[self.roots]

    def total_of_siblings(self, values: np.ndarray) -> np.ndarray:
        non_root_values = values * (self.nodes != self.roots)
        return np.bincount(self.parents, non_root_values, len(self.nodes))[self.parents]

    def nearest(self, is_marked: np.ndarray) -> np.ndarray:
        """Return each node's nearest marked ancestor (including itself), or its root if none."""
        ancestors = np.where(is_marked, self.nodes, self.parents)
        while (ancestors != (next_ancestors := ancestors[ancestors])).any():
            ancestors = next_ancestors
        return ancestors


def _build_features(forest: Forest, tree: _TreeAggregator) -> np.ndarray:
    """Build the feature matrix, with one row per feature and one column per node."""
    kinds = np.array(forest.kinds)
    hints = np.array(forest.hints)
    parents, roots = tree.parents, tree.roots
    run_lengths = np.array([len(run[3]) for run in forest.runs])
    n_chars = tree.total_of_runs(run_lengths)
    n_non_link_chars = tree.total_of_runs(
        run_lengths * [not run[2] for run in forest.runs]
    )
    n_punctuation = tree.total_of_runs(
        [run[3].count(".") + run[3].count(",") for run in forest.runs]
    )

    def is_kind(*names: str) -> np.ndarray:
        return np.isin(kinds, [KIND[name] for name in names])

    def has_hint(*names: str) -> np.ndarray:
        return hints & sum(HINT[name] for name in names) > 0

    n_texts = tree.total(is_kind("text"))
    n_titles = tree.total(is_kind("title"))
    n_articles = tree.total(is_kind("article", "main"))
    text_share = n_non_link_chars / (n_non_link_chars[roots] + 1)
    link_density = 1 - (n_non_link_chars + 1) / (n_chars + 1)
    text_density = n_chars / np.maximum(n_texts, 1)
    depth = tree.total_above(np.ones(len(kinds)))
    n_siblings = tree.total_of_siblings(n_chars > 0)
    n_paragraphs = tree.total_of_siblings(is_kind("paragraph"))
    is_header = is_kind("header") | has_hint("header")
    is_boilerplate = is_kind("margin", "form", "control") | has_hint(
        *HINT.keys() - {"content", "header"}
    )
    is_content = (
        (is_kind("article", "main") | has_hint("content"))
        & ~is_boilerplate
        & ~is_header
    )
    n_content = tree.total(is_content)
    # Find each text node's enclosing block and the nearest container holding more than that block.
    block = tree.nearest(~is_kind("text"))
    container = tree.nearest(n_texts > 1)[parents[block]]
    outer_container = tree.nearest(n_texts < n_texts[parents])[parents[container]]
    title_ancestor = tree.nearest(n_titles > 0)
    markup_features = [is_kind(name) for name in KIND] + [
        has_hint(name) for name in HINT
    ]
    page_features = [n_articles[roots], n_titles[roots], n_content[roots]]
    position_features = [
        tree.total_before(is_kind("title")),
        tree.total_before(n_non_link_chars * is_kind("text"))
        / (n_non_link_chars[roots] + 1),
    ]
    sibling_features = [
        n_siblings,
        n_paragraphs,
        tree.total_of_siblings(is_kind("title")),
    ]
    ancestor_features = [
        tree.total_above(is_kind("article")),
        tree.total_above(is_boilerplate & (n_titles + n_articles == 0)),
        n_chars[block] / (n_chars[container] + 1),
        depth - depth[title_ancestor],
        tree.total(is_content & (n_titles > 0))[title_ancestor]
        - is_content[title_ancestor],
        tree.total(is_kind("title") * (n_paragraphs + 1))[title_ancestor],
        np.bincount(parents, is_kind("title"), len(kinds))[title_ancestor],
    ]
    features = [
        *markup_features,
        depth,
        n_punctuation / (n_chars + 1),
        *page_features,
        *position_features,
    ]
    features += [*(counts[block] for counts in sibling_features), *ancestor_features]
    for node in (block, container, outer_container):
        features += [
            feature[node]
            for feature in (
                kinds,
                n_chars,
                text_share,
                link_density,
                text_density,
                n_titles,
            )
        ]
    for is_marked in (is_boilerplate, is_header, is_content):
        node = tree.nearest(is_marked)
        node_features = (
            depth - depth[node],
            text_share[node],
            n_titles[node],
            n_content[node],
        )
        features += [np.where(node == roots, -1, feature) for feature in node_features]
    return np.array(features, np.float32)
