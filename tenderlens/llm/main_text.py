"""Main text extraction for web pages, removing menus, ads, notices, forms and user comments.

Boosted trees predict the log odds that each node contains article text, given that its parent does.
Each page is then decoded jointly to find the most likely set of nodes, subject to the constraint
that a node is kept only if its parent is kept.
"""

from collections.abc import Callable, Iterable
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.boosting import Tree, fit_trees, predict_log_odds
from tenderlens.llm.dom import Forest
from tenderlens.llm.dom_features import NodeTable, node_features
from tenderlens.llm.page_layouts import ARTICLE_MARKER, generate_synthetic_pages
from tenderlens.llm.udfs import apply_kernel

TRAINING_PAGES = 3_000

_MAX_LOG_ODDS = 40.0


def extract_main_text(pages: DataFrame, trees: list[Tree] | None = None) -> DataFrame:
    """Add or replace `text` with the article blocks from the full `html`, joined by single spaces.

    Decodes character references and collapses whitespace. Preserves all rows, including duplicates;
    `text` is empty if the page is null, empty or has no article. Runs in time linear in the page
    size, even for deeply nested or malformed HTML, and requires no shuffle.
    """
    kernel = partial(main_texts, trees or default_trees())
    return pages.withColumn(
        "text", apply_kernel(kernel, F.make_valid_utf8("html"), "string")
    )


def train_trees(
    pages: Iterable[str], is_article_text: Callable[[str], bool]
) -> list[Tree]:
    """Fit boosted trees on a bounded set of pages, labelling text runs with `is_article_text`."""
    forest = Forest(pages)
    nodes = NodeTable(forest)
    is_article = np.zeros(len(forest.nodes), bool)
    is_article[list(forest.runs)] = list(map(is_article_text, forest.runs.values()))
    labels = nodes.below(is_article) > 0
    train_mask = (labels[nodes.parent] | nodes.is_page) & ~_holds_all_parent_text(nodes)
    return fit_trees(
        node_features(nodes).compress(train_mask, axis=1), labels[train_mask]
    )


@cache
def default_trees() -> list[Tree]:
    """Train the default model on the common layouts generated by `page_layouts`."""
    return train_trees(
        generate_synthetic_pages(TRAINING_PAGES), lambda run: ARTICLE_MARKER in run
    )


def main_texts(trees: list[Tree], pages: pa.Array) -> pa.Array:
    """Extract the article text from each page."""
    forest = Forest(pages.to_pylist())
    nodes = NodeTable(forest)
    log_odds = np.where(
        _holds_all_parent_text(nodes),
        _MAX_LOG_ODDS,
        predict_log_odds(trees, node_features(nodes)),
    )
    # Keeping a node adds its children's terms to the likelihood. Start with all children dropped.
    drop_cost = np.bincount(
        nodes.parent, np.logaddexp(0, log_odds) * ~nodes.is_page, len(log_odds)
    )
    is_kept = decode(nodes.parent.tolist(), (log_odds - drop_cost).tolist())
    page_indices = (np.cumsum(nodes.is_page) - 1).tolist()
    runs_by_page = [[] for _ in pages]
    for node, run in forest.runs.items():
        if is_kept[node] or run[0].isspace():
            runs_by_page[page_indices[node]].append(run if is_kept[node] else " ")
    return pa.array(
        [" ".join("".join(runs).split()) for runs in runs_by_page], pa.string()
    )


def decode(parents: list[int], scores: list[float]) -> list[bool]:
    """Return the node mask with the highest total score, keeping a node only if its parent is kept.

    Parents must precede their children, and a root is its own parent.
    """
    subtree_scores = list(scores)
    for node in reversed(range(len(parents))):
        if subtree_scores[node] > 0 and parents[node] != node:
            subtree_scores[parents[node]] += subtree_scores[node]
    is_kept = [score > 0 for score in subtree_scores]
    for node, parent in enumerate(parents):
        is_kept[node] &= is_kept[parent]
    return is_kept


def _holds_all_parent_text(nodes: NodeTable) -> np.ndarray:
    """Flag nodes that contain all of their parent's text and therefore must share its label."""
    chars = nodes.below(nodes.chars)
    return (chars == chars[nodes.parent]) & ~nodes.is_page
