"""DOM node features for the boosted trees: text density, cues, depth, siblings and page position.

No feature depends on the specific letters in a text, so one model works for every language.
"""

from itertools import chain

import numpy as np

from tenderlens.llm.arrays import sizes_to_offsets
from tenderlens.llm.dom import CUE_BITS, TAG_BITS, Forest, Node

_TEXT_BLOCK_MASK = sum(
    map(TAG_BITS.get, ("run", "paragraph", "title", "heading", "list", "item"))
)


class NodeTable:
    """Columnar representation of a forest. Node `i`'s subtree is the index range `[i, end[i])`."""

    def __init__(self, forest: Forest):
        flat_values = np.fromiter(chain.from_iterable(forest.nodes), np.int64)
        columns = flat_values.reshape(-1, len(Node._fields)).T.copy()
        self.parent, self.tag, self.cues, self.chars, self.link_chars, self.stops = (
            columns
        )
        self.index = np.arange(len(self.parent))
        self.is_page = self.parent == self.index
        self.page = self.nearest(self.is_page)
        last_child = self.index.copy()
        np.maximum.at(last_child, self.parent, self.index)
        self.end = _find_roots(last_child) + 1

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree."""
        prefix_sums = sizes_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values, len(values) + 1)[:-1])

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in `mask`, falling back to its page root."""
        return _find_roots(np.where(mask, self.index, self.parent))

    def among_siblings(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over all children of each node's parent."""
        return np.bincount(self.parent, values * ~self.is_page, len(values))[
            self.parent
        ]

    def best_of_page(self, scores: np.ndarray) -> np.ndarray:
        """Return the highest-scoring node on each node's page. Ties go to the first node."""
        return np.lexsort((-scores, self.page))[self.page]


def node_features(nodes: NodeTable) -> np.ndarray:
    """Build the feature matrix, with one row per feature and one column per node."""
    ones, page = np.ones_like(nodes.index), nodes.page
    is_noise = nodes.cues > CUE_BITS["content"]
    is_content = nodes.cues == CUE_BITS["content"]
    own_prose = np.maximum(nodes.chars - nodes.link_chars, 0)
    is_run = nodes.chars > 0
    chars = nodes.below(nodes.chars)
    prose = nodes.below(own_prose)
    # Size counts text runs and depth counts branching ancestors, so wrapper elements affect neither.
    size = np.maximum(nodes.below(is_run), 1)
    position = sizes_to_offsets(is_run)[:-1]
    noise_depth = nodes.above(is_noise)
    depth = nodes.above(size < size[nodes.parent])
    titles, articles = (
        nodes.below(nodes.tag == TAG_BITS[group]) for group in ("title", "article")
    )
    paragraphs = nodes.below(nodes.tag == TAG_BITS["paragraph"])
    in_article = nodes.above(nodes.tag == TAG_BITS["article"])

    # The core is the container that directly holds the most prose (non-link text), weighted by
    # cues, enclosing article tags and the presence of a title.
    container = nodes.nearest(nodes.tag & _TEXT_BLOCK_MASK == 0)
    container_prose = np.bincount(container, own_prose, len(ones))
    weight = (1 + 3 * (nodes.above(is_content) > 0)) * (1 + 3 * (in_article > 0))
    weight *= 1 + 2 * (titles > 0)
    core = nodes.best_of_page(container_prose * weight * 0.02**noise_depth)
    contains_core = (nodes.index <= core) & (core < nodes.end)
    common_ancestor = nodes.nearest(contains_core)
    branch = nodes.nearest(contains_core[nodes.parent])
    nearest_noise = nodes.nearest(is_noise)
    nearest_content = nodes.nearest(is_content)
    non_core_cues = nodes.cues * ~contains_core

    def summarize_subtrees(roots: np.ndarray) -> list[np.ndarray]:
        ratios = (
            prose[roots] / (chars[roots] + 1),
            prose[roots] / (prose[page] + 1),
            size[roots] / size[page],
        )
        return [*ratios, paragraphs[roots], titles[roots], contains_core[roots]]

    features = [
        *(nodes.tag == bit for bit in TAG_BITS.values()),
        nodes.tag[nodes.parent] & _TEXT_BLOCK_MASK > 0,
        nodes.tag[branch] & _TEXT_BLOCK_MASK > 0,
        nodes.tag[nearest_noise] == TAG_BITS["furniture"],
        nodes.above(nodes.tag == TAG_BITS["title"]),
        # Cues on the node and its ancestors.
        is_noise,
        is_content,
        noise_depth,
        nodes.above(non_core_cues & CUE_BITS["header"] > 0),
        nodes.above(non_core_cues >= 2 * CUE_BITS["header"]),
        nodes.above(nodes.cues & CUE_BITS["comments"] > 0),
        nodes.above(is_content),
        nodes.below(is_content)[nearest_noise],
        nodes.above(is_content)[core] - nodes.above(is_content)[common_ancestor],
        in_article,
        in_article[core] - in_article[common_ancestor],
        articles,
        # Text density of the subtree.
        chars,
        chars / size,
        nodes.below(nodes.stops) / (chars + 1),
        container_prose[container] / (container_prose[core] + 1),
        (container == core) & (noise_depth == noise_depth[core]),
        (common_ancestor == core) & (noise_depth == noise_depth[core]),
        # Depth and siblings.
        depth,
        depth - depth[common_ancestor],
        depth[core] - depth[common_ancestor],
        nodes.is_page[common_ancestor],
        nodes.index < core,
        (position - position[page]) / size[page],
        nodes.among_siblings(ones),
        nodes.among_siblings(nodes.tag == TAG_BITS["paragraph"]),
        chars * nodes.among_siblings(ones) / (chars[nodes.parent] + 1),
        *chain.from_iterable(
            map(
                summarize_subtrees,
                (nodes.index, branch, nearest_noise, nearest_content),
            )
        ),
    ]
    return np.array(features, np.float32)


def _find_roots(pointers: np.ndarray) -> np.ndarray:
    """Find the root of each pointer chain using pointer jumping."""
    while not np.array_equal(next_pointers := pointers[pointers], pointers):
        pointers = next_pointers
    return pointers
