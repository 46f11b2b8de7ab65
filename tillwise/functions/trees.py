"""Score a batch of rows with an additive ensemble of regression trees.

Each leaf is defined by one interval per feature and is assigned one bit. For each feature, a lookup table maps
each interval between thresholds to a bitmask of the matching leaves. AND-ing one mask per feature leaves
exactly one bit set per tree, with no branching (based on Lucchese et al., "QuickScorer", 2015). Written as CASE
expressions, a hundred trees would be too large for Spark to compile into one method.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

_WORD_BITS = 32
# Processing words in blocks and rows in chunks keeps table size linear in model size and the working set in cache.
_WORDS_PER_BLOCK = 128
_ROWS_PER_CHUNK = 1024


class Node(NamedTuple):
    """A tree node. Split nodes route ``feature <= threshold`` to the left child; leaves only set ``leaf_value``."""

    feature: str | None = None
    threshold: float | None = None
    left_node: int | None = None
    right_node: int | None = None
    leaf_value: float | None = None


# Node 0 is the root, and children are referenced by their index in the sequence.
Tree = Sequence[Node]


class _Leaf(NamedTuple):
    value: float
    above: dict[str, float]
    at_most: dict[str, float]


def _leaves(tree: Tree) -> Iterator[_Leaf]:
    stack = [(tree[0], {}, {})]
    while stack:
        node, lower_bounds, upper_bounds = stack.pop()
        if node.feature is None:
            yield _Leaf(node.leaf_value, lower_bounds, upper_bounds)
            continue
        upper = min(node.threshold, upper_bounds.get(node.feature, np.inf))
        lower = max(node.threshold, lower_bounds.get(node.feature, -np.inf))
        stack.append(
            (tree[node.left_node], lower_bounds, upper_bounds | {node.feature: upper})
        )
        stack.append(
            (tree[node.right_node], lower_bounds | {node.feature: lower}, upper_bounds)
        )


class _Block:
    """Lookup tables for a block of bitmask words, each covering up to 32 leaves of a single tree."""

    def __init__(self, words: Sequence[Sequence[_Leaf]], features: Sequence[str]):
        leaves = [leaf for word in words for leaf in word]
        in_use = np.arange(_WORD_BITS) < np.array([[len(word)] for word in words])
        self.all_leaves = np.packbits(in_use.ravel(), bitorder="little").view("<u4")
        # The extra zero column is selected when the tree's matching leaf is in another word.
        self.values = np.zeros((len(words), _WORD_BITS + 1))
        self.values[:, :_WORD_BITS][in_use] = [leaf.value for leaf in leaves]
        self.tables = []
        for feature_idx, feature in enumerate(features):
            lower_bounds, upper_bounds = np.full((2, in_use.size), np.nan)
            lower_bounds[in_use.ravel()] = [
                leaf.above.get(feature, np.nan) for leaf in leaves
            ]
            upper_bounds[in_use.ravel()] = [
                leaf.at_most.get(feature, np.nan) for leaf in leaves
            ]
            bounds = np.append(lower_bounds, upper_bounds)
            thresholds = np.unique(bounds[~np.isnan(bounds)])
            if thresholds.size:
                interval_ends = np.append(thresholds, np.inf)[:, None]
                in_bounds = ~(
                    (interval_ends <= lower_bounds) | (interval_ends > upper_bounds)
                )
                masks = np.packbits(in_bounds, axis=1, bitorder="little").view("<u4")
                self.tables.append((feature_idx, thresholds, masks))

    def score(self, rows: np.ndarray) -> np.ndarray:
        leaf_mask = np.tile(self.all_leaves, (len(rows), 1))
        for feature_idx, thresholds, masks in self.tables:
            leaf_mask &= masks.take(
                thresholds.searchsorted(rows[:, feature_idx]), axis=0
            )
        leaf_idx = np.bitwise_count(leaf_mask - np.uint32(1))
        return self.values.take(
            leaf_idx + np.arange(0, self.values.size, _WORD_BITS + 1)
        ).sum(axis=1)


class TreeScorer:
    """Sums each row's leaf values across all trees. Rows must contain ``features`` in order, with no missing values."""

    def __init__(self, trees: Sequence[Tree], features: Sequence[str]):
        words = []
        for tree in trees:
            leaves = list(_leaves(tree))
            words += [
                leaves[start : start + _WORD_BITS]
                for start in range(0, len(leaves), _WORD_BITS)
            ]
        self._blocks = [
            _Block(words[start : start + _WORDS_PER_BLOCK], features)
            for start in range(0, len(words), _WORDS_PER_BLOCK)
        ]

    def score(self, rows: np.ndarray) -> np.ndarray:
        scores = np.zeros(len(rows))
        for block in self._blocks:
            for start in range(0, len(rows), _ROWS_PER_CHUNK):
                chunk = slice(start, start + _ROWS_PER_CHUNK)
                scores[chunk] += block.score(rows[chunk])
        return scores
