"""Exact top-k inner product search between a bounded block of items and batches of documents.

Both sides are indexed as trees whose nodes store the element-wise maximum of their descendant
vectors. All values are non-negative, so the inner product of two nodes is an upper bound on the
score of every item-document pair in their subtrees. If the bound is below the lowest k-th best
score among those items, all these pairs are pruned (Ram and Gray, KDD 2012). For two leaves, the
bound is the exact score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from storyweave.operators.batches import CHUNK_CELLS, expand_ranges, chunk_by_cost

FANOUT = 4
MAX_SPLIT_TERMS = 52
# An item node accumulates the terms of all its items, which loosens the bound more than the maxima
# of a document node do, so the traversal descends the item tree this many levels ahead.
ITEM_LEVEL_OFFSET = 2


class TreeLevel(NamedTuple):
    """`size` non-empty sparse integer vectors in COO format, with entries sorted by node."""

    nodes: np.ndarray
    terms: np.ndarray
    values: np.ndarray
    size: int

    def merged(self, parent_ids: np.ndarray) -> TreeLevel:
        """Group nodes by parent and return the element-wise maximum of each group."""
        keys = parent_ids[self.nodes] << 32 | self.terms
        order = np.argsort(keys)
        group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        keys = keys[order[group_starts]]
        maxima = np.maximum.reduceat(self.values[order], group_starts)
        return TreeLevel(
            keys >> 32, keys & 0xFFFFFFFF, maxima, int(parent_ids.max()) + 1
        )

    def dense(self, n_terms: int) -> np.ndarray:
        matrix = np.zeros((self.size, n_terms), np.int32)
        matrix[self.nodes, self.terms] = self.values
        return matrix


class VectorTree:
    """Tree index over sparse vectors. `levels` runs from leaves to root; leaf i is vector `rows[i]`.

    As in a k-d tree, vectors are sorted by the presence of the terms with the highest variance
    after weighting by `scale`. This keeps texts with the same language or topic adjacent.
    """

    def __init__(self, vectors: TreeLevel, scale: np.ndarray):
        doc_freq = np.bincount(vectors.terms, minlength=len(scale)) / vectors.size
        split_terms = np.argsort(doc_freq * (1 - doc_freq) * scale**2, kind="stable")[
            -MAX_SPLIT_TERMS:
        ]
        bit_weights = np.zeros(len(scale))
        bit_weights[split_terms] = 2.0 ** np.arange(len(split_terms))
        self.rows = np.argsort(
            np.bincount(vectors.nodes, bit_weights[vectors.terms]), kind="stable"
        )
        self.levels = [vectors.merged(np.argsort(self.rows))]
        while (top := self.levels[-1]).size > 1:
            self.levels.append(top.merged(np.arange(top.size) // FANOUT))

    def children(self, height: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each child of `nodes`, its parent's position in `nodes` and its own index."""
        child_starts = nodes * FANOUT
        return expand_ranges(
            child_starts,
            np.minimum(self.levels[height - 1].size - child_starts, FANOUT),
        )


# Sorting ascending by these fields, in order, groups hits by item and ranks them best to worst.
HIT_DTYPE = np.dtype(
    [("leaf", "i8"), ("minus_score", "i8"), ("no_id", "?"), ("doc_id", "i8")]
)


class TopKSearch:
    """Track each item's top `k` documents among those that meet its minimum score in `floors`."""

    def __init__(self, items: VectorTree, n_terms: int, k: int, floors: np.ndarray):
        self._items = items
        self._n_terms = n_terms
        self._k = k
        self._starts = [
            np.searchsorted(level.nodes, np.arange(level.size + 1))
            for level in items.levels
        ]
        self._floors = np.maximum(floors[items.rows], 1)
        self._hits = np.empty(0, HIT_DTYPE)
        self.n_scored = 0

    def hits(self) -> tuple[np.ndarray, np.ma.MaskedArray, np.ndarray]:
        """Return the item index, doc_id and score of every hit."""
        doc_ids = np.ma.array(
            self._hits["doc_id"].copy(), mask=self._hits["no_id"].copy()
        )
        return self._items.rows[self._hits["leaf"]], doc_ids, -self._hits["minus_score"]

    def visit(self, docs: VectorTree, doc_ids: np.ma.MaskedArray) -> None:
        """Traverse both trees depth-first in batches of node pairs, most promising first."""
        maxima = [level.dense(self._n_terms) for level in docs.levels]
        root = np.zeros(1, int)
        stack = [(len(self._items.levels) - 1, len(docs.levels) - 1, root, root)]
        while stack:
            item_height, doc_height, item_nodes, doc_nodes = stack.pop()
            bounds = self._products(
                item_height, item_nodes, maxima[doc_height], doc_nodes
            )
            leaf_starts = np.arange(0, len(self._floors), FANOUT**item_height)
            margins = (
                bounds - np.minimum.reduceat(self._floors, leaf_starts)[item_nodes]
            )
            # Keep ties with the k-th score, since they may still win the doc_id tie-break.
            candidates = np.flatnonzero(margins >= 0)
            candidates = candidates[np.argsort(margins[candidates])]
            item_nodes = item_nodes[candidates]
            doc_nodes = doc_nodes[candidates]
            if item_height == doc_height == 0:
                self.n_scored += len(bounds)
                self._keep(
                    item_nodes, bounds[candidates], doc_ids[docs.rows[doc_nodes]]
                )
                continue
            if item_height > max(doc_height - ITEM_LEVEL_OFFSET, 0):
                pair_idx, item_nodes = self._items.children(item_height, item_nodes)
                item_height = item_height - 1
                doc_nodes = doc_nodes[pair_idx]
            else:
                pair_idx, doc_nodes = docs.children(doc_height, doc_nodes)
                doc_height = doc_height - 1
                item_nodes = item_nodes[pair_idx]
            for chunk in chunk_by_cost(
                np.diff(self._starts[item_height])[item_nodes], CHUNK_CELLS
            ):
                stack.append(
                    (item_height, doc_height, item_nodes[chunk], doc_nodes[chunk])
                )

    def _products(
        self, height: int, items: np.ndarray, maxima: np.ndarray, doc_nodes: np.ndarray
    ) -> np.ndarray:
        level = self._items.levels[height]
        starts = self._starts[height]
        lengths = starts[items + 1] - starts[items]
        pair_idx, entry_idx = expand_ranges(starts[items], lengths)
        products = (
            level.values[entry_idx]
            * maxima[doc_nodes[pair_idx], level.terms[entry_idx]]
        )
        return np.add.reduceat(products, np.cumsum(lengths) - lengths)

    def _keep(
        self, leaves: np.ndarray, scores: np.ndarray, doc_ids: np.ma.MaskedArray
    ) -> None:
        new_hits = np.rec.fromarrays(
            [leaves, -scores, np.ma.getmaskarray(doc_ids), doc_ids.filled(0)], HIT_DTYPE
        )
        hits = np.append(self._hits, new_hits)
        hits = hits[np.lexsort([hits[name] for name in reversed(HIT_DTYPE.names)])]
        rank = np.arange(len(hits)) - np.searchsorted(hits["leaf"], hits["leaf"]) + 1
        self._hits, kth_hits = hits[rank <= self._k], hits[rank == self._k]
        self._floors[kth_hits["leaf"]] = -kth_hits["minus_score"]
