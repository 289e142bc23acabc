"""Brute-force reference implementations of tokenization, TF-IDF, similarity and clustering."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable
from itertools import combinations

import numpy as np

Vector = dict[str, float]
Adjacency = dict[int, set[int]]


def tokens(text: str | None) -> list[str]:
    without_urls = " ".join(
        chunk for chunk in (text or "").split(" ") if "http" not in chunk
    )
    return [token.lower() for token in re.findall("[A-Za-z|^#]{2,}", without_urls)]


def vectors(
    texts: dict[int, str | None], corpus: dict[int, str] | None = None
) -> dict[int, Vector]:
    """Return the TF-IDF vectors of `texts`, using the vocabulary of `corpus` if given."""
    corpus = texts if corpus is None else corpus
    doc_freq = Counter(term for text in corpus.values() for term in set(tokens(text)))
    counts_by_doc = {doc_id: Counter(tokens(text)) for doc_id, text in texts.items()}
    return {
        doc_id: {
            term: n
            / term_counts.total()
            * math.log10(len(corpus) / max(doc_freq[term], 1))
            for term, n in term_counts.items()
        }
        for doc_id, term_counts in counts_by_doc.items()
    }


def score(a: Vector, b: Vector, metric: str = "overlap") -> float:
    """Return cosine similarity, counting shared terms twice for overlap, or 0 for a zero vector."""
    terms = [*a, *b] if metric == "overlap" else list(a | b)
    x, y = ([vector.get(term, 0.0) for term in terms] for vector in (a, b))
    norm_product = math.hypot(*x) * math.hypot(*y)
    return math.sumprod(x, y) / norm_product if norm_product else 0.0


def edges(
    weights: dict[int, Vector], eps: float = 0.2, metric: str = "overlap"
) -> list[tuple]:
    pairs = (
        (a, b, score(weights[a], weights[b], metric))
        for a, b in combinations(sorted(weights), 2)
    )
    return [pair for pair in pairs if pair[2] > eps]


def matches(
    left: dict, right: dict, eps: float = 0.2, metric: str = "overlap"
) -> list[tuple]:
    pairs = ((a, b, score(left[a], right[b], metric)) for a in left for b in right)
    return [pair for pair in pairs if pair[2] > eps]


def build_adjacency(edge_list: Iterable[tuple], nodes: Iterable[int] = ()) -> Adjacency:
    neighbors: Adjacency = {node: set() for node in nodes}
    for a, b, *_ in edge_list:
        for node, neighbor in ((a, b), (b, a)):
            if node is not None:
                neighbors.setdefault(node, set()).update({neighbor} - {node, None})
    return neighbors


def build_text_graph(
    texts: dict[int, str | None], eps: float = 0.2, metric: str = "overlap"
) -> Adjacency:
    weights = vectors(texts)
    return build_adjacency(
        edges(weights, eps, metric),
        (doc_id for doc_id in weights if any(weights[doc_id].values())),
    )


def one_hop(
    neighbors: Adjacency, min_pts: int = 3, order: Callable | None = None
) -> dict[int, int]:
    clusters: dict[int, int] = {}
    for node in sorted(neighbors, key=order):
        if node not in clusters and len(neighbors[node]) + 1 >= min_pts:
            clusters = dict.fromkeys({node} | neighbors[node], node) | clusters
    return clusters


def dbscan(neighbors: Adjacency, min_pts: int = 3) -> dict[int, int]:
    core_nodes = {node for node in neighbors if len(neighbors[node]) + 1 >= min_pts}
    clusters: dict[int, int] = {}
    for seed in sorted(core_nodes):
        stack = [seed]
        while stack:
            node = stack.pop()
            if node not in clusters:
                clusters[node] = seed
                stack.extend(neighbors[node] if node in core_nodes else ())
    return clusters


def build_normalized_matrix(
    texts: dict[int, str | None],
) -> tuple[np.ndarray, list[str]]:
    """Return the L2-normalized TF-IDF matrix, with rows in `texts` order, and its column terms."""
    weights = vectors(texts)
    terms = sorted(set().union(*weights.values()))
    column_by_term = {term: column for column, term in enumerate(terms)}
    matrix = np.zeros((len(weights), len(terms)))
    for row, vector in zip(matrix, weights.values()):
        row[[column_by_term[term] for term in vector]] = list(vector.values())
    return (
        matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300),
        terms,
    )


def modularity(edge_list: list[tuple], communities: dict[int, int]) -> float:
    total_weight = sum(weight for *_, weight in edge_list)
    volumes = Counter()
    for a, b, weight in edge_list:
        volumes[communities[a]] += weight
        volumes[communities[b]] += weight
    internal_weight = sum(
        weight for a, b, weight in edge_list if communities[a] == communities[b]
    )
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def greedy_communities(edge_list: list[tuple]) -> dict[int, int]:
    """Repeatedly merge the pair of communities with the largest positive modularity gain."""
    ids = sorted(build_adjacency(edge_list))
    adjacency = np.zeros((len(ids), len(ids)))
    labels = np.arange(len(ids))
    for a, b, weight in edge_list:
        adjacency[ids.index(a), ids.index(b)] = adjacency[
            ids.index(b), ids.index(a)
        ] = weight
    gains = (
        adjacency
        - np.outer(adjacency.sum(axis=0), adjacency.sum(axis=0)) / adjacency.sum()
    )
    np.fill_diagonal(gains, -np.inf)
    while gains.max() > 0:
        target, source = sorted(np.unravel_index(gains.argmax(), gains.shape))
        gains[target] = gains[:, target] = gains[target] + gains[source]
        gains[source] = gains[:, source] = -np.inf
        labels[labels == source] = target
    return {node: ids[label] for node, label in zip(ids, labels)}
