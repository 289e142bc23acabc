"""Spherical k-means: broad topics that cover every document, including noise."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from storyweave.functions.vectors import RANKING_DECIMALS, double
from storyweave.models.blocked import Block, BlockedMatrix, Sparse, to_dense, to_sparse
from storyweave.operators.corpus import Corpus, Vectors
from storyweave.operators.graph import ConvergenceError

# A document counts as misassigned only if its cosine similarity to another centroid exceeds the
# similarity to its own by more than this margin.
REASSIGNMENT_MARGIN = 0.0005

N_INIT_PASSES = 4


class KMeansResult(NamedTuple):
    """`documents` (doc_id, topic, fit) and the topics' `centres` (topic, term, weight)."""

    documents: DataFrame
    centres: DataFrame


class _AssignmentState(NamedTuple):
    """Each vector's `topic`, plus the `former` assignment that cached `sums` reflect, if any."""

    topic: np.ndarray
    former: np.ndarray | None = None
    sums: Sparse | None = None


class _DotProductState(NamedTuple):
    """Each vector's `topic` and dot products with the topic `sums`, plus a partial Gram matrix."""

    topic: np.ndarray
    dots: np.ndarray
    gram: np.ndarray
    sums: Sparse


def fit_kmeans_topics(
    corpus: Corpus,
    k: int = 8,
    tolerance: float = 0.03,
    n_init_passes: int = N_INIT_PASSES,
    max_passes: int = 100,
) -> KMeansResult:
    """Cluster the corpus into `k` topics; `fit` is a document's cosine similarity to its centroid.

    After `n_init_passes` initialization passes, documents are reassigned to their nearest centroid
    until the misassigned fraction is at most `tolerance`. Few assignments change per pass, so the
    blocks cache the topic sums and exchange only the deltas.
    """
    matrix = initialize_topics(corpus.vectors, k, n_init_passes)
    matrix.update(lambda block: _AssignmentState(block.state))
    for _ in range(max_passes):
        gram = _compare(matrix, k, count_copies=True)
        n_misassigned, *sizes = matrix.total(
            partial(_count_assignments, gram=gram), 1 + k
        )
        if n_misassigned / max(sum(sizes), 1) <= tolerance:
            break
        matrix.update(partial(_assign_nearest_centroid, gram=gram))
    else:
        raise ConvergenceError(f"topics are still moving after {max_passes} passes")
    assignments = matrix.by_id(
        lambda block: np.column_stack(
            [block.state.topic, _centroid_similarity(block, gram)]
        )
    )
    assignments = assignments.selectExpr(
        "id", "int(values[0]) AS topic", "values[1] AS fit"
    )
    matrix.update(lambda block: _AssignmentState(block.state.topic))
    size_sql = f"array({', '.join(map(double, sizes))})[topic]"
    centroids = (
        matrix.by_term(partial(_topic_sum_deltas, k=k, count_copies=True))
        .selectExpr("term", "posexplode(values) AS (topic, total)")
        .filter("total > 0")
        .selectExpr("topic", "term", f"total / {size_sql} AS weight")
    )
    return KMeansResult(
        corpus.copies.per_document(assignments).select("doc_id", "topic", "fit"),
        centroids,
    )


def initialize_topics(
    vectors: Vectors, k: int, n_passes: int = N_INIT_PASSES
) -> BlockedMatrix:
    """Return `vectors` as a blocked matrix whose state is each vector's initial topic."""
    seeded = vectors.frame.selectExpr("*", f"array(pmod(xxhash64(id), {k})) AS start")
    matrix = BlockedMatrix(seeded, vectors.n_entries)
    matrix.update(lambda block: block.state[:, 0])
    for _ in range(n_passes):
        matrix.update(lambda block: _AssignmentState(block.state))
        gram = _compare(matrix, k, count_copies=False)
        matrix.update(
            partial(_reassign_leave_one_out, gram=gram, n_vectors=vectors.count)
        )
    return matrix


def _topic_sum_deltas(block: Block, k: int, count_copies: bool) -> np.ndarray:
    """Compute the changes to the topic sums from the block's `_AssignmentState`."""
    topic, previous_topic, _ = block.state
    signs = (topic[:, None] == np.arange(k)).astype(int)
    if previous_topic is not None:
        signs -= previous_topic[:, None] == np.arange(k)
    return block.transposed_times(
        signs * (block.copies[:, None] if count_copies else 1)
    )


def _compare(matrix: BlockedMatrix, k: int, count_copies: bool) -> np.ndarray:
    """Convert `_AssignmentState` to `_DotProductState` and return the topic sums' Gram matrix."""

    def compute_dot_products(block: Block, deltas: np.ndarray) -> _DotProductState:
        topic, _, cached_sums = block.state
        sums = deltas if cached_sums is None else to_dense(cached_sums) + deltas
        owned_sums = sums[block.is_owned]
        return _DotProductState(
            topic, block.times(sums), owned_sums.T @ owned_sums, to_sparse(sums)
        )

    def summarize_block(block: Block) -> np.ndarray:
        return np.vstack(
            [block.state.gram, np.bincount(block.state.topic, minlength=k)]
        )

    compute_deltas = partial(_topic_sum_deltas, k=k, count_copies=count_copies)
    total = matrix.run_pass(
        compute_deltas, compute_dot_products, summarize_block, (k + 1, k)
    )
    # Zero out empty topics, whose sums contain only floating-point error.
    return total[:k] * np.outer(total[k] > 0, total[k] > 0)


def _reassign_leave_one_out(
    block: Block, gram: np.ndarray, n_vectors: int
) -> np.ndarray:
    """Assign each vector to the topic with the highest mean-centred, leave-one-out similarity.

    Standard k-means rarely reassigns short texts, as each contributes noticeably to its own
    centroid. Leaving the vector out removes that bias, and subtracting each topic's mean similarity
    over all vectors stops the largest topic from absorbing the rest. Duplicates count once here.
    """
    is_member = block.state.topic[:, None] == np.arange(len(gram))
    centred_dots = block.state.dots - is_member - gram.sum(axis=1) / n_vectors
    return _argmax_last(_divide_by_topic_norms(centred_dots, gram))


def _assign_nearest_centroid(block: Block, gram: np.ndarray) -> _AssignmentState:
    return _AssignmentState(
        _argmax_last(_divide_by_topic_norms(block.state.dots, gram)),
        block.state.topic,
        block.state.sums,
    )


def _centroid_similarity(block: Block, gram: np.ndarray) -> np.ndarray:
    return _divide_by_topic_norms(block.state.dots, gram)[
        np.arange(len(block.ids)), block.state.topic
    ]


def _count_assignments(block: Block, gram: np.ndarray) -> np.ndarray:
    """Return the number of misassigned documents, followed by the document count of each topic."""
    max_similarity = _divide_by_topic_norms(block.state.dots, gram).max(axis=1)
    n_misassigned = block.copies[
        max_similarity > _centroid_similarity(block, gram) + REASSIGNMENT_MARGIN
    ].sum()
    return np.append(
        n_misassigned, np.bincount(block.state.topic, block.copies, len(gram))
    )


def _divide_by_topic_norms(dots: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """Divide `dots` by the norms of the topic sums. Empty topics get -inf so they rank last."""
    norms = np.sqrt(gram.diagonal())
    return np.divide(dots, norms, out=np.full(dots.shape, -np.inf), where=norms > 0)


def _argmax_last(scores: np.ndarray) -> np.ndarray:
    """Return the row-wise argmax of the rounded `scores`, taking the last index on a tie."""
    return scores.shape[1] - 1 - scores.round(RANKING_DECIMALS)[:, ::-1].argmax(axis=1)
