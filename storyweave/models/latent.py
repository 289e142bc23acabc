"""Latent semantic analysis by randomized subspace iteration (Halko, Martinsson and Tropp, 2011).

Per-term and per-document tables stay distributed. Only square matrices of the subspace dimension,
a few thousand values, are collected to the driver.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from storyweave.models.blocked import Block, BlockedMatrix
from storyweave.operators.corpus import Corpus
from storyweave.operators.graph import ConvergenceError

# Directions whose squared norm is below this fraction of the largest are floating-point noise.
RANK_TOLERANCE = 1e-11


class LatentSpace(NamedTuple):
    """`documents` (doc_id, vector) and the orthonormal `directions` (term, component, loading)."""

    documents: DataFrame
    directions: DataFrame


class _Projection(NamedTuple):
    """The `weights` that combine vectors into directions, and the vectors `projected` onto them.

    `grams` holds the block's partial Gram matrices of the directions and of the projections.
    """

    weights: np.ndarray
    projected: np.ndarray
    grams: np.ndarray


def fit_latent_space(
    corpus: Corpus, k: int = 16, tolerance: float = 0.04, max_passes: int = 30
) -> LatentSpace:
    """Project the unit vectors onto the `k` directions that capture the most energy (squared norm).

    Iteration stops once the relative gain in captured energy is at most `tolerance`.
    Components are ordered by descending energy, and are 0 beyond the rank of the corpus.
    """
    subspace_dim = 2 * k
    # Scale by the duplicate count so that no duplicate group dominates the random initialization.
    random_sql = "xxhash64(id, column) / pow(2, 63) / sqrt(copies)"
    init_sql = (
        f"transform(sequence(1, {subspace_dim}), column -> {random_sql}) AS start"
    )
    matrix = BlockedMatrix(
        corpus.vectors.frame.selectExpr("*", init_sql), corpus.vectors.n_entries
    )
    energy = 0.0
    for _ in range(max_passes):
        term_gram, document_gram = matrix.run_pass(
            _compute_directions,
            _project,
            lambda block: block.state.grams,
            (2, subspace_dim, subspace_dim),
        )
        # Find a basis that is orthonormal over terms and uncorrelated over documents.
        eigenvalues, eigenvectors = np.linalg.eigh(term_gram)
        is_nonzero = eigenvalues > RANK_TOLERANCE * eigenvalues.max()
        orthonormal = eigenvectors * np.divide(
            1,
            np.sqrt(np.abs(eigenvalues)),
            out=np.zeros(subspace_dim),
            where=is_nonzero,
        )
        energies, rotation = np.linalg.eigh(orthonormal.T @ document_gram @ orthonormal)
        basis, previous_energy, energy = (
            orthonormal @ rotation[:, ::-1],
            energy,
            energies[-k:].sum(),
        )
        if energy - previous_energy <= tolerance * energy:
            break
        matrix.update(partial(_rotate_projection, basis=basis))
    else:
        raise ConvergenceError(
            f"the subspace is still moving after {max_passes} passes"
        )
    documents = corpus.copies.per_document(
        matrix.by_id(partial(_rotate_projection, basis=basis[:, :k]))
    )
    matrix.update(lambda block: block.state.weights @ basis[:, :k])
    loadings = matrix.by_term(_compute_directions)
    directions = loadings.selectExpr("term", "posexplode(values) AS (place, loading)")
    return LatentSpace(
        documents.selectExpr(
            "doc_id", f"coalesce(values, array_repeat(0D, {k})) AS vector"
        ),
        directions.selectExpr("term", "place + 1 AS component", "loading"),
    )


def _compute_directions(block: Block) -> np.ndarray:
    return block.transposed_times(block.copies[:, None] * block.state)


def _project(block: Block, directions: np.ndarray) -> _Projection:
    owned_directions = directions[block.is_owned]
    projected = block.times(directions)
    grams = (
        owned_directions.T @ owned_directions,
        (projected.T * block.copies) @ projected,
    )
    return _Projection(block.state, projected, np.array(grams))


def _rotate_projection(block: Block, basis: np.ndarray) -> np.ndarray:
    return block.state.projected @ basis
