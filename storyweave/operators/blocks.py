"""Blocked multiplication of sparse vectors, for inputs in which most pairs share terms.

Among long documents, or between documents and cluster centroids, bounds prune few pairs, and a
join on terms would shuffle several rows per pair. Instead, vectors are hashed into size-bounded
blocks and each task multiplies one pair of blocks (a tile), as in any distributed matrix product.
Products stay local to the task, which emits only pairs above a threshold or each vector's maximum.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyweave.operators.batches import (
    CHUNK_CELLS,
    concat_ranges,
    flatten_sparse_vectors,
    chunk_by_cost,
)
from storyweave.operators.corpus import Vectors
from storyweave.operators.scoring import PAIR_SCHEMA, cosine_lower_bound, pairs_above
from storyweave.session import rows_per_task, task_count

# Within a tile, a term uses dense multiplication if more than this fraction of the pairs share it,
# as long as the dense matrix stays within MAX_DENSE_CELLS.
DENSE_TERM_THRESHOLD = 1 / 300
MAX_DENSE_CELLS = 8_000_000


def find_pairs_within(vectors: Vectors, eps: float, metric: str) -> DataFrame:
    """Return the distinct unordered pairs of `vectors` that score above `eps`."""
    n_blocks = _block_count(vectors)
    tile = "greatest(block, other) * (greatest(block, other) + 1) DIV 2 + least(block, other)"
    tiles = _replicate_blocks(
        vectors, n_blocks, tile, "block <= other", "block >= other"
    )
    return map_tiles(
        tiles,
        n_blocks * (n_blocks + 1) // 2,
        partial(_tile_pairs_above_threshold, eps=eps, metric=metric),
        PAIR_SCHEMA,
    )


def find_pairs_between(
    left: Vectors, right: Vectors, eps: float, metric: str
) -> DataFrame:
    """Return the pairs of a `left` and a `right` vector that score above `eps`."""
    return map_tiles(
        *_build_tile_grid(left, right),
        partial(_tile_pairs_above_threshold, eps=eps, metric=metric),
        PAIR_SCHEMA,
    )


def max_dot_products(left: Vectors, right: Vectors) -> DataFrame:
    """Return (id, dot): each left vector's max dot product with a right one of another `owner`."""
    tile_maxima = map_tiles(
        *_build_tile_grid(left, right, "owner"),
        _tile_max_dot_products,
        "id long, dot double",
    )
    return tile_maxima.groupBy("id").agg(F.expr("max(dot) AS dot"))


def _block_count(vectors: Vectors) -> int:
    spark = vectors.frame.sparkSession
    n_for_memory = math.ceil(2 * vectors.n_entries / rows_per_task(spark))
    n_for_parallelism = math.isqrt(4 * task_count(spark, vectors.n_entries))
    return max(1, min(vectors.count, max(n_for_memory, n_for_parallelism)))


def _replicate_blocks(
    vectors: Vectors,
    n_replicas: int,
    tile: str,
    is_left: str,
    is_right: str,
    extra_col: str = "copies",
) -> DataFrame:
    """Hash `vectors` into blocks and replicate each `block` for every `other` it is paired with."""
    replicated = vectors.frame.selectExpr(
        "*",
        f"pmod(xxhash64(id), {_block_count(vectors)}) AS block",
        f"explode(sequence(0L, {n_replicas - 1})) AS other",
    )
    side_flags = f"{is_left} AS is_left", f"{is_right} AS is_right"
    passthrough_cols = [
        column for column in (extra_col, "clique") if column in replicated.columns
    ]
    return replicated.selectExpr(
        "id", *passthrough_cols, "terms", "units", f"int({tile}) AS tile", *side_flags
    )


def _build_tile_grid(
    left: Vectors, right: Vectors, extra_col: str = "copies"
) -> tuple[DataFrame, int]:
    n_rows = _block_count(left)
    n_columns = _block_count(right)
    rows = _replicate_blocks(
        left, n_columns, f"block * {n_columns} + other", "true", "false", extra_col
    )
    columns = _replicate_blocks(
        right, n_rows, f"other * {n_columns} + block", "false", "true", extra_col
    )
    return rows.union(columns), n_rows * n_columns


def map_tiles(tiles: DataFrame, n_tiles: int, func: Callable, schema: str) -> DataFrame:
    """Apply `func` to the rows of each `tile` (numbered from 0), with one partition per tile."""

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return func(pa.Table.from_batches(batches))

    return (
        tiles.repartitionById(n_tiles, "tile")
        .groupBy("tile")
        .applyInArrow(process_tile, schema)
    )


def _tile_pairs_above_threshold(
    tile: pa.Table, eps: float, metric: str
) -> Iterator[pa.RecordBatch]:
    is_left = tile["is_left"].to_numpy()
    min_cosine = cosine_lower_bound(eps, metric)
    for left, right, dots, shared_squared_norms in _products(tile):
        i, j = np.nonzero(dots > min_cosine)
        is_canonical_pair = ~is_left[right[j]] | (left[i] < right[j])
        i, j = i[is_canonical_pair], j[is_canonical_pair]
        sums = [dots[i, j], *shared_squared_norms(i, j)]
        yield pairs_above(eps, metric, tile, left[i], right[j], sums, np.ones(len(i)))


def _tile_max_dot_products(tile: pa.Table) -> Iterator[pa.RecordBatch]:
    ids = tile["id"].to_numpy()
    owners = tile["owner"].to_numpy()
    for left, right, dots, _ in _products(tile):
        dots[owners[left, None] == owners[right]] = 0
        yield pa.record_batch({"id": ids[left], "dot": dots.max(axis=1)})


def _products(tile: pa.Table) -> Iterator[tuple]:
    """Yield (left rows, right rows, dot products, bound `_shared_squared_norms`) per left chunk.

    Frequent terms use a dense matrix product and rare terms use an inverted index.
    """
    is_left = tile["is_left"].to_numpy()
    is_right = tile["is_right"].to_numpy()
    left = np.flatnonzero(is_left)
    right = np.flatnonzero(is_right)
    if not len(left) or not len(right):
        return
    lengths, term_ids, values = flatten_sparse_vectors(tile)

    def select_entries(
        row_mask: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        entry_mask = np.repeat(row_mask, lengths)
        return (
            np.repeat(np.arange(row_mask.sum()), lengths[row_mask]),
            term_ids[entry_mask],
            values[entry_mask],
        )

    (x_row, x_term, x), (y_row, y_term, y) = select_entries(is_left), select_entries(
        is_right
    )
    n_right, n_terms = len(right), term_ids.max() + 1
    y_count = np.bincount(y_term, minlength=n_terms)
    pairs_per_term = np.bincount(x_term, minlength=n_terms) * y_count
    n_dense = min(
        np.sum(pairs_per_term > DENSE_TERM_THRESHOLD * len(left) * n_right),
        MAX_DENSE_CELLS // n_right,
    )
    term_to_column = np.full(n_terms, n_dense)
    term_to_column[np.argsort(-pairs_per_term)[:n_dense]] = np.arange(n_dense)

    def build_dense_matrix(
        n_rows: int, row: np.ndarray, term: np.ndarray, value: np.ndarray
    ) -> np.ndarray:
        matrix = np.zeros((n_rows, n_dense + 1))
        matrix[row, term_to_column[term]] = value
        return matrix[:, :n_dense]

    y_dense = build_dense_matrix(n_right, y_row, y_term, y)
    term_order = np.argsort(y_term)
    y_row = y_row[term_order]
    y = y[term_order]
    y_start = np.cumsum(y_count) - y_count
    n_postings = np.where(term_to_column == n_dense, y_count, 0)[x_term]

    for rows in chunk_by_cost(
        np.bincount(x_row, n_postings, len(left)) + n_right + n_dense, 8 * CHUNK_CELLS
    ):
        chunk = slice(*np.searchsorted(x_row, (rows.start, rows.stop)))
        row, counts = x_row[chunk] - rows.start, n_postings[chunk]
        x_dense = build_dense_matrix(
            rows.stop - rows.start, row, x_term[chunk], x[chunk]
        )
        postings = concat_ranges(y_start[x_term[chunk]], counts)
        flat_idx = np.repeat(row * n_right, counts) + y_row[postings]
        xs = np.repeat(x[chunk], counts)
        ys = y[postings]
        dots = x_dense @ y_dense.T
        np.add.at(dots.reshape(-1), flat_idx, xs * ys)
        yield left[rows], right, dots, partial(
            _shared_squared_norms, (x_dense, y_dense), (flat_idx, xs, ys)
        )


def _shared_squared_norms(
    dense: tuple, rare: tuple, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Compute the squared norms xx and yy over shared terms, for the selected pairs (i, j) only."""
    (x_dense, y_dense), (flat_idx, xs, ys) = dense, rare
    sums = np.zeros((2, len(i)))
    for chunk in chunk_by_cost(np.full(len(i), x_dense.shape[1]), CHUNK_CELLS // 4):
        x, y = x_dense[i[chunk]], y_dense[j[chunk]]
        sums[:, chunk] = np.vecdot(x * (y > 0), x), np.vecdot(y * (x > 0), y)
    selected_idx = i * len(y_dense) + j
    is_selected = np.zeros(len(x_dense) * len(y_dense), bool)
    is_selected[selected_idx] = True
    matches = np.flatnonzero(is_selected[flat_idx])
    pair_idx = np.searchsorted(selected_idx, flat_idx[matches])
    return sums + [
        np.bincount(pair_idx, values[matches] ** 2, len(i)) for values in (xs, ys)
    ]
