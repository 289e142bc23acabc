"""Similarity metrics and pairwise scoring of vectors that share a term.

For two unit vectors, let `xy` be the dot product, and `xx` and `yy` their squared norms restricted
to the shared terms. Then

    cosine  = xy
    overlap = 2 xy / sqrt((1 + xx) (1 + yy))      the cosine with every shared term counted twice

If the shared terms account for at most the fractions `a` and `b` of the squared norms, either score
is at most `similarity_bound(a) * similarity_bound(b)`, by the Cauchy-Schwarz inequality. A vector's
suffix bound at a term is the `similarity_bound` of its squared norm from that term onward.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from storyweave.operators.batches import (
    CHUNK_CELLS,
    expand_ranges,
    concat_ranges,
    flatten_sparse_vectors,
    chunk_by_cost,
)
from storyweave.operators.codes import Codebook

METRICS = ("overlap", "cosine")
PAIR_SCHEMA = (
    "src long, dst long, src_copies long, dst_copies long,"
    " score double, cosine double, bound double"
)

# Added to a squared-norm fraction so that rounding errors never push a bound below the true score.
MARGIN = 1e-8

# A posting's terms are serialized as one value, delimited by a byte that never occurs in UTF-8.
SEPARATOR = b"\xff"

# Before a pair is scored, its dot product is bounded using the norms of this many term buckets per
# vector. The bound is computed in single precision, so it needs a wider margin.
N_PARTS = 32
PART_MARGIN = 1e-5
# Terms with at least this many pairs get their bounds from a matrix product. This is cheap enough
# per pair to allow finer buckets, which eliminate almost all false positives.
CROWD_PAIRS = 512
N_FINE_PARTS = 256


def check_threshold(eps: float, metric: str = "cosine") -> None:
    if not 0 <= eps < 1:
        raise ValueError(f"the threshold must be at least 0 and below 1, not {eps}")
    if metric not in METRICS:
        raise ValueError(f"the metric must be one of {METRICS}, not {metric!r}")


def similarity_bound(share: np.ndarray, metric: str) -> np.ndarray:
    return np.sqrt(share if metric == "cosine" else 2 * share / (1 + share))


def share_for_bound(value: float, metric: str) -> float:
    """Return the squared-norm fraction whose `similarity_bound` equals `value`."""
    return value**2 if metric == "cosine" else value**2 / (2 - value**2)


def cosine_lower_bound(eps: float, metric: str) -> float:
    """Return a lower bound on the cosine of any pair that scores above `eps`.

    This follows from overlap being at most 2 cos / (1 + cos).
    """
    return eps if metric == "cosine" else eps / (2 - eps) * (1 - MARGIN)


def pairs_above(
    eps: float,
    metric: str,
    vectors: pa.Table,
    a: np.ndarray,
    b: np.ndarray,
    sums: list[np.ndarray],
    bound: np.ndarray,
) -> pa.RecordBatch:
    """Score the row pairs (`a`, `b`) from their `sums` (xy, xx, yy) and return those above `eps`.

    If `vectors` has a `clique` column, pairs within the same clique are excluded.
    """
    xy, *shares = sums
    score = (
        xy
        if metric == "cosine"
        else 2 * xy / np.sqrt((1 + shares[0]) * (1 + shares[1]))
    )
    mask = score > eps
    if "clique" in vectors.column_names:
        clique = vectors["clique"].to_numpy()
        mask &= clique[a] != clique[b]
    a = a[mask]
    b = b[mask]
    ids = vectors["id"].to_numpy()
    copies = vectors["copies"].to_numpy()
    endpoints = {
        "src": ids[a],
        "dst": ids[b],
        "src_copies": copies[a],
        "dst_copies": copies[b],
    }
    scores = {"score": score, "cosine": xy, "bound": bound}
    return pa.record_batch(
        endpoints
        | {name: values[mask].astype(float) for name, values in scores.items()}
    )


def score_postings(
    postings: pa.Table,
    group: np.ndarray,
    eps: float,
    metric: str,
    floor: float,
    codebook: Codebook | None = None,
) -> Iterator[pa.RecordBatch]:
    """Score the pairs of postings whose indexed term, at `place`, is their rarest shared term.

    Only pairs whose suffix bounds at that term have a product above `floor` are considered. Pairs
    of `two_way` vectors, which appear on both the left and the right, are deduplicated by id order.
    A posting contains all of its vector's `terms`, but only the `units` from `place` onward. With a
    `codebook`, it contains the vector's codes instead of both.
    """
    ids, positions, two_way = (
        postings[name].to_numpy() for name in ("id", "place", "two_way")
    )
    if codebook:
        lengths, terms, weights = codebook.entries(postings)
        suffix_weights = weights[
            concat_ranges(np.cumsum(lengths) - lengths + positions, lengths - positions)
        ]
    else:
        list_arrays = pc.split_pattern(postings["terms"], SEPARATOR), postings["units"]
        lengths, terms, suffix_weights = flatten_sparse_vectors(
            pa.table([*list_arrays], ["terms", "units"])
        )
    offsets = np.cumsum(lengths) - lengths
    suffix_starts, weights = offsets + positions, np.zeros(len(terms))
    weights[concat_ranges(suffix_starts, lengths - positions)] = suffix_weights
    cum_squares = np.append(0, np.cumsum(weights * weights))
    suffix_bounds = similarity_bound(
        cum_squares[offsets + lengths] - cum_squares[suffix_starts] + MARGIN, metric
    )
    # Vectors sharing the previous term were already paired on it. First terms get unique sentinels.
    prev_terms = np.where(
        positions > 0, terms[suffix_starts - 1], -1 - np.arange(len(positions))
    )

    row_idx = np.repeat(np.arange(len(lengths)), lengths)
    entry_keys = (row_idx << 32) + terms
    key_order = np.argsort(entry_keys)
    sorted_keys = np.append(entry_keys[key_order], -1)

    def compute_bucket_norms(start: int, stop: int, n_buckets: int) -> np.ndarray:
        entries = slice(offsets[start], offsets[stop - 1] + lengths[stop - 1])
        squares = np.zeros((stop - start) * n_buckets, np.float32)
        bucket_idx = (row_idx[entries] - start) * n_buckets + terms[entries] % n_buckets
        np.add.at(squares, bucket_idx, np.square(weights[entries], dtype=np.float32))
        return np.sqrt(squares, out=squares).reshape(-1, n_buckets)

    left, right = (
        np.flatnonzero(postings[side].to_numpy()) for side in ("is_left", "is_right")
    )
    min_cosine = cosine_lower_bound(eps, metric) - PART_MARGIN
    matches = _candidates(
        group, left, right, suffix_bounds, floor, compute_bucket_norms, min_cosine
    )
    for a, b in _rebatch_pairs(matches, lengths):
        mask = (prev_terms[a] != prev_terms[b]) & (~two_way[b] | (ids[a] < ids[b]))
        a, b = a[mask], b[mask]
        pair_idx, entry_idx = expand_ranges(offsets[a], lengths[a])
        probe_keys = (b << 32)[pair_idx] + terms[entry_idx]
        matches = np.searchsorted(sorted_keys[:-1], probe_keys)
        shared = np.flatnonzero(sorted_keys[matches] == probe_keys)
        pair_idx, entry_idx = pair_idx[shared], entry_idx[shared]
        x, y = weights[entry_idx], weights[key_order[matches[shared]]]
        is_rarest = (
            np.bincount(
                pair_idx[entry_idx < suffix_starts[a[pair_idx]]], minlength=len(a)
            )
            == 0
        )
        sums = [
            np.bincount(pair_idx, values, len(a))[is_rarest]
            for values in (x * y, x * x, y * y)
        ]
        a, b = a[is_rarest], b[is_rarest]
        yield pairs_above(
            eps,
            metric,
            postings,
            a,
            b,
            sums,
            np.minimum(suffix_bounds[a], suffix_bounds[b]),
        )


def _candidates(
    group: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    suffix_bounds: np.ndarray,
    floor: float,
    compute_bucket_norms: Callable[[int, int, int], np.ndarray],
    min_cosine: float,
) -> Iterator[np.ndarray]:
    """Yield the candidate pairs within each group as arrays (a, b) of row indices.

    A pair qualifies if the product of its suffix bounds passes `floor` and the dot product of its
    bucket norms exceeds `min_cosine`. `compute_bucket_norms(start, stop, n_buckets)` returns the
    per-bucket norms of each vector in a range of rows.
    """
    # Sort by suffix bound within each group so that a left row's matches form a contiguous range.
    sort_key = 4 * group + suffix_bounds
    left = left[np.argsort(sort_key[left])]
    right = right[np.argsort(sort_key[right])]
    min_sort_key = 4 * group[left] + np.minimum(floor / suffix_bounds[left], 2)
    start = np.searchsorted(sort_key[right], min_sort_key)
    stop = np.searchsorted(sort_key[right], 4 * group[left] + 2)
    is_large_group = np.bincount(group[left], stop - start) >= CROWD_PAIRS

    small_group_idx = np.flatnonzero(~is_large_group[group[left]])
    coarse_norms = compute_bucket_norms(0, len(group), N_PARTS)
    for chunk in chunk_by_cost((stop - start)[small_group_idx] * N_PARTS, CHUNK_CELLS):
        batch = small_group_idx[chunk]
        left_idx, right_idx = expand_ranges(start[batch], stop[batch] - start[batch])
        pairs = np.array([left[batch][left_idx], right[right_idx]])
        yield pairs[:, np.vecdot(*coarse_norms.take(pairs, axis=0)) > min_cosine]

    boundaries = np.flatnonzero(is_large_group) + np.array([[0], [1]])
    spans = *np.searchsorted(group, boundaries), *np.searchsorted(
        group[left], boundaries
    )
    for group_start, group_stop, left_start, left_stop in zip(*spans):
        fine_norms = compute_bucket_norms(group_start, group_stop, N_FINE_PARTS)
        right_rows = right[start[left_stop - 1] : stop[left_start]]
        right_norms = fine_norms[right_rows - group_start]
        batch_size = max(4 * CHUNK_CELLS // len(right_rows), 1)
        for batch_start in range(left_start, left_stop, batch_size):
            batch = np.arange(batch_start, min(batch_start + batch_size, left_stop))
            offsets = start[batch] - start[left_stop - 1]
            bounds = (
                fine_norms[left[batch] - group_start] @ right_norms[offsets[-1] :].T
            )
            left_idx, right_idx = np.divmod(
                np.flatnonzero(bounds > min_cosine), max(bounds.shape[1], 1)
            )
            right_idx += offsets[-1]
            yield np.array([left[batch][left_idx], right_rows[right_idx]])[
                :, right_idx >= offsets[left_idx]
            ]


def _rebatch_pairs(
    pair_batches: Iterable[np.ndarray], lengths: np.ndarray
) -> Iterator[np.ndarray]:
    """Rebatch the pair arrays (a, b) so that `lengths[a]` sums to about CHUNK_CELLS per batch."""

    def split_buffer(buffer: list[np.ndarray]) -> Iterator[np.ndarray]:
        pairs = np.hstack(buffer)
        return (
            pairs[:, chunk] for chunk in chunk_by_cost(lengths[pairs[0]], CHUNK_CELLS)
        )

    buffer, n_cells = [], 0
    for pairs in pair_batches:
        buffer.append(pairs)
        n_cells += lengths[pairs[0]].sum()
        if n_cells >= CHUNK_CELLS:
            yield from split_buffer(buffer)
            buffer, n_cells = [], 0
    if buffer:
        yield from split_buffer(buffer)
