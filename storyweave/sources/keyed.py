"""Parquet tables sorted by an integer key, for key lookups without a full scan.

Lookup keys are pushed down as a predicate that lets Parquet skip files, row groups and pages, so
each key costs about one small page read, regardless of the key distribution.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame

from storyweave.sources.files import FileSystem

ROWS_PER_PAGE = 256
# Use point lookups while the table has at least this many bytes per lookup key. With more keys,
# most pages would be read anyway.
BYTES_PER_KEY = 4096
MIN_KEYS = 128
MAX_KEYS = 1 << 15
# Spark pushes down a longer IN list only as a min/max range, and compiles larger predicates too
# slowly. So the IN lists are the leaves of a tree, and large key sets are split across scans.
KEYS_PER_LIST = 10
LISTS_PER_SCAN = 64
BRANCHES = 4

# For larger key sets, collect at most this many equal-width buckets and merge them into ranges.
MAX_FETCHED_KEYS = 4096
MAX_RANGES = 128
# If the ranges cover more than this fraction of their span, evaluating them costs more than data
# skipping saves.
MAX_COVERED_FRACTION = 1 / 8


def write_sorted(df: DataFrame, key: str, path: str) -> None:
    """Write `df` to the new directory `path`, using small pages and sorting each file by `key`."""
    # Disable dictionary encoding for the key: readers would decode the dictionary for every lookup.
    writer = df.sortWithinPartitions(key).write.option(
        f"parquet.enable.dictionary#{key}", False
    )
    writer.option("parquet.page.row.count.limit", ROWS_PER_PAGE).parquet(path)


def stored_bytes(table: DataFrame, max_bytes: int) -> int:
    """Return the total size of the input files of `table`, capped at `max_bytes`."""
    total = 0
    for file in table.inputFiles():
        total += FileSystem(table.sparkSession, file).size(file)
        if total >= max_bytes:
            return max_bytes
    return total


def near_keys(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Filter `table` to rows matching `keys` on `key`, possibly including rows between the keys."""
    max_lookups = max(
        stored_bytes(table, MAX_KEYS * BYTES_PER_KEY) // BYTES_PER_KEY, MIN_KEYS
    )
    buckets, shift = _fetch_keys(keys, key, max(max_lookups, MAX_FETCHED_KEYS))
    if not len(buckets):
        return table.limit(0)
    if not shift and len(buckets) <= max_lookups:
        scans = batched(batched(buckets.tolist(), KEYS_PER_LIST), LISTS_PER_SCAN)
        return reduce(
            DataFrame.union,
            (table.filter(_search(key, lists, True)) for lists in scans),
        )
    widest_gaps = np.argsort(-np.diff(buckets.astype(float)))[: MAX_RANGES - 1]
    runs = np.split(buckets, np.sort(widest_gaps) + 1)
    bounds = [(int(run[0]) << shift, (int(run[-1]) + 1 << shift) - 1) for run in runs]
    first, last = bounds[0][0], bounds[-1][1]
    is_sparse = sum(high - low for low, high in bounds) <= MAX_COVERED_FRACTION * (
        last - first
    )
    return table.filter(_search(key, bounds if is_sparse else [(first, last)], False))


def _fetch_keys(keys: DataFrame, key: str, max_buckets: int) -> tuple[np.ndarray, int]:
    """Collect the distinct keys as sorted buckets, and return them with the shift in bits.

    Keys are right-shifted by the fewest whole bytes that leave at most `max_buckets` values.
    """
    shift, is_complete = 0, False
    while not is_complete:
        distinct = keys.selectExpr(f"{key} >> {shift}").dropna().distinct()
        buckets = np.sort(
            distinct.limit(2 * max_buckets).toArrow().column(0).to_numpy()
        )
        is_complete = len(buckets) < 2 * max_buckets
        # A shift too small for this sample is too small for the full key set, so skip its scan.
        while len(buckets) > max_buckets:
            buckets = np.unique(buckets >> 8)
            shift = shift + 8
    return buckets, shift


def _search(key: str, leaves: Sequence[tuple[int, ...]], use_in_lists: bool) -> str:
    """Build a search-tree predicate over sorted key lists or ranges to limit checks per row."""
    if len(leaves) == 1 and use_in_lists:
        return f"{key} IN ({', '.join(f'{value}L' for value in leaves[0])})"
    in_range = f"{key} >= {leaves[0][0]}L AND {key} <= {leaves[-1][-1]}L"
    if len(leaves) == 1:
        return in_range
    branches = batched(leaves, math.ceil(len(leaves) / BRANCHES))
    return f"{in_range} AND ({' OR '.join(_search(key, branch, use_in_lists) for branch in branches)})"
