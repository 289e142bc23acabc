"""Helpers for processing Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Tasks process chunks of about this many array elements to bound memory usage.
CHUNK_CELLS = 250_000

GroupFunction = Callable[[pa.Table, np.ndarray], Iterator[pa.RecordBatch]]


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: GroupFunction,
    schema: str,
    n_partitions: int,
    partition_col: str | None = None,
) -> DataFrame:
    """Shuffle `df` by `keys` and call `func(table, group_ids)` on batches of complete groups.

    `group_ids` holds each row's group index, in ascending order. Unlike `applyInArrow`, one call
    handles thousands of small groups. A task buffers one batch and one group at a time, so the
    caller must bound group size (see `skew.tile_hot_keys`) but not partition size. Groups are
    hash-partitioned, unless `partition_col` names a column of explicit partition ids.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered: list[pa.RecordBatch] = []
        for batch in batches:
            if buffered and all(buffered[0][key][0] == batch[key][-1] for key in keys):
                buffered.append(batch)
                continue
            table = pa.Table.from_batches([*buffered, batch])
            key_changes = [
                pc.not_equal(table[key][1:], table[key][:-1]).to_numpy() for key in keys
            ]
            group_ids = np.append(0, np.cumsum(np.logical_or.reduce(key_changes)))
            n_complete_rows = np.searchsorted(group_ids, group_ids[-1])
            if n_complete_rows:
                yield from func(table[:n_complete_rows], group_ids[:n_complete_rows])
            buffered = table[n_complete_rows:].to_batches()
        if buffered:
            table = pa.Table.from_batches(buffered)
            yield from func(table, np.zeros(len(table), int))

    partitioned = (
        df.repartitionById(n_partitions, partition_col)
        if partition_col
        else df.repartition(n_partitions, *keys)
    )
    return partitioned.sortWithinPartitions(*keys).mapInArrow(process_partition, schema)


def flatten_sparse_vectors(
    vectors: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten (terms, units) into per-vector entry counts, dictionary-encoded terms and values."""
    term_ids = (
        pc.list_flatten(vectors["terms"]).combine_chunks().dictionary_encode().indices
    )
    lengths = pc.list_value_length(vectors["terms"])
    values = pc.list_flatten(vectors["units"])
    return lengths.to_numpy(), term_ids.to_numpy(), values.to_numpy()


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + count) into one array."""
    return np.arange(counts.sum()) + np.repeat(
        starts - np.cumsum(counts) + counts, counts
    )


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range index and the value of each element of `concat_ranges`."""
    return np.repeat(np.arange(len(counts)), counts), concat_ranges(starts, counts)


def chunk_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split a sequence into contiguous slices whose `costs` sum to about `budget` each."""
    starts = np.unique(np.cumsum(costs) // budget, return_index=True)[1]
    return map(slice, starts, [*starts[1:], len(costs)])
