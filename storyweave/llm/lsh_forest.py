"""Near-duplicate candidate generation with a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree labels a set with a path of MinHash values and is stored as a sorted list of labels.
A set's candidates are its neighbours in that order by longest common prefix. The required prefix
length adapts to the region's density: `min_depth` values in sparse regions, and up to `max_depth`
in those with more than `leaf_size` sets. A region that is still too large at `max_depth` is
returned without further splitting.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyweave.llm.sections import estimate_partition_count
from storyweave.llm.shingles import HASH_MULTIPLIER
from storyweave.operators.skew import lookup
from storyweave.sources.scratch import materialize_and_count

LABEL_BITS = 63
DIGIT_BITS = 8
MAX_DIGITS = 2
SHINGLES_PER_STEP = 512


@dataclass(frozen=True)
class ForestConfig:
    """LSH forest parameters. The defaults suit similarities of 0.8 and above."""

    trees: int = 32
    min_depth: int = 5
    max_depth: int = 7
    leaf_size: int = 64
    seed: int = 0

    def __post_init__(self):
        if not (1 <= self.trees <= 256 and self.leaf_size >= 2 and self.min_depth >= 1):
            raise ValueError(
                "a forest needs 1 to 256 trees, leaves of 2 and a depth of 1 at least"
            )
        if not 0 <= self.max_depth - self.min_depth <= MAX_DIGITS:
            raise ValueError(f"max_depth must be 0 to {MAX_DIGITS} more than min_depth")

    def miss_chances(self, similarity: float) -> tuple[float, float]:
        """Return a pair's false negative probability in a sparse region and in a dense one."""
        sparse, dense = (
            1 - similarity**depth for depth in (self.min_depth, self.max_depth)
        )
        return sparse**self.trees, dense**self.trees

    def labels(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute one label per set and tree.

        From the most significant bit, a label packs the tree index, a hash of the first `min_depth`
        MinHash values, and one digit for each remaining value.
        """
        n_hashes = self.trees * self.max_depth
        multipliers = np.random.default_rng(self.seed).integers(
            2**32, size=n_hashes, dtype=np.uint32
        )
        signatures = np.full((len(shingle_sets), n_hashes), 2**32 - 1, np.uint32)
        for signature, shingles in zip(signatures, shingle_sets):
            hashes = (shingles >> 32).astype(np.uint32)[:, None] | 1
            for start in range(0, len(hashes), SHINGLES_PER_STEP):
                permuted = hashes[start : start + SHINGLES_PER_STEP] * (multipliers | 1)
                np.minimum(signature, permuted.min(axis=0), out=signature)

        paths = signatures.reshape(
            len(shingle_sets), self.trees, self.max_depth
        ).astype(np.uint64)
        root_hash = np.zeros(paths.shape[:2], np.uint64)
        for depth in range(self.min_depth):
            root_hash = (
                root_hash ^ root_hash >> 32 ^ paths[:, :, depth]
            ) * HASH_MULTIPLIER
        root_bits = (
            LABEL_BITS - (self.trees - 1).bit_length() - self.bits_below(self.min_depth)
        )
        labels = np.arange(self.trees, dtype=np.uint64) << root_bits | root_hash >> (
            64 - root_bits
        )
        for depth in range(self.min_depth, self.max_depth):
            labels = labels << DIGIT_BITS | paths[:, :, depth] * HASH_MULTIPLIER >> (
                64 - DIGIT_BITS
            )
        return labels.view(np.int64)

    def bits_below(self, depth: int) -> int:
        """Return the number of label bits after the first `depth` values."""
        return DIGIT_BITS * (self.max_depth - depth)


def find_candidate_regions(
    sets_df: DataFrame, n_sets: int, config: ForestConfig
) -> DataFrame:
    """Group `sets_df` (tag, labels) into regions covering all candidate pairs, as (region, tag).

    A region is the union of the leaves, across all trees, that share the same minimum tag.
    Near-duplicates collide in most trees, so this emits them about once instead of once per tree.
    """

    def drop_singletons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Always keep a batch's first and last entries, as their neighbours may be in other batches.
        for batch in batches:
            root_prefixes = batch["label"].to_numpy() >> config.bits_below(
                config.min_depth
            )
            same_prefix = np.concatenate(
                [[True], root_prefixes[1:] == root_prefixes[:-1], [True]]
            )
            yield batch.filter(same_prefix[:-1] | same_prefix[1:])

    entries_df = sets_df.selectExpr("explode(labels) AS label", "tag")
    n_partitions = estimate_partition_count(
        sets_df.sparkSession, n_sets * config.trees, 0
    )
    sorted_df = entries_df.repartitionByRange(
        n_partitions, "label", "tag"
    ).sortWithinPartitions("label")
    branches_df, n_branches = materialize_and_count(
        sorted_df.mapInArrow(drop_singletons, "label long, tag long"), "branches"
    )
    leaves_df = _assign_leaf_regions(branches_df, config)
    regions_df = lookup(
        branches_df, leaves_df, ["label"], spread_by="tag", heaviest=n_branches
    )
    # Each tag has at most one row per tree, and the caller's join on tag reuses this shuffle.
    return regions_df.select("region", "tag").repartition("tag").distinct()


def _assign_leaf_regions(branches_df: DataFrame, config: ForestConfig) -> DataFrame:
    """Return (label, region) for labels whose leaf contains more than one set.

    The window functions run over distinct labels, of which there are at most 2^16 per root prefix.
    """
    labels_df = branches_df.groupBy("label").agg(
        F.expr("count(*) AS n"), F.expr("min(tag) AS tag")
    )
    prefix_cols, subtree_exprs = [], []
    for depth in range(config.min_depth, config.max_depth):
        prefix_cols.append(f"prefix{depth}")
        labels_df = labels_df.selectExpr(
            "*", f"label >> {config.bits_below(depth)} AS prefix{depth}"
        )
        window = f"OVER (PARTITION BY {', '.join(prefix_cols)})"
        subtree_expr = f"struct(sum(n) {window} AS n, min(tag) {window} AS tag)"
        subtree_exprs.append(
            f"if(sum(n) {window} <= {config.leaf_size}, {subtree_expr}, NULL)"
        )
    leaf_expr = f"coalesce({', '.join([*subtree_exprs, 'struct(n, tag)'])}) AS leaf"
    leaves_df = labels_df.selectExpr("label", leaf_expr).filter("leaf.n > 1")
    return leaves_df.selectExpr("label", "leaf.tag AS region")
