"""Near-duplicate detection: connected components of documents with similar word shingle sets.

1. Sketch every text in a single pass. Documents with identical shingle sets share one node.
2. Group the nodes into candidate regions with an LSH forest.
3. Recompute the full shingle sets for candidate nodes only. Verify each region exactly in one task,
   or block by block if it is too large. A task returns a spanning forest, never all pairs.
4. In regions that were split into blocks, compare the nodes outside the largest component
   (outsiders) with the other nodes, tile by tile. If there are many, as with templated pages, split
   the region with an exact prefix filter first. Every candidate pair is therefore compared, pruned
   or already connected.

Every edge is verified on full sets; `ForestConfig.miss_chances` bounds the probability of missing
one. A null or wordless text has an empty set and matches nothing. Each row is a separate document,
even if its doc_id is null or duplicated. Texts are never truncated, other columns may have any
name, and empty input returns no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storyweave.llm.columns import WORD_PATTERN, AliasedTable
from storyweave.llm.lsh_forest import ForestConfig, find_candidate_regions
from storyweave.llm.sections import estimate_partition_count
from storyweave.llm.shingles import compute_shingle_sets, find_spanning_edges
from storyweave.llm.sieve import BloomFilter
from storyweave.llm.text_batches import (
    SMALL_CHUNK_BYTES,
    limit_arrow_batch_bytes,
    chunk_texts,
)
from storyweave.operators.batches import map_groups
from storyweave.operators.components import connected_components
from storyweave.operators.skew import lookup
from storyweave.session import rows_per_task
from storyweave.sources.scratch import materialize, materialize_and_count, measure

# A set's cost (`room`) is its shingle count plus this overhead, which bounds both the memory and
# the comparisons per block. A block's capacity is a quarter of the per-task row budget.
ROOM_PER_SET = 500
BLOCKS_PER_TASK = 4
# Above this many outsider blocks, splitting a merged region by prefix filtering is worth the cost.
MAX_OUTSIDER_BLOCKS = 8


@dataclass(frozen=True)
class NearDedupConfig:
    """Shingle size (`n_words`), Jaccard similarity threshold (`percent`) and LSH settings."""

    n_words: int = 5
    percent: int = 80
    forest: ForestConfig = ForestConfig()

    def __post_init__(self):
        if self.n_words < 1 or not 0 < self.percent <= 100:
            raise ValueError("n_words must be positive, and percent from 1 to 100")


def mark_near_copies(
    docs: DataFrame, nearness: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept, group_size) for every row.

    `component_id` is the smallest doc_id in the row's near-duplicate group, and is null only if all
    are null. `kept` is true for every row with that id, including duplicate rows.
    """
    return _group_near_duplicates(
        _with_row_key(AliasedTable(docs)), nearness
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "doc_id <=> first.doc_id AS kept",
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame, nearness: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep exactly one row per group, unchanged: the one with the smallest doc_id, nulls last."""
    aliased = AliasedTable(docs)
    rows = _with_row_key(aliased)
    duplicates = _group_near_duplicates(rows, nearness).filter("group_size > 1")
    flags = materialize(
        duplicates.selectExpr("row_key", "row_key = first AS stays"), "decided"
    )
    marked = BloomFilter(flags, ["row_key"]).mark(rows, "passes")
    is_candidate = F.col("passes") & F.col("text").rlike(WORD_PATTERN)
    candidates = aliased.last_of_each(marked.filter(is_candidate), ["row_key"])
    retained = candidates.join(
        flags.filter("NOT stays").distinct(), "row_key", "left_anti"
    )
    return aliased.restore(marked.filter(~is_candidate)).union(
        aliased.restore(retained)
    )


def _with_row_key(aliased: AliasedTable) -> DataFrame:
    """Add `text` and `row_key`, a sortable key that identifies distinct documents."""
    doc_id = aliased["doc_id"].cast("long")
    key = F.struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        F.xxhash64(aliased.text).alias("hash"),
    )
    return aliased.rows.select("*", aliased.text.alias("text"), key.alias("row_key"))


def _group_near_duplicates(rows: DataFrame, nearness: NearDedupConfig) -> DataFrame:
    """Return each row's n_shingles with its group's minimum row_key (`first`) and size."""
    limit_arrow_batch_bytes(rows.sparkSession)
    sketched = rows.select("row_key", _sketch(nearness, full=False).alias("sketch"))
    sketches = materialize(sketched.select("row_key", "sketch.*"), "sketches")
    non_empty = sketches.filter("n_shingles > 0")
    distinct_sets = non_empty.groupBy("set_key", "n_shingles").agg(
        F.min("row_key").alias("first"),
        F.count("*").alias("group_size"),
        F.first("values").alias("labels"),
    )
    # Materializing makes the node ids stable. Tag collisions only add candidates.
    id_exprs = "monotonically_increasing_id() AS node", "xxhash64(set_key) AS tag"
    nodes, stats = measure(
        distinct_sets.selectExpr("*", *id_exprs),
        "nodes",
        n="count(*)",
        most="coalesce(max(group_size), 0)",
    )
    regions = find_candidate_regions(nodes, stats["n"], nearness.forest)
    members = regions.join(nodes, "tag").select(
        "region", "node", "set_key", "n_shingles", "first"
    )
    components = _CandidateVerifier(rows, members, nearness).components()
    assignments = materialize(
        _with_components(nodes.drop("labels"), components), "placed"
    )

    groups = assignments.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("group_size").alias("group_size")
    )
    keys = assignments.select("set_key", "component")
    set_groups = lookup(
        keys, groups, ["component"], spread_by="set_key", heaviest=stats["n"]
    )
    grouped = lookup(
        non_empty, set_groups, ["set_key"], spread_by="row_key", heaviest=stats["most"]
    )
    row_columns = "row_key", "row_key.doc_id", "n_shingles"
    empty_docs = sketches.filter("n_shingles = 0").selectExpr(
        *row_columns, "row_key", "1L"
    )
    return grouped.select(*row_columns, "first", "group_size").union(empty_docs)


def _sketch(nearness: NearDedupConfig, full: bool) -> Column:
    """Sketch `text` as (set_key, n_shingles, values), with shingles if `full`, else LSH labels."""

    def sketch_chunk(texts: pa.Array) -> pa.Array:
        sets = compute_shingle_sets(texts, nearness.n_words)
        columns = {
            "set_key": pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in sets]
            ),
            "n_shingles": pa.array([len(shingles) for shingles in sets]),
            "values": pa.array(sets if full else list(nearness.forest.labels(sets))),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))

    @F.arrow_udf("set_key binary, n_shingles long, values array<long>")
    def sketch(texts: pa.Array) -> pa.Array:
        chunks = chunk_texts(texts, SMALL_CHUNK_BYTES)
        return pa.concat_arrays([sketch_chunk(texts[chunk]) for chunk in chunks])

    return sketch("text")


def _with_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(
        components.selectExpr("id AS node", "component"), "node", "left"
    )
    return joined.withColumn("component", F.coalesce("component", "node"))


class _CandidateVerifier:
    """Verifies candidate pairs among each region's `members` using their full shingle sets."""

    def __init__(self, rows: DataFrame, members: DataFrame, nearness: NearDedupConfig):
        self._percent = nearness.percent
        self._block_room = max(rows_per_task(rows.sparkSession) // BLOCKS_PER_TASK, 1)
        self._members, self._n_members = materialize_and_count(
            members.selectExpr("*", f"n_shingles + {ROOM_PER_SET} AS room"), "members"
        )
        member_keys = self._members.selectExpr("first AS row_key")
        prefiltered = BloomFilter(member_keys, ["row_key"]).filter(
            rows.select("row_key", "text")
        )
        texts = prefiltered.dropDuplicates(["row_key"]).join(
            member_keys.distinct(), "row_key"
        )
        sets = texts.select(_sketch(nearness, full=True).alias("sketch"))
        self._sets = materialize(sets.select("sketch.set_key", "sketch.values"), "sets")

    def components(self) -> DataFrame:
        """Return (id, component) for each node connected to a node with a smaller id."""
        sizes = self._members.groupBy("region").agg(
            F.sum("room").alias("total"), self._blocks("true").alias("blocks")
        )
        sizes, stats = measure(
            sizes,
            "regions",
            room="coalesce(sum(total), 0)",
            n_cut="count_if(blocks > 1)",
        )
        # Replicate one in eight members to the next block to connect components across blocks.
        block = "pmod(xxhash64(region, node), blocks)"
        tiles = f"array_distinct(array({block}, ({block} + int(pmod(hash(node), 8) = 0)) % blocks))"
        tiled = self._by_region(self._members, sizes).selectExpr(
            "*", "node AS component", "true AS probes", f"explode({tiles}) AS tile"
        )
        edges, n_edges = self._link(tiled, stats["room"])
        if stats["n_cut"]:
            components = materialize(connected_components(edges, n_edges), "components")
            split = self._by_region(
                self._members, sizes.filter("blocks > 1").select("region")
            )
            extra_edges, n_extra = self._link_outsiders(
                self._crowds(_with_components(split, components))
            )
            edges = edges.union(extra_edges)
            n_edges = n_edges + n_extra
        return connected_components(edges, n_edges)

    def _crowds(self, members: DataFrame) -> DataFrame:
        """Key multi-component regions by their largest component, merging those that share it."""
        members = materialize(members.drop("first"), "cut-regions")
        component_sizes = (
            members.groupBy("region", "component").count().groupBy("region")
        )
        largest = component_sizes.agg(
            F.expr("max_by(component, struct(count, component)) AS main"),
            F.count("*").alias("n"),
        )
        merged = self._by_region(
            members, materialize(largest.filter("n > 1"), "open-regions")
        )
        columns = "main AS region", "node", "set_key", "n_shingles", "room", "component"
        return materialize(merged.selectExpr(*columns).distinct(), "crowds")

    def _by_rare_shingles(self, regions: DataFrame) -> DataFrame:
        """Split merged `regions` into candidate groups by their first shared shingle.

        With a region's shingles sorted by ascending frequency, the overlap of two sets is at most
        `rest`, the number of shingles from that one on. This prefix filter (Xiao et al., 2008)
        has no false negatives, and boilerplate sorts too late to generate candidates.
        """
        keys = ["region", "shingle"]
        skew = {"spread_by": "node", "heaviest": self._n_members}
        is_mixed = F.expr("min(component) < max(component) AS is_mixed")
        shingles = regions.join(self._sets, "set_key").selectExpr(
            "region", "node", "component", "n_shingles", "explode(values) AS shingle"
        )
        counts = (
            shingles.groupBy(keys)
            .agg(F.count("*").alias("n"), is_mixed)
            .filter("n > 1")
        )
        counts = materialize(counts, "shared-shingles")
        suffix_len = "row_number() OVER (PARTITION BY region, node ORDER BY n DESC, shingle) AS rest"
        ranked = lookup(
            shingles, counts, keys, counted=counts, load="n", **skew
        ).selectExpr("*", suffix_len)
        prefixes = ranked.filter(
            f"is_mixed AND 100 * bigint(rest) >= {self._percent} * n_shingles"
        )
        prefixes = materialize(prefixes.drop("is_mixed"), "prefixes")

        min_sizes = prefixes.groupBy(keys).agg(F.min("n_shingles").alias("smallest"))
        can_match = f"{100 + self._percent}L * rest >= {self._percent} * (n_shingles + smallest)"
        candidates = materialize(
            lookup(prefixes, min_sizes, keys, **skew).filter(can_match), "prefixes"
        )
        # Near duplicates share many rare shingles, so deduplicate groups with identical members.
        groups = candidates.groupBy(keys).agg(
            F.expr("bit_xor(xxhash64(region, node)) AS part"), is_mixed
        )
        grouped = lookup(candidates, groups.filter("is_mixed"), keys, **skew)
        split = regions.join(
            grouped.select("region", "node", "part").distinct(), ["region", "node"]
        )
        return materialize(split.withColumn("region", F.col("part")), "crowds")

    def _grids(self, regions: DataFrame) -> tuple[DataFrame, dict[str, int]]:
        grids = regions.groupBy("region").agg(
            self._blocks("is_outsider").alias("n_rows"),
            self._blocks("true").alias("n_columns"),
            F.sum("room").alias("total"),
        )
        return measure(
            grids.filter("n_rows > 0"),
            "grids",
            room="coalesce(sum(2 * n_rows * total), 0)",
            most_rows="coalesce(max(n_rows), 0)",
        )

    def _link_outsiders(self, regions: DataFrame) -> tuple[DataFrame, int]:
        """Compare each block of a region's outsiders with each block of its candidate members."""
        regions = regions.selectExpr("*", "component != region AS is_outsider")
        grids, stats = self._grids(regions)
        if stats["most_rows"] > MAX_OUTSIDER_BLOCKS:
            regions = self._by_rare_shingles(regions)
            grids, stats = self._grids(regions)
        row_tiles = """transform(sequence(0, n_columns - 1), column ->
            struct(pmod(xxhash64(node), n_rows) * n_columns + column AS tile, true AS probes))"""
        column_tiles = """transform(sequence(0, n_rows - 1), row ->
            struct(row * n_columns + pmod(xxhash64(node), n_columns) AS tile, false AS probes))"""
        tiles = f"concat({column_tiles}, if(is_outsider, {row_tiles}, array()))"
        tiled = self._by_region(regions, grids).selectExpr("*", f"inline({tiles})")
        return self._link(tiled, stats["room"])

    def _blocks(self, predicate: str) -> Column:
        """Return the number of blocks needed for a region's members matching `predicate`."""
        n_blocks = f"ceil(sum(if({predicate}, room, 0)) / {self._block_room})"
        return F.expr(f"least({n_blocks}, count_if({predicate}))")

    def _by_region(self, members: DataFrame, regions: DataFrame) -> DataFrame:
        return lookup(
            members, regions, ["region"], spread_by="node", heaviest=self._n_members
        )

    def _link(self, tiled: DataFrame, total_cost: int) -> tuple[DataFrame, int]:
        tiles = tiled.join(self._sets, "set_key")
        edges = map_groups(
            tiles.select("region", "tile", "component", "probes", "values"),
            ["region", "tile"],
            partial(_link_tiles, percent=self._percent),
            "src long, dst long",
            estimate_partition_count(tiled.sparkSession, 0, 8 * total_cost),
        )
        return materialize_and_count(
            edges.selectExpr("0 AS layer", "src", "dst"), "links"
        )


def _link_tiles(
    tiles: pa.Table, tile: np.ndarray, percent: int
) -> Iterator[pa.RecordBatch]:
    sets, components, is_probe = (
        tiles[c].to_numpy() for c in ("values", "component", "probes")
    )
    edges = []
    for start, end in pairwise(np.searchsorted(tile, np.arange(tile[-1] + 2))):
        span = slice(start, end)
        probe_indices = np.flatnonzero(is_probe[span])
        edges += find_spanning_edges(
            list(sets[span]), components[span], probe_indices, percent
        )
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    yield pa.record_batch({"src": src, "dst": dst})
