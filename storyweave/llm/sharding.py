"""Contiguous, size-balanced sharding based on global prefix sums of document sizes.

The prefix sums avoid a global sort: documents are range-partitioned into sections, and each section
offsets its running total by the totals of the preceding sections. Uses only native Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyweave.llm.columns import AliasedTable
from storyweave.llm.sections import (
    RangePartitioner,
    document_sort_key,
    estimate_partition_count,
    exclusive_prefix_sums,
)
from storyweave.sources.scratch import materialize, measure
from storyweave.sources.tables import replacing

RECORD_OVERHEAD = 8
# Capped because the first row number of every shard is broadcast.
MAX_SHARDS = 1_000_000


def assign_shards(
    docs: DataFrame, n_shards: int, overhead: int = RECORD_OVERHEAD
) -> DataFrame:
    """Add `size`, `shard` (0 to `n_shards` - 1) and `slot` (consecutive from 0 in each shard).

    A document's size is its UTF-8 byte length (0 if null) plus `overhead`. Documents are ordered by
    doc_id, nulls first. The total byte range is split evenly, and each document is assigned to the
    shard containing its midpoint. Shard sizes therefore differ from the mean by at most the largest
    document size, and a shard can be empty only if a document exceeds the mean shard size.
    Ties on doc_id are broken by text hash. Duplicate texts and rows each get their own slot. Empty
    input returns no rows. The three output columns overwrite columns of the same name.

    The text is shuffled once if it is used downstream, and otherwise not at all.
    """
    if not 1 <= n_shards <= MAX_SHARDS or overhead < 1:
        raise ValueError(
            f"n_shards must be from 1 to {MAX_SHARDS}, and overhead at least 1"
        )
    source = AliasedTable(docs)
    size = F.octet_length(source.text).cast("long") + overhead
    keyed_docs = source.rows.select(
        "*", document_sort_key(source["doc_id"], source.text), size.alias("size")
    )
    sizes, stats = measure(
        keyed_docs.select("key", "size"),
        "sizes",
        n_rows="count(*)",
        n_bytes="coalesce(sum(size), 1)",
    )
    partitioner = RangePartitioner(
        sizes, stats["n_rows"], estimate_partition_count(docs.sparkSession, **stats)
    )
    by_section = partitioner.number(sizes).groupBy("section")
    totals = by_section.agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))
    offsets = materialize(exclusive_prefix_sums(totals, "section"), "offsets")

    def add_shard_and_position(df: DataFrame) -> DataFrame:
        window = "OVER (PARTITION BY section ORDER BY key ROWS UNBOUNDED PRECEDING)"
        twice_midpoint = (
            f"CAST(2 * (bytes_before + sum(size) {window}) - size AS decimal(20))"
        )
        partitioned = partitioner.partition(partitioner.number(df)).join(
            F.broadcast(offsets), "section"
        )
        return partitioned.selectExpr(
            "*",
            f"int({twice_midpoint} * {n_shards} DIV {2 * stats['n_bytes']}) AS shard",
            f"rows_before + count(*) {window} AS position",
        )

    shard_starts = (
        add_shard_and_position(sizes)
        .groupBy("shard")
        .agg(F.min("position").alias("first"))
    )
    sharded = add_shard_and_position(keyed_docs).join(
        F.broadcast(materialize(shard_starts, "firsts")), "shard"
    )
    return source.restore(
        sharded.selectExpr("*", "position - first AS slot"), "size", "shard", "slot"
    )


def write_shards(docs: DataFrame, path: str, n_shards: int) -> None:
    """Write the documents as Parquet, partitioned into one `shard=<n>` directory per shard."""
    sorted_docs = assign_shards(docs, n_shards).sortWithinPartitions("shard", "slot")
    with replacing(docs.sparkSession, path) as staging_path:
        sorted_docs.write.partitionBy("shard").parquet(staging_path)
