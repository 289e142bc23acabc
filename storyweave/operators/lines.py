"""Assign deterministic ids to lines of text.

A line's id is its rank when the texts are sorted by byte order. Unlike a hash, a rank cannot
collide, and unlike a file offset, it does not depend on how lines are split across files.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyweave.session import rows_per_task, task_count
from storyweave.sources.scratch import materialize


def count_copies(lines: DataFrame) -> DataFrame:
    """Return (text, copies) with the number of exact occurrences of each text."""
    return lines.groupBy("text").agg(F.expr("count(*) AS copies"))


def deduplicate_lines(lines: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialized distinct texts (text, copies, doc_id) and the total line count.

    `doc_id` is the id of the first copy. Each sorted range partition gets a running count as it is
    written, and the partition totals then provide the global offsets.
    """
    sorted_texts = count_copies(lines).orderBy("text")
    numbered = sorted_texts.mapInArrow(
        _add_running_count, "text string, copies long, so_far long"
    )
    materialized = materialize(
        numbered.selectExpr("*", "spark_partition_id() AS section"), "texts"
    )
    totals = (
        materialized.groupBy("section")
        .agg(F.sum("copies"))
        .toArrow()
        .sort_by("section")
    )
    partition_ids, line_counts = (column.to_numpy() for column in totals.columns)
    offsets = np.zeros(partition_ids.max(initial=0) + 1, np.int64)
    offsets[partition_ids] = np.cumsum(line_counts) - line_counts
    offset_sql = f"from_json('{offsets.tolist()}', 'array<bigint>')[section]"
    texts = materialized.selectExpr(
        "text", "copies", f"{offset_sql} + so_far - copies + 1 AS doc_id"
    )
    return texts, int(line_counts.sum())


def _add_running_count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    running_counts = [0]
    for batch in batches:
        running_counts = running_counts[-1] + np.cumsum(batch["copies"].to_numpy())
        yield batch.append_column("so_far", running_counts)


def explode_copies(texts: DataFrame, n_lines: int) -> DataFrame:
    """Explode each text into `copies` rows, each with a unique `doc_id` and a 1-based `copy_no`."""
    spark = texts.sparkSession
    chunk_size = max(1, rows_per_task(spark) // 16)
    chunks = texts.selectExpr(
        "*", f"explode(sequence(1L, copies, {chunk_size})) AS _first"
    )
    if n_lines > chunk_size:
        # Spread the chunks of heavily duplicated texts across tasks to avoid skew.
        chunks = chunks.repartition(task_count(spark, n_lines), "doc_id", "_first")
    copy_no_sql = f"explode(sequence(_first, least(_first + {chunk_size - 1}, copies))) AS copy_no"
    return chunks.selectExpr(*texts.columns, copy_no_sql).withColumn(
        "doc_id", F.expr("doc_id + copy_no - 1")
    )
