"""Input table schemas and helpers for reading inputs and publishing results."""

from __future__ import annotations

import posixpath
import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from storyweave.sources.files import FileSystem

SCHEMAS = {
    "posts": (
        "post_id bigint, user_id bigint, created_at timestamp, received_at timestamp, text string,"
        " lang string, is_repost boolean, is_reposted boolean, reposted_id bigint,"
        " reposted struct<text: string>"
    ),
    "post_feed": "feed_offset bigint, received_at timestamp, payload string",
    "corpus_lines": "doc_id bigint, stored_at timestamp, text string",
    "fresh_lines": "doc_id bigint, stored_at timestamp, text string",
    "documents": "doc_id bigint, text string, lang string",
    "line_labels": "doc_id bigint, category string, fold string",
    "line_pairs": "pair_id bigint, src bigint, dst bigint, same_topic boolean, fold string",
    "graph_links": "src bigint, dst bigint",
    "dense_vectors": "vec_id bigint, vector array<double>",
    "vector_pairs": "src bigint, dst bigint",
    "track_keywords": "list_name string, keyword string",
    "search_texts": "search_id bigint, text string",
}

# A scan is repartitioned across cores only between these sizes: a smaller one is not worth a
# shuffle, and a larger one has enough row groups to be split by Spark itself.
MIN_BYTES_PER_CORE = 128 << 10
MAX_BYTES_PER_CORE = 64 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<data_dir>/<name>.parquet`."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from any plan."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0")


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a scan of a few medium-sized files that would otherwise leave most cores idle."""
    spark = scan.sparkSession
    files = scan.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if len(files) >= cores:
        return scan
    n_bytes = sum(FileSystem(spark, file).size(file) for file in files)
    n_tasks = min(cores, n_bytes // MIN_BYTES_PER_CORE)
    return (
        scan.repartition(n_tasks)
        if n_tasks > 1 and n_bytes < cores * MAX_BYTES_PER_CORE
        else scan
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet to the new directory `path`, and return the stored table."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _archive_existing(fs: FileSystem, path: str) -> None:
    parent, name = posixpath.split(path)
    if fs.exists(path):
        fs.move(path, posixpath.join(parent, "_replaced", str(time.time_ns()), name))


def _ready_path(path: str) -> str:
    parent, name = posixpath.split(path)
    return posixpath.join(parent, "_ready", name)


def complete_swap(spark: SparkSession, path: str) -> None:
    """Finish any committed swap pending for `path`, such as one left by an interrupted run."""
    fs = FileSystem(spark, path)
    if fs.exists(_ready_path(path)):
        _archive_existing(fs, path)
        fs.move(_ready_path(path), path)


def _swap_in(spark: SparkSession, staging_path: str, path: str) -> None:
    fs = FileSystem(spark, path)
    if not fs.exists(staging_path):
        _archive_existing(fs, path)
        return
    fs.move(staging_path, _ready_path(path))
    complete_swap(spark, path)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path whose contents replace `path` if the block succeeds.

    On failure, the previous output is unchanged. On success, the new output is committed by a
    single rename; if the process crashes during the two renames that follow, the next run completes
    them first. Nothing is deleted: the previous output is archived in the hidden sibling directory
    `_replaced`, where the owner's retention policy applies.
    """
    path = path.rstrip("/")
    complete_swap(spark, path)
    staging_path = posixpath.join(posixpath.dirname(path), "_staging", uuid.uuid4().hex)
    yield staging_path
    _swap_in(spark, staging_path, path)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet table at `path` with `df`, and return the stored table."""
    spark = df.sparkSession
    with replacing(spark, path) as staging_path:
        df.write.parquet(staging_path)
    return spark.read.schema(df.schema).parquet(path)


def publish_together(tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Replace `folder` with all named `tables` in one commit, and return the stored tables."""
    spark = next(iter(tables.values())).sparkSession
    with replacing(spark, folder) as staging_path:
        for name, df in tables.items():
            df.write.parquet(f"{staging_path}/{name}")
    return {
        name: spark.read.schema(df.schema).parquet(f"{folder}/{name}")
        for name, df in tables.items()
    }


def publish_partitions(
    df: DataFrame, path: str, column: str, extra_values: Iterable[str] = ()
) -> DataFrame:
    """Overwrite the partitions present in `df`, and return the whole table.

    The partitions for `extra_values` are overwritten even if `df` has no rows for them.
    """
    spark = df.sparkSession
    fs = FileSystem(df.sparkSession, path)
    for partition in fs.names(f"{path}/_ready"):
        complete_swap(spark, f"{path}/{partition}")
    staging_path = f"{path}/_staging/{uuid.uuid4().hex}"
    df.hint("rebalance", column).write.partitionBy(column).parquet(staging_path)
    for partition in {
        *fs.names(staging_path),
        *(f"{column}={value}" for value in extra_values),
    }:
        _swap_in(spark, f"{staging_path}/{partition}", f"{path}/{partition}")
    return spark.read.schema(df.schema).parquet(path)
