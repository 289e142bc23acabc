"""Streaming file sources with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storyweave.sources.tables import SCHEMAS

FILES_PER_BATCH = 1000


def read_stream(
    spark: SparkSession,
    path: str,
    table: str,
    file_format: str = "parquet",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the files at `path`, oldest first, with the schema of the input table `table`.

    A backlog is processed in micro-batches of at most `files_per_batch` files.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.format(file_format).load(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream the table `<data_dir>/<name>.parquet` in place."""
    # The braces make the path a glob, which the file source accepts for a single file too.
    return read_stream(spark, f"{data_dir}/{{{name}.parquet}}", name)
