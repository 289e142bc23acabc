"""Intermediate tables in the shared folder named by `spark.checkpoint.dir`.

A frame that is used twice, or that feeds the next pass of a loop, is written as Parquet and read
back. That cuts its lineage, survives the loss of any executor, and gives the planner the table's
true size, so that Spark broadcasts it only while it is small and splits skewed joins otherwise.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from storyweave.sources.files import OwnedFolders
from storyweave.sources.tables import write_table

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="storyweave-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    root = (
        _scope.get()
        or f"{_get_checkpoint_dir(spark)}/storyweave-{spark.sparkContext.applicationId}"
    )
    return f"{root}/{label}-{uuid.uuid4().hex[:16]}"


def output_folder(spark: SparkSession, output: str | None) -> str:
    """Return `output`, or a new scratch path for callers that only need the returned rows."""
    return output or scratch_path(spark, "output")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables written inside the block."""
    path = scratch_path(spark, "scope")
    fs = OwnedFolders(spark, path)
    token = _scope.set(fs.claim(path))
    try:
        yield
    finally:
        _scope.reset(token)
        fs.release()


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Compute `frame` once and return it as a scan of the written table."""
    return write_table(frame, scratch_path(frame.sparkSession, label))


def measure(
    frame: DataFrame, label: str, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `frame` and evaluate named SQL aggregates over it in the same pass."""
    observation = Observation()
    metrics = [F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
    table = materialize(frame.observe(observation, *metrics), label)
    return table, observation.get


def materialize_and_count(frame: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize `frame` and count its rows in the same pass."""
    table, metrics = measure(frame, label, n_rows="count(*)")
    return table, metrics["n_rows"]
