"""File-based stream source and fault injection helpers for streaming tests."""

from __future__ import annotations

import os
import time
from collections.abc import Callable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from storyweave.sources.streams import read_stream
from storyweave.streaming.job import StreamJob
from tests.support import arrow_table


class MicroBatchFileSource:
    """A source directory where each `land` call writes one Parquet file per micro-batch."""

    def __init__(self, spark: SparkSession, folder: Path, table: str):
        self._spark = spark
        self._table = table
        self._clock = time.time() - 1000
        self.folder = folder / "source"
        self.folder.mkdir()

    def land(self, *batches: Sequence[tuple | dict]) -> DataFrame:
        for batch in batches:
            self._clock += 1
            path = self.folder / f"{self._clock}.parquet"
            pq.write_table(arrow_table(self._table, batch), path)
            os.utime(path, (self._clock, self._clock))
        return read_stream(
            self._spark, str(self.folder), self._table, files_per_batch=1
        )


def run_and_fail_after(method_name: str, job: StreamJob, stream_df: DataFrame) -> None:
    """Run `job` and inject a failure right after the first call to `method_name` returns."""
    original = getattr(job, method_name)

    def call_then_fail(*args) -> None:
        original(*args)
        raise OSError("the process was lost")

    setattr(job, method_name, call_then_fail)
    with pytest.raises(StreamingQueryException, match="the process was lost"):
        job.run(stream_df)


def run_with_replay(
    make_job: Callable[[], StreamJob], stream_df: DataFrame
) -> DataFrame:
    """Fail between the job's first commit and Spark's, then restart and return the result."""
    run_and_fail_after("process", make_job(), stream_df)
    return make_job().run(stream_df)
