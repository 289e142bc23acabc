"""Base class and writer configuration for the streaming jobs."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from storyweave.sources.journal import Journal, Step, Table
from storyweave.sources.scratch import scratch_scope
from storyweave.sources.tables import publish


def configure_writer(
    writer: DataStreamWriter, folder: str, every: str | None
) -> DataStreamWriter:
    """Checkpoint in `folder` and trigger at the `every` interval, or `availableNow` if unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(
        **trigger
    )


class StreamJob(ABC):
    """A streaming job that commits each micro-batch as a step of a `Journal` in `folder`.

    Spark replays the last micro-batch after a failure; the journal detects this by batch id, so
    every row is applied exactly once. Run the job again on the same folder to resume.
    """

    tables: ClassVar[dict[str, Table]]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.journal = Journal(spark, folder, self.tables)

    def pin(self, **settings: float | str) -> None:
        """Persist the `settings` the state depends on; raise if it was built with other values."""
        path = f"{self.folder}/settings"
        requested = {"job": type(self).__name__} | settings
        stored = {}
        if self.journal.files.exists(path):
            stored = json.loads(
                self.spark.read.schema("json string").parquet(path).first().json
            )
        if stored == requested:
            return
        if stored and self.journal.n_steps:
            mismatches = (
                f"{name}={value!r}"
                for name, value in stored.items()
                if value != requested.get(name)
            )
            raise ValueError(
                f"the state in {self.folder} was built with {', '.join(mismatches)}"
            )
        settings_df = self.spark.range(1, numPartitions=1).select(
            F.lit(json.dumps(requested)).alias("json")
        )
        publish(settings_df, path)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, before `foreachBatch`."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, step: Step) -> None:
        """Write the changes from a prepared micro-batch to the state tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result for all rows processed so far, from the state tables."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a prepared micro-batch, unless it is already committed."""
        if batch_id > self.journal.n_steps:
            raise RuntimeError(
                f"{self.folder} lacks the steps before micro-batch {batch_id}"
            )
        if batch_id < self.journal.n_steps:
            # Stateful operators commit their state only when their output is consumed.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(self.spark), self.journal.step() as step:
            self.apply(batch, step)

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        writer = self.prepare(stream).writeStream.foreachBatch(self.process)
        return configure_writer(writer, self.folder, every).start()

    def run(self, stream: DataFrame, every: str | None = None) -> DataFrame:
        """Process `stream` until it ends or is stopped, and return the result."""
        self.start(stream, every).awaitTermination()
        return self.result()
