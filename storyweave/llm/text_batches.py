"""Size limits for Arrow batches of full documents."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from storyweave.operators.batches import chunk_by_cost

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
# A task processes about this much text at a time, or a single document if that is larger.
CHUNK_BYTES = 2 << 20
# For operations that allocate dozens of bytes per byte of text, as workers do not release them.
SMALL_CHUNK_BYTES = 1 << 20


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Set the session's Arrow batch byte limit, unless it is already configured.

    Spark's default suits narrow rows. With documents, each task holds several off-heap copies of
    a batch that is tens of megabytes in size.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, BATCH_BYTES)


def chunk_texts(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a batch into consecutive slices of bounded size."""
    return chunk_by_cost(pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes)
