"""Spark session defaults and task sizing configuration."""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

ROWS_PER_TASK = "spark.storyweave.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 4_000_000

# Below this fraction of a full task, scheduling overhead outweighs the extra parallelism.
MIN_TASK_FRACTION = 0.015

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "storyweave",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName(app_name).config(
        map=SESSION_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of narrow rows per task; larger keys and graphs are split."""
    return int(spark.conf.get(ROWS_PER_TASK, str(DEFAULT_ROWS_PER_TASK)))


def task_count(spark: SparkSession, n_rows: float) -> int:
    """Return a task count for `n_rows` rows that caps task size, using all cores if worthwhile."""
    full_tasks = n_rows / rows_per_task(spark)
    parallelism = min(
        spark.sparkContext.defaultParallelism, full_tasks / MIN_TASK_FRACTION
    )
    return max(2, math.ceil(full_tasks), math.ceil(parallelism))
