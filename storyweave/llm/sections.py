"""Range-partition a table into ordered sections, so a global sort shuffles its rows only once."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from storyweave.session import rows_per_task

BYTES_PER_TASK = 256 << 20
MAX_SECTIONS = 1 << 17
SAMPLES_PER_SECTION = 16


def estimate_partition_count(spark: SparkSession, n_rows: float, n_bytes: float) -> int:
    """Return the session's shuffle partition count, increased if partitions would be too large."""
    min_partitions = max(n_rows / rows_per_task(spark), n_bytes / BYTES_PER_TASK)
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(min_partitions)
    )


def document_sort_key(doc_id: Column, text: Column) -> Column:
    """Build a key that sorts documents by id, nulls first, breaking ties by text hash."""
    return F.struct(doc_id.alias("doc_id"), F.xxhash64(text).alias("text_hash")).alias(
        "key"
    )


class RangePartitioner:
    """Splits `keys`, which has `n_rows` rows, into about `n_ranges` equal-sized ranges of `key`.

    Unlike `repartitionByRange`, boundaries are computed once from a narrow table, so every table
    and every retry gets the same sections. At most `MAX_SECTIONS` keys are collected to the driver.
    """

    def __init__(self, keys: DataFrame, n_rows: int, n_ranges: int):
        n_ranges = min(n_ranges, MAX_SECTIONS)
        sample = keys.filter(
            f"pmod(xxhash64(key), {n_rows or 1}) < {n_ranges * SAMPLES_PER_SECTION}"
        )
        bounds_expr = f"filter(drawn, (key, i) -> (i + 1) % ceil(size(drawn) / {n_ranges}) = 0) AS cuts"
        bounds = sample.agg(F.expr("sort_array(collect_set(key)) AS drawn")).selectExpr(
            bounds_expr
        )
        bounds_json, n_bounds = bounds.select(F.to_json("cuts"), F.size("cuts")).first()
        self._cuts = F.from_json(
            F.lit(bounds_json), ArrayType(keys.schema["key"].dataType)
        )
        self.count = n_bounds + 1

    def number(self, rows: DataFrame) -> DataFrame:
        """Add `section`, the number of boundaries below each row's `key`, using binary search."""
        strides = [1 << bit for bit in reversed(range(self.count.bit_length()))]

        def advance(index: Column, stride: Column) -> Column:
            is_below_key = F.get(self._cuts, index + stride - 1) < F.col("key")
            return F.when(is_below_key, index + stride).otherwise(index)

        return rows.withColumn(
            "section", F.aggregate(F.lit(strides), F.lit(0), advance)
        )

    def is_cut(self) -> Column:
        """Return whether a row's `key` equals the upper boundary of its assigned `section`."""
        return F.get(self._cuts, "section").eqNullSafe(F.col("key"))

    def partition(self, rows: DataFrame) -> DataFrame:
        """Repartition `rows` into one partition per `section`."""
        return rows.repartitionById(self.count, "section")


def exclusive_prefix_sums(totals: DataFrame, order_col: str) -> DataFrame:
    """Given one row per `order_col` value, sum each total over prior rows as `<name>_before`."""
    prefix_sums = (
        f"sum({name}) OVER (ORDER BY {order_col}) - {name} AS {name}_before"
        for name in totals.columns
        if name != order_col
    )
    return totals.selectExpr(order_col, *prefix_sums)
