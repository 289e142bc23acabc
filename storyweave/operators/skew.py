"""Joins, rankings and running totals that stay parallel under data skew."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyweave.session import rows_per_task, task_count
from storyweave.sources.scratch import materialize, materialize_and_count, measure

# Maximum number of hot keys to broadcast.
MAX_HOT_KEYS = 100_000


class SaltedJoin:
    """Join a large, possibly skewed DataFrame `rows` to tables with few rows per join key (`on`).

    Keys with too many rows for one task are salted by the `spread_by` column, which must vary
    within each key. Hot keys are detected by summing `load` over `counted`, which defaults to
    `rows` but may be any cheaper DataFrame with the same keys. `heaviest` is an upper bound on the
    rows per key; if that many fit in one task, detection is skipped and a plain join is used.
    """

    def __init__(
        self,
        rows: DataFrame,
        on: Sequence[str],
        *,
        spread_by: str,
        heaviest: int,
        counted: DataFrame | None = None,
        load: str = "1",
    ):
        self._rows = rows
        self._on = list(on)
        self._spread_by = spread_by
        self._hot = None
        max_task_rows = rows_per_task(rows.sparkSession)
        if heaviest > max_task_rows:
            grouped = (rows if counted is None else counted).groupBy(*on)
            salt_counts = grouped.agg(
                F.expr(f"ceil(sum({load}) / {max_task_rows}) AS _salts")
            )
            hot_keys, metrics = measure(
                salt_counts.filter("_salts > 1"), "hot-keys", total="sum(_salts)"
            )
            if metrics["total"]:
                # Cap the broadcast size. Any key left unsalted has a tiny fraction of the rows.
                self._hot = hot_keys.filter(
                    f"_salts * {MAX_HOT_KEYS} >= {metrics['total']}"
                )

    def join(self, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
        if self._hot is None:
            return self._rows.join(lookup_df, self._on, how)
        salted = self._salted(
            self._rows, f"pmod(xxhash64({self._spread_by}), coalesce(_salts, 1))"
        )
        replicated = self._salted(
            lookup_df, "explode(sequence(0L, coalesce(_salts, 1) - 1))"
        )
        return salted.join(replicated, [*self._on, "_salt"], how).drop("_salt")

    def _salted(self, df: DataFrame, salt_expr: str) -> DataFrame:
        # Use null-safe equality: null keys never match in the main join, but still need salting.
        hot_keys = self._hot.toDF(*(f"_hot_{key}" for key in self._on), "_salts")
        join_condition = F.expr(
            " AND ".join(f"{key} <=> _hot_{key}" for key in self._on)
        )
        joined = df.join(F.broadcast(hot_keys), join_condition, "left")
        return joined.withColumn("_salt", F.expr(salt_expr)).drop(*hot_keys.columns)


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    **skew_options,
) -> DataFrame:
    """Join `rows` to `lookup_df`, salting hot keys. See `SaltedJoin` for the `skew_options`."""
    return SaltedJoin(rows, on, **skew_options).join(lookup_df, how)


def tile_hot_keys(
    rows: DataFrame, on: Sequence[str], heaviest: int, n_lanes: int = 0
) -> DataFrame:
    """Add a `tile` column that splits keys with too many pairwise comparisons.

    `rows` must have an `id` and the flags `is_left` and `is_right`. Within each key, left rows are
    compared with right rows. For a hot key, they are hashed to the rows and columns of a grid and
    replicated along the other axis, so that each left-right pair occurs in exactly one tile of
    bounded size. `heaviest` is an upper bound on the rows per key.

    If `n_lanes` is set, also add `lane`, the tile's shuffle partition. When one side of a key is
    much larger, it is partitioned by id and the smaller side is replicated to every partition. Rows
    with the same id under such keys are then adjacent when shuffled by `lane`, so shuffle
    compression stores their common data only once.
    """
    on, tile_size = list(on), 4 * math.isqrt(rows_per_task(rows.sparkSession))

    def build_lane_exprs(preferred_lane: str, tile_expr: str) -> list[str]:
        hash_expr = f"xxhash64({', '.join(on)}, {tile_expr})"
        return (
            [f"int(pmod(coalesce({preferred_lane}, {hash_expr}), {n_lanes})) AS lane"]
            if n_lanes
            else []
        )

    def build_axis_size_expr(side_flag: str, other_flag: str) -> str:
        threshold = (
            f"greatest({tile_size // 8}, {2 * n_lanes} * count_if({other_flag}), 1)"
        )
        multiple = f"if(count_if({side_flag}) > {threshold}, {n_lanes or 1}, 1)"
        return f"greatest(ceil(count_if({side_flag}) / {tile_size} / {multiple}), 1) * {multiple}"

    single_tile = rows.selectExpr("*", "0L AS tile", *build_lane_exprs("NULL", "0L"))
    if heaviest <= 4 * tile_size:
        return single_tile
    grid_sizes = rows.groupBy(*on).agg(
        F.expr(f"{build_axis_size_expr('is_left', 'is_right')} AS _rows"),
        F.expr(f"{build_axis_size_expr('is_right', 'is_left')} AS _columns"),
    )
    hot_keys, n_hot_keys = materialize_and_count(
        grid_sizes.filter("_rows * _columns > 1"), "hot-keys"
    )
    if not n_hot_keys:
        return single_tile
    if n_hot_keys <= MAX_HOT_KEYS:
        with_grid = rows.join(F.broadcast(hot_keys), on, "left")
    else:
        with_grid = lookup(
            rows, hot_keys, on, "left", spread_by="id", heaviest=heaviest
        )
    # Steps >= 0 replicate a record across its grid row; steps < 0 cover the rest of its column.
    replicated = with_grid.fillna(1, ["_rows", "_columns"]).selectExpr(
        "*",
        "pmod(xxhash64(id), _rows) AS _row",
        "pmod(xxhash64(id), _columns) AS _column",
        "explode(sequence(if(is_right, 1 - _rows, 0), if(is_left, _columns - 1, 0))) AS _step",
    )
    grid_row = "pmod(_row + least(_step, 0), _rows)"
    grid_col = "pmod(_column + greatest(_step, 0), _columns)"
    tile_expr = f"{grid_row} * _columns + {grid_col}"
    aligned_lane = f"if(_columns % {n_lanes} = 0, {grid_col}, if(_rows % {n_lanes} = 0, {grid_row}, NULL))"
    return replicated.selectExpr(
        *(column for column in rows.columns if column not in ("is_left", "is_right")),
        "is_left AND _step >= 0 AS is_left",
        "is_right AND _step <= 0 AS is_right",
        f"{tile_expr} AS tile",
        *build_lane_exprs(aligned_lane, tile_expr),
    )


def top_per_group(
    rows: DataFrame, group: str, order: str, k: int, rank: str = "rank"
) -> DataFrame:
    """Return the top `k` rows per `group` by `order` (both SQL lists), numbered from 1 in `rank`.

    Spark applies the limit in every task before the shuffle, so a skewed group shuffles few rows.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {group} ORDER BY {order}) AS {rank}"
    return rows.selectExpr("*", rank_expr).filter(f"{rank} <= {k}")


def running_totals(
    rows: DataFrame,
    order: Sequence[str],
    totals: dict[str, str],
    group: Sequence[str] = (),
    section: str | None = None,
    n_rows: int = 0,
) -> DataFrame:
    """For each `name: value` in `totals`, add the inclusive cumulative sum of `value` as `name`.

    `order` must be unique within a `group`. To avoid processing a whole group in one task, rows are
    split into ordered sections that are summed independently, and only one subtotal per section is
    accumulated. `section` is an optional expression that must be non-decreasing in `order`. Without
    it, the rows are range-partitioned, with the partition count derived from the upper bound
    `n_rows` if given.
    """
    if section is None:
        partition_args = [task_count(rows.sparkSession, n_rows)] if n_rows else []
        partitioned = rows.repartitionByRange(*partition_args, *group, *order)
        rows = materialize(
            partitioned.selectExpr("*", "spark_partition_id() AS _section"), "sections"
        )
    else:
        rows = rows.selectExpr("*", f"{section} AS _section")
    keys = [*group, "_section"]
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)} ROWS UNBOUNDED PRECEDING"
    subtotals = rows.groupBy(*keys).agg(
        *(F.expr(f"sum({value}) AS _{name}") for name, value in totals.items())
    )
    return rows.join(_compute_section_offsets(subtotals, group), keys).selectExpr(
        *(column for column in rows.columns if column != "_section"),
        *(
            f"_{name} + sum({value}) OVER ({window_spec}) AS {name}"
            for name, value in totals.items()
        ),
    )


def _compute_section_offsets(subtotals: DataFrame, group: Sequence[str]) -> DataFrame:
    """Replace each section's subtotals with the sums over the preceding sections of its group."""
    keys = subtotals.columns[: len(group) + 1]
    value_cols = subtotals.columns[len(group) + 1 :]
    if group:
        over_clause = f"OVER (PARTITION BY {', '.join(group)} ORDER BY _section)"
        return subtotals.selectExpr(
            *keys, *(f"sum({c}) {over_clause} - {c} AS {c}" for c in value_cols)
        )
    # Without groups there is only one row per section, which is small enough to sum on the driver.
    sections = subtotals.toArrow().sort_by("_section")
    prefix_sums = {
        name: pc.subtract(pc.cumulative_sum(sections[name]), sections[name])
        for name in value_cols
    }
    offsets = pa.table({"_section": sections["_section"]} | prefix_sums)
    return subtotals.sparkSession.createDataFrame(offsets)
