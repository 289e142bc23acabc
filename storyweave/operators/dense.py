"""Dense vector operators: norms, pairwise cosine similarity and similarity joins."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyweave.functions import vectors as arithmetic
from storyweave.operators.batches import CHUNK_CELLS, map_groups, chunk_by_cost
from storyweave.operators.blocks import map_tiles
from storyweave.operators.copies import DuplicateGroups
from storyweave.operators.graph import ENDPOINT_COLUMNS, Graph, with_ends
from storyweave.operators.scoring import check_threshold
from storyweave.operators.skew import tile_hot_keys
from storyweave.session import rows_per_task, task_count
from storyweave.sources.scratch import materialize, materialize_and_count

# Targets for the approximate join: the LSH bucket size, and the maximum false negative rate for
# pairs right at the threshold.
BUCKET_SIZE = 400
MISS_RATE = 0.005

# Pivots are sent to every task, so cap them at this many values per `rowsPerTask` row (256 MB).
PIVOT_VALUES_PER_ROW = 8

# Block size for the exact join, in values per `rowsPerTask` row (64 MB).
BLOCK_VALUES_PER_ROW = 2
# Approximate fraction of cells that a vector probes when the number of pivots is very large.
VISITED_SHARE = 1 / 8

EDGE_SCHEMA = "src long, dst long, src_copies long, dst_copies long, score double"

# Tolerance added to angles, since arccos magnifies rounding errors near 1.
ANGLE_MARGIN = 1e-6

# Maps unit vectors of one dimension to their cell assignments: the row index, the cell, whether it
# is the vector's home cell, and the angle to its nearest pivot.
CellAssigner = Callable[
    [np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
]


def vector_norms(vectors: DataFrame) -> DataFrame:
    """Add `n_values`, `valid` and `norm`. The norm is null for null or non-finite vectors."""
    validated = vectors.selectExpr(
        "*",
        "array_size(vector) AS n_values",
        f"{arithmetic.is_finite('vector')} AS valid",
    )
    return validated.selectExpr(
        "*", f"if(valid, {arithmetic.norm('vector')}, NULL) AS norm"
    )


def pair_cosines(
    vectors: DataFrame, pairs: DataFrame, strict: bool = False
) -> DataFrame:
    """Return (src, dst, copies, status, dot, cosine) for the distinct `pairs` of `vectors`.

    `status` is "missing", "invalid", "length_mismatch", "zero" or "ok". Vectors are never padded or
    truncated; with `strict`, a dimension mismatch fails the job.
    """
    distinct_pairs, n_pairs = materialize_and_count(
        pairs.dropna(subset=["src", "dst"])
        .groupBy("src", "dst")
        .agg(F.expr("count(*) AS copies")),
        "pairs",
    )
    norms = materialize(
        vector_norms(
            vectors.selectExpr("vec_id AS id", "CAST(vector AS array<double>)")
        ),
        "norms",
    )
    error_sql = (
        "raise_error(concat('vectors ', src, ' and ', dst, ' differ in length'))"
    )
    status = f"""CASE
        WHEN src_valid IS NULL OR dst_valid IS NULL THEN 'missing'
        WHEN NOT src_valid OR NOT dst_valid THEN 'invalid'
        WHEN src_n_values != dst_n_values THEN {error_sql if strict else "'length_mismatch'"}
        WHEN src_norm = 0 OR dst_norm = 0 THEN 'zero'
        ELSE 'ok' END"""
    units = (
        f"transform({end}_vector, value -> value / {end}_norm)"
        for end in ("src", "dst")
    )
    dot = arithmetic.dot("src_vector", "dst_vector")
    return (
        with_ends(distinct_pairs, n_pairs, norms, "left")
        .selectExpr("*", f"{status} AS status")
        .selectExpr(
            "src",
            "dst",
            "copies",
            "status",
            f"if(status IN ('ok', 'zero'), {dot}, NULL) AS dot",
            f"if(status = 'ok', {arithmetic.dot(*units)}, NULL) AS cosine",
        )
    )


def deduplicate_vectors(vectors: DataFrame) -> DuplicateGroups:
    """Group identical `vectors`. Zero and invalid vectors form one group with empty content."""
    is_valid = (
        f"{arithmetic.is_finite('vector')} AND exists(vector, value -> value != 0)"
    )
    content = f"CAST(if({is_valid}, vector, array()) AS array<double>)"
    return DuplicateGroups.fold(
        vectors.selectExpr("vec_id AS doc_id", "vector"), content
    )


def pivot_count(n_vectors: int, task_rows: int) -> int:
    """Return the number of pivots needed for a cell to fit a task, capped at the mean cell size.

    For 100 TB of 32-dimensional vectors, the pivots take 160 MB.
    """
    return min(n_vectors // (2 * math.isqrt(task_rows)), math.isqrt(n_vectors))


def cosine_graph(copies: DuplicateGroups, eps: float) -> Graph:
    """Build the graph of all same-dimension vector pairs whose cosine is strictly above `eps`.

    A vector's home cell is that of its nearest pivot, and its radius is the angle to that pivot.
    Each pair is found in the home cell of the vector with the smaller radius, so by the triangle
    inequality a vector only needs to probe pivots within its own radius plus the threshold angle.
    Tighter clusters and more pivots reduce the radii, and hence the fraction of pairs compared.

    A vector still probes many cells, so vectors are hash-partitioned into large blocks and each
    task probes locally within a pair of blocks. Vectors are shuffled to individual cells only when
    there would be more blocks than probes per vector.
    """
    check_threshold(eps)
    sample = _sample_pivots(copies)
    pivots = {units.shape[1]: units for _, units in _group_by_dimension(sample)}
    vectors = _get_nonzero_vectors(copies)
    spark = copies.groups.sparkSession
    n_values = vectors.selectExpr("coalesce(sum(size(content)), 0)").first()[0]
    min_blocks = math.ceil(n_values / BLOCK_VALUES_PER_ROW / rows_per_task(spark))
    if min_blocks <= math.ceil(VISITED_SHARE * len(sample)):
        n_blocks = max(min_blocks, math.isqrt(4 * task_count(spark, n_values)))
        return _build_graph(copies, _compare_in_blocks(vectors, pivots, n_blocks, eps))
    assign_cells = partial(_assign_pivot_cells, pivots=pivots, eps=eps)
    return _build_graph(
        copies, _compare_in_cells(copies, assign_cells, max(len(sample), 1), eps)
    )


def approximate_cosine_graph(copies: DuplicateGroups, eps: float) -> Graph:
    """Find nearly all edges of `cosine_graph` using random hyperplane LSH (Charikar, 2002).

    Longer signatures keep the buckets small as the data grows, and more tables maintain recall.
    """
    check_threshold(eps)
    n_bits = max(1, math.ceil(math.log2(max(copies.n_groups, 1) / BUCKET_SIZE)))
    collision_probability = (1 - math.acos(eps) / math.pi) ** n_bits
    n_tables = math.ceil(math.log(MISS_RATE) / math.log1p(-collision_probability))
    assign_cells = partial(_assign_lsh_cells, n_bits=n_bits, n_tables=n_tables)
    edges = _compare_in_cells(copies, assign_cells, n_tables, eps)
    return _build_graph(
        copies, edges.groupBy(*ENDPOINT_COLUMNS).agg(F.expr("max(score) AS score"))
    )


def _get_nonzero_vectors(copies: DuplicateGroups) -> DataFrame:
    return copies.groups.filter("size(content) > 0")


def _sample_pivots(copies: DuplicateGroups) -> pa.Table:
    """Sample pivots by hash, taking fewer if high-dimensional vectors would not fit in a task.

    The choice of pivots does not affect which pairs are found; oversized cells are tiled.
    """
    spark = copies.groups.sparkSession
    vectors = _get_nonzero_vectors(copies)
    required_pivots = pivot_count(copies.n_groups, rows_per_task(spark))
    target_pivots = max(required_pivots, 2 * spark.sparkContext.defaultParallelism)
    max_values = PIVOT_VALUES_PER_ROW * rows_per_task(spark)
    # At least half of the vectors have at most twice the mean dimension.
    dim = vectors.selectExpr(
        "least(max(size(content)), ceil(2 * avg(size(content))))"
    ).first()[0]
    n_pivots = max(min(target_pivots, max_values // (dim or 1)), 1)
    candidates = vectors.filter(f"size(content) <= {max_values // n_pivots}")
    return candidates.orderBy(F.expr("xxhash64(id)")).limit(n_pivots).toArrow()


def _build_graph(copies: DuplicateGroups, edges: DataFrame) -> Graph:
    return Graph(
        _get_nonzero_vectors(copies).select("id", "copies"),
        *materialize_and_count(edges, "edges"),
    )


def _compare_in_blocks(
    vectors: DataFrame, pivots: dict[int, np.ndarray], n_blocks: int, eps: float
) -> DataFrame:
    """Compare each unordered pair of blocks once, including each block with itself."""
    replicated = vectors.selectExpr(
        "*",
        f"pmod(xxhash64(id), {n_blocks}) AS block",
        f"explode(sequence(0L, {n_blocks - 1})) AS other",
    )
    tile = "greatest(block, other) * (greatest(block, other) + 1) DIV 2 + least(block, other)"
    tiles = replicated.selectExpr(
        *vectors.columns, "sign(block - other) AS side", f"int({tile}) AS tile"
    )
    compare = partial(_compare_blocks, pivots=pivots, eps=eps)
    return map_tiles(tiles, n_blocks * (n_blocks + 1) // 2, compare, EDGE_SCHEMA)


def _compare_in_cells(
    copies: DuplicateGroups, place: CellAssigner, n_probes: int, eps: float
) -> DataFrame:
    """Shuffle each vector to up to `n_probes` cells and compare it with their home vectors."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_by_cost(np.full(len(batch), n_probes), CHUNK_CELLS):
                for rows, units in _group_by_dimension(batch[chunk]):
                    row, cell, is_home, radius = place(units)
                    assigned = rows.take(row).append_column("cell", cell)
                    yield assigned.append_column("is_left", is_home).append_column(
                        "radius", radius
                    )

    assignment_schema = "cell long, is_left boolean, radius double"
    assignments = _get_nonzero_vectors(copies).mapInArrow(
        assign_cells,
        f"content array<double>, id long, copies long, {assignment_schema}",
    )
    assignments = assignments.selectExpr(
        "*", "true AS is_right", "size(content) AS length"
    )
    keys = ["length", "cell", "tile"]
    n_tasks = task_count(assignments.sparkSession, 8 * n_probes * copies.n_groups)
    tiled = tile_hot_keys(assignments, keys[:2], copies.n_groups)
    return map_groups(tiled, keys, partial(_compare, eps=eps), EDGE_SCHEMA, n_tasks)


def _normalize_vectors(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    values = pc.list_flatten(rows["content"]).to_numpy().reshape(len(rows), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _group_by_dimension(rows: pa.RecordBatch | pa.Table) -> Iterator[tuple]:
    dims = pc.list_value_length(rows["content"]).to_numpy()
    for dim in np.unique(dims):
        group = rows.filter(dims == dim)
        yield group, _normalize_vectors(group)


def _get_centres(pivots: dict[int, np.ndarray], dim: int) -> np.ndarray:
    # If a dimension is too rare to have a sampled pivot, all its vectors share one cell.
    return pivots.get(dim, np.zeros((1, dim)))


def _assign_home_cells(
    cosines: np.ndarray, eps: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each vector's home cell, radius, and minimum pivot cosine for probing a cell."""
    home = cosines.argmax(axis=1)
    radius = np.arccos(cosines.max(axis=1).clip(-1, 1))
    max_angle = radius + math.acos(eps) + ANGLE_MARGIN
    return home, radius, np.where(max_angle < math.pi, np.cos(max_angle), -2)


def _assign_pivot_cells(
    units: np.ndarray, pivots: dict[int, np.ndarray], eps: float
) -> tuple:
    cosines = units @ _get_centres(pivots, units.shape[1]).T
    home, radius, min_cos = _assign_home_cells(cosines, eps)
    row, cell = np.nonzero(cosines >= min_cos[:, None])
    return row, cell, home[row] == cell, radius[row]


def _assign_lsh_cells(units: np.ndarray, n_bits: int, n_tables: int) -> tuple:
    dim = units.shape[1]
    planes = np.random.default_rng(dim).standard_normal((dim, n_tables * n_bits))
    bits = (units @ planes > 0).reshape(len(units), n_tables, n_bits)
    signatures = bits @ (1 << np.arange(n_bits))
    cells = (signatures * n_tables + np.arange(n_tables)).ravel()
    rows = np.repeat(np.arange(len(units)), n_tables)
    return rows, cells, np.ones(len(cells), bool), np.zeros(len(cells))


def _compare(rows: pa.Table, group: np.ndarray, eps: float) -> Iterator[pa.RecordBatch]:
    for start, size in zip(
        *np.unique(group, return_index=True, return_counts=True)[1:]
    ):
        # Sort so that each home vector only needs to be compared with the rows after it.
        cell = rows.slice(start, size).sort_by(
            [("radius", "ascending"), ("id", "ascending")]
        )
        units = _normalize_vectors(cell)
        ids = cell["id"].to_numpy()
        copies = cell["copies"].to_numpy()
        left, right = (
            np.flatnonzero(cell[side].to_numpy()) for side in ("is_left", "is_right")
        )
        right_units = units[right]
        for chunk in chunk_by_cost(np.full(len(left), len(right)), 4 * CHUNK_CELLS):
            offset = np.searchsorted(right, left[chunk.start], "right")
            cosines = units[left[chunk]] @ right_units[offset:].T
            i, j = np.nonzero(cosines > eps)
            a, b = left[chunk][i], right[offset + j]
            columns = ids[a], ids[b], copies[a], copies[b], cosines[i, j]
            yield pa.record_batch(
                [column[a < b] for column in columns],
                names=[*ENDPOINT_COLUMNS, "score"],
            )


def _compare_blocks(
    tile: pa.Table, pivots: dict[int, np.ndarray], eps: float
) -> Iterator[pa.RecordBatch]:
    """Yield the edges between sides -1 and 1 of `tile`, or within side 0 for a block self-join."""
    for rows, units in _group_by_dimension(tile):
        centres = _get_centres(pivots, units.shape[1])
        chunks = chunk_by_cost(np.full(len(units), len(centres)), 4 * CHUNK_CELLS)
        assignments = zip(
            *(_assign_home_cells(units[chunk] @ centres.T, eps) for chunk in chunks)
        )
        home, radius, min_cos = map(np.concatenate, assignments)
        order = np.lexsort((rows["id"].to_numpy(), radius))
        units, home, min_cos = units[order], home[order], min_cos[order]
        ids, copies, side = (
            rows[name].to_numpy()[order] for name in ("id", "copies", "side")
        )
        units_f32 = units.astype(np.float32)
        for left, right in _iter_cell_probes(units, centres, home, min_cos, side):
            for a, b in _find_candidate_pairs(units_f32, left, right, eps):
                cosines = np.vecdot(units[a], units[b])
                columns = ids[a], ids[b], copies[a], copies[b], cosines
                edges = [column[cosines > eps] for column in columns]
                yield pa.record_batch(edges, names=[*ENDPOINT_COLUMNS, "score"])


def _iter_cell_probes(
    units: np.ndarray,
    centres: np.ndarray,
    home: np.ndarray,
    min_cos: np.ndarray,
    side: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each cell and side, yield its home rows and the opposite side's rows that probe it."""
    cells = np.unique(home)
    side_masks = [(side == sign, side == -sign) for sign in np.unique(side)]
    for chunk in chunk_by_cost(np.full(len(cells), len(units)), 16 * CHUNK_CELLS):
        for cell, probe_mask in zip(
            cells[chunk], centres[cells[chunk]] @ units.T >= min_cos
        ):
            for same, opposite in side_masks:
                yield np.flatnonzero(same & (home == cell)), np.flatnonzero(
                    opposite & probe_mask
                )


def _find_candidate_pairs(
    units_f32: np.ndarray, left: np.ndarray, right: np.ndarray, eps: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs (left < right) whose cosine may exceed `eps`, given float32 rounding."""
    dim = units_f32.shape[1]
    left_units = units_f32[left]
    cutoff = eps - (dim + 4) * np.finfo(units_f32.dtype).eps
    for chunk in chunk_by_cost(np.full(len(right), len(left) + dim), 2 * CHUNK_CELLS):
        probes = right[chunk]
        cosines = (
            left_units[: np.searchsorted(left, probes[-1])]
            @ units_f32.take(probes, axis=0).T
        )
        i, j = np.divmod(np.flatnonzero(cosines > cutoff), len(probes))
        is_ordered = left[i] < probes[j]
        a, b = left[i[is_ordered]], probes[j[is_ordered]]
        for pair_chunk in chunk_by_cost(np.full(len(a), dim), 4 * CHUNK_CELLS):
            yield a[pair_chunk], b[pair_chunk]
