"""DuckDB reference SQL for the queries in `dense`."""

from storyweave.plans.common_sql import statement, transitive

_NORMS = """
    norms AS MATERIALIZED (
        SELECT *, len(vector)::INTEGER AS n_values,
               coalesce(len(list_filter(vector, lambda x: isfinite(x))) = n_values, false) AS valid,
               if(valid, sqrt(coalesce(list_sum([x * x FOR x IN vector]), 0)), NULL) AS norm
        FROM dense_vectors)"""

_DOT = "coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(a.vector, b.vector)]), 0)"

DENSE_VECTOR_NORMS = statement(
    _NORMS, "SELECT vec_id, n_values, valid, norm FROM norms"
)

DENSE_COSINE = statement(
    _NORMS,
    """pairs AS (
        SELECT src, dst, count(*) AS copies FROM vector_pairs
        WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src, dst)""",
    f"""SELECT pairs.*,
               CASE WHEN a.vec_id IS NULL OR b.vec_id IS NULL THEN 'missing'
                    WHEN NOT (a.valid AND b.valid) THEN 'invalid'
                    WHEN a.n_values <> b.n_values THEN 'length_mismatch'
                    WHEN a.norm = 0 OR b.norm = 0 THEN 'zero'
                    ELSE 'ok' END AS status,
               if(status IN ('ok', 'zero'), {_DOT}, NULL) AS dot,
               if(status = 'ok', dot / (a.norm * b.norm), NULL) AS cosine
        FROM pairs LEFT JOIN norms a ON a.vec_id = src LEFT JOIN norms b ON b.vec_id = dst""",
)

DENSE_DBSCAN_CLUSTERS = statement(
    _NORMS,
    f"""arcs AS MATERIALIZED (
        SELECT a.vec_id AS src, b.vec_id AS dst FROM norms a JOIN norms b USING (n_values)
        WHERE src <> dst AND a.norm > 0 AND b.norm > 0 AND {_DOT} > 0.9 * a.norm * b.norm),
    density AS (
        SELECT vec_id AS doc_id, 1 + (SELECT count(*) FROM arcs WHERE src = vec_id) AS n_neighbors
        FROM norms)""",
    transitive(),
    "SELECT doc_id AS vec_id, cluster_id, role FROM transitive",
)
