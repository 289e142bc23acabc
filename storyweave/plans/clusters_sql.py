"""DuckDB reference SQL for the queries in `clusters`."""

from storyweave.plans import common_sql as sql
from storyweave.plans.common_sql import (
    GRAPH,
    LINK_GRAPH,
    ONE_HOP,
    TRANSITIVE,
    statement,
)

CLUSTER_MEMBERS = statement(
    ONE_HOP,
    """SELECT cluster_id, size, doc_id, text FROM one_hop JOIN docs USING (doc_id)
       WHERE role <> 'noise'""",
)

CLUSTER_CORPUS = CLUSTER_MEMBERS

CLUSTER_SIZES = statement(
    ONE_HOP, "SELECT cluster_id, size FROM one_hop WHERE role = 'seed'"
)

NEIGHBOR_DENSITY = statement(
    GRAPH, "SELECT *, n_neighbors >= 3 AS is_core FROM density"
)

CLUSTER_SEEDS = statement(
    ONE_HOP,
    """SELECT doc_id, text, n_neighbors, size FROM one_hop JOIN docs USING (doc_id)
       WHERE role = 'seed'""",
)

ONE_HOP_CLUSTERS = statement(
    ONE_HOP, "SELECT doc_id, cluster_id, role, seed_score FROM one_hop"
)

NOISE_DOCUMENTS = statement(
    ONE_HOP,
    "SELECT doc_id, text FROM one_hop JOIN docs USING (doc_id) WHERE role = 'noise'",
)

NOISE_LINES = statement(
    ONE_HOP,
    "beside AS (SELECT dst FROM arcs JOIN density ON src = doc_id WHERE n_neighbors >= 3)",
    """SELECT doc_id, text, n_neighbors,
              CASE WHEN n_neighbors = 0 THEN 'no_weight'
                   WHEN n_neighbors = 1 THEN 'isolated'
                   WHEN doc_id IN (FROM beside) THEN 'beside_core'
                   ELSE 'sparse' END AS reason
       FROM one_hop JOIN docs USING (doc_id) WHERE role = 'noise'""",
)

DENSEST_FIRST_CLUSTERS = statement(
    GRAPH,
    sql.one_hop(order="n_neighbors DESC, doc_id"),
    "SELECT doc_id, cluster_id, role, n_neighbors FROM one_hop",
)

CLUSTER_LONG_DOCUMENTS = statement(
    sql.weights("(FROM documents WHERE lang = 'en')"),
    sql.edges(),
    sql.one_hop(),
    "SELECT doc_id, n_neighbors, cluster_id, role FROM one_hop",
)

DBSCAN_CLUSTERS = statement(
    TRANSITIVE, "SELECT doc_id, cluster_id, role FROM transitive"
)

DBSCAN_COSINE = statement(
    sql.WEIGHTS,
    sql.edges(metric="cosine"),
    sql.transitive(),
    """SELECT cluster_id, size, doc_id, role, text FROM transitive JOIN docs USING (doc_id)
       WHERE role <> 'noise'""",
)

GRAPH_ONE_HOP_CLUSTERS = statement(
    LINK_GRAPH,
    sql.one_hop(),
    "SELECT doc_id AS node_id, n_neighbors, cluster_id, role FROM one_hop",
)

GRAPH_DBSCAN_CLUSTERS = statement(
    LINK_GRAPH,
    sql.transitive(),
    "SELECT doc_id AS node_id, cluster_id, role, size FROM transitive",
)
