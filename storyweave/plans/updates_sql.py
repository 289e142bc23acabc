"""DuckDB reference SQL for the queries in `updates`."""

from storyweave.plans import common_sql as sql
from storyweave.plans.common_sql import statement

RECLUSTER_WITH_FRESH_LINES = statement(
    sql.ONE_HOP,
    sql.weights(sql.MERGED_LINES, "_merged"),
    sql.edges("_merged"),
    sql.one_hop("_merged"),
    """SELECT doc_id, earlier.role IS NULL AS is_new, earlier.cluster_id AS old_cluster_id,
              later.cluster_id, earlier.cluster_id IS DISTINCT FROM later.cluster_id AS changed
       FROM one_hop_merged later LEFT JOIN one_hop earlier USING (doc_id)""",
)

MERGE_IDF_UPDATE = statement(
    sql.WEIGHTS,
    sql.weights(sql.MERGED_LINES, "_merged"),
    """SELECT term, coalesce(earlier.df, 0) AS old_df, later.df, later.idf
       FROM idf_merged later LEFT JOIN idf earlier USING (term)""",
)

_HOURLY = f"""
    {sql.frequencies("(SELECT *, epoch_us(stored_at) // 3600000000 AS hour FROM corpus_lines)")},
    hours AS (SELECT doc_id, hour, count(*) OVER (PARTITION BY hour) AS n_docs FROM docs),
    words AS (
        SELECT doc_id, hour, term AS word,
               tf * log10(n_docs / count(*) OVER (PARTITION BY hour, term)) AS weight
        FROM tf JOIN hours USING (doc_id)),
    {sql.weights_from_query("SELECT doc_id, hour || word AS term, weight FROM words")},
    {sql.edges()},
    {sql.one_hop()}"""

HOURLY_CLUSTERS = statement(
    _HOURLY,
    """SELECT doc_id, to_timestamp(hour * 3600) AS hour_start, cluster_id, role
       FROM one_hop JOIN hours USING (doc_id)""",
)

TRACK_HOURLY_CLUSTERS = statement(
    _HOURLY,
    """centres AS (
        SELECT cluster_id AS doc_id, hour, word, sum(weight) / size AS weight
        FROM one_hop JOIN words USING (doc_id) WHERE size > 0
        GROUP BY cluster_id, size, hour, word)""",
    sql.weights_from_query(
        "SELECT doc_id, hour || word AS term, weight FROM centres", "_later"
    ),
    sql.weights_from_query(
        "SELECT doc_id, (hour + 1) || word AS term, weight FROM centres", "_earlier"
    ),
    f"matches AS (FROM {sql.scores('units_later', 'units_earlier')} WHERE overlap > 0.2)",
    f"""SELECT cluster_id, to_timestamp(hour * 3600) AS hour_start, size,
               dst AS previous_id, overlap AS score
        FROM one_hop JOIN hours USING (doc_id)
        LEFT JOIN {sql.top("FROM matches", "src", "round(overlap, 9) DESC, dst", 1)} ON src = doc_id
        WHERE role = 'seed'""",
)
