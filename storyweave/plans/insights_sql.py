"""DuckDB reference SQL for the queries in `insights`."""

from storyweave.plans import common_sql as sql
from storyweave.plans.common_sql import ONE_HOP, TRANSITIVE, WEIGHTS, statement

CLUSTER_SIZE_DISTRIBUTION = statement(
    ONE_HOP,
    sql.transitive(),
    """clustered AS (
        SELECT 'one_hop' AS expansion, cluster_id, size FROM one_hop
        UNION ALL SELECT 'transitive', cluster_id, size FROM transitive)""",
    """SELECT expansion, size, count(DISTINCT cluster_id) AS n_clusters,
              count(*) / (SELECT count(*) FROM docs) AS share
       FROM clustered WHERE size > 0 GROUP BY expansion, size""",
)

CLUSTER_TOP_TERMS = statement(
    ONE_HOP,
    """means AS (
        SELECT cluster_id, term, sum(weight) / size AS mean_weight, count(*) AS n_lines
        FROM one_hop JOIN weights USING (doc_id) WHERE size > 0 AND weight > 0
        GROUP BY cluster_id, size, term)""",
    f"""SELECT cluster_id, rank, term, mean_weight, n_lines
        FROM {sql.top("FROM means", "cluster_id", "round(mean_weight, 9) DESC, term", 5)}""",
)

CLUSTER_REPRESENTATIVES = statement(
    TRANSITIVE,
    """cells AS (FROM transitive JOIN units USING (doc_id) WHERE size > 0),
    centres AS (
        SELECT cluster_id, term,
               sum(unit) / sqrt(sum(sum(unit) ^ 2) OVER (PARTITION BY cluster_id)) AS direction
        FROM cells GROUP BY cluster_id, term),
    fits AS (
        SELECT cluster_id, size, doc_id, sum(unit * direction) AS fit,
               avg(fit) OVER (PARTITION BY cluster_id) AS mean_fit
        FROM cells JOIN centres USING (cluster_id, term) GROUP BY cluster_id, size, doc_id)""",
    f"""SELECT cluster_id, size, doc_id, text, fit AS best_fit, mean_fit
        FROM {sql.top("FROM fits", "cluster_id", "round(fit, 9) DESC, doc_id", 1)}
        JOIN docs USING (doc_id)""",
)

CLUSTER_SILHOUETTES = statement(
    TRANSITIVE,
    f"""closeness AS (
        SELECT src AS doc_id, cluster_id AS other, size AS other_size, sum(cosine) AS total
        FROM {sql.scores(where="a.doc_id <> b.doc_id")} JOIN transitive ON transitive.doc_id = dst
        GROUP BY ALL),
    distances AS (
        SELECT cluster_id, size,
               1 - max(total) FILTER (other = cluster_id) / (size - 1) AS a,
               1 - coalesce(max(total / other_size) FILTER (other <> cluster_id), 0) AS b
        FROM transitive JOIN closeness USING (doc_id) WHERE size > 0
        GROUP BY cluster_id, size, doc_id),
    silhouettes AS (
        SELECT *, if(count(DISTINCT cluster_id) OVER () > 1, (b - a) / greatest(a, b), NULL) AS s
        FROM distances)""",
    """SELECT cluster_id, size, avg(s) AS mean_silhouette, min(s) AS min_silhouette
       FROM silhouettes GROUP BY cluster_id, size""",
)

CLUSTER_LINKS = statement(
    ONE_HOP,
    """SELECT a.cluster_id AS cluster_a, b.cluster_id AS cluster_b, count(*) AS n_edges,
              max(score) AS max_score, count(*) / (a.size * b.size) AS density
       FROM arcs JOIN one_hop a ON a.doc_id = src JOIN one_hop b ON b.doc_id = dst
       WHERE a.cluster_id < b.cluster_id GROUP BY a.cluster_id, b.cluster_id, a.size, b.size""",
)

CLUSTER_TIMELINE = statement(
    TRANSITIVE,
    f"""counts AS (
        SELECT cluster_id, {sql.window_start("stored_at", 600)} AS window_start, count(*) AS n_lines
        FROM transitive JOIN docs USING (doc_id) WHERE size > 0 GROUP BY ALL)""",
    """SELECT *, sum(n_lines) OVER (PARTITION BY cluster_id ORDER BY window_start)::BIGINT AS total,
              row_number() OVER (PARTITION BY cluster_id ORDER BY n_lines DESC, window_start) = 1
                  AS is_peak
       FROM counts""",
)

CLUSTER_LABEL_AGREEMENT = statement(
    ONE_HOP,
    """counts AS (
        SELECT cluster_id, size, category, count(category) AS n
        FROM one_hop LEFT JOIN line_labels USING (doc_id) WHERE size > 0 GROUP BY ALL)""",
    """SELECT cluster_id, size, sum(n)::BIGINT AS n_labelled, count(category) AS n_categories,
              first(category ORDER BY n DESC, category) AS category,
              max(n) / nullif(sum(n), 0) AS purity
       FROM counts GROUP BY cluster_id, size""",
)

COMPARE_CLUSTERINGS = statement(
    ONE_HOP,
    sql.transitive(),
    sql.edges("_cosine", "cosine", corpus=""),
    sql.transitive("_cosine"),
    """labels AS (
        SELECT 'one_hop' AS method, doc_id, cluster_id FROM one_hop
        UNION ALL SELECT 'transitive', doc_id, cluster_id FROM transitive
        UNION ALL SELECT 'transitive_cosine', doc_id, cluster_id FROM transitive_cosine),
    cells AS (
        SELECT a.method AS method_a, b.method AS method_b, a.cluster_id AS x, b.cluster_id AS y,
               count(*) AS n,
               sum(n) OVER (PARTITION BY a.method, b.method, a.cluster_id) AS n_a,
               sum(n) OVER (PARTITION BY a.method, b.method, b.cluster_id) AS n_b
        FROM labels a JOIN labels b USING (doc_id) WHERE a.method < b.method
        GROUP BY a.method, b.method, a.cluster_id, b.cluster_id),
    pairs AS (
        SELECT method_a, method_b,
               (sum(if(x IS NULL, 0, n * (n_a - 1))) // 2)::BIGINT AS pairs_a,
               (sum(if(y IS NULL, 0, n * (n_b - 1))) // 2)::BIGINT AS pairs_b,
               (sum(if(x IS NULL OR y IS NULL, 0, n * (n - 1))) // 2)::BIGINT AS pairs_both,
               pairs_a::DOUBLE * pairs_b / nullif(sum(n) * (sum(n) - 1) / 2, 0) AS chance
        FROM cells GROUP BY method_a, method_b)""",
    """SELECT * EXCLUDE (chance),
              (pairs_both - chance) / nullif((pairs_a + pairs_b) / 2 - chance, 0) AS adjusted_rand
       FROM pairs""",
)

_SWEEP = [
    (eps_tenths, min_pts) for eps_tenths in (2, 3, 4, 5) for min_pts in (3, 5, 10)
]

PARAMETER_SWEEP = statement(
    WEIGHTS,
    *(
        sql.edges(f"_{eps_tenths}", eps=eps_tenths / 10, corpus="")
        for eps_tenths in (2, 3, 4, 5)
    ),
    *(
        sql.transitive(f"_{eps_tenths}_{min_pts}", min_pts, f"_{eps_tenths}")
        for eps_tenths, min_pts in _SWEEP
    ),
    " UNION ALL ".join(
        f"""SELECT 0.{eps_tenths} AS eps, {min_pts} AS min_pts,
                   (SELECT count(*) FROM edges_{eps_tenths}) AS n_edges,
                   count(*) FILTER (role = 'core') AS n_core,
                   count(DISTINCT cluster_id) AS n_clusters,
                   count(*) FILTER (role = 'noise') AS n_noise,
                   coalesce(max(size), 0) AS largest_size
            FROM transitive_{eps_tenths}_{min_pts}""" for eps_tenths, min_pts in _SWEEP
    ),
)

_LEVELS = dict(enumerate((0.2, 0.3, 0.4, 0.6, 0.8), start=1))
_ALL_LEVELS = " UNION ALL ".join(
    f"SELECT {n} AS level, * FROM transitive_{n}" for n in _LEVELS
)

DENSITY_HIERARCHY = statement(
    WEIGHTS,
    *(sql.edges(f"_{level}", eps=eps, corpus="") for level, eps in _LEVELS.items()),
    *(sql.transitive(f"_{level}") for level in _LEVELS),
    f"""levels AS ({_ALL_LEVELS}),
    tree AS (
        SELECT own.level, own.cluster_id, own.size, looser.cluster_id AS parent_id
        FROM levels own
        LEFT JOIN levels looser ON looser.doc_id = own.doc_id AND looser.level = own.level - 1
        WHERE own.doc_id = own.cluster_id)""",
    """SELECT *, (SELECT count(*) FROM tree child
                  WHERE child.level = tree.level + 1 AND child.parent_id = tree.cluster_id)
                     AS n_children
       FROM tree""",
)

TOPIC_REACH = statement(
    sql.weights(
        f"(SELECT post_id AS doc_id, * FROM {sql.cleaned_posts(sql.DEDUPLICATED_POSTS)})"
    ),
    sql.edges(),
    sql.transitive(),
    f"""reposts AS (
        SELECT reposted_id AS doc_id, count(*) AS n FROM {sql.DEDUPLICATED_POSTS}
        WHERE is_repost GROUP BY reposted_id)""",
    """SELECT cluster_id, count(*) AS n_posts, count(DISTINCT user_id) AS n_authors,
              min(created_at) AS first_created_at, coalesce(sum(n), 0)::BIGINT AS n_reposts
       FROM transitive JOIN docs USING (doc_id) LEFT JOIN reposts USING (doc_id)
       WHERE size > 0 GROUP BY cluster_id""",
)
