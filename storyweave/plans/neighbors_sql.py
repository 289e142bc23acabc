"""DuckDB reference SQL for the queries in `neighbors`."""

from storyweave.plans import common_sql as sql
from storyweave.plans.common_sql import GRAPH, WEIGHTS, statement

_BY_SCORE = "round(score, 9) DESC, dst"

SIMILARITY_JOIN = statement(GRAPH, "SELECT * FROM edges")

SIMILARITY_JOIN_COSINE = statement(
    WEIGHTS, sql.edges(metric="cosine"), "SELECT * FROM edges"
)

_SCORED_PAIRS = """
    masses AS (
        SELECT doc_id, nullif(sum(weight * weight), 0) AS mass
        FROM docs LEFT JOIN weights USING (doc_id) GROUP BY doc_id),
    sums AS (
        SELECT pair_id, count(*) AS n, sum(a.weight * b.weight) AS xy,
               sum(a.weight ^ 2) AS xx, sum(b.weight ^ 2) AS yy
        FROM line_pairs JOIN weights a ON a.doc_id = src
        JOIN weights b ON b.doc_id = dst AND b.term = a.term
        GROUP BY pair_id),
    scored AS (
        SELECT line_pairs.*,
               if(a.doc_id IS NULL OR b.doc_id IS NULL, NULL, coalesce(n, 0)) AS n_shared,
               2 * coalesce(xy, 0)
                 / sqrt((a.mass + coalesce(xx, 0)) * (b.mass + coalesce(yy, 0))) AS overlap,
               coalesce(xy, 0) / sqrt(a.mass * b.mass) AS cosine
        FROM line_pairs LEFT JOIN sums USING (pair_id)
        LEFT JOIN masses a ON a.doc_id = src LEFT JOIN masses b ON b.doc_id = dst)"""

PAIR_SIMILARITY = statement(
    WEIGHTS,
    _SCORED_PAIRS,
    "SELECT pair_id, src, dst, n_shared, overlap, cosine FROM scored",
)

LEARN_SIMILARITY_THRESHOLD = statement(
    WEIGHTS,
    _SCORED_PAIRS,
    """grid AS (
        SELECT metric, step / 100 AS threshold
        FROM (VALUES ('overlap'), ('cosine')) metrics(metric), range(1, 100) steps(step)),
    predictions AS (
        SELECT *, round(if(metric = 'cosine', cosine, overlap), 9) > threshold AS predicted
        FROM grid LEFT JOIN scored ON same_topic IS NOT NULL AND cosine IS NOT NULL),
    f1 AS (
        SELECT metric, threshold, fold,
               2 * count_if(predicted AND same_topic)
                 / nullif(count_if(predicted) + count_if(same_topic), 0) AS f1
        FROM predictions GROUP BY ALL),
    curves AS (
        SELECT metric, threshold, coalesce(max(f1) FILTER (fold = 'train'), 0) AS train_f1,
               coalesce(max(f1) FILTER (fold = 'test'), 0) AS test_f1
        FROM f1 GROUP BY ALL)""",
    """SELECT *, max(test_f1) FILTER (threshold = 0.2) OVER (PARTITION BY metric) AS default_test_f1
       FROM curves
       QUALIFY row_number() OVER (
           PARTITION BY metric ORDER BY train_f1 DESC, threshold DESC) = 1""",
)

NEAREST_NEIGHBORS = statement(
    GRAPH,
    f"""SELECT src AS doc_id, rank, dst AS neighbor_id, score
        FROM {sql.top("FROM arcs", "src", _BY_SCORE, 5)}""",
)

SEARCH_CORPUS = statement(
    WEIGHTS,
    sql.frozen_weights(
        "(SELECT search_id AS doc_id, text FROM search_texts)", "_asked"
    ),
    f"hits AS (SELECT src, dst, overlap AS score FROM {sql.scores('units_asked')})",
    f"""SELECT src AS search_id, rank, doc_id, score, text
        FROM {sql.top("FROM hits", "src", _BY_SCORE, 10)} JOIN docs ON doc_id = dst""",
)

MATCH_FRESH_LINES = statement(
    WEIGHTS,
    sql.frozen_weights(sql.FRESH_LINES, "_fresh"),
    f"""SELECT src AS fresh_id, dst AS doc_id, overlap AS score
        FROM {sql.scores("units_fresh")} WHERE overlap > 0.2""",
)

LINKING_TERMS = statement(
    GRAPH,
    """shares AS (
        SELECT a.term, count(*) OVER edge AS n_terms,
               a.unit * b.unit / sum(a.unit * b.unit) OVER edge AS share
        FROM edges JOIN units a ON a.doc_id = src JOIN units b ON b.doc_id = dst AND b.term = a.term
        WINDOW edge AS (PARTITION BY src, dst))""",
    """SELECT term, df, count(*) AS n_edges, count(*) FILTER (n_terms = 1) AS n_sole_edges,
              sum(share) AS share_sum
       FROM shares JOIN idf USING (term) GROUP BY term, df""",
)

CORE_THRESHOLD_CURVE = statement(
    GRAPH,
    f"""SELECT src AS doc_id, score AS core_score,
               row_number() OVER (ORDER BY round(score, 9) DESC, src) AS position
        FROM {sql.top("FROM arcs", "src", "score DESC", 2)} WHERE rank = 2""",
)

RELATED_HASHTAGS = statement(
    f"""tagged AS MATERIALIZED (
        SELECT DISTINCT doc_id AS line, tag,
               list_filter(words, lambda word: word NOT SIMILAR TO '#[a-z]+') AS others
        FROM (SELECT doc_id, {sql.TOKENS} AS words, unnest(words) AS tag FROM corpus_lines)
        WHERE tag SIMILAR TO '#[a-z]+')""",
    sql.weights(
        "(SELECT tag AS doc_id, flatten(list(others)) AS pool FROM tagged GROUP BY tag)",
        tokens="pool",
    ),
    sql.edges(),
    """SELECT src AS tag_a, dst AS tag_b, score,
              (SELECT count(*) FROM tagged a JOIN tagged b USING (line)
               WHERE a.tag = src AND b.tag = dst) AS n_together
       FROM edges""",
)

CENTRAL_LINES = statement(
    GRAPH,
    """strengths AS MATERIALIZED (
        SELECT src AS doc_id, sum(score) AS strength FROM arcs GROUP BY src),
    iterated(step, doc_id, centrality) AS (
        SELECT 0, doc_id, 1::DOUBLE FROM strengths
        UNION ALL
        SELECT step + 1, dst, 0.15 + 0.85 * sum(centrality * score / strength)
        FROM iterated JOIN strengths USING (doc_id) JOIN arcs ON src = doc_id
        WHERE step < 160 GROUP BY step, dst)""",
    """SELECT doc_id, coalesce(strength, 0) AS strength, coalesce(centrality, 0.15) AS centrality
       FROM docs LEFT JOIN strengths USING (doc_id)
       LEFT JOIN (FROM iterated WHERE step = 160) USING (doc_id)""",
)

SPREAD_LABELS = statement(
    GRAPH,
    """labelled(doc_id, hops, source_id) USING KEY (doc_id) AS (
        SELECT doc_id, 0, doc_id FROM line_labels SEMI JOIN docs USING (doc_id)
        WHERE fold = 'train' AND category IS NOT NULL
        UNION ALL
        SELECT dst, hops + 1, min(source_id) FROM labelled JOIN arcs ON src = doc_id
        WHERE dst NOT IN (SELECT doc_id FROM recurring.labelled) GROUP BY dst, hops)""",
    """SELECT docs.doc_id, hops, source_id, category
       FROM docs LEFT JOIN labelled USING (doc_id)
       LEFT JOIN line_labels ON line_labels.doc_id = source_id""",
)
