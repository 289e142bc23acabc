"""DuckDB reference SQL for the queries in `stories` that can be expressed in SQL."""

from storyweave.plans import common_sql as sql
from storyweave.plans.common_sql import statement


def _greedy_pick_ctes(rank: int) -> str:
    """Build the CTEs `picks<rank>` (selected lines) and `open<rank>` (uncovered shared terms)."""
    gains_sql = (
        f"SELECT cluster_id, doc_id, sum(mass) AS gain FROM open{rank - 1} GROUP BY ALL"
    )
    top_gain_sql = sql.top(gains_sql, "cluster_id", "round(gain, 9) DESC, doc_id", 1)
    return f"""
    picks{rank} AS MATERIALIZED (SELECT * REPLACE ({rank} AS rank) FROM {top_gain_sql}),
    open{rank} AS MATERIALIZED (
        FROM open{rank - 1} ANTI JOIN (FROM open{rank - 1} SEMI JOIN picks{rank} USING (doc_id))
        USING (cluster_id, term))"""


STORY_SUMMARIES = statement(
    sql.TRANSITIVE,
    "held AS (FROM transitive JOIN weights USING (doc_id) WHERE size > 0 AND weight > 0)",
    """masses AS (
        SELECT cluster_id, term, sum(weight) / sum(sum(weight)) OVER (PARTITION BY cluster_id) mass
        FROM held GROUP BY cluster_id, term HAVING count(*) >= 2)""",
    """open0 AS MATERIALIZED (
        SELECT cluster_id, doc_id, term, mass FROM held JOIN masses USING (cluster_id, term))""",
    *map(_greedy_pick_ctes, range(1, 6)),
    f"picks AS ({' UNION ALL '.join(f'FROM picks{rank}' for rank in range(1, 6))})",
    """SELECT cluster_id, rank, doc_id, text, gain,
              sum(gain) OVER (PARTITION BY cluster_id ORDER BY rank) AS coverage
       FROM picks JOIN docs USING (doc_id)""",
)

_POST_GRAPH = f"""
    {sql.weights(f"(SELECT post_id AS doc_id, * FROM {sql.cleaned_posts(sql.DEDUPLICATED_POSTS)})")},
    {sql.edges()}"""

STORY_ORIGINS = statement(
    _POST_GRAPH,
    """parents AS MATERIALIZED (
        SELECT src AS doc_id, dst AS parent_id, score
        FROM arcs JOIN docs own ON own.doc_id = src JOIN docs other ON other.doc_id = dst
        WHERE (other.created_at, dst) < (own.created_at, src)
        QUALIFY row_number()
            OVER (PARTITION BY src ORDER BY round(score, 9) DESC, other.created_at, dst) = 1)""",
    """chains(post_id, ancestor, steps) AS (
        SELECT doc_id, doc_id, 0::BIGINT FROM docs
        UNION ALL
        SELECT post_id, parent_id, steps + 1 FROM chains JOIN parents ON doc_id = ancestor)""",
    """origins AS (
        SELECT post_id, arg_max(ancestor, steps) AS origin_id, max(steps) AS depth
        FROM chains GROUP BY post_id)""",
    "offspring AS (SELECT ancestor, count(*) - 1 AS n_descendants FROM chains GROUP BY ancestor)",
    """SELECT post_id, parent_id, score, origin_id, depth, n_descendants
       FROM origins JOIN offspring ON ancestor = post_id LEFT JOIN parents ON doc_id = post_id""",
)

COORDINATED_AUTHORS = statement(
    _POST_GRAPH,
    "totals AS (SELECT user_id AS author, count(*) AS n_posts FROM docs GROUP BY user_id)",
    """echoes AS (
        SELECT own.user_id AS author, other.user_id AS partner,
               count(DISTINCT src) AS n, max(score) AS max_score
        FROM arcs JOIN docs own ON own.doc_id = src JOIN docs other ON other.doc_id = dst
        WHERE abs(epoch_us(own.created_at) - epoch_us(other.created_at)) <= 600000000
        GROUP BY ALL)""",
    "sides AS MATERIALIZED (FROM echoes JOIN totals USING (author) WHERE n >= 2)",
    """SELECT a.author AS user_a, b.author AS user_b, a.n AS n_a, b.n AS n_b,
              (a.n + b.n) / (a.n_posts + b.n_posts) AS share, a.max_score
       FROM sides a JOIN sides b ON a.partner = b.author AND b.partner = a.author
       WHERE a.author < b.author""",
)

COORDINATED_RINGS = statement(
    f"partners AS MATERIALIZED ({COORDINATED_AUTHORS})",
    """ties AS MATERIALIZED (
        SELECT unnest([user_a, user_b]) AS user_id, unnest([user_b, user_a]) AS other
        FROM partners)""",
    "degrees AS (SELECT user_id, count(*) AS n_partners FROM ties GROUP BY user_id)",
    # k-core decomposition: repeatedly remove the lowest-degree accounts, tracking that degree's max.
    """peeled(k, user_id, other) AS (
        SELECT 0::BIGINT, * FROM ties
        UNION ALL
        SELECT greatest(k, min(n_own) OVER ()) AS fewest, user_id,
               if(least(n_own, n_other) > fewest, other, NULL)
        FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS n_own,
                     count(*) OVER (PARTITION BY other) AS n_other
              FROM peeled WHERE other IS NOT NULL))""",
    "depths AS MATERIALIZED (SELECT user_id, max(k) AS core_number FROM peeled GROUP BY user_id)",
    "members AS MATERIALIZED (SELECT user_id FROM depths WHERE core_number >= 2)",
    """reached(origin, user_id) AS (
        SELECT user_id, user_id FROM members
        UNION
        SELECT origin, other FROM reached JOIN ties USING (user_id)
        WHERE other > origin AND other IN (FROM members))""",
    """rings AS (
        SELECT user_id, min(origin) AS ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_size
        FROM reached GROUP BY user_id)""",
    "FROM degrees JOIN depths USING (user_id) LEFT JOIN rings USING (user_id)",
)

SUGGEST_KEYWORDS = statement(
    """lists AS (
        SELECT list_name, list(lower(keyword)) AS words FROM track_keywords
        WHERE keyword <> '' GROUP BY list_name)""",
    f"""marked AS MATERIALIZED (
        SELECT list_name, list_distinct({sql.TOKENS}) AS terms,
               len(list_filter(words, lambda word: contains(lower(text), word))) > 0 AS is_kept
        FROM {sql.DEDUPLICATED_POSTS}, lists WHERE {sql.IS_ENGLISH_ORIGINAL})""",
    """sizes AS (
        SELECT list_name, count(*) AS n, count(*) FILTER (is_kept) AS kept, n - kept AS missed
        FROM marked GROUP BY list_name)""",
    """counts AS (
        SELECT list_name, term, count(*) AS df, count(*) FILTER (is_kept) AS n_kept,
               df - n_kept AS n_missed
        FROM (SELECT *, unnest(terms) AS term FROM marked) GROUP BY list_name, term)""",
    """cells AS (
        SELECT *, unnest([n_kept, n_missed, kept - n_kept, missed - n_missed]) AS seen,
               unnest([kept * df, missed * df, kept * (n - df), missed * (n - df)]) / n AS expected
        FROM counts JOIN sizes USING (list_name)
        WHERE n_missed > 0 AND n_kept * missed > n_missed * kept)""",
    """scored AS (
        SELECT list_name, term, n_kept, n_missed, 2 * sum(seen * ln(seen / expected)) AS score
        FROM cells WHERE seen > 0 GROUP BY ALL)""",
    f"""SELECT list_name, rank, term, n_kept, n_missed, score
        FROM {sql.top("FROM scored", "list_name", "round(score, 6) DESC, term", 10)}""",
)
