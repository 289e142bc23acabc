"""Shared fragments of the DuckDB reference SQL that defines each query's expected result.

The SQL is a naive implementation that does not prune or collapse duplicates. It is far too slow for
real corpora; the tests use it as an oracle for the Spark queries. Each fragment is a list of common
table expressions (CTEs) whose names end in `suffix`, so one statement can use a fragment twice.
"""

from __future__ import annotations

TOKENS = """list_transform(
    regexp_extract_all(
        regexp_replace(coalesce(text, ''), '[^ ]*http[^ ]*', '', 'g'), '[A-Za-z|^#]{2,}'),
    lambda token: lower(token))"""

CLEAN_TEXT = r"""regexp_replace(
    coalesce(CASE WHEN is_reposted THEN reposted.text END, text, ''), '[\x00-\x1F]', '', 'g')"""

IS_ENGLISH_ORIGINAL = "lang = 'en' AND is_repost IS NOT TRUE"

DEDUPLICATED_POSTS = """(
    SELECT * FROM posts
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1)"""

FRESH_LINES = "(SELECT DISTINCT * FROM fresh_lines)"

MERGED_LINES = f"""(
    SELECT * FROM {FRESH_LINES}
    UNION ALL SELECT * FROM corpus_lines ANTI JOIN fresh_lines USING (doc_id))"""


def statement(*parts: str) -> str:
    """Build a complete statement from CTE fragments and a final SELECT."""
    *ctes, query = parts
    return "WITH RECURSIVE " + ",\n".join(ctes) + "\n" + query


def window_start(timestamp: str, seconds: int) -> str:
    return f"to_timestamp(epoch_us({timestamp}) // {seconds * 1_000_000} * {seconds})"


def cleaned_posts(posts: str = "posts") -> str:
    """Return a subquery of the posts the collector keeps: English originals with cleaned text."""
    return f"(SELECT * REPLACE ({CLEAN_TEXT} AS text) FROM {posts} WHERE {IS_ENGLISH_ORIGINAL})"


def frequencies(
    docs: str = "corpus_lines", suffix: str = "", tokens: str = TOKENS
) -> str:
    """Build the `docs` and `tf` CTEs."""
    return f"""
    docs{suffix} AS MATERIALIZED (SELECT *, {tokens} AS words FROM {docs}),
    tf{suffix} AS MATERIALIZED (
        SELECT doc_id, term, count(*) AS n, count(*) / length AS tf
        FROM (SELECT doc_id, len(words) AS length, unnest(words) AS term FROM docs{suffix})
        GROUP BY doc_id, term, length)"""


def _unit_vectors(suffix: str) -> str:
    return f"""
    units{suffix} AS MATERIALIZED (
        SELECT doc_id, term, weight / sqrt(sum(weight * weight) OVER (PARTITION BY doc_id)) AS unit
        FROM weights{suffix} WHERE weight > 0)"""


def weights(docs: str = "corpus_lines", suffix: str = "", tokens: str = TOKENS) -> str:
    """Build the CTEs from `frequencies`, plus `idf`, `weights` and `units`."""
    return f"""{frequencies(docs, suffix, tokens)},
    idf{suffix} AS MATERIALIZED (
        SELECT term, count(*) AS df, log10((SELECT count(*) FROM docs{suffix}) / count(*)) AS idf
        FROM tf{suffix} GROUP BY term),
    {weights_from_query(f"SELECT *, tf * idf AS weight FROM tf{suffix} JOIN idf{suffix} USING (term)", suffix)}"""


def weights_from_query(query: str, suffix: str = "") -> str:
    """Build the `weights` CTE from `query`, plus its L2-normalised `units`."""
    return f"weights{suffix} AS MATERIALIZED ({query}), {_unit_vectors(suffix)}"


def frozen_weights(docs: str, suffix: str) -> str:
    """Like `weights`, but reuse the idf of the unsuffixed corpus."""
    query = f"""
        SELECT doc_id, term, df IS NOT NULL AS known,
               tf * coalesce(idf, log10((SELECT count(*) FROM docs))) AS weight
        FROM tf{suffix} LEFT JOIN idf USING (term)"""
    return f"{frequencies(docs, suffix)}, {weights_from_query(query, suffix)}"


def scores(left: str = "units", right: str = "units", where: str = "true") -> str:
    """Return a subquery of (src, dst, cosine, overlap) for all pairs that share a term."""
    return f"""(
        SELECT a.doc_id AS src, b.doc_id AS dst, sum(a.unit * b.unit) AS cosine,
               2 * cosine / sqrt((1 + sum(a.unit ^ 2)) * (1 + sum(b.unit ^ 2))) AS overlap
        FROM {left} a JOIN {right} b USING (term) WHERE {where} GROUP BY a.doc_id, b.doc_id)"""


def edges(
    suffix: str = "",
    metric: str = "overlap",
    eps: float = 0.2,
    corpus: str | None = None,
) -> str:
    """Build the `edges`, `arcs` (both directions) and `density` CTEs.

    `corpus` is the suffix of the weight CTEs to read, and defaults to `suffix`.
    """
    corpus = suffix if corpus is None else corpus
    pairs = scores(f"units{corpus}", f"units{corpus}", "a.doc_id < b.doc_id")
    return f"""
    edges{suffix} AS MATERIALIZED (
        SELECT src, dst, {metric} AS score FROM {pairs} WHERE score > {eps}),
    arcs{suffix} AS MATERIALIZED (FROM edges{suffix} UNION ALL SELECT dst, src, score FROM edges{suffix}),
    density{suffix} AS MATERIALIZED (
        SELECT doc_id,
               (SELECT count(*) FROM arcs{suffix} WHERE src = doc_id)
               + (doc_id IN (SELECT doc_id FROM units{corpus}))::BIGINT AS n_neighbors
        FROM docs{corpus})"""


LINK_GRAPH = """
    arcs AS MATERIALIZED (
        SELECT DISTINCT *, 1 AS score
        FROM (FROM graph_links UNION ALL SELECT dst, src FROM graph_links) WHERE src <> dst),
    density AS MATERIALIZED (
        SELECT doc_id, 1 + (SELECT count(*) FROM arcs WHERE src = doc_id) AS n_neighbors
        FROM (SELECT src AS doc_id FROM graph_links UNION SELECT dst FROM graph_links)
        WHERE doc_id IS NOT NULL)"""

_SIZE = "CASE WHEN cluster_id IS NOT NULL THEN count(*) OVER (PARTITION BY cluster_id) END AS size"


def one_hop(suffix: str = "", order: str = "doc_id") -> str:
    """Build the `one_hop` CTE by visiting core documents in `order` and accumulating seeds."""
    return f"""
    turns{suffix} AS MATERIALIZED (
        SELECT doc_id, row_number() OVER (ORDER BY {order}) AS turn,
               (SELECT list(dst) FROM arcs{suffix} WHERE src = doc_id) AS neighbors
        FROM density{suffix} WHERE n_neighbors >= 3),
    visits{suffix}(turn, seeds) AS (
        SELECT 0::BIGINT, []::BIGINT[]
        UNION ALL
        SELECT t.turn, if(list_has_any(seeds, neighbors), seeds, list_append(seeds, doc_id))
        FROM visits{suffix} v JOIN turns{suffix} t ON t.turn = v.turn + 1),
    seeds{suffix} AS MATERIALIZED (
        SELECT doc_id AS src, turn FROM turns{suffix}
        WHERE doc_id IN (SELECT unnest(arg_max(seeds, turn)) FROM visits{suffix})),
    claims{suffix} AS (
        SELECT dst AS doc_id, arg_min(src, turn) AS cluster_id, arg_min(score, turn) AS seed_score
        FROM (FROM arcs{suffix} UNION ALL SELECT src, src, 1 FROM seeds{suffix})
        JOIN seeds{suffix} USING (src) GROUP BY dst),
    one_hop{suffix} AS MATERIALIZED (
        SELECT *, {_SIZE},
               if(cluster_id IS NULL, 'noise', if(cluster_id = doc_id, 'seed', 'member')) AS role
        FROM density{suffix} LEFT JOIN claims{suffix} USING (doc_id))"""


def transitive(
    suffix: str = "", min_pts: int = 3, graph_suffix: str | None = None
) -> str:
    """Build the `transitive` CTE, labelling each core document with its smallest reachable core id."""
    graph_suffix = suffix if graph_suffix is None else graph_suffix
    return f"""
    cores{suffix} AS MATERIALIZED (SELECT doc_id FROM density{graph_suffix} WHERE n_neighbors >= {min_pts}),
    reached{suffix}(origin, doc_id) AS (
        SELECT doc_id, doc_id FROM cores{suffix}
        UNION
        SELECT origin, dst FROM reached{suffix} JOIN arcs{graph_suffix} ON src = doc_id
        WHERE dst > origin AND dst IN (FROM cores{suffix})),
    components{suffix} AS MATERIALIZED (
        SELECT doc_id, min(origin) AS cluster_id FROM reached{suffix} GROUP BY doc_id),
    placed{suffix} AS (
        SELECT *, 'core' AS role FROM components{suffix}
        UNION ALL
        SELECT dst, min(cluster_id), 'border' FROM components{suffix} JOIN arcs{graph_suffix} ON src = doc_id
        WHERE dst NOT IN (FROM cores{suffix}) GROUP BY dst),
    transitive{suffix} AS MATERIALIZED (
        SELECT doc_id, cluster_id, coalesce(role, 'noise') AS role, {_SIZE}
        FROM density{graph_suffix} LEFT JOIN placed{suffix} USING (doc_id))"""


def top(
    query: str, partition_by: str, order: str, k: int, rank_col: str = "rank"
) -> str:
    """Return a subquery of the top `k` rows per group."""
    rank_expr = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order})::INTEGER AS {rank_col}"
    return f"(SELECT *, {rank_expr} FROM ({query}) QUALIFY {rank_col} <= {k})"


WEIGHTS = weights()
GRAPH = f"{WEIGHTS}, {edges()}"
ONE_HOP = f"{GRAPH}, {one_hop()}"
TRANSITIVE = f"{GRAPH}, {transitive()}"


def text_report(lines: str) -> str:
    """Build the `report` CTE: one-hop clusters of `lines` (text), grouped by distinct text.

    Lines are visited in byte order.
    """
    numbered = (
        f"(SELECT row_number() OVER (ORDER BY text) AS doc_id, text FROM {lines})"
    )
    return f"""{weights(numbered)}, {edges()}, {one_hop()},
    report AS (
        SELECT line.text, count(*) AS copies, n_neighbors >= 3 AS is_core,
               seed.text AS seed_text, size AS cluster_size
        FROM one_hop JOIN docs line USING (doc_id) LEFT JOIN docs seed ON seed.doc_id = cluster_id
        GROUP BY ALL)"""
