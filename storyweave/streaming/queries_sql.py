"""DuckDB SQL equivalents of the streaming `queries`, run in batch over the full tables."""

from storyweave.plans import common_sql as sql
from storyweave.plans.common_sql import statement, window_start

READ_POST_STREAM = (
    "SELECT * EXCLUDE (reposted), reposted.text AS reposted_text FROM posts"
)


def _has_type(path: str, *types: str) -> str:
    return f"coalesce(json_type(message, '$.{path}'), 'NULL') IN {('NULL', *types)}"


def _valid_id(path: str) -> str:
    is_integer = _has_type(path, "BIGINT", "UBIGINT")
    return f"if({is_integer}, TRY_CAST(message ->> '$.{path}' AS BIGINT), NULL)"


MESSAGES = f"""
    kinds AS (
        SELECT *, CASE
            WHEN trim(coalesce(payload, ''), ' ') = '' THEN 'blank'
            WHEN json_type(message) IS DISTINCT FROM 'OBJECT' THEN 'bad'
            WHEN {_valid_id("delete.post_id")} IS NOT NULL THEN 'delete'
            WHEN {_has_type("post_id")} AND {_has_type("text")} THEN 'other'
            WHEN {_valid_id("post_id")} IS NOT NULL
             AND {_has_type("text", "VARCHAR")} AND {_has_type("lang", "VARCHAR")}
             AND {_has_type("is_repost", "BOOLEAN")} AND {_has_type("is_reposted", "BOOLEAN")}
             AND {_has_type("reposted", "OBJECT")} AND {_has_type("reposted.text", "VARCHAR")}
            THEN 'post' ELSE 'bad' END AS kind, if(kind = 'post', message, NULL) AS post
        FROM (SELECT *, TRY_CAST(payload AS JSON) AS message FROM post_feed)),
    messages AS MATERIALIZED (
        SELECT feed_offset, kind,
               CASE kind WHEN 'post' THEN {_valid_id("post_id")}
                         WHEN 'delete' THEN {_valid_id("delete.post_id")} END AS post_id,
               post ->> '$.text' AS text, post ->> '$.lang' AS lang,
               (post ->> '$.is_repost')::BOOLEAN AS is_repost,
               (post ->> '$.is_reposted')::BOOLEAN AS is_reposted,
               post ->> '$.reposted.text' AS reposted_text
        FROM kinds)"""

INGEST_POST_FEED = statement(MESSAGES, "SELECT * FROM messages")

FEED_POSTS = (
    "(SELECT *, {'text': reposted_text} AS reposted FROM messages WHERE kind = 'post')"
)

COLLECT_THEN_CLUSTER = statement(
    MESSAGES,
    sql.text_report(sql.cleaned_posts(FEED_POSTS)),
    "SELECT * EXCLUDE (is_core) FROM report",
)

STREAM_APPLY_DELETIONS = statement(
    MESSAGES,
    """SELECT post_id, feed_offset, text, lang FROM messages
       WHERE kind = 'post' AND post_id NOT IN (SELECT post_id FROM messages WHERE kind = 'delete')
       QUALIFY feed_offset = max(feed_offset) OVER (PARTITION BY post_id)""",
)

STREAM_POST_ARCHIVE = f"""
    SELECT post_id, user_id, created_at, received_at, text,
           count(*) OVER (PARTITION BY post_id) AS n_deliveries
    FROM {sql.cleaned_posts()}
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1"""

STREAM_BATCH_LEDGER = statement(
    f"""counts AS (
        SELECT epoch_us(received_at) // 2000000 AS batch, count(*) AS n_received,
               count(*) FILTER ({sql.IS_ENGLISH_ORIGINAL}) AS n
        FROM posts GROUP BY batch),
    batches AS (SELECT unnest(generate_series(min(batch), max(batch))) AS batch FROM counts)""",
    """SELECT to_timestamp(batch * 2) AS batch_start, coalesce(n_received, 0) AS n_received,
              coalesce(n, 0) AS n_posts, sum(n) OVER (ORDER BY batch)::BIGINT AS total,
              total > 50 AS quota_passed
       FROM batches LEFT JOIN counts USING (batch)""",
)

STREAM_BATCH_PREVIEW = statement(
    f"kept AS (SELECT *, {window_start('received_at', 2)} AS batch_start FROM {sql.cleaned_posts()})",
    f"""SELECT batch_start, rank AS position, post_id, text
        FROM {sql.top("FROM kept", "batch_start", "received_at, post_id", 10)}""",
)

_MENTIONS = f"""
    mentions AS (SELECT *, unnest(list_distinct({sql.TOKENS})) AS term FROM {sql.cleaned_posts()})"""

STREAM_DOCUMENT_FREQUENCY = statement(
    _MENTIONS,
    f"""SELECT term, count(*) AS df,
               log10((SELECT count(*) FROM {sql.cleaned_posts()}) / count(*)) AS idf,
               min(received_at) AS first_seen
        FROM mentions GROUP BY term""",
)

STREAM_POPULAR_HASHTAGS = statement(
    _MENTIONS,
    f"""counts AS (
        SELECT {window_start("created_at", 300)} - to_minutes(shift) AS window_start,
               term AS hashtag, count(DISTINCT post_id) AS n_posts
        FROM mentions, (VALUES (0), (5)) shifts(shift)
        WHERE term SIMILAR TO '#[a-z]+' GROUP BY ALL)""",
    f"""SELECT window_start, rank, hashtag, n_posts
        FROM {sql.top("FROM counts", "window_start", "n_posts DESC, hashtag", 10)}""",
)

STREAM_TERM_BURSTS = statement(
    _MENTIONS,
    f"""counts AS (
        SELECT {window_start("created_at", 600)} AS window_start, term,
               count(DISTINCT post_id) AS n_posts
        FROM mentions GROUP BY ALL)""",
    """SELECT own.*, coalesce(earlier.n_posts, 0) AS n_before
       FROM counts own LEFT JOIN counts earlier
         ON earlier.term = own.term AND earlier.window_start + to_minutes(10) = own.window_start
       WHERE own.n_posts >= 5 AND own.n_posts > 3 * n_before""",
)

STREAM_ASSIGN_CLUSTERS = statement(
    sql.ONE_HOP,
    sql.frozen_weights(
        f"(SELECT row_number() OVER () AS doc_id, * FROM {sql.cleaned_posts()})", "_new"
    ),
    "seed_units AS (FROM units WHERE doc_id IN (SELECT src FROM seeds))",
    f"matches AS (FROM {sql.scores('units_new', 'seed_units')} WHERE overlap > 0.2)",
    """SELECT post_id, received_at, count(dst) AS n_seeds, min(dst) AS cluster_id,
              arg_min(overlap, dst) AS score
       FROM docs_new LEFT JOIN matches ON src = doc_id GROUP BY doc_id, post_id, received_at""",
)

STREAM_FIRST_MENTIONS = statement(
    sql.WEIGHTS,
    sql.frozen_weights(sql.FRESH_LINES, "_new"),
    sql.edges("_new"),
    f"matches AS (FROM {sql.scores('units_new')} WHERE overlap > 0.2)",
    """counts AS (
        SELECT doc_id, (SELECT count(*) FROM matches WHERE src = line.doc_id) AS n_corpus,
               (SELECT count(*) FROM arcs_new JOIN docs_new other ON other.doc_id = dst
                WHERE src = line.doc_id AND (other.stored_at, dst) < (line.stored_at, src))
                   AS n_earlier
        FROM docs_new line)""",
    """SELECT counts.*, n_neighbors > 0 AND n_corpus + n_earlier = 0 AS is_first
       FROM counts JOIN density_new USING (doc_id)""",
)
