"""DuckDB SQL equivalents of the queries in `weights`."""

from storyweave.plans import common_sql as sql
from storyweave.plans.common_sql import TOKENS, WEIGHTS, statement

_KEPT_TEXT = """trim(
    regexp_replace(regexp_replace(text, '[^ ]*http[^ ]*', '', 'g'), ' +', ' ', 'g'), ' ')"""

_BY_WEIGHT = "round(weight, 9) DESC, term"

LINK_FREE_LINES = f"SELECT doc_id, {_KEPT_TEXT} AS kept_text FROM corpus_lines"

LINE_TOKENS = f"""
    SELECT doc_id, unnest(range(len(words)))::INTEGER AS position, unnest(words) AS token
    FROM (SELECT doc_id, {TOKENS} AS words FROM corpus_lines)"""

TOKENIZE_LINES = f"""
    SELECT doc_id, {_KEPT_TEXT} AS kept_text,
           coalesce(array_to_string({TOKENS}, ' '), '') AS tokens, len({TOKENS}) AS n_tokens
    FROM corpus_lines"""

CORPUS_COUNT = "SELECT count(*) AS n_docs FROM corpus_lines"

CORPUS_SUMMARY = statement(
    WEIGHTS,
    """SELECT count(*) AS n_docs, count(*) FILTER (text = '') AS n_empty,
              count(*) FILTER (len(words) = 0) AS n_tokenless,
              coalesce(sum(len(words)), 0)::BIGINT AS n_tokens,
              (SELECT count(*) FROM idf) AS n_terms,
              (SELECT count(*) FROM idf WHERE df = 1) AS n_single_terms,
              coalesce(max(len(words)), 0) AS max_tokens
       FROM docs""",
)

TERM_FREQUENCY = statement(WEIGHTS, "SELECT doc_id, term, n, tf FROM tf")

DOCUMENT_FREQUENCY = statement(WEIGHTS, "SELECT term, df FROM idf")

INVERSE_DOCUMENT_FREQUENCY = statement(WEIGHTS, "SELECT term, df, idf FROM idf")

TFIDF_WEIGHTS = statement(WEIGHTS, "SELECT doc_id, term, tf, idf, weight FROM weights")

VECTOR_NORMS = statement(
    WEIGHTS,
    """SELECT doc_id, coalesce(sqrt(sum(weight * weight)), 0) AS norm
       FROM docs LEFT JOIN weights USING (doc_id) GROUP BY doc_id""",
)

DOCUMENT_VECTORS = statement(
    WEIGHTS,
    """SELECT doc_id, text, coalesce(string_agg(term, ' ' ORDER BY term), '') AS terms,
              count(term) AS n_terms, coalesce(sum(weight), 0) AS weight_sum,
              coalesce(sqrt(sum(weight * weight)), 0) AS norm
       FROM docs LEFT JOIN weights USING (doc_id) GROUP BY doc_id, text""",
)

LINE_TOP_TERMS = statement(
    WEIGHTS,
    f"""SELECT doc_id, rank, term, weight
        FROM {sql.top("FROM weights WHERE weight > 0", "doc_id", _BY_WEIGHT, 3)}""",
)

WEIGH_FRESH_LINES = statement(
    WEIGHTS,
    sql.frozen_weights(sql.FRESH_LINES, "_fresh"),
    "SELECT * FROM weights_fresh",
)

_AUTHORS = f"""(
    SELECT user_id AS doc_id, flatten(list({TOKENS})) AS pool
    FROM {sql.cleaned_posts(sql.DEDUPLICATED_POSTS)} GROUP BY user_id)"""

AUTHOR_TOP_TERMS = statement(
    sql.weights(_AUTHORS, tokens="pool"),
    f"""SELECT doc_id AS user_id, rank, term, n, weight
        FROM {sql.top("FROM weights WHERE weight > 0", "doc_id", _BY_WEIGHT, 5)}""",
)
