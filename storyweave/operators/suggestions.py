"""Suggest additional keywords for tracked lists using the log-likelihood ratio (Dunning, 1993)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyweave.functions import text
from storyweave.operators.keywords import match_keyword_lists
from storyweave.operators.skew import lookup, top_per_group
from storyweave.sources.scratch import materialize_and_count, measure

DEFAULT_SUGGESTIONS = 10
SCORE_DECIMALS = 6


def suggest_keywords(
    posts: DataFrame, keywords: DataFrame, k: int = DEFAULT_SUGGESTIONS
) -> DataFrame:
    """Return the top `k` new terms per list as (list_name, rank, term, n_kept, n_missed, score).

    Each list in `keywords` splits `posts` (text) into matched (kept) and unmatched (missed) posts.
    A term is suggested if it occurs in at least one unmatched post and in a larger fraction of the
    matched posts than of the unmatched ones. The score measures the statistical significance of
    that difference. Lists that match all posts or none produce no rows.
    """
    tokenized = posts.selectExpr("text", f"{text.terms_with_sentinel('text')} AS terms")
    posts, n_posts = materialize_and_count(tokenized, "posts")
    doc_frequencies = posts.selectExpr("explode(terms) AS term").groupBy("term").count()
    # Lists without keywords match every post, so they can be skipped.
    matched_posts = match_keyword_lists(posts, keywords.filter("keyword != ''"))
    by_term = matched_posts.selectExpr("list_name", "explode(terms) AS term").groupBy(
        "list_name", "term"
    )
    term_counts, metrics = measure(
        by_term.agg(F.expr("count(*) AS n_kept")),
        "kept",
        n="count(*)",
        lists="count_if(term = '')",
    )
    list_totals = term_counts.filter("term = ''").selectExpr(
        "list_name", "n_kept AS all_kept", f"{n_posts} - n_kept AS all_missed"
    )
    with_totals = lookup(
        term_counts, list_totals, ["list_name"], spread_by="term", heaviest=metrics["n"]
    )
    skew_options = {
        "spread_by": "list_name",
        "heaviest": metrics["lists"],
        "counted": term_counts,
    }
    contingency_tables = lookup(
        with_totals, doc_frequencies.toDF("term", "df"), ["term"], **skew_options
    ).selectExpr("*", "df - n_kept AS n_missed")
    is_overrepresented = "CAST(n_kept AS decimal(19)) * all_missed > CAST(n_missed AS decimal(19)) * all_kept"
    scored = contingency_tables.filter(
        f"n_missed > 0 AND {is_overrepresented}"
    ).withColumn("score", F.expr(_log_likelihood_ratio_sql(n_posts)))
    top_terms = top_per_group(
        scored, "list_name", f"round(score, {SCORE_DECIMALS}) DESC, term", k
    )
    return top_terms.select("list_name", "rank", "term", "n_kept", "n_missed", "score")


def _log_likelihood_ratio_sql(n_posts: int) -> str:
    cells = (
        ("n_kept", "all_kept", "df"),
        ("n_missed", "all_missed", "df"),
        ("(all_kept - n_kept)", "all_kept", f"({n_posts} - df)"),
        ("(all_missed - n_missed)", "all_missed", f"({n_posts} - df)"),
    )
    cell_exprs = (
        f"if({count} > 0, {count} * ln({count} * {n_posts}D / (double({row_total}) * {col_total})), 0)"
        for count, row_total, col_total in cells
    )
    return f"2 * ({' + '.join(cell_exprs)})"
