"""Score document pairs and learn a similarity threshold from labelled pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyweave.functions import vectors
from storyweave.operators.graph import with_ends
from storyweave.operators.similarity import DEFAULT_EPS
from storyweave.operators.skew import top_per_group
from storyweave.operators.weighting import document_vectors, tfidf_weights
from storyweave.sources.scratch import materialize

# The threshold grid search uses a step size of 1 / THRESHOLD_STEPS.
THRESHOLD_STEPS = 100


def pair_similarity(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add `n_shared`, `overlap` and `cosine` to `pairs` (src, dst) of `docs`.

    Both scores are null if either vector has zero norm. All three columns are null if either id is
    missing from `docs`.
    """
    doc_vectors = document_vectors(
        docs.select("doc_id"), tfidf_weights(docs)
    ).selectExpr(
        "doc_id AS id",
        "map_keys(vector) AS terms",
        "map_values(vector) AS weights",
        f"nullif({vectors.squared_norm('map_values(vector)')}, 0) AS mass",
    )
    shared_sql = vectors.shared_entries(
        "src_terms", "src_weights", "dst_terms", "dst_weights"
    )
    aligned = with_ends(
        pairs, pairs.count(), materialize(doc_vectors, "vectors"), "left"
    ).selectExpr(
        *pairs.columns,
        "src_mass",
        "dst_mass",
        f"explode(array({shared_sql})) AS shared",
    )
    xy = f"{vectors.dot('shared.x', 'shared.y')} / sqrt(src_mass * dst_mass)"
    xx = f"{vectors.squared_norm('shared.x')} / src_mass"
    yy = f"{vectors.squared_norm('shared.y')} / dst_mass"
    return aligned.selectExpr(
        *pairs.columns,
        "bigint(array_size(shared)) AS n_shared",
        f"{vectors.overlap(xy, xx, yy)} AS overlap",
        f"{xy} AS cosine",
    )


def learn_threshold(
    scored_pairs: DataFrame, default_eps: float = DEFAULT_EPS
) -> DataFrame:
    """Find the threshold that maximizes training F1 for each metric; ties go to the largest.

    `scored_pairs` has overlap, cosine, the label `same_topic` and a `fold` of "train" or "test".
    Returns (metric, threshold, train_f1, test_f1, default_test_f1).
    """
    n_steps = THRESHOLD_STEPS
    scores = scored_pairs.filter("same_topic IS NOT NULL").selectExpr(
        "fold",
        "same_topic",
        "stack(2, 'overlap', overlap, 'cosine', cosine) AS (metric, score)",
    )
    # A pair is predicted positive at its `step` and below. Decimals keep the comparison exact.
    max_step_sql = f"ceil(CAST({vectors.round_for_ranking('score')} AS decimal(12, 9)) * {n_steps}) - 1"
    binned_labels = scores.filter("score IS NOT NULL").selectExpr(
        "metric", f"bigint({max_step_sql}) AS step", "fold", "same_topic"
    )
    grid = scored_pairs.sparkSession.range(1, n_steps, numPartitions=1).selectExpr(
        "explode(array('overlap', 'cosine'))", "id", "NULL", "NULL"
    )
    folds = ("train", "test")
    histogram = (
        binned_labels.union(grid)
        .groupBy("metric", "step")
        .agg(
            *(F.expr(f"count_if(fold = '{fold}') AS {fold}_pairs") for fold in folds),
            *(
                F.expr(f"count_if(fold = '{fold}' AND same_topic) AS {fold}_true")
                for fold in folds
            ),
        )
    )
    cumulative_window = "OVER (PARTITION BY metric ORDER BY step DESC)"
    metric_window = "OVER (PARTITION BY metric)"

    def f1_sql(fold: str) -> str:
        denominator = (
            f"sum({fold}_pairs) {cumulative_window} + sum({fold}_true) {metric_window}"
        )
        return f"coalesce(try_divide(2 * sum({fold}_true) {cumulative_window}, {denominator}), 0)"

    curves = histogram.selectExpr(
        "metric", "step", *(f"{f1_sql(fold)} AS {fold}_f1" for fold in folds)
    )
    default_f1_sql = f"if(step = {round(default_eps * n_steps)}, test_f1, NULL)"
    curves = curves.selectExpr(
        "*", f"max({default_f1_sql}) {metric_window} AS default_test_f1"
    )
    best = top_per_group(
        curves.filter(f"step BETWEEN 1 AND {n_steps - 1}"),
        "metric",
        "train_f1 DESC, step DESC",
        1,
    )
    return best.selectExpr(
        "metric",
        f"step / {n_steps} AS threshold",
        "train_f1",
        "test_f1",
        "default_test_f1",
    )
