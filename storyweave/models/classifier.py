"""A nearest-centroid text classifier whose model is stored as tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storyweave.functions.vectors import round_for_ranking
from storyweave.operators.corpus import Corpus, entries
from storyweave.operators.skew import lookup
from storyweave.session import task_count
from storyweave.sources.scratch import materialize
from storyweave.sources.tables import publish_together


@dataclass(frozen=True)
class CentroidClassifier:
    """Represents each category by the sum of its training documents' unit vectors.

    `centroids` is (category, term, weight) and `categories` is (category, n_docs, norm).
    """

    centroids: DataFrame
    categories: DataFrame

    @classmethod
    def fit(cls, corpus: Corpus, labels: DataFrame) -> CentroidClassifier:
        """Train on `labels` (doc_id, category). Null categories and unknown ids are ignored."""
        labelled = corpus.copies.members().join(
            labels.filter("category IS NOT NULL"), "doc_id"
        )
        label_counts = materialize(
            labelled.groupBy("id", "category").agg(F.expr("count(*) AS n")), "votes"
        )
        term_entries = entries(
            corpus.vectors.frame.join(label_counts, "id"), "category", "n"
        )
        sums = term_entries.groupBy("category", "term").agg(
            F.expr("sum(n * unit) AS weight")
        )
        centroids = materialize(sums, "centroids")
        categories = (
            label_counts.unionByName(centroids, allowMissingColumns=True)
            .groupBy("category")
            .agg(
                F.expr("sum(n) AS n_docs"), F.expr("sqrt(sum(weight * weight)) AS norm")
            )
        )
        return cls(centroids, categories)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CentroidClassifier:
        centroids = spark.read.schema("category string, term string, weight double")
        categories = spark.read.schema("category string, n_docs bigint, norm double")
        return cls(
            centroids.parquet(f"{path}/centroids"),
            categories.parquet(f"{path}/categories"),
        )

    def save(self, path: str) -> None:
        publish_together(
            {"centroids": self.centroids, "categories": self.categories}, path
        )

    def predict(self, corpus: Corpus) -> DataFrame:
        """Return (doc_id, category) by highest cosine similarity, breaking ties by ascending name.

        A document that shares no term with the training set gets the most frequent category.
        """
        term_entries = entries(corpus.vectors.frame, "id").filter("unit > 0")
        skew_options = {"spread_by": "id", "heaviest": corpus.vectors.count}
        weights_agg = F.expr("collect_list(struct(category, weight)) AS weights")
        joined = lookup(
            term_entries,
            self.centroids.groupBy("term").agg(weights_agg),
            ["term"],
            **skew_options,
        )
        # Repartition by id first: aggregating in the join's partitions would keep a partial sum
        # for every (document, category) pair of a frequent term.
        n_rows = (
            corpus.vectors.n_entries + corpus.vectors.count * self.categories.count()
        )
        partitioned = joined.drop("term").repartition(
            task_count(term_entries.sparkSession, n_rows), "id"
        )
        dots = partitioned.selectExpr("id", "unit", "inline(weights)").groupBy(
            "id", "category"
        )
        dots = materialize(dots.agg(F.expr("sum(unit * weight) AS dot")), "dots")
        dots_with_norms = lookup(dots, self.categories, ["category"], **skew_options)
        best_categories = dots_with_norms.groupBy("id").agg(
            F.expr(
                f"min(struct(-{round_for_ranking('dot / norm')}, category)).category AS category"
            )
        )
        predictions = corpus.copies.per_document(best_categories).select(
            "doc_id", "category"
        )
        most_frequent = self.categories.orderBy(F.desc("n_docs"), "category").first()
        return (
            predictions.fillna(most_frequent.category, "category")
            if most_frequent
            else predictions
        )


def accuracy(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Evaluate `predictions` against non-null `labels`, returning one row (n_labelled, accuracy)."""
    ground_truth = labels.filter("category IS NOT NULL").selectExpr(
        "doc_id", "category AS truth"
    )
    return predictions.join(ground_truth, "doc_id").selectExpr(
        "count(*) AS n_labelled", "avg(double(category <=> truth)) AS accuracy"
    )
