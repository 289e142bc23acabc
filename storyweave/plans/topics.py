"""Queries that fit a model on the corpus, save it and apply it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storyweave.models import classifier, kmeans, latent, mixtures
from storyweave.models.classifier import CentroidClassifier
from storyweave.operators.weighting import top_terms
from storyweave.plans.inputs import corpus_lines, load_indexed_corpus, labels
from storyweave.sources.scratch import output_folder
from storyweave.sources.tables import publish

log = logging.getLogger(__name__)


def kmeans_topics(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 8
) -> DataFrame:
    """Cluster all lines into `k` topics with k-means and write centroids to `<output>/centres`."""
    model = kmeans.fit_kmeans_topics(load_indexed_corpus(spark, data_dir), k)
    publish(model.centres, f"{output_folder(spark, output)}/centres")
    return model.documents


def classify_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a classifier on the training labels and predict a category for each line.

    Writes the `model`, its `predictions` and their test-set `accuracy` under `output`.
    """
    output = output_folder(spark, output)
    corpus = load_indexed_corpus(spark, data_dir)
    CentroidClassifier.fit(corpus, labels(spark, data_dir, "train")).save(
        f"{output}/model"
    )
    predictions = publish(
        CentroidClassifier.load(spark, f"{output}/model").predict(corpus),
        f"{output}/predictions",
    )
    metrics = publish(
        classifier.accuracy(predictions, labels(spark, data_dir, "test")),
        f"{output}/accuracy",
    )
    log.info("On %s test lines the accuracy is %s", *metrics.first())
    return predictions


def latent_line_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 16
) -> DataFrame:
    """Project each line onto `k` latent components and write the basis to `<output>/directions`."""
    model = latent.fit_latent_space(load_indexed_corpus(spark, data_dir), k)
    publish(model.directions, f"{output_folder(spark, output)}/directions")
    coordinates = model.documents.selectExpr(
        "doc_id", "posexplode(vector) AS (place, value)"
    )
    return coordinates.selectExpr("doc_id", "place + 1 AS component", "value")


def topic_mixtures(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 8
) -> DataFrame:
    """Return each line's distribution over `k` topics, with each topic's most probable terms.

    Writes the full topic-term distributions to `<output>/topics`.
    """
    model = mixtures.fit_topic_mixtures(corpus_lines(spark, data_dir), k)
    topics = publish(model.topics, f"{output_folder(spark, output)}/topics")
    topic_labels = (
        top_terms(topics, "topic", 5, "probability")
        .groupBy("topic")
        .agg(
            F.expr(
                "array_join(sort_array(collect_list(struct(rank, term))).term, ' ') AS top_terms"
            )
        )
    )
    return model.documents.join(F.broadcast(topic_labels), "topic", "left").select(
        "doc_id", "topic", "share", "top_terms"
    )
