"""Tests for fitted models against dense linear algebra and held-out labels."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from storyweave.models.classifier import CentroidClassifier
from storyweave.models.kmeans import fit_kmeans_topics
from storyweave.models.latent import fit_latent_space
from storyweave.models.mixtures import fit_topic_mixtures
from storyweave.operators.corpus import index_corpus
from storyweave.plans import topics
from tests import brute_force
from tests.samples import SMALL_CORPUS, WORDS, story_corpus
from tests.support import data_dir, documents, run_duckdb_query, frame, rows


@pytest.fixture(scope="module")
def texts():
    return dict(
        rows(
            run_duckdb_query(
                "SELECT doc_id, text FROM corpus_lines", data_dir("sf0.01")
            )
        )
    )


@pytest.fixture(scope="module")
def matrix(texts):
    return brute_force.build_normalized_matrix(texts)


def compute_centroid_similarities(vectors, labels, mask=slice(None)):
    classes = sorted(set(labels))
    centroids = np.array(
        [vectors[mask][labels == label].sum(axis=0) for label in classes]
    )
    return vectors @ (
        centroids / np.linalg.norm(centroids, axis=1, keepdims=True)
    ).T, np.array(classes)


def test_kmeans_converges_and_beats_round_robin_assignment(
    spark, tmp_path, texts, matrix
):
    actual = {
        doc_id: rest
        for doc_id, *rest in rows(
            topics.kmeans_topics(spark, data_dir("sf0.01"), str(tmp_path))
        )
    }
    is_nonzero = matrix[0].any(axis=1)
    assert [actual[doc_id][0] is not None for doc_id in texts] == is_nonzero.tolist()
    vectors = matrix[0][is_nonzero]
    labels, scores = map(
        np.array,
        zip(*(actual[doc_id] for doc_id in texts if actual[doc_id][0] is not None)),
    )
    index = np.arange(len(vectors))
    cosines = compute_centroid_similarities(vectors, labels)[0]
    assert scores == pytest.approx(cosines[index, labels])
    assert np.mean(cosines.max(axis=1) <= scores + 0.001) >= 0.95
    assert (
        scores.mean()
        >= 1.1
        * compute_centroid_similarities(vectors, index % 8)[0][index, index % 8].mean()
    )
    assert np.bincount(labels).max() < len(labels) / 3
    stored = (
        spark.read.parquet(f"{tmp_path}/centres")
        .filter("topic = 0")
        .select("term", "weight")
    )
    centroid = zip(matrix[1], vectors[labels == 0].mean(axis=0))
    assert dict(rows(stored)) == pytest.approx(
        {term: weight for term, weight in centroid if weight}
    )


def test_heavily_duplicated_text_occupies_only_one_topic(spark):
    lines = story_corpus(200) | dict.fromkeys(
        range(2000, 2100), "the one and only text"
    )
    sizes = rows(
        fit_kmeans_topics(index_corpus(documents(spark, lines)))
        .documents.dropna()
        .groupBy("topic")
        .count()
    )
    assert len(sizes) == 8
    assert max(n for _, n in sizes) < 150


def test_kmeans_with_fewer_lines_than_topics(spark):
    actual = rows(
        fit_kmeans_topics(index_corpus(documents(spark, SMALL_CORPUS))).documents
    )
    assert actual[0][1:] == actual[2][1:]
    assert [topic is None for _, topic, _ in actual] == [False] * 6 + [True] * 2


def test_latent_directions_are_orthonormal_and_near_optimal(
    spark, tmp_path, texts, matrix
):
    vectors, terms = matrix
    actual = {
        row[:2]: row[2]
        for row in rows(
            topics.latent_line_vectors(spark, data_dir("sf0.01"), str(tmp_path))
        )
    }
    stored = {
        row[:2]: row[2] for row in rows(spark.read.parquet(f"{tmp_path}/directions"))
    }
    embeddings = np.array(
        [[actual[doc_id, n] for n in range(1, 17)] for doc_id in texts]
    )
    directions = np.array([[stored[term, n] for n in range(1, 17)] for term in terms])
    assert np.allclose(directions.T @ directions, np.eye(16))
    assert np.allclose(vectors @ directions, embeddings)
    captured_energy = (embeddings**2).sum(axis=0)
    assert (np.diff(captured_energy) <= 0).all()
    assert (
        captured_energy.sum()
        >= 0.9 * np.linalg.eigvalsh(vectors @ vectors.T)[-16:].sum()
    )


def test_latent_components_beyond_matrix_rank_are_zero(spark):
    actual = fit_latent_space(index_corpus(documents(spark, SMALL_CORPUS))).documents
    embeddings = np.array([vector for _, vector in rows(actual)])
    vectors = brute_force.build_normalized_matrix(SMALL_CORPUS)[0]
    assert np.allclose(embeddings @ embeddings.T, vectors @ vectors.T)
    assert np.allclose(embeddings[:, 5:], 0)


def test_classifier_is_accurate_on_held_out_labels(spark, tmp_path, texts, matrix):
    input_dir, vectors = data_dir("sf0.01"), matrix[0]
    predicted = dict(rows(topics.classify_lines(spark, input_dir, str(tmp_path))))
    labels = {
        doc_id: rest
        for doc_id, *rest in rows(
            run_duckdb_query("FROM line_labels WHERE category NOTNULL", input_dir)
        )
    }
    y_true, fold = np.array([labels.get(doc_id, ("", "")) for doc_id in texts]).T
    cosines, classes = compute_centroid_similarities(
        vectors, y_true[fold == "train"], fold == "train"
    )
    y_pred = np.array([predicted[doc_id] for doc_id in texts])
    has_overlap = cosines.any(axis=1)
    assert (y_pred == classes[cosines.argmax(axis=1)])[has_overlap].all()
    assert set(y_pred[~has_overlap]) == {
        Counter(y_true[fold == "train"]).most_common(1)[0][0]
    }
    reported_accuracy = spark.read.parquet(f"{tmp_path}/accuracy").first().accuracy
    assert reported_accuracy == pytest.approx(
        np.mean((y_pred == y_true)[fold == "test"])
    )
    assert reported_accuracy > 0.5


def test_classifier_predicts_null_without_training_labels(spark):
    corpus = index_corpus(documents(spark, SMALL_CORPUS))
    labels = frame(
        spark, "doc_id long, category string", [(1, None), (99, "unknown line")]
    )
    assert rows(CentroidClassifier.fit(corpus, labels).predict(corpus)) == [
        (doc_id, None) for doc_id in SMALL_CORPUS
    ]


def test_topic_mixtures_recover_planted_topics(spark):
    rng = np.random.default_rng(0)
    topic_words = [WORDS[30 * topic :][:30] for topic in range(3)]
    texts = {
        doc_id: " ".join(["the", *rng.choice(topic_words[doc_id % 3], 8)])
        for doc_id in range(180)
    }
    texts |= {
        900: " ".join(topic_words[0][:10] + topic_words[1][:10]),
        901: "",
        902: None,
    }
    model = fit_topic_mixtures(documents(spark, texts), k=3)
    actual = {row[:2]: row[2] for row in rows(model.documents)}
    proportions = np.array(
        [[actual[doc_id, topic] for topic in range(3)] for doc_id in texts]
    )
    assert np.allclose(proportions.sum(axis=1), 1)
    topic_ids = proportions[:3].argmax(axis=1)
    assert sorted(topic_ids) == [0, 1, 2]
    assert np.mean(proportions[:180].argmax(axis=1) == np.tile(topic_ids, 60)) > 0.95
    assert proportions[180, topic_ids] == pytest.approx([0.5, 0.5, 0], abs=0.1)
    assert np.allclose(proportions[181:], 1 / 3)
    totals = model.topics.groupBy("topic").sum("probability")
    assert dict(rows(totals)) == pytest.approx({0: 1, 1: 1, 2: 1})


def test_topic_mixtures_keep_rarest_and_most_common_terms(spark):
    texts = {
        doc_id: f"the {WORDS[doc_id % 2]} {WORDS[2 + doc_id % 2]}"
        for doc_id in range(40)
    }
    model = fit_topic_mixtures(
        documents(spark, texts | {50: "the once", 51: "the"}), k=2, n_steps=1
    )
    terms = {term for _, term, probability in rows(model.topics) if probability > 0}
    assert terms == {"the", "once", *WORDS[:4]}
    assert rows(fit_topic_mixtures(documents(spark, {1: None}), 2, 1).documents) == [
        (1, 0, 0.5),
        (1, 1, 0.5),
    ]
