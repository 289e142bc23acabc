from __future__ import annotations

import math
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from storyweave.llm import language
from storyweave.llm.ftrl import Ftrl, fit_temperature, log_softmax
from storyweave.llm.language import (
    filter_language,
    fit_language_model,
    predict_language,
)
from tests.llm.samples import create_docs_df, prose
from tests.support import rows, settings

SCHEMA = "doc_id bigint, text string, lang string"
# Synthetic languages, distinguished by their alphabets.
ALPHABETS = {"aa": "abcdefgo", "bb": "efghijko", "cc": "éñøßoпри"}
LABELLED_DOCS = [
    (100 * k + i, prose(12, 100 * k + i, alphabet), lang)
    for k, (lang, alphabet) in enumerate(ALPHABETS.items())
    for i in range(60 if k == 0 else 15)
]


def dense(weights) -> np.ndarray:
    matrix = np.zeros(weights.shape)
    matrix.flat[weights.cells] = weights.values
    return matrix


@pytest.fixture(scope="module")
def model(spark):
    invalid_docs = [(900, "no label", None), (901, None, "aa"), (902, "123", "zz")]
    return fit_language_model(
        create_docs_df(spark, LABELLED_DOCS + invalid_docs, SCHEMA)
    )


def test_predicts_unseen_texts_and_marks_texts_without_letters_undetermined(
    spark, model
):
    texts = {
        lang: prose(10, 999, alphabet).upper() for lang, alphabet in ALPHABETS.items()
    }
    # This text starts in "aa", so predicting "bb" requires reading past the prefix.
    texts["bb"] = f"{prose(300, 1, ALPHABETS['aa'])} {prose(5000, 2, 'hijk')}"
    docs = [
        (i, text, "wrong")
        for i, text in enumerate([*texts.values(), None, "", "12 + 3 😀"])
    ]
    predictions = rows(
        predict_language(create_docs_df(spark, docs, SCHEMA), model).drop(
            "text", "lang"
        )
    )
    assert [lang for _, lang, _ in predictions] == [*texts, "und", "und", "und"]
    assert all(0.5 < score <= 1 for *_, score in predictions[:3])
    assert all(score == 0 for *_, score in predictions[3:])


def test_filter_rejects_unknown_scripts_and_other_languages(spark, model):
    docs_df = create_docs_df(
        spark,
        [*LABELLED_DOCS[58:62], (1, "日本語の文章", None), (2, None, "aa")],
        SCHEMA,
    )
    assert rows(filter_language(docs_df, model)) == rows(LABELLED_DOCS[58:62])
    assert rows(filter_language(docs_df, model, ["bb"])) == rows(LABELLED_DOCS[60:62])


def test_idf_uses_all_rows_and_model_is_independent_of_row_order(spark, model):
    sampled_model = fit_language_model(
        create_docs_df(spark, LABELLED_DOCS, SCHEMA), max_examples=15
    )
    reordered_model = fit_language_model(
        create_docs_df(spark, LABELLED_DOCS[::-1], SCHEMA).coalesce(1), max_examples=15
    )
    assert sampled_model.languages == model.languages == tuple(ALPHABETS)
    assert np.array_equal(sampled_model.idf, model.idf)
    assert np.array_equal(dense(sampled_model.weights), dense(reordered_model.weights))
    doc_freqs = Counter(
        f
        for _, text, _ in LABELLED_DOCS
        for f in language.count_ngrams([text]).features
    )
    for feature, n in doc_freqs.most_common(50):
        assert model.idf[feature] == pytest.approx(
            1 + np.log((1 + len(LABELLED_DOCS)) / (1 + n))
        )


def test_model_trained_without_labels_predicts_undetermined(spark):
    docs_df = create_docs_df(spark, [(1, "some text", None)], SCHEMA)
    assert rows(predict_language(docs_df, fit_language_model(docs_df)))[0][-2:] == (
        "und",
        0.0,
    )


def test_ngram_counts_are_independent_of_chunk_size_and_batching(monkeypatch):
    texts = ["Abra cadabra é😀", "", "İ", "abra"]
    per_text_counts = [language.count_ngrams([text]) for text in texts]
    for text, counts in zip(texts, per_text_counts):
        padded = f" {text.lower()} "
        ngrams = Counter(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
        assert sorted(counts.values) == sorted(ngrams.values())
    for chunk_size in (1, 2, 4, 16, 1000):
        monkeypatch.setattr(language, "CHARS_PER_STEP", chunk_size)
        batch_counts = language.count_ngrams(texts)
        assert all(
            map(
                np.array_equal, batch_counts, map(np.concatenate, zip(*per_text_counts))
            )
        )


def test_batch_predictions_match_per_text_dense_reference(model):
    texts = [prose(i % 40, i, "aeiñkbп") for i in range(600)] + [""] * 20_000
    predictions = model.predict(pa.array([None, *texts])).to_pylist()
    weights = dense(model.weights)
    assert (
        predictions[0] == {"lang_pred": "und", "score": 0}
        and predictions[-1] == predictions[601]
    )
    for text, row in zip(texts[:601], predictions[1:]):
        _, features, counts = language.count_ngrams([text])
        tfidf = (1 + np.log(counts)) * model.idf[features]
        exp_logits = np.exp(
            tfidf @ weights[features] / np.linalg.norm(tfidf) / model.temperature
        )
        assert row["lang_pred"] == model.languages[exp_logits.argmax()]
        assert row["score"] == pytest.approx(
            exp_logits.max() / exp_logits.sum(), rel=1e-5
        )


def test_first_ftrl_step_matches_known_values():
    example = np.array([1]), np.array([1.0])
    weights = Ftrl(alpha=1, beta=1, l1=0.1, l2=0.5, epochs=1).fit(
        [example], [0], (2, 2)
    )
    assert dense(weights) == pytest.approx(np.array([[0, 0], [0.2, 0]]))


def test_fit_matches_per_coordinate_ftrl_reference():
    rng, optimizer = np.random.default_rng(0), Ftrl()
    vectors = [(rng.choice(60, 5, replace=False), rng.random(5)) for _ in range(40)]
    examples = list(zip(vectors, rng.integers(3, size=40)))
    linear_terms = {
        (f, label): 0.0 for (features, _), label in examples for f in features
    }
    squared_grad_sums = dict(linear_terms)

    def compute_weight(key):
        z = linear_terms.get(key, 0)
        scale = optimizer.beta + math.sqrt(squared_grad_sums.get(key, 0))
        thresholded = math.copysign(max(abs(z) - optimizer.l1, 0), -z)
        return thresholded / (scale / optimizer.alpha + optimizer.l2)

    def compute_logits(vector):
        return np.array(
            [sum(x * compute_weight((f, c)) for f, x in zip(*vector)) for c in range(3)]
        )

    for vector, label in examples * optimizer.epochs:
        probs = np.exp(compute_logits(vector)) / np.exp(compute_logits(vector)).sum()
        for (f, x), c in product(zip(*vector), range(3)):
            if (f, c) in linear_terms:
                gradient = x * (probs[c] - (c == label))
                prev_sum = squared_grad_sums[f, c]
                sigma = (
                    math.sqrt(prev_sum + gradient**2) - math.sqrt(prev_sum)
                ) / optimizer.alpha
                linear_terms[f, c] += gradient - sigma * compute_weight((f, c))
                squared_grad_sums[f, c] += gradient**2
    fitted = optimizer.fit(*zip(*examples), (60, 3))
    assert all(
        fitted.logits(vector) == pytest.approx(compute_logits(vector))
        for vector in vectors
    )


def test_weights_stay_sparse_with_hundreds_of_languages(spark):
    def make_alphabet(k):
        return "".join(chr(0x4E00 + 5 * k + n) for n in range(5))

    labelled_docs = [
        (k, prose(20, k, make_alphabet(k // 2)), f"l{k // 2}") for k in range(600)
    ]
    model = fit_language_model(create_docs_df(spark, labelled_docs, SCHEMA))
    predictions = model.predict(
        pa.array([prose(20, -1, make_alphabet(k)) for k in range(300)])
    )
    assert predictions.field("lang_pred").to_pylist() == [f"l{k}" for k in range(300)]
    assert len(model.weights.cells) < 100_000


def test_unlabelled_crawl_is_filtered_by_language_only_with_saved_model(
    spark, model, tmp_path
):
    crawl = [
        (1, LABELLED_DOCS[0][1], None),
        (2, "日本語の文章", None),
        (3, "123", None),
    ]
    docs_df = create_docs_df(spark, crawl, SCHEMA)
    assert rows(corpus_pipeline.identify_language(spark, docs_df, "")) == crawl[:2]
    model.save(spark, f"{tmp_path}/model")
    with settings(spark, {corpus_pipeline.LANGUAGE_MODEL: f"{tmp_path}/model"}):
        assert rows(corpus_pipeline.identify_language(spark, docs_df, "")) == crawl[:1]
    with pytest.raises(ValueError, match="does not know"):
        filter_language(docs_df, model, ["zz"])


def test_l1_penalty_removes_noise_features():
    rng = np.random.default_rng(0)
    labels = rng.integers(3, size=600)
    vectors = [
        (np.array([label, rng.integers(3, 200)]), np.ones(2)) for label in labels
    ]
    weights = dense(Ftrl(l1=1.5).fit(vectors, labels, (200, 3)))
    assert list(weights[:3].argmax(axis=1)) == [0, 1, 2] and not weights[3:].any()


def test_calibration_recovers_true_temperature():
    rng = np.random.default_rng(0)
    logits = 2 * rng.standard_normal((4000, 4))
    labels = np.array([rng.choice(4, p=probs) for probs in np.exp(log_softmax(logits))])
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
