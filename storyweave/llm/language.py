"""Language identification: logistic regression on TF-IDF vectors of character n-grams.

Spark counts n-grams across all labeled documents and draws a bounded, stratified sample with an
equal quota per language. The weights are trained on that sample using FTRL with elastic net
regularization, and the temperature is calibrated on a holdout split of it. Prediction takes a
single pass with no shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storyweave.llm.columns import AliasedTable
from storyweave.llm.ftrl import (
    Ftrl,
    SparseRows,
    SparseWeights,
    fit_temperature,
    log_softmax,
)
from storyweave.llm.text_batches import limit_arrow_batch_bytes
from storyweave.operators.batches import chunk_by_cost
from storyweave.operators.skew import top_per_group
from storyweave.sources.scratch import materialize
from storyweave.sources.tables import publish

UNDETERMINED = "und"
LETTER = r"\p{L}"
LONGEST_NGRAM = 3
FEATURE_BITS = 18
N_FEATURES = 1 << FEATURE_BITS
# Fibonacci hashing multiplier: 2^32 divided by the golden ratio.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
CHARS_PER_STEP = 1 << 20
# Texts are hashed in groups that fit in the CPU cache. A fixed overhead per text caps the number of
# texts in a group, so a text index and a feature index can be packed into 32 bits.
GROUP_BYTES = 1 << 16
BYTES_PER_TEXT = 8

MAX_EXAMPLES = 8_000
CALIBRATE_ON_EVERY = 5
MIN_SCORE = 0.5

_FITTED = "languages array<string>, cells array<long>, values array<double>, temperature double"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. `weights` holds only nonzero (feature, language) entries."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: SparseWeights
    temperature: float

    @classmethod
    def of_row(cls, model_row: pa.Table, idf: np.ndarray) -> LanguageModel:
        languages, cells, values, temperature = (
            column.to_numpy()[0] for column in model_row.columns
        )
        weights = SparseWeights(cells, values, (N_FEATURES, len(languages)))
        return cls(tuple(languages), idf, weights, float(temperature))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        model_row = (
            spark.read.schema(f"{_FITTED}, idf array<float>").parquet(path).toArrow()
        )
        return cls.of_row(model_row.drop_columns("idf"), model_row["idf"].to_numpy()[0])

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to `path`, overwriting any existing one. Read it back with `load`."""
        row = _serialize_model(self.languages, self.weights, self.temperature) | {
            "idf": [self.idf]
        }
        publish(spark.createDataFrame(pa.table(row)), path)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return (lang_pred, score) for each text."""
        labels = np.array([*self.languages, UNDETERMINED], object)
        label_ids = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        for indices, group in (
            _batch_texts(texts, len(self.languages)) if self.languages else ()
        ):
            logits = self.weights.batch_logits(tfidf_vectors(group, self.idf))
            probs = np.exp(log_softmax(logits / self.temperature))
            label_ids[indices], scores[indices] = probs.argmax(axis=1), probs.max(
                axis=1
            )
        columns = pa.array(labels[label_ids], pa.string()), scores
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def fit_language_model(
    labeled_df: DataFrame, max_examples: int = MAX_EXAMPLES, learner: Ftrl = Ftrl()
) -> LanguageModel:
    """Train on the rows of `labeled_df` with a non-null `lang` and a `text` containing a letter.

    Document frequencies are computed over all such rows. The classifier uses at most `max_examples`
    distinct rows, sampled by content hash so the model is independent of row order. If there are no
    valid rows, the model has no languages. Up to `max_examples` languages are supported.
    """
    limit_arrow_batch_bytes(labeled_df.sparkSession)
    valid_df = labeled_df.select("lang", "text").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(LETTER)
    )
    n_languages = labeled_df.select("lang").dropna().distinct().count()
    if n_languages > max_examples:
        raise ValueError(
            f"raise max_examples: it leaves no example for some of {n_languages} languages"
        )
    idf = _compute_idf(valid_df)
    examples_df = _sample_examples(valid_df, max_examples // max(n_languages, 1), idf)
    # Train on the bounded sample in a single task; only the sparse model returns to the driver.
    model_row = (
        examples_df.repartition(1)
        .mapInArrow(partial(_fit, learner=learner), _FITTED)
        .toArrow()
    )
    if not len(model_row):
        return LanguageModel(
            (), idf, SparseWeights(np.zeros(0, int), np.zeros(0), (0, 0)), 1.0
        )
    return LanguageModel.of_row(model_row, idf)


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its calibrated probability `score`, based only on each row's full text.

    Null text and text without letters get `und` with score 0, as does all text if the model had no
    training data. Ties resolve to the language that sorts first. Duplicate rows are preserved,
    empty input returns no rows, and the two added columns overwrite any of the same name.
    """
    source = AliasedTable(docs)
    return source.restore(_predict(source, model), "lang_pred", "score")


def filter_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows predicted as one of `languages` (default: any) with a score >= `min_score`.

    Rows are returned unchanged. If the model has no languages, log a warning and keep every text
    containing a letter. Raise ValueError if a requested language is not in the model.
    """
    source = AliasedTable(docs)
    if unknown := set(languages or ()).difference(model.languages):
        raise ValueError(f"the model does not know the languages {sorted(unknown)}")
    if not model.languages:
        log.warning("No language was learnt, so every text with a letter is kept")
        return source.restore(source.rows.filter(source["text"].rlike(LETTER)))
    is_allowed = F.col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    return source.restore(
        _predict(source, model).filter(is_allowed & (F.col("score") >= min_score))
    )


def count_ngrams(texts: Sequence[str]) -> SparseRows:
    """Count hashed n-grams for each text in a group, after lowercasing and padding with spaces."""
    padded = [f" {text.lower()} " for text in texts]
    joined_text = "".join(padded)
    edges = np.cumsum([0, *map(len, padded)])
    keys, counts = np.unique(
        _extract_ngram_keys(joined_text, edges, 0), return_counts=True
    )
    for start in range(CHARS_PER_STEP, len(joined_text), CHARS_PER_STEP):
        new_keys, new_counts = np.unique(
            _extract_ngram_keys(joined_text, edges, start), return_counts=True
        )
        keys, inverse = np.unique(np.append(keys, new_keys), return_inverse=True)
        counts = np.bincount(inverse, np.append(counts, new_counts))
    lengths = np.diff(np.searchsorted(keys, np.arange(len(texts) + 1) << FEATURE_BITS))
    return SparseRows(lengths, keys % N_FEATURES, counts)


def tfidf_vectors(texts: Sequence[str], idf: np.ndarray) -> SparseRows:
    """Return L2-normalized TF-IDF vectors with sublinear term frequency (1 + log count)."""
    rows = count_ngrams(texts)
    values = (1 + np.log(rows.values, dtype=np.float32)) * idf[rows.features]
    norms = np.sqrt(np.add.reduceat(values * values, rows.offsets[:-1]))
    return rows._replace(values=values / norms.repeat(rows.lengths))


def _batch_texts(
    texts: pa.Array, n_outputs: int = 0
) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Yield the indices and values of non-null `texts` in size-bounded groups."""
    valid_indices = np.flatnonzero(texts.is_valid())
    sizes = pc.binary_length(texts).drop_null().to_numpy() + BYTES_PER_TEXT + n_outputs
    for chunk in chunk_by_cost(sizes, GROUP_BYTES):
        yield valid_indices[chunk], texts.take(valid_indices[chunk]).to_pylist()


def _extract_ngram_keys(joined_text: str, edges: np.ndarray, first: int) -> np.ndarray:
    """Return packed (text index, feature) keys for n-grams starting in the chunk at `first`."""
    chunk = joined_text[first : first + CHARS_PER_STEP + LONGEST_NGRAM - 1]
    code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
    text_prefixes = np.arange(len(edges) - 1, dtype=np.uint32) << FEATURE_BITS
    key_prefixes = text_prefixes.repeat(np.diff(edges.clip(first, first + len(chunk))))
    hashes = np.ones(len(code_points) + 1, np.uint32) * HASH_MULTIPLIER
    key_arrays = []
    for offset in range(LONGEST_NGRAM):
        hashes = (hashes[:-1] ^ code_points[offset:]) * HASH_MULTIPLIER
        n = min(len(hashes), CHARS_PER_STEP)
        keys = key_prefixes[:n] | hashes[:n] >> (32 - FEATURE_BITS)
        key_arrays.append(keys[key_prefixes[:n] == key_prefixes[offset : offset + n]])
    return np.concatenate(key_arrays).view(np.int32)


def _compute_idf(docs: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # An extra feature, present in every document, tracks the total document count.
        counts = np.zeros(N_FEATURES + 1, np.int64)
        for batch in batches:
            counts[N_FEATURES] += len(batch)
            for _, group in _batch_texts(batch.column(0)):
                np.add.at(counts, count_ngrams(group).features, 1)
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "df": counts[counts > 0]}
        )

    partial_counts_df = docs.select("text").mapInArrow(
        count_doc_freqs, "feature long, df long"
    )
    totals = partial_counts_df.groupBy("feature").agg(F.sum("df").alias("df")).toArrow()
    doc_freq = np.zeros(N_FEATURES + 1)
    doc_freq[totals["feature"].to_numpy()] = totals["df"].to_numpy()
    return (
        1 + np.log((1 + doc_freq[N_FEATURES]) / (1 + doc_freq[:N_FEATURES]))
    ).astype(np.float32)


def _sample_examples(
    docs: DataFrame, max_per_language: int, idf: np.ndarray
) -> DataFrame:
    """Sample and vectorize the documents with the smallest hashes in each language.

    Returns (lang, rank, turn, features, values), where `turn` is a pseudorandom sort key.
    """

    @F.arrow_udf("features array<int>, values array<float>")
    def vectorize(texts: pa.Array) -> pa.Array:
        groups = (tfidf_vectors(group, idf) for _, group in _batch_texts(texts))
        rows = SparseRows(*map(np.concatenate, zip(*groups)))
        list_arrays = (
            pa.ListArray.from_arrays(rows.offsets, entries) for entries in rows[1:]
        )
        return pa.StructArray.from_arrays(list_arrays, ["features", "values"])

    hashed_df = docs.withColumn("draw", F.xxhash64("lang", "text"))
    ranked_df = top_per_group(
        hashed_df.select("lang", "draw").distinct(), "lang", "draw", max_per_language
    )
    sampled_df = hashed_df.join(
        F.broadcast(materialize(ranked_df, "examples")), ["lang", "draw"]
    )
    examples_df = sampled_df.dropDuplicates(["lang", "draw"]).select(
        "lang",
        "rank",
        F.xxhash64("draw").alias("turn"),
        vectorize("text").alias("vector"),
    )
    return examples_df.select("lang", "rank", "turn", "vector.*")


def _fit(batches: Iterator[pa.RecordBatch], learner: Ftrl) -> Iterator[pa.RecordBatch]:
    if not (all_batches := list(batches)):
        return
    examples = pa.Table.from_batches(all_batches)
    languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    # Use zero-copy views of the Arrow buffers, since the worker would retain memory used by copies.
    vectors = [
        (features.values.to_numpy(), values.values.to_numpy())
        for features, values in zip(examples["features"], examples["values"])
    ]
    order = np.argsort(examples["turn"].to_numpy())
    is_holdout = examples["rank"].to_numpy()[order] % CALIBRATE_ON_EVERY == 0
    train_idx = order[~is_holdout]
    holdout_idx = order[is_holdout]

    shape = N_FEATURES, len(languages)
    weights = learner.fit([vectors[i] for i in train_idx], labels[train_idx], shape)
    logits = np.array([weights.logits(vectors[i]) for i in holdout_idx])
    yield pa.record_batch(
        _serialize_model(
            languages, weights, fit_temperature(logits, labels[holdout_idx])
        )
    )


def _serialize_model(
    languages: Collection[str], weights: SparseWeights, temperature: float
) -> dict:
    return {
        "languages": pa.array([list(languages)], pa.list_(pa.string())),
        "cells": [weights.cells],
        "values": [weights.values],
        "temperature": [temperature],
    }


def _predict(source: AliasedTable, model: LanguageModel) -> DataFrame:
    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return model.predict(texts)

    limit_arrow_batch_bytes(source.rows.sparkSession)
    prediction = predict(F.when(source["text"].rlike(LETTER), source["text"]))
    return source.rows.withColumn("prediction", prediction).select("*", "prediction.*")
