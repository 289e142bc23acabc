"""Test the size of the classifier's per-task aggregation state. All texts are synthetic."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from storyweave.models import classifier
from storyweave.operators.corpus import index_corpus
from tests.samples import make_small_vocabulary_texts
from tests.support import force_large_input_paths, documents, rows, spy


def test_each_task_aggregates_only_its_own_documents(spark, monkeypatch):
    docs_df = documents(spark, make_small_vocabulary_texts(600))
    corpus = index_corpus(docs_df)
    labels_df = docs_df.selectExpr("doc_id", "string(doc_id % 8) AS category")
    model = classifier.CentroidClassifier.fit(corpus, labels_df)
    materialize_spy = spy(monkeypatch, classifier, "materialize")
    with force_large_input_paths(spark, 1000):
        model.predict(corpus)
        partition_sizes = Counter(
            rows(materialize_spy.call_args.args[0].select(F.spark_partition_id()))
        )
    assert partition_sizes.total() == 600 * 8
    assert max(partition_sizes.values()) <= 1000
