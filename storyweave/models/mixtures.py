"""Latent Dirichlet allocation (LDA): topics are term distributions, documents are topic mixtures.

Fitted with collapsed variational Bayes (Asuncion et al., UAI 2009). The state holds expected topic
counts for every (document, term) entry. Each step aggregates those counts by term and sends the
sums back to the blocks (see `blocked`), so neither documents nor vocabulary are ever collected.
No terms are dropped: common words, which say little about a topic, are only down-weighted.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyweave.functions.vectors import double
from storyweave.models.blocked import Block, BlockedMatrix, summed
from storyweave.models.kmeans import initialize_topics
from storyweave.operators.corpus import Corpus, index_corpus, compute_group_weights

# Dirichlet priors of the document-topic and topic-term distributions.
TOPIC_PRIOR = 0.1
TERM_PRIOR = 0.05

# Number of alternating updates of a document's mixture and its terms' topic counts per step.
INNER_STEPS = 8


class TopicMixtures(NamedTuple):
    """`documents` (doc_id, topic, share) and `topics` (topic, term, probability)."""

    documents: DataFrame
    topics: DataFrame


def fit_topic_mixtures(docs: DataFrame, k: int = 8, n_steps: int = 6) -> TopicMixtures:
    """Fit `k` topics on all terms of `docs`. A document without tokens gets a uniform mixture."""
    corpus = index_corpus(docs)
    matrix = BlockedMatrix(_init_mixtures(corpus, k), corpus.vectors.n_entries)
    matrix.update(lambda block: block.unit[:, None] * block.state[block.row])
    totals = matrix.total(_topic_totals, k)
    for _ in range(n_steps):
        totals = matrix.run_pass(
            _term_counts, partial(_update_topic_counts, totals=totals), _topic_totals, k
        )

    group_counts = matrix.by_id(
        lambda block: summed(block.row, block.state.T, len(block.ids))
    )
    documents = corpus.copies.per_document(group_counts).selectExpr(
        "doc_id",
        "aggregate(values, 0D, (total, n) -> total + n) AS mass",
        f"posexplode(coalesce(values, array_repeat(0D, {k}))) AS (topic, n)",
    )
    share_sql = (
        f"(n + {double(TOPIC_PRIOR)}) / (coalesce(mass, 0) + {double(k * TOPIC_PRIOR)})"
    )
    probability_sql = (
        f"(n + {double(TERM_PRIOR)}) / array({', '.join(map(double, totals))})[topic]"
    )
    topics = matrix.by_term(_term_counts).selectExpr(
        "term", "posexplode(values) AS (topic, n)"
    )
    return TopicMixtures(
        documents.selectExpr("doc_id", "topic", f"{share_sql} AS share"),
        topics.selectExpr("topic", "term", f"{probability_sql} AS probability"),
    )


def _init_mixtures(corpus: Corpus, k: int) -> DataFrame:
    """Return each duplicate group's IDF-weighted term counts and its initial topic mixture."""
    idf_sql = f"ln(1 + {corpus.n_docs} / df) / {double(math.log(2 + corpus.n_docs))}"
    entries_agg = F.expr(
        f"sort_array(collect_list(struct(term, n * {idf_sql} AS mass))) AS cells"
    )
    groups = (
        compute_group_weights(corpus.copies, corpus.vocabulary)
        .groupBy("id", "copies")
        .agg(entries_agg)
    )
    initial_topics = initialize_topics(corpus.vectors, k)
    one_hot_topics = initial_topics.by_id(
        lambda block: block.state[:, None] == np.arange(k)
    )
    initial_topics.release()
    return groups.join(one_hot_topics, "id", "left").selectExpr(
        "id",
        "copies",
        "cells.term AS terms",
        "cells.mass AS units",
        f"coalesce(values, array_repeat(1 / {k}, {k})) AS start",
    )


def _term_counts(block: Block) -> np.ndarray:
    return summed(
        block.column, block.state.T * block.copies[block.row], len(block.terms)
    )


def _topic_totals(block: Block) -> np.ndarray:
    """Return the block's contribution to each topic's total count, including the prior."""
    return block.copies[block.row] @ block.state + TERM_PRIOR * block.is_owned.sum()


def _update_topic_counts(
    block: Block, term_counts: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Recompute the expected topic counts for every entry in a block of complete documents.

    A document and its duplicates are excluded from the term counts used to score them. Otherwise
    its rare terms would lock it into its initial topic.
    """
    entry_counts = block.state
    global_counts = term_counts[block.column]
    doc_idx = block.row
    copies = block.copies[doc_idx, None]
    weights = block.unit[:, None]
    likelihood = (
        np.maximum(global_counts - copies * entry_counts, 0) + TERM_PRIOR
    ) / totals
    doc_offsets = np.searchsorted(doc_idx, np.arange(doc_idx[-1] + 1))
    mixture = np.ones((len(doc_offsets), len(totals)))
    for _ in range(INNER_STEPS):
        entry_counts = likelihood * mixture[doc_idx]
        entry_counts *= weights / entry_counts.sum(axis=1, keepdims=True)
        mixture = TOPIC_PRIOR + np.add.reduceat(entry_counts, doc_offsets)
    return entry_counts
