"""Test streaming jobs across micro-batches, including late data, failures and restarts."""

from __future__ import annotations

import json
import random
from collections import Counter
from functools import partial

import pyarrow.parquet as pq
import pytest

from storyweave.cli import main
from storyweave.operators.clustering import cluster_texts
from storyweave.operators.corpus import index_corpus
from storyweave.operators.keywords import match_keyword_lists
from storyweave.plans.posts_sql import FILTER_KEYWORDS
from storyweave.streaming import queries_sql as sql
from storyweave.streaming.archive import CurrentPosts, FeedIngest, PostArchive
from storyweave.streaming.clusters import GraphClusters
from storyweave.streaming.job import configure_writer
from storyweave.streaming.ledger import BatchLedger, BatchPreview
from storyweave.streaming.routing import ClusterRouter, FirstMentions, FrozenIndex
from storyweave.streaming.stories import Fading, LiveStories
from storyweave.streaming.terms import (
    DocumentFrequencies,
    FrequentTerms,
    PopularHashtags,
    TermBursts,
)
from tests import brute_force
from tests.samples import (
    WORDS,
    corpus_rows,
    post,
    post_stream,
    random_links,
    story_corpus,
)
from tests.streams import MicroBatchFileSource, run_and_fail_after, run_with_replay
from tests.support import (
    arrow_table,
    force_large_input_paths,
    assert_same_rows,
    at,
    documents,
    run_duckdb_query,
    frame,
    rows,
    write_tables,
)

# Synthetic feed with edits, deletes arriving before and after their posts, and malformed records.
MESSAGES = [
    {"delete": {"post_id": 3}},
    {"post_id": 1, "text": "first", "lang": "en"},
    {"post_id": 2, "text": "short-lived"},
    {"post_id": "x"},
    {"post_id": 3, "text": "already deleted"},
    {"post_id": 1, "text": None, "lang": "de"},
    {"delete": {"post_id": 2}},
    {"delete": {"post_id": 9}},
    {"post_id": 2, "text": "edited too late"},
    {"limit": {"missed": 1}},
]
FEED = [
    (offset, at(offset), json.dumps(message)) for offset, message in enumerate(MESSAGES)
]


def shuffled_batches(items, n_batches=3):
    shuffled = random.Random(0).sample(items, len(items))
    return [shuffled[batch_id::n_batches] for batch_id in range(n_batches)]


@pytest.mark.parametrize(
    "job, statement",
    [
        pytest.param(job, statement, id=job.__name__)
        for job, statement in [
            (PostArchive, sql.STREAM_POST_ARCHIVE),
            (BatchLedger, sql.STREAM_BATCH_LEDGER),
            (BatchPreview, sql.STREAM_BATCH_PREVIEW),
            (DocumentFrequencies, sql.STREAM_DOCUMENT_FREQUENCY),
            (PopularHashtags, sql.STREAM_POPULAR_HASHTAGS),
            (TermBursts, sql.STREAM_TERM_BURSTS),
        ]
    ],
)
def test_results_are_independent_of_order_batching_and_replay(
    spark, tmp_path, job, statement
):
    posts = post_stream()
    stream = MicroBatchFileSource(spark, tmp_path, "posts").land(
        *shuffled_batches(posts)
    )
    expected = run_duckdb_query(
        statement, write_tables(tmp_path / "tables", posts=posts)
    )
    assert len(expected)
    assert_same_rows(
        run_with_replay(partial(job, spark, f"{tmp_path}/job"), stream), expected
    )


def test_resumed_query_processes_new_files_in_table_directory(spark, tmp_path):
    posts = post_stream(40)
    table_dir = tmp_path / "posts.parquet"
    table_dir.mkdir()
    for batch_id, batch in enumerate(shuffled_batches(posts, 2)):
        pq.write_table(
            arrow_table("posts", batch), table_dir / f"part-{batch_id}.parquet"
        )
        main(
            [
                "query",
                "stream_post_archive",
                "--data",
                str(tmp_path),
                "--output",
                f"{tmp_path}/out",
            ]
        )
    expected = run_duckdb_query(
        sql.STREAM_POST_ARCHIVE, write_tables(tmp_path / "whole", posts=posts)
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out/result"), expected)


def test_watermark_drops_late_rows_for_closed_windows(spark, tmp_path):
    batches = [
        [post(post_id, second, "#tag")]
        for post_id, second in enumerate((0, 7200, 7201, 1))
    ]
    batches[2] += batches[1]
    make_job = partial(PopularHashtags, spark, f"{tmp_path}/job", lateness="10 minutes")
    counts_df = run_with_replay(
        make_job, MicroBatchFileSource(spark, tmp_path, "posts").land(*batches)
    ).select("window_start", "n_posts")
    assert dict(rows(counts_df)) == {at(-300): 1, at(0): 1, at(6900): 2, at(7200): 2}


@pytest.mark.parametrize("n_keywords", [10, 5000])
def test_keyword_matching_is_consistent_in_batch_and_streaming(
    spark, tmp_path, n_keywords
):
    posts = post_stream(20)
    words = [*WORDS, *(f"{word} {suffix}" for suffix in "tabdk" for word in WORDS)][
        :n_keywords
    ]
    keyword_rows = [
        ("news", "#NEWS"),
        *((f"list {n % 7}", word) for n, word in enumerate(words)),
    ]
    keyword_rows += [(f"all {n}", None) for n in range(n_keywords // 2)]
    input_dir = write_tables(
        tmp_path / "tables", posts=posts, track_keywords=keyword_rows
    )
    expected = run_duckdb_query(FILTER_KEYWORDS, input_dir)
    source = MicroBatchFileSource(spark, tmp_path, "posts")
    keywords_df = frame(spark, "track_keywords", keyword_rows)

    stream = match_keyword_lists(source.land(posts[:9], posts[9:]), keywords_df)
    configure_writer(stream.writeStream, str(tmp_path), None).start(
        f"{tmp_path}/hits"
    ).awaitTermination()
    batch_df = match_keyword_lists(frame(spark, "posts", posts), keywords_df)
    for actual_df in (spark.read.parquet(f"{tmp_path}/hits"), batch_df):
        assert_same_rows(actual_df.select(expected.column_names), expected)


def test_feed_is_ingested_exactly_once_across_restart(spark, tmp_path):
    source = MicroBatchFileSource(spark, tmp_path, "post_feed")
    ingest = FeedIngest(spark, f"{tmp_path}/job")
    ingest.run(source.land(FEED[:4]))
    assert ingest.run(source.land(FEED[4:])).count() == len(FEED)
    assert rows(ingest.posts().select("feed_offset")) == [(1,), (2,), (4,), (5,), (8,)]
    assert rows(ingest.quarantine()) == [FEED[3]]


@pytest.mark.parametrize("feed", [FEED, FEED[::-1]], ids=["in order", "reversed"])
def test_deleted_posts_are_never_restored(spark, tmp_path, feed):
    stream = MicroBatchFileSource(spark, tmp_path, "post_feed").land(
        feed[:3], feed[3:7], feed[7:]
    )
    assert rows(
        run_with_replay(partial(CurrentPosts, spark, f"{tmp_path}/job"), stream)
    ) == [(1, 5, None, "de")]


def test_frequent_terms_have_bounded_error_and_state_size(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        f"{WORDS[int(rng.paretovariate(0.7)) % 500]} {rng.choice(WORDS)}{rng.choice(WORDS)}"
        for _ in range(6000)
    ]
    texts += ["latecomer"] * 70 + [""] * 30
    posts = [post(n, n, text) for n, text in enumerate(texts)]
    make_job = partial(FrequentTerms, spark, f"{tmp_path}/job")
    actual = rows(
        run_with_replay(
            make_job,
            MicroBatchFileSource(spark, tmp_path, "posts").land(
                posts[:700], posts[700:4500], posts[4500:]
            ),
        )
    )
    exact_counts = Counter(term for text in texts for term in set(text.split()))
    assert {term for term, n in exact_counts.items() if n >= 61} <= {
        term for term, _, _ in actual
    }
    assert all(
        n_docs == 6100
        and abs(doc_freq - exact_counts[term]) <= 6
        and exact_counts[term] >= 49
        for term, doc_freq, n_docs in actual
    )
    assert make_job().journal.read("counters").count() < len(exact_counts) / 20


@pytest.mark.parametrize("through_postings", [False, True])
def test_posts_are_routed_to_stored_seeds(
    spark, tmp_path, monkeypatch, through_postings
):
    if through_postings:
        monkeypatch.setattr(
            "storyweave.streaming.routing.rows_per_task", lambda spark: 0
        )
    texts, posts = story_corpus(), post_stream()
    FrozenIndex.of_seeds(cluster_texts(documents(spark, texts))).save(
        f"{tmp_path}/seeds"
    )
    make_job = partial(
        ClusterRouter,
        spark,
        f"{tmp_path}/job",
        FrozenIndex.load(spark, f"{tmp_path}/seeds"),
    )
    actual_df = run_with_replay(
        make_job,
        MicroBatchFileSource(spark, tmp_path, "posts").land(
            *shuffled_batches(posts, 2), []
        ),
    )
    input_dir = write_tables(
        tmp_path / "tables", posts=posts, corpus_lines=corpus_rows(texts)
    )
    assert_same_rows(actual_df, run_duckdb_query(sql.STREAM_ASSIGN_CLUSTERS, input_dir))


def test_large_vocabulary_is_filtered_to_batch_terms(spark, tmp_path):
    texts = ["storm coast", "storm coast calm", "storm vote", "vote calm", ""]
    corpus = index_corpus(documents(spark, dict(enumerate(texts))))
    FrozenIndex.of_corpus(corpus).save(f"{tmp_path}/index")
    with force_large_input_paths(spark, 2):
        index = FrozenIndex.load(spark, f"{tmp_path}/index")
        vocab = index.vocabulary_for(
            documents(spark, {1: "Storm unheard", 2: "calm", 3: None})
        )
        assert (rows(vocab.terms), vocab.n_docs) == ([("calm", 2), ("storm", 3)], 5)
        assert rows(index.vocabulary_for(documents(spark, {})).terms) == []


def test_late_rows_correct_earlier_first_mention_results(spark, tmp_path):
    texts = story_corpus(40)
    duplicates = {
        1000 + n: ["brand new story", "brand new story told"][n % 4 == 0]
        for n in range(40)
    }
    new_rows = corpus_rows(story_corpus(70, seed=1) | duplicates)
    new_rows += new_rows[::9]
    corpus = index_corpus(documents(spark, texts))
    make_job = partial(
        FirstMentions,
        spark,
        f"{tmp_path}/job",
        FrozenIndex(corpus.vocabulary, corpus.vectors),
    )
    actual_df = run_with_replay(
        make_job,
        MicroBatchFileSource(spark, tmp_path, "fresh_lines").land(
            *shuffled_batches(new_rows)
        ),
    )
    input_dir = write_tables(
        tmp_path / "tables", fresh_lines=new_rows, corpus_lines=corpus_rows(texts)
    )
    assert_same_rows(actual_df, run_duckdb_query(sql.STREAM_FIRST_MENTIONS, input_dir))


def test_graph_clusters_match_dbscan_after_each_micro_batch(spark, tmp_path):
    source = MicroBatchFileSource(spark, tmp_path, "graph_links")
    seen_edges = []
    make_job = partial(GraphClusters, spark, f"{tmp_path}/job")
    edges = random_links()
    for batch in shuffled_batches(edges + [(dst, src) for src, dst in edges[::5]]):
        stream = source.land(batch)
        if not seen_edges:
            run_and_fail_after("process", make_job(), stream)
        seen_edges += batch
        summary_df = make_job().run(stream)
        adjacency = brute_force.build_adjacency(seen_edges)
        clusters = brute_force.dbscan(adjacency)
        expected = [
            (n, len(neighbors), clusters.get(n)) for n, neighbors in adjacency.items()
        ]
        assert_same_rows(make_job().assignments().drop("role"), expected)
    assert (-4, 44, 2, 45) in rows(summary_df)


def test_stories_are_created_merged_and_expired(spark, tmp_path):
    def make_batch(batch_id, second, *texts):
        noise = [" ".join(WORDS[200 * batch_id + 4 * n :][:4]) for n in range(30)]
        return [
            post(100 * batch_id + n, second, text)
            for n, text in enumerate([*texts, *noise])
        ]

    def run_batches(*batches):
        job = LiveStories(spark, f"{tmp_path}/job", Fading(half_life=100, floor=0.3))
        stories_df = job.run(source.land(*batches))
        return (
            rows(stories_df.select("cluster_id", "mass", "n_posts")),
            job.journal.read("clusters").count(),
        )

    source = MicroBatchFileSource(spark, tmp_path, "posts")
    storm = ["storm coast wind"] * 4 + ["coast storm rain"] * 4
    ferry = ["ferry port closed"] * 4
    assert run_batches(make_batch(1, 0, *storm, *ferry)) == (
        [(100, 8.0, 8), (108, 4.0, 4)],
        32,
    )
    both = "storm coast ferry port closed"
    assert run_batches(make_batch(2, 100, both, both, both), []) == (
        [(100, 9.0, 15)],
        61,
    )
    assert run_batches(make_batch(3, 1000, "quiet night", "quiet night")) == (
        [(300, 2.0, 2)],
        31,
    )


@pytest.mark.parametrize("n_batches", [1, 2])
def test_decayed_story_is_independent_of_batch_boundaries(spark, tmp_path, n_batches):
    old_posts = [post(n, 0, "storm coast wind") for n in range(100)]
    new_posts = [post(100, 5500, "quiet night"), post(7, 5400, "storm coast wind")]
    batches = [old_posts + new_posts] if n_batches == 1 else [old_posts, new_posts]
    stream = MicroBatchFileSource(spark, tmp_path, "posts").land(*batches)
    stories_df = LiveStories(spark, f"{tmp_path}/job").run(stream)
    expected = [(0, 100 * 0.5 ** (5500 / 1800), 100)]
    assert_same_rows(stories_df.select("cluster_id", "mass", "n_posts"), expected)


def test_centroid_retains_all_terms_until_they_decay(spark, tmp_path):
    def run_and_get_centroid_terms(*posts):
        job.run(source.land([*posts, post(-posts[0]["post_id"], 0, "chatter")]))
        (terms,), *_ = rows(
            job.journal.read("clusters").filter("id > 0").select("centre.term")
        )
        return set(terms)

    source = MicroBatchFileSource(spark, tmp_path, "posts")
    job = LiveStories(spark, f"{tmp_path}/job", Fading(half_life=100))
    assert run_and_get_centroid_terms(post(1, 0, " ".join(WORDS[:60]))) == set(
        WORDS[:60]
    )
    assert run_and_get_centroid_terms(post(2, 400, " ".join(WORDS[10:70]))) == set(
        WORDS[10:70]
    )


def test_component_merge_rewrites_only_smaller_component(spark, tmp_path):
    source = MicroBatchFileSource(spark, tmp_path, "graph_links")
    job = GraphClusters(spark, f"{tmp_path}/job")
    actual_df = job.run(
        source.land([(1, 2), *((100, leaf) for leaf in range(101, 400))], [(2, 399)])
    )
    assert rows(actual_df) == [(2, 3, 299, 301)]
    written_df = spark.read.parquet(f"{job.journal.step_folder(1)}/nodes")
    assert rows(written_df.select("id").distinct()) == [(1,), (2,), (399,)]
