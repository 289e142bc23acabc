"""Test incremental feed clustering against batch DBSCAN. All messages are synthetic."""

from __future__ import annotations

import json
import random

import pytest

from storyweave.sources.journal import Journal, retractable_table
from storyweave.streaming.connectivity import LiveComponents
from storyweave.streaming.feed_clusters import FeedClusters
from tests import brute_force
from tests.samples import WORDS, story_corpus
from tests.streams import MicroBatchFileSource, run_and_fail_after
from tests.support import (
    force_large_input_paths,
    assert_same_rows,
    documents,
    frame,
    rows,
)

CORPUS = {doc_id: f"{text} always" for doc_id, text in story_corpus().items()}


def said(post_id: int, text: str | None, **fields) -> dict:
    return {"post_id": post_id, "text": text, "lang": "en"} | fields


def make_delete_message(post_id: int) -> dict:
    return {"delete": {"post_id": post_id}}


def link(n: int) -> str:
    """Return the nth text in a chain, whose only neighbors are texts n - 1 and n + 1."""
    return f"x{WORDS[n]} x{WORDS[n + 1]}"


def reference_clusters(
    messages: dict[int, dict | str], min_pts: int = 3
) -> list[tuple]:
    valid_messages = [
        msg for _, msg in sorted(messages.items()) if isinstance(msg, dict)
    ]
    deleted_ids = {
        msg["delete"]["post_id"] for msg in valid_messages if "delete" in msg
    }
    latest_posts = {msg["post_id"]: msg for msg in valid_messages if "post_id" in msg}
    texts = {
        post_id: msg["text"]
        for post_id, msg in latest_posts.items()
        if post_id not in deleted_ids
        and msg["lang"] == "en"
        and not msg.get("is_repost")
    }
    weights = brute_force.vectors(texts, CORPUS)
    nonzero_ids = [post_id for post_id in weights if any(weights[post_id].values())]
    neighbors = brute_force.build_adjacency(brute_force.edges(weights), nonzero_ids)
    clusters = brute_force.dbscan(neighbors, min_pts)
    neighborhood_sizes = {
        post_id: len(neighbors[post_id]) + 1 if post_id in neighbors else 0
        for post_id in texts
    }
    non_core_roles = {
        post_id: "border" if post_id in clusters else "noise" for post_id in texts
    }
    return [
        (
            post_id,
            size,
            "core" if size >= min_pts else non_core_roles[post_id],
            clusters.get(post_id),
        )
        for post_id, size in neighborhood_sizes.items()
    ]


class FeedHarness:
    """Writes micro-batches and processes each with a new job that resumes from saved state."""

    def __init__(self, spark, folder, **settings):
        self._source = MicroBatchFileSource(spark, folder, "post_feed")
        self._settings = settings
        self._corpus = documents(spark, CORPUS)
        self._folder = folder / "job"
        self.messages = {}

    def job(self) -> FeedClusters:
        return FeedClusters.weighed_by(
            self._corpus, str(self._folder), **self._settings
        )

    def land(self, batch: dict[int, dict | str]):
        self.messages |= batch
        payloads = (
            msg if isinstance(msg, str) else json.dumps(msg) for msg in batch.values()
        )
        return self._source.land(
            [(offset, None, payload) for offset, payload in zip(batch, payloads)]
        )

    def clusters_after(self, stream) -> set[int]:
        expected = reference_clusters(self.messages, self._settings.get("min_pts", 3))
        assert_same_rows(self.job().run(stream), expected)
        return {cluster for *_, cluster in expected} - {None}


def test_clusters_split_merge_and_survive_failures(spark, tmp_path):
    feed = FeedHarness(spark, tmp_path)
    chain = {100 + n: said(n, link(n)) for n in range(11)}
    edge_cases = {
        120: make_delete_message(50),
        121: said(20, None),
        122: said(21, "always"),
        123: said(22, link(5), lang="fr"),
        124: '{"post_id": 23, "te',
        **{130 + n: said(30 + n, link(40)) for n in range(4)},
    }
    assert feed.clusters_after(feed.land(chain | edge_cases)) == {1, 30}

    # The bridge node and the first duplicate are deleted, one post arrives after its deletion, and
    # a stale version of another arrives late. The job fails after its own commit, so Spark replays
    # the micro-batch.
    stream = feed.land(
        {
            140: make_delete_message(5),
            141: make_delete_message(30),
            142: said(50, link(5)),
            9: said(2, ""),
        }
    )
    run_and_fail_after("process", feed.job(), stream)
    assert feed.clusters_after(stream) == {1, 7, 31}

    # Edits add a new bridge node, move one post into the duplicate group and drop another from it.
    edits = {
        150: said(22, link(5)),
        151: said(0, link(40)),
        152: said(31, "", is_repost=True),
    }
    assert feed.clusters_after(feed.land(edits | {153: said(3, link(3).upper())})) == {
        0,
        2,
    }


def test_random_feed_matches_reference_on_large_input_paths(spark, tmp_path):
    rng = random.Random(1)
    texts = list(story_corpus(90, seed=2).values())
    feed = FeedHarness(spark, tmp_path, min_pts=4, small_component=0)
    offsets = list(range(200))
    rng.shuffle(offsets)
    for batch_offsets, rows_per_task in ((offsets[:170], 10**6), (offsets[170:], 30)):
        posts = [said(rng.randrange(150), rng.choice(texts)) for _ in batch_offsets]
        messages = [
            make_delete_message(post["post_id"]) if rng.random() < 0.15 else post
            for post in posts
        ]
        with force_large_input_paths(spark, rows_per_task):
            assert feed.clusters_after(feed.land(dict(zip(batch_offsets, messages))))


class DynamicGraphHarness:
    """Adds and removes nodes over a fixed edge set, recording the rows each step invalidates."""

    def __init__(self, spark, folder, links: list[tuple], monkeypatch):
        tables = {
            "arcs": retractable_table("id bigint, other bigint", key="id")
        } | LiveComponents.tables
        self._journal = Journal(spark, str(folder), tables)
        self._links = links
        self._names = {}
        self._components = LiveComponents(self._journal, small=0)
        original_freed = self._components._freed

        def spy(changed):
            result = original_freed(changed)
            self.freed = {node for node, *_ in rows(result)}
            return result

        monkeypatch.setattr(self._components, "_freed", spy)

    def change(self, name_updates: dict[int, int | None]) -> None:
        spark = self._journal.spark
        reversed_links = [pair[::-1] for pair in self._links]
        arcs = frame(spark, "id bigint, other bigint", self._links + reversed_links)
        with self._journal.step() as step:
            step.exchange("arcs", arcs.limit(0), arcs.limit(0) if step.number else arcs)
            self._components.update(
                step, frame(spark, "id bigint, new_name bigint", name_updates.items())
            )
        self._names = {
            node: name
            for node, name in (self._names | name_updates).items()
            if name is not None
        }
        active_links = [pair for pair in self._links if self._names.keys() >= set(pair)]
        components = brute_force.dbscan(
            brute_force.build_adjacency(active_links, self._names), min_pts=1
        )
        expected = [
            (
                node,
                min(
                    self._names[other]
                    for other in components
                    if components[other] == component
                ),
            )
            for node, component in components.items()
        ]
        assert_same_rows(self._components.names(), expected)

    def label(self) -> int:
        return self._journal.read("components").first().label


@pytest.fixture
def band(spark, tmp_path, monkeypatch) -> DynamicGraphHarness:
    """Build a long chain linking each node to the next two, with a branch at every tenth node."""
    links = [(n, n + hop) for n in range(300) for hop in (1, 2) if n + hop < 300]
    links += [
        pair
        for n in range(0, 300, 10)
        for pair in ((n, 1000 + n), (1000 + n, 2000 + n))
    ]
    graph = DynamicGraphHarness(spark, tmp_path, links, monkeypatch)
    graph.change({node: node for node in brute_force.build_adjacency(links)})
    return graph


def test_large_component_is_not_rescanned_while_still_connected(band):
    removed_nodes = [n for n in (50, 150, 250) if n != band.label() % 1000]
    band.change(dict.fromkeys(removed_nodes) | {299: -1})
    assert band.freed == {
        n + offset for n in removed_nodes for offset in (0, 1000, 2000)
    }


def test_detects_component_split_beyond_disconnected_fragment(band):
    start = 100 if band.label() % 1000 > 150 else 200
    band.change(dict.fromkeys([start + 1, start + 2, start + 4, start + 5]))
    band.change({start + 2: 7, start + 4: 8})
