"""Test the cluster change log against full clustering snapshots. All messages are synthetic."""

from __future__ import annotations

import json
import random
from collections import Counter

import pytest

from storyweave.cli import main
from storyweave.sources.journal import Journal, retractable_table
from storyweave.streaming.connectivity import LiveComponents
from storyweave.streaming.feed_clusters import FeedClusters
from storyweave.streaming.story_events import StoryEvents, build_cluster_events
from tests import brute_force
from tests.streams import MicroBatchFileSource, run_and_fail_after
from tests.support import (
    force_large_input_paths,
    assert_same_rows,
    documents,
    frame,
    write_tables,
)
from tests.test_feed_clusters import (
    CORPUS,
    make_delete_message,
    reference_clusters,
    link,
    said,
)


def reference_events(before: dict[int, int], after: dict[int, int]) -> list[tuple]:
    """Derive change events by comparing two full mappings of nodes to cluster labels."""
    old = Counter(before.values())
    new = Counter(after.values())
    overlaps = Counter(
        (before[node], after[node]) for node in before.keys() & after.keys()
    )
    n_successors = Counter(a for a, _ in overlaps)
    n_predecessors = Counter(b for _, b in overlaps)
    events = [
        ("ended", a, None, n, 0, 0) for a, n in old.items() if not n_successors[a]
    ]
    events += [
        ("born", None, b, 0, 0, n) for b, n in new.items() if not n_predecessors[b]
    ]
    event_types = {
        (True, True): "regrouped",
        (True, False): "split",
        (False, True): "merged",
    }
    for (a, b), n in overlaps.items():
        if (a, old[a], new[b]) != (b, n, n):
            size_change = (
                "grew"
                if new[b] > old[a]
                else "shrank" if new[b] < old[a] else "changed"
            )
            event = event_types.get(
                (n_successors[a] > 1, n_predecessors[b] > 1), size_change
            )
            events.append((event, a, b, old[a], n, new[b]))
    return events


def reference_components(edges: list[tuple], labels: dict[int, int]) -> dict[int, int]:
    active_edges = [pair for pair in edges if labels.keys() >= set(pair)]
    components = brute_force.dbscan(
        brute_force.build_adjacency(active_edges, labels), min_pts=1
    )
    min_labels = {
        components[n]: labels[n] for n in sorted(labels, key=labels.get, reverse=True)
    }
    return {node: min_labels[component] for node, component in components.items()}


def test_all_event_types_match_snapshot_diff(spark, tmp_path):
    rng, nodes = random.Random(3), range(900)
    edges = [
        (n, n + hop) for n in nodes for hop in (1, 2) if rng.random() < 0.85 / hop**2
    ]
    edges += [(1000, n) for n in range(1001, 1040)]
    arcs_df = frame(
        spark, "id bigint, other bigint", edges + [pair[::-1] for pair in edges]
    )
    tables = {
        "arcs": retractable_table("id bigint, other bigint", key="id")
    } | LiveComponents.tables
    journal = Journal(spark, str(tmp_path), tables)
    initial_labels = {n: n for n in [*rng.sample(nodes, 650), *range(1000, 1040)]}
    # The second batch inserts, deletes and relabels nodes, and removes the star graph's hub.
    updates = {
        n: rng.choice([None, None, n - 5000, n + 5000]) for n in rng.sample(nodes, 250)
    }

    labels, before = {}, {}
    for changes, rows_per_task in (
        (initial_labels, 10**6),
        (updates | {1000: None}, 20),
    ):
        labels = {
            node: label
            for node, label in (labels | changes).items()
            if label is not None
        }
        after = reference_components(edges, labels)
        expected, before = reference_events(before, after), after
        with journal.step() as step:
            step.exchange(
                "arcs", arcs_df.limit(0), arcs_df.limit(0) if step.number else arcs_df
            )
            component_changes = LiveComponents(journal, small=6).update(
                step, frame(spark, "id bigint, new_name bigint", changes.items())
            )
            with force_large_input_paths(spark, rows_per_task):
                assert_same_rows(build_cluster_events(component_changes), expected)
    assert len({event for event, *_ in expected}) == 8


def test_events_are_logged_exactly_once_and_restart_requires_same_config(
    spark, tmp_path
):
    chain = [said(n, link(n)) for n in range(11)]
    duplicates = [said(n, link(40)) for n in (30, 31, 32)]
    batches = [
        chain + duplicates,
        [make_delete_message(5), make_delete_message(30)],
        [said(22, link(5)), said(40, link(2))],
    ]
    indexed = [dict(enumerate(batch, 100 * n)) for n, batch in enumerate(batches)]
    source = MicroBatchFileSource(spark, tmp_path, "post_feed")
    output = str(tmp_path / "job")
    stream = source.land(
        *(
            [(offset, None, json.dumps(batch[offset])) for offset in batch]
            for batch in indexed
        )
    )
    corpus_df = documents(spark, CORPUS)
    run_and_fail_after("process", StoryEvents.weighed_by(corpus_df, output), stream)

    with pytest.raises(ValueError, match="min_pts=3"):
        StoryEvents.weighed_by(corpus_df, output, min_pts=4)
    with pytest.raises(ValueError, match="job='StoryEvents'"):
        FeedClusters.weighed_by(corpus_df, output)

    # Resume the job from the CLI, reusing its persisted vocabulary.
    input_dir = write_tables(tmp_path / "data", corpus_lines=[])
    path_args = "--source", str(source.folder), "--data", input_dir, "--output", output
    main(["follow-feed", "--events", "--files-per-batch", "1", *path_args])
    assert_same_rows(
        spark.read.parquet(f"{output}/events"),
        [
            (0, "born", None, 1, 0, 0, 9),
            (0, "born", None, 30, 0, 0, 1),
            (1, "split", 1, 1, 9, 3, 3),
            (1, "split", 1, 7, 9, 3, 3),
            (1, "ended", 30, None, 1, 0, 0),
            (2, "merged", 1, 1, 3, 3, 9),
            (2, "merged", 7, 1, 3, 3, 9),
        ],
    )
    messages = {
        offset: message for batch in indexed for offset, message in batch.items()
    }
    assert_same_rows(
        spark.read.parquet(f"{output}/result"), reference_clusters(messages)
    )
