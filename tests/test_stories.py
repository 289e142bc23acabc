"""Test summaries, origins, coordination, suggestions and term sets against reference results.

All texts and accounts are synthetic.
"""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from storyweave.operators import echoes
from storyweave.operators.echoes import CoordinationParams
from storyweave.operators.lineage import trace_forest
from storyweave.operators.term_sets import cohesive_term_sets
from storyweave.plans import stories
from tests import brute_force
from tests.samples import WORDS, corpus_rows, post, story_corpus
from tests.support import (
    force_large_input_paths,
    assert_same_rows,
    at,
    data_dir,
    documents,
    frame,
    rows,
    write_tables,
)


def reference_summaries(texts: dict[int, str]) -> list[tuple]:
    clusters = brute_force.dbscan(brute_force.build_text_graph(texts))
    weights = brute_force.vectors(texts)
    summary_rows = []
    for cluster in set(clusters.values()):
        members = sorted(key for key in clusters if clusters[key] == cluster)
        weights_by_term = defaultdict(list)
        for key in members:
            for term, weight in weights[key].items():
                weights_by_term[term] += [weight] * (weight > 0)
        masses = {
            term: sum(values)
            for term, values in weights_by_term.items()
            if len(values) > 1
        }
        total, coverage = sum(masses.values()), 0.0
        for rank in range(1, 6):
            gains = {
                key: sum(masses.get(t, 0) for t in weights[key]) / total
                for key in members
            }
            best = max(members, key=lambda key: round(gains[key], 9))
            if not gains[best]:
                break
            coverage += gains[best]
            summary_rows.append(
                (cluster, rank, best, texts[best], gains[best], coverage)
            )
            masses = {
                term: mass for term, mass in masses.items() if term not in weights[best]
            }
    return summary_rows


def test_summaries_match_greedy_reference_with_ties_and_duplicates(spark, tmp_path):
    ring = {900 - n: f"y{WORDS[n]} y{WORDS[(n + 1) % 14]}" for n in range(14)}
    texts = (
        story_corpus() | ring | {1000 + n: f"only copies here {n}" for n in range(40)}
    )
    input_dir = write_tables(tmp_path, corpus_lines=corpus_rows(texts))
    expected = reference_summaries(texts)
    with force_large_input_paths(spark, 60):
        assert_same_rows(stories.story_summaries(spark, input_dir), expected)
    assert Counter(cluster for cluster, *_ in expected).items() >= {(887, 5), (1000, 1)}


def post_edges(posts: list[dict]) -> list[tuple]:
    """Return each similarity edge in both directions, as (post, post, score)."""
    weights = brute_force.vectors({n: row["text"] for n, row in enumerate(posts)})
    edges = brute_force.edges(weights)
    return [
        (posts[x], posts[y], score)
        for a, b, score in edges
        for x, y in ((a, b), (b, a))
    ]


def with_redeliveries(posts: list[dict]) -> list[dict]:
    late_edits = [
        row | {"received_at": at(10**5), "text": "changed since"} for row in posts[::7]
    ]
    return [
        *late_edits,
        *posts,
        *posts[::5],
        post(-1, 0, posts[0]["text"], is_repost=True),
    ]


def brute_force_author_pairs(
    posts: list[dict], seconds: int = 600, min_posts: int = 2
) -> list[tuple]:
    matched_ids = defaultdict(set)
    max_scores = defaultdict(float)
    for src, dst, score in post_edges(posts):
        if abs((src["created_at"] - dst["created_at"]).total_seconds()) <= seconds:
            pair = src["user_id"], dst["user_id"]
            matched_ids[pair].add(src["post_id"])
            max_scores[pair] = max(max_scores[pair], score)
    totals = Counter(row["user_id"] for row in posts)
    counts = (
        (a, b, len(matched_ids[a, b]), len(matched_ids[b, a]))
        for a, b in max_scores
        if a < b
    )
    return [
        (a, b, n_a, n_b, (n_a + n_b) / (totals[a] + totals[b]), max_scores[a, b])
        for a, b, n_a, n_b in counts
        if min(n_a, n_b) >= min_posts
    ]


@pytest.mark.parametrize(
    "echo, rows_per_task",
    [(CoordinationParams(), 10**6), (CoordinationParams(900, 3), 40)],
)
def test_coordinated_authors_match_brute_force(
    spark, tmp_path, monkeypatch, echo, rows_per_task
):
    rng = random.Random(0)
    texts = list(story_corpus(60).values())
    authors = [0] * 12 + list(range(1, 25))
    posts = [
        post(n, 100 * rng.randrange(40), rng.choice(texts), user_id=rng.choice(authors))
        for n in range(260)
    ]
    monkeypatch.setattr(echoes, "PART_SIZE", 2)
    input_dir = write_tables(tmp_path, posts=with_redeliveries(posts))
    expected = brute_force_author_pairs(posts, echo.seconds, echo.min_posts)
    assert len(expected) > 20
    with force_large_input_paths(spark, rows_per_task):
        assert_same_rows(stories.coordinated_authors(spark, input_dir, echo), expected)


def test_time_window_is_inclusive_and_viral_text_is_pruned(
    spark, tmp_path, monkeypatch
):
    posts = [
        post(10 * user + n, start + delay, text, user_id=user)
        for n, (start, text) in enumerate(
            [(0, "first slogan"), (7199.999999, "second motto")]
        )
        for user, delay in {1: 0, 2: 600, 3: -600, 4: 1200.000001}.items()
    ]
    posts += [
        post(10 * user + n, 50, text, user_id=user)
        for user in range(100, 400)
        for n, text in enumerate(["everyone shares this", f"x{WORDS[user]}"])
    ]
    captured_dfs, original_fn = [], echoes._candidates
    monkeypatch.setattr(
        echoes,
        "_candidates",
        lambda df, params: captured_dfs.append(df) or original_fn(df, params),
    )
    actual_df = stories.coordinated_authors(spark, write_tables(tmp_path, posts=posts))
    assert_same_rows(actual_df, [(1, 2, 2, 2, 1.0, 1.0), (1, 3, 2, 2, 1.0, 1.0)])
    assert captured_dfs[0].count() < 10


def test_origins_match_recursive_parent_traversal(spark, tmp_path):
    rng = random.Random(1)
    texts = [*story_corpus(70).values(), "twin words", "twin twin words words", None]
    posts = [post(n, rng.randrange(30), rng.choice(texts)) for n in range(200)]
    posts += [post(300 + n, 5 * n, texts[-2 - n % 2]) for n in range(5)]
    posts += [post(400 + n, n, f"x{WORDS[n]} x{WORDS[n + 1]}") for n in range(21)]
    parent_candidates = defaultdict(list)
    for src, dst, score in post_edges(posts):
        if (sort_key := (dst["created_at"], dst["post_id"])) < (
            src["created_at"],
            src["post_id"],
        ):
            parent_candidates[src["post_id"]].append(
                (-round(score, 9), *sort_key, score)
            )
    parents = {
        key: min(candidates)[-2:] for key, candidates in parent_candidates.items()
    }

    def trace_to_root(key: int) -> list[int]:
        return [key, *trace_to_root(parents[key][0])] if key in parents else [key]

    paths = [trace_to_root(row["post_id"]) for row in posts]
    n_descendants = Counter(key for path in paths for key in path[1:])
    expected = [
        (
            path[0],
            *parents.get(path[0], (None, None)),
            path[-1],
            len(path) - 1,
            n_descendants[path[0]],
        )
        for path in paths
    ]
    input_dir = write_tables(tmp_path, posts=with_redeliveries(posts))
    assert_same_rows(stories.story_origins(spark, input_dir), expected)


def test_trace_forest_handles_long_path_and_hub(spark):
    nodes = [(n, n - 1 if n else None, 1) for n in range(33)] + [
        (n, 2, 3) for n in range(100, 200)
    ]
    expected = [(n, 0, n, 33 - n + 300 * (n <= 2)) for n in range(33)]
    expected += [(n, 0, 3, 3) for n in range(100, 200)] + [(-1, -1, 0, 5)]
    nodes_df = frame(
        spark, "id bigint, parent bigint, weight bigint", [*nodes, (-1, None, 5)]
    )
    with force_large_input_paths(spark, 30):
        assert_same_rows(trace_forest(nodes_df), expected)


def test_keyword_suggestions_match_hand_computed_scores(spark, tmp_path):
    texts = [
        "Storm rain wind",
        "storm rain wind the",
        "storm",
        "rain wind",
        "the",
        "the",
        None,
    ]
    keyword_rows = [("weather", "STORM"), ("nothing", "absent"), ("everything", None)]
    posts = with_redeliveries([post(n, n, text) for n, text in enumerate(texts)])
    cells = [(2, 3 * 3), (1, 4 * 3), (1, 3 * 4), (3, 4 * 4)]
    score = 2 * sum(count * math.log(count * 7 / margins) for count, margins in cells)
    input_dir = write_tables(tmp_path, posts=posts, track_keywords=keyword_rows)
    expected = [
        ("weather", 1, "rain", 2, 1, score),
        ("weather", 2, "wind", 2, 1, score),
    ]
    assert_same_rows(stories.suggest_keywords(spark, input_dir), expected)


def reference_maximal_itemsets(
    texts: dict[int, str], min_support: int = 3, min_cohesion: float = 0.5
) -> list[tuple]:
    """Find maximal itemsets by intersecting documents that contain the set's most frequent term."""
    postings = defaultdict(set)
    docs = {key: set(brute_force.tokens(texts[key])) for key in texts}
    for key, terms in docs.items():
        for term in terms:
            postings[term].add(key)
    itemsets = {}
    for keys in postings.values():
        doc_freq, cutoff, candidates = (
            len(keys),
            max(min_support, min_cohesion * len(keys)),
            set(),
        )
        counts = Counter(term for key in keys for term in docs[key])
        eligible = frozenset(
            t for t, n in counts.items() if cutoff <= n <= len(postings[t]) <= doc_freq
        )
        for doc_terms in {eligible & docs[key] for key in keys}:
            candidates |= {doc_terms & other for other in candidates} | {doc_terms}
        for terms in candidates:
            doc_ids = keys.intersection(*map(postings.get, terms))
            if len(terms) > 1 and len(doc_ids) >= cutoff:
                itemsets[terms] = (
                    len(terms),
                    len(doc_ids),
                    len(doc_ids) / doc_freq,
                    min(doc_ids),
                )
    maximal = (
        terms for terms in itemsets if not any(terms < other for other in itemsets)
    )
    return [(" ".join(sorted(terms)), *itemsets[terms]) for terms in maximal]


def test_term_sets_match_reference_on_full_table(spark):
    lines = pq.read_table(
        f"{data_dir('sf0.01')}/corpus_lines.parquet", columns=["doc_id", "text"]
    )
    actual_df = stories.recurring_term_sets(spark, data_dir("sf0.01"))
    assert_same_rows(actual_df, reference_maximal_itemsets(dict(rows(lines))))


@pytest.mark.parametrize("rows_per_task", [10**6, 330])
def test_term_sets_match_exhaustive_search(spark, rows_per_task):
    rng, words = random.Random(2), sorted(WORDS[:9])
    lines = [
        {w for n, w in enumerate(words) if rng.random() < 0.55 + n / 20}
        for _ in range(150)
    ]
    lines += [{f"x{word}" for word in words if rng.random() < 0.94} for _ in range(150)]
    itemsets = {}
    for vocabulary in (words, [f"x{word}" for word in words]):
        for terms in (
            subset for size in range(2, 10) for subset in combinations(vocabulary, size)
        ):
            doc_ids = [key for key, line in enumerate(lines) if line.issuperset(terms)]
            cohesion = len(doc_ids) / max(
                sum(term in line for line in lines) for term in terms
            )
            if cohesion >= 0.5:
                itemsets[terms] = len(terms), len(doc_ids), cohesion, doc_ids[0]
    maximal = (
        terms
        for terms in itemsets
        if not any({*terms} < {*other} for other in itemsets)
    )
    expected = [(" ".join(terms), *itemsets[terms]) for terms in maximal]
    texts = dict(enumerate(map(" ".join, lines)))
    assert_same_rows(reference_maximal_itemsets(texts), expected)
    with force_large_input_paths(spark, rows_per_task):
        assert_same_rows(cohesive_term_sets(documents(spark, texts)), expected)


def test_each_long_template_yields_one_term_set(spark):
    full_copies = {n: " ".join([*WORDS[:800], f"x{WORDS[n]}"]) for n in range(3)}
    variants = {
        100 + n: " ".join(w for w in WORDS[900:960] if w != WORDS[900 + n])
        for n in range(130)
    }
    actual_df = cohesive_term_sets(
        documents(spark, full_copies | variants | {-1: None, -2: "42"})
    )
    assert_same_rows(
        actual_df.drop("terms"), [(800, 3, 1.0, 0), (60, 70, 70 / 129, 160)]
    )


@pytest.mark.parametrize(
    "query",
    [
        stories.story_summaries,
        stories.story_origins,
        stories.coordinated_authors,
        stories.suggest_keywords,
        stories.recurring_term_sets,
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    input_dir = write_tables(tmp_path, corpus_lines=[], posts=[], track_keywords=[])
    assert query(spark, input_dir).isEmpty()
