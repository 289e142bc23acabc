"""Small test datasets with edge cases. All texts, ids and links are synthetic."""

from __future__ import annotations

import random
from itertools import product

from tests.support import at

SMALL_CORPUS = {
    1: "Spark streaming rocks #spark",
    2: "spark streaming is fast http://links.example/a",
    3: "Spark streaming rocks #spark",
    4: "pizza pizza tonight",
    5: "pizza is great",
    6: "lonely words here",
    7: "http://links.example/b 42",
    8: "",
}

WORDS = [
    "".join(letters) for letters in product("bdfgklmnprst", "aeiou", "lmnrs", "aeiou")
]
COMMON_WORDS = ["the", "and", "is", "of", "to", "it", "#news"]


def story_corpus(n_docs: int = 150, seed: int = 0) -> dict[int, str]:
    """Generate stories with topic drift and noise, plus duplicate, blank and stopword-only texts."""
    rng = random.Random(seed)
    texts = [
        "",
        " ",
        "42 http://links.example/x",
        "the",
        "the the and",
        "and the",
        "#news",
    ]
    while len(texts) < n_docs:
        if rng.random() < 0.15:
            texts.append(
                rng.choice(texts) + rng.choice(["", " https://links.example/y", "!"])
            )
            continue
        start = rng.randrange(6) * 40 + rng.randrange(14)
        story = rng.choices(WORDS[start : start + 8], k=rng.choice([0, 2, 3, 5]))
        tags = [f"#{WORDS[start // 5]}"] * (rng.random() < 0.4)
        words = (
            story
            + tags
            + rng.choices(COMMON_WORDS, k=rng.randrange(5))
            + rng.choices(WORDS, k=4)
        )
        texts.append(" ".join(rng.sample(words, len(words))))
    ids = rng.sample(range(-50, 5 * n_docs), n_docs - 1) + [2**62]
    return dict(zip(ids, texts))


def corpus_rows(texts: dict[int, str]) -> list[tuple]:
    """Build `corpus_lines` rows with timestamps spread over three hours."""
    return [(doc_id, at(doc_id * 977 % 10_800), text) for doc_id, text in texts.items()]


def random_links(seed: int = 0) -> list[tuple]:
    """Generate an edge list with a sequential path, shuffled cycle, star, random edges and dirty rows."""
    rng = random.Random(seed)
    cycle = rng.sample(range(100, 160), 60)
    return [
        *((node, node + 1) for node in range(-5, 40)),
        *zip(cycle, cycle[1:] + cycle[:1]),
        *((250, leaf) for leaf in range(200, 300)),
        *((rng.randrange(280, 400), rng.randrange(280, 400)) for _ in range(90)),
        *[
            (1, 0),
            (0, 1),
            (500, 500),
            (501, None),
            (None, None),
            (502, 503),
            (2**62, 250),
        ],
    ]


def post(
    post_id: int, offset_seconds: float, text: str | None = "hello", **overrides
) -> dict:
    """Build a `posts` row, defaulting to an English post that is not a repost."""
    timestamps = {"created_at": at(offset_seconds), "received_at": at(offset_seconds)}
    return (
        {"post_id": post_id, "user_id": post_id % 7, "text": text, "lang": "en"}
        | timestamps
        | overrides
    )


def post_stream(n_posts: int = 120, seed: int = 0) -> list[dict]:
    """Generate posts in arrival order, with reposts, other languages, duplicates and redeliveries."""
    rng = random.Random(seed)
    texts = list(story_corpus(seed=seed).values())
    posts = []
    for post_id in range(n_posts):
        row = post(post_id, post_id * 17.3, rng.choice([*texts, None, "two\nlines"]))
        row |= {
            "lang": rng.choice(["en"] * 6 + ["fr", "EN", None]),
            "is_repost": rng.choice([False] * 5 + [True, None]),
        }
        posts.append(row)
        if rng.random() < 0.1:
            posts.append(row)
        if rng.random() < 0.1:
            posts.append(
                row
                | {"received_at": at(post_id * 17.3 + 900), "text": rng.choice(texts)}
            )
    return sorted(posts, key=lambda row: row["received_at"])


def make_texts_with_unique_words(n_docs: int, prefix: str) -> dict[int, str]:
    """Generate pairs of texts that share a repeated word, with twenty words unique to each text."""
    unique_words = (
        " ".join(f"{prefix}{WORDS[n]}{word}" for word in WORDS[:20])
        for n in range(n_docs)
    )
    return {n: f"{WORDS[n // 2]} " * 4 + words for n, words in enumerate(unique_words)}


def make_small_vocabulary_texts(n_docs: int = 1500) -> dict[int, str]:
    """Generate twenty-word texts sampled from a sixty-word vocabulary."""
    rng = random.Random(0)
    return {n: " ".join(rng.sample(WORDS[:60], 20)) for n in range(n_docs)}
