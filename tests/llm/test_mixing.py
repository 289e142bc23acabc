from __future__ import annotations

import math
import struct
from collections import Counter
from itertools import pairwise

import pytest
import xxhash

from storyweave.llm.mixing import mix_sources, compute_sampling_rates
from tests.llm.samples import create_docs_df
from tests.support import (
    force_large_input_paths,
    assert_same_rows,
    get_query_plan,
    rows,
)

SCHEMA = "doc_id bigint, text string, source string"
CORPUS = [
    (i, "nine long", ("web", "web", "web", "books", None)[i % 5]) for i in range(10_000)
]


def reference_sample_count(
    doc_id: int, text: str | None, source: str | None, rate: float, seed: int = 0
) -> int:
    # Spark hashes the values in order, using the previous hash as the seed for the next.
    hash_value = 42
    encoded_strings = (
        value.encode() for value in (source, text or "") if value is not None
    )
    for value in (struct.pack("<i", seed), struct.pack("<q", doc_id), *encoded_strings):
        hash_value = xxhash.xxh64_intdigest(value, hash_value)
    remaining_prob = (hash_value >> 11) / 2**53
    count = 0
    while (
        remaining_prob := remaining_prob
        - math.exp(-rate) * rate**count / math.factorial(count)
    ) >= 0:
        count += 1
    return count


def test_sampling_rates_scale_source_sizes_to_target_shares(spark):
    docs_df = create_docs_df(spark, CORPUS, SCHEMA)
    assert_same_rows(
        compute_sampling_rates(docs_df, {"web": 1, None: 3, "absent": 5}, epochs=2),
        [
            ("web", 6000, 60_000, 0.25, 5 / 6),
            ("books", 2000, 20_000, 0.0, 0.0),
            (None, 2000, 20_000, 0.75, 7.5),
        ],
    )
    shares = dict(
        rows(compute_sampling_rates(docs_df, temperature=2).select("source", "share"))
    )
    assert shares["web"] == pytest.approx(math.sqrt(3) * shares["books"])


def test_copy_counts_are_poisson_distributed_and_output_is_globally_sorted(spark):
    mixed_df = mix_sources(create_docs_df(spark, CORPUS, SCHEMA), {"web": 3, None: 7})
    assert "Python" not in get_query_plan(mixed_df) and "Arrow" not in get_query_plan(
        mixed_df
    )
    results = mixed_df.toArrow().to_pylist()
    copy_counts = Counter(row["doc_id"] for row in results)
    for source, rate in (("web", 0.5), ("books", 0), (None, 3.5)):
        histogram = Counter(
            copy_counts[i] for i, _, doc_source in CORPUS if doc_source == source
        )
        for k in range(9):
            expected = histogram.total() * math.exp(-rate) * rate**k / math.factorial(k)
            assert abs(histogram[k] - expected) <= 4 * math.sqrt(expected) + 1
    assert all(row["n_copies"] == copy_counts[row["doc_id"]] for row in results)
    assert len({(row["doc_id"], row["copy"]) for row in results}) == len(results)
    shuffle_keys = [row["shuffle_key"] for row in results]
    assert shuffle_keys == sorted(shuffle_keys)
    assert 250 < sum(row["source"] == "web" for row in results[:1000]) < 350


def test_small_source_can_be_upsampled_thousands_of_times(spark):
    docs_df = create_docs_df(spark, [*CORPUS, (-1, "nine long", "rare")], SCHEMA)
    result_df = (
        mix_sources(docs_df, {"rare": 1, "web": 1})
        .filter("source = 'rare'")
        .select("copy")
    )
    copy_indices = sorted(copy for (copy,) in rows(result_df))
    assert (
        copy_indices == list(range(len(copy_indices)))
        and abs(len(copy_indices) - 5000) < 300
    )


def test_output_depends_on_seed_but_not_partitioning(spark):
    docs_df = create_docs_df(spark, CORPUS[:300], SCHEMA)
    baseline = mix_sources(docs_df).collect()
    with force_large_input_paths(spark, 40):
        assert mix_sources(docs_df.repartition(5)).collect() == baseline
    assert mix_sources(docs_df, seed=1).collect() != baseline


def test_duplicate_rows_are_each_replicated(spark):
    results = mix_sources(
        create_docs_df(spark, [(1, "a", "web")] * 2, SCHEMA), epochs=9
    ).collect()
    assert len(results) == 2 * results[0].n_copies


@pytest.mark.parametrize("doc_id", [-1, None])
@pytest.mark.parametrize("n_links", [1, 3000])
def test_rows_with_skewed_doc_id_are_shuffled_uniformly(spark, doc_id, n_links):
    skewed_docs = [(doc_id, "nine long", "web", n % n_links) for n in range(3000)]
    unique_docs = [(i, "nine long", "web", 0) for i in range(6000)]
    docs_df = create_docs_df(
        spark, skewed_docs + unique_docs, f"{SCHEMA}, link int"
    ).selectExpr(
        "* EXCEPT (link)", "map('link', link) AS tags", "parse_json('[1]') AS n_repeats"
    )
    with force_large_input_paths(spark, 4000):
        mixed_df = mix_sources(docs_df, epochs=4).selectExpr(
            "doc_id", "tags.link", "copy", "n_copies", "spark_partition_id() AS task"
        )
        results = mixed_df.collect()
    (n_copies,) = {row.n_copies for row in results if row.doc_id == doc_id}
    copy_counts = Counter(
        (row.link, row.copy) for row in results if row.doc_id == doc_id
    )
    assert copy_counts == Counter(
        (link, copy) for *_, link in skewed_docs for copy in range(n_copies)
    )

    partition_sizes = Counter(row.task for row in results)
    assert len(partition_sizes) > 2 and max(partition_sizes.values()) < 1.2 * len(
        results
    ) / len(partition_sizes)
    n_adjacent = sum(
        previous.doc_id == current.doc_id == doc_id
        for previous, current in pairwise(results)
    )
    assert n_adjacent == pytest.approx(
        copy_counts.total() ** 2 / len(results), rel=0.15
    )


def test_unknown_source_returns_no_rows_and_invalid_weights_raise(spark):
    docs_df = create_docs_df(spark, CORPUS[:10], SCHEMA)
    assert mix_sources(docs_df, {"absent": 1}).isEmpty()
    for weight in (-1, math.nan, math.inf):
        with pytest.raises(ValueError):
            mix_sources(docs_df, {"web": weight})


def test_copy_counts_match_inverse_poisson_cdf_of_row_hash(spark):
    rates = {"web": 0.5, "books": 0, None: 3.5}
    expected = [
        (doc_id, copy)
        for doc_id, text, source in CORPUS
        for copy in range(
            reference_sample_count(doc_id, text, source, rates[source], seed=7)
        )
    ]
    mixed_df = mix_sources(
        create_docs_df(spark, CORPUS, SCHEMA), {"web": 3, None: 7}, seed=7
    )
    assert_same_rows(mixed_df.select("doc_id", "copy"), expected)
