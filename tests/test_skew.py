from __future__ import annotations

from collections import Counter, defaultdict
from itertools import accumulate, product

import pytest
from pyspark.sql import functions as F

from storyweave.operators import skew
from storyweave.operators.skew import lookup, running_totals, tile_hot_keys
from tests.support import force_large_input_paths, frame, rows, settings


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, how):
    fact_df = frame(
        spark, "key int, id int", [([7, None, n][n % 3], n) for n in range(90)]
    )
    lookup_df = frame(
        spark, "key int, value string", [(7, "a"), (7, "b"), (2, "c"), (None, "d")]
    )
    with force_large_input_paths(spark, 8):
        salted = rows(
            lookup(fact_df, lookup_df, ["key"], how, spread_by="id", heaviest=90)
        )
    assert salted == rows(fact_df.join(lookup_df, "key", how))


@pytest.mark.parametrize("key", [7, None])
def test_hot_key_is_spread_across_partitions(spark, key):
    fact_df = frame(spark, "key int, id int", [(key, n) for n in range(900)])
    lookup_df = frame(spark, "key int", [(7,)])
    with force_large_input_paths(spark, 20), settings(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ):
        joined = lookup(
            fact_df, lookup_df, ["key"], "left", spread_by="id", heaviest=900
        )
        partition_sizes = Counter(rows(joined.select(F.spark_partition_id())))
    assert partition_sizes.total() == 900
    assert max(partition_sizes.values()) < 500


@pytest.mark.parametrize("limit", [100, 0], ids=["broadcast", "joined"])
def test_each_left_right_pair_appears_in_exactly_one_bounded_tile(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", limit)
    input_rows = [("hot", n, n % 3 == 0, n % 5 > 0) for n in range(300)] + [
        ("cold", 1, True, True)
    ]
    with force_large_input_paths(spark, 25):
        df = frame(
            spark, "key string, id long, is_left boolean, is_right boolean", input_rows
        )
        tiles = defaultdict(list)
        for *row, tile in rows(tile_hot_keys(df, ["key"], heaviest=300)):
            tiles[row[0], tile].append(row)

    def get_join_pairs(group):
        return [
            (a[0], a[1], b[1])
            for a, b in product(group, group)
            if a[0] == b[0] and a[2] and b[3]
        ]

    assert sorted(
        pair for tile in tiles.values() for pair in get_join_pairs(tile)
    ) == sorted(get_join_pairs(input_rows))
    assert max(map(len, tiles.values())) < 70


@pytest.mark.parametrize("section", [None, "n DIV 7"])
def test_running_totals(spark, section):
    groups = {"hot": list(range(-20, 80)), "cold": [3, 4]}
    df = frame(
        spark,
        "name string, n long",
        [(name, n) for name in groups for n in groups[name]],
    )
    totals = running_totals(df.repartition(5), ["n"], {"total": "n"}, ["name"], section)
    expected = [
        (name, *pair) for name, ns in groups.items() for pair in zip(ns, accumulate(ns))
    ]
    assert rows(totals) == rows(expected)
