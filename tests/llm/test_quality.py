"""Tests for quality signals, binomial bounds and cutoff calibration. All data is synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from storyweave.llm import binomial
from storyweave.llm.quality import (
    QualityPolicy,
    calibrate_cutoffs,
    filter_quality,
    evaluate_quality,
)
from storyweave.llm.text_counts import COUNT_COLUMNS, count_signals
from storyweave.sources.scratch import materialize
from tests.llm.samples import DOCS_SCHEMA, EDGE_CASE_TEXTS, create_docs_df, prose
from tests.support import (
    force_large_input_paths,
    assert_same_rows,
    frame,
    get_query_plan,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def reference_base_counts(text: str | None) -> tuple:
    text, word_pattern = text or "", r"[^ \t\n\v\f\r]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, gram in enumerate(trigrams)
        if counts[gram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 2 * len(repeated) > len(words),
    )


def binomial_tail(k: int, n: int, rate: float) -> float:
    prob = Fraction(rate).limit_denominator(10**9)
    success_weight = prob.numerator
    failure_weight = prob.denominator - prob.numerator
    total = sum(
        math.comb(n, j) * success_weight**j * failure_weight ** (n - j)
        for j in range(k + 1)
    )
    return total / prob.denominator**n


def test_signal_counts_match_reference(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices("aAb#  \n\r ", k=n)) for n in range(0, 600, 7)),
        "a a a",
        "a a a a",
        "same\nsame\nsame\r\n \n \n\nsame",
        *(f"{prose(25, 1)} {prose(n, 2)} {prose(25, 1)}" for n in (49, 50)),
        *(prose(n, 3) for n in (49, 50)),
        f"{prose(60_000, 4)} {prose(20_000, 4)}",
        # Long enough to produce hash collisions between distinct trigrams.
        prose(300_000, 5),
    ]
    counts_df = count_signals(create_docs_df(spark, enumerate(texts)))
    assert "Python" not in get_query_plan(counts_df)
    result_df = counts_df.select("doc_id", *COUNT_COLUMNS[:5], "base_failed")
    assert_same_rows(
        result_df, [(i, *reference_base_counts(text)) for i, text in enumerate(texts)]
    )


def test_binomial_cdf_and_upper_bound_are_exact(spark):
    cases = [
        (0, 1),
        (0, 59),
        (3, 20),
        (3, 21),
        (30, 1000),
        (70, 1000),
        (999, 1000),
        (8, 8),
    ]
    result_df = frame(spark, "k bigint, n bigint", [*cases, (0, 10**7)]).selectExpr(
        "*",
        binomial.binomial_cdf("k", "n", "0.05D"),
        binomial.clopper_pearson_upper_bound("k", "n", 0.01),
    )
    *small_cases, (_, n, _, bound) = result_df.collect()
    assert bound == pytest.approx(1 - 0.01 ** (1 / n), rel=1e-4)
    for k, n, cdf, bound in small_cases:
        assert cdf == pytest.approx(binomial_tail(k, n, 0.05), rel=1e-9)
        assert (
            bound == 1
            if k == n
            else binomial_tail(k, n, bound) == pytest.approx(0.01, rel=1e-5)
        )


def create_uniform_strata(spark, sizes: dict):
    """Create counts with symbol ratios uniform on [0, 1] for good rows and [0.5, 1.2] for bad."""
    rng = random.Random(0)
    strata = [name for name, size in sizes.items() for _ in range(size)]
    rows = [
        (
            i,
            name,
            i % 2,
            round(10**6 * (rng.random() if i % 2 else rng.uniform(0.5, 1.2))),
        )
        for i, name in enumerate(strata)
    ]
    df = frame(spark, "doc_id bigint, lang string, quality int, n_symbols bigint", rows)
    constant_columns = (
        f"1000000L AS {name}" for name in COUNT_COLUMNS if name != "n_symbols"
    )
    return materialize(
        df.selectExpr("*", *constant_columns, "false AS base_failed"), "counts"
    )


def test_selects_strictest_cutoff_within_risk_limit_per_stratum(spark):
    sizes = {None: 6000, "scarce": 40} | {f"lang{n}": 600 for n in range(18)}
    counts_df = create_uniform_strata(spark, sizes)
    policy = QualityPolicy(max_false_rejection=0.1)
    with force_large_input_paths(spark, 100):
        calibrated = calibrate_cutoffs(counts_df, counts_df, policy).collect()
    assert {row.stratum for row in calibrated} == sizes.keys() - {"scarce"}
    holdout = counts_df.filter(
        "quality = 1 AND crc32(string(doc_id)) % 3 > 0"
    ).collect()
    for stratum, cutoffs, n_holdout, n_rejected, risk_bound in calibrated:
        assert (
            cutoffs.keys() == {"symbols"}
            and 1 - cutoffs["symbols"] <= risk_bound <= 0.1
        )
        ratios = [row.n_symbols / row.n_words for row in holdout if row.lang == stratum]
        n_at_cutoff, n_at_stricter = (
            sum(ratio > cutoffs["symbols"] / factor for ratio in ratios)
            for factor in (1, 2 ** (1 / 16))
        )
        assert (n_holdout, n_rejected) == (len(ratios), n_at_cutoff)
        assert (
            binomial_tail(n_at_cutoff, n_holdout, 0.1)
            <= 0.05 / len(sizes)
            < binomial_tail(n_at_stricter, n_holdout, 0.1)
        )


def test_quality_rules_are_calibrated_per_stratum(spark):
    def make_bad_prose(i: int) -> str:
        return prose(60, i).upper() if i % 8 else prose(60, i).replace(" ", " | ")

    def make_code(i: int) -> str:
        return prose(60, i).replace(" ", " && ")

    docs = [
        *(
            (i, prose(60, i) if i % 4 else make_bad_prose(i), "prose")
            for i in range(400)
        ),
        *(
            (i, make_code(i) if i % 4 else make_code(i).upper(), None)
            for i in range(400, 800)
        ),
    ]
    labels = [
        *((i, int(i % 4 > 0)) for i in range(800)),
        (1, 0),
        (2, None),
        (None, 0),
        (5000, 1),
    ]
    unlabelled = [
        (900, make_code(1), "prose"),
        (901, make_bad_prose(1), "unseen"),
        (902, "short", "prose"),
    ]
    docs_df = create_docs_df(
        spark, [*docs, *unlabelled, docs[1]], f"{DOCS_SCHEMA}, lang string"
    )
    counts_df = materialize(count_signals(docs_df), "counts")
    cutoffs_df = calibrate_cutoffs(counts_df, frame(spark, LABELS_SCHEMA, labels))

    evaluated_df = evaluate_quality(counts_df, cutoffs_df)
    assert "Python" not in get_query_plan(evaluated_df)
    failed_rules = {row.doc_id: row.failed_rules for row in evaluated_df.collect()}
    assert (
        failed_rules[4] == failed_rules[404] == ["capitals"]
        and "symbols" in failed_rules[900]
    )
    expected_docs = [*(doc for doc in docs if doc[0] % 4), unlabelled[1], docs[1]]
    filtered_df = filter_quality(
        docs_df.selectExpr("*", "'mine' AS kept", "7 AS n_words"), cutoffs_df
    )
    assert_same_rows(filtered_df, [(*doc, "mine", 7) for doc in expected_docs])
