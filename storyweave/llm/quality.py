"""Quality filtering with a provable bound on the false rejection rate, in native Spark SQL.

Cutoffs are calibrated per stratum with "Learn then Test" (Angelopoulos et al., 2021):

1. Use a third of the labelled documents to propose the cutoff with the fewest errors for each rule.
2. Relax the proposed cutoffs together, step by step, to get a sequence of nested candidates.
3. Hold out the remaining good documents. A candidate passes if an exact binomial test rejects the
   hypothesis that its rules together exceed the allowed false rejection rate.
4. Select the strictest passing candidate. The significance level is divided among the strata
   (Bonferroni). Within a stratum, fixed-sequence testing starts from the loosest candidate and
   needs no further correction.

If the labelled documents are a random sample of their strata, the bound holds in all strata
simultaneously with the stated confidence. Documents are only aggregated into counts on grids of
cutoffs, so a stratum may be of any size.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storyweave.functions.vectors import double
from storyweave.llm import binomial
from storyweave.llm.columns import AliasedTable
from storyweave.llm.text_counts import COUNT_COLUMNS, count_signals
from storyweave.operators.skew import lookup
from storyweave.session import rows_per_task
from storyweave.sources.scratch import materialize, materialize_and_count, measure

# Each rule's signal, as SQL over the count columns. Signals are non-negative, and higher is worse.
RULES = {
    "symbols": "n_symbols / n_words",
    "duplicate_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
    "long_words": "word_chars / n_words",
    "short_words": "n_words / word_chars",
    "capitals": "n_capitals / word_chars",
    "non_letters": "n_non_letters / word_chars",
}

PROPOSAL_SPLIT_MODULUS = 3
# Resolution of the geometric grid used for signals and cutoffs.
STEPS_PER_DOUBLING = 16
LOOSEST_STEP = 4 * STEPS_PER_DOUBLING


@dataclass(frozen=True)
class QualityPolicy:
    """Quality `rules` and their maximum false rejection rate per value of the `stratum` column.

    The rate is measured over good documents that pass the base rules, which always apply.
    """

    stratum: str = "lang"
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    rules: Mapping[str, str] = field(default_factory=RULES.copy)

    def __post_init__(self):
        if not (
            0 < self.max_false_rejection < 1 and 0 < self.confidence < 1 and self.rules
        ):
            raise ValueError(
                "a policy needs rules, and shares strictly between 0 and 1"
            )


def calibrate_cutoffs(
    counts: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return (stratum, cutoffs, n_holdout, n_rejected, risk_bound) for each certifiable stratum.

    `counts` comes from `count_signals`, and `labels` has doc_id and quality (0 for bad, 1 for
    good). `cutoffs` maps each rule to the largest signal it accepts. `n_rejected` counts rejected
    holdout documents, and `risk_bound` is the upper confidence bound on the false rejection rate.

    A rule that rejects no more bad than good documents gets no cutoff, and ties go to the highest
    cutoff. Strata with too few labels are omitted. Null is a valid stratum. Null labels and ids are
    ignored, and a document with several labels is good if any of them is good.
    """
    labelled, n_labelled = materialize_and_count(
        _join_labels(counts, labels, policy), "labelled"
    )
    proposals = materialize(_propose_cutoffs(labelled.filter("proposes")), "proposals")
    holdout = labelled.filter("is_good AND NOT proposes")
    candidates, stats = measure(
        _count_rejections(
            _join_stratum_cutoffs(holdout, proposals, n_labelled).dropna(
                subset="cutoffs"
            )
        ),
        "ladders",
        n_strata="count_if(step = 0)",
    )
    alpha = (1 - policy.confidence) / max(stats["n_strata"], 1)
    # Rejections never increase with the step, so if a candidate passes, all looser ones do too.
    p_value = binomial.binomial_cdf(
        "n_rejected", "n_holdout", double(policy.max_false_rejection)
    )
    passed = candidates.filter(f"{p_value} <= {double(alpha)}").groupBy("key")
    strictest = passed.agg(F.expr("min(struct(step, n_holdout, n_rejected)) AS best"))
    relaxed_cutoff = f"cutoff * pow(2, step / {STEPS_PER_DOUBLING})"
    certified = (
        strictest.select("key", "best.*")
        .join(proposals, "key")
        .selectExpr(
            "key.stratum",
            f"transform_values(cutoffs, (rule, cutoff) -> {relaxed_cutoff}) AS cutoffs",
            "n_holdout",
            "n_rejected",
            f"{binomial.clopper_pearson_upper_bound('n_rejected', 'n_holdout', alpha)} AS risk_bound",
        )
    )
    return materialize(certified, "cutoffs")


def evaluate_quality(
    counts: DataFrame, cutoffs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Add a sorted `failed_rules` array and a `kept` flag to the output of `count_signals`.

    A document is kept if it passes the base rules and every signal is at or below its cutoff. In a
    stratum without `cutoffs`, only the base rules apply. Duplicate rows are preserved, empty input
    returns no rows, and the added columns overwrite existing columns of the same name.
    """
    aliased = AliasedTable(counts)
    rows = _with_signals(aliased, policy).withColumn(
        "spread", F.xxhash64(aliased["doc_id"], *COUNT_COLUMNS)
    )
    keyed_cutoffs = cutoffs.selectExpr("struct(stratum) AS key", "cutoffs")
    failed_rules = (
        "map_keys(map_filter(cutoffs, (rule, cutoff) -> signals[rule] > cutoff))"
    )
    evaluated = _join_stratum_cutoffs(rows, keyed_cutoffs).selectExpr(
        "*", f"coalesce(sort_array({failed_rules}), array()) AS failed_rules"
    )
    passes_rules = ~aliased["base_failed"] & (F.size("failed_rules") == 0)
    return aliased.restore(
        evaluated.withColumn("kept", passes_rules), "failed_rules", "kept"
    )


def filter_quality(
    docs: DataFrame, cutoffs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the unchanged rows of `docs` that pass `evaluate_quality` under stored `cutoffs`."""
    aliased = AliasedTable(docs)
    columns = (aliased[name].alias(name) for name in {"doc_id", "text", policy.stratum})
    evaluated = evaluate_quality(
        count_signals(aliased.rows.select("*", *columns)), cutoffs, policy
    )
    return aliased.restore(evaluated.filter("kept"))


def _with_signals(aliased: AliasedTable, policy: QualityPolicy) -> DataFrame:
    """Add the count columns, a `signals` map by rule, and a null-safe stratum join `key`."""
    key = F.struct(aliased[policy.stratum].alias("stratum")).alias("key")
    rows = aliased.rows.select(
        "*", key, *(aliased[name].alias(name) for name in COUNT_COLUMNS)
    )
    signals = (
        F.expr(f"if(n_words > 0, double({sql}), 0D)") for sql in policy.rules.values()
    )
    return rows.withColumn(
        "signals", F.map_from_arrays(F.lit([*policy.rules]), F.array(*signals))
    )


def _join_labels(
    counts: DataFrame, labels: DataFrame, policy: QualityPolicy
) -> DataFrame:
    aliased = AliasedTable(counts)
    doc_labels = labels.select("doc_id", "quality").dropna().groupBy("doc_id")
    rows = (
        _with_signals(aliased, policy)
        .filter(~aliased["base_failed"])
        .select(aliased["doc_id"].cast("long").alias("doc_id"), "key", "signals")
    )
    return rows.join(
        doc_labels.agg(F.expr("max(quality) > 0 AS is_good")), "doc_id"
    ).selectExpr(
        "*",
        "xxhash64(doc_id, map_values(signals)) AS spread",
        f"crc32(string(doc_id)) % {PROPOSAL_SPLIT_MODULUS} = 0 AS proposes",
    )


def _join_stratum_cutoffs(
    rows: DataFrame, strata: DataFrame, n_rows: int | None = None
) -> DataFrame:
    """Left join `cutoffs` from the materialized `strata` table, broadcasting it only if small."""
    n_cutoffs = strata.selectExpr("coalesce(sum(size(cutoffs)), 0)").first()[0]
    if n_cutoffs <= rows_per_task(rows.sparkSession) // 8:
        return rows.join(F.broadcast(strata), "key", "left")
    max_rows_per_key = rows.count() if n_rows is None else n_rows
    return lookup(
        rows, strata, ["key"], "left", spread_by="spread", heaviest=max_rows_per_key
    )


def _propose_cutoffs(labelled: DataFrame) -> DataFrame:
    """Return (key, cutoffs), placing each cutoff midway between two non-empty histogram bins."""
    upper_edge = (
        f"pow(2, ceil({STEPS_PER_DOUBLING} * log2(signal)) / {STEPS_PER_DOUBLING})"
    )
    bins = (
        labelled.selectExpr("key", "is_good", "explode(signals) AS (rule, signal)")
        .groupBy("key", "rule", F.expr(f"if(signal > 0, {upper_edge}, 0D) AS top"))
        .agg(F.expr("sum(if(is_good, -1, 1)) AS surplus"))
    )
    desc_window = "OVER (PARTITION BY key, rule ORDER BY top DESC)"
    lower_edge = f"top / pow(2, 1 / {STEPS_PER_DOUBLING})"
    candidates = bins.selectExpr(
        "key",
        "rule",
        f"sum(surplus) {desc_window} AS gain",
        f"({lower_edge} + lead(top) {desc_window}) / 2 AS cutoff",
    )
    eligible = candidates.filter("gain > 0 AND cutoff IS NOT NULL").groupBy(
        "key", "rule"
    )
    best = eligible.agg(F.expr("max(struct(gain, cutoff)).cutoff AS cutoff")).groupBy(
        "key"
    )
    return best.agg(_collect_map("rule", "cutoff").alias("cutoffs"))


def _count_rejections(holdout: DataFrame) -> DataFrame:
    """Return (key, step, n_holdout, n_rejected) for each stratum and relaxation step."""
    ratios = "map_values(transform_values(cutoffs, (rule, cutoff) -> signals[rule] / cutoff))"
    min_step = f"ceil({STEPS_PER_DOUBLING} * log2(greatest(array_max({ratios}), 1)))"
    by_step = holdout.groupBy(
        "key", F.expr(f"least({min_step}, {LOOSEST_STEP + 1}) AS needed")
    )
    strata = (
        by_step.count()
        .groupBy("key")
        .agg(
            _collect_map("needed", "count").alias("counts"),
            F.sum("count").alias("n_holdout"),
        )
    )
    rejections = "map_values(map_filter(counts, (needed, n) -> needed > step))"
    return strata.selectExpr(
        "*", f"explode(sequence(0, {LOOSEST_STEP})) AS step"
    ).selectExpr(
        "key",
        "step",
        "n_holdout",
        f"aggregate({rejections}, 0L, (a, b) -> a + b) AS n_rejected",
    )


def _collect_map(key: str, value: str) -> Column:
    return F.map_from_entries(F.sort_array(F.collect_list(F.struct(key, value))))
