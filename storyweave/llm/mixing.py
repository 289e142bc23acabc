"""Mix sources to target weights using Poisson resampling in native Spark SQL.

A source's sampling rate is its target size in the mixture divided by its input size, in bytes. Each
document's copy count is drawn from a Poisson distribution with that mean. The count depends only on
the document and the seed, so no source has to be collected and task retries are deterministic.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storyweave.llm.columns import AliasedTable
from storyweave.llm.sections import estimate_partition_count
from storyweave.llm.sieve import BloomFilter
from storyweave.operators.skew import lookup
from storyweave.session import rows_per_task
from storyweave.sources.scratch import measure

DEFAULT_TEMPERATURE = 2.0
# Truncate the distribution at this multiple of (standard deviation + 1) from the mean. Counts
# beyond that have a probability below the smallest uniform value a hash can produce.
POISSON_TAIL_WIDTH = 10
# Documents with more copies than this are replicated across multiple tasks.
COPIES_PER_RUN = 1024

SourceWeights = Mapping[str | None, float]


def compute_sampling_rates(
    docs: DataFrame,
    weights: SourceWeights | None = None,
    temperature: float = DEFAULT_TEMPERATURE,
    epochs: float = 1.0,
) -> DataFrame:
    """Return (source, n_docs, n_bytes, share, rate) for a mixture `epochs` times the corpus size.

    A document's size is its UTF-8 byte length plus one, so empty documents can be sampled too.
    `share` is the source's normalized weight. Sources missing from `weights` get 0, and sources
    without documents are ignored. Without `weights`, a source's weight is its size in bytes raised
    to the power 1 / `temperature`. Null is treated as a regular source.
    """
    values = [epochs, *(weights or {}).values()]
    if not temperature > 0 or not all(0 <= value < math.inf for value in values):
        raise ValueError(
            "temperature must be positive; weights and epochs finite and not negative"
        )
    table = AliasedTable(docs)
    sizes_df = table.rows.groupBy(table["source"].alias("source")).agg(
        F.count("*").alias("n_docs"),
        F.sum(F.octet_length(table.text) + 1).alias("n_bytes"),
    )
    weight = (
        F.pow("n_bytes", 1 / temperature)
        if weights is None
        else _source_weight(weights)
    )
    weighted_df, totals = measure(
        sizes_df.withColumn("weight", weight),
        "sources",
        weight="sum(weight)",
        n_bytes="sum(n_bytes)",
    )
    share = F.col("weight") / (totals["weight"] or 1.0)
    rate = share * epochs * (totals["n_bytes"] or 0) / F.col("n_bytes")
    return weighted_df.select(
        *sizes_df.columns, share.alias("share"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    weights: SourceWeights | None = None,
    temperature: float = DEFAULT_TEMPERATURE,
    epochs: float = 1.0,
    seed: int = 0,
    annotate: bool = True,
) -> DataFrame:
    """Sample each document 0 or more times per `compute_sampling_rates`, then shuffle globally.

    `annotate` adds `rate`, `n_copies`, `copy` (zero-based) and `shuffle_key`, which orders the rows
    within and across partitions. Sampling is seeded by doc_id, source and text, any of which may be
    null. Duplicate rows therefore each get the same number of copies, but every copy has its own
    shuffle position. Empty input, or weights that match none of its sources, returns no rows. Texts
    of any length are copied in full. All other columns are preserved, unless overwritten by an
    added column of the same name.
    """
    table = AliasedTable(docs)
    distributions_df, stats = measure(
        _with_poisson_cdf(compute_sampling_rates(docs, weights, temperature, epochs)),
        "laws",
        entries="coalesce(sum(size(cdf)), 0)",
        largest="coalesce(max(n_docs), 0)",
        most_copies="coalesce(max(fewest + size(cdf)), 0)",
        n_rows="coalesce(sum(rate * n_docs), 0D)",
        n_bytes="coalesce(sum(rate * n_bytes), 0D)",
    )
    n_partitions = estimate_partition_count(
        docs.sparkSession, stats["n_rows"], stats["n_bytes"]
    )
    sample_hash = F.xxhash64(F.lit(seed), table["doc_id"], table["source"], table.text)
    row_hash = F.xxhash64(F.lit(seed), _comparable_row(table.rows))
    deduped_df, max_duplicates = _deduplicate_with_counts(table)
    df = deduped_df.select(
        "*",
        _null_safe_key(table["source"]),
        sample_hash.alias("draw"),
        row_hash.alias("lot"),
    )
    if stats["entries"] <= rows_per_task(docs.sparkSession):
        df = df.join(F.broadcast(distributions_df), "origin")
    else:
        df = lookup(
            df, distributions_df, ["origin"], spread_by="lot", heaviest=stats["largest"]
        )

    inverse_cdf_expr = f"fewest + size(filter(cdf, below -> below <= {_hash_to_uniform('draw')})) AS n_copies"
    sampled_df = df.selectExpr(
        *deduped_df.columns, "lot", "rate", inverse_cdf_expr
    ).filter("n_copies > 0")
    last_index = "n_repeats * n_copies - 1"
    runs_df = sampled_df.selectExpr(
        "*", f"explode(sequence(0, {last_index}, {COPIES_PER_RUN})) AS run"
    )
    if max_duplicates * stats["most_copies"] > COPIES_PER_RUN:
        extra_runs_df = runs_df.filter("run > 0").repartition(
            n_partitions, "lot", "run"
        )
        runs_df = runs_df.filter("run = 0").union(extra_runs_df)
    index_expr = f"explode(sequence(run, least(run + {COPIES_PER_RUN - 1}, {last_index}))) AS number"
    keyed_df = runs_df.selectExpr("*", index_expr).selectExpr(
        "*",
        "number % n_copies AS copy",
        f"{_hash_to_uniform('xxhash64(lot, number)')} AS shuffle_key",
    )
    # The keys are uniform, so equal-width ranges give balanced partitions without a sampling pass.
    partitioned_df = keyed_df.repartitionById(
        n_partitions, (F.col("shuffle_key") * n_partitions).cast("int")
    )
    added_cols = ("rate", "n_copies", "copy", "shuffle_key") if annotate else ()
    return table.restore(
        partitioned_df.sortWithinPartitions("shuffle_key"), *added_cols
    )


def _deduplicate_with_counts(table: AliasedTable) -> tuple[DataFrame, int]:
    """Return the distinct rows with their count as `n_repeats`, and an upper bound on that count.

    Duplicate candidates are found by doc_id alone, so text is shuffled only for rows sharing an ID.
    """
    df = table.rows.withColumn("id", table["doc_id"])
    columns = table.rows.columns
    duplicate_ids_df, stats = measure(
        df.groupBy("id").count().filter("count > 1"), "repeated-ids", most="max(count)"
    )
    if not stats["most"]:
        return df.selectExpr(*columns, "1L AS n_repeats"), 1
    flagged_df = BloomFilter(duplicate_ids_df, ["id"]).mark(df, "may_repeat")
    unique_df = flagged_df.filter("NOT may_repeat").selectExpr(
        *columns, "1L AS n_repeats"
    )
    grouped = flagged_df.filter("may_repeat").groupBy(
        _comparable_row(table.rows).alias("whole")
    )
    deduped_df = grouped.agg(
        F.first(F.struct(*columns)).alias("row"), F.count("*").alias("n_repeats")
    )
    return unique_df.union(deduped_df.select("row.*", "n_repeats")), stats["most"]


def _comparable_row(df: DataFrame) -> Column:
    """Pack all columns into a struct. Maps and variants can be hashed and compared only as JSON."""
    needs_json = re.compile("map<|variant").search
    return F.struct(
        *(F.to_json(name) if needs_json(dtype) else name for name, dtype in df.dtypes)
    )


def _source_weight(weights: SourceWeights) -> Column:
    named_weights = [
        (name, float(weight)) for name, weight in weights.items() if name is not None
    ]
    weight = F.when(F.col("source").isNull(), float(weights.get(None, 0)))
    if named_weights:
        weight_map = F.create_map(
            *(F.lit(item) for pair in named_weights for item in pair)
        )
        weight = weight.otherwise(F.try_element_at(weight_map, "source"))
    return F.coalesce(weight, F.lit(0.0))


def _null_safe_key(source: Column) -> Column:
    """Build a null-safe join key by wrapping `source` in a struct, where nulls compare equal."""
    return F.struct(source.alias("source")).alias("origin")


def _hash_to_uniform(hash_expr: str) -> str:
    """Return a SQL expression that maps the top 53 bits of a hash to a uniform value in [0, 1)."""
    return f"(({hash_expr}) >>> 11) / {2**53}D"


def _with_poisson_cdf(rates_df: DataFrame) -> DataFrame:
    """Add each source's `cdf`: the probabilities of at most `fewest`, `fewest` + 1, ... copies.

    Probabilities are computed in log space from their successive ratios, then normalized to sum
    to 1. Unlike exp(-rate), this does not underflow for large rates.
    """
    half_width = f"{POISSON_TAIL_WIDTH} * (sqrt(rate) + 1)"
    counts_df = rates_df.select("*", _null_safe_key(F.col("source"))).selectExpr(
        "*",
        f"explode(sequence(greatest(floor(rate - {half_width}), 0), ceil(rate + {half_width}))) AS k",
    )
    source_window = "OVER (PARTITION BY origin)"
    cumulative_window = "OVER (PARTITION BY origin ORDER BY k)"
    cumulative_df = (
        counts_df.filter("k = 0 OR rate > 0")
        .selectExpr(
            "*", f"sum(if(k = 0, 0D, ln(rate / k))) {cumulative_window} AS log_mass"
        )
        .selectExpr("*", f"exp(log_mass - max(log_mass) {source_window}) AS mass")
        .selectExpr("*", f"sum(mass) {cumulative_window} AS so_far")
        .selectExpr("*", f"so_far / max(so_far) {source_window} AS chance")
    )
    return cumulative_df.groupBy("origin", "n_docs", "n_bytes", "rate").agg(
        F.min("k").alias("fewest"), F.sort_array(F.collect_list("chance")).alias("cdf")
    )
