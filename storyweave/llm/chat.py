"""Format reply trees as conversations with loss masks, in native Spark SQL.

The message schema is (conv_id, message_id, parent_id, role, text, score). `reply_trees` selects
paths using only ids and scores. Texts are shuffled once, to co-locate them with the paths of their
conversation.

Each turn is rendered as `<|im_start|>role\\ntext<|im_end|>\\n`. Texts are escaped by adding a
backslash to every sequence of `<`, zero or more backslashes and `|`. This is reversible and ensures
that no text contains a turn marker. Roles are percent-encoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storyweave.llm.columns import AliasedTable, null_to_empty
from storyweave.llm.reply_trees import PATH, select_best_paths
from storyweave.llm.sieve import BloomFilter
from storyweave.operators.skew import top_per_group
from storyweave.sources.scratch import materialize, materialize_and_count

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"

# Trees with more rows than this are filtered to their selected paths before their texts are
# shuffled into one partition.
MAX_GATHERED_MESSAGES = 10_000


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return (conv_id, branch, leaf_id, score, n_turns, text, loss_spans) per selected path.

    Each tree's root-to-leaf paths are ranked, as `branch` 1 to `branches`, by mean message score,
    then by length (longest first), then by leaf id. `loss_spans` gives the zero-based position of
    each assistant text in `text`: `start` and `length` in code points, `byte_start` and
    `byte_length` in UTF-8 bytes.

    Null roles and texts become empty strings, null and NaN scores become 0, and a null conv_id is
    treated as a regular conversation. A message with a null or missing parent is a root. Rows are
    deduplicated by message_id, keeping the highest score. Messages in a cycle and their descendants
    are excluded. Texts are never truncated, extra columns are ignored, and empty input produces
    empty output.
    """
    if branches < 1:
        raise ValueError("branches must be at least 1")
    score = F.expr("nanvl(coalesce(double(score), 0D), 0D)")
    df = _select_message_columns(
        messages, "message_id", "parent_id", "score"
    ).withColumn("score", score)
    paths = select_best_paths(df, branches)
    payload_expr = "struct(score, parent_id, role, text) AS said"
    texts = df.selectExpr("conv_id", "message_id", payload_expr)

    sizes = df.groupBy("conv_id").count()
    large_trees, n_large = materialize_and_count(
        sizes.filter(f"count > {MAX_GATHERED_MESSAGES}"), "large"
    )
    if n_large:
        paths = materialize(paths, "stretches")
        texts = _filter_to_selected_paths(
            texts, paths, BloomFilter(large_trees, ["conv_id"])
        )
    path_messages = top_per_group(
        _join_paths(texts, paths), "conv_id, branch, height", "said DESC", 1
    )
    return _render_conversations(path_messages.select("*", "said.role", "said.text"))


def format_turns(turns: DataFrame) -> DataFrame:
    """Format linear (conv_id, turn, role, text) conversations like `format_conversations`.

    Every row, including duplicates, becomes a turn replying to the previous one. Null turns sort
    last, and ties are broken by role and then by full text. Null roles and texts become empty
    strings, extra columns are ignored, and empty input produces empty output.
    """
    messages = _select_message_columns(turns, "turn").withColumnRenamed(
        "turn", "message_id"
    )
    message_keys = (
        messages.select("conv_id", "message_id").repartition("conv_id").distinct()
    )
    previous_id = (
        "lag(message_id) OVER (PARTITION BY conv_id ORDER BY message_id NULLS LAST)"
    )
    edges = message_keys.selectExpr("*", f"{previous_id} AS parent_id", "0D AS score")
    return _render_conversations(
        _join_paths(messages, select_best_paths(edges, branches=1))
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation back into an array of the original (role, text) turns."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        body = F.substr(F.substring_index(turn, TURN_END, 1), F.length(role) + 2)
        return F.struct(F.url_decode(role).alias("role"), _unescape(body).alias("text"))

    turns = F.filter(
        F.split(text, rf"\Q{TURN_START}\E"), lambda _, position: position > 0
    )
    return F.transform(turns, parse_turn)


def extract_masked_texts(text: Column, loss_spans: Column) -> Column:
    """Return an array of the unescaped texts covered by a formatted conversation's loss mask."""

    def extract_spans(text_bytes: Column) -> Column:
        def decode_span(span: Column) -> Column:
            span_bytes = F.substr(
                text_bytes, span["byte_start"] + 1, span["byte_length"]
            )
            return _unescape(span_bytes.cast("string"))

        return F.transform(loss_spans, decode_span)

    # Pass the text as a lambda argument so it is encoded once rather than once per span.
    return F.transform(F.array(text.cast("binary")), extract_spans)[0]


def _escape(text: Column | str) -> Column:
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def _select_message_columns(df: DataFrame, *names: str) -> DataFrame:
    aliased = AliasedTable(df)
    passthrough_cols = (aliased[name].alias(name) for name in ("conv_id", *names))
    filled_cols = (
        null_to_empty(aliased[name]).alias(name) for name in ("role", "text")
    )
    return aliased.rows.select(*passthrough_cols, *filled_cols)


def _filter_to_selected_paths(
    texts: DataFrame, paths: DataFrame, large_trees: BloomFilter
) -> DataFrame:
    """Deduplicate large trees' messages and keep those on a selected path; pass others through."""
    key = F.struct("conv_id", "message_id").alias("key")
    flagged = large_trees.mark(texts, "is_large")
    deduped = flagged.filter("is_large").groupBy(key).agg(F.max("said").alias("said"))
    path_nodes = paths.selectExpr("conv_id", "explode(ids) AS message_id")
    selected = deduped.join(path_nodes.select(key), "key", "left_semi").select(
        "key.*", "said"
    )
    return flagged.filter("NOT is_large").select(texts.columns).union(selected)


def _join_paths(texts: DataFrame, paths: DataFrame) -> DataFrame:
    """Join each message in `texts` to every path containing it, with its `height` above the leaf.

    The join uses a window so each conversation stays in one partition for `_render_conversations`.
    """
    combined = texts.unionByName(paths, allowMissingColumns=True).repartition("conv_id")
    exploded = combined.selectExpr(
        "*", "posexplode_outer(ids) AS (place, id)"
    ).withColumn("message_id", F.coalesce("message_id", "id"))
    path_entry = "if(branch IS NULL, NULL, struct(branch, leaf_id, score, first + place AS height))"
    paths_expr = (
        f"collect_list({path_entry}) OVER (PARTITION BY conv_id, message_id) AS through"
    )
    joined = exploded.selectExpr(*texts.columns, "branch", paths_expr).filter(
        "branch IS NULL"
    )
    return joined.selectExpr(*texts.columns, "inline(through)")


def _render_conversations(path_messages: DataFrame) -> DataFrame:
    running_window = (
        Window.partitionBy("conv_id", "branch")
        .orderBy(F.desc("height"), "role", "text")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    turn = F.concat(
        F.lit(TURN_START), F.url_encode("role"), F.lit("\n"), "body", F.lit(TURN_END)
    )
    turns = path_messages.withColumn("body", _escape("text")).withColumn("turn", turn)

    span_fields = []
    for prefix, length in (("", F.length), ("byte_", F.octet_length)):
        start = (
            F.sum(length("turn")).over(running_window) - len(TURN_END) - length("body")
        )
        span_fields += [
            start.cast("int").alias(f"{prefix}start"),
            length("body").alias(f"{prefix}length"),
        ]
    loss_span = F.when(F.col("role") == TRAINED_ROLE, F.col("span"))
    by_path = turns.withColumn("span", F.struct(*span_fields)).groupBy(*PATH)
    return by_path.agg(
        F.expr("count(*) AS n_turns"),
        F.expr(
            "array_join(sort_array(collect_list(struct(span.start, turn))).turn, '') AS text"
        ),
        F.sort_array(F.collect_list(loss_span)).alias("loss_spans"),
    )
