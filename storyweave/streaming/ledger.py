"""Post counts and previews per batch, a two-second tumbling window over arrival time."""

from __future__ import annotations

from pyspark.sql import DataFrame

from storyweave.functions.windows import numbered_window_start, window_number
from storyweave.operators.posts import clean_posts, is_original
from storyweave.operators.skew import running_totals, top_per_group
from storyweave.sources.journal import Step, Table, upsert
from storyweave.streaming.job import StreamJob

# Collector defaults: the batch duration, the number of posts previewed per batch, and the total
# post count above which collection stops.
BATCH_SECONDS = 2
PREVIEW_SIZE = 10
DEFAULT_QUOTA = 50

BATCH = f"{window_number('received_at', BATCH_SECONDS)} AS batch"
BATCH_START = f"{numbered_window_start('batch', BATCH_SECONDS)} AS batch_start"


def first_posts(posts: DataFrame) -> DataFrame:
    """Return the earliest `PREVIEW_SIZE` posts of each `batch`, ranked in `position`."""
    return top_per_group(
        posts.drop("position"),
        "batch",
        "received_at, post_id",
        PREVIEW_SIZE,
        "position",
    )


PREVIEWS = Table(
    "batch bigint, position int, received_at timestamp, post_id bigint, text string",
    first_posts,
)


def add_running_total(ledger: DataFrame, quota: int = DEFAULT_QUOTA) -> DataFrame:
    """Add the running `total`, and whether it exceeds `quota`, to `ledger` (batch, n_posts)."""
    totals = running_totals(
        ledger, ["batch"], {"total": "n_posts"}, section="batch DIV 4096"
    )
    return totals.selectExpr("*", f"total > {quota} AS quota_passed")


class BatchLedger(StreamJob):
    """Counts, per batch, the rows received and the posts that pass the collector's filter."""

    tables = {
        "ledger": Table(
            "batch bigint, n_received bigint, n_posts bigint",
            upsert("batch", n_received="sum(n_received)", n_posts="sum(n_posts)"),
        )
    }

    def prepare(self, stream: DataFrame) -> DataFrame:
        flagged = stream.withColumn("survives", is_original())
        return flagged.selectExpr(
            BATCH, "1 AS n_received", "if(survives, 1, 0) AS n_posts"
        )

    def apply(self, batch: DataFrame, step: Step) -> None:
        step.write("ledger", batch)

    def result(self, quota: int = DEFAULT_QUOTA) -> DataFrame:
        """Return (batch_start, n_received, n_posts, total, quota_passed), with empty batches."""
        counts = self.journal.changes("ledger")
        start, stop = counts.selectExpr(
            "coalesce(min(batch), 0)", "coalesce(max(batch) + 1, 0)"
        ).first()
        zero_counts = self.spark.range(start, stop).selectExpr("id", "0", "0")
        ledger = add_running_total(
            self.tables["ledger"].merge(counts.union(zero_counts)), quota
        )
        return ledger.selectExpr(
            BATCH_START, "n_received", "n_posts", "total", "quota_passed"
        )


class BatchPreview(StreamJob):
    """Keeps the first cleaned posts of every batch."""

    tables = {"previews": PREVIEWS}

    def prepare(self, stream: DataFrame) -> DataFrame:
        return clean_posts(stream).selectExpr(BATCH, "received_at", "post_id", "text")

    def apply(self, batch: DataFrame, step: Step) -> None:
        step.write("previews", batch)

    def result(self) -> DataFrame:
        """Return (batch_start, position, post_id, text) for each previewed post."""
        return self.journal.read("previews").selectExpr(
            BATCH_START, "position", "post_id", "text"
        )
