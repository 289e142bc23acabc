"""Story clusters over a sliding window of a feed, so old stories expire and their state is evicted.

The current time comes from the feed: the latest `received_at` of any post or deletion notice so
far. A post that leaves the window is treated as if an edit had removed it, so its cluster may
shrink, split or end. Posts in the window are indexed by arrival time, so a micro-batch reads and
retracts only the time range that has just expired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storyweave.functions.windows import HOUR
from storyweave.operators.skew import top_per_group
from storyweave.sources.journal import Step, Table, retractable_table
from storyweave.sources.scratch import materialize, measure
from storyweave.streaming.routing import FrozenIndex
from storyweave.streaming.story_events import StoryEvents

DEFAULT_WINDOW = 3 * HOUR

_MIN_TIMESTAMP = -(2**62)


def _get_latest_state(posts: DataFrame) -> DataFrame:
    """Keep one row per post like `deciding_message`, but let an expiry supersede its message."""
    order = "is_deleted DESC, feed_offset DESC, survives"
    return top_per_group(posts, "post_id", order, 1).drop("rank")


class RecentClusters(StoryEvents):
    """Tracks clusters and events for posts whose current version is under `window_seconds` old.

    An edit resets a post's expiry. A version that has already expired when read, or has no
    `received_at`, still supersedes earlier ones, so the result does not depend on processing order.
    Only the id and offset of an expired post are retained.
    """

    carried = ("unix_micros(received_at) AS came_at",)
    tables = StoryEvents.tables | {
        "posts": StoryEvents.tables["posts"]._replace(merge=_get_latest_state),
        "arrivals": retractable_table(
            "came_at bigint, post_id bigint, feed_offset bigint", key="came_at"
        ),
        "horizon": Table("horizon bigint"),
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        weights: FrozenIndex,
        window_seconds: int = DEFAULT_WINDOW,
        **settings,
    ):
        if window_seconds < 1:
            raise ValueError(
                f"the window must be at least a second, not {window_seconds}"
            )
        self.window_seconds = window_seconds
        super().__init__(spark, folder, weights, **settings)

    def pin(self, **settings: float | str) -> None:
        super().pin(window_seconds=self.window_seconds, **settings)

    def news(self, batch: DataFrame, step: Step) -> DataFrame:
        batch, stats = measure(
            batch, "batch", now=f"coalesce(max(came_at), {_MIN_TIMESTAMP})"
        )
        prev_watermark = (
            self.journal.read("horizon").first()[0] if step.number else _MIN_TIMESTAMP
        )
        watermark = max(prev_watermark, stats["now"] - self.window_seconds * 1_000_000)
        step.write("horizon", self.spark.sql(f"SELECT {watermark}L AS horizon"))

        is_active = F.expr(f"survives AND (came_at > {watermark}) IS TRUE")
        flagged = batch.withColumns(
            {"survives": is_active, "text": F.when(is_active, F.col("text"))}
        )
        updates = super().news(flagged, step)
        expired_arrivals = self.journal.read("arrivals").filter(
            F.col("came_at").between(prev_watermark + 1, watermark)
        )
        retracted = step.exchange(
            "arrivals", expired_arrivals, updates.filter("survives")
        ).filter("sign < 0")
        # Joining on the offset drops arrivals whose post has since been edited or deleted.
        current = self.journal.read_keys("posts", retracted).join(
            retracted, ["post_id", "feed_offset"]
        )
        expired = current.join(updates, "post_id", "left_anti").selectExpr(
            "post_id",
            "feed_offset",
            "is_deleted",
            "false AS survives",
            "node AS old_node",
        )
        return materialize(
            updates.unionByName(expired, allowMissingColumns=True), "news"
        )
