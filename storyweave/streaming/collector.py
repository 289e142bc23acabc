"""Streaming collectors that write cleaned posts to directories of text files, exactly once."""

from __future__ import annotations

from collections.abc import Sequence
from threading import Event

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from storyweave.operators.posts import (
    DEFAULT_LANGUAGE,
    clean_posts,
    filter_keywords,
    has_keyword,
    is_original,
    resolve_post_text,
    strip_control_chars,
)
from storyweave.operators.skew import lookup
from storyweave.sources.journal import Step, Table, upsert
from storyweave.sources.scratch import materialize, measure
from storyweave.sources.tables import empty_table
from storyweave.sources.text_files import read_lines, write_lines
from storyweave.streaming.job import StreamJob
from storyweave.streaming.ledger import (
    BATCH,
    BATCH_SECONDS,
    BATCH_START,
    DEFAULT_QUOTA,
    PREVIEWS,
    add_running_total,
)


class Collector(StreamJob):
    """Writes each micro-batch to the directory `<prefix>-<number>`, one post per line.

    Lines are committed together with the ledger and previews, then moved to the output directory,
    which must be on the same file system. An interrupted move is completed on restart.
    """

    tables = {
        "ledger": Table(
            "batch bigint, n_posts bigint", upsert("batch", n_posts="sum(n_posts)")
        ),
        "previews": PREVIEWS,
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        prefix: str,
        lang: str = DEFAULT_LANGUAGE,
        keywords: Sequence[str] = (),
    ):
        super().__init__(spark, folder)
        self.prefix = prefix
        self.lang = lang
        self.keywords = keywords

    @property
    def pattern(self) -> str:
        """The glob pattern that matches the output directories."""
        return f"{self.prefix}-*[0-9]"

    def prepare(self, stream: DataFrame) -> DataFrame:
        posts = clean_posts(filter_keywords(stream, self.keywords), self.lang)
        return posts.select("received_at", "post_id", "text")

    def apply(self, batch: DataFrame, step: Step) -> None:
        observation = Observation()
        lines = batch.observe(observation, F.expr("count(*) AS n"))
        write_lines(lines, f"{step.folder}/lines/folder={step.number}")
        entry = self.spark.sql(
            f"SELECT {step.number}L AS batch, {observation.get['n']}L AS n_posts"
        )
        step.write("ledger", entry)
        step.write("previews", batch.selectExpr("*", f"{step.number}L AS batch"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        super().process(batch, batch_id)
        self._deliver(batch_id)

    def _deliver(self, step: int) -> None:
        fs = self.journal.files
        staging_path = f"{self.journal.step_folder(step)}/lines"
        for partition in fs.names(staging_path):
            target = f"{self.prefix}-{partition.removeprefix('folder=')}"
            if not fs.exists(target):
                fs.move(f"{staging_path}/{partition}", target)
                continue
            for name in fs.names(f"{staging_path}/{partition}"):
                fs.move(f"{staging_path}/{partition}/{name}", f"{target}/{name}")

    def ledger(self) -> DataFrame:
        """Return (batch, n_posts, total) for every stored batch."""
        return add_running_total(self.journal.read("ledger")).drop("quota_passed")

    def previews(self) -> DataFrame:
        """Return (batch, position, received_at, post_id, text) for each batch's first posts."""
        return self.journal.read("previews")

    def result(self) -> DataFrame:
        """Return (text, file) for every line read back from the output directories."""
        if not self.journal.files.matches_any(self.pattern):
            return empty_table(self.spark, "text string, file string")
        return read_lines(self.spark, self.pattern)


class QuotaCollector(Collector):
    """Collects until more than `quota` posts are stored. Input must be ordered by arrival time.

    Here a batch is a two-second window of `received_at`, stored in `<prefix>-<epoch millis>`, so
    the result does not depend on Spark's micro-batch boundaries. The batch that exceeds the quota
    is stored in full: collection closes when any row of a later batch arrives, even one that is
    filtered out.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        prefix: str,
        quota: int = DEFAULT_QUOTA,
        **filters,
    ):
        super().__init__(spark, folder, prefix, **filters)
        self.quota, self._finished = quota, Event()

    @property
    def is_closed(self) -> bool:
        last_step_dir = self.journal.step_folder(self.journal.n_steps - 1)
        return self.journal.files.exists(f"{last_step_dir}/closed")

    def prepare(self, stream: DataFrame) -> DataFrame:
        flagged = stream.withColumn(
            "survives", is_original(self.lang) & has_keyword(self.keywords)
        )
        return strip_control_chars(resolve_post_text(flagged)).selectExpr(
            "received_at",
            "post_id",
            "if(survives, text, NULL) AS text",
            BATCH,
            "if(survives, 1L, 0L) AS n_posts",
        )

    def apply(self, batch: DataFrame, step: Step) -> None:
        batch = materialize(batch, "batch")
        posts = batch.filter("n_posts > 0")
        post_counts = self.journal.changes("ledger").union(
            batch.select("batch", "n_posts")
        )
        totals = add_running_total(self.tables["ledger"].merge(post_counts), self.quota)
        cutoff, latest = totals.selectExpr(
            "min(if(quota_passed, batch, NULL))", "max(batch)"
        ).first()
        if cutoff is not None and cutoff < latest:
            posts = posts.filter(f"batch <= {cutoff}")
            self.journal.files.make_folder(f"{step.folder}/closed")
        lines = posts.selectExpr("text", f"batch * {BATCH_SECONDS * 1000} AS folder")
        write_lines(
            lines.hint("rebalance", "folder"),
            f"{step.folder}/lines",
            partition_by="folder",
        )
        step.write("ledger", posts)
        step.write("previews", posts)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if not self.is_closed:
            super().process(batch, batch_id)
        if self.is_closed:
            self._deliver(self.journal.n_steps - 1)
            self._finished.set()

    def run(self, stream: DataFrame, every: str | None = None) -> DataFrame:
        """Collect until the stream ends or the collection is closed; the session stays usable."""
        if self.is_closed:
            self._deliver(self.journal.n_steps - 1)
            return self.result()
        query = self.start(stream, every)
        while not query.awaitTermination(0.1):
            if self._finished.is_set():
                query.stop()
        return self.result()

    def result(self) -> DataFrame:
        """Return (batch_start, text, batch_posts, total) for every line in the output files."""
        millis = "bigint(regexp_extract(file, '[^-]-(-?[0-9]+)/[^/]*$'))"
        lines = (
            super()
            .result()
            .selectExpr("*", f"{millis} DIV {BATCH_SECONDS * 1000} AS batch")
        )
        ledger, metrics = measure(
            self.ledger(), "ledger", most="coalesce(max(n_posts), 0)"
        )
        skew_options = {
            "heaviest": metrics["most"],
            "counted": ledger,
            "load": "n_posts",
        }
        return lookup(
            lines, ledger, ["batch"], spread_by="text, file", **skew_options
        ).selectExpr(BATCH_START, "text", "n_posts AS batch_posts", "total")
