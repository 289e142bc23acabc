"""Command-line interface. Run with `python -m storyweave <job> ...` or through `spark-submit`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from storyweave.operators.clustering import (
    EXPANSION_MODES,
    ONE_HOP,
    TRANSITIVE,
    Parameters,
)
from storyweave.operators.posts import DEFAULT_LANGUAGE
from storyweave.operators.scoring import METRICS
from storyweave.plans import (
    clusters,
    dense,
    insights,
    neighbors,
    posts,
    stories,
    text_files,
    topics,
    updates,
    weights,
)
from storyweave.plans.inputs import corpus_lines
from storyweave.session import build_session
from storyweave.sources.scratch import scratch_scope
from storyweave.sources.streams import FILES_PER_BATCH, read_stream
from storyweave.sources.tables import publish
from storyweave.streaming import queries as streams
from storyweave.streaming.archive import FeedIngest
from storyweave.streaming.collector import Collector, QuotaCollector
from storyweave.streaming.feed_clusters import FeedClusters
from storyweave.streaming.ledger import DEFAULT_QUOTA
from storyweave.streaming.recent_clusters import RecentClusters
from storyweave.streaming.story_events import StoryEvents

log = logging.getLogger(__name__)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public (spark, data_dir) functions of the query modules, keyed by name."""
    plans = (
        posts,
        weights,
        neighbors,
        clusters,
        dense,
        insights,
        stories,
        updates,
        topics,
    )
    return {
        name: function
        for module in (*plans, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _build_cluster_params(args: argparse.Namespace) -> Parameters:
    return Parameters(args.eps, args.min_pts, args.metric, args.expansion)


def _read_input_stream(
    spark: SparkSession, args: argparse.Namespace, table: str
) -> DataFrame:
    return read_stream(spark, args.source, table, args.format, args.files_per_batch)


def _cluster_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cluster folders of text files and write the report."""
    text_files.cluster_text_files(
        spark, args.input, args.output, _build_cluster_params(args)
    )


def _vectorize_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the term frequencies, vocabulary and vectors of folders of text files."""
    text_files.vectorize_text_files(spark, args.input, args.output)


def _import_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load folders of text files into a corpus table with ids."""
    text_files.import_text_files(spark, args.input, args.output)


def _cluster_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cluster the table corpus_lines and write the report."""
    clusters.cluster_corpus(spark, args.data, args.output, _build_cluster_params(args))


def _cluster_hours(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cluster each hour of corpus_lines on its own, or only the given hours again."""
    updates.hourly_clusters(spark, args.data, args.output, args.hour)


def _collect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the original posts of a stream as text folders."""
    filters = {"lang": args.lang, "keywords": args.keyword}
    if args.no_quota:
        collector = Collector(spark, args.output, args.prefix, **filters)
    else:
        collector = QuotaCollector(
            spark, args.output, args.prefix, args.quota, **filters
        )
    collector.run(_read_input_stream(spark, args, "posts"), args.every)


def _ingest_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate a stream of raw messages into typed posts and a quarantine."""
    FeedIngest(spark, args.output).run(
        _read_input_stream(spark, args, "post_feed"), args.every
    )


def _follow_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep clusters of raw messages current under edits and deletions; see <output>/result."""
    job_cls = StoryEvents if args.events else FeedClusters
    settings = {"eps": args.eps, "min_pts": args.min_pts}
    if args.window_seconds is not None:
        job_cls, settings["window_seconds"] = RecentClusters, args.window_seconds
    job = job_cls.weighed_by(corpus_lines(spark, args.data), args.output, **settings)
    publish(
        job.run(_read_input_stream(spark, args, "post_feed"), args.every),
        f"{args.output}/result",
    )
    if args.events:
        publish(job.events(), f"{args.output}/events")


def _collect_and_cluster(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the posts among the raw messages that have arrived, then cluster all stored lines."""
    text_files.collect_then_cluster(
        _read_input_stream(spark, args, "post_feed"),
        args.output,
        _build_cluster_params(args),
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query and write its rows to <output>/result."""
    query = get_named_queries()[args.name]
    accepts_output = "output" in inspect.signature(query).parameters
    result = query(
        spark, args.data, **({"output": args.output} if accepts_output else {})
    )
    publish(result, f"{args.output}/result")


def _utc_hour(text: str) -> datetime:
    return datetime.strptime(text, "%Y-%m-%dT%H").replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    file_opts, table_opts, stream_opts, trigger_opts, density_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    file_opts.add_argument(
        "--input", required=True, help="glob of text files and folders"
    )
    table_opts.add_argument("--data", required=True, help="folder of the input tables")
    stream_opts.add_argument(
        "--source", required=True, help="folder in which the stream's files land"
    )
    stream_opts.add_argument(
        "--format", default="parquet", choices=("parquet", "json", "orc")
    )
    stream_opts.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    trigger_opts.add_argument(
        "--every", help='keep running, with a micro-batch every e.g. "2 seconds"'
    )
    density_opts.add_argument(
        "--eps", type=float, default=ONE_HOP.eps, help="neighbours score above this"
    )
    density_opts.add_argument(
        "--min-pts",
        type=int,
        default=ONE_HOP.min_pts,
        help="smallest core neighbourhood",
    )
    cluster_opts = argparse.ArgumentParser(add_help=False, parents=[density_opts])
    cluster_opts.add_argument("--metric", default=ONE_HOP.metric, choices=METRICS)
    cluster_opts.add_argument(
        "--expansion", default=ONE_HOP.expansion, choices=EXPANSION_MODES
    )

    parser = argparse.ArgumentParser(
        prog="storyweave", description="Find stories in short texts."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(
        name: str, run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=run.__doc__, description=run.__doc__
        )
        subparser.add_argument(
            "--output", required=True, help="folder for the job's tables and state"
        )
        subparser.set_defaults(run=run)
        return subparser

    add_job("cluster-files", _cluster_files, file_opts, cluster_opts)
    add_job("vectorize-files", _vectorize_files, file_opts)
    add_job("import-files", _import_files, file_opts)
    add_job("cluster-table", _cluster_table, table_opts, cluster_opts)
    hours_parser = add_job("cluster-hours", _cluster_hours, table_opts)
    hours_parser.add_argument(
        "--hour",
        type=_utc_hour,
        action="append",
        default=[],
        help="as 2024-03-09T21, in UTC",
    )
    collect_parser = add_job("collect", _collect, stream_opts, trigger_opts)
    collect_parser.add_argument(
        "--prefix", required=True, help="the text folders are <prefix>-<number>"
    )
    collect_parser.add_argument("--lang", default=DEFAULT_LANGUAGE)
    collect_parser.add_argument(
        "--keyword", action="append", default=[], help="may be repeated"
    )
    collect_parser.add_argument(
        "--quota", type=int, default=DEFAULT_QUOTA, help="stop above this many posts"
    )
    collect_parser.add_argument(
        "--no-quota", action="store_true", help="store the whole stream"
    )
    add_job("ingest-feed", _ingest_feed, stream_opts, trigger_opts)
    follow_parser = add_job(
        "follow-feed", _follow_feed, stream_opts, trigger_opts, table_opts, density_opts
    )
    follow_parser.set_defaults(metric=TRANSITIVE.metric, expansion=TRANSITIVE.expansion)
    follow_parser.add_argument(
        "--events",
        action="store_true",
        help="also log births, merges and splits: <output>/events",
    )
    follow_parser.add_argument(
        "--window-seconds", type=int, help="let posts expire at this age"
    )
    add_job("collect-and-cluster", _collect_and_cluster, stream_opts, cluster_opts)
    add_job("query", _query, table_opts).add_argument(
        "name", choices=get_named_queries(), metavar="name", help="%(choices)s"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "eps" in args:
        try:
            _build_cluster_params(args)
        except ValueError as error:
            parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("storyweave").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        args.run(spark, args)
    log.info("Done: see %s", args.output)
