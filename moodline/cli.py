"""Start a streaming job, or run a query on a dataset."""

import argparse
import importlib
import inspect
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from moodline.archive.loader import start_loader
from moodline.functions.scores import FALLBACK_SCORE
from moodline.models.interface import Model
from moodline.models.standin import StandInScorer, StandInWriter
from moodline.operators.windows import ALLOWED_LATENESS, WINDOW_SECONDS
from moodline.schemas import (
    ARCHIVE_FILES_SCHEMA,
    PROMPTS_SCHEMA,
    REJECTED_SCHEMA,
    SCORED_SCHEMA,
)
from moodline.scoring.rescoring import score_archive
from moodline.session import build_session, get_configured_model
from moodline.sources.streams import (
    Stream,
    batch_limit_options,
    read_file_stream,
    read_stream_earliest,
)
from moodline.streaming.aggregator import start_aggregator
from moodline.streaming.alerts import start_alerts
from moodline.streaming.archiver import archive_stream
from moodline.streaming.flow import start_sentiment_pipeline
from moodline.streaming.progress import logged_progress
from moodline.streaming.publishers import start_generator, start_republisher
from moodline.streaming.redrive import start_redrive
from moodline.streaming.runner import await_all
from moodline.streaming.scorer import start_scorer
from moodline.streaming.serving import start_current_scores, start_live_windows
from moodline.streaming.signals import SIGNALS
from moodline.streaming.watchdog import start_watchdog

QUERY_PACKAGES = (
    "streaming",
    "archive",
    "scoring",
    "monitoring",
    "reports",
    "learning",
)

_ARGUMENTS = {
    "--source": {
        "required": True,
        "help": "input stream: a folder of envelopes, or a topic",
    },
    "--scored": {
        "required": True,
        "help": "scored stream: a folder of envelopes, or a topic",
    },
    "--sink": {
        "required": True,
        "help": "output stream: a folder of envelopes, or a topic",
    },
    "--table": {"required": True, "help": "input table: a Parquet file or folder"},
    "--folder": {
        "required": True,
        "help": "shared folder for the job's tables and checkpoints",
    },
    "--kind": {"required": True, "choices": SIGNALS},
    "--seconds": {"type": int, "default": WINDOW_SECONDS, "help": "window length"},
    "--delay": {
        "default": ALLOWED_LATENESS,
        "help": "how long a window waits for late records",
    },
    "--database": {
        "default": "moodline",
        "help": "database in which the tables are declared",
    },
    "--latest": {
        "action": "store_true",
        "help": "on the first start, skip what has already arrived",
    },
    "--no-fallback": {
        "action": "store_true",
        "help": "give a failed call no score in place of 0.0",
    },
    "--table-format": {
        "default": "parquet",
        "choices": ["parquet", "json"],
        "help": "format of --table",
    },
    "--stand-in": {
        "action": "store_true",
        "help": "dry run with an offline stand-in model",
    },
    "--interval": {
        "help": 'trigger interval such as "10 seconds"; without it, drain the input and exit'
    },
    "--format": {
        "default": "parquet",
        "choices": ["parquet", "kafka"],
        "help": "what carries the streams",
    },
    "--option": {
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "stream option",
    },
}
_COMMON_JOB_ARGUMENTS = ("--folder", "--interval", "--format", "--option")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    modules = [
        importlib.import_module(f"moodline.{package}.queries")
        for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def generate(spark: SparkSession, args: Namespace) -> list[StreamingQuery]:
    """Generate one post per row of a prompt table and publish it to the raw stream."""
    model = _build_model(spark, args, StandInWriter)
    prompts = read_file_stream(
        spark,
        args.table,
        PROMPTS_SCHEMA,
        options=batch_limit_options(spark, model.tasks),
    )
    return start_generator(
        prompts,
        model,
        _build_stream(args.sink, args),
        args.folder,
        interval=args.interval,
    )


def score(spark: SparkSession, args: Namespace) -> list[StreamingQuery]:
    """Score the raw stream and publish to the scored stream."""
    model = _build_model(spark, args, StandInScorer)
    source = _build_stream(args.source, args)
    sink = _build_stream(args.sink, args)
    return start_scorer(
        spark, model, source, sink, args.folder, **_build_scoring_options(args)
    )


def score_table(spark: SparkSession, args: Namespace) -> list[StreamingQuery]:
    """Score a table of raw posts in batches with the hosted model, skipping completed batches on restart."""
    score_archive(
        spark,
        args.table,
        _build_model(spark, args, StandInScorer),
        args.folder,
        file_format=args.table_format,
    )
    return []


def aggregate(spark: SparkSession, args: Namespace) -> list[StreamingQuery]:
    """Compute window averages of the scored stream and append them as date-partitioned JSON."""
    source = _build_stream(args.source, args)
    return [
        start_aggregator(
            spark, source, args.folder, args.seconds, args.delay, interval=args.interval
        )
    ]


def archive(spark: SparkSession, args: Namespace) -> list[StreamingQuery]:
    """Archive a stream as JSON Lines."""
    return archive_stream(
        read_stream_earliest(spark, _build_stream(args.source, args)),
        args.folder,
        args.interval,
    )


def flow(spark: SparkSession, args: Namespace) -> list[StreamingQuery]:
    """Score, archive and aggregate the raw stream into three tables."""
    source = _build_stream(args.source, args)
    model = _build_model(spark, args, StandInScorer)
    options = {
        "delay": args.delay,
        "database": args.database,
        **_build_scoring_options(args),
    }
    return start_sentiment_pipeline(
        spark, source, model, args.folder, args.seconds, **options
    )


def republish(spark: SparkSession, args: Namespace) -> list[StreamingQuery]:
    """Replay a table of scored posts onto a stream."""
    posts = read_file_stream(spark, args.table, SCORED_SCHEMA)
    return start_republisher(
        posts, _build_stream(args.sink, args), args.folder, args.interval
    )


def redrive(spark: SparkSession, args: Namespace) -> list[StreamingQuery]:
    """Repair and republish records quarantined by the scorer."""
    rejected = read_file_stream(spark, args.table, REJECTED_SCHEMA)
    return start_redrive(
        rejected, _build_stream(args.sink, args), args.folder, interval=args.interval
    )


def load(spark: SparkSession, args: Namespace) -> list[StreamingQuery]:
    """Load a table of landed files as JSON Lines, skipping duplicate files."""
    files = read_file_stream(
        spark, args.table, ARCHIVE_FILES_SCHEMA, options=batch_limit_options(spark)
    )
    return [start_loader(files, args.folder, args.interval)]


def signal(spark: SparkSession, args: Namespace) -> list[StreamingQuery]:
    """Write deduplicated or sliding averages, hashtag bursts or duplicate bursts from the scored stream."""
    build_signal, start_query = SIGNALS[args.kind]
    signal_df = build_signal(
        read_stream_earliest(spark, _build_stream(args.source, args)), delay=args.delay
    )
    return [start_query(signal_df, args.folder, interval=args.interval)]


def alert(spark: SparkSession, args: Namespace) -> list[StreamingQuery]:
    """Log when the scored stream's average turns clearly negative and when it recovers."""
    source = _build_stream(args.source, args)
    return [
        start_alerts(
            spark, source, args.folder, seconds=args.seconds, interval=args.interval
        )
    ]


def watch(spark: SparkSession, args: Namespace) -> list[StreamingQuery]:
    """Report raw posts that are not scored within five minutes."""
    raw = _build_stream(args.source, args)
    scored = _build_stream(args.scored, args)
    return [start_watchdog(spark, raw, scored, args.folder, interval=args.interval)]


def live(spark: SparkSession, args: Namespace) -> list[StreamingQuery]:
    """Maintain a table of provisional averages, updated as late records arrive."""
    return [
        start_live_windows(
            spark,
            _build_stream(args.source, args),
            args.folder,
            args.seconds,
            args.interval,
        )
    ]


def upsert(spark: SparkSession, args: Namespace) -> list[StreamingQuery]:
    """Maintain a table of each post's current score, seeded from a table of scored posts."""
    seed = spark.read.schema(SCORED_SCHEMA).parquet(args.table)
    return [
        start_current_scores(
            seed, _build_stream(args.source, args), args.folder, interval=args.interval
        )
    ]


# Maps each streaming job to its job-specific arguments.
JOBS = {
    generate: ("--table", "--sink", "--stand-in"),
    score: ("--source", "--sink", "--latest", "--no-fallback", "--stand-in"),
    score_table: ("--table", "--table-format", "--stand-in"),
    aggregate: ("--source", "--seconds", "--delay"),
    archive: ("--source",),
    flow: (
        "--source",
        "--seconds",
        "--delay",
        "--latest",
        "--no-fallback",
        "--database",
        "--stand-in",
    ),
    republish: ("--table", "--sink"),
    redrive: ("--table", "--sink"),
    load: ("--table",),
    signal: ("--source", "--kind", "--delay"),
    alert: ("--source", "--seconds"),
    watch: ("--source", "--scored"),
    live: ("--source", "--seconds"),
    upsert: ("--source", "--table"),
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("moodline").setLevel(logging.INFO)
    args.run(args)


def _run_job(args: Namespace) -> None:
    spark = build_session(f"moodline {args.command}")
    with logged_progress(spark):
        await_all(*args.start(spark, args))


def _run_query(args: Namespace) -> None:
    result = discover_queries()[args.name](
        build_session(f"moodline {args.name}"), args.data, **args.parameters
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _list_queries(args: Namespace) -> None:
    for name, function in discover_queries().items():
        print(f"{name:<35}{inspect.getdoc(function).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="moodline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for start_job, flags in JOBS.items():
        job_parser = subparsers.add_parser(
            start_job.__name__, help=start_job.__doc__, description=start_job.__doc__
        )
        job_parser.set_defaults(run=_run_job, start=start_job)
        for flag in (*flags, *_COMMON_JOB_ARGUMENTS):
            job_parser.add_argument(flag, **_ARGUMENTS[flag])

    query_parser = subparsers.add_parser(
        "query", help="Run one of the listed queries over a data set."
    )
    query_parser.set_defaults(run=_run_query)
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )
    query_parser.add_argument(
        "--parameters",
        type=json.loads,
        default={},
        help="more arguments, as a JSON object",
    )
    query_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, rows are shown",
    )
    subparsers.add_parser("list", help="List the queries.").set_defaults(
        run=_list_queries
    )
    return parser


def _build_scoring_options(args: Namespace) -> dict:
    return {
        "since": datetime.now(UTC) if args.latest else None,
        "fallback": None if args.no_fallback else FALLBACK_SCORE,
        "interval": args.interval,
    }


def _build_stream(location: str, args: Namespace) -> Stream:
    return Stream(
        location, args.format, dict(option.split("=", 1) for option in args.option)
    )


def _build_model(spark: SparkSession, args: Namespace, stub_cls: type[Model]) -> Model:
    model = stub_cls() if args.stand_in else get_configured_model(spark)
    if model is None:
        raise SystemExit(
            "Name a model with the spark.moodline.model.* settings, or pass --stand-in."
        )
    return model
