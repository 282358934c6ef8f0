"""Command-line interface: ``python -m riskloom <command>``."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.algorithms import BASELINE_FOREST_DEPTH
from riskloom.models.fitting import score_messages
from riskloom.models.scorecard import Scorecard
from riskloom.operators.facts import Run
from riskloom.operators.quality import summarise_quality
from riskloom.plans.catalog import JOBS, get_job_description, run_job
from riskloom.plans.credit_run import credit_run
from riskloom.plans.ingest.csv_load import ingest_deliveries
from riskloom.plans.ingest.csv_repair import DeliveryTable
from riskloom.plans.ingest.table_build import TableBuild
from riskloom.session import build_session
from riskloom.sources.deliveries import read_deliveries
from riskloom.sources.sinks import write_table
from riskloom.sources.tables import load_table
from riskloom.streaming.csv_ingest import CsvIngest
from riskloom.streaming.feed import DailyQuality, FeatureUpsert, SegmentReport
from riskloom.streaming.scores import AucMonitor, DailyBusinessMetrics, Decisions

SOURCE_ENV_VAR = "RISKLOOM_SOURCE"
MAX_COLUMN_WIDTH = 40

STREAMING_JOBS = {
    "csv_ingest": CsvIngest,
    "feature_upsert": FeatureUpsert,
    "daily_quality": DailyQuality,
    "segment_report": SegmentReport,
    "decisions": Decisions,
    "business_metrics": DailyBusinessMetrics,
    "auc_monitor": AucMonitor,
}

Action = Callable[[SparkSession, argparse.Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for kind, jobs in (("job", JOBS), ("stream", STREAMING_JOBS)):
            for name, job in jobs.items():
                print(f"{kind:<7}{name:<28}{get_job_description(job)}")
        return
    if (
        options.command == "stream"
        and STREAMING_JOBS[options.name] is Decisions
        and not options.data
    ):
        parser.error("this stream needs --data, the folder that holds model_terms")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = build_session(options.master, event_log_dir=options.event_log)
    options.action(spark, options).show(truncate=MAX_COLUMN_WIDTH)


def _run_pipeline(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Do the whole run, from CSV files to models, reports and a summary."""
    timings = (
        load_table(spark, options.data, "scaling_timings") if options.data else None
    )
    return credit_run(
        spark,
        options.source,
        options.output,
        options.fallback,
        timings=timings,
        min_category_records=options.min_category_records,
        concurrent_fits=options.concurrent_fits,
        baseline_forest_depth=options.baseline_forest_depth,
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load CSV files into the fact table."""
    deliveries = read_deliveries(spark, options.source, options.fallback)
    return summarise_quality(ingest_deliveries(deliveries, options.output, Run()))


def _sync(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load CSV files, replacing only the deliveries that are read from another copy than before."""
    table = DeliveryTable(spark, options.output)
    table.load(read_deliveries(spark, options.source, options.fallback), Run())
    return table.inventory()


def _build(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the applications as fact and feature tables, or finish a build that was stopped."""
    build = TableBuild(spark, options.output)
    build.run(load_table(spark, options.data, "applications"))
    return build.audit()


def _score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Score the feed with a saved model."""
    scored = score_messages(
        options.model, load_table(spark, options.data, "application_feed")
    )
    return write_table(scored, f"{options.output}/scored_messages")


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one batch job."""
    return run_job(spark, options.name, options.data, options.output)


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Start or resume one streaming job."""
    if STREAMING_JOBS[options.name] is Decisions:
        scorecard = Scorecard(load_table(spark, options.data, "model_terms"))
        job = Decisions(spark, options.output, scorecard)
    elif STREAMING_JOBS[options.name] is CsvIngest:
        job = CsvIngest(spark, options.output, options.fallback)
    elif STREAMING_JOBS[options.name] is DailyQuality:
        job = DailyQuality(
            spark, options.output, options.redelivered_within, options.state_partitions
        )
    else:
        job = STREAMING_JOBS[options.name](spark, options.output)
    job.run(options.inbox, options.every)
    return job.result()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "riskloom", description="Credit-approval jobs for Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the batch and streaming jobs.")

    def add_command(name: str, action: Action) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name,
            help=get_job_description(action),
            description=get_job_description(action),
        )
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--output", required=True, help="folder for everything that is written"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit names it"
        )
        subparser.add_argument(
            "--event-log", help="existing folder for Spark's event log"
        )
        return subparser

    run = add_command("run", _run_pipeline)
    load = add_command("load", _load)
    sync = add_command("sync", _sync)
    build = add_command("build", _build)
    score = add_command("score", _score)
    job = add_command("job", _run_job)
    stream = add_command("stream", _stream)

    default_source = os.environ.get(SOURCE_ENV_VAR)
    for csv_command in (run, load, sync):
        csv_command.add_argument(
            "--source",
            default=default_source,
            required=not default_source,
            help=f"CSV file or folder (default: ${SOURCE_ENV_VAR})",
        )
        csv_command.add_argument(
            "--fallback", help="copies to read where the source fails"
        )
    for table_command in (build, score, job):
        table_command.add_argument(
            "--data", required=True, help="folder of the input tables"
        )

    run.add_argument(
        "--data", help="folder with scaling_timings; without it loads are timed now"
    )
    run.add_argument(
        "--min-category-records",
        type=int,
        default=1,
        help="training rows that a category needs to get a model input of its own (default: 1)",
    )
    run.add_argument(
        "--concurrent-fits", type=int, help="fits of the grid search that run at once"
    )
    run.add_argument(
        "--baseline-forest-depth",
        type=int,
        default=BASELINE_FOREST_DEPTH,
        help="levels of the baseline forest's trees, up to 30 (default: %(default)s)",
    )
    score.add_argument("--model", required=True, help="folder of a saved model")
    job.add_argument("name", choices=JOBS, metavar="name", help="see the list command")
    stream.add_argument("name", choices=STREAMING_JOBS)
    stream.add_argument("--inbox", required=True, help="folder that the files land in")
    stream.add_argument(
        "--every", help="interval such as '1 minute'; without it, catch up and end"
    )
    stream.add_argument(
        "--fallback", help="copies for the csv_ingest stream's unreadable files"
    )
    stream.add_argument(
        "--data", help="folder with model_terms, for the decisions stream"
    )
    stream.add_argument(
        "--redelivered-within",
        help="time such as '30 days' after which the daily_quality stream may forget a message id",
    )
    stream.add_argument(
        "--state-partitions",
        type=int,
        help="parts of the daily_quality stream's message ids",
    )
    return parser
