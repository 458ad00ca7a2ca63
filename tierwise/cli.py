"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import datetime as dt
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from tierwise.columns import DATE, EVENT_TIME, USER
from tierwise.jobs.compaction import compact
from tierwise.jobs.event_store import EventStore
from tierwise.jobs.panel import write_panel
from tierwise.jobs.records import ActivityRecords
from tierwise.jobs.reports import (
    export_sessions,
    report_stored_sessions,
    run_reports_job,
)
from tierwise.jobs.retention import RetainedLog
from tierwise.jobs.session_table import write_session_table
from tierwise.jobs.uploads import load_uploads
from tierwise.jobs.user_state import UserState
from tierwise.learning.churn import score_churn
from tierwise.learning.forecast import forecast_tiers
from tierwise.learning.propensity import score_propensity
from tierwise.learning.rhythms import cluster_activity_profiles
from tierwise.learning.states import learn_states
from tierwise.learning.timeout import learn_timeout
from tierwise.plans import named_queries
from tierwise.rules import TierRule
from tierwise.runtime import build_session
from tierwise.sources.csv_events import parse_folder, validate_files
from tierwise.sources.csv_output import write_csv
from tierwise.sources.events import RejectedInputError
from tierwise.sources.folders import is_subpath
from tierwise.sources.synthetic import DEFAULT_END, DEFAULT_START, generate_events
from tierwise.sources.tables import PartitionedTable, save_table
from tierwise.streaming.control import StreamJob
from tierwise.streaming.csv_ingest import CsvIngestStream
from tierwise.streaming.daily_report import DailyReportStream
from tierwise.streaming.erasure import ErasableStreams
from tierwise.streaming.feed import EventFeed
from tierwise.streaming.presence import ActiveUserStream, InactivityStream
from tierwise.streaming.sessions import PromotionStream, SessionStream

Arguments = argparse.Namespace

# Path options, split into read-only inputs and outputs that may be overwritten.
_INPUT_ARGS = ("input", "log", "sessions", "batch", "uploads", "requests", "data")
_OUTPUT_ARGS = ("output", "quarantine", "root", "store", "save")

_RULE_HELP = {
    "span_hours": "an event this long after a session's start opens the next session",
    "engaged_hours": "session hours needed for the engaged tier",
    "power_sessions": "sessions needed for the power tier",
    "ultra_sessions": "sessions needed for the ultra power tier",
    "lookback_days": "how long a session counts towards the power tiers, if not for life",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` and run the subcommand, reusing the active Spark session if there is one."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tierwise").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    _validate_inputs_outside_outputs(spark, args)
    try:
        args.run(spark, args)
    except RejectedInputError as exc:
        raise SystemExit(f"input rejected: {exc}") from None


def _reports(spark: SparkSession, args: Arguments) -> None:
    """Build sessions and the daily and weekly tier reports from a directory of CSV events."""
    run_reports_job(
        spark,
        args.input,
        args.output,
        _build_tier_rule(args),
        args.strict,
        args.single_file,
    )


def _generate(spark: SparkSession, args: Arguments) -> None:
    """Generate synthetic CSV events from a random seed."""
    events = generate_events(
        spark, args.rows, args.users, args.start, args.end, args.seed
    )
    write_csv(events, args.output, args.single_file)


def _validate(spark: SparkSession, args: Arguments) -> None:
    """Count the lines of each CSV event file by validation result."""
    _save_or_show(
        validate_files(parse_folder(spark, args.input)).orderBy("accepted"), args
    )


def _load(spark: SparkSession, args: Arguments) -> None:
    """Load CSV event files into a Parquet table and quarantine invalid lines."""
    load_uploads(spark, args.input, args.output, args.quarantine, args.strict)


def _merge_events(spark: SparkSession, args: Arguments) -> None:
    """Merge a Parquet log or a CSV directory into a deduplicated, date-partitioned event store."""
    store = EventStore(spark, args.store)
    if args.log:
        store.merge_log(spark.read.parquet(args.log), args.quarantine)
    else:
        store.merge_files(parse_folder(spark, args.input), args.quarantine)


def _sessions(spark: SparkSession, args: Arguments) -> None:
    """Build a Parquet table of labelled sessions from a Parquet event log."""
    event_log = spark.read.parquet(args.log)
    write_session_table(
        event_log,
        args.output,
        _build_tier_rule(args),
        args.strict,
        args.user_column,
        args.time_column,
    )


def _export(spark: SparkSession, args: Arguments) -> None:
    """Export a Parquet session table as CSV."""
    export_sessions(spark.read.parquet(args.sessions), args.output, args.single_file)


def _report_sessions(spark: SparkSession, args: Arguments) -> None:
    """Write the daily and weekly tier reports from a Parquet session table."""
    report_stored_sessions(spark.read.parquet(args.sessions), args.output, args.strict)


def _store(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the event log, `sessions` table and both reports under a root directory from a Parquet log."""
    ActivityRecords(spark, args.root, _build_tier_rule(args)).rebuild(
        spark.read.parquet(args.log)
    )


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Recompute sessions for a date range from the event log under a root directory."""
    _save_or_show(
        ActivityRecords(spark, args.root, _build_tier_rule(args)).backfill(
            args.first, args.last
        ),
        args,
    )


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge new and late-arriving events into the stored log, sessions and reports, once per batch path."""
    _save_or_show(
        ActivityRecords(spark, args.root, _build_tier_rule(args)).merge(
            args.batch, spark.read.parquet(args.batch)
        ),
        args,
    )


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the small files of a date-partitioned Parquet table."""
    table = PartitionedTable(
        spark, args.store, spark.read.parquet(args.store).schema, DATE
    )
    _save_or_show(compact(table, args.rows_per_file), args)


def _retain(spark: SparkSession, args: Arguments) -> None:
    """Load a batch, expire events before the retention cutoff, and report per-user totals."""
    retained_log = RetainedLog(spark, args.root, _build_tier_rule(args))
    if args.batch:
        retained_log.load(args.batch, spark.read.parquet(args.batch))
    if args.cutoff:
        retained_log.expire(args.cutoff)
    _save_or_show(retained_log.totals(), args)


def _upsert_users(spark: SparkSession, args: Arguments) -> None:
    """Upsert a batch of events into the table of current user totals, once per batch path."""
    UserState(spark, args.root, _build_tier_rule(args)).load(
        args.batch, spark.read.parquet(args.batch)
    )


def _erase(spark: SparkSession, args: Arguments) -> None:
    """Apply erasure requests to the log, sessions and reports under a root directory."""
    _save_or_show(
        ActivityRecords(spark, args.root, _build_tier_rule(args)).erase(
            spark.read.parquet(args.requests)
        ),
        args,
    )


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on a watched directory."""
    feed = EventFeed(
        spark, args.input, args.tolerance_hours, files_per_batch=args.files_per_batch
    )
    job = {
        "csv": lambda: CsvIngestStream(
            spark, args.input, args.root, args.files_per_batch
        ),
        "sessions": lambda: SessionStream(feed, args.root, _build_tier_rule(args)),
        "promotions": lambda: PromotionStream(feed, args.root, _build_tier_rule(args)),
        "daily-report": lambda: DailyReportStream(
            feed, args.root, _build_tier_rule(args)
        ),
        "active-users": lambda: ActiveUserStream(feed, args.root),
        "inactivity": lambda: InactivityStream(feed, args.root),
    }[args.job]()
    _run_stream(job, args)


def _stream_erasable(spark: SparkSession, args: Arguments) -> None:
    """Maintain all six streaming outputs under one root directory, applying erasure requests as they arrive."""
    feed = EventFeed(
        spark, args.input, args.tolerance_hours, files_per_batch=args.files_per_batch
    )
    _run_stream(
        ErasableStreams(
            feed, args.uploads, args.requests, args.root, _build_tier_rule(args)
        ),
        args,
    )


def _run_stream(job: StreamJob, args: Arguments) -> None:
    if args.every:
        job.run(args.every)
    elif args.finish:
        job.finish()
    else:
        job.catch_up()


def _panel(spark: SparkSession, args: Arguments) -> None:
    """Write the full event history of a deterministic sample of users."""
    write_panel(spark.read.parquet(args.log), args.output, args.share, args.seed)


def _learn(spark: SparkSession, args: Arguments) -> None:
    """Fit a descriptive model to a Parquet log and write its results to `result` in the output directory."""
    event_log = spark.read.parquet(args.log)
    model_path = f"{args.output}/model"
    result = {
        "rhythms": lambda: cluster_activity_profiles(event_log, model_path),
        "states": lambda: learn_states(event_log, model_path),
        "timeout": lambda: learn_timeout(event_log),
    }[args.model]()
    save_table(result, f"{args.output}/result")


def _predict(spark: SparkSession, args: Arguments) -> None:
    """Generate predictions from a Parquet log as of a date and write them to `result` in the output directory."""
    event_log = spark.read.parquet(args.log)
    result = {
        "churn": lambda: score_churn(event_log, args.as_of, args.output),
        "propensity": lambda: score_propensity(event_log, args.as_of, args.output),
        "tiers": lambda: forecast_tiers(
            event_log, args.as_of, f"{args.output}/quality"
        ),
    }[args.target]()
    save_table(result, f"{args.output}/result")


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a directory of Parquet tables."""
    _save_or_show(named_queries()[args.name](spark, args.data), args)


def _validate_inputs_outside_outputs(spark: SparkSession, args: Arguments) -> None:
    """Exit if an input path is inside an output directory, since Spark would delete it before reading it."""
    options = vars(args)
    for input_arg, output_arg in product(_INPUT_ARGS, _OUTPUT_ARGS):
        if (
            options.get(input_arg)
            and options.get(output_arg)
            and is_subpath(spark, options[input_arg], options[output_arg])
        ):
            raise SystemExit(f"--{input_arg} must not lie within --{output_arg}")


def _build_tier_rule(args: Arguments) -> TierRule:
    return TierRule(
        **{field.name: getattr(args, field.name) for field in fields(TierRule)}
    )


def _save_or_show(result: DataFrame, args: Arguments) -> None:
    if args.save:
        save_table(result, args.save)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    rule_opts, strict_opts, single_file_opts, save_opts, stream_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    for field in fields(TierRule):
        option = "--" + field.name.replace("_", "-")
        help_text = f"{_RULE_HELP[field.name]} (default: %(default)s)"
        rule_opts.add_argument(
            option, type=int, default=field.default, metavar="N", help=help_text
        )
    strict_opts.add_argument(
        "--strict",
        action="store_true",
        help="fail on bad input instead of setting it aside",
    )
    single_file_opts.add_argument(
        "--single-file", action="store_true", help="write one file; for small data only"
    )
    save_opts.add_argument(
        "--save",
        metavar="PATH",
        help="write the result as Parquet instead of showing its first rows",
    )
    stream_opts.add_argument(
        "--tolerance-hours", type=int, default=EventFeed.tolerance_hours, metavar="N"
    )
    stream_opts.add_argument(
        "--files-per-batch",
        type=int,
        metavar="N",
        help="work off a backlog in batches of this size",
    )
    mode_group = stream_opts.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running with a batch per interval, such as '1 minute'",
    )
    mode_group.add_argument(
        "--finish",
        action="store_true",
        help="the feed has ended: release open results too",
    )

    parser = argparse.ArgumentParser(
        "tierwise", description="Sessions and engagement tiers from user events."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, path_args: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args.split():
            subparser.add_argument(f"--{path_arg}", required=True, metavar="PATH")
        return subparser

    add_command(
        "reports", _reports, "input output", rule_opts, strict_opts, single_file_opts
    )
    generate = add_command("generate", _generate, "output", single_file_opts)
    generate.add_argument("--rows", type=int, default=999)
    generate.add_argument("--users", type=int, default=5)
    generate.add_argument(
        "--start", type=dt.datetime.fromisoformat, default=DEFAULT_START
    )
    generate.add_argument("--end", type=dt.datetime.fromisoformat, default=DEFAULT_END)
    generate.add_argument("--seed", type=int, default=0)
    add_command("validate", _validate, "input", save_opts)
    add_command("load", _load, "input output quarantine", strict_opts)
    source_group = add_command(
        "merge-events", _merge_events, "store quarantine"
    ).add_mutually_exclusive_group(required=True)
    source_group.add_argument("--log", metavar="PATH")
    source_group.add_argument("--input", metavar="PATH")
    sessions = add_command("sessions", _sessions, "log output", rule_opts, strict_opts)
    sessions.add_argument("--user-column", default=USER)
    sessions.add_argument("--time-column", default=EVENT_TIME)
    add_command("export", _export, "sessions output", single_file_opts)
    add_command("report-sessions", _report_sessions, "sessions output", strict_opts)
    add_command("store", _store, "log root", rule_opts)
    backfill = add_command("backfill", _backfill, "root", rule_opts, save_opts)
    for bound in ("--first", "--last"):
        backfill.add_argument(
            bound, type=dt.date.fromisoformat, required=True, metavar="DATE"
        )
    add_command("merge", _merge, "batch root", rule_opts, save_opts)
    add_command("compact", _compact, "store", save_opts).add_argument(
        "--rows-per-file", type=int, default=1_000_000
    )
    retain = add_command("retain", _retain, "root", rule_opts, save_opts)
    retain.add_argument("--batch", metavar="PATH")
    retain.add_argument(
        "--cutoff",
        type=dt.date.fromisoformat,
        metavar="DATE",
        help="the first date to keep",
    )
    add_command("upsert-users", _upsert_users, "batch root", rule_opts)
    add_command("erase", _erase, "requests root", rule_opts, save_opts)
    stream = add_command("stream", _stream, "input root", rule_opts, stream_opts)
    stream.add_argument(
        "job",
        choices=[
            "csv",
            "sessions",
            "promotions",
            "daily-report",
            "active-users",
            "inactivity",
        ],
    )
    add_command(
        "stream-erasable",
        _stream_erasable,
        "input uploads requests root",
        rule_opts,
        stream_opts,
    )
    panel = add_command("panel", _panel, "log output")
    panel.add_argument("--share", type=float, default=0.1)
    panel.add_argument("--seed", type=int, default=0)
    add_command("learn", _learn, "log output").add_argument(
        "model", choices=["rhythms", "states", "timeout"]
    )
    predict = add_command("predict", _predict, "log output")
    predict.add_argument("target", choices=["churn", "propensity", "tiers"])
    predict.add_argument(
        "--as-of", type=dt.date.fromisoformat, required=True, metavar="DATE"
    )
    add_command("query", _query, "data", save_opts).add_argument(
        "name", choices=named_queries(), metavar="NAME"
    )
    return parser
