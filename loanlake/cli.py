"""Build and query a data lake of loan default labels and customer features."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loanlake.catalog import QUERIES
from loanlake.features.serving import update_serving_table
from loanlake.jobs import corrections, features, history, labels, steps
from loanlake.models import scoring
from loanlake.months import ALL_MONTHS, parse_day, parse_month, make_period
from loanlake.plans.label_versions import get_labels_as_of
from loanlake.plans.layers import Layers
from loanlake.policy import BAD_DPD, LABEL_MOB, LabelRule
from loanlake.sources.feeds import (
    FEATURE_FEEDS,
    FEEDS,
    LOANS,
    RESTATEMENT_SCHEMA,
    Feed,
    read_file_stream,
    read_csv,
)
from loanlake.sources.lake import DEFAULT_BUCKETS, Lake
from loanlake.sources.tables import MonthlyTable
from loanlake.streaming import features as feature_streams
from loanlake.streaming import loans as loan_streams
from loanlake.streaming.control import await_queries
from loanlake.uploads.backfill import backfill_features_from_uploads

Command = Callable[[Lake, Namespace], None]

_FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}


def _date_argument(parse: Callable[[str], date], text: str) -> date:
    try:
        return parse(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


_DAY = partial(_date_argument, parse_day)
_MONTH = partial(_date_argument, parse_month)

_OPTIONS = {
    "--lake": {"required": True, "help": "root folder of the lake"},
    "--snapshot-date": {
        "required": True,
        "type": _MONTH,
        "help": "first day of the month, such as 2023-07-01",
    },
    "--start": {
        "type": _DAY,
        "help": "a day in the first month (default: however early)",
    },
    "--end": {"type": _DAY, "help": "a day in the last month (default: however late)"},
    "--dpd": {
        "type": int,
        "default": BAD_DPD,
        "help": "days past due from which a loan is bad (default %(default)s)",
    },
    "--mob": {
        "type": int,
        "default": LABEL_MOB,
        "help": "month on book at which it is judged (default %(default)s)",
    },
    **{
        f"--{feed.name}": {
            "required": True,
            "help": f"CSV files of the {feed.name} feed",
        }
        for feed in FEEDS
    },
    "--single-line": {
        "nargs": "*",
        "choices": list(_FEEDS_BY_NAME),
        "metavar": "FEED",
        "help": "feeds (all, if none is named) whose cells hold no line break, so that their files can be split unseen",
    },
    "--buckets": {
        "type": int,
        "default": DEFAULT_BUCKETS,
        "help": "buckets per month of new tables (%(default)s)",
    },
    "--moment": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "a time such as 2024-03-01T12:00",
    },
    "--predictions": {
        "required": True,
        "help": "folder in which the table of predictions is kept",
    },
    "--label-store": {
        "help": "folder of the label store to read (default: the lake's own)"
    },
    "--restatements": {"required": True, "help": "Parquet files of loan restatements"},
    "--rules": {
        "required": True,
        "help": "Parquet files of rules, with the columns min_dpd and label_mob",
    },
    "--uploads": {
        "required": True,
        "help": "Parquet files with one row per uploaded file",
    },
    "--resume": {
        "action": "store_true",
        "help": "record finished months, and skip those recorded earlier",
    },
    "--inbox": {
        "required": True,
        "help": "folder in which the feed's CSV files arrive",
    },
    "--every": {
        "help": "keep running, with a batch every so often, such as '10 minutes' (default: catch up and end)"
    },
    "--output": {
        "help": "new folder for the result as Parquet (default: print its first rows)"
    },
    "--model-dir": {
        "help": "folder in which a trained model is saved, and from which reports on it read it"
    },
    "--model": {"required": True, "help": "folder that holds a saved scorecard"},
    "feed": {"choices": list(_FEEDS_BY_NAME)},
    "feature_feed": {"choices": [feed.name for feed in FEATURE_FEEDS]},
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "QUERY",
        "help": "one of the queries below",
    },
}
_RANGE = ("--start", "--end")
_RULE = ("--dpd", "--mob")
_ALL_FEEDS = tuple(f"--{feed.name}" for feed in FEEDS)

_COMMANDS: dict[Command, tuple[str, ...]] = {}


def _register_command(*options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name, with ``options`` and the common lake options."""

    def register(function: Command) -> Command:
        _COMMANDS[function] = ("--lake", "--buckets", *options)
        return function

    return register


@_register_command("--loans", "--single-line", "--snapshot-date")
def land_snapshot(lake: Lake, args: Namespace) -> None:
    """Ingest one monthly snapshot of the loan feed into bronze."""
    labels.ingest_snapshot(_feed(lake, args, LOANS), lake, args.snapshot_date)


@_register_command("--loans", "--single-line", *_RANGE, *_RULE, "--resume")
def backfill_labels(lake: Lake, args: Namespace) -> None:
    """Backfill bronze, silver and the label store from the loan feed."""
    job = labels.resume_label_backfill if args.resume else labels.backfill_labels
    job(_feed(lake, args, LOANS), lake, args.start, args.end, args.rule)


@_register_command("--snapshot-date")
def silver_month(lake: Lake, args: Namespace) -> None:
    """Build one month of silver loans from bronze, casting columns and deriving days past due."""
    steps.build_loans(lake, [args.snapshot_date])


@_register_command("--snapshot-date", *_RULE)
def label_month(lake: Lake, args: Namespace) -> None:
    """Build labels for one month of silver loans."""
    labels.build_label_month(lake, args.snapshot_date, args.rule)


@_register_command("--rules", *_RANGE)
def labels_by_rule(lake: Lake, args: Namespace) -> None:
    """Label the silver loans under each definition of default in a rules table."""
    rules = lake.spark.read.parquet(args.rules)
    labels.backfill_labels_by_rule(
        lake.loans.read(args.months), rules, lake, args.months
    )


@_register_command(*_ALL_FEEDS, "--single-line", "--label-store", *_RANGE)
def backfill_features(lake: Lake, args: Namespace) -> None:
    """Ingest and clean the four feeds, then join the features to the labels."""
    sources = {feed: _feed(lake, args, feed) for feed in FEEDS}
    features.backfill_features(
        sources, _get_label_store(lake, args), lake, args.start, args.end
    )


@_register_command("--uploads", "--label-store", *_RANGE)
def backfill_uploads(lake: Lake, args: Namespace) -> None:
    """Backfill the feature store from uploaded files with varying schemas."""
    uploads = lake.spark.read.parquet(args.uploads)
    backfill_features_from_uploads(
        uploads, _get_label_store(lake, args), lake, args.start, args.end
    )


@_register_command("--label-store", "--snapshot-date")
def feature_month(lake: Lake, args: Namespace) -> None:
    """Build one month of the feature store from the silver tables."""
    features.build_feature_month(_get_label_store(lake, args), lake, args.snapshot_date)


@_register_command("--label-store", *_RANGE)
def catch_up_features(lake: Lake, args: Namespace) -> None:
    """Build the feature store months that were skipped and now have labels."""
    features.catch_up_features(_get_label_store(lake, args), lake, args.start, args.end)


@_register_command(*_RANGE)
def update_serving(lake: Lake, args: Namespace) -> None:
    """Upsert each customer's latest features from the selected silver months into the serving table."""
    update_serving_table(
        Layers(lake.spark, lake.root, args.months).silver_features(), lake
    )


@_register_command(*_ALL_FEEDS, "--single-line", *_RANGE)
def quarantine_rejects(lake: Lake, args: Namespace) -> None:
    """Quarantine source rows that cannot be assigned to a monthly partition."""
    steps.quarantine_rejects(
        {feed: _feed(lake, args, feed) for feed in FEEDS}, lake, args.months
    )


@_register_command("--restatements", *_RANGE, *_RULE)
def apply_restatements(lake: Lake, args: Namespace) -> None:
    """Merge restatements into the silver loans and their labels."""
    corrections.apply_restatements(
        lake.spark.read.parquet(args.restatements), lake, args.months, args.rule
    )


@_register_command(
    "--loans", "--single-line", "--restatements", "--snapshot-date", *_RULE
)
def rerun_month(lake: Lake, args: Namespace) -> None:
    """Rebuild one month of silver loans and labels from the feed and its restatements."""
    restatements = lake.spark.read.parquet(args.restatements)
    corrections.rerun_loan_month(
        _feed(lake, args, LOANS), restatements, lake, args.snapshot_date, args.rule
    )


@_register_command("--loans", "--single-line", *_RANGE, *_RULE)
def record_labels(lake: Lake, args: Namespace) -> None:
    """Record labels from the uncorrected loan feed in the label history."""
    history.record_feed_labels(_feed(lake, args, LOANS), lake, args.months, args.rule)


@_register_command("--restatements", *_RANGE, *_RULE)
def record_restatements(lake: Lake, args: Namespace) -> None:
    """Record label changes caused by restatements in the label history."""
    history.record_restatements(
        lake.spark.read.parquet(args.restatements), lake, args.months, args.rule
    )


@_register_command("--moment", *_RANGE, "--output")
def labels_as_of(lake: Lake, args: Namespace) -> None:
    """Output the labels known as of a given timestamp."""
    _write_or_show(
        get_labels_as_of(lake.label_history.read(args.months), args.moment), args
    )


@_register_command("--model", "--predictions", *_RANGE)
def score_loans(lake: Lake, args: Namespace) -> None:
    """Score unlabelled loans with a saved scorecard."""
    scoring.score_unlabelled(
        args.model, Layers(lake.spark, lake.root, args.months), args.predictions
    )


@_register_command("feed", "--inbox", "--single-line", *_RANGE, "--every")
def stream_bronze(lake: Lake, args: Namespace) -> None:
    """Stream a feed's incoming files into bronze, quarantining rejected rows."""
    feed = _FEEDS_BY_NAME[args.feed]
    await_queries(
        loan_streams.stream_bronze(
            _read_feed_stream(lake, args, feed), lake, args.months, args.every, feed
        )
    )


@_register_command("feature_feed", "--inbox", "--single-line", *_RANGE, "--every")
def stream_silver(lake: Lake, args: Namespace) -> None:
    """Clean a feature feed's incoming files and stream them into silver."""
    feed = _FEEDS_BY_NAME[args.feature_feed]
    await_queries(
        feature_streams.stream_silver(
            _read_feed_stream(lake, args, feed), lake, args.months, args.every, feed
        )
    )


@_register_command("--inbox", "--single-line", *_RANGE, *_RULE, "--every")
def stream_labels(lake: Lake, args: Namespace) -> None:
    """Derive silver loans and labels from a stream of loan files."""
    await_queries(
        loan_streams.stream_labels(
            _read_feed_stream(lake, args), lake, args.months, args.every, args.rule
        )
    )


@_register_command("--inbox", "--single-line", *_RANGE, "--every")
def stream_bad_rates(lake: Lake, args: Namespace) -> None:
    """Update the bad-rate curve from a stream of loan files."""
    await_queries(
        loan_streams.stream_bad_rates(
            _read_feed_stream(lake, args), lake, args.months, args.every
        )
    )


@_register_command("--inbox", "--single-line", *_RANGE, "--dpd", "--every")
def stream_watchlist(lake: Lake, args: Namespace) -> None:
    """Update the bad-loan watchlist from a stream of loan files."""
    await_queries(
        loan_streams.stream_watchlist(
            _read_feed_stream(lake, args), lake, args.months, args.every, args.dpd
        )
    )


@_register_command("--restatements", *_RANGE, *_RULE, "--every")
def stream_restatements(lake: Lake, args: Namespace) -> None:
    """Merge a stream of restatements into the silver loans and their labels."""
    await_queries(
        loan_streams.stream_restatements(
            _read_restatement_stream(lake, args),
            lake,
            args.months,
            args.every,
            args.rule,
        )
    )


@_register_command(
    "--inbox", "--single-line", "--restatements", *_RANGE, *_RULE, "--every"
)
def stream_corrected_labels(lake: Lake, args: Namespace) -> None:
    """Update silver loans and labels from both the loan and restatement streams."""
    sources = _read_feed_stream(lake, args), _read_restatement_stream(lake, args)
    await_queries(
        loan_streams.stream_corrected_labels(
            *sources, lake, args.months, args.every, args.rule
        )
    )


@_register_command(*_ALL_FEEDS, "--single-line", *_RANGE, *_RULE, "--every")
def stream_features(lake: Lake, args: Namespace) -> None:
    """Update the feature store from the file streams of all four feeds."""
    sources = {feed: _read_feed_stream(lake, args, feed) for feed in FEEDS}
    await_queries(
        feature_streams.stream_feature_store(
            sources, lake, args.months, args.every, args.rule
        )
    )


@_register_command("query", *_RANGE, "--output", "--model-dir")
def report(lake: Lake, args: Namespace) -> None:
    """Run a named query on the lake, or on a directory of Parquet source extracts passed as --lake."""
    query = QUERIES[args.query]
    provided_args = {
        name: value
        for name, value in vars(args).items()
        if value not in (None, ALL_MONTHS)
    }
    kwargs = {
        name: value
        for name, value in provided_args.items()
        if name in inspect.signature(query).parameters
    }
    _write_or_show(query(lake.spark, lake.root, **kwargs), args)


def parse_args(argv: Sequence[str] | None = None) -> Namespace:
    """Parse command-line arguments, exiting on invalid input before Spark starts."""
    parser = argparse.ArgumentParser(prog="loanlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        if "query" in options:
            subparser.formatter_class = argparse.RawDescriptionHelpFormatter
            subparser.epilog = "queries:" + "".join(
                f"\n  {key}\n      {QUERIES[key].__doc__}" for key in QUERIES
            )

    args = parser.parse_args(argv)
    if "mob" in args:
        args.rule = LabelRule(args.dpd, args.mob)
    if "start" in args:
        args.months = make_period(args.start, args.end)
        if not args.months:
            parser.error(f"no month lies between {args.start} and {args.end}")
    return args


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a parsed command without stopping the Spark session."""
    args.command(Lake(spark, args.lake, args.buckets), args)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    with SparkSession.builder.appName(
        f"loanlake {args.command.__name__}"
    ).getOrCreate() as spark:
        run(spark, args)


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _is_single_line(args: Namespace, feed: Feed) -> bool:
    return args.single_line is not None and feed.name in (
        args.single_line or _FEEDS_BY_NAME
    )


def _feed(lake: Lake, args: Namespace, feed: Feed) -> DataFrame:
    return read_csv(
        lake.spark,
        getattr(args, feed.name),
        multiline=False if _is_single_line(args, feed) else None,
    )


def _read_feed_stream(lake: Lake, args: Namespace, feed: Feed = LOANS) -> DataFrame:
    input_dir = args.inbox if "inbox" in args else getattr(args, feed.name)
    return read_file_stream(
        lake.spark, input_dir, feed.schema, multiline=not _is_single_line(args, feed)
    )


def _read_restatement_stream(lake: Lake, args: Namespace) -> DataFrame:
    return read_file_stream(
        lake.spark, args.restatements, RESTATEMENT_SCHEMA, "parquet"
    )


def _get_label_store(lake: Lake, args: Namespace) -> MonthlyTable:
    return (
        MonthlyTable(lake.spark, args.label_store) if args.label_store else lake.labels
    )
