"""Command-line interface for named queries, streaming jobs and table maintenance jobs."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.domain import EVENT_TOPIC, LATENESS, STANDARD_TARIFF, Tariff
from lotledger.jobs import topics as topic_jobs
from lotledger.jobs.event_archive import EventArchive
from lotledger.jobs.slot_map import StoredSlotMap
from lotledger.jobs.visit_table import VisitTable
from lotledger.operators import results, topics
from lotledger.operators.events import usable_events
from lotledger.plans import inputs
from lotledger.plans.catalog import discover_queries
from lotledger.session import build_session
from lotledger.sources import jsonl
from lotledger.sources.feeds import open_feed
from lotledger.sources.stored import VersionedTable
from lotledger.sources.tables import read_table
from lotledger.streaming import accounts, billing, boards, traffic
from lotledger.streaming.ingest import JsonlIngestStream
from lotledger.streaming.job import StreamingJob, run_queries
from lotledger.streaming.partitions import PartitionMetricsBillingStream
from lotledger.streaming.progress import DeliveryPolicy
from lotledger.streaming.system import EventsToBoardPipeline

Command = Callable[[SparkSession, Namespace], None]

_FEED_HELP = "a folder of messages, or kafka://servers/topic[?site_id=N&start=latest]"
_OPTIONS = {
    "name": {
        "choices": discover_queries(),
        "metavar": "NAME",
        "help": "see the command `list`",
    },
    "--data": {"required": True, "help": "the folder of the Parquet tables"},
    "--input": {"required": True, "help": _FEED_HELP},
    "--output": {
        "required": True,
        "help": "a folder, or for messages also a kafka:// address",
    },
    "--save": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "--lines": {"required": True, "help": "the folder of JSON-lines files"},
    "--checkpoint": {
        "required": True,
        "help": "the folder for the job's position and state",
    },
    "--interval": {
        "type": float,
        "help": "seconds between live batches; default: catch up, stop",
    },
    "--max-per-trigger": {
        "type": int,
        "help": "most files or Kafka offsets in one batch",
    },
    "--feed-has-ended": {
        "action": "store_true",
        "help": "wait for nothing after the last message",
    },
    "--partitions": {
        "type": int,
        "default": DeliveryPolicy.partitions,
        "help": "how many the topic has",
    },
    "--topic": {
        "default": EVENT_TOPIC,
        "help": "the topic's name in a folder of messages",
    },
    "--max-lag": {
        "type": int,
        "default": DeliveryPolicy.max_lag,
        "help": "seconds until a feed is idle",
    },
    "--lateness": {
        "type": int,
        "default": LATENESS,
        "help": "seconds to wait for a result",
    },
    "--wall-clock": {
        "action": "store_true",
        "help": "apply on arrival and tick in real time",
    },
    "--messages": {
        "type": int,
        "default": 10,
        "help": "how many messages to show for each site",
    },
    "--load-no": {
        "type": int,
        "required": True,
        "help": "higher loads win ties in time",
    },
    "--day": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the load's first local date",
    },
    "--block-seconds": {"type": int, "default": STANDARD_TARIFF.block_seconds},
    "--block-price": {"type": int, "default": STANDARD_TARIFF.block_price},
    "--tick-seconds": {"type": int, "default": STANDARD_TARIFF.tick_seconds},
}
_STREAM_OPTIONS = (
    "--input",
    "--output",
    "--checkpoint",
    "--interval",
    "--max-per-trigger",
    "--feed-has-ended",
    "--partitions",
    "--max-lag",
)
_TARIFF_OPTIONS = ("--block-seconds", "--block-price", "--tick-seconds")

_commands: dict[str, tuple[Command, Sequence[str]]] = {}


def command(name: str, *options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand with the given options and its docstring as help text."""

    def register(handler: Command) -> Command:
        _commands[name] = (handler, options)
        return handler

    return register


@command("query", "name", "--data", "--save")
def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a data directory."""
    result = discover_queries()[args.name](spark, args.data)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


@command("billing", *_STREAM_OPTIONS, *_TARIFF_OPTIONS, "--wall-clock")
def run_billing(spark: SparkSession, args: Namespace) -> None:
    """Convert the raw event feed into result messages, emitting a tick for each minute parked."""
    job_class = (
        billing.WallClockBillingStream if args.wall_clock else billing.BillingStream
    )
    _run_stream(
        job_class(spark, args.output, args.checkpoint, _tariff_from_args(args)),
        spark,
        args,
    )


@command("billing-by-partition", *_STREAM_OPTIONS, *_TARIFF_OPTIONS, "--save")
def run_billing_by_partition(spark: SparkSession, args: Namespace) -> None:
    """Run `billing` and report per-partition message metrics."""
    job = PartitionMetricsBillingStream(
        spark, args.output, args.checkpoint, _tariff_from_args(args)
    )
    _run_stream(job, spark, args)
    _write_report(job.accounts.read(), topics.PARTITION_KEYS, args.save)


@command("billing-on-arrival", *_STREAM_OPTIONS, *_TARIFF_OPTIONS)
def run_billing_on_arrival(spark: SparkSession, args: Namespace) -> None:
    """Bill the raw event feed into a table in arrival order, without waiting for late events."""
    job = billing.ArrivalOrderBillingStream(
        spark, args.output, args.checkpoint, _tariff_from_args(args)
    )
    _run_stream(job, spark, args)


@command("billing-resume", *_STREAM_OPTIONS, *_TARIFF_OPTIONS, "--data")
def run_billing_resume(spark: SparkSession, args: Namespace) -> None:
    """Bill the raw event feed into a table, resuming from the saved vehicle states."""
    saved_states = read_table(spark, args.data, "saved_states")
    job = billing.ResumedBillingStream(
        spark, args.output, args.checkpoint, saved_states, _tariff_from_args(args)
    )
    _run_stream(job, spark, args)


@command("live-board", *_STREAM_OPTIONS, *_TARIFF_OPTIONS, "--data", "--lateness")
def run_live_board(spark: SparkSession, args: Namespace) -> None:
    """Maintain the web board's tables. If an interval is set, also republish its documents."""
    sites = read_table(spark, args.data, "sites")
    board = boards.LiveBoardStream(
        spark,
        args.output,
        args.checkpoint,
        sites,
        _tariff_from_args(args),
        args.lateness,
    )
    if args.interval is None or args.feed_has_ended:
        _run_stream(board, spark, args)
        return
    documents_path = f"{args.output}/documents"
    checkpoint_path = f"{args.checkpoint}/refresh"
    run_queries(
        lambda: board.start(
            _read_source_stream(spark, args),
            args.interval,
            _stream_settings_from_args(args),
        ),
        boards.BoardRefresher(board, documents_path, checkpoint_path).start_refreshing,
    )


@command("reported-board", *_STREAM_OPTIONS, "--data")
def run_reported_board(spark: SparkSession, args: Namespace) -> None:
    """Maintain the desk boards' slot map, totals and detail table."""
    sites = read_table(spark, args.data, "sites")
    _run_stream(
        boards.ReportedBoardStream(spark, args.output, args.checkpoint, sites),
        spark,
        args,
    )


@command("receipts", *_STREAM_OPTIONS, *_TARIFF_OPTIONS, "--lateness")
def run_receipts(spark: SparkSession, args: Namespace) -> None:
    """Issue exit receipts from the result feed."""
    job = boards.ReceiptStream(
        spark, args.output, args.checkpoint, _tariff_from_args(args), args.lateness
    )
    _run_stream(job, spark, args)


@command("events-to-board", *_STREAM_OPTIONS, *_TARIFF_OPTIONS, "--data")
def run_events_to_board(spark: SparkSession, args: Namespace) -> None:
    """Run billing and the web board as one pipeline, connected by a persisted result feed."""
    sites = read_table(spark, args.data, "sites")
    _run_stream(
        EventsToBoardPipeline(
            spark, args.output, args.checkpoint, sites, _tariff_from_args(args)
        ),
        spark,
        args,
    )


@command("settled-revenue", *_STREAM_OPTIONS, *_TARIFF_OPTIONS)
def run_settled_revenue(spark: SparkSession, args: Namespace) -> None:
    """Maintain hourly settled revenue per site from the raw event feed."""
    job = accounts.SettledRevenueStream(
        spark, args.output, args.checkpoint, _tariff_from_args(args)
    )
    _run_stream(job, spark, args)


@command("write-offs", *_STREAM_OPTIONS, *_TARIFF_OPTIONS)
def run_write_offs(spark: SparkSession, args: Namespace) -> None:
    """Expire the state of vehicles inactive for a day, and record each write-off."""
    job = accounts.StateExpiryStream(
        spark, args.output, args.checkpoint, tariff=_tariff_from_args(args)
    )
    _run_stream(job, spark, args)


@command("overstays", *_STREAM_OPTIONS)
def run_overstays(spark: SparkSession, args: Namespace) -> None:
    """Emit an alert when a vehicle has been parked for four hours."""
    _run_stream(
        accounts.OverstayAlertStream(spark, args.output, args.checkpoint), spark, args
    )


@command("dedupe", *_STREAM_OPTIONS)
def run_dedupe(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the raw event feed and store the result."""
    _run_stream(traffic.DedupeStream(spark, args.output, args.checkpoint), spark, args)


@command("traffic", *_STREAM_OPTIONS)
def run_traffic(spark: SparkSession, args: Namespace) -> None:
    """Count events by site and status in ten-minute windows."""
    _run_stream(
        traffic.TrafficWindowStream(spark, args.output, args.checkpoint), spark, args
    )


@command("search-times", *_STREAM_OPTIONS)
def run_search_times(spark: SparkSession, args: Namespace) -> None:
    """Measure how long each entering vehicle takes to park."""
    _run_stream(
        traffic.EntryToParkStream(spark, args.output, args.checkpoint), spark, args
    )


@command("silences", *_STREAM_OPTIONS)
def run_silences(spark: SparkSession, args: Namespace) -> None:
    """Detect sites that send no messages for more than 30 minutes."""
    _run_stream(
        traffic.FeedSilenceStream(spark, args.output, args.checkpoint), spark, args
    )


@command("publish", "--data", "--output", "--topic", "--partitions")
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the camera archive as JSON messages keyed by plate."""
    feed = open_feed(args.output, topic=args.topic, partitions=args.partitions)
    topic_jobs.publish_events(read_table(spark, args.data, "camera_events"), feed)


@command("inspect", "--input", "--messages", "--save")
def inspect_feed(spark: SparkSession, args: Namespace) -> None:
    """Show a feed's partition offsets and the first messages of each site."""
    messages = open_feed(args.input).read(spark)
    first_messages = topics.get_first_messages(messages, args.messages)
    _write_report(
        topics.build_offsets_report(messages),
        topics.PARTITION_KEYS,
        args.save and f"{args.save}/offsets",
    )
    _write_report(
        first_messages,
        ["site_id", "message_rank"],
        args.save and f"{args.save}/messages",
    )


@command("quarantine", "--input", "--output", "--save")
def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Quarantine invalid raw messages and report message counts by site and verdict."""
    messages = open_feed(args.input).read(spark)
    quarantine_table = topic_jobs.quarantine_messages(messages, args.output)
    counts = topic_jobs.build_quality_report(messages, quarantine_table.read())
    _write_report(counts, ["site_id", "verdict"], args.save)


@command("rebuild-results", "--input", "--output", *_TARIFF_OPTIONS)
def rebuild_results(spark: SparkSession, args: Namespace) -> None:
    """Recompute billing from all retained raw messages and overwrite the stored results."""
    topic_jobs.rebuild_results(
        open_feed(args.input).read(spark), args.output, _tariff_from_args(args)
    )


@command("merge-archive", "--data", "--input", "--output")
def merge_archive(spark: SparkSession, args: Namespace) -> None:
    """Upsert the raw event feed into the deduplicated archive, seeded from the camera table."""
    archive = EventArchive(spark, args.output)
    if not archive.table.versions():
        archive.merge(inputs.events(spark, args.data), from_topic=False)
    archive.merge(usable_events(open_feed(args.input).read(spark)), from_topic=True)
    archive.table.hide_superseded()


@command("merge-slot-map", "--input", "--output", "--load-no")
def merge_slot_map(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of result messages into the stored slot map."""
    valid_results = results.get_valid_results(
        results.decode_results(open_feed(args.input).read(spark))
    )
    slot_map = StoredSlotMap(spark, args.output)
    report = slot_map.merge(results.get_slot_changes(valid_results), args.load_no)
    _write_report(report.groupBy("change_kind").count(), ["change_kind"])
    slot_map.table.hide_superseded()


@command("merge-visits", "--data", "--output", "--day", *_TARIFF_OPTIONS)
def merge_visits(spark: SparkSession, args: Namespace) -> None:
    """Merge camera events received since the start of the given day into the stored visit table."""
    visits = VisitTable(spark, args.output, _tariff_from_args(args))
    report = visits.load_day(inputs.events(spark, args.data), args.day)
    _write_report(report.groupBy("change_kind").count(), ["change_kind"])
    visits.table.hide_superseded()


@command("superseded", "--output")
def list_superseded(spark: SparkSession, args: Namespace) -> None:
    """List the directories superseded by merges and rebuilds, for use by a retention policy."""
    for path in VersionedTable(spark, args.output, schema="").set_aside():
        print(path)


@command("export-jsonl", "--data", "--lines")
def export_jsonl(spark: SparkSession, args: Namespace) -> None:
    """Write the camera archive as JSON-lines files."""
    jsonl.write_events(read_table(spark, args.data, "camera_events"), args.lines)


@command("ingest-jsonl", "--lines", "--output", "--checkpoint", "--interval")
def ingest_jsonl(spark: SparkSession, args: Namespace) -> None:
    """Append new JSON-lines files from a directory to a table."""
    lines = jsonl.read_events(spark, args.lines, streaming=True)
    JsonlIngestStream(spark, args.output, args.checkpoint).run(lines, args.interval)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="lotledger", description="Billing and boards for car parks."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.")
    for name, (handler, options) in _commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:30}{query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("lotledger").setLevel(logging.INFO)
    spark = build_session(dict(setting.split("=", 1) for setting in args.conf))
    handler, _ = _commands[args.command]
    handler(spark, args)


def _tariff_from_args(args: Namespace) -> Tariff:
    return Tariff(args.block_seconds, args.block_price, args.tick_seconds)


def _read_source_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return open_feed(args.input, args.max_per_trigger).read_stream(spark)


def _stream_settings_from_args(args: Namespace) -> DeliveryPolicy:
    return DeliveryPolicy(args.partitions, max_lag=args.max_lag)


def _run_stream(
    job: StreamingJob | EventsToBoardPipeline, spark: SparkSession, args: Namespace
) -> None:
    job.run(
        _read_source_stream(spark, args),
        None if args.feed_has_ended else args.interval,
        _stream_settings_from_args(args),
    )
    if args.feed_has_ended:
        job.finish(_read_source_stream(spark, args), _stream_settings_from_args(args))


def _write_report(
    report: DataFrame, order_by: Sequence[str], output_path: str | None = None
) -> None:
    """Write a report to a new Parquet directory, or print it as JSON lines, a partition at a time."""
    if output_path:
        report.write.parquet(output_path)
        return
    for (line,) in (
        report.orderBy(*order_by).select(F.to_json(F.struct("*"))).toLocalIterator()
    ):
        print(line)
