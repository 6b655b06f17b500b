"""Command-line interface for the jobs. Each exits with status 0 on success, or logs the error and exits with 1."""

import argparse
import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from trailmart.catalog import get_named_queries
from trailmart.operators.gazetteer import Gazetteer
from trailmart.plans.incremental.friends import StoredRecommendations
from trailmart.plans.incremental.log import EventLog, apply_deliveries
from trailmart.plans.incremental.users import StoredCityHistory, StoredUserMart
from trailmart.plans.incremental.zones import StoredZoneMart
from trailmart.plans.ingest import quality
from trailmart.plans.marts import jobs
from trailmart.plans.marts.refresh import (
    RETRY_WAIT_SECONDS,
    RefreshPaths,
    refresh_marts,
)
from trailmart.plans.mobility.snapshots import backfill
from trailmart.session import get_session
from trailmart.sources import scratch
from trailmart.sources.cities import read_cities
from trailmart.sources.events import read_events
from trailmart.sources.publish import require_disjoint_paths, write_table
from trailmart.streaming import runner
from trailmart.streaming.aggregates import LiveCurrentCity, LiveZoneCounts
from trailmart.streaming.encounters import LiveEncounters
from trailmart.streaming.events import EnrichedEvents
from trailmart.streaming.registrations import LiveRegistrations
from trailmart.streaming.routes import LiveRoutes
from trailmart.streaming.sessions import LiveSessions

log = logging.getLogger(__name__)

DELIVERY_TABLES = {
    "user-mart": StoredUserMart,
    "zone-mart": StoredZoneMart,
    "city-history": StoredCityHistory,
    "recommendations": StoredRecommendations,
}
LIVE_TABLES = {
    "events": EnrichedEvents,
    "zone-counts": LiveZoneCounts,
    "current-city": LiveCurrentCity,
    "routes": LiveRoutes,
    "registrations": LiveRegistrations,
    "sessions": LiveSessions,
    "encounters": lambda spark, path, gazetteer: LiveEncounters(spark, path),
    "recommendations": StoredRecommendations,
}

OPTIONS = {
    "--events": {"required": True, "help": "Parquet event log"},
    "--cities": {
        "required": True,
        "help": "city dictionary: the ;-separated file or a Parquet table",
    },
    "--output": {"required": True, "help": "Parquet folder to replace"},
    "--sample": {
        "type": float,
        "default": 1.0,
        "help": "fraction of the events to use (default: all)",
    },
    "--seed": {
        "type": int,
        "help": "seed of the sample (default: another in each run)",
    },
    "--retry-wait": {
        "type": float,
        "default": RETRY_WAIT_SECONDS,
        "help": "seconds before a failed mart's second try",
    },
    "--run-time": {
        "type": dt.datetime.fromisoformat,
        "help": "ISO time, UTC unless it has an offset (default: now)",
    },
    "--user-mart": {"required": True, "help": "folder of the user mart"},
    "--zone-mart": {"required": True, "help": "folder of the zone mart"},
    "--friend-mart": {"required": True, "help": "folder of the friend mart"},
    "--records": {
        "help": "folder of run records; repeating a run with the same --run-time then resumes it"
    },
    "--quarantine": {
        "required": True,
        "help": "Parquet folder to replace with the rejected rows",
    },
    "--month": {
        "type": dt.date.fromisoformat,
        "help": "any day of the only month to replace (default: all)",
    },
    "--deliveries": {"required": True, "help": "Parquet table of daily deliveries"},
    "--store": {
        "required": True,
        "help": "folder in which the job keeps its tables between runs",
    },
    "--inbox": {"required": True, "help": "folder in which event files arrive"},
    "--every": {
        "help": "keep running, with this interval, e.g. '1 minute' (default: stop when caught up)"
    },
    "--files-per-batch": {
        "type": int,
        "help": "most files in one batch (default: all that are waiting)",
    },
    "--export": {"help": "Parquet folder to replace with the resulting table"},
    "--data": {"required": True, "help": "folder of input tables"},
}


def _rebuild_user_mart(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the user mart."""
    jobs.publish_user_mart(
        spark, args.events, args.cities, args.output, args.sample, args.seed
    )


def _rebuild_zone_mart(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the zone mart."""
    jobs.publish_zone_mart(
        spark, args.events, args.cities, args.output, args.sample, args.seed
    )


def _friend_mart(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the friend mart."""
    jobs.publish_friend_mart(
        spark,
        args.events,
        args.cities,
        args.output,
        args.sample,
        args.run_time,
        args.seed,
    )


def _refresh_marts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild all three marts and print control totals."""
    paths = RefreshPaths(
        args.events, args.cities, args.user_mart, args.zone_mart, args.friend_mart
    )
    options = {
        "record_path": args.records,
        "seed": args.seed,
        "retry_wait_seconds": args.retry_wait,
    }
    totals = refresh_marts(
        spark,
        paths,
        args.run_time or dt.datetime.now(dt.timezone.utc),
        args.sample,
        **options,
    )
    totals.groupBy("mart").sum("row_count", "total").show()


def _validate_events(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split the event log into accepted and quarantined rows."""
    require_disjoint_paths(spark, [args.events], [args.output, args.quarantine])
    quality.quarantine(
        read_events(spark, args.events), args.output, args.quarantine
    ).groupBy("reason").count().show()


def _validate_cities(spark: SparkSession, args: argparse.Namespace) -> None:
    """Quarantine city file lines that cannot be used for reverse geocoding."""
    require_disjoint_paths(spark, [args.cities], [args.quarantine])
    log.info(
        "%s has %d usable rows",
        args.cities,
        quality.load_validated_cities(spark, args.cities, args.quarantine).count(),
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write month-end snapshots of current and home cities."""
    require_disjoint_paths(spark, [args.events, args.cities], [args.output])
    backfill(
        *jobs.load_inputs(spark, args.events, args.cities, args.sample, args.seed),
        args.output,
        args.month,
    )


def _merge_deliveries(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge daily deliveries into the event log and one stored table."""
    require_disjoint_paths(
        spark, [args.events, args.cities, args.deliveries], [args.store, args.export]
    )
    table = DELIVERY_TABLES[args.table](
        spark, f"{args.store}/{args.table}", Gazetteer(read_cities(spark, args.cities))
    )
    event_log = EventLog(read_events(spark, args.events), f"{args.store}/log")
    apply_deliveries(event_log, read_events(spark, args.deliveries), table)
    if args.export:
        write_table(table.read(), args.export)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream incoming event files into one live table."""
    require_disjoint_paths(spark, [args.inbox, args.cities], [args.store, args.export])
    stream_dir = f"{args.store}/live-{args.table}"
    table = LIVE_TABLES[args.table](
        spark, f"{stream_dir}/table", Gazetteer(read_cities(spark, args.cities))
    )
    events = runner.read_event_stream(spark, args.inbox, args.files_per_batch)
    runner.start(
        events, table, f"{stream_dir}/checkpoint", args.every
    ).awaitTermination()
    if args.export:
        write_table(table.read(), args.export)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query, and export its result or show the first rows."""
    require_disjoint_paths(spark, [args.data], [args.export])
    result = get_named_queries()[args.name](spark, args.data)
    if args.export:
        write_table(result, args.export)
    else:
        result.show()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="trailmart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, job, *options: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
        return subparser

    inputs = ("--events", "--cities")
    sampling = ("--sample", "--seed")
    add_command("user-mart", _rebuild_user_mart, *inputs, "--output", *sampling)
    add_command("zone-mart", _rebuild_zone_mart, *inputs, "--output", *sampling)
    add_command(
        "friend-mart", _friend_mart, *inputs, "--output", *sampling, "--run-time"
    )
    marts = ("--user-mart", "--zone-mart", "--friend-mart")
    add_command(
        "refresh",
        _refresh_marts,
        *inputs,
        *marts,
        *sampling,
        "--run-time",
        "--records",
        "--retry-wait",
    )
    add_command(
        "validate-events", _validate_events, "--events", "--output", "--quarantine"
    )
    add_command("validate-cities", _validate_cities, "--cities", "--quarantine")
    add_command("backfill", _backfill, *inputs, "--output", *sampling, "--month")
    deliver = add_command(
        "deliver", _merge_deliveries, *inputs, "--deliveries", "--store", "--export"
    )
    deliver.add_argument("table", choices=DELIVERY_TABLES)
    stream = add_command(
        "stream",
        _run_stream,
        "--inbox",
        "--cities",
        "--store",
        "--every",
        "--files-per-batch",
        "--export",
    )
    stream.add_argument("table", choices=LIVE_TABLES)
    query = add_command("query", _run_query, "--data", "--export")
    query.add_argument(
        "name",
        choices=sorted(get_named_queries()),
        metavar="name",
        help="see the list command",
    )
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(get_named_queries().items()):
            print(f"{name}: {query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("trailmart").setLevel(logging.INFO)
    spark = get_session(f"trailmart {args.command}")
    try:
        with scratch.scope(spark):
            args.job(spark, args)
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    return 0
