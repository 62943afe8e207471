"""Load, maintain and query a lake of ride-hailing trips.

The exit status is 0 on success, and 1 if any month or stage failed.
"""

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from ridelake import schemas, storage
from ridelake.errors import JOB_FAILURES, RidelakeError, describe_error
from ridelake.functions.trips import NAMED_PLATFORMS
from ridelake.models import fares, tips
from ridelake.period import Period
from ridelake.plans import (
    audit,
    curation,
    dashboard,
    exploration,
    landing,
    maintenance,
    marts,
    refresh,
)
from ridelake.plans.hourly_demand import update_hourly_demand
from ridelake.plans.takeover import repair_lakes
from ridelake.queries.catalog import discover_queries
from ridelake.scratch import materialize
from ridelake.session import build_session
from ridelake.sources.lake import Lake
from ridelake.sources.ledger import MonthRecord
from ridelake.sources.listing import list_source_files
from ridelake.sources.trips import scan_period, scan_trips
from ridelake.sources.zones import scan_lines, scan_zones
from ridelake.streaming.curation import stream_trips
from ridelake.streaming.load_status import read_load_status, stream_load_status
from ridelake.streaming.runner import FileStreamSource

Option = tuple[str, dict]
# A handler returns False if any of its work failed.
Handler = Callable[[SparkSession, Namespace], bool | None]

_COMMANDS: dict[str, tuple[Handler, Sequence[Option]]] = {}
_MODELS = {
    "fares": (fares.evaluate_fare_model, fares.price_trips),
    "tips": (tips.evaluate_tip_model, tips.score_trips),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ridelake").setLevel(logging.INFO)
    try:
        return 1 if args.handler(build_session(args.local_cores), args) is False else 0
    except JOB_FAILURES as error:
        print(f"ridelake: {describe_error(error)}", file=sys.stderr)
        return 1


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ridelake", description=__doc__)
    parser.add_argument(
        "--local-cores",
        type=_positive(int),
        help="run on this machine with so many cores",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for flag, settings in options:
            subparser.add_argument(flag, **settings)
    return parser


def _command(name: str, *options: Option) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _option(flag: str, text: str, **settings: object) -> Option:
    return flag, {"help": text, **settings}


def _positive(kind: type) -> Callable[[str], float]:
    def positive_number(text: str) -> float:
        if not kind(text) > 0:
            raise ValueError(text)
        return kind(text)

    return positive_number


def _report_month_results(months: Sequence[MonthRecord]) -> bool:
    """Print one line per month and return True if no month has an error."""
    for record in months:
        fields = {
            k: v
            for k, v in asdict(record).items()
            if v is not None and k not in schemas.PERIOD_COLUMNS
        }
        print(record.period, *(f"{name}={value}" for name, value in fields.items()))
    return not any(getattr(record, "error", None) for record in months)


def _write_or_show(df: DataFrame, output: str | None = None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(200, truncate=60)


_LAKE = _option("lake", "root folder of the lake")
_OUTPUT = _option(
    "--output",
    "write the result as Parquet to this new folder instead of showing its start",
)
_YEAR = _option("--year", "the year", type=int)
_MONTH = _option(
    "--month", "the month", type=int, choices=range(1, 13), metavar="1..12"
)
_PERIOD = _option("period", "the month, as YYYY-MM", type=Period.parse)
_INBOX = (
    _option("inbox", "folder in which files arrive"),
    _option(
        "--poll-every",
        "keep running and look for files this often, such as '5 minutes'",
    ),
    _option("--files-per-batch", "most files in one batch", type=_positive(int)),
)


@_command("import-zones", _LAKE, _option("csv", "zone list with a header"))
def _import_zones(spark: SparkSession, args: Namespace) -> None:
    """Import the zone list into the lake."""
    Lake(spark, args.lake).store_zones(scan_zones(spark, args.csv))


@_command(
    "refresh",
    _LAKE,
    _option("source", "folder with the publisher's monthly files"),
    _option("year", "the year to load"),
    _option("month", "the month to load"),
    _option(
        "--redo",
        "load the month from the start even if it was finished",
        action="store_true",
    ),
)
def _refresh(spark: SparkSession, args: Namespace) -> bool:
    """Ingest and curate one month, then update the marts."""
    period = refresh.parse_period(spark, args.year, args.month)
    result = refresh.refresh_month(
        Lake(spark, args.lake), args.source, *period, redo=args.redo
    )
    return _report_month_results(result.months) and result.succeeded


@_command(
    "refresh-requests",
    _LAKE,
    _option("source", "folder with the publisher's monthly files"),
    _option("requests", "Parquet table of operators' requests"),
    _option(
        "--source-files",
        "Parquet table of checks at the publisher; by default the folder is listed",
    ),
)
def _refresh_requests(spark: SparkSession, args: Namespace) -> bool:
    """Load every month that has a valid request and a confirmed source file."""
    source_files = (
        spark.read.schema(schemas.SOURCE_FILES).parquet(args.source_files)
        if args.source_files
        else None
    )
    requests = spark.read.schema(schemas.PERIOD_REQUESTS).parquet(args.requests)
    result = refresh.refresh_requests(
        Lake(spark, args.lake), args.source, requests, source_files
    )
    return _report_month_results(result.months) and result.succeeded


@_command(
    "backfill",
    _LAKE,
    _option(
        "months",
        "months as YYYY-MM; by default all in the raw layer",
        type=Period.parse,
        nargs="*",
    ),
)
def _backfill(spark: SparkSession, args: Namespace) -> bool:
    """Curate raw months that have not been fully processed."""
    return _report_month_results(
        curation.backfill(Lake(spark, args.lake), args.months or None)
    )


@_command(
    "backfill-legacy",
    _LAKE,
    _option("trips", "Parquet trips whose pickup times are text"),
)
def _backfill_legacy(spark: SparkSession, args: Namespace) -> bool:
    """Curate legacy files that store pickup times as strings."""
    legacy_trips = spark.read.schema(schemas.LEGACY_TRIPS).parquet(args.trips)
    return _report_month_results(
        curation.backfill_legacy(Lake(spark, args.lake), legacy_trips)
    )


@_command("build-marts", _LAKE, _YEAR, _MONTH)
def _build_marts(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the four marts from all curated trips, or from a single month."""
    marts.build_marts(Lake(spark, args.lake), args.year, args.month)


@_command("update-marts", _LAKE)
def _update_marts(spark: SparkSession, args: Namespace) -> None:
    """Merge the curated months that have changed into the marts."""
    print("merged:", *marts.update_marts(Lake(spark, args.lake)) or ["nothing"])


@_command(
    "publish",
    _LAKE,
    _YEAR,
    _MONTH,
    _option("--platforms", "platforms", nargs="*", default=NAMED_PLATFORMS),
)
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Write the dashboard tables. The options set the filters for the period tab."""
    tables = dashboard.publish_dashboard(
        Lake(spark, args.lake), args.year, args.month, args.platforms
    )
    _write_or_show(tables["tiles"])


@_command("summary", _LAKE)
def _summary(spark: SparkSession, args: Namespace) -> None:
    """Show the lake's raw, curated and log files by month."""
    _write_or_show(refresh.summarise_storage(Lake(spark, args.lake)))


@_command(
    "audit",
    _LAKE,
    _option(
        "--source", "folder with the publisher's files, to find pending months too"
    ),
)
def _audit(spark: SparkSession, args: Namespace) -> bool:
    """Find the months that are pending, lost, unlogged or incomplete."""
    published_sizes = (
        landing.get_published_sizes(list_source_files(spark, args.source))
        if args.source
        else ()
    )
    months = materialize(
        audit.audit_lake(Lake(spark, args.lake), published_sizes).months
    )
    _write_or_show(months.orderBy(*schemas.PERIOD_COLUMNS))
    return months.filter(months.finding != audit.OK).isEmpty()


@_command(
    "take-over",
    _option("trips", "Parquet table of the curated trips of an older loader's lakes"),
    _option("marts", "Parquet table of the rows of all their mart files"),
    _option("root", "folder for the repaired trips and marts"),
)
def _migrate_legacy_lakes(spark: SparkSession, args: Namespace) -> None:
    """Migrate a legacy loader's lakes, deduplicating trips and rebuilding the marts."""
    trips = spark.read.schema(schemas.STORED_CURATED).parquet(args.trips)
    _write_or_show(
        repair_lakes(
            trips,
            spark.read.schema(schemas.STORED_MARTS).parquet(args.marts),
            args.root,
        )
    )


@_command("explore", _LAKE, _PERIOD, _OUTPUT)
def _explore(spark: SparkSession, args: Namespace) -> None:
    """Build chart data from a deterministic sample of one raw month."""
    lake = Lake(spark, args.lake)
    _write_or_show(
        exploration.explore_month(
            spark, lake.raw, lake.read_zones(), args.period
        ).charts,
        args.output,
    )


@_command(
    "apply-reissues", _LAKE, _option("trips", "Parquet trips with a revision column")
)
def _apply_reissues(spark: SparkSession, args: Namespace) -> bool:
    """Overwrite each reissued month with its latest revision."""
    reissued_trips = spark.read.schema(schemas.REISSUED_TRIPS).parquet(args.trips)
    return _report_month_results(
        maintenance.apply_reissues(Lake(spark, args.lake), reissued_trips)
    )


@_command("update-zones", _LAKE, _option("csv", "newly delivered zone list"))
def _update_zones(spark: SparkSession, args: Namespace) -> None:
    """Upsert a new zone list and restate the trips and marts affected by renamed zones."""
    lake = Lake(spark, args.lake)
    _write_or_show(
        maintenance.upsert_zone_list(lake, scan_lines(spark, args.csv))
        .groupBy("change")
        .count()
    )
    _write_or_show(maintenance.restate_pickup_zones(lake))


@_command(
    "compact",
    _LAKE,
    _option("--target-mb", "size of a file", type=_positive(float), default=256),
)
def _compact(spark: SparkSession, args: Namespace) -> bool:
    """Compact small files in the curated layer."""
    return _report_month_results(
        maintenance.compact(Lake(spark, args.lake), args.target_mb)
    )


@_command("quarantine", _LAKE)
def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Quarantine the raw rows rejected during cleaning, with their rejection reasons."""
    lake = Lake(spark, args.lake)
    _write_or_show(
        maintenance.quarantine(scan_trips(spark, lake.raw), lake.quarantine)
        .groupBy("reason")
        .count()
    )


@_command(
    "stream-trips",
    _LAKE,
    *_INBOX,
    _option(
        "--hourly-demand",
        "keep the hourly demand table current too",
        action="store_true",
    ),
)
def _stream_trips(spark: SparkSession, args: Namespace) -> None:
    """Curate the trip files that have arrived since the last run, and update the marts."""
    source = FileStreamSource(args.inbox, args.poll_every, args.files_per_batch)
    update_fns = (
        [marts.update_marts, update_hourly_demand]
        if args.hourly_demand
        else [marts.update_marts]
    )
    stream_trips(Lake(spark, args.lake), source, update_fns).awaitTermination()


@_command("stream-status", _LAKE, *_INBOX)
def _stream_status(spark: SparkSession, args: Namespace) -> None:
    """Update each month's load status from the log files that have arrived since the last run."""
    lake = Lake(spark, args.lake)
    stream_load_status(
        lake, FileStreamSource(args.inbox, args.poll_every, args.files_per_batch)
    ).awaitTermination()
    _write_or_show(read_load_status(lake).orderBy(*schemas.PERIOD_COLUMNS))


@_command(
    "train",
    _LAKE,
    _option("model", "what to predict", choices=_MODELS),
    _option("name", "a new name"),
)
def _train(spark: SparkSession, args: Namespace) -> None:
    """Train and save a model, and evaluate it on the latest raw month."""
    lake, (evaluate, _) = Lake(spark, args.lake), _MODELS[args.model]
    path = f"{lake.models}/{args.model}/{args.name}"
    if storage.exists(spark, path):
        raise RidelakeError(f"there is already a model at {path}")
    print(evaluate(scan_trips(spark, lake.raw), lake.read_zones(), path).metrics)


@_command(
    "score",
    _LAKE,
    _option("model", "what to predict", choices=_MODELS),
    _option("name", "name of the stored model"),
    _PERIOD,
    _OUTPUT,
)
def _score(spark: SparkSession, args: Namespace) -> None:
    """Score a curated month with a saved model."""
    lake, (_, score) = Lake(spark, args.lake), _MODELS[args.model]
    trips = scan_period(spark, lake.curated, *args.period).select(*schemas.TRIP_COLUMNS)
    model = PipelineModel.load(f"{lake.models}/{args.model}/{args.name}")
    _write_or_show(score(model, trips, lake.read_zones()), args.output)


@_command(
    "query",
    _option("name", "one of: %(choices)s", choices=discover_queries(), metavar="name"),
    _option("data", "folder with the input tables as NAME.parquet"),
    _OUTPUT,
)
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data directory."""
    _write_or_show(discover_queries()[args.name].run(spark, args.data), args.output)
