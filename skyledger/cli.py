"""Command-line interface with one subcommand per job. Each subcommand prints the report returned by its job."""

from __future__ import annotations

import logging
import os
import signal
import sys
import threading
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from skyledger.feeds.routing import Feeds
from skyledger.feeds.weather import POLLED_STATIONS
from skyledger.functions.codes import HUB_AIRPORT
from skyledger.functions.dates import HOLIDAYS
from skyledger.functions.units import CO2_KG_PER_KM, DEFAULT_DISTANCE_KM
from skyledger.models import delays
from skyledger.plans import (
    completion,
    dates,
    dimensions,
    export,
    history,
    layout,
    maintenance,
    positions,
    provision,
    schedules,
    staging,
    weather,
)
from skyledger.quality import constraints, guard
from skyledger.queries.catalog import discover_queries
from skyledger.schemas import (
    DIM_AIRPORTS,
    DIM_WEATHER,
    FACT_FLIGHTS,
    FEED_TABLES,
    FLIGHT_RESPONSES,
    LIVE_FLIGHTS,
    PRIMARY_TABLES,
    STG_FLIGHTS,
    WAREHOUSE_TABLES,
)
from skyledger.session import build_session
from skyledger.sources.databases import Database, DocumentFiles, MongoDatabase
from skyledger.sources.dataset import read_table, stream_table
from skyledger.sources.files import SharedPath
from skyledger.sources.topic import STATE_TOPIC, WEATHER_TOPIC, KafkaTopic
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.producers import WEATHER_INTERVAL
from skyledger.streaming.service import FeedService

Job = Callable[[Warehouse, Namespace], object]
Option = tuple[str, dict[str, Any]]

_JOBS: list[tuple[Job, Sequence[Option]]] = []


class JobFailedError(RuntimeError):
    """Raised when a job's input is missing or invalid."""


def _register_job(*options: Option) -> Callable[[Job], Job]:
    """Register a function as a subcommand of the same name, using its docstring as the help text."""

    def decorator(job: Job) -> Job:
        _JOBS.append((job, options))
        return job

    return decorator


def _option(name: str, help_text: str, **kwargs: Any) -> Option:
    return name, {"help": help_text, **kwargs}


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _airport(text: str) -> str | None:
    return None if text == "any" else text


_RESPONSES_OPTION = _option("responses", "Parquet files of landed responses")
_LOAD_OPTION = _option(
    "--load", "name of this load; a retry under the same name counts once"
)
_AIRPORT_OPTION = _option(
    "--airport", "arrival airport to keep, or 'any'", default=HUB_AIRPORT, type=_airport
)


def _read_responses(warehouse: Warehouse, args: Namespace) -> DataFrame:
    return warehouse.spark.read.schema(FLIGHT_RESPONSES.ddl()).parquet(args.responses)


def _wait_for_stop_signal(spark: SparkSession) -> None:
    """Block until SIGINT (Ctrl-C) or SIGTERM is received. Raise if a streaming query fails first."""
    stop_event = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    while not stop_event.is_set():
        spark.streams.awaitAnyTermination(timeout=1)


def _database(url: str) -> Database:
    credentials = {
        name: os.environ.get(f"SKYLEDGER_DB_{name.upper()}")
        for name in ("user", "password")
    }
    return Database(url, {name: value for name, value in credentials.items() if value})


@_register_job(
    _option(
        "--take-over",
        "tables to start from: a folder with one <table>.parquet each, or a JDBC URL",
    )
)
def create(warehouse: Warehouse, args: Namespace) -> object:
    """Create any missing tables and seed the date dimension."""
    spark = warehouse.spark
    source = args.take_over or ""
    initial_tables = {}
    if source.startswith("jdbc:"):
        relational_specs = (spec for spec in PRIMARY_TABLES if spec is not LIVE_FLIGHTS)
        initial_tables = {
            spec.name: _database(source).read(spark, spec.name, spec.key)
            for spec in relational_specs
        }
    elif source:
        initial_tables = {
            spec.name: read_table(spark, source, spec) for spec in PRIMARY_TABLES
        }
    return provision.create_warehouse(
        spark, warehouse.folder.uri, initial_tables
    ).folder.uri


@_register_job(_RESPONSES_OPTION, _AIRPORT_OPTION, _LOAD_OPTION)
def stage_flights(warehouse: Warehouse, args: Namespace) -> object:
    """Append schedule responses to staging."""
    return staging.stage_flights(
        warehouse, _read_responses(warehouse, args), args.airport, args.load
    )


@_register_job(_RESPONSES_OPTION, _AIRPORT_OPTION, _LOAD_OPTION)
def load_flights(warehouse: Warehouse, args: Namespace) -> object:
    """Load schedule responses into staging, the dimensions and the fact table."""
    return schedules.load_flights(
        warehouse, _read_responses(warehouse, args), args.airport, args.load
    )


@_register_job(_RESPONSES_OPTION, _LOAD_OPTION)
def load_states(warehouse: Warehouse, args: Namespace) -> object:
    """Append state responses to the snapshot archive and to the position facts."""
    messages_df = _read_responses(warehouse, args)
    return {
        "archive": positions.archive_snapshots(warehouse, messages_df, args.load),
        "positions": positions.load_positions(warehouse, messages_df, args.load),
    }


@_register_job(_RESPONSES_OPTION, _LOAD_OPTION)
def load_weather(warehouse: Warehouse, args: Namespace) -> object:
    """Insert new reports from weather responses, skipping those already loaded."""
    return weather.load_weather(warehouse, _read_responses(warehouse, args), args.load)


@_register_job(
    _option("csv", "CSV files with a header line"),
    _option(
        "--header",
        "a staging column's name in the files",
        action="append",
        default=[],
        metavar="COLUMN=NAME",
    ),
    _LOAD_OPTION,
)
def import_history(warehouse: Warehouse, args: Namespace) -> object:
    """Load historical flights from CSV files into staging."""
    header_mapping = dict(pair.split("=", 1) for pair in args.header)
    history_df = history.read_flight_csv(warehouse.spark, args.csv, header_mapping)
    return history.import_flight_history(warehouse, history_df, args.load)


@_register_job()
def build_dimensions(warehouse: Warehouse, _: Namespace) -> object:
    """Insert the airports, airlines and aircraft referenced in staging into their dimensions."""
    return dimensions.build_dimensions(warehouse)


@_register_job(
    _option(
        "--distance-km",
        "distance assumed for every flight",
        type=float,
        default=DEFAULT_DISTANCE_KM,
    ),
    _option(
        "--co2-kg-per-km", "emission per passenger", type=float, default=CO2_KG_PER_KM
    ),
    _LOAD_OPTION,
)
def build_facts(warehouse: Warehouse, args: Namespace) -> object:
    """Append a schedule fact for every staging row."""
    return schedules.build_schedule_facts(
        warehouse, None, args.load, args.distance_km, args.co2_kg_per_km
    )


@_register_job(_LOAD_OPTION)
def build_complete_facts(warehouse: Warehouse, args: Namespace) -> object:
    """Like build-facts, but also populate the aircraft, date and weather keys and the actual distance."""
    return completion.build_complete_facts(warehouse, load=args.load)


@_register_job()
def update_star(warehouse: Warehouse, _: Namespace) -> object:
    """Incrementally load dimensions and facts from the staging loads added since the last run."""
    return schedules.load_new_staging(warehouse)


@_register_job()
def clean_weather(warehouse: Warehouse, _: Namespace) -> object:
    """Rebuild the cleaned weather table in metric units."""
    report = weather.clean_weather(warehouse)
    if report.overflowing:
        raise JobFailedError(report)
    return report


@_register_job()
def complete_weather(warehouse: Warehouse, _: Namespace) -> object:
    """Populate the weather dimension's airport key, cloud cover and humidity."""
    return completion.complete_weather_dimension(warehouse)


@_register_job(
    _option(
        "--start", "first day", type=date.fromisoformat, default=dates.CALENDAR_START
    ),
    _option("--end", "last day", type=date.fromisoformat, default=dates.CALENDAR_END),
    _option(
        "--holidays",
        "also fill seasons and this region's holidays",
        choices=list(HOLIDAYS),
    ),
)
def seed_calendar(warehouse: Warehouse, args: Namespace) -> object:
    """Insert missing dates into the date dimension."""
    inserted = dates.seed_calendar(warehouse, args.start, args.end)
    if args.holidays:
        dates.fill_seasons_and_holidays(warehouse, HOLIDAYS[args.holidays])
    return inserted


@_register_job(
    _option("landing", "folder in which the three feeds land as <feed>.parquet"),
    _option(
        "--every", "keep running, with this many seconds between loads", type=_seconds
    ),
    _option(
        "--weather-every",
        "seconds between weather pick-ups",
        type=_seconds,
        default=WEATHER_INTERVAL,
    ),
    _option(
        "--stations", "weather stations to keep", nargs="+", default=POLLED_STATIONS
    ),
    _option(
        "--positions-from",
        "where positions first start",
        choices=["earliest", "latest"],
        default="earliest",
    ),
    _option(
        "--kafka",
        "bootstrap servers; without them the topics are folders in the warehouse",
    ),
    _option(
        "--build",
        "afterwards build dimensions, facts and cleaned weather",
        action="store_true",
    ),
    _AIRPORT_OPTION,
)
def run(warehouse: Warehouse, args: Namespace) -> object:
    """Stream all three feeds into the warehouse until caught up or, with --every, until interrupted."""
    spark = warehouse.spark
    if not SharedPath(spark, args.landing).exists():
        raise JobFailedError(f"there is no folder {args.landing}")
    feeds = Feeds(*(stream_table(spark, args.landing, spec) for spec in FEED_TABLES))
    topics = [
        KafkaTopic(spark, args.kafka, spec.name)
        for spec in (STATE_TOPIC, WEATHER_TOPIC)
        if args.kafka
    ]
    service = FeedService(
        warehouse, feeds, args.airport, args.stations, args.positions_from, *topics
    )
    if args.every:
        with service.running(args.every, args.weather_every):
            _wait_for_stop_signal(spark)
    else:
        service.catch_up()
    return service.build() if args.build else "stopped"


@_register_job()
def maintain(warehouse: Warehouse, _: Namespace) -> object:
    """Compact the archive, facts and weather, backfill missing positions, and update aircraft last-seen times."""
    return {
        "documents_left": maintenance.compact_snapshot_archive(warehouse),
        "positions_backfilled": positions.backfill_positions(warehouse),
        "facts_left": maintenance.compact_schedule_facts(warehouse),
        "reports": maintenance.compact_weather(warehouse),
        "aircraft": maintenance.update_last_seen(warehouse),
    }


@_register_job()
def superseded(warehouse: Warehouse, _: Namespace) -> object:
    """List the main tables' data directories superseded by rewrites. No command deletes stored data."""
    return "\n".join(
        folder
        for spec in WAREHOUSE_TABLES
        for folder in warehouse.table(spec).superseded_folders()
    )


@_register_job(
    _option(
        "table", "table to append to", choices=[spec.name for spec in WAREHOUSE_TABLES]
    ),
    _option("rows", "Parquet files with some or all of its columns"),
    _LOAD_OPTION,
)
def append(warehouse: Warehouse, args: Namespace) -> object:
    """Append user-supplied rows to a table, rejecting the batch on any duplicate key or foreign key violation."""
    spec = next(spec for spec in WAREHOUSE_TABLES if spec.name == args.table)
    report = guard.validate_and_append(
        warehouse, spec, warehouse.spark.read.parquet(args.rows), args.load
    )
    if report.repeated_rows or report.orphan_rows:
        raise JobFailedError(
            f"{report}; the rows are in {guard.violations_table(warehouse, spec).data_folders()[-1]}"
        )
    return report


@_register_job(_option("location", "new folder for the copies"))
def arrange(warehouse: Warehouse, args: Namespace) -> object:
    """Write copies of the fact and weather tables optimized for lookups by date, airline, aircraft or airport."""
    layout.LookupLayout(warehouse.spark, args.location).write(
        warehouse.read(FACT_FLIGHTS), warehouse.read(DIM_WEATHER)
    )
    return args.location


@_register_job()
def check(warehouse: Warehouse, _: Namespace) -> object:
    """Fail if there are duplicate primary keys or orphaned foreign keys."""
    violation_counts = {
        "repeated_keys": constraints.find_primary_key_violations(warehouse).count(),
        "orphaned_rows": constraints.orphaned_rows(warehouse).count(),
    }
    if any(violation_counts.values()):
        raise JobFailedError(violation_counts)
    return violation_counts


@_register_job(
    _option(
        "cutoff",
        "train on flights before this time and predict the rest",
        type=datetime.fromisoformat,
    )
)
def predict(warehouse: Warehouse, args: Namespace) -> object:
    """Train the departure delay and late arrival models, and store their predictions."""
    tables = [warehouse.read(spec) for spec in (STG_FLIGHTS, DIM_AIRPORTS, DIM_WEATHER)]
    models = delays.DEPARTURE_DELAY, delays.LATE_ARRIVAL
    return {
        model.name: delays.train_and_predict(
            warehouse, model, *tables, args.cutoff
        ).quality
        for model in models
    }


@_register_job(
    _option(
        "jdbc_url",
        "the database; SKYLEDGER_DB_USER and SKYLEDGER_DB_PASSWORD give the login",
    ),
    _option(
        "documents", "a folder for JSON lines or, with --mongo-database, a MongoDB URI"
    ),
    _option("--mongo-database", "name of the MongoDB database"),
    _option(
        "--append",
        "fill empty tables that exist instead of failing",
        action="store_true",
    ),
)
def deliver(warehouse: Warehouse, args: Namespace) -> object:
    """Export the star schema to a relational database and the archive to a document store."""
    if args.mongo_database:
        document_store = MongoDatabase(args.documents, args.mongo_database)
    else:
        document_store = DocumentFiles(args.documents)
    export_results = export.export_warehouse(
        warehouse, _database(args.jdbc_url), document_store, args.append
    )
    if any(result.delivered_rows != result.warehouse_rows for result in export_results):
        raise JobFailedError(export_results)
    return export_results


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="skyledger", description="Load, maintain and query an aviation warehouse."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for job, options in _JOBS:
        job_parser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument("warehouse", help="location of the warehouse")
        job_parser.set_defaults(job=job)
        for name, kwargs in options:
            job_parser.add_argument(name, **kwargs)

    subparsers.add_parser("queries", help="List the ready-to-run queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a query on a folder of Parquet tables, which is only read."
    )
    query_parser.add_argument(
        "name",
        choices=list(discover_queries()),
        metavar="name",
        help="a name that 'queries' lists",
    )
    query_parser.add_argument(
        "data_dir", help="folder with one <table>.parquet per table"
    )
    query_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    return parser


def _run_job(args: Namespace) -> object:
    warehouse = Warehouse(build_session(), args.warehouse)
    if args.job is not create and not warehouse.folder.exists():
        raise JobFailedError(
            f"there is no warehouse at {args.warehouse}; 'create' makes one"
        )
    return args.job(warehouse, args)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)

    if args.command == "queries":
        for name, query in discover_queries().items():
            print(f"{name:32} {query.__doc__.splitlines()[0]}")
    elif args.command == "query":
        result_df = discover_queries()[args.name](build_session(), args.data_dir)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show()
    else:
        try:
            print(_run_job(args))
        except JobFailedError as error:
            print(f"{args.command} failed: {error}", file=sys.stderr)
            return 1
    return 0
