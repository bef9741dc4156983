"""Pipeline entry point that orchestrates two producers, four loaders and the downstream batch builds."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import timedelta
from itertools import chain

from pyspark.sql.streaming import StreamingQuery

from skyledger.feeds.routing import Feeds
from skyledger.feeds.weather import POLLED_STATIONS
from skyledger.functions.codes import HUB_AIRPORT
from skyledger.operators.together import run_concurrently
from skyledger.plans.dimensions import build_dimensions
from skyledger.plans.positions import ARCHIVE_JOB, POSITIONS_JOB
from skyledger.plans.schedules import StarLoadReport, build_schedule_facts
from skyledger.plans.weather import WEATHER_JOB, CleaningReport, clean_weather
from skyledger.sources.topic import STATE_TOPIC, WEATHER_TOPIC, StartPosition, Topic
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming import loaders, producers
from skyledger.streaming.consumer import await_queries


@dataclass
class FeedService:
    """Ingests three streams of raw API responses into ``warehouse``.

    Each job has its own checkpoint, so the service can be stopped and restarted at any time. The topics
    default to directories in the warehouse.
    """

    warehouse: Warehouse
    feeds: Feeds
    arrival_airport: str | None = HUB_AIRPORT
    stations: Sequence[str] = POLLED_STATIONS
    positions_start: StartPosition = "earliest"
    state_topic: Topic | None = None
    weather_topic: Topic | None = None

    def __post_init__(self) -> None:
        self.state_topic = self.state_topic or self.warehouse.topic(STATE_TOPIC)
        self.weather_topic = self.weather_topic or self.warehouse.topic(WEATHER_TOPIC)

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        for stage in (self._start_intake(None, None), self._start_subscribers(None)):
            with _running(stage) as queries:
                await_queries(*queries)

    @contextmanager
    def running(
        self, every: timedelta, weather_every: timedelta = producers.WEATHER_INTERVAL
    ) -> Iterator[list[StreamingQuery]]:
        """Run all six jobs at fixed trigger intervals until the context exits."""
        with _running(
            chain(
                self._start_subscribers(every), self._start_intake(every, weather_every)
            )
        ) as queries:
            yield queries

    def build(self) -> tuple[StarLoadReport, CleaningReport]:
        """Build dimensions and schedule facts from all staged data, and refresh the cleaned weather data."""

        def build_star_schema() -> StarLoadReport:
            return StarLoadReport(
                build_dimensions(self.warehouse), build_schedule_facts(self.warehouse)
            )

        star_report, weather_report = run_concurrently(
            self.warehouse.spark,
            build_star_schema,
            lambda: clean_weather(self.warehouse),
        )
        return star_report, weather_report

    def _start_intake(
        self, every: timedelta | None, weather_every: timedelta | None
    ) -> Iterator[StreamingQuery]:
        warehouse, feeds = self.warehouse, self.feeds
        yield loaders.start_flight_staging(
            warehouse, feeds.flights, self.arrival_airport, every
        )
        yield producers.start_state_producer(
            warehouse, feeds.states, self.state_topic, every
        )
        yield producers.start_weather_producer(
            warehouse, feeds.weather, self.weather_topic, self.stations, weather_every
        )

    def _start_subscribers(self, every: timedelta | None) -> Iterator[StreamingQuery]:
        warehouse = self.warehouse
        progress = self.warehouse.progress
        positions = self.state_topic.subscribe(
            progress(POSITIONS_JOB), self.positions_start
        )
        yield loaders.start_position_facts(warehouse, positions, every)
        yield loaders.start_snapshot_archive(
            warehouse, self.state_topic.subscribe(progress(ARCHIVE_JOB)), every
        )
        yield loaders.start_weather_observations(
            warehouse, self.weather_topic.subscribe(progress(WEATHER_JOB)), every
        )


@contextmanager
def _running(starting: Iterator[StreamingQuery]) -> Iterator[list[StreamingQuery]]:
    """Start queries sequentially and stop them all on exit, even if a later one fails to start."""
    with ExitStack() as stack:
        queries = []
        for query in starting:
            stack.callback(query.stop)
            queries.append(query)
        yield queries
