"""Publish landed API responses to their topics. Bodies pass through unchanged; failed calls go to the rejects table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from skyledger.feeds.states import decode_snapshots
from skyledger.feeds.weather import POLLED_STATIONS, decode_reports, is_from_stations
from skyledger.operators.reuse import cached
from skyledger.schemas import ENVELOPE_COLUMNS
from skyledger.sources.table import generate_load_name
from skyledger.sources.topic import Topic
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.consumer import start_consumer

STATE_PRODUCER = "state_producer"
WEATHER_PRODUCER = "weather_producer"

WEATHER_INTERVAL = timedelta(seconds=300)


def _publish(
    warehouse: Warehouse,
    job: str,
    decoded_df: DataFrame,
    predicate: Column,
    topic: Topic,
    load: str | None,
) -> None:
    load = load or generate_load_name()
    is_valid = col("reason").isNull()
    with cached(
        decoded_df.filter(predicate | ~is_valid).select(*ENVELOPE_COLUMNS, "reason")
    ) as responses:
        warehouse.quarantine(job, responses, load)
        topic.publish(responses.filter(is_valid), load)


def publish_states(
    warehouse: Warehouse, responses: DataFrame, topic: Topic, load: str | None = None
) -> None:
    """Publish every successful state response. HTTP 429 responses are quarantined as 'rate_limited'."""
    _publish(
        warehouse, STATE_PRODUCER, decode_snapshots(responses), lit(True), topic, load
    )


def publish_weather(
    warehouse: Warehouse,
    responses: DataFrame,
    topic: Topic,
    stations: Sequence[str] = POLLED_STATIONS,
    load: str | None = None,
) -> None:
    """Publish the successful weather responses for ``stations``."""
    _publish(
        warehouse,
        WEATHER_PRODUCER,
        decode_reports(responses),
        is_from_stations(stations),
        topic,
        load,
    )


def start_state_producer(
    warehouse: Warehouse,
    responses: DataFrame,
    topic: Topic,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Run ``publish_states`` on a stream of landed responses."""
    return start_consumer(
        warehouse,
        STATE_PRODUCER,
        responses,
        lambda df, load: publish_states(warehouse, df, topic, load),
        every,
    )


def start_weather_producer(
    warehouse: Warehouse,
    responses: DataFrame,
    topic: Topic,
    stations: Sequence[str] = POLLED_STATIONS,
    every: timedelta | None = WEATHER_INTERVAL,
) -> StreamingQuery:
    """Run ``publish_weather`` on the responses that landed since the last trigger, by default every five minutes."""

    def publish_batch(batch_df: DataFrame, load: str) -> None:
        publish_weather(warehouse, batch_df, topic, stations, load)

    return start_consumer(warehouse, WEATHER_PRODUCER, responses, publish_batch, every)
