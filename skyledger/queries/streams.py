"""Streaming ingestion queries. Each replays a full feed through a topic, with a stop and restart partway through."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, lit, posexplode
from pyspark.sql.streaming import StreamingQuery

from skyledger.feeds.envelope import HTTP_OK, length_or_zero
from skyledger.feeds.routing import Feeds
from skyledger.feeds.states import MEASURE_COLUMNS, decode_snapshots
from skyledger.feeds.weather import REPORT_FIELD_PATHS, decode_reports
from skyledger.functions.times import SECOND, timestamp_ntz_literal
from skyledger.plans.positions import ARCHIVE_JOB, POSITIONS_JOB, with_aircraft_and_date
from skyledger.plans.staging import PAGE_OUTCOMES
from skyledger.plans.weather import WEATHER_JOB, clean_weather
from skyledger.quality.audits import row_counts
from skyledger.queries.common import (
    METRIC_WEATHER_SQL,
    SENT_REPORTS_SQL,
    SENT_STATES_SQL,
    json_bodies_sql,
    replay_table,
    create_scratch_warehouse,
    staged_flights_sql,
)
from skyledger.schemas import (
    DIM_AIRCRAFT,
    DIM_DATE,
    DIM_WEATHER,
    FACT_FLIGHTS,
    FEED_TABLES,
    FLIGHT_RESPONSES,
    LIVE_FLIGHTS,
    PRIMARY_TABLES,
    STATE_MESSAGES,
    STG_FLIGHTS,
    STG_WEATHER,
    WAREHOUSE_TABLES,
    WEATHER_MESSAGES,
    TableSpec,
)
from skyledger.sources.dataset import read_table
from skyledger.sources.topic import STATE_TOPIC, WEATHER_TOPIC
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming import loaders, producers
from skyledger.streaming.consumer import await_queries, start_consumer
from skyledger.streaming.replay import ReplaySource, arrivals, instalments
from skyledger.streaming.service import FeedService

_CONSUMED_STATES = TableSpec(
    "consumed_states",
    {
        "msg_id": "bigint",
        "received_at": "timestamp_ntz",
        "state_count": "int",
        "payload": "string",
    },
)


def _count_facts_per_message(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.read(FACT_FLIGHTS)
        .groupBy("msg_id", "snapshot_time")
        .agg(count("*").alias("position_facts"))
    )


def stream_flight_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the schedule feed into staging for all airports; return the load outcome of each page of flights."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    replay_table(
        warehouse, data_dir, FLIGHT_RESPONSES, "msg_id", loaders.start_flight_staging
    )
    staged_counts = (
        warehouse.read(STG_FLIGHTS).groupBy("msg_id").agg(count("*").alias("staged"))
    )
    return (
        warehouse.read(PAGE_OUTCOMES)
        .select(*PAGE_OUTCOMES.columns)
        .join(staged_counts, "msg_id", "left")
        .fillna(0)
    )


STREAM_FLIGHT_STAGING_SQL = f"""WITH {staged_flights_sql("true")}
SELECT msg_id, if(count(s.flight_index) > 0, 'staged', 'rejected') AS outcome, count(*)::INT AS received,
    count(s.flight_index) AS staged
FROM sent_flights LEFT JOIN staged s USING (msg_id, flight_index) GROUP BY msg_id"""


def stream_snapshot_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the state feed as nested documents; return the new documents exploded to one row per state."""
    warehouse = create_scratch_warehouse(spark, data_dir, LIVE_FLIGHTS)
    replay_table(
        warehouse, data_dir, STATE_MESSAGES, "msg_id", loaders.start_snapshot_archive
    )
    documents = warehouse.table(LIVE_FLIGHTS).read_loaded()
    states = documents.select("*", posexplode("states").alias("state_index", "state"))
    return states.select(
        "msg_id", "state_index", "snapshot_time", "flights_count", "state.*"
    )


STREAM_SNAPSHOT_ARCHIVE_SQL = f"""WITH {SENT_STATES_SQL}
SELECT msg_id, state_index, snapshot_time, flights_count, icao24, callsign, longitude, latitude,
    altitude AS baro_altitude, velocity, on_ground
FROM archived_states"""


def stream_position_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the state feed as position facts; return the new facts joined to the aircraft and date dimensions."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, DIM_AIRCRAFT, DIM_DATE, FACT_FLIGHTS
    )
    replay_table(
        warehouse, data_dir, STATE_MESSAGES, "msg_id", loaders.start_position_facts
    )
    facts = warehouse.table(FACT_FLIGHTS).read_loaded()
    return with_aircraft_and_date(
        facts, warehouse.read(DIM_AIRCRAFT), warehouse.read(DIM_DATE)
    ).select(
        "msg_id",
        "state_index",
        "flight_key",
        "icao24",
        "full_date",
        "snapshot_time",
        *MEASURE_COLUMNS,
    )


STREAM_POSITION_FACTS_SQL = f"""WITH {SENT_STATES_SQL}
SELECT msg_id, state_index, icao24, snapshot_time::DATE AS full_date, snapshot_time, longitude, latitude, altitude,
    on_ground, velocity
FROM loaded_states"""


def stream_weather_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the weather feed, deduplicating against the full history; return the inserted reports."""
    warehouse = create_scratch_warehouse(spark, data_dir, DIM_WEATHER)
    replay_table(
        warehouse,
        data_dir,
        WEATHER_MESSAGES,
        "msg_id",
        loaders.start_weather_observations,
    )
    return (
        warehouse.table(DIM_WEATHER)
        .read_loaded()
        .select("msg_id", "weather_key", *REPORT_FIELD_PATHS)
    )


STREAM_WEATHER_OBSERVATIONS_SQL = f"""WITH {SENT_REPORTS_SQL}
SELECT msg_id, airport_icao, observation_time, temperature, pressure, wind_speed, wind_direction, visibility, metar
FROM first_reports ANTI JOIN dim_weather USING (airport_icao, observation_time)"""


def stream_weather_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the successful weather responses as a stream; return the rejected messages with their reasons."""

    def start_validation(warehouse: Warehouse, messages: DataFrame) -> StreamingQuery:
        return loaders.start_weather_screening(
            warehouse, messages.filter(col("status_code") == HTTP_OK)
        )

    warehouse = create_scratch_warehouse(spark, data_dir)
    replay_table(warehouse, data_dir, WEATHER_MESSAGES, "msg_id", start_validation)
    return (
        warehouse.rejects(loaders.WEATHER_VALIDATION_JOB)
        .read()
        .select("msg_id", "received_at", "reason", "value")
    )


STREAM_WEATHER_REJECTS_SQL = f"""WITH {SENT_REPORTS_SQL},
faults AS (SELECT msg_id, list(column_name) AS faulty FROM report_faults GROUP BY ALL)
SELECT msg_id, received_at,
    CASE WHEN faulty ISNULL THEN 'malformed' WHEN 'airport_icao' IN faulty THEN 'station'
        WHEN 'observation_time' IN faulty THEN 'time' ELSE 'measure' END AS reason,
    value
FROM weather_messages LEFT JOIN faults USING (msg_id)
WHERE status_code = 200 AND msg_id NOT IN (SELECT msg_id FROM accepted_reports)"""


def publish_state_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the successful state responses, then consume the topic; return the decoded messages."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    topic = warehouse.topic(STATE_TOPIC)
    sink_table = warehouse.table(_CONSUMED_STATES)
    producers.publish_states(
        warehouse, read_table(spark, data_dir, STATE_MESSAGES), topic
    )
    messages = decode_snapshots(topic.stream()).withColumns(
        {"state_count": length_or_zero(col("states")), "payload": col("value")}
    )
    await_queries(
        start_consumer(warehouse, _CONSUMED_STATES.name, messages, sink_table.append)
    )
    return sink_table.read().select(*_CONSUMED_STATES.columns)


PUBLISH_STATE_TOPIC_SQL = f"""
SELECT msg_id, received_at, coalesce(json_array_length(body, '$.states'), 0)::INT AS state_count, value AS payload
FROM {json_bodies_sql("state_messages")}"""


def _publish_new_weather(warehouse: Warehouse, responses: DataFrame) -> StreamingQuery:
    return producers.start_weather_producer(
        warehouse, responses, warehouse.topic(WEATHER_TOPIC), every=None
    )


def publish_weather_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the polled stations' responses as they arrive; return the topic's messages."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    replay_table(warehouse, data_dir, WEATHER_MESSAGES, "msg_id", _publish_new_weather)
    reports = decode_reports(warehouse.topic(WEATHER_TOPIC).read())
    renamed = reports.withColumnsRenamed(
        {"airport_icao": "station", "observation_time": "time_text"}
    )
    return renamed.select("msg_id", "received_at", "station", "time_text", "metar")


PUBLISH_WEATHER_TOPIC_SQL = f"""WITH {SENT_REPORTS_SQL}
SELECT msg_id, received_at, airport_icao AS station, body ->> '$.time.dt' AS time_text, metar
FROM sent_reports WHERE is_polled"""


def weather_feed_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load weather responses into the dimension via the topic, then build and return the cleaned staging table."""

    def publish_and_load(warehouse: Warehouse, responses: DataFrame) -> StreamingQuery:
        await_queries(_publish_new_weather(warehouse, responses))
        reports = warehouse.topic(WEATHER_TOPIC).subscribe(
            warehouse.progress(WEATHER_JOB)
        )
        return loaders.start_weather_observations(warehouse, reports)

    warehouse = create_scratch_warehouse(spark, data_dir)
    replay_table(warehouse, data_dir, WEATHER_MESSAGES, "msg_id", publish_and_load)
    clean_weather(warehouse)
    return warehouse.read(STG_WEATHER).select("msg_id", *STG_WEATHER.columns).drop("id")


WEATHER_FEED_TO_STAGING_SQL = f"""WITH {SENT_REPORTS_SQL}
SELECT msg_id, airport_icao, observation_time, {METRIC_WEATHER_SQL} FROM first_reports WHERE is_polled"""


def stream_state_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out one state topic to the archive and the fact table; return each sink's state count per message.

    The archive consumer runs throughout. The position consumer is down while the second half arrives, then catches up.
    """
    warehouse = create_scratch_warehouse(spark, data_dir)
    topic = warehouse.topic(STATE_TOPIC)

    def run_position_consumer() -> None:
        await_queries(
            loaders.start_position_facts(
                warehouse, topic.subscribe(warehouse.progress(POSITIONS_JOB))
            )
        )

    first_half, second_half = instalments(
        read_table(spark, data_dir, STATE_MESSAGES), "msg_id"
    )
    topic.publish(first_half)
    archive_query = loaders.start_snapshot_archive(
        warehouse, topic.subscribe(warehouse.progress(ARCHIVE_JOB)), SECOND / 4
    )
    try:
        run_position_consumer()
        topic.publish(second_half)
        archive_query.processAllAvailable()
        run_position_consumer()
        archive_query.processAllAvailable()
    finally:
        archive_query.stop()

    state_count = array_size("states.on_ground").cast("bigint").alias("archived_states")
    archive_counts = warehouse.read(LIVE_FLIGHTS).select(
        "msg_id", "snapshot_time", state_count
    )
    return archive_counts.join(
        _count_facts_per_message(warehouse), ["msg_id", "snapshot_time"], "full"
    ).fillna(0)


STREAM_STATE_FAN_OUT_SQL = f"""WITH {SENT_STATES_SQL}
SELECT msg_id, a.snapshot_time, count(*) AS archived_states, count(l.icao24) AS position_facts
FROM archived_states a LEFT JOIN loaded_states l USING (msg_id, state_index) GROUP BY ALL"""


def stream_positions_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume positions from the latest offset, skipping the 2026 backlog; return fact counts per later message."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    messages = read_table(spark, data_dir, STATE_MESSAGES)
    topic = warehouse.topic(STATE_TOPIC)

    def run_consumer() -> None:
        await_queries(
            loaders.start_position_facts(
                warehouse, topic.subscribe(warehouse.progress(POSITIONS_JOB), "latest")
            )
        )

    messages_since_cutoff = messages.filter(
        col("received_at") >= timestamp_ntz_literal(datetime(2027, 1, 1))
    )
    first_live_id = messages_since_cutoff.agg(F.min("msg_id")).first()[0]
    is_live = lit(False) if first_live_id is None else col("msg_id") >= first_live_id
    topic.publish(messages.filter(~is_live))
    run_consumer()
    topic.publish(messages.filter(is_live))
    run_consumer()
    return _count_facts_per_message(warehouse)


STREAM_POSITIONS_FROM_LATEST_SQL = f"""WITH {SENT_STATES_SQL}
SELECT msg_id, snapshot_time, count(*) AS position_facts FROM loaded_states
WHERE msg_id >= (SELECT min(msg_id) FROM state_messages WHERE received_at >= '2027-01-01') GROUP BY ALL"""


def run_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three feeds end to end, with a restart halfway; return each table's row count before and after."""
    warehouse = create_scratch_warehouse(spark, data_dir, *PRIMARY_TABLES)
    counts_before = row_counts(
        {spec.name: warehouse.read(spec) for spec in WAREHOUSE_TABLES}
    )
    sources = [
        ReplaySource(read_table(spark, data_dir, spec), "msg_id", warehouse.topic(spec))
        for spec in FEED_TABLES
    ]
    service = FeedService(
        warehouse, Feeds(*(source.topic.stream() for source in sources))
    )
    for _ in arrivals(*sources):
        service.catch_up()
    service.build()
    counts_after = row_counts(
        {spec.name: warehouse.read(spec) for spec in WAREHOUSE_TABLES}
    )
    return counts_before.toDF("table_name", "rows_before").join(
        counts_after.toDF("table_name", "rows_after"), "table_name"
    )


RUN_ALL_FEEDS_SQL = f"""WITH {staged_flights_sql("arrival_iata = 'GVA'")}, {SENT_STATES_SQL}, {SENT_REPORTS_SQL},
flights AS (SELECT * FROM stg_flights UNION ALL BY NAME SELECT * FROM staged),
reports AS (SELECT * FROM first_reports ANTI JOIN dim_weather USING (airport_icao, observation_time) WHERE is_polled),
growth(table_name, rows_before, added) AS (VALUES
    ('stg_flights', (SELECT count(*) FROM stg_flights), (SELECT count(*) FROM staged)),
    ('stg_weather', 0, (SELECT count(*) FROM dim_weather) + (SELECT count(*) FROM reports)),
    ('dim_airports', (SELECT count(*) FROM dim_airports), (SELECT count(code) FROM (
        SELECT upper(unnest([departure_iata, arrival_iata])) AS code
        FROM flights EXCEPT SELECT iata_code FROM dim_airports))),
    ('dim_airlines', (SELECT count(*) FROM dim_airlines), (SELECT count(code) FROM (
        SELECT upper(airline_iata) AS code
        FROM flights WHERE airline_name NOTNULL EXCEPT SELECT iata_code FROM dim_airlines))),
    ('dim_aircraft', (SELECT count(*) FROM dim_aircraft), (SELECT count(code) FROM (
        SELECT lower(aircraft_icao24) AS code FROM flights UNION SELECT icao24 FROM loaded_states
        EXCEPT SELECT icao24 FROM dim_aircraft))),
    ('dim_weather', (SELECT count(*) FROM dim_weather), (SELECT count(*) FROM reports)),
    ('dim_date', (SELECT count(*) FROM dim_date), (SELECT count(*) FROM (
        SELECT snapshot_time::DATE FROM loaded_states EXCEPT SELECT full_date FROM dim_date))),
    ('fact_flights', (SELECT count(*) FROM fact_flights),
        (SELECT count(*) FROM flights) + (SELECT count(*) FROM loaded_states)),
    ('live_flights', (SELECT count(*) FROM live_flights), (SELECT count(DISTINCT msg_id) FROM archived_states)))
SELECT table_name, rows_before, rows_before + added AS rows_after FROM growth"""
