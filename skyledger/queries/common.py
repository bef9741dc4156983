"""Shared query helpers: scratch warehouses, stream replay and reusable SQL fragments."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from skyledger.feeds.routing import Feeds
from skyledger.functions.times import timestamp_ntz_literal
from skyledger.schemas import FEED_TABLES, TableSpec
from skyledger.sources.dataset import read_table
from skyledger.sources.files import create_scratch_dir
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.replay import ReplaySource, replay

# Ingestion timestamps at which the incremental queries split staging into three loads.
LOAD_BOUNDARIES = (datetime(2026, 12, 10), datetime(2026, 12, 20))


def read_tables(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> list[DataFrame]:
    """Read the given tables from ``data_dir``."""
    return [read_table(spark, data_dir, spec) for spec in specs]


def read_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    """Read the three feeds from ``data_dir``."""
    return Feeds(*read_tables(spark, data_dir, *FEED_TABLES))


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> Warehouse:
    """Create an isolated warehouse for this run, with ``specs`` cloned from ``data_dir`` and all other tables empty."""
    return Warehouse.clone(
        spark, create_scratch_dir(spark, "warehouse").uri, data_dir, specs
    )


def replay_table(
    warehouse: Warehouse,
    data_dir: str,
    spec: TableSpec,
    order: str,
    start_query: Callable[[Warehouse, DataFrame], StreamingQuery],
) -> None:
    """Replay a full table from ``data_dir`` through a streaming job, stopping and resuming the job halfway."""
    df = read_table(warehouse.spark, data_dir, spec)
    replay(
        ReplaySource(df, order, warehouse.topic(spec)),
        lambda stream: start_query(warehouse, stream),
    )


def split_by_ingestion(staging: DataFrame, *boundaries: datetime) -> list[DataFrame]:
    """Split staging into consecutive loads by ``ingestion_date``, starting a new load at each of ``boundaries``."""
    conditions = [
        lit(True),
        *(col("ingestion_date") >= timestamp_ntz_literal(ts) for ts in boundaries),
        lit(False),
    ]
    return [
        staging.filter(reached_start & ~reached_end)
        for reached_start, reached_end in pairwise(conditions)
    ]


def json_bodies_sql(table: str) -> str:
    """Return a subquery selecting the messages in ``table`` with status 200 and a JSON object as their ``body``."""
    return f"""(SELECT * FROM (SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS body FROM {table})
        WHERE status_code = 200 AND json_type(body) = 'OBJECT')"""


def wall_clock_sql(expr: str) -> str:
    """Return a SQL expression that parses an ISO 8601 string as a timestamp, ignoring any UTC offset."""
    return rf"try_cast(regexp_replace({expr}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)"


def callsign_sql(expr: str) -> str:
    """Return a SQL expression that converts an empty callsign to null and otherwise trims its whitespace."""
    return rf"regexp_replace(nullif({expr}, ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')"


def distance_sql(a: str, b: str) -> str:
    """Return a SQL expression for the haversine distance in km between two relations or structs with coordinates."""
    return f"""2 * 6371 * asin(sqrt(pow(sin(radians({b}.latitude - {a}.latitude) / 2), 2)
        + cos(radians({a}.latitude)) * cos(radians({b}.latitude))
            * pow(sin(radians({b}.longitude - {a}.longitude) / 2), 2)))"""


SENT_FLIGHTS_SQL = f"""sent_flights AS (
    SELECT msg_id, received_at, (place - 1)::INT AS flight_index,
        f ->> '$.flight_date' AS flight_date, f ->> '$.flight.number' AS flight_number,
        f ->> '$.airline.name' AS airline_name, f ->> '$.airline.iata' AS airline_iata,
        f ->> '$.aircraft.icao24' AS aircraft_icao24,
        f ->> '$.departure.iata' AS departure_iata, f ->> '$.arrival.iata' AS arrival_iata,
        f ->> '$.departure.scheduled' AS scheduled_departure, f ->> '$.departure.actual' AS actual_departure,
        f ->> '$.arrival.scheduled' AS scheduled_arrival, f ->> '$.arrival.actual' AS actual_arrival,
        f ->> '$.departure.delay' AS departure_delay, f ->> '$.arrival.delay' AS arrival_delay,
        f ->> '$.flight_status' AS status
    FROM (SELECT msg_id, received_at, unnest(items) AS f, generate_subscripts(items, 1) AS place
        FROM (SELECT *, json_extract(body, '$.data[*]') AS items FROM {json_bodies_sql("flight_responses")}))),
typed_flights AS (
    SELECT msg_id, flight_index, received_at AS ingestion_date, try_cast(flight_date AS DATE) AS flight_date,
        flight_number, airline_name, upper(nullif(airline_iata, '')) AS airline_iata, aircraft_icao24,
        upper(nullif(departure_iata, '')) AS departure_iata, upper(nullif(arrival_iata, '')) AS arrival_iata,
        {wall_clock_sql("scheduled_departure")} AS scheduled_departure,
        {wall_clock_sql("actual_departure")} AS actual_departure,
        {wall_clock_sql("scheduled_arrival")} AS scheduled_arrival,
        {wall_clock_sql("actual_arrival")} AS actual_arrival,
        try_cast(departure_delay AS INT) AS departure_delay, try_cast(arrival_delay AS INT) AS arrival_delay,
        status, sent
    FROM sent_flights AS sent),
flight_faults AS (
    UNPIVOT (SELECT msg_id, flight_index,
        if(sent.flight_date NOTNULL AND flight_date ISNULL, 'bad_type', NULL) AS flight_date,
        if(length(flight_number) > 20, 'too_long', NULL) AS flight_number,
        if(length(airline_name) > 100, 'too_long', NULL) AS airline_name,
        if(length(airline_iata) > 5, 'too_long', NULL) AS airline_iata,
        if(length(aircraft_icao24) > 10, 'too_long', NULL) AS aircraft_icao24,
        if(length(departure_iata) > 5, 'too_long', NULL) AS departure_iata,
        if(length(arrival_iata) > 5, 'too_long', NULL) AS arrival_iata,
        if(sent.scheduled_departure NOTNULL AND scheduled_departure ISNULL, 'bad_type', NULL) AS scheduled_departure,
        if(sent.actual_departure NOTNULL AND actual_departure ISNULL, 'bad_type', NULL) AS actual_departure,
        if(sent.scheduled_arrival NOTNULL AND scheduled_arrival ISNULL, 'bad_type', NULL) AS scheduled_arrival,
        if(sent.actual_arrival NOTNULL AND actual_arrival ISNULL, 'bad_type', NULL) AS actual_arrival,
        if(sent.departure_delay NOTNULL AND departure_delay ISNULL, 'bad_type', NULL) AS departure_delay,
        if(sent.arrival_delay NOTNULL AND arrival_delay ISNULL, 'bad_type', NULL) AS arrival_delay,
        if(length(status) > 30, 'too_long', NULL) AS status
    FROM typed_flights) ON COLUMNS(* EXCLUDE (msg_id, flight_index)) INTO NAME column_name VALUE rule)"""


def staged_flights_sql(condition: str) -> str:
    """Return CTEs ending in ``staged``, which holds the staging rows for the flights that match ``condition``."""
    return f"""{SENT_FLIGHTS_SQL},
kept AS (
    SELECT * EXCLUDE (sent) FROM typed_flights WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY msg_id, flight_number, sent.scheduled_departure ORDER BY flight_index) = 1),
staged AS (
    SELECT * FROM kept WHERE msg_id NOT IN (SELECT msg_id FROM kept JOIN flight_faults USING (msg_id, flight_index)))"""


SENT_STATES_SQL = f"""sent_states AS (
    SELECT msg_id, (place - 1)::INT AS state_index, received_at AS snapshot_time, flights_count, v,
        v ->> 0 AS icao24, {callsign_sql("v ->> 1")} AS callsign,
        try_cast(v ->> 5 AS DOUBLE) AS longitude, try_cast(v ->> 6 AS DOUBLE) AS latitude,
        try_cast(v ->> 7 AS DOUBLE) AS altitude,
        CASE v ->> 8 WHEN 'true' THEN true WHEN 'false' THEN false END AS on_ground,
        try_cast(v ->> 9 AS DOUBLE) AS velocity
    FROM (SELECT msg_id, received_at, len(items)::INT AS flights_count, unnest(items) AS v,
            generate_subscripts(items, 1) AS place
        FROM (SELECT *, json_extract(body, '$.states[*]') AS items FROM {json_bodies_sql("state_messages")}))),
state_faults AS (
    UNPIVOT (SELECT msg_id, state_index,
        CASE WHEN icao24 ISNULL THEN 'not_null' WHEN length(icao24) > 20 THEN 'too_long' END AS icao24,
        if((v ->> 5) NOTNULL AND longitude ISNULL, 'bad_type', NULL) AS longitude,
        if((v ->> 6) NOTNULL AND latitude ISNULL, 'bad_type', NULL) AS latitude,
        if((v ->> 7) NOTNULL AND altitude ISNULL, 'bad_type', NULL) AS altitude,
        if((v ->> 8) NOTNULL AND on_ground ISNULL, 'bad_type', NULL) AS on_ground,
        if((v ->> 9) NOTNULL AND velocity ISNULL, 'bad_type', NULL) AS velocity
    FROM sent_states) ON COLUMNS(* EXCLUDE (msg_id, state_index)) INTO NAME column_name VALUE rule),
archived_states AS (
    SELECT * FROM sent_states WHERE msg_id NOT IN (SELECT msg_id FROM state_faults WHERE rule = 'bad_type')),
loaded_states AS (
    SELECT * REPLACE (lower(icao24) AS icao24)
    FROM sent_states WHERE msg_id NOT IN (SELECT msg_id FROM state_faults))"""

SENT_REPORTS_SQL = f"""sent_reports AS (
    SELECT msg_id, received_at, body, body ->> '$.station' AS airport_icao,
        {wall_clock_sql("body ->> '$.time.dt'")} AS observation_time,
        try_cast(body ->> '$.temperature.value' AS DOUBLE) AS temperature,
        try_cast(body ->> '$.altimeter.value' AS DOUBLE) AS pressure,
        try_cast(body ->> '$.wind_speed.value' AS DOUBLE) AS wind_speed,
        try_cast(body ->> '$.wind_direction.value' AS INT) AS wind_direction,
        try_cast(body ->> '$.visibility.value' AS DOUBLE) AS visibility, body ->> '$.raw' AS metar,
        (body ->> '$.station') IN ('LFPG', 'LFPO', 'EGLL', 'EHAM', 'LEMD') AS is_polled
    FROM {json_bodies_sql("weather_messages")}),
report_faults AS (
    UNPIVOT (SELECT msg_id,
        if(length(airport_icao) > 4, 'too_long', NULL) AS airport_icao,
        if((body ->> '$.time.dt') NOTNULL AND observation_time ISNULL, 'bad_type', NULL) AS observation_time,
        if((body ->> '$.temperature.value') NOTNULL AND temperature ISNULL, 'bad_type', NULL) AS temperature,
        if((body ->> '$.altimeter.value') NOTNULL AND pressure ISNULL, 'bad_type', NULL) AS pressure,
        if((body ->> '$.wind_speed.value') NOTNULL AND wind_speed ISNULL, 'bad_type', NULL) AS wind_speed,
        if((body ->> '$.wind_direction.value') NOTNULL AND wind_direction ISNULL, 'bad_type', NULL) AS wind_direction,
        if((body ->> '$.visibility.value') NOTNULL AND visibility ISNULL, 'bad_type', NULL) AS visibility
    FROM sent_reports) ON COLUMNS(* EXCLUDE (msg_id)) INTO NAME column_name VALUE rule),
accepted_reports AS (SELECT * FROM sent_reports WHERE msg_id NOT IN (SELECT msg_id FROM report_faults)),
first_reports AS (
    SELECT * FROM accepted_reports
    QUALIFY airport_icao ISNULL OR observation_time ISNULL
        OR row_number() OVER (PARTITION BY airport_icao, observation_time ORDER BY msg_id) = 1)"""

CODED_FLIGHTS_SQL = """coded_flights AS (
    SELECT * REPLACE (upper(nullif(airline_iata, '')) AS airline_iata,
        upper(nullif(departure_iata, '')) AS departure_iata,
        upper(nullif(arrival_iata, '')) AS arrival_iata)
    FROM stg_flights)"""

CURRENT_FLIGHTS_SQL = f"""{CODED_FLIGHTS_SQL},
current_flights AS (
    SELECT * FROM coded_flights WHERE flight_number NOTNULL AND scheduled_departure NOTNULL
    QUALIFY id = max(id) OVER (PARTITION BY flight_number, scheduled_departure)),
operated_flights AS (SELECT * FROM current_flights WHERE status IS DISTINCT FROM 'cancelled')"""

DISTINCT_REPORTS_SQL = """distinct_reports AS (
    SELECT * FROM dim_weather WHERE airport_icao NOTNULL AND observation_time NOTNULL
    QUALIFY weather_key = min(weather_key) OVER (PARTITION BY airport_icao, observation_time))"""

VALID_POINT_SQL = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"

METRIC_WEATHER_SQL = """temperature::VARCHAR::DECIMAL(5, 2) AS temperature,
    (round_even(wind_speed * 1.852::DOUBLE * 100, 0) / 100)::DECIMAL(6, 2) AS wind_speed_kmh,
    (round_even(visibility / 1000 * 100, 0) / 100)::DECIMAL(6, 2) AS visibility_km"""

SCHEDULE_FACTS_SQL = """schedule_facts AS (
    SELECT id AS staging_id, flight_number, status AS flight_status, d.airport_key AS departure_airport_key,
        a.airport_key AS arrival_airport_key, airline_key, scheduled_departure, actual_departure,
        departure_delay AS departure_delay_min, 60::DECIMAL(10, 2) AS estimated_co2_kg
    FROM stg_flights
    LEFT JOIN dim_airports d ON d.iata_code = upper(departure_iata)
    LEFT JOIN dim_airports a ON a.iata_code = upper(arrival_iata)
    LEFT JOIN dim_airlines l ON l.iata_code = upper(airline_iata))"""

CALENDAR_SQL = """calendar AS (
    SELECT unnest(generate_series(DATE '2026-01-01', DATE '2030-12-31', INTERVAL 1 DAY))::DATE AS full_date)"""
