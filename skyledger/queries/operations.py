"""Flight operations queries: status history, codeshares, connections, aircraft rotations and tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import flights, rotations, tracks
from skyledger.queries.common import CURRENT_FLIGHTS_SQL, VALID_POINT_SQL, distance_sql
from skyledger.schemas import FACT_FLIGHTS, STG_FLIGHTS
from skyledger.sources.dataset import read_table

_ROTATIONS_SQL = f"""{CURRENT_FLIGHTS_SQL},
assigned AS (
    SELECT *, lower(aircraft_icao24) AS icao24 FROM operated_flights WHERE aircraft_icao24 <> ''
    QUALIFY id = max(id) OVER (PARTITION BY icao24, scheduled_departure)),
rotations AS (
    SELECT *, lag(assigned) OVER (PARTITION BY icao24 ORDER BY scheduled_departure) AS inbound FROM assigned)"""

_TRACK_POINTS_SQL = f"""points AS (
    SELECT flight_key, aircraft_key, snapshot_time, latitude, longitude, altitude, on_ground
    FROM fact_flights WHERE snapshot_time NOTNULL AND aircraft_key NOTNULL AND {VALID_POINT_SQL}
    QUALIFY flight_key = min(flight_key) OVER (PARTITION BY aircraft_key, snapshot_time))"""


def flight_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each flight's status history with validity intervals (SCD Type 2)."""
    return flights.build_status_history(read_table(spark, data_dir, STG_FLIGHTS))


FLIGHT_STATUS_HISTORY_SQL = """WITH marked AS (
    SELECT *, row_number() OVER flight = 1 OR status IS DISTINCT FROM lag(status) OVER flight AS opens
    FROM stg_flights WHERE flight_number NOTNULL AND scheduled_departure NOTNULL
    WINDOW flight AS (PARTITION BY flight_number, scheduled_departure ORDER BY ingestion_date, id)),
numbered AS (
    SELECT *,
        sum(opens::INT) OVER (PARTITION BY flight_number, scheduled_departure ORDER BY ingestion_date,
        id)::INT AS period_no
    FROM marked)
SELECT flight_number, scheduled_departure, period_no, status, min(ingestion_date) AS valid_from,
    lead(valid_from) OVER (PARTITION BY flight_number, scheduled_departure ORDER BY period_no) AS valid_to,
    count(*) AS fetches
FROM numbered GROUP BY flight_number, scheduled_departure, period_no, status"""


def codeshare_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group flight numbers that share a physical flight and identify the operating flight."""
    return flights.find_codeshares(read_table(spark, data_dir, STG_FLIGHTS))


CODESHARE_GROUPS_SQL = f"""WITH {CURRENT_FLIGHTS_SQL}
SELECT id AS staging_id, flight_number,
    coalesce(min(id) FILTER (aircraft_icao24 <> '') OVER service, min(id) OVER service) AS operating_id,
    count(*) OVER service AS group_size
FROM current_flights WHERE departure_iata NOTNULL AND arrival_iata NOTNULL AND scheduled_arrival NOTNULL
WINDOW service AS (PARTITION BY departure_iata, arrival_iata, scheduled_departure, scheduled_arrival)
QUALIFY group_size > 1"""


def onward_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the connecting departures available after each arrival."""
    return flights.connections(read_table(spark, data_dir, STG_FLIGHTS))


ONWARD_CONNECTIONS_SQL = f"""WITH {CURRENT_FLIGHTS_SQL}
SELECT a.id AS staging_id, a.arrival_iata AS airport, count(d.id) AS connections,
    count(*) FILTER (d.airline_iata = a.airline_iata) AS same_airline
FROM operated_flights a LEFT JOIN operated_flights d ON d.departure_iata = a.arrival_iata AND d.id <> a.id
    AND d.scheduled_departure BETWEEN a.scheduled_arrival + INTERVAL 45 MINUTE
        AND a.scheduled_arrival + INTERVAL 180 MINUTE
WHERE a.arrival_iata NOTNULL AND a.scheduled_arrival NOTNULL GROUP BY ALL"""


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ground time and change in delay between each arrival and the aircraft's next departure."""
    return rotations.compute_turnarounds(read_table(spark, data_dir, STG_FLIGHTS))


AIRCRAFT_TURNAROUNDS_SQL = f"""WITH {_ROTATIONS_SQL}
SELECT id AS outbound_id, inbound.id AS inbound_id, icao24, departure_iata AS airport,
    date_sub('minute', inbound.actual_arrival, actual_departure)::INT AS ground_minutes,
    departure_delay::BIGINT - inbound.arrival_delay AS delay_gained_min
FROM rotations
WHERE inbound.arrival_iata = departure_iata
    AND actual_departure BETWEEN inbound.actual_arrival AND inbound.actual_arrival + INTERVAL 12 HOUR"""


def knock_on_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each late departure back through its aircraft's rotation to the flight where the delay originated."""
    return rotations.find_delay_chains(read_table(spark, data_dir, STG_FLIGHTS))


KNOCK_ON_DELAY_CHAINS_SQL = f"""WITH RECURSIVE {_ROTATIONS_SQL},
links AS (
    SELECT id, inbound.id AS cause FROM rotations
    WHERE departure_delay >= 15 AND inbound.arrival_delay >= 15
        AND scheduled_departure BETWEEN inbound.scheduled_arrival AND inbound.scheduled_arrival + INTERVAL 3 HOUR),
walk AS (
    SELECT id AS staging_id, id AS reached, 0 AS steps FROM rotations WHERE departure_delay >= 15
    UNION ALL SELECT staging_id, cause, steps + 1 FROM walk JOIN links ON id = reached)
SELECT staging_id, arg_max(reached, steps) AS root_id, max(steps) AS depth FROM walk GROUP BY ALL"""


def segment_flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each aircraft's track into flight legs with distance and estimated CO2."""
    return tracks.build_flown_legs(read_table(spark, data_dir, FACT_FLIGHTS))


SEGMENT_FLIGHT_LEGS_SQL = f"""WITH {_TRACK_POINTS_SQL},
paired AS (
    SELECT *, lag(points) OVER (PARTITION BY aircraft_key ORDER BY snapshot_time) AS prior
    FROM points WHERE on_ground NOTNULL),
steps AS (
    SELECT *, CASE WHEN NOT prior.on_ground AND snapshot_time <= prior.snapshot_time + INTERVAL 15 MINUTE
        THEN {distance_sql("prior", "paired")} END AS step_km
    FROM paired WHERE NOT on_ground),
numbered AS (
    SELECT *, count(*) FILTER (step_km ISNULL) OVER (PARTITION BY aircraft_key ORDER BY snapshot_time) AS leg
    FROM steps)
SELECT aircraft_key, min(snapshot_time) AS started, max(snapshot_time) AS ended, count(*) AS positions,
    max(altitude) AS max_altitude, coalesce(sum(step_km), 0) AS distance_km, distance_km * 0.15 AS co2_kg
FROM numbered GROUP BY aircraft_key, leg"""


def implausible_position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positions whose implied speed from the previous position exceeds 1,500 km/h."""
    return tracks.position_jumps(read_table(spark, data_dir, FACT_FLIGHTS))


IMPLAUSIBLE_POSITION_JUMPS_SQL = f"""WITH {_TRACK_POINTS_SQL},
paired AS (SELECT *, lag(points) OVER (PARTITION BY aircraft_key ORDER BY snapshot_time) AS prior FROM points)
SELECT flight_key, aircraft_key, prior.flight_key AS previous_key, {distance_sql("prior", "paired")} AS distance_km,
    distance_km / (date_sub('microsecond', prior.snapshot_time, snapshot_time) / 3600e6) AS speed_kmh
FROM paired WHERE speed_kmh > 1500"""


def close_aircraft_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airborne aircraft pairs less than 10 km apart horizontally and 300 m vertically in the same snapshot."""
    return tracks.find_close_aircraft_pairs(read_table(spark, data_dir, FACT_FLIGHTS))


CLOSE_AIRCRAFT_PAIRS_SQL = f"""WITH {_TRACK_POINTS_SQL}
SELECT snapshot_time, a.aircraft_key AS aircraft_a, b.aircraft_key AS aircraft_b,
    {distance_sql("a", "b")} AS distance_km,
    abs(a.altitude - b.altitude) AS altitude_gap_m
FROM points a JOIN points b USING (snapshot_time)
WHERE aircraft_a < aircraft_b AND NOT a.on_ground AND NOT b.on_ground AND distance_km < 10 AND altitude_gap_m < 300"""
