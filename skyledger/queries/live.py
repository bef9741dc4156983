"""Streaming queries. Each replays its input as a stream, restarts partway through and reads the resulting view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.queries.common import (
    CODED_FLIGHTS_SQL,
    SENT_STATES_SQL,
    read_tables,
    replay_table,
    create_scratch_warehouse,
)
from skyledger.schemas import (
    DIM_AIRPORTS,
    DIM_WEATHER,
    FACT_FLIGHTS,
    LIVE_FLIGHTS,
    STATE_MESSAGES,
    STG_FLIGHTS,
)
from skyledger.sources.dataset import read_table
from skyledger.streaming import airports, sessions, takeoffs, traffic
from skyledger.streaming.consumer import await_queries
from skyledger.streaming.replay import ReplaySource, arrivals, replay

_ARCHIVED_STATES_SQL = (
    "(SELECT snapshot_time, unnest(states, recursive := true) FROM live_flights)"
)


def stream_latest_aircraft_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert from the state feed and return the latest state for each aircraft."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    replay_table(
        warehouse, data_dir, STATE_MESSAGES, "msg_id", traffic.start_latest_states
    )
    return traffic.get_latest_states_table(warehouse).read()


STREAM_LATEST_AIRCRAFT_STATE_SQL = f"""WITH {SENT_STATES_SQL}
SELECT icao24, snapshot_time, callsign, longitude, latitude, altitude, on_ground, velocity FROM loaded_states
QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY snapshot_time DESC, msg_id DESC, state_index DESC) = 1"""


def stream_corridor_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct aircraft in the corridor's bounding box per 15-minute tumbling window."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    replay_table(
        warehouse,
        data_dir,
        LIVE_FLIGHTS,
        "snapshot_time",
        traffic.start_corridor_traffic,
    )
    return traffic.corridor_traffic(warehouse).read()


STREAM_CORRIDOR_TRAFFIC_SQL = f"""
SELECT time_bucket(INTERVAL 15 MINUTE, snapshot_time) AS window_start, count(DISTINCT lower(icao24)) AS aircraft,
    count(DISTINCT lower(icao24)) FILTER (NOT on_ground) AS airborne, count(DISTINCT snapshot_time) AS snapshots
FROM {_ARCHIVED_STATES_SQL}
WHERE icao24 NOTNULL AND latitude BETWEEN 45 AND 50 AND longitude BETWEEN 1.5 AND 7 GROUP BY ALL"""


def stream_takeoffs_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect takeoffs and landings in the stream of position facts."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    positions_df = read_table(spark, data_dir, FACT_FLIGHTS).dropna(
        subset="snapshot_time"
    )
    replay_source = ReplaySource(
        positions_df, "snapshot_time", warehouse.topic(takeoffs.POSITIONS)
    )
    replay(
        replay_source,
        lambda stream_df: takeoffs.start_ground_events(warehouse, stream_df),
    )
    return takeoffs.ground_events(warehouse)


STREAM_TAKEOFFS_LANDINGS_SQL = """WITH fixes AS (
    SELECT * FROM fact_flights WHERE snapshot_time NOTNULL AND aircraft_key NOTNULL AND on_ground NOTNULL
    QUALIFY flight_key = min(flight_key) OVER (PARTITION BY aircraft_key, snapshot_time))
SELECT aircraft_key, snapshot_time AS event_time, if(on_ground, 'landing', 'takeoff') AS event_type,
    lag(snapshot_time) OVER track AS previous_time, flight_key
FROM fixes WINDOW track AS (PARTITION BY aircraft_key ORDER BY snapshot_time)
QUALIFY on_ground <> lag(on_ground) OVER track AND snapshot_time <= previous_time + INTERVAL 15 MINUTE"""


def stream_aircraft_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each aircraft's observations into periods of continuous tracking."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    replay_table(
        warehouse,
        data_dir,
        LIVE_FLIGHTS,
        "snapshot_time",
        sessions.start_aircraft_sessions,
    )
    return sessions.aircraft_sessions(warehouse)


STREAM_AIRCRAFT_SESSIONS_SQL = f"""WITH sightings AS (
    SELECT DISTINCT lower(icao24) AS icao24, snapshot_time AS t FROM {_ARCHIVED_STATES_SQL} WHERE icao24 NOTNULL),
marked AS (SELECT *, t > lag(t) OVER (PARTITION BY icao24 ORDER BY t) + INTERVAL 30 MINUTE AS opens FROM sightings),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY icao24 ORDER BY t) AS session_no FROM marked)
SELECT icao24, min(t) AS first_seen, max(t) AS last_seen, count(*) AS sightings
FROM numbered GROUP BY icao24, session_no"""


def stream_delay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three-hour sliding windows in which at least half of an airport's arrivals were late."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    replay_table(warehouse, data_dir, STG_FLIGHTS, "id", airports.start_delay_alerts)
    return airports.delay_alerts(warehouse)


STREAM_DELAY_ALERTS_SQL = f"""WITH {CODED_FLIGHTS_SQL},
counted AS (
    SELECT * FROM coded_flights
    WHERE flight_number NOTNULL AND scheduled_departure NOTNULL AND scheduled_arrival NOTNULL AND arrival_iata NOTNULL
        AND arrival_delay NOTNULL
    QUALIFY id = min(id) OVER (PARTITION BY flight_number, scheduled_departure))
SELECT arrival_iata AS airport, date_trunc('hour', scheduled_arrival) - to_hours(back) AS window_start,
    count(*) AS flights, count(*) FILTER (arrival_delay >= 15) AS late_flights, max(arrival_delay) AS max_delay_min
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM counted)
GROUP BY ALL HAVING flights >= 3 AND 2 * late_flights >= flights"""


def stream_airport_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the flight and weather streams into hourly delay and weather metrics per airport."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    staging_df, weather_df, airports_df = read_tables(
        spark, data_dir, STG_FLIGHTS, DIM_WEATHER, DIM_AIRPORTS
    )
    flight_source = ReplaySource(staging_df, "id", warehouse.topic(STG_FLIGHTS))
    weather_source = ReplaySource(
        weather_df, "weather_key", warehouse.topic(DIM_WEATHER)
    )
    for _ in arrivals(flight_source, weather_source):
        await_queries(
            airports.start_airport_board(
                warehouse,
                flight_source.topic.stream(),
                weather_source.topic.stream(),
                airports_df,
            )
        )
    return airports.airport_board(warehouse)


STREAM_AIRPORT_CONDITIONS_SQL = """WITH counted AS (
    SELECT * FROM stg_flights WHERE flight_number NOTNULL AND scheduled_departure NOTNULL AND departure_delay NOTNULL
    QUALIFY id = min(id) OVER (PARTITION BY flight_number, scheduled_departure)),
delays AS (
    SELECT airport_key, date_trunc('hour', scheduled_departure) AS hour_start, count(*) AS departures,
        avg(departure_delay) AS mean_delay_min
    FROM counted JOIN dim_airports ON iata_code = upper(departure_iata) GROUP BY ALL),
conditions AS (
    SELECT a.airport_key, date_trunc('hour', observation_time) AS hour_start,
        count(DISTINCT observation_time) AS reports,
        min(visibility) AS min_visibility_m, max(wind_speed) AS max_wind_knots
    FROM dim_weather JOIN dim_airports a ON icao_code = airport_icao GROUP BY ALL)
SELECT * REPLACE (coalesce(reports, 0) AS reports) FROM delays LEFT JOIN conditions USING (airport_key, hour_start)"""
