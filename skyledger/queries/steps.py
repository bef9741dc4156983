"""Queries that expose the output of each load step, for tracing where a row was changed or dropped."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, inline, posexplode, struct, to_json

from skyledger.feeds import flights, states, weather
from skyledger.functions import codes, dates, units
from skyledger.operators.keys import with_surrogate_keys
from skyledger.plans import dimensions, schedules
from skyledger.plans.positions import archive_snapshots, load_positions
from skyledger.plans.weather import WEATHER_OUTCOMES, load_weather
from skyledger.queries.common import (
    SCHEDULE_FACTS_SQL,
    SENT_FLIGHTS_SQL,
    SENT_REPORTS_SQL,
    SENT_STATES_SQL,
    json_bodies_sql,
    read_tables,
    create_scratch_warehouse,
)
from skyledger.schemas import (
    DIM_AIRCRAFT,
    DIM_AIRLINES,
    DIM_AIRPORTS,
    DIM_DATE,
    DIM_WEATHER,
    FACT_FLIGHTS,
    FLIGHT_RESPONSES,
    LIVE_FLIGHTS,
    STATE_MESSAGES,
    STG_FLIGHTS,
    WEATHER_MESSAGES,
)
from skyledger.sources.dataset import read_table


def _filter_decoded(df: DataFrame) -> DataFrame:
    return df.filter(col("reason").isNull())


def _read_raw_flights(
    spark: SparkSession,
    data_dir: str,
    transform: Callable[[Column], Column] = lambda page: page,
) -> DataFrame:
    pages = flights.decode_pages(read_table(spark, data_dir, FLIGHT_RESPONSES))
    return pages.select("msg_id", inline(transform(col("flights"))))


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return states.decode_snapshots(read_table(spark, data_dir, STATE_MESSAGES))


def _load_new_members(
    spark: SparkSession, data_dir: str, dimension: dimensions.StagedDimension
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, data_dir, STG_FLIGHTS, dimension.spec)
    dimensions.build_dimensions(warehouse, dimensions=[dimension])
    return warehouse.table(dimension.spec).read_loaded()


def scan_flight_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key columns of each flight in the valid schedule responses."""
    return _read_raw_flights(spark, data_dir).select(
        "msg_id", "flight_index", *flights.FLIGHT_KEY_COLUMNS
    )


SCAN_FLIGHT_RESPONSES_SQL = f"""WITH {SENT_FLIGHTS_SQL}
SELECT msg_id, flight_index, flight_number, scheduled_departure FROM sent_flights"""


def flatten_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each nested flight into the fourteen staging columns, keeping the values as raw strings."""
    return _read_raw_flights(spark, data_dir)


FLATTEN_FLIGHTS_SQL = (
    f"WITH {SENT_FLIGHTS_SQL} SELECT * EXCLUDE (received_at) FROM sent_flights"
)


def normalize_iata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized airline and airport codes of each raw flight."""
    normalized = _read_raw_flights(
        spark, data_dir, lambda page: F.transform(page, flights.normalize_codes)
    )
    return normalized.select("msg_id", "flight_index", *flights.IATA_COLUMNS)


NORMALIZE_IATA_SQL = f"""WITH {SENT_FLIGHTS_SQL}
SELECT msg_id, flight_index, airline_iata, departure_iata, arrival_iata FROM typed_flights"""


def filter_arrival_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw flights that arrive at the hub."""
    return _read_raw_flights(
        spark,
        data_dir,
        lambda page: flights.filter_by_arrival_airport(page, codes.HUB_AIRPORT),
    )


FILTER_ARRIVAL_AIRPORT_SQL = f"{FLATTEN_FLIGHTS_SQL} WHERE upper(arrival_iata) = 'GVA'"


def dedupe_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw flights within each response."""
    return _read_raw_flights(spark, data_dir, flights.without_repeats)


DEDUPE_FLIGHTS_SQL = f"""{FLATTEN_FLIGHTS_SQL}
QUALIFY row_number() OVER (PARTITION BY msg_id, flight_number, scheduled_departure ORDER BY flight_index) = 1"""


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw flight's date and wall-clock timestamps; invalid values become null."""
    typed = _read_raw_flights(spark, data_dir).select(
        "msg_id", "flight_index", *flights.cast_flight_columns(struct("*"))
    )
    timestamp_columns = [
        f"{kind}_{side}"
        for side in ("departure", "arrival")
        for kind in ("scheduled", "actual")
    ]
    return typed.select("msg_id", "flight_index", "flight_date", *timestamp_columns)


PARSE_TIMESTAMPS_SQL = f"""WITH {SENT_FLIGHTS_SQL}
SELECT msg_id, flight_index, flight_date, scheduled_departure, actual_departure, scheduled_arrival, actual_arrival
FROM typed_flights"""


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign unique ids to the raw flights, above the maximum staging id and increasing in ingestion order."""
    max_key = (
        create_scratch_warehouse(spark, data_dir, STG_FLIGHTS)
        .table(STG_FLIGHTS)
        .highest_key()
    )
    order_columns = ["msg_id", "flight_index"]
    return with_surrogate_keys(
        _read_raw_flights(spark, data_dir).select(*order_columns),
        "id",
        after=max_key,
        order_by=order_columns,
    )


ASSIGN_SURROGATE_KEYS_SQL = (
    f"WITH {SENT_FLIGHTS_SQL} SELECT msg_id, flight_index FROM sent_flights"
)


def union_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the departure and arrival codes in staging into one column."""
    return dimensions.airport_codes(read_table(spark, data_dir, STG_FLIGHTS))


UNION_AIRPORT_CODES_SQL = """
SELECT departure_iata AS iata_code FROM stg_flights UNION ALL SELECT arrival_iata FROM stg_flights"""


def drop_null_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging rows that have both the code and the name required for an airline dimension row."""
    return dimensions.filter_named_airlines(read_table(spark, data_dir, STG_FLIGHTS))


DROP_NULL_MEMBERS_SQL = """
SELECT id, upper(airline_iata) AS iata_code, airline_name FROM stg_flights
WHERE airline_iata NOTNULL AND airline_name NOTNULL"""


def distinct_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct airports in staging, with placeholder attributes."""
    return dimensions.airport_candidates(read_table(spark, data_dir, STG_FLIGHTS))


DISTINCT_AIRPORTS_SQL = f"""
SELECT DISTINCT upper(iata_code) AS iata_code, 'Unknown Airport' AS airport_name, 'Unknown City' AS city,
    'Unknown Country' AS country
FROM ({UNION_AIRPORT_CODES_SQL}) WHERE iata_code NOTNULL"""


def distinct_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct airlines in staging, each with its first-seen name."""
    return dimensions.airline_candidates(read_table(spark, data_dir, STG_FLIGHTS))


DISTINCT_AIRLINES_SQL = f"""
SELECT iata_code, arg_min(airline_name, id) AS airline_name FROM ({DROP_NULL_MEMBERS_SQL}) GROUP BY ALL"""


def distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct aircraft in staging, with placeholder attributes."""
    return dimensions.aircraft_candidates(
        read_table(spark, data_dir, STG_FLIGHTS)
    ).drop("first_seen")


DISTINCT_AIRCRAFT_SQL = """
SELECT DISTINCT lower(aircraft_icao24) AS icao24, 'Unknown Model' AS model, 'Unknown Manufacturer' AS manufacturer,
    'Unknown Reg' AS registration
FROM stg_flights WHERE aircraft_icao24 NOTNULL"""


def insert_new_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the airport dimension and read back the inserted rows."""
    return _load_new_members(spark, data_dir, dimensions.AIRPORTS).select(
        "iata_code", *dimensions.AIRPORT_PLACEHOLDERS
    )


INSERT_NEW_AIRPORTS_SQL = (
    f"SELECT * FROM ({DISTINCT_AIRPORTS_SQL}) ANTI JOIN dim_airports USING (iata_code)"
)


def insert_new_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the airline dimension and read back the inserted rows."""
    return _load_new_members(spark, data_dir, dimensions.AIRLINES).select(
        "iata_code", "airline_name"
    )


INSERT_NEW_AIRLINES_SQL = (
    f"SELECT * FROM ({DISTINCT_AIRLINES_SQL}) ANTI JOIN dim_airlines USING (iata_code)"
)


def insert_new_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the aircraft dimension and read back the inserted rows."""
    return _load_new_members(spark, data_dir, dimensions.AIRCRAFT).select(
        "icao24", *dimensions.AIRCRAFT_PLACEHOLDERS
    )


INSERT_NEW_AIRCRAFT_SQL = (
    f"SELECT * FROM ({DISTINCT_AIRCRAFT_SQL}) ANTI JOIN dim_aircraft USING (icao24)"
)


def join_departure_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the departure airport's surrogate key for each staging row."""
    joined = schedules.with_airport_key(
        *read_tables(spark, data_dir, STG_FLIGHTS, DIM_AIRPORTS), "departure"
    )
    return joined.select(col("id").alias("staging_id"), "departure_airport_key")


JOIN_DEPARTURE_AIRPORT_SQL = f"WITH {SCHEDULE_FACTS_SQL} SELECT staging_id, departure_airport_key FROM schedule_facts"


def join_arrival_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the arrival airport's surrogate key for each staging row."""
    joined = schedules.with_airport_key(
        *read_tables(spark, data_dir, STG_FLIGHTS, DIM_AIRPORTS), "arrival"
    )
    return joined.select(col("id").alias("staging_id"), "arrival_airport_key")


JOIN_ARRIVAL_AIRPORT_SQL = f"WITH {SCHEDULE_FACTS_SQL} SELECT staging_id, arrival_airport_key FROM schedule_facts"


def join_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the airline's surrogate key for each staging row."""
    joined = schedules.with_airline_key(
        *read_tables(spark, data_dir, STG_FLIGHTS, DIM_AIRLINES)
    )
    return joined.select(col("id").alias("staging_id"), "airline_key")


JOIN_AIRLINE_SQL = (
    f"WITH {SCHEDULE_FACTS_SQL} SELECT staging_id, airline_key FROM schedule_facts"
)


def calendar_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the date key and calendar columns from each staging row's flight date."""
    attributes = dates.calendar_attributes(col("flight_date"))
    return (
        read_table(spark, data_dir, STG_FLIGHTS)
        .withColumns(attributes)
        .select("id", *attributes)
    )


_DAY_ATTRIBUTES_SQL = """strftime(t, '%Y%m%d')::BIGINT AS date_key, t::DATE AS full_date, year(t)::INT AS year,
    quarter(t)::INT AS quarter, month(t)::INT AS month, monthname(t) AS month_name, day(t)::INT AS day,
    isodow(t) > 5 AS is_weekend"""

CALENDAR_ATTRIBUTES_SQL = f"""
SELECT id, {_DAY_ATTRIBUTES_SQL}, isodow(t)::INT AS weekday_number
FROM (SELECT id, flight_date AS t FROM stg_flights)"""


def timestamp_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension row that each state message would create if it were the first of its day."""
    attributes = dates.timestamp_attributes(col("received_at"))
    return (
        read_table(spark, data_dir, STATE_MESSAGES)
        .withColumns(attributes)
        .select("msg_id", *attributes)
    )


TIMESTAMP_ATTRIBUTES_SQL = f"""
SELECT msg_id, {_DAY_ATTRIBUTES_SQL}, week(t)::INT AS week, dayname(t) AS weekday_name, hour(t)::INT AS hour,
    minute(t)::INT AS minute
FROM (SELECT msg_id, received_at AS t FROM state_messages)"""


def scan_state_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one snapshot per decoded state response with its state count, which is null without a states array."""
    snapshots = _filter_decoded(_read_snapshots(spark, data_dir))
    return snapshots.select(
        "msg_id", "received_at", array_size("states").alias("state_count")
    )


SCAN_STATE_RESPONSES_SQL = f"""
SELECT msg_id, received_at,
    if(json_type(body, '$.states') = 'ARRAY', json_array_length(body, '$.states'), NULL)::INT AS state_count
FROM {json_bodies_sql("state_messages")}"""


def filter_nonempty_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots with at least one state vector, each with its processing timestamp."""
    return states.filter_loadable_snapshots(_read_snapshots(spark, data_dir)).select(
        "msg_id", "snapshot_time"
    )


FILTER_NONEMPTY_SNAPSHOTS_SQL = (
    f"WITH {SENT_STATES_SQL} SELECT DISTINCT msg_id, snapshot_time FROM sent_states"
)


def unnest_state_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode snapshots into one typed row per state vector, before any snapshot is rejected."""
    return states.explode_states(_read_snapshots(spark, data_dir))


UNNEST_STATE_VECTORS_SQL = f"""WITH {SENT_STATES_SQL}
SELECT msg_id, snapshot_time, state_index, icao24, callsign, longitude, latitude, altitude, on_ground, velocity
FROM sent_states"""


def clean_callsign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and cleaned value of each callsign."""
    raw_callsigns = _read_snapshots(spark, data_dir).select(
        "msg_id", posexplode("states.callsign").alias("state_index", "sent")
    )
    return raw_callsigns.withColumn("callsign", codes.clean_callsign("sent"))


CLEAN_CALLSIGN_SQL = f"WITH {SENT_STATES_SQL} SELECT msg_id, state_index, v ->> 1 AS sent, callsign FROM sent_states"


def build_snapshot_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nested document for each snapshot eligible for archiving, with its states serialized as JSON."""
    snapshots = states.validate_snapshots(
        read_table(spark, data_dir, STATE_MESSAGES), require_code=False
    )
    return states.build_snapshot_documents(snapshots).withColumn(
        "states", to_json("states", {"ignoreNullFields": "false"})
    )


def append_snapshot_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the state feed as a single batch and return the appended documents."""
    warehouse = create_scratch_warehouse(spark, data_dir, LIVE_FLIGHTS)
    archive_snapshots(warehouse, read_table(spark, data_dir, STATE_MESSAGES))
    return (
        warehouse.table(LIVE_FLIGHTS)
        .read_loaded()
        .select("msg_id", "snapshot_time", "flights_count")
    )


APPEND_SNAPSHOT_DOCUMENTS_SQL = f"""WITH {SENT_STATES_SQL}
SELECT DISTINCT msg_id, snapshot_time, flights_count FROM archived_states"""


def append_position_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the state feed as a single batch and return the appended position facts."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, DIM_AIRCRAFT, DIM_DATE, FACT_FLIGHTS
    )
    load_positions(warehouse, read_table(spark, data_dir, STATE_MESSAGES))
    facts = warehouse.table(FACT_FLIGHTS).read_loaded()
    return facts.select(
        "msg_id", "state_index", "date_key", "snapshot_time", *states.MEASURE_COLUMNS
    )


APPEND_POSITION_FACTS_SQL = f"""WITH {SENT_STATES_SQL}
SELECT msg_id, state_index, strftime(snapshot_time, '%Y%m%d')::BIGINT AS date_key, snapshot_time, longitude, latitude,
    altitude, on_ground, velocity
FROM loaded_states"""


def scan_weather_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one report per decoded weather response, with its raw station, observation time and METAR text."""
    reports = _filter_decoded(
        weather.decode_reports(read_table(spark, data_dir, WEATHER_MESSAGES))
    )
    return reports.select("msg_id", "received_at", *weather.REPORT_KEY_COLUMNS, "metar")


SCAN_WEATHER_RESPONSES_SQL = f"""WITH {SENT_REPORTS_SQL}
SELECT msg_id, received_at, airport_icao, body ->> '$.time.dt' AS observation_time, metar FROM sent_reports"""


def filter_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports from the polled stations."""
    return scan_weather_responses(spark, data_dir).filter(weather.is_from_stations())


FILTER_STATIONS_SQL = f"{SCAN_WEATHER_RESPONSES_SQL} WHERE is_polled"


def flatten_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid report into typed weather columns, keeping duplicates."""
    reports = _filter_decoded(
        weather.validate_reports(read_table(spark, data_dir, WEATHER_MESSAGES))
    )
    return reports.select("msg_id", *weather.REPORT_FIELD_PATHS)


FLATTEN_WEATHER_SQL = f"WITH {SENT_REPORTS_SQL} SELECT * EXCLUDE (received_at, body, is_polled) FROM accepted_reports"


def insert_new_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the weather feed into an empty dimension and return whether each valid report was inserted or ignored."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    load_weather(warehouse, read_table(spark, data_dir, WEATHER_MESSAGES))
    return warehouse.read(WEATHER_OUTCOMES).select("msg_id", "outcome")


INSERT_NEW_WEATHER_SQL = f"""WITH {SENT_REPORTS_SQL}
SELECT msg_id, if(msg_id IN (SELECT msg_id FROM first_reports), 'inserted', 'ignored') AS outcome
FROM accepted_reports"""


def knots_to_kmh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored wind speed in knots and in km/h."""
    wind_speed_kmh = units.knots_to_kmh(col("wind_speed")).alias("wind_speed_kmh")
    return read_table(spark, data_dir, DIM_WEATHER).select(
        "weather_key", "wind_speed", wind_speed_kmh
    )


KNOTS_TO_KMH_SQL = """
SELECT weather_key, wind_speed, round_even(wind_speed * 1.852::DOUBLE * 100, 0) / 100 AS wind_speed_kmh
FROM dim_weather"""


def metres_to_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored visibility in metres and in km."""
    visibility_km = units.metres_to_km(col("visibility")).alias("visibility_km")
    return read_table(spark, data_dir, DIM_WEATHER).select(
        "weather_key", "visibility", visibility_km
    )


METRES_TO_KM_SQL = """
SELECT weather_key, visibility, round_even(visibility / 1000 * 100, 0) / 100 AS visibility_km FROM dim_weather"""
