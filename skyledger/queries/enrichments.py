"""Enrichment queries that populate null warehouse columns and join flights, weather and positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.analytics import enrichment
from skyledger.plans import completion
from skyledger.queries.common import (
    CURRENT_FLIGHTS_SQL,
    DISTINCT_REPORTS_SQL,
    SCHEDULE_FACTS_SQL,
    VALID_POINT_SQL,
    distance_sql,
    read_tables,
    create_scratch_warehouse,
)
from skyledger.schemas import (
    DIM_AIRCRAFT,
    DIM_AIRPORTS,
    DIM_DATE,
    DIM_WEATHER,
    FACT_FLIGHTS,
    PRIMARY_TABLES,
    STG_FLIGHTS,
)


def complete_schedule_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aircraft key, flight date, date key, arrival delay and duration for each staging row."""
    enriched_df = enrichment.with_schedule_details(
        *read_tables(spark, data_dir, STG_FLIGHTS, DIM_AIRCRAFT, DIM_DATE)
    )
    detail_columns = (
        "aircraft_key",
        "flight_date",
        "date_key",
        "arrival_delay_min",
        "flight_duration_min",
    )
    return enriched_df.select(col("id").alias("staging_id"), *detail_columns)


COMPLETE_SCHEDULE_FACTS_SQL = """
SELECT id AS staging_id, aircraft_key, coalesce(flight_date, scheduled_departure::DATE) AS flight_date, date_key,
    arrival_delay AS arrival_delay_min,
    try_cast(if(actual_arrival >= actual_departure, date_sub('minute', actual_departure, actual_arrival), NULL) AS INT)
        AS flight_duration_min
FROM stg_flights
LEFT JOIN dim_aircraft ON icao24 = lower(aircraft_icao24)
LEFT JOIN dim_date ON full_date = coalesce(flight_date, scheduled_departure::DATE)"""


def flight_distance_co2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the route distance and distance-based CO2 estimate for each schedule fact."""
    facts_df, airports_df = read_tables(spark, data_dir, FACT_FLIGHTS, DIM_AIRPORTS)
    distances_df = enrichment.with_route_distance(
        facts_df.filter(col("snapshot_time").isNull()), airports_df
    )
    return distances_df.select("flight_key", "distance_km", "estimated_co2_kg")


FLIGHT_DISTANCE_CO2_SQL = f"""WITH sites AS (SELECT * FROM dim_airports WHERE {VALID_POINT_SQL}),
measured AS (
    SELECT flight_key, {distance_sql("d", "a")} AS distance_km
    FROM fact_flights
    LEFT JOIN sites d ON d.airport_key = departure_airport_key
    LEFT JOIN sites a ON a.airport_key = arrival_airport_key
    WHERE snapshot_time ISNULL)
SELECT *, (coalesce(distance_km, 400) * 0.15)::DECIMAL(10, 2) AS estimated_co2_kg FROM measured"""


def match_flight_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each staging row to the weather reports at its scheduled departure and arrival."""
    enriched_df = enrichment.with_weather_keys(
        *read_tables(spark, data_dir, STG_FLIGHTS, DIM_AIRPORTS, DIM_WEATHER)
    )
    weather_columns = (
        "departure_weather_key",
        "departure_observed",
        "arrival_weather_key",
        "arrival_observed",
    )
    return enriched_df.select(col("id").alias("staging_id"), *weather_columns)


MATCH_FLIGHT_WEATHER_SQL = f"""WITH {DISTINCT_REPORTS_SQL},
sides AS (
    SELECT id, true AS departs, upper(departure_iata) AS iata_code, scheduled_departure AS t FROM stg_flights
    UNION ALL SELECT id, false, upper(arrival_iata), scheduled_arrival FROM stg_flights),
matched AS (
    SELECT id, departs, weather_key, observation_time
    FROM sides JOIN dim_airports USING (iata_code)
    ASOF JOIN distinct_reports ON airport_icao = icao_code AND observation_time <= t
    WHERE t <= observation_time + INTERVAL 3 HOUR)
SELECT s.id AS staging_id, d.weather_key AS departure_weather_key, d.observation_time AS departure_observed,
    a.weather_key AS arrival_weather_key, a.observation_time AS arrival_observed
FROM stg_flights s
LEFT JOIN matched d ON d.id = s.id AND d.departs
LEFT JOIN matched a ON a.id = s.id AND NOT a.departs"""


def build_complete_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append schedule facts with all dimension keys, route distance and CO2; return the enriched columns."""
    warehouse = create_scratch_warehouse(spark, data_dir, *PRIMARY_TABLES)
    completion.build_complete_facts(warehouse)
    facts_df = warehouse.table(FACT_FLIGHTS).read_loaded()
    return facts_df.select(
        "staging_id", *completion.ENRICHED_COLUMNS, "distance_km", "estimated_co2_kg"
    )


BUILD_COMPLETE_FACTS_SQL = f"""WITH {SCHEDULE_FACTS_SQL},
sites AS (SELECT * FROM dim_airports WHERE {VALID_POINT_SQL})
SELECT staging_id, aircraft_key, flight_date, date_key, arrival_delay_min, flight_duration_min,
    departure_weather_key, arrival_weather_key, {distance_sql("d", "a")} AS distance_km,
    (coalesce(distance_km, 400) * 0.15)::DECIMAL(10, 2) AS estimated_co2_kg
FROM schedule_facts
JOIN ({COMPLETE_SCHEDULE_FACTS_SQL}) USING (staging_id)
JOIN ({MATCH_FLIGHT_WEATHER_SQL}) USING (staging_id)
LEFT JOIN sites d ON d.airport_key = departure_airport_key
LEFT JOIN sites a ON a.airport_key = arrival_airport_key"""


def complete_weather_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airport key, cloud cover and humidity for each stored weather report."""
    reports_df = enrichment.with_report_details(
        *read_tables(spark, data_dir, DIM_WEATHER, DIM_AIRPORTS)
    )
    return reports_df.select("weather_key", "airport_key", "cloud_cover", "humidity")


COMPLETE_WEATHER_DIMENSION_SQL = r"""WITH tokens AS (
    SELECT weather_key, unnest(words) AS token, generate_subscripts(words, 1) AS place
    FROM (SELECT weather_key, regexp_split_to_array(metar, '[[:space:]]+') AS words FROM dim_weather)),
observed AS (
    SELECT * FROM tokens QUALIFY NOT bool_or(token IN ('TEMPO', 'BECMG',
        'RMK')) OVER (PARTITION BY weather_key ORDER BY place)),
decoded AS (
    SELECT weather_key,
        arg_max(token[:3], list_position(['FEW', 'SCT', 'BKN', 'OVC'], token[:3]))
            FILTER (token SIMILAR TO '(FEW|SCT|BKN|OVC)\d{3}(CB|TCU)?') AS cloud_cover,
        split(replace(arg_min(token, place) FILTER (token SIMILAR TO 'M?\d\d/M?\d\d'), 'M', '-'), '/')::DOUBLE[] AS c
    FROM observed GROUP BY ALL)
SELECT weather_key, (SELECT min(a.airport_key) FROM dim_airports a WHERE icao_code = airport_icao) AS airport_key,
    d.cloud_cover, 100 * exp(17.625 * c[2] / (243.04 + c[2]) - 17.625 * c[1] / (243.04 + c[1])) AS humidity
FROM dim_weather LEFT JOIN decoded d USING (weather_key)"""


def match_positions_to_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each position fact to its scheduled flight."""
    return enrichment.position_flights(
        *read_tables(spark, data_dir, FACT_FLIGHTS, DIM_AIRCRAFT, STG_FLIGHTS)
    )


MATCH_POSITIONS_TO_FLIGHTS_SQL = f"""WITH {CURRENT_FLIGHTS_SQL},
latest AS (
    SELECT flight_key, id, c.flight_number, snapshot_time <= coalesce(actual_arrival, scheduled_arrival) AS under_way
    FROM fact_flights LEFT JOIN dim_aircraft USING (aircraft_key)
    LEFT JOIN current_flights c ON lower(aircraft_icao24) = icao24 AND c.actual_departure <= snapshot_time
    WHERE snapshot_time NOTNULL
    QUALIFY row_number() OVER (PARTITION BY flight_key ORDER BY c.actual_departure DESC, id DESC) = 1)
SELECT flight_key, if(under_way, id, NULL) AS staging_id, if(under_way, flight_number, NULL) AS flight_number
FROM latest"""


def nearest_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest airport within 50 km of each position fact."""
    return enrichment.find_nearest_airports(
        *read_tables(spark, data_dir, FACT_FLIGHTS, DIM_AIRPORTS)
    )


NEAREST_AIRPORT_SQL = f"""WITH positions AS (
    SELECT flight_key, latitude, longitude FROM fact_flights WHERE snapshot_time NOTNULL AND {VALID_POINT_SQL}),
sites AS (SELECT * FROM dim_airports WHERE {VALID_POINT_SQL}),
nearest AS (
    SELECT flight_key, airport_key, {distance_sql("p", "a")} AS distance_km
    FROM positions p JOIN sites a ON a.latitude BETWEEN p.latitude - 0.5 AND p.latitude + 0.5
    WHERE distance_km <= 50 QUALIFY row_number() OVER (PARTITION BY flight_key ORDER BY distance_km, airport_key) = 1)
SELECT flight_key, airport_key, distance_km FROM positions LEFT JOIN nearest USING (flight_key)"""
