"""Constraint checks and audits."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, lower, struct

from skyledger.quality import audits, constraints, guard
from skyledger.queries.common import (
    CALENDAR_SQL,
    CODED_FLIGHTS_SQL,
    SENT_FLIGHTS_SQL,
    SENT_REPORTS_SQL,
    SENT_STATES_SQL,
    read_feeds,
    read_tables,
    create_scratch_warehouse,
)
from skyledger.schemas import (
    DIM_AIRCRAFT,
    DIM_AIRLINES,
    DIM_AIRPORTS,
    DIM_WEATHER,
    DIMENSION_TABLES,
    FACT_FLIGHTS,
    FLIGHT_RESPONSES,
    LIVE_FLIGHTS,
    PRIMARY_TABLES,
    STATE_MESSAGES,
    STG_FLIGHTS,
    WEATHER_MESSAGES,
    TableSpec,
)
from skyledger.sources.dataset import read_table


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the natural keys that a plain append would duplicate in each of the five dimensions."""
    warehouse = create_scratch_warehouse(spark, data_dir, *PRIMARY_TABLES)
    return constraints.find_natural_key_collisions(
        warehouse, read_table(spark, data_dir, WEATHER_MESSAGES)
    )


CHECK_UNIQUE_KEYS_SQL = f"""WITH {SENT_REPORTS_SQL}, {CALENDAR_SQL},
pool(table_name, key_text, is_stored) AS (
    SELECT 'dim_airports', iata_code, true FROM dim_airports
    UNION ALL SELECT 'dim_airports', upper(code), false
        FROM (SELECT departure_iata AS code FROM stg_flights UNION SELECT arrival_iata FROM stg_flights)
    UNION ALL SELECT 'dim_airlines', iata_code, true FROM dim_airlines
    UNION ALL SELECT 'dim_airlines', upper(airline_iata), false FROM stg_flights GROUP BY airline_iata
    UNION ALL SELECT 'dim_aircraft', icao24, true FROM dim_aircraft
    UNION ALL SELECT 'dim_aircraft', lower(aircraft_icao24), false FROM stg_flights GROUP BY aircraft_icao24
    UNION ALL SELECT 'dim_date', full_date::VARCHAR, true FROM dim_date
    UNION ALL SELECT 'dim_date', full_date::VARCHAR, false FROM calendar
    UNION ALL SELECT 'dim_weather', airport_icao || strftime(observation_time, ' %Y-%m-%d %H:%M:%S'), true
        FROM dim_weather
    UNION ALL SELECT 'dim_weather', airport_icao || strftime(observation_time, ' %Y-%m-%d %H:%M:%S'), false
        FROM sent_reports)
SELECT table_name, key_text, count(*) FILTER (is_stored) AS stored_rows,
    count(*) FILTER (NOT is_stored) AS candidate_rows
FROM pool WHERE key_text NOTNULL GROUP BY ALL HAVING count(*) > 1"""


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows whose foreign keys have no matching dimension row."""
    return constraints.orphaned_rows(
        create_scratch_warehouse(spark, data_dir, *PRIMARY_TABLES)
    )


CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {row_key} AS row_key, {column} AS missing_key
    FROM {table} WHERE {column} NOTNULL AND {column} NOT IN (SELECT #1 FROM {dimension})"""
    for table, row_key, column, dimension in [
        ("fact_flights", "flight_key", "departure_airport_key", "dim_airports"),
        ("fact_flights", "flight_key", "arrival_airport_key", "dim_airports"),
        ("fact_flights", "flight_key", "departure_weather_key", "dim_weather"),
        ("fact_flights", "flight_key", "arrival_weather_key", "dim_weather"),
        ("fact_flights", "flight_key", "airline_key", "dim_airlines"),
        ("fact_flights", "flight_key", "aircraft_key", "dim_aircraft"),
        ("fact_flights", "flight_key", "date_key", "dim_date"),
        ("dim_weather", "weather_key", "airport_key", "dim_airports"),
    ]
)


def enforce_keys_on_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five valid and invalid loads against a warehouse with dimensions but no facts, and report their row counts."""
    warehouse = create_scratch_warehouse(spark, data_dir, *DIMENSION_TABLES)
    reports = []
    facts, weather, staging = read_tables(
        spark, data_dir, FACT_FLIGHTS, DIM_WEATHER, STG_FLIGHTS
    )

    def run_load(load_name: str, spec: TableSpec, df: DataFrame) -> None:
        counts = (
            *astuple(guard.validate_and_append(warehouse, spec, df, load_name)),
            warehouse.read(spec).count(),
        )
        reports.append(
            struct(lit(load_name), *(lit(count).cast("bigint") for count in counts))
        )

    run_load("facts", FACT_FLIGHTS, facts)
    run_load(
        "mended",
        FACT_FLIGHTS,
        facts.join(
            guard.violations_table(warehouse, FACT_FLIGHTS).read(),
            "flight_key",
            "left_anti",
        ),
    )
    run_load("replay", FACT_FLIGHTS, facts)
    run_load("weather", DIM_WEATHER, weather.drop("weather_key"))
    aircraft_codes = staging.select(lower("aircraft_icao24").alias("icao24")).dropna()
    run_load(
        "aircraft",
        DIM_AIRCRAFT,
        aircraft_codes.join(warehouse.read(DIM_AIRCRAFT), "icao24", "left_anti"),
    )
    columns = (
        "load_name",
        "offered_rows",
        "repeated_rows",
        "orphan_rows",
        "written_rows",
        "table_rows",
    )
    return spark.tvf.inline(array(*reports)).toDF(*columns)


ENFORCE_KEYS_ON_WRITE_SQL = """WITH facts AS (
    SELECT count(*) AS n, count(*) FILTER (
        departure_airport_key NOTNULL AND departure_airport_key NOT IN (SELECT airport_key FROM dim_airports)
        OR arrival_airport_key NOTNULL AND arrival_airport_key NOT IN (SELECT airport_key FROM dim_airports)
        OR departure_weather_key NOTNULL AND departure_weather_key NOT IN (SELECT weather_key FROM dim_weather)
        OR arrival_weather_key NOTNULL AND arrival_weather_key NOT IN (SELECT weather_key FROM dim_weather)
        OR airline_key NOTNULL AND airline_key NOT IN (SELECT airline_key FROM dim_airlines)
        OR aircraft_key NOTNULL AND aircraft_key NOT IN (SELECT aircraft_key FROM dim_aircraft)
        OR date_key NOTNULL AND date_key NOT IN (SELECT date_key FROM dim_date)) AS orphans
    FROM fact_flights),
weather AS (
    SELECT count(*) AS n, count(*) FILTER (airport_icao NOTNULL AND observation_time NOTNULL) AS repeats,
        count(*) FILTER (airport_key NOTNULL AND airport_key NOT IN (SELECT airport_key FROM dim_airports)) AS orphans,
        if(repeats + orphans = 0, n, 0) AS written
    FROM dim_weather),
aircraft AS (
    SELECT count(*) AS n, count(*) FILTER (uses > 1) AS repeats, if(repeats = 0, n, 0) AS written
    FROM (SELECT count(*) OVER (PARTITION BY lower(aircraft_icao24)) AS uses FROM stg_flights
          WHERE aircraft_icao24 NOTNULL AND lower(aircraft_icao24) NOT IN (SELECT icao24 FROM dim_aircraft)))
SELECT 'facts' AS load_name, n AS offered_rows, 0 AS repeated_rows, orphans AS orphan_rows,
    if(orphans = 0, n, 0) AS written_rows, written_rows AS table_rows FROM facts
UNION ALL SELECT 'mended', n - orphans, if(orphans = 0, n, 0), 0, if(orphans = 0, 0, n - orphans), n - orphans
    FROM facts
UNION ALL SELECT 'replay', n, n - orphans, orphans, 0, n - orphans FROM facts
UNION ALL SELECT 'weather', n, repeats, orphans, written, n + written FROM weather
UNION ALL SELECT 'aircraft', n, repeats, 0, written, written + (SELECT count(*) FROM dim_aircraft) FROM aircraft"""


def check_column_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw feed values that violate the warehouse's type, length, range or not-null constraints."""
    return constraints.find_domain_violations(read_feeds(spark, data_dir))


CHECK_COLUMN_DOMAINS_SQL = f"""WITH {SENT_FLIGHTS_SQL}, {SENT_STATES_SQL}, {SENT_REPORTS_SQL}
SELECT 'flights' AS feed, msg_id, flight_index AS record_index, column_name, rule FROM flight_faults
UNION ALL SELECT 'states', msg_id, state_index, column_name, rule FROM state_faults
UNION ALL SELECT 'weather', msg_id, 0, column_name, rule FROM report_faults
UNION ALL SELECT 'weather', msg_id, 0, 'temperature', 'overflow'
    FROM sent_reports WHERE abs(round(temperature, 2)) >= 1000
UNION ALL SELECT 'weather', msg_id, 0, 'wind_speed', 'overflow' FROM sent_reports
    WHERE abs(round(wind_speed * 1.852, 2)) >= 10000
UNION ALL SELECT 'weather', msg_id, 0, 'visibility', 'overflow' FROM sent_reports
    WHERE abs(round(visibility / 1000, 2)) >= 10000"""


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows processed by each load step."""
    tables = read_tables(
        spark, data_dir, FLIGHT_RESPONSES, STATE_MESSAGES, STG_FLIGHTS, DIM_WEATHER
    )
    return audits.step_row_counts(*tables)


LOAD_ROW_COUNTS_SQL = f"""WITH {SENT_FLIGHTS_SQL}, {SENT_STATES_SQL}
SELECT 'flights_received' AS step, count(*) AS row_count FROM sent_flights
UNION ALL SELECT 'flights_deduplicated', count(DISTINCT (msg_id, flight_number, scheduled_departure)) FROM sent_flights
UNION ALL SELECT 'states_received', count(*) FROM sent_states
UNION ALL SELECT 'airport_candidates', count(DISTINCT code)
    FROM (SELECT unnest([departure_iata, arrival_iata]) AS code FROM stg_flights)
UNION ALL SELECT 'airline_candidates', count(DISTINCT airline_iata) FROM stg_flights WHERE airline_name NOTNULL
UNION ALL SELECT 'aircraft_candidates', count(DISTINCT aircraft_icao24) FROM stg_flights
UNION ALL SELECT 'schedule_facts', count(*) FROM stg_flights
UNION ALL SELECT 'weather_read', count(*) FROM dim_weather"""


def reconcile_archive_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the archive with the position facts to find snapshots that were skipped or loaded twice."""
    return audits.reconcile_archive(
        *read_tables(spark, data_dir, LIVE_FLIGHTS, FACT_FLIGHTS)
    )


RECONCILE_ARCHIVE_POSITIONS_SQL = """
SELECT snapshot_time, count(states) AS documents, coalesce(max(len(states)), 0)::INT AS archived_states,
    count(flight_key) AS position_facts,
    CASE WHEN documents = 0 THEN 'facts_only' WHEN position_facts = 0 THEN 'archive_only'
        WHEN archived_states <> position_facts THEN 'count_differs' WHEN documents > 1 THEN 'archive_repeated'
        ELSE 'match' END AS verdict
FROM (SELECT * FROM live_flights UNION ALL BY NAME SELECT * FROM fact_flights WHERE snapshot_time NOTNULL)
GROUP BY snapshot_time"""


def unmatched_dimension_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged codes missing from their dimension, with the number of rows that would get a null foreign key."""
    return audits.find_unmatched_codes(
        *read_tables(
            spark, data_dir, STG_FLIGHTS, DIM_AIRPORTS, DIM_AIRLINES, DIM_AIRCRAFT
        )
    )


UNMATCHED_DIMENSION_CODES_SQL = """WITH unmatched AS (
    SELECT 'departure' AS role, upper(departure_iata) AS code, ingestion_date
        FROM stg_flights ANTI JOIN dim_airports ON iata_code = upper(departure_iata)
    UNION ALL SELECT 'arrival', upper(arrival_iata), ingestion_date
        FROM stg_flights ANTI JOIN dim_airports ON iata_code = upper(arrival_iata)
    UNION ALL SELECT 'airline', upper(airline_iata), ingestion_date
        FROM stg_flights ANTI JOIN dim_airlines ON iata_code = upper(airline_iata)
    UNION ALL SELECT 'aircraft', lower(aircraft_icao24), ingestion_date
        FROM stg_flights ANTI JOIN dim_aircraft ON icao24 = lower(aircraft_icao24))
SELECT role, code, count(*) AS staged_rows, min(ingestion_date) AS first_ingested, max(ingestion_date) AS last_ingested
FROM unmatched WHERE code NOTNULL GROUP BY ALL"""


def airline_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airline names ignored by first-write-wins loading, classified as renames or spelling variants."""
    return audits.find_airline_name_conflicts(
        *read_tables(spark, data_dir, STG_FLIGHTS, DIM_AIRLINES)
    )


AIRLINE_NAME_CONFLICTS_SQL = """
SELECT iata_code, s.airline_name AS staged_name, a.airline_name AS stored_name, count(*) AS staged_rows,
    min(ingestion_date) AS first_ingested, max(ingestion_date) AS last_ingested,
    if(upper(trim(s.airline_name, ' ')) = upper(trim(a.airline_name, ' ')), 'spelling', 'rename') AS kind
FROM stg_flights s JOIN dim_airlines a ON iata_code = upper(airline_iata)
WHERE s.airline_name <> a.airline_name GROUP BY ALL"""


def dedupe_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flight number and departure time pairs shared by multiple airlines, which deduplication would merge."""
    return audits.find_dedupe_key_collisions(read_table(spark, data_dir, STG_FLIGHTS))


DEDUPE_KEY_COLLISIONS_SQL = f"""WITH {CODED_FLIGHTS_SQL}
SELECT flight_number, scheduled_departure, string_agg(DISTINCT airline_iata, ',' ORDER BY airline_iata) AS airlines,
    count(DISTINCT (departure_iata, arrival_iata)) FILTER (departure_iata NOTNULL AND arrival_iata NOTNULL) AS routes,
    count(*) AS staged_rows
FROM coded_flights WHERE flight_number NOTNULL AND scheduled_departure NOTNULL
GROUP BY ALL HAVING count(DISTINCT airline_iata) > 1"""
