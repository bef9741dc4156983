"""Queries that run a maintenance job on a scratch warehouse and return the result."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, desc, lit

from skyledger.analytics.views import fact_grain
from skyledger.operators.dedupe import first_per_key
from skyledger.plans import current_flights, maintenance, positions
from skyledger.plans.layout import FACT_LOOKUP_KEYS, LookupLayout
from skyledger.queries.common import (
    LOAD_BOUNDARIES,
    read_tables,
    create_scratch_warehouse,
    split_by_ingestion,
)
from skyledger.schemas import (
    DIM_AIRCRAFT,
    DIM_DATE,
    DIM_WEATHER,
    FACT_FLIGHTS,
    LIVE_FLIGHTS,
    STG_FLIGHTS,
)
from skyledger.sources.dataset import read_table
from skyledger.sources.files import create_scratch_dir


def merge_current_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged rows into the current flights table in three batches; return each flight's latest version."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    batches = split_by_ingestion(
        read_table(spark, data_dir, STG_FLIGHTS), *LOAD_BOUNDARIES
    )
    for batch_number, batch_df in enumerate(batches, start=1):
        current_flights.merge_current_flights(
            warehouse, batch_df, f"fetches-{batch_number}"
        )
    return current_flights.current_flights_table(warehouse).read()


MERGE_CURRENT_FLIGHTS_SQL = """
SELECT flight_number, scheduled_departure, id AS staging_id, status, actual_departure, actual_arrival, departure_delay,
    arrival_delay, count(*) OVER flight AS versions
FROM stg_flights WHERE flight_number NOTNULL AND scheduled_departure NOTNULL
WINDOW flight AS (PARTITION BY flight_number, scheduled_departure) QUALIFY id = max(id) OVER flight"""


def compact_schedule_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the fact table's schedule rows; return each remaining row with its count of removed duplicates."""
    warehouse = create_scratch_warehouse(spark, data_dir, FACT_FLIGHTS)
    maintenance.compact_schedule_facts(warehouse)
    return warehouse.read(FACT_FLIGHTS).select(
        "flight_key", fact_grain().alias("grain"), "copies_removed"
    )


COMPACT_SCHEDULE_FACTS_SQL = """
SELECT flight_key, 'schedule' AS grain, copies_removed FROM (
    SELECT * EXCLUDE (flight_key), min(flight_key) AS flight_key, count(*) - 1 AS copies_removed
    FROM fact_flights WHERE snapshot_time ISNULL GROUP BY ALL)
UNION ALL SELECT flight_key, 'position', 0 FROM fact_flights WHERE snapshot_time NOTNULL"""


def compact_snapshot_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the snapshot archive; return each remaining document with its count of removed duplicates."""
    warehouse = create_scratch_warehouse(spark, data_dir, LIVE_FLIGHTS)
    maintenance.compact_snapshot_archive(warehouse)
    state_count = array_size("states.on_ground").alias("state_count")
    return warehouse.read(LIVE_FLIGHTS).select(
        "snapshot_time", "flights_count", state_count, "copies_removed"
    )


COMPACT_SNAPSHOT_ARCHIVE_SQL = """
SELECT snapshot_time, flights_count, len(states)::INT AS state_count, count(*) - 1 AS copies_removed
FROM live_flights GROUP BY snapshot_time, flights_count, states"""


def update_aircraft_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update ``last_seen`` in the aircraft dimension from the latest snapshots; return all rows with a change flag."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, DIM_AIRCRAFT, FACT_FLIGHTS, LIVE_FLIGHTS
    )
    previous_last_seen = warehouse.read(DIM_AIRCRAFT).select(
        "aircraft_key", col("last_seen").alias("seen_before")
    )
    maintenance.update_last_seen(warehouse)
    is_changed = ~col("last_seen").eqNullSafe(col("seen_before"))
    aircraft = warehouse.read(DIM_AIRCRAFT).join(previous_last_seen, "aircraft_key")
    return aircraft.select(
        "aircraft_key", "icao24", "last_seen", is_changed.alias("changed")
    )


UPDATE_AIRCRAFT_LAST_SEEN_SQL = """
WITH archived AS (SELECT snapshot_time, unnest(states).icao24 AS code FROM live_flights),
latest AS (
    SELECT *, greatest(last_seen, (SELECT max(snapshot_time) FROM fact_flights f WHERE f.aircraft_key = a.aircraft_key),
        (SELECT max(snapshot_time) FROM archived WHERE lower(code) = icao24)) AS seen
    FROM dim_aircraft a)
SELECT aircraft_key, icao24, seen AS last_seen, seen IS DISTINCT FROM latest.last_seen AS changed FROM latest"""


def backfill_positions_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill archived snapshots that have no facts; return the new facts joined to their dimensions."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, LIVE_FLIGHTS, FACT_FLIGHTS, DIM_AIRCRAFT, DIM_DATE
    )
    positions.backfill_positions(warehouse)
    facts = warehouse.table(FACT_FLIGHTS).read_loaded()
    return positions.with_aircraft_and_date(
        facts, warehouse.read(DIM_AIRCRAFT), warehouse.read(DIM_DATE)
    ).select(
        "snapshot_time",
        "state_index",
        "icao24",
        "full_date",
        "latitude",
        "longitude",
        "altitude",
        "velocity",
        "on_ground",
    )


BACKFILL_POSITIONS_FROM_ARCHIVE_SQL = """
WITH missed AS (SELECT DISTINCT * FROM live_flights ANTI JOIN fact_flights USING (snapshot_time))
SELECT snapshot_time, (place - 1)::INT AS state_index, lower(s.icao24) AS icao24, snapshot_time::DATE AS full_date,
    s.latitude, s.longitude, s.baro_altitude AS altitude, s.velocity, s.on_ground
FROM (SELECT snapshot_time, unnest(states) AS s, generate_subscripts(states, 1) AS place FROM missed)
WHERE s.icao24 NOTNULL"""


def layout_for_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write facts and weather in the lookup layout; query each column's most frequent key and a week at one station."""
    layout = LookupLayout(spark, create_scratch_dir(spark, "layout").uri)
    layout.write(*read_tables(spark, data_dir, FACT_FLIGHTS, DIM_WEATHER))

    facts = layout.facts()
    key_counts = (
        facts.unpivot([], list(FACT_LOOKUP_KEYS), "lookup", "value")
        .dropna()
        .groupBy("lookup", "value")
        .count()
    )
    # Collects only one row per column. Filtering on literals enables predicate pushdown and data skipping.
    top_keys = first_per_key(key_counts, ["lookup"], [desc("count"), "value"]).collect()
    lookup_dfs = [
        facts.filter(col(name) == value).select(lit(name), "flight_key")
        for name, value, _ in top_keys
    ]
    reports = layout.reports("LFPG", datetime(2026, 12, 8), datetime(2026, 12, 15))
    return reduce(
        DataFrame.union, lookup_dfs, reports.select(lit("weather"), "weather_key")
    ).toDF("lookup", "row_key")


LAYOUT_FOR_LOOKUPS_SQL = """WITH uses AS (
    UNPIVOT fact_flights ON date_key, airline_key, aircraft_key, departure_airport_key, arrival_airport_key
    INTO NAME lookup VALUE held),
busiest AS (
    SELECT lookup, held FROM uses GROUP BY lookup, held
    QUALIFY row_number() OVER (PARTITION BY lookup ORDER BY count(*) DESC, held) = 1)
SELECT lookup, flight_key AS row_key FROM uses SEMI JOIN busiest USING (lookup, held)
UNION ALL SELECT 'weather', weather_key FROM dim_weather
WHERE airport_icao = 'LFPG' AND observation_time >= '2026-12-08' AND observation_time < '2026-12-15'"""
