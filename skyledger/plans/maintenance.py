"""Maintenance jobs that rewrite a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, greatest, lit, lower, min_by

from skyledger.schemas import DIM_AIRCRAFT, DIM_WEATHER, FACT_FLIGHTS, LIVE_FLIGHTS
from skyledger.sources.warehouse import Warehouse


def without_schedule_copies(facts: DataFrame) -> DataFrame:
    """Deduplicate schedule rows, keeping the lowest key and adding ``copies_removed``. All position rows are kept."""
    dedupe_columns = [name for name in FACT_FLIGHTS.columns if name != "flight_key"]
    lineage_columns = [
        name for name in FACT_FLIGHTS.lineage if name != "copies_removed"
    ]
    grouped = facts.filter(col("snapshot_time").isNull()).groupBy(*dedupe_columns)
    schedules = grouped.agg(
        F.min("flight_key").alias("flight_key"),
        *(min_by(name, "flight_key").alias(name) for name in lineage_columns),
        (count("*") - 1).alias("copies_removed"),
    )
    positions = facts.filter(col("snapshot_time").isNotNull()).withColumn(
        "copies_removed", lit(0)
    )
    return schedules.unionByName(positions, allowMissingColumns=True)


def compact_schedule_facts(warehouse: Warehouse) -> int:
    """Rewrite the fact table without the duplicates from repeated builds and return the remaining row count."""
    return warehouse.table(FACT_FLIGHTS).rewrite(without_schedule_copies)


def without_repeated_documents(archive: DataFrame) -> DataFrame:
    """Deduplicate identical documents, keeping the lowest ``msg_id`` and adding ``copies_removed``."""
    grouped = archive.groupBy(*LIVE_FLIGHTS.columns)
    return grouped.agg(
        F.min("msg_id").alias("msg_id"), (count("*") - 1).alias("copies_removed")
    )


def compact_snapshot_archive(warehouse: Warehouse) -> int:
    """Rewrite the archive without the duplicates from replays and return the remaining document count."""
    return warehouse.table(LIVE_FLIGHTS).rewrite(without_repeated_documents)


def compact_weather(warehouse: Warehouse) -> int:
    """Compact the weather stream's many small loads into files clustered by time, so later loads read only a few."""
    return warehouse.table(DIM_WEATHER).rewrite(
        lambda reports: reports, DIM_WEATHER.ranged_by
    )


def with_updated_last_seen(
    aircraft: DataFrame, facts: DataFrame, archive: DataFrame
) -> DataFrame:
    """Advance ``last_seen`` to the time of each aircraft's latest position fact or archived state."""
    positions = facts.filter(col("snapshot_time").isNotNull())
    latest_in_facts = positions.groupBy("aircraft_key").agg(
        F.max("snapshot_time").alias("in_facts")
    )
    states = archive.select("snapshot_time", explode("states.icao24").alias("icao24"))
    latest_in_archive = states.groupBy(lower("icao24").alias("icao24")).agg(
        F.max("snapshot_time").alias("in_archive")
    )
    joined = aircraft.join(latest_in_facts, "aircraft_key", "left").join(
        latest_in_archive, "icao24", "left"
    )
    return joined.withColumn(
        "last_seen", greatest("last_seen", "in_facts", "in_archive")
    ).select(*aircraft.columns)


def update_last_seen(warehouse: Warehouse) -> int:
    """Update ``last_seen`` in ``dim_aircraft`` and return the dimension's row count."""
    facts = warehouse.read(FACT_FLIGHTS)
    archive = warehouse.read(LIVE_FLIGHTS)
    return warehouse.table(DIM_AIRCRAFT).rewrite(
        lambda aircraft: with_updated_last_seen(aircraft, facts, archive)
    )
