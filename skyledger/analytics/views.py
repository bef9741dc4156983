"""Shared deduplicated views that keep counts consistent across analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, when

from skyledger.feeds.flights import FLIGHT_KEY_COLUMNS, IATA_COLUMNS
from skyledger.feeds.weather import REPORT_KEY_COLUMNS
from skyledger.functions.codes import iata_code
from skyledger.functions.geo import GLOBAL_BBOX, row_point
from skyledger.operators.dedupe import first_per_key
from skyledger.operators.timeline import Timeline


def is_cancelled(status_column: str = "status") -> Column:
    """Return whether the status is exactly 'cancelled'. A null status evaluates to false."""
    return col(status_column).eqNullSafe("cancelled")


def fact_grain() -> Column:
    """Return the grain of a fact row: 'schedule' or 'position'."""
    return when(col("snapshot_time").isNull(), "schedule").otherwise("position")


def normalize_iata_codes(staging: DataFrame) -> DataFrame:
    """Uppercase the IATA codes in staging rows and convert empty codes to null."""
    return staging.withColumns({name: iata_code(name) for name in IATA_COLUMNS})


def get_latest_fetches(staging: DataFrame) -> DataFrame:
    """Return the latest staging row per flight, unmodified, dropping rows with no number or scheduled departure."""
    return first_per_key(
        staging.dropna(subset=list(FLIGHT_KEY_COLUMNS)),
        FLIGHT_KEY_COLUMNS,
        [desc("id")],
    )


def current_flights(staging: DataFrame) -> DataFrame:
    """Return the result of ``get_latest_fetches`` with normalized IATA codes."""
    return normalize_iata_codes(get_latest_fetches(staging))


def operated_flights(staging: DataFrame) -> DataFrame:
    """Return the current flights that were not cancelled."""
    return current_flights(staging).filter(~is_cancelled())


def get_latest_schedule_facts(facts: DataFrame) -> DataFrame:
    """Return the latest schedule fact per flight, dropping rows with no number or scheduled departure."""
    schedules = facts.filter(col("snapshot_time").isNull()).dropna(
        subset=list(FLIGHT_KEY_COLUMNS)
    )
    return first_per_key(schedules, FLIGHT_KEY_COLUMNS, [desc("flight_key")])


def filter_valid_positions(facts: DataFrame) -> DataFrame:
    """Return position facts with valid coordinates, including duplicates."""
    return facts.filter(
        col("snapshot_time").isNotNull() & GLOBAL_BBOX.contains(row_point())
    )


def track_timeline() -> Timeline:
    """Return a timeline of positions keyed by aircraft and ordered by snapshot time."""
    return Timeline.by_time(["aircraft_key"], "snapshot_time")


def get_track_points(facts: DataFrame) -> DataFrame:
    """Deduplicate valid positions by aircraft and snapshot time, keeping the lowest ``flight_key``."""
    positions = filter_valid_positions(facts).filter(col("aircraft_key").isNotNull())
    return track_timeline().without_ties(positions, "flight_key")


def distinct_reports(weather: DataFrame) -> DataFrame:
    """Deduplicate weather reports by station and observation time, keeping the lowest ``weather_key``."""
    return first_per_key(
        weather.dropna(subset=list(REPORT_KEY_COLUMNS)),
        REPORT_KEY_COLUMNS,
        ["weather_key"],
    )
