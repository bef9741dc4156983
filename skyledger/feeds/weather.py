"""Decoding and validation of the weather feed. Each message is one station's decoded METAR report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from skyledger.feeds.envelope import decode, clear_valid_bodies
from skyledger.functions.convert import convert, check_constraints
from skyledger.functions.units import knots_to_kmh, metres_to_km
from skyledger.operators.reuse import with_column_no_pushdown
from skyledger.schemas import DIM_WEATHER, STG_WEATHER

# Paris (two airports), London, Amsterdam and Madrid.
POLLED_STATIONS = ("LFPG", "LFPO", "EGLL", "EHAM", "LEMD")

_PAYLOAD_SCHEMA = """station: string, time: struct<dt: string>, raw: string,
    temperature: struct<value: string>, altimeter: struct<value: string>, wind_speed: struct<value: string>,
    wind_direction: struct<value: string>, visibility: struct<value: string>"""

# Maps each weather column to its JSON path in a report.
REPORT_FIELD_PATHS = {
    "airport_icao": "station",
    "observation_time": "time.dt",
    "temperature": "temperature.value",
    "pressure": "altimeter.value",
    "wind_speed": "wind_speed.value",
    "wind_direction": "wind_direction.value",
    "visibility": "visibility.value",
    "metar": "raw",
}
MEASURE_COLUMNS = (
    "temperature",
    "pressure",
    "wind_speed",
    "wind_direction",
    "visibility",
)

# Natural key of a report.
REPORT_KEY_COLUMNS = ("airport_icao", "observation_time")

# Maps each source measure to its column in the cleaned table and its unit conversion.
METRIC_MEASURES = {
    "temperature": ("temperature", lambda celsius: celsius),
    "wind_speed": ("wind_speed_kmh", knots_to_kmh),
    "visibility": ("visibility_km", metres_to_km),
}


def decode_reports(messages_df: DataFrame) -> DataFrame:
    """Add ``reason`` and the weather columns as raw strings."""
    fields = {name: col(f"payload.{path}") for name, path in REPORT_FIELD_PATHS.items()}
    return decode(messages_df, _PAYLOAD_SCHEMA).withColumns(fields).drop("payload")


def is_from_stations(stations: Sequence[str] = POLLED_STATIONS) -> Column:
    """Return whether a decoded report's station exactly matches one of ``stations``."""
    return col("airport_icao").isin(list(stations))


def report_violations() -> dict[str, Column]:
    """Map each key and measure column of a decoded report to the constraint it violates, or null if it is valid."""
    return {
        name: check_constraints(col(name), DIM_WEATHER.columns[name])
        for name in (*REPORT_KEY_COLUMNS, *MEASURE_COLUMNS)
    }


def validate_reports(messages_df: DataFrame) -> DataFrame:
    """Decode and validate reports, and cast their columns to the weather dimension's types.

    In addition to the envelope's rejection reasons, ``reason`` can be 'station', 'time' or 'measure'.
    """
    violations = report_violations()
    rejection_reason = (
        when(violations["airport_icao"].isNotNull(), "station")
        .when(violations["observation_time"].isNotNull(), "time")
        .when(
            coalesce(*(violations[name] for name in MEASURE_COLUMNS)).isNotNull(),
            "measure",
        )
    )
    reports_df = with_column_no_pushdown(
        decode_reports(messages_df), "reason", coalesce("reason", rejection_reason)
    )
    typed_columns = {
        name: convert(col(name), DIM_WEATHER.columns[name])
        for name in REPORT_FIELD_PATHS
    }
    return clear_valid_bodies(reports_df.withColumns(typed_columns))


def to_metric_value(measure: str, value: Column) -> Column:
    """Convert a reading to the cleaned table's unit and decimal type, returning null on overflow."""
    column_name, to_metric = METRIC_MEASURES[measure]
    return to_metric(value).try_cast(STG_WEATHER.columns[column_name])


def overflows_metric_type(measure: str, value: Column) -> Column:
    """Return whether a converted reading overflows its decimal type in the cleaned table."""
    return value.isNotNull() & to_metric_value(measure, value).isNull()
