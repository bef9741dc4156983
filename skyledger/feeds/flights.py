"""Decoding and validation of the schedule feed. Each response is a page of nested flight records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, struct, transform, upper

from skyledger.feeds.envelope import decode, length_or_zero, clear_valid_bodies
from skyledger.functions.codes import iata_code
from skyledger.functions.convert import convert, find_first_violation, check_constraints
from skyledger.operators.dedupe import dedupe_array_by_key
from skyledger.operators.reuse import with_column_no_pushdown
from skyledger.schemas import STG_FLIGHTS

_PAYLOAD_SCHEMA = """data: array<struct<
    flight_date: string,
    flight_status: string,
    flight: struct<number: string>,
    airline: struct<name: string, iata: string>,
    aircraft: struct<icao24: string>,
    departure: struct<iata: string, scheduled: string, actual: string, delay: string>,
    arrival: struct<iata: string, scheduled: string, actual: string, delay: string>>>"""

# Maps each staging column to its JSON path in a flight record.
FLIGHT_FIELD_PATHS = {
    "flight_date": "flight_date",
    "flight_number": "flight.number",
    "airline_name": "airline.name",
    "airline_iata": "airline.iata",
    "aircraft_icao24": "aircraft.icao24",
    "departure_iata": "departure.iata",
    "arrival_iata": "arrival.iata",
    "scheduled_departure": "departure.scheduled",
    "actual_departure": "departure.actual",
    "scheduled_arrival": "arrival.scheduled",
    "actual_arrival": "arrival.actual",
    "departure_delay": "departure.delay",
    "arrival_delay": "arrival.delay",
    "status": "flight_status",
}
IATA_COLUMNS = ("airline_iata", "departure_iata", "arrival_iata")

# Natural key that identifies a flight across fetches.
FLIGHT_KEY_COLUMNS = ("flight_number", "scheduled_departure")


def decode_pages(responses: DataFrame) -> DataFrame:
    """Add ``reason`` and ``flights``, an array of flattened flights with their index and raw staging column values."""

    def flatten(flight: Column, index: Column) -> Column:
        fields = (
            reduce(Column.getField, path.split("."), flight).alias(name)
            for name, path in FLIGHT_FIELD_PATHS.items()
        )
        return struct(index.alias("flight_index"), *fields)

    decoded_df = decode(responses, _PAYLOAD_SCHEMA)
    return with_column_no_pushdown(
        decoded_df, "flights", transform("payload.data", flatten)
    ).drop("payload")


def normalize_codes(flight: Column) -> Column:
    """Normalize the IATA codes of a flattened flight."""
    return reduce(
        lambda acc, name: acc.withField(name, iata_code(flight[name])),
        IATA_COLUMNS,
        flight,
    )


def flight_violations(flight: Column) -> dict[str, Column]:
    """Map each staging column to the constraint that a flattened flight violates, or null if the value is valid."""
    return {
        name: check_constraints(flight[name], STG_FLIGHTS.columns[name])
        for name in FLIGHT_FIELD_PATHS
    }


def cast_flight_columns(flight: Column) -> list[Column]:
    """Cast the string fields of a flattened flight to the staging column types."""
    return [
        convert(flight[name], STG_FLIGHTS.columns[name]).alias(name)
        for name in FLIGHT_FIELD_PATHS
    ]


def filter_by_arrival_airport(flights: Column, airport: str) -> Column:
    """Filter a page's flights to those arriving at ``airport`` (case-insensitive)."""
    return F.filter(
        flights, lambda flight: upper(flight["arrival_iata"]) == airport.upper()
    )


def without_repeats(flights: Column) -> Column:
    """Deduplicate a page's flights by number and scheduled departure (compared as a string), keeping the first."""
    return dedupe_array_by_key(
        flights,
        lambda flight: struct(
            *(flight[name].alias(name) for name in FLIGHT_KEY_COLUMNS)
        ),
    )


def validate_pages(responses: DataFrame, arrival_airport: str | None) -> DataFrame:
    """Filter, deduplicate and validate each page's flights using array functions to avoid a shuffle.

    ``received`` is the page's flight count before filtering, and ``flights`` holds the flights to stage. If any of
    them violates the staging schema, the whole page is rejected with a ``reason`` such as 'too_long:flight_number'.
    """
    filtered_flights = (
        col("flights")
        if arrival_airport is None
        else filter_by_arrival_airport(col("flights"), arrival_airport)
    )
    pages_df = decode_pages(responses).withColumn(
        "received", length_or_zero(col("flights"))
    )
    pages_df = with_column_no_pushdown(
        pages_df,
        "flights",
        transform(without_repeats(filtered_flights), normalize_codes),
    )
    violation = find_first_violation(col("flights"), flight_violations)
    return clear_valid_bodies(
        with_column_no_pushdown(pages_df, "reason", coalesce("reason", violation))
    )


def build_staging_rows(pages_df: DataFrame) -> DataFrame:
    """Explode the pages that passed validation into one typed staging row per flight."""
    flights_df = pages_df.filter(col("reason").isNull()).select(
        "msg_id", "received_at", explode("flights").alias("f")
    )
    return flights_df.select(
        "msg_id",
        "f.flight_index",
        col("received_at").alias("ingestion_date"),
        *cast_flight_columns(col("f")),
    )
