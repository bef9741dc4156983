"""Decoding and validation of the aircraft state feed.

Each message is a snapshot of state vectors, encoded as positional, mixed-type arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    get,
    posexplode,
    struct,
    transform,
)

from skyledger.feeds.envelope import decode, clear_valid_bodies
from skyledger.functions.codes import clean_callsign
from skyledger.functions.convert import convert, find_first_violation, check_constraints
from skyledger.functions.geo import CORRIDOR_BBOX, BoundingBox, row_point
from skyledger.operators.reuse import with_column_no_pushdown
from skyledger.schemas import DIM_AIRCRAFT, FACT_FLIGHTS

# Array index of each field in a state vector. Longitude comes before latitude.
STATE_VECTOR_INDEXES = {
    "icao24": 0,
    "callsign": 1,
    "longitude": 5,
    "latitude": 6,
    "altitude": 7,
    "on_ground": 8,
    "velocity": 9,
}
MEASURE_COLUMNS = ("longitude", "latitude", "altitude", "on_ground", "velocity")


def decode_snapshots(messages: DataFrame) -> DataFrame:
    """Add ``reason`` and ``states``, with one struct of strings per state vector. Out-of-bounds fields are null."""

    def vector_to_struct(vector: Column) -> Column:
        return struct(
            *(
                get(vector, index).alias(name)
                for name, index in STATE_VECTOR_INDEXES.items()
            )
        )

    decoded_df = decode(messages, "states: array<array<string>>", rate_limited=True)
    return with_column_no_pushdown(
        decoded_df, "states", transform("payload.states", vector_to_struct)
    ).drop("payload")


def measure_violations(state: Column) -> dict[str, Column]:
    """Map each numeric and boolean field of a state to the constraint it violates, or null if it is valid."""
    return {
        name: check_constraints(state[name], FACT_FLIGHTS.columns[name])
        for name in MEASURE_COLUMNS
    }


def state_violations(state: Column) -> dict[str, Column]:
    """Extend ``measure_violations`` with the aircraft dimension's constraints on the transponder code."""
    icao24_violation = check_constraints(
        state["icao24"], DIM_AIRCRAFT.columns["icao24"], required=True
    )
    return {"icao24": icao24_violation, **measure_violations(state)}


def validate_snapshots(messages: DataFrame, require_code: bool) -> DataFrame:
    """Decode snapshots and set a rejection ``reason`` on those containing an invalid state.

    The fact table requires a valid transponder code in every state (``require_code``); the archive does not.
    """
    snapshots_df = decode_snapshots(messages)
    violation = find_first_violation(
        col("states"), state_violations if require_code else measure_violations
    )
    return clear_valid_bodies(
        with_column_no_pushdown(snapshots_df, "reason", coalesce("reason", violation))
    )


def filter_loadable_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Return the non-empty decoded snapshots that were not rejected, with ``received_at`` as ``snapshot_time``."""
    valid_df = snapshots_df.filter(col("reason").isNull() & (array_size("states") > 0))
    return valid_df.select(
        "msg_id", col("received_at").alias("snapshot_time"), "states"
    )


def _cast_state_columns(state: Column) -> dict[str, Column]:
    measures = {
        name: convert(state[name], FACT_FLIGHTS.columns[name])
        for name in MEASURE_COLUMNS
    }
    return {
        "icao24": state["icao24"],
        "callsign": clean_callsign(state["callsign"]),
        **measures,
    }


def explode_states(snapshots_df: DataFrame) -> DataFrame:
    """Explode loadable snapshots into one typed row per state, with ``state_index``. ``icao24`` is not normalized."""
    states_df = filter_loadable_snapshots(snapshots_df).select(
        "msg_id", "snapshot_time", posexplode("states").alias("state_index", "s")
    )
    return states_df.withColumns(_cast_state_columns(col("s"))).drop("s")


def build_snapshot_documents(snapshots_df: DataFrame) -> DataFrame:
    """Build one nested archive document per loadable snapshot, preserving the order of its states."""

    def to_archive_record(state: Column) -> Column:
        typed_columns = _cast_state_columns(state)
        return struct(
            *(
                typed_columns[name].alias(name)
                for name in ("icao24", "callsign", "longitude", "latitude")
            ),
            typed_columns["altitude"].alias("baro_altitude"),
            *(typed_columns[name].alias(name) for name in ("velocity", "on_ground")),
        )

    return filter_loadable_snapshots(snapshots_df).withColumns(
        {
            "flights_count": array_size("states"),
            "states": transform("states", to_archive_record),
        }
    )


def filter_states_in_box(
    messages: DataFrame, bbox: BoundingBox = CORRIDOR_BBOX
) -> DataFrame:
    """Return the states within ``bbox``. An invalid coordinate drops only that state, not the whole snapshot."""
    return explode_states(decode_snapshots(messages)).filter(bbox.contains(row_point()))
