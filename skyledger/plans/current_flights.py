"""Maintain a table of the latest version of each flight through incremental upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from skyledger.feeds.flights import FLIGHT_KEY_COLUMNS
from skyledger.schemas import STG_FLIGHTS, TableSpec
from skyledger.sources.upsert import UpsertTable
from skyledger.sources.warehouse import Warehouse

_TRACKED_COLUMNS = (
    "status",
    "actual_departure",
    "actual_arrival",
    "departure_delay",
    "arrival_delay",
)

CURRENT_FLIGHTS = TableSpec(
    "current_flights",
    {
        **STG_FLIGHTS.pick(*FLIGHT_KEY_COLUMNS),
        "staging_id": "bigint",
        **STG_FLIGHTS.pick(*_TRACKED_COLUMNS),
        "versions": "bigint",
    },
)


def current_flights_table(warehouse: Warehouse) -> UpsertTable:
    """Return the upsert table holding each flight's latest values (by staging id) and its count of staged ``versions``."""
    return UpsertTable(warehouse.table(CURRENT_FLIGHTS), FLIGHT_KEY_COLUMNS)


def merge_current_flights(warehouse: Warehouse, staging: DataFrame, load: str) -> int:
    """Upsert a load of staging rows and return the number of flights affected.

    The row with the highest staging id is kept, regardless of load order. Merging the same ``load`` again is a no-op.
    """
    keyed_flights = staging.dropna(subset=list(FLIGHT_KEY_COLUMNS))
    updates = keyed_flights.select(
        *FLIGHT_KEY_COLUMNS,
        *_TRACKED_COLUMNS,
        col("id").alias("staging_id"),
        lit(1).alias("versions"),
    )
    aggregations = [
        F.max("staging_id").alias("staging_id"),
        *(max_by(name, "staging_id").alias(name) for name in _TRACKED_COLUMNS),
        F.sum("versions").alias("versions"),
    ]
    return current_flights_table(warehouse).merge(
        updates, aggregations, load, time_column="scheduled_departure"
    )
