"""Load the airport, airline and aircraft dimensions. Loads are insert-only and never update existing members."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, explode, lit, lower, min_by, upper

from skyledger.functions.times import load_time
from skyledger.operators.dedupe import first_per_key
from skyledger.operators.reuse import materialize_measuring
from skyledger.operators.together import run_concurrently
from skyledger.schemas import (
    DIM_AIRCRAFT,
    DIM_AIRLINES,
    DIM_AIRPORTS,
    STG_FLIGHTS,
    TableSpec,
)
from skyledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Default attribute values for members inferred from a schedule, used until they are curated.
AIRPORT_PLACEHOLDERS = {
    "airport_name": "Unknown Airport",
    "city": "Unknown City",
    "country": "Unknown Country",
}
AIRCRAFT_PLACEHOLDERS = {
    "model": "Unknown Model",
    "manufacturer": "Unknown Manufacturer",
    "registration": "Unknown Reg",
}


def airport_codes(staging: DataFrame) -> DataFrame:
    """Unpivot departure and arrival codes into ``iata_code`` in a single scan, keeping duplicates."""
    return staging.select(
        explode(array("departure_iata", "arrival_iata")).alias("iata_code")
    )


def filter_named_airlines(staging: DataFrame) -> DataFrame:
    """Return the staging rows with both an airline code and a name, as required to create an airline member."""
    return staging.select(
        "id", upper("airline_iata").alias("iata_code"), "airline_name"
    ).dropna()


def airport_candidates(staging: DataFrame) -> DataFrame:
    """Build one placeholder member per airport code in staging."""
    codes = (
        airport_codes(staging)
        .dropna()
        .select(upper("iata_code").alias("iata_code"))
        .distinct()
    )
    return codes.withColumns(
        {name: lit(value) for name, value in AIRPORT_PLACEHOLDERS.items()}
    )


def airline_candidates(staging: DataFrame) -> DataFrame:
    """Build one member per airline code in staging, using the name from the row with the lowest id."""
    return (
        filter_named_airlines(staging)
        .groupBy("iata_code")
        .agg(min_by("airline_name", "id").alias("airline_name"))
    )


def aircraft_candidates(staging: DataFrame) -> DataFrame:
    """Build one placeholder member per transponder code in staging, with ``first_seen`` set to the load time."""
    codes = staging.select(lower("aircraft_icao24").alias("icao24")).dropna().distinct()
    placeholders = {name: lit(value) for name, value in AIRCRAFT_PLACEHOLDERS.items()}
    return codes.withColumns({**placeholders, "first_seen": load_time()})


@dataclass(frozen=True)
class StagedDimension:
    """A dimension loaded from staging: its table spec, natural key and function for building candidate members."""

    spec: TableSpec
    code: str
    candidates: Callable[[DataFrame], DataFrame]


AIRPORTS = StagedDimension(DIM_AIRPORTS, "iata_code", airport_candidates)
AIRLINES = StagedDimension(DIM_AIRLINES, "iata_code", airline_candidates)
AIRCRAFT = StagedDimension(DIM_AIRCRAFT, "icao24", aircraft_candidates)


@dataclass(frozen=True)
class MemberCounts:
    """Counts of a dimension's candidate members found in staging and of those inserted."""

    candidates: int
    inserted: int


def build_dimensions(
    warehouse: Warehouse,
    staging: DataFrame | None = None,
    dimensions: Sequence[StagedDimension] = (AIRPORTS, AIRLINES, AIRCRAFT),
) -> dict[str, MemberCounts]:
    """Insert the missing dimension members referenced by ``staging`` (by default all of ``stg_flights``)."""
    source = warehouse.read(STG_FLIGHTS) if staging is None else staging

    def load_dimension(dimension: StagedDimension) -> tuple[str, MemberCounts]:
        candidates, metrics = materialize_measuring(
            dimension.candidates(source), members=count("*")
        )
        inserted_count = warehouse.table(dimension.spec).insert_missing(
            candidates, [dimension.code]
        )
        log.info(
            "%s: %d candidates, %d of them new",
            dimension.spec.name,
            metrics["members"],
            inserted_count,
        )
        return dimension.spec.name, MemberCounts(metrics["members"], inserted_count)

    return dict(
        run_concurrently(
            warehouse.spark,
            *(partial(load_dimension, dimension) for dimension in dimensions),
        )
    )


def get_first_seen_aircraft(states: DataFrame) -> DataFrame:
    """Return one member per aircraft in ``states``, with the callsign (even if null) and time of its first state."""
    normalized = states.withColumn("icao24", lower("icao24"))
    first_states = first_per_key(
        normalized, ["icao24"], ["msg_id", "snapshot_time", "state_index", "callsign"]
    )
    return first_states.select(
        "icao24", "callsign", col("snapshot_time").alias("first_seen")
    )


def insert_new_aircraft(warehouse: Warehouse, members: DataFrame) -> int:
    """Insert the ``members`` with a new transponder code and return the inserted row count."""
    return warehouse.table(DIM_AIRCRAFT).insert_missing(members, ["icao24"])
