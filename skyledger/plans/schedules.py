"""Build schedule facts from staged flights: in full, incrementally, or end to end from raw responses."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, upper

from skyledger.functions.codes import HUB_AIRPORT
from skyledger.functions.units import (
    CO2_KG_PER_KM,
    DEFAULT_DISTANCE_KM,
    estimated_co2_kg,
)
from skyledger.operators.lookup import dedupe_by_code, lookup
from skyledger.plans.dimensions import MemberCounts, build_dimensions
from skyledger.plans.staging import LoadReport, stage_flights
from skyledger.schemas import DIM_AIRLINES, DIM_AIRPORTS, FACT_FLIGHTS, STG_FLIGHTS
from skyledger.sources.warehouse import Warehouse

_INCREMENT_PREFIX = "staging-through-"


def with_airport_key(staging: DataFrame, airports: DataFrame, role: str) -> DataFrame:
    """Add the surrogate key of the 'departure' or 'arrival' airport. The key is null for a null or unmatched code."""
    members = dedupe_by_code(airports, "iata_code", "airport_key")
    return lookup(
        staging,
        upper(f"{role}_iata"),
        members,
        "iata_code",
        {f"{role}_airport_key": "airport_key"},
    )


def with_airline_key(staging: DataFrame, airlines: DataFrame) -> DataFrame:
    """Add the airline's surrogate key. The key is null for a null or unmatched code."""
    members = dedupe_by_code(airlines, "iata_code", "airline_key")
    return lookup(
        staging,
        upper("airline_iata"),
        members,
        "iata_code",
        {"airline_key": "airline_key"},
    )


def schedule_facts(
    staging: DataFrame,
    airports: DataFrame,
    airlines: DataFrame,
    distance_km: float = DEFAULT_DISTANCE_KM,
    co2_kg_per_km: float = CO2_KG_PER_KM,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build one fact per staging row, without assigning ``flight_key``. ``keep`` lists extra columns to pass through."""
    keyed_flights = with_airport_key(
        with_airport_key(staging, airports, "departure"), airports, "arrival"
    )
    return with_airline_key(keyed_flights, airlines).select(
        col("id").alias("staging_id"),
        *(name for name in STG_FLIGHTS.lineage if name in staging.columns),
        "flight_number",
        col("status").alias("flight_status"),
        "departure_airport_key",
        "arrival_airport_key",
        "airline_key",
        "scheduled_departure",
        "actual_departure",
        col("departure_delay").alias("departure_delay_min"),
        estimated_co2_kg(lit(distance_km), co2_kg_per_km).alias("estimated_co2_kg"),
        *keep,
    )


def with_dimension_codes(
    facts: DataFrame, airports: DataFrame, airlines: DataFrame
) -> DataFrame:
    """Join schedule facts to their dimensions to add the airport codes and the airline's code and name."""
    for role in ("departure", "arrival"):
        facts = lookup(
            facts,
            col(f"{role}_airport_key"),
            airports,
            "airport_key",
            {f"{role}_iata": "iata_code"},
        )
    airline_columns = {"airline_iata": "iata_code", "airline_name": "airline_name"}
    return lookup(facts, col("airline_key"), airlines, "airline_key", airline_columns)


def build_schedule_facts(
    warehouse: Warehouse,
    staging: DataFrame | None = None,
    load: str | None = None,
    distance_km: float = DEFAULT_DISTANCE_KM,
    co2_kg_per_km: float = CO2_KG_PER_KM,
) -> int:
    """Append a fact for each row of ``staging`` (by default all of ``stg_flights``) and return the appended row count.

    Every build appends facts, even for rows that an earlier build processed. Only a retry with the same
    ``load`` name is a no-op. Use ``load_new_staging`` to process each row exactly once.
    """
    source = warehouse.read(STG_FLIGHTS) if staging is None else staging
    dimensions = warehouse.read(DIM_AIRPORTS), warehouse.read(DIM_AIRLINES)
    return warehouse.table(FACT_FLIGHTS).append(
        schedule_facts(source, *dimensions, distance_km, co2_kg_per_km), load
    )


@dataclass(frozen=True)
class StarLoadReport:
    """Row counts for one load of the dimensions and the fact table."""

    members: dict[str, MemberCounts]
    facts: int


def load_new_staging(warehouse: Warehouse) -> StarLoadReport:
    """Incrementally load dimension members and facts from unprocessed staging loads.

    The fact load's name records the last staging load processed, so this high-water mark is committed atomically
    with the facts. Staging is pruned by load number, so late-arriving rows with low ids or old times are not missed.
    """
    staging_table = warehouse.table(STG_FLIGHTS)
    fact_table = warehouse.table(FACT_FLIGHTS)
    incremental_loads = [
        name for name in fact_table.loads() if name.startswith(_INCREMENT_PREFIX)
    ]
    high_water_mark = (
        int(incremental_loads[-1].removeprefix(_INCREMENT_PREFIX))
        if incremental_loads
        else -1
    )
    latest_load_no = max(staging_table.loads().values(), default=0)
    if latest_load_no <= high_water_mark:
        return StarLoadReport({}, 0)
    new_rows = staging_table.read().filter(
        col("load_no").between(high_water_mark + 1, latest_load_no)
    )
    member_counts = build_dimensions(warehouse, new_rows)
    return StarLoadReport(
        member_counts,
        build_schedule_facts(
            warehouse, new_rows, f"{_INCREMENT_PREFIX}{latest_load_no}"
        ),
    )


def load_flights(
    warehouse: Warehouse,
    responses: DataFrame,
    arrival_airport: str | None = HUB_AIRPORT,
    load: str | None = None,
) -> tuple[LoadReport, StarLoadReport]:
    """Stage raw schedule responses, then load the dimensions and the fact table."""
    return stage_flights(warehouse, responses, arrival_airport, load), load_new_staging(
        warehouse
    )
