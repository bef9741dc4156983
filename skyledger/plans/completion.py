"""Populate the columns that the base loads leave null."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.analytics import enrichment
from skyledger.plans.schedules import schedule_facts
from skyledger.schemas import (
    DIM_AIRCRAFT,
    DIM_AIRLINES,
    DIM_AIRPORTS,
    DIM_DATE,
    DIM_WEATHER,
    FACT_FLIGHTS,
    STG_FLIGHTS,
)
from skyledger.sources.warehouse import Warehouse

ENRICHED_COLUMNS = (
    "aircraft_key",
    "flight_date",
    "date_key",
    "arrival_delay_min",
    "flight_duration_min",
    "departure_weather_key",
    "arrival_weather_key",
)


def build_complete_facts(
    warehouse: Warehouse, staging: DataFrame | None = None, load: str | None = None
) -> int:
    """Append facts like ``build_schedule_facts``, adding ``ENRICHED_COLUMNS`` and a CO2 estimate based on route distance."""
    flights = warehouse.read(STG_FLIGHTS) if staging is None else staging
    airports = warehouse.read(DIM_AIRPORTS)
    flights = enrichment.with_weather_keys(
        flights, airports, warehouse.read(DIM_WEATHER)
    )
    flights = enrichment.with_schedule_details(
        flights, warehouse.read(DIM_AIRCRAFT), warehouse.read(DIM_DATE)
    )
    facts = schedule_facts(
        flights, airports, warehouse.read(DIM_AIRLINES), keep=ENRICHED_COLUMNS
    )
    return warehouse.table(FACT_FLIGHTS).append(
        enrichment.with_route_distance(facts, airports), load
    )


def complete_weather_dimension(warehouse: Warehouse) -> int:
    """Rewrite ``dim_weather`` with airport key, cloud cover and humidity, and return its row count."""
    airports = warehouse.read(DIM_AIRPORTS)
    return warehouse.table(DIM_WEATHER).rewrite(
        lambda reports: enrichment.with_report_details(reports, airports)
    )
