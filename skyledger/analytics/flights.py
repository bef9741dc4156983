"""Flight-level analytics on staging rows: status history, codeshares and connections."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from skyledger.analytics.views import current_flights, operated_flights
from skyledger.feeds.flights import FLIGHT_KEY_COLUMNS
from skyledger.functions.times import interval
from skyledger.operators.lookup import join_lookup
from skyledger.operators.reuse import materialize
from skyledger.operators.skew import HOT_KEY_ROWS, split_hot_keys
from skyledger.operators.time_joins import count_events_in_window
from skyledger.operators.timeline import Timeline

MIN_CONNECTION_TIME = timedelta(minutes=45)
MAX_CONNECTION_TIME = timedelta(minutes=180)

_FETCH_ORDER = ("ingestion_date", "id")


def build_status_history(staging: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Build an SCD Type 2 history: one row per flight and status period, with its validity range and fetch count.

    Most flights have only a few fetches and need a single shuffle. Hot keys with at least ``hot_rows`` fetches,
    e.g. from a stuck collector, are spread across many tasks to avoid skew.
    """
    fetches = staging.dropna(subset=list(FLIGHT_KEY_COLUMNS)).select(
        *FLIGHT_KEY_COLUMNS, *_FETCH_ORDER, "status"
    )
    regular, hot = split_hot_keys(fetches, FLIGHT_KEY_COLUMNS, hot_rows)
    return (
        _build_status_periods(regular)
        if hot is None
        else _build_status_periods(regular).unionByName(
            _build_status_periods_sliced(hot)
        )
    )


def _build_status_periods(fetches: DataFrame) -> DataFrame:
    flight_window = Window.partitionBy(*FLIGHT_KEY_COLUMNS).orderBy(*_FETCH_ORDER)
    unbounded_window = flight_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = fetches.withColumns(
        {
            "place": row_number().over(flight_window),
            "end": count("*").over(unbounded_window) + 1,
            "same": col("status").eqNullSafe(lag("status").over(flight_window)),
        }
    )
    return numbered.filter((col("place") == 1) | ~col("same")).select(
        *FLIGHT_KEY_COLUMNS,
        row_number().over(flight_window).alias("period_no"),
        "status",
        col("ingestion_date").alias("valid_from"),
        lead("ingestion_date").over(flight_window).alias("valid_to"),
        (coalesce(lead("place").over(flight_window), "end") - col("place")).alias(
            "fetches"
        ),
    )


def _build_status_periods_sliced(fetches: DataFrame) -> DataFrame:
    # Range partitions stay balanced even if many fetches share a timestamp. Materializing pins their boundaries.
    sliced = fetches.repartitionByRange(*FLIGHT_KEY_COLUMNS, *_FETCH_ORDER).withColumn(
        "part", spark_partition_id()
    )
    timeline = Timeline(FLIGHT_KEY_COLUMNS, _FETCH_ORDER, col("part"))
    runs = timeline.runs(
        materialize(sliced),
        ["status", "part"],
        lambda a, b: a["status"].eqNullSafe(b["status"]),
    )
    periods = runs.select(*FLIGHT_KEY_COLUMNS, "first.*", "rows")
    return timeline.with_next(
        timeline.running_sum(periods, "period_no", lit(1)), "ingestion_date"
    ).select(
        *FLIGHT_KEY_COLUMNS,
        col("period_no").cast("int"),
        "status",
        col("ingestion_date").alias("valid_from"),
        col("next.ingestion_date").alias("valid_to"),
        col("rows").alias("fetches"),
    )


def find_codeshares(staging: DataFrame) -> DataFrame:
    """Find flights that share a route and schedule, and identify each group's operating flight.

    The operating flight has the lowest staging id among those with an aircraft, or the lowest overall if none has one.
    """
    group_keys = [
        "departure_iata",
        "arrival_iata",
        "scheduled_departure",
        "scheduled_arrival",
    ]
    flights = current_flights(staging).dropna(subset=group_keys)
    id_with_aircraft = when(col("aircraft_icao24") != "", col("id"))
    groups = flights.groupBy(*group_keys).agg(
        coalesce(F.min(id_with_aircraft), F.min("id")).alias("operating_id"),
        count("*").alias("group_size"),
    )
    codeshares = join_lookup(flights, groups.filter(col("group_size") > 1), group_keys)
    return codeshares.select(
        col("id").alias("staging_id"), "flight_number", "operating_id", "group_size"
    )


def connections(
    staging: DataFrame,
    min_layover: timedelta = MIN_CONNECTION_TIME,
    max_layover: timedelta = MAX_CONNECTION_TIME,
) -> DataFrame:
    """Count the connecting departures within each arrival's layover window, in total and on the same airline."""
    columns = (
        "id",
        "airline_iata",
        "departure_iata",
        "arrival_iata",
        "scheduled_departure",
        "scheduled_arrival",
    )
    flights = materialize(operated_flights(staging).select(*columns))
    departures = flights.select(
        "airline_iata",
        col("departure_iata").alias("airport"),
        col("scheduled_departure").alias("time"),
    )
    # Exclude self-matches: bad schedule data can put a flight's departure after its own arrival at the same airport.
    self_layover = col("scheduled_departure") - col("scheduled_arrival")
    in_window = self_layover.between(interval(min_layover), interval(max_layover))
    is_self_match = (col("departure_iata") == col("arrival_iata")) & in_window
    arrivals = flights.select(
        col("id").alias("staging_id"),
        "airline_iata",
        col("arrival_iata").alias("airport"),
        col("scheduled_arrival").alias("time"),
        when(is_self_match, 1).otherwise(0).alias("itself"),
    ).dropna(subset=["airport", "time"])

    keys_by_metric = {
        "connections": ["airport"],
        "same_airline": ["airport", "airline_iata"],
    }
    counts = count_events_in_window(
        arrivals, departures, keys_by_metric, "time", min_layover, max_layover
    )
    adjusted_counts = (
        greatest(col(name) - col("itself"), lit(0)).alias(name)
        for name in keys_by_metric
    )
    return counts.select("staging_id", "airport", *adjusted_counts)
