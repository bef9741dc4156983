"""Graph analytics on the route network. Flights are aggregated to routes before any iterative algorithm runs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, date_sub, explode, lit

from skyledger.analytics.flights import MIN_CONNECTION_TIME
from skyledger.analytics.views import operated_flights
from skyledger.functions.codes import HUB_AIRPORT
from skyledger.functions.times import interval
from skyledger.operators.graph import (
    connected_components,
    shortest_path_costs,
    pagerank,
)
from skyledger.operators.lookup import join_lookup
from skyledger.operators.reuse import materialize

MAX_JOURNEY_DURATION = timedelta(hours=48)


def build_flight_edges(staging: DataFrame) -> DataFrame:
    """Return operated flights as edges from ``source`` to ``target``, dropping those missing either airport."""
    flights = operated_flights(staging).withColumnsRenamed(
        {"departure_iata": "source", "arrival_iata": "target"}
    )
    return flights.dropna(subset=["source", "target"])


def compute_airport_pagerank(staging: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each airport's PageRank, weighting routes by flight count."""
    flights = build_flight_edges(staging).filter(col("source") != col("target"))
    routes = flights.groupBy("source", "target").agg(count("*").alias("weight"))
    return pagerank(routes, damping).withColumnRenamed("node", "airport")


def find_airline_components(staging: DataFrame) -> DataFrame:
    """Return each airport's connected component, and its size, within each airline's route network."""
    flights = build_flight_edges(staging).filter(col("airline_iata").isNotNull())
    components = connected_components(flights, ["airline_iata"])
    sizes = components.groupBy("airline_iata", "component").agg(
        count("*").alias("component_size")
    )
    with_sizes = join_lookup(components, sizes, ["airline_iata", "component"])
    return with_sizes.select(
        "airline_iata", col("node").alias("airport"), "component", "component_size"
    )


def compute_min_legs_to_hub(staging: DataFrame, hub: str = HUB_AIRPORT) -> DataFrame:
    """Compute the minimum number of legs to ``hub`` per day and airport, using that day's flights; null if no path."""
    day = col("scheduled_departure").cast("date").alias("service_date")
    routes = materialize(
        build_flight_edges(staging)
        .select(day, "source", col("target").alias("airport"))
        .distinct()
    )
    airports = routes.select(
        "service_date", explode(array("source", "airport")).alias("airport")
    )

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        inbound = join_lookup(routes, frontier, ["service_date", "airport"])
        return inbound.select(
            "service_date",
            col("source").alias("airport"),
            (col("legs") + 1).alias("legs"),
        )

    legs = shortest_path_costs(
        airports.filter(col("airport") == hub).withColumn("legs", lit(0)),
        "legs",
        expand_frontier,
    )
    return airports.distinct().join(legs, ["service_date", "airport"], "left")


def find_earliest_arrivals(
    staging: DataFrame,
    hub: str = HUB_AIRPORT,
    min_layover: timedelta = MIN_CONNECTION_TIME,
    horizon: timedelta = MAX_JOURNEY_DURATION,
) -> DataFrame:
    """Find the earliest arrival at every other reachable airport for each date of departure from ``hub``.

    Connections take at least ``min_layover``, and journeys must end less than ``horizon`` after the start of that
    date. All dates are solved together. There is one label per date and airport, so the join does not fan out.
    """
    departure = col("scheduled_departure")
    arrival = col("scheduled_arrival")
    start_date = col("start_date")
    flights = build_flight_edges(staging).filter(arrival > departure)
    min_arrival = F.min(arrival).alias("scheduled_arrival")
    services = flights.groupBy(col("source").alias("airport"), "target", departure).agg(
        min_arrival
    )
    start_dates = array(
        *(date_sub(departure.cast("date"), days) for days in range(horizon.days + 1))
    )
    candidates = services.withColumn("start_date", explode(start_dates))
    timetable = materialize(
        candidates.filter(
            arrival < start_date.cast("timestamp_ntz") + interval(horizon)
        )
    )
    label_cols = [
        start_date,
        col("target").alias("airport"),
        arrival.alias("earliest_arrival"),
    ]

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        outbound = join_lookup(timetable, frontier, ["start_date", "airport"])
        return outbound.filter(
            departure >= col("earliest_arrival") + interval(min_layover)
        ).select(*label_cols)

    first_legs = timetable.filter(
        (col("airport") == hub) & (departure.cast("date") == start_date)
    ).select(*label_cols)
    return shortest_path_costs(first_legs, "earliest_arrival", expand_frontier).filter(
        col("airport") != hub
    )
