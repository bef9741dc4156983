"""Delay reports by airline and route."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    percentile,
    percentile_approx,
    row_number,
    trunc,
    unix_date,
)

from skyledger.analytics.views import (
    current_flights,
    get_latest_schedule_facts,
    is_cancelled,
)
from skyledger.functions.units import is_late


def compute_monthly_punctuality(facts: DataFrame, airlines: DataFrame) -> DataFrame:
    """Compute flight count, cancellations, on-time rate and mean departure delay per known airline and month."""
    delay = col("departure_delay_min")
    month = trunc(col("scheduled_departure").cast("date"), "month").alias("month_start")
    measures = {
        "flights": count("*"),
        "cancelled": count_if(is_cancelled("flight_status")),
        "measured": count(delay),
        "on_time_share": avg((~is_late(delay)).cast("int")),
        "mean_delay_min": avg(delay),
    }
    monthly = get_latest_schedule_facts(facts).groupBy("airline_key", month)
    monthly = monthly.agg(*(expr.alias(name) for name, expr in measures.items()))
    return monthly.join(airlines, "airline_key").select(
        "airline_key", "month_start", "airline_name", *measures
    )


def find_most_delayed_routes(
    staging: DataFrame, top_n: int = 3, min_flights: int = 5
) -> DataFrame:
    """Return the ``top_n`` origins by mean arrival delay for each arrival airport.

    The median is exact. It is computed from a per-route histogram of delay minutes, so memory use scales with the
    number of distinct delay values rather than the number of flights.
    """
    route_keys = ["arrival_iata", "departure_iata"]
    delays = current_flights(staging).select(*route_keys, "arrival_delay").dropna()
    histogram = delays.groupBy(*route_keys, "arrival_delay").count()
    routes = histogram.groupBy(*route_keys).agg(
        F.sum("count").alias("flights"),
        (F.sum(col("arrival_delay") * col("count")) / F.sum("count")).alias(
            "mean_delay_min"
        ),
        percentile("arrival_delay", 0.5, col("count")).alias("median_delay_min"),
    )
    airport_window = Window.partitionBy("arrival_iata")
    rank_window = airport_window.orderBy(
        desc("mean_delay_min"), desc("flights"), "departure_iata"
    )
    ranked = routes.filter(col("flights") >= min_flights).withColumn(
        "place", row_number().over(rank_window)
    )
    return ranked.filter(col("place") <= top_n).select(
        "arrival_iata",
        "place",
        "departure_iata",
        "flights",
        "mean_delay_min",
        "median_delay_min",
    )


def compute_delay_trend(staging: DataFrame) -> DataFrame:
    """Compute each airline's daily and trailing 7-day mean departure delay."""
    day = col("scheduled_departure").cast("date").alias("departure_date")
    flights = current_flights(staging).dropna(
        subset=["airline_iata", "departure_delay"]
    )
    daily = flights.groupBy("airline_iata", day).agg(
        count("*").alias("flights"), F.sum("departure_delay").alias("total")
    )
    window_7d = (
        Window.partitionBy("airline_iata")
        .orderBy(unix_date("departure_date"))
        .rangeBetween(-6, 0)
    )
    return daily.select(
        "airline_iata",
        "departure_date",
        "flights",
        (col("total") / col("flights")).alias("mean_delay_min"),
        F.sum("flights").over(window_7d).alias("flights_7d"),
        (F.sum("total").over(window_7d) / F.sum("flights").over(window_7d)).alias(
            "mean_delay_7d"
        ),
    )


def compute_delay_percentiles(
    staging: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate p50, p90 and p99 arrival delay per airport from mergeable sketches, within relative ``rank_error``."""
    flights = (
        current_flights(staging)
        .select(col("arrival_iata").alias("airport"), "arrival_delay")
        .dropna()
    )
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        "arrival_delay", [p / 100 for p in percentiles], round(1 / rank_error)
    )
    airport_stats = flights.groupBy("airport").agg(
        count("*").alias("flights"), estimates.alias("estimates")
    )
    percentile_columns = (
        col("estimates")[index].alias(f"p{p}") for index, p in enumerate(percentiles)
    )
    return airport_stats.select("airport", "flights", *percentile_columns)
