"""Forecast of daily arrivals per airport."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    lit,
    sequence,
    weekday,
    when,
    zeroifnull,
)

from skyledger.analytics.views import operated_flights
from skyledger.operators.reuse import materialize


def daily_arrivals(staging: DataFrame) -> DataFrame:
    """Count operated flights per arrival ``airport`` and scheduled ``day``."""
    flights = operated_flights(staging).select(
        col("arrival_iata").alias("airport"),
        col("scheduled_arrival").cast("date").alias("day"),
    )
    return flights.dropna().groupBy("airport", "day").agg(count("*").alias("arrivals"))


def _network_totals_by_weekday(history: DataFrame) -> DataFrame:
    """Return each weekday's total flight weight and the weighted median of its daily totals (``usual_total``).

    Feed outages and outlier dates produce days with few flights, which carry little weight and barely affect the median.
    """
    daily_totals = history.groupBy("weekday", "day").agg(
        F.sum("arrivals").alias("total"), F.sum("weight").alias("weight")
    )
    weekday_window = Window.partitionBy("weekday")
    is_upper_half = 2 * F.sum("weight").over(weekday_window.orderBy("total")) >= F.sum(
        "weight"
    ).over(weekday_window)
    return (
        daily_totals.withColumn("upper_total", when(is_upper_half, col("total")))
        .groupBy("weekday")
        .agg(
            F.sum("weight").alias("network_weight"),
            F.min("upper_total").alias("usual_total"),
        )
    )


def forecast_arrivals(
    staging: DataFrame,
    start: date,
    days: int = 7,
    half_weight_days: float = 56.0,
    prior_flights: float = 200.0,
) -> DataFrame:
    """Forecast ``days`` days from ``start`` for every previously seen airport, alongside the actual staged arrivals.

    The forecast is the network's weighted median total for that weekday times the airport's share. All flights before
    ``start`` contribute, with a weight that is 0.5 at an age of ``half_weight_days`` and then decays with the square of
    the age. A few weeks of data give a noisy estimate of an airport's weekly seasonality, so it is shrunk towards the
    network's, with a prior strength of ``prior_flights`` flights.
    """
    daily_counts = materialize(daily_arrivals(staging))
    day = col("day")
    weight = col("arrivals") / (1 + (datediff(lit(start), day) / half_weight_days) ** 2)
    history = daily_counts.filter(day < lit(start)).withColumns(
        {"weekday": weekday(day), "weight": weight}
    )
    network_totals = materialize(_network_totals_by_weekday(history))
    airport_weekday_weights = history.groupBy("airport", "weekday").agg(
        F.sum("weight").alias("own_weight")
    )
    airport_weights = airport_weekday_weights.groupBy("airport").agg(
        F.sum("own_weight").alias("weight")
    )
    airport_days = airport_weights.select(
        "airport",
        (col("weight") / network_totals.agg(F.sum("network_weight")).scalar()).alias(
            "share"
        ),
        explode(sequence(lit(start), date_add(lit(start), days - 1))).alias("day"),
    )
    forecast_inputs = airport_days.withColumn("weekday", weekday(day)).join(
        network_totals, "weekday", "left"
    )
    forecast_inputs = forecast_inputs.join(
        airport_weekday_weights, ["airport", "weekday"], "left"
    ).join(daily_counts, ["airport", "day"], "left")

    expected_weight = col("share") * zeroifnull("network_weight")
    seasonal_factor = (zeroifnull("own_weight") + prior_flights) / (
        expected_weight + prior_flights
    )
    daily_total = coalesce(
        "usual_total", network_totals.agg(avg("usual_total")).scalar()
    )
    return forecast_inputs.select(
        "airport",
        day.alias("forecast_date"),
        zeroifnull("arrivals").alias("actual_arrivals"),
        (daily_total * col("share") * seasonal_factor).alias("predicted_arrivals"),
    )
