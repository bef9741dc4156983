"""Model features. They only use data available an hour before departure, and are never null."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dayname,
    greatest,
    hour,
    least,
    lit,
    minute,
    pmod,
)

from skyledger.analytics.enrichment import SIDES, with_weather
from skyledger.functions.codes import iata_code
from skyledger.functions.times import HOUR, minutes_between

WEATHER_LEAD_TIME = HOUR
WEATHER_VALIDITY = timedelta(hours=12)

# Half-life of a weather report's weight, in minutes.
_WEATHER_HALF_LIFE = 480

SCHEDULE_FEATURES = (
    "airline",
    "origin",
    "destination",
    "weekday",
    "time_of_day",
    "planned_hours",
)


def weather_feature_names(side: str) -> list[str]:
    """Return the weather feature names for the 'departure' or 'arrival' airport."""
    return [f"{side}_{name}" for name in ("reported", "haze", "fog", "wind", "gale")]


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to [``low``, ``high``] to limit the influence of outliers. Null becomes ``low``."""
    return least(greatest(value, lit(low)), lit(high))


def with_schedule_features(flights: DataFrame) -> DataFrame:
    """Add the ``SCHEDULE_FEATURES`` columns to a batch or streaming DataFrame."""
    departure = col("scheduled_departure")
    # Delays accumulate over the operating day, which starts at about 03:00.
    hours_into_day = pmod(hour(departure) + minute(departure) / 60 - 3, lit(24))
    return flights.withColumns(
        {
            "airline": coalesce(iata_code("airline_iata"), lit("")),
            "origin": coalesce(iata_code("departure_iata"), lit("")),
            "destination": coalesce(iata_code("arrival_iata"), lit("")),
            "weekday": coalesce(dayname(departure), lit("")),
            "time_of_day": coalesce(hours_into_day - 10, lit(0.0)) / 6,
            "planned_hours": clamp(
                minutes_between(departure, col("scheduled_arrival")) / 60, 0, 18
            ),
        }
    )


def with_weather_features(
    flights: DataFrame,
    airports: DataFrame,
    weather: DataFrame,
    sides: Sequence[str] = SIDES,
) -> DataFrame:
    """Add weather features from each airport's latest report before the lead time, decayed exponentially by its age."""
    weather_columns = ["visibility", "wind_speed"]
    enriched = with_weather(
        flights,
        airports,
        weather,
        weather_columns,
        sides,
        WEATHER_LEAD_TIME,
        WEATHER_VALIDITY,
    )
    features = {}
    for side in sides:
        report = col(f"{side}_weather")
        age_minutes = minutes_between(report["time"], col("scheduled_departure"))
        decay_weight = coalesce(F.pow(0.5, age_minutes / _WEATHER_HALF_LIFE), lit(0.0))
        severity = {
            "reported": lit(1),
            "haze": clamp((8000 - report["visibility"]) / 2000, 0, 4),
            "fog": clamp((2000 - report["visibility"]) / 500, 0, 4),
            "wind": clamp((report["wind_speed"] - 10) / 5, 0, 8),
            "gale": clamp((report["wind_speed"] - 18) / 5, 0, 8),
        }
        features |= {
            f"{side}_{name}": decay_weight * value for name, value in severity.items()
        }
    return enriched.withColumns(features).drop(*(f"{side}_weather" for side in sides))
