"""Unit conversions, the CO2 estimate and the punctuality threshold."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import rint

KMH_PER_KNOT = 1.852
METRES_PER_KM = 1000.0

# Short-haul emission factor per passenger, and the fallback distance for flights with no route distance.
CO2_KG_PER_KM = 0.15
DEFAULT_DISTANCE_KM = 400.0

# A flight is late if it is delayed by at least this many minutes.
LATE_THRESHOLD_MINUTES = 15


def round_hundredths(value: Column) -> Column:
    """Round to two decimal places in double arithmetic: multiply by 100, round half to even, divide by 100.

    ``round`` and ``bround`` use the decimal representation and give different results for values such as 0.545.
    """
    return rint(value * 100) / 100


def knots_to_kmh(knots: Column) -> Column:
    """Convert wind speed from knots to km/h, rounded to two decimal places."""
    return round_hundredths(knots * KMH_PER_KNOT)


def metres_to_km(metres: Column) -> Column:
    """Convert visibility from metres to km, rounded to two decimal places."""
    return round_hundredths(metres / METRES_PER_KM)


def estimated_co2_kg(distance_km: Column, kg_per_km: float = CO2_KG_PER_KM) -> Column:
    """Estimate the CO2 per passenger for a distance, cast to the fact table's decimal type."""
    return (distance_km * kg_per_km).cast("decimal(10,2)")


def is_late(delay_minutes: Column) -> Column:
    """Check whether a delay meets the late threshold. Returns null for a null delay."""
    return delay_minutes >= LATE_THRESHOLD_MINUTES
