"""Enrichments that populate columns left null by the base loads and link position facts to scheduled flights."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, upper, when

from skyledger.analytics.views import get_latest_fetches, filter_valid_positions
from skyledger.functions import metar
from skyledger.functions.geo import GLOBAL_BBOX, great_circle_km, row_point
from skyledger.functions.times import interval, minutes_between
from skyledger.functions.units import (
    CO2_KG_PER_KM,
    DEFAULT_DISTANCE_KM,
    estimated_co2_kg,
)
from skyledger.operators.lookup import dedupe_by_code, lookup
from skyledger.operators.spatial import with_nearest_airport
from skyledger.operators.time_joins import as_of_join

SIDES = ("departure", "arrival")
WEATHER_REPORT_VALIDITY = timedelta(hours=3)
AIRPORT_RADIUS_KM = 50.0


def with_schedule_details(
    staging: DataFrame, aircraft: DataFrame, dates: DataFrame
) -> DataFrame:
    """Add the aircraft key, date key, arrival delay and flight duration to staging rows."""
    departure = col("actual_departure")
    arrival = col("actual_arrival")
    flights = staging.withColumns(
        {
            "flight_date": coalesce(
                "flight_date", col("scheduled_departure").cast("date")
            ),
            "arrival_delay_min": col("arrival_delay"),
            "flight_duration_min": when(
                arrival >= departure, minutes_between(departure, arrival)
            ).try_cast("int"),
        }
    )
    aircraft = dedupe_by_code(aircraft, "icao24", "aircraft_key")
    dates = dedupe_by_code(dates, "full_date", "date_key")
    flights = lookup(
        flights,
        lower("aircraft_icao24"),
        aircraft,
        "icao24",
        {"aircraft_key": "aircraft_key"},
    )
    return lookup(
        flights, col("flight_date"), dates, "full_date", {"date_key": "date_key"}
    )


def with_route_distance(
    facts: DataFrame, airports: DataFrame, co2_kg_per_km: float = CO2_KG_PER_KM
) -> DataFrame:
    """Set great-circle distance and CO2 on schedule facts. CO2 uses the default distance if the distance is null."""
    locations = airports.filter(GLOBAL_BBOX.contains(row_point())).select(
        "airport_key", row_point().alias("point")
    )
    for side in SIDES:
        facts = lookup(
            facts, col(f"{side}_airport_key"), locations, "airport_key", {side: "point"}
        )
    enriched = facts.withColumn(
        "distance_km", great_circle_km(col("departure"), col("arrival"))
    ).drop(*SIDES)
    distance_or_default = coalesce("distance_km", lit(DEFAULT_DISTANCE_KM))
    return enriched.withColumn(
        "estimated_co2_kg", estimated_co2_kg(distance_or_default, co2_kg_per_km)
    )


def with_weather_station(
    flights: DataFrame, airports: DataFrame, side: str
) -> DataFrame:
    """Add ``<side>_station``, the weather station of the 'departure' or 'arrival' airport."""
    stations = dedupe_by_code(airports, "iata_code", "airport_key", "icao_code")
    return lookup(
        flights,
        upper(f"{side}_iata"),
        stations,
        "iata_code",
        {f"{side}_station": "icao_code"},
    )


def with_weather(
    flights: DataFrame,
    airports: DataFrame,
    weather: DataFrame,
    columns: Sequence[str] = (),
    sides: Sequence[str] = SIDES,
    lead_time: timedelta | None = None,
    max_report_age: timedelta = WEATHER_REPORT_VALIDITY,
) -> DataFrame:
    """Add a ``<side>_weather`` struct with the key, ``time`` and ``columns`` of the report as of the scheduled time.

    The as-of join picks the station's latest report that is at most ``max_report_age`` old, never a future one.
    If ``lead_time`` is set, all sides are instead joined as of that long before the scheduled departure.
    """
    for side in sides:
        if lead_time is None:
            as_of_time = col(f"scheduled_{side}")
        else:
            as_of_time = col("scheduled_departure") - interval(lead_time)
        flights = with_weather_station(flights, airports, side).withColumn(
            f"{side}_asked_at", as_of_time
        )
    reports = weather.select(
        col("airport_icao").alias("key"),
        col("observation_time").alias("time"),
        "weather_key",
        *columns,
    )
    join_keys = {
        f"{side}_weather": (f"{side}_station", f"{side}_asked_at") for side in sides
    }
    matched = as_of_join(
        flights,
        reports,
        join_keys,
        prefer=-col("weather_key"),
        tolerance=max_report_age,
    )
    return matched.drop(
        *(name for key_columns in join_keys.values() for name in key_columns)
    )


def with_weather_keys(
    staging: DataFrame, airports: DataFrame, weather: DataFrame
) -> DataFrame:
    """Add ``<side>_weather_key`` and ``<side>_observed`` for the scheduled departure and arrival."""
    df = with_weather(staging, airports, weather)
    for side in SIDES:
        report = col(f"{side}_weather")
        df = df.withColumns(
            {
                f"{side}_weather_key": report["weather_key"],
                f"{side}_observed": report["time"],
            }
        )
    return df.drop(*(f"{side}_weather" for side in SIDES))


def with_report_details(weather: DataFrame, airports: DataFrame) -> DataFrame:
    """Set the airport key on stored weather reports and parse cloud cover and humidity from the METAR text."""
    stations = dedupe_by_code(airports, "icao_code", "airport_key")
    reports = weather.drop("airport_key").withColumn(
        "observed", metar.extract_observation(col("metar"))
    )
    enriched = lookup(
        reports,
        col("airport_icao"),
        stations,
        "icao_code",
        {"airport_key": "airport_key"},
    )
    observation = col("observed")
    parsed_columns = {
        "cloud_cover": metar.cloud_cover(observation),
        "humidity": metar.relative_humidity(observation),
    }
    return enriched.withColumns(parsed_columns).drop("observed")


def position_flights(
    facts: DataFrame, aircraft: DataFrame, staging: DataFrame
) -> DataFrame:
    """Match each position fact to its aircraft's latest departed flight, or null if that flight had already arrived."""
    flights = get_latest_fetches(staging).select(
        lower("aircraft_icao24").alias("key"),
        col("actual_departure").alias("time"),
        coalesce("actual_arrival", "scheduled_arrival").alias("arrival"),
        "id",
        "flight_number",
    )
    positions = facts.filter(col("snapshot_time").isNotNull()).select(
        "flight_key", "aircraft_key", "snapshot_time"
    )
    positions = lookup(
        positions, col("aircraft_key"), aircraft, "aircraft_key", {"icao24": "icao24"}
    )
    matched = as_of_join(
        positions, flights, {"flight": ("icao24", "snapshot_time")}, prefer=col("id")
    )
    flight = when(col("snapshot_time") <= col("flight.arrival"), col("flight"))
    return matched.select(
        "flight_key",
        flight["id"].alias("staging_id"),
        flight.flight_number.alias("flight_number"),
    )


def find_nearest_airports(
    facts: DataFrame, airports: DataFrame, radius_km: float = AIRPORT_RADIUS_KM
) -> DataFrame:
    """Return the nearest airport and its distance for each valid position, or nulls if none is within ``radius_km``."""
    positions = with_nearest_airport(filter_valid_positions(facts), airports, radius_km)
    return positions.select("flight_key", "nearest.airport_key", "nearest.distance_km")
