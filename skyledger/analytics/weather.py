"""Weather analytics: daily summaries, reporting gaps, fog episodes and the impact on departures."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, mode, when

from skyledger.analytics.enrichment import with_weather_station, with_weather
from skyledger.analytics.views import distinct_reports, get_latest_fetches
from skyledger.feeds.weather import REPORT_KEY_COLUMNS
from skyledger.functions.times import (
    follows_within,
    interval,
    minutes_between,
    time_bucket,
)
from skyledger.functions.units import KMH_PER_KNOT, METRES_PER_KM, is_late
from skyledger.operators.reuse import materialize
from skyledger.operators.time_joins import as_of_join
from skyledger.operators.timeline import Timeline

MAX_REPORT_GAP = timedelta(minutes=60)
LOW_VISIBILITY_M = 1000
_SLOTS_PER_SLICE = 1000

# Exclusive upper bound of each band, in metres for visibility and knots for wind.
VISIBILITY_BANDS = {"poor": LOW_VISIBILITY_M, "fair": 5000, "good": inf}
WIND_BANDS = {"light": 10, "moderate": 20, "strong": inf}


def aggregate_daily_weather(weather: DataFrame) -> DataFrame:
    """Aggregate reports per station and day in metric units. The prevailing direction is the mode, lowest on ties."""
    day = col("observation_time").cast("date").alias("observation_date")
    return (
        distinct_reports(weather)
        .groupBy("airport_icao", day)
        .agg(
            count("*").alias("reports"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            (avg("wind_speed") * KMH_PER_KNOT).alias("mean_wind_kmh"),
            (F.min("visibility") / METRES_PER_KM).alias("min_visibility_km"),
            mode("wind_direction", deterministic=True).alias("prevailing_direction"),
        )
    )


def find_report_gaps(
    weather: DataFrame, max_gap: timedelta = MAX_REPORT_GAP
) -> DataFrame:
    """Find gaps longer than ``max_gap`` between a station's consecutive reports.

    Such a gap cannot fit in a bucket of width ``max_gap``, so only each bucket's min and max timestamps are shuffled.
    """
    time = col("observation_time")
    buckets = weather.dropna(subset=list(REPORT_KEY_COLUMNS)).groupBy(
        "airport_icao", time_bucket(time, max_gap)
    )
    buckets = buckets.agg(F.min(time).alias("first"), F.max(time).alias("last")).select(
        "airport_icao", "first", "last"
    )
    start = col("previous.last")
    end = col("first")
    timeline = Timeline.by_time(
        ["airport_icao"], "first", width=_SLOTS_PER_SLICE * max_gap
    )
    pairs = timeline.with_previous(buckets, "last")
    return pairs.filter(end - start > interval(max_gap)).select(
        "airport_icao",
        start.alias("gap_start"),
        end.alias("gap_end"),
        minutes_between(start, end).alias("gap_minutes"),
    )


def find_fog_episodes(
    weather: DataFrame,
    threshold_m: float = LOW_VISIBILITY_M,
    max_gap: timedelta = MAX_REPORT_GAP,
) -> DataFrame:
    """Find each station's runs of consecutive reports with visibility below ``threshold_m``."""

    def is_same_run(previous: Column, current: Column) -> Column:
        within_gap = follows_within(
            previous["observation_time"], current["observation_time"], max_gap
        )
        return (previous["foggy"] == current["foggy"]) & within_gap

    reports = distinct_reports(weather).withColumn(
        "foggy", col("visibility") < threshold_m
    )
    timeline = Timeline.by_time(["airport_icao"], "observation_time")
    runs = timeline.runs(
        reports.filter(col("foggy").isNotNull()),
        ["foggy"],
        is_same_run,
        totals={"visibility": F.min},
    )
    return runs.filter("first.foggy").select(
        "airport_icao",
        col("first.observation_time").alias("started"),
        col("last.observation_time").alias("ended"),
        col("rows").alias("reports"),
        col("visibility").alias("min_visibility_m"),
    )


def with_departure_counts(
    episodes: DataFrame, staging: DataFrame, airports: DataFrame
) -> DataFrame:
    """Add the number of flights scheduled to depart from the station's airports during each episode."""
    episodes = materialize(episodes)
    flights = with_weather_station(get_latest_fetches(staging), airports, "departure")
    departures = flights.groupBy(
        col("departure_station").alias("airport_icao"), "scheduled_departure"
    ).count()
    # A station's episodes do not overlap, so only the most recently started one can contain a departure.
    starts = episodes.select(
        col("airport_icao").alias("key"), col("started").alias("time"), "ended"
    )
    matched = as_of_join(
        departures,
        starts,
        {"episode": ("airport_icao", "scheduled_departure")},
        prefer=col("ended"),
    )
    in_episode = matched.filter(col("scheduled_departure") <= col("episode.ended"))
    by_episode = in_episode.groupBy(
        "airport_icao", col("episode.time").alias("started")
    )
    counts = by_episode.agg(F.sum("count").alias("departures"))
    return episodes.join(counts, ["airport_icao", "started"], "left").fillna(
        0, ["departures"]
    )


def _assign_band(value: Column, bands: Mapping[str, float]) -> Column:
    return coalesce(
        *(when(value < upper_bound, name) for name, upper_bound in bands.items()),
        lit("unknown"),
    )


def aggregate_delays_by_weather(
    staging: DataFrame, airports: DataFrame, weather: DataFrame
) -> DataFrame:
    """Compute mean departure delay and share of late flights by visibility and wind band at departure."""
    delay = col("departure_delay")
    # Flights with the same airport and departure time share the same weather, so pre-aggregate before the join.
    totals = (
        get_latest_fetches(staging)
        .filter(delay.isNotNull())
        .groupBy("departure_iata", "scheduled_departure")
        .agg(
            count("*").alias("flights"),
            F.sum(delay).alias("total"),
            count_if(is_late(delay)).alias("late"),
        )
    )
    matched = with_weather(
        materialize(totals),
        airports,
        weather,
        ["visibility", "wind_speed"],
        sides=["departure"],
    )
    by_band = matched.groupBy(
        _assign_band(col("departure_weather.visibility"), VISIBILITY_BANDS).alias(
            "visibility_band"
        ),
        _assign_band(col("departure_weather.wind_speed"), WIND_BANDS).alias(
            "wind_band"
        ),
    )
    return by_band.agg(
        F.sum("flights").alias("flights"),
        (F.sum("total") / F.sum("flights")).alias("mean_delay_min"),
        (F.sum("late") / F.sum("flights")).alias("late_share"),
    )
