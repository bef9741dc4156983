"""Aircraft rotation analytics: turnaround times and delay propagation between consecutive flights."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, struct, when

from skyledger.analytics.views import operated_flights
from skyledger.functions.codes import transponder_code
from skyledger.functions.times import follows_within, minutes_between
from skyledger.functions.units import is_late
from skyledger.operators.reuse import materialize
from skyledger.operators.timeline import Timeline

MAX_GROUND_TIME = timedelta(hours=12)
DELAY_PROPAGATION_WINDOW = timedelta(hours=3)


def _rotation_timeline() -> Timeline:
    return Timeline.by_time(["icao24"], "scheduled_departure")


def build_rotations(staging: DataFrame, *lag_columns: str) -> DataFrame:
    """Return one operated flight per aircraft and departure time, with the ``previous`` flight's ``lag_columns``."""
    flights = operated_flights(staging).withColumn(
        "icao24", transponder_code("aircraft_icao24")
    )
    with_aircraft = flights.filter(col("icao24").isNotNull())
    without_codeshares = _rotation_timeline().without_ties(with_aircraft, desc("id"))
    return _rotation_timeline().with_previous(without_codeshares, *lag_columns)


def compute_turnarounds(
    staging: DataFrame, max_ground_time: timedelta = MAX_GROUND_TIME
) -> DataFrame:
    """Compute ground time and added delay between an aircraft's arrival and its next departure from that airport."""
    inbound = col("previous")
    departure = col("actual_departure")
    pairs = build_rotations(
        staging, "id", "arrival_iata", "actual_arrival", "arrival_delay"
    )
    in_window = follows_within(inbound["actual_arrival"], departure, max_ground_time)
    return pairs.filter(
        (inbound["arrival_iata"] == col("departure_iata")) & in_window
    ).select(
        col("id").alias("outbound_id"),
        inbound["id"].alias("inbound_id"),
        "icao24",
        col("departure_iata").alias("airport"),
        minutes_between(inbound["actual_arrival"], departure)
        .cast("int")
        .alias("ground_minutes"),
        (col("departure_delay").cast("bigint") - inbound["arrival_delay"]).alias(
            "delay_gained_min"
        ),
    )


def find_delay_chains(
    staging: DataFrame, max_gap: timedelta = DELAY_PROPAGATION_WINDOW
) -> DataFrame:
    """Return the root flight and depth of each late departure in its delay propagation chain.

    A delay propagates from the aircraft's previous flight if that flight arrived late and was scheduled to arrive
    at most ``max_gap`` before the scheduled departure. Chains are contiguous, so two running aggregates resolve
    chains of any length without iteration.
    """
    inbound = col("previous")
    late = is_late(col("departure_delay"))
    in_window = follows_within(
        inbound["scheduled_arrival"], col("scheduled_departure"), max_gap
    )
    flights = build_rotations(staging, "scheduled_arrival", "arrival_delay").filter(
        late | is_late(col("arrival_delay"))
    )
    is_propagated = coalesce(
        late & is_late(inbound["arrival_delay"]) & in_window, lit(False)
    )
    flagged = flights.withColumns({"late": late, "inherits": is_propagated})
    delayed_flights = materialize(
        flagged.select("icao24", "scheduled_departure", "id", "late", "inherits")
    )

    timeline = _rotation_timeline()
    root = when(~col("inherits"), struct("place", "id"))
    chains = timeline.running_max(
        timeline.running_sum(delayed_flights, "place", lit(1)), "root", root
    )
    return chains.filter("late").select(
        col("id").alias("staging_id"),
        col("root.id").alias("root_id"),
        (col("place") - col("root.place")).cast("int").alias("depth"),
    )
