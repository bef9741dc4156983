"""Track analytics on position facts: flown legs, position anomalies and aircraft proximity."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from skyledger.analytics.views import track_timeline, get_track_points
from skyledger.functions.geo import great_circle_km, row_point
from skyledger.functions.times import HOUR, MICROSECOND, follows_within, micros_between
from skyledger.functions.units import CO2_KG_PER_KM
from skyledger.operators.spatial import Grid
from skyledger.operators.timeline import PairFunction

MAX_POSITION_GAP = timedelta(minutes=15)
MAX_SPEED_KMH = 1500.0


def implied_speed_kmh(a: Column, b: Column) -> Column:
    """Return the speed in km/h required to travel from timestamped position ``a`` to the later position ``b``."""
    return great_circle_km(a, b) / (
        micros_between(a["snapshot_time"], b["snapshot_time"]) / (HOUR // MICROSECOND)
    )


def find_airborne_runs(
    points: DataFrame,
    max_gap: timedelta,
    step_metrics: Mapping[str, PairFunction],
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Sessionize each aircraft's airborne ``points`` into runs, with max ``altitude`` and summed ``step_metrics``.

    The step functions and each run's ``first`` and ``last`` structs expose the time, coordinates and ``extra_columns``.
    """

    def is_same_run(previous: Column, current: Column) -> Column:
        within_gap = follows_within(
            previous["snapshot_time"], current["snapshot_time"], max_gap
        )
        return (previous["on_ground"] == current["on_ground"]) & within_gap

    valid_points = points.filter(col("on_ground").isNotNull())
    fields = ["on_ground", "latitude", "longitude", *extra_columns]
    runs = track_timeline().runs(
        valid_points,
        fields,
        is_same_run,
        totals={"altitude": F.max},
        steps=step_metrics,
    )
    return runs.filter(~col("first.on_ground"))


def build_flown_legs(
    facts: DataFrame,
    max_gap: timedelta = MAX_POSITION_GAP,
    co2_kg_per_km: float = CO2_KG_PER_KM,
) -> DataFrame:
    """Split tracks into legs at ground positions and coverage gaps, and compute per-leg metrics."""
    return find_airborne_runs(
        get_track_points(facts), max_gap, {"distance_km": great_circle_km}
    ).select(
        "aircraft_key",
        col("first.snapshot_time").alias("started"),
        col("last.snapshot_time").alias("ended"),
        col("rows").alias("positions"),
        col("altitude").alias("max_altitude"),
        "distance_km",
        (col("distance_km") * co2_kg_per_km).alias("co2_kg"),
    )


def position_jumps(facts: DataFrame, max_speed_kmh: float = MAX_SPEED_KMH) -> DataFrame:
    """Find positions whose implied speed exceeds ``max_speed_kmh``, indicating a bad fix or shared transponder code."""
    point_columns = "snapshot_time", "latitude", "longitude"
    segments = (
        track_timeline()
        .with_previous(get_track_points(facts), "flight_key", *point_columns)
        .select(
            "flight_key",
            "aircraft_key",
            col("previous.flight_key").alias("previous_key"),
            great_circle_km(col("previous"), row_point()).alias("distance_km"),
            implied_speed_kmh(col("previous"), struct(*point_columns)).alias(
                "speed_kmh"
            ),
        )
    )
    return segments.filter(col("speed_kmh") > max_speed_kmh)


def find_close_aircraft_pairs(
    facts: DataFrame,
    within_km: float = 10.0,
    within_altitude_m: float = 300.0,
    radii_per_cell: float = 6.0,
) -> DataFrame:
    """Find pairs of airborne aircraft in the same snapshot that are within both the distance and altitude thresholds.

    The self-join is keyed on a position and altitude grid cell to avoid a cross join per snapshot. Use a lower
    ``radii_per_cell`` for denser airspace: smaller cells yield fewer candidate pairs but replicate more rows.
    """
    airborne = get_track_points(facts).filter(
        ~col("on_ground") & col("altitude").isNotNull()
    )
    grid = Grid.on_earth(
        within_km, radii_per_cell, (col("altitude"), within_altitude_m)
    )
    aircraft = struct("aircraft_key", "latitude", "longitude", "altitude")
    join_keys = ["snapshot_time", *grid.cell]
    left = grid.own_cell(airborne).select(*join_keys, aircraft.alias("a"))
    # Spark's size estimate ignores the row replication, so without the hint it could broadcast this side.
    right = (
        grid.reachable_cells(airborne)
        .select(*join_keys, aircraft.alias("b"))
        .hint("merge")
    )
    candidates = left.join(right, join_keys).filter(
        col("a.aircraft_key") < col("b.aircraft_key")
    )
    pairs = candidates.select(
        "snapshot_time",
        col("a.aircraft_key").alias("aircraft_a"),
        col("b.aircraft_key").alias("aircraft_b"),
        great_circle_km(col("a"), col("b")).alias("distance_km"),
        F.abs(col("a.altitude") - col("b.altitude")).alias("altitude_gap_m"),
    )
    return pairs.filter(
        (col("altitude_gap_m") < within_altitude_m) & (col("distance_km") < within_km)
    )
