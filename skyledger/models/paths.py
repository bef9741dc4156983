"""Cluster position tracks into the usual paths between airports, and detect detours and holding patterns.

A flight's shape features are its mean cross-track offsets from the direct route over each third of the route. They
are clustered per route with grid-based density clustering: adjacent occupied cells form one path. The number of
clusters need not be known in advance, and flights are only counted per cell, never compared pairwise.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from math import pi

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    degrees,
    explode,
    floor,
    least,
    lit,
    percentile_approx,
    pmod,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from skyledger.analytics.tracks import (
    MAX_POSITION_GAP,
    MAX_SPEED_KMH,
    find_airborne_runs,
    implied_speed_kmh,
)
from skyledger.analytics.views import track_timeline, get_track_points
from skyledger.functions.geo import bearing, cross_track_km, great_circle_km, row_point
from skyledger.functions.times import follows_within
from skyledger.operators.graph import connected_components
from skyledger.operators.lookup import join_lookup, lookup
from skyledger.operators.reuse import materialize
from skyledger.operators.spatial import with_nearest_airport
from skyledger.operators.time_joins import as_of_join

_ROUTE_KEYS = ["departure_iata", "arrival_iata"]
_LEG_KEYS = ["aircraft_key", "started"]
_NUM_PATH_SEGMENTS = 3


@dataclass(frozen=True)
class PathThresholds:
    """Thresholds for classifying complete flights, usual paths, detours and holding patterns."""

    # A leg is a complete flight if it has at least this many positions and both endpoints are within this radius of
    # an airport. An endpoint is a ground position or, if there is none, an airborne one at or below this altitude.
    min_positions: int = 4
    airport_radius_km: float = 10.0
    max_end_altitude_m: float = 1000.0
    # Flights less than a cell apart share a path. A usual path needs this flight count and this share of its route.
    cell_km: float = 10.0
    min_flights: int = 2
    min_share: float = 0.1
    # A detour exceeds the length of its route's usual paths by both this factor and this distance.
    detour_factor: float = 1.15
    detour_km: float = 15.0
    # A holding pattern turns through at least a full circle.
    holding_degrees: float = 360.0


DEFAULT_THRESHOLDS = PathThresholds()


def _flag_plausible_points(facts_df: DataFrame) -> DataFrame:
    """Return track points with a ``plausible`` flag, which is false for outliers that would look like detours.

    Also adds ``heading``, and the adjacent on-ground points, if any, as ``ground_before`` and ``ground_after``.
    """
    point_cols = "snapshot_time", "latitude", "longitude", "on_ground"
    prev_point = col("previous")
    point = struct(*point_cols)
    next_point = col("next")

    def is_continuous(a: Column, b: Column) -> Column:
        within_max_gap = follows_within(
            a["snapshot_time"], b["snapshot_time"], MAX_POSITION_GAP
        )
        return within_max_gap & (implied_speed_kmh(a, b) <= MAX_SPEED_KMH)

    points_df = track_timeline().with_next(
        track_timeline().with_previous(get_track_points(facts_df), *point_cols),
        *point_cols,
    )
    return points_df.select(
        "aircraft_key",
        *point_cols,
        "altitude",
        (
            prev_point.isNull()
            | (implied_speed_kmh(prev_point, point) <= MAX_SPEED_KMH)
        ).alias("plausible"),
        when(great_circle_km(prev_point, point) > 1, bearing(prev_point, point)).alias(
            "heading"
        ),
        when(
            prev_point["on_ground"] & is_continuous(prev_point, point), prev_point
        ).alias("ground_before"),
        when(
            next_point["on_ground"] & is_continuous(point, next_point), next_point
        ).alias("ground_after"),
    )


def _assign_points_to_legs(points_df: DataFrame, legs_df: DataFrame) -> DataFrame:
    """Return the plausible airborne points, each with its leg's start time as ``started``."""
    leg_starts_df = legs_df.selectExpr("aircraft_key AS key", "started AS time")
    airborne_df = points_df.filter("plausible AND NOT on_ground")
    matched_df = as_of_join(
        airborne_df,
        leg_starts_df,
        {"leg": ("aircraft_key", "snapshot_time")},
        prefer=col("time"),
    )
    return matched_df.withColumn("started", col("leg.time")).drop("leg")


def _resolve_leg_routes(
    legs_df: DataFrame,
    points_df: DataFrame,
    airports_df: DataFrame,
    thresholds: PathThresholds,
) -> DataFrame:
    """Add each leg's distance, total heading change and airports, and an ``unplaced_reason`` if it is incomplete."""

    def heading_change_degrees(a: Column, b: Column) -> Column:
        return coalesce(
            degrees(F.abs(pmod(b["heading"] - a["heading"] + pi, lit(2 * pi)) - pi)),
            lit(0.0),
        )

    step_metrics = {
        "flown_km": great_circle_km,
        "turned_degrees": heading_change_degrees,
        "jumps": lambda a, b: (implied_speed_kmh(a, b) > MAX_SPEED_KMH).cast("int"),
    }
    point_cols = (
        "started",
        "latitude",
        "longitude",
        "altitude",
        "heading",
        "ground_before",
        "ground_after",
    )
    metrics_df = track_timeline().runs(
        points_df,
        point_cols,
        lambda a, b: a["started"] == b["started"],
        steps=step_metrics,
    )
    legs_df = legs_df.join(
        metrics_df.withColumn("started", col("first.started")), _LEG_KEYS, "left"
    )

    sites_df = airports_df.select("airport_key", "iata_code", row_point().alias("site"))
    for role, endpoint_col, ground_col in (
        ("departure", "first", "ground_before"),
        ("arrival", "last", "ground_after"),
    ):
        low_endpoint = when(
            col(f"{endpoint_col}.altitude") <= thresholds.max_end_altitude_m,
            col(endpoint_col),
        )
        coords = {
            name: coalesce(f"{endpoint_col}.{ground_col}.{name}", low_endpoint[name])
            for name in ("latitude", "longitude")
        }
        nearest_df = with_nearest_airport(
            legs_df.withColumns(coords), airports_df, thresholds.airport_radius_km
        )
        column_map = {f"{role}_iata": "iata_code", role: "site"}
        legs_df = lookup(
            nearest_df, col("nearest.airport_key"), sites_df, "airport_key", column_map
        )
    unplaced_reason = (
        when(zeroifnull("rows") < thresholds.min_positions, "too_few_positions")
        .when(col("jumps") > 0, "position_jumps")
        .when(col("departure_iata").isNull(), "departure_not_seen")
        .when(col("arrival_iata").isNull(), "arrival_not_seen")
        .when(col("departure_iata") == col("arrival_iata"), "same_airport")
    )
    return legs_df.select(
        *_LEG_KEYS,
        "ended",
        unplaced_reason.alias("unplaced_reason"),
        *_ROUTE_KEYS,
        "departure",
        "arrival",
        "flown_km",
        great_circle_km(col("first"), col("last")).alias("direct_km"),
        "turned_degrees",
    )


def _with_shape_features(
    flights_df: DataFrame, points_df: DataFrame, cell_km: float
) -> DataFrame:
    """Add ``max_offset_km`` and the grid ``cell`` of each flight's shape features."""
    point = row_point()
    origin = col("departure")
    destination = col("arrival")
    progress = great_circle_km(origin, point) / (
        great_circle_km(origin, point) + great_circle_km(point, destination)
    )
    offsets_df = join_lookup(
        points_df, flights_df.select(*_LEG_KEYS, "departure", "arrival"), _LEG_KEYS
    ).select(
        *_LEG_KEYS,
        least(floor(progress * _NUM_PATH_SEGMENTS), lit(_NUM_PATH_SEGMENTS - 1)).alias(
            "part"
        ),
        cross_track_km(point, origin, destination).alias("offset"),
    )
    segment_offsets = (
        when(col("part") == segment, col("offset"))
        for segment in range(_NUM_PATH_SEGMENTS)
    )
    mean_offsets = (coalesce(avg(offset), avg("offset")) for offset in segment_offsets)
    features_df = offsets_df.groupBy(*_LEG_KEYS).agg(
        array(*(F.round(mean / cell_km).cast("int") for mean in mean_offsets)).alias(
            "cell"
        ),
        F.max(F.abs("offset")).alias("max_offset_km"),
    )
    return flights_df.drop("departure", "arrival").join(features_df, _LEG_KEYS)


def _assign_cells_to_paths(
    flights_df: DataFrame, thresholds: PathThresholds
) -> DataFrame:
    """Assign each route's occupied cells to a path. Path 1 has the most flights."""
    cells_df = flights_df.groupBy(*_ROUTE_KEYS, "cell").count()
    cell_offsets = lit(
        [list(offset) for offset in product((-1, 0, 1), repeat=_NUM_PATH_SEGMENTS)]
    )
    neighbours_df = cells_df.select(
        *_ROUTE_KEYS, col("cell").alias("source"), explode(cell_offsets).alias("move")
    )
    neighbours_df = neighbours_df.withColumn(
        "cell", zip_with("source", "move", lambda coord, offset: coord + offset)
    )
    edges_df = neighbours_df.join(
        cells_df, [*_ROUTE_KEYS, "cell"], "left_semi"
    ).withColumnRenamed("cell", "target")
    components_df = (
        connected_components(edges_df, _ROUTE_KEYS)
        .withColumnRenamed("node", "cell")
        .join(cells_df, [*_ROUTE_KEYS, "cell"])
    )

    route_window = Window.partitionBy(*_ROUTE_KEYS)
    flight_count = col("path_flights")
    paths_df = (
        components_df.groupBy(*_ROUTE_KEYS, "component")
        .agg(F.sum("count").alias("path_flights"))
        .withColumns(
            {
                "path_no": row_number().over(
                    route_window.orderBy(flight_count.desc(), "component")
                ),
                "is_usual_path": (flight_count >= thresholds.min_flights)
                & (
                    flight_count
                    >= F.sum(flight_count).over(route_window) * thresholds.min_share
                ),
            }
        )
    )
    return components_df.join(paths_df, [*_ROUTE_KEYS, "component"]).drop(
        "component", "count"
    )


def cluster_paths(
    facts_df: DataFrame,
    airports_df: DataFrame,
    thresholds: PathThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return one row per flown leg, with either its path, detour and holding flags or its ``unplaced_reason``.

    Flights are compared with the typical length of their route's usual paths or, if it has none yet, with the
    direct distance. A detour never counts as following a usual path, regardless of the cluster it falls in.
    """
    points_df = materialize(_flag_plausible_points(facts_df))
    runs_df = find_airborne_runs(points_df, MAX_POSITION_GAP, {})
    legs_df = materialize(
        runs_df.selectExpr(
            "aircraft_key",
            "first.snapshot_time AS started",
            "last.snapshot_time AS ended",
        )
    )
    points_df = materialize(_assign_points_to_legs(points_df, legs_df))
    legs_df = materialize(
        _resolve_leg_routes(legs_df, points_df, airports_df, thresholds)
    )
    flights_df = materialize(
        _with_shape_features(
            legs_df.filter("unplaced_reason IS NULL"), points_df, thresholds.cell_km
        )
    )
    clustered_df = flights_df.join(
        _assign_cells_to_paths(flights_df, thresholds), [*_ROUTE_KEYS, "cell"]
    )

    flown_km = col("flown_km")
    median_stretch = percentile_approx(try_divide(flown_km, "direct_km"), 0.5).alias(
        "stretch"
    )
    baseline_df = (
        clustered_df.filter("is_usual_path").groupBy(*_ROUTE_KEYS).agg(median_stretch)
    )
    usual_km = col("direct_km") * coalesce("stretch", lit(1.0))
    is_holding = col("turned_degrees") >= thresholds.holding_degrees
    exceeds_baseline = (flown_km > usual_km * thresholds.detour_factor) & (
        flown_km > usual_km + thresholds.detour_km
    )
    is_detour = exceeds_baseline & ~is_holding
    placed_df = clustered_df.join(baseline_df, _ROUTE_KEYS, "left").select(
        *_LEG_KEYS,
        "ended",
        *_ROUTE_KEYS,
        "path_no",
        "path_flights",
        (col("is_usual_path") & ~is_detour).alias("is_usual_path"),
        flown_km,
        usual_km.alias("usual_km"),
        "max_offset_km",
        is_detour.alias("is_detour"),
        is_holding.alias("is_holding"),
    )
    unplaced_df = legs_df.filter("unplaced_reason IS NOT NULL").select(
        *_LEG_KEYS, "ended", *_ROUTE_KEYS, "flown_km", "unplaced_reason"
    )
    return placed_df.unionByName(unplaced_df, allowMissingColumns=True)
