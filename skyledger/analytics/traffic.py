"""Traffic reports: airport movements, emissions, busiest routes, fleet sizes and a density grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    floor,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    lower,
    row_number,
    struct,
    trunc,
)

from skyledger.analytics.views import (
    get_latest_schedule_facts,
    is_cancelled,
    operated_flights,
    normalize_iata_codes,
)
from skyledger.functions.codes import iata_code, transponder_code
from skyledger.functions.geo import GLOBAL_BBOX, row_point
from skyledger.functions.times import HOUR, floor_time
from skyledger.operators.lookup import lookup
from skyledger.schemas import LIVE_FLIGHTS, TableSpec

# One HyperLogLog sketch per airport and day. 2^13 registers take about 4 KB and have a standard error of 1.1%.
FLEET_SKETCHES = TableSpec(
    "fleet_sketches", {"airport": "string", "flight_date": "date", "sketch": "binary"}
)
_SKETCH_LG_CONFIG_K = 13


def count_hourly_movements(staging: DataFrame) -> DataFrame:
    """Count departures and arrivals per airport and hour, and flag each day's peak hour."""
    movement_structs = [
        struct(
            col(f"{side}_iata").alias("airport"),
            floor_time(coalesce(f"actual_{side}", f"scheduled_{side}"), HOUR).alias(
                "hour_start"
            ),
            lit(side == "departure").alias("departs"),
        )
        for side in ("departure", "arrival")
    ]
    movements = (
        operated_flights(staging).select(inline(array(*movement_structs))).dropna()
    )
    hourly = movements.groupBy("airport", "hour_start").agg(
        count_if("departs").alias("departures"),
        count_if(~col("departs")).alias("arrivals"),
    )
    day_window = Window.partitionBy("airport", col("hour_start").cast("date"))
    rank_window = day_window.orderBy(
        (col("departures") + col("arrivals")).desc(), "hour_start"
    )
    return hourly.withColumn("is_peak", row_number().over(rank_window) == 1)


def rollup_co2_by_origin(
    facts: DataFrame, airports: DataFrame, airlines: DataFrame
) -> DataFrame:
    """Roll up flights and estimated CO2 by departure country, airport and airline, with subtotals and a grand total."""
    flights = get_latest_schedule_facts(facts).filter(~is_cancelled("flight_status"))
    # Pre-aggregate by the two keys so the lookups and the rollup's 4x row expansion don't run on the full fact table.
    totals = flights.groupBy("departure_airport_key", "airline_key").agg(
        count("*").alias("flights"), F.sum("estimated_co2_kg").alias("co2_kg")
    )
    origin_columns = {"country": "country", "airport": "iata_code"}
    totals = lookup(
        totals, col("departure_airport_key"), airports, "airport_key", origin_columns
    )
    totals = lookup(
        totals, col("airline_key"), airlines, "airline_key", {"airline": "iata_code"}
    )

    levels = ["country", "airport", "airline"]
    level = get(lit([*reversed(levels), "total"]), bit_count(grouping_id()))
    rolled_up = (
        totals.fillna("unknown", levels)
        .rollup(*levels)
        .agg(
            level.alias("level"),
            F.sum("flights").alias("flights"),
            coalesce(F.sum("co2_kg"), lit(0)).cast("decimal(20,2)").alias("co2_kg"),
        )
    )
    return rolled_up.fillna("all", levels).select("level", *levels, "flights", "co2_kg")


def find_busiest_routes(staging: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of staging rows.

    Route cardinality is low relative to the row count, so each task's partial aggregates are as small as a
    frequent-items sketch would be, and the counts are exact.
    """
    routes = (
        normalize_iata_codes(staging).select("departure_iata", "arrival_iata").dropna()
    )
    counts = routes.groupBy("departure_iata", "arrival_iata").agg(
        count("*").alias("estimated_rows")
    )
    return counts.filter(
        col("estimated_rows") / counts.agg(F.sum("estimated_rows")).scalar()
        >= min_share
    )


def build_daily_fleet_sketches(staging: DataFrame) -> DataFrame:
    """Build a bounded-size HyperLogLog sketch of arriving aircraft per airport and day."""
    arrivals = staging.select(
        iata_code("arrival_iata").alias("airport"),
        "flight_date",
        transponder_code("aircraft_icao24").alias("icao24"),
    )
    sketch = hll_sketch_agg("icao24", _SKETCH_LG_CONFIG_K).alias("sketch")
    return arrivals.dropna().groupBy("airport", "flight_date").agg(sketch)


def estimate_fleet_sizes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct aircraft per airport by day and by week. An aircraft in multiple sketches is counted once."""
    day = col("flight_date")
    periods = create_map(lit("day"), day, lit("week"), trunc(day, "week"))
    exploded = sketches.select(
        "airport", explode(periods).alias("period", "period_start"), "sketch"
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return exploded.groupBy("airport", "period", "period_start").agg(
        estimate.alias("aircraft")
    )


def build_density_grid(archive: DataFrame, cells_per_degree: int = 2) -> DataFrame:
    """Compute airborne position count, distinct aircraft and maximum altitude per day and grid cell."""
    states = (
        archive.select(*LIVE_FLIGHTS.columns)
        .distinct()
        .select("snapshot_time", inline("states"))
    )
    by_cell = states.filter(
        ~col("on_ground") & GLOBAL_BBOX.contains(row_point())
    ).groupBy(
        col("snapshot_time").cast("date").alias("snapshot_date"),
        floor(col("latitude") * cells_per_degree).cast("int").alias("cell_row"),
        floor(col("longitude") * cells_per_degree).cast("int").alias("cell_column"),
    )
    return by_cell.agg(
        count("*").alias("positions"),
        count_distinct(lower("icao24")).alias("aircraft"),
        F.max("baro_altitude").alias("max_altitude"),
    )
