"""Streaming aggregations backed by Spark's state store: latest state per aircraft and corridor traffic counts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    concat,
    count_if,
    inline,
    lit,
    lower,
    struct,
    transform,
)
from pyspark.sql.streaming import StreamingQuery

from skyledger.feeds.states import MEASURE_COLUMNS, validate_snapshots, explode_states
from skyledger.functions.geo import CORRIDOR_BBOX, BoundingBox
from skyledger.functions.times import floor_time, interval, from_utc_ntz
from skyledger.schemas import FACT_FLIGHTS, TableSpec
from skyledger.sources.upsert import UpsertTable
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.consumer import start_consumer

TRAFFIC_WINDOW = timedelta(minutes=15)

LATEST_STATES = TableSpec(
    "latest_aircraft_states",
    {
        "icao24": "string",
        "snapshot_time": "timestamp_ntz",
        "callsign": "string",
        **FACT_FLIGHTS.pick(*MEASURE_COLUMNS),
    },
)
CORRIDOR_TRAFFIC = TableSpec(
    "corridor_traffic",
    {
        "window_start": "timestamp_ntz",
        "aircraft": "bigint",
        "airborne": "bigint",
        "snapshots": "bigint",
    },
)


def get_latest_states_table(warehouse: Warehouse) -> UpsertTable:
    """Return the table that holds the latest state of each aircraft."""
    return UpsertTable(warehouse.table(LATEST_STATES), ["icao24"])


def start_latest_states(
    warehouse: Warehouse, messages: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Start upserting into ``LATEST_STATES``. Spark keeps each aircraft's latest state, so late data never overwrites it."""
    state = struct(
        "snapshot_time", "msg_id", "state_index", "callsign", *MEASURE_COLUMNS
    )
    states_df = explode_states(validate_snapshots(messages, require_code=True))
    latest_df = states_df.groupBy(lower("icao24").alias("icao24")).agg(
        F.max(state).alias("state")
    )
    updates_df = latest_df.select("icao24", "state.*")
    return start_consumer(
        warehouse,
        LATEST_STATES.name,
        updates_df,
        get_latest_states_table(warehouse).put,
        every,
        aggregated=True,
    )


def corridor_traffic(warehouse: Warehouse) -> UpsertTable:
    """Return the table of per-window distinct counts of aircraft, airborne aircraft and snapshots in the corridor."""
    return UpsertTable(warehouse.table(CORRIDOR_TRAFFIC), ["window_start"])


def start_corridor_traffic(
    warehouse: Warehouse,
    documents: DataFrame,
    box: BoundingBox = CORRIDOR_BBOX,
    width: timedelta = TRAFFIC_WINDOW,
    max_lateness: timedelta | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that updates ``corridor_traffic`` from a stream of archive documents.

    Exact distinct counts are computed by deduplicating before counting, so no state store entry grows with traffic
    volume. ``max_lateness`` sets a watermark, which evicts old state but drops documents that arrive too late.
    """

    def tag_distinct_values(kind: str, values: Column) -> Column:
        label = lit(kind).alias("kind")
        return transform(
            array_distinct(values), lambda value: struct(label, value.alias("id"))
        )

    def extract_icao24_codes(states: Column) -> Column:
        return transform(states, lambda state: lower(state["icao24"]))

    states_in_box = F.filter(
        "states", lambda state: state["icao24"].isNotNull() & box.contains(state)
    )
    snapshots_df = documents.select(
        "snapshot_time", states_in_box.alias("inside")
    ).filter(array_size("inside") > 0)
    tagged_ids = concat(
        tag_distinct_values("aircraft", extract_icao24_codes(col("inside"))),
        tag_distinct_values(
            "airborne",
            extract_icao24_codes(F.filter("inside", lambda state: ~state["on_ground"])),
        ),
        tag_distinct_values("snapshots", array(col("snapshot_time").cast("string"))),
    )
    windowed_df = snapshots_df.select(
        floor_time(col("snapshot_time"), width).alias("window_start"),
        inline(tagged_ids),
    )
    # Watermarks do not support timestamp_ntz columns.
    windowed_df = windowed_df.withColumn(
        "closes", from_utc_ntz(col("window_start") + interval(width))
    )
    if max_lateness is not None:
        windowed_df = windowed_df.withWatermark(
            "closes", f"{max_lateness.total_seconds()} seconds"
        )
    counts = (
        count_if(col("kind") == kind).alias(kind)
        for kind in ("aircraft", "airborne", "snapshots")
    )
    updates_df = (
        windowed_df.dropDuplicates().groupBy("window_start", "closes").agg(*counts)
    )
    traffic_table = corridor_traffic(warehouse)
    return start_consumer(
        warehouse,
        CORRIDOR_TRAFFIC.name,
        updates_df,
        traffic_table.put,
        every,
        aggregated=True,
    )
