"""Sessionization of aircraft sightings into periods of continuous tracking.

``session_window`` requires a watermark, which would drop a late document that bridges two sessions. Sessions are
merged in the target table instead, and a sightings table deduplicates repeated documents to avoid double counting.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.times import interval, time_bucket
from skyledger.operators.pruning import overlaps_time_ranges, compute_time_ranges
from skyledger.schemas import TableSpec
from skyledger.sources.upsert import UpsertTable
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.consumer import start_consumer

SESSION_GAP = timedelta(minutes=30)

SIGHTINGS = TableSpec(
    "aircraft_sightings",
    {"icao24": "string", "snapshot_time": "timestamp_ntz"},
    ranged_by=("snapshot_time",),
)
SESSIONS = TableSpec(
    "aircraft_sessions",
    {
        "icao24": "string",
        "first_seen": "timestamp_ntz",
        "last_seen": "timestamp_ntz",
        "sightings": "bigint",
    },
    ranged_by=("last_seen",),
)


def _get_sessions_table(warehouse: Warehouse) -> UpsertTable:
    return UpsertTable(warehouse.table(SESSIONS), ["icao24", "first_seen"])


def aircraft_sessions(warehouse: Warehouse) -> DataFrame:
    """Return each aircraft's periods of continuous tracking, including open sessions."""
    return _get_sessions_table(warehouse).read().filter(col("sightings") > 0)


def _aggregate_sightings_to_spans(sightings_df: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate sightings to one span per aircraft and time bucket of width ``gap``.

    Sightings in the same bucket always belong to the same session. This bounds the rows per aircraft by the time
    range covered, regardless of the number of sightings.
    """
    snapshot_time = col("snapshot_time")
    spans_df = sightings_df.groupBy("icao24", time_bucket(snapshot_time, gap)).agg(
        F.min(snapshot_time).alias("first_seen"),
        F.max(snapshot_time).alias("last_seen"),
        count("*").alias("sightings"),
    )
    return spans_df.select(*SESSIONS.columns)


def _merge_sessions(
    existing_df: DataFrame, new_spans_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Return new and updated sessions, plus tombstones (0 sightings) for existing sessions merged into them."""
    spans_df = new_spans_df.withColumn("is_new", lit(True)).unionByName(
        existing_df.withColumn("is_new", lit(False))
    )
    window = Window.partitionBy("icao24").orderBy("first_seen")
    session_cutoff = F.max("last_seen").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + interval(gap)
    spans_df = spans_df.withColumn(
        "opens", coalesce(col("first_seen") > session_cutoff, lit(True))
    )
    spans_df = spans_df.withColumn(
        "start", F.max(when(col("opens"), col("first_seen"))).over(window)
    )

    merged_df = spans_df.groupBy("icao24", col("start").alias("first_seen")).agg(
        F.max("last_seen").alias("last_seen"),
        F.sum("sightings").alias("sightings"),
        bool_or("is_new").alias("changed"),
    )
    tombstones_df = spans_df.filter(~col("is_new") & ~col("opens")).withColumn(
        "sightings", lit(0)
    )
    return (
        merged_df.filter("changed")
        .select(*SESSIONS.columns)
        .unionByName(tombstones_df.select(*SESSIONS.columns))
    )


def start_aircraft_sessions(
    warehouse: Warehouse,
    documents: DataFrame,
    gap: timedelta = SESSION_GAP,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that updates ``aircraft_sessions`` from archive documents, which may arrive out of order.

    A session ends when the next sighting is more than ``gap`` later.
    """
    sessions_table = _get_sessions_table(warehouse)
    sightings_table = warehouse.table(SIGHTINGS)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        time_ranges = compute_time_ranges(batch_df, "snapshot_time", margin=gap)
        time_filter = overlaps_time_ranges(
            time_ranges, "snapshot_time", "snapshot_time"
        )
        sightings_table.insert_missing(
            batch_df.distinct(), list(SIGHTINGS.columns), load_id, among=time_filter
        )
        existing_df = sessions_table.read(
            overlaps_time_ranges(time_ranges, "first_seen", "last_seen")
        ).filter(col("sightings") > 0)
        sessions_table.put(
            _merge_sessions(
                existing_df,
                _aggregate_sightings_to_spans(
                    sightings_table.read_loaded(load_id), gap
                ),
                gap,
            ),
            load_id,
        )

    states_df = documents.select(
        "snapshot_time", explode("states.icao24").alias("icao24")
    ).dropna()
    return start_consumer(
        warehouse,
        SESSIONS.name,
        states_df.withColumn("icao24", lower("icao24")),
        process_batch,
        every,
    )
