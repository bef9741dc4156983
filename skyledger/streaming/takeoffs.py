"""Takeoff and landing detection on the stream of position facts.

Each aircraft's last two position fixes are stored in a state table and prepended to the next micro-batch. Unlike a
per-key stateful function, this lets a hot key's rows be distributed across many tasks. The second fix is needed when
a batch contains a lower ``flight_key`` for the latest timestamp, whose event is then corrected or retracted.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from skyledger.analytics.tracks import MAX_POSITION_GAP
from skyledger.analytics.views import track_timeline
from skyledger.functions.times import follows_within
from skyledger.operators.dedupe import first_per_key
from skyledger.operators.lookup import join_lookup
from skyledger.operators.reuse import materialized
from skyledger.schemas import FACT_FLIGHTS, TableSpec
from skyledger.sources.upsert import UpsertTable
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.consumer import start_consumer

GROUND_EVENTS = TableSpec(
    "ground_events",
    {
        "aircraft_key": "bigint",
        "event_time": "timestamp_ntz",
        "event_type": "string",
        "previous_time": "timestamp_ntz",
        "flight_key": "bigint",
    },
)
_FIX_COLUMNS = ("snapshot_time", "flight_key", "on_ground")
_FIX_TYPE = (
    "struct<snapshot_time: timestamp_ntz, flight_key: bigint, on_ground: boolean>"
)
LAST_FIXES = TableSpec(
    "ground_event_state",
    {"aircraft_key": "bigint", "last": _FIX_TYPE, "previous": _FIX_TYPE},
)
POSITIONS = TableSpec("positions", FACT_FLIGHTS.pick("aircraft_key", *_FIX_COLUMNS))
# Late-arriving positions. ``known_until`` is the latest timestamp already processed for the aircraft.
LATE_POSITIONS = TableSpec(
    "ground_event_rejects", {**POSITIONS.columns, "known_until": "timestamp_ntz"}
)


def _get_ground_events_table(warehouse: Warehouse) -> UpsertTable:
    return UpsertTable(warehouse.table(GROUND_EVENTS), ["aircraft_key", "event_time"])


def ground_events(warehouse: Warehouse) -> DataFrame:
    """Return the takeoffs and landings detected so far."""
    return (
        _get_ground_events_table(warehouse).read().filter(col("event_type").isNotNull())
    )


def _flag_late_positions(batch_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Add ``known_until``, the timestamp of the aircraft's last fix in ``state_df``, and an ``is_late`` flag."""
    latest_times_df = state_df.select(
        "aircraft_key", col("last.snapshot_time").alias("known_until")
    )
    is_late = coalesce(col("snapshot_time") < col("known_until"), lit(False))
    return join_lookup(batch_df, latest_times_df, ["aircraft_key"], "left").withColumn(
        "is_late", is_late
    )


def _build_tracks_with_previous_fix(
    positions_df: DataFrame, state_df: DataFrame
) -> DataFrame:
    """Union stored fixes with new positions (``is_fresh``), deduplicate, and add each row's ``previous`` fix."""
    new_fixes_df = positions_df.withColumn("is_fresh", lit(True))
    stored_fixes_df = state_df.select(
        "aircraft_key", inline(array_compact(array("previous", "last")))
    )
    fixes_df = new_fixes_df.unionByName(stored_fixes_df, allowMissingColumns=True)
    return track_timeline().with_previous(
        first_per_key(fixes_df, ["aircraft_key", "snapshot_time"], ["flight_key"]),
        *_FIX_COLUMNS,
    )


def _detect_ground_events(tracks_df: DataFrame, max_gap: timedelta) -> DataFrame:
    """Return events for new fixes. A fix that replaces a stored one always emits a row, with a null type if no event."""
    snapshot_time = col("snapshot_time")
    on_ground = col("on_ground")
    previous_fix = col("previous")
    is_transition = (on_ground != previous_fix["on_ground"]) & follows_within(
        previous_fix["snapshot_time"], snapshot_time, max_gap
    )
    return tracks_df.filter(
        col("is_fresh") & (is_transition | (snapshot_time == col("known_until")))
    ).select(
        "aircraft_key",
        snapshot_time.alias("event_time"),
        when(is_transition, when(on_ground, "landing").otherwise("takeoff")).alias(
            "event_type"
        ),
        previous_fix["snapshot_time"].alias("previous_time"),
        "flight_key",
    )


def _get_latest_fixes(tracks_df: DataFrame) -> DataFrame:
    latest_fixes = F.max(struct(struct(*_FIX_COLUMNS).alias("last"), "previous"))
    return (
        tracks_df.groupBy("aircraft_key")
        .agg(latest_fixes.alias("newest"))
        .select("aircraft_key", "newest.*")
    )


def start_ground_events(
    warehouse: Warehouse,
    facts: DataFrame,
    max_gap: timedelta = MAX_POSITION_GAP,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that records each ``on_ground`` transition within ``max_gap`` in a time-ordered stream of facts.

    A position older than its aircraft's last fix from an earlier batch emits no event and goes to ``LATE_POSITIONS``.
    """
    events_table = _get_ground_events_table(warehouse)
    state_table = UpsertTable(warehouse.table(LAST_FIXES), ["aircraft_key"])

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        # State is written last. Skip a batch replayed after that write, or its own rows would be flagged as late.
        if load_id in state_table.table.loads():
            return
        with materialized(state_table.read_matching(batch_df)) as state_df:
            positions_df = _flag_late_positions(batch_df, state_df)
            warehouse.table(LATE_POSITIONS).append(
                positions_df.filter("is_late"), load_id
            )
            with materialized(
                _build_tracks_with_previous_fix(
                    positions_df.filter("NOT is_late"), state_df
                )
            ) as tracks_df:
                events_table.put(_detect_ground_events(tracks_df, max_gap), load_id)
                state_table.put(_get_latest_fixes(tracks_df), load_id)

    return start_consumer(
        warehouse,
        GROUND_EVENTS.name,
        facts.select(*POSITIONS.columns).dropna(),
        process_batch,
        every,
    )
