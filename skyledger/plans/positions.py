"""Load aircraft state snapshots into the nested archive and into the fact table."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, lower, posexplode

from skyledger.feeds.states import (
    validate_snapshots,
    build_snapshot_documents,
    explode_states,
)
from skyledger.operators.lookup import dedupe_by_code, join_lookup, lookup
from skyledger.operators.reuse import cached, materialized
from skyledger.operators.together import run_concurrently
from skyledger.plans.dates import add_snapshot_dates
from skyledger.plans.dimensions import get_first_seen_aircraft
from skyledger.plans.staging import LoadReport
from skyledger.schemas import DIM_AIRCRAFT, DIM_DATE, FACT_FLIGHTS, LIVE_FLIGHTS
from skyledger.sources.table import generate_load_name
from skyledger.sources.warehouse import Warehouse

ARCHIVE_JOB = "snapshot_archive"
POSITIONS_JOB = "position_facts"

# Callback invoked with 'members' after the dimension writes, then with 'facts' after the fact write.
StepListener = Callable[[str], None]


def archive_snapshots(
    warehouse: Warehouse, messages: DataFrame, load: str | None = None
) -> LoadReport:
    """Append one cleaned document per non-empty snapshot to ``live_flights``."""
    load = load or generate_load_name()
    with cached(validate_snapshots(messages, require_code=False)) as snapshots:
        stored_count, rejected_count = run_concurrently(
            warehouse.spark,
            lambda: warehouse.table(LIVE_FLIGHTS).append(
                build_snapshot_documents(snapshots), load
            ),
            lambda: warehouse.quarantine(ARCHIVE_JOB, snapshots, load),
        )
    return LoadReport(stored_count, rejected_count)


def position_facts(
    states: DataFrame, aircraft: DataFrame, dates: DataFrame
) -> DataFrame:
    """Add the aircraft and date surrogate keys to each state. ``aircraft`` must be unique on ``icao24``."""
    dates = dedupe_by_code(dates, "full_date", "date_key")
    keyed_states = lookup(
        states, lower("icao24"), aircraft, "icao24", {"aircraft_key": "aircraft_key"}
    )
    return lookup(
        keyed_states,
        col("snapshot_time").cast("date"),
        dates,
        "full_date",
        {"date_key": "date_key"},
    )


def with_aircraft_and_date(
    facts: DataFrame, aircraft: DataFrame, dates: DataFrame
) -> DataFrame:
    """Join position facts to their dimensions to add ``icao24`` and ``full_date``."""
    facts_with_icao24 = lookup(
        facts, col("aircraft_key"), aircraft, "aircraft_key", {"icao24": "icao24"}
    )
    return lookup(
        facts_with_icao24,
        col("date_key"),
        dates,
        "date_key",
        {"full_date": "full_date"},
    )


def append_positions(
    warehouse: Warehouse,
    states: DataFrame,
    load: str,
    on_step: StepListener | None = None,
) -> int:
    """Append one fact per row of ``states``, inserting missing aircraft and dates first.

    This order makes the load safe to retry after a crash: the retry reuses any dimension members already
    inserted, and the facts of a load are committed atomically.
    """
    with ExitStack() as stack:
        aircraft, _ = run_concurrently(
            warehouse.spark,
            lambda: stack.enter_context(
                warehouse.table(DIM_AIRCRAFT).resolved(
                    get_first_seen_aircraft(states), "icao24"
                )
            ),
            lambda: add_snapshot_dates(warehouse, states),
        )
        if on_step:
            on_step("members")
        add_dimension_keys = partial(
            position_facts, aircraft=aircraft, dates=warehouse.read(DIM_DATE)
        )
        key_order = "msg_id", "snapshot_time", "state_index"
        stored_count = warehouse.table(FACT_FLIGHTS).append(
            states, load, key_order, complete=add_dimension_keys
        )
    if on_step:
        on_step("facts")
    return stored_count


def load_positions(
    warehouse: Warehouse,
    messages: DataFrame,
    load: str | None = None,
    on_step: StepListener | None = None,
) -> LoadReport:
    """Append the states in ``messages`` as position facts. One invalid state rejects the entire message."""
    load = load or generate_load_name()
    with cached(validate_snapshots(messages, require_code=True)) as snapshots:
        stored_count, rejected_count = run_concurrently(
            warehouse.spark,
            lambda: append_positions(
                warehouse, explode_states(snapshots), load, on_step
            ),
            lambda: warehouse.quarantine(POSITIONS_JOB, snapshots, load),
        )
    return LoadReport(stored_count, rejected_count)


def find_missing_snapshots(archive: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the archived ``snapshot_time`` values that have no matching fact."""
    loaded_times = facts.select("snapshot_time").dropna().distinct()
    return (
        archive.select("snapshot_time")
        .distinct()
        .join(loaded_times, "snapshot_time", "left_anti")
    )


def archived_states(archive: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the archived states of ``snapshots`` that have an ``icao24``, deduplicating identical documents first."""
    documents = join_lookup(
        archive.select(*LIVE_FLIGHTS.columns), snapshots, ["snapshot_time"], "left_semi"
    ).distinct()
    states = documents.select(
        "snapshot_time", posexplode("states").alias("state_index", "state")
    )
    flattened = states.select(
        lit(None).cast("bigint").alias("msg_id"),
        "snapshot_time",
        "state_index",
        "state.*",
    )
    return flattened.filter(col("icao24").isNotNull()).withColumnRenamed(
        "baro_altitude", "altitude"
    )


def backfill_positions(warehouse: Warehouse) -> int:
    """Backfill archived snapshots that the position consumer missed and return the number of facts added."""
    archive = warehouse.read(LIVE_FLIGHTS)
    # Materializing the missing times tells Spark how few there are, so it can join without shuffling the archive.
    with (
        materialized(
            find_missing_snapshots(archive, warehouse.read(FACT_FLIGHTS))
        ) as missing_snapshots,
        materialized(archived_states(archive, missing_snapshots)) as states,
    ):
        return append_positions(warehouse, states, generate_load_name("backfill"))
