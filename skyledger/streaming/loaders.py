"""Streaming loaders. Each runs its batch job on every micro-batch, so both modes produce the same tables.

No watermarks are used: the target tables track what has been processed, and late messages load like any others.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from skyledger.feeds.weather import REPORT_FIELD_PATHS, validate_reports
from skyledger.operators.reuse import cached
from skyledger.plans.positions import (
    ARCHIVE_JOB,
    POSITIONS_JOB,
    StepListener,
    archive_snapshots,
    load_positions,
)
from skyledger.plans.staging import STAGING_JOB, stage_flights
from skyledger.plans.weather import WEATHER_JOB, load_weather
from skyledger.schemas import DIM_WEATHER, TableSpec
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.consumer import start_consumer

WEATHER_VALIDATION_JOB = "weather_screening"

VALIDATED_REPORTS = TableSpec(
    "screened_weather_reports",
    {
        "msg_id": "bigint",
        "received_at": "timestamp_ntz",
        **DIM_WEATHER.pick(*REPORT_FIELD_PATHS),
    },
)


def start_flight_staging(
    warehouse: Warehouse,
    responses: DataFrame,
    arrival_airport: str | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Stage schedule responses as they arrive, by default for all airports."""

    def stage_batch(batch_df: DataFrame, load: str) -> None:
        stage_flights(warehouse, batch_df, arrival_airport, load)

    return start_consumer(warehouse, STAGING_JOB, responses, stage_batch, every)


def start_snapshot_archive(
    warehouse: Warehouse, messages: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Archive state snapshots as they arrive."""
    return start_consumer(
        warehouse, ARCHIVE_JOB, messages, partial(archive_snapshots, warehouse), every
    )


def start_position_facts(
    warehouse: Warehouse,
    messages: DataFrame,
    every: timedelta | None = None,
    on_step: StepListener | None = None,
) -> StreamingQuery:
    """Load aircraft positions into the fact table as they arrive."""
    load_batch = partial(load_positions, warehouse, on_step=on_step)
    return start_consumer(warehouse, POSITIONS_JOB, messages, load_batch, every)


def start_weather_observations(
    warehouse: Warehouse, messages: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Load weather reports into the weather dimension as they arrive."""
    return start_consumer(
        warehouse, WEATHER_JOB, messages, partial(load_weather, warehouse), every
    )


def start_weather_screening(
    warehouse: Warehouse, messages: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Validate weather messages, storing typed reports (duplicates included) and quarantining rejects with a reason."""

    def route_batch(batch_df: DataFrame, load: str) -> None:
        with cached(batch_df) as reports_df:
            warehouse.quarantine(WEATHER_VALIDATION_JOB, reports_df, load)
            warehouse.table(VALIDATED_REPORTS).append(
                reports_df.filter(col("reason").isNull()), load
            )

    return start_consumer(
        warehouse,
        WEATHER_VALIDATION_JOB,
        validate_reports(messages),
        route_batch,
        every,
    )
