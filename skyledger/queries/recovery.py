"""Failure recovery scenarios: inject failures into loads and check that retries produce correct results."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, count, count_distinct, lit

from skyledger.plans.positions import StepListener
from skyledger.plans.schedules import build_schedule_facts
from skyledger.queries.common import (
    SCHEDULE_FACTS_SQL,
    SENT_STATES_SQL,
    create_scratch_warehouse,
    split_by_ingestion,
)
from skyledger.schemas import (
    DIM_AIRCRAFT,
    DIM_AIRLINES,
    DIM_AIRPORTS,
    FACT_FLIGHTS,
    STATE_MESSAGES,
    STG_FLIGHTS,
)
from skyledger.sources.dataset import read_table
from skyledger.sources.topic import STATE_TOPIC
from skyledger.streaming.consumer import await_queries
from skyledger.streaming.loaders import start_position_facts
from skyledger.streaming.replay import instalments

_INJECTED_FAILURE_MESSAGE = "planned failure of a recovery drill"


@contextmanager
def _suppress_injected_failure() -> Iterator[None]:
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if _INJECTED_FAILURE_MESSAGE not in str(error):
            raise


def _inject_failure_after(failure_step: str) -> StepListener:
    def listener(step: str) -> None:
        if step == failure_step:
            raise RuntimeError(_INJECTED_FAILURE_MESSAGE)

    return listener


def rerun_schedule_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build facts in two named loads. The second fails on its last row, is retried, then rerun to check idempotency."""
    warehouse = create_scratch_warehouse(spark, data_dir, DIM_AIRPORTS, DIM_AIRLINES)
    staging = read_table(spark, data_dir, STG_FLIGHTS)
    first_batch, _ = split_by_ingestion(staging, datetime(2026, 12, 15))
    build_schedule_facts(warehouse, first_batch, "first")

    is_not_last_row = col("id") < lit(staging.agg(F.max("id")).first()[0])
    with _suppress_injected_failure():
        build_schedule_facts(
            warehouse,
            staging.filter(
                assert_true(is_not_last_row, _INJECTED_FAILURE_MESSAGE).isNull()
            ),
            "second",
        )
    build_schedule_facts(warehouse, staging, "second")
    build_schedule_facts(warehouse, staging, "second")
    return warehouse.read(FACT_FLIGHTS).select(
        "load_name",
        "staging_id",
        "flight_key",
        "departure_airport_key",
        "arrival_airport_key",
        "airline_key",
    )


RERUN_SCHEDULE_FACTS_SQL = f"""WITH {SCHEDULE_FACTS_SQL}
SELECT unnest(if(ingestion_date < '2026-12-15', ['first', 'second'], ['second'])) AS load_name, staging_id,
    departure_airport_key, arrival_airport_key, airline_key
FROM schedule_facts JOIN stg_flights ON id = staging_id"""


def restart_position_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream positions, failing once before a batch's facts are written and once before its checkpoint is committed.

    Returns fact and message counts per aircraft, which must match those of a run without failures.
    """
    warehouse = create_scratch_warehouse(spark, data_dir)
    topic = warehouse.topic(STATE_TOPIC)
    batches = instalments(
        read_table(spark, data_dir, STATE_MESSAGES), "msg_id", count=3
    )
    for batch, failure_step in zip(batches, (None, "members", "facts"), strict=True):
        topic.publish(batch)
        if failure_step:
            with _suppress_injected_failure():
                await_queries(
                    start_position_facts(
                        warehouse,
                        topic.stream(),
                        on_step=_inject_failure_after(failure_step),
                    )
                )
        await_queries(start_position_facts(warehouse, topic.stream()))

    totals = (
        warehouse.read(FACT_FLIGHTS)
        .groupBy("aircraft_key")
        .agg(
            count("*").alias("facts"),
            count_distinct("msg_id").alias("messages"),
            F.min("snapshot_time").alias("first_snapshot"),
            F.max("snapshot_time").alias("last_snapshot"),
        )
    )
    aircraft = warehouse.read(DIM_AIRCRAFT).select("aircraft_key", "icao24")
    return aircraft.join(totals, "aircraft_key", "left").drop("aircraft_key").fillna(0)


RESTART_POSITION_STREAM_SQL = f"""WITH {SENT_STATES_SQL}
SELECT icao24, count(*) AS facts, count(DISTINCT msg_id) AS messages, min(snapshot_time) AS first_snapshot,
    max(snapshot_time) AS last_snapshot
FROM loaded_states GROUP BY ALL"""
