"""Load raw schedule responses into the flight staging table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from skyledger.feeds.flights import validate_pages, build_staging_rows
from skyledger.functions.codes import HUB_AIRPORT
from skyledger.operators.reuse import cached
from skyledger.operators.together import run_concurrently
from skyledger.schemas import STG_FLIGHTS, TableSpec
from skyledger.sources.table import generate_load_name
from skyledger.sources.warehouse import Warehouse

STAGING_JOB = "flight_staging"

# One row per response containing flights, with its outcome ('staged' or 'rejected') and flight count.
PAGE_OUTCOMES = TableSpec(
    "flight_page_outcomes", {"msg_id": "bigint", "outcome": "string", "received": "int"}
)


@dataclass(frozen=True)
class LoadReport:
    """Counts of the rows written and the messages quarantined by a load."""

    stored: int
    rejected: int


def stage_flights(
    warehouse: Warehouse,
    responses: DataFrame,
    arrival_airport: str | None = HUB_AIRPORT,
    load: str | None = None,
) -> LoadReport:
    """Append the flights that arrive at ``arrival_airport`` (any airport, if None) to ``stg_flights``.

    Duplicates within a response are dropped; duplicates across responses are kept, as they record a flight's progress.
    Each response is staged in full or not at all, and failed or invalid ones are quarantined. New ids increase with
    ``msg_id``. Retries with the same ``load`` name are idempotent.
    """
    load = load or generate_load_name()
    with cached(validate_pages(responses, arrival_airport)) as pages:
        outcome = when(col("reason").isNull(), "staged").otherwise("rejected")
        outcomes = pages.filter(col("received") > 0).withColumn("outcome", outcome)
        staged_count, _, rejected_count = run_concurrently(
            warehouse.spark,
            lambda: warehouse.table(STG_FLIGHTS).append(
                build_staging_rows(pages), load, ["msg_id", "flight_index"]
            ),
            lambda: warehouse.table(PAGE_OUTCOMES).append(outcomes, load),
            lambda: warehouse.quarantine(STAGING_JOB, pages, load),
        )
    return LoadReport(staged_count, rejected_count)
