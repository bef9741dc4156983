"""Load weather reports into their dimension, and refresh the cleaned metric table from it."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, when

from skyledger.feeds.weather import (
    METRIC_MEASURES,
    REPORT_KEY_COLUMNS,
    to_metric_value,
    overflows_metric_type,
    validate_reports,
)
from skyledger.operators.dedupe import first_per_key
from skyledger.operators.keys import with_row_numbers
from skyledger.operators.lookup import join_lookup
from skyledger.operators.pruning import build_time_pruning_filter
from skyledger.operators.reuse import cached
from skyledger.operators.together import run_concurrently
from skyledger.plans.staging import LoadReport
from skyledger.schemas import DIM_WEATHER, STG_WEATHER, TableSpec
from skyledger.sources.table import generate_load_name
from skyledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

WEATHER_JOB = "weather_observations"
# Keep each file's time range narrow so later loads can skip it. msg_id avoids skew from reports with a null time.
_FILE_SORT_COLUMNS = ("observation_time", "msg_id")

# One row per accepted message, with its outcome ('inserted' or 'ignored') and the key of the matching dimension row.
WEATHER_OUTCOMES = TableSpec(
    "weather_outcomes",
    {
        "msg_id": "bigint",
        "airport_icao": "string",
        "observation_time": "timestamp_ntz",
        "outcome": "string",
        "weather_key": "bigint",
    },
)


def _has_natural_key() -> Column:
    return col("airport_icao").isNotNull() & col("observation_time").isNotNull()


def first_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate reports by station and time, keeping the first. Reports missing either value are all kept."""
    deduplicated = first_per_key(
        reports.filter(_has_natural_key()), REPORT_KEY_COLUMNS, ["msg_id"]
    )
    return deduplicated.unionByName(reports.filter(~_has_natural_key()))


def classify_report_outcomes(
    reports: DataFrame, stored_reports: DataFrame, load: str
) -> DataFrame:
    """Return each report's outcome and surrogate key. ``stored_reports`` must include the rows inserted by ``load``."""
    is_current_load = col("load_name") == load
    key_lookup = (
        stored_reports.filter(_has_natural_key())
        .groupBy(*REPORT_KEY_COLUMNS)
        .agg(
            F.min("weather_key").alias("weather_key"),
            F.min(when(is_current_load, col("msg_id"))).alias("inserted_by"),
        )
    )
    resolved = join_lookup(
        reports.select("msg_id", *REPORT_KEY_COLUMNS), key_lookup, REPORT_KEY_COLUMNS
    )
    null_key_reports = stored_reports.filter(
        is_current_load & ~_has_natural_key()
    ).withColumn("inserted_by", col("msg_id"))
    outcome = when(col("inserted_by") == col("msg_id"), "inserted").otherwise("ignored")
    return resolved.unionByName(null_key_reports.select(*resolved.columns)).withColumn(
        "outcome", outcome
    )


def load_weather(
    warehouse: Warehouse, messages: DataFrame, load: str | None = None
) -> LoadReport:
    """Insert the reports not already in ``dim_weather``, and record every accepted message's outcome.

    Reports are deduplicated against the dimension itself, so a duplicate is detected however late it arrives.
    Reads of the dimension are pruned to the times around those in the load.
    """
    load = load or generate_load_name()
    with cached(validate_reports(messages)) as validated:
        stored_count, rejected_count = run_concurrently(
            warehouse.spark,
            lambda: _insert_reports(
                warehouse, validated.filter(col("reason").isNull()), load
            ),
            lambda: warehouse.quarantine(WEATHER_JOB, validated, load),
        )
    return LoadReport(stored_count, rejected_count)


def _insert_reports(warehouse: Warehouse, reports: DataFrame, load: str) -> int:
    dimension = warehouse.table(DIM_WEATHER)
    time_filter = build_time_pruning_filter(reports, "observation_time")
    inserted_count = dimension.insert_missing(
        first_reports(reports),
        REPORT_KEY_COLUMNS,
        load,
        time_filter,
        _FILE_SORT_COLUMNS,
    )
    null_time_reports = dimension.read_loaded(load).filter(
        col("observation_time").isNull()
    )
    candidates = dimension.read().filter(time_filter).union(null_time_reports)
    warehouse.table(WEATHER_OUTCOMES).append(
        classify_report_outcomes(reports, candidates, load), load
    )
    return inserted_count


@dataclass(frozen=True)
class CleaningReport:
    """Row counts for a refresh. If ``overflowing`` is nonzero, no rows were written."""

    read: int
    overflowing: int
    written: int


def convert_weather_to_metric(weather: DataFrame) -> DataFrame:
    """Convert the readings to Celsius, km/h and km, with two decimal places."""
    metric_columns = {
        column: to_metric_value(name, col(name))
        for name, (column, _) in METRIC_MEASURES.items()
    }
    return weather.withColumns(metric_columns)


def clean_weather(warehouse: Warehouse) -> CleaningReport:
    """Rebuild ``stg_weather`` from all of ``dim_weather``, with ids starting at 1.

    The existing table is left unchanged if the input is empty or any reading overflows its column type.
    """
    weather = warehouse.read(DIM_WEATHER)
    has_overflow = greatest(
        *(overflows_metric_type(name, col(name)) for name in METRIC_MEASURES)
    )
    read_count, overflow_count = weather.agg(count("*"), count_if(has_overflow)).first()
    if overflow_count or not read_count:
        log.warning(
            "stg_weather was not refreshed: %d rows read, %d out of range",
            read_count,
            overflow_count,
        )
        return CleaningReport(read_count, overflow_count, written=0)
    written_count = warehouse.table(STG_WEATHER).replace(
        with_row_numbers(convert_weather_to_metric(weather), "id", "weather_key")
    )
    return CleaningReport(read_count, overflow_count, written_count)
