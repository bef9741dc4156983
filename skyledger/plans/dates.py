"""Populate the date dimension: seed the calendar, add missing dates on demand, and set seasons and holidays."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, dayofyear, lit, min_by, struct

from skyledger.functions.dates import (
    HOLIDAYS,
    HolidayRules,
    calendar_attributes,
    season,
    timestamp_attributes,
)
from skyledger.schemas import DIM_DATE
from skyledger.sources.warehouse import Warehouse

CALENDAR_START = date(2026, 1, 1)
CALENDAR_END = date(2030, 12, 31)


def build_calendar(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build one dimension row per day from ``start`` to ``end``, inclusive."""
    offsets = spark.range((end - start).days + 1, numPartitions=1)
    return offsets.withColumns(
        calendar_attributes(date_add(lit(start), col("id").cast("int")))
    ).drop("id")


def seed_calendar(
    warehouse: Warehouse, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> int:
    """Insert the dates in the range that are missing from the dimension and return the inserted row count."""
    return warehouse.table(DIM_DATE).insert_missing(
        build_calendar(warehouse.spark, start, end), ["full_date"]
    )


def add_snapshot_dates(warehouse: Warehouse, snapshots: DataFrame) -> int:
    """Insert missing ``snapshot_time`` dates, taking the hour and minute from each date's first message."""
    first_snapshot_time = min_by(
        "snapshot_time", struct("msg_id", "snapshot_time")
    ).alias("asked_at")
    dates = (
        snapshots.select("msg_id", "snapshot_time")
        .groupBy(col("snapshot_time").cast("date"))
        .agg(first_snapshot_time)
    )
    members = dates.select("asked_at").withColumns(
        timestamp_attributes(col("asked_at"))
    )
    return warehouse.table(DIM_DATE).insert_missing(members, ["full_date"])


def fill_seasons_and_holidays(
    warehouse: Warehouse,
    holidays: HolidayRules = HOLIDAYS["geneva"],
    southern_hemisphere: bool = False,
) -> int:
    """Set ``season``, ``is_holiday`` and ``day_of_year`` for every stored date, leaving other columns unchanged."""
    full_date = col("full_date")
    updates = {
        "season": season(full_date, southern_hemisphere),
        "is_holiday": holidays.is_holiday(full_date),
        "day_of_year": dayofyear(full_date),
    }
    return warehouse.table(DIM_DATE).rewrite(lambda dates: dates.withColumns(updates))
