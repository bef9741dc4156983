"""Live airport views: delay alerts and an hourly board of delays and weather.

Arbitrarily late data must be counted, which rules out watermarks. To avoid unbounded growth of Spark's state store,
deduplication state and aggregates are kept in tables, and each micro-batch reads only the time range it covers.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, window
from pyspark.sql.streaming import StreamingQuery

from skyledger.feeds.flights import FLIGHT_KEY_COLUMNS
from skyledger.feeds.weather import REPORT_KEY_COLUMNS
from skyledger.functions.codes import iata_code
from skyledger.functions.times import HOUR, floor_time
from skyledger.functions.units import is_late
from skyledger.operators.dedupe import first_per_key
from skyledger.operators.pruning import build_time_pruning_filter
from skyledger.operators.reuse import cached, materialized
from skyledger.operators.together import run_concurrently
from skyledger.plans.schedules import with_airport_key
from skyledger.schemas import DIM_WEATHER, STG_FLIGHTS, TableSpec
from skyledger.sources.table import Table
from skyledger.sources.upsert import UpsertTable
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.consumer import start_consumer

COUNTED_ARRIVALS = TableSpec(
    "delay_alert_flights",
    {
        **STG_FLIGHTS.pick(*FLIGHT_KEY_COLUMNS, "scheduled_arrival", "arrival_delay"),
        "airport": "string",
    },
    ranged_by=("scheduled_departure",),
)
ARRIVAL_WINDOWS = TableSpec(
    "delay_alerts",
    {
        "airport": "string",
        "window_start": "timestamp_ntz",
        "flights": "bigint",
        "late_flights": "bigint",
        "max_delay_min": "int",
        "is_alert": "boolean",
    },
    ranged_by=("window_start",),
)
COUNTED_DEPARTURES = TableSpec(
    "airport_board_flights",
    STG_FLIGHTS.pick(*FLIGHT_KEY_COLUMNS, "departure_iata", "departure_delay"),
    ranged_by=("scheduled_departure",),
)
COUNTED_REPORTS = TableSpec(
    "airport_board_reports",
    DIM_WEATHER.pick(*REPORT_KEY_COLUMNS),
    ranged_by=("observation_time",),
)
AIRPORT_BOARD = TableSpec(
    "airport_board",
    {
        "airport_key": "bigint",
        "hour_start": "timestamp_ntz",
        "departures": "bigint",
        "total_delay_min": "bigint",
        "mean_delay_min": "double",
        "reports": "bigint",
        "min_visibility_m": "double",
        "max_wind_knots": "double",
    },
    ranged_by=("hour_start",),
)


def _get_uncounted_flights(
    dedupe_table: Table, flights_df: DataFrame, load: str
) -> DataFrame:
    """Store and return the first record of each flight not seen in earlier batches. A replay returns the same rows."""
    time_filter = (
        build_time_pruning_filter(flights_df, "scheduled_departure")
        if dedupe_table.loads()
        else None
    )
    dedupe_table.insert_missing(
        first_per_key(flights_df, FLIGHT_KEY_COLUMNS, ["id"]),
        FLIGHT_KEY_COLUMNS,
        load,
        time_filter,
    )
    return dedupe_table.read_loaded(load)


def _get_arrival_windows_table(warehouse: Warehouse) -> UpsertTable:
    return UpsertTable(warehouse.table(ARRIVAL_WINDOWS), ["airport", "window_start"])


def delay_alerts(warehouse: Warehouse) -> DataFrame:
    """Return the windows with an active alert. On-time flights that are reported later can clear an alert."""
    return (
        _get_arrival_windows_table(warehouse).read().filter("is_alert").drop("is_alert")
    )


def start_delay_alerts(
    warehouse: Warehouse,
    staging: DataFrame,
    window_hours: int = 3,
    min_flights: int = 3,
    late_share: float = 0.5,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that alerts when at least ``late_share`` of an airport's arrivals in a sliding window are late.

    Windows slide by one hour. ``staging`` is a stream of staging rows ordered by ID. Each flight is counted once,
    using its first known arrival delay.
    """
    windows_table = _get_arrival_windows_table(warehouse)
    flight_count = F.sum("flights")
    late_count = F.sum("late_flights")
    agg_exprs = [
        flight_count.alias("flights"),
        late_count.alias("late_flights"),
        F.max("max_delay_min").alias("max_delay_min"),
        (
            (flight_count >= min_flights) & (late_count >= flight_count * late_share)
        ).alias("is_alert"),
    ]

    def upsert_batch(batch_df: DataFrame, load: str) -> None:
        arrivals_df = _get_uncounted_flights(
            warehouse.table(COUNTED_ARRIVALS), batch_df, load
        )
        updates_df = arrivals_df.select(
            "airport",
            window("scheduled_arrival", f"{window_hours} hours", "1 hour")[
                "start"
            ].alias("window_start"),
            lit(1).alias("flights"),
            is_late(col("arrival_delay")).cast("int").alias("late_flights"),
            col("arrival_delay").alias("max_delay_min"),
        )
        windows_table.merge(updates_df, agg_exprs, load, time_column="window_start")

    valid_df = (
        staging.withColumn("airport", iata_code("arrival_iata"))
        .select("id", *COUNTED_ARRIVALS.columns)
        .dropna()
    )
    return start_consumer(
        warehouse, ARRIVAL_WINDOWS.name, valid_df, upsert_batch, every
    )


def _get_airport_board_table(warehouse: Warehouse) -> UpsertTable:
    return UpsertTable(warehouse.table(AIRPORT_BOARD), ["airport_key", "hour_start"])


def airport_board(warehouse: Warehouse) -> DataFrame:
    """Return the departure count, mean delay and weather for each airport and hour with at least one departure."""
    return (
        _get_airport_board_table(warehouse)
        .read()
        .filter(col("departures") > 0)
        .drop("total_delay_min")
    )


def start_airport_board(
    warehouse: Warehouse,
    staging: DataFrame,
    weather: DataFrame,
    airports: DataFrame,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that maintains ``airport_board`` from a staging stream, ordered by ID, and a weather stream.

    Both streams are aggregated by airport and hour and upserted into the same row. There is no stream-stream join
    between flights and reports, so it does not matter which stream is ahead.
    """
    board_table = _get_airport_board_table(warehouse)
    stations_df = airports.select("airport_key", col("icao_code").alias("airport_icao"))
    agg_exprs = [
        F.sum("departures").alias("departures"),
        F.sum("total_delay_min").alias("total_delay_min"),
        (F.sum("total_delay_min") / F.sum("departures")).alias("mean_delay_min"),
        coalesce(F.sum("reports"), lit(0)).alias("reports"),
        F.min("min_visibility_m").alias("min_visibility_m"),
        F.max("max_wind_knots").alias("max_wind_knots"),
    ]

    def aggregate_hourly_departures(df: DataFrame, load: str) -> DataFrame:
        new_flights_df = _get_uncounted_flights(
            warehouse.table(COUNTED_DEPARTURES), df, load
        )
        matched_df = with_airport_key(new_flights_df, airports, "departure").dropna(
            subset="departure_airport_key"
        )
        hour_start = floor_time(col("scheduled_departure"), HOUR).alias("hour_start")
        grouped = matched_df.groupBy(
            col("departure_airport_key").alias("airport_key"), hour_start
        )
        return grouped.agg(
            count("*").alias("departures"),
            F.sum("departure_delay").alias("total_delay_min"),
        )

    def aggregate_hourly_weather(df: DataFrame, load: str) -> DataFrame:
        dedupe_table = warehouse.table(COUNTED_REPORTS)
        time_filter = (
            build_time_pruning_filter(df, "observation_time")
            if dedupe_table.loads()
            else None
        )
        dedupe_table.insert_missing(
            df.select(*REPORT_KEY_COLUMNS).distinct(),
            REPORT_KEY_COLUMNS,
            load,
            time_filter,
        )
        # Reports with a duplicate key are counted once, but their readings still contribute to the min and max.
        new_keys_df = dedupe_table.read_loaded(load).select(
            *REPORT_KEY_COLUMNS, lit(1).alias("reports")
        )
        hour_start = floor_time(col("observation_time"), HOUR).alias("hour_start")
        hourly_df = (
            df.unionByName(new_keys_df, allowMissingColumns=True)
            .groupBy("airport_icao", hour_start)
            .agg(
                F.sum("reports").alias("reports"),
                F.min("visibility").alias("min_visibility_m"),
                F.max("wind_speed").alias("max_wind_knots"),
            )
        )
        return hourly_df.join(stations_df, "airport_icao").drop("airport_icao")

    def upsert_batch(batch_df: DataFrame, load: str) -> None:
        with cached(batch_df) as cached_df:
            departures_df, weather_df = run_concurrently(
                warehouse.spark,
                lambda: aggregate_hourly_departures(
                    cached_df.filter(col("id").isNotNull()), load
                ),
                lambda: aggregate_hourly_weather(
                    cached_df.filter(col("id").isNull()), load
                ),
            )
            with materialized(
                departures_df.unionByName(weather_df, allowMissingColumns=True)
            ) as updates_df:
                board_table.merge(updates_df, agg_exprs, load, time_column="hour_start")

    flights_df = staging.select("id", *COUNTED_DEPARTURES.columns).dropna(
        subset=[*FLIGHT_KEY_COLUMNS, "departure_delay"]
    )
    reports_df = weather.select(*REPORT_KEY_COLUMNS, "visibility", "wind_speed").dropna(
        subset=list(REPORT_KEY_COLUMNS)
    )
    return start_consumer(
        warehouse,
        AIRPORT_BOARD.name,
        flights_df.unionByName(reports_df, allowMissingColumns=True),
        upsert_batch,
        every,
    )
