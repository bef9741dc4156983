"""Copies of the fact and weather tables laid out for data skipping, as a substitute for indexes.

Facts are partitioned by date. Within a date, position rows are sorted by aircraft. Schedule rows, which have
neither key, are Z-ordered by airline and both airports, so that each file covers a narrow range of all three.
Weather is partitioned by day and sorted by station and time. Skipping relies on Parquet statistics and Bloom filters.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, percentile_approx, when

from skyledger.functions.times import timestamp_ntz_literal
from skyledger.operators.together import run_concurrently
from skyledger.schemas import DIM_WEATHER, FACT_FLIGHTS

SCHEDULE_LOOKUP_KEYS = ("airline_key", "departure_airport_key", "arrival_airport_key")
FACT_LOOKUP_KEYS = ("date_key", "aircraft_key", *SCHEDULE_LOOKUP_KEYS)

_BITS_PER_COLUMN = 5
_ROW_GROUP_BYTES = 32 << 20


def z_order_key(df: DataFrame, columns: Sequence[str]) -> Column:
    """Build a sort key that interleaves the bits of each integer column's quantile rank; null if all columns are null.

    Using ranks rather than raw values keeps the Z-order curve balanced when keys are sparse or skewed.
    """
    num_ranks = 1 << _BITS_PER_COLUMN
    probabilities = [rank / num_ranks for rank in range(1, num_ranks)]
    quantiles = df.agg(
        *(percentile_approx(name, probabilities, 1000) for name in columns)
    ).first()

    def spread_bits(rank: int, column_index: int) -> int:
        return sum(
            (rank >> bit & 1) << (bit * len(columns) + column_index)
            for bit in range(_BITS_PER_COLUMN)
        )

    def encode_column(
        column_index: int, name: str, boundaries: list[int] | None
    ) -> Column:
        when_clauses = " ".join(
            f"WHEN `{name}` <= {boundary} THEN {spread_bits(rank, column_index)}"
            for rank, boundary in enumerate(boundaries or [])
        )
        return expr(
            f"CASE WHEN `{name}` IS NULL THEN 0 {when_clauses} ELSE {spread_bits(num_ranks - 1, column_index)} END"
        )

    z_value = reduce(
        add,
        (
            encode_column(index, name, quantiles[index])
            for index, name in enumerate(columns)
        ),
    )
    return when(coalesce(*columns).isNotNull(), z_value)


class LookupLayout:
    """Lookup-optimized copies of the fact and weather tables, stored at ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.facts_path = f"{location}/{FACT_FLIGHTS.name}"
        self.weather_path = f"{location}/{DIM_WEATHER.name}"

    def write(
        self, facts: DataFrame, weather: DataFrame, rows_per_file: int = 0
    ) -> None:
        """Write all rows of both tables, unchanged, to the new location. ``rows_per_file=0`` sets no per-file limit."""

        def write_sorted(
            df: DataFrame,
            path: str,
            sort_columns: Sequence[str],
            bloom_filter_columns: Sequence[str],
        ) -> None:
            options = {
                f"parquet.bloom.filter.enabled#{name}": "true"
                for name in bloom_filter_columns
            }
            options |= {
                "parquet.block.size": str(_ROW_GROUP_BYTES),
                "maxRecordsPerFile": str(rows_per_file),
            }
            # The last sort column is the unique key, so the range partitioner can split even heavily skewed values.
            sorted_df = (
                df.repartitionByRange(*sort_columns)
                .sortWithinPartitions(*sort_columns)
                .drop("_curve")
            )
            sorted_df.write.options(**options).partitionBy(sort_columns[0]).parquet(
                path
            )

        def write_facts() -> None:
            df = facts.select(
                *FACT_FLIGHTS.columns,
                z_order_key(facts, SCHEDULE_LOOKUP_KEYS).alias("_curve"),
            )
            write_sorted(
                df,
                self.facts_path,
                ["date_key", "aircraft_key", "_curve", "flight_key"],
                SCHEDULE_LOOKUP_KEYS,
            )

        def write_weather() -> None:
            observation_date = (
                col("observation_time").cast("date").alias("observation_date")
            )
            df = weather.select(*DIM_WEATHER.columns, observation_date)
            write_sorted(
                df,
                self.weather_path,
                ["observation_date", "airport_icao", "observation_time", "weather_key"],
                [],
            )

        run_concurrently(self.spark, write_facts, write_weather)

    def facts(self) -> DataFrame:
        """Read the fact table. Filters on any of ``FACT_LOOKUP_KEYS`` benefit from data skipping."""
        df = self.spark.read.schema(FACT_FLIGHTS.ddl(with_lineage=False)).parquet(
            self.facts_path
        )
        return df.select(*FACT_FLIGHTS.columns)

    def weather(self) -> DataFrame:
        """Read the weather table, including its partition column ``observation_date``."""
        schema = f"{DIM_WEATHER.ddl(with_lineage=False)}, observation_date date"
        return self.spark.read.schema(schema).parquet(self.weather_path)

    def reports(self, station: str, start: datetime, end: datetime) -> DataFrame:
        """Return a station's reports from ``start`` (inclusive) to ``end`` (exclusive)."""
        observation_time = col("observation_time")
        pruned = self.weather().filter(
            col("observation_date").between(start.date(), end.date())
        )
        in_time_range = (observation_time >= timestamp_ntz_literal(start)) & (
            observation_time < timestamp_ntz_literal(end)
        )
        return pruned.filter((col("airport_icao") == station) & in_time_range).drop(
            "observation_date"
        )
