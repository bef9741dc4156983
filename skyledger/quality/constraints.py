"""Unique key, foreign key and column domain checks. Each check returns its violations."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    lower,
    posexplode,
    struct,
    substring_index,
    upper,
)

from skyledger.feeds.flights import decode_pages, flight_violations
from skyledger.feeds.routing import Feeds
from skyledger.feeds.states import decode_snapshots, state_violations
from skyledger.feeds.weather import (
    METRIC_MEASURES,
    decode_reports,
    overflows_metric_type,
    report_violations,
)
from skyledger.functions.convert import to_number, to_wall_clock
from skyledger.operators.reuse import with_column_no_pushdown
from skyledger.plans.dates import build_calendar
from skyledger.plans.dimensions import airport_codes
from skyledger.schemas import (
    DIM_AIRCRAFT,
    DIM_AIRLINES,
    DIM_AIRPORTS,
    DIM_DATE,
    DIM_WEATHER,
    FACT_FLIGHTS,
    STG_FLIGHTS,
    WAREHOUSE_TABLES,
    TableSpec,
)
from skyledger.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ForeignKey:
    """A nullable foreign key from ``column`` of ``table`` to the primary key of ``dimension``."""

    table: TableSpec
    column: str
    dimension: TableSpec


FOREIGN_KEYS = (
    ForeignKey(FACT_FLIGHTS, "departure_airport_key", DIM_AIRPORTS),
    ForeignKey(FACT_FLIGHTS, "arrival_airport_key", DIM_AIRPORTS),
    ForeignKey(FACT_FLIGHTS, "departure_weather_key", DIM_WEATHER),
    ForeignKey(FACT_FLIGHTS, "arrival_weather_key", DIM_WEATHER),
    ForeignKey(FACT_FLIGHTS, "airline_key", DIM_AIRLINES),
    ForeignKey(FACT_FLIGHTS, "aircraft_key", DIM_AIRCRAFT),
    ForeignKey(FACT_FLIGHTS, "date_key", DIM_DATE),
    ForeignKey(DIM_WEATHER, "airport_key", DIM_AIRPORTS),
)


def orphaned_rows(warehouse: Warehouse) -> DataFrame:
    """Return each foreign key value missing from its dimension, with the key of the referencing row.

    Each check scans only two columns and filters out nulls, so the full fact table is never shuffled.
    """

    def find_orphans(fk: ForeignKey) -> DataFrame:
        fk_values = (
            warehouse.read(fk.table)
            .filter(col(fk.column).isNotNull())
            .select(
                lit(fk.table.name).alias("table_name"),
                lit(fk.column).alias("column_name"),
                col(fk.table.key).alias("row_key"),
                col(fk.column).alias("missing_key"),
            )
        )
        dim_keys = warehouse.read(fk.dimension).select(
            col(fk.dimension.key).alias("member")
        )
        return fk_values.join(
            dim_keys, col("missing_key") == col("member"), "left_anti"
        )

    return reduce(DataFrame.unionByName, map(find_orphans, FOREIGN_KEYS))


def find_primary_key_violations(warehouse: Warehouse) -> DataFrame:
    """Return surrogate keys that are null or duplicated within their table."""

    def find_violations(spec: TableSpec) -> DataFrame:
        counts = (
            warehouse.read(spec)
            .groupBy(col(spec.key).alias("row_key"))
            .agg(count("*").alias("stored_rows"))
        )
        invalid_keys = counts.filter((col("stored_rows") > 1) | col("row_key").isNull())
        return invalid_keys.select(
            lit(spec.name).alias("table_name"), "row_key", "stored_rows"
        )

    return reduce(
        DataFrame.unionByName,
        (find_violations(spec) for spec in WAREHOUSE_TABLES if spec.key),
    )


def find_key_collisions(
    existing: DataFrame, candidates: DataFrame, key_expr: Column
) -> DataFrame:
    """Return the keys that would occur more than once if ``candidates`` were appended. Null keys are ignored."""

    def select_keys(df: DataFrame, is_stored: bool) -> DataFrame:
        return df.select(key_expr.alias("key_text"), lit(is_stored).alias("is_stored"))

    all_keys = (
        select_keys(existing, True).unionByName(select_keys(candidates, False)).dropna()
    )
    counts = all_keys.groupBy("key_text").agg(
        count_if("is_stored").alias("stored_rows"),
        count_if(~col("is_stored")).alias("candidate_rows"),
    )
    return counts.filter(col("stored_rows") + col("candidate_rows") > 1)


def find_natural_key_collisions(
    warehouse: Warehouse, weather_messages: DataFrame
) -> DataFrame:
    """Return the natural keys that a plain append of staging, the calendar and ``weather_messages`` would duplicate."""
    staging = warehouse.read(STG_FLIGHTS)
    obs_time = col("observation_time")
    airports = (
        airport_codes(staging).distinct().select(upper("iata_code").alias("iata_code"))
    )
    airlines = (
        staging.select("airline_iata")
        .distinct()
        .select(upper("airline_iata").alias("iata_code"))
    )
    aircraft = (
        staging.select("aircraft_icao24")
        .distinct()
        .select(lower("aircraft_icao24").alias("icao24"))
    )
    reports = with_column_no_pushdown(
        decode_reports(weather_messages), "observation_time", to_wall_clock(obs_time)
    )
    report_key = concat(
        "airport_icao", lit(" "), substring_index(obs_time.cast("string"), ".", 1)
    )
    checks = [
        (DIM_AIRPORTS, airports, col("iata_code")),
        (DIM_AIRLINES, airlines, col("iata_code")),
        (DIM_AIRCRAFT, aircraft, col("icao24")),
        (DIM_DATE, build_calendar(warehouse.spark), col("full_date").cast("string")),
        (DIM_WEATHER, reports, report_key),
    ]
    collisions = (
        find_key_collisions(warehouse.read(spec), candidates, key).select(
            lit(spec.name).alias("table_name"), "*"
        )
        for spec, candidates, key in checks
    )
    return reduce(DataFrame.unionByName, collisions)


def _find_invalid_values(
    feed: str, records: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    checks = (
        struct(lit(name).alias("column_name"), rule.alias("rule"))
        for name, rule in rules.items()
    )
    results = records.select(
        lit(feed).alias("feed"), "msg_id", "record_index", inline(array(*checks))
    )
    return results.filter(col("rule").isNotNull())


def find_domain_violations(feeds: Feeds) -> DataFrame:
    """Report each raw feed value that is invalid for its warehouse column, with the rule it violates."""

    def explode_records(decoded: DataFrame, array_col: str) -> DataFrame:
        return decoded.select(
            "msg_id", posexplode(array_col).alias("record_index", "record")
        )

    weather_rules = report_violations()
    for name in METRIC_MEASURES:
        weather_rules[name] = weather_rules[name].when(
            overflows_metric_type(name, to_number(col(name))), "overflow"
        )
    flights = explode_records(decode_pages(feeds.flights), "flights")
    states = explode_records(decode_snapshots(feeds.states), "states")
    reports = decode_reports(feeds.weather).withColumn("record_index", lit(0))
    return (
        _find_invalid_values("flights", flights, flight_violations(col("record")))
        .unionByName(
            _find_invalid_values("states", states, state_violations(col("record")))
        )
        .unionByName(_find_invalid_values("weather", reports, weather_rules))
    )
