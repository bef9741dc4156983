"""Data quality audits: row counts, completeness, reconciliation, unmatched codes and key conflicts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    lit,
    lower,
    sort_array,
    struct,
    trim,
    upper,
    when,
)

from skyledger.analytics.views import fact_grain, normalize_iata_codes
from skyledger.feeds.flights import FLIGHT_KEY_COLUMNS, decode_pages, without_repeats
from skyledger.feeds.states import decode_snapshots
from skyledger.operators.lookup import dedupe_by_code
from skyledger.plans.dimensions import airport_codes
from skyledger.schemas import FACT_FLIGHTS


def row_counts(
    tables: Mapping[str, DataFrame], name_col: str = "table_name"
) -> DataFrame:
    """Return the ``row_count`` of each DataFrame, with its name in the ``name_col`` column."""
    counts = (
        df.agg(lit(name).alias(name_col), count("*").alias("row_count"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)


def step_row_counts(
    responses: DataFrame,
    state_messages: DataFrame,
    staging: DataFrame,
    weather: DataFrame,
) -> DataFrame:
    """Count the rows processed by each load step.

    Dimension candidates are counted without normalizing their codes, whether or not they are already stored.
    """

    def sum_array_sizes(messages: DataFrame, **arrays: Column) -> DataFrame:
        totals = (
            coalesce(F.sum(array_size(array)), lit(0)).alias(step)
            for step, array in arrays.items()
        )
        return messages.agg(*totals).unpivot([], list(arrays), "step", "row_count")

    pages = decode_pages(responses)
    flights = col("flights")
    flight_counts = sum_array_sizes(
        pages, flights_received=flights, flights_deduplicated=without_repeats(flights)
    )
    step_inputs = {
        "airport_candidates": airport_codes(staging).dropna().distinct(),
        "airline_candidates": staging.select("airline_iata", "airline_name")
        .dropna()
        .select("airline_iata")
        .distinct(),
        "aircraft_candidates": staging.select("aircraft_icao24").dropna().distinct(),
        "schedule_facts": staging,
        "weather_read": weather,
    }
    state_counts = sum_array_sizes(
        decode_snapshots(state_messages), states_received=col("states")
    )
    return flight_counts.unionByName(state_counts).unionByName(
        row_counts(step_inputs, "step")
    )


def profile_fact_columns(facts: DataFrame) -> DataFrame:
    """Return the total and non-null row counts for each fact grain and column."""
    columns = list(FACT_FLIGHTS.columns)
    counts = facts.groupBy(fact_grain().alias("grain")).agg(
        count("*").alias("total_rows"), *(count(name).alias(name) for name in columns)
    )
    grains = facts.sparkSession.sql(
        "SELECT * FROM VALUES ('schedule'), ('position') AS grains(grain)"
    )
    grain_counts = grains.join(counts, "grain", "left").fillna(0)
    profile = grain_counts.unpivot(
        ["grain", "total_rows"], columns, "column_name", "filled_rows"
    )
    return profile.select("grain", "column_name", "total_rows", "filled_rows")


def reconcile_archive(archive: DataFrame, facts: DataFrame) -> DataFrame:
    """Compare archive and position fact counts for each snapshot time and report whether they match."""
    archive_counts = archive.groupBy("snapshot_time").agg(
        count("*").alias("documents"),
        F.max(array_size("states.on_ground")).alias("archived_states"),
    )
    positions = facts.filter(col("snapshot_time").isNotNull())
    fact_counts = positions.groupBy("snapshot_time").agg(
        count("*").alias("position_facts")
    )
    match_status = (
        when(col("documents") == 0, "facts_only")
        .when(col("position_facts") == 0, "archive_only")
        .when(col("archived_states") != col("position_facts"), "count_differs")
        .when(col("documents") > 1, "archive_repeated")
        .otherwise("match")
    )
    return (
        archive_counts.join(fact_counts, "snapshot_time", "full")
        .fillna(0)
        .withColumn("verdict", match_status)
    )


def _summarize_key_usage(df: DataFrame, *key_columns: str) -> DataFrame:
    return (
        df.dropna(subset=list(key_columns))
        .groupBy(*key_columns)
        .agg(
            count("*").alias("staged_rows"),
            F.min("ingestion_date").alias("first_ingested"),
            F.max("ingestion_date").alias("last_ingested"),
        )
    )


def find_unmatched_codes(
    staging: DataFrame, airports: DataFrame, airlines: DataFrame, aircraft: DataFrame
) -> DataFrame:
    """Return staged codes missing from their dimension, with the number of rows that would get a null foreign key."""
    lookups = {
        "departure": (upper("departure_iata"), airports, "iata_code"),
        "arrival": (upper("arrival_iata"), airports, "iata_code"),
        "airline": (upper("airline_iata"), airlines, "iata_code"),
        "aircraft": (lower("aircraft_icao24"), aircraft, "icao24"),
    }
    staged_codes = (
        struct(lit(role).alias("role"), code.alias("code"))
        for role, (code, _, _) in lookups.items()
    )
    dim_codes = (
        dim_df.select(lit(role).alias("role"), col(code_col).alias("code"))
        for role, (_, dim_df, code_col) in lookups.items()
    )
    usage = _summarize_key_usage(
        staging.select("ingestion_date", inline(F.array(*staged_codes))), "role", "code"
    )
    return usage.join(
        reduce(DataFrame.unionByName, dim_codes), ["role", "code"], "left_anti"
    )


def find_airline_name_conflicts(staging: DataFrame, airlines: DataFrame) -> DataFrame:
    """Return staged airline names that differ from the stored name.

    ``kind`` is 'spelling' if the names differ only in case or surrounding spaces, and 'rename' otherwise.
    """
    staged_names = staging.select(
        upper("airline_iata").alias("iata_code"),
        col("airline_name").alias("staged_name"),
        "ingestion_date",
    )
    dim_df = airlines.withColumnRenamed("airline_name", "stored_name")
    stored_names = dedupe_by_code(dim_df, "iata_code", "airline_key", "stored_name")
    name_pairs = _summarize_key_usage(staged_names, "iata_code", "staged_name").join(
        stored_names, "iata_code"
    )
    is_normalized_match = upper(trim("staged_name")) == upper(trim("stored_name"))
    return name_pairs.filter(col("staged_name") != col("stored_name")).select(
        "iata_code",
        "staged_name",
        "stored_name",
        "staged_rows",
        "first_ingested",
        "last_ingested",
        when(is_normalized_match, "spelling").otherwise("rename").alias("kind"),
    )


def find_dedupe_key_collisions(staging: DataFrame) -> DataFrame:
    """Return flight number and departure time pairs shared by multiple airlines, which deduplication would merge."""
    key_columns = list(FLIGHT_KEY_COLUMNS)
    normalized_df = normalize_iata_codes(staging).dropna(subset=key_columns)
    has_route = col("departure_iata").isNotNull() & col("arrival_iata").isNotNull()
    # Set sizes are bounded by code cardinality, not fetch count, and are partially aggregated before the shuffle.
    flights = normalized_df.groupBy(*key_columns).agg(
        sort_array(collect_set("airline_iata")).alias("airlines"),
        collect_set(when(has_route, struct("departure_iata", "arrival_iata"))).alias(
            "routes"
        ),
        count("*").alias("staged_rows"),
    )
    return flights.filter(array_size("airlines") > 1).withColumns(
        {
            "airlines": array_join("airlines", ","),
            "routes": array_size("routes").cast("bigint"),
        }
    )
