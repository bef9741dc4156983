"""Bulk import a downloaded dataset of historical flights into staging.

Both readers return records with the staging columns and a ``position`` that increases in file and line order.
Invalid lines also carry a rejection ``reason`` and their raw text (``value``).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    get,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract_all,
    replace,
    size,
    struct,
    substr,
    to_json,
    transform,
    when,
)

from skyledger.feeds.flights import (
    FLIGHT_KEY_COLUMNS,
    FLIGHT_FIELD_PATHS,
    flight_violations,
    normalize_codes,
    cast_flight_columns,
)
from skyledger.functions.convert import find_first_violation
from skyledger.functions.times import load_time
from skyledger.operators.lookup import join_lookup
from skyledger.operators.reuse import materialized, with_column_no_pushdown
from skyledger.plans.staging import LoadReport
from skyledger.schemas import STG_FLIGHTS
from skyledger.sources.table import generate_load_name
from skyledger.sources.warehouse import Warehouse

IMPORT_JOB = "history_import"

# Header fields of the weekly download, in order, mapped to their staging columns.
WEEKLY_FIELDS = {
    "FL_DATE": "flight_date",
    "CARRIER": "airline_iata",
    "CARRIER_NAME": "airline_name",
    "FL_NUM": "flight_number",
    "HEX": "aircraft_icao24",
    "ORIGIN": "departure_iata",
    "DEST": "arrival_iata",
    "SCHED_DEP": "scheduled_departure",
    "ACTUAL_DEP": "actual_departure",
    "DEP_DELAY": "departure_delay",
    "SCHED_ARR": "scheduled_arrival",
    "ACTUAL_ARR": "actual_arrival",
    "ARR_DELAY": "arrival_delay",
    "STATUS": "status",
    "REMARK": None,
}
# The weekly download uses exactly one format for each data type.
_WEEKLY_TYPE_PATTERNS = {
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp_ntz": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
    "int": r"-?\d+(\.0)?",
}
_CSV_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "enforceSchema": "false",
    "columnNameOfCorruptRecord": "_broken_line",
}


def read_flight_csv(
    spark: SparkSession,
    path: str,
    column_mapping: Mapping[str, str] | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read flight records from generic CSV files, assigning ``position`` in file path order.

    ``column_mapping`` maps staging columns to CSV header names where they differ. Missing optional columns
    are null, and extra columns are ignored. Timestamps must be ISO 8601.
    """
    column_mapping, options = column_mapping or {}, {**_CSV_OPTIONS, **(options or {})}
    if unknown_columns := column_mapping.keys() - FLIGHT_FIELD_PATHS.keys():
        raise ValueError(f"not staging columns: {sorted(unknown_columns)}")
    schema = spark.read.options(**options).csv(path).schema
    source_columns = {
        name: column_mapping.get(name, name) for name in FLIGHT_FIELD_PATHS
    }
    if missing_columns := {
        source_columns[name] for name in (*FLIGHT_KEY_COLUMNS, *column_mapping)
    } - set(schema.names):
        raise ValueError(f"{path} has no columns {sorted(missing_columns)}")

    fields = [
        (
            col(f"`{source}`") if source in schema.names else lit(None).cast("string")
        ).alias(name)
        for name, source in source_columns.items()
    ]
    lines = (
        spark.read.options(**options)
        .schema(schema.add("_broken_line", "string"))
        .csv(path)
    )
    corrupt_record = col("_broken_line")
    # A task reads each file split sequentially, but may receive the splits in any order.
    position = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    # Selecting every column also prevents CSV column pruning, so Spark detects lines with the wrong field count.
    line = struct("*").alias("line")
    parsed = lines.select(
        position.alias("position"),
        struct(*fields).alias("flight"),
        corrupt_record,
        line,
    )
    return _build_validated_records(
        parsed,
        corrupt_record.isNotNull(),
        flight_violations,
        coalesce(corrupt_record, to_json("line")),
    )


def parse_weekly_lines(lines: DataFrame) -> DataFrame:
    """Parse the weekly download from one row per line (``line_id``, ``value``), using ``line_id`` as ``msg_id``.

    Header lines are skipped wherever they appear. Quoting is validated strictly, unlike in Spark's CSV reader, which
    would treat the unclosed quote of a truncated line as text.
    """
    value = coalesce("value", lit(""))
    header = ",".join(WEEKLY_FIELDS)
    rows = lines.filter(~value.isin(header, f"\N{BYTE ORDER MARK}{header}"))
    raw_fields = regexp_extract_all(concat(value, lit(",")), lit(rf"\G({_CSV_FIELD}),"))
    rows = with_column_no_pushdown(rows, "fields", raw_fields)
    is_well_formed = (size("fields") == len(WEEKLY_FIELDS)) & (
        array_join("fields", ",") == value
    )

    def unquote(field: Column) -> Column:
        unescaped = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return nullif(when(field.startswith('"'), unescaped).otherwise(field), lit(""))

    def build_rules(flight: Column) -> dict[str, Column]:
        rules = flight_violations(flight)
        for name, rule in rules.items():
            if pattern := _WEEKLY_TYPE_PATTERNS.get(STG_FLIGHTS.columns[name]):
                rules[name] = rule.when(
                    ~flight[name].rlike(rf"\A{pattern}\z"), "bad_type"
                )
        return rules

    flight = struct(
        *(
            get("texts", index).alias(name)
            for index, name in enumerate(WEEKLY_FIELDS.values())
            if name
        )
    )
    rows = with_column_no_pushdown(rows, "texts", transform("fields", unquote))
    parsed = rows.withColumns({"position": col("line_id"), "flight": flight})
    return _build_validated_records(
        parsed, ~is_well_formed, build_rules, col("value")
    ).withColumn("msg_id", col("position"))


def _build_validated_records(
    lines: DataFrame,
    is_malformed: Column,
    build_rules: Callable[[Column], Mapping[str, Column]],
    raw_text: Column,
) -> DataFrame:
    flight = col("flight")
    # Validate as a single-element array: inlining the checks generates a method too large for the JVM to compile.
    reason = when(is_malformed, "malformed").otherwise(
        find_first_violation(array(flight), build_rules)
    )
    validated = with_column_no_pushdown(
        lines.withColumn("flight", normalize_codes(flight)), "reason", reason
    )
    rejected_text = when(col("reason").isNotNull(), raw_text)
    return validated.select(
        "position", *cast_flight_columns(flight), "reason", rejected_text.alias("value")
    )


def import_flight_history(
    warehouse: Warehouse, records: DataFrame, load: str | None = None
) -> LoadReport:
    """Stage ``records`` with the import timestamp. Ids follow input order, so a flight's last line is its latest version.

    Invalid lines are quarantined individually, and duplicate lines are reduced to the last occurrence. Flights already
    in staging are skipped: imported rows get the highest ids and would otherwise be mistaken for a flight's latest
    state. A row without a flight number or scheduled departure is skipped if a staged row matches it on all columns.
    """
    load = load or generate_load_name("import")
    has_natural_key = expr(
        " AND ".join(f"{name} IS NOT NULL" for name in FLIGHT_KEY_COLUMNS)
    )
    dedupe_key = struct(
        *FLIGHT_KEY_COLUMNS,
        when(~has_natural_key, struct(*FLIGHT_FIELD_PATHS)).alias("content"),
    )

    # A download can be far too large to cache, so materialize the parsed lines as Parquet for the two writes.
    with materialized(records) as parsed:
        rejected_count = warehouse.quarantine(IMPORT_JOB, parsed, load)
        last_occurrence_aggs = (
            F.max(name).alias(name)
            for name in ("position", "msg_id")
            if name in parsed.columns
        )
        flights = (
            parsed.filter(col("reason").isNull())
            .groupBy(*FLIGHT_FIELD_PATHS)
            .agg(*last_occurrence_aggs)
        )
        flights = flights.withColumns(
            {"identity": dedupe_key, "ingestion_date": load_time()}
        )

        def find_new_flights(existing: DataFrame) -> DataFrame:
            return join_lookup(
                flights,
                existing.select(dedupe_key.alias("identity")).distinct(),
                ["identity"],
                "left_anti",
            )

        staged_count = warehouse.table(STG_FLIGHTS).extend(
            find_new_flights, load, key_order=["position"]
        )
    return LoadReport(staged_count, rejected_count)
