"""Key constraint enforcement on append: any duplicate key or orphaned row rejects the entire load."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
)

from skyledger.feeds.weather import REPORT_KEY_COLUMNS
from skyledger.operators.lookup import join_lookup
from skyledger.operators.reuse import materialized
from skyledger.quality.constraints import FOREIGN_KEYS, ForeignKey
from skyledger.schemas import (
    DIM_AIRCRAFT,
    DIM_AIRLINES,
    DIM_AIRPORTS,
    DIM_DATE,
    DIM_WEATHER,
    TableSpec,
)
from skyledger.sources.table import Table, generate_load_name
from skyledger.sources.warehouse import Warehouse

NATURAL_KEYS = {
    DIM_AIRPORTS.name: ("iata_code",),
    DIM_AIRLINES.name: ("iata_code",),
    DIM_AIRCRAFT.name: ("icao24",),
    DIM_DATE.name: ("full_date",),
    DIM_WEATHER.name: REPORT_KEY_COLUMNS,
}


@dataclass(frozen=True)
class WriteReport:
    """Row counts for a load. A row with multiple violations counts at most once as a duplicate and once as an orphan."""

    offered_rows: int
    repeated_rows: int
    orphan_rows: int
    written_rows: int


def violations_table(warehouse: Warehouse, spec: TableSpec) -> Table:
    """Return the table of rows that caused loads of ``spec`` to be rejected, with one entry per violation.

    ``rule`` is 'primary_key', 'natural_key' or 'foreign_key', and ``key`` holds the violating values as JSON.
    """
    audit_types = {
        "offered_in": "string",
        "row_no": "bigint",
        "rule": "string",
        "key": "string",
    }
    return Table(
        TableSpec("key_offences", audit_types | spec.stored_types),
        warehouse.folder / "key_offences" / spec.name,
    )


def validate_and_append(
    warehouse: Warehouse, spec: TableSpec, df: DataFrame, load_name: str | None = None
) -> WriteReport:
    """Append ``df`` to the table ``spec``, or reject the whole load if any row violates a key constraint.

    Violating rows are written to ``violations_table``. A row is a duplicate if it shares its primary or natural key
    with an existing row or another row in the load, and an orphan if one of its foreign keys is missing from the
    dimension. Null keys are ignored, and existing rows are not validated. Surrogate keys are generated if ``df`` has
    no key column. A rejected ``load_name`` can be retried; one that is already committed is skipped without validation.
    """
    load_name, violation_counts = load_name or generate_load_name(), {
        "repeated_rows": 0,
        "orphan_rows": 0,
    }
    has_key = spec.key in df.columns
    unique_keys = {
        "primary_key": [spec.key] if has_key else None,
        "natural_key": NATURAL_KEYS.get(spec.name),
    }

    # Materialize the input once so that validation and the write see the same rows.
    with materialized(
        spec.conform(df).withColumn("row_no", monotonically_increasing_id())
    ) as incoming:

        def validate_load(existing: DataFrame) -> DataFrame:
            violations = [
                _find_duplicate_keys(incoming, existing, rule, columns)
                for rule, columns in unique_keys.items()
                if columns
            ]
            violations += [
                _find_orphan_keys(incoming, warehouse, fk)
                for fk in FOREIGN_KEYS
                if fk.table.name == spec.name
            ]
            if violations:
                violation_counts.update(
                    _write_violations(
                        violations_table(warehouse, spec),
                        incoming,
                        reduce(DataFrame.union, violations),
                        load_name,
                    )
                )
            output_df = incoming if has_key or not spec.key else incoming.drop(spec.key)
            return output_df.limit(0) if any(violation_counts.values()) else output_df

        written_count = warehouse.table(spec).extend(validate_load, load_name)
        return WriteReport(
            incoming.count(), written_rows=written_count, **violation_counts
        )


def _find_duplicate_keys(
    incoming: DataFrame, existing: DataFrame, rule: str, columns: Sequence[str]
) -> DataFrame:
    incoming_keys = incoming.select("row_no", *columns).dropna()
    existing_keys = existing.select(*columns).join(
        incoming_keys.select(*columns).distinct(), list(columns), "left_semi"
    )
    duplicate_keys = (
        incoming_keys.select(*columns)
        .union(existing_keys)
        .groupBy(*columns)
        .count()
        .filter("count > 1")
    )
    return join_lookup(incoming_keys, duplicate_keys, columns, "left_semi").select(
        *_violation_columns(rule, columns)
    )


def _find_orphan_keys(
    incoming: DataFrame, warehouse: Warehouse, fk: ForeignKey
) -> DataFrame:
    dim_keys = warehouse.read(fk.dimension).select(
        col(fk.dimension.key).alias(fk.column)
    )
    fk_values = incoming.select("row_no", fk.column).dropna()
    return fk_values.join(dim_keys, fk.column, "left_anti").select(
        *_violation_columns("foreign_key", [fk.column])
    )


def _violation_columns(rule: str, columns: Sequence[str]) -> list[Column]:
    return [
        col("row_no"),
        lit(rule).alias("rule"),
        to_json(struct(*columns)).alias("key"),
    ]


def _write_violations(
    log_table: Table, incoming: DataFrame, violations: DataFrame, load_name: str
) -> dict[str, int]:
    """Write the full violating rows to ``log_table`` and return the duplicate and orphan counts.

    The checks shuffle only keys, so the full rows of a valid load are never shuffled.
    """
    with materialized(violations) as violations_df:
        is_orphan = col("rule") == "foreign_key"
        flag_exprs = bool_or(~is_orphan).alias("repeated"), bool_or(is_orphan).alias(
            "orphan"
        )
        row_flags = violations_df.groupBy("row_no").agg(*flag_exprs)
        duplicate_count, orphan_count = row_flags.agg(
            count_if("repeated"), count_if("orphan")
        ).first()
        if duplicate_count or orphan_count:
            log_table.append(
                incoming.join(violations_df, "row_no").withColumn(
                    "offered_in", lit(load_name)
                )
            )
    return {"repeated_rows": duplicate_count, "orphan_rows": orphan_count}
