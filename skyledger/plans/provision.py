"""Provision a warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.together import run_concurrently
from skyledger.plans.dates import seed_calendar
from skyledger.schemas import WAREHOUSE_TABLES, TableSpec
from skyledger.sources.warehouse import Warehouse


def create_warehouse(
    spark: SparkSession,
    location: str,
    initial_data: Mapping[str, DataFrame] | None = None,
) -> Warehouse:
    """Create any of the nine tables that do not yet exist at ``location``, and seed the calendar.

    ``initial_data`` maps table names to rows to import unchanged. This function is idempotent.
    """
    warehouse, initial_data = Warehouse(spark, location), initial_data or {}
    if unknown_tables := initial_data.keys() - {spec.name for spec in WAREHOUSE_TABLES}:
        raise ValueError(f"not warehouse tables: {sorted(unknown_tables)}")

    def initialize_table(spec: TableSpec) -> None:
        table = warehouse.table(spec)
        if spec.name in initial_data:
            if "takeover" not in table.loads() and table.loads().keys() - {"create"}:
                raise ValueError(
                    f"{spec.name} already holds rows, whose keys could clash with those taken over"
                )
            table.append(initial_data[spec.name], "takeover", keep_empty=True)
        table.create()

    run_concurrently(
        spark, *(partial(initialize_table, spec) for spec in WAREHOUSE_TABLES)
    )
    seed_calendar(warehouse)
    return warehouse
