"""Caching and materialization helpers that avoid recomputation. All of them tolerate executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, explode

from skyledger.sources.files import SharedPath, get_checkpoint_root, create_scratch_dir


def with_column_no_pushdown(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but prevent predicate pushdown from re-evaluating an expensive expression.

    Catalyst inlines a projected expression into every filter that it pushes down, which could parse a JSON body
    several times. It does not inline through a generator.
    """
    return rows.withColumn(name, explode(array(expr)))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions, and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared checkpoint directory and read them back.

    This truncates the lineage and gives the planner accurate size statistics.
    """
    return _write_and_read_back(create_scratch_dir(rows.sparkSession, "step"), rows)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` and clean up on exit, so that a streaming job does not fill the checkpoint directory.

    Prefer this to ``cached`` after a shuffle: a cache keeps every shuffle partition, however small the load.
    """
    with get_checkpoint_root(rows.sparkSession).draft() as folder:
        yield _write_and_read_back(folder, rows)


def _write_and_read_back(folder: SharedPath, rows: DataFrame) -> DataFrame:
    output_uri = (folder / "rows").uri
    rows.write.parquet(output_uri)
    return rows.sparkSession.read.schema(rows.schema).parquet(output_uri)


def materialize_measuring(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and collect the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, observation.get
