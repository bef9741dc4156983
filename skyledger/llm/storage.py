"""Materialize intermediate results in the shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr

from skyledger.operators.reuse import materialize_measuring

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the checkpoint directory and read them back."""
    return materialize_and_count(rows)[0]


def materialize_and_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the result with the number of rows matching ``condition``.

    Shuffle files upstream of a materialized result are never read again, so Spark is configured to clean them up
    immediately. A job then needs only the disk space of its largest step, rather than the total of all steps.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_RELEASE_SHUFFLES)
    conf.set(_RELEASE_SHUFFLES, "true")
    try:
        materialized, metrics = materialize_measuring(
            rows, count=count_if(expr(condition))
        )
    finally:
        conf.set(_RELEASE_SHUFFLES, previous_value)
    return materialized, metrics["count"]
