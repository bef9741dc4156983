"""Readers for a read-only directory with one ``<table>.parquet`` per table, such as a landing zone or database dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import TableSpec

MAX_BATCH_BYTES_CONF_KEY = "spark.skyledger.stream.maxBatchBytes"


def table_path(data_dir: str, spec: TableSpec) -> str:
    """Return a table's path under ``data_dir``, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{spec.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(spec.ddl(with_lineage=False)).parquet(
        table_path(data_dir, spec)
    )


def stream_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table as a stream that picks up new files. The table need not exist yet."""
    # Use a glob pattern, because a file stream otherwise rejects a path that is a single file or does not exist.
    return stream_files(
        spark, f"{data_dir}/{{{spec.name}.parquet}}", spec.ddl(with_lineage=False)
    )


def stream_files(spark: SparkSession, pattern: str, schema: str) -> DataFrame:
    """Stream Parquet files, oldest first. A backlog is processed in size-limited micro-batches, each checkpointed."""
    options = {
        "maxBytesPerTrigger": spark.conf.get(MAX_BATCH_BYTES_CONF_KEY, str(8 << 30)),
        # By default Spark ignores files over a week older than the newest one, which would skip backfills.
        "maxFileAge": "36500d",
    }
    return spark.readStream.schema(schema).options(**options).parquet(pattern)
