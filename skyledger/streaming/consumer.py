"""Shared helpers for starting streaming queries and waiting for them to process their backlog."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger.sources.files import is_local
from skyledger.sources.table import batch_load_name
from skyledger.sources.warehouse import Warehouse

# Called with a micro-batch and its load name, which stays the same if the batch is replayed after a failure.
BatchHandler = Callable[[DataFrame, str], object]

_SHUFFLE_PARTITIONS_CONF_KEY = "spark.sql.shuffle.partitions"
# State never expires, so keep it on executor disk with RocksDB and checkpoint only each batch's changes.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state."
    "RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_conf_lock = threading.Lock()


def start_consumer(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    handler: BatchHandler,
    every: timedelta | None = None,
    aggregated: bool = False,
) -> StreamingQuery:
    """Start or resume the query ``name`` with trigger interval ``every``, or with ``availableNow`` if it is omitted.

    Tables skip load names they have already committed, so Spark's at-least-once batches are written exactly once.
    An ``aggregated`` stream runs in update mode, where each batch contains only the groups that changed.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart at 0 if the checkpoint is reset. The query ID changes too, which keeps load names unique.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, batch_load_name(f"{name}-{query_id[:8]}", batch_id))

    trigger = (
        {"processingTime": f"{every.total_seconds()} seconds"}
        if every
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.queryName(f"{name} at {warehouse.folder.uri}")
        .option("checkpointLocation", (warehouse.progress(name) / "checkpoint").uri)
        .outputMode("update" if aggregated else "append")
        .foreachBatch(handle_batch)
        .trigger(**trigger)
    )
    if not aggregated:
        return writer.start()
    with _override_conf(
        stream_df.sparkSession, _get_state_store_conf(stream_df.sparkSession)
    ):
        return writer.start()


def _get_state_store_conf(spark: SparkSession) -> dict[str, str]:
    """Return the state store settings, capping shuffle partitions at the core count in local mode.

    Every micro-batch commits one state store per shuffle partition. A cluster may still be scaling up when a
    query starts, so its configured partition count is left unchanged.
    """
    if not is_local(spark):
        return _ROCKSDB_STATE_STORE_CONF
    num_partitions = min(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF_KEY)),
        spark.sparkContext.defaultParallelism,
    )
    return _ROCKSDB_STATE_STORE_CONF | {
        _SHUFFLE_PARTITIONS_CONF_KEY: str(num_partitions)
    }


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session config. A streaming query copies the config when it starts."""
    with _conf_lock:
        original_conf = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for ``availableNow`` queries to terminate. If one fails, the others are stopped too."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
