"""Message topics that connect producers and consumers, backed by Parquet files or Kafka."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, get, lit, shiftleft, struct

from skyledger.functions.times import to_utc_ntz
from skyledger.schemas import ENVELOPE_COLUMNS, TableSpec
from skyledger.sources.files import SharedPath
from skyledger.sources.table import Table

StartPosition = Literal["earliest", "latest"]

STATE_TOPIC = TableSpec("states", ENVELOPE_COLUMNS)
WEATHER_TOPIC = TableSpec("weather", ENVELOPE_COLUMNS)


class Topic(Protocol):
    """An ordered message log that any number of consumers can read independently."""

    def publish(self, messages: DataFrame, load: str | None = None) -> None:
        """Append ``messages`` to the topic."""

    def subscribe(
        self, progress_dir: SharedPath, start: StartPosition = "earliest"
    ) -> DataFrame:
        """Return the stream for the consumer tracked in ``progress_dir``. ``start`` only applies on the first run."""


class FolderTopic:
    """A topic backed by Parquet files. Each publish is atomic, and idempotent for a given load name."""

    def __init__(self, spec: TableSpec, folder: SharedPath) -> None:
        self._table = Table(TableSpec(spec.name, spec.columns), folder)

    def publish(
        self, messages: DataFrame, load: str | None = None, order: str | None = None
    ) -> None:
        """Append ``messages``. Across micro-batches, delivery follows ``order``, which defaults to the first column."""
        self._table.append(
            messages, load, [order or next(iter(self._table.spec.columns))]
        )

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        return self._table.read().select(*self._table.spec.columns)

    def superseded_folders(self) -> list[str]:
        """Return old directories that can be deleted once all consumers have read them. New consumers then miss them."""
        return self._table.superseded_folders()

    def stream(self, after: int = 0) -> DataFrame:
        """Stream the messages, skipping the first ``after`` loads."""
        self._table.create()
        return (
            self._table.read_stream()
            .filter(col("load_no") > after)
            .select(*self._table.spec.columns)
        )

    def subscribe(
        self, progress_dir: SharedPath, start: StartPosition = "earliest"
    ) -> DataFrame:
        """Return the stream for the consumer tracked in ``progress_dir``. ``start`` only applies on the first run."""
        if start not in ("earliest", "latest"):
            raise ValueError(f"start must be 'earliest' or 'latest', not {start!r}")
        offset_dir = progress_dir / "start"
        if not offset_dir.exists():
            start_offset = (
                max(self._table.loads().values(), default=0) if start == "latest" else 0
            )
            with progress_dir.draft() as temp_dir:
                (temp_dir / "after").write_text(str(start_offset))
                temp_dir.move_to(offset_dir)
        return self.stream(after=int((offset_dir / "after").read_text()))


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic of unkeyed JSON messages. Requires the ``spark-sql-kafka`` connector.

    Spark's Kafka sink is at-least-once, so a producer that fails midway can write duplicate messages.
    """

    spark: SparkSession
    servers: str
    name: str
    max_batch_messages: int = 1_000_000

    def publish(self, messages: DataFrame, load: str | None = None) -> None:
        """Append ``messages`` to the topic."""
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        to_kafka_records(messages).write.format("kafka").options(**options).save()

    def subscribe(
        self, progress_dir: SharedPath, start: StartPosition = "earliest"
    ) -> DataFrame:
        """Return the topic as a stream. Spark stores the initial offsets in the consumer's checkpoint."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": start,
            "includeHeaders": "true",
            "maxOffsetsPerTrigger": self.max_batch_messages,
            "minPartitions": self.spark.sparkContext.defaultParallelism,
        }
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert envelopes to Kafka records, with the body as the value and the ID and timestamp as headers."""
    headers = [
        struct(
            lit(name).alias("key"),
            col(name).cast("string").cast("binary").alias("value"),
        )
        for name in ("msg_id", "received_at")
    ]
    return messages.select(
        col("value").cast("binary"), array(*headers).alias("headers")
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to envelopes. Records from other producers get an ID from their offset and partition."""

    def get_header(name: str) -> Column:
        header = get(F.filter("headers", lambda entry: entry["key"] == name), 0)
        return header["value"].cast("string").try_cast(ENVELOPE_COLUMNS[name])

    return records.select(
        coalesce(
            get_header("msg_id"), shiftleft("offset", 16) + col("partition")
        ).alias("msg_id"),
        coalesce(get_header("received_at"), to_utc_ntz(col("timestamp"))).alias(
            "received_at"
        ),
        lit(200).alias("status_code"),
        col("value").cast("string"),
    )
