"""The warehouse: a single root location for tables, topics, stream checkpoints and models."""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.schemas import REJECTED_MESSAGES, TableSpec
from skyledger.sources.dataset import table_path
from skyledger.sources.files import SharedPath
from skyledger.sources.table import Table
from skyledger.sources.topic import FolderTopic

_BASES_FILE = "_bases.json"


class Warehouse:
    """A warehouse rooted at ``location``. A table that has never been written reads as empty."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.folder = SharedPath(spark, location)

    @classmethod
    def clone(
        cls,
        spark: SparkSession,
        location: str,
        data_dir: str,
        specs: Iterable[TableSpec],
    ) -> Warehouse:
        """Create a warehouse whose ``specs`` tables are shallow clones of those in ``data_dir``.

        The source data is read in place, so the cost of cloning does not depend on its size. All writes go to
        ``location``.
        """
        warehouse = cls(spark, location)
        if base_paths := {spec.name: table_path(data_dir, spec) for spec in specs}:
            (warehouse.folder / _BASES_FILE).write_text(json.dumps(base_paths))
        return warehouse

    @cached_property
    def _bases(self) -> dict[str, str]:
        path = self.folder / _BASES_FILE
        return json.loads(path.read_text()) if path.exists() else {}

    def table(self, spec: TableSpec) -> Table:
        """Return the table defined by ``spec``."""
        return Table(spec, self.folder / spec.name, self._bases.get(spec.name))

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table's current rows, including the lineage columns."""
        return self.table(spec).read()

    def topic(self, spec: TableSpec) -> FolderTopic:
        """Return a file-backed topic stored in the warehouse."""
        return FolderTopic(spec, self.folder / "_topics" / spec.name)

    def progress(self, consumer: str) -> SharedPath:
        """Return the directory that holds a streaming job's checkpoint and starting offset."""
        return self.folder / "_progress" / consumer

    def model_folder(self, name: str) -> SharedPath:
        """Return the directory that holds a model's saved versions."""
        return self.folder / "_models" / name

    def rejects(self, job: str) -> Table:
        """Return the table of messages rejected by ``job``. Each job has its own to avoid write lock contention."""
        return Table(REJECTED_MESSAGES, self.folder / REJECTED_MESSAGES.name / job)

    def quarantine(self, job: str, messages: DataFrame, load: str) -> int:
        """Append the ``messages`` with a non-null ``reason`` to the job's rejects table and return the row count."""
        return self.rejects(job).append(
            messages.filter(col("reason").isNotNull()), load
        )
