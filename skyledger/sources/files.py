"""Hadoop FileSystem path utilities and scratch directories shared by all executors."""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class SharedPath:
    """A file or directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.spark = spark
        self.uri = uri.rstrip("/")

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.uri}/{name}")

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _path(self) -> JavaObject:
        return self._java("org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _system(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified URI, resolved against the session's default scheme and working directory."""
        return self._system.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def make_folder(self) -> None:
        """Create the directory and any missing parents. Does nothing if it already exists."""
        self._system.mkdirs(self._path)

    def names(self, prefix: str = "") -> list[str]:
        """Return sorted entry names starting with ``prefix``, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        # Fetch one "{path,path}" string to avoid a Py4J call per entry: a stream writes thousands of batches.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(self._path)
        )
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        entries = listing.split(f"{self._system.makeQualified(self._path)}/")[1:]
        return sorted(entry[:-1] for entry in entries if entry.startswith(prefix))

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._system.getContentSummary(self._path).getLength()

    def date_in_order(self, prefix: str) -> None:
        """Set increasing mtimes, in name order, on files starting with ``prefix``. File streams read in mtime order."""
        names = self.names(prefix)
        now_ms = time.time_ns() // 1_000_000
        for mtime_ms, name in enumerate(names, now_ms - len(names) + 1):
            self._system.setTimes((self / name)._path, mtime_ms, -1)

    def read_text(self) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file. Fails if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to ``target``, which must not exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self.uri} to {target.uri}")

    @contextmanager
    def draft(self) -> Iterator[SharedPath]:
        """Yield a unique path for a hidden staging subdirectory, deleted on exit unless it has been moved."""
        staging_dir = self / f"_draft-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            staging_dir._system.delete(staging_dir._path, True)

    def temporary_child(self, label: str) -> SharedPath:
        """Create a temporary subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{label}-{uuid.uuid4().hex}"
        temp_dir.make_folder()
        temp_dir._system.deleteOnExit(temp_dir._path)
        return temp_dir


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_root(spark: SparkSession) -> SharedPath:
    """Return the shared checkpoint directory configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode: on a cluster, files in one node's temporary directory
    are not visible to other nodes and are lost with that node.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(
            SharedPath(spark, tempfile.gettempdir()).temporary_child("skyledger").uri
        )
        root = sc.getCheckpointDir()
    return SharedPath(spark, root)


def create_scratch_dir(spark: SparkSession, label: str) -> SharedPath:
    """Create a scratch directory that is shared by all executors and deleted when the application exits."""
    return get_checkpoint_root(spark).temporary_child(f"skyledger-{label}")
