"""A warehouse table stored as Parquet files, with one directory per load.

::

    fact_flights/v00000000/load=00000001-first/part-*.parquet
                          /load=00000002-second/part-*.parquet
                /v00000001/rewritten/part-*.parquet
                          /load=00000003-third/part-*.parquet

Each load is written to a hidden directory and committed with an atomic rename. A load whose name is already
committed is skipped, which makes job retries and micro-batch replays idempotent. A rewrite creates the next
``v`` directory and leaves the previous version in place for active readers. Small loads are compacted the
same way as they accumulate, so the number of directories per read stays low regardless of the table's age.
"""

from __future__ import annotations

import json
import logging
import re
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from skyledger.operators.keys import with_surrogate_keys
from skyledger.operators.lookup import dedupe_by_code, exclude_existing_keys
from skyledger.operators.reuse import materialized
from skyledger.schemas import TableSpec
from skyledger.sources.dataset import stream_files
from skyledger.sources.files import SharedPath

log = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]

# Spark lists up to this many directories without launching a parallel listing job.
MAX_SMALL_FOLDERS = 32
_SMALL_BYTES = 1 << 30
_DIGITS = 8
_LOAD_COLUMNS = "load_no int, load_name string"
_REWRITTEN = "rewritten"
_HIGHEST_KEY_FILE = "_highest_key"
_CARRIED_FILE = "_carried_over.json"
_writer_locks: dict[str, threading.Lock] = {}


class ConcurrentWriteError(RuntimeError):
    """Another application modified the table during a write. Nothing was committed; the write can be retried."""


def generate_load_name(label: str = "load") -> str:
    """Return a unique load name prefixed with ``label``."""
    return f"{label}-{uuid.uuid4().hex[:12]}"


def batch_load_name(stream_name: str, batch_id: int) -> str:
    """Return a micro-batch's load name. Only the latest batch can be replayed, so tables may drop older names."""
    return f"{stream_name}.batch{batch_id}"


@dataclass(frozen=True)
class _TableState:
    """A snapshot of table metadata. ``parts`` lists the data directories relative to the table root, newest last."""

    version: int
    loads: dict[str, int]
    parts: list[str]

    @property
    def next_number(self) -> int:
        return max(self.loads.values(), default=0) + 1


class Table:
    """A table defined by ``spec`` and stored in ``folder``.

    ``base_path`` is an existing Parquet file or directory that provides the initial rows. It is read in place
    as load number 0 and is never modified. Writes within one application are serialized by a lock.
    """

    def __init__(
        self, spec: TableSpec, folder: SharedPath, base_path: str | None = None
    ) -> None:
        self.spec = spec
        self.folder = folder
        self.spark = folder.spark
        self._base = base_path

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        with self._writing() as state:
            if not self._base and not state.loads:
                self._add(self._read_parts([]), "create", state, keep_empty=True)

    def data_folders(self) -> list[str]:
        """Return the URIs of the current data directories, which any Parquet reader can open."""
        return [(self.folder / part).uri for part in self._state().parts]

    def superseded_folders(self) -> list[str]:
        """Return the directories that can be deleted once no job is reading them and all streams have consumed them."""
        state, superseded = self._state(), []
        for version_dir in self.folder.names("v")[:-1]:
            parts = [
                f"{version_dir}/{name}"
                for name in (self.folder / version_dir).names()
                if not name.startswith("_")
            ]
            unreferenced = [part for part in parts if part not in state.parts]
            superseded += [version_dir] if unreferenced == parts else unreferenced
        return [
            (self.folder / name).uri
            for name in superseded
            if name < _version_dir_name(state.version)
        ]

    def loads(self) -> dict[str, int]:
        """Map committed load names to load numbers, oldest first. A stream's older micro-batches may be omitted."""
        return self._state().loads

    def read(self) -> DataFrame:
        """Read the current snapshot, including the ``load_no`` and ``load_name`` lineage columns."""
        return self._read(self._state())

    def read_loaded(self, load: str | None = None) -> DataFrame:
        """Read the rows of one load, or of all loads, excluding the base data."""
        state = self._state()
        if load is None:
            return self._read_parts(state.parts)
        if load not in state.loads:
            return self._read_parts([])
        load_parts = [
            part
            for part in state.parts
            if part.endswith(f"/{_load_dir_name(state.loads[load], load)}")
        ]
        return self._read_parts(load_parts or state.parts).filter(
            col("load_no") == state.loads[load]
        )

    def read_stream(self) -> DataFrame:
        """Stream the rows of each load once, in order. The output of rewrites is not included."""
        return stream_files(
            self.spark,
            f"{self.folder.uri}/v*/load=*",
            f"{self.spec.ddl()}, {_LOAD_COLUMNS}",
        )

    def highest_key(self) -> int:
        """Return the maximum surrogate key, or 0. Each load records it, so only the base data is ever scanned."""
        return self._highest_key(self._state())

    def append(
        self,
        rows: DataFrame,
        load: str | None = None,
        key_order: Sequence[str] = (),
        keep_empty: bool = False,
        complete: Transform | None = None,
    ) -> int:
        """Append ``rows`` under the load name ``load`` and return the number of rows written.

        If the key column is missing, surrogate keys are generated above the current maximum. ``key_order`` sets the
        order of key assignment, range partitioning and stream delivery. ``complete`` adds columns after the sort, so
        they are not computed twice. An already committed load is a no-op, as is an empty one unless ``keep_empty``.
        """
        with self._writing() as state:
            return self._add(rows, load, state, key_order, keep_empty, complete)

    def extend(
        self,
        get_new_rows: Transform,
        load: str | None = None,
        key_order: Sequence[str] = (),
    ) -> int:
        """Append the result of ``get_new_rows`` on the existing rows, holding the write lock throughout."""
        with self._writing() as state:
            return (
                0
                if load in state.loads
                else self._add(get_new_rows(self._read(state)), load, state, key_order)
            )

    def insert_missing(
        self,
        candidates: DataFrame,
        join_keys: Sequence[str],
        load: str | None = None,
        among: Column | None = None,
        key_order: Sequence[str] = (),
    ) -> int:
        """Append the ``candidates`` whose ``join_keys`` are not in the table yet; the first write wins.

        Candidates must be unique on ``join_keys``. Nulls never match, as in a SQL unique constraint. ``among``
        is a predicate that prunes the scan to the existing rows that could match, such as a time range.
        """

        def exclude_existing(existing_df: DataFrame) -> DataFrame:
            return exclude_existing_keys(
                candidates,
                existing_df if among is None else existing_df.filter(among),
                join_keys,
            )

        return self.extend(exclude_existing, load, key_order)

    @contextmanager
    def resolved(self, candidates: DataFrame, code_col: str) -> Iterator[DataFrame]:
        """Insert candidates with a new ``code_col`` value and yield each candidate's code and surrogate key.

        Codes must be non-null. The table is scanned once and semi-joined to the candidates before further processing.
        The result is only valid inside the ``with`` block.
        """
        key = self.spec.key
        with ExitStack() as stack:
            with self._writing() as state:
                lookup_df = dedupe_by_code(
                    self._read(state).join(
                        candidates.select(code_col), code_col, "left_semi"
                    ),
                    code_col,
                    key,
                )
                joined_df = stack.enter_context(
                    materialized(candidates.join(lookup_df, code_col, "left"))
                )
                load = _default_load_name(state)
                self._add(joined_df.filter(col(key).isNull()).drop(key), load, state)
                inserted_df = self.read_loaded(load)
            yield joined_df.select(code_col, key).dropna().union(
                inserted_df.select(code_col, key)
            )

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table with ``rows`` and return the row count. Empty input leaves the table unchanged."""
        return self.rewrite(lambda _: rows)

    def rewrite(self, transform: Transform, order: Sequence[str] = ()) -> int:
        """Overwrite the table with ``transform`` of its rows under the write lock, range-partitioned by ``order``."""
        with self._writing() as state, self.folder.draft() as temp_dir:
            if row_count := self._write(
                transform(self._read(state)),
                _REWRITTEN,
                state,
                temp_dir / _REWRITTEN,
                order,
            ):
                self._start_version(
                    temp_dir,
                    state,
                    state.loads | {_REWRITTEN: state.next_number},
                    kept_parts=[],
                )
            return row_count

    def _state(self) -> _TableState:
        version_dir = max(self.folder.names("v"), default=_version_dir_name(0))
        names = (self.folder / version_dir).names()
        manifest = {"loads": {}, "parts": []}
        if _CARRIED_FILE in names:
            manifest = json.loads(
                (self.folder / version_dir / _CARRIED_FILE).read_text()
            )
        load_dirs = [name for name in names if name.startswith("load=")]
        entries = (name.removeprefix("load=").partition("-") for name in load_dirs)
        loads = manifest["loads"] | {name: int(number) for number, _, name in entries}
        return _TableState(
            int(version_dir[1:]),
            loads,
            manifest["parts"] + [f"{version_dir}/{name}" for name in load_dirs],
        )

    def _read(self, state: _TableState) -> DataFrame:
        if not self._base or _REWRITTEN in state.loads:
            return self._read_parts(state.parts)
        base_df = self.spark.read.schema(self.spec.ddl()).parquet(self._base)
        base_df = base_df.selectExpr("*", "0 AS load_no", "'base' AS load_name")
        return base_df.union(self._read_parts(state.parts)) if state.parts else base_df

    def _read_parts(self, parts: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.spec.ddl()}, {_LOAD_COLUMNS}")
        df = reader.parquet(*((self.folder / part).uri for part in parts))
        return df if parts else df.limit(0)

    def _highest_key(self, state: _TableState) -> int:
        if state.parts:
            return int((self.folder / state.parts[-1] / _HIGHEST_KEY_FILE).read_text())
        if not self._base:
            return 0
        return max(self._read(state).agg(F.max(self.spec.key)).first()[0] or 0, 0)

    @contextmanager
    def _writing(self) -> Iterator[_TableState]:
        """Acquire this application's write lock on the table, compact if needed, and yield the current state."""
        with _writer_locks.setdefault(self.folder.uri, threading.Lock()):
            state = self._state()
            yield self._state() if self._merge_small_parts(state) else state

    def _merge_small_parts(self, state: _TableState) -> bool:
        """Compact small directories once there are too many, and return whether compaction ran.

        The largest are skipped as long as each exceeds all smaller ones combined. This leaves few directories and
        bounds write amplification: a row is only rewritten into a directory at least twice the size.
        """
        if len(state.parts) < MAX_SMALL_FOLDERS:
            return False
        parts_by_size = sorted(
            ((self.folder / part).size(), part) for part in state.parts
        )
        small_sizes = [size for size, _ in parts_by_size if size < _SMALL_BYTES]
        if len(small_sizes) < MAX_SMALL_FOLDERS:
            return False
        sizes_with_totals = zip(small_sizes, accumulate(small_sizes), strict=True)
        num_to_merge = max(
            n
            for n, (size, total) in enumerate(sizes_with_totals, 1)
            if 2 * size <= total
        )
        to_merge = [part for _, part in parts_by_size[:num_to_merge]]
        with self.folder.draft() as temp_dir:
            _range_partition_and_sort(
                self._read_parts(to_merge), self.spec.ranged_by
            ).write.parquet((temp_dir / _REWRITTEN).uri)
            if self.spec.key:
                (temp_dir / _REWRITTEN / _HIGHEST_KEY_FILE).write_text(
                    str(self._highest_key(state))
                )
            self._start_version(
                temp_dir,
                state,
                state.loads,
                [part for part in state.parts if part not in to_merge],
            )
        return True

    def _start_version(
        self,
        temp_dir: SharedPath,
        state: _TableState,
        loads: dict[str, int],
        kept_parts: list[str],
    ) -> None:
        """Commit ``temp_dir`` as the next version, retaining retryable load names so that retries stay idempotent."""
        version_dir = _version_dir_name(state.version + 1)
        latest_names = {
            re.sub(r"\.batch\d+$", ".batch", name): name
            for name in sorted(loads, key=loads.get)
        }
        retained_loads = {
            name: loads[name] for name in sorted(latest_names.values(), key=loads.get)
        }
        manifest = {
            "loads": retained_loads,
            "parts": [*kept_parts, f"{version_dir}/{_REWRITTEN}"],
        }
        (temp_dir / _CARRIED_FILE).write_text(json.dumps(manifest))
        self._publish(temp_dir, self.folder / version_dir, state)

    def _add(
        self,
        rows: DataFrame,
        load: str | None,
        state: _TableState,
        order: Sequence[str] = (),
        keep_empty: bool = False,
        complete: Transform | None = None,
    ) -> int:
        load = load or _default_load_name(state)
        if load == _REWRITTEN or not re.fullmatch(r"[A-Za-z0-9_.-]+", load):
            raise ValueError(
                f"a load name has letters, digits, '_', '.' and '-', and is not {_REWRITTEN!r}: {load!r}"
            )
        if load in state.loads:
            log.info("%s: load %s is already stored", self.spec.name, load)
            return 0
        with self.folder.draft() as temp_dir:
            row_count = self._write(rows, load, state, temp_dir, order, complete)
            if row_count or keep_empty:
                version_path = self.folder / _version_dir_name(state.version)
                self._publish(
                    temp_dir,
                    version_path / _load_dir_name(state.next_number, load),
                    state,
                )
        return row_count

    def _write(
        self,
        rows: DataFrame,
        load: str,
        state: _TableState,
        target: SharedPath,
        order: Sequence[str] = (),
        complete: Transform | None = None,
    ) -> int:
        key, observation = self.spec.key, Observation()
        max_key = self._highest_key(state) if key else 0
        rows = _range_partition_and_sort(rows, order)
        if key and key not in rows.columns:
            rows = with_surrogate_keys(rows, key, after=max_key)
        rows = self.spec.conform(complete(rows) if complete else rows)
        rows = rows.selectExpr(
            "*", f"{state.next_number} AS load_no", f"'{load}' AS load_name"
        )
        metrics = count("*").alias("rows"), F.max(key or lit(0)).alias("highest")
        rows.observe(observation, *metrics).write.parquet(target.uri)
        if order:
            target.date_in_order("part-")
        if key:
            (target / _HIGHEST_KEY_FILE).write_text(
                str(max(max_key, observation.get["highest"] or 0))
            )
        log.info(
            "%s: load %s has %d rows", self.spec.name, load, observation.get["rows"]
        )
        return observation.get["rows"]

    def _publish(
        self, temp_dir: SharedPath, target: SharedPath, expected_state: _TableState
    ) -> None:
        if self._state() != expected_state:
            raise ConcurrentWriteError(
                f"{self.folder.uri} was changed while {target.uri} was being written"
            )
        temp_dir.move_to(target)


def _range_partition_and_sort(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    return (
        rows.repartitionByRange(*order).sortWithinPartitions(*order) if order else rows
    )


def _default_load_name(state: _TableState) -> str:
    return batch_load_name("unnamed", state.next_number)


def _version_dir_name(version: int) -> str:
    return f"v{version:0{_DIGITS}d}"


def _load_dir_name(number: int, name: str) -> str:
    return f"load={number:0{_DIGITS}d}-{name}"
