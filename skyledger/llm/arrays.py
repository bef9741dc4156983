"""Helpers for processing Arrow batches as flat NumPy arrays in bounded-size chunks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_CHUNK_BYTES = 1 << 20


def iter_chunk_bounds(
    values: pa.Array, max_bytes: int = MAX_CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Iterate over row ranges with about ``max_bytes`` of text each. A single value is never split, however long."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    return pairwise([*find_run_starts(np.cumsum(sizes) // max_bytes), len(values)])


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks small enough that several numbers per byte of ``column`` fit in memory."""
    for batch in batches:
        for start, end in iter_chunk_bounds(batch[column]):
            yield batch[start:end]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group spans two batches. Batches must be non-empty and sorted by the integer ``keys``."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_group_start = find_run_starts(*(combined[key].to_numpy() for key in keys))[
            -1
        ]
        pending = [combined[last_group_start:]]
        if last_group_start:
            yield combined[:last_group_start]
    yield from pending


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return the given ranges of ``data`` as a binary array."""
    buffer = data.tobytes()
    return pa.array(
        [
            buffer[start:end]
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        ],
        pa.binary(),
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of every row that differs from the previous one in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def find_run_last_rows(starts: np.ndarray, n_rows: int) -> np.ndarray:
    """Return the last row index of each run, given the ``find_run_starts`` result for ``n_rows`` rows."""
    return np.append(starts, n_rows)[1:] - 1


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes, sorting is several times faster than ``np.unique``."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
