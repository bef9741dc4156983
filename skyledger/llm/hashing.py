"""Vectorised polynomial (Karp-Rabin) hashing of byte and token ranges over batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from skyledger.llm.arrays import flatten_bytes

# Must be odd to be invertible modulo 2^64.
HASH_BASE = 0x9E3779B97F4A7C15


class PrefixHashes:
    """Precomputed prefix hashes of a sequence, for hashing any range in constant time."""

    def __init__(self, values: np.ndarray, base: int = HASH_BASE) -> None:
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(_powers(base, len(values)) * values, out=self._sums[1:])
        self._shifts = _powers(pow(base, -1, 1 << 64), len(values) + 1)

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Return the position-independent hash of each range."""
        return (self._sums[ends] - self._sums[starts]) * self._shifts[starts]

    def windows(self, width: int) -> np.ndarray:
        """Return the rolling hash of every sliding window of ``width`` values."""
        return self.of(slice(None, -width), slice(width, None))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def mix64(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit hashes in which each output bit depends on all input bits."""
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)


def hash_tokens(texts: pa.Array, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every token in ``texts``, and the offsets that delimit each text's tokens.

    A token is a maximal run of bytes not in ``separators``. Null texts have no tokens.
    """
    data, offsets = flatten_bytes(texts)
    in_token = np.isin(np.arange(256), list(separators), invert=True)[data]
    prev_in_token = np.append(False, in_token)
    next_in_token = np.append(in_token, False)
    is_boundary = prev_in_token != next_in_token
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & next_in_token)
    ends = np.flatnonzero(is_boundary & prev_in_token)
    # Add the length to avoid collisions between tokens that differ only in trailing zero bytes.
    hashes = mix64(PrefixHashes(data).of(starts, ends)) + (ends - starts).astype(
        np.uint64
    )
    return hashes, np.searchsorted(starts, offsets)
