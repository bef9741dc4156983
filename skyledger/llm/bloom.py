"""A Bloom filter of at most 32 MB, used to filter out non-matching wide rows before a join."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_MAX_WORDS = 1 << 22
# Offsets of the three 6-bit fields of a hash that select which bits to set in its filter word.
_HASH_SHIFTS = (40, 46, 52)


def broadcast_bloom_filter(hashes: DataFrame, expected_items: int) -> Broadcast:
    """Build and broadcast a Bloom filter from a single-column DataFrame of uniformly distributed 64-bit ``hashes``.

    Allocates a 64-bit word per expected item. Past the size cap the false positive rate rises, so follow with an exact join.
    """
    words = np.zeros(min(1 << expected_items.bit_length(), _MAX_WORDS), np.int64)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in _HASH_SHIFTS
    )
    word_index = expr(f"int(hash & {len(words) - 1}) AS word")
    nonzero_words = (
        hashes.toDF("hash")
        .groupBy(word_index)
        .agg(expr(f"bit_or({bitmask_sql}) AS bits"))
        .toArrow()
    )
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(words)


def might_contain(bloom: Broadcast, hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that may be in the filter, with few false positives and no false negatives."""
    words = bloom.value[hashes & (len(bloom.value) - 1)]
    return np.logical_and.reduce(
        [words >> (hashes >> shift & 63) & 1 == 1 for shift in _HASH_SHIFTS]
    )
