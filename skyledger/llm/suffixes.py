"""Sparse suffix arrays for a single partition of a corpus, sorted using hash comparisons."""

from __future__ import annotations

from itertools import pairwise
from os.path import commonprefix
from typing import NamedTuple

import numpy as np

from skyledger.llm.arrays import concat_ranges, find_run_last_rows, find_run_starts
from skyledger.llm.hashing import HASH_BASE, PrefixHashes, mix64


class Anchors(NamedTuple):
    """Sampled positions in concatenated texts. Each represents the windows starting from ``first`` to ``last``."""

    text: np.ndarray
    position: np.ndarray
    seed_hash: np.ndarray
    first: np.ndarray
    last: np.ndarray


def find_anchors(
    data: np.ndarray, offsets: np.ndarray, window: int, seed: int
) -> Anchors:
    """Anchor each ``window``-byte window at its minimizer: the leftmost ``seed``-byte substring with the lowest hash.

    The anchor depends only on the window's content, so equal windows have equal seeds at equal offsets.
    """
    hashes = mix64(PrefixHashes(data).windows(seed))
    minimizers = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    num_covered = 1
    seeds_per_window = window - seed + 1
    while num_covered < seeds_per_window:
        step = min(num_covered, seeds_per_window - num_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        num_covered += step

    starts = concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - window + 1, 0))
    minimizer_positions = minimizers[starts].astype(np.uint32)
    run_starts = find_run_starts(minimizer_positions)
    position = minimizer_positions[run_starts].astype(np.int64)
    text_index = np.searchsorted(offsets, position, side="right") - 1
    last = starts[find_run_last_rows(run_starts, len(starts))]
    return Anchors(
        text_index, position, hashes[position].view(np.int64), starts[run_starts], last
    )


def classify_windows(
    data: np.ndarray, anchors: Anchors, groups: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return masks of the window starts repeated within their group, and of one representative per distinct window.

    Two windows are equal if the texts match far enough on both sides of their anchors. The right side is checked with
    the suffix array of the anchors, and the left side with the suffix array of the reversed text.
    """
    right_lengths = anchors.last + window - anchors.position
    left_lengths = anchors.position - anchors.first
    right_order, right_lcp = suffix_array(data, anchors.position, right_lengths, groups)
    left_order, left_lcp = suffix_array(
        data[::-1].copy(), len(data) - anchors.position, left_lengths, groups
    )
    right_rank = np.argsort(right_order)
    left_rank = np.argsort(left_order)

    is_repeated = np.zeros(len(data), bool)
    is_representative = np.zeros(len(data), bool)
    for anchor_offset in range(left_lengths.max() + 1):
        active = np.flatnonzero(
            (left_lengths >= anchor_offset) & (right_lengths >= window - anchor_offset)
        )
        right_class = np.cumsum(right_lcp < window - anchor_offset)[right_rank[active]]
        left_class = np.cumsum(left_lcp < anchor_offset)[left_rank[active]]
        unique_windows = np.unique_all(right_class * (len(groups) + 1) + left_class)
        starts = anchors.position[active] - anchor_offset
        is_repeated[
            starts[unique_windows.counts[unique_windows.inverse_indices] > 1]
        ] = True
        is_representative[starts[unique_windows.indices]] = True
    return is_repeated, is_representative


def suffix_array(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    groups: np.ndarray,
    base: int = HASH_BASE,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes, truncated to ``lengths``, within their ``groups``. Group ids must be non-decreasing.

    Returns the sort order and the length of each sorted suffix's longest common prefix (LCP) with the previous suffix
    in its group. Both are verified against the bytes; on a hash collision, the sort falls back to comparing bytes.
    """
    suffixes = _Suffixes(data, starts, lengths, PrefixHashes(data, base))
    order = _mergesort(suffixes, groups)
    successors = np.flatnonzero(groups[1:] == groups[:-1]) + 1
    lcp = np.zeros(len(order), np.int64)
    lcp[successors], sign = suffixes.compare(order[successors - 1], order[successors])

    prev_bytes, next_bytes = (
        data[concat_ranges(starts[order[ranks]], lcp[successors])]
        for ranks in (successors - 1, successors)
    )
    if (
        (np.bincount(order) <= 1).all()
        and (sign <= 0).all()
        and np.array_equal(prev_bytes, next_bytes)
    ):
        return order, lcp
    return _sort_by_bytes(suffixes, groups)


class _Suffixes(NamedTuple):
    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    hashes: PrefixHashes

    def compare(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix pair's longest common extension, found by binary search, and its comparison sign."""
        left_starts = self.starts[left]
        right_starts = self.starts[right]
        high = np.minimum(self.lengths[left], self.lengths[right])
        low = np.where(self._agree(left_starts, right_starts, high), high, 0)
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active] + 1) // 2
            is_equal = self._agree(left_starts[active], right_starts[active], middle)
            low[active[is_equal]] = middle[is_equal]
            high[active[~is_equal]] = middle[~is_equal] - 1
        return low, np.sign(self._byte(left, low) - self._byte(right, low))

    def _agree(
        self, left_starts: np.ndarray, right_starts: np.ndarray, length: np.ndarray
    ) -> np.ndarray:
        return self.hashes.of(left_starts, left_starts + length) == self.hashes.of(
            right_starts, right_starts + length
        )

    def _byte(self, suffix: np.ndarray, depth: np.ndarray) -> np.ndarray:
        byte = self.data.take(self.starts[suffix] + depth, mode="clip").astype(np.int16)
        return np.where(depth < self.lengths[suffix], byte, -1)


def _mergesort(suffixes: _Suffixes, groups: np.ndarray) -> np.ndarray:
    """Sort all groups at once by stable bottom-up mergesort, ranking each suffix in the other run by binary search."""
    group_start = np.searchsorted(groups, groups, side="left")
    group_end = np.searchsorted(groups, groups, side="right")
    order = np.arange(len(groups))
    index_in_group, width = order - group_start, 1
    while width < (group_end - group_start).max(initial=0):
        other_run_start = group_start + (index_in_group // width ^ 1) * width
        to_merge = np.flatnonzero(other_run_start < group_end)
        other_run_start = other_run_start[to_merge]
        in_second_run = other_run_start < to_merge
        low = other_run_start.copy()
        high = np.minimum(other_run_start + width, group_end[to_merge])
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            _, sign = suffixes.compare(order[middle], order[to_merge[active]])
            precedes = (sign < 0) | ((sign == 0) & in_second_run[active])
            low[active[precedes]] = middle[precedes] + 1
            high[active[~precedes]] = middle[~precedes]
        order[to_merge - width * in_second_run + low - other_run_start] = order[
            to_merge
        ]
        width *= 2
    return order


def _sort_by_bytes(
    suffixes: _Suffixes, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    bounds = zip(
        groups, suffixes.starts, suffixes.starts + suffixes.lengths, strict=True
    )
    rows = sorted(
        (group, suffixes.data[start:end].tobytes(), row)
        for row, (group, start, end) in enumerate(bounds)
    )
    lcp = [
        len(commonprefix([a[1], b[1]])) if a[0] == b[0] else 0
        for a, b in pairwise(rows)
    ]
    return np.array([row for _, _, row in rows]), np.array([0, *lcp])
