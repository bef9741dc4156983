"""Greedy string tiling of two token sequences, with running Karp-Rabin matching (Wise, 1993)."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from skyledger.llm.arrays import find_true_runs
from skyledger.llm.hashing import PrefixHashes


class Tile(NamedTuple):
    """A match of ``length`` tokens, starting at ``item_start`` in the item and at ``doc_start`` in the document."""

    item_start: int
    doc_start: int
    length: int


class _TokenSequence:
    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens
        self.free = np.ones(len(tokens), bool)
        self._hashes = PrefixHashes(tokens)

    def free_windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and rolling hash of every window that does not overlap a tile."""
        unmarked_cumsum = np.append(0, np.cumsum(self.free))
        starts = np.flatnonzero(
            unmarked_cumsum[width:] - unmarked_cumsum[:-width] == width
        )
        return starts, self._hashes.windows(width)[starts]


def greedy_string_tiling(
    item_tokens: np.ndarray, doc_tokens: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest match of unmarked tokens, until no match of at least ``min_match`` tokens remains.

    Tiles never overlap and may appear in any order in either sequence. Ties in length are broken by the earliest
    position in the item, then by the earliest position in the document.
    """
    item = _TokenSequence(item_tokens)
    doc = _TokenSequence(doc_tokens)
    tiles = []
    width = max(len(item_tokens), min_match)
    while True:
        queue = [
            (-match.length, match) for match in _find_maximal_matches(item, doc, width)
        ]
        heapq.heapify(queue)
        while queue:
            _, match = heapq.heappop(queue)
            item_slice = slice(match.item_start, match.item_start + match.length)
            doc_slice = slice(match.doc_start, match.doc_start + match.length)
            is_unmarked = item.free[item_slice] & doc.free[doc_slice]
            if is_unmarked.all():
                item.free[item_slice] = doc.free[doc_slice] = False
                tiles.append(match)
                continue
            for start, end in np.transpose(find_true_runs(is_unmarked)).tolist():
                if end - start >= width:
                    submatch = Tile(
                        match.item_start + start, match.doc_start + start, end - start
                    )
                    heapq.heappush(queue, (-submatch.length, submatch))
        if width == min_match or not item.free.any():
            return tiles
        width = max(width // 2, min_match)


def _find_maximal_matches(
    item: _TokenSequence, doc: _TokenSequence, width: int
) -> Iterator[Tile]:
    """Yield maximal matches of at least ``width`` unmarked tokens. Hash matches are verified by comparing tokens."""
    item_starts, item_hashes = item.free_windows(width)
    starts_by_hash = defaultdict(list)
    for start, window_hash in zip(
        item_starts.tolist(), item_hashes.tolist(), strict=True
    ):
        starts_by_hash[window_hash].append(start)

    doc_starts, doc_hashes = doc.free_windows(width)
    hits = np.isin(doc_hashes, item_hashes)
    for j, window_hash in zip(
        doc_starts[hits].tolist(), doc_hashes[hits].tolist(), strict=True
    ):
        for i in starts_by_hash[window_hash]:
            if (
                i
                and j
                and item.free[i - 1]
                and doc.free[j - 1]
                and item.tokens[i - 1] == doc.tokens[j - 1]
            ):
                continue
            max_length = min(len(item.tokens) - i, len(doc.tokens) - j)
            item_slice = slice(i, i + max_length)
            doc_slice = slice(j, j + max_length)
            is_match = (
                (item.tokens[item_slice] == doc.tokens[doc_slice])
                & item.free[item_slice]
                & doc.free[doc_slice]
            )
            length = max_length if is_match.all() else int(is_match.argmin())
            if length >= width:
                yield Tile(i, j, length)
