"""Exact substring deduplication across a corpus, using a distributed suffix sort.

1. Anchor each window of ``min_bytes`` at a content-defined seed (a minimizer). Adjacent windows usually select the
   same seed and form a segment. Equal windows share a seed, so the seed is the bucket key for the sort.
2. Count only the seed hashes, and shuffle a segment's bytes only if its seed occurs more than once.
3. Within each bucket, mergesort the suffixes at the anchors using hash comparisons and verify the result. Their
   longest common extensions identify the duplicate windows.
4. Split oversized buckets into random parts and sort each separately. Each part emits one representative per distinct
   window. These go through the same steps with the whole window as the seed, until no bucket needs splitting.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_set,
    expr,
    make_valid_utf8,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from skyledger.llm.arrays import (
    slice_bytes,
    flatten_bytes,
    chunk_batches,
    find_run_last_rows,
    find_run_starts,
    find_true_runs,
    rebatch_by_group,
)
from skyledger.llm.columns import (
    DOCUMENT_KEY_TYPE,
    document_key,
    join_by_document,
    text_or_empty,
)
from skyledger.llm.storage import materialize, materialize_and_count
from skyledger.llm.suffixes import classify_windows, find_anchors
from skyledger.operators.lookup import join_lookup

_SEGMENTS_SCHEMA = f"document {DOCUMENT_KEY_TYPE}, origin bigint, seed bigint, anchors bigint, start bigint, end bigint"
_SEGMENT_BYTES_SCHEMA = f"document {DOCUMENT_KEY_TYPE}, origin bigint, seed bigint, part bigint, data binary"
_MATCHES_SCHEMA = (
    f"document {DOCUMENT_KEY_TYPE}, origin bigint, end bigint, data binary"
)
_UNSPLIT_PART = -1


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, bucket_size: int = 1024
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` bytes that occurs more than once in the corpus.

    All occurrences are removed, even if they overlap or lie in the same document. Matches never span documents.
    Every row is returned, with the deduplicated ``text``, its exact ``kept_bytes`` and the maximal ``removed_spans``
    (byte offsets ``start`` and exclusive ``end``). In ``text``, partially removed characters become U+FFFD.

    Null, empty and short texts are unchanged, and long texts are processed in full. Duplicate rows count as repeats
    of each other; ids may be null or duplicated. Other columns are preserved unless they share a name with an output
    column, and empty input gives an empty result. ``bucket_size`` is the number of suffixes sorted together and does
    not affect the result.
    """
    if min_bytes < 2 or bucket_size < 1:
        raise ValueError(
            "a passage has at least two bytes, and a bucket at least one suffix"
        )
    span = struct(col("origin").alias("start"), "end")
    repeated_ranges = _find_repeated_ranges(docs, min_bytes, bucket_size)
    spans = repeated_ranges.groupBy("document").agg(
        sort_array(collect_set(span)).alias("removed_spans")
    )

    remove_spans_udf = arrow_udf(
        _remove_spans, "kept binary, spans array<struct<start: bigint, end: bigint>>"
    )
    result = remove_spans_udf(text_or_empty().cast("binary"), "removed_spans")
    deduplicated = join_by_document(docs, spans, "left").withColumns(
        {"kept_bytes": result["kept"], "removed_spans": result["spans"]}
    )
    text = make_valid_utf8(col("kept_bytes").cast("string"))
    return deduplicated.withColumn("text", when(col("text").isNotNull(), text))


def _find_repeated_ranges(docs: DataFrame, window: int, bucket_size: int) -> DataFrame:
    """Return ranges from ``origin`` to ``end`` that together cover the repeated bytes of each ``document``."""
    texts = docs.select(
        document_key().alias("document"),
        expr("0L AS origin"),
        expr("binary(text) AS data"),
    )
    seed = (window + 1) // 2
    round_results = []
    num_unresolved = 1
    while num_unresolved:
        buckets = _find_shared_segments(texts, window, seed, bucket_size).repartition(
            "seed", "part"
        )
        find_repeats = partial(_find_repeats_in_buckets, window=window, seed=seed)
        matches, num_unresolved = materialize_and_count(
            buckets.sortWithinPartitions("seed", "part").mapInArrow(
                find_repeats, _MATCHES_SCHEMA
            ),
            "data IS NOT NULL",
        )
        round_results.append(matches.filter(col("data").isNull()))
        texts = matches.filter(col("data").isNotNull()).drop("end")
        # Doubling the bucket size guarantees termination even if window hashes collide.
        seed, bucket_size = window, 2 * bucket_size
    return reduce(DataFrame.union, round_results)


def _find_shared_segments(
    texts: DataFrame, window: int, seed: int, bucket_size: int
) -> DataFrame:
    """Return the bytes of segments whose seed occurs more than once, each assigned to a ``part`` of its bucket."""
    segments = materialize(
        texts.mapInArrow(
            partial(_list_segments, window=window, seed=seed), _SEGMENTS_SCHEMA
        )
    )
    seed_counts = (
        segments.groupBy("seed").agg(F.sum("anchors").alias("size")).filter("size > 1")
    )
    num_parts = ceil(col("size") / bucket_size)
    part = when(
        num_parts > 1, pmod(xxhash64("document", "origin", "start"), num_parts)
    ).otherwise(_UNSPLIT_PART)
    candidates = (
        join_lookup(segments, seed_counts, ["seed"])
        .groupBy("document", "origin")
        .agg(
            collect_set(struct("seed", part.alias("part"), "start", "end")).alias(
                "segments"
            )
        )
    )
    return texts.join(materialize(candidates), ["document", "origin"]).mapInArrow(
        _extract_segment_bytes, _SEGMENT_BYTES_SCHEMA
    )


def _list_segments(
    batches: Iterable[pa.RecordBatch], window: int, seed: int
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches, "data"):
        data, offsets = flatten_bytes(batch["data"])
        anchors = find_anchors(data, offsets, window, seed)
        first = anchors.first - offsets[anchors.text]
        last = anchors.last - offsets[anchors.text]
        # Periodic text selects the same seed repeatedly. Merge those anchors into segments of up to a few windows.
        run_starts = find_run_starts(
            anchors.text, anchors.seed_hash, first // (4 * window)
        )
        run_last_rows = find_run_last_rows(run_starts, len(first))
        yield pa.record_batch(
            {
                "document": batch["document"].take(anchors.text[run_starts]),
                "origin": batch["origin"].take(anchors.text[run_starts]),
                "seed": anchors.seed_hash[run_starts],
                "anchors": run_last_rows - run_starts + 1,
                "start": first[run_starts],
                "end": last[run_last_rows] + window,
            }
        )


def _extract_segment_bytes(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches, "data"):
        data, offsets = flatten_bytes(batch["data"])
        rows = np.repeat(np.arange(len(batch)), batch["segments"].value_lengths())
        seed, part, start, end = (
            field.to_numpy() for field in batch["segments"].flatten().flatten()
        )
        yield pa.record_batch(
            {
                "document": batch["document"].take(rows),
                "origin": batch["origin"].to_numpy()[rows] + start,
                "seed": seed,
                "part": part,
                "data": slice_bytes(data, offsets[rows] + start, offsets[rows] + end),
            }
        )


def _find_repeats_in_buckets(
    batches: Iterable[pa.RecordBatch], window: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield repeated ranges (null ``data``) and unresolved ranges to compare with the other parts of their bucket."""
    for batch in rebatch_by_group(chunk_batches(batches, "data"), ["seed", "part"]):
        data, offsets = flatten_bytes(batch["data"])
        anchors = find_anchors(data, offsets, window, seed)
        part = batch["part"].to_numpy()
        groups = np.searchsorted(
            find_run_starts(batch["seed"].to_numpy(), part), anchors.text, side="right"
        )
        is_repeated, is_representative = classify_windows(data, anchors, groups, window)
        is_unresolved = is_representative & np.repeat(
            part != _UNSPLIT_PART, np.diff(offsets)
        )
        for start_mask in (is_repeated, is_unresolved):
            starts, ends = find_true_runs(start_mask)
            ends = ends + window - 1
            rows = np.searchsorted(offsets, starts, side="right") - 1
            shift = batch["origin"].to_numpy()[rows] - offsets[rows]
            payload = (
                slice_bytes(data, starts, ends)
                if start_mask is is_unresolved
                else pa.nulls(len(rows), pa.binary())
            )
            yield pa.record_batch(
                [batch["document"].take(rows), starts + shift, ends + shift, payload],
                names=["document", "origin", "end", "data"],
            )


def _remove_spans(texts: pa.Array, found: pa.Array) -> pa.Array:
    """Merge each text's sorted ranges into maximal spans and concatenate the bytes outside them."""
    results = []
    for text, ranges in zip(texts.to_pylist(), found, strict=True):
        kept_chunks, spans, cursor = [], [], 0
        for span in ranges.as_py() or ():
            if span["start"] > cursor or not spans:
                kept_chunks.append(text[cursor : span["start"]])
                spans.append(span)
            cursor = spans[-1]["end"] = max(cursor, span["end"])
        results.append(
            {"kept": b"".join([*kept_chunks, text[cursor:]]), "spans": spans}
        )
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    return pa.array(
        results, pa.struct({"kept": pa.binary(), "spans": pa.list_(span_type)})
    )
