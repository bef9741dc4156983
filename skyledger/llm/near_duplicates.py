"""Near-duplicate detection: an LSH forest generates candidate pairs, which are verified on their full shingle sets.

Documents with identical shingle sets are deduplicated before the forest is built. Candidates are verified in passes,
highest affinity first, skipping pairs that are already in the same connected component. A group therefore costs a
few comparisons per member rather than one per pair. Where the forest had to split an oversized bucket, an exact
search recovers any edges lost in the split.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, desc, expr, row_number, xxhash64

from skyledger.llm.arrays import distinct, chunk_batches, concat_ranges
from skyledger.llm.bloom import broadcast_bloom_filter, might_contain
from skyledger.llm.components import (
    filter_cross_component_pairs,
    connected_components,
    with_component,
)
from skyledger.llm.forest import LSHForest, minhash_signatures
from skyledger.llm.hashing import PrefixHashes, mix64, hash_tokens
from skyledger.llm.overlap import verify_similar_pairs, find_cross_component_candidates
from skyledger.llm.storage import materialize, materialize_and_count
from skyledger.operators.lookup import join_lookup

_WHITESPACE = b" \t\n\v\f\r"
_FIRST_PASS_SIZE = 2


def group_near_duplicates(
    docs: DataFrame,
    percent: int = 75,
    shingle_words: int = 5,
    forest: LSHForest = LSHForest(),
) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` (the smallest ID in its group) and ``kept`` flag.

    A shingle set holds the 64-bit hashes of a document's distinct ``shingle_words``-word n-grams, after ASCII
    lowercasing. A shorter text forms a single shingle, and long texts are not truncated. Documents match if their
    sets have a Jaccard similarity of at least ``percent``. There are no false positives. See ``LSHForest`` for the
    false negative rate; its default parameters assume a threshold of 75 percent or more.

    Null texts and texts without words never match. Every input row is returned: rows that share an ID count as one
    document that can match on any of their texts, and rows with a null ID are kept with a null component. Other
    columns are ignored. Empty input produces an empty result.
    """
    if not 0 < percent <= 100 or shingle_words < 1:
        raise ValueError("percent must be from 1 to 100, and shingle_words positive")
    texts = docs.select(col("doc_id").cast("long"), "text")
    signature_fn = partial(
        _compute_signatures, width=shingle_words, labels=forest.labels
    )
    signatures = materialize(
        texts.mapInArrow(
            signature_fn,
            "doc_id bigint, n_shingles bigint, digest binary, signature binary",
        )
    )
    valid_signatures = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
    representatives = materialize(
        valid_signatures.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), any_value("signature").alias("signature")
        )
    )
    exact_duplicates = join_lookup(
        valid_signatures,
        representatives.selectExpr("digest", "doc_id AS a"),
        ["digest"],
    ).filter("a != doc_id")

    index_entries = materialize(forest.plant(representatives))
    candidate_texts = _lookup_texts(index_entries.select("doc_id").distinct(), texts)
    shingle_fn = partial(_compute_shingle_batches, width=shingle_words)
    shingle_sets = materialize(
        candidate_texts.mapInArrow(shingle_fn, "doc_id bigint, shingles array<bigint>")
    )
    edges = _find_spanning_edges(forest, index_entries, shingle_sets, percent).union(
        exact_duplicates.select("a", "doc_id")
    )

    labelled = with_component(
        signatures, "doc_id", connected_components(edges), "component_id"
    )
    return labelled.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    percent: int = 75,
    shingle_words: int = 5,
    forest: LSHForest = LSHForest(),
) -> DataFrame:
    """Return the rows of ``docs`` that ``group_near_duplicates`` marks as kept, with all their columns."""
    duplicates = group_near_duplicates(docs, percent, shingle_words, forest).filter(
        "NOT kept"
    )
    return docs.join(duplicates.select("doc_id"), "doc_id", "anti")


def _lookup_texts(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """Semi-join ``texts`` to ``ids``, using a Bloom filter to drop most non-matching rows before the shuffle.

    A sort-merge join is forced even for a few IDs, so that downstream Python code runs in different tasks from the
    filter. A task running both would start a second Python worker, which Spark keeps alive for reuse along with all
    the memory it accumulates.
    """
    ids, n_ids = materialize_and_count(ids)
    bloom_filter = broadcast_bloom_filter(ids.select(xxhash64("doc_id")), n_ids)

    def apply_bloom_filter(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                might_contain(bloom_filter, batch["hash"].to_numpy())
            ).drop_columns("hash")

    prefiltered = texts.withColumn("hash", xxhash64("doc_id")).mapInArrow(
        apply_bloom_filter, texts.schema
    )
    return prefiltered.join(ids.hint("merge"), "doc_id", "semi")


def _find_spanning_edges(
    forest: LSHForest, index_entries: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Return edges (``a``, ``b``) that yield the same components as all similar pairs within the LSH buckets."""
    candidates = materialize(forest.candidates(index_entries))
    symmetric_pairs = candidates.selectExpr(
        "stack(2, a, b, b, a) AS (doc_id, other)", "a", "b", "affinity"
    )
    rank = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("affinity"), "other")
    )
    top_candidates = symmetric_pairs.withColumn("rank", rank).filter(
        col("rank") <= _FIRST_PASS_SIZE
    )
    first_pass_pairs = materialize(top_candidates.select("a", "b").distinct())
    labels = connected_components(
        verify_similar_pairs(first_pass_pairs, shingle_sets, percent)
    )

    remaining_pairs = materialize(
        filter_cross_component_pairs(
            candidates.join(first_pass_pairs, ["a", "b"], "anti"), labels
        ).select("a", "b")
    )
    labels = connected_components(
        verify_similar_pairs(remaining_pairs, shingle_sets, percent).union(labels)
    )

    bucket_members = with_component(
        forest.crowded(index_entries).select("doc_id", "root"), "doc_id", labels
    )
    multi_component_buckets = (
        bucket_members.groupBy("root")
        .agg(expr("min(component) < max(component) AS mixed"))
        .filter("mixed")
    )
    unresolved_docs, n_unresolved = materialize_and_count(
        join_lookup(bucket_members, multi_component_buckets, ["root"])
        .select("doc_id", "component")
        .distinct()
    )
    if not n_unresolved:
        return labels.toDF("a", "b")
    cross_component_pairs = materialize(
        find_cross_component_candidates(
            shingle_sets.join(unresolved_docs, "doc_id"), percent
        )
    )
    return verify_similar_pairs(cross_component_pairs, shingle_sets, percent).union(
        labels
    )


def _build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    word_hashes, offsets = hash_tokens(pc.ascii_lower(texts), _WHITESPACE)
    n_words = np.diff(offsets)
    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    starts = concat_ranges(offsets[:-1], n_shingles)
    ends = np.minimum(starts + width, np.repeat(offsets[1:], n_shingles))
    shingles = mix64(PrefixHashes(word_hashes).of(starts, ends)).view(np.int64)
    return [
        distinct(doc_shingles)
        for doc_shingles in np.split(shingles, np.cumsum(n_shingles)[:-1])
    ]


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], width: int, labels: int
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches, "text"):
        shingle_sets = _build_shingle_sets(batch["text"], width)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    hashlib.blake2b(shingles, digest_size=16).digest()
                    for shingles in shingle_sets
                ],
                "signature": minhash_signatures(shingle_sets, labels),
            }
        )


def _compute_shingle_batches(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches, "text"):
        shingles = pa.array(
            _build_shingle_sets(batch["text"], width), pa.list_(pa.int64())
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": shingles})
