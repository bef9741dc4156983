"""Detect benchmark contamination in training documents, including items whose parts have been reordered.

A seed is an n-gram of ``min_match`` tokens. Joining documents to items on their seeds gives an upper bound on each
item's coverage, and greedy string tiling runs only on the candidate pairs that could reach the threshold. The
benchmark can be any size: the only broadcast is a Bloom filter of at most 32 MB, which drops seeds that appear in
no item, and therefore most documents, before any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    flatten,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    struct,
    when,
)

from skyledger.llm.arrays import distinct, chunk_batches, concat_ranges, find_run_starts
from skyledger.llm.bloom import broadcast_bloom_filter, might_contain
from skyledger.llm.columns import DOCUMENT_KEY_TYPE, document_key, join_by_document
from skyledger.llm.hashing import PrefixHashes, mix64, hash_tokens
from skyledger.llm.storage import materialize, materialize_and_count
from skyledger.llm.tiling import Tile, greedy_string_tiling
from skyledger.operators.lookup import join_lookup

_ASCII_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_CJK_LETTER_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}]"
_COMMON_SEED_ITEM_THRESHOLD = 16


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, min_coverage: float = 0.5, min_match: int = 4
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) with at least ``min_coverage`` coverage.

    ``coverage`` is the fraction of the item's tokens in ``tiles``: greedily selected matches of at least ``min_match``
    tokens, in any order. Tokens are lowercased alphanumeric sequences or single Chinese and Japanese characters.
    The ``document`` key distinguishes rows whose ``doc_id`` is null or duplicated.

    On either side, texts that are null, empty or shorter than ``min_match`` tokens never match; long texts are not
    truncated. Items are deduplicated by text, keeping the smallest id, and duplicate document rows are counted once.
    Other columns are ignored, and empty input produces an empty result.
    """
    if not 0 < min_coverage <= 1 or min_match < 1:
        raise ValueError(
            "min_coverage must be above 0 and at most 1, and min_match positive"
        )
    items = benchmark.groupBy("text").agg(
        F.min("item_id").cast("long").alias("item_id")
    )
    items = materialize(items.withColumn("item", monotonically_increasing_id()))
    item_seeds, n_seeds = materialize_and_count(
        _build_item_seeds(items, min_coverage, min_match)
    )

    bloom = broadcast_bloom_filter(item_seeds.select("seed"), n_seeds)
    prefilter = partial(_prefilter_documents, bloom=bloom, min_match=min_match)
    texts = docs.select(document_key().alias("document"), "text")
    candidate_docs = materialize(
        texts.mapInArrow(
            prefilter, f"document {DOCUMENT_KEY_TYPE}, text string, seeds array<bigint>"
        )
    )

    n_covered_tokens = size(array_distinct(flatten(collect_set("tokens"))))
    candidate_pairs = (
        candidate_docs.select("document", explode("seeds").alias("seed"))
        .join(item_seeds, "seed")
        .groupBy("document", "item", "n_tokens", "granted")
        .agg(n_covered_tokens.alias("covered"))
        .filter((col("covered") + col("granted")) / col("n_tokens") >= min_coverage)
    )
    pairs_with_items = join_lookup(
        candidate_pairs, items.withColumnRenamed("text", "item_text"), ["item"]
    )
    scored_pairs = (
        pairs_with_items.join(candidate_docs.select("document", "text"), "document")
        .select("document", "item_id", "item_text", "text")
        .mapInArrow(
            partial(_compute_tile_coverage, min_match=min_match),
            f"document {DOCUMENT_KEY_TYPE}, item_id bigint, coverage double, "
            "tiles array<struct<item_start: bigint, doc_start: bigint, length: bigint>>",
        )
    )
    leaks = scored_pairs.filter(col("coverage") >= min_coverage).distinct()
    return leaks.select("document.doc_id", "item_id", "coverage", "tiles", "document")


def flag_contamination(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Add a ``contaminated`` flag to every row of ``docs``, based on the ``leaks`` returned by ``find_leaks``.

    Also adds the leak count ``n_items``, the maximum ``coverage`` (0 if there are no leaks) and the smallest
    ``item_id`` with that coverage. Existing columns with these names are overwritten; all others are preserved.
    """
    leak_summary = leaks.groupBy("document").agg(
        count("*").alias("n_items"),
        F.max("coverage").alias("coverage"),
        F.min(struct(-col("coverage"), "item_id"))["item_id"].alias("item_id"),
    )
    return join_by_document(docs, leak_summary, "left").withColumns(
        {
            "contaminated": col("n_items").isNotNull(),
            "n_items": coalesce("n_items", lit(0)),
            "coverage": coalesce("coverage", lit(0.0)),
        }
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` that appear in the ``leaks`` returned by ``find_leaks``, preserving all columns."""
    return join_by_document(docs, materialize(leaks.select("document")), "anti")


def _build_item_seeds(
    items: DataFrame, min_coverage: float, min_match: int
) -> DataFrame:
    """Return each item's distinct seeds, with the positions they cover as ``tokens``.

    Boilerplate shared by many items would join a document to all of them. Such seeds are dropped and their tokens assumed
    covered (``granted``), capped at half the required coverage so that a leak must still match a remaining seed.
    """
    seeds = items.mapInArrow(
        partial(_explode_seeds, min_match=min_match),
        "item bigint, n_tokens bigint, seed bigint, start bigint",
    )
    token_positions = array_distinct(
        flatten(collect_list(sequence("start", col("start") + min_match - 1)))
    )
    seeds = materialize(
        seeds.groupBy("item", "n_tokens", "seed").agg(token_positions.alias("tokens"))
    )
    seed_counts = join_lookup(seeds, seeds.groupBy("seed").count(), ["seed"])

    item_window = Window.partitionBy("item")
    cumulative_tokens = F.sum(size("tokens")).over(
        item_window.orderBy(desc("count"), "seed")
    )
    is_boilerplate = (col("count") > _COMMON_SEED_ITEM_THRESHOLD) & (
        cumulative_tokens <= col("n_tokens") * min_coverage / 2
    )
    n_assumed_covered = F.sum(when(col("stock"), size("tokens")).otherwise(0)).over(
        item_window
    )
    return (
        seed_counts.withColumn("stock", is_boilerplate)
        .withColumn("granted", n_assumed_covered)
        .filter("NOT stock")
        .drop("stock", "count")
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    return hash_tokens(
        pc.replace_substring_regex(texts, _CJK_LETTER_PATTERN, r" \0 "),
        _ASCII_SEPARATORS,
    )


def _compute_seeds(texts: pa.Array, min_match: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the seed hashes of all texts in order, and the seed count per text."""
    tokens, offsets = _tokenize(texts)
    counts = np.maximum(np.diff(offsets) - min_match + 1, 0)
    return (
        mix64(
            PrefixHashes(tokens).windows(min_match)[concat_ranges(offsets[:-1], counts)]
        ).view(np.int64),
        counts,
    )


def _explode_seeds(
    batches: Iterable[pa.RecordBatch], min_match: int
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches, "text"):
        seeds, counts = _compute_seeds(batch["text"], min_match)
        yield pa.record_batch(
            {
                "item": np.repeat(batch["item"].to_numpy(), counts),
                "n_tokens": np.repeat(counts + min_match - 1, counts),
                "seed": seeds,
                "start": concat_ranges(np.zeros_like(counts), counts),
            }
        )


def _prefilter_documents(
    batches: Iterable[pa.RecordBatch], bloom: Broadcast, min_match: int
) -> Iterator[pa.RecordBatch]:
    """Yield the documents with at least one seed that passes the Bloom filter, along with those seeds."""
    for batch in chunk_batches(batches, "text"):
        seeds, counts = _compute_seeds(batch["text"], min_match)
        match_mask = might_contain(bloom, seeds)
        row_indices = np.repeat(np.arange(len(batch)), counts)[match_mask]
        if len(row_indices):
            run_starts = find_run_starts(row_indices)
            seeds_per_doc = [
                distinct(doc_seeds)
                for doc_seeds in np.split(seeds[match_mask], run_starts[1:])
            ]
            yield batch.take(row_indices[run_starts]).append_column(
                "seeds", pa.array(seeds_per_doc)
            )


def _compute_tile_coverage(
    batches: Iterable[pa.RecordBatch], min_match: int
) -> Iterator[pa.RecordBatch]:
    tile_type = pa.struct(dict.fromkeys(Tile._fields, pa.int64()))
    for batch in chunk_batches(batches, "text"):
        tokenized = _tokenize(batch["item_text"]), _tokenize(batch["text"])
        items, docs = (np.split(tokens, offsets[1:-1]) for tokens, offsets in tokenized)
        tiles = [
            greedy_string_tiling(item, doc, min_match)
            for item, doc in zip(items, docs, strict=True)
        ]
        yield pa.record_batch(
            {
                "document": batch["document"],
                "item_id": batch["item_id"],
                "coverage": np.divide(
                    [sum(tile.length for tile in pair_tiles) for pair_tiles in tiles],
                    list(map(len, items)),
                ),
                "tiles": pa.array(tiles, pa.list_(tile_type)),
            }
        )
