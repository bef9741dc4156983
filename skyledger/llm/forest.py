"""A DataFrame-based LSH forest over MinHash signatures.

Each tree uses its own slice of the signature as a path of labels, and is represented as the documents sorted by that
path. Documents that share a path prefix form a region (an LSH bucket). Sparse regions are searched at ``min_depth``,
and dense regions are split on longer prefixes until they are sparse.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    greatest,
    inline,
    isnull,
    least,
    pmod,
    posexplode,
    struct,
    substring,
    when,
    xxhash64,
)

from skyledger.llm.hashing import mix64
from skyledger.llm.salting import ROWS_PER_SALT_BUCKET, join_with_salt_buckets
from skyledger.llm.storage import materialize
from skyledger.operators.lookup import join_lookup, lookup

_LABEL_DTYPE = np.dtype("<u2")
_SHINGLE_BATCH_SIZE = 512


def minhash_signatures(shingle_sets: list[np.ndarray], labels: int) -> list[bytes]:
    """Compute a MinHash signature per set of 64-bit hashes. Each label is the low 16 bits of one permutation's minimum."""
    permutations = (
        mix64(np.arange(1, labels + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    min_hashes = np.full(
        (len(shingle_sets), labels), np.iinfo(np.uint32).max, np.uint32
    )
    for shingles, running_min in zip(shingle_sets, min_hashes, strict=True):
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            batch = shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32)
            np.minimum(
                running_min,
                np.multiply.outer(batch, permutations).min(axis=0),
                out=running_min,
            )
    return [signature.tobytes() for signature in min_hashes.astype(_LABEL_DTYPE)]


@dataclass(frozen=True)
class LSHForest:
    """LSH forest parameters and operations. A region is sparse if it has at most ``neighbours + 1`` members.

    Two sets with Jaccard similarity ``s`` share no region with probability ``(1 - s ** min_depth) ** trees``. With the
    defaults, this false negative rate is 5 in a million at 0.75, and less than 1 in 20 million at 0.8 or above.
    """

    trees: int = 32
    min_depth: int = 4
    max_depth: int = 8
    neighbours: int = 7

    def __post_init__(self) -> None:
        if (
            min(self.trees, self.min_depth, self.neighbours) < 1
            or self.max_depth <= self.min_depth
        ):
            raise ValueError(
                "a forest needs trees, neighbours and 0 < min_depth < max_depth"
            )

    @property
    def labels(self) -> int:
        """The signature length needed to hold the paths of all trees."""
        return self.trees * self.max_depth

    def plant(self, signatures: DataFrame) -> DataFrame:
        """Build one entry (``path``, ``root`` region, ``root_size``) per document and tree, excluding singleton regions."""
        path_bytes = self.max_depth * _LABEL_DTYPE.itemsize
        paths = array(
            *(
                substring("signature", tree * path_bytes + 1, path_bytes)
                for tree in range(self.trees)
            )
        )
        entries = signatures.select("doc_id", posexplode(paths).alias("tree", "path"))
        entries = entries.withColumn("root", _region_key(self.min_depth))
        root_sizes = (
            entries.groupBy("root")
            .agg(count("*").alias("root_size"))
            .filter("root_size > 1")
        )
        return join_lookup(entries, root_sizes, ["root"])

    def crowded(self, entries: DataFrame) -> DataFrame:
        """Return the entries whose root region is dense and must be split."""
        return entries.filter(~self._is_sparse("root_size"))

    def candidates(self, entries: DataFrame) -> DataFrame:
        """Generate sorted-neighbourhood candidate pairs ``a < b``, summing their common prefix lengths as ``affinity``."""
        neighbour_window = (
            Window.partitionBy("leaf")
            .orderBy("path", "doc_id")
            .rowsBetween(1, self.neighbours)
        )
        neighbour_list = collect_list(
            struct(col("doc_id").alias("other"), col("path").alias("other_path"))
        )
        with_neighbours = self._leaves(entries).withColumn(
            "others", neighbour_list.over(neighbour_window)
        )
        pairs = with_neighbours.select("doc_id", "path", inline("others")).unionByName(
            self._with_centres(entries)
        )

        depths = range(self.min_depth + 1, self.max_depth + 1)
        prefix_length = self.min_depth + sum(
            (_path_prefix("path", depth) == _path_prefix("other_path", depth)).cast(
                "int"
            )
            for depth in depths
        )
        return (
            pairs.filter("doc_id != other")
            .groupBy(
                least("doc_id", "other").alias("a"),
                greatest("doc_id", "other").alias("b"),
            )
            .agg(F.sum(prefix_length).alias("affinity"))
        )

    def _leaves(self, entries: DataFrame) -> DataFrame:
        """Assign each entry to its shallowest sparse region. Regions still dense at ``max_depth`` are salted into leaves."""
        dense_entries = self.crowded(entries)
        max_depth_key = _region_key(self.max_depth)
        paths = self._divide(dense_entries).withColumn("deepest", max_depth_key)
        with_regions = lookup(
            dense_entries,
            max_depth_key,
            paths,
            "deepest",
            {"region": "region", "members": "members"},
        )
        salt = pmod(
            xxhash64("tree", "doc_id"), ceil(col("members") / (self.neighbours + 1))
        )
        split_leaves = with_regions.select(
            "doc_id", "path", xxhash64("region", salt).alias("leaf")
        )
        root_leaves = entries.filter(self._is_sparse("root_size")).select(
            "doc_id", "path", col("root").alias("leaf")
        )
        return root_leaves.unionByName(split_leaves)

    def _divide(self, dense_entries: DataFrame) -> DataFrame:
        """Return the ``members`` count and shallowest sparse ``region`` (or else the deepest) per ``tree`` and ``path``.

        Entries with the same path always share a region, so they are aggregated into one row. At each depth, that row
        is looked up against the regions that are still dense.
        """
        paths = materialize(
            dense_entries.groupBy("tree", "path").agg(count("*").alias("members"))
        )
        path_regions = paths.withColumn("region", _region_key(self.max_depth))
        for depth in reversed(range(self.min_depth + 1, self.max_depth)):
            sizes = paths.groupBy(_region_key(depth).alias("region")).agg(
                F.sum("members").alias("size")
            )
            with_sizes = lookup(
                path_regions,
                _region_key(depth),
                sizes.filter(~self._is_sparse("size")),
                "region",
                {"crowd": "size"},
            )
            shallowest_region = when(isnull("crowd"), _region_key(depth)).otherwise(
                col("region")
            )
            path_regions = with_sizes.withColumn("region", shallowest_region).drop(
                "crowd"
            )
        return path_regions

    def _with_centres(self, entries: DataFrame) -> DataFrame:
        """Pair each member of a dense region with its centre, the member that shares the most prefixes across the forest.

        Among many variants of a text, the centre is the original, which is often the only match for a heavily edited copy.
        """
        dense_entries = self.crowded(entries).withColumn(
            "parts", ceil(col("root_size") / ROWS_PER_SALT_BUCKET)
        )
        centrality = F.sum("root_size").over(Window.partitionBy("doc_id"))
        member = struct(
            "company", col("doc_id").alias("other"), col("path").alias("other_path")
        )
        centres = (
            dense_entries.withColumn("company", centrality)
            .groupBy("root", "parts")
            .agg(F.max(member).alias("centre"))
        )
        pairs = join_with_salt_buckets(
            dense_entries, materialize(centres), "root", "doc_id"
        )
        return pairs.select("doc_id", "path", "centre.other", "centre.other_path")

    def _is_sparse(self, size_col: str) -> Column:
        return col(size_col) <= self.neighbours + 1


def _path_prefix(path_col: str, depth: Column | int) -> Column:
    return substring(path_col, 1, depth * _LABEL_DTYPE.itemsize)


def _region_key(depth: Column | int) -> Column:
    return xxhash64("tree", _path_prefix("path", depth))
