"""Distributed connected components for graphs that do not fit on a single machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, xxhash64

from skyledger.llm.storage import materialize, materialize_and_count
from skyledger.operators.lookup import join_lookup


def connected_components(edges: DataFrame, task_links: int = 250_000) -> DataFrame:
    """Label each ``node`` of the ``edges`` (columns ``a`` and ``b``) with its smallest reachable node as ``component``.

    Each iteration contracts every node into the neighbour with the lowest hash, salted per iteration. This shrinks any
    graph, including chains and stars, by a constant fraction. Neighbours are only aggregated, never collected. Once
    at most ``task_links`` edges remain (a few megabytes), the rest is solved in a single task.
    """
    contractions = []
    edges, n_edges = materialize_and_count(edges.select("a", "b"))
    while n_edges > task_links:
        adjacency = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        min_hashes = adjacency.groupBy("node").agg(
            F.min(xxhash64("neighbour", lit(len(contractions)))).alias("hook")
        )
        representatives = min_hashes.groupBy("hook").agg(
            F.min("node").alias("component")
        )
        contractions.append(
            materialize(
                join_lookup(min_hashes, representatives, ["hook"]).select(
                    "node", "component"
                )
            )
        )
        cross_edges = filter_cross_component_pairs(edges, contractions[-1])
        endpoints = "a_component", "b_component"
        contracted = cross_edges.select(
            least(*endpoints).alias("a"), greatest(*endpoints).alias("b")
        )
        edges, n_edges = materialize_and_count(contracted.distinct())

    labels = materialize(
        edges.coalesce(1).mapInArrow(
            _label_components_in_memory, "node bigint, component bigint"
        )
    )
    for contraction in reversed(contractions):
        members = contraction.withColumnRenamed("component", "leader")
        labels = materialize(
            with_component(members, "leader", labels).select("node", "component")
        )
    return labels


def with_component(
    df: DataFrame, node_col: str, labels: DataFrame, output_col: str = "component"
) -> DataFrame:
    """Add the component label for ``node_col``. An unlabelled node is its own component."""
    joined = join_lookup(
        df,
        labels.select(col("node").alias(node_col), col("component").alias(output_col)),
        [node_col],
        "left",
    )
    return joined.withColumn(output_col, coalesce(output_col, node_col))


def filter_cross_component_pairs(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep pairs whose ``a`` and ``b`` are in different components, adding ``a_component`` and ``b_component``."""
    for endpoint in ("a", "b"):
        pairs = with_component(pairs, endpoint, labels, f"{endpoint}_component")
    return pairs.filter("a_component != b_component")


def _label_components_in_memory(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run vectorised union-find: link each root to its smallest neighbouring root, then apply path compression."""
    edges = np.hstack(
        [
            np.empty((2, 0), np.int64),
            *(np.stack([batch["a"], batch["b"]]) for batch in batches),
        ]
    )
    nodes, (a, b) = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while (parent[a] != parent[b]).any():
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    yield pa.record_batch({"node": nodes, "component": nodes[parent]})
