"""Iterative graph algorithms on DataFrames.

Each pass is materialized to the shared checkpoint directory, which truncates lineage and limits recomputation after
an executor loss to one pass. Convergence metrics are collected during that write. Neighbours are only aggregated or
joined, never collected, so the edges of a high-degree node stay distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    when,
)

from skyledger.operators.lookup import join_lookup
from skyledger.operators.reuse import materialize, materialize_measuring

_PAGERANK_STEPS_PER_PASS = 8
_HOPS_PER_PASS = 3


def pagerank(
    edges_df: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from an edge list (``source``, ``target``, ``weight``).

    Dangling nodes teleport uniformly. Each score is within a relative ``tolerance`` of the fixed point.

    The iteration is ``x = 1 + damping * P'x``, whose solution is proportional to PageRank and needs no sum over
    the dangling nodes. If no residual exceeds ``e``, the relative error of every value is at most ``e``. After each
    pass the iterates are combined to minimise the residual (reduced rank extrapolation), roughly halving the steps.
    """
    links_df = _build_transition_links(edges_df)
    steps = range(_PAGERANK_STEPS_PER_PASS)
    nodes_df = links_df.filter(col("share").isNull()).select(
        col("source").alias("node")
    )
    ranks_df = nodes_df.withColumn("x0", lit(1 / (1 - damping)))

    rank_totals = {f"total_{i}": F.sum(f"x{i + 1}") for i in steps}
    residual_products = {
        f"product_{i}_{j}": expr(f"sum((x{i + 1} - x{i}) * (x{j + 1} - x{j}))")
        for i, j in combinations_with_replacement(steps, 2)
    }
    # Normalising by the total, which has the same error bound, can double the relative error.
    max_residual = tolerance / (2 + tolerance)
    best_residual = np.inf
    while best_residual > max_residual:
        for step in steps:
            ranks_df = _with_next_iterate(ranks_df, links_df, step, damping)
        ranks_df, metrics = materialize_measuring(
            ranks_df, **rank_totals, **residual_products
        )
        gram = np.array(
            [
                [metrics[f"product_{min(i, j)}_{max(i, j)}"] or 0.0 for j in steps]
                for i in steps
            ]
        )
        weights, residual = _compute_extrapolation_weights(
            gram, to_beat=best_residual / 2
        )
        ranks_df = ranks_df.select(
            "node", sum(col(f"x{i + 1}") * weights[i] for i in steps).alias("x0")
        )
        total = sum((metrics[f"total_{i}"] or 0.0) * weights[i] for i in steps)
        best_residual = min(best_residual, residual)
    return ranks_df.select("node", (col("x0") / total).alias("score"))


def _build_transition_links(edges_df: DataFrame) -> DataFrame:
    """Return edges with their ``share`` of the source's outgoing weight, plus a null-share self-loop per node."""
    edges_df = materialize(edges_df)
    out_weights_df = edges_df.groupBy("source").agg(F.sum("weight").alias("total"))
    shares_df = join_lookup(edges_df, out_weights_df, ["source"]).selectExpr(
        "source", "target", "weight / total AS share"
    )
    nodes_df = edges_df.select(
        explode(array("source", "target")).alias("node")
    ).distinct()
    return materialize(shares_df.union(nodes_df.select("node", "node", lit(None))))


def _with_next_iterate(
    ranks_df: DataFrame, links_df: DataFrame, step: int, damping: float
) -> DataFrame:
    """Add the iterate ``x<step + 1>``. Each node's self-loop preserves earlier iterates through the aggregation."""
    previous_iterates = (
        expr(f"max(IF(share IS NULL, x{i}, NULL)) AS x{i}") for i in range(step + 1)
    )
    incoming_rank = coalesce(F.sum(col("share") * col(f"x{step}")), lit(0.0))
    contributions_df = join_lookup(
        links_df, ranks_df.withColumnRenamed("node", "source"), ["source"]
    )
    return contributions_df.groupBy(col("target").alias("node")).agg(
        *previous_iterates, (1 + damping * incoming_rank).alias(f"x{step + 1}")
    )


def _compute_extrapolation_weights(
    gram: np.ndarray, to_beat: float
) -> tuple[list[float], float]:
    """Return the iterate weights and the extrapolated residual norm, given the Gram matrix of the residuals.

    Falls back to the last iterate unless that norm is below ``to_beat``, since plain iteration always converges.
    """
    num_iterates = len(gram)
    # Ridge regularisation keeps the system solvable and covers the floating-point error of the sums.
    regularised_gram = gram + np.diag(np.diag(gram) * 1e-12 + 1e-200)
    weights = np.linalg.solve(regularised_gram, np.ones(num_iterates))
    weights /= weights.sum()
    if not weights @ regularised_gram @ weights < to_beat**2:
        weights = np.eye(num_iterates)[-1]
    return weights.tolist(), float(np.sqrt(weights @ regularised_gram @ weights))


def connected_components(edges_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component``, in one undirected graph per ``group_cols`` value.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), so a chain takes a logarithmic number of passes rather than one per edge.
    """
    high = col("high")
    low = col("low")
    min_neighbour = col("lowest")
    endpoints = greatest("source", "target").alias("high"), least(
        "source", "target"
    ).alias("low")
    edges_df = materialize(edges_df.select(*group_cols, *endpoints).distinct())

    def with_min_neighbour(links_df: DataFrame, node_col: str, how: str) -> DataFrame:
        neighbours_df = links_df.groupBy(*group_cols, high.alias(node_col)).agg(
            F.min("low").alias("lowest")
        )
        return join_lookup(links_df, neighbours_df, [*group_cols, node_col], how)

    def rewire_edges(
        links_df: DataFrame, new_high: Column, new_low: Column, changed: Column
    ) -> DataFrame:
        return links_df.groupBy(
            *group_cols, new_high.alias("high"), new_low.alias("low")
        ).agg(bool_or(changed).alias("moved"))

    links_df, has_changes = edges_df.filter(high != low), True
    while has_changes:
        # Large-star: connect each node's larger neighbours to its minimum neighbour.
        links_df = with_min_neighbour(links_df, "low", "left")
        links_df = rewire_edges(
            links_df,
            high,
            coalesce(min_neighbour, low),
            changed=min_neighbour.isNotNull(),
        )
        # Small-star: connect each node and its other smaller neighbours to its minimum neighbour.
        links_df = with_min_neighbour(links_df, "high", "inner")
        links_df = rewire_edges(
            links_df,
            when(low == min_neighbour, high).otherwise(low),
            min_neighbour,
            col("moved") | (low != min_neighbour),
        )
        links_df, metrics = materialize_measuring(links_df, moved=count_if("moved"))
        has_changes = metrics["moved"] > 0

    nodes_df = edges_df.select(
        *group_cols, explode(array(high, low)).alias("node")
    ).distinct()
    labels_df = links_df.select(*group_cols, high.alias("node"), low.alias("component"))
    return nodes_df.join(labels_df, [*group_cols, "node"], "left").withColumn(
        "component", coalesce("component", "node")
    )


def shortest_path_costs(
    start_df: DataFrame, cost_col: str, expand: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the minimum ``cost_col`` of every state reachable from ``start_df`` in any number of hops.

    The other columns of ``start_df`` identify a state. ``expand`` returns the successor states with their costs and
    must be monotonic: a worse state must not yield a better successor. Each pass starts only from improved states.
    """
    state_cols = [name for name in start_df.columns if name != cost_col]

    def min_cost_per_state(candidates_df: DataFrame) -> DataFrame:
        return candidates_df.groupBy(*state_cols).agg(F.min(cost_col).alias(cost_col))

    visited_df = frontier_df = min_cost_per_state(start_df)
    while True:
        for _ in range(_HOPS_PER_PASS - 1):
            frontier_df = min_cost_per_state(expand(frontier_df))
            visited_df = visited_df.unionByName(frontier_df)
        combined_df = visited_df.unionByName(
            expand(frontier_df).withColumnRenamed(cost_col, "_offer"),
            allowMissingColumns=True,
        )
        min_cost = least(F.min(cost_col), F.min("_offer"))
        merged_df = combined_df.groupBy(*state_cols).agg(
            min_cost.alias(cost_col),
            (~min_cost.eqNullSafe(F.min(cost_col))).alias("_improved"),
        )
        merged_df, metrics = materialize_measuring(
            merged_df, improved=count_if("_improved")
        )
        visited_df = merged_df.drop("_improved")
        frontier_df = merged_df.filter("_improved").drop("_improved")
        if not metrics["improved"]:
            return visited_df
