"""Exact Jaccard similarity on full shingle sets: pair verification and exhaustive candidate generation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    count,
    desc,
    explode,
    expr,
    row_number,
    size,
    struct,
)

from skyledger.llm.salting import find_hot_keys, join_salted
from skyledger.llm.storage import materialize
from skyledger.operators.lookup import join_lookup


def verify_similar_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Return the pairs (``a``, ``b``) whose ``shingles`` have a Jaccard similarity of at least ``percent``.

    A group's central document is paired with every member, which skews the join keys, so the joins are salted.
    ``pairs`` is read twice.
    """
    pairs = pairs.select("a", "b")
    hot_keys = find_hot_keys(pairs.selectExpr("stack(2, a, b)"))
    for key_col, other_col in (("a", "b"), ("b", "a")):
        pairs = join_salted(
            pairs,
            shingle_sets.selectExpr(
                f"doc_id AS {key_col}", f"shingles AS {key_col}_set"
            ),
            key_col,
            hot_keys,
            other_col,
        )
    intersection_size = size(array_intersect("a_set", "b_set")).cast("long")
    total_size = size("a_set").cast("long") + size("b_set")
    return pairs.filter(
        (100 + percent) * intersection_size >= percent * total_size
    ).select("a", "b")


def find_cross_component_candidates(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return candidates (``a``, ``b``) covering every cross-``component`` pair with at least ``percent`` similarity.

    Uses prefix filtering: with shingles sorted from rarest to most common, the overlap of two sets is bounded by the
    suffix of each that starts at their first shared shingle. Only each set's rarest shingles need to be joined, which
    excludes the boilerplate that made it collide with many others. For each shingle, members of the component that
    contains it most often are not compared with each other.
    """
    # ``version`` distinguishes the shingle sets of rows that share an ID.
    sized_sets = shingle_sets.selectExpr(
        "*", "bigint(size(shingles)) AS size", "hash(shingles) AS version"
    )
    postings = sized_sets.select(
        "doc_id", "component", "size", "version", explode("shingles").alias("shingle")
    )
    shingle_counts = postings.groupBy("shingle").count().filter("count > 1")
    frequency_window = Window.partitionBy("doc_id", "version").orderBy(
        desc("count"), "shingle"
    )
    prefix_postings = materialize(
        join_lookup(postings, shingle_counts, ["shingle"])
        .withColumn("rest", row_number().over(frequency_window).cast("long"))
        .filter(100 * col("rest") >= percent * col("size"))
        .selectExpr(
            "shingle",
            "doc_id",
            "component",
            "size",
            f"{100 + percent} * rest DIV {percent} - size AS reach",
        )
    )

    # ``reach`` is the maximum size of a set that can meet the threshold if this is the first shared shingle.
    component_stats = prefix_postings.groupBy("shingle", "component").agg(
        count("*").alias("count"), F.min("size").alias("size")
    )
    dominant_component = F.max(struct("count", "component"))["component"].alias("main")
    shingle_stats = component_stats.groupBy("shingle").agg(
        dominant_component, F.min("size").alias("smallest"), count("*").alias("holders")
    )
    eligible_postings = materialize(
        join_lookup(
            prefix_postings, shingle_stats.filter("holders > 1"), ["shingle"]
        ).filter("reach >= smallest")
    )
    match_condition = (
        "x.shingle = y.shingle AND x.reach >= y.size AND y.reach >= x.size"
    )
    dedup_condition = "(y.component = y.main OR x.component < y.component)"
    return (
        eligible_postings.filter("component != main")
        .alias("x")
        .join(
            eligible_postings.alias("y"),
            expr(f"{match_condition} AND {dedup_condition}"),
        )
        .selectExpr(
            "least(x.doc_id, y.doc_id) AS a", "greatest(x.doc_id, y.doc_id) AS b"
        )
        .distinct()
    )
