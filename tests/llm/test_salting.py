"""Test that salted joins match an unsalted join and distribute hot keys across tasks."""

from __future__ import annotations

from collections import Counter
from statistics import median

import pytest
from pyspark.sql.functions import spark_partition_id

from skyledger.llm.overlap import verify_similar_pairs
from skyledger.llm.salting import find_hot_keys, join_salted


@pytest.fixture
def shuffling(spark):
    """Return a session with broadcast joins and AQE disabled, so each join's shuffle partitioning is observable."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def test_salted_join_matches_unsalted_join(spark):
    keys = [1] * 40 + [2, 2, 3, 4] + [None] * 10
    skewed_df = spark.createDataFrame(
        [(key, n // 2) for n, key in enumerate(keys)], "key long, n long"
    )
    lookup_df = spark.createDataFrame(
        [(1, "x"), (1, "y"), (2, None), (5, "z"), (None, "z")], "key long, value string"
    )
    joined_df = join_salted(
        skewed_df,
        lookup_df,
        "key",
        find_hot_keys(skewed_df.select("key"), rows_per_part=3),
        "n",
    )
    assert Counter(joined_df.collect()) == Counter(
        skewed_df.join(lookup_df, "key").collect()
    )


def test_pair_verification_balances_hot_key_across_partitions(shuffling):
    shingles_df = shuffling.range(20_001).selectExpr(
        "id AS doc_id", "array(1L, 2L) AS shingles"
    )
    pairs_df = shuffling.range(20_000).selectExpr(
        "id AS a", "IF(id % 2 = 0, 20000, id + 1) AS b"
    )
    partition_sizes = [
        row["count"]
        for row in verify_similar_pairs(pairs_df, shingles_df, 75)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 20_000
    assert len(partition_sizes) > 1 and max(partition_sizes) < 2 * median(
        partition_sizes
    )
