"""Salted joins that attach a wide value to many narrow rows with arbitrarily skewed join keys.

Spark splits a skewed join by input size in bytes. Millions of ids take few bytes, so a single task would end up
copying a text or a set onto each of them. These joins instead split a hot key into salt buckets by row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from skyledger.llm.storage import materialize
from skyledger.operators.lookup import lookup

ROWS_PER_SALT_BUCKET = 128


def find_hot_keys(
    keys: DataFrame, rows_per_part: int = ROWS_PER_SALT_BUCKET
) -> DataFrame:
    """Return each ``key`` of a single-column DataFrame that needs multiple salt buckets, and how many (``parts``)."""
    num_buckets = ceil(count("*") / rows_per_part).alias("parts")
    return materialize(
        keys.toDF("key").groupBy("key").agg(num_buckets).filter("parts > 1")
    )


def join_salted(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    hot_keys: DataFrame,
    salt_by: Column | str,
) -> DataFrame:
    """Run ``join_with_salt_buckets`` with bucket counts from ``find_hot_keys``. ``hot_keys`` only affects performance."""

    def with_bucket_count(df: DataFrame) -> DataFrame:
        return lookup(df, col(on), hot_keys, "key", {"parts": "parts"}).fillna(
            1, "parts"
        )

    return join_with_salt_buckets(
        with_bucket_count(skewed_df), with_bucket_count(lookup_df), on, salt_by
    )


def join_with_salt_buckets(
    skewed_df: DataFrame, lookup_df: DataFrame, on: str, salt_by: Column | str
) -> DataFrame:
    """Inner join two DataFrames on the column ``on``. Both must have the same bucket count (``parts``) for each key.

    Rows of ``skewed_df`` are salted with a hash of ``salt_by``, which is deterministic across task retries. Rows of
    ``lookup_df`` are replicated once per salt bucket. Columns named ``parts`` and ``salt`` are dropped.
    """
    salted = skewed_df.withColumn("salt", pmod(xxhash64(salt_by), "parts"))
    replicated = lookup_df.withColumn(
        "salt", explode(sequence(lit(0), col("parts") - 1))
    )
    return salted.join(replicated, [on, "salt"]).drop("parts", "salt")
