"""Surrogate key generation without a global sort or a single-partition window."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

_BUCKETS_PER_PARTITION = 16


def with_surrogate_keys(
    df: DataFrame, key_col: str, after: int, order_by: Sequence[str] = ()
) -> DataFrame:
    """Add unique, non-consecutive keys greater than ``after``. They are stable only once the result is written.

    Each partition generates its own key range, so no shuffle is needed unless the keys must increase with
    ``order_by``.
    """
    if order_by:
        df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return df.withColumn(key_col, monotonically_increasing_id() + (after + 1))


def with_row_numbers(df: DataFrame, output_col: str, unique_col: str) -> DataFrame:
    """Add consecutive row numbers from 1, in an order that is arbitrary but deterministic across task retries.

    Rows are hashed into a few buckets per shuffle partition and numbered within each. Only the bucket sizes
    are collected to the driver, to compute each bucket's offset.
    """
    num_buckets = _BUCKETS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket = pmod(xxhash64(unique_col), lit(num_buckets)).cast("int")
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    cumulative_sizes = list(
        accumulate(
            (bucket_sizes.get(bucket_id, 0) for bucket_id in range(num_buckets)),
            initial=0,
        )
    )
    offsets = from_json(lit(json.dumps(cumulative_sizes)), "array<bigint>")
    row_number = F.row_number().over(Window.partitionBy(bucket).orderBy(unique_col))
    return df.withColumn(output_col, get(offsets, bucket) + row_number)
