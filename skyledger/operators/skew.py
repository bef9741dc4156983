"""Detection of hot keys that have too many rows for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc

HOT_KEY_ROWS = 100_000

_MAX_HOT_KEYS = 10_000
_SAMPLED_ROWS_PER_HOT_KEY = 200


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], hot_rows: int = HOT_KEY_ROWS
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular rows and rows of hot keys, those with about ``hot_rows`` or more (None if absent).

    Hot keys are detected by sampling and capped at the 10,000 largest, which bounds the collect and the broadcast. A
    key beyond the cap holds under a ten-thousandth of the table. Every row is in exactly one of the two results.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_rows)
    key_counts_df = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    top_keys_df = (
        key_counts_df.filter(col("count") >= hot_rows * fraction)
        .orderBy(desc("count"))
        .limit(_MAX_HOT_KEYS)
    )
    hot_keys = top_keys_df.collect()
    if not hot_keys:
        return df, None
    hot_keys_df = broadcast(
        df.sparkSession.createDataFrame(hot_keys, top_keys_df.schema).select(*keys)
    )
    return df.join(hot_keys_df, list(keys), "left_anti"), df.join(
        hot_keys_df, list(keys), "left_semi"
    )
