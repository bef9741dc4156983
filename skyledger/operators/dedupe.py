"""Deterministic deduplication of rows and of array elements."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, get, sort_array, struct, transform


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order_by``. Null keys compare equal.

    Spark plans this as a window group limit on both sides of the shuffle: each map task emits at most one row
    per key, so a hot key is reduced before it is shuffled. Column pruning still applies, unlike with ``min_by``
    over a struct.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def dedupe_array_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Deduplicate an array by ``key``, keeping first occurrences in their original order. Null keys compare equal.

    Sorts within the row, which needs no shuffle and stays fast for long arrays.
    """

    def build_entry(item: Column, index: Column) -> Column:
        return struct(
            key(item).alias("key"),
            struct(index.alias("place"), item.alias("item")).alias("kept"),
        )

    def keep_first_occurrences(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda e, i: (i == 0) | ~e["key"].eqNullSafe(get(entries, i - 1)["key"]),
        )

    sorted_entries = sort_array(transform(items, build_entry))
    # Passing the sorted array as a lambda argument evaluates it once, not once per element.
    unique_entries = transform(array(sorted_entries), keep_first_occurrences)[0]
    return sort_array(unique_entries["kept"])["item"]
