"""Joins to dimensions and other lookup tables with unique join keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, min_by


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to ``lookup_df``, whose join keys are unique.

    There is no broadcast hint because lookup tables grow. Spark broadcasts one while it is under the size
    threshold, and otherwise shuffles both sides and splits the skewed partitions.
    """
    return _prevent_partitioning_reuse(
        df.join(_prevent_partitioning_reuse(lookup_df, on), list(on), how), on
    )


def exclude_existing_keys(
    df: DataFrame, existing_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose ``on`` key is not in ``existing_df``. Null keys never match.

    Rows with a null key bypass the anti join, where they would all be shuffled to one task.
    """
    keys_not_null = expr(" AND ".join(f"`{name}` IS NOT NULL" for name in on))
    new_df = join_lookup(
        df.filter(keys_not_null), existing_df.select(*on).distinct(), on, "left_anti"
    )
    return new_df.unionByName(df.filter(~keys_not_null))


def _prevent_partitioning_reuse(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Wrap ``keys`` in a no-op expression so that Spark cannot reuse an existing partitioning on them.

    AQE splits a skewed join only if both inputs come directly from a shuffle and nothing downstream relies on its
    partitioning. Otherwise the hot key stays in one task, for the join and for all downstream operators.
    """
    return df.withColumns({key: least(key, key) for key in keys})


def lookup(
    df: DataFrame,
    join_key: Column,
    dim_df: DataFrame,
    on: str,
    column_map: Mapping[str, str],
) -> DataFrame:
    """Left join ``dim_df`` where its ``on`` equals ``join_key``. ``column_map`` maps output names to its columns.

    ``dim_df`` must be unique on ``on``. The join scales like ``join_lookup``.
    """
    lookup_df = dim_df.selectExpr(
        f"`{on}` AS _member",
        *(f"`{source}` AS `{name}`" for name, source in column_map.items()),
    )
    return df.join(
        _prevent_partitioning_reuse(lookup_df, ["_member"]),
        join_key == col("_member"),
        "left",
    ).drop("_member")


def dedupe_by_code(
    dim_df: DataFrame, code_col: str, key_col: str, *attributes: str
) -> DataFrame:
    """Deduplicate a dimension by ``code_col``, keeping the row with the lowest ``key_col``.

    Parquet cannot enforce uniqueness, and a duplicate code must not fan out the rows that join to it.
    """
    return dim_df.groupBy(code_col).agg(
        F.min(key_col).alias(key_col),
        *(min_by(name, key_col).alias(name) for name in attributes),
    )
