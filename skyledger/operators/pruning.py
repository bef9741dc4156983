"""Filters that prune a large table to the time ranges affected by a load."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_date

from skyledger.functions.times import interval

_MAX_TIME_RANGES = 16


def compute_time_ranges(
    df: DataFrame, time_col: str, margin: timedelta = timedelta(0)
) -> list[tuple[Column, Column]]:
    """Return a few inclusive (start, end) ranges that cover every value of ``time_col``, padded by ``margin``.

    Days without data are excluded, longest gaps first, so that a single record arriving weeks late does not
    cause a scan of the weeks in between. Collects one row per day to the driver.
    """
    day = unix_date(col(time_col).cast("date")).alias("day")
    bounds = F.min(time_col).cast("string").alias("start"), F.max(time_col).cast(
        "string"
    ).alias("end")
    daily_bounds = sorted(
        df.dropna(subset=time_col).groupBy(day).agg(*bounds).collect()
    )
    if not daily_bounds:
        return []
    gaps = sorted(
        (
            (b.day - a.day, index)
            for index, (a, b) in enumerate(pairwise(daily_bounds), 1)
        ),
        reverse=True,
    )
    split_indices = sorted(
        index for gap_days, index in gaps[: _MAX_TIME_RANGES - 1] if gap_days > 1
    )

    def shift_timestamp(timestamp: str, offset: timedelta) -> Column:
        return lit(timestamp).cast("timestamp_ntz") + interval(offset)

    return [
        (
            shift_timestamp(daily_bounds[start].start, -margin),
            shift_timestamp(daily_bounds[stop - 1].end, margin),
        )
        for start, stop in pairwise([0, *split_indices, len(daily_bounds)])
    ]


def overlaps_time_ranges(
    time_ranges: list[tuple[Column, Column]], start_col: str, end_col: str
) -> Column:
    """Build a filter for rows whose period overlaps any range. Literal bounds enable Parquet predicate pushdown."""
    return reduce(
        or_,
        (
            (col(end_col) >= start) & (col(start_col) <= end)
            for start, end in time_ranges
        ),
        lit(False),
    )


def build_time_pruning_filter(df: DataFrame, time_col: str) -> Column:
    """Build a filter that keeps every stored row whose ``time_col`` value is in ``df``, with few false positives."""
    return overlaps_time_ranges(compute_time_ranges(df, time_col), time_col, time_col)
