"""Sort-based temporal joins whose cost grows with the input sizes rather than their product.

Each join deduplicates the left side into (key, time) probes, resolves them per time slice, and equi-joins the
results back. A hot key is therefore spread across slices, and a hot timestamp is resolved only once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    last,
    lit,
    sequence,
    struct,
    when,
)

from skyledger.functions.times import MICROSECOND, epoch_micros, interval, time_bucket
from skyledger.operators.lookup import join_lookup
from skyledger.operators.timeline import SLICE_WIDTH, Timeline


def as_of_join(
    df: DataFrame,
    history_df: DataFrame,
    probes: Mapping[str, tuple[str, str]],
    prefer: Column,
    tolerance: timedelta | None = None,
) -> DataFrame:
    """Join each row to the latest entry of ``history_df`` at or before its timestamp.

    ``history_df`` has the columns ``key`` and ``time`` plus any payload columns. Ties on time are broken by the
    greatest ``prefer``. ``probes`` maps each output column to the key and time columns of ``df`` to look up,
    so that several lookups share one pass over the history. Each output is a struct of the entry's columns,
    or null if there is no entry or it is older than ``tolerance``.
    """
    payload_cols = [name for name in history_df.columns if name not in ("key", "time")]
    entry = struct("time", prefer.alias("preference"), *payload_cols)
    entries_df = (
        history_df.dropna(subset=["key", "time"])
        .groupBy("key", "time")
        .agg(F.max(entry).alias("_entry"))
    )
    probe_structs = array(
        *(
            struct(col(key_col).alias("key"), col(time_col).alias("time"))
            for key_col, time_col in probes.values()
        )
    )
    probes_df = df.select(inline(probe_structs)).dropna().distinct()

    combined_df = probes_df.unionByName(entries_df, allowMissingColumns=True)
    if tolerance is None:
        matches_df = Timeline.by_time(["key"], "time").running_max(
            combined_df, "_found", col("_entry")
        )
    else:
        matches_df = _as_of_within_tolerance(combined_df, tolerance)
    matches_df = matches_df.filter(col("_entry").isNull() & col("_found").isNotNull())

    for output_col, (key_col, time_col) in probes.items():
        lookup_df = matches_df.select(
            col("key").alias(key_col),
            col("time").alias(time_col),
            col("_found").alias(output_col),
        )
        df = join_lookup(df, lookup_df, [key_col, time_col], "left")
    return df


def _as_of_within_tolerance(combined_df: DataFrame, tolerance: timedelta) -> DataFrame:
    """Match each slice independently, replicating an entry to the next slice if its tolerance extends into it."""
    time = col("time")
    width = max(SLICE_WIDTH, 2 * tolerance)
    valid_until = when(col("_entry").isNull(), time).otherwise(
        time + interval(tolerance)
    )
    sliced_df = combined_df.withColumn(
        "_slice", explode(_time_buckets_between(time, valid_until, width))
    )
    slice_window = Window.partitionBy("_slice", "key").orderBy(
        "time", col("_entry").isNull()
    )
    latest_entry = last("_entry", ignorenulls=True).over(
        slice_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return sliced_df.withColumn("_found", latest_entry).filter(
        time - col("_found.time") <= interval(tolerance)
    )


def _time_buckets_between(start: Column, end: Column, width: timedelta) -> Column:
    return sequence(time_bucket(start, width), time_bucket(end, width))


def count_events_in_window(
    df: DataFrame,
    events_df: DataFrame,
    scopes: Mapping[str, Sequence[str]],
    time_col: str,
    start_offset: timedelta,
    end_offset: timedelta,
) -> DataFrame:
    """Count the events from ``start_offset`` to ``end_offset`` after each row's timestamp, inclusive.

    ``scopes`` maps each output column to its join keys. Both DataFrames must have those keys and ``time_col``;
    nulls in them never match. Each count is the difference of two running totals, and all scopes share one
    shuffle on their common keys.
    """
    timestamp = col(time_col)
    width = max(SLICE_WIDTH, end_offset - start_offset)
    # Replicate each event to the one or two slices with rows whose window can include it.
    event_slices = _time_buckets_between(
        timestamp - interval(end_offset), timestamp - interval(start_offset), width
    )

    all_keys = list(dict.fromkeys(key for keys in scopes.values() for key in keys))
    common_keys = [
        key for key in all_keys if all(key in keys for keys in scopes.values())
    ]
    join_cols = [*all_keys, time_col]
    required_cols = [*common_keys, time_col]
    event_counts_df = (
        events_df.dropna(subset=required_cols)
        .groupBy(*join_cols)
        .count()
        .withColumn("_slice", explode(event_slices))
    )
    probes_df = df.select(*join_cols).dropna(subset=required_cols).distinct()
    combined_df = probes_df.withColumns(
        {"count": lit(0), "_slice": time_bucket(timestamp, width)}
    ).unionByName(event_counts_df)
    combined_df = combined_df.withColumn(
        "_micros", epoch_micros(timestamp)
    ).repartition("_slice", *common_keys)

    def count_for_scope(keys: Sequence[str]) -> Column:
        window = Window.partitionBy("_slice", *keys).orderBy("_micros")
        count_through_end = F.sum("count").over(
            window.rangeBetween(Window.unboundedPreceding, end_offset // MICROSECOND)
        )
        count_before_start = F.sum("count").over(
            window.rangeBetween(
                Window.unboundedPreceding, start_offset // MICROSECOND - 1
            )
        )
        keys_not_null = reduce(and_, (col(key).isNotNull() for key in keys), lit(True))
        return when(
            keys_not_null, count_through_end - coalesce(count_before_start, lit(0))
        )

    probe_counts_df = combined_df.withColumns(
        {name: count_for_scope(keys) for name, keys in scopes.items()}
    ).filter("count = 0")
    probe_key = struct(*join_cols).alias("_probe")
    joined_df = join_lookup(
        df.select("*", probe_key),
        probe_counts_df.select(probe_key, *scopes),
        ["_probe"],
        "left",
    )
    return joined_df.drop("_probe").fillna(0, list(scopes))
