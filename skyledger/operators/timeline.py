"""Skew-resistant window operations that avoid processing all rows of a key in one task.

A window over ``partitionBy(key)`` sends all rows of a hot key, such as a default transponder code, to a single
task. Here each key's rows are split into consecutive slices. Windows run within a slice, and only each slice's
first and last row, or one aggregate per slice, are combined to propagate results across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lag, lit, struct, when

from skyledger.functions.times import time_bucket

Aggregate = Callable[[str], Column]
PairFunction = Callable[[Column, Column], Column]

# A month of data spreads a hot key over about 700 slices, and a year over about 8,800.
SLICE_WIDTH = timedelta(hours=1)


@dataclass(frozen=True)
class Timeline:
    """A window definition, partitioned by ``keys`` and totally ordered by ``order``. Neither may contain nulls.

    ``slice`` is a number that must be non-decreasing in that order. It affects partitioning only, never the result.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slice: Column

    @classmethod
    def by_time(
        cls, keys: Sequence[str], time_col: str, width: timedelta = SLICE_WIDTH
    ) -> Timeline:
        """Create a timeline ordered by one timestamp column and sliced into time buckets of ``width``."""
        return cls(keys, [time_col], time_bucket(col(time_col), width))

    def without_ties(self, df: DataFrame, tiebreaker: Column | str) -> DataFrame:
        """Deduplicate on the keys and order, keeping the first row by ``tiebreaker``. Later steps reuse the shuffle."""
        sort_key = struct(*self.order)
        window = Window.partitionBy(*self.keys, "_slice").orderBy(
            *self.order, tiebreaker
        )
        flagged_df = self._sliced(df).withColumn(
            "_tied", sort_key.eqNullSafe(lag(sort_key).over(window))
        )
        return flagged_df.filter("NOT _tied").drop("_tied")

    def with_previous(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add ``previous``, a struct of the preceding row's ``columns``; null for a key's first row."""
        return self._with_neighbour(df, "previous", columns, offset=1)

    def with_next(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add ``next``, a struct of the following row's ``columns``; null for a key's last row."""
        return self._with_neighbour(df, "next", columns, offset=-1)

    def running_sum(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the cumulative sum of the non-null ``value``, up to and including each row."""
        return self._running(
            df, output_col, value, F.sum, lambda acc, x: coalesce(acc, lit(0)) + x
        )

    def running_max(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the cumulative maximum of ``value``, up to and including each row and its ties in the sort order.

        For a struct whose first field is the row's timestamp, this forward-fills the last non-null value.
        """
        return self._running(df, output_col, value, F.max, greatest)

    def runs(
        self,
        df: DataFrame,
        columns: Sequence[str],
        continues: PairFunction,
        totals: Mapping[str, Aggregate] | None = None,
        steps: Mapping[str, PairFunction] | None = None,
    ) -> DataFrame:
        """Sessionize into one row per maximal run of consecutive rows satisfying ``continues(previous, current)``.

        Rows are passed to the callbacks as structs of the order columns and ``columns``. Each run has its keys, its
        ``first`` and ``last`` row and its row count as ``rows``. ``totals`` maps additional columns to ``F.min``,
        ``F.max`` or ``F.sum``, and each function in ``steps`` is summed over the run's consecutive row pairs.
        """
        totals, steps = dict(totals or {}), steps or {}
        row_struct = struct(*self.order, *columns)
        runs_df = self._sliced(df).select(
            *self.keys,
            *totals,
            "_slice",
            row_struct.alias("first"),
            row_struct.alias("last"),
        )
        runs_df = runs_df.withColumns({"rows": lit(1), **dict.fromkeys(steps, lit(0))})
        totals |= {
            "first": F.min,
            "last": F.max,
            "rows": F.sum,
            **dict.fromkeys(steps, F.sum),
        }

        def merge_adjacent_runs(
            runs_df: DataFrame, partition_col: str, across_slices: bool
        ) -> DataFrame:
            window = Window.partitionBy(*self.keys, partition_col).orderBy("first")
            runs_df = runs_df.withColumns(
                {
                    "_before": lag("last").over(window),
                    "_cut": lag("_slice").over(window) != col("_slice"),
                }
            )
            row_pair = col("_before"), col("first")
            extends_run = (col("_cut") == across_slices) & continues(*row_pair)
            step_sums = {
                name: col(name) + when(extends_run, step_fn(*row_pair)).otherwise(0)
                for name, step_fn in steps.items()
            }
            run_id = F.sum(when(extends_run, 0).otherwise(1)).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            )
            grouped = runs_df.withColumns({**step_sums, "_run": run_id}).groupBy(
                *self.keys, partition_col, "_run"
            )
            return grouped.agg(
                *(agg_fn(name).alias(name) for name, agg_fn in totals.items())
            )

        runs_df = merge_adjacent_runs(runs_df, "_slice", across_slices=False)
        last_run_id = F.max("_run").over(Window.partitionBy(*self.keys, "_slice"))
        is_interior = (col("_run") > 1) & (col("_run") < last_run_id)
        runs_df = runs_df.withColumn("_enclosed_in", when(is_interior, col("_slice")))
        return merge_adjacent_runs(runs_df, "_enclosed_in", across_slices=True).drop(
            "_enclosed_in", "_run"
        )

    def _sliced(self, df: DataFrame) -> DataFrame:
        return df if "_slice" in df.columns else df.withColumn("_slice", self.slice)

    def _window(self, partition_col: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, partition_col).orderBy(*self.order)

    def _with_neighbour(
        self, df: DataFrame, output_col: str, columns: Sequence[str], offset: int
    ) -> DataFrame:
        neighbour = lag(struct(*columns), offset)
        slice_window = self._window("_slice")
        opposite_marker = lag("_slice", -offset).over(slice_window)
        df = self._sliced(df).withColumns(
            {output_col: neighbour.over(slice_window), "_opposite": opposite_marker}
        )
        # Only the boundary rows of each slice are reshuffled, to find their neighbours in adjacent slices.
        is_interior = col(output_col).isNotNull() & col("_opposite").isNotNull()
        cross_slice_neighbour = neighbour.over(
            Window.partitionBy(*self.keys).orderBy(*self.order)
        )
        boundary_df = df.filter(~is_interior).withColumn(
            output_col, coalesce(output_col, cross_slice_neighbour)
        )
        return df.filter(is_interior).union(boundary_df).drop("_slice", "_opposite")

    def _running(
        self,
        df: DataFrame,
        output_col: str,
        value: Column,
        agg_fn: Aggregate,
        combine_fn: PairFunction,
    ) -> DataFrame:
        slice_keys = [*self.keys, "_slice"]
        # A non-nullable slice stops the join from adding a null filter to either side, so both reuse the same shuffles.
        df = df.withColumns({"_slice": coalesce(self.slice, lit(0)), "_value": value})
        prior_slices_window = (
            Window.partitionBy(*self.keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        slice_totals_df = df.groupBy(*slice_keys).agg(agg_fn("_value").alias("_value"))
        prior_totals_df = slice_totals_df.select(
            *slice_keys, agg_fn("_value").over(prior_slices_window).alias("_carried")
        )
        running_value = combine_fn(
            col("_carried"), agg_fn("_value").over(self._window("_slice"))
        )
        return (
            df.join(prior_totals_df, slice_keys)
            .withColumn(output_col, running_value)
            .drop("_slice", "_value", "_carried")
        )
