"""Distributed prefix sums (running totals) within arbitrarily large groups.

Each group is split into ordered ranges. One window over the range totals computes each range's offset, and a second
computes the running total within each range, so no window partition holds more than one range of input rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit


def with_prefix_sums(
    df: DataFrame,
    group_col: str,
    range_col: str,
    order: Sequence[Column | str],
    sum_cols: Mapping[str, str],
) -> DataFrame:
    """Add exclusive prefix sums within each ``group_col`` group, ordered by ``range_col`` and then by ``order``.

    ``sum_cols`` maps each output column to the input column it sums. ``group_col`` and ``range_col`` must not
    contain nulls.
    """
    preceding_ranges = (
        Window.partitionBy(group_col)
        .orderBy(range_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(group_col, range_col)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    range_totals = df.groupBy(group_col, range_col).agg(
        *(
            F.sum(input_col).alias(output_col)
            for output_col, input_col in sum_cols.items()
        )
    )
    offsets = range_totals.withColumns(
        {
            output_col: coalesce(F.sum(output_col).over(preceding_ranges), lit(0))
            for output_col in sum_cols
        }
    )
    return (
        df.drop(*sum_cols)
        .join(offsets, [group_col, range_col])
        .withColumns(
            {
                output_col: col(output_col)
                + coalesce(F.sum(input_col).over(preceding_rows), lit(0))
                for output_col, input_col in sum_cols.items()
            }
        )
    )
