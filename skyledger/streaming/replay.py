"""Replay a stored table through a streaming job in its original arrival order."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.together import run_concurrently
from skyledger.sources.topic import FolderTopic
from skyledger.streaming.consumer import await_queries


def instalments(rows: DataFrame, order: str, count: int = 2) -> list[DataFrame]:
    """Split ``rows`` into ``count`` roughly equal batches by consecutive ranges of the non-null column ``order``."""
    if count == 1:
        return [rows]
    fractions = [i / count for i in range(1, count)]
    quantiles = rows.agg(
        percentile_approx(order, fractions, 100).cast("array<string>")
    ).first()[0]
    bounds = [
        lit(value).cast(rows.schema[order].dataType)
        for value in quantiles or [None] * len(fractions)
    ]
    above_bounds = [lit(True), *(col(order) > bound for bound in bounds), lit(False)]
    return [
        rows.filter(above_lower & ~above_upper)
        for above_lower, above_upper in pairwise(above_bounds)
    ]


@dataclass(frozen=True)
class ReplaySource:
    """The ``rows`` to replay, the column that gives their arrival ``order``, and the ``topic`` to publish them to."""

    rows: DataFrame
    order: str
    topic: FolderTopic


def arrivals(*sources: ReplaySource, count: int = 2) -> Iterator[int]:
    """Publish all rows of ``sources`` in ``count`` batches, yielding each batch's index once it is published."""
    spark = sources[0].rows.sparkSession
    splits = run_concurrently(
        spark,
        *(partial(instalments, source.rows, source.order, count) for source in sources),
    )
    for batch_index, batch_dfs in enumerate(zip(*splits, strict=True)):
        batches = zip(sources, batch_dfs, strict=True)
        run_concurrently(
            spark,
            *(
                partial(source.topic.publish, df, order=source.order)
                for source, df in batches
            ),
        )
        yield batch_index


def replay(
    source: ReplaySource,
    start_query: Callable[[DataFrame], StreamingQuery],
    count: int = 2,
) -> None:
    """Replay ``source`` through a streaming query, which is started and run to completion after each batch."""
    for _ in arrivals(source, count=count):
        await_queries(start_query(source.topic.stream()))
