"""Partition responses by outcome to separate valid ones from failed, malformed and empty ones."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.feeds.routing import Feeds, classify_responses


def route_responses(feeds: Feeds, location: str) -> DataFrame:
    """Write all responses with their bodies to the new directory ``location`` and return a DataFrame over the output.

    Responses are parsed once and partitioned as ``outcome=<outcome>/feed=<feed>``, so that loaders can read only
    accepted responses and operators only the failures.
    """
    classified = classify_responses(feeds)
    classified.write.partitionBy("outcome", "feed").parquet(location)
    return (
        classified.sparkSession.read.schema(classified.schema)
        .parquet(location)
        .select(*classified.columns)
    )
