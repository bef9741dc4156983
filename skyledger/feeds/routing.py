"""Classification of raw responses before field-level validation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from skyledger.feeds.envelope import length_or_zero
from skyledger.feeds.flights import decode_pages
from skyledger.feeds.states import decode_snapshots
from skyledger.feeds.weather import decode_reports
from skyledger.schemas import ENVELOPE_COLUMNS


@dataclass(frozen=True)
class Feeds:
    """Raw responses from the three feeds, as batch or streaming DataFrames with the envelope schema."""

    flights: DataFrame
    states: DataFrame
    weather: DataFrame


def classify_responses(feeds: Feeds) -> DataFrame:
    """Return one row per response with its ``feed``, ``records`` count and ``outcome``.

    The outcome is 'rate_limited', 'http_error', 'malformed', 'empty' or 'accepted'.
    """

    def classify(
        feed_name: str, decoded_df: DataFrame, record_count: Column
    ) -> DataFrame:
        counted_df = decoded_df.withColumn(
            "records", when(col("reason").isNull(), record_count).otherwise(0)
        )
        outcome = coalesce(
            "reason", when(col("records") == 0, "empty").otherwise("accepted")
        )
        return counted_df.select(
            lit(feed_name).alias("feed"),
            *ENVELOPE_COLUMNS,
            outcome.alias("outcome"),
            "records",
        )

    return (
        classify("flights", decode_pages(feeds.flights), length_or_zero(col("flights")))
        .unionByName(
            classify(
                "states", decode_snapshots(feeds.states), length_or_zero(col("states"))
            )
        )
        .unionByName(classify("weather", decode_reports(feeds.weather), lit(1)))
    )
