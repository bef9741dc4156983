"""Predict each flight's arrival delay as soon as its departure delay is known."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from skyledger.models.delays import ARRIVAL_DELAY, PREDICTIONS, score, train
from skyledger.models.features import with_schedule_features
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.consumer import start_consumer


def _build_departed_features(staging: DataFrame) -> DataFrame:
    return with_schedule_features(staging.filter(col("departure_delay").isNotNull()))


def train_arrival_model(warehouse: Warehouse, staging: DataFrame) -> int:
    """Train on the staging rows with both a departure and an arrival delay, and return the saved model version."""
    return train(warehouse, ARRIVAL_DELAY, _build_departed_features(staging))


def start_delay_scoring(
    warehouse: Warehouse,
    staging: DataFrame,
    version: int | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append a prediction for every streamed row with a departure delay. The model is loaded once, at startup."""
    predictions_df = score(
        warehouse, ARRIVAL_DELAY, _build_departed_features(staging), version
    )
    return start_consumer(
        warehouse,
        "delay_scoring",
        predictions_df,
        warehouse.table(PREDICTIONS).append,
        every,
    )
