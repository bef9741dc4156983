"""Model queries. Predictive models are trained on flights before a cutoff and applied to flights after it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.models import delays
from skyledger.models.arrivals import forecast_arrivals
from skyledger.models.paths import cluster_paths
from skyledger.queries.common import (
    read_tables,
    create_scratch_warehouse,
    split_by_ingestion,
)
from skyledger.schemas import (
    DIM_AIRPORTS,
    DIM_WEATHER,
    FACT_FLIGHTS,
    STG_FLIGHTS,
    TRACK_POSITIONS,
)
from skyledger.sources.dataset import read_table
from skyledger.streaming.replay import ReplaySource, replay
from skyledger.streaming.scoring import start_delay_scoring, train_arrival_model

TRAINING_CUTOFF = datetime(2026, 12, 22)


def _predict(
    spark: SparkSession, data_dir: str, model: delays.DelayModel, prediction_column: str
) -> DataFrame:
    input_dfs = read_tables(spark, data_dir, STG_FLIGHTS, DIM_AIRPORTS, DIM_WEATHER)
    model_run = delays.train_and_predict(
        create_scratch_warehouse(spark, data_dir), model, *input_dfs, TRAINING_CUTOFF
    )
    return model_run.predictions.select(
        "staging_id", prediction_column, "prediction_model"
    )


def predict_departure_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each post-cutoff flight's departure delay from its schedule and the weather an hour earlier."""
    return _predict(spark, data_dir, delays.DEPARTURE_DELAY, "predicted_delay_min")


def predict_late_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict, before departure, the probability that each post-cutoff flight arrives at least 15 minutes late."""
    return _predict(spark, data_dir, delays.LATE_ARRIVAL, "prediction_probability")


def stream_delay_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the post-cutoff staging rows and predict the arrival delay for those with a departure delay."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    training_df, scoring_df = split_by_ingestion(
        read_table(spark, data_dir, STG_FLIGHTS), TRAINING_CUTOFF
    )
    model_version = train_arrival_model(warehouse, training_df)
    replay_source = ReplaySource(scoring_df, "id", warehouse.topic(STG_FLIGHTS))
    replay(
        replay_source,
        lambda stream_df: start_delay_scoring(warehouse, stream_df, model_version),
    )
    return warehouse.read(delays.PREDICTIONS).select(
        "staging_id", "predicted_delay_min", "prediction_model"
    )


def forecast_airport_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-week forecast of daily arrivals per airport alongside the actual counts."""
    return forecast_arrivals(
        read_table(spark, data_dir, STG_FLIGHTS), TRAINING_CUTOFF.date()
    )


def cluster_flight_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the flight legs in the facts and downloaded tracks by path, flagging detours and holding patterns."""
    facts_df, tracks_df, airports_df = read_tables(
        spark, data_dir, FACT_FLIGHTS, TRACK_POSITIONS, DIM_AIRPORTS
    )
    return cluster_paths(
        facts_df.select(*tracks_df.columns).union(tracks_df), airports_df
    )
