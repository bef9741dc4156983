"""Delay models: training, versioning, scoring and evaluation.

All three are regularised linear models over hashed features. Feature hashing needs no vocabulary, so model size is
independent of the number of airlines and airports, and codes unseen in training need no special handling.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, first, lit, percentile_approx

from skyledger.analytics.enrichment import SIDES
from skyledger.analytics.views import get_latest_fetches
from skyledger.functions.times import load_time, timestamp_ntz_literal
from skyledger.functions.units import is_late
from skyledger.models.features import (
    SCHEDULE_FEATURES,
    clamp,
    weather_feature_names,
    with_schedule_features,
    with_weather_features,
)
from skyledger.operators.reuse import materialize
from skyledger.schemas import FACT_FLIGHTS, TableSpec
from skyledger.sources.files import SharedPath
from skyledger.sources.table import generate_load_name
from skyledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_PREDICTION_COLUMNS = (
    "predicted_delay_min",
    "prediction_probability",
    "prediction_model",
    "prediction_timestamp",
)
PREDICTIONS = TableSpec(
    "predictions", {"staging_id": "bigint", **FACT_FLIGHTS.pick(*_PREDICTION_COLUMNS)}
)

_NUM_HASHED_FEATURES = 1 << 15
_SOLVER_PARAMS = {"standardization": False, "maxIter": 30, "tol": 1e-4}


def _fit_regression(examples: DataFrame, penalty: float) -> list[Transformer]:
    """Fit a ridge regression and add the median residual: delays are skewed, so the median is the better target."""
    ridge = LinearRegression(
        regParam=penalty, predictionCol="mean", **_SOLVER_PARAMS
    ).fit(examples)
    median_residual = (
        ridge.transform(examples)
        .agg(percentile_approx(col("label") - col("mean"), 0.5))
        .first()[0]
    )
    return [
        ridge,
        SQLTransformer(
            statement=f"SELECT *, mean + {median_residual:.1f} AS prediction FROM __THIS__"
        ),
    ]


def _fit_classifier(examples: DataFrame, penalty: float) -> list[Transformer]:
    return [
        LogisticRegression(family="binomial", regParam=penalty, **_SOLVER_PARAMS).fit(
            examples
        )
    ]


def _round_to_minutes(minutes: Column) -> Column:
    return (
        F.round(clamp(minutes, -(2**31), 2**31 - 1))
        .cast("int")
        .alias("predicted_delay_min")
    )


def absolute_errors(
    scored: DataFrame, training: DataFrame, outcome: str
) -> dict[str, float | None]:
    """Return the mean absolute error of the model and of a baseline that always predicts the ``training`` median."""
    median = training.agg(F.median(outcome)).scalar()
    errors = scored.agg(
        avg(F.abs(col(outcome).cast("double") - col("predicted_delay_min"))).alias(
            "mean_absolute_error"
        ),
        avg(F.abs(col(outcome) - median)).alias("baseline_error"),
    )
    return errors.first().asDict()


def area_under_curve(
    scored: DataFrame, _training: DataFrame, outcome: str
) -> dict[str, float | None]:
    """Compute the ROC AUC, counting ties as half. It is None unless there are both late and on-time flights."""
    late = is_late(col(outcome))
    # Probabilities have two decimal places, so this collects at most 101 rows.
    histogram = (
        scored.groupBy("prediction_probability")
        .agg(count_if(late), count_if(~late))
        .collect()
    )
    concordant_pairs = total_late = total_on_time = 0
    for _, n_late, n_on_time in sorted(histogram):
        concordant_pairs += n_late * (total_on_time + n_on_time / 2)
        total_late += n_late
        total_on_time += n_on_time
    total_pairs = total_late * total_on_time
    return {"area_under_curve": concordant_pairs / total_pairs if total_pairs else None}


@dataclass(frozen=True)
class DelayModel:
    """Specification of a delay model: its target, features, training and evaluation.

    ``label`` derives the training target from the staging column ``outcome``, and ``prediction`` converts the output
    of the stages from ``fit`` into a column of the predictions table. ``prior`` controls how strongly airline and
    airport effects are shrunk towards zero; divided by the training row count, it gives the regularisation penalty.
    """

    name: str
    outcome: str
    features: Sequence[str]
    label: Callable[[], Column]
    fit: Callable[[DataFrame, float], list[Transformer]]
    prior: float
    prediction: Callable[[], Column]
    evaluate: Callable[[DataFrame, DataFrame, str], dict[str, float | None]]


# Labels are clamped because delays have a long tail that cannot be predicted from data available in advance.
DEPARTURE_DELAY = DelayModel(
    name="departure-delay-ridge",
    outcome="departure_delay",
    features=(
        "airline",
        "origin",
        "weekday",
        "time_of_day",
        *weather_feature_names("departure"),
    ),
    label=lambda: clamp(col("departure_delay"), -30, 45),
    fit=_fit_regression,
    prior=150,
    prediction=lambda: _round_to_minutes(col("prediction")),
    evaluate=absolute_errors,
)
LATE_ARRIVAL = DelayModel(
    name="late-arrival-logistic",
    outcome="arrival_delay",
    features=(
        *SCHEDULE_FEATURES,
        *weather_feature_names("departure"),
        *weather_feature_names("arrival"),
    ),
    label=lambda: is_late(col("arrival_delay")),
    fit=_fit_classifier,
    prior=4,
    prediction=lambda: vector_to_array(col("probability"))[1]
    .cast("decimal(5,2)")
    .alias("prediction_probability"),
    evaluate=area_under_curve,
)
# After takeoff the departure delay is known, so the model only has to learn the minutes gained or lost en route.
ARRIVAL_DELAY = DelayModel(
    name="arrival-delay-ridge",
    outcome="arrival_delay",
    features=SCHEDULE_FEATURES,
    label=lambda: clamp(
        col("arrival_delay").cast("double") - col("departure_delay"), -30, 30
    ),
    fit=_fit_regression,
    prior=3000,
    prediction=lambda: _round_to_minutes(col("departure_delay") + col("prediction")),
    evaluate=absolute_errors,
)


def train(warehouse: Warehouse, model: DelayModel, flights: DataFrame) -> int:
    """Fit ``model`` on the labelled ``flights``, which must include its features; save it and return the new version."""
    labelled = flights.filter(col(model.outcome).isNotNull())
    examples = labelled.select(
        *model.features, model.label().cast("double").alias("label")
    )
    if not (n_examples := examples.count()):
        log.warning(
            "%s: no flight has %s yet, so this version predicts no delay",
            model.name,
            model.outcome,
        )
        examples = (
            examples.agg(*(first(name).alias(name) for name in examples.columns))
            .fillna(0)
            .fillna("")
        )
    hasher = FeatureHasher(
        inputCols=list(model.features),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    pipeline_model = PipelineModel(
        [
            hasher,
            *model.fit(hasher.transform(examples), model.prior / max(n_examples, 1)),
        ]
    )

    model_dir = warehouse.model_folder(model.name)
    version = _get_latest_version(warehouse, model) + 1
    with model_dir.draft() as temp_dir:
        pipeline_model.save(temp_dir.uri)
        temp_dir.move_to(model_dir / f"v{version}")
    log.info(
        "%s: version %d was trained on %d flights", model.name, version, n_examples
    )
    return version


def _get_latest_version(warehouse: Warehouse, model: DelayModel) -> int:
    return max(
        (int(name[1:]) for name in warehouse.model_folder(model.name).names("v")),
        default=0,
    )


def load_model_metrics(
    warehouse: Warehouse, model: DelayModel, version: int | None = None
) -> dict[str, object]:
    """Load the ``cutoff`` and holdout metrics that ``train_and_predict`` saved for a version (default: latest)."""
    return json.loads(
        _metrics_path(
            warehouse, model, version or _get_latest_version(warehouse, model)
        ).read_text()
    )


def _metrics_path(warehouse: Warehouse, model: DelayModel, version: int) -> SharedPath:
    return warehouse.model_folder(model.name) / f"v{version}" / "quality.json"


def score(
    warehouse: Warehouse,
    model: DelayModel,
    flights: DataFrame,
    version: int | None = None,
) -> DataFrame:
    """Add the prediction columns to batch or streaming ``flights``, using a saved model version (default: latest)."""
    version = version or _get_latest_version(warehouse, model)
    if not version:
        raise FileNotFoundError(
            f"{model.name} has not been trained in {warehouse.folder.uri}"
        )
    pipeline_model = PipelineModel.load(
        (warehouse.model_folder(model.name) / f"v{version}").uri
    )
    return pipeline_model.transform(flights).select(
        *flights.columns,
        col("id").alias("staging_id"),
        model.prediction(),
        lit(f"{model.name}-v{version}").alias("prediction_model"),
        load_time().alias("prediction_timestamp"),
    )


@dataclass(frozen=True)
class PredictionRun:
    """The predictions stored by a run, with evaluation metrics over the flights whose outcome is already known."""

    predictions: DataFrame
    quality: dict[str, float | None]


def train_and_predict(
    warehouse: Warehouse,
    model: DelayModel,
    staging: DataFrame,
    airports: DataFrame,
    weather: DataFrame,
    cutoff: datetime,
) -> PredictionRun:
    """Train on the flights before ``cutoff``, store predictions for those from then on, and save the holdout metrics."""
    columns = (
        "id",
        "airline_iata",
        "departure_iata",
        "arrival_iata",
        "scheduled_departure",
        "scheduled_arrival",
    )
    latest_flights = materialize(
        get_latest_fetches(staging).select(*columns, "departure_delay", "arrival_delay")
    )
    sides = [
        side for side in SIDES if set(weather_feature_names(side)) & set(model.features)
    ]
    flights = materialize(
        with_schedule_features(
            with_weather_features(latest_flights, airports, weather, sides)
        )
    )
    is_training = col("scheduled_departure") < timestamp_ntz_literal(cutoff)

    version = train(warehouse, model, flights.filter(is_training))
    scored = score(warehouse, model, flights.filter(~is_training), version)
    table = warehouse.table(PREDICTIONS)
    load_name = generate_load_name(model.name)
    table.append(scored, load_name)
    metrics = model.evaluate(scored, flights.filter(is_training), model.outcome)
    _metrics_path(warehouse, model, version).write_text(
        json.dumps({"cutoff": cutoff.isoformat(), **metrics})
    )
    log.info("%s on flights from %s on: %s", model.name, cutoff, metrics)
    return PredictionRun(table.read_loaded(load_name), metrics)
