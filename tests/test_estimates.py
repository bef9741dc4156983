"""Tests for results with no SQL reference: estimates are compared with exact values, models use held-out flights."""

from __future__ import annotations

import math
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from skyledger.analytics import traffic
from skyledger.models import delays
from skyledger.models.arrivals import forecast_arrivals
from skyledger.models.features import with_schedule_features, with_weather_features
from skyledger.models.paths import cluster_paths
from skyledger.queries import operations, predictions, reports, routes
from skyledger.queries.common import CURRENT_FLIGHTS_SQL
from skyledger.schemas import DIM_AIRPORTS, DIM_WEATHER, FACT_FLIGHTS, STG_FLIGHTS
from tests.builders import START_TIME, at, make_df, table, values
from tests.comparison import connect_duckdb, exact_pagerank

parametrize_datasets = pytest.mark.parametrize(
    "data_dir", ["sample", "odd"], indirect=True
)


@pytest.fixture
def data_dir(request, data_dirs):
    return data_dirs[getattr(request, "param", "sample")]


@pytest.fixture
def staging(data_dir):
    return (
        connect_duckdb(data_dir)
        .sql(f"WITH {CURRENT_FLIGHTS_SQL} SELECT * FROM coded_flights")
        .df()
    )


@pytest.fixture
def flights(data_dir):
    return (
        connect_duckdb(data_dir)
        .sql(f"WITH {CURRENT_FLIGHTS_SQL} SELECT * FROM current_flights")
        .df()
    )


def join_predictions(flights_pdf, predictions_df):
    """Join predictions to their flights, asserting one prediction per flight and no null prediction fields."""
    predictions_pdf = predictions_df.toPandas()
    assert sorted(predictions_pdf.staging_id) == sorted(flights_pdf.id)
    assert (
        not predictions_pdf.isna().any(axis=None)
        and predictions_pdf.prediction_model.str.len().max() <= 30
    )
    return flights_pdf.merge(predictions_pdf, left_on="id", right_on="staging_id")


def compute_error_ratio(scored, training, label_col):
    baseline_error = (scored[label_col] - training[label_col].median()).abs().mean()
    return (
        scored[label_col] - scored.predicted_delay_min
    ).abs().mean() / baseline_error


@parametrize_datasets
def test_airport_pagerank_matches_exact_solution(spark, data_dir, flights):
    operated = flights[
        (flights.status != "cancelled")
        & (flights.departure_iata != flights.arrival_iata)
    ]
    edges = [
        (*route, count)
        for route, count in operated.groupby(["departure_iata", "arrival_iata"])
        .size()
        .items()
    ]
    scores = dict(values(routes.airport_pagerank(spark, data_dir)))
    assert scores == pytest.approx(exact_pagerank(edges), rel=1e-4)
    assert sum(scores.values()) == pytest.approx(1)


@parametrize_datasets
def test_approx_percentiles_are_within_rank_error(spark, data_dir, flights):
    delays_by_airport = (
        flights.dropna(subset="arrival_delay")
        .groupby("arrival_iata")
        .arrival_delay.apply(sorted)
    )
    result = values(reports.approx_delay_percentiles(spark, data_dir))
    assert {airport: count for airport, count, *_ in result} == delays_by_airport.map(
        len
    ).to_dict()
    for airport, count, *estimates in result:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert estimate in delays_by_airport[airport][min_rank - 1 : max_rank]


@parametrize_datasets
def test_approx_distinct_aircraft_is_close_to_exact_count(spark, data_dir, staging):
    arrivals = staging[staging.aircraft_icao24.str.len() > 0].dropna(
        subset=["flight_date", "arrival_iata"]
    )
    fleets = {}
    for airport, day, code in zip(
        arrivals.arrival_iata,
        arrivals.flight_date.dt.date,
        arrivals.aircraft_icao24,
        strict=True,
    ):
        for period in [("day", day), ("week", day - timedelta(day.weekday()))]:
            fleets.setdefault((airport, *period), set()).add(code.lower())
    estimates = {
        row[:3]: row[3]
        for row in values(reports.approx_distinct_aircraft(spark, data_dir))
    }
    assert estimates == pytest.approx(
        {key: len(codes) for key, codes in fleets.items()}, rel=0.05, abs=1
    )


def test_high_cardinality_sketches_are_compact_and_mergeable(spark):
    arrivals_df = spark.range(140_000).selectExpr(
        "'GVA' AS arrival_iata",
        "date_add(DATE '2026-12-07', int(id % 7)) AS flight_date",
        "hex(id % 50000) AS aircraft_icao24",
    )
    sketches_df = traffic.build_daily_fleet_sketches(arrivals_df)
    assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 10_000
    estimates = values(
        traffic.estimate_fleet_sizes(sketches_df.union(sketches_df)), "aircraft"
    )
    assert estimates == pytest.approx([20_000] * 7 + [50_000], rel=0.05)


def test_departure_delay_model_beats_median_baseline(spark, data_dir, flights):
    is_holdout = flights.scheduled_departure >= predictions.TRAINING_CUTOFF
    scored = join_predictions(
        flights[is_holdout], predictions.predict_departure_delay(spark, data_dir)
    )
    assert compute_error_ratio(scored, flights[~is_holdout], "departure_delay") < 0.93


def test_late_arrival_model_exceeds_minimum_auc(spark, data_dir, flights):
    holdout = flights[flights.scheduled_departure >= predictions.TRAINING_CUTOFF]
    scored = join_predictions(
        holdout, predictions.predict_late_arrival(spark, data_dir)
    ).dropna(subset="arrival_delay")
    is_late = scored.arrival_delay >= 15
    ranks = scored.prediction_probability.astype(float).rank()
    assert (ranks[is_late].mean() - (is_late.sum() + 1) / 2) / (~is_late).sum() > 0.62


def test_streaming_arrival_delay_model_beats_median_baseline(spark, data_dir, staging):
    departed = staging.dropna(subset="departure_delay")
    is_holdout = departed.ingestion_date >= predictions.TRAINING_CUTOFF
    scored = join_predictions(
        departed[is_holdout], predictions.stream_delay_scoring(spark, data_dir)
    )
    assert compute_error_ratio(scored, departed[~is_holdout], "arrival_delay") < 0.5


@pytest.mark.parametrize("data_dir", ["odd"], indirect=True)
def test_edge_case_flights_get_predictions(spark, data_dir, flights, staging):
    holdout = flights[flights.scheduled_departure >= predictions.TRAINING_CUTOFF]
    assert (
        join_predictions(
            holdout, predictions.predict_late_arrival(spark, data_dir)
        ).prediction_probability.max()
        <= 1
    )
    streamed = staging[staging.ingestion_date >= predictions.TRAINING_CUTOFF].dropna(
        subset="departure_delay"
    )
    scored = join_predictions(
        streamed, predictions.stream_delay_scoring(spark, data_dir)
    )
    input_cols = [name for name in staging.columns if name != "id"]
    assert (
        scored.groupby(input_cols, dropna=False).predicted_delay_min.nunique().max()
        == 1
    )


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir, flights):
    operated = flights[flights.status != "cancelled"]
    counts = (
        operated.groupby([operated.arrival_iata, operated.scheduled_arrival.dt.date])
        .size()
        .to_dict()
    )
    forecast = values(predictions.forecast_airport_arrivals(spark, data_dir))
    known_airports = sorted(
        {airport for airport, day in counts if day < date(2026, 12, 22)}
    )
    days = [date(2026, 12, day) for day in range(22, 29)]
    expected = [
        (airport, day, counts.get((airport, day), 0))
        for airport in known_airports
        for day in days
    ]
    assert [row[:3] for row in forecast] == expected
    baseline_error = sum(
        abs(actual - counts.get((airport, day - timedelta(7)), 0))
        for airport, day, actual, _ in forecast
    )
    assert (
        sum(abs(actual - predicted) for *_, actual, predicted in forecast)
        < 0.9 * baseline_error
    )


def test_forecast_training_excludes_outages_and_forecast_period(spark):
    daily_counts = {day: 10 + day % 7 for day in range(21)} | {-7: 1, 8: 1, 21: 99}
    flights = [
        {"flight_number": str(n), "arrival_iata": "GVA"}
        | dict.fromkeys(
            ["scheduled_departure", "scheduled_arrival"], START_TIME + timedelta(day)
        )
        for day, count in daily_counts.items()
        for n in range(count)
    ]
    forecast_df = forecast_arrivals(
        table(spark, STG_FLIGHTS, flights), START_TIME.date() + timedelta(21)
    )
    assert values(forecast_df, "predicted_arrivals") == pytest.approx(range(10, 17))


def test_forecast_includes_airport_with_only_old_history(spark):
    flights = [
        {"flight_number": f"{airport}{n}", "arrival_iata": airport}
        | dict.fromkeys(
            ["scheduled_departure", "scheduled_arrival"],
            START_TIME + timedelta(first_day + n),
        )
        for airport, first_day in [("OLD", 0), ("NEW", 400)]
        for n in range(14)
    ]
    forecast_df = forecast_arrivals(
        table(spark, STG_FLIGHTS, flights), START_TIME.date() + timedelta(500), days=1
    )
    forecast = dict(values(forecast_df, "airport", "predicted_arrivals"))
    assert 0 < forecast["OLD"] < forecast["NEW"] <= 1


def test_features_exclude_last_hour_before_departure_and_are_never_null(spark):
    departures = [
        {"departure_iata": "cdg", "scheduled_departure": at(minutes)}
        for minutes in (59, 60)
    ]
    flights_df = table(spark, STG_FLIGHTS, [*departures, {}])
    airports_df = table(
        spark, DIM_AIRPORTS, [{"iata_code": "CDG", "icao_code": "LFPG"}]
    )
    fog_df = table(
        spark,
        DIM_WEATHER,
        [{"airport_icao": "LFPG", "observation_time": at(0), "visibility": 100.0}],
    )
    features_df = with_schedule_features(
        with_weather_features(flights_df, airports_df, fog_df)
    )
    assert [
        severity > 0 for _, severity in values(features_df, "id", "departure_fog")
    ] == [False, True, False]
    assert features_df.select(*delays.LATE_ARRIVAL.features).dropna().count() == 3


@pytest.mark.parametrize(
    ("model", "column"),
    [
        (delays.DEPARTURE_DELAY, "predicted_delay_min"),
        (delays.LATE_ARRIVAL, "prediction_probability"),
    ],
)
def test_predicts_zero_without_training_data(spark, warehouse, model, column):
    flights_df = table(
        spark, STG_FLIGHTS, [{"flight_number": "1", "scheduled_departure": at(5)}]
    )
    airports_df = warehouse.read(DIM_AIRPORTS)
    weather_df = warehouse.read(DIM_WEATHER)
    run = delays.train_and_predict(
        warehouse, model, flights_df, airports_df, weather_df, START_TIME
    )
    assert values(run.predictions, column) == [0]
    assert run.predictions.first().prediction_timestamp is not None
    assert set(run.quality.values()) == {None}
    assert delays.load_model_metrics(warehouse, model) == {
        "cutoff": START_TIME.isoformat(),
        **run.quality,
    }


def test_auc_counts_ties_as_half(spark):
    rows = [(0.1, 0), (0.5, 0), (0.5, 20), (0.9, 20), (0.9, None)]
    scored_df = make_df(spark, "prediction_probability double, delay int", rows)
    assert delays.area_under_curve(scored_df, scored_df, "delay") == {
        "area_under_curve": 0.875
    }


def test_clusters_paths_and_flags_anomalous_flights(spark):
    def make_track(aircraft, offset_degrees, circuits=0, bad_fix=False):
        points = [
            (offset_degrees * math.sin(math.pi * step / 20), step / 5)
            for step in range(21)
        ]
        angles = [turn * math.pi / 3 for turn in range(1, 7)]
        holding_pattern = [
            (0.1 * math.sin(angle), 3.1 - 0.1 * math.cos(angle)) for angle in angles
        ]
        points[16:16] = holding_pattern * circuits + [(40.0, 40.0)] * bad_fix
        fixes = [
            (*points[0], True),
            *((*point, False) for point in points),
            (*points[-1], True),
        ]
        return [
            {
                "aircraft_key": aircraft,
                "snapshot_time": at(150 + 3 * step),
                "on_ground": on_ground,
            }
            | {"latitude": lat, "longitude": lon}
            for step, (lat, lon, on_ground) in enumerate(fixes)
        ]

    direct = [
        make_track(1, 0.0),
        make_track(2, 0.03),
        make_track(3, -0.03, bad_fix=True),
        make_track(4, 0.0, circuits=2),
    ]
    northern = [make_track(5, 0.5), make_track(6, 0.53)]
    detour = [make_track(7, -1.5)]
    never_landed = make_track(8, 0.0)[:-1]
    facts_df = table(
        spark, FACT_FLIGHTS, sum([*direct, *northern, *detour, never_landed], [])
    )
    airports = [
        {"iata_code": code, "latitude": 0.0, "longitude": lon}
        for code, lon in [("AAA", 0.0), ("BBB", 4.0)]
    ]
    clustered_df = cluster_paths(facts_df, table(spark, DIM_AIRPORTS, airports))
    assert values(
        clustered_df,
        "aircraft_key",
        "path_no",
        "is_usual_path",
        "is_detour",
        "is_holding",
    ) == [
        *[(aircraft, 1, True, False, False) for aircraft in (1, 2, 3)],
        (4, 1, True, False, True),
        *[(aircraft, 2, True, False, False) for aircraft in (5, 6)],
        (7, 3, False, True, False),
        (8, None, None, None, None),
    ]
    assert values(clustered_df, "unplaced_reason") == [None] * 7 + ["arrival_not_seen"]


def test_clustering_returns_all_sample_legs_and_matches_staged_routes(spark, data_dir):
    conn = connect_duckdb(data_dir).register(
        "legs", predictions.cluster_flight_paths(spark, data_dir).toArrow()
    )
    list_legs_sql = "SELECT aircraft_key, started, ended FROM ({}) ORDER BY ALL"
    union_sql = "(FROM fact_flights UNION ALL BY NAME FROM track_positions)"
    segment_legs_sql = operations.SEGMENT_FLIGHT_LEGS_SQL.replace(
        "fact_flights", union_sql
    )
    expected_legs = conn.sql(list_legs_sql.format(segment_legs_sql)).fetchall()
    assert conn.sql(list_legs_sql.format("FROM legs")).fetchall() == expected_legs

    usual_rate, detour_rate, holding_rate, inconsistent_count = conn.sql("""
        SELECT avg(is_usual_path::INT), avg(is_detour::INT), avg(is_holding::INT),
            count(*) FILTER (is_usual_path AND is_detour OR (path_no ISNULL) = (unplaced_reason ISNULL))
        FROM legs""").fetchall()[0]
    assert (
        usual_rate > 0.6
        and 0 < detour_rate < 0.15
        and 0 < holding_rate < 0.15
        and inconsistent_count == 0
    )

    # Compare airports by coordinates, because a track cannot distinguish airports that share a location.
    matched_count, correct_count = conn.sql("""
        WITH sites AS (SELECT iata_code, [latitude, longitude] AS site FROM dim_airports)
        SELECT count(*), count(*) FILTER (is_right) FROM (
            SELECT bool_or(d.site = staged_d.site AND a.site = staged_a.site) AS is_right
            FROM legs JOIN dim_aircraft USING (aircraft_key)
            JOIN stg_flights s ON lower(aircraft_icao24) = icao24 AND abs(epoch(actual_departure - started)) < 900
            JOIN sites d ON d.iata_code = legs.departure_iata JOIN sites a ON a.iata_code = legs.arrival_iata
            JOIN sites staged_d ON staged_d.iata_code = upper(s.departure_iata)
            JOIN sites staged_a ON staged_a.iata_code = upper(s.arrival_iata)
            WHERE unplaced_reason ISNULL GROUP BY aircraft_key, started)""").fetchall()[
        0
    ]
    assert matched_count > 20 and correct_count >= 0.95 * matched_count
