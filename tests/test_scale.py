"""Scalability tests for query plans, data skipping and skew handling."""

from __future__ import annotations

import random
import re
import statistics
from datetime import datetime
from itertools import pairwise
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, pmod, xxhash64

from skyledger import Warehouse
from skyledger.analytics import enrichment, flights, tracks, views
from skyledger.feeds.flights import validate_pages, build_staging_rows
from skyledger.operators.dedupe import first_per_key
from skyledger.operators.lookup import join_lookup
from skyledger.operators.pruning import build_time_pruning_filter
from skyledger.plans.layout import SCHEDULE_LOOKUP_KEYS, LookupLayout
from skyledger.plans.positions import position_facts
from skyledger.plans.weather import load_weather
from skyledger.queries import checks, enrichments, operations, reports
from skyledger.queries.catalog import discover_queries
from skyledger.schemas import (
    DIM_AIRPORTS,
    DIM_DATE,
    DIM_WEATHER,
    FACT_FLIGHTS,
    FLIGHT_RESPONSES,
    STG_FLIGHTS,
)
from skyledger.sources.dataset import read_table
from tests.builders import at, messages, make_weather_response, table
from tests.comparison import assert_tables_equal

ANALYSIS_QUERIES = [
    query
    for query in discover_queries().values()
    if query.__module__
    in {module.__name__ for module in (checks, enrichments, operations, reports)}
]


@pytest.fixture(scope="module")
def data_dir(sample_data):
    return str(sample_data / "sf0.001")


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", ANALYSIS_QUERIES)
def test_analysis_queries_avoid_cross_joins_and_python_udfs(
    spark, data_dir, plan, query
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas",
        plan(query(spark, data_dir)),
    )


def test_staging_parses_json_once_without_shuffle(spark, data_dir, plan):
    staging_plan = plan(
        build_staging_rows(
            validate_pages(read_table(spark, data_dir, FLIGHT_RESPONSES), "GVA")
        )
    )
    assert staging_plan.count("from_json(") == 1
    assert "Exchange" not in staging_plan


def test_current_flights_deduplicates_before_shuffle_and_prunes_columns(
    spark, data_dir, plan
):
    query_plan = plan(
        views.current_flights(read_table(spark, data_dir, STG_FLIGHTS)).select("status")
    )
    assert "row_number(), 1, Partial" in query_plan
    assert (
        "struct<id:bigint,flight_number:string,scheduled_departure:timestamp_ntz,status:string>"
        in query_plan
    )


def test_grid_join_does_not_broadcast_replicated_side(spark, data_dir, plan):
    assert "Broadcast" not in plan(operations.close_aircraft_pairs(spark, data_dir))


def test_time_pruning_skips_gap_between_late_and_recent_reports(spark, data_dir, plan):
    times = [
        datetime(2026, 12, 2, 6),
        datetime(2026, 12, 27, 6),
        datetime(2026, 12, 28, 6),
        None,
    ]
    batch_df = table(spark, DIM_WEATHER, [{"observation_time": time} for time in times])
    scan_plan = plan(
        read_table(spark, data_dir, DIM_WEATHER).where(
            build_time_pruning_filter(batch_df, "observation_time")
        )
    )
    pushed_filters = re.search("PushedFilters: (.*)", scan_plan)[1]
    assert re.findall(r"2026-12-(\d\d)T06:00", pushed_filters) == [
        "02",
        "02",
        "27",
        "28",
    ]


def test_status_history_is_unchanged_when_hot_keys_are_bucketed(spark):
    rng = random.Random(1)
    records = [
        {
            "flight_number": rng.choice("1111111123"),
            "scheduled_departure": at(0),
            "ingestion_date": at(rng.choice([0, 0, 0, rng.randrange(99)])),
            "status": rng.choice(["active"] * 12 + ["landed", None]),
        }
        for _ in range(500)
    ]
    staging_df = table(spark, STG_FLIGHTS, records)
    expected = flights.build_status_history(staging_df).toArrow()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        assert_tables_equal(
            flights.build_status_history(staging_df, hot_rows=100).toArrow(), expected
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_grid_joins_match_sql_at_cell_boundaries_poles_and_antimeridian(spark):
    rng = random.Random(2)
    # Latitude and longitude ranges: around the north pole, across the 180th meridian, and around the origin.
    bounding_boxes = [
        ((89.0, 90.0), (-180.0, 180.0)),
        ((59.0, 60.5), (178.5, 181.5)),
        ((-0.8, 0.8), (-0.8, 0.8)),
    ]

    def make_random_point():
        lat_range, lon_range = rng.choice(bounding_boxes)
        return {
            "latitude": rng.uniform(*lat_range),
            "longitude": (rng.uniform(*lon_range) + 180) % 360 - 180,
        }

    airborne = {"snapshot_time": at(0), "on_ground": False}
    positions = [
        make_random_point()
        | airborne
        | {"aircraft_key": n, "altitude": rng.uniform(1200, 2400)}
        for n in range(1500)
    ]
    facts_df = table(spark, FACT_FLIGHTS, positions)
    airports_df = table(spark, DIM_AIRPORTS, [make_random_point() for _ in range(15)])
    conn = (
        duckdb.connect()
        .register("fact_flights", facts_df.toArrow())
        .register("dim_airports", airports_df.toArrow())
    )
    for result_df, sql in [
        (
            tracks.find_close_aircraft_pairs(facts_df),
            operations.CLOSE_AIRCRAFT_PAIRS_SQL,
        ),
        (
            enrichment.find_nearest_airports(facts_df, airports_df),
            enrichments.NEAREST_AIRPORT_SQL,
        ),
    ]:
        assert_tables_equal(result_df.toArrow(), conn.sql(sql).to_arrow_table())


def test_lookup_layout_enables_file_skipping_and_partition_pruning(
    spark, tmp_path, plan
):
    def make_hashed_key(name):
        return pmod(xxhash64("id", lit(name)), lit(200)).alias(name)

    ids_df = spark.range(20_000).withColumn("flight_key", col("id"))
    schedules_df = ids_df.select(
        "flight_key", *map(make_hashed_key, SCHEDULE_LOOKUP_KEYS)
    )
    positions_df = ids_df.select(
        "flight_key",
        make_hashed_key("aircraft_key"),
        (20261201 + col("id") % 4).alias("date_key"),
    )
    facts_df = FACT_FLIGHTS.conform(
        schedules_df.unionByName(positions_df, allowMissingColumns=True)
    )
    weather_df = table(
        spark, DIM_WEATHER, [{}, {"airport_icao": "LFPG", "observation_time": at(0)}]
    )
    layout = LookupLayout(spark, str(tmp_path))
    layout.write(facts_df, weather_df, rows_per_file=400)

    def get_scanned_file_fraction(column, value):
        paths = Path(layout.facts_path).rglob("*.parquet")
        file_columns = (
            pq.ParquetFile(path).read([column])[0].drop_null() for path in paths
        )
        key_ranges = [
            (min(keys), max(keys))
            for file_column in file_columns
            if (keys := file_column.to_pylist())
        ]
        return sum(low <= value <= high for low, high in key_ranges) / len(key_ranges)

    assert (layout.facts().count(), layout.weather().count()) == (40_000, 2)
    assert get_scanned_file_fraction("aircraft_key", 60) < 0.2
    assert all(
        get_scanned_file_fraction(column, 60) < 0.6 for column in SCHEDULE_LOOKUP_KEYS
    )
    assert re.search(
        r"PartitionFilters: .*date_key#\d+L = 20261202",
        plan(layout.facts().where("date_key = 20261202")),
    )
    reports_plan = plan(
        layout.reports("LFPG", datetime(2026, 12, 1), datetime(2026, 12, 8))
    )
    assert (
        re.search("PartitionFilters: .*observation_date", reports_plan)
        and "EqualTo(airport_icao,LFPG)" in reports_plan
    )


@pytest.fixture
def without_broadcasts(spark):
    """Return a session with auto-broadcast disabled and low skew thresholds, so small tables join like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", 64)
    return session


def make_skewed_states(session):
    return session.range(60_000).selectExpr(
        "xxhash64(id) AS msg_id",
        "IF(id % 3 = 0, '0', string(id % 999)) AS icao24",
        "localtimestamp() AS snapshot_time",
    )


def test_uses_skew_join_when_dimension_is_too_large_to_broadcast(
    without_broadcasts, plan
):
    aircraft_df = without_broadcasts.range(999).selectExpr(
        "id AS aircraft_key", "string(id) AS icao24"
    )
    facts_df = position_facts(
        make_skewed_states(without_broadcasts),
        aircraft_df,
        table(without_broadcasts, DIM_DATE, []),
    )
    assert len(facts_df.collect()) == 60_000
    assert "skew=true" in plan(facts_df)


def test_weather_files_are_balanced_and_range_partitioned_by_time_despite_null_keys(
    without_broadcasts, tmp_path
):
    without_broadcasts.conf.set("spark.sql.shuffle.partitions", 16)
    without_broadcasts.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    warehouse = Warehouse(without_broadcasts, str(tmp_path))
    bodies = [
        (
            make_weather_response(None, None)
            if n % 3 == 0
            else make_weather_response(time=at(n * 7 % 3001).isoformat())
        )
        for n in range(3000)
    ]
    load_weather(warehouse, messages(without_broadcasts, make_weather_response()))
    load_weather(warehouse, messages(without_broadcasts, *bodies, first_id=2))

    paths = sorted(
        Path(warehouse.table(DIM_WEATHER).data_folders()[-1]).glob("*.parquet")
    )
    file_columns = [
        pq.ParquetFile(path).read(["observation_time"])[0] for path in paths
    ]
    assert max(map(len, file_columns)) <= 3 * statistics.median(map(len, file_columns))
    time_ranges = [
        (min(times), max(times))
        for file_column in file_columns
        if (times := file_column.drop_null().to_pylist())
    ]
    assert len(time_ranges) > 8 and all(
        earlier[1] <= later[0] for earlier, later in pairwise(time_ranges)
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (operations.segment_flight_legs, 2),
        (operations.implausible_position_jumps, 2),
        (operations.aircraft_turnarounds, 3),
        (operations.onward_connections, 5),
    ],
)
def test_time_ordered_queries_have_no_extra_shuffles(
    without_broadcasts, data_dir, capsys, query, shuffles
):
    df = query(without_broadcasts, data_dir)
    df.collect()
    df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert len(re.findall(r"- Exchange ", final_plan)) == shuffles


def test_window_after_join_does_not_inherit_skewed_partition(without_broadcasts, plan):
    states_df = make_skewed_states(without_broadcasts)
    joined_df = join_lookup(
        states_df, states_df.groupBy("icao24").count(), ["icao24"], "left"
    )
    deduped_df = first_per_key(joined_df, ["icao24", "msg_id"], ["count"])
    assert len(deduped_df.collect()) == 60_000
    assert "skew=true" in plan(deduped_df)
