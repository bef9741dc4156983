"""Compare each query with its equivalent SQL on sample, edge-case and empty tables."""

from __future__ import annotations

import json
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from skyledger.queries import loads, recovery, steps, streams
from skyledger.queries.catalog import discover_queries, get_equivalent_sql
from skyledger.schemas import DIM_WEATHER, FACT_FLIGHTS, PRIMARY_TABLES, STG_FLIGHTS
from tests.comparison import assert_tables_equal, connect_duckdb
from tests.odd_tables import write_tables

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if get_equivalent_sql(query)
}

# Generated surrogate keys, excluded from the comparison because their exact values are unspecified.
NONDETERMINISTIC_COLUMNS = {
    "stage_flights": "id",
    "assign_surrogate_keys": "id",
    "clean_weather": "id",
    "import_historical_flights": "id",
    "build_dimensions": "member_key",
    "resolve_aircraft_keys": "aircraft_key",
    "resolve_weather_keys": "weather_key",
    "stream_weather_observations": "weather_key",
    "build_schedule_facts": "flight_key",
    "rerun_schedule_facts": "flight_key",
    "stream_position_facts": "flight_key",
}

# The target table whose maximum key new keys must exceed, and an optional column whose order they must follow.
APPEND_TARGETS = {
    "stage_flights": (STG_FLIGHTS, "msg_id"),
    "assign_surrogate_keys": (STG_FLIGHTS, "msg_id"),
    "import_historical_flights": (STG_FLIGHTS, "line_id"),
    "build_schedule_facts": (FACT_FLIGHTS, None),
    "stream_position_facts": (FACT_FLIGHTS, "msg_id"),
    "stream_weather_observations": (DIM_WEATHER, None),
}


def assert_keys_are_new(table, spec, order_column, data_dir):
    keys = table[spec.key].to_pylist()
    assert len(set(keys)) == len(keys)
    assert (
        min(keys)
        > connect_duckdb(data_dir)
        .sql(f"SELECT max({spec.key}) FROM {spec.name}")
        .fetchall()[0][0]
    )
    if order_column:
        assert table.sort_by(spec.key)[order_column].to_pylist() == sorted(
            table[order_column].to_pylist()
        )


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Run the selected queries concurrently, since each mostly waits on small Spark jobs, and yield their futures."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]

    def run_query(name, data):
        return QUERIES[name](spark, data_dirs[data]).toArrow()

    executor = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): executor.submit(run_query, **case)
        for case in cases
    }
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_its_sql(name, data, results, data_dirs):
    expected = (
        connect_duckdb(data_dirs[data])
        .sql(get_equivalent_sql(QUERIES[name]))
        .to_arrow_table()
    )
    actual = results[name, data].result()
    assert expected.num_rows > 0
    assert_tables_equal(
        actual.drop_columns(NONDETERMINISTIC_COLUMNS.get(name, [])), expected
    )
    if name in APPEND_TARGETS:
        assert_keys_are_new(actual, *APPEND_TARGETS[name], data_dirs[data])


def test_all_queries_handle_empty_tables(spark, tmp_path):
    data_dir = write_tables(tmp_path, {})

    def check_query(query):
        actual = query(spark, data_dir).toArrow()
        if sql := get_equivalent_sql(query):
            expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
            assert_tables_equal(actual.select(expected.column_names), expected)

    with ThreadPoolExecutor(4) as executor:
        list(executor.map(check_query, discover_queries().values()))


def test_retried_load_assigns_higher_surrogate_keys(spark, data_dirs):
    facts = (
        recovery.rerun_schedule_facts(spark, data_dirs["odd"])
        .toArrow()
        .sort_by("flight_key")
    )
    assert len(facts["flight_key"].unique()) == facts.num_rows
    assert facts["load_name"].to_pylist() == sorted(facts["load_name"].to_pylist())


def test_snapshot_documents_match_archived_states(spark, data_dirs):
    documents = steps.build_snapshot_document(spark, data_dirs["odd"]).collect()
    actual = [
        (
            document.msg_id,
            index,
            document.snapshot_time,
            document.flights_count,
            *state.values(),
        )
        for document in documents
        for index, state in enumerate(json.loads(document.states))
    ]
    assert sorted(actual) == sorted(
        connect_duckdb(data_dirs["odd"])
        .sql(streams.STREAM_SNAPSHOT_ARCHIVE_SQL)
        .fetchall()
    )


def test_export_row_counts_match_source_tables(spark, data_dirs):
    conn = connect_duckdb(data_dirs["odd"])
    row_counts = {
        spec.name: conn.sql(f"SELECT count(*) FROM {spec.name}").fetchall()[0][0]
        for spec in PRIMARY_TABLES
    }
    export_summary = loads.export_warehouse_to_database(
        spark, data_dirs["odd"]
    ).collect()
    assert {
        row.table_name: row.delivered_rows for row in export_summary
    } == row_counts | {"stg_weather": 0}


def test_calendar_has_correct_seasons_and_nine_holidays_per_year(spark, data_dirs):
    days = loads.fill_seasons_and_holidays(spark, data_dirs["odd"]).collect()
    seasons = (
        ["Winter"] * 2 + ["Spring"] * 3 + ["Summer"] * 3 + ["Autumn"] * 3 + ["Winter"]
    )
    assert all(day.season == seasons[day.full_date.month - 1] for day in days)
    assert Counter(
        day.full_date.year for day in days if day.is_holiday
    ) == dict.fromkeys(range(2026, 2031), 9)
