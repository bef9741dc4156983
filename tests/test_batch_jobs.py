"""Tests for batch job guarantees: key assignment, load reports, idempotency and atomic writes."""

from __future__ import annotations

import json
import random
from datetime import date, datetime
from decimal import Decimal
from itertools import pairwise

import pytest

from skyledger import Warehouse
from skyledger.analytics.views import get_latest_fetches
from skyledger.plans import (
    completion,
    dates,
    dimensions,
    maintenance,
    positions,
    schedules,
    weather,
)
from skyledger.plans.current_flights import current_flights_table, merge_current_flights
from skyledger.plans.dimensions import MemberCounts
from skyledger.plans.history import IMPORT_JOB, import_flight_history, read_flight_csv
from skyledger.plans.provision import create_warehouse
from skyledger.plans.staging import STAGING_JOB, LoadReport, stage_flights
from skyledger.plans.weather import CleaningReport
from skyledger.quality.constraints import orphaned_rows, find_primary_key_violations
from skyledger.quality.guard import WriteReport, validate_and_append, violations_table
from skyledger.schemas import (
    DIM_AIRCRAFT,
    DIM_AIRLINES,
    DIM_AIRPORTS,
    DIM_DATE,
    DIM_WEATHER,
    FACT_FLIGHTS,
    LIVE_FLIGHTS,
    STG_FLIGHTS,
    STG_WEATHER,
    WAREHOUSE_TABLES,
)
from tests.builders import (
    at,
    make_messages_df,
    flight,
    make_message,
    messages,
    make_schedule_response,
    make_weather_response,
    make_state_response,
    state,
    table,
    values,
)


def fill(warehouse, spec, *rows, first_key=1):
    warehouse.table(spec).append(table(warehouse.spark, spec, rows, first_key))


def test_staging_reports_rejects_and_assigns_ids_in_message_order(spark, warehouse):
    fill(warehouse, STG_FLIGHTS, {"flight_number": "stored"}, first_key=900)
    valid = [
        make_message(msg_id, make_schedule_response(flight("1"), flight("2")))
        for msg_id in (8, 3, 5)
    ]
    invalid = [
        make_message(4, make_schedule_response(flight()), 503),
        make_message(
            6, make_schedule_response(flight(), flight("2", "2026-02-30T10:00:00Z"))
        ),
    ]
    assert stage_flights(
        warehouse, make_messages_df(spark, *valid, *invalid)
    ) == LoadReport(stored=6, rejected=2)

    ids = [
        row[-1]
        for row in values(warehouse.read(STG_FLIGHTS), "msg_id", "flight_index", "id")
    ]
    assert ids[0] == 900 and all(a < b for a, b in pairwise(ids))
    assert values(
        warehouse.rejects(STAGING_JOB).read(), "msg_id", "reason", "value"
    ) == [
        (4, "http_error", invalid[0]["value"]),
        (6, "bad_type:scheduled_departure", invalid[1]["value"]),
    ]


def test_empty_input_writes_nothing(spark, warehouse):
    for load in (
        schedules.load_flights,
        positions.load_positions,
        positions.archive_snapshots,
        weather.load_weather,
    ):
        load(warehouse, messages(spark))
    assert schedules.build_schedule_facts(warehouse) == 0
    assert [
        spec.name for spec in WAREHOUSE_TABLES if warehouse.table(spec).loads()
    ] == []


def test_dimension_members_keep_original_key_and_name(warehouse):
    unnamed = {"airline_iata": "qa"}
    named = {"airline_iata": "QA", "airline_name": "First", "aircraft_icao24": "AB01"}
    fill(
        warehouse,
        STG_FLIGHTS,
        unnamed,
        named,
        {"airline_iata": "QB", "aircraft_icao24": "ab01", "arrival_iata": ""},
    )
    assert set(dimensions.build_dimensions(warehouse).values()) == {
        MemberCounts(candidates=1, inserted=1)
    }
    before = [
        values(warehouse.read(spec))
        for spec in (DIM_AIRPORTS, DIM_AIRLINES, DIM_AIRCRAFT)
    ]

    fill(
        warehouse,
        STG_FLIGHTS,
        {"airline_iata": "QA", "airline_name": "Renamed"},
        first_key=0,
    )
    assert set(dimensions.build_dimensions(warehouse).values()) == {
        MemberCounts(candidates=1, inserted=0)
    }
    assert [
        values(warehouse.read(spec))
        for spec in (DIM_AIRPORTS, DIM_AIRLINES, DIM_AIRCRAFT)
    ] == before
    assert warehouse.read(DIM_AIRCRAFT).first().first_seen is not None


def test_each_fact_build_appends_rows_with_its_own_co2_estimate(warehouse):
    fill(
        warehouse,
        STG_FLIGHTS,
        {"flight_number": "1", "flight_date": date(2026, 12, 1), "arrival_delay": 3},
    )
    schedules.build_schedule_facts(warehouse)
    schedules.build_schedule_facts(warehouse, distance_km=1000, co2_kg_per_km=0.1)
    facts = values(
        warehouse.read(FACT_FLIGHTS),
        "flight_key",
        "estimated_co2_kg",
        "flight_date",
        "arrival_delay_min",
    )
    assert [fact[1:] for fact in facts] == [
        (Decimal("60.00"), None, None),
        (Decimal("100.00"), None, None),
    ]


def test_load_flights_processes_each_staged_row_exactly_once(spark, warehouse):
    responses_df = messages(
        spark, make_schedule_response(flight(destination="LHR"), flight("2"))
    )
    runs = [
        schedules.load_flights(warehouse, responses_df, "lhr", load_name)
        for load_name in ("monday", "monday", "tuesday")
    ]
    assert [
        (staging_report.stored, star_report.facts)
        for staging_report, star_report in runs
    ] == [(1, 1), (0, 0), (1, 1)]
    maintenance.compact_schedule_facts(warehouse)
    assert schedules.load_new_staging(warehouse).facts == 0


def test_position_and_schedule_facts_satisfy_key_constraints(spark, warehouse):
    positions.load_positions(
        warehouse,
        messages(
            spark,
            make_state_response(state("ab0001", None)),
            make_state_response(state("AB0001")),
        ),
    )
    schedules.load_flights(warehouse, messages(spark, make_schedule_response(flight())))
    members = values(
        warehouse.read(DIM_AIRCRAFT), "icao24", "callsign", "first_seen", "model"
    )
    assert members == [("ab0001", None, at(1), None)]
    assert warehouse.read(FACT_FLIGHTS).count() == 3
    assert (
        orphaned_rows(warehouse).isEmpty()
        and find_primary_key_violations(warehouse).isEmpty()
    )


def test_detects_duplicate_and_null_primary_keys(warehouse):
    fill(
        warehouse,
        DIM_AIRLINES,
        {"airline_key": 1},
        {"airline_key": 1},
        {"airline_key": 2},
        {"airline_key": None},
    )
    assert values(find_primary_key_violations(warehouse)) == [
        ("dim_airlines", None, 1),
        ("dim_airlines", 1, 2),
    ]


def test_weather_reports_resolve_to_lowest_existing_key_or_new_key(spark, warehouse):
    existing_row = {
        "airport_icao": "LFPG",
        "observation_time": datetime(2026, 12, 1, 10),
    }
    fill(warehouse, DIM_WEATHER, existing_row, existing_row, first_key=50)
    messages_df = messages(
        spark,
        make_weather_response(),
        make_weather_response("EGLL"),
        make_weather_response("EGLL", temperature=9),
        make_weather_response(None),
        make_weather_response(None),
    )
    assert [
        weather.load_weather(warehouse, messages_df, "same").stored for _ in range(2)
    ] == [3, 0]
    assert maintenance.compact_weather(warehouse) == 5
    assert weather.load_weather(warehouse, messages_df, "same").stored == 0

    resolved = values(
        warehouse.read(weather.WEATHER_OUTCOMES), "msg_id", "outcome", "weather_key"
    )
    _, outcomes, keys = zip(*resolved, strict=True)
    assert outcomes == ("ignored", "inserted", "ignored", "inserted", "inserted")
    assert (
        keys[0] == 50
        and keys[1] == keys[2]
        and len(set(keys)) == 4
        and min(keys[1:]) > 51
    )


def test_weather_refresh_overwrites_atomically(warehouse):
    fill(warehouse, STG_WEATHER, {"airport_icao": "OLD"}, first_key=77)
    assert weather.clean_weather(warehouse) == CleaningReport(
        read=0, overflowing=0, written=0
    )
    assert values(warehouse.read(STG_WEATHER), "id") == [77]

    fill(warehouse, DIM_WEATHER, {"temperature": -2.675}, {"temperature": 1.005}, {})
    for _ in range(2):
        assert weather.clean_weather(warehouse) == CleaningReport(
            read=3, overflowing=0, written=3
        )
    fill(warehouse, DIM_WEATHER, {"temperature": 1000.0}, first_key=4)
    assert weather.clean_weather(warehouse) == CleaningReport(
        read=4, overflowing=1, written=0
    )
    assert values(warehouse.read(STG_WEATHER), "id") == [1, 2, 3]
    assert values(warehouse.read(STG_WEATHER), "temperature") == [
        None,
        Decimal("-2.68"),
        Decimal("1.01"),
    ]


def test_weather_dimension_is_enriched_in_place(warehouse):
    fill(
        warehouse,
        DIM_AIRPORTS,
        {"icao_code": "LFPG"},
        {"icao_code": "LFPG"},
        first_key=4,
    )
    fill(
        warehouse,
        DIM_WEATHER,
        {"airport_icao": "LFPG", "metar": "SCT020 05/05", "pressure": 990.0},
    )
    completion.complete_weather_dimension(warehouse)
    enriched = values(
        warehouse.read(DIM_WEATHER),
        "weather_key",
        "airport_key",
        "cloud_cover",
        "humidity",
        "pressure",
    )
    assert enriched == [(1, 4, "SCT", 100.0, 990.0)]


def test_seed_calendar_inserts_only_missing_dates(spark, warehouse):
    positions.load_positions(
        warehouse, messages(spark, make_state_response(state()), first_id=65)
    )
    assert [
        dates.seed_calendar(warehouse, date(2026, 11, 30), date(2026, 12, 25))
        for _ in range(2)
    ] == [25, 0]
    dates.fill_seasons_and_holidays(warehouse)
    days = values(
        warehouse.read(DIM_DATE),
        "date_key",
        "hour",
        "minute",
        "weekday_number",
        "season",
        "is_holiday",
    )
    assert days[:2] == [
        (20261130, None, None, 1, "Autumn", False),
        (20261201, 1, 5, None, "Winter", False),
    ]
    assert days[-1] == (20261225, None, None, 5, "Winter", True)


def test_create_warehouse_creates_all_tables_with_expected_schemas(spark, tmp_path):
    warehouse = create_warehouse(spark, str(tmp_path))
    for spec in WAREHOUSE_TABLES:
        inferred_df = spark.read.parquet(*warehouse.table(spec).data_folders()).drop(
            "load_no", "load_name"
        )
        assert inferred_df.dtypes == spark.createDataFrame([], spec.ddl()).dtypes
    assert values(warehouse.read(DIM_DATE).groupBy("is_weekend").count()) == [
        (False, 1304),
        (True, 522),
    ]
    with pytest.raises(ValueError, match="already holds rows"):
        create_warehouse(
            spark, str(tmp_path), {"dim_date": table(spark, DIM_DATE, [{}])}
        )


def test_lower_staging_id_or_replay_does_not_overwrite_current_flight(spark, warehouse):
    natural_key = {"flight_number": "1", "scheduled_departure": at(0)}
    for load_name, staging_id, status in [
        ("a", 5, "active"),
        ("b", 9, None),
        ("c", 7, "landed"),
        ("c", 7, "landed"),
    ]:
        merge_current_flights(
            warehouse,
            table(spark, STG_FLIGHTS, [natural_key | {"status": status}], staging_id),
            load_name,
        )
    assert values(
        current_flights_table(warehouse).read(), "staging_id", "status", "versions"
    ) == [(9, None, 3)]


def test_maintenance_is_idempotent(warehouse):
    snapshot = {
        "snapshot_time": at(5),
        "flights_count": 3,
        "states": [{"icao24": "A"}, {"icao24": "a"}, {}],
    }
    fill(warehouse, LIVE_FLIGHTS, snapshot, snapshot)
    fill(warehouse, FACT_FLIGHTS, {"flight_number": "1"}, {"flight_number": "1"})
    jobs = (
        positions.backfill_positions,
        maintenance.compact_snapshot_archive,
        maintenance.compact_schedule_facts,
    )

    def run_maintenance():
        counts = [job(warehouse) for job in (*jobs, maintenance.update_last_seen)]
        affected_specs = LIVE_FLIGHTS, FACT_FLIGHTS, DIM_AIRCRAFT
        return counts, [
            values(warehouse.read(spec), *spec.columns) for spec in affected_specs
        ]

    counts, tables = run_maintenance()
    assert counts == [2, 1, 3, 1]
    assert run_maintenance() == ([0, 1, 3, 1], tables)
    assert values(warehouse.read(FACT_FLIGHTS), "copies_removed") == [0, 0, 0]
    assert values(warehouse.read(DIM_AIRCRAFT), "last_seen") == [at(5)]


def test_history_import(spark, warehouse, tmp_path):
    # Synthetic CSV download, with deliberately corrupted lines at the end.
    lines = [
        "NUMBER,scheduled_departure,airline_name,FROM,departure_delay,remark",
        '10,2026-12-01T08:00:00+01:00,"Quartz ""Q"" Air, Ltd",cdg,12.0,fine',
        '10,2026-12-01 08:00,"Quartz ""Q"" Air, Ltd",CDG,12,repeated',
        "11,2026-12-01T00:00:00Z,,,,already staged",
        "12,2026-12-01T09:00:00Z,,,late,no number",
        "13,2026-12-01T09:00:00Z",
    ]
    path = tmp_path / "download.csv"
    path.write_text("\n".join(lines))
    fill(warehouse, STG_FLIGHTS, {"flight_number": "11", "scheduled_departure": at(0)})
    records_df = read_flight_csv(
        spark, str(path), {"flight_number": "NUMBER", "departure_iata": "FROM"}
    )

    assert import_flight_history(warehouse, records_df, "download") == LoadReport(
        stored=1, rejected=2
    )
    imported_df = warehouse.table(STG_FLIGHTS).read_loaded("download")
    assert values(
        imported_df,
        "scheduled_departure",
        "airline_name",
        "departure_iata",
        "departure_delay",
    ) == [(at(480), 'Quartz "Q" Air, Ltd', "CDG", 12)]
    assert values(warehouse.rejects(IMPORT_JOB).read(), "reason") == [
        "bad_type:departure_delay",
        "malformed",
    ]
    assert import_flight_history(warehouse, records_df).stored == 0
    with pytest.raises(ValueError, match="flight_number"):
        read_flight_csv(spark, str(path))


def test_history_import_preserves_file_and_line_order_and_is_idempotent(
    spark, tmp_path
):
    session = spark.newSession()
    rng = random.Random(1)
    session.conf.set("spark.sql.files.maxPartitionBytes", 3000)
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    fetches = [
        (
            rng.choice(["", *map(str, range(60))]),
            rng.choice(["due", "active", "landed"]),
        )
        for _ in range(900)
    ]
    for week, (start, end) in enumerate([(0, 100), (100, 700), (700, 900)]):
        lines = [
            f"{number},2026-12-01T08:00,{status}"
            for number, status in fetches[start:end]
        ]
        (tmp_path / f"week{week}.csv").write_text(
            "\n".join(["flight_number,scheduled_departure,status", *lines])
        )
    records_df = read_flight_csv(session, f"{tmp_path}/*.csv")

    assert import_flight_history(warehouse, records_df).stored == len(set(fetches))
    latest = values(
        get_latest_fetches(warehouse.read(STG_FLIGHTS)), "flight_number", "status"
    )
    assert dict(latest) == {number: status for number, status in fetches if number}
    assert import_flight_history(warehouse, records_df).stored == 0


def test_key_violation_aborts_load_and_records_violating_rows(spark, warehouse):
    def try_append(load_name, *rows):
        return validate_and_append(
            warehouse, DIM_WEATHER, table(spark, DIM_WEATHER, rows), load_name
        )

    def make_row(key, station=None, airport=None):
        return {
            "weather_key": key,
            "airport_icao": station,
            "observation_time": at(0),
            "airport_key": airport,
        }

    fill(warehouse, DIM_AIRPORTS, {"iata_code": "CDG"})
    fill(warehouse, DIM_WEATHER, make_row(1, "LFPG"), make_row(2, "LFPG", airport=404))
    valid_rows = make_row(10, "lfpg", airport=1), make_row(11), make_row(12)
    invalid_rows = (
        make_row(1),
        make_row(3, "LFPG", airport=404),
        make_row(4, "EGLL"),
        make_row(5, "EGLL"),
    )
    assert try_append("first", *valid_rows, *invalid_rows) == WriteReport(
        7, repeated_rows=4, orphan_rows=1, written_rows=0
    )
    assert values(warehouse.read(DIM_WEATHER), "weather_key") == [1, 2]
    violations = values(
        violations_table(warehouse, DIM_WEATHER).read(),
        "weather_key",
        "rule",
        "offered_in",
        "key",
    )
    assert violations[0] == (1, "primary_key", "first", '{"weather_key":1}')
    assert violations[1] == (3, "foreign_key", "first", '{"airport_key":404}')
    assert [violation[:2] for violation in violations[2:]] == [
        (key, "natural_key") for key in (3, 4, 5)
    ]

    assert [try_append("first", *valid_rows).written_rows for _ in range(2)] == [3, 0]
    assert values(warehouse.read(DIM_WEATHER), "weather_key") == [1, 2, 10, 11, 12]
    assert (
        validate_and_append(
            warehouse, LIVE_FLIGHTS, table(spark, LIVE_FLIGHTS, [{}, {}])
        ).written_rows
        == 2
    )
