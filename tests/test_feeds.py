"""Tests for parsing and validating the flight, state and weather feeds."""

from __future__ import annotations

from datetime import datetime

from skyledger.feeds import flights, states, weather
from skyledger.feeds.routing import Feeds, classify_responses
from skyledger.quality.constraints import find_domain_violations
from tests.builders import (
    make_messages_df,
    flight,
    make_message,
    messages,
    make_schedule_response,
    make_weather_response,
    make_state_response,
    state,
    values,
)


def test_body_must_be_single_well_formed_json_object(spark):
    # Deliberately corrupted bodies.
    malformed_bodies = [
        None,
        "",
        "null",
        "[]",
        "[{}]",
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]}",
        "{'data': []}",
        '{"data": NaN}',
    ]
    valid_bodies = [
        "{}",
        " {}\n",
        '{"data": 5}',
        '{"data": [], "data": []}',
        '{"Data": [1]}',
    ]
    decoded_df = flights.decode_pages(messages(spark, *malformed_bodies, *valid_bodies))
    assert [reason for _, reason in values(decoded_df, "msg_id", "reason")] == [
        "malformed"
    ] * 12 + [None] * 5


def test_decoding_rejects_trailing_text_and_keeps_last_duplicate_key(spark):
    # The first two bodies are deliberately corrupted.
    bodies = ['{"station":"LFPG"}],"complete":true}', '{"station":"LFPG"}],"seal":0}']
    bodies += ['{"station":"LFPG","x":1,"x":2,"temperature":5}']
    bodies += [
        '{"station":"LFPG","station":"EGLL"}',
        '{"station":"LFPG","station":"EGLL","temperature":5}',
    ]
    decoded_rows = values(
        weather.decode_reports(messages(spark, *bodies)),
        "msg_id",
        "reason",
        "airport_icao",
    )
    assert [row[1:] for row in decoded_rows] == [
        *[("malformed", None)] * 2,
        (None, "LFPG"),
        *[(None, "EGLL")] * 2,
    ]


def test_classification_checks_http_status_before_body(spark):
    body = make_schedule_response(flight()) | make_state_response(state(), state())
    feed_df = make_messages_df(
        spark,
        make_message(1, body),
        make_message(2, body, 429),
        make_message(3, body, None),
        make_message(4, {}),
    )
    classified_rows = values(
        classify_responses(Feeds(feed_df, feed_df, feed_df)),
        "feed",
        "msg_id",
        "outcome",
        "records",
    )
    assert [row[2:] for row in classified_rows] == [
        *[("accepted", 1), ("http_error", 0), ("http_error", 0), ("empty", 0)],
        *[("accepted", 2), ("rate_limited", 0), ("http_error", 0), ("empty", 0)],
        *[("accepted", 1), ("http_error", 0), ("http_error", 0), ("accepted", 1)],
    ]


def test_schema_mismatch_nulls_only_affected_nested_fields(spark):
    body = make_schedule_response(
        flight("1", departure="CDG", aircraft=None),
        7,
        flight("3") | {"airline": [{"iata": "QA"}]},
    )
    staged_df = flights.build_staging_rows(
        flights.validate_pages(messages(spark, body), arrival_airport=None)
    )
    assert values(
        staged_df,
        "flight_index",
        "flight_number",
        "departure_iata",
        "airline_iata",
        "aircraft_icao24",
    ) == [
        (0, "1", None, "QA", None),
        (1, None, None, None, None),
        (2, "3", "CDG", None, "AB0001"),
    ]


def test_deduplicates_flights_only_within_each_response(spark):
    first_body = make_schedule_response(
        flight(),
        flight(airline=("QB", "Other")),
        flight(scheduled="2026-12-01T10:00:00Z"),
    )
    null_key_body = make_schedule_response(
        flight(None, None), flight(), flight(None, None)
    )
    staged_df = flights.build_staging_rows(
        flights.validate_pages(messages(spark, first_body, null_key_body), "GVA")
    )
    assert values(staged_df, "msg_id", "flight_index") == [
        (1, 0),
        (1, 2),
        (2, 0),
        (2, 1),
    ]


def test_validation_ignores_filtered_and_duplicate_flights(spark):
    too_long = {"flight_status": "x" * 31}
    other_airport_body = make_schedule_response(
        flight(), flight("2", destination="LHR", **too_long)
    )
    duplicate_body = make_schedule_response(flight(), flight(**too_long))
    invalid_body = make_schedule_response(
        flight(), flight("2", destination="gva", **too_long)
    )
    pages_df = flights.validate_pages(
        messages(spark, other_airport_body, duplicate_body, invalid_body), "GVA"
    )
    assert values(pages_df, "msg_id", "reason") == [
        (1, None),
        (2, None),
        (3, "too_long:status"),
    ]


def test_state_vectors_are_parsed_by_position(spark):
    body = make_state_response(
        state("AB0001", " QA1 ", longitude=4.25, latitude=47), ["ab0002"], None
    )
    rows = values(
        states.explode_states(states.decode_snapshots(messages(spark, body))).drop(
            "msg_id", "snapshot_time"
        )
    )
    assert rows[0] == (0, "AB0001", "QA1", 4.25, 47.0, 9000.5, False, 230.0)
    assert rows[1:] == [(1, "ab0002", *[None] * 6), (2, *[None] * 7)]


def test_transponder_code_is_required_only_for_fact_table(spark):
    bodies = (
        make_state_response(state(None)),
        make_state_response(state("c" * 21)),
        make_state_response(state(), state(on_ground="maybe")),
    )
    feed_df = messages(spark, *bodies)
    fact_snapshots_df, archive_snapshots_df = (
        states.validate_snapshots(feed_df, require_code)
        for require_code in (True, False)
    )
    reasons = ["not_null:icao24", "too_long:icao24", "bad_type:on_ground"]
    assert values(fact_snapshots_df, "msg_id", "reason") == list(enumerate(reasons, 1))
    assert values(archive_snapshots_df, "msg_id", "reason") == [
        (1, None),
        (2, None),
        (3, "bad_type:on_ground"),
    ]


def test_snapshot_documents_preserve_state_order_and_duplicates(spark):
    feed_df = messages(
        spark,
        make_state_response(state("B"), state("a", on_ground=True), state("B")),
        make_state_response(),
        {"states": None},
    )
    (document,) = states.build_snapshot_documents(
        states.validate_snapshots(feed_df, require_code=False)
    ).collect()
    assert document.flights_count == 3
    assert [
        (row.icao24, row.callsign, row.baro_altitude, row.on_ground)
        for row in document.states
    ] == [
        ("B", "QA1", 9000.5, False),
        ("a", "QA1", 9000.5, True),
        ("B", "QA1", 9000.5, False),
    ]


def test_weather_validation_reports_first_failed_rule(spark):
    bodies = (
        make_weather_response(" LFPG", "never"),
        make_weather_response(time="never", altimeter="low"),
        make_weather_response(wind_direction=1.5),
    )
    validated_df = weather.validate_reports(
        messages(spark, *bodies, make_weather_response() | {"temperature": None}, {})
    )
    rows = values(
        validated_df, "msg_id", "reason", "observation_time", "temperature", "pressure"
    )
    assert [row[1] for row in rows] == ["station", "time", "measure", None, None]
    assert rows[3][2:] == (datetime(2026, 12, 1, 10), None, 1015.0)


def test_overflow_is_checked_after_rounding(spark):
    in_range_body = make_weather_response(
        temperature=-999.994, wind_speed=5399, visibility=9_999_994
    )
    overflow_body = make_weather_response(
        temperature=-999.995, wind_speed=5400, visibility=9_999_996
    )
    empty_df = messages(spark)
    violations_df = find_domain_violations(
        Feeds(empty_df, empty_df, messages(spark, in_range_body, overflow_body))
    )
    assert values(violations_df, "msg_id", "column_name", "rule") == [
        (2, name, "overflow") for name in ("temperature", "visibility", "wind_speed")
    ]
