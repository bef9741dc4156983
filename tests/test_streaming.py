"""Streaming tests: crash recovery, starting offsets, late data and micro-batch boundary independence."""

from __future__ import annotations

import os
import random
import time
from datetime import timedelta
from itertools import pairwise
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from skyledger import Warehouse
from skyledger.feeds.routing import Feeds
from skyledger.plans.positions import POSITIONS_JOB
from skyledger.plans.weather import WEATHER_OUTCOMES
from skyledger.quality.constraints import orphaned_rows
from skyledger.queries import live
from skyledger.queries.catalog import get_equivalent_sql
from skyledger.schemas import (
    DIM_AIRCRAFT,
    DIM_AIRPORTS,
    DIM_WEATHER,
    FACT_FLIGHTS,
    FEED_TABLES,
    LIVE_FLIGHTS,
    STATE_MESSAGES,
    STG_FLIGHTS,
    WEATHER_MESSAGES,
)
from skyledger.sources.dataset import MAX_BATCH_BYTES_CONF_KEY, stream_table
from skyledger.sources.table import Table
from skyledger.sources.topic import STATE_TOPIC
from skyledger.streaming import (
    airports,
    loaders,
    producers,
    sessions,
    takeoffs,
    traffic,
)
from skyledger.streaming.consumer import await_queries, start_consumer
from skyledger.streaming.replay import instalments
from skyledger.streaming.service import FeedService
from tests.builders import (
    make_arrow_table,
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
from tests.comparison import assert_tables_equal
from tests.odd_tables import generate_edge_case_rows


def publish_and_process(warehouse, spec, start_query, *rows, **options):
    """Publish ``rows`` as one batch and run the streaming job until all available data is processed."""
    topic = warehouse.topic(spec)
    topic.publish(table(warehouse.spark, spec, rows))
    await_queries(start_query(warehouse, topic.stream(), **options))


@pytest.fixture
def crash_once_at(monkeypatch):
    """Return a function that makes the next append to the given table fail."""
    original_append, failing_specs = Table.append, []

    def failing_append(self, *args, **kwargs):
        if self.spec in failing_specs:
            failing_specs.clear()
            raise OSError("simulated crash")
        return original_append(self, *args, **kwargs)

    monkeypatch.setattr(Table, "append", failing_append)
    return failing_specs.append


@pytest.mark.parametrize(
    ("fatal_step", "facts_after_crash"), [("members", 1), ("facts", 3)]
)
def test_position_load_recovers_from_crash(warehouse, fatal_step, facts_after_crash):
    def crash_on_step(step):
        if step == fatal_step:
            raise OSError("simulated crash")

    publish_and_process(
        warehouse,
        STATE_MESSAGES,
        loaders.start_position_facts,
        make_message(1, make_state_response(state("a"))),
    )
    invalid_message = make_message(4, make_state_response(state("c"), state(None)))
    batch = (
        make_message(3, make_state_response(state("b"))),
        make_message(2, make_state_response(state("A"))),
        invalid_message,
    )
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        publish_and_process(
            warehouse,
            STATE_MESSAGES,
            loaders.start_position_facts,
            *batch,
            on_step=crash_on_step,
        )
    aircraft_rows = values(warehouse.read(DIM_AIRCRAFT), "icao24", "aircraft_key")
    assert (len(aircraft_rows), warehouse.read(FACT_FLIGHTS).count()) == (
        2,
        facts_after_crash,
    )

    publish_and_process(warehouse, STATE_MESSAGES, loaders.start_position_facts)
    msg_ids, flight_keys = zip(
        *values(warehouse.read(FACT_FLIGHTS), "msg_id", "flight_key"), strict=True
    )
    assert msg_ids == (1, 2, 3) and all(a < b for a, b in pairwise(flight_keys))
    assert (
        values(warehouse.read(DIM_AIRCRAFT), "icao24", "aircraft_key") == aircraft_rows
    )
    assert values(warehouse.rejects(POSITIONS_JOB).read(), "msg_id") == [4]
    assert orphaned_rows(warehouse).isEmpty()


def test_replayed_weather_batch_preserves_outcomes(warehouse, crash_once_at):
    crash_once_at(WEATHER_OUTCOMES)
    batch = (
        make_message(1, make_weather_response()),
        make_message(2, make_weather_response(time=None)),
        make_message(3, make_weather_response(temperature=20)),
    )
    with pytest.raises(StreamingQueryException):
        publish_and_process(
            warehouse, WEATHER_MESSAGES, loaders.start_weather_observations, *batch
        )
    late_message = make_message(4, make_weather_response(time="2026-10-01T00:00:00Z"))
    publish_and_process(
        warehouse,
        WEATHER_MESSAGES,
        loaders.start_weather_observations,
        late_message,
        make_message(5, make_weather_response()),
    )

    assert values(warehouse.read(DIM_WEATHER), "msg_id", "temperature") == [
        (1, 8.0),
        (2, 8.0),
        (4, 8.0),
    ]
    outcomes = [
        outcome
        for _, outcome in values(warehouse.read(WEATHER_OUTCOMES), "msg_id", "outcome")
    ]
    assert outcomes == ["inserted", "inserted", "ignored", "inserted", "ignored"]


def test_weather_validation_either_accepts_or_rejects_each_message(warehouse):
    # The second body is deliberately truncated.
    input_messages = [
        make_message(msg_id, body)
        for msg_id, body in enumerate(
            [
                make_weather_response(),
                '{"station": ',
                make_weather_response(),
                make_weather_response("TOOLONG"),
            ],
            1,
        )
    ]
    for batch in (input_messages[:2], input_messages[2:]):
        publish_and_process(
            warehouse, WEATHER_MESSAGES, loaders.start_weather_screening, *batch
        )
    assert values(warehouse.read(loaders.VALIDATED_REPORTS), "msg_id") == [1, 3]
    rejects_df = warehouse.rejects(loaders.WEATHER_VALIDATION_JOB).read()
    assert values(rejects_df, "msg_id", "reason") == [(2, "malformed"), (4, "station")]


def test_starting_offset_only_applies_to_first_run(spark, warehouse):
    topic = warehouse.topic(STATE_TOPIC)
    for msg_id, starting_offset in enumerate(["latest", "latest", "earliest"]):
        topic.publish(messages(spark, make_state_response(state()), first_id=msg_id))
        await_queries(
            loaders.start_snapshot_archive(
                warehouse,
                topic.subscribe(warehouse.progress("reader"), starting_offset),
            )
        )
    assert values(warehouse.read(LIVE_FLIGHTS), "msg_id") == [1, 2]


def test_producer_distinguishes_rate_limits_and_publishes_bodies_unchanged(
    spark, warehouse
):
    body = '{ "states": [[1, "é", null]], "unknown": {} }'
    topic = warehouse.topic(STATE_TOPIC)
    responses_df = make_messages_df(
        spark,
        make_message(1, body),
        make_message(2, body, 429),
        make_message(3, body, 500),
    )
    producers.publish_states(warehouse, responses_df, topic)
    assert values(topic.read(), "value") == [body]
    rejects_df = warehouse.rejects(producers.STATE_PRODUCER).read()
    assert values(rejects_df, "msg_id", "reason") == [
        (2, "rate_limited"),
        (3, "http_error"),
    ]


def test_service_runs_on_trigger_interval_until_context_exit(spark, warehouse):
    landing_topics = [warehouse.topic(spec) for spec in FEED_TABLES]
    service = FeedService(
        warehouse,
        Feeds(*(topic.stream() for topic in landing_topics)),
        stations=["EGLL"],
    )
    interval = timedelta(milliseconds=300)
    with service.running(interval, weather_every=interval) as queries:
        bodies_per_topic = (
            [make_schedule_response(flight())],
            [make_state_response(state())],
            [make_weather_response(), make_weather_response("EGLL")],
        )
        for topic, bodies in zip(landing_topics, bodies_per_topic, strict=True):
            topic.publish(messages(spark, *bodies))
        for query in [*reversed(queries)] * 3:
            query.processAllAvailable()
    assert not any(query.isActive for query in queries)
    assert [
        warehouse.read(spec).count()
        for spec in (STG_FLIGHTS, LIVE_FLIGHTS, FACT_FLIGHTS, DIM_WEATHER)
    ] == [1] * 4


def test_loads_late_arriving_file_with_month_old_mtime(spark, warehouse, tmp_path):
    landing_dir = tmp_path / f"{STATE_MESSAGES.name}.parquet"
    landing_dir.mkdir()
    for msg_id, age in [(1, timedelta(0)), (2, timedelta(days=30))]:
        file_path = landing_dir / f"{msg_id}.parquet"
        pq.write_table(
            make_arrow_table(
                STATE_MESSAGES.ddl(),
                [make_message(msg_id, make_state_response(state()))],
            ),
            file_path,
        )
        os.utime(file_path, (time.time() - age.total_seconds(),) * 2)
        await_queries(
            loaders.start_snapshot_archive(
                warehouse, stream_table(spark, str(tmp_path), STATE_MESSAGES)
            )
        )
    assert values(warehouse.read(LIVE_FLIGHTS), "msg_id") == [1, 2]


def test_table_stream_emits_each_row_exactly_once_across_rewrites(spark, warehouse):
    staging_table = warehouse.table(STG_FLIGHTS)
    consumed_ids = []

    def append_row(staging_id):
        staging_table.append(table(spark, STG_FLIGHTS, [{"id": staging_id}]))

    def start_reader(trigger_interval=None):
        stream_df = staging_table.read_stream()
        return start_consumer(
            warehouse,
            "reader",
            stream_df,
            lambda batch_df, _: consumed_ids.extend(values(batch_df, "id")),
            trigger_interval,
        )

    append_row(1)
    query = start_reader(timedelta(milliseconds=100))
    query.processAllAvailable()
    staging_table.rewrite(lambda df: df)
    append_row(2)
    query.processAllAvailable()
    query.stop()
    assert consumed_ids == [1, 2]
    append_row(3)
    staging_table.rewrite(lambda df: df)
    await_queries(start_reader())
    assert consumed_ids == [1, 2, 3]


def test_backlog_is_processed_in_bounded_batches_and_deduplication_keeps_first_report(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_CONF_KEY, 1)
    session.conf.set("spark.sql.shuffle.partitions", 4)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    warehouse = Warehouse(session, str(tmp_path))
    msg_ids = random.Random(1).sample(range(40), 40)
    input_messages = [
        make_message(
            n, make_weather_response(time=f"2026-12-01T{(n + 5) // 10:02d}:00Z")
        )
        for n in msg_ids
    ]
    publish_and_process(
        warehouse, WEATHER_MESSAGES, loaders.start_weather_observations, *input_messages
    )
    assert len(warehouse.table(WEATHER_OUTCOMES).loads()) == 4
    assert values(warehouse.read(WEATHER_OUTCOMES), "msg_id") == list(range(40))
    assert values(warehouse.read(DIM_WEATHER), "msg_id") == [0, 5, 15, 25, 35]


def test_out_of_order_position_is_written_to_late_positions(warehouse):
    for flight_key, minute in [(1, 10), (2, 5), (3, 12)]:
        position = {
            "flight_key": flight_key,
            "aircraft_key": 1,
            "snapshot_time": at(minute),
            "on_ground": flight_key == 1,
        }
        publish_and_process(
            warehouse, FACT_FLIGHTS, takeoffs.start_ground_events, position
        )
    assert values(
        warehouse.read(takeoffs.LATE_POSITIONS), "flight_key", "known_until"
    ) == [(2, at(10))]
    assert values(takeoffs.ground_events(warehouse), "flight_key", "event_type") == [
        (3, "takeoff")
    ]


def test_corridor_traffic_uses_off_heap_state_store_and_counts_late_snapshots(
    warehouse,
):
    for icao24, minute in [("a", 0), ("a", 100_000), ("b", 1)]:
        snapshot = {
            "snapshot_time": at(minute),
            "states": [{"icao24": icao24, "latitude": 47.0, "longitude": 4.0}],
        }
        publish_and_process(
            warehouse, LIVE_FLIGHTS, traffic.start_corridor_traffic, snapshot
        )
    assert values(
        traffic.corridor_traffic(warehouse).read(), "window_start", "aircraft"
    )[0] == (at(0), 2)
    assert list(
        Path(warehouse.progress(traffic.CORRIDOR_TRAFFIC.name).uri).rglob("*.changelog")
    )


def test_replay_batches_preserve_all_rows_in_order(spark):
    batches = [
        values(batch_df, "n")
        for batch_df in instalments(
            spark.range(90).selectExpr("greatest(id, 40) AS n"), "n", 4
        )
    ]
    assert sum(batches, []) == [max(n, 40) for n in range(90)]


def test_late_message_does_not_overwrite_newer_state(warehouse):
    publish_and_process(
        warehouse,
        STATE_MESSAGES,
        traffic.start_latest_states,
        make_message(10, make_state_response(state("a"), state("b"))),
    )
    late_message = make_message(
        11, make_state_response(state("A", "LATE")), received_at=at(9)
    )
    newer_message = make_message(12, make_state_response(["B"]))
    publish_and_process(
        warehouse,
        STATE_MESSAGES,
        traffic.start_latest_states,
        late_message,
        newer_message,
    )
    actual = values(
        traffic.get_latest_states_table(warehouse).read(),
        "icao24",
        "snapshot_time",
        "callsign",
    )
    assert actual == [("a", at(10), "QA1"), ("b", at(12), None)]


def document(minutes, *icao24_codes):
    states = [
        {"icao24": icao24, "latitude": 47.0, "longitude": 4.0, "on_ground": False}
        for icao24 in icao24_codes
    ]
    return {
        "snapshot_time": at(minutes),
        "flights_count": len(states),
        "states": states,
    }


@pytest.mark.parametrize(
    ("max_lateness", "first_window"),
    [(None, (2, 2, 2)), (timedelta(hours=1), (1, 1, 1))],
)
def test_late_snapshots_are_counted_unless_max_lateness_is_set(
    warehouse, max_lateness, first_window
):
    for batch in [
        (document(0, "a"), document(600, "a")),
        (document(0, "a"), document(14, "A", "b")),
    ]:
        publish_and_process(
            warehouse,
            LIVE_FLIGHTS,
            traffic.start_corridor_traffic,
            *batch,
            max_lateness=max_lateness,
        )
    assert values(traffic.corridor_traffic(warehouse).read()) == [
        (at(0), *first_window),
        (at(600), 1, 1, 1),
    ]


def test_late_snapshot_merges_two_sessions_after_crash(warehouse, crash_once_at):
    start_query = sessions.start_aircraft_sessions
    publish_and_process(
        warehouse,
        LIVE_FLIGHTS,
        start_query,
        document(30, "a", "b"),
        document(90, "a"),
        document(500, "a"),
    )
    crash_once_at(sessions.SESSIONS)
    with pytest.raises(StreamingQueryException):
        publish_and_process(
            warehouse,
            LIVE_FLIGHTS,
            start_query,
            document(60, "A", "a"),
            document(90, "a"),
            document(60.5, "b"),
        )
    publish_and_process(warehouse, LIVE_FLIGHTS, start_query, document(0, "a"))
    publish_and_process(warehouse, LIVE_FLIGHTS, start_query, document(120, "a"))
    assert values(sessions.aircraft_sessions(warehouse)) == [
        ("a", at(0), at(120), 5),
        ("a", at(500), at(500), 1),
        ("b", at(30), at(30), 1),
        ("b", at(60.5), at(60.5), 1),
    ]


def test_lower_flight_key_in_next_batch_corrects_last_event(warehouse):
    def make_position(flight_key, minutes, on_ground):
        return {
            "flight_key": flight_key,
            "aircraft_key": 1,
            "snapshot_time": at(minutes),
            "on_ground": on_ground,
        }

    def process_and_get_events(*positions):
        publish_and_process(
            warehouse, FACT_FLIGHTS, takeoffs.start_ground_events, *positions
        )
        return values(
            takeoffs.ground_events(warehouse),
            "event_time",
            "event_type",
            "previous_time",
            "flight_key",
        )

    assert process_and_get_events(
        make_position(1, 0, True), make_position(9, 5, False)
    ) == [(at(5), "takeoff", at(0), 9)]
    assert process_and_get_events(make_position(8, 5, True)) == []
    assert process_and_get_events(
        make_position(10, 5, False),
        make_position(11, 20, False),
        make_position(12, 36, True),
    ) == [(at(20), "takeoff", at(5), 11)]


def fetch(staging_id, flight_number, delay):
    time_fields = {"scheduled_departure": at(10), "scheduled_arrival": at(200)}
    time_fields |= {"departure_delay": delay, "arrival_delay": delay}
    return {
        "id": staging_id,
        "flight_number": flight_number,
        "departure_iata": "cdg",
        "arrival_iata": "GVA",
        **time_fields,
    }


def test_on_time_flights_clear_alert_but_duplicates_do_not(warehouse, crash_once_at):
    def process_and_get_alerts(*staging_rows):
        publish_and_process(
            warehouse, STG_FLIGHTS, airports.start_delay_alerts, *staging_rows
        )
        return values(airports.delay_alerts(warehouse))

    crash_once_at(airports.ARRIVAL_WINDOWS)
    with pytest.raises(StreamingQueryException):
        process_and_get_alerts(fetch(1, "a", 15), fetch(2, "b", 40), fetch(3, "c", 14))
    expected_alerts = [
        ("GVA", at(window_start), 4, 2, 40) for window_start in (60, 120, 180)
    ]
    assert process_and_get_alerts(fetch(4, "a", 0), fetch(5, "d", 0)) == expected_alerts
    assert process_and_get_alerts(fetch(6, "e", 0)) == []


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_airport_board_is_independent_of_stream_arrival_order(spark, warehouse, order):
    airports_df = table(
        spark,
        DIM_AIRPORTS,
        [{"iata_code": code, "icao_code": "LFPG"} for code in ("CDG", "LBG")],
    )
    observations = [
        {"airport_icao": "LFPG", "observation_time": at(30), "visibility": metres}
        for metres in (900.0, 300.0)
    ]
    batches = table(spark, STG_FLIGHTS, [fetch(1, "a", 10), fetch(2, "b", 5)]), table(
        spark, DIM_WEATHER, observations
    )
    topics = warehouse.topic(STG_FLIGHTS), warehouse.topic(DIM_WEATHER)
    for index in order:
        topics[index].publish(batches[index])
        await_queries(
            airports.start_airport_board(
                warehouse, *(topic.stream() for topic in topics), airports_df
            )
        )
    assert values(airports.airport_board(warehouse)) == [
        (1, at(0), 2, 7.5, 1, 300.0, None)
    ]


@pytest.mark.parametrize(
    ("spec", "start", "read", "query"),
    [
        (
            LIVE_FLIGHTS,
            sessions.start_aircraft_sessions,
            sessions.aircraft_sessions,
            live.stream_aircraft_sessions,
        ),
        (
            FACT_FLIGHTS,
            takeoffs.start_ground_events,
            takeoffs.ground_events,
            live.stream_takeoffs_landings,
        ),
        (
            STG_FLIGHTS,
            airports.start_delay_alerts,
            airports.delay_alerts,
            live.stream_delay_alerts,
        ),
    ],
    ids=["sessions", "takeoffs", "alerts"],
)
def test_live_view_is_independent_of_batch_boundaries(
    spark, warehouse, spec, start, read, query
):
    rows = [
        {spec.key or "place": key, **row}
        for key, row in enumerate(generate_edge_case_rows(seed=4)[spec.name])
    ]
    random.Random(4).shuffle(rows)
    if sort_column := {"fact_flights": "snapshot_time", "stg_flights": "id"}.get(
        spec.name
    ):
        rows = sorted(
            (row for row in rows if sort_column in row), key=itemgetter(sort_column)
        )
    batch_size = len(rows) // 5 + 1
    for offset in range(0, len(rows), batch_size):
        publish_and_process(warehouse, spec, start, *rows[offset : offset + batch_size])
    duckdb_conn = duckdb.connect().register(
        spec.name, table(spark, spec, rows).toArrow()
    )
    assert_tables_equal(
        read(warehouse).toArrow(),
        duckdb_conn.sql(get_equivalent_sql(query)).to_arrow_table(),
    )
