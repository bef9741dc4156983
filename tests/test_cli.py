"""End-to-end tests for the command-line interface."""

from __future__ import annotations
from skyledger.cli import main
from skyledger.schemas import (
    DIM_WEATHER,
    FACT_FLIGHTS,
    LIVE_FLIGHTS,
    STG_FLIGHTS,
    STG_WEATHER,
)
from tests.builders import (
    flight,
    messages,
    make_schedule_response,
    make_weather_response,
    make_state_response,
    state,
    table,
    values,
)


def test_run_ingests_new_landing_files_incrementally(spark, warehouse, tmp_path):
    def write_landing_file(feed, msg_id, body):
        messages(spark, body, first_id=msg_id).write.mode("append").parquet(
            f"{tmp_path}/landing/{feed}.parquet"
        )

    command = ["run", warehouse.folder.uri, f"{tmp_path}/landing", "--airport", "any"]
    main(["create", warehouse.folder.uri])
    assert main(command) == 1
    write_landing_file(
        "flight_responses", 1, make_schedule_response(flight(destination="LHR"))
    )
    write_landing_file("state_messages", 1, make_state_response(state()))
    assert main(command) == 0
    write_landing_file("state_messages", 2, make_state_response(state()))
    write_landing_file("weather_messages", 1, make_weather_response())
    assert main([*command, "--build"]) == 0

    counts = [
        warehouse.read(spec).count()
        for spec in (STG_FLIGHTS, LIVE_FLIGHTS, FACT_FLIGHTS, STG_WEATHER)
    ]
    assert counts == [1, 2, 3, 1]
    assert main(["check", warehouse.folder.uri]) == 0


def test_batch_commands_forward_options(spark, warehouse, tmp_path, capsys):
    location = warehouse.folder.uri
    responses_path = str(tmp_path / "responses")
    messages(
        spark, make_schedule_response(flight(destination="LHR"), flight("2"))
    ).write.parquet(responses_path)
    assert [main([command, location]) for command in ("check", "create", "check")] == [
        1,
        0,
        0,
    ]
    main(
        [
            "stage-flights",
            location,
            responses_path,
            "--airport",
            "LHR",
            "--load",
            "monday",
        ]
    )
    assert "stored=1, rejected=0" in capsys.readouterr().out
    main(["build-dimensions", location])
    for _ in range(2):
        main(["build-facts", location, "--distance-km", "200"])
    main(["maintain", location])
    assert values(warehouse.read(FACT_FLIGHTS), "estimated_co2_kg") == [30]
    main(["superseded", location])
    assert f"{location}/fact_flights/v00000000" in capsys.readouterr().out.splitlines()


def test_appending_orphan_row_fails_and_writes_nothing(spark, warehouse, tmp_path):
    main(["create", warehouse.folder.uri])
    for date_key, exit_code in [(19990101, 1), (20270101, 0)]:
        spark.sql(f"SELECT {date_key} AS date_key").write.parquet(
            f"{tmp_path}/{date_key}"
        )
        assert (
            main(
                [
                    "append",
                    warehouse.folder.uri,
                    "fact_flights",
                    f"{tmp_path}/{date_key}",
                ]
            )
            == exit_code
        )
    assert values(warehouse.read(FACT_FLIGHTS), "flight_key", "date_key") == [
        (1, 20270101)
    ]


def test_invalid_data_returns_nonzero_exit_code(spark, warehouse):
    warehouse.table(DIM_WEATHER).append(
        table(spark, DIM_WEATHER, [{"airport_key": 9, "temperature": 1e9}])
    )
    assert [
        main([command, warehouse.folder.uri]) for command in ("check", "clean-weather")
    ] == [1, 1]


def test_lists_and_runs_queries(spark, sample_data, tmp_path, capsys):
    main(["queries"])
    assert "airline_punctuality" in capsys.readouterr().out
    main(
        [
            "query",
            "load_row_counts",
            str(sample_data / "sf0.001"),
            "--output",
            str(tmp_path / "counts"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "counts")).count() == 8
