"""Test data builders. All flights, aircraft and weather reports are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.schemas import STATE_MESSAGES, TableSpec

START_TIME = datetime(2026, 12, 1)


def at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after ``START_TIME``."""
    return START_TIME + timedelta(minutes=minutes)


def make_arrow_table(schema: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from dictionaries, filling missing fields with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples."""
    columns = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        make_arrow_table(
            schema, (dict(zip(columns, row, strict=True)) for row in rows)
        ),
        schema,
    )


def table(
    spark: SparkSession, spec: TableSpec, rows: Iterable[Mapping], first_key: int = 1
) -> DataFrame:
    """Build a DataFrame with the schema of ``spec``. A missing key defaults to the row number, from ``first_key``."""
    keyed_rows = (
        {spec.key: key, **row} if spec.key else row
        for key, row in enumerate(rows, first_key)
    )
    schema = spec.ddl(with_lineage=False)
    return spark.createDataFrame(make_arrow_table(schema, keyed_rows), schema)


def make_message(
    msg_id: int,
    body: object,
    status_code: int | None = 200,
    received_at: datetime | None = None,
) -> dict:
    """Build a message envelope. The body is serialized as JSON unless it is a string or None."""
    value = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "msg_id": msg_id,
        "received_at": received_at or at(msg_id),
        "status_code": status_code,
        "value": value,
    }


def make_messages_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Build a feed DataFrame from message envelopes."""
    return table(spark, STATE_MESSAGES, rows)


def messages(spark: SparkSession, *bodies: object, first_id: int = 1) -> DataFrame:
    """Build a feed DataFrame of successful responses with consecutive IDs, one minute apart."""
    return make_messages_df(
        spark,
        *(make_message(msg_id, body) for msg_id, body in enumerate(bodies, first_id)),
    )


def flight(
    number: str | None = "1",
    scheduled: str | None = "2026-12-01T10:00:00+00:00",
    origin: str | None = "CDG",
    destination: str | None = "GVA",
    airline: tuple[str | None, str | None] = ("QA", "Quartz Air"),
    **overrides: object,
) -> dict:
    """Build a flight record in the schedule feed's format."""
    return {
        "flight_date": "2026-12-01",
        "flight_status": "scheduled",
        "flight": {"number": number},
        "airline": {"iata": airline[0], "name": airline[1]},
        "aircraft": {"icao24": "AB0001"},
        "departure": {"iata": origin, "scheduled": scheduled},
        "arrival": {"iata": destination},
        **overrides,
    }


def make_schedule_response(*flights: object) -> dict:
    """Build a schedule feed response."""
    return {"data": list(flights)}


def state(
    icao24: str | None = "ab0001",
    callsign: str | None = "QA1     ",
    longitude: object = 4.0,
    latitude: object = 47.0,
    on_ground: object = False,
) -> list:
    """Build an aircraft state vector."""
    return [
        icao24,
        callsign,
        "Nowhere",
        0,
        0,
        longitude,
        latitude,
        9000.5,
        on_ground,
        230,
        [1, 2],
    ]


def make_state_response(*states: object) -> dict:
    """Build a state feed response."""
    return {"states": list(states)}


def make_weather_response(
    station: str | None = "LFPG",
    time: str | None = "2026-12-01T10:00:00Z",
    **measures: object,
) -> dict:
    """Build a weather feed response."""
    defaults = {
        "temperature": 8,
        "altimeter": 1015,
        "wind_speed": 10,
        "wind_direction": 240,
        "visibility": 9999,
    }
    readings = {name: {"value": value} for name, value in (defaults | measures).items()}
    return {"station": station, "time": {"dt": time}, "raw": "TEST", **readings}


def values(rows: DataFrame, *columns: str) -> list:
    """Collect the sorted values of one column, or sorted tuples of several (all by default). Nulls sort first."""
    collected = [
        tuple(row) for row in (rows.select(*columns) if columns else rows).collect()
    ]
    collected.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in collected] if len(columns) == 1 else collected
