"""Schemas for the warehouse tables and the message envelope shared by all feeds."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


def parse_varchar_length(sql_type: str) -> int | None:
    """Return the ``n`` of ``varchar(n)``, or None for any other type."""
    match = re.fullmatch(r"varchar\((\d+)\)", sql_type)
    return int(match[1]) if match else None


@dataclass(frozen=True)
class TableSpec:
    """A table's name and schema.

    ``varchar(n)`` columns are stored as plain strings, and their length is validated on load. ``key`` names the
    surrogate key. ``lineage`` columns record a row's source and are not part of the published table.
    Compacted files are sorted by ``ranged_by``, so that a filter on those columns can skip most files.
    """

    name: str
    columns: Mapping[str, str]
    key: str | None = None
    lineage: Mapping[str, str] = field(default_factory=dict)
    ranged_by: tuple[str, ...] = ()

    @property
    def stored_types(self) -> dict[str, str]:
        """Spark type of every stored column, including lineage columns."""
        declared_types = {**self.columns, **self.lineage}
        return {
            name: "string" if parse_varchar_length(dtype) else dtype
            for name, dtype in declared_types.items()
        }

    def pick(self, *names: str) -> dict[str, str]:
        """Return the definitions of the given columns, for use in a derived table's schema."""
        return {name: self.columns[name] for name in names}

    def ddl(self, with_lineage: bool = True) -> str:
        """Return the schema as a Spark DDL string."""
        types = self.stored_types
        return ", ".join(
            f"`{name}` {types[name]}"
            for name in (types if with_lineage else self.columns)
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Project and cast ``df`` to the stored schema, filling missing columns with typed nulls."""
        input_columns = {name: f"`{name}`" for name in df.columns}
        return df.selectExpr(
            *(
                f"CAST({input_columns.get(name, 'NULL')} AS {dtype}) AS `{name}`"
                for name, dtype in self.stored_types.items()
            )
        )


# A raw HTTP response or topic message: arrival order, processing time, HTTP status and body.
ENVELOPE_COLUMNS = {
    "msg_id": "bigint",
    "received_at": "timestamp_ntz",
    "status_code": "int",
    "value": "string",
}

FLIGHT_RESPONSES = TableSpec("flight_responses", ENVELOPE_COLUMNS)
STATE_MESSAGES = TableSpec("state_messages", ENVELOPE_COLUMNS)
WEATHER_MESSAGES = TableSpec("weather_messages", ENVELOPE_COLUMNS)
FEED_TABLES = (FLIGHT_RESPONSES, STATE_MESSAGES, WEATHER_MESSAGES)

REJECTED_MESSAGES = TableSpec(
    "rejected_messages", {"reason": "string", **ENVELOPE_COLUMNS}
)

STG_FLIGHTS = TableSpec(
    "stg_flights",
    {
        "id": "bigint",
        "ingestion_date": "timestamp_ntz",
        "flight_date": "date",
        "flight_number": "varchar(20)",
        "airline_name": "varchar(100)",
        "airline_iata": "varchar(5)",
        "aircraft_icao24": "varchar(10)",
        "departure_iata": "varchar(5)",
        "arrival_iata": "varchar(5)",
        "scheduled_departure": "timestamp_ntz",
        "actual_departure": "timestamp_ntz",
        "scheduled_arrival": "timestamp_ntz",
        "actual_arrival": "timestamp_ntz",
        "departure_delay": "int",
        "arrival_delay": "int",
        "status": "varchar(30)",
    },
    key="id",
    lineage={"msg_id": "bigint", "flight_index": "int"},
)

STG_WEATHER = TableSpec(
    "stg_weather",
    {
        "id": "bigint",
        "airport_icao": "varchar(4)",
        "observation_time": "timestamp_ntz",
        "temperature": "decimal(5,2)",
        "wind_speed_kmh": "decimal(6,2)",
        "visibility_km": "decimal(6,2)",
    },
    key="id",
    lineage={"weather_key": "bigint", "msg_id": "bigint"},
)

DIM_AIRPORTS = TableSpec(
    "dim_airports",
    {
        "airport_key": "bigint",
        "iata_code": "varchar(10)",
        "icao_code": "varchar(10)",
        "airport_name": "varchar(100)",
        "city": "varchar(100)",
        "country": "varchar(100)",
        "latitude": "double",
        "longitude": "double",
        "elevation": "int",
        "timezone": "varchar(50)",
    },
    key="airport_key",
)

DIM_AIRLINES = TableSpec(
    "dim_airlines",
    {
        "airline_key": "bigint",
        "iata_code": "varchar(10)",
        "icao_code": "varchar(10)",
        "airline_name": "varchar(100)",
        "callsign": "varchar(50)",
        "country": "varchar(100)",
    },
    key="airline_key",
)

DIM_AIRCRAFT = TableSpec(
    "dim_aircraft",
    {
        "aircraft_key": "bigint",
        "icao24": "varchar(20)",
        "registration": "varchar(20)",
        "model": "varchar(50)",
        "manufacturer": "varchar(50)",
        "aircraft_type": "varchar(50)",
        "engine_type": "varchar(30)",
        "first_seen": "timestamp_ntz",
        "last_seen": "timestamp_ntz",
        "callsign": "string",
    },
    key="aircraft_key",
)

DIM_WEATHER = TableSpec(
    "dim_weather",
    {
        "weather_key": "bigint",
        "airport_key": "bigint",
        "weather_source": "varchar(30)",
        "observation_time": "timestamp_ntz",
        "temperature": "double",
        "pressure": "double",
        "humidity": "double",
        "wind_speed": "double",
        "wind_direction": "int",
        "visibility": "double",
        "cloud_cover": "varchar(30)",
        "metar": "string",
        "airport_icao": "varchar(4)",
    },
    key="weather_key",
    ranged_by=("observation_time", "weather_key"),
    lineage={"msg_id": "bigint"},
)

DIM_DATE = TableSpec(
    "dim_date",
    {
        "date_key": "bigint",
        "full_date": "date",
        "year": "int",
        "quarter": "int",
        "month": "int",
        "month_name": "varchar(20)",
        "week": "int",
        "day": "int",
        "weekday_number": "int",
        "weekday_name": "varchar(20)",
        "day_of_year": "int",
        "hour": "int",
        "minute": "int",
        "is_weekend": "boolean",
        "season": "varchar(20)",
        "is_holiday": "boolean",
    },
    key="date_key",
)

# Mixed grain: schedule rows (snapshot_time null) and position rows. Columns specific to one are null in the other.
FACT_FLIGHTS = TableSpec(
    "fact_flights",
    {
        "flight_key": "bigint",
        "flight_number": "varchar(20)",
        "flight_status": "varchar(30)",
        "departure_airport_key": "bigint",
        "arrival_airport_key": "bigint",
        "departure_weather_key": "bigint",
        "arrival_weather_key": "bigint",
        "airline_key": "bigint",
        "aircraft_key": "bigint",
        "date_key": "bigint",
        "scheduled_departure": "timestamp_ntz",
        "actual_departure": "timestamp_ntz",
        "departure_delay_min": "int",
        "arrival_delay_min": "int",
        "latitude": "double",
        "longitude": "double",
        "altitude": "double",
        "velocity": "double",
        "on_ground": "boolean",
        "flight_date": "date",
        "distance_km": "double",
        "flight_duration_min": "int",
        "estimated_co2_kg": "decimal(10,2)",
        "predicted_delay_min": "int",
        "prediction_probability": "decimal(5,2)",
        "prediction_model": "varchar(30)",
        "prediction_timestamp": "timestamp_ntz",
        "snapshot_time": "timestamp_ntz",
    },
    key="flight_key",
    lineage={
        "staging_id": "bigint",
        "msg_id": "bigint",
        "flight_index": "int",
        "state_index": "int",
        "copies_removed": "bigint",
    },
)

LIVE_FLIGHTS = TableSpec(
    "live_flights",
    {
        "snapshot_time": "timestamp_ntz",
        "flights_count": "int",
        "states": "array<struct<icao24: string, callsign: string, longitude: double, latitude: double, "
        "baro_altitude: double, velocity: double, on_ground: boolean>>",
    },
    lineage={"msg_id": "bigint", "copies_removed": "bigint"},
)

# Downloaded datasets: historical flight CSV files (one row per line) and full tracks (one position per minute).
HISTORY_LINES = TableSpec(
    "history_lines",
    {"line_id": "bigint", "file_name": "string", "value": "string"},
    key="line_id",
)
TRACK_POSITIONS = TableSpec(
    "track_positions",
    FACT_FLIGHTS.pick(
        "flight_key",
        "aircraft_key",
        "snapshot_time",
        "latitude",
        "longitude",
        "altitude",
        "velocity",
        "on_ground",
    ),
    key="flight_key",
)
DOWNLOADED_TABLES = (HISTORY_LINES, TRACK_POSITIONS)

DIMENSION_TABLES = (DIM_AIRPORTS, DIM_AIRLINES, DIM_AIRCRAFT, DIM_WEATHER, DIM_DATE)
# Excludes the cleaned weather table, which is rebuilt from the weather dimension.
PRIMARY_TABLES = (STG_FLIGHTS, *DIMENSION_TABLES, FACT_FLIGHTS, LIVE_FLIGHTS)
WAREHOUSE_TABLES = (*PRIMARY_TABLES, STG_WEATHER)
