"""Batch load queries that run against a scratch warehouse and read back the result."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, substring_index

from skyledger.feeds.envelope import HTTP_OK
from skyledger.feeds.flights import FLIGHT_FIELD_PATHS
from skyledger.feeds.states import (
    validate_snapshots,
    explode_states,
    filter_states_in_box,
)
from skyledger.operators.lookup import lookup
from skyledger.operators.reuse import materialize
from skyledger.operators.together import run_concurrently
from skyledger.plans import (
    dates,
    dimensions,
    history,
    positions,
    provision,
    schedules,
    staging,
    triage,
    weather,
)
from skyledger.plans.export import export_warehouse
from skyledger.quality.audits import profile_fact_columns
from skyledger.queries.common import (
    CALENDAR_SQL,
    LOAD_BOUNDARIES,
    METRIC_WEATHER_SQL,
    SCHEDULE_FACTS_SQL,
    SENT_REPORTS_SQL,
    SENT_STATES_SQL,
    read_feeds,
    create_scratch_warehouse,
    split_by_ingestion,
    staged_flights_sql,
)
from skyledger.schemas import (
    DIM_AIRCRAFT,
    DIM_AIRLINES,
    DIM_AIRPORTS,
    DIM_DATE,
    DIM_WEATHER,
    FACT_FLIGHTS,
    FLIGHT_RESPONSES,
    HISTORY_LINES,
    PRIMARY_TABLES,
    STATE_MESSAGES,
    STG_FLIGHTS,
    STG_WEATHER,
    WAREHOUSE_TABLES,
    WEATHER_MESSAGES,
    TableSpec,
)
from skyledger.sources.databases import Database, DocumentFiles, embedded_database
from skyledger.sources.dataset import read_table
from skyledger.sources.files import create_scratch_dir
from skyledger.sources.warehouse import Warehouse

EXPORT_URL_SETTING = "spark.skyledger.export.url"


def _read_facts_with_codes(warehouse: Warehouse) -> DataFrame:
    return schedules.with_dimension_codes(
        *map(warehouse.read, (FACT_FLIGHTS, DIM_AIRPORTS, DIM_AIRLINES))
    )


def flights_to_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw schedule responses into an empty warehouse; return the facts joined to their dimensions."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    schedules.load_flights(warehouse, read_table(spark, data_dir, FLIGHT_RESPONSES))
    return _read_facts_with_codes(warehouse).select(
        "msg_id",
        "flight_index",
        "flight_number",
        "flight_status",
        "departure_iata",
        "arrival_iata",
        "airline_iata",
        "airline_name",
        "scheduled_departure",
        "actual_departure",
        "departure_delay_min",
        "estimated_co2_kg",
    )


FLIGHTS_TO_STAR_SCHEMA_SQL = f"""WITH {staged_flights_sql("arrival_iata = 'GVA'")},
airlines AS (
    SELECT airline_iata, first(airline_name ORDER BY msg_id, flight_index) AS airline_name
    FROM staged WHERE airline_name NOTNULL GROUP BY ALL)
SELECT msg_id, flight_index, flight_number, status AS flight_status, departure_iata, arrival_iata, a.airline_iata,
    a.airline_name, scheduled_departure, actual_departure, departure_delay AS departure_delay_min,
    60::DECIMAL(10, 2) AS estimated_co2_kg
FROM staged s LEFT JOIN airlines a ON a.airline_iata = s.airline_iata"""


def stage_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append hub airport arrivals from the raw responses to staging; return the new rows."""
    warehouse = create_scratch_warehouse(spark, data_dir, STG_FLIGHTS)
    staging.stage_flights(warehouse, read_table(spark, data_dir, FLIGHT_RESPONSES))
    return (
        warehouse.table(STG_FLIGHTS)
        .read_loaded()
        .select(*STG_FLIGHTS.lineage, *STG_FLIGHTS.columns)
    )


STAGE_FLIGHTS_SQL = (
    f"""WITH {staged_flights_sql("arrival_iata = 'GVA'")} SELECT * FROM staged"""
)


def build_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new airport, airline and aircraft dimension members from staging; return existing and new members."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, STG_FLIGHTS, DIM_AIRPORTS, DIM_AIRLINES, DIM_AIRCRAFT
    )
    dimensions.build_dimensions(warehouse)
    dimension_configs = [
        ("airport", dimensions.AIRPORTS, "airport_name"),
        ("airline", dimensions.AIRLINES, "airline_name"),
        ("aircraft", dimensions.AIRCRAFT, "model"),
    ]
    member_dfs = (
        warehouse.read(dimension.spec).select(
            lit(name).alias("dimension"),
            col(dimension.code).alias("code"),
            col(dimension.spec.key).alias("member_key"),
            col(label_column).alias("label"),
            (col("load_no") > 0).alias("is_new"),
        )
        for name, dimension, label_column in dimension_configs
    )
    return reduce(DataFrame.unionByName, member_dfs)


BUILD_DIMENSIONS_SQL = """WITH stored AS (
    SELECT 'airport' AS dimension, iata_code AS code, airport_name AS label FROM dim_airports
    UNION ALL SELECT 'airline', iata_code, airline_name FROM dim_airlines
    UNION ALL SELECT 'aircraft', icao24, model FROM dim_aircraft),
candidates AS (
    SELECT 'airport' AS dimension, upper(unnest([departure_iata, arrival_iata])) AS code, 'Unknown Airport' AS label
    FROM stg_flights
    UNION SELECT 'airline', upper(airline_iata), arg_min(airline_name, id) FROM stg_flights
        WHERE airline_name NOTNULL GROUP BY ALL
    UNION SELECT 'aircraft', lower(aircraft_icao24), 'Unknown Model' FROM stg_flights)
SELECT *, false AS is_new FROM stored
UNION ALL SELECT *, true FROM candidates ANTI JOIN stored USING (dimension, code) WHERE code NOTNULL"""


def build_schedule_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a fact for every staging row; return the new facts."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, STG_FLIGHTS, DIM_AIRPORTS, DIM_AIRLINES, FACT_FLIGHTS
    )
    schedules.build_schedule_facts(warehouse)
    return (
        warehouse.table(FACT_FLIGHTS)
        .read_loaded()
        .select(
            "staging_id",
            "flight_key",
            "flight_number",
            "flight_status",
            "departure_airport_key",
            "arrival_airport_key",
            "airline_key",
            "scheduled_departure",
            "actual_departure",
            "departure_delay_min",
            "estimated_co2_kg",
        )
    )


BUILD_SCHEDULE_FACTS_SQL = f"WITH {SCHEDULE_FACTS_SQL} SELECT * FROM schedule_facts"


def incremental_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append staging rows in three batches, incrementally loading the star schema after each; return the facts."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    for batch_df in split_by_ingestion(
        read_table(spark, data_dir, STG_FLIGHTS), *LOAD_BOUNDARIES
    ):
        warehouse.table(STG_FLIGHTS).append(batch_df, keep_empty=True)
        schedules.load_new_staging(warehouse)
    staging_load_no = substring_index("load_name", "-", -1).cast("int").alias("load_no")
    return _read_facts_with_codes(warehouse).select(
        "staging_id",
        staging_load_no,
        "departure_iata",
        "arrival_iata",
        "airline_iata",
        "airline_name",
    )


INCREMENTAL_STAR_LOAD_SQL = """WITH staged AS (
    SELECT *, 1 + (ingestion_date >= '2026-12-10')::INT + (ingestion_date >= '2026-12-20')::INT AS load_no
    FROM stg_flights),
airlines AS (
    SELECT upper(airline_iata) AS code, min(load_no) AS created, first(airline_name ORDER BY load_no, id) AS name
    FROM staged WHERE airline_name NOTNULL GROUP BY ALL)
SELECT id AS staging_id, load_no, upper(departure_iata) AS departure_iata, upper(arrival_iata) AS arrival_iata,
    code AS airline_iata, name AS airline_name
FROM staged LEFT JOIN airlines ON code = upper(airline_iata) AND created <= load_no"""


def clean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the cleaned weather table in metric units and return it."""
    warehouse = create_scratch_warehouse(spark, data_dir, DIM_WEATHER)
    weather.clean_weather(warehouse)
    return warehouse.read(STG_WEATHER).select("weather_key", *STG_WEATHER.columns)


CLEAN_WEATHER_SQL = f"SELECT weather_key, airport_icao, observation_time, {METRIC_WEATHER_SQL} FROM dim_weather"


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provision and seed a warehouse twice to exercise idempotency; return each table's column and row counts."""
    location = create_scratch_dir(spark, "warehouse").uri
    seed_tables = {
        spec.name: read_table(spark, data_dir, spec) for spec in PRIMARY_TABLES
    }
    provision.create_warehouse(spark, location, seed_tables)
    warehouse = provision.create_warehouse(spark, location, seed_tables)

    def get_table_stats(spec: TableSpec) -> DataFrame:
        table_df = spark.read.parquet(*warehouse.table(spec).data_folders())
        column_count = lit(len(spec.columns.keys() & table_df.columns))
        return table_df.agg(lit(spec.name), column_count, count("*")).toDF(
            "table_name", "column_count", "row_count"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(get_table_stats, spec) for spec in WAREHOUSE_TABLES)
        ),
    )


CREATE_WAREHOUSE_SQL = f"""WITH {CALENDAR_SQL}
SELECT 'stg_flights' AS table_name, 16 AS column_count, count(*) AS row_count FROM stg_flights
UNION ALL SELECT 'stg_weather', 6, 0
UNION ALL SELECT 'dim_airports', 10, count(*) FROM dim_airports
UNION ALL SELECT 'dim_airlines', 6, count(*) FROM dim_airlines
UNION ALL SELECT 'dim_aircraft', 10, count(*) FROM dim_aircraft
UNION ALL SELECT 'dim_weather', 13, count(*) FROM dim_weather
UNION ALL SELECT 'dim_date', 16, count(*) FROM dim_date FULL JOIN calendar USING (full_date)
UNION ALL SELECT 'fact_flights', 28, count(*) FROM fact_flights
UNION ALL SELECT 'live_flights', 3, count(*) FROM live_flights"""


def seed_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert missing calendar dates into the date dimension; return the full dimension."""
    warehouse = create_scratch_warehouse(spark, data_dir, DIM_DATE)
    dates.seed_calendar(warehouse)
    return warehouse.read(DIM_DATE).select(
        "full_date",
        "date_key",
        "day",
        "month",
        "year",
        "quarter",
        "weekday_number",
        "is_weekend",
        "month_name",
        "week",
        "weekday_name",
    )


SEED_DATE_DIMENSION_SQL = f"""WITH {CALENDAR_SQL}
SELECT full_date, date_key, day, month, year, quarter, weekday_number, is_weekend, month_name, week, weekday_name
FROM dim_date
UNION ALL
SELECT full_date, strftime(full_date, '%Y%m%d')::BIGINT, day(full_date)::INT, month(full_date)::INT,
    year(full_date)::INT,
    quarter(full_date)::INT, isodow(full_date)::INT, isodow(full_date) > 5, monthname(full_date), NULL, NULL
FROM calendar ANTI JOIN dim_date USING (full_date)"""


def fill_seasons_and_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the date dimension, then populate each date's season and the hub airport's public holiday flag."""
    warehouse = create_scratch_warehouse(spark, data_dir, DIM_DATE)
    dates.seed_calendar(warehouse)
    dates.fill_seasons_and_holidays(warehouse)
    return warehouse.read(DIM_DATE).select(
        "date_key", "full_date", "day_of_year", "season", "is_holiday"
    )


def resolve_aircraft_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Get or create the dimension row for each aircraft in the state feed."""
    warehouse = create_scratch_warehouse(spark, data_dir, DIM_AIRCRAFT)
    states_df = explode_states(
        validate_snapshots(
            read_table(spark, data_dir, STATE_MESSAGES), require_code=True
        )
    )
    first_seen_df = materialize(dimensions.get_first_seen_aircraft(states_df))
    dimensions.insert_new_aircraft(warehouse, first_seen_df)
    return (
        warehouse.read(DIM_AIRCRAFT)
        .join(first_seen_df, "icao24", "left_semi")
        .select(
            "icao24",
            (col("load_no") > 0).alias("is_new"),
            "aircraft_key",
            "callsign",
            "first_seen",
            "model",
        )
    )


RESOLVE_AIRCRAFT_KEYS_SQL = f"""WITH {SENT_STATES_SQL},
sighted AS (
    SELECT * FROM loaded_states QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY msg_id, state_index) = 1)
SELECT icao24, aircraft_key ISNULL AS is_new, if(is_new, s.callsign, a.callsign) AS callsign,
    if(is_new, snapshot_time, first_seen) AS first_seen, model
FROM sighted s LEFT JOIN dim_aircraft a USING (icao24)"""


def resolve_date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Get or create the date dimension row for each successful state response's timestamp."""
    warehouse = create_scratch_warehouse(spark, data_dir, DIM_DATE)
    successful_df = read_table(spark, data_dir, STATE_MESSAGES).filter(
        col("status_code") == HTTP_OK
    )
    dates.add_snapshot_dates(
        warehouse, successful_df.withColumnRenamed("received_at", "snapshot_time")
    )
    response_dates_df = successful_df.select(
        col("received_at").cast("date").alias("full_date")
    ).distinct()
    return (
        warehouse.read(DIM_DATE)
        .join(response_dates_df, "full_date", "left_semi")
        .select(
            "full_date",
            "date_key",
            "year",
            "quarter",
            "month",
            "month_name",
            "week",
            "day",
            "weekday_name",
            "hour",
            "minute",
            "is_weekend",
            (col("load_no") > 0).alias("is_new"),
        )
    )


RESOLVE_DATE_KEYS_SQL = """WITH asked AS (
    SELECT received_at::DATE AS full_date, arg_min(received_at, msg_id) AS t
    FROM state_messages WHERE status_code = 200 GROUP BY ALL)
SELECT full_date, date_key, year, quarter, month, month_name, week, day, weekday_name, hour, minute, is_weekend,
    false AS is_new
FROM dim_date SEMI JOIN asked USING (full_date)
UNION ALL
SELECT full_date, strftime(t, '%Y%m%d')::BIGINT, year(t)::INT, quarter(t)::INT, month(t)::INT, monthname(t),
    week(t)::INT,
    day(t)::INT, dayname(t), hour(t)::INT, minute(t)::INT, isodow(t) > 5, true
FROM asked ANTI JOIN dim_date USING (full_date)"""


def resolve_weather_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Get or create the surrogate key for each weather report; return whether it was inserted or ignored."""
    warehouse = create_scratch_warehouse(spark, data_dir, DIM_WEATHER)
    weather.load_weather(warehouse, read_table(spark, data_dir, WEATHER_MESSAGES))
    outcomes_df = warehouse.read(weather.WEATHER_OUTCOMES).select(
        *weather.WEATHER_OUTCOMES.columns
    )
    dim_weather_df = warehouse.read(DIM_WEATHER)
    return lookup(
        outcomes_df,
        col("weather_key"),
        dim_weather_df,
        "weather_key",
        {"stored_temperature": "temperature"},
    )


RESOLVE_WEATHER_KEYS_SQL = f"""WITH {SENT_REPORTS_SQL},
stored AS (
    SELECT * FROM dim_weather QUALIFY weather_key = min(weather_key) OVER (PARTITION BY airport_icao, observation_time))
SELECT r.msg_id, airport_icao, observation_time,
    if(weather_key NOTNULL OR f.msg_id < r.msg_id, 'ignored', 'inserted') AS outcome,
    CASE WHEN weather_key NOTNULL THEN s.temperature WHEN f.msg_id NOTNULL THEN f.temperature ELSE r.temperature END
        AS stored_temperature
FROM accepted_reports r
LEFT JOIN stored s USING (airport_icao, observation_time)
LEFT JOIN first_reports f USING (airport_icao, observation_time)"""


def route_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route and store the raw responses from all feeds by outcome; return each response's classification."""
    routed_df = triage.route_responses(
        read_feeds(spark, data_dir),
        (create_scratch_dir(spark, "triage") / "responses").uri,
    )
    return routed_df.select("feed", "msg_id", "status_code", "outcome", "records")


ROUTE_RESPONSES_SQL = """WITH landed AS (
    SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS body
    FROM (SELECT 'flights' AS feed, * FROM flight_responses UNION ALL SELECT 'states', * FROM state_messages
        UNION ALL SELECT 'weather', * FROM weather_messages)),
counted AS (
    SELECT *, coalesce(CASE feed WHEN 'flights' THEN json_array_length(body, '$.data')
        WHEN 'states' THEN json_array_length(body, '$.states') ELSE 1 END, 0)::INT AS items
    FROM landed)
SELECT feed, msg_id, status_code,
    CASE WHEN feed = 'states' AND status_code = 429 THEN 'rate_limited'
        WHEN status_code IS DISTINCT FROM 200 THEN 'http_error'
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN items = 0 THEN 'empty' ELSE 'accepted' END AS outcome,
    if(outcome = 'accepted', items, 0) AS records
FROM counted"""


def filter_bounding_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aircraft states inside the corridor's bounding box."""
    states_df = filter_states_in_box(read_table(spark, data_dir, STATE_MESSAGES))
    return states_df.select(
        "msg_id", "state_index", "snapshot_time", "icao24", "latitude", "longitude"
    )


FILTER_BOUNDING_BOX_SQL = f"""WITH {SENT_STATES_SQL}
SELECT msg_id, state_index, snapshot_time, icao24, latitude, longitude
FROM sent_states WHERE latitude BETWEEN 45 AND 50 AND longitude BETWEEN 1.5 AND 7"""


def union_fact_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load schedule and position facts into one empty fact table; return non-null counts per grain and column."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, STG_FLIGHTS, DIM_AIRPORTS, DIM_AIRLINES, DIM_AIRCRAFT, DIM_DATE
    )
    schedules.build_schedule_facts(warehouse)
    positions.load_positions(warehouse, read_table(spark, data_dir, STATE_MESSAGES))
    return profile_fact_columns(warehouse.read(FACT_FLIGHTS))


UNION_FACT_GRAINS_SQL = f"""WITH {SENT_STATES_SQL}, {SCHEDULE_FACTS_SQL},
facts AS (
    SELECT * FROM fact_flights WHERE false
    UNION ALL BY NAME SELECT 1 AS flight_key, * EXCLUDE (staging_id) FROM schedule_facts
    UNION ALL BY NAME SELECT 1 AS flight_key, 1 AS aircraft_key, 1 AS date_key, snapshot_time, longitude, latitude,
        altitude, on_ground, velocity FROM loaded_states),
counts AS (
    SELECT 'schedule' AS grain, count(*) AS total_rows, count(COLUMNS(*)) FROM facts WHERE snapshot_time ISNULL
    UNION ALL SELECT 'position', count(*), count(COLUMNS(*)) FROM facts WHERE snapshot_time NOTNULL)
SELECT grain, column_name, total_rows, filled_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (grain, total_rows)) INTO NAME column_name VALUE filled_rows)"""


def import_historical_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import historical CSV lines into staging; return the new rows with their source line IDs."""
    warehouse = create_scratch_warehouse(spark, data_dir, STG_FLIGHTS)
    history.import_flight_history(
        warehouse,
        history.parse_weekly_lines(read_table(spark, data_dir, HISTORY_LINES)),
    )
    return (
        warehouse.table(STG_FLIGHTS)
        .read_loaded()
        .select("id", col("msg_id").alias("line_id"), *FLIGHT_FIELD_PATHS)
    )


_SAME_FLIGHT_ROW_SQL = " AND ".join(
    f"s.{name} IS NOT DISTINCT FROM n.{name}" for name in FLIGHT_FIELD_PATHS
)
IMPORT_HISTORICAL_FLIGHTS_SQL = rf"""WITH lines AS (
    SELECT line_id, [nullif(if(x[1] = '"', replace(x[2:-2], '""', '"'), x), '')
        FOR x IN regexp_extract_all(value || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM history_lines WHERE regexp_full_match(value || ',', '(("([^"]|"")*"|[^",]*),){{15}}')),
sound AS MATERIALIZED (
    SELECT * FROM lines WHERE true NOT IN (SELECT coalesce(unnest(
        [length(f[2]) > 5, length(f[3]) > 100, length(f[4]) > 20, length(f[5]) > 10, length(f[6]) > 5,
            length(f[7]) > 5, length(f[14]) > 30, f[1] IS DISTINCT FROM strftime(try_cast(f[1] AS DATE), '%Y-%m-%d')]
        || [t IS DISTINCT FROM strftime(try_cast(t AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
            FOR t IN [f[8], f[9], f[11], f[12]]]
        || [d NOTNULL AND (NOT regexp_full_match(d, '-?\d+(\.0)?') OR try_cast(d AS INT) ISNULL)
            FOR d IN [f[10], f[13]]]), false))),
flights AS (
    SELECT max(line_id) AS line_id, f[1]::DATE AS flight_date, f[4] AS flight_number, f[3] AS airline_name,
        upper(f[2]) AS airline_iata, f[5] AS aircraft_icao24,
        upper(f[6]) AS departure_iata, upper(f[7]) AS arrival_iata,
        f[8]::TIMESTAMP AS scheduled_departure, f[9]::TIMESTAMP AS actual_departure,
        f[11]::TIMESTAMP AS scheduled_arrival, f[12]::TIMESTAMP AS actual_arrival,
        f[10]::INT AS departure_delay, f[13]::INT AS arrival_delay, f[14] AS status
    FROM sound GROUP BY ALL)
SELECT * FROM flights n ANTI JOIN stg_flights USING (flight_number, scheduled_departure)
WHERE NOT EXISTS (SELECT 1 FROM stg_flights s WHERE {_SAME_FLIGHT_ROW_SQL})"""


def export_warehouse_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the tables over JDBC and the archive as document files; return source and target row counts.

    The target database is configured by ``spark.skyledger.export.url``. If it is unset, a local session
    falls back to an embedded database.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, *PRIMARY_TABLES)
    url = spark.conf.get(EXPORT_URL_SETTING, None)
    database = (
        Database(url)
        if url
        else embedded_database(spark, (warehouse.folder / "_database").uri)
    )
    export_results = export_warehouse(
        warehouse, database, DocumentFiles((warehouse.folder / "_documents").uri)
    )
    schema = (
        "table_name string, store string, warehouse_rows bigint, delivered_rows bigint"
    )
    return spark.createDataFrame(export_results, schema)
