"""Reports on punctuality, traffic and weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import punctuality, traffic, weather
from skyledger.queries.common import (
    CODED_FLIGHTS_SQL,
    CURRENT_FLIGHTS_SQL,
    DISTINCT_REPORTS_SQL,
    VALID_POINT_SQL,
    read_tables,
    create_scratch_warehouse,
)
from skyledger.schemas import (
    DIM_AIRLINES,
    DIM_AIRPORTS,
    DIM_WEATHER,
    FACT_FLIGHTS,
    LIVE_FLIGHTS,
    STG_FLIGHTS,
)
from skyledger.sources.dataset import read_table

_CURRENT_FACTS_SQL = """current_facts AS (
    SELECT * FROM fact_flights WHERE snapshot_time ISNULL AND flight_number NOTNULL AND scheduled_departure NOTNULL
    QUALIFY flight_key = max(flight_key) OVER (PARTITION BY flight_number, scheduled_departure))"""


def airline_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly flight counts, cancellations and punctuality per airline."""
    return punctuality.compute_monthly_punctuality(
        *read_tables(spark, data_dir, FACT_FLIGHTS, DIM_AIRLINES)
    )


AIRLINE_PUNCTUALITY_SQL = f"""WITH {_CURRENT_FACTS_SQL}
SELECT airline_key, date_trunc('month', scheduled_departure)::DATE AS month_start, airline_name, count(*) AS flights,
    count(*) FILTER (flight_status = 'cancelled') AS cancelled, count(departure_delay_min) AS measured,
    avg((departure_delay_min < 15)::INT) AS on_time_share, avg(departure_delay_min) AS mean_delay_min
FROM current_facts JOIN dim_airlines USING (airline_key) GROUP BY ALL"""


def worst_inbound_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three origins with the highest mean arrival delay for each airport."""
    return punctuality.find_most_delayed_routes(
        read_table(spark, data_dir, STG_FLIGHTS)
    )


WORST_INBOUND_ROUTES_SQL = f"""WITH {CURRENT_FLIGHTS_SQL},
routes AS (
    SELECT arrival_iata, departure_iata, count(arrival_delay) AS flights, avg(arrival_delay) AS mean_delay_min,
        median(arrival_delay) AS median_delay_min
    FROM current_flights WHERE arrival_iata NOTNULL AND departure_iata NOTNULL GROUP BY ALL HAVING flights >= 5)
SELECT arrival_iata,
    row_number() OVER (PARTITION BY arrival_iata ORDER BY mean_delay_min DESC, flights DESC, departure_iata)::INT
        AS place,
    departure_iata, flights, mean_delay_min, median_delay_min
FROM routes QUALIFY place <= 3"""


def airline_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's daily mean departure delay and its seven-day rolling mean."""
    return punctuality.compute_delay_trend(read_table(spark, data_dir, STG_FLIGHTS))


AIRLINE_DELAY_TREND_SQL = f"""WITH {CURRENT_FLIGHTS_SQL}
SELECT DISTINCT airline_iata, scheduled_departure::DATE AS departure_date,
    count(*) OVER one_day AS flights, avg(departure_delay) OVER one_day AS mean_delay_min,
    count(*) OVER seven_days AS flights_7d, avg(departure_delay) OVER seven_days AS mean_delay_7d
FROM current_flights WHERE airline_iata NOTNULL AND departure_delay NOTNULL
WINDOW one_day AS (PARTITION BY airline_iata, departure_date),
    seven_days AS (PARTITION BY airline_iata ORDER BY departure_date RANGE INTERVAL 6 DAY PRECEDING)"""


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper percentiles of arrival delay per airport."""
    return punctuality.compute_delay_percentiles(
        read_table(spark, data_dir, STG_FLIGHTS)
    )


def co2_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return estimated CO2 by departure country, airport and airline, with subtotals."""
    return traffic.rollup_co2_by_origin(
        *read_tables(spark, data_dir, FACT_FLIGHTS, DIM_AIRPORTS, DIM_AIRLINES)
    )


CO2_ROLLUP_SQL = f"""WITH {_CURRENT_FACTS_SQL},
flights AS (
    SELECT coalesce(p.country, 'unknown') AS c, coalesce(p.iata_code, 'unknown') AS p,
        coalesce(l.iata_code, 'unknown') AS l,
        coalesce(estimated_co2_kg, 0) AS kg
    FROM current_facts LEFT JOIN dim_airports p ON airport_key = departure_airport_key
    LEFT JOIN dim_airlines l USING (airline_key)
    WHERE flight_status IS DISTINCT FROM 'cancelled')
SELECT CASE WHEN c ISNULL THEN 'total' WHEN p ISNULL THEN 'country' WHEN l ISNULL THEN 'airport'
        ELSE 'airline' END AS level,
    coalesce(c, 'all') AS country, coalesce(p, 'all') AS airport, coalesce(l, 'all') AS airline, count(*) AS flights,
    sum(kg)::DECIMAL(20, 2) AS co2_kg
FROM flights GROUP BY ROLLUP (c, p, l) HAVING count(*) > 0"""


def airport_hourly_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures and arrivals per airport and hour, flagging each day's peak hour."""
    return traffic.count_hourly_movements(read_table(spark, data_dir, STG_FLIGHTS))


AIRPORT_HOURLY_MOVEMENTS_SQL = f"""WITH {CURRENT_FLIGHTS_SQL},
movements AS (
    SELECT departure_iata AS airport, coalesce(actual_departure, scheduled_departure) AS t, true AS departs
    FROM operated_flights
    UNION ALL SELECT arrival_iata, coalesce(actual_arrival, scheduled_arrival), false FROM operated_flights)
SELECT airport, date_trunc('hour', t) AS hour_start, count(*) FILTER (departs) AS departures,
    count(*) FILTER (NOT departs) AS arrivals,
    row_number() OVER (PARTITION BY airport, hour_start::DATE ORDER BY count(*) DESC, hour_start) = 1 AS is_peak
FROM movements WHERE airport NOTNULL AND t NOTNULL GROUP BY airport, hour_start"""


def approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for at least 0.2% of the rows in the schedule feed."""
    return traffic.find_busiest_routes(read_table(spark, data_dir, STG_FLIGHTS))


APPROX_BUSIEST_ROUTES_SQL = f"""WITH {CODED_FLIGHTS_SQL}
SELECT departure_iata, arrival_iata, count(*) AS estimated_rows
FROM coded_flights WHERE departure_iata NOTNULL AND arrival_iata NOTNULL
GROUP BY departure_iata, arrival_iata QUALIFY 500 * count(*) >= sum(count(*)) OVER ()"""


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch of distinct aircraft per airport and day, then return daily and weekly estimates from them."""
    sketch_table = create_scratch_warehouse(spark, data_dir).table(
        traffic.FLEET_SKETCHES
    )
    sketch_table.append(
        traffic.build_daily_fleet_sketches(read_table(spark, data_dir, STG_FLIGHTS))
    )
    return traffic.estimate_fleet_sizes(sketch_table.read())


def traffic_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate airborne traffic by day and half-degree grid cell."""
    return traffic.build_density_grid(read_table(spark, data_dir, LIVE_FLIGHTS))


TRAFFIC_DENSITY_GRID_SQL = f"""
SELECT snapshot_time::DATE AS snapshot_date, floor(2 * latitude)::INT AS cell_row,
    floor(2 * longitude)::INT AS cell_column,
    count(*) AS positions, count(DISTINCT lower(icao24)) AS aircraft, max(baro_altitude) AS max_altitude
FROM (SELECT snapshot_time, unnest(states, recursive := true) FROM (SELECT DISTINCT * FROM live_flights))
WHERE NOT on_ground AND {VALID_POINT_SQL} GROUP BY ALL"""


def station_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weather by station and day, in metric units."""
    return weather.aggregate_daily_weather(read_table(spark, data_dir, DIM_WEATHER))


STATION_DAILY_WEATHER_SQL = f"""WITH {DISTINCT_REPORTS_SQL},
counted AS (
    SELECT *, observation_time::DATE AS observation_date,
        count(wind_direction) OVER (PARTITION BY airport_icao, observation_date, wind_direction) AS alike
    FROM distinct_reports)
SELECT airport_icao, observation_date, count(*) AS reports, min(temperature) AS min_temperature,
    max(temperature) AS max_temperature, avg(wind_speed) * 1.852 AS mean_wind_kmh,
    min(visibility) / 1000 AS min_visibility_km,
    first(wind_direction ORDER BY alike DESC, wind_direction) AS prevailing_direction
FROM counted GROUP BY ALL"""


def weather_report_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps of more than an hour between each station's consecutive reports."""
    return weather.find_report_gaps(read_table(spark, data_dir, DIM_WEATHER))


WEATHER_REPORT_GAPS_SQL = f"""WITH {DISTINCT_REPORTS_SQL}
SELECT airport_icao, lag(observation_time) OVER (PARTITION BY airport_icao ORDER BY observation_time) AS gap_start,
    observation_time AS gap_end, date_sub('minute', gap_start, gap_end) AS gap_minutes
FROM distinct_reports QUALIFY gap_end > gap_start + INTERVAL 60 MINUTE"""


def low_visibility_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's fog episodes with the number of departures scheduled during each."""
    reports, staging, airports = read_tables(
        spark, data_dir, DIM_WEATHER, STG_FLIGHTS, DIM_AIRPORTS
    )
    return weather.with_departure_counts(
        weather.find_fog_episodes(reports), staging, airports
    )


LOW_VISIBILITY_EPISODES_SQL = f"""WITH {DISTINCT_REPORTS_SQL}, {CURRENT_FLIGHTS_SQL},
foggy AS (
    SELECT *, lag(visibility) OVER station < 1000
        AND observation_time <= lag(observation_time) OVER station + INTERVAL 60 MINUTE AS goes_on
    FROM distinct_reports WHERE visibility NOTNULL
    WINDOW station AS (PARTITION BY airport_icao ORDER BY observation_time) QUALIFY visibility < 1000),
numbered AS (
    SELECT *,
        count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY airport_icao ORDER BY observation_time) AS episode
    FROM foggy),
episodes AS (
    SELECT airport_icao, min(observation_time) AS started, max(observation_time) AS ended, count(*) AS reports,
        min(visibility) AS min_visibility_m
    FROM numbered GROUP BY airport_icao, episode)
SELECT *, (SELECT count(*) FROM current_flights JOIN dim_airports ON iata_code = departure_iata
    WHERE icao_code = airport_icao AND scheduled_departure BETWEEN started AND ended) AS departures
FROM episodes"""


def delay_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate departure delays by visibility and wind band at the departure airport."""
    return weather.aggregate_delays_by_weather(
        *read_tables(spark, data_dir, STG_FLIGHTS, DIM_AIRPORTS, DIM_WEATHER)
    )


DELAY_BY_WEATHER_SQL = f"""WITH {DISTINCT_REPORTS_SQL}, {CURRENT_FLIGHTS_SQL},
matched AS (
    SELECT departure_delay, visibility, wind_speed
    FROM current_flights LEFT JOIN dim_airports ON iata_code = departure_iata
    LEFT JOIN distinct_reports ON airport_icao = icao_code
        AND observation_time BETWEEN scheduled_departure - INTERVAL 3 HOUR AND scheduled_departure
    WHERE departure_delay NOTNULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY observation_time DESC) = 1)
SELECT CASE WHEN visibility ISNULL THEN 'unknown' WHEN visibility < 1000 THEN 'poor' WHEN visibility < 5000 THEN 'fair'
        ELSE 'good' END AS visibility_band,
    CASE WHEN wind_speed ISNULL THEN 'unknown' WHEN wind_speed < 10 THEN 'light' WHEN wind_speed < 20 THEN 'moderate'
        ELSE 'strong' END AS wind_band,
    count(*) AS flights, avg(departure_delay) AS mean_delay_min, avg((departure_delay >= 15)::INT) AS late_share
FROM matched GROUP BY ALL"""
