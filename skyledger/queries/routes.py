"""Graph queries over the route network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import network
from skyledger.queries.common import CURRENT_FLIGHTS_SQL
from skyledger.schemas import STG_FLIGHTS
from skyledger.sources.dataset import read_table

_FLIGHT_EDGES_SQL = f"""{CURRENT_FLIGHTS_SQL},
edges AS (SELECT * FROM operated_flights WHERE departure_iata NOTNULL AND arrival_iata NOTNULL)"""


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airports by their PageRank in the route network."""
    return network.compute_airport_pagerank(read_table(spark, data_dir, STG_FLIGHTS))


def route_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of each airline's route network."""
    return network.find_airline_components(read_table(spark, data_dir, STG_FLIGHTS))


ROUTE_NETWORK_COMPONENTS_SQL = f"""WITH RECURSIVE {_FLIGHT_EDGES_SQL},
links AS (
    SELECT DISTINCT airline_iata, unnest([departure_iata, arrival_iata]) AS here,
        unnest([arrival_iata, departure_iata]) AS there
    FROM edges WHERE airline_iata NOTNULL),
reach AS (
    SELECT airline_iata, here AS airport, here FROM links
    UNION SELECT airline_iata, airport, there FROM reach JOIN links USING (airline_iata, here))
SELECT airline_iata, airport, min(here) AS component, count(*) AS component_size FROM reach GROUP BY ALL"""


def fewest_legs_to_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum number of legs from each airport to the hub, per day."""
    return network.compute_min_legs_to_hub(read_table(spark, data_dir, STG_FLIGHTS))


FEWEST_LEGS_TO_HUB_SQL = f"""WITH RECURSIVE {_FLIGHT_EDGES_SQL},
links AS (SELECT DISTINCT scheduled_departure::DATE AS service_date, departure_iata, arrival_iata FROM edges),
airports AS (SELECT DISTINCT service_date, unnest([departure_iata, arrival_iata]) AS airport FROM links),
reach(service_date, airport, legs) USING KEY (service_date, airport) AS (
    SELECT *, 0 FROM airports WHERE airport = 'GVA'
    UNION ALL
    SELECT DISTINCT l.service_date, departure_iata, r.legs + 1
    FROM reach r JOIN links l ON l.service_date = r.service_date AND arrival_iata = r.airport
    ANTI JOIN recurring.reach known ON known.service_date = l.service_date AND known.airport = departure_iata)
SELECT * FROM airports LEFT JOIN reach USING (service_date, airport)"""


def earliest_arrival_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest arrival time at each airport reachable from the hub, per start date."""
    return network.find_earliest_arrivals(read_table(spark, data_dir, STG_FLIGHTS))


EARLIEST_ARRIVAL_TIMES_SQL = f"""WITH RECURSIVE {_FLIGHT_EDGES_SQL},
timetable AS (SELECT * FROM edges WHERE scheduled_arrival > scheduled_departure),
journeys AS (
    SELECT scheduled_departure::DATE AS start_date, arrival_iata AS airport, scheduled_arrival AS arrived
    FROM timetable WHERE departure_iata = 'GVA' AND arrived < start_date + INTERVAL 48 HOUR
    UNION SELECT start_date, arrival_iata, scheduled_arrival
    FROM journeys JOIN timetable ON departure_iata = airport AND scheduled_departure >= arrived + INTERVAL 45 MINUTE
        AND scheduled_arrival < start_date + INTERVAL 48 HOUR)
SELECT start_date, airport, min(arrived) AS earliest_arrival FROM journeys WHERE airport <> 'GVA' GROUP BY ALL"""
