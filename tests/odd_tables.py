"""A small synthetic dataset of edge cases.

Values are sampled from short lists, so that ties, duplicates, nulls and boundary values are common.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from skyledger.plans.history import WEEKLY_FIELDS
from skyledger.schemas import DOWNLOADED_TABLES, FEED_TABLES, PRIMARY_TABLES
from tests.builders import (
    make_arrow_table,
    flight,
    make_message,
    make_schedule_response,
    make_weather_response,
    make_state_response,
    state,
)

DAYS = [datetime(2026, 12, day) for day in (9, 10, 14, 21, 22)]
# The first timestamp falls in the daylight saving gap of the test session's time zone.
FEED_DAYS = [datetime(2026, 3, 29, 2), datetime(2026, 12, 31, 23), datetime(2027, 1, 3)]
AIRPORTS = [
    "GVA",
    "GVA",
    "GVA",
    "gva",
    "CDG",
    "CDG",
    "ORY",
    "NPL",
    "EAS",
    "WES",
    "NEW",
    " CDG",
    "",
    None,
]
AIRLINES = ["QA", "qa", "QB", "QC", "ÉA", "", None]
NAMES = ["Quartz Air", " QUARTZ AIR ", "Étoile", "ÉTOILE", "Other, Ltd", "", None]
AIRCRAFT = ["000000", "000000", "ab0001", "AB0001", "ab0002", "ab0009", "", None]
STATIONS = ["LFPG", "LFPG", "LFPG", "LSGG", "LSGG", "lfpg", "EGLL", None]
POINTS = [
    (46.2, 6.1),
    (49.0, 2.5),
    (45.0, 7.0),
    (50.0, 1.5),
    (89.99, 10.0),
    (89.98, -170.0),
    (0.0, 179.99),
]
POINTS += [(0.0, -179.99), (0.0, 0.0), (-0.2, -0.2), (91.0, 0.0), (None, 3.0)]


class _EdgeCaseGenerator(random.Random):
    def moment(
        self, days: list[datetime] = DAYS, hours: int = 7, step: int = 15
    ) -> datetime:
        offset = timedelta(
            minutes=step * self.randrange(hours * 60 // step),
            microseconds=self.choice([0] * 9 + [1]),
        )
        return self.choice(days) - timedelta(hours=2) + offset

    def maybe(self, value: object) -> object:
        return None if self.random() < 0.08 else value

    def later(self, start: datetime, *minutes: float) -> datetime | None:
        return self.maybe(start + timedelta(minutes=self.choice(minutes)))

    def delay(self) -> int | None:
        return self.choice([None, -5, 0, 14, 15, 16, 40, 40])

    def status(self) -> str | None:
        return self.choice(
            ["scheduled", "landed", "landed", "landed", "cancelled", "Cancelled", None]
        )

    def stg_flights(self) -> dict:
        departure = self.moment()
        return {
            "ingestion_date": self.moment(step=60),
            "flight_date": self.maybe(departure.date()),
            "flight_number": self.maybe(
                self.choice(["1", "01", "2", "3", "4", "5", "6", ""])
            ),
            "airline_name": self.choice(NAMES),
            "airline_iata": self.choice(AIRLINES),
            "aircraft_icao24": self.choice(AIRCRAFT),
            "departure_iata": self.choice(AIRPORTS),
            "arrival_iata": self.choice(AIRPORTS),
            "scheduled_departure": self.maybe(departure),
            "actual_departure": self.later(departure, 0, 15, 15.5),
            "scheduled_arrival": self.later(departure, -60, -45, 0, 15, 15, 60, 2880),
            "actual_arrival": self.later(departure, -705, 0, 15, 30, 75),
            "departure_delay": self.delay(),
            "arrival_delay": self.delay(),
            "status": self.status(),
        }

    def dim_weather(self) -> dict:
        tokens = [
            "FEW020",
            "SCT030TCU",
            "BKN008CB",
            "OVC02",
            "OVC002",
            "xOVC002",
            "08/M03",
            "M01/M01",
            "8/3",
            "RMK",
        ]
        tokens += ["TEMPO", "tempo", "RMKS", "R27/0800", "10/10x"]
        return {
            "airport_icao": self.choice(STATIONS),
            "observation_time": self.maybe(self.moment(hours=5, step=30)),
            "temperature": self.choice([None, -2.675, 1.005, 0.125, 8.0]),
            "wind_speed": self.choice([None, 0.0, 9.9, 10.0, 20.0]),
            "wind_direction": self.choice([None, 10, 240, 360]),
            "visibility": self.choice(
                [None, 125.0, 545.0, 575.0, 999.0, 1000.0, 5000.0]
            ),
            "metar": self.maybe(
                self.choice([" ", "\t", "\n "]).join(
                    self.sample(tokens, self.randrange(6))
                )
            ),
        }

    def position(self) -> dict:
        latitude, longitude = self.choice(POINTS)
        altitude = self.choice([None, 1700.0, 1999.9, 2000.0])
        on_ground = self.choice([False, False, False, True, None])
        return {
            "latitude": latitude,
            "longitude": longitude,
            "altitude": altitude,
            "on_ground": on_ground,
        }

    def fact_flights(self) -> dict:
        if self.random() < 0.8:
            return self.position() | {
                "snapshot_time": self.moment(DAYS[:2], hours=6, step=5),
                "aircraft_key": self.choice([1, 1, 1, 2, 3, 4, 77, None]),
                "date_key": self.choice([20261209, 20261210, None]),
            }
        return {
            "flight_number": self.choice(["1", "2", "3", None]),
            "flight_status": self.status(),
            "departure_airport_key": self.choice([1, 2, 5, 7, 99, None]),
            "arrival_airport_key": self.choice([1, 6]),
            "airline_key": self.choice([1, 2, 99, None]),
            "scheduled_departure": self.maybe(
                self.moment([datetime(2026, 12, 1)], hours=4, step=30)
            ),
            "departure_delay_min": self.choice([None, 14, 15]),
        }

    def live_flights(self) -> dict:
        positions = [self.position() for _ in range(self.randrange(6))]
        states = [
            {**pos, "icao24": self.choice(AIRCRAFT), "baro_altitude": pos["altitude"]}
            for pos in positions
        ]
        states = [self.maybe(vector) for vector in states]
        return {
            "snapshot_time": self.moment(DAYS[1:3], hours=20),
            "flights_count": len(states),
            "states": states,
        }

    def sent_time(self) -> str | None:
        text = self.moment(DAYS[:1], hours=3, step=30).isoformat() + self.choice(
            ["Z", "+02:00", "-05:30", ""]
        )
        return self.choice([text] * 25 + [None, "2026-02-30T10:00:00Z"])

    def flight_responses(self) -> dict:
        def make_flight() -> dict | None:
            airline = (self.choice(AIRLINES), self.choice(NAMES))
            route = self.choices(AIRPORTS, k=2)
            number = self.choice(["1", "2", None] * 9 + ["9" * 20, "9" * 21])
            overrides = self.choice(
                [{}] * 9 + [{"aircraft": None}, {"departure": "CDG"}, {"flight": []}]
            )
            return self.maybe(
                flight(number, self.sent_time(), *route, airline, **overrides)
            )

        return make_schedule_response(
            *(make_flight() for _ in range(self.randrange(9)))
        )

    def state_messages(self) -> dict:
        def make_state_vector() -> list:
            latitude, longitude = self.choice(POINTS * 3 + [("n/a", 3.0)])
            icao24 = self.choice(AIRCRAFT[:-1] * 6 + [None, "c" * 20, "c" * 21])
            callsign = self.choice(["QA1  ", "\tQA2 ", "   ", "", None])
            on_ground = self.choice([True, False, None] * 12 + ["yes"])
            return state(icao24, callsign, longitude, latitude, on_ground)[
                : self.choice([11] * 9 + [1, 7])
            ]

        return make_state_response(
            *(make_state_vector() for _ in range(self.randrange(6)))
        )

    def weather_messages(self) -> dict:
        overrides = self.choice(
            [{}] * 9
            + [
                {"wind_direction": "VRB"},
                {"wind_direction": 2**31},
                {"visibility": None},
            ]
        )
        temperature = self.choice([None, -2.675, 8, 999.99])
        return make_weather_response(
            self.choice([*STATIONS, " LFPG"]),
            self.sent_time(),
            temperature=temperature,
            **overrides,
        )

    def history_line(self, record: dict) -> str | None:
        def format_field(value: object) -> str:
            text = "" if value is None else str(value)
            return self.choice([text, '"' + text.replace('"', '""') + '"'])

        # Deliberately corrupted values and lines.
        overrides = [
            {"departure_delay": delay}
            for delay in ("7.0", "7.5", "+7", " 7", "1e1", 2**31)
        ]
        overrides += [
            {"flight_date": "2026-02-30"},
            {"actual_arrival": "2026-12-01T10:00:00"},
            {"status": "s" * 31},
        ]
        values = record | self.choice(
            [{}] * 30 + [{"airline_name": 'The "Q", Ltd\\'}] * 3 + overrides
        )
        line = ",".join(
            format_field(values.get(name)) for name in WEEKLY_FIELDS.values()
        )
        header = ",".join(WEEKLY_FIELDS)
        malformed = [
            None,
            "",
            line[:-9],
            line + line,
            f'"{line}',
            header,
            f"\N{BYTE ORDER MARK}{header}",
        ]
        return self.choice([line] * 60 + malformed)

    def envelope(self, msg_id: int, body: dict) -> dict:
        # Deliberately corrupted bodies.
        malformed = [
            None,
            "",
            "[]",
            "{}",
            "gateway timeout",
            json.dumps(body)[:-2],
            json.dumps(body) + " x",
        ]
        status = self.choice([200] * 20 + [429, 503, None])
        return make_message(
            msg_id,
            self.choice([body] * 50 + malformed),
            status,
            self.moment(FEED_DAYS, hours=4, step=30),
        )


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate the edge-case rows for each table, keyed by table name."""
    rng = _EdgeCaseGenerator(seed)
    sites = [
        ("GVA", "LSGG", 46.2, 6.1),
        ("CDG", "LFPG", 49.0, 2.55),
        ("ORY", "LFPG", 49.0, 2.55),
    ]
    sites += [
        ("NPL", None, 89.9, 100.0),
        ("EAS", "EGLL", 0.1, 179.9),
        ("WES", "XWES", 0.3, -179.8),
    ]
    sites += [("BAD", None, 95.0, 0.0)]
    airports = [
        dict(
            zip(("iata_code", "icao_code", "latitude", "longitude"), site, strict=True)
        )
        for site in sites
    ]
    airline_names = {"QA": "Quartz Air", "QB": None, "ÉA": "Étoile"}
    last_seen = {
        "000000": None,
        "ab0001": FEED_DAYS[2],
        "ab0002": FEED_DAYS[0],
        "": None,
        "x": None,
    }
    rows = {
        "dim_airports": [
            airport | {"country": rng.choice(["North", "South", None])}
            for airport in airports
        ],
        "dim_airlines": [
            {"iata_code": code, "airline_name": name}
            for code, name in airline_names.items()
        ],
        "dim_aircraft": [
            {"icao24": code, "last_seen": seen_at}
            for code, seen_at in last_seen.items()
        ],
        "dim_date": [
            {"date_key": 20261200 + day, "full_date": date(2026, 12, day)}
            for day in (9, 31)
        ],
    }
    for name, count in {
        "stg_flights": 900,
        "dim_weather": 200,
        "fact_flights": 900,
        "live_flights": 150,
    }.items():
        base_rows = [getattr(rng, name)() for _ in range(count)]
        rows[name] = (
            base_rows
            + rng.choices(base_rows, k=count // 4)
            + base_rows[:1] * (count // 2)
        )
        rng.shuffle(rows[name])
    for spec in FEED_TABLES:
        rows[spec.name] = [
            rng.envelope(3 * i - 30, getattr(rng, spec.name)()) for i in range(90)
        ]
    historical_flights = [rng.stg_flights() for _ in range(150)] + rows["stg_flights"][
        :60
    ]
    lines = map(rng.history_line, rng.choices(historical_flights, k=500))
    rows["history_lines"] = [{"file_name": "week.csv", "value": line} for line in lines]
    rows["track_positions"] = rows["fact_flights"][:200]
    return rows


def write_tables(folder: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write every table as Parquet and return the folder path. Tables missing from ``rows_by_table`` are empty."""
    for spec in (*FEED_TABLES, *PRIMARY_TABLES, *DOWNLOADED_TABLES):
        keyed_rows = [
            {spec.key: key, **row} if spec.key else row
            for key, row in enumerate(rows_by_table.get(spec.name, []), 1)
        ]
        pq.write_table(
            make_arrow_table(spec.ddl(with_lineage=False), keyed_rows),
            folder / f"{spec.name}.parquet",
        )
    return str(folder)
