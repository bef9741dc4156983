"""Test column expressions against manually calculated values."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from dateutil.easter import easter
from pyspark.sql.functions import col, lit, struct

from skyledger.functions import codes, convert, dates, geo, metar, times, units
from tests.builders import make_df


@pytest.fixture
def apply(spark):
    """Return a helper that applies a column function to inputs of a SQL type and maps each input to its result."""

    def evaluate(function, sql_type, inputs):
        df = make_df(spark, f"place int, x {sql_type}", enumerate(inputs)).orderBy(
            "place"
        )
        return dict(
            zip(
                inputs,
                (row[0] for row in df.select(function(col("x"))).collect()),
                strict=True,
            )
        )

    return evaluate


TEN_AM = datetime(2026, 3, 1, 10)


@pytest.mark.parametrize(
    ("function", "sql_type", "expected"),
    [
        (
            codes.iata_code,
            "string",
            {"cdg": "CDG", " cdg": " CDG", "": None, None: None},
        ),
        (codes.transponder_code, "string", {"AB01": "ab01", "": None}),
        (
            codes.clean_callsign,
            "string",
            {"QX1  ": "QX1", "\tQ X \n": "Q X", "   ": "", "": None, None: None},
        ),
        (
            convert.to_number,
            "string",
            {
                "-1.5": -1.5,
                "1e3": 1000.0,
                "n/a": None,
                "NaN": None,
                "1d": None,
                "": None,
            },
        ),
        (
            convert.to_number,
            "string",
            {"0x1p3": None, " 12": None, ".5": 0.5, "+2.5E-1": 0.25, "1e": None},
        ),
        (
            convert.to_integer,
            "string",
            {"12.0": 12, "12.5": None, "2147483647": 2**31 - 1, "2147483648": None},
        ),
        (
            convert.to_flag,
            "string",
            {"true": True, "false": False, "yes": None, "1": None},
        ),
        (
            convert.to_day,
            "string",
            {"2026-03-01": date(2026, 3, 1), "2026-02-30": None, "2026": None},
        ),
        (units.knots_to_kmh, "double", {10.0: 18.52, 7.0: 12.96, None: None}),
        (
            units.metres_to_km,
            "double",
            {125.0: 0.12, 545.0: 0.55, 575.0: 0.57, 1225.0: 1.23, 9999.0: 10.0},
        ),
        (
            units.estimated_co2_kg,
            "double",
            {400.0: Decimal("60.00"), 1000.0: Decimal("150.00")},
        ),
        (
            dates.season,
            "date",
            {
                date(2026, 12, 1): "Winter",
                date(2027, 2, 28): "Winter",
                date(2027, 3, 1): "Spring",
            },
        ),
        (
            lambda day: dates.season(day, southern=True),
            "date",
            {date(2027, 1, 1): "Summer", date(2027, 5, 1): "Autumn"},
        ),
    ],
)
def test_scalar_function(apply, function, sql_type, expected):
    assert apply(function, sql_type, list(expected)) == expected


def test_timestamp_parsing_preserves_wall_clock_time(apply):
    expected = {
        "2026-03-01T10:00:00+02:00": TEN_AM,
        "2026-03-01T10:00:00-0530": TEN_AM,
        "2026-03-01T10:00Z": TEN_AM,
        "20260301T100000Z": TEN_AM,
        "20260301T1000+0530": TEN_AM,
        "2026-03-01T10:00:00,5Z": TEN_AM + timedelta(seconds=0.5),
        "20260301T100000,25": TEN_AM + timedelta(seconds=0.25),
        "20260230T100000Z": None,
        "20260301T100": None,
        "1772359200": None,
        "2026-03-01 10:00:00.25": TEN_AM + timedelta(milliseconds=250),
        "2026-03-29T02:30:00Z": datetime(2026, 3, 29, 2, 30),
        "2026-03-01T25:00:00Z": None,
        "2026-03-01T10:00:00 tomorrow": None,
        "now": None,
    }
    assert apply(convert.to_wall_clock, "string", list(expected)) == expected


def test_parses_iso_week_and_ordinal_dates(apply):
    timestamps = [
        datetime(year, 12, 25, 10) + timedelta(days=days)
        for year in range(2019, 2030)
        for days in range(14)
    ]
    formats = "%G-W%V-%uT%H:%MZ", "%GW%V%uT%H%M%S+0100", "%Y-%jT%H:%M:%S,0", "%Y%jT%H"
    expected = {ts.strftime(fmt): ts for ts in timestamps for fmt in formats}
    expected |= dict.fromkeys(["2026-W53-5", "2027-001"], datetime(2027, 1, 1))
    expected |= dict.fromkeys(
        [
            "2027-W53-1",
            "2027-W00-1",
            "2027-W01-8",
            "2027-366T10",
            "2027-000",
            "year-001",
            "",
        ]
    )
    assert apply(convert.to_wall_clock, "string", list(expected)) == expected


def test_check_constraints_returns_violated_rule(apply):
    expected = {"éé": None, "abc": "too_long", None: "not_null"}
    actual = apply(
        lambda text: convert.check_constraints(text, "varchar(2)", required=True),
        "string",
        list(expected),
    )
    assert actual == expected
    expected = {"1": None, "one": "bad_type", None: None}
    assert (
        apply(
            lambda text: convert.check_constraints(text, "int"),
            "string",
            list(expected),
        )
        == expected
    )


def test_time_arithmetic_ignores_session_time_zone(apply):
    timestamps = [
        datetime(2026, 3, 29, 2, 30, 0, 7),
        datetime(2026, 10, 25, 2, 59),
        datetime(1969, 12, 31, 23, 59, 59, 5),
    ]
    expected_hours = {
        ts: ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    }
    assert (
        apply(
            lambda time: times.floor_time(time, times.HOUR), "timestamp_ntz", timestamps
        )
        == expected_hours
    )
    expected_micros = {
        ts: (ts - datetime(1970, 1, 1)) // times.MICROSECOND for ts in timestamps
    }
    assert apply(times.epoch_micros, "timestamp_ntz", timestamps) == expected_micros


def test_timestamp_attributes_for_sunday_in_previous_iso_year(spark):
    df = make_df(spark, "t timestamp_ntz", [(datetime(2027, 1, 3, 14, 35),)])
    row = df.withColumns(dates.timestamp_attributes(col("t"))).first()
    assert (row.date_key, row.year, row.week, row.hour, row.minute) == (
        20270103,
        2027,
        53,
        14,
        35,
    )
    assert (row.weekday_name, row.month_name, row.is_weekend) == (
        "Sunday",
        "January",
        True,
    )


def test_easter_matches_dateutil(apply):
    years = list(range(1900, 2400))
    assert apply(dates.easter_sunday, "int", years) == {
        year: easter(year) for year in years
    }


def test_geneva_holidays(apply):
    actual = apply(
        dates.HOLIDAYS["geneva"].is_holiday,
        "date",
        [date(2026, 1, 1) + timedelta(n) for n in range(365)],
    )
    expected = [
        (1, 1),
        (4, 3),
        (4, 6),
        (5, 14),
        (5, 25),
        (8, 1),
        (9, 10),
        (12, 25),
        (12, 31),
    ]
    assert [
        (day.month, day.day) for day, is_holiday in actual.items() if is_holiday
    ] == expected


def test_metar_parsing_ignores_trend_and_remarks(apply):
    expected = {
        "FEW020 BKN008CB SCT030": "BKN",
        "FEW020 TEMPO OVC002": "FEW",
        "OVC02 xOVC002": None,
        None: None,
    }
    assert (
        apply(
            lambda text: metar.cloud_cover(metar.extract_observation(text)),
            "string",
            list(expected),
        )
        == expected
    )
    expected = {
        "R27/0800 M01/M01 08/03": 100.0,
        "20/10": pytest.approx(52.54, abs=0.01),
        "RMK 08/03": None,
    }
    assert (
        apply(
            lambda text: metar.relative_humidity(metar.extract_observation(text)),
            "string",
            list(expected),
        )
        == expected
    )


def test_great_circle_and_cross_track_distances(spark):
    def make_point(latitude, longitude):
        return struct(
            lit(latitude).alias("latitude"), lit(longitude).alias("longitude")
        )

    distances_df = spark.range(1).select(
        geo.great_circle_km(make_point(0, 179.5), make_point(0, -179.5)),
        geo.great_circle_km(make_point(10, 20), make_point(-10, -160)),
        geo.cross_track_km(make_point(-1, 5), make_point(0, 0), make_point(0, 10)),
    )
    km_per_degree = geo.EARTH_RADIUS_KM * math.pi / 180
    assert list(distances_df.first()) == pytest.approx(
        [km_per_degree, 180 * km_per_degree, km_per_degree]
    )
