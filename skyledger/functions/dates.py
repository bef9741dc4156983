"""Date dimension attributes. Month and weekday names are in English regardless of locale."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    date_format,
    datediff,
    dayofmonth,
    floor,
    get,
    hour,
    lit,
    make_date,
    minute,
    next_day,
    pmod,
    quarter,
    weekofyear,
)


def date_key(day: Column) -> Column:
    """Return the date as a YYYYMMDD integer key."""
    return F.year(day).cast("bigint") * 10_000 + F.month(day) * 100 + dayofmonth(day)


def _common_attributes(day: Column) -> dict[str, Column]:
    return {
        "date_key": date_key(day),
        "full_date": day,
        "year": F.year(day),
        "quarter": quarter(day),
        "month": F.month(day),
        "month_name": date_format(day, "MMMM"),
        "day": dayofmonth(day),
        "is_weekend": F.weekday(day) >= 5,
    }


def calendar_attributes(day: Column) -> dict[str, Column]:
    """Return the date dimension columns populated when seeding the calendar. Monday is weekday 1."""
    return {**_common_attributes(day), "weekday_number": F.weekday(day) + 1}


def timestamp_attributes(timestamp: Column) -> dict[str, Column]:
    """Return the date dimension columns for a date first referenced by ``timestamp``. ``week`` is the ISO week."""
    day = timestamp.cast("date")
    return {
        **_common_attributes(day),
        "week": weekofyear(day),
        "weekday_name": date_format(day, "EEEE"),
        "hour": hour(timestamp),
        "minute": minute(timestamp),
    }


def season(day: Column, southern: bool = False) -> Column:
    """Return the meteorological season. In the northern hemisphere, winter is December to February."""
    months_since_winter = pmod(F.month(day) + (6 if southern else 0), lit(12))
    return get(
        lit(["Winter", "Spring", "Summer", "Autumn"]),
        floor(months_since_winter / 3).cast("int"),
    )


def easter_sunday(year: Column) -> Column:
    """Return the date of Western Easter, the first Sunday after the Gregorian calendar's Paschal full moon."""
    century = floor(year / 100)
    metonic_year = year % 19
    century_correction = (
        15 + floor((3 * century + 3) / 4) - floor((8 * century + 13) / 25)
    )
    full_moon_offset = (19 * metonic_year + century_correction) % 30
    days_after_equinox = full_moon_offset - floor(
        (full_moon_offset + floor(metonic_year / 11)) / 29
    )
    paschal_full_moon = date_add(
        make_date(year, lit(3), lit(21)), days_after_equinox.cast("int")
    )
    return next_day(paschal_full_moon, "Sunday")


@dataclass(frozen=True)
class HolidayRules:
    """Rules defining a region's public holidays.

    ``fixed`` holds (month, day) pairs, ``easter_offsets`` holds offsets in days from Easter Sunday, and
    ``floating`` holds (weekday, month, day) tuples, each meaning the first such weekday after that date.
    """

    fixed: tuple[tuple[int, int], ...]
    easter_offsets: tuple[int, ...] = ()
    floating: tuple[tuple[str, int, int], ...] = ()

    def is_holiday(self, day: Column) -> Column:
        """Return whether ``day`` is a public holiday."""
        year = F.year(day)
        condition = (date_key(day) % 10_000).isin(
            [month * 100 + day_of_month for month, day_of_month in self.fixed]
        )
        condition |= datediff(day, easter_sunday(year)).isin(list(self.easter_offsets))
        for weekday, month, day_of_month in self.floating:
            condition |= day == next_day(
                make_date(year, lit(month), lit(day_of_month)), weekday
            )
        return condition


# Public holidays for the regions at either end of the Paris-Geneva corridor.
HOLIDAYS = {
    "geneva": HolidayRules(
        fixed=((1, 1), (8, 1), (12, 25), (12, 31)),
        easter_offsets=(-2, 1, 39, 50),
        floating=(("Thursday", 9, 4),),
    ),
    "france": HolidayRules(
        fixed=((1, 1), (5, 1), (5, 8), (7, 14), (8, 15), (11, 1), (11, 11), (12, 25)),
        easter_offsets=(1, 39, 50),
    ),
}
