"""Type conversion and column constraint checks for raw feed strings."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    concat,
    date_add,
    dayofyear,
    get,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    substring,
    transform,
    translate,
    trunc,
    weekofyear,
    when,
)

from skyledger.schemas import parse_varchar_length

# ISO 8601 extended format. The group captures the local date and time without the UTC offset.
_ISO_TIMESTAMP_PATTERN = r"\A(\d{4}-\d\d-\d\d(?:[T ]\d\d(?::\d\d(?::\d\d(?:\.\d+)?)?)?)?)(?:Z|[+-]\d\d(?::?\d\d)?)?\z"
# ISO 8601 ordinal or week date. The groups capture the day of the year, or the week number and weekday.
_ORDINAL_OR_WEEK_DATE_PATTERN = r"\A\d{4}-?(?:(\d{3})|W(\d\d)-?([1-7]))(?=T|\z)"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++(?:\.\d++)?|\.\d++)(?:[eE][+-]?\d++)?\z"


def to_wall_clock(text: Column) -> Column:
    """Parse an ISO 8601 string as ``timestamp_ntz``. A UTC offset or ``Z`` is dropped, not applied."""
    is_extended_format = (substring(text, 8, 1) == "-") & ~text.contains(",")
    normalized = when(is_extended_format, text).otherwise(
        _to_extended_iso_format(_to_calendar_date(text))
    )
    return regexp_extract(normalized, _ISO_TIMESTAMP_PATTERN, 1).try_cast(
        "timestamp_ntz"
    )


def _to_calendar_date(text: Column) -> Column:
    """Rewrite an ISO 8601 ordinal or week date as a calendar date, leaving out-of-range dates unchanged.

    For example, '2027-001T10' and '2026-W53-5T10' both become '2027-01-01T10'.
    """
    year_start = substring(text, 1, 4).try_cast("date")
    day_of_year, week, weekday = (
        regexp_extract(text, _ORDINAL_OR_WEEK_DATE_PATTERN, group).try_cast("int")
        for group in (1, 2, 3)
    )
    ordinal_date = date_add(year_start, day_of_year - 1)
    # ISO week 1 is the week containing 4 January.
    week_date = date_add(trunc(date_add(year_start, 3), "week"), 7 * week + weekday - 8)
    calendar_date = when(dayofyear(ordinal_date) == day_of_year, ordinal_date).when(
        weekofyear(week_date) == week, week_date
    )
    return coalesce(
        regexp_replace(
            text, _ORDINAL_OR_WEEK_DATE_PATTERN, calendar_date.cast("string")
        ),
        text,
    )


def _to_extended_iso_format(text: Column) -> Column:
    """Convert ISO 8601 basic format to extended format, e.g. '20270101T100000,5Z' to '2027-01-01T10:00:00.5Z'."""
    with_date_separators = regexp_replace(
        text, r"\A(\d{4})(\d\d)(\d\d)(?=T|\z)", "$1-$2-$3"
    )
    return translate(
        regexp_replace(with_date_separators, r"(?<=T\d\d|T\d{4})(?=\d\d)", ":"),
        ",",
        ".",
    )


def to_day(text: Column) -> Column:
    """Parse an ISO 8601 string as a date."""
    return to_wall_clock(text).cast("date")


def to_number(text: Column) -> Column:
    """Parse a decimal string as a double. A plain cast would also accept 'NaN', '1d' and '0x1p3'."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def to_integer(text: Column) -> Column:
    """Parse a 32-bit integer. Fractional values return null instead of being truncated."""
    number = to_number(text)
    return when(number % 1 == 0, number.try_cast("int"))


def to_flag(text: Column) -> Column:
    """Parse a JSON boolean. A plain cast would also accept 'y' or '0'."""
    return when(text.isin("true", "false"), text == "true")


_CONVERTERS = {
    "timestamp_ntz": to_wall_clock,
    "date": to_day,
    "double": to_number,
    "int": to_integer,
    "boolean": to_flag,
}


def convert(text: Column, sql_type: str) -> Column:
    """Convert ``text`` to ``sql_type``, returning null if it is invalid. String types pass through unchanged."""
    converter = _CONVERTERS.get(sql_type)
    return converter(text) if converter else text


def check_constraints(text: Column, sql_type: str, required: bool = False) -> Column:
    """Validate ``text`` against ``sql_type``, returning 'not_null', 'too_long' or 'bad_type', or null if valid."""
    if max_length := parse_varchar_length(sql_type):
        violation = when(length(text) > max_length, "too_long")
    else:
        violation = when(
            text.isNotNull() & convert(text, sql_type).isNull(), "bad_type"
        )
    return violation.when(text.isNull(), "not_null") if required else violation


def find_first_violation(
    records: Column, get_violations: Callable[[Column], Mapping[str, Column]]
) -> Column:
    """Return the first violation in an array of records, e.g. 'bad_type:latitude', or null if all are valid."""

    def find_record_violation(record: Column) -> Column:
        violations = get_violations(record).items()
        return coalesce(
            *(
                when(violation.isNotNull(), concat(violation, lit(f":{name}")))
                for name, violation in violations
            )
        )

    return get(array_compact(transform(records, find_record_violation)), 0)
