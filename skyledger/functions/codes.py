"""Normalization of airport, airline and aircraft identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, regexp_replace, upper

HUB_AIRPORT = "GVA"


def iata_code(code: Column | str) -> Column:
    """Uppercase an airport or airline code without trimming it. Empty strings become null."""
    return upper(nullif(code, lit("")))


def transponder_code(code: Column | str) -> Column:
    """Lowercase an icao24 address without trimming it. Empty strings become null."""
    return lower(nullif(code, lit("")))


def clean_callsign(callsign: Column | str) -> Column:
    """Trim Unicode whitespace. Null or empty input returns null; whitespace-only input returns an empty string."""
    return regexp_replace(nullif(callsign, lit("")), r"(?U)\A\s+|\s+\z", "")
