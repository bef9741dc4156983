"""Column expressions for parsing raw METAR weather reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    exp,
    regexp_extract,
    regexp_replace,
    translate,
    when,
)

# Cloud amount codes in ascending order of sky coverage.
CLOUD_AMOUNTS = ("FEW", "SCT", "BKN", "OVC")

# Coefficients of the Magnus formula for vapour pressure over water.
_MAGNUS_SLOPE = 17.625
_MAGNUS_CELSIUS = 243.04


def _token_pattern(pattern: str) -> str:
    return rf"(?<!\S){pattern}(?!\S)"


def extract_observation(metar: Column) -> Column:
    """Strip a report's trend forecast and remarks, which do not describe current conditions."""
    return regexp_replace(
        metar, "(?s)" + _token_pattern("(?:TEMPO|BECMG|RMK)") + ".*", ""
    )


def cloud_cover(observation: Column) -> Column:
    """Return the greatest cloud amount among layers such as ``BKN008CB``, or null if no layer is reported."""
    matched_amounts = [
        when(observation.rlike(_token_pattern(rf"{amount}\d{{3}}(?:CB|TCU)?")), amount)
        for amount in CLOUD_AMOUNTS
    ]
    return coalesce(*reversed(matched_amounts))


def relative_humidity(observation: Column) -> Column:
    """Compute relative humidity in percent from the first temperature/dew point group, such as ``08/M03``."""

    def magnus_term(group_index: int) -> Column:
        text = regexp_extract(
            observation, _token_pattern(r"(M?\d\d)/(M?\d\d)"), group_index
        )
        celsius = translate(text, "M", "-").try_cast("int").cast("double")
        return _MAGNUS_SLOPE * celsius / (_MAGNUS_CELSIUS + celsius)

    return 100 * exp(magnus_term(2) - magnus_term(1))
