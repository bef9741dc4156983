"""Response validation and JSON body parsing shared by all feeds."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from skyledger.operators.reuse import with_column_no_pushdown

HTTP_OK = 200
HTTP_TOO_MANY_REQUESTS = 429

_JSON_WHITESPACE = " \t\r\n"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def decode(
    messages_df: DataFrame, payload_schema: str, rate_limited: bool = False
) -> DataFrame:
    """Parse each body into a ``payload`` struct using ``payload_schema``, and add a rejection ``reason`` on failure.

    The reason is 'http_error', 'malformed' or, if ``rate_limited`` is set, 'rate_limited'. A field that is
    missing or nested under a value of the wrong type is null and does not cause a rejection. Declare leaf fields
    as strings so that type mismatches can be distinguished from missing values. Duplicate keys use the last value.
    """
    # from_json accepts duplicate keys. The variant parser takes no options and rejects them without this setting.
    messages_df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    is_http_ok = col("status_code").eqNullSafe(HTTP_OK)
    # Spark's parsers stop after the first JSON value, so wrap the body to make trailing content an error. The
    # checksum prevents a body from closing the wrapper itself, as it would have to contain its own hash.
    checksum = xxhash64("value")
    wrapped_json = concat(
        lit('{"bodies":['), "value", lit('],"seal":'), checksum.cast("string"), lit("}")
    )
    wrapped_json = when(
        is_http_ok & _looks_like_json_object(col("value")), wrapped_json
    )
    wrapper_schema = f"bodies: array<struct<{payload_schema}>>, seal: bigint"

    def unwrap_body(parsed: Column) -> Column:
        return when(
            (parsed["seal"] == checksum) & (array_size(parsed["bodies"]) == 1),
            get(parsed["bodies"], 0),
        )

    # from_json is faster, but drops an entire array if one element does not match the schema. The few bodies
    # it flags as corrupt are reparsed as a variant, which nulls only the mismatched element.
    strict_parsed = from_json(
        wrapped_json, f"struct<{wrapper_schema}, misfit: string>", _STRICT_JSON_OPTIONS
    )
    variant_parsed = try_variant_get(
        try_parse_json(wrapped_json), "$", f"struct<{wrapper_schema}>"
    )
    payload = when(
        col("payload.misfit").isNull(), unwrap_body(col("payload"))
    ).otherwise(transform(array(variant_parsed), unwrap_body)[0])
    decoded_df = with_column_no_pushdown(
        with_column_no_pushdown(messages_df, "payload", strict_parsed),
        "payload",
        payload,
    )
    reason = (
        when(
            lit(rate_limited) & (col("status_code") == HTTP_TOO_MANY_REQUESTS),
            "rate_limited",
        )
        .when(~is_http_ok, "http_error")
        .when(col("payload").isNull(), "malformed")
    )
    return decoded_df.withColumn("reason", reason)


def _looks_like_json_object(text: Column) -> Column:
    """Check the first and last characters to rule out most error pages and truncated bodies.

    A failed parse costs as much as dozens of successful ones.
    """
    prefix_checks = [text.startswith(character) for character in "{" + _JSON_WHITESPACE]
    suffix_checks = [text.endswith(character) for character in "}" + _JSON_WHITESPACE]
    return reduce(or_, prefix_checks) & reduce(or_, suffix_checks)


def length_or_zero(array_col: Column) -> Column:
    """Return the length of an array, or 0 if it is null."""
    return coalesce(array_size(array_col), lit(0))


def clear_valid_bodies(messages_df: DataFrame) -> DataFrame:
    """Drop ``payload`` and null out the raw body of valid messages to reduce the size of a cached load.

    Rejected messages keep their raw body for the rejects table.
    """
    return messages_df.drop("payload").withColumn(
        "value", when(col("reason").isNotNull(), col("value"))
    )
