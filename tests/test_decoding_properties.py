"""Property-based tests comparing JSON decoding with Python's parser on arbitrary structures and malformed text."""

from __future__ import annotations

import json
from functools import reduce

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from skyledger.feeds.flights import FLIGHT_FIELD_PATHS, decode_pages
from skyledger.feeds.states import STATE_VECTOR_INDEXES, decode_snapshots
from tests.builders import messages

FIELD_NAMES = st.sampled_from(
    [
        "flight",
        "number",
        "departure",
        "iata",
        "delay",
        "flight_status",
        "Data",
        "complete",
    ]
)
JSON_SCALARS = (
    st.none()
    | st.booleans()
    | st.integers(-(2**40), 2**40)
    | st.text('a"\\{]é ', max_size=3)
)
JSON_VALUES = st.recursive(
    JSON_SCALARS,
    lambda children: st.lists(children, max_size=7)
    | st.dictionaries(FIELD_NAMES, children, max_size=4),
    max_leaves=10,
)


@st.composite
def bodies(draw):
    """Generate a JSON body with arbitrary records, deliberately corrupted about a third of the time."""
    records = draw(st.lists(JSON_VALUES, max_size=3) | JSON_VALUES)
    text = json.dumps(
        {"data": records, "states": records}, ensure_ascii=draw(st.booleans())
    )
    offset = draw(st.integers(0, len(text)))
    corrupted = (
        text[:offset],
        text[:offset] + draw(st.sampled_from('{}[]",:')) + text[offset:],
    )
    return draw(st.sampled_from([text] * 4 + list(corrupted)))


def step(value, part):
    """Look up one field name or array index, returning None if it is missing or ``value`` has the wrong type."""
    if isinstance(part, str):
        return value.get(part) if isinstance(value, dict) else None
    return value[part] if isinstance(value, list) and part < len(value) else None


def assert_records_match(actual, expected, paths):
    if not isinstance(expected, list):
        assert actual is None
        return
    for record, original in zip(actual, expected, strict=True):
        for name, path in paths.items():
            value = reduce(step, path, original)
            assert (
                record[name]
                if value is None or isinstance(value, str)
                else json.loads(record[name])
            ) == value


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(bodies(), min_size=60, max_size=60))
def test_decoding_matches_stdlib_json_parser(spark, texts):
    messages_df = messages(spark, *texts)
    pages, snapshots = (
        decode(messages_df).orderBy("msg_id").collect()
        for decode in (decode_pages, decode_snapshots)
    )
    for text, page, snapshot in zip(texts, pages, snapshots, strict=True):
        try:
            body = json.loads(text)
        except ValueError:
            body = None
        assert page.reason == snapshot.reason == (None if body else "malformed")
        assert_records_match(
            page.flights,
            step(body, "data"),
            {name: path.split(".") for name, path in FLIGHT_FIELD_PATHS.items()},
        )
        assert_records_match(
            snapshot.states,
            step(body, "states"),
            {name: [index] for name, index in STATE_VECTOR_INDEXES.items()},
        )
