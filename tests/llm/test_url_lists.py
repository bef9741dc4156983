"""Test point-in-time URL list matching against a per-capture replay of each list. All hosts and lists are fictitious."""

from __future__ import annotations

import random
from datetime import datetime

from skyledger.llm.url_lists import (
    ACTIONS,
    flag_blocked_captures,
    build_validity_intervals,
)
from tests.builders import at, make_df, values
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)

ENTRIES_SCHEMA = "list_name string, pattern string, action string, effective_at timestamp_ntz, expires_at timestamp_ntz"
CAPTURES_SCHEMA = "page_id long, url string, fetched_at timestamp_ntz"


def compute_expected_decision(
    entries: list[tuple], host: str, path: str, fetched_at: datetime
) -> tuple:
    """Return the highest-priority (pattern, list name, action) matching a capture. Patterns must already be normalized."""
    state = {}
    for list_name, pattern, action, effective_at, expires_at in sorted(
        entries,
        key=lambda entry: (entry[3], ACTIONS.index(entry[2]), entry[4] or datetime.max),
    ):
        if effective_at <= fetched_at:
            state[pattern, list_name] = (
                action if fetched_at < (expires_at or datetime.max) else "remove"
            )
    matches = []
    for (pattern, list_name), action in state.items():
        domain, *segments = pattern.split("/")
        is_match = (
            f".{host}".endswith(f".{domain}")
            and path.split("/")[1:][: len(segments)] == segments
        )
        if is_match and action != "remove":
            matches.append(
                (
                    (-domain.count("."), -len(segments), action != "block", list_name),
                    (pattern, list_name, action),
                )
            )
    return min(matches)[1] if matches else (None, None, None)


def test_matches_captures_against_lists_as_of_fetch_time(spark):
    rng = random.Random(1)
    hosts = ["a.test", "www.a.test", "x.www.a.test", "ba.test"]
    paths = ["", "/en", "/en/news", "/english"]

    def make_timestamp():
        return at(360 * rng.randrange(40))

    def make_entry():
        pattern = rng.choice(hosts[:3]) + rng.choice(paths[:3])
        return (
            rng.choice("LM"),
            pattern,
            rng.choice(ACTIONS),
            make_timestamp(),
            rng.choice([None, None, make_timestamp()]),
        )

    entries = [make_entry() for _ in range(200)]
    captures = [
        (rng.choice(hosts), rng.choice(paths), make_timestamp()) for _ in range(600)
    ]
    rows = [
        (n, f"https://{host}{path}?q=/en", fetched_at)
        for n, (host, path, fetched_at) in enumerate(captures)
    ]
    captures_df = make_df(spark, CAPTURES_SCHEMA, rows)
    flagged_df = flag_blocked_captures(
        captures_df, build_validity_intervals(make_df(spark, ENTRIES_SCHEMA, entries))
    )
    expected = [
        (n, *compute_expected_decision(entries, *capture))
        for n, capture in enumerate(captures)
    ]
    assert values(flagged_df, "page_id", "pattern", "list_name", "action") == expected


def test_entry_is_valid_until_superseded_or_expired(spark):
    history = [
        ("block", None, None),
        ("remove", at(5), None),
        ("block", at(9000), at(9500)),
        ("allow", at(9900), None),
    ]
    entries_df = make_df(
        spark,
        ENTRIES_SCHEMA,
        [("L", "HTTP://A.test./en/", *change) for change in history * 2],
    )
    intervals_df = build_validity_intervals(entries_df)
    assert values(intervals_df, "valid_from", "valid_to", "action", "pattern") == [
        (None, at(5), "block", "a.test/en"),
        (at(9000), at(9500), "block", "a.test/en"),
        (at(9900), None, "allow", "a.test/en"),
    ]


def test_handles_edge_case_rows(spark):
    entries = [
        (None, "a.test", "BLOCK", None, None),
        ("L", "b.test", "block", at(0), at(9)),
    ]
    entries += [("L", None, "block", None, None), ("L", "c.test", None, None, None)]
    intervals_df = build_validity_intervals(
        with_conflicting_columns(make_df(spark, ENTRIES_SCHEMA, entries))
    )
    blocked_urls = [
        "HTTP://user:pw@A.TEST.:8080/#x",
        "a.test",
        "http://" + "x." * 20_000 + "a.test" + "/y" * 20_000,
    ]
    allowed_urls = [
        None,
        "",
        "http://a.test@c.test/",
        "http://c.test/a.test",
        "http://a.test.c.test",
    ]
    rows = [(1, url, at(1)) for url in blocked_urls * 2] + [(1, "a.test", None)]
    rows += [(None, url, at(1)) for url in allowed_urls] + [(None, "b.test", None)]
    captures_df = with_conflicting_columns(make_df(spark, CAPTURES_SCHEMA, rows))
    flagged_df = flag_blocked_captures(captures_df, intervals_df)
    assert (
        values(flagged_df, "page_id", "blocked")
        == [(None, False)] * 6 + [(1, True)] * 7
    )
    assert_conflicting_columns_preserved(flagged_df.collect())
    assert (
        values(flag_blocked_captures(captures_df, intervals_df.limit(0)), "blocked")
        == [False] * 13
    )
    assert flag_blocked_captures(captures_df.limit(0), intervals_df).count() == 0
