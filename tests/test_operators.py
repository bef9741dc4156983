"""Test the generic operators against brute-force implementations in plain Python."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from skyledger.functions.times import MINUTE
from skyledger.operators import graph
from skyledger.operators.keys import with_surrogate_keys, with_row_numbers
from skyledger.operators.lookup import dedupe_by_code, lookup
from skyledger.operators.skew import split_hot_keys
from skyledger.operators.time_joins import as_of_join, count_events_in_window
from skyledger.operators.timeline import Timeline
from tests.builders import at, make_df, values
from tests.comparison import exact_pagerank

EVENTS_SCHEMA = "key string, time timestamp_ntz, value int"
BUCKET_WIDTHS = [MINUTE, 7 * MINUTE, timedelta(days=9)]


@pytest.fixture(scope="module")
def tracks():
    """Return time-ordered (time, value) pairs for one hot key with gaps and a few low-volume keys."""
    rng = random.Random(3)
    sizes = {"hot": 150, "pair": 2, "single": 1, "few": 9}
    return {
        key: [(at(t), rng.randrange(3)) for t in sorted(rng.sample(range(300), n))]
        for key, n in sizes.items()
    }


@pytest.fixture(scope="module")
def events(spark, tracks):
    return make_df(
        spark,
        EVENTS_SCHEMA,
        [(key, *row) for key, rows in tracks.items() for row in rows],
    ).repartition(3)


@pytest.mark.parametrize("width", BUCKET_WIDTHS)
def test_lag_and_lead_cross_bucket_boundaries(events, tracks, width):
    timeline = Timeline.by_time(["key"], "time", width)
    result_df = timeline.with_next(timeline.with_previous(events, "time"), "time")
    expected = []
    for key, rows in tracks.items():
        padded = [None, *(time for time, _ in rows), None]
        expected += [
            (key, padded[i], padded[i - 1], padded[i + 1])
            for i in range(1, len(rows) + 1)
        ]
    assert values(result_df, "key", "time", "previous.time", "next.time") == sorted(
        expected
    )


@pytest.mark.parametrize("width", BUCKET_WIDTHS)
def test_running_aggregates_cross_bucket_boundaries(events, tracks, width):
    timeline = Timeline.by_time(["key"], "time", width)
    summed_df = timeline.running_sum(events, "total", col("value"))
    result_df = timeline.running_max(
        summed_df, "last_zero", when(col("value") == 0, col("time"))
    )
    expected = []
    for key, rows in tracks.items():
        totals = accumulate(value for _, value in rows)
        last_zero_times = accumulate(
            (time if value == 0 else None for time, value in rows),
            lambda acc, x: x or acc,
        )
        expected += [
            (key, time, *aggregates)
            for (time, _), *aggregates in zip(
                rows, totals, last_zero_times, strict=True
            )
        ]
    assert values(result_df, "key", "time", "total", "last_zero") == sorted(expected)


@pytest.mark.parametrize("width", BUCKET_WIDTHS)
def test_runs_are_merged_across_bucket_boundaries(events, tracks, width):
    result_df = Timeline.by_time(["key"], "time", width).runs(
        events,
        ["value"],
        continues=lambda a, b: (a["value"] > 0) == (b["value"] > 0),
        totals={"value": F.max},
        steps={"products": lambda a, b: a["value"] * b["value"]},
    )
    expected = []
    for key, rows in tracks.items():
        for _, run in groupby(rows, lambda row: row[1] > 0):
            times, run_values = zip(*run, strict=True)
            products = sum(a * b for a, b in pairwise(run_values))
            expected.append(
                (key, times[0], times[-1], len(times), max(run_values), products)
            )
    assert values(
        result_df, "key", "first.time", "last.time", "rows", "value", "products"
    ) == sorted(expected)


def _make_random_events(seed, count, step):
    rng = random.Random(seed)
    times = [None, *(at(step * n) for n in range(3000 // step))]
    return [
        (rng.choice(["a", "a", "a", "b", None]), rng.choice(times), event_id)
        for event_id in range(count)
    ]


@pytest.mark.parametrize("tolerance", [None, timedelta(hours=3), timedelta(0)])
def test_as_of_join(spark, tolerance):
    left_rows = _make_random_events(1, 300, step=30)
    right_rows = _make_random_events(2, 25, step=240)
    probes = {"entry": ("key", "time")}
    result_df = as_of_join(
        make_df(spark, EVENTS_SCHEMA, left_rows),
        make_df(spark, EVENTS_SCHEMA, right_rows),
        probes,
        col("value"),
        tolerance,
    )

    def get_latest_value(key, time):
        candidates = [
            (t, value)
            for k, t, value in right_rows
            if key and time and t and k == key and t <= time
        ]
        matches = [
            entry
            for entry in candidates
            if tolerance is None or time - entry[0] <= tolerance
        ]
        return max(matches)[1] if matches else None

    assert values(result_df, "value", "entry.value") == [
        (event_id, get_latest_value(key, time)) for key, time, event_id in left_rows
    ]


def test_count_events_in_window(spark):
    left_rows = _make_random_events(1, 200, step=15)
    right_rows = _make_random_events(2, 400, step=15)
    min_offset, max_offset = 45 * MINUTE, 180 * MINUTE
    dfs = make_df(spark, EVENTS_SCHEMA, left_rows), make_df(
        spark, EVENTS_SCHEMA, right_rows
    )
    result_df = count_events_in_window(
        *dfs, {"n": ["key"]}, "time", min_offset, max_offset
    )
    expected = [
        (
            event_id,
            sum(
                1
                for k, t, _ in right_rows
                if key
                and time
                and t
                and k == key
                and min_offset <= t - time <= max_offset
            ),
        )
        for key, time, event_id in left_rows
    ]
    assert values(result_df, "value", "n") == expected


def test_surrogate_keys_are_unique_above_existing_max_and_optionally_ordered(spark):
    df = spark.range(500).repartition(5)
    unordered_keys = values(with_surrogate_keys(df, "key", after=40), "key")
    assert len(set(unordered_keys)) == 500 and unordered_keys[0] > 40
    ordered_keys = [
        key
        for _, key in values(
            with_surrogate_keys(df, "key", after=40, order_by=["id"]), "id", "key"
        )
    ]
    assert all(a < b for a, b in pairwise([40, *ordered_keys]))


def test_row_numbers_are_consecutive_and_independent_of_partitioning(spark):
    first, second = (
        values(
            with_row_numbers(spark.range(3000).repartition(n), "no", "id"), "id", "no"
        )
        for n in (1, 7)
    )
    assert first == second
    assert sorted(row_number for _, row_number in first) == list(range(1, 3001))


def test_duplicate_lookup_keys_do_not_cause_join_fanout(spark):
    dim_df = make_df(
        spark, "code string, key int, name string", [("A", 2, "b"), ("A", 1, "a")]
    )
    deduped_df = dedupe_by_code(dim_df, "code", "key", "name")
    df = make_df(spark, "wanted string", [("A",), ("B",), (None,)])
    result_df = lookup(df, col("wanted"), deduped_df, "code", {"found": "name"})
    assert values(result_df) == [(None, None), ("A", "a"), ("B", None)]


def test_split_hot_keys_preserves_all_rows(events):
    regular_df, hot_df = split_hot_keys(events, ["key"], hot_rows=100)
    assert Counter(values(hot_df, "key")) == {"hot": 150}
    assert Counter(values(regular_df, "key")) == {"few": 9, "pair": 2, "single": 1}
    assert split_hot_keys(events, ["key"])[1] is None


@pytest.mark.parametrize("shape", ["cycle", "mixed"])
def test_pagerank_converges_to_exact_solution(spark, shape):
    rng = random.Random(5)
    edges = [(0, 1, 1), (1, 0, 1)]
    if shape == "mixed":
        edges += (
            [(n, n + 1, 1) for n in range(100, 120)]
            + [(n, 2, 50) for n in range(3, 40)]
            + [(2, 0, 1)]
        )
        edges += [
            (rng.randrange(2, 50), rng.randrange(2, 60), rng.randrange(1, 9))
            for _ in range(100)
        ]
    ranks_df = graph.pagerank(
        make_df(spark, "source int, target int, weight int", edges)
    )
    assert dict(values(ranks_df)) == pytest.approx(exact_pagerank(edges), rel=1e-4)


def test_connected_components_on_long_shuffled_chain(spark):
    chain = random.Random(7).sample(range(200), 200)
    edges = [("x", a, b) for a, b in pairwise(chain)] + [
        ("x", 500, 500),
        ("y", 9, 8),
        ("y", 8, 9),
        ("y", 3, 4),
    ]
    components_df = graph.connected_components(
        make_df(spark, "g string, source int, target int", edges), ["g"]
    )
    expected = [("x", node, 0) for node in range(200)]
    expected += [("x", 500, 500), ("y", 3, 3), ("y", 4, 3), ("y", 8, 8), ("y", 9, 8)]
    assert values(components_df, "g", "node", "component") == expected


def test_shortest_path_prefers_lower_cost_over_fewer_hops(spark):
    edges = [(n, n + 1, 1) for n in range(12)] + [(0, 8, 50), (12, 0, 1), (99, 0, 1)]
    edges_df = make_df(spark, "node int, target int, price int", edges)

    def expand_frontier(frontier_df):
        return frontier_df.join(edges_df, "node").selectExpr(
            "target AS node", "cost + price AS cost"
        )

    costs_df = graph.shortest_path_costs(
        make_df(spark, "node int, cost int", [(0, 0)]), "cost", expand_frontier
    )
    assert values(costs_df) == [(n, n) for n in range(13)]
