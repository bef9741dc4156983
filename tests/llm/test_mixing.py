"""Tests for source mixing, validated against a sequential budget allocation."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from skyledger.llm.columns import word_count
from skyledger.llm.mixing import plan_mix, compute_source_targets, materialize_mix
from skyledger.llm.queries import plan_default_mix, read, source_mix
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    make_random_text,
    with_conflicting_columns,
    split_words,
)


def make_sized_docs_df(spark, rows):
    return spark.createDataFrame(
        rows, "doc_id long, source string, text string"
    ).withColumn("size", word_count())


def compute_expected_targets(sizes: dict, weights: dict) -> dict:
    targets = {}
    while True:
        uncapped_sources = [source for source in sizes if source not in targets]
        budget_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights[source] for source in uncapped_sources
        )
        capped_targets = {
            source: 2 * sizes[source]
            for source in uncapped_sources
            if weights[source] * budget_per_weight > 2 * sizes[source]
        }
        if not capped_targets:
            return targets | {
                source: weights[source] * budget_per_weight
                for source in uncapped_sources
            }
        targets |= capped_targets


def test_sample_corpus_mix_matches_sequential_allocation(spark, sample_data):
    plan_df = source_mix(spark, str(sample_data / "sf0.01"))
    assert_no_python_udfs(plan_df)
    rows = plan_df.orderBy(xxhash64(lit(0), "doc_id", "size")).collect()
    sizes = Counter()
    for row in rows:
        sizes[row.source] += row["size"]
    targets = compute_expected_targets(
        sizes,
        {source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted(sizes))},
    )
    assert {row.source: row.target for row in rows} == pytest.approx(targets)

    remaining_budget = {
        source: math.floor(target + 1e-6) for source, target in targets.items()
    }
    expected_taken = Counter()
    for row in rows * 2:
        n_words = min(row["size"], remaining_budget[row.source])
        expected_taken[row.doc_id] += n_words
        remaining_budget[row.source] -= n_words
    assert {row.doc_id: row.taken for row in rows} == expected_taken and len(
        rows
    ) == 1000


def test_handles_edge_case_rows(spark):
    rows = [(1, "a", "x y"), (1, "a", "x y"), (None, "a", " x\n\ty ")]
    rows += [(2, "B", None), (3, "B", ""), (4, "c", make_random_text(1, 50_000))]
    plan_df = plan_default_mix(
        with_conflicting_columns(make_sized_docs_df(spark, [*rows, (5, None, "z")]))
    )
    plan_rows = plan_df.collect()
    assert {row.source: row.target for row in plan_rows} == {
        "B": 0,
        "a": 12,
        "c": 1.5 * 50_007 - 14,
        None: 2,
    }
    assert sorted(row.taken for row in plan_rows) == [0, 0, 2, 4, 4, 4, 74_996]
    assert_conflicting_columns_preserved(plan_rows)

    mix_rows = materialize_mix(plan_df).collect()
    assert all(len(split_words(row.text)) == row["size"] for row in mix_rows)
    assert sum(row["size"] for row in mix_rows) == 75_010
    assert [
        rows[-1][2].startswith(row.text) for row in mix_rows if row.doc_id == 4
    ] == [True, True]
    assert materialize_mix(plan_default_mix(make_sized_docs_df(spark, []))).count() == 0


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    def sample_documents(session, seed):
        docs_df = make_sized_docs_df(
            session, [(n, "ab"[n % 2], "one two three") for n in range(300)]
        )
        weights_df = session.createDataFrame(
            [("a", 1), ("absent", 9)], "source string, weight int"
        )
        plan_df = plan_mix(
            docs_df, compute_source_targets(docs_df, weights_df, total_share=0.25), seed
        )
        return dict(plan_df.filter("taken > 0").select("doc_id", "taken").collect())

    single_partition_session = spark.newSession()
    single_partition_session.conf.set("spark.sql.shuffle.partitions", 1)
    baseline = sample_documents(spark, seed=1)
    assert (
        sample_documents(single_partition_session, seed=1)
        == baseline
        != sample_documents(spark, seed=2)
    )
    assert sum(baseline.values()) == 225 and all(doc_id % 2 == 0 for doc_id in baseline)


def test_duplicates_at_budget_cutoff_are_allocated_sequentially(spark):
    rows = (
        [(1, "a", "x y z")] * 5
        + [(None, None, "x y z")] * 5
        + [(n, "b", "x y z") for n in range(5)]
    )
    docs_df = with_conflicting_columns(
        make_sized_docs_df(spark, [*rows, (9, "unwanted", "x")])
    ).withColumn("cut", lit("mine"))
    budgets = [("a", 15, 7.0), (None, 15, 19.5), ("b", 15, 6.0)]
    plan_rows = plan_mix(
        docs_df,
        spark.createDataFrame(
            budgets, "source string, source_size long, target double"
        ),
    ).collect()
    taken_by_source = {
        row.source: sorted(
            other.taken for other in plan_rows if other.source == row.source
        )
        for row in plan_rows
    }
    assert taken_by_source == {
        "a": [0, 0, 1, 3, 3],
        None: [3, 3, 3, 4, 6],
        "b": [0, 0, 0, 3, 3],
        "unwanted": [0],
    }
    assert {row.cut for row in plan_rows} == {"mine"}


def test_text_column_is_not_shuffled(spark, sample_data, capsys):
    docs_df = read(spark, str(sample_data / "sf0.01"), "documents").withColumn(
        "size", word_count()
    )
    materialize_mix(plan_default_mix(docs_df)).explain()
    physical_plan = capsys.readouterr().out
    assert (
        physical_plan.count("Exchange")
        == physical_plan.count("BroadcastExchange")
        == physical_plan.count("text:string")
        == 1
    )
