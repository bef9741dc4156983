"""Tests for near-duplicate grouping, checked against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from skyledger.llm import storage
from skyledger.llm.components import connected_components
from skyledger.llm.forest import LSHForest
from skyledger.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from skyledger.llm.overlap import verify_similar_pairs, find_cross_component_candidates
from skyledger.llm.queries import near_duplicate_groups, read
from skyledger.operators.reuse import materialize_measuring
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    make_random_text,
    with_conflicting_columns,
)


def brute_force_components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def find_similar_pairs(shingle_sets: dict[int, set]) -> set[tuple[int, int]]:
    def is_similar(a: set, b: set) -> bool:
        return 4 * min(len(a), len(b)) >= 3 * max(len(a), len(b)) > 0 and 7 * len(
            a & b
        ) >= 3 * (len(a) + len(b))

    return {
        (a, b)
        for a, b in combinations(sorted(shingle_sets), 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    }


def brute_force_near_duplicates(rows) -> set[tuple]:
    shingle_sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets[doc_id] = {
            b" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    labels = brute_force_components(shingle_sets, find_similar_pairs(shingle_sets))
    return {
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in shingle_sets
    }


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


@pytest.mark.parametrize(
    "forest",
    [LSHForest(), LSHForest(neighbours=1)],
    ids=["usual", "nearly all regions crowded"],
)
def test_groups_match_brute_force_for_stars_chains_duplicates_and_boilerplate(
    spark, forest
):
    rng = random.Random(1)
    texts = [
        apply_random_edits(make_random_text(1, 150), rng.randint(0, 7), rng)
        for _ in range(200)
    ]
    texts += [
        apply_random_edits(make_random_text(2, 150), rng.randint(1, 3), rng)
        for _ in range(60)
    ]
    texts += [make_random_text(3, 100)]
    for _ in range(40):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    texts += [
        f"{make_random_text(4, 80)} {make_random_text(100 + n, rng.randint(8, 40))}"
        for n in range(80)
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    assert set(
        map(
            tuple,
            group_near_duplicates(documents(spark, rows), forest=forest).collect(),
        )
    ) == brute_force_near_duplicates(rows)


def test_handles_threshold_boundary_short_texts_and_letter_case(spark):
    words = make_random_text(1, 104).split()
    texts = [" ".join(words), " ".join(words[:79]), " ".join(words[26:])]
    texts += [
        "One  two\tthree",
        "one two\nTHREE",
        "one two",
        "École",
        "école",
        "a\xa0b",
        "a b",
        " ",
        " ",
        None,
        "",
    ]
    actual = set(
        map(tuple, group_near_duplicates(documents(spark, enumerate(texts))).collect())
    )
    assert actual == brute_force_near_duplicates(enumerate(texts))
    assert {doc_id for doc_id, _, _, kept in actual if not kept} == {1, 4}


def test_handles_edge_case_rows(spark):
    text_a = make_random_text(1, 30)
    text_b = make_random_text(2, 30)
    long_text = make_random_text(3, 100_000)
    rows = [
        (1, text_a),
        (5, text_a),
        (5, text_b),
        (6, text_b),
        (None, text_a),
        (7, long_text),
        (7, long_text),
        (8, long_text + " more"),
        (9, None),
    ]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert Counter(row.doc_id for row in deduplicated) == Counter([1, None, 7, 7, 9])
    assert_conflicting_columns_preserved(deduplicated)
    assert group_near_duplicates(documents(spark, [])).count() == 0


def test_exact_search_finds_all_cross_component_pairs(spark):
    rng = random.Random(2)
    shingle_sets = {
        doc_id: set(rng.sample(range(14), rng.randint(1, 12))) for doc_id in range(150)
    }
    rows = [
        (doc_id, max(doc_id - 100, 0), sorted(shingles))
        for doc_id, shingles in shingle_sets.items()
    ]
    shingles_df = spark.createDataFrame(
        rows, "doc_id long, component long, shingles array<long>"
    )
    actual = set(
        map(
            tuple,
            verify_similar_pairs(
                find_cross_component_candidates(shingles_df, 75), shingles_df, 75
            ).collect(),
        )
    )
    assert (
        actual
        == {(a, b) for a, b in find_similar_pairs(shingle_sets) if b > 100}
        != set()
    )


def test_connected_components_with_graph_contraction(spark):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(150)] + [(1000, n) for n in range(900, 1100)]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ]
    labels_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), task_links=60
    )
    assert dict(labels_df.collect()) == brute_force_components(
        {node for edge in edges for node in edge}, edges
    )


def count_python_operators_by_stage(plan) -> list[int]:
    stage_count = int(plan.nodeName() == "MapInArrow")
    upstream_counts = []
    for i in range(plan.children().size()):
        child_count, *child_upstream_counts = count_python_operators_by_stage(
            plan.children().apply(i)
        )
        stage_count = stage_count + child_count
        upstream_counts = upstream_counts + child_upstream_counts
    return (
        [0, stage_count, *upstream_counts]
        if "Exchange" in plan.nodeName()
        else [stage_count, *upstream_counts]
    )


def test_uses_at_most_one_python_worker_per_task(spark, monkeypatch):
    worker_counts = []

    def materialize_spy(df, **metrics):
        plan = df._jdf.queryExecution().executedPlan()
        worker_counts.extend(
            count_python_operators_by_stage(
                plan.initialPlan() if "Adaptive" in plan.nodeName() else plan
            )
        )
        return materialize_measuring(df, **metrics)

    monkeypatch.setattr(storage, "materialize_measuring", materialize_spy)
    rows = [
        (1, make_random_text(1, 60)),
        (2, make_random_text(1, 61)),
        (3, make_random_text(3, 60)),
    ]
    assert set(
        map(tuple, group_near_duplicates(documents(spark, rows)).collect())
    ) == brute_force_near_duplicates(rows)
    assert max(worker_counts) == 1


def make_near_duplicate_entries(spark, forest: LSHForest, n_docs: int):
    """Build forest entries for synthetic signatures that each differ from a base signature in about 20% of their labels."""
    rng = random.Random(4)
    labels = [b"aa"] * 24 + [b"ab", b"ac", b"ad", b"ba", b"ca", b"da"]
    rows = [
        (doc_id, b"".join(rng.choices(labels, k=forest.labels)))
        for doc_id in range(n_docs)
    ]
    return storage.materialize(
        forest.plant(spark.createDataFrame(rows, "doc_id long, signature binary"))
    )


def count_joined_or_generated_rows(plan) -> int:
    if "Adaptive" in plan.nodeName():
        return count_joined_or_generated_rows(plan.executedPlan())
    if "QueryStage" in plan.nodeName():
        return count_joined_or_generated_rows(plan.plan())
    is_join_or_generate = "Join" in plan.nodeName() or plan.nodeName() == "Generate"
    n_output_rows = (
        plan.metrics().apply("numOutputRows").value() if is_join_or_generate else 0
    )
    return n_output_rows + sum(
        count_joined_or_generated_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


def test_large_group_is_split_per_path_not_per_document(spark):
    forest = LSHForest(trees=2)
    entries_df = make_near_duplicate_entries(spark, forest, 5000)
    leaves_df = forest._leaves(entries_df)
    assert len(leaves_df.collect()) == entries_df.count()
    n_dense_entries = forest.crowded(entries_df).count()
    assert (
        n_dense_entries
        <= count_joined_or_generated_rows(
            leaves_df._jdf.queryExecution().executedPlan()
        )
        < 2 * n_dense_entries
    )


def test_leaf_is_shallowest_bucket_within_size_limit(spark):
    forest = LSHForest(trees=1)
    entries_df = make_near_duplicate_entries(spark, forest, 600)
    rows = forest._leaves(entries_df).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        row.doc_id for row in entries_df.collect()
    )
    leaves, depths = defaultdict(set), set()
    for row in rows:
        leaves[row.leaf].add(row.doc_id)
    for row in rows:
        prefixes = {level: row.path[: 2 * level] for level in range(4, 9)}
        buckets = {
            level: {
                doc_id for doc_id, path, _ in rows if path.startswith(prefixes[level])
            }
            for level in prefixes
        }
        depth = min(
            (level for level, members in buckets.items() if len(members) <= 8),
            default=None,
        )
        assert (
            leaves[row.leaf] == buckets[depth]
            if depth
            else leaves[row.leaf] < buckets[8]
        )
        depths.add(depth)
    assert depths == {4, 5, 6, 7, 8, None}


def test_sample_corpus_matches_brute_force(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    rows = read(spark, data_dir, "documents").select("doc_id", "text").collect()
    assert set(
        map(tuple, near_duplicate_groups(spark, data_dir).collect())
    ) == brute_force_near_duplicates(rows)
