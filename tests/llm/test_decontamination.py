"""Tests for benchmark decontamination, validated against brute-force greedy string tiling."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contamination,
)
from skyledger.llm.queries import benchmark_contamination, read
from skyledger.llm.tiling import greedy_string_tiling
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    make_random_text,
    with_conflicting_columns,
)


def brute_force_tiles(
    item: list, doc: list, min_match: int
) -> list[tuple[int, int, int]]:
    item, doc, tiles = list(item), list(doc), []

    def match_length(i: int, j: int) -> int:
        pairs = enumerate(zip([*item[i:], None], [*doc[j:], None], strict=False))
        return next(offset for offset, (a, b) in pairs if a is None or a != b)

    while True:
        matches = (
            (i, j, match_length(i, j))
            for i, a in enumerate(item)
            for j, b in enumerate(doc)
            if a == b
        )
        i, j, length = max(matches, key=lambda match: match[2], default=(0, 0, 0))
        if length < min_match:
            return tiles
        tiles.append((i, j, length))
        item[i : i + length] = doc[j : j + length] = [None] * length


def benchmark(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 2), max_size=30),
    st.lists(st.integers(0, 2), max_size=40),
    st.integers(1, 4),
)
def test_greedy_string_tiling_matches_brute_force(item, doc, min_match):
    tiles = greedy_string_tiling(
        np.array(item, np.uint64), np.array(doc, np.uint64), min_match
    )
    assert tiles == brute_force_tiles(item, doc, min_match)


def test_candidate_filtering_has_no_false_negatives_with_common_phrases(spark):
    rng = random.Random(1)
    common_phrase = ["which", "of", "the", "following"]
    items = [
        common_phrase + rng.choices("abcd", k=rng.randint(4, 20)) for _ in range(30)
    ]
    docs = [
        common_phrase * (n % 2) + rng.choices("abcd", k=rng.randint(0, 40))
        for n in range(40)
    ]
    coverage_by_pair = {
        (doc_id, item_id): sum(
            length for _, _, length in brute_force_tiles(item, doc, 4)
        )
        / len(item)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
    }
    input_dfs = documents(spark, enumerate(map(" ".join, docs))), benchmark(
        spark, enumerate(map(" ".join, items))
    )
    leaks_df = find_leaks(*input_dfs)
    actual = {(row.doc_id, row.item_id): row.coverage for row in leaks_df.collect()}
    assert (
        actual
        == {
            pair: coverage
            for pair, coverage in coverage_by_pair.items()
            if coverage >= 0.5
        }
        != {}
    )


def test_detects_reordered_and_reformatted_passages(spark):
    words = make_random_text(1, 40).split()
    phrases = [" ".join(words[start : start + 5]) for start in range(0, 40, 5)]
    texts = [
        f"{make_random_text(2, 100)} {' and so '.join(reversed(phrases))}",
        "“" + "—".join(words).upper() + "”",
        " ".join(words[:20]),
        " ".join(words[:19] * 3),
        " ".join(sorted(words)),
        "他说天地玄黄宇宙洪荒是第一句",
    ]
    docs_df = documents(spark, enumerate(texts))
    items_df = benchmark(spark, [(7, " ".join(words)), (8, "天地玄黄，宇宙洪荒。")])
    flagged_rows = (
        flag_contamination(docs_df, find_leaks(docs_df, items_df))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.contaminated, row.coverage, row.item_id) for row in flagged_rows] == [
        *[(True, 1.0, 7), (True, 1.0, 7), (True, 0.5, 7)],
        *[(False, 0.0, None), (False, 0.0, None), (True, 1.0, 8)],
    ]


def test_handles_edge_case_rows(spark):
    item_text = make_random_text(1, 20)
    null_id_text = make_random_text(2, 20)
    items_df = benchmark(
        spark,
        [
            (2, item_text),
            (1, item_text),
            (None, null_id_text),
            (3, None),
            (4, ""),
            (5, "too short"),
        ],
    )
    rows = [
        (1, None),
        (2, ""),
        (3, item_text),
        (3, item_text),
        (3, "too short"),
        (None, null_id_text),
        (None, "clean"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (4, f"{make_random_text(3, 200_000)} {item_text}")])
    )
    leaks_df = find_leaks(docs_df, with_conflicting_columns(items_df))
    assert Counter((row.doc_id, row.item_id) for row in leaks_df.collect()) == Counter(
        [(3, 1), (None, None), (4, 1)]
    )
    clean_rows = drop_contaminated(docs_df, leaks_df).collect()
    assert {(row.doc_id, row.text) for row in clean_rows} == {
        (1, None),
        (2, ""),
        (3, "too short"),
        (None, "clean"),
    }
    assert_conflicting_columns_preserved(clean_rows)


def test_empty_inputs_produce_no_leaks(spark):
    rows = [(1, make_random_text(1, 20))]
    assert find_leaks(documents(spark, []), benchmark(spark, rows)).count() == 0
    assert find_leaks(documents(spark, rows), benchmark(spark, [])).count() == 0


def test_flags_contaminated_documents_in_sample_corpus(spark, sample_data):
    def read_normalized_texts(table_name: str) -> dict[int, str]:
        rows = read(spark, data_dir, table_name).collect()
        return {row[0]: " ".join(re.findall(r"\w+", row.text.lower())) for row in rows}

    data_dir = str(sample_data / "sf0.01")
    items = read_normalized_texts("benchmark").values()
    expected = {
        doc_id: any(item in text for item in items)
        for doc_id, text in read_normalized_texts("documents").items()
    }
    assert {
        row.doc_id: row.contaminated
        for row in benchmark_contamination(spark, data_dir).collect()
    } == expected
