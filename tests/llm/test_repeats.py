"""Tests for repeated-passage removal, checked against a brute-force sliding-window count."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.arrays import find_true_runs
from skyledger.llm.hashing import HASH_BASE
from skyledger.llm.queries import read, repeated_passages
from skyledger.llm.repeats import remove_repeats
from skyledger.llm.suffixes import suffix_array
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    make_random_text,
    with_conflicting_columns,
)


def brute_force_remove_repeats(
    texts: list[str | None], width: int
) -> list[tuple[bytes, list[tuple[int, int]]]]:
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(data[i : i + width])
        for data in encoded_texts
        for i in range(len(data) - width + 1)
    )
    results = []
    for data in encoded_texts:
        removed_mask = np.zeros(len(data), bool)
        for i in range(len(data) - width + 1):
            if window_counts[hash(data[i : i + width])] > 1:
                removed_mask[i : i + width] = True
        spans = list(map(tuple, np.transpose(find_true_runs(removed_mask)).tolist()))
        results.append((np.frombuffer(data, np.uint8)[~removed_mask].tobytes(), spans))
    return results


def run_repeat_removal(spark, texts, **options):
    rows = (
        remove_repeats(documents(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [
        (bytes(row.kept_bytes), [tuple(span) for span in row.removed_spans])
        for row in rows
    ]


@pytest.mark.parametrize(
    "base", [HASH_BASE, 1], ids=["sound hash", "hash under which anagrams collide"]
)
@settings(deadline=None, max_examples=150)
@given(st.text("ab\0", min_size=1, max_size=60), st.integers(1, 60))
def test_suffix_and_lcp_arrays_match_brute_force(base, text, group_size):
    data, starts = text.encode(), np.arange(len(text))
    groups = starts // group_size
    order, lcp = suffix_array(
        np.frombuffer(data, np.uint8), starts, len(data) - starts, groups, base
    )
    assert order.tolist() == sorted(
        starts, key=lambda start: (groups[start], data[start:])
    )
    for i in np.flatnonzero(np.diff(groups) == 0):
        assert lcp[i + 1] == len(commonprefix([data[order[i] :], data[order[i + 1] :]]))


@pytest.mark.parametrize(("width", "bucket_size"), [(2, 50), (9, 1000), (14, 4)])
def test_removes_dense_repeats_with_small_alphabet(spark, width, bucket_size):
    rng = random.Random(width)
    texts = [
        "".join(rng.choices("abé", [5, 5, 1], k=rng.randint(0, 120))) for _ in range(60)
    ]
    assert run_repeat_removal(
        spark, texts, min_bytes=width, bucket_size=bucket_size
    ) == brute_force_remove_repeats(texts, width)


def test_handles_frequent_passages_periodic_text_and_min_length_boundary(spark):
    frequent_passage = make_random_text(1, 60)
    at_threshold = "".join(map(str, range(1000, 1050)))
    below_threshold = "".join(map(str, range(2000, 2050)))[1:]
    texts = [
        f"{make_random_text(n, 30)} {frequent_passage} {make_random_text(-n - 1000, 30)}"
        for n in range(10, 90)
    ] + [make_random_text(2, 80)] * 70
    texts += [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        "x" * 200,
        "y" * 201,
        "ha " * 5000,
    ]
    actual = run_repeat_removal(spark, texts, bucket_size=16)
    assert actual == brute_force_remove_repeats(texts, 200)
    assert [len(kept_bytes) for kept_bytes, _ in actual[-7:]] == [
        2,
        2,
        201,
        201,
        200,
        0,
        0,
    ]


def test_handles_edge_case_rows(spark):
    duplicate_text = make_random_text(1, 50)
    unique_text = make_random_text(2, 50)
    long_text = make_random_text(3, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, duplicate_text),
        (3, duplicate_text),
        (3, unique_text),
        (None, "short"),
        (None, long_text[:3000]),
        (4, long_text),
    ]
    result = remove_repeats(with_conflicting_columns(documents(spark, rows))).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(
        [
            (1, None),
            (2, ""),
            (3, ""),
            (3, ""),
            (3, unique_text),
            (None, "short"),
            (None, ""),
            (4, long_text[3000:]),
        ]
    )
    assert_conflicting_columns_preserved(result)
    assert remove_repeats(documents(spark, [])).count() == 0


def test_split_multibyte_character_becomes_replacement_character(spark):
    rows = (
        remove_repeats(documents(spark, [(1, "abcdé"), (2, "abcdè")]), min_bytes=4)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, row.kept_bytes) for row in rows] == [
        ("\ufffd", b"\xa9"),
        ("\ufffd", b"\xa8"),
    ]


def test_rejects_min_bytes_below_two(spark):
    with pytest.raises(ValueError, match="two bytes"):
        remove_repeats(documents(spark, []), min_bytes=1)


def test_sample_corpus_matches_brute_force(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    texts = [
        row.text
        for row in read(spark, data_dir, "documents").orderBy("doc_id").collect()
    ]
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for text, (kept_bytes, spans) in zip(
            texts, brute_force_remove_repeats(texts, 200), strict=True
        )
    ]
    assert [
        row[1:]
        for row in repeated_passages(spark, data_dir).orderBy("doc_id").collect()
    ] == expected
