"""Test text metrics against a pure-Python reference, and the label model against known accuracies and held-out labels."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from skyledger.llm.quality import (
    LabelingRule,
    fit_label_model,
    score_quality,
    compute_text_metrics,
)
from skyledger.llm.queries import quality_verdicts, read
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    documents,
    make_random_text,
    with_conflicting_columns,
    split_words,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def counted_by_hand(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_sentences(seed: int) -> str:
    line_seeds = range(100 * seed, 100 * seed + 9)
    return "\n".join(
        f"The {make_random_text(line_seed, 4)} of the {make_random_text(line_seed + 10**6, 5)}."
        for line_seed in line_seeds
    )


def test_metrics_match_reference_on_random_and_edge_case_texts(spark):
    rng = random.Random(1)
    alphabet = [
        "a",
        "b",
        "😀",
        "#",
        "\xa0",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\t",
        "\r",
        "\v",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 90))) for _ in range(300)]
    texts += [
        None,
        "",
        "a a a",
        "a a a a",
        f"{make_random_text(1, 150_000)} {make_random_text(1, 500)}",
    ]
    metrics_df = compute_text_metrics(documents(spark, enumerate(texts)))
    assert_no_python_udfs(metrics_df)
    assert list(
        map(tuple, metrics_df.orderBy("doc_id").select(COUNT_COLUMNS).collect())
    ) == list(map(counted_by_hand, texts))


def test_label_model_estimates_rule_accuracies_without_labels(spark):
    rng = random.Random(2)
    accuracies = {"r0": 0.95, "r1": 0.85, "r2": 0.8, "r3": 0.7, "r4": 0.5}

    def simulate_vote(true_label: int, accuracy: float) -> int:
        return (
            0
            if rng.random() < 0.3
            else true_label if rng.random() < accuracy else -true_label
        )

    true_labels = rng.choices([1, -1], [7, 3], k=20_000)
    rows = [
        (1, *(simulate_vote(true_label, accuracy) for accuracy in accuracies.values()))
        for true_label in true_labels
    ]
    votes_df = spark.createDataFrame(rows, ["n_words", *accuracies])
    model = fit_label_model(
        votes_df,
        [LabelingRule(name, f"{name} < 0", f"{name} > 0") for name in accuracies],
    )
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    for *votes, probability in (
        votes_df.distinct().select(*accuracies, model.probability()).collect()
    ):
        assert probability == pytest.approx(model.posterior(votes))


def test_keeps_clean_documents_and_those_failing_a_single_rule(spark):
    texts = [make_sentences(seed) for seed in range(150)] + [
        make_sentences(seed).replace(".", "") for seed in range(150, 200)
    ]
    metrics_df = compute_text_metrics(documents(spark, enumerate(texts)))
    assert (
        score_quality(metrics_df, fit_label_model(metrics_df))
        .filter("NOT kept")
        .count()
        == 0
    )


def test_handles_edge_case_rows(spark):
    low_quality_text = " ".join(
        f"{word}$$$" for word in make_random_text(1, 80).upper().split()
    )
    rows = [
        (1, make_sentences(1)),
        (1, make_sentences(1)),
        (None, low_quality_text),
        (2, None),
        (3, ""),
    ]
    metrics_df = compute_text_metrics(with_conflicting_columns(documents(spark, rows)))
    scored_rows = score_quality(metrics_df, fit_label_model(metrics_df)).collect()
    assert [row.base_failed for row in scored_rows] == [False, False, False, True, True]
    assert [row.kept for row in scored_rows] == [True, True, False, False, False]
    assert_conflicting_columns_preserved(scored_rows)
    empty_df = compute_text_metrics(documents(spark, []))
    assert score_quality(empty_df, fit_label_model(empty_df)).count() == 0


def test_predictions_match_sample_corpus_labels(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    labels_df = read(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality = 1 AS good"
    )
    scored_rows = (
        quality_verdicts(spark, data_dir)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert (
        sum(row.kept == row.good for row in scored_rows)
        >= 0.99 * len(scored_rows)
        > sum(row.good for row in scored_rows)
    )
