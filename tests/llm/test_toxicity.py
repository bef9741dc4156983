"""Tests for the toxicity classifier on held-out documents. The insults used here are made up."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql.functions import array_join, collect_list, lit

from skyledger.llm.queries import read, toxicity_scores, train_default_toxicity_model
from skyledger.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    make_random_text,
    with_conflicting_columns,
)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (n, make_random_text(n, 30) + (" you zwackwurzel" if n % 4 == 0 else ""))
        for n in range(400)
    ]
    edge_case_texts = [(400, None), (401, ""), (None, "x"), texts[0]]
    edge_case_labels = [(400, 0), (401, 0), (None, 1), (1, None), (0, 1)]
    docs_df = with_conflicting_columns(documents(spark, texts + edge_case_texts))
    labels_df = labels(
        spark, [(n, int(n % 4 == 0)) for n in range(400)] + edge_case_labels
    )
    return train_toxicity(docs_df, labels_df, max_examples=300)


def test_detects_unseen_insult_variants_at_any_position(spark, model):
    texts = [
        f"ZWACKWURZELS! {make_random_text(500, 30)}",
        f"{make_random_text(501, 30)} " * 20_000 + "zwackwurzel",
    ]
    docs_df = documents(
        spark,
        enumerate([*texts, make_random_text(502, 30), make_random_text(503, 3000)]),
    )
    assert [row.predicted for row in score_toxicity(docs_df, model).collect()] == [
        1,
        1,
        0,
        0,
    ]


def test_scores_large_batch_with_bounded_memory(model):
    texts = [make_random_text(n, 300) + " zwackwurzel" * (n % 2) for n in range(20)]
    unbatched_scores = [model.probabilities(pa.array([text]))[0] for text in texts]
    batch = pa.array(texts * 100)
    tracemalloc.start()
    try:
        scores = model.probabilities(batch)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert scores.tolist() == pytest.approx(unbatched_scores * 100)
    assert peak_bytes < 20e6


def test_handles_edge_case_rows(spark, model):
    rows = [(1, None), (None, ""), (2, "İx 😀"), (2, "İx 😀")]
    docs_df = with_conflicting_columns(documents(spark, rows)).withColumn(
        "score", lit("old")
    )
    scored_rows = score_toxicity(docs_df, model).collect()
    assert (
        scored_rows[0].score == scored_rows[1].score < 0.5
        and 0 <= scored_rows[2].score == scored_rows[3].score <= 1
    )
    assert_conflicting_columns_preserved(scored_rows)
    assert score_toxicity(documents(spark, []), model).count() == 0


@pytest.mark.parametrize(("given", "score"), [([], 0.5), ([(0, 0), (1, 0)], 0.25)])
def test_score_is_constant_when_training_data_lacks_a_class(spark, given, score):
    docs_df = documents(spark, [(n, make_random_text(n, 10)) for n in range(3)])
    scored_df = score_toxicity(docs_df, train_toxicity(docs_df, labels(spark, given)))
    assert [row.score for row in scored_df.collect()] == pytest.approx([score] * 3)


def test_held_out_accuracy_on_sample_corpus(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    docs_df = read(spark, data_dir, "documents")
    labels_df = read(spark, data_dir, "labels")
    scored_rows = (
        toxicity_scores(spark, data_dir)
        .join(labels_df, "doc_id")
        .orderBy("doc_id")
        .collect()
    )
    toxic_predictions, clean_predictions = (
        [row.predicted for row in scored_rows if row.held_out and row.toxic == label]
        for label in (1, 0)
    )
    assert sum(toxic_predictions) > 0.8 * len(toxic_predictions) and sum(
        clean_predictions
    ) < 0.02 * len(clean_predictions)

    flipped_labels_df = labels(
        spark, [(row.doc_id, row.toxic ^ row.held_out) for row in scored_rows]
    )
    rescored_df = score_toxicity(
        docs_df.join(labels_df, "doc_id"),
        train_default_toxicity_model(docs_df.repartition(3), flipped_labels_df),
    )
    assert [
        row.score for row in rescored_df.orderBy("doc_id").collect()
    ] == pytest.approx([row.score for row in scored_rows])


def test_text_length_does_not_cause_false_positives(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    docs_df = read(spark, data_dir, "documents")
    labels_df = read(spark, data_dir, "labels")
    concatenated_text = array_join(collect_list("text"), " ").alias("text")
    long_docs_df = (
        docs_df.join(labels_df, "doc_id")
        .groupBy("lang", "toxic")
        .agg(concatenated_text)
    )
    scored_df = score_toxicity(
        long_docs_df, train_default_toxicity_model(docs_df, labels_df)
    )
    assert set(map(tuple, scored_df.select("toxic", "predicted").collect())) == {
        (0, 0),
        (1, 1),
    }
