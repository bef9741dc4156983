"""Tests for the corpus pipeline, using synthetic data that exercises every stage, edge-case rows and empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, length, lit, when

import corpus_pipeline
from skyledger.llm.queries import read
from skyledger.llm.storage import materialize
from tests.builders import make_df, values
from tests.llm.corpora import (
    documents,
    make_random_text,
    with_conflicting_columns,
    split_words,
)

BENCHMARK_ITEM = make_random_text(-5000, 30)


def write_tables(spark, folder, texts, labels, benchmark_items):
    source = when(col("doc_id") % 3 > 0, (col("doc_id") % 3).cast("string"))
    metadata_columns = {
        "lang": lit(None).cast("string"),
        "source": source,
        "n_chars": length("text").cast("long"),
    }
    with_conflicting_columns(
        documents(spark, texts).withColumns(metadata_columns)
    ).write.parquet(f"{folder}/documents.parquet")
    make_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    make_df(spark, "item_id long, text string", benchmark_items).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_changes_only_its_target_rows(spark, tmp_path):
    texts = [
        (n, make_random_text(n, 40) + " you zwackwurzel" * (n < 60)) for n in range(240)
    ]
    texts += [
        (300, make_random_text(100, 41)),
        (301, f"{make_random_text(301, 40)} {BENCHMARK_ITEM}"),
        (302, f"{make_random_text(302, 40)} zed@post.example"),
    ]
    texts += [
        (303, None),
        (304, ""),
        (None, make_random_text(305, 40)),
        *[(306, f"{make_random_text(306, 40)} " * 3000)] * 2,
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        texts,
        [(n, int(n < 60)) for n in range(240)],
        [(1, BENCHMARK_ITEM)],
    )

    stage_dfs = [read(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes[:5] for df in stage_dfs[1:-1])
    stage_rows = [set(values(df, "doc_id", "text")) for df in stage_dfs[:-1]]
    changed_ids = [
        {doc_id for doc_id, _ in before - after}
        for before, after in zip(stage_rows, stage_rows[1:], strict=False)
    ]
    assert changed_ids == [set(range(60)), {300}, {301}, {302}]
    assert stage_dfs[-2].count() == len(texts) - 62

    before, after = (
        sum(len(split_words(text)) for text in values(df, "text"))
        for df in stage_dfs[-2:]
    )
    assert after == pytest.approx(1.5 * before, abs=3)


def test_empty_tables_produce_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).count()
        == 0
    )
