"""Build a training mix from raw documents, removing toxic text, near-duplicates, benchmark contamination and PII.

Each stage takes the previous stage's output and the directory containing the other tables. Its result is written
to Parquet before the next stage starts, so losing an executor requires recomputing at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from skyledger.llm.columns import word_count
from skyledger.llm.decontamination import drop_contaminated, find_leaks
from skyledger.llm.mixing import materialize_mix
from skyledger.llm.near_duplicates import drop_near_duplicates
from skyledger.llm.queries import (
    plan_default_mix,
    read,
    train_default_toxicity_model,
    with_surrogates,
)
from skyledger.llm.storage import materialize
from skyledger.llm.toxicity import score_toxicity

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored 0.7 or higher by a classifier trained on ``labels``. Null text is scored as empty."""
    model = train_default_toxicity_model(docs, read(spark, sf_dir, "labels"))
    return (
        score_toxicity(docs.select(DOCUMENT_COLUMNS), model)
        .filter("predicted = 0")
        .select(DOCUMENT_COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster. Documents with no words or no id are kept."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(
        docs.select(DOCUMENT_COLUMNS),
        find_leaks(docs, read(spark, sf_dir, "benchmark")),
    )


def disguise_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values, keeping every document. Null and PII-free texts are unchanged."""
    return with_surrogates(docs.select(DOCUMENT_COLUMNS)).select(DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the mix as one row per document and ``epoch``, with ``size`` in words. Drop documents with no words."""
    mix = materialize_mix(
        plan_default_mix(docs.select(*DOCUMENT_COLUMNS, word_count().alias("size")))
    )
    return mix.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS, "epoch", "size"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", disguise_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage reads the full text, treats duplicate rows identically, drops input columns outside the document
    schema, and returns an empty result for empty input.
    """
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
