"""Queries that run the corpus operators with default settings on full ``<table>.parquet`` tables in a directory."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    lit,
    octet_length,
    spark_partition_id,
)

from skyledger.llm.chats import format_chats
from skyledger.llm.columns import text_or_empty, word_count
from skyledger.llm.decontamination import find_leaks, flag_contamination
from skyledger.llm.mixing import (
    apply_cutoffs,
    plan_mix,
    compute_source_cutoffs,
    compute_source_targets,
)
from skyledger.llm.near_duplicates import group_near_duplicates
from skyledger.llm.personal_data import replace_personal_data
from skyledger.llm.prefix_sums import with_prefix_sums
from skyledger.llm.quality import fit_label_model, score_quality, compute_text_metrics
from skyledger.llm.repeats import remove_repeats
from skyledger.llm.storage import materialize
from skyledger.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from skyledger.llm.warc import build_page_index, read_archives, write_archives
from skyledger.sources.files import create_scratch_dir

SURROGATE_KEY_SETTING = "spark.skyledger.surrogates.secret"
# For demos only: anyone who knows the key can test guesses of the original values.
_DEMO_SURROGATE_KEY = "not a secret"
_SOURCE_WEIGHT_CYCLE = [5.0, 2.0, 1.0]


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents whose matches of four or more tokens cover half a benchmark item, and report the worst item."""
    docs = read(spark, data_dir, "documents")
    flagged = flag_contamination(
        docs, find_leaks(docs, read(spark, data_dir, "benchmark"))
    )
    return flagged.select("doc_id", "contaminated", "n_items", "coverage", "item_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return each document's removal counts and a digest of what remains."""
    docs = read(spark, data_dir, "documents")
    sized_docs = docs.select(
        "doc_id", "text", octet_length(text_or_empty()).cast("long").alias("n_bytes")
    )
    return remove_repeats(sized_docs).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at 75% Jaccard similarity on five-word shingles and flag the one to keep in each group."""
    return group_near_duplicates(read(spark, data_dir, "documents"))


def surrogate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents with their personal data replaced by surrogates."""
    return with_surrogates(read(spark, data_dir, "documents"))


def with_surrogates(docs: DataFrame) -> DataFrame:
    """Replace personal data using the session's key, and recompute ``n_chars`` where the text changed."""
    pseudonymised = replace_personal_data(
        docs, docs.sparkSession.conf.get(SURROGATE_KEY_SETTING, _DEMO_SURROGATE_KEY)
    )
    return pseudonymised.withColumn(
        "n_chars", expr("IF(n_replaced > 0, length(text), n_chars)")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document under ``compute_default_targets``."""
    sizes = materialize(
        read(spark, data_dir, "documents").select(
            "doc_id", "source", word_count().alias("size")
        )
    )
    return plan_mix(sizes, compute_default_targets(sizes)).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def plan_default_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix with ``compute_default_targets``. Suits wide rows: planning uses a narrow materialized projection."""
    sizes = materialize(docs.select("doc_id", "source", "size"))
    return apply_cutoffs(
        docs, compute_source_cutoffs(sizes, compute_default_targets(sizes))
    )


def compute_default_targets(sizes: DataFrame) -> DataFrame:
    """Compute targets for 150% of all words, capped at two epochs, cycling weights 5, 2, 1 over the sorted sources."""
    order = col("source").asc_nulls_last()
    sources = sizes.select("source").distinct().repartitionByRange(order)
    sources = materialize(
        sources.withColumns({"one": lit(1), "range_number": spark_partition_id()})
    )
    indexed_sources = with_prefix_sums(
        sources, "one", "range_number", [order], {"place": "one"}
    )
    weights = indexed_sources.withColumn(
        "weight", lit(_SOURCE_WEIGHT_CYCLE)[col("place") % len(_SOURCE_WEIGHT_CYCLE)]
    )
    return compute_source_targets(sizes, weights, total_share=1.5, max_epochs=2)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the model from ``train_default_toxicity_model`` and flag those in the holdout set."""
    docs = read(spark, data_dir, "documents")
    scored = score_toxicity(
        docs.select("doc_id", "text"),
        train_default_toxicity_model(docs, read(spark, data_dir, "labels")),
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def train_default_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model on two thirds of the labels, holding out the rest for evaluation."""
    return train_toxicity(docs, labels.filter(~_is_held_out()))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text metrics, quality probability and ``kept`` flag."""
    metrics = materialize(
        compute_text_metrics(
            read(spark, data_dir, "documents").select("doc_id", "text")
        ).drop("text")
    )
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    scored = score_quality(metrics, fit_label_model(metrics))
    return scored.select("doc_id", *metric_cols, "base_failed", "kept", "quality")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in a scratch directory, then index them with the fault-tolerant reader."""
    archive_dir = create_scratch_dir(spark, "archives").uri
    write_archives(read(spark, data_dir, "pages"), archive_dir, datetime.now(UTC))
    return build_page_index(read_archives(spark, archive_dir, with_payload=False)).drop(
        "path", "offset", "length"
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML, dropping any that are a prefix of another conversation."""
    return format_chats(read(spark, data_dir, "conversations"))
