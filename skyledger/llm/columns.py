"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_count,
    struct,
    transform,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. Returns 0 for null text."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, checksum: int>"


def document_key() -> Column:
    """Build a join key that distinguishes documents even when ``doc_id`` is null or duplicated."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("checksum")
    )


def join_by_document(docs: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join ``docs`` to ``right`` on the ``document_key`` in its ``document`` column. Name conflicts keep the right column."""
    join_key = unique_column_name(docs, "document")
    keyed_docs = docs.withColumn(join_key, document_key()).drop(
        *(name for name in right.columns if name != "document")
    )
    return keyed_docs.join(
        right.withColumnRenamed("document", join_key), join_key, how
    ).drop(join_key)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row rather than once per array element in ``body``."""
    return transform(array(value), lambda x: body(x))[0]
