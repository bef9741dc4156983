"""Helpers for building and checking small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for intermediate columns.
CONFLICTING_COLUMNS = [
    *(
        "document",
        "origin",
        "data",
        "seed",
        "a",
        "b",
        "node",
        "component",
        "count",
        "digest",
        "item",
        "row",
        "parts",
    ),
    *(
        "replaced",
        "group",
        "range_number",
        "before",
        "words",
        "lines",
        "probe",
        "fold",
        "key",
        "content",
        "position",
    ),
]


def make_random_text(seed: int, n_words: int) -> str:
    """Generate random words from a vocabulary large enough to avoid accidental n-gram overlap between texts."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghilmnoprstué", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows."""
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts}))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each name in ``CONFLICTING_COLUMNS``, with the name as its literal value."""
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(rows: list) -> None:
    """Assert that the columns added by ``with_conflicting_columns`` are unchanged in the collected rows."""
    assert rows
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that the physical plan runs no Python code on the executors."""
    assert not re.search(
        "Python|Pandas|MapInArrow", df._jdf.queryExecution().executedPlan().toString()
    )
