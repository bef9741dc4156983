"""Mix sources to target weights with exact token counts, using only built-in Spark functions.

Documents need a ``source`` and a ``size`` in tokens of any kind; ``columns.word_count`` provides a size in words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    struct,
    try_divide,
    try_mod,
    when,
    xxhash64,
)

from skyledger.llm.columns import unique_column_name
from skyledger.llm.prefix_sums import with_prefix_sums
from skyledger.llm.storage import materialize, materialize_and_count
from skyledger.operators.lookup import join_lookup

_RANGES_PER_PARTITION = 2
_WORD_WITH_LEADING_SPACE_PATTERN = r"\G[\x20\x09-\x0D]*+[^\x20\x09-\x0D]+"


def compute_source_targets(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: float = 2.0,
) -> DataFrame:
    """Return the ``source_size`` and the ``target`` number of tokens to sample for each ``source``.

    The token budget is ``total_share`` times the corpus size, allocated in proportion to ``weights`` (``source``,
    ``weight``). Each target is capped at ``max_epochs`` times its source size, and the excess is redistributed until
    no source exceeds its cap. Null is treated as a regular source. Missing, null or negative weights and sizes count
    as 0, and multiple weights for the same source are summed.
    """
    sizes = docs.select("source", _non_negative_size().alias("size"))
    source_totals = materialize(
        sizes.unionByName(weights.select("source", "weight"), allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.sum(_non_negative_size()).alias("source_size"),
            F.sum(greatest("weight", lit(0.0))).alias("weight"),
        )
    )
    cap = col("source_size") * float(max_epochs)
    tokens_per_weight = 0.0
    while True:
        is_capped = col("weight") * tokens_per_weight >= cap
        remaining_budget = F.sum("source_size") * total_share - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_tokens_per_weight = source_totals.select(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if (
            next_tokens_per_weight is None
            or next_tokens_per_weight <= tokens_per_weight
        ):
            return source_totals.select(
                "source",
                "source_size",
                least(col("weight") * tokens_per_weight, cap).alias("target"),
            )
        tokens_per_weight = next_tokens_per_weight


def plan_mix(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Add the number of tokens ``taken`` from each document across all epochs, plus its source's size and target.

    Documents within a source are ordered by a seeded hash of ``doc_id`` and ``size``. Each source is repeated for as
    many full epochs as fit its target, followed by a partial epoch that stops at the target. A source therefore
    contributes exactly its target, rounded down, and at most one of its documents is truncated. The result does not
    depend on partitioning.

    Documents without a size and sources without a target contribute no tokens. A document of any length may be the
    truncated one. Duplicate rows and null IDs are treated as regular rows; ties are ordered by size. Other columns
    are preserved unless they share a name with an output column. Empty input produces an empty result.
    """
    return apply_cutoffs(docs, compute_source_cutoffs(docs, targets, seed))


def compute_source_cutoffs(
    sizes: DataFrame, targets: DataFrame, seed: int = 0
) -> DataFrame:
    """Return ``targets`` with a ``cut`` struct holding the cutoff at which each target is reached.

    After ``whole_epochs`` full epochs, the partial epoch stops at sort key ``place``, with ``left`` tokens still to
    sample. Rows with the same ID and size share a sort key; ``twins`` is the number of such rows at the cutoff.
    Only ``doc_id``, ``source`` and ``size`` are read from ``sizes``.
    """
    keyed = sizes.withColumn("size", _non_negative_size()).select(
        _null_safe_source_key().alias("group"), _place(lit(seed)).alias("place")
    )
    # Hashes are uniform, so their leading bits give balanced ranges that need no sampling and are stable on retry.
    n_ranges = _RANGES_PER_PARTITION * int(
        sizes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_totals = keyed.groupBy("group", "place").agg(
        count("*").alias("twins"), F.sum("place.size").alias("tokens")
    )
    key_totals = key_totals.withColumn(
        "range_number", shiftright("place.key", 64 - n_ranges.bit_length())
    )
    running_totals = with_prefix_sums(
        key_totals,
        "group",
        "range_number",
        ["place.key", "place"],
        {"before": "tokens"},
    )

    # The epsilon prevents a target such as 29.999999999999996 from losing a token when rounded down.
    budget = floor(col("target") + 1e-6)
    partial_epoch_tokens = coalesce(try_mod(budget, "source_size"), lit(0))
    whole_epochs = (
        F.round(try_divide(budget - partial_epoch_tokens, "source_size"))
        .cast("long")
        .alias("whole_epochs")
    )
    remaining_tokens = partial_epoch_tokens - col("before")
    cutoff = struct(
        "place",
        "twins",
        remaining_tokens.alias("left"),
        whole_epochs,
        lit(seed).alias("seed"),
    )
    budgets = targets.select(
        _null_safe_source_key().alias("group"), "source", "source_size", "target"
    )
    within_budget = join_lookup(running_totals, budgets, ["group"]).filter(
        remaining_tokens >= 0
    )
    return within_budget.groupBy("source", "source_size", "target").agg(
        F.max(cutoff).alias("cut")
    )


def apply_cutoffs(docs: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Build the ``plan_mix`` result from the output of ``compute_source_cutoffs`` for the same documents.

    Each document only compares its sort key with its source's cutoff, so text is not shuffled as long as Spark can
    broadcast one row per source. The exception is a tie at a cutoff: tied rows are shuffled into one partition so
    that the remaining tokens can be allocated to them in sequence.
    """
    group_col, cutoff_col = (
        unique_column_name(docs, name) for name in ("group", "cut")
    )
    cutoffs, n_tied = materialize_and_count(cutoffs, "cut.twins > 1")
    cutoffs = cutoffs.select(
        _null_safe_source_key().alias(group_col),
        "source_size",
        "target",
        col("cut").alias(cutoff_col),
    )
    keyed = docs.drop("source_size", "target").withColumns(
        {"size": _non_negative_size(), group_col: _null_safe_source_key()}
    )
    joined = join_lookup(keyed, cutoffs, [group_col], "left")
    size, cutoff = col("size"), col(cutoff_col)
    sort_key = _place(cutoff["seed"])
    is_at_cutoff = sort_key.eqNullSafe(cutoff["place"])

    def with_tokens_taken(df: DataFrame, tie_index: Column | int = 0) -> DataFrame:
        partial_tokens = least(
            greatest(cutoff["left"] - tie_index * size, lit(0)), size
        )
        tokens_taken = cutoff["whole_epochs"] * size + when(
            is_at_cutoff, partial_tokens
        ).when(sort_key < cutoff["place"], size).otherwise(0)
        return df.withColumn("taken", coalesce(tokens_taken, lit(0))).drop(
            group_col, cutoff_col
        )

    if not n_tied:
        return with_tokens_taken(joined)
    row_index = row_number().over(Window.partitionBy(group_col).orderBy("size")) - 1
    return with_tokens_taken(joined.filter(~is_at_cutoff)).union(
        with_tokens_taken(joined.filter(is_at_cutoff), row_index)
    )


def materialize_mix(plan: DataFrame) -> DataFrame:
    """Expand a ``plan_mix`` result, with sizes in words, into one row per document and zero-based ``epoch``.

    ``size`` becomes the row's word count. The ``text`` of a truncated document ends at its last sampled word.
    """
    n_epochs = ceil(col("taken") / col("size")).cast("int")
    exploded = plan.filter("taken > 0").withColumn(
        "epoch", explode(sequence(lit(0), n_epochs - 1))
    )
    n_words = least(col("taken") - col("epoch") * col("size"), "size")
    truncated_text = array_join(
        F.slice(
            regexp_extract_all("text", lit(_WORD_WITH_LEADING_SPACE_PATTERN), 0),
            1,
            n_words,
        ),
        "",
    )
    text = when(n_words < col("size"), truncated_text).otherwise(col("text"))
    return exploded.withColumns({"text": text, "size": n_words}).drop(
        "source_size", "target", "taken"
    )


def _non_negative_size() -> Column:
    return greatest(col("size").cast("long"), lit(0))


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return struct("source")


def _place(seed: Column) -> Column:
    """Return the sort key that gives a document its pseudorandom position within its source."""
    return struct(xxhash64(seed, "doc_id", "size").alias("key"), "doc_id", "size")
