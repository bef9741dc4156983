"""Convert chat logs to training text using only built-in Spark functions.

A service that logs every request stores a new snapshot of the conversation on each turn. Training on all snapshots
would repeat the opening turns many times, so only conversations that are not a prefix of another are rendered.

Input rows have ``conv_id``, ``turn``, ``role`` and ``text`` columns. They are ordered by ``turn``, nulls first, with
ties broken by content digest. Duplicate rows are counted once, and rows with a null ``conv_id`` are dropped.
A null role becomes 'unknown' and null text becomes empty; long texts are not truncated. Other columns are ignored,
and empty input produces an empty result.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    element_at,
    expr,
    length,
    lit,
    max_by,
    md5,
    regexp_replace,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from skyledger.llm.columns import let, text_or_empty
from skyledger.llm.prefix_sums import with_prefix_sums
from skyledger.llm.storage import materialize
from skyledger.operators.lookup import join_lookup

_TURNS_PER_RANGE = 256
_HASH_HALVES = ("low", "high")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``separator``, content, ``closing``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"

    def defuse(self, text: Column) -> Column:
        """Escape template markers in logged text with a zero-width space to prevent injection of fake turns."""
        for marker in filter(None, (self.opening.strip(), self.closing.strip())):
            first_char_pattern = f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            text = regexp_replace(text, first_char_pattern, "$0\N{ZERO WIDTH SPACE}")
        return text


def find_maximal_conversations(turns: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``n_turns`` and ``n_copies`` for each conversation that is not a prefix of a longer one.

    Identical conversations are deduplicated, keeping the smallest id. Only roles, texts and their order are compared,
    using 128-bit hashes, so turn numbers may differ.
    """
    prefixes = materialize(_with_prefix_hashes(turns))
    conversations = prefixes.groupBy("conv_id").agg(
        count("*").alias("n_turns"), max_by("through", "position").alias("hash")
    )
    deduplicated = conversations.groupBy("hash", "n_turns").agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    proper_prefixes = (
        prefixes.filter("position > 0").select(col("before").alias("hash")).distinct()
    )
    return deduplicated.join(proper_prefixes, "hash", "anti").select(
        "conv_id", "n_turns", "n_copies"
    )


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render the maximal conversations as ``text``, with the ``trained_spans`` on which training loss is computed.

    Each span gives the zero-based character offsets of the content and closing marker of a ``trained_role`` turn. A row
    covers ``turns_per_part`` turn numbers, so longer conversations are split across rows. Concatenating them in
    ``part`` order gives the full conversation, which ``n_turns`` and ``n_copies`` describe. See the module docstring
    for how nulls, ties, duplicate rows and other columns are handled.
    """
    header = concat(
        lit(template.opening), template.defuse(col("role")), lit(template.separator)
    )
    body = concat(template.defuse(col("text")), lit(template.closing))
    turn_struct = struct(
        "turn",
        "digest",
        header.alias("header"),
        body.alias("body"),
        (col("role") == trained_role).alias("trained"),
    )
    join_keys = ["conv_id", "part"]
    normalized = _normalize_turns(turns).withColumn(
        "part", _turn_range_number(turns_per_part)
    )
    # Join by part rather than by conversation so the text is shuffled once and long logs are spread across tasks.
    maximal_parts = join_lookup(
        normalized.select(join_keys).distinct(),
        find_maximal_conversations(turns),
        ["conv_id"],
    )
    sorted_turns = sort_array(collect_set(turn_struct))
    parts = (
        normalized.join(maximal_parts, join_keys)
        .groupBy(*join_keys, "n_turns", "n_copies")
        .agg(sorted_turns.alias("all"))
    )
    text = array_join(
        transform("all", lambda turn: concat(turn["header"], turn["body"])), ""
    )
    return parts.withColumns(
        {"text": text, "trained_spans": _compute_trained_spans(col("all"))}
    ).drop("all")


def _normalize_turns(turns: DataFrame) -> DataFrame:
    normalized = turns.filter("conv_id IS NOT NULL").select(
        "conv_id",
        "turn",
        coalesce("role", lit("unknown")).alias("role"),
        text_or_empty().alias("text"),
    )
    return normalized.withColumn(
        "digest", unhex(md5(concat_ws(":", length("role"), "role", "text")))
    )


def _turn_range_number(width: int) -> Column:
    return expr(f"greatest(turn, 0) DIV {width}")


def _with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Return each turn's ``position`` and the prefix hashes excluding it (``before``) and including it (``through``).

    The rolling hash adds one term per turn, derived from its position and content. Because it is a sum, ranges of a
    long conversation can be hashed in separate tasks.
    """
    digests = materialize(
        _normalize_turns(turns).select("conv_id", "turn", "digest").distinct()
    )
    digests = digests.withColumn(
        "range_number", _turn_range_number(_TURNS_PER_RANGE)
    ).withColumn("one", lit(1))
    indexed = with_prefix_sums(
        digests, "conv_id", "range_number", ["turn", "digest"], {"position": "one"}
    )
    terms = {
        f"{half}_term": xxhash64(lit(half), "position", "digest").cast("decimal(20, 0)")
        for half in _HASH_HALVES
    }
    sum_columns = dict(zip(_HASH_HALVES, terms, strict=True))
    prefix_sums = with_prefix_sums(
        indexed.withColumns(terms), "conv_id", "range_number", ["position"], sum_columns
    )

    def fingerprint(halves: list[Column]) -> Column:
        return unhex(md5(concat_ws(":", *halves)))

    return prefix_sums.select(
        "conv_id",
        "position",
        fingerprint([col(half) for half in sum_columns]).alias("before"),
        fingerprint(
            [col(half) + col(term) for half, term in sum_columns.items()]
        ).alias("through"),
    )


def _compute_trained_spans(turns: Column) -> Column:
    def append_end_offset(offsets: Column, turn: Column) -> Column:
        return array_append(
            offsets,
            element_at(offsets, -1) + length(turn["header"]) + length(turn["body"]),
        )

    def build_spans(offsets: Column) -> Column:
        def build_span(turn: Column, index: Column) -> Column:
            start = offsets[index] + length(turn["header"])
            return when(
                turn["trained"],
                struct(start.alias("start"), offsets[index + 1].alias("end")),
            )

        return array_compact(transform(turns, build_span))

    return let(aggregate(turns, array(lit(0)), append_end_offset), build_spans)
