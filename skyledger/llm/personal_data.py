"""Pseudonymise personal data (PII) with realistic surrogates, using only built-in Spark functions.

Placeholders such as <EMAIL> teach a model to emit placeholders and make different people indistinguishable.
Surrogates keep the text natural: every mention of an entity across the corpus maps to the same surrogate, and no two
entities share one.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    every,
    from_json,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from skyledger.llm.columns import unique_column_name
from skyledger.llm.entities import split_at_entities
from skyledger.llm.storage import materialize, materialize_and_count
from skyledger.llm.surrogates import (
    canonicalize,
    generate_surrogate,
    hmac_sha256,
    match_surface_format,
    build_given_name_mapping,
)
from skyledger.operators.lookup import join_lookup

_ENTITY_KEY_COLUMNS = ["kind", "original"]
_MAX_ATTEMPTS = 64


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in ``text`` with surrogates and add the replacement count as ``n_replaced``.

    Covers names, email and IP addresses, phone, card, account and social security numbers, and access keys.
    Surrogates preserve the entity's kind, script and gender, and the formatting of each mention. The result is
    deterministic for a given ``key`` and corpus. Keep the key secret, along with query plans and the checkpoint
    directory.

    Texts without entities, including null and empty ones, are unchanged, and long texts are scanned in full. IDs are
    not read, so null IDs, duplicate IDs and duplicate rows are allowed. Other columns are preserved, except that an
    existing ``n_replaced`` is overwritten. Empty input produces an empty result.
    """
    if not key:
        raise ValueError("the key must not be empty")
    row_id_col, parts_col, replacements_col = (
        unique_column_name(docs, name) for name in ("row", "parts", "replaced")
    )
    segmented = docs.withColumns(
        {
            row_id_col: monotonically_increasing_id(),
            parts_col: split_at_entities(col("text")),
        }
    )
    segmented = materialize(
        segmented.withColumn("text", when(col(parts_col).isNull(), col("text")))
    )
    docs_with_pii = segmented.filter(col(parts_col).isNotNull())

    mentions = (
        docs_with_pii.select(row_id_col, posexplode(parts_col).alias("at", "part"))
        .select(row_id_col, "at", "part.*")
        .drop("lead")
    )
    mentions = mentions.filter("kind IS NOT NULL").withColumn(
        "original", canonicalize(col("kind"), col("surface"))
    )
    formatted_surrogate = match_surface_format(
        col("kind"), col("surface"), col("surrogate")
    ).alias("spelling")
    replacements = (
        join_lookup(mentions, assign_surrogates(mentions, key), _ENTITY_KEY_COLUMNS)
        .groupBy(row_id_col)
        .agg(
            sort_array(collect_list(struct("at", formatted_surrogate)))[
                "spelling"
            ].alias(replacements_col)
        )
    )
    text = array_join(
        zip_with(
            parts_col,
            replacements_col,
            lambda part, replacement: concat_ws("", part["lead"], replacement),
        ),
        "",
    )
    rewritten = docs_with_pii.join(replacements, row_id_col).withColumns(
        {"text": text, "n_replaced": size(replacements_col)}
    )
    unchanged = segmented.filter(col(parts_col).isNull()).withColumn(
        "n_replaced", lit(0)
    )
    return unchanged.unionByName(rewritten.drop(replacements_col)).drop(
        row_id_col, parts_col
    )


def assign_surrogates(mentions: DataFrame, key: str) -> DataFrame:
    """Assign a unique ``surrogate`` to each ``kind`` and canonical ``original`` in ``mentions``.

    ``mentions`` must also have a ``gender`` column. Known given names are permuted among themselves. Every other
    entity gets a generated value, and retries if it collides with a real entity in the corpus or an assigned
    surrogate. If several entities generate the same value in one attempt, the first in sort order keeps it.
    """
    given_name_map = from_json(
        lit(json.dumps(build_given_name_mapping(key))), "map<string, string>"
    )
    given_name_surrogates = (
        mentions.sparkSession.tvf.explode(given_name_map)
        .select(lit("given_name"), "*")
        .toDF(*_ENTITY_KEY_COLUMNS, "surrogate")
    )
    # Gender is null for names whose mentions have conflicting genders.
    gender = when(F.min("gender") == F.max("gender"), F.min("gender")).alias("gender")
    pending, n_pending = materialize_and_count(
        mentions.groupBy(_ENTITY_KEY_COLUMNS)
        .agg(gender)
        .join(given_name_surrogates, _ENTITY_KEY_COLUMNS, "anti")
    )
    original_values = pending.select(col("original").alias("surrogate"))
    assigned = given_name_surrogates

    for attempt in range(_MAX_ATTEMPTS):
        seeded = pending.withColumn(
            "seed", hmac_sha256(key, concat_ws(":", lit(attempt), *_ENTITY_KEY_COLUMNS))
        )
        surrogate = generate_surrogate(
            col("kind"), col("original"), col("gender"), col("seed"), attempt
        )
        candidates = seeded.select(
            surrogate.alias("surrogate"), struct(*_ENTITY_KEY_COLUMNS).alias("entity")
        )
        accepted, n_accepted = materialize_and_count(
            candidates.unionByName(
                original_values.union(assigned.select("surrogate")),
                allowMissingColumns=True,
            )
            .groupBy("surrogate")
            .agg(
                F.min("entity").alias("entity"),
                every(col("entity").isNotNull()).alias("free"),
            )
            .filter("free")
            .select("entity.*", "surrogate")
        )
        assigned = assigned.union(accepted)
        n_pending = n_pending - n_accepted
        if not n_pending:
            return assigned
        pending = materialize(pending.join(accepted, _ENTITY_KEY_COLUMNS, "anti"))
    raise RuntimeError(
        f"{n_pending} entities found no unused surrogate of their form in {_MAX_ATTEMPTS} attempts"
    )
