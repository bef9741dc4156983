"""Point-in-time URL filtering, using the block and allow lists in effect when each page was fetched.

Domains change owners and lists get corrected, so the current list misclassifies old captures. Each list is therefore
stored as a change log with the columns ``list_name``, ``pattern``, ``action`` ('block', 'allow' or 'remove'),
``effective_at`` and ``expires_at``.
A pattern is a domain, which also matches its subdomains, optionally followed by a prefix of whole path segments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat_ws,
    element_at,
    expr,
    flatten,
    inline,
    lead,
    least,
    lit,
    lower,
    min_by,
    regexp_extract,
    rtrim,
    sequence,
    size,
    split,
    struct,
    substring_index,
    to_date,
    transform,
)

from skyledger.llm.columns import let, unique_column_name
from skyledger.llm.storage import materialize
from skyledger.operators.lookup import join_lookup

# In ascending priority: if a pattern has several entries with the same timestamp, the highest priority applies.
ACTIONS = ("remove", "allow", "block")

_URL_PATTERN = r"(?s)^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
_MIN_TIMESTAMP_SQL = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_MAX_TIMESTAMP_SQL = "TIMESTAMP_NTZ '9999-12-31 23:59:59'"
_ENTRY_KEY_COLUMNS = ["pattern", "list_name"]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return each block or allow entry with its half-open validity interval [``valid_from``, ``valid_to``).

    An entry is valid until it expires or is superseded by a later entry for the same list and pattern. A null bound
    means unbounded, so an undated entry has no start. Patterns are normalised like URLs. Entries without a host or a
    known action are dropped, duplicates are removed, and a null list name becomes ''. Other columns are ignored.
    """
    pattern = concat_ws(
        "/", _extract_host(col("pattern")), _extract_path_segments(col("pattern"))
    )
    priority = array_position(lit(list(ACTIONS)), lower("action"))
    state = struct(
        priority.alias("strength"),
        _timestamp_or_default("expires_at", _MAX_TIMESTAMP_SQL).alias("expiry"),
    )
    changes = (
        entries.filter((_extract_host(col("pattern")) != "") & (priority > 0))
        .groupBy(
            pattern.alias("pattern"),
            coalesce("list_name", lit("")).alias("list_name"),
            _timestamp_or_default("effective_at", _MIN_TIMESTAMP_SQL).alias(
                "valid_from"
            ),
        )
        .agg(F.max(state).alias("state"))
        .withColumn("day", to_date("valid_from"))
    )
    # Find the next change within the day, then across days, so a frequently updated pattern does not skew one task.
    change_days = changes.groupBy(*_ENTRY_KEY_COLUMNS, "day").agg(
        F.min("valid_from").alias("later")
    )
    change_days = change_days.withColumn(
        "later",
        lead("later").over(Window.partitionBy(_ENTRY_KEY_COLUMNS).orderBy("day")),
    )
    next_change_in_day = lead("valid_from").over(
        Window.partitionBy(*_ENTRY_KEY_COLUMNS, "day").orderBy("valid_from")
    )
    intervals = changes.join(change_days, [*_ENTRY_KEY_COLUMNS, "day"]).select(
        *_ENTRY_KEY_COLUMNS,
        element_at(lit(list(ACTIONS)), col("state.strength").cast("int")).alias(
            "action"
        ),
        "valid_from",
        least(next_change_in_day, "later", "state.expiry").alias("valid_to"),
    )
    return intervals.filter("action != 'remove' AND valid_from < valid_to").withColumns(
        {
            "valid_from": expr(f"nullif(valid_from, {_MIN_TIMESTAMP_SQL})"),
            "valid_to": expr(f"nullif(valid_to, {_MAX_TIMESTAMP_SQL})"),
        }
    )


def flag_blocked_captures(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Flag each capture (``url``, ``fetched_at``) as ``blocked`` or not, based on the lists at its fetch time.

    ``intervals`` is the output of ``build_validity_intervals``. Matching entries valid at that time are ranked by
    longest domain, then longest path, then block over allow, then list name. The top entry's ``pattern``,
    ``list_name``, ``action``, ``valid_from`` and ``valid_to`` are added, or nulls if nothing matches. Matching ignores
    the scheme, user, port, query, fragment and host case.

    Null, empty and hostless URLs are never blocked, and there is no limit on URL length. A capture without a timestamp
    only matches open-ended entries. Duplicate rows are preserved, as are other columns unless their names collide with
    the added ones. An empty list blocks nothing.
    """
    intervals = materialize(
        intervals.withColumn(
            "since", _timestamp_or_default("valid_from", _MIN_TIMESTAMP_SQL)
        )
    )
    max_labels, max_segments = intervals.select(
        F.max(size(split(substring_index("pattern", "/", 1), r"\."))),
        F.max(size(split("pattern", "/")) - 1),
    ).first()

    # Truncate URLs to the maximum pattern depth, so captures that differ only beyond it are evaluated once.
    probe = struct(
        split(
            substring_index(_extract_host(col("url")), ".", -(max_labels or 1)), r"\."
        ).alias("labels"),
        F.slice(_extract_path_segments(col("url")), 1, max_segments or 0).alias(
            "segments"
        ),
        _timestamp_or_default("fetched_at", _MAX_TIMESTAMP_SQL).alias("at"),
    )
    probes = (
        captures.select(probe.alias("probe"))
        .distinct()
        .select("probe", inline(_candidate_patterns(col("probe"))))
    )
    entry = struct(*_ENTRY_KEY_COLUMNS, "action", "valid_from", "valid_to")
    precedence = struct(
        -col("n_labels"), -col("n_segments"), col("action") != "block", "list_name"
    )
    best_matches = (
        _join_as_of(probes, intervals)
        .groupBy("probe")
        .agg(min_by(entry, precedence).alias("entry"))
    )

    join_key = unique_column_name(captures, "probe")
    best_matches = best_matches.select(col("probe").alias(join_key), "entry.*")
    joined = join_lookup(
        captures.drop(*best_matches.columns).withColumn(join_key, probe),
        best_matches,
        [join_key],
        "left",
    ).drop(join_key)
    return joined.withColumn("blocked", col("action").eqNullSafe("block"))


def _join_as_of(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each probe to the interval in each list that is valid for its ``pattern`` at its timestamp.

    An index with one timestamp per day identifies the day that interval started, and only that day's intervals are
    compared. Neither join sorts captures by pattern, so Spark can split the skewed partitions of a hot host.
    """
    intervals = intervals.withColumn("day", to_date("since"))
    daily_starts = intervals.groupBy(*_ENTRY_KEY_COLUMNS, "day").agg(
        F.min("since").alias("since")
    )
    index = daily_starts.groupBy(_ENTRY_KEY_COLUMNS).agg(
        collect_list("since").alias("beginnings")
    )
    latest_start = array_max(
        F.filter("beginnings", lambda start: start <= col("probe.at"))
    )
    probes_with_day = (
        probes.join(materialize(index), "pattern")
        .withColumn("day", to_date(latest_start))
        .drop("beginnings")
    )
    return probes_with_day.join(intervals, [*_ENTRY_KEY_COLUMNS, "day"]).filter(
        "since <= probe.at AND nvl(probe.at < valid_to, true)"
    )


def _candidate_patterns(probe: Column) -> Column:
    """Return every pattern that matches the probe: each host suffix combined with each path prefix."""
    labels = probe["labels"]
    segments = probe["segments"]

    def build_patterns_for_suffix(n_labels: Column) -> Column:
        def build_pattern(domain: Column, n_segments: Column) -> Column:
            pattern = concat_ws("/", domain, F.slice(segments, 1, n_segments))
            return struct(
                pattern.alias("pattern"),
                n_labels.alias("n_labels"),
                n_segments.alias("n_segments"),
            )

        depths = sequence(lit(0), size(segments))
        domain = array_join(F.slice(labels, -n_labels, n_labels), ".")
        return let(
            domain,
            lambda suffix: transform(
                depths, lambda depth: build_pattern(suffix, depth)
            ),
        )

    return flatten(transform(sequence(lit(1), size(labels)), build_patterns_for_suffix))


def _extract_host(url: Column) -> Column:
    return rtrim(
        lower(regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 1)), lit(".")
    )


def _extract_path_segments(url: Column) -> Column:
    return array_remove(
        split(regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 2), "/"), ""
    )


def _timestamp_or_default(column: str, default_sql: str) -> Column:
    return coalesce(col(column).cast("timestamp_ntz"), expr(default_sql))
