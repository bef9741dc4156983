"""Score document quality with weak supervision, using only built-in Spark functions.

Each labeling rule votes good, votes bad or abstains. Rule accuracies are estimated without labels, from agreement
between the rules across the corpus (Dawid and Skene, 1979). A document's score is the posterior probability that it
is good given all votes, so a single overly strict rule cannot filter it out.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from skyledger.llm.columns import WORD_PATTERN, let, text_or_empty, unique_column_name
from skyledger.operators.reuse import with_column_no_pushdown

BAD, ABSTAIN, GOOD = VOTES = (-1, 0, 1)
# The label model is fitted on one count per vote combination, of which there are at most 3 ** MAX_RULES.
MAX_RULES = 12

# The most common function words in English, French, German and Spanish.
STOP_WORDS = (
    *("the", "of", "and", "to", "a", "in", "is", "that", "it", "for", "with", "be"),
    *("de", "la", "le", "et", "les", "des", "un", "une", "du", "que"),
    *("der", "die", "und", "das", "den", "von", "zu", "mit", "ist"),
    *("el", "y", "en", "los", "las", "del", "por"),
)


@dataclass(frozen=True)
class LabelingRule:
    """SQL predicates on ``compute_text_metrics`` columns. ``bad`` takes precedence; abstains if neither holds."""

    name: str
    bad: str
    good: str = "false"

    def vote(self) -> Column:
        """Return the rule's vote as a column expression."""
        return (
            when(F.expr(self.bad), BAD).when(F.expr(self.good), GOOD).otherwise(ABSTAIN)
        )


RULES = (
    LabelingRule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    LabelingRule(
        "letters", "n_letters < 0.85 * word_chars", "n_letters > 0.92 * word_chars"
    ),
    LabelingRule(
        "plain_words", "n_plain_words < 0.5 * n_words", "n_plain_words > 0.7 * n_words"
    ),
    LabelingRule(
        "capitals", "n_capitals > 0.3 * n_letters", "n_capitals < 0.06 * n_letters"
    ),
    LabelingRule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    LabelingRule(
        "stop_words", "n_stop_words < 0.02 * n_words", "n_stop_words > 0.08 * n_words"
    ),
    LabelingRule(
        "sentence_ends",
        "n_ended_lines < 0.3 * n_lines",
        "n_ended_lines > 0.7 * n_lines",
    ),
    LabelingRule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    LabelingRule("repeated_phrases", "n_repeat_words > 0.3 * n_words"),
)
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document, and each rule's vote probabilities for good and bad documents."""

    rules: Sequence[LabelingRule]
    good_share: float
    on_good: Sequence[Mapping[int, float]]
    on_bad: Sequence[Mapping[int, float]]

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        priors = (self.good_share, 1 - self.good_share)
        result = {}
        for rule, good_probs, bad_probs in zip(
            self.rules, self.on_good, self.on_bad, strict=True
        ):
            p_correct = priors[0] * good_probs[GOOD] + priors[1] * bad_probs[BAD]
            p_incorrect = priors[0] * good_probs[BAD] + priors[1] * bad_probs[GOOD]
            result[rule.name] = p_correct / (p_correct + p_incorrect)
        return result

    def posterior(self, votes: Sequence[int]) -> float:
        """Return the probability that a document is good given its votes."""
        likelihood_ratios = (
            good_probs[vote] / bad_probs[vote]
            for vote, good_probs, bad_probs in zip(
                votes, self.on_good, self.on_bad, strict=True
            )
        )
        odds = self.good_share / (1 - self.good_share) * math.prod(likelihood_ratios)
        return odds / (1 + odds)

    def probability(self) -> Column:
        """Return ``posterior`` as an expression over the ``compute_text_metrics`` columns."""
        odds = lit(self.good_share / (1 - self.good_share))
        for rule, good_probs, bad_probs in zip(
            self.rules, self.on_good, self.on_bad, strict=True
        ):
            odds *= lit([good_probs[vote] / bad_probs[vote] for vote in VOTES])[
                rule.vote() - BAD
            ]
        return 1 - 1 / (1 + odds)


def compute_text_metrics(
    docs: DataFrame, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Add the text metrics used by the labeling rules, computed over the full text without a shuffle.

    Words are delimited by ASCII whitespace, and only lines containing a word are counted. ``n_dup_lines`` counts
    lines that duplicate an earlier line, and ``n_repeat_words`` counts words in a trigram that occurs more than once.
    All metrics are zero for null or empty text. Every row is returned, and other columns are preserved unless they
    share a name with an output column.
    """
    text = text_or_empty()
    words_col = unique_column_name(docs, "words")
    lines_col = unique_column_name(docs, "lines")
    words, lines = col(words_col), col(lines_col)
    tokenized = with_column_no_pushdown(
        docs, words_col, regexp_extract_all(text, lit(WORD_PATTERN), 0)
    )
    tokenized = with_column_no_pushdown(
        tokenized,
        lines_col,
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    metric_exprs = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": when(size(words) > 3, _count_repeated_words(words)).otherwise(
            0
        ),
        "n_lines": size(lines),
        "n_ended_lines": regexp_count(
            text, lit(r"[.!?。](?<=[\p{L}\p{N})\"'].)[\"'”»)]?[ \t\r]*+(?:\n|\z)")
        ),
        "n_letters": length(regexp_replace(text, r"\P{L}+", "")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_plain_words": regexp_count(
            text, lit(r"(?<!\S)[\p{Ll}\p{Lo}][\p{L}\p{M}'’-]*+[.,;:!?]?(?!\S)")
        ),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(*stop_words))),
    }
    return tokenized.withColumns(
        {name: expr.cast("long") for name, expr in metric_exprs.items()}
    ).drop(words_col, lines_col)


def fit_label_model(
    metrics: DataFrame, rules: Sequence[LabelingRule] = RULES, max_iterations: int = 200
) -> LabelModel:
    """Estimate rule accuracies by expectation-maximisation (EM) over all documents with at least one word.

    Documents with identical votes are interchangeable, so Spark aggregates a count per vote combination and EM runs
    on those counts on the driver. Duplicate rows are each counted. With few or no documents, the prior dominates and
    the rules are assumed to be mostly accurate.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give 1 to {MAX_RULES} rules")
    vote_combinations = (
        metrics.filter("n_words > 0")
        .groupBy(array(*(rule.vote() for rule in rules)))
        .count()
    )
    vote_counts = sorted(
        (tuple(votes), count) for votes, count in vote_combinations.collect()
    )

    model = _run_m_step(rules, [])
    posteriors = [model.posterior(votes) for votes, _ in vote_counts]
    for _ in range(max_iterations):
        model = _run_m_step(
            rules,
            [
                (*votes_and_count, posterior)
                for votes_and_count, posterior in zip(
                    vote_counts, posteriors, strict=True
                )
            ],
        )
        previous_posteriors, posteriors = posteriors, [
            model.posterior(votes) for votes, _ in vote_counts
        ]
        if all(
            abs(new - old) < 1e-6
            for new, old in zip(posteriors, previous_posteriors, strict=True)
        ):
            break
    return model


def score_quality(
    metrics: DataFrame,
    model: LabelModel,
    threshold: float = 0.5,
    base_failure_condition: str = BASE_FAILURE_CONDITION,
) -> DataFrame:
    """Add the ``quality`` probability and the ``base_failed`` and ``kept`` flags.

    ``base_failed`` is true where ``base_failure_condition`` holds, which by default includes null and empty texts. A
    row is kept if it passes that check and its probability is at least ``threshold``. Other columns are preserved
    unless they share a name with an output column. Empty input produces an empty result.
    """
    scored = metrics.withColumns(
        {"quality": model.probability(), "base_failed": F.expr(base_failure_condition)}
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= threshold)
    )


def _run_m_step(
    rules: Sequence[LabelingRule],
    observations: Sequence[tuple[Sequence[int], int, float]],
) -> LabelModel:
    """Estimate model parameters from ``(votes, count, posterior)`` tuples, one per vote combination.

    Both classes start with pseudocounts under which every rule is mostly correct. This prior determines which class
    is the good one, and prevents a corpus with no low-quality documents from being split into two classes.
    """
    good_counts = [Counter({BAD: 1.0, ABSTAIN: 3.0, GOOD: 6.0}) for _ in rules]
    bad_counts = [Counter({BAD: 6.0, ABSTAIN: 3.0, GOOD: 1.0}) for _ in rules]
    for votes, count, posterior in observations:
        for vote, good_counter, bad_counter in zip(
            votes, good_counts, bad_counts, strict=True
        ):
            good_counter[vote] += count * posterior
            bad_counter[vote] += count * (1 - posterior)

    def normalize(counters: list[Counter]) -> list[dict[int, float]]:
        return [
            {vote: counter[vote] / counter.total() for vote in VOTES}
            for counter in counters
        ]

    good_share = good_counts[0].total() / (
        good_counts[0].total() + bad_counts[0].total()
    )
    return LabelModel(
        tuple(rules), good_share, normalize(good_counts), normalize(bad_counts)
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, in O(n log n) time.

    Each trigram's hash and position are packed into one integer, which is cheap to sort to find candidate duplicates.
    Only the candidates are then sorted by text to rule out hash collisions.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(3)]

    def keep_duplicates(
        sorted_values: Column, key_fn: Callable[[Column], Column]
    ) -> Column:
        return F.filter(
            sorted_values,
            lambda x, i: (key_fn(x) == key_fn(get(sorted_values, i - 1)))
            | (key_fn(x) == key_fn(get(sorted_values, i + 1))),
        )

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("run"), start.alias("start")
        )

    starts = sequence(lit(0), size(words) - 3)
    packed = sort_array(
        transform(
            starts, lambda start: shiftleft(xxhash64(*get_trigram(start)), 32) + start
        )
    )
    candidates = let(
        packed,
        lambda sorted_values: keep_duplicates(
            sorted_values, lambda value: shiftright(value, 32)
        ),
    )
    trigrams = sort_array(transform(candidates, unpack_trigram))
    repeated_trigrams = let(
        trigrams,
        lambda sorted_values: keep_duplicates(
            sorted_values, lambda value: value["run"]
        ),
    )
    covered_positions = transform(
        repeated_trigrams,
        lambda trigram: sequence(trigram["start"], trigram["start"] + 2),
    )
    return size(array_distinct(flatten(covered_positions)))
