"""A toxicity classifier: a linear SVM on character n-grams scaled by naive Bayes log-count ratios (NBSVM).

The method follows Wang and Manning (2012). N-grams are extracted within words, so that inflected and misspelt forms
share features, and hashed into a fixed number of features, so that the model's size does not depend on the data.

Each document is a vector of scaled counts, normalized to roughly unit length, so its score reflects the proportion of
toxic evidence. Binary presence features would not work: a long enough clean text contains nearly every n-gram.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, length, lit, pmod, xxhash64

from skyledger.llm.arrays import iter_chunk_bounds
from skyledger.llm.columns import text_or_empty
from skyledger.llm.storage import materialize

_FEATURE_BITS = 20
_NUM_FEATURES = 1 << _FEATURE_BITS
_NUM_FOLDS = 4
_NUM_EPOCHS = 6
_NUM_SAMPLE_BUCKETS = 512
# N-gram extraction uses up to 100 bytes per character, and a Python worker retains much of its peak memory.
_TEXT_BATCH_BYTES = 1 << 18
_FEATURE_BATCH_SIZE = 1 << 16
# Additive smoothing: a pseudocount for every n-gram in both classes, so that rare n-grams do not get extreme ratios.
_SMOOTHING = 30.0
# An n-gram is ignored unless its counts are this many standard deviations from those of a neutral n-gram.
_MIN_DEVIATIONS = 2.0
# Added to a document's squared norm, so that normalization does not amplify weak evidence in short texts.
_LENGTH_FLOOR = 25.0
# Scale of an extra feature holding the total naive Bayes evidence. It gives weight to n-grams the SVM never saw.
_SHARED_SCALE = 0.1


class NgramBag(NamedTuple):
    """The distinct hashed n-grams of a text and their counts."""

    features: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A trained, picklable classifier (8 MB). Its margins are log-odds."""

    orders: tuple[int, ...]
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, bags: Iterable[NgramBag]) -> np.ndarray:
        """Compute each document's margin from its n-grams."""
        return (
            np.array(
                [
                    _scaled(self.ratios, bag) @ self.weights[bag.features]
                    for bag in bags
                ],
                float,
            )
            + self.bias
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return _sigmoid(
            self.margins(_iter_ngram_bags(texts, self.orders, self.ratios != 0))
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    orders: Sequence[int] = (4, 5, 6, 7),
    max_examples: int = 200_000,
    max_svm_chars: int = 12_000_000,
) -> ToxicityModel:
    """Train a classifier on the full text of the documents in ``labels`` (``doc_id``, ``toxic``: 0 or 1).

    Two limits bound the training cost on any corpus. At most ``max_examples`` labels are sampled by hash, and Spark
    counts the n-grams of all their documents. The SVM is then fitted on a subsample of at most ``max_svm_chars``
    characters. It is calibrated on out-of-fold margins, so that its scores are probabilities.

    Other label values and null ids are ignored, null texts are treated as empty, and examples are deduplicated by text
    and label. Other columns are never read. With no training examples, every text scores 0.5.
    """
    if min(orders) < 2:
        raise ValueError("an n-gram has at least two characters")
    sampled_labels = _sample_labels(labels, max_examples)
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    examples = materialize(
        texts.join(broadcast(sampled_labels), "doc_id")
        .select("text", "toxic")
        .distinct()
    )
    examples = examples.withColumn("fold", pmod(F.hash("text"), lit(_NUM_FOLDS)))
    ratios, fold_ratios = _compute_fold_ratios(_count_features(examples, orders))
    feature_mask = np.any([ratios, *fold_ratios], axis=0)

    train_table = (
        _sample_within_budget(examples, max_svm_chars)
        .toArrow()
        .sort_by([("key", "ascending")])
    )
    bags = [
        bag
        for batch in train_table.to_batches()
        for bag in _iter_ngram_bags(batch["text"], orders, feature_mask)
    ]
    toxic = train_table["toxic"].to_numpy()
    fold_ids = train_table["fold"].to_numpy()

    def fit(rows: np.ndarray, train_ratios: np.ndarray) -> ToxicityModel:
        return ToxicityModel(
            tuple(orders),
            train_ratios,
            *_fit_svm([bags[row] for row in rows], toxic[rows], train_ratios),
        )

    held_out_margins = np.zeros(len(toxic))
    for fold in range(_NUM_FOLDS):
        fold_model = fit(np.flatnonzero(fold_ids != fold), fold_ratios[fold])
        held_out_margins[fold_ids == fold] = fold_model.margins(
            bags[row] for row in np.flatnonzero(fold_ids == fold)
        )
    slope, intercept = _fit_platt_scaling(held_out_margins, toxic)
    model = fit(np.arange(len(toxic)), ratios)
    return ToxicityModel(
        model.orders,
        model.ratios,
        model.weights * slope,
        model.bias * slope + intercept,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each full text, and ``predicted``: 1 if it is at least ``threshold``, else 0.

    Requires no shuffle. Null and empty texts get the score of a text with no evidence, and equal texts get equal
    scores. Every row is returned, and other columns are preserved unless they share a name with an output column.
    """

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(texts))

    # Mark the UDF nondeterministic so that Spark does not evaluate it again for a filter on its result.
    scored = docs.withColumn(
        "score", arrow_udf(score, "double").asNondeterministic()("text")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _sample_labels(labels: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` valid labels with the lowest hashes, prefiltering to about twice that many before sorting."""
    valid = labels.filter("doc_id IS NOT NULL AND int(toxic) IN (0, 1)").selectExpr(
        "doc_id", "int(toxic) AS toxic"
    )
    valid = valid.distinct()
    hash_fraction = xxhash64("doc_id") / 2.0**64 + 0.5
    return (
        valid.filter(hash_fraction * valid.count() <= 2 * size)
        .orderBy(hash_fraction, "doc_id", "toxic")
        .limit(size)
    )


def _iter_ngram_bags(
    texts: pa.Array, orders: Sequence[int], feature_mask: np.ndarray | None = None
) -> Iterator[NgramBag]:
    """Yield the hashed n-grams of each text. Words are lowercased and padded with a space on either side.

    ``feature_mask`` selects the features with a nonzero ratio. The others do not affect the score and are dropped.
    """
    for start, end in iter_chunk_bounds(texts, _TEXT_BATCH_BYTES):
        yield from _vectorize_batch(texts[start:end], orders, feature_mask)


def _vectorize_batch(
    texts: pa.Array, orders: Sequence[int], feature_mask: np.ndarray | None
) -> list[NgramBag]:
    texts = pc.utf8_lower(texts.fill_null(""))
    chars = np.frombuffer(
        " ".join(["", *texts.to_pylist(), ""]).encode("utf-32-le"), np.uint32
    )
    alphabet = np.flatnonzero(np.bincount(chars))
    char_map = np.zeros(alphabet[-1] + 1, np.uint32)
    char_map[alphabet] = [
        code if chr(code).isalnum() else ord(" ") for code in alphabet
    ]
    chars = char_map[chars]
    word_ids = np.cumsum(chars == ord(" "), dtype=np.int32)
    row_bits = np.repeat(
        np.arange(len(texts)) << _FEATURE_BITS, pc.utf8_length(texts).to_numpy() + 1
    )

    keys, hashes = [], chars
    for order in range(2, max(orders) + 1):
        hashes = (hashes[:-1] ^ (hashes[:-1] >> 15)) * np.uint32(0x9E3779B1) + chars[
            order - 1 :
        ]
        if order in orders:
            starts = np.flatnonzero(
                word_ids[: len(hashes)] == word_ids[order - 2 :][: len(hashes)]
            )
            features = hashes[starts] * np.uint32(0x85EBCA6B) >> 32 - _FEATURE_BITS
            selected = slice(None) if feature_mask is None else feature_mask[features]
            keys.append(row_bits[starts[selected]] | features[selected])
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    bounds = np.searchsorted(keys, np.arange(1, len(texts)) << _FEATURE_BITS)
    return list(
        map(
            NgramBag,
            *(
                np.split(values.astype(np.int32), bounds)
                for values in (keys & _NUM_FEATURES - 1, counts)
            ),
        )
    )


def _count_features(examples: DataFrame, orders: Sequence[int]) -> np.ndarray:
    """Count each feature by fold and class. Per-example counts are log-scaled so that no single example dominates."""
    count_cols = [
        f"count_{fold}_{label}" for fold in range(_NUM_FOLDS) for label in (0, 1)
    ]
    schema = ", ".join(f"{name} int" for name in ("feature", *count_cols))
    partial_counts = examples.mapInArrow(
        partial(_count_partition_features, orders=orders, cells=count_cols), schema
    )
    table = (
        partial_counts.groupBy("feature")
        .agg(*(F.sum(name).cast("int").alias(name) for name in count_cols))
        .toArrow()
    )
    counts = np.zeros((len(count_cols), _NUM_FEATURES), np.int32)
    for cell_counts, name in zip(counts, count_cols, strict=True):
        cell_counts[table["feature"].to_numpy()] = table[name].to_numpy()
    return counts.reshape(_NUM_FOLDS, 2, _NUM_FEATURES)


def _count_partition_features(
    batches: Iterable[pa.RecordBatch], orders: Sequence[int], cells: list[str]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(cells), _NUM_FEATURES), np.int32)
    for batch in batches:
        cell_indices = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy()
        for cell_index, bag in zip(
            cell_indices, _iter_ngram_bags(batch["text"], orders), strict=True
        ):
            counts[cell_index][bag.features] += 1 + np.log2(bag.counts).astype(np.int32)
    seen_features = np.flatnonzero(counts.any(axis=0)).astype(np.int32)
    for start in range(0, len(seen_features), _FEATURE_BATCH_SIZE):
        features = seen_features[start : start + _FEATURE_BATCH_SIZE]
        yield pa.record_batch(
            [features, *(cell_counts[features] for cell_counts in counts)],
            names=["feature", *cells],
        )


def _sample_within_budget(examples: DataFrame, max_chars: int) -> DataFrame:
    """Add a hash ``key`` and sample whole examples by hash bucket, taking each bucket that still fits in ``max_chars``."""
    keyed = examples.withColumn("key", xxhash64("text", "toxic"))
    bucket = pmod("key", lit(_NUM_SAMPLE_BUCKETS))
    selected_buckets = []
    for bucket_id, num_chars in sorted(
        keyed.groupBy(bucket).agg(F.sum(length("text"))).collect()
    ):
        if num_chars <= max_chars:
            selected_buckets.append(bucket_id)
            max_chars -= num_chars
    return keyed.filter(bucket.isin(selected_buckets))


def _compute_fold_ratios(counts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the log-count ratios over all examples and, for each fold, the ratios with that fold held out."""
    totals = counts.sum(axis=0, dtype=np.int32)
    return _log_count_ratios(*totals), [
        _log_count_ratios(*(totals - fold_counts)) for fold_counts in counts
    ]


def _log_count_ratios(clean_counts: np.ndarray, toxic_counts: np.ndarray) -> np.ndarray:
    """Compute the log ratio of each feature's relative frequency in toxic texts to that in clean texts.

    Each ratio is shrunk by the fraction attributable to chance, which sets most of them to exactly 0.
    """
    toxic_share = (toxic_counts.sum() + 1) / (
        toxic_counts.sum() + clean_counts.sum() + 2
    )
    total_counts = toxic_counts + clean_counts
    squared_z_scores = (toxic_counts - toxic_share * total_counts) ** 2 / (
        toxic_share * (1 - toxic_share) * total_counts + 0.5
    )
    shrinkage_factor = 1 - _MIN_DEVIATIONS**2 / np.maximum(
        squared_z_scores, _MIN_DEVIATIONS**2
    )
    return (
        shrinkage_factor
        * np.log(
            (toxic_counts / toxic_share + _SMOOTHING)
            / (clean_counts / (1 - toxic_share) + _SMOOTHING)
        )
    ).astype(np.float32)


def _scaled(ratios: np.ndarray, bag: NgramBag) -> np.ndarray:
    values = ratios[bag.features] * bag.counts
    return values / np.sqrt(values @ values + _LENGTH_FLOOR)


def _fit_svm(
    bags: Sequence[NgramBag], toxic: np.ndarray, ratios: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit weights and bias for the squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(_NUM_FEATURES, np.float32)
    duals = np.zeros(len(bags))
    nb_weight, bias = 0.0, 0.0
    nb_direction = _SHARED_SCALE * np.maximum(ratios, 0)
    rng = np.random.default_rng(0)
    for _ in range(_NUM_EPOCHS):
        for row in rng.permutation(len(bags)):
            features = bags[row].features.astype(np.intp)
            sign = 2 * int(toxic[row]) - 1
            values = _scaled(ratios, bags[row])
            nb_score = float(values @ nb_direction[features])
            gradient = (
                sign * (values @ weights[features] + nb_weight * nb_score + bias)
                - 1
                + duals[row] / 2
            )
            step = float(
                max(-gradient / (values @ values + nb_score**2 + 1.5), -duals[row])
            )
            if step:
                duals[row] += step
                weights[features] += step * sign * values
                nb_weight = nb_weight + step * sign * nb_score
                bias = bias + step * sign
    return weights + nb_weight * nb_direction, bias


def _fit_platt_scaling(margins: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that convert margins to log-odds (Platt, 1999). The slope is never negative."""
    n_toxic = toxic.sum()
    n_clean = len(toxic) - toxic.sum()
    targets = np.where(toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    # Use an upper bound on the Hessian of the loss, so that no step overshoots.
    inverse_hessian = np.linalg.pinv(inputs.T @ inputs / 4)
    for _ in range(1000):
        coefficients -= inverse_hessian @ (
            inputs.T @ (_sigmoid(inputs @ coefficients) - targets)
        )
    if coefficients[0] <= 0 or not n_toxic or not n_clean:
        return 0.0, float(np.log((n_toxic + 1) / (n_clean + 1)))
    return float(coefficients[0]), float(coefficients[1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
