"""Document quality scoring with a Bradley-Terry ranking model.

A document's strength is a weighted sum of its features, and it is preferred to another with
probability sigmoid(difference of strengths). The weights are fitted to preference pairs with logistic loss
on feature differences. Strengths are only defined up to an additive constant, so the rejection threshold
is set at a quantile of the strengths of the whole corpus.
"""

from __future__ import annotations

import math
import operator
import string
from collections import Counter
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    tanh,
    xxhash64,
)

from playstats.llm.batches import (
    to_byte_strings,
    map_texts,
    lists_to_matrix,
    matrix_to_lists,
    split_text,
)

# Byte classes whose relative frequencies are features. Where classes overlap, the later one takes precedence.
_BYTE_CLASSES = (
    bytes(range(128)),
    bytes(range(128, 256)),
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.punctuation.encode(),
    b".,;:'\"",
    b"!?",
    b"|<>{}[]",
    b" \t",
    b"\r\n",
)
_BYTE_TO_CLASS = np.array(
    [
        max(k for k, members in enumerate(_BYTE_CLASSES) if byte in members)
        for byte in range(256)
    ]
)
_SENTENCE_ENDS = (b".", b"?", b"!", b'"')

# Each feature gets a piecewise linear transform with knots at these quantiles of its training values.
_KNOT_QUANTILES = (0, 0.02, 0.05, 0.1, 0.25, 0.5, 0.75, 0.85, 0.9, 0.95, 1)
_NEWTON_STEPS = 50
# Bin width of the strength histogram. Out-of-range values are clamped to the outermost bins.
_BIN_WIDTH = 0.01
_MAX_ABS_BIN = 10_000


def _count_words_and_repeats(text: bytes) -> tuple[Counter[bytes], int]:
    """Return word frequencies and the number of consecutive word repeats."""
    word_freqs = Counter()
    repeats = 0
    prev_word = None
    for words in map(bytes.split, split_text(text)):
        word_freqs.update(words)
        repeats += sum(map(operator.eq, [prev_word, *words], words))
        prev_word = words[-1] if words else prev_word
    return word_freqs, repeats


def text_features(text: bytes) -> list[float]:
    """Compute language-agnostic features for character distribution, word length, repetition and line structure.

    The text is processed in chunks, and only its distinct words and lines are held in memory.
    """
    words, repeats = _count_words_and_repeats(text)
    lines = Counter(
        chain.from_iterable(map(bytes.splitlines, split_text(text, rb"\r\n?|\n")))
    )
    size, word_count, line_count = (
        max(count, 1) for count in (len(text), words.total(), lines.total())
    )
    byte_freqs = sum(
        np.bincount(np.frombuffer(chunk, np.uint8), minlength=256)
        for chunk in split_text(text, b"")
    )
    lengths, freqs = (
        np.fromiter(values, np.int64, len(words))
        for values in (map(len, words), words.values())
    )
    return [
        *(np.bincount(_BYTE_TO_CLASS, byte_freqs) / size),
        math.log(size),
        lengths @ freqs / word_count,
        freqs[lengths <= 3].sum() / word_count,
        freqs[lengths > 20].sum() / word_count,
        math.log(len(words) + 1) / math.log(word_count + 1),
        (freqs.max(initial=1) - 1) / word_count,
        repeats / word_count,
        math.log(size / line_count),
        sum(len(line) * (count - 1) for line, count in lines.items()) / size,
        sum(count for line, count in lines.items() if line.endswith(_SENTENCE_ENDS))
        / line_count,
    ]


def _extract_features(texts: pa.Array) -> np.ndarray:
    return np.array([text_features(text) for text in to_byte_strings(texts)])


def _piecewise_linear_basis(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Encode each feature as its relative position between each pair of adjacent knots, clipped to [0, 1]."""
    lower, widths = knots[:, :-1], np.diff(knots)
    scaled = (features[:, :, None] - lower) / np.where(widths > 0, widths, np.inf)
    return scaled.clip(0, 1).reshape(len(features), -1)


@dataclass(frozen=True)
class Ranker:
    """Bradley-Terry model of text strength. An unfitted ranker assigns every text a strength of 0."""

    bends: np.ndarray | None = None
    weights: np.ndarray | None = None

    def strength(self, text: Column | str) -> Column:
        """Compute the strength of the full text, without truncation. Null is treated as empty."""
        if self.weights is None:
            return lit(0.0)
        return map_texts(self._strengths, text, "double")

    def _strengths(self, texts: pa.Array) -> pa.Array:
        # Use a row sum instead of a matrix product so that identical texts get bit-identical results.
        return pa.array(
            (
                _piecewise_linear_basis(_extract_features(texts), self.bends)
                * self.weights
            ).sum(axis=1)
        )


def _minimize_pairwise_loss(differences: np.ndarray, penalty: float) -> np.ndarray:
    """Minimise the mean of log(1 + exp(-difference . weights)) plus a ridge penalty, using Newton's method."""
    weights = np.zeros(differences.shape[1])
    for _ in range(_NEWTON_STEPS):
        misrank_prob = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = penalty * weights - misrank_prob @ differences / len(misrank_prob)
        hessian = (
            (differences.T * (misrank_prob * (1 - misrank_prob)))
            @ differences
            / len(misrank_prob)
        )
        step = np.linalg.solve(hessian + penalty * np.eye(len(weights)), gradient)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def preferences_from_labels(
    labels: DataFrame, max_labelled: int = 10_000, opponents: int = 4
) -> DataFrame:
    """Build preference pairs of a `winner` with `quality` 1 and a `loser` with quality 0, ignoring other labels.

    Samples at most `max_labelled` documents, up to half of that from each class, by a hash of `doc_id`.
    Each document in the majority class is paired with `opponents` documents from the other class.
    """
    positives, negatives = (
        labels.filter((col("quality") == quality) & col("doc_id").isNotNull())
        .select(col("doc_id").cast("long"))
        .distinct()
        .orderBy(xxhash64("doc_id"))
        .limit(max_labelled // 2)
        .toArrow()["doc_id"]
        .to_numpy()
        for quality in (1, 0)
    )
    indices = np.arange(
        max(len(positives), len(negatives)) if len(positives) and len(negatives) else 0
    )
    winners = np.tile(positives.take(indices, mode="wrap"), opponents)
    losers = np.concatenate(
        [negatives.take(indices + shift, mode="wrap") for shift in range(opponents)]
    )
    return labels.sparkSession.createDataFrame(
        pa.table({"winner": winners, "loser": losers})
    )


def fit_ranker(
    documents: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 20_000,
    penalty: float = 1e-3,
) -> Ranker:
    """Fit a ranker on at most `max_pairs` rows of `preferences`, whose `winner` and `loser` reference `doc_id`.

    Pairs that reference an unknown document are ignored. If several texts share a `doc_id`, only one is used.
    """
    pairs = (
        preferences.select("winner", "loser")
        .dropna()
        .orderBy(xxhash64("winner", "loser"))
        .limit(max_pairs)
    )
    pair_doc_ids = pairs.select(explode(array("winner", "loser")).alias("doc_id"))
    features = map_texts(
        lambda texts: matrix_to_lists(_extract_features(texts)), "text", "array<double>"
    )
    feature_table = (
        documents.join(broadcast(pair_doc_ids), "doc_id", "left_semi")
        .select("doc_id", features.alias("features"))
        .groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .toArrow()
    )
    index = {doc_id: i for i, doc_id in enumerate(feature_table["doc_id"].to_pylist())}
    row_pairs = [
        (index[winner], index[loser])
        for winner, loser in pairs.collect()
        if winner in index and loser in index
    ]
    if not row_pairs:
        return Ranker()
    feature_matrix = lists_to_matrix(feature_table["features"])
    knots = np.quantile(feature_matrix, _KNOT_QUANTILES, axis=0).T
    basis, (winners, losers) = (
        _piecewise_linear_basis(feature_matrix, knots),
        np.array(row_pairs).T,
    )
    return Ranker(
        knots, _minimize_pairwise_loss(basis[winners] - basis[losers], penalty)
    )


@dataclass(frozen=True)
class StrengthHistogram:
    """Non-empty strength bins in ascending order, with document and per-label counts."""

    bins: np.ndarray
    documents: np.ndarray
    good: np.ndarray
    poor: np.ndarray

    @classmethod
    def of(
        cls, strengths: DataFrame, labels: DataFrame | None = None
    ) -> StrengthHistogram:
        """Build a histogram from all rows of `strengths`, which must have `doc_id` and `strength` columns."""
        clamped = greatest(
            lit(-_MAX_ABS_BIN), least(lit(_MAX_ABS_BIN), col("strength") / _BIN_WIDTH)
        )
        binned = strengths.select("doc_id", floor(clamped).alias("bin"))
        if labels is None:
            binned = binned.withColumn("quality", lit(None).cast("int"))
        else:
            binned = binned.join(
                labels.groupBy("doc_id").agg(F.max("quality").alias("quality")),
                "doc_id",
                "left",
            )
        counts = binned.groupBy("bin").agg(
            F.count("*"), *(count_if(col("quality") == label) for label in (1, 0))
        )
        return cls(
            *(column.to_numpy() for column in counts.toArrow().sort_by("bin").columns)
        )

    def best_reject_share(self) -> float:
        """Return the rejection rate with the fewest misclassifications, breaking ties by the widest strength gap.

        Returns 0 (reject nothing) unless both labels are present and there is more than one bin.
        """
        if not (self.good.any() and self.poor.any() and len(self.bins) > 1):
            return 0.0
        errors = (np.cumsum(self.good) - np.cumsum(self.poor))[:-1]
        last_rejected = np.lexsort((-np.diff(self.bins), errors))[0]
        return float(self.documents[: last_rejected + 1].sum() / self.documents.sum())

    def quantile(self, fraction: float) -> float:
        """Return a strength with at most `fraction` of the documents below it. Ties at the cutoff stay above it."""
        if not len(self.bins):
            return 0.0
        num_rejected_bins = np.count_nonzero(
            np.cumsum(self.documents) / self.documents.sum() <= fraction
        )
        lower = (
            self.bins[num_rejected_bins - 1] + 1 if num_rejected_bins else self.bins[0]
        )
        upper = (
            self.bins[num_rejected_bins]
            if num_rejected_bins < len(self.bins)
            else lower
        )
        return float(lower + upper) / 2 * _BIN_WIDTH


def choose_threshold(
    strengths: DataFrame,
    labels: DataFrame | None = None,
    reject_share: float | None = None,
) -> float:
    """Return the strength at the `reject_share` quantile, defaulting to the quantile that best fits `labels`."""
    histogram = StrengthHistogram.of(strengths, labels)
    return histogram.quantile(
        histogram.best_reject_share() if reject_share is None else reject_share
    )


def win_probability(strength: Column, threshold: float) -> Column:
    """Return the probability that a document is preferred to one at the threshold. It is kept at 0.5 or above."""
    return (1 + tanh((strength - threshold) / 2)) / 2


def drop_low_quality(
    documents: DataFrame, labels: DataFrame, reject_share: float | None = None
) -> DataFrame:
    """Fit a ranker on `labels` and return, unchanged, the rows whose `text` scores at or above the threshold.

    Scores depend only on the text, so null and duplicate ids are safe, and identical texts are kept or dropped
    together. Null texts are treated as empty, long texts are not truncated, and other columns pass through.
    If the labels yield no preference pairs, all rows are kept. Empty input returns an empty DataFrame.
    """
    strength = fit_ranker(documents, preferences_from_labels(labels)).strength("text")
    threshold = choose_threshold(
        documents.select("doc_id", strength.alias("strength")), labels, reject_share
    )
    return documents.filter(win_probability(strength, threshold) >= 0.5)
