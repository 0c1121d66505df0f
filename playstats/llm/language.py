"""Language identification with a small byte-level convolutional network.

Each text is lowercased and split into overlapping fixed-size byte windows. The network embeds each
byte, applies convolution filters of several widths, max-pools each filter over the window, and
predicts the window's language with a softmax layer. A document's probabilities are the
mean over all its windows, weighted by their number of letter bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    lit,
    struct,
    xxhash64,
)

from playstats.llm.batches import (
    byte_view,
    map_texts,
    ragged_indices,
    slices,
    sanitize_text,
)
from playstats.operators.relational import top_per_group
from playstats.scratch import materialize

UNDETERMINED = "und"

_WINDOW_BYTES = 128
_FILTER_WIDTHS = np.repeat([2, 3, 5], 16)
_MAX_FILTER_WIDTH = int(_FILTER_WIDTHS.max())
_EMBEDDING_DIM = 8
# This byte never occurs in UTF-8, so it can pad the last window of a text.
_PADDING_BYTE = 0xFF
_WINDOWS_PER_BATCH = 64
# Restricts each filter to the kernel rows within its width.
_KERNEL_MASK = (
    np.arange(_MAX_FILTER_WIDTH * _EMBEDDING_DIM)[:, None]
    < _FILTER_WIDTHS * _EMBEDDING_DIM
).astype(np.float32)
_PREDICTION_SCHEMA = "struct<lang: string, score: double>"


@dataclass(frozen=True)
class TrainingSettings:
    """Size limits for the hash-based training sample, and training hyperparameters."""

    documents_per_language: int = 1000
    max_documents: int = 50_000
    windows_per_document: int = 8
    steps: int = 800
    learning_rate: float = 0.02
    seed: int = 0


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return windows covering each text, and each window's text index. They overlap so no filter misses a position."""
    data, offsets = byte_view(pc.utf8_lower(texts))
    stride = _WINDOW_BYTES - _MAX_FILTER_WIDTH + 1
    rows, window_indices = ragged_indices(
        np.maximum(np.diff(offsets) - _MAX_FILTER_WIDTH, 0) // stride + 1
    )
    starts = offsets[rows] + window_indices * stride
    windows = sliding_window_view(np.pad(data, (0, _WINDOW_BYTES)), _WINDOW_BYTES)[
        starts
    ]
    windows[np.arange(_WINDOW_BYTES) >= (offsets[rows + 1] - starts)[:, None]] = (
        _PADDING_BYTE
    )
    return windows, rows


def _count_letter_bytes(windows: np.ndarray) -> np.ndarray:
    is_letter = (windows >= ord("a")) & (windows <= ord("z")) | (windows >= 0x80) & (
        windows != _PADDING_BYTE
    )
    return np.count_nonzero(is_letter, axis=1)


@dataclass
class Network:
    """Network weights: byte embeddings, a kernel column and a bias per filter, and the softmax layer."""

    vectors: np.ndarray
    kernel: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, num_classes: int, rng: np.random.Generator) -> Network:
        def randn(scale: float, *shape: int) -> np.ndarray:
            return scale * rng.standard_normal(shape, np.float32)

        num_filters = len(_FILTER_WIDTHS)
        kernel = randn(0.2, *_KERNEL_MASK.shape) * _KERNEL_MASK
        output = randn(0.1, num_filters, num_classes)
        return cls(
            randn(0.5, 256, _EMBEDDING_DIM),
            kernel,
            randn(0, num_filters),
            output,
            randn(0, num_classes),
        )

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the widest filter's byte patches and every filter's activations, indexed by position and window."""
        padded = np.pad(
            windows.T,
            ((0, _MAX_FILTER_WIDTH - 1), (0, 0)),
            constant_values=_PADDING_BYTE,
        )
        patches = sliding_window_view(padded, _MAX_FILTER_WIDTH, axis=0)
        activations = (
            self.vectors.take(patches, axis=0).reshape(-1, len(self.kernel))
            @ self.kernel
        )
        return patches, activations.reshape(*patches.shape[:2], -1)

    def _classify(self, activations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(activations.max(axis=0) + self.filter_bias, 0)
        logits = pooled @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return pooled, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        batches = np.split(
            windows, range(_WINDOWS_PER_BATCH, len(windows), _WINDOWS_PER_BATCH)
        )
        return np.concatenate(
            [self._classify(self._convolve(batch)[1])[1] for batch in batches]
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> Network:
        """Return the gradients of the mean cross-entropy. They flow only through positions selected by max pooling."""
        patches, activations = self._convolve(windows)
        pooled, probabilities = self._classify(activations)
        logit_grad = (
            probabilities - (labels[:, None] == np.arange(len(self.output_bias)))
        ) / len(windows)
        pooled_grad = logit_grad @ self.output.T * (pooled > 0)

        max_patches = patches[
            activations.argmax(axis=0), np.arange(len(windows))[:, None]
        ]
        inputs = self.vectors[max_patches].reshape(*pooled.shape, -1)
        kernel_grad = np.einsum("wfi,wf->if", inputs, pooled_grad) * _KERNEL_MASK
        input_grad = (pooled_grad[:, :, None] * self.kernel.T).reshape(
            -1, _EMBEDDING_DIM
        )
        vector_grad = np.column_stack(
            [np.bincount(max_patches.ravel(), column, 256) for column in input_grad.T]
        )
        return Network(
            vector_grad,
            kernel_grad,
            pooled_grad.sum(axis=0),
            pooled.T @ logit_grad,
            logit_grad.sum(axis=0),
        )


def _train(
    windows: np.ndarray, labels: np.ndarray, settings: TrainingSettings
) -> Network:
    """Train with Adam and linear learning rate decay. Randomly truncate half of the windows to simulate short texts."""
    rng = np.random.default_rng(settings.seed)
    network = Network.untrained(labels.max() + 1, rng)
    weights = list(vars(network).values())
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, settings.steps + 1):
        batch_indices = rng.integers(len(windows), size=_WINDOWS_PER_BATCH)
        lengths = rng.integers(
            _MAX_FILTER_WIDTH, 2 * _WINDOW_BYTES, (len(batch_indices), 1)
        )
        batch = np.where(
            np.arange(_WINDOW_BYTES) < lengths, windows[batch_indices], _PADDING_BYTE
        )
        lr = settings.learning_rate * (1 - (step - 1) / settings.steps)
        grads = vars(network.gradients(batch, labels[batch_indices])).values()
        for weight, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            weight -= (
                lr
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
    return network


def _sample_training_windows(
    labelled: DataFrame, settings: TrainingSettings
) -> pa.Table:
    """Return the `lang` and evenly spaced `windows` of each sampled document, in deterministic order."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            selected = []
            for texts in slices(batch["text"]):
                windows, rows = split_into_windows(texts)
                for doc_windows in np.split(windows, np.flatnonzero(np.diff(rows)) + 1):
                    selected.append(
                        doc_windows[
                            :: -(-len(doc_windows) // settings.windows_per_document)
                        ].tobytes()
                    )
            yield batch.drop_columns("text").append_column(
                "windows", pa.array(selected, pa.binary())
            )

    def limit_sample(df: DataFrame, *order_by: str) -> DataFrame:
        ranked = top_per_group(
            df, ["lang"], order_by, settings.documents_per_language, "rank"
        )
        return ranked.orderBy("rank", "lang").limit(settings.max_documents).drop("rank")

    text = sanitize_text("text")
    labelled = labelled.filter("lang is not null").select(
        "lang", xxhash64("doc_id").alias("draw"), text.alias("text")
    )
    # Sample without the text column, then reapply the limits in case of duplicate IDs. Only the lowest
    # hashes, slightly more than needed, are shuffled, so a common language does not cause skew.
    sizes = materialize(
        labelled.groupBy("lang").agg(approx_count_distinct("draw").alias("size"))
    )
    is_candidate = (col("draw") / 2.0**64 + 0.5) * col(
        "size"
    ) <= 1.25 * settings.documents_per_language + 20
    sample_keys = broadcast(
        limit_sample(
            labelled.drop("text").join(sizes, "lang").filter(is_candidate), "draw"
        )
    )
    sampled = labelled.join(sample_keys, ["lang", "draw"], "left_semi").filter(
        _has_letter(col("text"))
    )
    windows = sampled.mapInArrow(
        extract_windows, "lang string, draw long, windows binary"
    )
    return limit_sample(windows, "draw", "windows").toArrow()


@dataclass(frozen=True)
class LanguageModel:
    """A network and its language labels. A model without languages predicts `und` for every text."""

    languages: tuple[str, ...] = ()
    network: Network | None = None

    @classmethod
    def fit(
        cls, labelled: DataFrame, settings: TrainingSettings = TrainingSettings()
    ) -> LanguageModel:
        """Train on the `text` and `lang` of a bounded sample, skipping rows with no language or no letters.

        IDs may be null or duplicated, other columns are ignored, and empty input returns a model without languages.
        """
        sample = _sample_training_windows(labelled, settings)
        if not len(sample):
            return cls()
        windows = np.frombuffer(
            b"".join(sample["windows"].to_pylist()), np.uint8
        ).reshape(-1, _WINDOW_BYTES)
        languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
        labels = labels.repeat(
            pc.binary_length(sample["windows"]).to_numpy() // _WINDOW_BYTES
        )
        return cls(tuple(languages), _train(windows, labels, settings))

    def predict(self, text: Column | str) -> Column:
        """Predict the most likely `lang` of the full text, with its probability as `score`. Ties break alphabetically.

        A text that is null or has no letters is labelled `und`, with a score of 0.
        """
        if self.network is None:
            return struct(lit(UNDETERMINED), lit(0.0)).cast(_PREDICTION_SCHEMA)
        return map_texts(self._predict, text, _PREDICTION_SCHEMA)

    def _predict(self, texts: pa.Array) -> pa.Array:
        windows, rows = split_into_windows(texts)
        weighted_probs = (
            self.network.probabilities(windows)
            * np.maximum(_count_letter_bytes(windows), 1e-6)[:, None]
        )
        class_scores = np.add.reduceat(
            weighted_probs, np.flatnonzero(np.diff(rows, prepend=-1))
        )
        has_letter = [any(map(str.isalpha, text)) for text in texts.to_pylist()]
        languages = pc.if_else(
            has_letter,
            pa.array(self.languages).take(class_scores.argmax(axis=1)),
            UNDETERMINED,
        )
        scores = np.where(
            has_letter, class_scores.max(axis=1) / class_scores.sum(axis=1), 0.0
        )
        return pa.StructArray.from_arrays(
            [languages, pa.array(scores)], ["lang", "score"]
        )
