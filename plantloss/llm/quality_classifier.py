"""A byte-level convolutional network that scores whole documents for quality.

The filters operate on UTF-8 bytes, so the model needs no vocabulary and supports any script. Each text is split into
chunks that overlap by ``filter_width - 1`` bytes, so the filters see every window exactly once. Activations are
max-pooled per chunk, then aggregated across chunks by max (whether a pattern occurs) and mean (how widespread it is).
These features feed a single hidden layer, from which the model predicts the probability of good quality.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantloss.llm import arrays
from plantloss.llm.documents import text_or_empty
from plantloss.llm.execution import with_computed_columns
from plantloss.llm.sampling import SampleLimits, collect_examples, draw

_PAD = 256
_CHUNK_BYTES = 256
# Sized so that the activations of one batch fit in the CPU cache.
_CHUNKS_PER_BATCH = 16


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Hyperparameters. Training runs for ``steps`` steps or ``min_passes`` epochs, whichever is longer."""

    filters: int = 32
    filter_width: int = 4
    hidden_units: int = 16
    steps: int = 400
    min_passes: float = 1.5
    batch_size: int = 16
    learning_rate: float = 0.02
    weight_decay: float = 0.05
    seed: int = 0
    sample: SampleLimits = SampleLimits()


class QualityModel(NamedTuple):
    """Model weights. ``filters[offset, byte]`` is a byte's contribution to each filter at that window offset."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return _ForwardPass(self, texts).probabilities

    def gradients(self, texts: pa.Array, labels: np.ndarray) -> QualityModel:
        """Return the gradients of the mean log loss, with the same shapes as the weights."""
        return _ForwardPass(self, texts, track=True).gradients(labels)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Fit on documents labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``), sampled within ``config.sample``.

    Other labels, including nulls, are ignored. With no valid labels, the model scores every text 0.5. Examples are
    deduplicated by text and label, so a text with both labels counts once per label, pulling its score towards 0.5.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    valid_labels = valid_labels.select(
        "doc_id", F.col("quality").cast("int").alias("label")
    )
    max_rows = config.sample.max_rows
    sampled_labels = (
        valid_labels.filter(draw("doc_id") < max_rows / max(valid_labels.count(), 1))
        .orderBy(draw("doc_id"))
        .limit(max_rows)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    examples = collect_examples(
        texts.join(F.broadcast(sampled_labels), "doc_id"), config.sample
    )
    return train(
        examples["text"].combine_chunks(), examples["label"].to_numpy(), config
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column from 0 to 1, computed from the text only. Empty and null texts are also scored."""
    return with_computed_columns(
        docs,
        "text",
        lambda texts: {"score": model.probabilities(texts)},
        "score double",
    )


def train(
    texts: pa.Array,
    labels: np.ndarray,
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Minimise the log loss using Adam with decoupled weight decay (AdamW) and linear learning rate decay."""
    rng = np.random.default_rng(config.seed)
    model = _init_model(config, rng, (labels.sum() + 1) / (len(labels) + 2))
    if len(labels) == 0:
        return model
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model] for _ in range(2)
    )
    steps = max(
        config.steps, math.ceil(config.min_passes * len(labels) / config.batch_size)
    )
    epochs = -(-steps * config.batch_size // len(labels))
    shuffled_indices = np.concatenate(
        [rng.permutation(len(labels)) for _ in range(epochs)]
    )
    for step in range(1, steps + 1):
        batch = shuffled_indices[
            (step - 1) * config.batch_size : step * config.batch_size
        ]
        learning_rate = config.learning_rate * (1 - (step - 1) / steps)
        gradients = model.gradients(texts.take(batch), labels[batch])
        for weights, gradient, first_moment, second_moment in zip(
            model, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
            )
            weights -= learning_rate * (update + config.weight_decay * weights)
    return model


def _init_model(
    config: QualityTrainingConfig, rng: np.random.Generator, base_rate: float
) -> QualityModel:
    n_features = 2 * config.filters
    return QualityModel(
        filters=rng.normal(
            0, 0.1, (config.filter_width, _PAD + 1, config.filters)
        ).astype(np.float32),
        hidden=rng.normal(0, n_features**-0.5, (n_features, config.hidden_units)),
        hidden_bias=np.zeros(config.hidden_units),
        output=np.zeros(config.hidden_units),
        output_bias=np.log([base_rate / (1 - base_rate)]),
    )


class _ForwardPass:
    """A forward pass over a batch of texts. With ``track``, records the argmax positions needed for backpropagation."""

    def __init__(self, model: QualityModel, texts: pa.Array, track: bool = False):
        self.model = model
        self.chunks, self.counts = _chunk_texts(texts, len(model.filters))
        self.pooled = np.empty(
            (len(self.chunks), model.filters.shape[2]), model.filters.dtype
        )
        self.places = np.empty(self.pooled.shape, np.intp) if track else None
        for start in range(0, len(self.chunks), _CHUNKS_PER_BATCH):
            batch = slice(start, start + _CHUNKS_PER_BATCH)
            activations = _convolve(model.filters, self.chunks[batch])
            self.pooled[batch] = activations.max(axis=0)
            if track:
                self.places[batch] = activations.argmax(axis=0)
        chunk_offsets = arrays.lengths_to_offsets(self.counts)[:-1]
        self.greatest = np.maximum.reduceat(self.pooled, chunk_offsets)
        mean = (
            np.add.reduceat(self.pooled, chunk_offsets, dtype=np.float64)
            / self.counts[:, None]
        )
        self.features = np.hstack([self.greatest, mean])
        self.units = np.tanh(self.features @ model.hidden + model.hidden_bias)
        self.probabilities = 0.5 + 0.5 * np.tanh(
            (self.units @ model.output + model.output_bias) / 2
        )

    def gradients(self, labels: np.ndarray) -> QualityModel:
        model = self.model
        text_indices = arrays.segment_ids(self.counts)
        grad_logits = (self.probabilities - labels) / len(labels)
        grad_hidden = np.outer(grad_logits, model.output) * (1 - self.units**2)
        grad_max, grad_mean = np.hsplit(grad_hidden @ model.hidden.T, 2)
        is_max = self.pooled == self.greatest[text_indices]
        tie_counts = arrays.segment_sums(is_max, arrays.lengths_to_offsets(self.counts))
        grad_pooled = (
            is_max * (grad_max / tie_counts)[text_indices]
            + (grad_mean / self.counts[:, None])[text_indices]
        )
        filter_width, n_symbols, n_filters = model.filters.shape
        grad_filters = np.empty_like(model.filters)
        for offset in range(filter_width):
            flat_indices = np.take_along_axis(
                self.chunks, self.places + offset, 1
            ) * np.intp(n_filters) + np.arange(n_filters)
            grad_filters[offset].flat = np.bincount(
                flat_indices.ravel(), grad_pooled.ravel(), n_symbols * n_filters
            )
        return QualityModel(
            filters=grad_filters,
            hidden=self.features.T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=grad_logits @ self.units,
            output_bias=grad_logits.sum(keepdims=True),
        )


def _chunk_texts(texts: pa.Array, filter_width: int) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text at both ends and split it into overlapping chunks. Return the chunks and the count per text."""
    data, offsets = arrays.unpack(texts)
    chunk_counts = (np.diff(offsets) + filter_width - 1) // _CHUNK_BYTES + 1
    padded_starts = (
        arrays.lengths_to_offsets(chunk_counts) * _CHUNK_BYTES + filter_width - 1
    )
    padded = np.full(padded_starts[-1], _PAD, np.uint16)
    for padded_start, start, end in zip(
        padded_starts.tolist(), offsets.tolist(), offsets[1:].tolist()
    ):
        padded[padded_start : padded_start + end - start] = data[start:end]
    return (
        sliding_window_view(padded, _CHUNK_BYTES + filter_width - 1)[::_CHUNK_BYTES],
        chunk_counts,
    )


def _convolve(filters: np.ndarray, chunks: np.ndarray) -> np.ndarray:
    """Return activations indexed by (position, chunk, filter). Convolving one-hot bytes is a sum of table lookups."""
    symbols = np.ascontiguousarray(chunks.T, np.intp)
    activations = filters[0].take(symbols[:_CHUNK_BYTES], axis=0)
    for offset in range(1, len(filters)):
        activations += filters[offset].take(
            symbols[offset : offset + _CHUNK_BYTES], axis=0
        )
    return activations
