"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Texts are lower-cased, and non-letters become word separators. N-grams of one to three characters are hashed,
weighted by the square root of their count times their inverse document frequency, and L2-normalized.
Weights are learned by FTRL-Proximal (McMahan et al., 2013), whose elastic-net penalty leaves most of them exactly
zero. Probabilities are calibrated by temperature scaling on held-out examples.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantloss.llm import arrays
from plantloss.llm.execution import (
    ColumnArrays,
    map_batches,
    slices,
    with_computed_columns,
)
from plantloss.llm.sampling import (
    SampleLimits,
    collect_examples,
    draw,
    is_within_size_limit,
)

UNDETERMINED = "und"

_FEATURE_BITS = 18
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
# Maximum ratio between the training example counts of any two languages after oversampling.
_MAX_CLASS_IMBALANCE = 8
_WORD_SEPARATOR = ord(" ")
# N-grams take about fifty times as much memory as their text.
_SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training settings. ``alpha`` and ``beta`` control the per-weight learning rate.

    One in ``calibrate_every`` examples is held out for calibration. Fitting takes up to 4 MB per language, so more
    than ``max_languages`` labels is an error, as it suggests that the wrong column was used.
    """

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 2
    calibrate_every: int = 5
    max_languages: int = 500
    sample: SampleLimits = SampleLimits()


class _CsrMatrix(NamedTuple):
    """Compressed sparse row matrix: the features and values of row ``r`` start at ``offsets[r]``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Trained language classifier.

    ``weights`` has one row per feature with a non-zero weight, followed by a row of zeros. ``weight_rows`` maps each
    feature to its row.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    weight_rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, texts: pa.Array) -> ColumnArrays:
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        matrix = _tf_idf(texts, self.idf)
        probabilities = _softmax(self.logits(matrix) / self.temperature)
        has_letters = np.diff(matrix.offsets) > 0
        label_indices = np.where(
            has_letters, probabilities.argmax(axis=1), len(self.languages)
        )
        predictions = pa.array([*self.languages, UNDETERMINED]).take(label_indices)
        return {
            "lang_pred": predictions,
            "score": has_letters * probabilities.max(axis=1),
        }

    def logits(self, matrix: _CsrMatrix) -> np.ndarray:
        indices = self.weight_rows.take(matrix.features)
        by_language = [
            arrays.segment_sums(weights.take(indices) * matrix.values, matrix.offsets)
            for weights in self.weights.T
        ]
        return np.stack(by_language, axis=1).astype(np.float64)


def fit_language_model(
    labelled: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows where either is null.

    Document frequencies are computed over all rows. Weights are fitted on a stratified sample bounded by
    ``config.sample``, with an equal quota of distinct texts per language, so rare languages are represented and
    duplicates count once. A text labelled with two languages is an example of both.

    A language is learned if at least one of its texts contains a letter and is within the sample's size limit. Raises
    ``ValueError`` if the sample cannot hold one text per such language. Empty input gives a model with no languages.
    """
    examples = labelled.select(
        "text", F.col("lang").cast("string").alias("label")
    ).dropna()
    sample_key = F.when(
        is_within_size_limit(config.sample) & F.col("text").rlike(r"\p{L}"),
        draw("text", "label"),
    )
    distinct_count = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.col("lot").cast("string"), 14)
    ).alias("texts")
    stats = (
        examples.withColumn("lot", sample_key)
        .groupBy("label")
        .agg(F.count("*").alias("rows"), distinct_count, F.min("lot"))
    )
    languages = stats.limit(config.max_languages + 1).collect()
    if len(languages) > config.max_languages:
        raise ValueError(
            f"lang has more than max_languages = {config.max_languages} distinct values"
        )
    idf = _inverse_document_frequencies(
        examples, sum(language.rows for language in languages)
    )

    # Approximate each text's rank by sample key among its language's distinct texts. The lowest key gets exactly 0.
    label_stats = F.when(F.lit(False), F.lit([0.0, 0.0]))
    for label, _, n_texts, min_key in languages:
        label_stats = label_stats.when(
            F.col("label") == label, F.lit([min_key or 0.0, float(n_texts)])
        )
    rank = F.when(sample_key == label_stats[0], 0.0).otherwise(
        sample_key * label_stats[1]
    )
    sample = collect_examples(
        examples.filter(rank * len(languages) < config.sample.max_rows),
        config.sample,
        rank,
    )
    if missing := {language.label for language in languages if language.texts} - set(
        sample["label"].to_pylist()
    ):
        raise ValueError(
            f"the sample is too small to hold a text in {', '.join(sorted(missing))}"
        )
    return train(sample, idf, config)


def identify_language(
    docs: DataFrame, model: LanguageModel, prefix: str = ""
) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, predicted from the text alone. Both names are given ``prefix``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties are broken by language name.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> ColumnArrays:
        return {
            prefix + name: values
            for name, values in broadcast_model.value.predict(texts).items()
        }

    return with_computed_columns(
        docs,
        "text",
        predict,
        f"{prefix}lang_pred string, {prefix}score double",
        _SLICE_BYTES,
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the documents predicted to be in a known language with probability at least ``min_score``.

    Rows are returned unchanged. If the model has no languages, all documents are kept.
    """
    if not model.languages:
        return docs
    prefix = "_" * max(map(len, docs.columns))
    lang_column = f"{prefix}lang_pred"
    score_column = f"{prefix}score"
    scored = identify_language(docs, model, prefix)
    return scored.filter(
        (F.col(lang_column) != UNDETERMINED) & (F.col(score_column) >= min_score)
    ).drop(lang_column, score_column)


def train(
    examples: pa.Table,
    idf: np.ndarray,
    config: LanguageTrainingConfig = LanguageTrainingConfig(),
) -> LanguageModel:
    """Fit weights and temperature to a shuffled table of ``text`` and ``label``. Texts without letters are skipped."""
    vectors, label_names = [], []
    for batch in slices(examples.to_batches(), "text", _SLICE_BYTES):
        offsets, features, values = _tf_idf(batch["text"], idf)
        for start, end, label_name in zip(
            offsets, offsets[1:], batch["label"].to_pylist()
        ):
            if end > start:
                vectors.append(
                    _CsrMatrix(
                        np.array([0, end - start]),
                        features[start:end],
                        values[start:end],
                    )
                )
                label_names.append(label_name)
    languages, labels = np.unique(np.array(label_names, object), return_inverse=True)
    is_holdout = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        is_holdout[
            np.flatnonzero(labels == label)[
                config.calibrate_every - 1 :: config.calibrate_every
            ]
        ] = True

    train_set = [
        (vectors[row], labels[row])
        for row in _oversample_rare_classes(np.flatnonzero(~is_holdout), labels)
    ]
    model = LanguageModel(
        tuple(languages), idf, *_fit_ftrl(train_set, len(languages), config)
    )
    if not is_holdout.any() or len(languages) < 2:
        return model
    logits = np.vstack(
        [model.logits(vectors[row]) for row in np.flatnonzero(is_holdout)]
    )
    return replace(model, temperature=fit_temperature(logits, labels[is_holdout]))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the softmax temperature that minimizes log loss, by bisection on the sign of the loss's derivative.

    Targets are smoothed as in Platt (1999), so that a small, error-free sample does not lead to overconfidence.
    """
    n_examples, n_classes = logits.shape
    targets = (n_examples * np.eye(n_classes)[labels] + 1) / (n_examples + n_classes)
    low, high = 0.01, 100.0
    for _ in range(40):
        temperature = (low * high) ** 0.5
        is_overconfident = (
            (_softmax(logits / temperature) - targets) * logits
        ).sum() > 0
        low, high = (temperature, high) if is_overconfident else (low, temperature)
    return temperature


def _oversample_rare_classes(indices: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the row indices with those of underrepresented languages repeated at evenly spaced positions."""
    counts = np.bincount(labels[indices])
    resampled = indices
    for label, count in enumerate(counts):
        if (n_extra := counts.max() // _MAX_CLASS_IMBALANCE - count) > 0:
            positions = np.linspace(0, len(resampled), n_extra).astype(np.intp)
            resampled = np.insert(
                resampled,
                positions,
                np.resize(indices[labels[indices] == label], n_extra),
            )
    return resampled


def _fit_ftrl(
    examples: list[tuple[_CsrMatrix, int]],
    n_classes: int,
    config: LanguageTrainingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Run FTRL-Proximal and return ``weight_rows`` and ``weights``.

    Each weight is computed in closed form from its accumulated adjusted gradients (``z``) and squared gradients (``n``).
    """
    seen = np.zeros(_NUM_FEATURES, bool)
    for vector, _ in examples:
        seen[vector.features] = True
    feature_to_row = np.cumsum(seen) - 1
    z, n = np.zeros((2, seen.sum(), n_classes), np.float32)

    def compute_weights(rows: np.ndarray | slice) -> np.ndarray:
        z_rows = z[rows]
        soft_thresholded = np.clip(z_rows, -config.l1, config.l1) - z_rows
        return soft_thresholded / (
            (config.beta + np.sqrt(n[rows])) / config.alpha + config.l2
        )

    for vector, label in examples * config.epochs:
        rows, values = feature_to_row[vector.features], vector.values[:, None]
        weights, n_old = compute_weights(rows), n[rows]
        errors = _softmax((weights * values).sum(axis=0))
        errors[label] -= 1
        gradient = values * errors
        n[rows] = n_new = n_old + gradient**2
        z[rows] += gradient - (np.sqrt(n_new) - np.sqrt(n_old)) / config.alpha * weights

    weights = compute_weights(slice(None))
    active = weights.any(axis=1)
    weight_rows = np.full(_NUM_FEATURES, active.sum(), np.int32)
    weight_rows[np.flatnonzero(seen)[active]] = np.arange(active.sum())
    return weight_rows, np.asfortranarray(
        np.vstack([weights[active], np.zeros((1, n_classes), np.float32)])
    )


def _inverse_document_frequencies(docs: DataFrame, n_docs: int) -> np.ndarray:
    """Compute smoothed IDF. Counts are pre-aggregated per partition, and at most one row per feature is collected."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        counts = np.zeros(_NUM_FEATURES, np.int64)
        for batch in slices(batches, "text", _SLICE_BYTES):
            counts += np.bincount(
                _count_ngrams(batch["text"]).features, minlength=_NUM_FEATURES
            )
        yield {"feature": np.flatnonzero(counts), "documents": counts[counts > 0]}

    partial_counts = map_batches(
        docs.select("text"), count_documents, "feature int, documents long"
    )
    total_counts = (
        partial_counts.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    frequencies = np.zeros(_NUM_FEATURES)
    frequencies[total_counts["feature"].to_numpy()] = total_counts[
        "documents"
    ].to_numpy()
    return (1 + np.log((1 + n_docs) / (1 + frequencies))).astype(np.float32)


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> _CsrMatrix:
    offsets, features, counts = _count_ngrams(texts)
    values = np.sqrt(counts.astype(np.float32)) * idf.take(features)
    norms = np.sqrt(arrays.segment_sums(values**2, offsets))
    return _CsrMatrix(offsets, features, values / np.repeat(norms, np.diff(offsets)))


def _count_ngrams(texts: pa.Array) -> _CsrMatrix:
    """Count the hashed n-grams in each text. Texts without letters produce empty rows."""
    code_points, offsets = _normalize_code_points(texts)
    # Sorting is the main cost, and is twice as fast when the row and feature fit in a 32-bit key.
    key_dtype = np.uint32 if len(texts) < (1 << (32 - _FEATURE_BITS)) else np.uint64
    row_keys = np.arange(len(texts) + 1, dtype=key_dtype) << _FEATURE_BITS
    rows = np.repeat(row_keys[:-1], np.diff(offsets))
    hashes = np.zeros(len(code_points), np.uint32)
    keys = []
    for shift in range(min(_MAX_NGRAM_LENGTH, len(code_points))):
        count = len(code_points) - shift
        hashes = (
            hashes[:count] ^ (hashes[:count] >> 15) ^ code_points[shift:]
        ) * np.uint32(0x9E3779B1)
        keys.append(
            (rows[:count] | hashes >> (32 - _FEATURE_BITS))[
                rows[:count] == rows[shift:]
            ]
        )
    keys = np.sort(np.concatenate([row_keys[:0], *keys]))
    runs = arrays.run_offsets(keys)
    keys = keys[runs[:-1]]
    return _CsrMatrix(
        np.searchsorted(keys, row_keys),
        (keys & key_dtype(_NUM_FEATURES - 1)).astype(np.int32),
        np.diff(runs),
    )


def _normalize_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lower-case code points, with single separators around words, and offsets. Texts without letters are empty."""
    lowercase_table, is_letter = _character_tables()
    padded = pc.binary_join_element_wise(
        " ", texts.cast(pa.string()).fill_null(""), " ", ""
    )
    code_points = np.frombuffer(
        str(arrays.unpack(padded)[0], "utf-8").encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    lengths = pc.utf8_length(padded).to_numpy()
    offsets = arrays.lengths_to_offsets(lengths)
    normalized = lowercase_table.take(code_points)
    keep_mask = normalized != _WORD_SEPARATOR
    keep_mask[1:] |= normalized[:-1] != _WORD_SEPARATOR
    keep_mask[offsets[:-1]] = True
    keep_mask &= np.repeat(
        np.logical_or.reduceat(is_letter.take(code_points), offsets[:-1]), lengths
    )
    return normalized[keep_mask], arrays.lengths_to_offsets(
        arrays.segment_sums(keep_mask, offsets)
    )


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables by code point: the lower-case form (a separator unless a letter or mark) and a letter flag."""
    categories = np.frombuffer(
        "".join(
            map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
        ).encode(),
        "S1",
    )[::2]
    word_chars = np.flatnonzero((categories == b"L") | (categories == b"M"))
    lowercase_table = np.full(len(categories), _WORD_SEPARATOR, np.uint32)
    lowercase_table[word_chars] = [
        ord(chr(code_point).lower()[0]) for code_point in word_chars.tolist()
    ]
    return lowercase_table, categories == b"L"


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
