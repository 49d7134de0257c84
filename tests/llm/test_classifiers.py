import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plantloss.llm import language_id, quality_classifier
from plantloss.llm.documents import in_fold
from plantloss.llm.sampling import SampleLimits, collect_examples
from tests.llm.corpora import (
    make_df,
    generate_text,
    assert_same_rows,
    with_conflicting_columns,
    make_rows_with_edge_cases,
)

# Synthetic languages, two of which differ only in their letter frequencies.
ALPHABETS = {"one": "aaaeeistnr", "two": "aeiiisssttnr", "three": "αεοστν"}
FAST_TRAINING_CONFIG = quality_classifier.QualityTrainingConfig(filters=8, steps=60)


def test_sample_respects_row_and_byte_limits_regardless_of_partitioning(spark):
    rows = [(f"{i:04d}" * 25, i % 2) for i in range(300)] * 2 + [("x" * 5000, 1)]
    examples_df = make_df(spark, rows, "text string, label int")
    row_limited, byte_limited = (
        collect_examples(examples_df, SampleLimits(*limits))
        for limits in ((40, 10_000), (1000, 2550))
    )
    assert len(set(row_limited["text"].to_pylist())) == 40
    assert (
        byte_limited
        == row_limited.slice(0, 25)
        == collect_examples(examples_df.repartition(5), SampleLimits(25, 10_000))
    )


def test_folds_are_assigned_by_crc32_of_doc_id(spark):
    ids = [*range(-3, 30), 2**40]
    result_df = make_df(spark, zip([*ids, None]), "doc_id long").withColumn(
        "held_out", in_fold(4, 2)
    )
    assert assert_same_rows(
        result_df,
        [
            (None, False),
            *((doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in ids),
        ],
    )


def test_quality_model_matches_naive_forward_pass():
    rng = np.random.default_rng(1)
    texts = [None, "", "é", "x" * 252, "y" * 253, generate_text(random.Random(0), 150)]
    untrained_model = quality_classifier.train(
        pa.array([]), np.zeros(0), FAST_TRAINING_CONFIG
    )
    model = quality_classifier.QualityModel(
        *[rng.normal(0, 0.3, weights.shape) for weights in untrained_model]
    )
    for text, actual in zip(texts, model.probabilities(pa.array(texts))):
        data = [256] * 3 + list((text or "").encode())
        n_chunks = len(data) // 256 + 1
        data += [256] * 260
        windows = [
            sum(model.filters[offset][data[start + offset]] for offset in range(4))
            for start in range(256 * n_chunks)
        ]
        pooled = [
            np.max(windows[256 * chunk : 256 * (chunk + 1)], axis=0)
            for chunk in range(n_chunks)
        ]
        activations = np.tanh(
            np.append(np.max(pooled, axis=0), np.mean(pooled, axis=0)) @ model.hidden
            + model.hidden_bias
        )
        assert actual == pytest.approx(
            1 / (1 + math.exp(-activations @ model.output - model.output_bias[0]))
        )


def test_training_uses_entire_sample_and_is_uncertain_on_conflicting_labels(
    monkeypatch,
):
    seen_texts = set()
    original_gradients = quality_classifier.QualityModel.gradients

    def spy_gradients(model, texts, labels):
        seen_texts.update(texts.to_pylist())
        return original_gradients(model, texts, labels)

    monkeypatch.setattr(quality_classifier.QualityModel, "gradients", spy_gradients)
    quality_classifier.train(
        pa.array(map(str, range(3000))), np.arange(3000) % 2, FAST_TRAINING_CONFIG
    )
    assert len(seen_texts) == 3000
    model = quality_classifier.train(
        pa.array(["good", "####", "both", "both"]),
        np.array([1, 0, 1, 0]),
        FAST_TRAINING_CONFIG,
    )
    assert model.probabilities(pa.array(["good", "####", "both"])) == pytest.approx(
        [1, 0, 0.5], abs=0.15
    )


def test_quality_model_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    texts = pa.array(
        [generate_text(random.Random(size), size) for size in (0, 3, 70, 200)]
    )
    labels = np.array([0, 1, 1, 0])
    untrained_model = quality_classifier.train(
        texts[:0], labels[:0], FAST_TRAINING_CONFIG
    )
    model = quality_classifier.QualityModel(
        *[rng.normal(0, 0.3, weights.shape) for weights in untrained_model]
    )

    def compute_loss(perturbed_model):
        return -np.log(np.abs(1 - labels - perturbed_model.probabilities(texts))).mean()

    for name, weights, gradient in zip(
        model._fields, model, model.gradients(texts, labels)
    ):
        step = rng.normal(0, 1e-7, weights.shape)
        loss_plus, loss_minus = (
            compute_loss(model._replace(**{name: weights + sign * step}))
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_quality_model_detects_noise_anywhere_in_long_text(spark):
    rng = random.Random(1)

    def make_text(length, noise_offset=None):
        clean_text = generate_text(rng, length // 3)[:length]
        return (
            clean_text
            if noise_offset is None
            else f"{clean_text[:noise_offset]}$$$${clean_text[noise_offset:]}"
        )

    lengths = [rng.choice([300, 2000, 9000]) for _ in range(200)]
    docs_df = make_df(
        spark,
        [
            (i, make_text(size, None if i % 2 else rng.randrange(size)))
            for i, size in enumerate(lengths)
        ],
    )
    label_rows = [(i, i % 2) for i in range(200)] + [(None, 1), (3, None), (999, 0)]
    labels_df = make_df(spark, label_rows, "doc_id long, quality int")
    model = quality_classifier.fit_quality_model(
        docs_df,
        labels_df,
        quality_classifier.QualityTrainingConfig(filters=8, steps=150),
    )
    noisy_texts = [make_text(9000, offset) for offset in (0, *range(249, 258), 8999)]
    assert (
        model.probabilities(pa.array(noisy_texts)).max()
        < 0.3
        < 0.7
        < model.probabilities(pa.array([make_text(9000)]))[0]
    )

    rows = make_rows_with_edge_cases(noisy_texts)
    scored_rows = quality_classifier.score_quality(
        with_conflicting_columns(make_df(spark, rows)), model
    ).collect()
    assert assert_same_rows(
        [(row.doc_id, row.text, row.block) for row in scored_rows],
        [(*row, "my block") for row in rows],
    )
    for row in scored_rows:
        assert row.score == pytest.approx(
            model.probabilities(pa.array([row.text or ""]))[0]
        )


def test_quality_model_handles_empty_labels_and_documents(spark):
    empty_df = make_df(spark, [])
    model = quality_classifier.fit_quality_model(
        empty_df, make_df(spark, [], "doc_id long, quality int")
    )
    assert model.probabilities(pa.array(["any text", None])).tolist() == [0.5, 0.5]
    assert quality_classifier.score_quality(empty_df, model).collect() == []


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(2)
    languages = ["one"] * 900 + ["two"] * 60 + ["three"] * 12
    rows = [(generate_text(rng, 60, ALPHABETS[lang]), lang) for lang in languages]
    rows += [("text without a label", None), (None, "one"), ("123", "only digits")]
    config = language_id.LanguageTrainingConfig(sample=SampleLimits(max_rows=180))
    return language_id.fit_language_model(
        make_df(spark, rows, "text string, lang string"), config
    )


def test_learns_rare_and_similar_languages_with_sparse_weights(language_model):
    rng = random.Random(3)
    languages = list(ALPHABETS) * 100
    texts = pa.array(
        [generate_text(rng, 60, ALPHABETS[lang]).upper() for lang in languages]
    )
    assert language_model.predict(texts)["lang_pred"].to_pylist() == languages
    assert len(language_model.weights) < 0.9 * len(
        set(language_id._count_ngrams(texts).features)
    )


def test_prediction_uses_full_text_and_mixed_languages_lower_confidence(language_model):
    rng = random.Random(4)
    latin, greek = (
        generate_text(rng, 3000, ALPHABETS[lang]) for lang in ("one", "three")
    )
    predictions = language_model.predict(
        pa.array(
            [latin, f"{greek[:600]} {latin}", f"{latin[:600]} {greek}", latin + greek]
        )
    )
    assert predictions["lang_pred"].to_pylist()[:3] == ["one", "one", "three"]
    # Only about 25 examples are held out for calibration, which caps the confidence at about 0.9.
    assert (
        predictions["score"][0] == pytest.approx(0.9, abs=0.05)
        and predictions["score"][0] > predictions["score"][3]
    )


def test_edge_case_rows_get_a_language_only_if_they_contain_letters(
    spark, language_model
):
    rows = make_rows_with_edge_cases(
        [generate_text(random.Random(5), 50, ALPHABETS["one"])] * 3
    )
    docs_df = with_conflicting_columns(make_df(spark, rows))
    predictions = language_id.identify_language(docs_df, language_model).collect()
    assert assert_same_rows([row[:2] for row in predictions], rows)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (ALPHABETS if has_letter else ["und"])
        assert 0 < row.score <= 1 if has_letter else row.score == 0
    filtered_df = language_id.filter_by_language_score(
        docs_df, language_model, min_score=0.8
    )
    assert filtered_df.columns == docs_df.columns
    assert assert_same_rows(
        filtered_df.select("doc_id", "score"),
        [(row.doc_id, "my score") for row in predictions if row.score >= 0.8],
    )


def test_ngram_counts_are_independent_of_batching():
    texts = ["Ab, ab", None, "", "7", "é"] * 4000
    batch_counts, single_counts = (
        language_id._count_ngrams(pa.array(batch)) for batch in (texts, ["ab ab"])
    )
    assert np.diff(batch_counts.offsets).tolist() == [9, 0, 0, 0, 5] * 4000
    assert batch_counts.features[-14:-5].tolist() == single_counts.features.tolist()
    assert sorted(single_counts.values) == [1, 2, 2, 2, 2, 2, 2, 2, 3]


def test_learns_heavily_duplicated_language_alongside_diverse_language(spark):
    rng = random.Random(7)
    duplicated_texts = [generate_text(rng, 40, "aeikmpu") for _ in range(3)]
    rows = [(text, "copied", 30_000) for text in duplicated_texts]
    rows += [(generate_text(rng, 40, "aeistn"), "varied", 1) for _ in range(3000)]
    labelled_df = make_df(spark, rows, "text string, lang string, rows int").selectExpr(
        "*", "explode(sequence(1, rows))"
    )
    model = language_id.fit_language_model(labelled_df)
    unseen_texts = [
        generate_text(rng, 40, letters) for letters in ("aeikmpu", "aeistn")
    ]
    assert model.predict(pa.array([*duplicated_texts, *unseen_texts]))[
        "lang_pred"
    ].to_pylist() == ["copied"] * 4 + ["varied"]


@pytest.mark.parametrize(
    "limit", [{"max_languages": 2}, {"sample": SampleLimits(max_rows=2)}], ids=str
)
def test_raises_when_limits_would_drop_a_language(spark, limit):
    labelled_df = make_df(
        spark, [(lang, lang) for lang in ALPHABETS], "text string, lang string"
    )
    with pytest.raises(ValueError, match="max_languages|too small"):
        language_id.fit_language_model(
            labelled_df, language_id.LanguageTrainingConfig(**limit)
        )


def test_language_ties_are_broken_alphabetically():
    examples = pa.table({"text": ["same words"] * 2, "label": ["b", "a"]})
    model = language_id.train(
        examples,
        np.ones(1 << 18, np.float32),
        language_id.LanguageTrainingConfig(l1=100),
    )
    predictions = model.predict(examples["text"].chunk(0))
    assert predictions["lang_pred"].to_pylist() == ["a", "a"] and predictions[
        "score"
    ].tolist() == [0.5, 0.5]


def test_tf_idf_matches_naive_character_ngram_implementation(spark):
    texts = ["Ab, ab!", "abc é", "b 12 c"]
    normalized_texts = [
        f" {' '.join(''.join(c if c.isalpha() else ' ' for c in text.lower()).split())} "
        for text in texts
    ]
    ngram_counts = [
        Counter(text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1))
        for text in normalized_texts
    ]
    idf = language_id._inverse_document_frequencies(
        make_df(spark, zip(texts), "text string"), len(texts)
    )
    offsets, _, values = language_id._tf_idf(pa.array(texts), idf)
    for counts, actual in zip(ngram_counts, np.split(values, offsets[1:-1])):
        expected_idf = {
            ngram: 1
            + math.log(
                4 / (1 + sum(ngram in doc_counts for doc_counts in ngram_counts))
            )
            for ngram in counts
        }
        weights = sorted(
            count**0.5 * expected_idf[ngram] for ngram, count in counts.items()
        )
        assert sorted(actual) == pytest.approx(
            [weight / math.hypot(*weights) for weight in weights]
        )


def test_weights_match_reference_ftrl_proximal():
    rng = random.Random(8)
    config = language_id.LanguageTrainingConfig(l1=0.3)
    examples = [
        ({feature: rng.random() for feature in rng.sample(range(30), 4)}, i % 3)
        for i in range(40)
    ]
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(key):
        soft_thresholded = math.copysign(max(abs(z[key]) - config.l1, 0), z[key])
        return -soft_thresholded / (
            (config.beta + n[key] ** 0.5) / config.alpha + config.l2
        )

    for features, label in examples * config.epochs:
        exp_logits = [
            math.exp(
                sum(compute_weight((feature, c)) * x for feature, x in features.items())
            )
            for c in range(3)
        ]
        for key in [(feature, c) for feature in features for c in range(3)]:
            gradient = (
                exp_logits[key[1]] / sum(exp_logits) - (key[1] == label)
            ) * features[key[0]]
            z[key] += gradient - (
                (n[key] + gradient**2) ** 0.5 - n[key] ** 0.5
            ) / config.alpha * compute_weight(key)
            n[key] += gradient**2
    vectors = [
        (
            language_id._CsrMatrix(None, np.array([*row]), np.array([*row.values()])),
            label,
        )
        for row, label in examples
    ]
    row_indices, weights = language_id._fit_ftrl(vectors, 3, config)
    expected = np.array(
        [[compute_weight((feature, c)) for c in range(3)] for feature in range(30)]
    )
    assert (
        weights[row_indices[:30]] == pytest.approx(expected, abs=1e-4)
        and (expected == 0).any()
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(6)
    logits = rng.normal(0, 2, (20_000, 4))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert language_id.fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)


def test_language_model_handles_no_labelled_rows(spark):
    model = language_id.fit_language_model(
        make_df(spark, []).withColumn("lang", F.lit(None))
    )
    docs_df = make_df(spark, [(1, "some text")])
    assert language_id.identify_language(docs_df, model).collect() == [
        (1, "some text", "und", 0)
    ]
    assert (
        language_id.filter_by_language_score(docs_df, model).collect()
        == docs_df.collect()
    )
