import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from plantloss.llm import arrays, phrase_trees
from plantloss.llm.collocations import (
    CollocationConfig,
    find_collocations,
    find_frequent_phrases,
    partition_prefixes,
    score_phrases,
)
from plantloss.llm.phrase_trees import (
    LEAF_BYTES,
    PrefixPartitioning,
    Subtrees,
    Suffixes,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    assert_same_rows,
    with_conflicting_columns,
)

TEXTS_SCHEMA = "lang string, text string"


def count_phrases(rows, max_words):
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words, lang_key = re.findall("[^ \t]+", segment), (
                "und" if lang is None else lang
            )
            counts.update((lang_key, ()) for _ in words)
            for width in range(1, max_words + 1):
                counts.update(
                    (lang_key, phrase) for phrase in brute_force.windows(words, width)
                )
    return counts


def rank_phrases(rows, config):
    counts = count_phrases(rows, config.max_words)
    ranked = []
    for lang in {lang for lang, _ in counts}:
        freq = {
            phrase: count
            for (lang_key, phrase), count in counts.items()
            if lang_key == lang
        }
        candidates = [
            phrase
            for phrase in freq
            if len(phrase) > 1 and freq[phrase] >= config.min_count
        ]
        subsumed = {
            subphrase
            for phrase in candidates
            for width in range(2, len(phrase))
            for subphrase in brute_force.windows(phrase, width)
            if 100 * freq[phrase] >= config.absorbed_percent * freq[subphrase]
        }
        scored = []
        for phrase in set(candidates) - subsumed:
            split_counts = [
                (freq[phrase[:k]], freq[phrase[k:]]) for k in range(1, len(phrase))
            ]
            scores = [
                1000 * freq[phrase] * freq[()] // (left * right)
                for left, right in split_counts
            ]
            scored.append(
                (
                    " ".join(phrase),
                    freq[phrase],
                    *split_counts[scores.index(min(scores))],
                    freq[()],
                    min(scores),
                )
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        ranked += [(lang, rank, *row) for rank, row in enumerate(scored, 1)]
    return ranked


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    words = [
        "a",
        "A",
        "b",
        "b\x01",
        "é",
        "É",
        "\uffff",
        "😀",
        "New York",
        "as well as",
        "one two three four five six",
    ]
    separators = [" "] * 12 + ["\t", "  ", ", ", ".", "\r\n", "\x0b", "\u00a0"]
    texts = [
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(60))
        for _ in range(60)
    ]
    texts += [*EDGE_CASE_TEXTS * 3, "la " * 3000, "a b"]
    return [
        (rng.choice(["en", "en", "two words", "", "und", None]), text) for text in texts
    ]


@pytest.mark.parametrize(
    "mining",
    [
        CollocationConfig(min_count=3),
        CollocationConfig(min_count=3, group_bytes=6000),
        CollocationConfig(3, 1, absorbed_percent=60, group_bytes=50_000),
    ],
    ids=["one group", "split prefixes", "other settings"],
)
def test_collocations_match_brute_force(spark, rows, mining):
    result_df = find_collocations(
        with_conflicting_columns(make_df(spark, rows, TEXTS_SCHEMA)), mining
    )
    assert {
        dtype for name, dtype in result_df.dtypes if name not in ("lang", "phrase")
    } == {"bigint"}
    assert assert_same_rows(result_df, rank_phrases(rows, mining))


def test_returns_top_n_per_language(spark, rows):
    config = CollocationConfig(min_count=5)
    expected = [row for row in rank_phrases(rows, config) if row[1] <= 7]
    assert assert_same_rows(
        find_collocations(make_df(spark, rows, TEXTS_SCHEMA), config, top=7), expected
    )


@pytest.mark.parametrize("given", [[], [(None, None), ("en", ""), ("en", " .\n")]])
def test_corpus_without_words_returns_no_phrases(spark, given):
    assert find_collocations(make_df(spark, given, TEXTS_SCHEMA)).collect() == []


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 10**13 + 1
    left_count = 3 * 10**13 + 7
    right_count = 2 * 10**13 + 3
    total_words = 10**15 + 9
    counts = [
        ("en", "", 0, total_words),
        ("en", "x", 1, left_count),
        ("en", "y", 1, right_count),
        ("en", "x y", 2, phrase_count),
    ]
    (scored_row,) = score_phrases(make_df(spark, counts, phrase_trees.NODES)).collect()
    assert scored_row.score == 1000 * phrase_count * total_words // (
        left_count * right_count
    )


def test_counts_phrases_across_chunk_boundaries_in_long_text(spark):
    counts_df = find_frequent_phrases(
        make_df(spark, [("en", "to be or " * 400_000)], TEXTS_SCHEMA)
    )
    assert dict(
        counts_df.filter("n_words IN (0, 5)").select("phrase", "occurrences").collect()
    ) == {
        "": 1_200_000,
        "to be or to be": 399_999,
        "be or to be or": 399_999,
        "or to be or to": 399_998,
    }


def test_groups_stay_within_byte_budget_with_skewed_prefix(spark):
    rng = random.Random(1)
    config = CollocationConfig(group_bytes=200_000)
    texts = [
        " ".join(f"of the {generate_text(rng, 1)}" for _ in range(100))
        for _ in range(100)
    ]
    partitioning = partition_prefixes(
        make_df(spark, [("en", text) for text in texts], TEXTS_SCHEMA), config
    )
    (suffixes,) = Suffixes.of(
        pa.record_batch({"lang": ["en"] * len(texts), "text": texts}), config.max_words
    )
    groups = suffixes.leaves(partitioning)
    path_bytes, leaf_counts = (
        np.diff(arrays.unpack(groups[name])[1]) for name in ("paths", "depths")
    )
    group_sizes = path_bytes + LEAF_BYTES * leaf_counts
    assert arrays.unpack(groups["above"])[0].max() == 2
    assert (
        group_sizes.max() <= config.group_bytes
        and group_sizes.mean() > config.group_bytes / 4
    )


def test_words_with_colliding_hashes_are_counted_separately(rows, monkeypatch):
    monkeypatch.setattr(
        phrase_trees, "_hashes", lambda values: np.zeros(len(values), np.uint64)
    )
    (suffixes,) = Suffixes.of(
        pa.record_batch(
            {"lang": ["en"] * len(rows), "text": [text for _, text in rows]}
        ),
        3,
    )
    leaves = pa.table(suffixes.leaves(PrefixPartitioning(np.array([5]), np.array([0]))))
    nodes = pa.table(Subtrees(leaves).frequent_nodes(1)).to_pylist()
    expected = count_phrases([("en", text) for _, text in rows], 3)
    assert {node["phrase"].decode(): node["occurrences"] for node in nodes} == {
        " ".join(phrase): count for (_, phrase), count in expected.items()
    }
