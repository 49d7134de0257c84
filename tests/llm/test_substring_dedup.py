import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plantloss.llm import substring_dedup
from plantloss.llm.census import aggregate_ngrams
from plantloss.llm.documents import select_versioned_texts
from plantloss.llm.substring_dedup import (
    PassageDedupConfig,
    remove_repeated_passages,
    find_repeated_passages,
)
from plantloss.llm.suffix_trees import SuffixCensus, find_earlier_matches
from tests.llm import brute_force
from tests.llm.corpora import (
    make_df,
    generate_text,
    apply_word_edits,
    assert_same_rows,
    with_conflicting_columns,
    make_rows_with_edge_cases,
)


def make_corpus(seed):
    """Generate overlapping excerpts, near-duplicates, periodic texts and duplicated texts that share a header."""
    rng = random.Random(seed)
    source_words = generate_text(rng, 400).split()
    header = generate_text(rng, 60)
    texts = []
    for _ in range(40):
        start = rng.randrange(len(source_words))
        excerpt = rng.choice([" ", "\n", " \t"]).join(
            source_words[start : start + rng.randint(3, 90)]
        )
        texts.append(
            f"{generate_text(rng, rng.randint(0, 20))} {excerpt} {generate_text(rng, rng.randint(0, 20))}"
        )
    texts += [apply_word_edits(rng, " ".join(source_words), 6) for _ in range(5)]
    texts += [
        " ".join(rng.choices(["a", "a\x01", "b"], k=rng.randint(1, 80)))
        for _ in range(20)
    ]
    texts += ["tick tock " * rng.randint(1, 60) for _ in range(5)]
    return texts + 2 * [
        f"{header} {rng.choice('xyz')} {generate_text(rng, rng.randint(0, 9))}"
        for _ in range(20)
    ]


@pytest.mark.parametrize(
    "repeats",
    [
        PassageDedupConfig(13),
        PassageDedupConfig(50, subtree_bytes=3000),
        PassageDedupConfig(4, 3000),
        PassageDedupConfig(1),
    ],
)
def test_passage_dedup_matches_brute_force(spark, repeats):
    rows = make_rows_with_edge_cases(make_corpus(repeats.min_words))
    actual = remove_repeated_passages(make_df(spark, rows), repeats).collect()
    expected = [
        (
            doc_id,
            text is None,
            remaining_words,
            len(brute_force.split_words(text)),
            len(brute_force.split_words(text)) - len(remaining_words),
        )
        for (doc_id, text), remaining_words in zip(
            rows, brute_force.remove_repeated_spans(rows, repeats.min_words)
        )
    ]
    actual = [
        (doc_id, text is None, brute_force.split_words(text), *counts)
        for doc_id, text, *counts in actual
    ]
    assert assert_same_rows(actual, expected)


def test_detects_duplicate_window_when_preceding_word_hashes_nearly_collide(spark):
    window = " ".join(f"w{i}" for i in range(13))
    docs_df = make_df(
        spark, enumerate(f"{word} {window}" for word in ["x122263", "x137142"] * 2)
    )
    assert [
        row.n_removed
        for row in sorted(
            remove_repeated_passages(docs_df, PassageDedupConfig(13)).collect()
        )
    ] == [0, 13, 14, 14]


def test_passage_dedup_is_exact_despite_hash_collisions(spark, monkeypatch):
    class CollidingSuffixCensus(SuffixCensus):
        def report(self, block):
            hashes, payloads = super().report(block)
            return hashes & ~np.uint64(0xFFFFFF00), payloads

    monkeypatch.setattr(substring_dedup, "SuffixCensus", CollidingSuffixCensus)
    rows = list(enumerate(make_corpus(1)))
    actual = sorted(
        remove_repeated_passages(make_df(spark, rows), PassageDedupConfig(4)).collect()
    )
    assert [
        brute_force.split_words(row.text) for row in actual
    ] == brute_force.remove_repeated_spans(rows, 4)


def test_suffix_output_size_is_bounded_for_long_periodic_text(spark):
    docs_df = make_df(spark, [(1, "word " * 60), (2, "word " * 2_000_000 + "end")])
    suffixes = aggregate_ngrams(
        select_versioned_texts(docs_df), SuffixCensus(50)
    ).collect()
    assert sum(len(row.path) + 32 * len(row.places) for row in suffixes) < 1000
    assert remove_repeated_passages(docs_df).filter("doc_id = 2").collect() == [
        (2, "end", 2_000_001, 2_000_000)
    ]


def test_preserves_whitespace_and_other_columns(spark):
    rows = [
        (1, "a b c d"),
        (2, " Title\n\nintro  a b\nc d\ttail\n"),
        (3, "x y z x y z "),
        (4, "q b c d"),
    ]
    actual_df = remove_repeated_passages(
        with_conflicting_columns(make_df(spark, rows)), PassageDedupConfig(3)
    )
    expected = [
        ("a b c d", 0),
        (" Title\n\nintro  tail\n", 4),
        ("x y z x y z ", 0),
        ("q ", 3),
    ]
    assert assert_same_rows(
        actual_df.select("text", "n_removed", "finding"),
        [(*row, "my finding") for row in expected],
    )


def test_duplicate_passage_is_reported_once_at_full_length(spark):
    passage = generate_text(random.Random(2), 300)
    docs_df = make_df(
        spark, [(5, f"first {passage} end"), (8, f"one two {passage} more")]
    )
    assert assert_same_rows(
        find_repeated_passages(docs_df).drop("version"), [(8, 2, 300, 5)]
    )


def test_prefixes_are_extended_until_partitions_fit_size_limit(spark):
    paths = [f"same start for all {i % 3} {i % 7} {i} " for i in range(210)] + [
        "rare words here "
    ]
    leaves_df = make_df(spark, enumerate(paths), "first_doc long, path string")
    partitioned_df = substring_dedup._partition_leaves(
        leaves_df, PassageDedupConfig(3, subtree_bytes=5000)
    )
    sizes_df = (
        partitioned_df.groupBy("prefix", "words")
        .count()
        .groupBy("words")
        .agg(F.max("count"), F.sum("count"))
    )
    assert assert_same_rows(sizes_df, [(3, 1, 1), (6, 10, 210)])


def test_empty_table(spark):
    assert remove_repeated_passages(make_df(spark, [])).collect() == []


@given(st.dictionaries(st.text("ab", min_size=1, max_size=6), st.integers(0, 4)))
def test_finds_longest_earlier_match_for_each_leaf(doc_id_by_path):
    leaves = sorted(doc_id_by_path.items())
    matches = {
        match.leaf: match
        for match in find_earlier_matches(
            (list(path), doc_id) for path, doc_id in leaves
        )
    }
    for leaf, (path, doc_id) in enumerate(leaves):
        candidates = [
            (depth, -source_id)
            for other_path, source_id in leaves
            for depth in range(1, len(path) + 1)
            if source_id < doc_id and other_path.startswith(path[:depth])
        ]
        assert matches.get(leaf) == (
            (leaf, max(candidates)[0], -max(candidates)[1]) if candidates else None
        )
