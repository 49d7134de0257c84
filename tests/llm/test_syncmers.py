import random

import pytest
import xxhash
from pyspark.sql import functions as F

from plantloss.llm import syncmers
from plantloss.llm.syncmers import SyncmerScheme
from tests.llm import brute_force
from tests.llm.corpora import (
    make_df,
    generate_text,
    assert_same_rows,
    with_conflicting_columns,
    make_rows_with_edge_cases,
)


def expected_anchors(text, scheme):
    kmers = brute_force.closed_syncmers(text, scheme.k, scheme.s)
    text_bytes = (text or "").encode()
    if len(text_bytes) < 2 * scheme.k - scheme.s:
        kmers.append((0, text_bytes))
    return [
        (start, int.from_bytes(xxhash.xxh64_digest(kmer, seed=42), signed=True))
        for start, kmer in kmers
    ]


def sample_rows():
    text = generate_text(random.Random(1), 3000)
    return make_rows_with_edge_cases(
        [text, *(text[length : 2 * length] for length in range(100))]
    )


@pytest.mark.parametrize(
    "scheme", [SyncmerScheme(), SyncmerScheme(k=5, s=2), SyncmerScheme(k=2, s=1)]
)
def test_anchors_match_brute_force_closed_syncmers(spark, scheme):
    rows = sample_rows()
    expected = [
        (doc_id, *anchor)
        for doc_id, text in rows
        for anchor in expected_anchors(text, scheme)
    ]
    assert assert_same_rows(
        syncmers.extract_anchors(
            with_conflicting_columns(make_df(spark, rows)), scheme=scheme
        ),
        expected,
    )


def test_fingerprints_every_row_and_preserves_requested_columns(spark):
    rows = sample_rows()
    actual_df = syncmers.fingerprints(
        with_conflicting_columns(make_df(spark, rows)), keep=["_at", "anchor"]
    )
    fingerprints = [
        sorted({anchor >> 32 for _, anchor in expected_anchors(text, SyncmerScheme())})
        for _, text in rows
    ]
    assert all(fingerprints)
    assert assert_same_rows(
        actual_df,
        [
            (doc_id, "my _at", "my anchor", anchors)
            for (doc_id, _), anchors in zip(rows, fingerprints)
        ],
    )


def test_dice_similarity_approximates_text_overlap_ratio(spark):
    rng = random.Random(2)
    text = generate_text(rng, 2000)[:8000]
    other_text = generate_text(rng, 2000)[:8000]
    docs_df = make_df(
        spark,
        [
            (overlap, other_text[: 8000 - overlap] + text[:overlap])
            for overlap in range(0, 8001, 2000)
        ],
    )
    fingerprints_df = syncmers.fingerprints(docs_df)
    reference_json = F.lit(
        fingerprints_df.filter("doc_id = 8000")
        .select(syncmers.serialize_fingerprint(F.col("fingerprint")))
        .first()[0]
    )
    similarity = syncmers.dice_similarity(
        F.col("fingerprint"), F.from_json(reference_json, "array<int>")
    )
    actual = dict(fingerprints_df.select("doc_id", similarity).collect())
    assert actual == pytest.approx(
        {overlap: overlap / 8000 for overlap in actual}, abs=0.04
    )
    assert (actual[0], actual[8000]) == (0, 1)


def test_finds_moved_passages_with_correct_shifts(spark):
    rng = random.Random(3)
    first, second, filler = (generate_text(rng, 200)[:500] for _ in range(3))
    docs_df = make_df(
        spark, [(1, first + second), (2, second + filler + first), (3, None)]
    )
    pairs_df = make_df(spark, [(1, 2), (1, 2), (1, 3)], "doc_id long, other_id long")
    matches = {
        row.shift: row
        for row in syncmers.find_matching_passages(docs_df, pairs_df).collect()
    }
    assert matches.keys() == {1000, -500}
    assert (
        0 <= matches[1000].start < 30
        and 470 < matches[1000].end <= 500 <= matches[-500].start < 530
    )


def test_empty_table(spark):
    assert syncmers.fingerprints(make_df(spark, [])).collect() == []


def test_input_partitioned_by_key_is_not_reshuffled(spark):
    fingerprints_df = syncmers.fingerprints(
        make_df(spark, [(1, "text")]).repartition(2, "doc_id")
    )
    assert (
        fingerprints_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 1
    )
