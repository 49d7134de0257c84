import random

import pytest

from plantloss.llm import jaccard_join
from plantloss.llm.components import connected_components
from plantloss.llm.jaccard_join import (
    BundleConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from plantloss.llm.shingle_sets import SimilarityConfig
from tests.llm import brute_force
from tests.llm.corpora import (
    make_df,
    assign_doc_ids,
    generate_text,
    apply_word_edits,
    assert_same_rows,
    with_conflicting_columns,
    make_rows_with_edge_cases,
)


def make_near_duplicate_clusters(seed):
    """Generate texts that form near-duplicate clusters.

    Includes copies above and below any similarity threshold, a chain of incremental edits, texts
    that share a passage, and one skewed cluster containing about a third of all texts.
    """
    rng, texts = random.Random(seed), []
    for _ in range(25):
        original = generate_text(rng, rng.choice([8, 30, 60, 150]))
        texts += [
            apply_word_edits(rng, original, rng.randint(0, 4)) for _ in range(3)
        ] + [original.upper()]
    texts.append(generate_text(rng, 120))
    for _ in range(15):
        texts.append(apply_word_edits(rng, texts[-1], 1))
    passage = generate_text(rng, 80)
    frequent_text = generate_text(rng, 100)
    long_text = generate_text(rng, 6000)
    texts += [f"{passage} {generate_text(rng, rng.randint(1, 15))}" for _ in range(20)]
    texts += [generate_text(rng, rng.randint(10, 60), letters="a") for _ in range(20)]
    texts += [long_text, apply_word_edits(rng, long_text, 30)]
    return texts + [
        apply_word_edits(rng, frequent_text, rng.randint(0, 3)) for _ in range(90)
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "bundling"),
    [
        (3, 0.9, BundleConfig()),
        (5, 0.8, BundleConfig(max_members=4, max_shingles=1024, crowd=2)),
        (1, 0.5, BundleConfig(8)),
        (2, 0.7, BundleConfig(max_members=2, tile=3)),
    ],
)
def test_clusters_match_brute_force(spark, width, threshold, bundling):
    rows = make_rows_with_edge_cases(make_near_duplicate_clusters(width))
    result_df = near_duplicate_classes(
        with_conflicting_columns(make_df(spark, rows)),
        SimilarityConfig(width, threshold),
        bundling,
    )
    assert result_df.columns == ["doc_id", "n_shingles", "component_id"]
    assert assert_same_rows(
        result_df, brute_force.jaccard_classes(rows, width, threshold)
    )


def test_threshold_is_inclusive_and_lowest_doc_id_is_kept(spark):
    words = [f"w{i}" for i in range(14)]
    rows = [
        (7, " ".join(words)),
        (3, " ".join(words[:12])),
        (9, " ".join(words[3:])),
        (None, " ".join(words)),
        (1, ""),
    ]
    docs_df = with_conflicting_columns(make_df(spark, [*rows, (2, ""), (4, None)]))
    assert assert_same_rows(
        drop_near_duplicates(docs_df), docs_df.filter("NOT doc_id <=> 7").collect()
    )


def test_merges_matches_from_both_versions_without_comparing_across_versions(spark):
    rng = random.Random(7)
    a, b, c, d, e, f = (generate_text(rng, 150) for _ in range(6))
    docs_df = make_df(
        spark,
        [
            (1, a),
            (2, b),
            (3, apply_word_edits(rng, a, 1)),
            (4, c),
            (5, d),
            (6, None),
            (None, a),
        ],
    )
    other_version_df = make_df(
        spark,
        [
            (2, e),
            (3, apply_word_edits(rng, e, 1)),
            (4, f),
            (5, c),
            (6, None),
            (1, ""),
            (None, e),
        ],
    )
    deduplicated_df = drop_near_duplicates(
        docs_df, other_edition=lambda: other_version_df
    )
    assert {row.doc_id for row in deduplicated_df.collect()} == {1, 4, 5, 6, None}


def test_large_cluster_requires_linear_number_of_comparisons(spark, monkeypatch):
    rng = random.Random(5)
    pair_counts = []
    original_verify = jaccard_join._verify
    original = generate_text(rng, 150)
    rows = assign_doc_ids(
        [original, *(apply_word_edits(rng, original, 1) for _ in range(800))]
    )

    def spy_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verify", spy_verify)
    result_df = near_duplicate_classes(
        make_df(spark, rows), bundling=BundleConfig(max_members=8, crowd=4)
    )
    assert {row.component_id for row in result_df.collect()} == {min(rows)[0]}
    assert sum(pair_counts) < 3 * len(rows) / 8


def test_non_duplicates_with_shared_prefixes_are_paired_in_bounded_tiles(
    spark, monkeypatch
):
    rng = random.Random(6)
    max_tile_counts = []
    original_in_tiles = jaccard_join._in_tiles
    paragraphs = [generate_text(rng, 40) for _ in range(12)]
    rows = assign_doc_ids([" ".join(rng.sample(paragraphs, 5)) for _ in range(300)])

    def spy_in_tiles(*args):
        tiled_df = original_in_tiles(*args)
        max_tile_counts.append(
            tiled_df.groupBy("shingle", "row", "column")
            .count()
            .agg({"count": "max"})
            .first()[0]
        )
        return tiled_df

    def measure_max_tile_rows(tile_size):
        max_tile_counts.clear()
        result_df = near_duplicate_classes(
            make_df(spark, rows),
            bundling=BundleConfig(max_members=1, crowd=1000, tile=tile_size),
        )
        assert assert_same_rows(result_df, brute_force.jaccard_classes(rows, 5, 0.8))
        return max(max_tile_counts)

    monkeypatch.setattr(jaccard_join, "_in_tiles", spy_in_tiles)
    assert measure_max_tile_rows(10) <= 25 < 100 <= measure_max_tile_rows(1000)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_classes(make_df(spark, [])).collect() == []


def test_connected_components_of_shuffled_path_star_and_self_loop(spark):
    path = random.Random(1).sample(range(100, 140), 40)
    edges = [*zip(path, path[1:]), *((99, leaf) for leaf in range(-5, 30)), (500, 500)]
    expected = [
        *((node, 100) for node in range(101, 140)),
        *((node, -5) for node in [*range(-4, 30), 99]),
    ]
    assert assert_same_rows(
        connected_components(make_df(spark, edges * 2, "one long, other long")),
        expected,
    )


@pytest.mark.parametrize("settings", [(0, 0.8), (5, 0.0), (5, 1.1)])
def test_rejects_invalid_similarity_config(settings):
    with pytest.raises(ValueError):
        SimilarityConfig(*settings)
