import random

import pytest
from pyspark.sql import functions as F

from plantloss.llm import line_dedup
from plantloss.llm.edit_distance import (
    bigram_parities,
    passes_bigram_filter,
    within_edit_distance,
)
from plantloss.llm.line_crowds import segment_keys_sql
from plantloss.llm.line_dedup import (
    LineDedupConfig,
    remove_repeated_lines,
    get_original_texts,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    assign_doc_ids,
    generate_text,
    assert_same_rows,
    with_conflicting_columns,
)

NOTICE = "This notice is long enough to be matched loosely."


def apply_char_edits(rng, line, n_edits, letters="abé😀 "):
    characters = list(line)
    for _ in range(n_edits):
        position = rng.choice(
            [0, len(characters), rng.randint(0, len(characters)), len(characters) // 3]
        )
        characters[position : position + rng.randint(0, 1)] = rng.choices(
            letters, k=rng.randint(0, 1)
        )
    return "".join(characters)


@pytest.mark.parametrize(
    "matching",
    [LineDedupConfig(), LineDedupConfig(max_edits=4, min_length=9, tile_bytes=300)],
)
def test_line_deduplication_matches_brute_force(spark, matching):
    rng = random.Random(matching.max_edits)
    originals = [
        generate_text(rng, 40)[:length]
        for length in (8, 10, 30, 31, 32, 33, 40, 41, 46, 47, 48, 49, 64, 73, 96)
    ]
    lines = [
        apply_char_edits(
            rng, rng.choice([*originals, *[NOTICE] * 7]), rng.randint(0, 6)
        )
        for _ in range(500)
    ]
    texts = [
        "\n".join(lines[start : start + 5] + rng.choice([[], [""], [" "]]))
        for start in range(0, 500, 5)
    ]
    rows = assign_doc_ids([*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS])
    expected = brute_force.deduplicate_lines(
        rows, matching.max_edits, matching.min_length
    )
    assert sum(row[3] for row in expected) > 100
    assert assert_same_rows(
        remove_repeated_lines(make_df(spark, rows), matching).drop("n_lines"), expected
    )


def test_templated_lines_are_split_into_small_groups_and_match_brute_force(
    spark, monkeypatch
):
    rng = random.Random(4)
    captured_groups = []
    original_small_groups = line_dedup._small_groups
    templates = [
        "Thank you for your order, your reference is {}",
        "{} was sent, as was the 😀 parcel of that order",
    ]
    lines = [
        rng.choice(templates).format(
            generate_text(rng, 4, "abcdefghijklmnopqrstuvwxyzé")
        )
        for _ in range(700)
    ]
    lines += [
        apply_char_edits(rng, rng.choice(lines), rng.randint(1, 3)) for _ in range(100)
    ]
    rows = assign_doc_ids(lines)
    monkeypatch.setattr(
        line_dedup,
        "_small_groups",
        lambda *args: captured_groups.extend(original_small_groups(*args))
        or captured_groups,
    )
    result_df = line_dedup.find_duplicate_lines(
        make_df(spark, rows), LineDedupConfig(recut_lines=30)
    ).select("doc_id", "exact")
    expected = [
        (row[0], row[2] > 0)
        for row in brute_force.deduplicate_lines(rows, 2, 32)
        if not row[1]
    ]
    assert len(expected) > 60 and assert_same_rows(result_df, expected)
    levels = [
        entries_df.join(sizes_df, "key").groupBy("key").count().collect()
        for entries_df, sizes_df in captured_groups
    ]
    assert (
        len(levels) > 1
        and sum(size * size for groups in levels for _, size in groups)
        < len(lines) ** 2 / 20
    )


@pytest.mark.parametrize("edits", [1, 2, 4])
def test_lines_within_edit_distance_share_a_key_for_any_segment_boundaries(
    spark, edits
):
    rng, pairs = random.Random(edits), []
    for _ in range(3000):
        line = generate_text(rng, 12, "abcdefgh😀")[: rng.randint(1, 24)]
        boundaries = [0, *sorted(rng.choices(range(1, 20), k=edits))]
        pairs.append((0, boundaries, line, apply_char_edits(rng, line, edits)))
    pairs = make_df(
        spark, pairs, "family long, cuts array<int>, one string, other string"
    )
    assert pairs.filter(
        f"NOT arrays_overlap({segment_keys_sql('one', edits)}, {segment_keys_sql('other', edits)})"
    ).isEmpty()


def test_original_text_is_returned_only_if_it_contains_all_document_lines(spark):
    originals_df = make_df(
        spark,
        [(1, "a\nb\nc"), (2, "a\nb"), (3, "a"), (4, None), (5, "gone"), (None, "a")],
    )
    docs_df = make_df(
        spark,
        [(1, "a\nc"), (1, "a\nc"), (2, "a\nnew"), (3, "a"), (4, "a"), (None, "a")],
    )
    assert assert_same_rows(
        get_original_texts(with_conflicting_columns(docs_df), originals_df),
        [(1, "a\nb\nc"), (3, "a")],
    )


def test_handles_duplicate_rows_null_ids_long_lines_and_extra_columns(spark):
    long_line = generate_text(random.Random(0), 20_000)
    first = (1, f"{NOTICE}\n\nown\nown")
    second = (2, f"{NOTICE}!\n{long_line}")
    rows = [
        first,
        first,
        second,
        second,
        (None, NOTICE),
        (3, f"x{long_line}x\nend"),
        (4, f"xxxx{long_line}x"),
    ]
    result_df = remove_repeated_lines(with_conflicting_columns(make_df(spark, rows)))
    expected = 2 * [(1, f"{NOTICE}\n\nown", 4), (2, long_line, 2)] + [
        (None, NOTICE, 1),
        (3, "end", 2),
        (*rows[-1], 1),
    ]
    assert assert_same_rows(
        result_df.select("doc_id", "text", "n_lines", "finding"),
        [(*row, "my finding") for row in expected],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_df(spark, [])).collect() == []


def test_banded_edit_distance_matches_brute_force_and_bigram_filter_has_no_false_negatives(
    spark,
):
    rng = random.Random(3)
    thresholds = [0, 1, 2, 5, 30]
    originals = [
        "".join(rng.choices("ab😀", k=rng.choice([1, 2, 5, 20, 70, 140])))
        for _ in range(600)
    ]
    pairs = [
        (original, apply_char_edits(rng, original, rng.choice([1, 2, 4, 9, 70])) or "a")
        for original in originals
    ]
    left_col, right_col = F.col("one"), F.col("other")
    result_df = make_df(spark, pairs, "one string, other string").select(
        left_col,
        right_col,
        F.array(
            *[
                within_edit_distance(left_col, right_col, threshold)
                for threshold in thresholds
            ]
        ),
        passes_bigram_filter(bigram_parities(left_col), bigram_parities(right_col), 2),
    )
    for left, right, within_thresholds, passes_filter in result_df.collect():
        distance = brute_force.edit_distance(left, right)
        assert within_thresholds == [distance <= threshold for threshold in thresholds]
        assert passes_filter or distance > 2


def test_rejects_config_that_would_miss_matches():
    with pytest.raises(ValueError):
        LineDedupConfig(max_edits=8)
