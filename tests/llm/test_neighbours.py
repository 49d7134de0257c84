import pytest

from plantloss.llm.neighbours import with_next_text
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    assign_doc_ids,
    assert_same_rows,
    with_conflicting_columns,
)


def pair_with_next_text(spark, rows):
    paired_df = with_next_text(with_conflicting_columns(make_df(spark, rows)))
    return paired_df.filter("NOT borrowed").select("doc_id", "text", "next_text")


@pytest.mark.parametrize(
    "texts", [[], ["alone"], [*EDGE_CASE_TEXTS, *map(str, range(200))]], ids=len
)
def test_next_text_follows_doc_id_order_and_wraps_around(spark, texts):
    rows = assign_doc_ids(texts)
    sorted_rows = [(doc_id, text or "") for doc_id, text in sorted(rows)]
    expected = [
        (*row, next_text)
        for row, (_, next_text) in zip(sorted_rows, sorted_rows[1:] + sorted_rows[:1])
    ]
    assert assert_same_rows(pair_with_next_text(spark, rows), expected)


def test_duplicate_rows_are_adjacent_and_null_id_row_is_never_a_successor(spark):
    actual_df = pair_with_next_text(
        spark, [(None, "none"), (1, "a"), (2, "b"), (2, "b")]
    )
    assert assert_same_rows(
        actual_df, [(None, "none", "a"), (1, "a", "b"), (2, "b", "b"), (2, "b", "a")]
    )
