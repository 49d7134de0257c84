import random
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plantloss.llm.cutting_stock import plan_patterns, solve_relaxation
from plantloss.llm.packing import assemble_sequences, pack_documents
from plantloss.llm.sequence_layout import SequenceLayout
from plantloss.llm.tokenizing import BYTE_LEVEL_VOCABULARY, TOKEN_ID, vocabulary_path
from tests.llm import brute_force
from tests.llm.corpora import (
    make_df,
    generate_text,
    assert_same_rows,
    with_conflicting_columns,
    make_rows_with_edge_cases,
)


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([0, 0, 0, 1, 2, 7, 1000, 10**12]), min_size=1, max_size=40
    ),
    st.integers(1, 50),
)
def test_patterns_fit_capacity_and_use_every_item_once(counts, length_classes):
    used_counts = Counter()
    for lengths, count in plan_patterns(np.array([0, *counts]), length_classes):
        assert count > 0 and 0 < sum(lengths) <= len(counts)
        for length in lengths:
            used_counts[length] += count
    assert [used_counts[length + 1] for length in range(len(counts))] == counts


def test_plan_is_optimal_on_first_fit_decreasing_worst_case():
    histogram = np.zeros(101, np.int64)
    histogram[[51, 27, 26, 23]] = 600, 600, 600, 1200
    assert sum(pattern.count for pattern in plan_patterns(histogram)) == 900


def test_lp_relaxation_is_optimal_when_waste_is_unavoidable():
    # Each length-6 item needs its own sequence, with room for one length-4 item; the rest are packed in pairs.
    patterns, pattern_counts = solve_relaxation(
        np.array([4, 6]), np.array([5000, 1000]), capacity=10
    )
    assert pattern_counts.sum() == pytest.approx(3000, abs=1)
    assert (pattern_counts @ patterns >= [5000, 1000]).all()


def pack_and_validate(lengths, capacity, max_padding):
    """Pack items, assert sequences are contiguous and items fully covered, and return the padding and split counts."""
    lengths, histogram = np.sort(lengths), np.bincount(lengths, minlength=capacity + 1)
    parts = SequenceLayout(plan_patterns(histogram), histogram, max_padding).place(
        np.arange(len(lengths)), lengths
    )
    for group_ids, starts in (
        (parts.owner, parts.skipped),
        (parts.sequence_id, parts.offset),
    ):
        order = np.lexsort((starts, group_ids))
        continues_group = np.diff(group_ids[order], prepend=-1) == 0
        assert (
            starts[order]
            == continues_group * np.roll((starts + parts.length)[order], 1)
        ).all()
    tokens_per_sequence = np.bincount(parts.sequence_id, parts.length)
    assert (
        np.bincount(parts.owner, parts.length) == lengths
    ).all() and parts.length.min() > 0
    assert 0 < tokens_per_sequence.min() <= tokens_per_sequence.max() <= capacity
    return len(tokens_per_sequence) * capacity - lengths.sum(), len(parts.owner) - len(
        lengths
    )


@pytest.mark.parametrize(
    ("shortest", "longest"), [(1025, 1300), (1000, 2048), (9, 9), (5, 40), (1, 1)]
)
def test_padding_stays_within_limit_and_short_documents_are_not_split(
    shortest, longest
):
    lengths = np.random.default_rng(0).integers(shortest, longest + 1, 300_000)
    padding, n_splits = pack_and_validate(lengths, 2048, 0.01)
    assert padding <= 0.01 * (padding + lengths.sum()) and n_splits <= len(lengths) * (
        longest > 1024
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=200))
def test_zero_max_padding_pads_less_than_one_sequence(lengths):
    assert pack_and_validate(np.array(lengths), 20, 0)[0] < 20


def test_unpairable_and_oversized_documents_are_split_losslessly(spark):
    texts = {i: f" {i}" + " the" * (1030 + i) for i in range(200)} | {
        200: " long" * 300_000
    }
    pieces = pack_documents(
        make_df(spark, texts.items()), vocabulary_path(BYTE_LEVEL_VOCABULARY), end_id=1
    ).collect()
    for doc_id, doc_pieces in groupby(sorted(pieces), lambda piece: piece.doc_id):
        ids = np.array([*brute_force.token_ids(texts.pop(doc_id)), 1], TOKEN_ID)
        doc_pieces = list(doc_pieces)
        assert [piece.token_ids for piece in doc_pieces] == [
            ids[piece.start :][: piece.length].tobytes() for piece in doc_pieces
        ]
        assert b"".join(piece.token_ids for piece in doc_pieces) == ids.tobytes()
    n_sequences = len({piece.sequence_id for piece in pieces})
    assert (
        not texts and sum(piece.length for piece in pieces) >= 0.99 * 2048 * n_sequences
    )


def test_every_token_is_packed_once_into_contiguous_nearly_full_sequences(spark):
    rng = random.Random(0)
    rows = make_rows_with_edge_cases(
        [generate_text(rng, rng.randint(1, 130)) for _ in range(400)]
        + ["the same text"] * 200
    )
    docs_df = with_conflicting_columns(make_df(spark, rows))
    packed_df = pack_documents(
        docs_df, vocabulary_path(BYTE_LEVEL_VOCABULARY), end_id=1, sequence_length=128
    )
    pieces = sorted(
        packed_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )

    expected = []
    for doc_id, text in rows:
        ids = np.array([*brute_force.token_ids(text), 1], TOKEN_ID)
        parts = {start: ids[start : start + 128] for start in range(0, len(ids), 128)}
        expected += [
            (doc_id, start, len(part), len(ids), part.tobytes())
            for start, part in parts.items()
        ]
    assert assert_same_rows([piece[:5] for piece in pieces], expected)

    sequences = sorted(
        assemble_sequences(packed_df, pad_id=258, sequence_length=128).collect()
    )
    assert [sequence.sequence_id for sequence in sequences] == list(
        range(len(sequences))
    )
    assert sum(piece.length for piece in pieces) > 0.99 * 128 * len(sequences)
    for sequence, (_, parts) in zip(
        sequences, groupby(pieces, lambda piece: piece.sequence_id), strict=True
    ):
        parts = list(parts)
        *offsets, n_tokens = accumulate(sequence.lengths, initial=0)
        assert [(part.doc_id, part.offset) for part in parts] == list(
            zip(sequence.doc_ids, offsets)
        )
        padding = np.full(128 - n_tokens, 258, TOKEN_ID).tobytes()
        assert (
            sequence.token_ids == b"".join(part.token_ids for part in parts) + padding
        )


def test_empty_table(spark):
    assert (
        pack_documents(
            make_df(spark, []), vocabulary_path(BYTE_LEVEL_VOCABULARY), end_id=1
        ).collect()
        == []
    )
