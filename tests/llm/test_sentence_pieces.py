import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from plantloss.llm import arrays, sentence_pieces
from plantloss.llm.piece_model import PieceModel
from plantloss.llm.sentence_pieces import (
    PieceCodec,
    decode_pieces,
    encode_pieces,
    load_codec,
)
from plantloss.llm.suffix_array import SuffixArray
from plantloss.llm.tokenizing import PIECE_VOCABULARY, TOKEN_ID, vocabulary_path
from tests.llm.corpora import (
    make_df,
    generate_text,
    assert_same_rows,
    with_conflicting_columns,
    make_rows_with_edge_cases,
)


@pytest.fixture(scope="module")
def model_file():
    return vocabulary_path(PIECE_VOCABULARY)


@pytest.fixture(scope="module")
def official(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


def byte_string_strategy(alphabet, **size_kwargs):
    return st.lists(st.sampled_from(alphabet), **size_kwargs).map(b"".join)


@given(
    byte_string_strategy([b"a", b"aaaa", b"\0", b"\xff"], min_size=1),
    st.lists(byte_string_strategy([b"a", b"aaa", b"\0"], min_size=1, max_size=4)),
)
def test_suffix_array_finds_every_occurrence(text, patterns):
    index = SuffixArray(np.frombuffer(text, np.uint8), depth=12)
    for pattern, first, count in zip(
        patterns, *index.find(*arrays.unpack(pa.array(patterns, pa.binary())))
    ):
        expected = [
            start for start in range(len(text)) if text.startswith(pattern, start)
        ]
        assert sorted(index.positions[first : first + count]) == expected


def test_encode_matches_reference_on_random_pieces_and_repeated_characters(
    model_file, official
):
    rng = random.Random(0)
    vocabulary = [
        official.id_to_piece(piece_id) for piece_id in range(official.get_piece_size())
    ]
    char_runs = [
        character * length for character in " =-.a\n𐍈" for length in range(1, 40)
    ]
    texts = [
        "".join(
            rng.choices(rng.choice([vocabulary, vocabulary[:2000], char_runs]), k=6)
        )
        for _ in range(6000)
    ]
    ids = (
        load_codec(model_file.read_bytes())
        .encode(pa.array(texts + vocabulary))
        .to_pylist()
    )
    assert [
        np.frombuffer(id_bytes, TOKEN_ID).tolist() for id_bytes in ids
    ] == official.encode(texts + vocabulary)


def test_encode_and_decode_are_independent_of_chunk_boundaries(
    model_file, official, monkeypatch
):
    for name, size in {
        "_LATTICE_BYTES": 101,
        "SLICE_BYTES": 300,
        "_IDS_AT_ONCE": 7,
    }.items():
        monkeypatch.setattr(sentence_pieces, name, size)
    base_text = generate_text(random.Random(2), 300)
    texts = [
        base_text.replace(" ", ""),
        "",
        base_text,
        "=" * 777,
        "日本語の文章𐍈" * 40,
        " " * 700 + "x",
        "short",
    ]
    codec = PieceCodec(PieceModel(model_file.read_bytes()))
    ids = codec.encode(pa.array(texts))
    assert [
        np.frombuffer(id_bytes, TOKEN_ID).tolist() for id_bytes in ids.to_pylist()
    ] == official.encode(texts)
    assert codec.decode(ids).to_pylist() == texts


def test_peak_memory_is_bounded_for_long_text_without_spaces(model_file, official):
    text = "日本語の文章には空白がありません。\n" * 20_000
    codec = PieceCodec(PieceModel(model_file.read_bytes()))
    tracemalloc.start()
    try:
        (ids,) = codec.encode(pa.array([text])).to_pylist()
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        np.frombuffer(ids, TOKEN_ID).tolist() == official.encode(text)
        and peak_bytes < 80 << 20
    )


def test_decode_matches_reference_for_control_unknown_and_byte_fallback_tokens(
    model_file, official
):
    the_id, space_id = official.piece_to_id(["▁the", "▁"])
    samples = [
        [],
        [1, 2],
        [1, the_id, the_id, 2],
        [space_id, the_id],
        [the_id, 0, the_id],
        [3 + 0xC3, the_id],
        [3 + 0x20, the_id],
    ]
    encoded = pa.array([np.array(ids, TOKEN_ID).tobytes() for ids in samples])
    decoded = load_codec(model_file.read_bytes()).decode(encoded)
    assert decoded.to_pylist() == [official.decode(ids) for ids in samples]


def test_dataframe_round_trip(spark, model_file, official):
    rows = make_rows_with_edge_cases(
        [generate_text(random.Random(1), 60_000), "a ▁ mark", "short"]
    )
    encoded_df = encode_pieces(
        with_conflicting_columns(make_df(spark, rows)), model_file, verify=True
    )
    decoded_df = decode_pieces(encoded_df, model_file).select(
        "doc_id", "token_ids", "n_tokens", "round_trip", "text", "size"
    )
    expected = []
    for doc_id, text in rows:
        ids = official.encode(text or "")
        decoded_text = official.decode(ids)
        expected.append(
            (
                doc_id,
                np.array(ids, TOKEN_ID).tobytes(),
                len(ids),
                "▁" not in (text or ""),
                decoded_text,
                "my size",
            )
        )
    assert assert_same_rows(decoded_df, expected)


def test_empty_table_and_null_ids(spark, model_file):
    assert encode_pieces(make_df(spark, []), model_file).collect() == []
    assert decode_pieces(
        make_df(spark, [(None,)], "token_ids binary"), model_file
    ).collect() == [(None, "")]


def test_rejects_non_bpe_model(model_file):
    unigram_trainer_spec = b"\x12\x02\x18\x01"
    with pytest.raises(ValueError, match="only BPE"):
        PieceModel(model_file.read_bytes() + unigram_trainer_spec)
