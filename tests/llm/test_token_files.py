import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plantloss.llm import rans, token_files
from plantloss.llm.token_files import read_index, read_token_files, write_token_files
from plantloss.llm.tokenizing import (
    BYTE_LEVEL_VOCABULARY,
    TOKEN_ID,
    WordCache,
    load_encoder,
    vocabulary_path,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    assert_same_rows,
    with_conflicting_columns,
    make_rows_with_edge_cases,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0  　.,!?'-1aZéà日😀",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


def encode_texts(texts, vocabulary_name=BYTE_LEVEL_VOCABULARY):
    encode = load_encoder(vocabulary_path(vocabulary_name).read_text(encoding="utf-8"))
    return [
        np.frombuffer(ids, TOKEN_ID).tolist()
        for ids in encode(pa.array(texts, pa.string())).to_pylist()
    ]


@pytest.mark.parametrize("name", [BYTE_LEVEL_VOCABULARY, "word_bpe_49k.json"])
def test_encoder_matches_full_text_tokenization(name):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(5000)),
    ]
    for batch in (texts, texts[::-1], [None], []):
        assert encode_texts(batch, name) == [
            brute_force.token_ids(text, name) for text in batch
        ]


def test_word_cache_is_correct_after_eviction():
    cache = WordCache(
        lambda data: np.append(data == ord(" "), True),
        lambda words: words,
        max_bytes=500,
    )
    for seed in range(20):
        texts = [generate_text(random.Random(seed % 7), 30).encode(), b""]
        assert cache(pa.array(texts)).to_pylist() == texts


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 0, 1, 7, 70_000]), min_size=1),
    st.integers(1, 5),
    st.integers(1, 9),
    st.data(),
)
def test_rans_decodes_full_stream_and_arbitrary_ranges(values, lanes, interval, data):
    symbols = np.array(values * 7, TOKEN_ID)
    table = rans.FrequencyTable.fitted(np.bincount(symbols))
    stream = rans.encode(symbols, table, lanes, interval)
    table = rans.FrequencyTable.from_bytes(table.to_bytes())
    start, end = (data.draw(st.integers(0, len(symbols))) for _ in range(2))
    assert rans.decode(stream, table).tolist() == symbols.tolist()
    assert (
        rans.decode(stream, table, start, end).tolist() == symbols[start:end].tolist()
    )


def test_rans_size_is_near_entropy_and_corruption_is_isolated_to_one_segment():
    symbols = (np.random.default_rng(0).zipf(1.2, 1_500_000) % 50_000).astype(TOKEN_ID)
    counts = np.bincount(symbols)
    table = rans.FrequencyTable.fitted(counts)
    stream = bytearray(rans.encode(symbols, table))
    assert 8 * len(stream) < 1.03 * -np.log2(counts[symbols] / len(symbols)).sum()
    stream[len(stream) // 6] ^= 1
    assert np.array_equal(
        rans.decode(bytes(stream), table, start=600_000), symbols[600_000:]
    )
    with pytest.raises(rans.CorruptDataError, match="segment 0"):
        rans.decode(bytes(stream), table)


def test_round_trip_in_doc_id_order_across_blocks_and_shards(spark, tmp_path):
    rng = random.Random(1)
    output_dir = str(tmp_path / "100% odd name")
    rows = make_rows_with_edge_cases(
        [generate_text(rng, rng.choice([3, 50, 400, 3000])) for _ in range(60)]
    )
    vocabulary_file = vocabulary_path(BYTE_LEVEL_VOCABULARY)
    docs_df = with_conflicting_columns(make_df(spark, rows))
    write_token_files(
        docs_df,
        output_dir,
        vocabulary_file,
        end_id=9,
        block_tokens=2000,
        shard_tokens=15_000,
    )

    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1] or ""))
    ids = [np.array([*brute_force.token_ids(text), 9], TOKEN_ID) for _, text in rows]
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (doc_id, start, len(token_ids), token_ids.tobytes())
        for (doc_id, _), start, token_ids in zip(rows, starts, ids)
    ]
    assert assert_same_rows(read_token_files(spark, output_dir), expected)
    expected_in_range = [row for row in expected if 9000 <= row[1] < 40_000]
    assert assert_same_rows(
        read_token_files(spark, output_dir, 9000, 40_000), expected_in_range
    )
    blocks = read_index(spark, output_dir).collect()
    assert len(blocks) > len({block.shard for block in blocks}) > 3
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, output_dir, vocabulary_file, end_id=9)

    shard_path = tmp_path / "100% odd name" / "shards" / blocks[0].shard
    shard_path.write_bytes(shard_path.read_bytes()[:-1])
    with pytest.raises(Exception, match="is damaged"):
        read_token_files(spark, output_dir).collect()


def test_empty_table_and_incomplete_output_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))
    write_token_files(
        make_df(spark, []),
        str(tmp_path),
        vocabulary_path(BYTE_LEVEL_VOCABULARY),
        end_id=0,
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_round_trip_of_document_larger_than_block_size(spark, tmp_path):
    text = generate_text(random.Random(0), 200_000)
    write_token_files(
        make_df(spark, [(1, text)]),
        str(tmp_path),
        vocabulary_path(BYTE_LEVEL_VOCABULARY),
        0,
        1000,
        5000,
    )
    (row,) = read_token_files(spark, str(tmp_path)).collect()
    assert np.frombuffer(row.token_ids, TOKEN_ID).tolist() == [
        *brute_force.token_ids(text),
        0,
    ]


def test_rejects_hadoop_only_filesystem_with_descriptive_error():
    with pytest.raises(OSError, match="Hadoop's settings"):
        token_files._check_writable("viewfs://store/tokens")
