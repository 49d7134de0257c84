import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from plantloss.llm.tokenizing import TOKEN_ID
from tests.llm import brute_force
from tests.llm.corpora import (
    make_df,
    generate_text,
    apply_word_edits,
    assert_same_rows,
    with_conflicting_columns,
)

# Alphabets for two synthetic languages.
ALPHABETS = {"north": "aeioustnrlmk", "south": "bcdfghpqvwxy"}
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)
EMPTY_TEXT_ROWS = [
    (None,) * 5,
    (1, None, None, None, None),
    *[(2, "", "north", "", 0)] * 2,
    (3, " \n", None, "a", 2),
]


def test_each_stage_removes_targeted_defects_and_preserves_clean_documents(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    clean_texts = {
        doc_id: generate_text(rng, 200, ALPHABETS["south" if doc_id > 20 else "north"])
        for doc_id in range(40)
    }
    lines = [generate_text(rng, 40) for _ in range(10)]
    clean_texts |= {40: "\n".join(lines), 41: generate_text(rng, 200_000)}
    unique_texts = {doc_id: generate_text(rng, 100) for doc_id in range(104, 107)}
    duplicate_passage = " ".join(clean_texts[3].split()[70:130])
    dirty_texts = {
        100: "12345 67890",
        101: None,
        102: clean_texts[0],
        103: apply_word_edits(rng, clean_texts[1], 2) + " and some more",
        104: f"{unique_texts[104]}\n{clean_texts[2]}!",
        105: f"{duplicate_passage} {unique_texts[105]}",
        107: "\n".join(
            f"{line} and more" if i % 5 == 0 else line for i, line in enumerate(lines)
        ),
    }
    rows = [
        *(clean_texts | dirty_texts).items(),
        (5, clean_texts[5]),
        (None, unique_texts[106]),
    ]
    lang_expr = F.expr(
        "CASE WHEN doc_id BETWEEN 21 AND 39 THEN 'south' WHEN doc_id < 21 THEN 'north' END"
    )
    docs = make_df(spark, rows).withColumns(
        {"lang": lang_expr, "n_chars": F.length("text").cast("long")}
    )
    docs = with_conflicting_columns(docs)
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, input_df, data_dir):
            assert input_df.dtypes == docs.dtypes
            stage_inputs.append(input_df.collect())
            return stage(spark, input_df, data_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    chunks = corpus_pipeline.run(spark, str(tmp_path)).collect()

    ids = [{row.doc_id for row in input_rows} for input_rows in stage_inputs]
    assert [before - after for before, after in zip(ids, ids[1:])] == [
        {100, 101},
        {102},
        {103, 107},
        set(),
    ]
    expected = clean_texts | {
        104: unique_texts[104],
        105: unique_texts[105],
        None: unique_texts[106],
    }
    assert {row.doc_id: row.text for row in stage_inputs[-1]} == expected
    for row in stage_inputs[-1]:
        assert (row.n_chars, row.n_words, row.n_lines) == (
            len(row.text),
            "my n_words",
            "my n_lines",
        )
    long_doc_chunks = sorted(chunk for chunk in chunks if chunk.doc_id == 41)
    tokenized_docs = [
        (chunk.doc_id, chunk.token_ids) for chunk in chunks if chunk.doc_id != 41
    ]
    tokenized_docs.append((41, b"".join(chunk.token_ids for chunk in long_doc_chunks)))
    assert len(tokenized_docs) == len(expected) + 1
    for doc_id, ids in tokenized_docs:
        assert np.frombuffer(ids, TOKEN_ID).tolist() == [
            *brute_force.token_ids(expected[doc_id]),
            1,
        ]


@pytest.fixture(scope="module")
def of_little_input(spark, side_by_side):
    def run_stage(name):
        return [
            STAGES[name](spark, make_df(spark, rows, DOCUMENTS_SCHEMA), "").collect()
            for rows in ([], EMPTY_TEXT_ROWS)
        ]

    return side_by_side(
        test_a_stage_takes_an_empty_table_and_rows_without_words, run_stage
    )


@pytest.mark.parametrize("name", STAGES)
def test_a_stage_takes_an_empty_table_and_rows_without_words(of_little_input, name):
    empty_table_result, empty_text_result = of_little_input[name].result()
    assert empty_table_result == [] and len(empty_text_result) == len(EMPTY_TEXT_ROWS)
    assert name == "packing" or assert_same_rows(empty_text_result, EMPTY_TEXT_ROWS)
