"""Test the built-in corpus queries on typical documents: SQL parity, held-out evaluation and task retries."""

import random
import re
import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from plantloss.llm import host_rules, line_dedup, queries, substring_dedup, syncmers
from plantloss.llm.documents import in_fold, read_documents, read_labels
from plantloss.llm.packing import pack_documents
from plantloss.llm.tokenizing import (
    BYTE_LEVEL_VOCABULARY,
    PIECE_VOCABULARY,
    vocabulary_path,
)
from tests import event_log
from tests.compare import assert_tables_equal
from tests.llm import brute_force
from tests.llm.corpora import (
    make_df,
    assign_doc_ids,
    generate_text,
    apply_word_edits,
    assert_same_rows,
)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicate_classes, queries.NEAR_DUPLICATE_CLASSES_SQL),
        (queries.passage_dedup, queries.PASSAGE_DEDUP_SQL),
        (queries.top_collocations, queries.TOP_COLLOCATIONS_SQL),
    ],
    ids=["near_duplicate_classes", "passage_dedup", "top_collocations"],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    with duckdb.connect() as connection:
        connection.register("documents", read_documents(spark, data_dir).toArrow())
        assert_tables_equal(query(spark, data_dir), pa.table(connection.sql(sql)))


@pytest.fixture(scope="module")
def texts(spark, typical):
    return dict(
        sorted(read_documents(spark, typical).select("doc_id", "text").collect())
    )


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files_contain_all_documents_in_order_with_end_token(
    spark, typical, texts
):
    ids = [[*brute_force.token_ids(text), 0] for text in texts.values()]
    expected = zip(
        texts, accumulate(map(len, ids), initial=0), map(len, ids), map(checksum, ids)
    )
    actual_df = queries.token_file_round_trip(spark, typical)
    assert assert_same_rows(
        actual_df.select("doc_id", "start", "n_tokens", "ids_crc32"), expected
    )


def test_host_quality_computes_signals_and_rejects_failing_documents(
    spark, typical, texts
):
    signal_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    rows = (
        queries.host_quality(spark, typical)
        .select("doc_id", *signal_columns, "base_failed", "kept")
        .collect()
    )
    assert {row.doc_id: row[1:6] for row in rows} == {
        i: brute_force.quality_signals(t) for i, t in texts.items()
    }
    for row in rows:
        assert (
            row.base_failed
            == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
            != row.kept
        )


def test_deduplicated_lines_match_brute_force(spark, tmp_path, texts):
    rows = [
        (doc_id, "\n".join(line[:40] for line in text.split("\n")[:3]))
        for doc_id, text in texts.items()
    ]
    rows += [(1000 + doc_id, "xyz"[: doc_id % 4] + text) for doc_id, text in rows[:20]]
    make_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual_df = queries.deduplicated_lines(spark, str(tmp_path))
    expected = brute_force.deduplicate_lines(rows, max_edits=2, min_length=32)
    assert assert_same_rows(
        actual_df.select("doc_id", "text", "n_exact_repeats", "n_near_repeats"),
        expected,
    )


def test_packed_pieces_cover_all_documents_with_end_token_in_2048_token_sequences(
    spark, typical, texts
):
    ids = {i: [*brute_force.token_ids(text), 1] for i, text in texts.items()}
    tokens_per_doc = Counter()
    tokens_per_sequence = Counter()
    pieces = queries.packed_pieces(spark, typical).collect()
    for piece in sorted(pieces):
        token_ids = ids[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            tokens_per_doc[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == checksum(
            token_ids[piece.start : piece.start + piece.length]
        )
        tokens_per_doc[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == tokens_per_sequence[piece.sequence_id]
        tokens_per_sequence[piece.sequence_id] += piece.length
    assert tokens_per_doc == {
        doc_id: len(token_ids) for doc_id, token_ids in ids.items()
    }
    assert max(
        tokens_per_sequence.values()
    ) == 2048 and tokens_per_sequence.total() > 0.98 * 2048 * len(tokens_per_sequence)


def test_sentence_piece_ids_match_reference_tokenizer(spark, typical, texts):
    ids = SentencePieceProcessor(
        model_file=str(vocabulary_path(PIECE_VOCABULARY))
    ).encode(list(texts.values()))
    actual_df = queries.sentence_piece_ids(spark, typical).select(
        "doc_id", "n_tokens", "ids_crc32", "round_trip"
    )
    assert assert_same_rows(
        actual_df,
        [
            (doc_id, len(token_ids), checksum(token_ids), True)
            for doc_id, token_ids in zip(texts, ids)
        ],
    )


@pytest.mark.parametrize(
    "query", [queries.quality_scores, queries.languages], ids=["quality", "languages"]
)
def test_held_out_labels_do_not_leak_into_scores(spark, typical, tmp_path, query):
    # Corrupt the held-out labels: flip the quality label and assign an unseen language.
    labels_df = read_labels(spark, typical)
    docs_df = read_documents(spark, typical)
    labels_df = labels_df.withColumn(
        "quality", F.abs(F.col("quality") - in_fold(5, 0).cast("int"))
    )
    docs_df = docs_df.withColumn(
        "lang", F.when(in_fold(4, 2), "other").otherwise(F.col("lang"))
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_tables_equal(query(spark, str(tmp_path)), query(spark, typical))


def test_quality_classifier_recall_on_held_out_documents(spark, data_dir):
    scores_pdf = (
        queries.quality_scores(spark, data_dir)
        .join(read_labels(spark, data_dir), "doc_id", "left")
        .toPandas()
    )
    assert (
        len(scores_pdf) == read_documents(spark, data_dir).count()
        and scores_pdf.score.between(0, 1).all()
    )
    recall = (
        (scores_pdf.predicted == scores_pdf.quality)[scores_pdf.held_out]
        .groupby(scores_pdf.quality)
        .mean()
    )
    assert recall[1] >= 0.97 and recall[0] >= 0.7


def test_language_classifier_accuracy_on_held_out_documents(spark, data_dir):
    held_out_df = queries.languages(spark, data_dir).where("held_out")
    scores_pdf = held_out_df.join(read_documents(spark, data_dir), "doc_id").toPandas()
    accuracy = (scores_pdf.lang_pred == scores_pdf.lang).mean()
    assert (
        len(scores_pdf) > 200
        and accuracy >= 0.98
        and scores_pdf.score.mean() == pytest.approx(accuracy, abs=0.05)
    )


def test_host_rules_fingerprints_and_line_dedup_use_no_python_udfs(spark, tmp_path):
    docs_df = make_df(
        spark, [(1, "a few words", "host")], "doc_id long, text string, source string"
    )
    with event_log.recorded(spark, tmp_path) as events:
        for operator in (
            host_rules.apply_host_rules,
            syncmers.fingerprints,
            line_dedup.remove_repeated_lines,
        ):
            assert len(operator(docs_df).collect()) == 1
    node_names = {node["nodeName"] for _, node in event_log.iter_plan_nodes(events)}
    assert "Generate" in node_names and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", " ".join(node_names)
    )


def test_task_retries_do_not_change_results(spark):
    def fail_first_attempt_after_last_batch(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    rng = random.Random(0)
    base_text = generate_text(rng, 200)
    rows = assign_doc_ids(apply_word_edits(rng, base_text, 5) for _ in range(30))
    docs_df = make_df(spark, rows)
    flaky_df = docs_df.repartition(2).mapInArrow(
        fail_first_attempt_after_last_batch, docs_df.schema
    )
    deduplicated_df = substring_dedup.remove_repeated_passages(flaky_df)
    actual = [
        (row.doc_id, brute_force.split_words(row.text))
        for row in deduplicated_df.collect()
    ]
    assert assert_same_rows(
        actual,
        zip(
            [doc_id for doc_id, _ in rows], brute_force.remove_repeated_spans(rows, 50)
        ),
    )
    assert_tables_equal(
        *[
            pack_documents(df, vocabulary_path(BYTE_LEVEL_VOCABULARY), 1, 64)
            for df in (flaky_df, docs_df)
        ]
    )
