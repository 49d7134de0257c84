"""Turn raw documents into packed training sequences in five stages, materializing each before the next starts.

Every stage takes ``(spark, docs, data_dir)``. All but the last preserve the input columns and update ``n_chars``
when they shorten a text. The first stage drops null and empty texts because they have no language, unless there are
no rows to train the language model on, in which case it drops nothing. Later stages pass null and empty texts
through. Texts are never truncated. Rows with a null id are never treated as duplicates, and identical rows are either
all kept or all dropped.
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantloss.llm import (
    jaccard_join,
    language_id,
    line_dedup,
    packing,
    substring_dedup,
)
from plantloss.llm.documents import WORD_PATTERN, read_documents, unique_column_name
from plantloss.llm.execution import materialize
from plantloss.llm.tokenizing import BYTE_LEVEL_VOCABULARY, vocabulary_path
from plantloss.session import get_session
from plantloss.sources import files
from plantloss.sources.outputs import write_table
from plantloss.sources.tables import table_path

END_OF_DOCUMENT = 1


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Fit a language model on the ``lang`` labels and keep documents with a language probability above 0.5."""
    return language_id.filter_by_language_score(
        docs, language_id.fit_language_model(docs)
    )


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and drop documents that this leaves with no words."""
    temp_names = _get_temp_column_names(docs, line_dedup.COUNTS)
    deduped_df = line_dedup.remove_repeated_lines(docs.withColumnsRenamed(temp_names))
    return _restore_input_columns(
        deduped_df,
        F.expr("n_exact_repeats + n_near_repeats > 0"),
        docs.columns,
        temp_names,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the earliest document in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Line deduplication has already removed the lines a near-duplicate shared with its original, which lowers their
    similarity. Documents are therefore matched on both their current text and their original text in ``data_dir``.
    """

    def load_original_texts() -> DataFrame:
        return line_dedup.get_original_texts(docs, read_documents(spark, data_dir))

    has_originals = files.exists(spark, table_path(data_dir, "documents"))
    return jaccard_join.drop_near_duplicates(
        docs, other_edition=load_original_texts if has_originals else None
    )


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages of 50+ words found in an earlier document, and drop documents that this leaves with no words."""
    temp_names = _get_temp_column_names(docs, substring_dedup.COUNTS)
    deduped_df = substring_dedup.remove_repeated_passages(
        docs.withColumnsRenamed(temp_names)
    )
    return _restore_input_columns(
        deduped_df, F.col("n_removed") > 0, docs.columns, temp_names
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks, with their ids, into sequences of 2,048 tokens."""
    chunks_df = packing.pack_documents(
        docs, vocabulary_path(BYTE_LEVEL_VOCABULARY), END_OF_DOCUMENT
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir`` and return the packed chunks."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = materialize(spark, name, lambda: stage(spark, docs, data_dir))
    return docs


def _get_temp_column_names(
    docs: DataFrame, count_columns: tuple[str, ...]
) -> dict[str, str]:
    """Map input columns that collide with an operator's count columns to unique temporary names."""
    return {
        name: unique_column_name(docs, name.lower())
        for name in docs.columns
        if name.lower() in count_columns
    }


def _restore_input_columns(
    cut: DataFrame, is_modified: Column, columns: list[str], temp_names: dict[str, str]
) -> DataFrame:
    result_df = cut.filter(~is_modified | F.col("text").rlike(WORD_PATTERN))
    if "n_chars" in columns:
        result_df = result_df.withColumn(
            "n_chars", F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
        )
    return result_df.select(
        *[
            F.col(f"`{temp_names.get(name, name).replace('`', '``')}`").alias(name)
            for name in columns
        ]
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="where to write the packed pieces"
    )
    options = parser.parse_args()
    write_table(run(get_session("corpus pipeline"), options.data), options.output)
