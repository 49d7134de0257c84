"""Table readers, column expressions and joins shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantloss.llm.execution import hint_shuffle_hash_if_small
from plantloss.sources.tables import table_path

# Words are delimited by these whitespace characters.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read human labels for a subset of documents: ``doc_id`` and ``quality`` (1 for good, 0 for bad)."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read chat transcripts, one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return spark.read.parquet(table_path(data_dir, "conversations"))


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into an array of words. Splitting on one literal character is much cheaper than matching ``WORD_PATTERN``."""
    for character in WHITE_SPACE[1:]:
        text = F.replace(text, F.lit(character), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``. Spark does not eliminate common subexpressions in lambdas."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def select_versioned_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``version`` and ``text`` for rows with a non-null id.

    The version is a hash that distinguishes different texts with the same id, so findings join back to the right text.
    """
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    return docs_with_id.select(
        F.col("doc_id").cast("long"),
        _text_version().alias("version"),
        text_or_empty().alias("text"),
    )


def join_findings(docs: DataFrame, findings: DataFrame) -> tuple[DataFrame, str]:
    """Left-join the documents to a table with at most one ``finding`` per ``doc_id`` and ``version``.

    Returns the documents with a new nullable finding column, and that column's name. Findings are much smaller than
    the texts, so a shuffle hash join is usually possible, which avoids sorting the texts.
    """
    id_col, version_col, finding_col = (
        unique_column_name(docs, name)
        for name in ("found_id", "found_version", "finding")
    )
    renamed_findings = findings.select("doc_id", "version", "finding").toDF(
        id_col, version_col, finding_col
    )
    join_condition = (F.col("doc_id") == F.col(id_col)) & (
        _text_version() == F.col(version_col)
    )
    return (
        docs.join(
            hint_shuffle_hash_if_small(renamed_findings), join_condition, "left"
        ).drop(id_col, version_col),
        finding_col,
    )


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in the single-column DataFrame ``ids``, with all columns unchanged."""
    id_col = unique_column_name(docs, "unwanted")
    return docs.join(ids.toDF(id_col), F.col("doc_id") == F.col(id_col), "left_anti")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def _text_version() -> Column:
    return F.xxhash64(text_or_empty())
