"""CSV exports for BI tools and databases, and a line reader for raw CSV files.

All values round-trip except empty strings, which CSV cannot distinguish from null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantloss.functions.aggregates import row_count
from plantloss.schemas import (
    CASCADE_IMPACTS,
    CSV_HEADERS,
    FACT_PRODUCTION,
    SchemaError,
    conform_to_schema,
    build_schema,
)
from plantloss.sources import files
from plantloss.sources.outputs import create_overwrite_writer
from plantloss.sources.scratch import materialize

# Quotes are doubled rather than backslash-escaped, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable, so cap each file at a size that one task can read.
_ROWS_PER_FILE = 1_000_000

_PRODUCTION_CSV_SCHEMA = build_schema(
    **{
        CSV_HEADERS.get(field.name, field.name): field.dataType
        for field in FACT_PRODUCTION
    }
)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files with headers, overwriting any previous output."""
    writer = create_overwrite_writer(df, path).format("csv")
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=_ROWS_PER_FILE
    ).save()


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by ``write_csv``. A header mismatch or malformed value fails the job."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    # This option defaults to the NUL character, which the parser would then strip from quoted values.
    return reader.option("charToEscapeQuoteEscaping", '"').csv(str(path))


def write_production(runs_df: DataFrame, path: str) -> None:
    """Export runs to CSV. ``production_id`` is included because row order is not preserved across files."""
    write_csv(
        conform_to_schema(runs_df, FACT_PRODUCTION, "production runs").toDF(
            *_PRODUCTION_CSV_SCHEMA.names
        ),
        path,
    )


def read_production(spark: SparkSession, path: str) -> DataFrame:
    """Read runs exported by ``write_production``."""
    return read_csv(spark, path, _PRODUCTION_CSV_SCHEMA).toDF(*FACT_PRODUCTION.names)


def write_cascade(impacts_df: DataFrame, path: str) -> None:
    """Export the cascade table to CSV."""
    write_csv(conform_to_schema(impacts_df, CASCADE_IMPACTS, "cascade table"), path)


def read_cascade(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the exported cascade table, or return None if there is no ``_SUCCESS`` marker. Other errors propagate."""
    return (
        read_csv(spark, path, CASCADE_IMPACTS)
        if files.exists(spark, files.join(path, "_SUCCESS"))
        else None
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``file_name``, 1-based ``line_no`` and ``line_text``. Duplicate file names are an error.

    Large files are read in parallel as input splits. A line number is the line's position within its
    split plus the number of lines in the file's preceding splits.
    """
    split_key = ["file_path", "split_start"]
    lines_df = spark.read.text(str(path)).selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS read_order",
        "value AS line_text",
    )
    lines_df = materialize(lines_df, "lines")
    # Spark reports file paths URI-encoded.
    decoded_name = F.expr(
        "url_decode(replace(substring_index(file_path, '/', -1), '+', '%2B'))"
    )
    cumulative_window = Window.partitionBy("file_path").orderBy("split_start")
    splits_df = (
        lines_df.groupBy(*split_key)
        .agg(row_count("lines"), F.expr("max(read_order) AS last_read"))
        .withColumns(
            {
                "file_name": decoded_name,
                "last_line_no": F.sum("lines").over(cumulative_window),
            }
        )
    )
    splits_df = materialize(splits_df, "splits")
    if (
        duplicate := splits_df.filter("split_start = 0")
        .groupBy("file_name")
        .count()
        .filter("count > 1")
        .first()
    ):
        raise SchemaError(
            f"{path} holds {duplicate['count']} files named {duplicate.file_name}"
        )
    return lines_df.join(splits_df, split_key).selectExpr(
        "file_name", "last_line_no - (last_read - read_order) AS line_no", "line_text"
    )
