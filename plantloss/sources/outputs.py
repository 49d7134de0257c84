"""Writers for job output tables, and control totals for reconciling them."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from plantloss.concurrency import run_concurrently
from plantloss.sources import files

# Prefix data files with the library name to distinguish previous outputs from unrelated data.
_FILE_PREFIX = "part-plantloss"
_OUTPUT_FILE_PATTERN = re.compile(
    rf"\.?({_FILE_PREFIX}-|_SUCCESS|_temporary|spark-staging)"
)


def create_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Create an overwrite-mode writer for a new directory or one with complete or partial output from this library.

    Raise ``FileExistsError`` if the directory contains anything else.
    """
    for name in files.list_names(df.sparkSession, path):
        if not _OUTPUT_FILE_PATTERN.match(name):
            raise FileExistsError(
                f"not replacing {path}: {name} is not part of an earlier output"
            )
    return (
        df.write.mode("overwrite")
        .option("mapreduce.output.basename", _FILE_PREFIX)
        .option("path", str(path))
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet, overwriting any previous output, and read it back."""
    create_overwrite_writer(df, path).format("parquet").save()
    return df.sparkSession.read.schema(df.schema).parquet(str(path))


def mark_stale(spark: SparkSession, path: str, reason: str) -> None:
    """Overwrite any existing output with a table whose only column, ``stale``, contains ``reason``.

    This prevents downstream consumers from mistaking outdated results for current data.
    """
    if files.exists(spark, path):
        write_table(
            spark.range(0, 1, numPartitions=1).select(F.lit(reason).alias("stale")),
            path,
        )


def write_tables(
    spark: SparkSession,
    builders: Mapping[str, Callable[[], DataFrame]],
    output_dir: str,
) -> dict[str, DataFrame]:
    """Build and write independent tables concurrently, each to a subdirectory named after the table."""
    written_dfs = run_concurrently(
        spark,
        lambda name: write_table(builders[name](), files.join(output_dir, name)),
        builders,
    )
    return dict(zip(builders, written_dfs))


def control_sheet(
    tables: Mapping[str, DataFrame], control_columns: Mapping[str, str]
) -> DataFrame:
    """Return the ``row_count`` and control column sum per ``table_name``. The sum is null if there are no values."""
    total_dfs = [
        tables[name].agg(
            F.lit(name).alias("table_name"),
            F.expr("count(*) AS row_count"),
            F.expr(f"double(sum({control_columns[name]})) AS control_total"),
        )
        for name in tables
    ]
    return reduce(DataFrame.union, total_dfs)
