"""Readers for input tables, each stored as a ``<name>.parquet`` file or directory under one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantloss.schemas import TABLE_SCHEMAS, conform_to_schema
from plantloss.sources import files

_BATCH_BYTES_PER_CORE = 512 << 20


def table_path(data_dir: str, name: str) -> str:
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table declared in ``schemas.TABLE_SCHEMAS``. A missing column raises instead of being read as null."""
    return conform_to_schema(
        spark.read.parquet(table_path(data_dir, name)), TABLE_SCHEMAS[name], name
    )


def read_optional_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    """Read a table with ``read_table``, or return None if it does not exist."""
    return (
        read_table(spark, data_dir, name)
        if files.exists(spark, table_path(data_dir, name))
        else None
    )


def read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the production fact table."""
    return read_table(spark, data_dir, "fact_production")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the existing and newly arriving files of a table declared in ``schemas.TABLE_SCHEMAS``.

    The schema of existing files is validated first, because a stream would read a missing column as null. Micro-batches
    are limited to ``files_per_batch`` files, or by default a few tasks per core, so that a restart redoes little work.
    """
    path = table_path(data_dir, name)
    if any(not entry.startswith(("_", ".")) for entry in files.list_names(spark, path)):
        read_table(spark, data_dir, name)
    if files.is_file(spark, path):
        # The file stream source requires a directory or glob, so use a glob that matches only this file.
        path = table_path(data_dir, f"{{{name}}}")
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    rate_limits = (
        {"maxBytesPerTrigger": batch_bytes}
        if files_per_batch is None
        else {"maxFilesPerTrigger": files_per_batch}
    )
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .options(**rate_limits)
        .parquet(path)
    )
