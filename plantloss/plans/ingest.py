"""Load raw production CSV files into a typed production table and a quarantine table."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from plantloss.operators import csv_lines
from plantloss.plans.deliveries import DeliveryStore
from plantloss.schemas import FACT_PRODUCTION, SchemaError, conform_to_schema
from plantloss.sources import csv_files, files, scratch
from plantloss.sources.outputs import write_table, write_tables

INPUT_FORMATS = ("parquet", "csv", "raw-csv", "deliveries")

_RUNS_PATH = "fact_production.parquet"
_QUARANTINE_PATH = "quarantine"


class LoadResult(NamedTuple):
    runs: DataFrame
    rejected: DataFrame


def load_files(spark: SparkSession, source: str, output: str) -> LoadResult:
    """Run ``load_lines`` on a CSV file or a directory of CSV files."""
    with scratch.scope(spark):
        return load_lines(csv_files.read_lines(spark, source), output)


def load_lines(lines: DataFrame, output: str) -> LoadResult:
    """Write valid lines as runs with sequential ids and quarantine the rest, overwriting any previous load.

    Ids depend only on file names and line numbers, so they are deterministic across reruns. ``output`` can
    then be used as the data directory for any query that needs only runs.
    """
    with scratch.scope(lines.sparkSession):
        parsed = scratch.materialize(csv_lines.parse(lines), "parsed_lines")
        table_builders = {
            _RUNS_PATH: lambda: csv_lines.accepted_runs(parsed),
            _QUARANTINE_PATH: lambda: csv_lines.rejected_lines(parsed),
        }
        return LoadResult(
            *write_tables(lines.sparkSession, table_builders, output).values()
        )


def quarantine_lines(lines: DataFrame, output: str) -> DataFrame:
    """Write only the quarantine table, to preview rejected lines without the cost of assigning run ids."""
    with scratch.scope(lines.sparkSession):
        validation_results = csv_lines.parse(lines).select(
            *csv_lines.QUARANTINE_COLUMNS
        )
        rejected = csv_lines.rejected_lines(
            scratch.materialize(validation_results, "verdicts")
        )
        return write_table(rejected, files.join(output, _QUARANTINE_PATH))


def read_production(
    spark: SparkSession, path: str, input_format: str = "parquet"
) -> DataFrame:
    """Read runs from Parquet, this library's CSV export, raw CSV files or a ``DeliveryStore`` and validate the schema.

    Raw files have no ids, so ids are assigned in file order. A malformed line raises an error
    here; use ``load_files`` to quarantine such lines instead.
    """
    if input_format == "parquet":
        runs = spark.read.parquet(str(path))
    elif input_format == "csv":
        # Jobs scan their input several times, and parsing CSV is far more expensive than reading columnar data.
        runs = scratch.materialize(csv_files.read_production(spark, path), "runs")
    elif input_format == "raw-csv":
        parsed = scratch.materialize(
            csv_lines.parse(csv_files.read_lines(spark, path)), "parsed_lines"
        )
        if rejected_line := csv_lines.rejected_lines(parsed).first():
            raise SchemaError(
                f"{rejected_line.file_name}, line {rejected_line.line_no}: {rejected_line.reason} {rejected_line.bad_column or ''}".rstrip()
            )
        runs = scratch.materialize(csv_lines.accepted_runs(parsed), "runs")
    elif input_format == "deliveries":
        if not (store := DeliveryStore(spark, path)).exists():
            raise FileNotFoundError(f"no delivery has been loaded into {path}")
        runs = store.read()
    else:
        raise ValueError(
            f"unknown input format {input_format!r}; choose from {INPUT_FORMATS}"
        )
    return conform_to_schema(runs, FACT_PRODUCTION, str(path))
