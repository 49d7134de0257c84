"""Load raw CSV deliveries incrementally, parsing each line once and keeping run ids stable.

A full load assigns ids in file name order, so a late-arriving file shifts the ids of all files that sort after it, and
corrections keyed by id would update the wrong run. Here each delivery continues from the last assigned id.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantloss.distributed.skew import join_lookup
from plantloss.functions.aggregates import total
from plantloss.operators import csv_lines
from plantloss.schemas import (
    BIGINT,
    RUN_COLUMN_TYPES,
    STRING,
    TABLE_SCHEMAS,
    conform_to_schema,
    build_schema,
)
from plantloss.sources import csv_files, files, scratch
from plantloss.sources.keyed_table import KeyedTable, id_range

_COUNT_COLUMNS = ["runs", *csv_lines.REJECTION_REASONS]
_RUNS_SCHEMA = build_schema(
    production_id=BIGINT, file_name=STRING, line_no=BIGINT, **RUN_COLUMN_TYPES
)
_QUARANTINE_SCHEMA = build_schema(
    file_name=STRING, line_no=BIGINT, reason=STRING, bad_column=STRING, line_text=STRING
)
_LEDGER_SCHEMA = build_schema(
    file_name=STRING,
    **dict.fromkeys(
        ["last_line_no", *_COUNT_COLUMNS, "first_production_id", "last_production_id"],
        BIGINT,
    ),
    missing_columns=STRING,
    repeated_columns=STRING,
    checksum=BIGINT,
)


class DeliveryStore:
    """Stores the runs and rejected lines of all deliveries, with a ledger that tracks each file's load progress.

    Files are identified by name and may be redelivered, optionally with complete lines appended. The ledger is committed
    last and determines the current version, so a partially loaded delivery is never visible to readers.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        runs_path, quarantine_path, ledger_path = (
            files.join(location, name) for name in ("runs", "quarantine", "ledger")
        )
        bucket_expr = f"file_name, {id_range('line_no')}"
        self.runs = KeyedTable(
            spark, runs_path, _RUNS_SCHEMA, ["production_id"], id_range("production_id")
        )
        self.quarantine = KeyedTable(
            spark,
            quarantine_path,
            _QUARANTINE_SCHEMA,
            ["file_name", "line_no"],
            bucket_expr,
        )
        self.ledger = KeyedTable(spark, ledger_path, _LEDGER_SCHEMA, ["file_name"])

    def exists(self) -> bool:
        return self.ledger.exists()

    def add_files(self, source: str) -> DataFrame:
        """Load a CSV file or a directory of CSV files. See ``add_lines``."""
        return scratch.materialize_with_cleanup(
            self.spark,
            "receipt",
            lambda: self._add(csv_files.read_lines(self.spark, source)),
        )

    def add_lines(self, lines: DataFrame) -> DataFrame:
        """Load the new lines of complete files, continuing the run id sequence in file name and line order.

        Returns each file's ``status`` and ``new_lines`` count. The status is ``new``, ``grown``, ``unchanged``, or
        ``altered`` if previously loaded lines were modified or removed. Altered files are skipped entirely.
        """
        return scratch.materialize_with_cleanup(
            self.spark, "receipt", lambda: self._add(lines)
        )

    def read(self) -> DataFrame:
        """Return all runs with their id, source file and line number."""
        return self.runs.read(before=self.ledger.next_version())

    def read_rejected(self) -> DataFrame:
        """Return all rejected lines with their rejection reason."""
        return self.quarantine.read(before=self.ledger.next_version())

    def read_ledger(self) -> DataFrame:
        """Return each file's run count, min and max run id, rejected line counts by reason, and header errors."""
        return self.ledger.read().drop("checksum")

    def _add(self, lines: DataFrame) -> DataFrame:
        lines = conform_to_schema(
            lines, TABLE_SCHEMAS["production_csv"], "delivered lines"
        )
        version = self.ledger.next_version()
        ledger = self.ledger.read(before=version)
        file_statuses = scratch.materialize(
            _compare_with_ledger(lines, ledger), "delivered_files"
        )
        files_to_load = file_statuses.filter("new_lines > 0")
        if version == 0 or not files_to_load.isEmpty():
            pending_lines = join_lookup(
                lines, files_to_load.select("file_name", "loaded_lines"), ["file_name"]
            )
            pending_lines = pending_lines.filter(
                "line_no = 1 OR line_no > loaded_lines"
            ).drop("loaded_lines")
            parsed = scratch.materialize(csv_lines.parse(pending_lines), "parsed_lines")
            global_id = F.col("production_id") + ledger.agg(total("runs")).first().runs
            runs = self.runs.commit(
                csv_lines.accepted_runs(parsed).withColumn("production_id", global_id),
                version,
            )
            rejected = self.quarantine.commit(csv_lines.rejected_lines(parsed), version)
            self.ledger.commit(
                _build_ledger_entries(
                    files_to_load,
                    ledger,
                    csv_lines.find_header_errors(pending_lines),
                    runs,
                    rejected,
                ),
                version,
            )
        return file_statuses.select("file_name", "status", "new_lines")


def _compare_with_ledger(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compare each file with the ledger. The checksum is order-independent, so large files can be split across tasks."""
    load_progress = ledger.selectExpr(
        "file_name", "last_line_no AS loaded_lines", "checksum AS loaded_checksum"
    )
    line_hash = "xxhash64(line_no, line_text)"
    status_expr = """
        CASE
            WHEN loaded_checksum IS NULL THEN 'new'
            WHEN loaded_checksum != checksum_so_far THEN 'altered'
            WHEN last_line_no > loaded_lines THEN 'grown'
            ELSE 'unchanged'
        END"""
    return (
        join_lookup(lines, load_progress, ["file_name"], "left")
        .groupBy(
            "file_name",
            F.expr("coalesce(loaded_lines, 0) AS loaded_lines"),
            "loaded_checksum",
        )
        .agg(
            F.expr("max(line_no) AS last_line_no"),
            F.expr(f"bit_xor({line_hash}) AS checksum"),
            F.expr(
                f"bit_xor(IF(line_no <= loaded_lines, {line_hash}, 0)) AS checksum_so_far"
            ),
        )
        .withColumn("status", F.expr(status_expr))
        .withColumn(
            "new_lines",
            F.expr("IF(status = 'altered', 0, last_line_no - loaded_lines)"),
        )
    )


def _build_ledger_entries(
    loaded_files: DataFrame,
    ledger: DataFrame,
    header_errors: DataFrame,
    runs: DataFrame,
    rejected: DataFrame,
) -> DataFrame:
    """Build ledger rows for files with new lines by merging their existing entries with this load's results."""
    partial_entries = [
        loaded_files.select("file_name", "last_line_no", "checksum"),
        ledger.join(loaded_files, "file_name", "left_semi").drop("checksum"),
        header_errors,
        runs.selectExpr(
            "file_name",
            "1L AS runs",
            "production_id AS first_production_id",
            "production_id AS last_production_id",
        ),
        rejected.selectExpr(
            "file_name",
            *[
                f"bigint(reason = '{name}') AS {name}"
                for name in csv_lines.REJECTION_REASONS
            ],
        ),
    ]
    max_columns = [
        "last_line_no",
        "last_production_id",
        "missing_columns",
        "repeated_columns",
        "checksum",
    ]
    return (
        reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), partial_entries
        )
        .groupBy("file_name")
        .agg(
            *map(total, _COUNT_COLUMNS),
            F.min("first_production_id").alias("first_production_id"),
            *[F.max(name).alias(name) for name in max_columns],
        )
    )
