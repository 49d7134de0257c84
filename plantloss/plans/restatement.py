"""Store per-run leakage partitioned by month, so late-arriving and corrected runs restate only the affected months."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantloss.config import Rates
from plantloss.functions.aggregates import row_count, total
from plantloss.functions.calendar import month_label
from plantloss.operators import feed
from plantloss.operators.leakage import with_leakage
from plantloss.schemas import BIGINT, DOUBLE, STRING, VOID_COLUMN, build_schema
from plantloss.sources import files, scratch
from plantloss.sources.keyed_table import KeyedTable
from plantloss.sources.pinned_settings import pin_settings

# Two special partitions exist alongside the months. The second holds tombstones so stale messages cannot restore deleted runs.
_UNDATED_PERIOD = "undated"
_WITHDRAWN_PERIOD = "withdrawn"

_ENTRY_SCHEMA = build_schema(
    production_id=BIGINT, period=STRING, total_leakage=DOUBLE, **feed.PROVENANCE_TYPES
)
_INDEX_SCHEMA = build_schema(period=STRING, runs=BIGINT, leakage=DOUBLE, folder=STRING)


class MonthlyLedger:
    """Stores runs in one partition per month, with an index of each month's totals and current directory.

    A restatement writes the affected months to new directories and then commits the index. Readers
    see the old data until that commit, and rerunning after a failure completes the remaining work.
    The index has one row per calendar month, so it is safe to collect to the driver. The rates are
    pinned when the ledger is created, and different ones are rejected.
    """

    def __init__(
        self, spark: SparkSession, location: str, rates: Rates = Rates()
    ) -> None:
        self.spark = spark
        self.location = str(location)
        self.rates = rates
        self.index = KeyedTable(
            spark,
            files.join(location, "index"),
            _INDEX_SCHEMA,
            ["period"],
            bucket_by="0",
        )

    def exists(self) -> bool:
        return self.index.exists()

    def load(self, runs: DataFrame) -> None:
        """Rebuild the ledger from a full snapshot of the production table."""
        pin_settings(self.spark, self.location, rates=self.rates)
        self.index.replace(
            self._store(self._as_entries(feed.with_default_provenance(runs)))
        )

    def apply(self, messages: DataFrame) -> DataFrame:
        """Restate the months affected by change feed messages and return every month's totals before and after."""
        pin_settings(self.spark, self.location, rates=self.rates)
        version = self.index.next_version()
        partition_paths = self.folders()
        stored_entries = self._scan(list(partition_paths.values()))
        with scratch.scope(self.spark):
            changes = scratch.materialize(
                feed.newer_messages(self._as_entries(messages), stored_entries),
                "changed_runs",
            )
            periods = (
                stored_entries.join(changes, "production_id", "left_semi")
                .unionByName(changes)
                .select("period")
            )
            affected_periods = [row.period for row in periods.distinct().collect()]
            if affected_periods:
                old_entries = self._scan(
                    [
                        partition_paths[period]
                        for period in affected_periods
                        if period in partition_paths
                    ]
                )
                restated_index = self._store(
                    old_entries.join(changes, "production_id", "left_anti").unionByName(
                        changes
                    )
                )
                # An affected month missing from the restated index has no runs left, so it gets a tombstone.
                index_rows = restated_index.join(
                    self.index.read().select("period"), "period", "full"
                )
                self.index.commit(
                    index_rows.filter(
                        F.col("period").isin(affected_periods)
                    ).withColumn(VOID_COLUMN, F.isnull("folder"))
                )
        return _compare_monthly_totals(
            self.index.read(before=version), self.index.read()
        )

    def read(self) -> DataFrame:
        """Return the month and leakage of every current run."""
        entries = self._scan(
            [
                path
                for period, path in self.folders().items()
                if period != _WITHDRAWN_PERIOD
            ]
        )
        return entries.selectExpr(
            "production_id",
            f"nullif(period, '{_UNDATED_PERIOD}') AS month",
            "total_leakage",
        )

    def folders(self) -> dict[str, str]:
        """Map each period to its current directory, relative to the ledger location. Other month directories are obsolete."""
        return dict(self.index.read().select("period", "folder").collect())

    def _as_entries(self, records: DataFrame) -> DataFrame:
        period = F.when(F.col(VOID_COLUMN), _WITHDRAWN_PERIOD).otherwise(
            F.coalesce(month_label(), F.lit(_UNDATED_PERIOD))
        )
        return (
            with_leakage(records, self.rates)
            .withColumn("period", period)
            .select(*_ENTRY_SCHEMA.names)
        )

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], _ENTRY_SCHEMA).limit(0)
        return self.spark.read.schema(_ENTRY_SCHEMA).parquet(
            *[files.join(self.location, path) for path in paths]
        )

    def _store(self, entries: DataFrame) -> DataFrame:
        """Write entries to new monthly partition directories and return their index rows."""
        batch_path = f"months/{uuid.uuid4().hex}"
        # Rebalancing writes a small month as one file and splits a large month across many tasks.
        rebalanced = entries.withColumn("of", F.col("period")).hint("rebalance", "of")
        rebalanced.write.partitionBy("of").parquet(
            files.join(self.location, batch_path)
        )
        return (
            self._scan([batch_path])
            .groupBy("period")
            .agg(row_count("runs"), total("leakage", "total_leakage"))
            .withColumn("folder", F.concat(F.lit(f"{batch_path}/of="), "period"))
        )


def _compare_monthly_totals(old_index: DataFrame, new_index: DataFrame) -> DataFrame:
    return (
        old_index.alias("old")
        .join(new_index.alias("new"), "period", "full")
        .filter(f"period != '{_WITHDRAWN_PERIOD}'")
        .selectExpr(
            f"nullif(period, '{_UNDATED_PERIOD}') AS month",
            "coalesce(old.runs, 0) AS runs_before",
            "coalesce(new.runs, 0) AS runs_after",
            "coalesce(old.leakage, 0) AS leakage_before",
            "coalesce(new.leakage, 0) AS leakage_after",
            "old.folder IS DISTINCT FROM new.folder AS restated",
        )
    )
