"""Update stored priority scores incrementally as runs change, without rescoring the full table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantloss.config import Settings
from plantloss.distributed.skew import join_lookup
from plantloss.operators import feed
from plantloss.operators.leakage import with_leakage
from plantloss.operators.priority import with_priority
from plantloss.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    MACHINE_PRODUCT_KEY,
    STRING,
    VOID_COLUMN,
    build_schema,
)
from plantloss.sources import files, scratch
from plantloss.sources.keyed_table import KeyedTable, id_range
from plantloss.sources.pinned_settings import pin_settings

_INPUT_TYPES = {
    "production_id": BIGINT,
    "machine_id": BIGINT,
    "product_id": BIGINT,
    "run_date": DATE,
    "downtime_reason": STRING,
    "total_leakage": DOUBLE,
    **feed.PROVENANCE_TYPES,
}

# Each row also stores its previous score and level, so reporting an update's changes needs no second table scan.
_OLD_SCORE_EXPRS = ["priority_score AS old_score", "priority_level AS old_level"]
_NULL_OLD_SCORE_EXPRS = ["double(NULL) AS old_score", "string(NULL) AS old_level"]
_SCHEMA = build_schema(
    **_INPUT_TYPES,
    priority_score=DOUBLE,
    priority_level=STRING,
    old_score=DOUBLE,
    old_level=STRING,
)
_RUN_INDEX_SCHEMA = build_schema(
    production_id=BIGINT, machine_id=BIGINT, product_id=BIGINT, **feed.PROVENANCE_TYPES
)


class ScoreStore:
    """Stores each run's priority together with its scoring inputs.

    A score depends only on runs with the same machine and product, so a change rescores the run's
    old and new machine-product pairs and writes only the rows that changed.

    Scores are bucketed by pair. A narrow secondary index maps each run id to its pair, so an update reads little more
    than the runs of the affected pairs. The index is committed last and determines the current version.
    The rates and scoring settings are pinned when the store is created, and different ones are rejected.
    """

    def __init__(
        self, spark: SparkSession, location: str, settings: Settings = Settings()
    ) -> None:
        self.spark = spark
        self.location = str(location)
        self.settings = settings
        scores_path, index_path = (
            files.join(location, name) for name in ("by_pair", "by_run")
        )
        self.scores = KeyedTable(
            spark,
            scores_path,
            _SCHEMA,
            [*MACHINE_PRODUCT_KEY, "production_id"],
            ", ".join(MACHINE_PRODUCT_KEY),
        )
        self.whereabouts = KeyedTable(
            spark,
            index_path,
            _RUN_INDEX_SCHEMA,
            ["production_id"],
            id_range("production_id"),
        )

    def exists(self) -> bool:
        return self.whereabouts.exists()

    def load(self, runs: DataFrame) -> None:
        """Rebuild the store by scoring a full snapshot of the production table."""
        self._pin_settings()
        version = self.whereabouts.next_version()
        with scratch.scope(self.spark):
            self.whereabouts.replace(
                self.scores.replace(self._score_alone(self.as_changes(runs)), version),
                version,
            )

    def apply(self, messages: DataFrame) -> DataFrame:
        """Apply change feed messages and return the runs that were added, removed or changed priority level."""
        changes = feed.newer_messages(
            self._inputs(messages), self.whereabouts.read_with_voids(near=messages)
        )
        change_type_expr = f"""
            CASE
                WHEN old_score IS NULL THEN IF({VOID_COLUMN}, NULL, 'added')
                WHEN {VOID_COLUMN} THEN 'removed'
                WHEN old_level IS DISTINCT FROM priority_level THEN 'relevelled'
            END AS change_type"""
        return (
            self.rescore(changes, self.whereabouts.next_version())
            .selectExpr(
                "production_id",
                change_type_expr,
                "old_level",
                "priority_level AS new_level",
                "priority_score AS new_score",
            )
            .filter("change_type IS NOT NULL")
        )

    def read(self) -> DataFrame:
        """Return the priority score and level of every current run."""
        scores = self.scores.read(before=self.whereabouts.next_version())
        return scores.select("production_id", "priority_score", "priority_level")

    def as_changes(self, runs: DataFrame) -> DataFrame:
        """Convert a batch or stream of new runs to the change records that ``rescore`` expects."""
        return self._inputs(feed.with_default_provenance(runs))

    def rescore(self, changes: DataFrame, version: int) -> DataFrame:
        """Upsert the changed runs and any runs whose score changes as a result. Idempotent for a given version."""
        self._pin_settings()
        with scratch.scope(self.spark):
            changes = scratch.materialize(changes, "changed_runs", self.spark)
            scored = (
                self._score_alone(changes)
                if version == 0
                else self._score_with_stored(changes, version)
            )
            committed = self.scores.commit(scored, version)
            self.whereabouts.commit(changes, version)
            return committed

    def _pin_settings(self) -> None:
        pin_settings(
            self.spark,
            self.location,
            rates=self.settings.rates,
            scoring=self.settings.scoring,
        )

    def _inputs(self, records: DataFrame) -> DataFrame:
        """Select the scoring inputs. Non-preventable downtime reasons all score the same, so their free text is nulled."""
        reason = F.col("downtime_reason")
        preventable_reason = F.when(
            reason.isin(*self.settings.scoring.preventable_reasons), reason
        )
        records_with_leakage = with_leakage(records, self.settings.rates)
        return records_with_leakage.withColumn(
            "downtime_reason", preventable_reason
        ).select(*_INPUT_TYPES, VOID_COLUMN)

    def _score(self, df: DataFrame) -> DataFrame:
        scored = with_priority(
            df.filter(f"NOT {VOID_COLUMN}"), self.settings.scoring, keep=df.columns
        )
        return scored.unionByName(df.filter(VOID_COLUMN), allowMissingColumns=True)

    def _score_alone(self, changes: DataFrame) -> DataFrame:
        return self._score(changes).selectExpr("*", *_NULL_OLD_SCORE_EXPRS)

    def _score_with_stored(self, changes: DataFrame, version: int) -> DataFrame:
        old_index_rows = self.whereabouts.read(before=version, near=changes).join(
            changes, "production_id", "left_semi"
        )
        affected_pairs = (
            old_index_rows.select(*MACHINE_PRODUCT_KEY)
            .union(changes.filter(f"NOT {VOID_COLUMN}").select(*MACHINE_PRODUCT_KEY))
            .distinct()
        )
        affected_pairs = scratch.materialize(affected_pairs, "changed_pairs")
        stored_scores = join_lookup(
            self.scores.read(before=version, near=affected_pairs),
            affected_pairs,
            MACHINE_PRODUCT_KEY,
            "left_semi",
        )
        struct_fields = ", ".join(
            name for name in _INPUT_TYPES if name != "production_id"
        )
        old_runs = stored_scores.selectExpr(
            "production_id",
            *_OLD_SCORE_EXPRS,
            f"struct({struct_fields}, false AS {VOID_COLUMN}) AS old",
        )
        new_runs = changes.selectExpr(
            "production_id", f"struct({struct_fields}, {VOID_COLUMN}) AS new"
        )
        affected_runs = scratch.materialize(
            old_runs.join(new_runs, "production_id", "full"), "affected_runs"
        )

        current_runs = affected_runs.withColumn("run", F.coalesce("new", "old")).filter(
            f"NOT run.{VOID_COLUMN}"
        )
        current_runs = current_runs.selectExpr(
            "production_id",
            "run.*",
            "old_score",
            "old_level",
            "new IS NULL AS is_bystander",
        )
        has_changed = "NOT is_bystander OR priority_score != old_score"
        rescored = with_priority(
            current_runs, self.settings.scoring, keep=current_runs.columns
        ).filter(has_changed)
        # Write a tombstone under the pair a run leaves. It carries the old score only if the run was deleted, not moved.
        stays_in_pair = " AND ".join(
            [
                f"NOT new.{VOID_COLUMN}",
                *(f"old.{key} <=> new.{key}" for key in MACHINE_PRODUCT_KEY),
            ]
        )
        tombstones = affected_runs.filter(
            f"old IS NOT NULL AND new IS NOT NULL AND NOT ({stays_in_pair})"
        ).selectExpr(
            "production_id",
            *(f"old.{key}" for key in MACHINE_PRODUCT_KEY),
            f"true AS {VOID_COLUMN}",
            f"IF(new.{VOID_COLUMN}, old_score, NULL) AS old_score",
            "old_level",
        )
        return rescored.unionByName(tombstones, allowMissingColumns=True)
