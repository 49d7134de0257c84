"""A persisted production table that applies inserts, updates and deletes from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantloss.operators import feed
from plantloss.schemas import BIGINT, RUN_COLUMN_TYPES, build_schema
from plantloss.sources.keyed_table import KeyedTable, id_range


class ProductionStore:
    """Stores the latest revision of each run. Merges are atomic and write only the changed runs."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        schema = build_schema(
            production_id=BIGINT, **feed.PROVENANCE_TYPES, **RUN_COLUMN_TYPES
        )
        self.table = KeyedTable(
            spark, location, schema, ["production_id"], id_range("production_id")
        )

    def exists(self) -> bool:
        return self.table.exists()

    def load(self, runs: DataFrame) -> None:
        """Overwrite the store with a full snapshot of the production table."""
        self.table.replace(feed.with_default_provenance(runs))

    def apply(self, messages: DataFrame) -> DataFrame:
        """Merge messages and return those that were applied.

        Deletes are kept as tombstones, so a duplicate or stale message has no effect, even in a later merge.
        """
        return self.table.commit(
            feed.newer_messages(messages, self.table.read_with_voids(near=messages))
        )

    def read(self) -> DataFrame:
        """Return the current runs. ``revision`` is null for runs that no message has modified."""
        return self.table.read().drop("message_id")
