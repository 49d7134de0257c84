"""Process the change feed from shop-floor terminals. Each message inserts, updates or voids one run.

Messages for the same run are ordered by revision, then by message id, and the highest takes precedence.
Terminal timestamps and arrival order are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantloss.schemas import BIGINT, INT, VOID_COLUMN

# Columns identifying the last message applied to a stored run. Both are null if no message has been applied.
PROVENANCE_TYPES = {"revision": INT, "message_id": BIGINT}
_PRECEDENCE_SQL = "struct(revision, message_id)"


def with_default_provenance(runs: DataFrame) -> DataFrame:
    """Conform fact table runs to the message schema, with null provenance so that any real message supersedes them."""
    null_provenance = {
        name: F.lit(None).cast(data_type)
        for name, data_type in PROVENANCE_TYPES.items()
    }
    return runs.withColumns({**null_provenance, VOID_COLUMN: F.lit(False)})


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``message_id``, with no watermark, so that arbitrarily late redeliveries are dropped.

    Spark's streaming deduplication shuffles every copy to one task, so each Arrow batch is deduplicated locally first.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["message_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return messages.mapInArrow(deduplicate_batches, messages.schema).dropDuplicates(
        ["message_id"]
    )


def latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message for each run, from a table or a stream.

    Partial aggregation drops superseded messages before the shuffle.
    """
    payload_sql = ", ".join(
        column for column in messages.columns if column != "production_id"
    )
    latest = F.expr(f"max_by(struct({payload_sql}), {_PRECEDENCE_SQL}) AS latest")
    return (
        messages.groupBy("production_id")
        .agg(latest)
        .select("production_id", "latest.*")
    )


def newer_messages(messages: DataFrame, stored_runs: DataFrame) -> DataFrame:
    """Return each run's latest message if it is newer than the stored version. ``stored_runs`` must include voided runs."""
    applied_versions = stored_runs.filter("revision IS NOT NULL").selectExpr(
        "production_id", f"{_PRECEDENCE_SQL} AS applied"
    )
    return (
        latest_messages(messages)
        .join(applied_versions, "production_id", "left")
        .filter(f"applied IS NULL OR {_PRECEDENCE_SQL} > applied")
        .drop("applied")
    )
