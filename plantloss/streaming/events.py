"""Live tables built from the stream of machine loss events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import TimestampNTZType

from plantloss.distributed.skew import join_lookup
from plantloss.operators.onsets import PROMPT_MINUTES, cascade_alerts
from plantloss.schemas import BIGINT, STRING, VOID_COLUMN, build_schema
from plantloss.sources import scratch
from plantloss.sources.keyed_table import KeyedTable, id_range
from plantloss.streaming.live_table import LiveTable

_TIMESTAMP_NTZ = TimestampNTZType()
_EVENT_STARTS_SCHEMA = build_schema(
    production_id=BIGINT, measure=STRING, started_at=_TIMESTAMP_NTZ
)
_ALERTS_SCHEMA = build_schema(
    production_id=BIGINT,
    cause=STRING,
    effect=STRING,
    cause_at=_TIMESTAMP_NTZ,
    effect_at=_TIMESTAMP_NTZ,
    firings=BIGINT,
)


class CascadeAlerts(LiveTable):
    """One alert per run and cascade rule, raised as soon as the effect follows the cause within ``within_minutes``.

    A stream-stream self-join would need a watermark and would produce every pair of events from a noisy sensor, so
    the deduplicated event starts are stored instead. Each micro-batch recomputes the alerts for its runs and upserts
    the new or changed ones. Late events therefore always count, whether they are the cause or the effect.
    """

    depends_on = ("cascade",)
    within_minutes = PROMPT_MINUTES

    @property
    def starts(self) -> KeyedTable:
        return self._keyed_table(
            "starts",
            _EVENT_STARTS_SCHEMA,
            _EVENT_STARTS_SCHEMA.names,
            id_range("production_id"),
        )

    @property
    def table(self) -> KeyedTable:
        return self._keyed_table(
            "alerts",
            _ALERTS_SCHEMA,
            ["production_id", "cause", "effect"],
            id_range("production_id"),
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        rule_measures = sorted(
            {
                measure
                for rule in self.settings.cascade.rules
                for measure in (rule.cause, rule.effect)
            }
        )
        starts_df = (
            stream_df.dropna()
            .filter(F.col("measure").isin(rule_measures))
            .select(*_EVENT_STARTS_SCHEMA.names)
        )
        return starts_df.writeStream.foreachBatch(self._revise)

    def _revise(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch.scope(self.spark):
            starts_df = new_starts_df = self.starts.commit(
                batch_df.distinct(), batch_id
            ).drop(VOID_COLUMN)
            if batch_id > 0:
                run_ids_df = scratch.materialize(
                    new_starts_df.select("production_id").distinct(), "touched_runs"
                )
                stored_starts_df = join_lookup(
                    self.starts.read(before=batch_id + 1, near=run_ids_df),
                    run_ids_df,
                    ["production_id"],
                    "left_semi",
                )
                starts_df = scratch.materialize(stored_starts_df, "starts")
            alerts_df = cascade_alerts(
                starts_df, self.settings.cascade.rules, self.within_minutes
            )
            existing_alerts_df = self.table.read(before=batch_id, near=new_starts_df)
            self.table.commit(
                alerts_df.join(existing_alerts_df, _ALERTS_SCHEMA.names, "left_anti"),
                batch_id,
            )
