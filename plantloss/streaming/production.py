"""Live tables built from the stream of new production runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from plantloss.functions.aggregates import row_count, total
from plantloss.functions.leakage import leakage_percent
from plantloss.operators.leakage import with_leakage
from plantloss.operators.maintenance import IS_BREAKDOWN
from plantloss.plans.rescoring import ScoreStore
from plantloss.schemas import BIGINT, DATE, DOUBLE, STRING, VOID_COLUMN, build_schema
from plantloss.sources import scratch
from plantloss.sources.keyed_table import KeyedTable
from plantloss.streaming.live_table import LiveTable


class DailyLeakage(LiveTable):
    """Leakage and production cost per day and department. A late run updates the row for its run date."""

    depends_on = ("rates",)

    @property
    def table(self) -> KeyedTable:
        schema = build_schema(
            run_date=DATE,
            department=STRING,
            run_count=BIGINT,
            total_leakage=DOUBLE,
            total_cost=DOUBLE,
        ).add("leakage_pct", DOUBLE)
        return self._keyed_table("days", schema, ["run_date", "department"], "run_date")

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        daily_df = (
            with_leakage(stream_df.filter("run_date IS NOT NULL"), self.settings.rates)
            .groupBy("run_date", "department")
            .agg(
                row_count("run_count"),
                total("total_leakage"),
                total("total_cost", "total_production_cost"),
            )
            .withColumn("leakage_pct", leakage_percent())
        )
        return daily_df.writeStream.outputMode("update").foreachBatch(self.table.commit)


class SlidingDowntime(LiveTable):
    """Run count, breakdowns and downtime per machine over ``window_days``-day windows that slide by one day."""

    window_days = 7

    @property
    def table(self) -> KeyedTable:
        schema = build_schema(
            machine_id=BIGINT,
            window_start=DATE,
            run_count=BIGINT,
            breakdowns=BIGINT,
            downtime_hrs=DOUBLE,
        )
        return self._keyed_table(
            "windows", schema, ["machine_id", "window_start"], "window_start"
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # Date arithmetic, unlike timestamp windows, does not depend on the session's time zone.
        windows_df = (
            stream_df.dropna(subset=["machine_id", "run_date"])
            .withColumn(
                "days_in", F.expr(f"explode(sequence(0, {self.window_days - 1}))")
            )
            .groupBy(
                "machine_id", F.expr("date_sub(run_date, days_in) AS window_start")
            )
            .agg(
                row_count("run_count"),
                row_count("breakdowns", IS_BREAKDOWN),
                total("downtime_hrs"),
            )
        )
        return windows_df.writeStream.outputMode("update").foreachBatch(
            self.table.commit
        )


class BreakdownEpisodes(LiveTable):
    """Breakdowns per machine, sessionized into episodes with gaps of at most ``max_gap_days``.

    Spark's session windows need a watermark to emit updates and would drop late runs. Instead, the stored
    episodes serve as state: each micro-batch merges its breakdown days into the episodes of its machines.
    """

    depends_on = ("rates",)
    max_gap_days = 3

    @property
    def table(self) -> KeyedTable:
        schema = build_schema(
            machine_id=BIGINT,
            first_day=DATE,
            last_day=DATE,
            breakdowns=BIGINT,
            downtime_loss=DOUBLE,
        )
        return self._keyed_table(
            "episodes", schema, ["machine_id", "first_day"], "machine_id"
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        breakdowns_df = stream_df.filter(IS_BREAKDOWN).dropna(
            subset=["machine_id", "run_date"]
        )
        priced_df = with_leakage(breakdowns_df, self.settings.rates).select(
            "machine_id", "run_date", "downtime_leakage"
        )
        return priced_df.writeStream.foreachBatch(self._merge)

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        daily_df = batch_df.groupBy(
            "machine_id",
            F.expr("run_date AS first_day"),
            F.expr("run_date AS last_day"),
        ).agg(
            row_count("breakdowns"),
            total("downtime_loss", "downtime_leakage"),
            F.expr("true AS is_new"),
        )
        with scratch.scope(self.spark):
            daily_df = scratch.materialize(daily_df, "breakdown_days", self.spark)
            stored_df = self.table.read(before=batch_id, near=daily_df).join(
                daily_df, "machine_id", "left_semi"
            )
            self.table.commit(
                self._changes(
                    daily_df.unionByName(stored_df.withColumn("is_new", F.lit(False)))
                ),
                batch_id,
            )

    def _changes(self, intervals_df: DataFrame) -> DataFrame:
        """Return new or updated episodes, plus a tombstone for each stored episode that they supersede.

        A machine has at most two intervals per calendar day, which bounds the size of its window partition.
        """
        machine_window = Window.partitionBy("machine_id").orderBy("first_day", "is_new")
        gap_days = F.datediff(
            "first_day",
            F.max("last_day").over(
                machine_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        return (
            intervals_df.withColumn("opens_episode", gap_days > self.max_gap_days)
            .withColumn("episode", F.count_if("opens_episode").over(machine_window))
            .groupBy("machine_id", "episode")
            .agg(
                F.expr("min(first_day) AS start"),
                F.expr("max(last_day) AS last_day"),
                total("breakdowns"),
                total("downtime_loss"),
                F.expr("any(is_new) AS has_changed"),
                F.expr("collect_list(IF(is_new, NULL, first_day)) AS stored_starts"),
            )
            .filter("has_changed")
            .withColumn(
                "first_day", F.expr("explode(array_union(array(start), stored_starts))")
            )
            .withColumn(VOID_COLUMN, F.expr("first_day != start"))
        )


class PriorityScores(LiveTable):
    """Priority score per run. A new run also rescores the earlier runs of its machine and product."""

    depends_on = ("rates", "scoring")

    @property
    def store(self) -> ScoreStore:
        return ScoreStore(self.spark, self._folder("scores"), self.settings)

    def read(self) -> DataFrame:
        return self.store.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return self.store.as_changes(stream_df).writeStream.foreachBatch(
            self.store.rescore
        )
