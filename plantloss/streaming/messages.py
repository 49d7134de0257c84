"""Live tables built from the stream of shop-floor terminal messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DecimalType

from plantloss.distributed.skew import join_lookup
from plantloss.functions.aggregates import row_count, total
from plantloss.operators.anomalies import EPSILON
from plantloss.operators.cascade import LOSS_COLUMNS, with_cascade
from plantloss.operators.feed import (
    PROVENANCE_TYPES,
    latest_messages,
    deduplicate_messages,
)
from plantloss.operators.leakage import with_leakage
from plantloss.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    RUN_COLUMN_TYPES,
    STRING,
    VOID_COLUMN,
    build_schema,
)
from plantloss.sources import scratch
from plantloss.sources.keyed_table import KeyedTable, id_range
from plantloss.streaming.live_table import LiveTable

# Running totals use decimals so that retracting a run leaves no floating-point error.
_EXACT_DECIMAL = DecimalType(38, 10)


class MessageLog(LiveTable):
    """A deduplicated log of messages, priced on ingestion, with incomplete messages copied for review.

    The log and review outputs are partitions of the same file sink, so they are always consistent.
    """

    depends_on = ("rates", "cascade")

    _SCHEMA = build_schema(
        message_id=BIGINT,
        production_id=BIGINT,
        revision=INT,
        status=STRING,
        total_leakage=DOUBLE,
        indirect_loss=DOUBLE,
    )

    def read(self) -> DataFrame:
        return self._read_folder("log")

    def for_review(self) -> DataFrame:
        """Return messages missing a date, machine, product or any value required for pricing."""
        return self._read_folder("review")

    def _read_folder(self, name: str) -> DataFrame:
        reader = self.spark.read.schema(f"{self._SCHEMA.toDDL()}, folder string")
        return (
            reader.parquet(self._folder("messages"))
            .filter(F.col("folder") == name)
            .drop("folder")
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        required_columns = [
            "run_date",
            "machine_id",
            "product_id",
            "total_cascade_loss",
        ]
        is_incomplete = " OR ".join(f"{column} IS NULL" for column in required_columns)
        priced_df = with_cascade(
            with_leakage(stream_df, self.settings.rates), self.settings.cascade
        ).selectExpr(
            "message_id",
            "production_id",
            "revision",
            f"CASE WHEN {VOID_COLUMN} THEN 'void' WHEN {is_incomplete} THEN 'incomplete' ELSE 'ok' END AS status",
            f"IF({VOID_COLUMN}, NULL, total_leakage) AS total_leakage",
            f"IF({VOID_COLUMN}, NULL, indirect_loss) AS indirect_loss",
        )
        folder_expr = F.expr(
            "explode(IF(status = 'incomplete', array('log', 'review'), array('log')))"
        )
        messages_df = deduplicate_messages(priced_df).withColumn("folder", folder_expr)
        return (
            messages_df.writeStream.format("parquet")
            .partitionBy("folder")
            .option("path", self._folder("messages"))
        )


class CurrentRuns(LiveTable):
    """The latest revision of each run in the feed, excluding voided runs."""

    @property
    def table(self) -> KeyedTable:
        schema = build_schema(
            production_id=BIGINT, message_id=BIGINT, revision=INT, **RUN_COLUMN_TYPES
        )
        return self._keyed_table(
            "runs", schema, ["production_id"], id_range("production_id")
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        latest_df = latest_messages(stream_df.drop("sent_at"))
        return latest_df.writeStream.outputMode("update").foreachBatch(
            self.table.commit
        )


class CascadeTotals(LiveTable):
    """Loss totals per machine over the latest revision of every run.

    Each run's latest contribution is stored. A micro-batch retracts the old contributions of its runs
    from the totals and adds the new ones, so a correction can move a run to another machine or void it.
    """

    depends_on = ("rates", "cascade")

    @property
    def contributions(self) -> KeyedTable:
        schema = build_schema(
            production_id=BIGINT,
            machine_id=BIGINT,
            **dict.fromkeys(LOSS_COLUMNS, DOUBLE),
        )
        return self._keyed_table(
            "contributions", schema, ["production_id"], id_range("production_id")
        )

    @property
    def table(self) -> KeyedTable:
        schema = build_schema(
            machine_id=BIGINT,
            run_count=BIGINT,
            **dict.fromkeys(LOSS_COLUMNS, _EXACT_DECIMAL),
        )
        return self._keyed_table("machines", schema, ["machine_id"], "machine_id")

    def read(self) -> DataFrame:
        return self.table.read().withColumns(
            {column: F.expr(f"double({column})") for column in LOSS_COLUMNS}
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        priced_df = with_cascade(
            with_leakage(stream_df, self.settings.rates), self.settings.cascade
        )
        latest_df = latest_messages(
            priced_df.select(
                "production_id",
                *PROVENANCE_TYPES,
                VOID_COLUMN,
                "machine_id",
                *LOSS_COLUMNS,
            )
        )
        return latest_df.writeStream.outputMode("update").foreachBatch(self._update)

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        def to_deltas(contributions_df: DataFrame, sign: int) -> DataFrame:
            loss_exprs = [
                f"CAST({sign} * {column} AS {_EXACT_DECIMAL.simpleString()}) AS {column}"
                for column in LOSS_COLUMNS
            ]
            valid_df = contributions_df.filter("machine_id IS NOT NULL")
            return valid_df.selectExpr(
                "machine_id",
                f"{sign}L AS run_count",
                *loss_exprs,
                "true AS has_changed",
            )

        new_df = self.contributions.commit(batch_df, batch_id)
        old_df = self.contributions.read(before=batch_id, near=new_df).join(
            new_df, "production_id", "left_semi"
        )
        deltas_df = to_deltas(old_df, -1).unionByName(
            to_deltas(new_df.filter(f"NOT {VOID_COLUMN}"), 1)
        )
        totals_df = (
            self.table.read(before=batch_id, near=deltas_df)
            .withColumn("has_changed", F.lit(False))
            .unionByName(deltas_df)
            .groupBy("machine_id")
            .agg(
                total("run_count"),
                *map(total, LOSS_COLUMNS),
                F.expr("any(has_changed) AS has_changed"),
            )
        )
        self.table.commit(
            totals_df.filter("has_changed").withColumn(
                VOID_COLUMN, F.expr("run_count = 0")
            ),
            batch_id,
        )


class RejectionAlerts(LiveTable):
    """One alert for each message whose rejection rate exceeds the limit derived from its product's history.

    Limits are joined per micro-batch, because a join inside a stateful stream cannot split a skewed product key.
    """

    @property
    def limits(self) -> KeyedTable:
        schema = build_schema(product_id=BIGINT, rate_limit=DOUBLE)
        return self._keyed_table("limits", schema, ["product_id"], "product_id")

    @property
    def table(self) -> KeyedTable:
        id_column_types = dict.fromkeys(
            ["message_id", "production_id", "machine_id", "product_id"], BIGINT
        )
        schema = build_schema(
            **id_column_types, rejection_rate=DOUBLE, rate_limit=DOUBLE
        )
        return self._keyed_table(
            "alerts", schema, ["message_id"], id_range("message_id")
        )

    def learn_limits(
        self, history_df: DataFrame, min_runs: int = 30, sigmas: float = 3.0
    ) -> None:
        """Store a rejection rate limit for each product with at least ``min_runs`` runs. The stream never updates it."""
        self.limits.replace(
            history_df.dropna(subset=["product_id", "rejection_rate"])
            .groupBy("product_id")
            .agg(
                row_count("runs"),
                F.expr(
                    f"avg(rejection_rate) + {sigmas}D * stddev(rejection_rate) AS rate_limit"
                ),
            )
            .filter(F.col("runs") >= min_runs)
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        if not self.limits.exists():
            raise RuntimeError("learn_limits must run before the first start")
        valid_df = stream_df.filter(f"NOT {VOID_COLUMN}").dropna(
            subset=["product_id", "rejection_rate"]
        )
        readings_df = valid_df.select(
            "message_id", "production_id", "machine_id", "product_id", "rejection_rate"
        )
        return readings_df.writeStream.foreachBatch(self._raise_alerts)

    def _raise_alerts(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch.scope(self.spark):
            batch_df = scratch.materialize(batch_df, "readings", self.spark)
            joined_df = join_lookup(
                batch_df, self.limits.read(near=batch_df), ["product_id"]
            )
            alerts_df = joined_df.filter(
                f"rejection_rate - rate_limit > {EPSILON}D"
            ).distinct()
            existing_alerts_df = self.table.read(before=batch_id, near=alerts_df)
            self.table.commit(
                alerts_df.join(existing_alerts_df, "message_id", "left_anti"), batch_id
            )
