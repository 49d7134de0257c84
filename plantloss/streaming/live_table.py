"""Base class for streaming tables that store their checkpoint and output under one location."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from plantloss.config import Settings
from plantloss.sources import files
from plantloss.sources.keyed_table import KeyedTable
from plantloss.sources.pinned_settings import pin_settings

_ROCKSDB_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_stream_start_lock = threading.Lock()


class LiveTable(ABC):
    """A table maintained by a streaming query. Restarting on the same location resumes from the checkpoint.

    Resuming fails if any settings section listed in ``depends_on`` has changed.
    """

    depends_on: tuple[str, ...] = ()

    def __init__(
        self, spark: SparkSession, location: str, settings: Settings = Settings()
    ) -> None:
        self.spark = spark
        self.location = str(location)
        self.settings = settings

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or with ``availableNow`` if none is given.

        Late runs are never dropped, so state never expires. State is stored in RocksDB unless the session
        configures a state store provider.
        """
        writer = self._writer(stream_df).option(
            "checkpointLocation", self._folder("progress")
        )
        pin_settings(
            self.spark,
            self.location,
            **{name: getattr(self.settings, name) for name in self.depends_on},
        )
        with _use_rocksdb_state_store(stream_df.sparkSession):
            return (
                writer.trigger(processingTime=trigger_interval)
                if trigger_interval
                else writer.trigger(availableNow=True)
            ).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the table."""
        self.start(stream_df).awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the stream's transformations and sink. The sink must be idempotent for replayed batches."""

    def _folder(self, name: str) -> str:
        return files.join(self.location, name)

    def _keyed_table(
        self, name: str, schema: StructType, keys: Sequence[str], bucket_by: str
    ) -> KeyedTable:
        return KeyedTable(self.spark, self._folder(name), schema, keys, bucket_by)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply RocksDB defaults for unset state store configs. A query copies them when it starts."""
    with _stream_start_lock:
        unset_keys = [key for key in _ROCKSDB_CONF if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, _ROCKSDB_CONF[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
