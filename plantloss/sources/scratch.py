"""Intermediate results that outlive an executor, kept in the folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from plantloss.sources import files

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_shared_folder_lock = threading.Lock()
_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch folders", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint directory on storage shared by all executors.

    Only local mode, where executors share a disk, may fall back to a local temporary directory.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        current_dir = sc.getCheckpointDir()
        if configured_dir:
            if current_dir is None or not current_dir.startswith(
                files.join(files.qualify_path(spark, configured_dir), "")
            ):
                sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
                )
            temp_dir_uri = Path(tempfile.gettempdir()).as_uri()
            sc.setCheckpointDir(
                files.make_temporary_folder(
                    spark, temp_dir_uri, _make_unique_name("plantloss")
                )
            )
        return sc.getCheckpointDir()


def allocate_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared storage that is deleted when the enclosing ``scope`` or the application exits."""
    folder = files.make_temporary_folder(
        spark, get_shared_folder(spark), _make_unique_name("scratch")
    )
    _add_to_scope(folder)
    return files.join(folder, label)


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit, so they do not accumulate in long-running jobs and streams."""
    folders: list[str] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            files.remove_temporary_folder(spark, folder)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage. The result is valid until the enclosing ``scope`` exits."""
    get_shared_folder(df.sparkSession)
    checkpointed_df, folder = files.make_checkpoint(df)
    _add_to_scope(folder)
    return checkpointed_df


def materialize_with_cleanup(
    spark: SparkSession, label: str, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn``, then delete any intermediate scratch data it created."""
    path = allocate_scratch_path(spark, label)
    with scope(spark):
        df = build_fn()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize(
    df: DataFrame, label: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` to scratch storage as Parquet and read it back, optionally in a different session.

    Unlike a checkpoint, the result supports column pruning and has accurate size statistics. When joined
    to a large table, it is broadcast only if it is below Spark's broadcast threshold. Otherwise both sides
    are shuffled, which allows adaptive query execution to split skewed partitions.
    """
    spark = spark or df.sparkSession
    path = allocate_scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _add_to_scope(folder: str) -> None:
    if (folders := _scoped_folders.get()) is not None:
        folders.append(folder)


def _make_unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"
