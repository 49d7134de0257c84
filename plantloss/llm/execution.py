"""Execution helpers for the corpus operators: NumPy processing of bounded batches, and materialization between steps."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plantloss.llm import arrays
from plantloss.sources import files, scratch

ColumnArrays = Mapping[str, object]

# Approximate amount of text that a task processes at a time. A longer document gets its own slice.
SLICE_BYTES = 4 << 20

# A join's hash table cannot spill, and takes up to about ten times the stored size of its rows.
_HASHED_BYTES_PER_TASK = 16 << 20

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shuffle_cleanup_lock = threading.Lock()
_running_steps: Counter[SparkSession] = Counter()
_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def materialize(
    spark: SparkSession, label: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Run a step eagerly and write its result to shared storage, so that it survives executor loss.

    The step's intermediate tables and shuffle files are cleaned up, so a job's peak disk usage is that
    of its largest step rather than the sum of all steps.
    """
    with _shuffle_cleanup_enabled(spark):
        return scratch.materialize_with_cleanup(spark, label, build)


def store(rows: DataFrame, label: str) -> DataFrame:
    """Call ``materialize`` for a step that consists of a single query."""
    return materialize(rows.sparkSession, label, lambda: rows)


def hint_shuffle_hash_if_small(rows: DataFrame) -> DataFrame:
    """Hint a shuffle hash join with ``rows`` as the build side, but only if each partition fits in memory.

    The size estimate is that of the underlying materialized table. Larger tables fall back to a sort-merge join.
    """
    size_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.hint("shuffle_hash")
        if size_bytes <= n_partitions * _HASHED_BYTES_PER_TASK
        else rows
    )


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnArrays]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield arrays keyed by the column names in ``schema``."""
    ship_library(rows.sparkSession)
    arrow_schema = arrow_layout(schema)
    return rows.mapInArrow(
        lambda batches: (
            to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def with_computed_columns(
    rows: DataFrame,
    column: str,
    compute: Callable[[pa.Array], ColumnArrays],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, computed from slices of a string or binary column.

    Existing columns with the same names are replaced.
    """
    new_fields = StructType.fromDDL(schema)
    passthrough_fields = [
        field for field in rows.schema if field.name.lower() not in new_fields.names
    ]

    def add_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        for batch in slices(batches, column, slice_bytes):
            yield {
                **{field.name: batch[field.name] for field in passthrough_fields},
                **compute(batch[column]),
            }

    return map_batches(
        rows, add_columns, StructType([*passthrough_fields, *new_fields])
    )


def slices(
    batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices that each hold about ``slice_bytes`` of data in ``column``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + 1
        for start, end in pairwise(
            arrays.run_offsets(arrays.lengths_to_offsets(sizes)[:-1] // slice_bytes)
        ):
            yield batch.slice(start, end - start)


def arrow_layout(schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def to_record_batch(columns: ColumnArrays, arrow_schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from named Arrow arrays, NumPy arrays or lists, cast to the schema's exact types."""
    return pa.record_batch(
        [_to_arrow_array(columns[field.name], field.type) for field in arrow_schema],
        schema=arrow_schema,
    )


def ship_library(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, so that it need not be installed on them."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        name = f"{package_dir.name}-{uuid.uuid4().hex}"
        path = files.join(
            files.make_temporary_folder(spark, scratch.get_shared_folder(spark), name),
            f"{name}.zip",
        )
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


def _to_arrow_array(values: object, kind: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    elif isinstance(values, np.ndarray):
        values = pa.array(values)
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup while any of the session's steps is running, unless it is explicitly configured."""
    with _shuffle_cleanup_lock:
        manages_config = (
            spark in _running_steps or spark.conf.get(_FREE_SHUFFLES, None) is None
        )
        if manages_config:
            _running_steps[spark] += 1
            spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            if manages_config:
                _running_steps[spark] -= 1
                if not _running_steps[spark]:
                    del _running_steps[spark]
                    spark.conf.unset(_FREE_SHUFFLES)
