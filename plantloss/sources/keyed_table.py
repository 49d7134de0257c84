"""Upserts and deletes on plain Parquet, for tables maintained incrementally by batch and streaming jobs."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from heapq import nlargest
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from plantloss.schemas import (
    BIGINT,
    BOOLEAN,
    INT,
    STRING,
    VOID_COLUMN,
    SchemaError,
    conform_to_schema,
    build_schema,
)
from plantloss.sources import files

_MAX_BUCKETS = 4096
_IDS_PER_RANGE = 1 << 12

# Keep row groups and pages small, since they are the units of data skipping for lookups.
_FILE_LAYOUT = {"parquet.block.size": 8 << 20, "parquet.page.row.count.limit": 2000}
# A lookup with more than one cell per this many stored bytes would touch most pages, so it scans whole buckets instead.
_BYTES_PER_CELL = 64 << 10
_MAX_CELLS = 50_000
_MAX_CELL_RANGES = 64

# A bucket's layers as (commit name, size in bytes), oldest first.
_Layers = list[tuple[str, int]]


class _Manifest(NamedTuple):
    bucket_count: int
    buckets: dict[int, _Layers]


def id_range(column: str) -> str:
    """Return a ``bucket_by`` expression for mostly increasing IDs, so that a batch of new IDs touches few buckets."""
    return f"{column} DIV {_IDS_PER_RANGE}"


class KeyedTable:
    """A single-writer, hash-bucketed, merge-on-read table. Each bucket consists of a few layers of changed rows.

    A commit appends a layer to each affected bucket and becomes visible when its manifest is published, so a crash
    leaves either the old or the new version. A bucket with too many layers compacts its small ones; a large layer is
    included only once the newer layers total half its size. Files are never overwritten or deleted;
    ``superseded_folders`` lists the directories that a retention policy may remove.

    ``bucket_by`` is a SQL expression over the key columns, and rows with the same value form a *cell*. Files are sorted
    by cell, so a lookup opens only the buckets containing its keys and uses Parquet statistics to skip nearly all of
    their data. The bucket count is the number of shuffle partitions at the first commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        bucket_by: str | None = None,
        max_layers: int = 8,
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self.keys = list(keys)
        self._bucket_by = bucket_by or ", ".join(keys)
        self._max_layers = max_layers
        self._stored_schema = StructType([*schema, StructField(VOID_COLUMN, BOOLEAN)])

    def exists(self) -> bool:
        return bool(self._attempts(0))

    def next_version(self) -> int:
        """Return the next version, or 0 for a new table. Versions are contiguous, so binary search avoids a listing."""
        bound = 1
        while self._attempts(bound - 1):
            bound *= 2
        return bisect_left(
            range(bound - 1),
            True,
            bound // 2,
            key=lambda version: not self._attempts(version),
        )

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read non-deleted rows from the latest snapshot, or from the one preceding version ``before``.

        ``near`` prunes the scan to the cells of its rows on a best-effort basis; other rows may also be returned.
        """
        return (
            self.read_with_voids(before, near)
            .filter(f"NOT {VOID_COLUMN}")
            .drop(VOID_COLUMN)
        )

    def read_with_voids(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row for each key, including tombstones."""
        count, buckets = self._manifest(
            self.next_version() if before is None else before
        )
        if near is None or not buckets:
            return self._merged(buckets)
        stored_bytes = sum(size for layers in buckets.values() for _, size in layers)
        max_cells = min(
            max(stored_bytes // _BYTES_PER_CELL, _MAX_CELL_RANGES), _MAX_CELLS
        )
        lookup_df = near.selectExpr(*self._place(count))
        cells = lookup_df.distinct().take(max_cells + 1)
        bucket_ids, has_all_cells = {row.bucket for row in cells}, len(
            cells
        ) <= max_cells
        if not has_all_cells and buckets.keys() - bucket_ids:
            bucket_ids = {
                row.bucket for row in lookup_df.select("bucket").distinct().collect()
            }
        buckets_to_scan = {
            bucket: layers for bucket, layers in buckets.items() if bucket in bucket_ids
        }
        return self._merged(
            buckets_to_scan,
            (
                _build_cell_filter([row.cell for row in cells])
                if has_all_cells and cells
                else "true"
            ),
        )

    def replace(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Replace the table's contents with ``rows`` and return them as read back from storage."""
        return self._commit(
            rows, self.next_version() if version is None else version, self._manifest(0)
        )

    def commit(self, changes_df: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert changes, deleting keys marked ``is_void``, and return the changes as read back from storage.

        ``changes_df`` must have at most one row per key. Streaming jobs pass their batch ID as the version, so a
        replayed batch supersedes its previous attempt.
        """
        version = self.next_version() if version is None else version
        return self._commit(changes_df, version, self._manifest(version))

    def compact(self) -> None:
        """Compact each bucket into a single layer, so that reads no longer need a join."""
        if version := self.next_version():
            count, buckets = self._manifest(version)
            self._publish(
                version - 1,
                count,
                buckets,
                {b: 0 for b, layers in buckets.items() if len(layers) > 1},
            )

    def superseded_folders(self) -> list[str]:
        """List directories not needed by the current version or a replay of its commit, including aborted writes."""
        latest_version = max(self.next_version() - 1, 0)
        manifests = (
            self._manifest(before) for before in (latest_version, self.next_version())
        )
        referenced_dirs = {
            folder
            for manifest in manifests
            for folder in self._folders(manifest.buckets)
        }
        names = files.list_names(self.spark, self.path)
        commit_dirs = [
            files.join(self.path, name)
            for name in names
            if "commit=" < name < f"commit={latest_version:012d}"
        ]
        layer_dirs = [
            files.join(commit, name)
            for commit in commit_dirs
            for name in files.list_names(self.spark, commit)
        ]
        return sorted(
            {
                folder
                for folder in layer_dirs
                if folder.rpartition("/")[2].startswith("bucket=")
            }
            - referenced_dirs
        )

    def _commit(
        self, changes_df: DataFrame, version: int, manifest: _Manifest
    ) -> DataFrame:
        count, buckets = manifest
        new_layers = self._write(changes_df, f"{version:012d}-changes", count)
        buckets |= {
            bucket: buckets.get(bucket, []) + layers
            for bucket, layers in new_layers.items()
        }
        compact_from = {
            b: _find_compaction_start(buckets[b])
            for b in new_layers
            if len(buckets[b]) > self._max_layers
        }
        self._publish(version, count, buckets, compact_from)
        return self._merged(new_layers)

    def _publish(
        self,
        version: int,
        count: int,
        buckets: dict[int, _Layers],
        compact_from: Mapping[int, int],
    ) -> None:
        """Compact each bucket in ``compact_from`` from its given layer index, then write the ``version`` manifest."""
        if compact_from:
            merged_df = self._merged(
                {
                    bucket: buckets[bucket][start:]
                    for bucket, start in compact_from.items()
                }
            )
            compacted = self._write(merged_df, f"{version:012d}-merged", count)
            buckets |= {
                bucket: buckets[bucket][:start] + compacted[bucket]
                for bucket, start in compact_from.items()
            }
        path = files.join(
            self._version_folder(version), f"{len(self._attempts(version)):06d}.json"
        )
        manifest = {
            "bucket_by": self._bucket_by,
            "bucket_count": count,
            "buckets": buckets,
        }
        files.write_bytes_atomically(self.spark, path, json.dumps(manifest).encode())

    def _manifest(self, before: int) -> _Manifest:
        if before == 0:
            return _Manifest(
                min(
                    int(self.spark.conf.get("spark.sql.shuffle.partitions")),
                    _MAX_BUCKETS,
                ),
                {},
            )
        if not (attempts := self._attempts(before - 1)):
            raise FileNotFoundError(f"{self.path} has no version {before - 1}")
        manifest = json.loads(
            files.read_bytes(
                self.spark, files.join(self._version_folder(before - 1), max(attempts))
            )
        )
        if manifest.get("bucket_by") != self._bucket_by:
            raise SchemaError(
                f"{self.path} is not laid out by {self._bucket_by}; build it anew in another folder"
            )
        return _Manifest(
            manifest["bucket_count"],
            {int(bucket): layers for bucket, layers in manifest["buckets"].items()},
        )

    def _attempts(self, version: int) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, self._version_folder(version))
            if name.endswith(".json")
        ]

    def _version_folder(self, version: int) -> str:
        return files.join(self.path, "_versions", str(version))

    def _place(self, count: int) -> list[str]:
        """Return SQL expressions for a row's ``bucket`` and ``cell``. Buckets have disjoint ranges of cell IDs."""
        hash_expr = f"xxhash64({self._bucket_by})"
        bucket = f"pmod({hash_expr}, {count})"
        return [
            f"int({bucket}) AS bucket",
            f"shiftleft({bucket}, 48) | shiftrightunsigned({hash_expr}, 16) AS cell",
        ]

    def _folders(self, buckets: Mapping[int, _Layers]) -> list[str]:
        names = [
            f"commit={commit}/bucket={bucket}"
            for bucket, layers in buckets.items()
            for commit, _ in layers
        ]
        return [files.join(self.path, name) for name in names]

    def _merged(
        self, buckets: Mapping[int, _Layers], cell_filter: str = "true"
    ) -> DataFrame:
        """Return the latest row per key in these layers. Base layers, which hold most rows, are never aggregated."""
        base_df = self._scan(
            self._folders({bucket: layers[:1] for bucket, layers in buckets.items()})
        ).filter(cell_filter)
        max_depth = max(map(len, buckets.values()), default=0)
        columns = self._stored_schema.names
        if max_depth <= 1:
            return base_df.selectExpr(*columns)
        changes_df = self._scan(
            self._folders({bucket: layers[1:] for bucket, layers in buckets.items()})
        ).filter(cell_filter)
        if max_depth > 2:
            latest_row = F.expr(
                f"max_by(struct({', '.join(columns)}), commit) AS latest"
            )
            changes_df = (
                changes_df.groupBy(*self.keys).agg(latest_row).select("latest.*")
            )
        join_condition = F.expr(
            " AND ".join(f"old.{key} <=> new.{key}" for key in self.keys)
        )
        unchanged_df = base_df.alias("old").join(
            changes_df.alias("new"), join_condition, "left_anti"
        )
        return unchanged_df.selectExpr(*columns).union(changes_df.selectExpr(*columns))

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        schema = StructType(
            [
                *self._stored_schema,
                *build_schema(cell=BIGINT, commit=STRING, bucket=INT),
            ]
        )
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def _write(self, rows: DataFrame, label: str, count: int) -> dict[int, _Layers]:
        """Write rows under a commit name that sorts after all earlier ones, and return each bucket's new layer."""
        if VOID_COLUMN not in rows.columns:
            rows = rows.withColumn(VOID_COLUMN, F.lit(False))
        commit = f"{label}-{uuid.uuid4().hex[:12]}"
        commit_dir = files.join(self.path, f"commit={commit}")
        bucketed_df = conform_to_schema(
            rows, self._stored_schema, self.path
        ).selectExpr("*", *self._place(count))
        # Rebalancing writes a small bucket as a single file and splits a large one across tasks.
        sorted_df = bucketed_df.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", "cell"
        )
        sorted_df.write.options(**_FILE_LAYOUT).partitionBy("bucket").parquet(
            commit_dir
        )
        sizes = files.get_subfolder_sizes(self.spark, commit_dir)
        return {
            int(name.removeprefix("bucket=")): [(commit, size)]
            for name, size in sizes.items()
        }


def _build_cell_filter(cells: Sequence[int]) -> str:
    """Build a SQL predicate that matches exactly these cells.

    Parquet checks a long IN list against each row group's dictionary, but page skipping requires range predicates.
    The cells are therefore also covered by a few ranges, split at the widest gaps.
    """
    cells = sorted(cells)
    split_indices = nlargest(
        _MAX_CELL_RANGES - 1,
        range(1, len(cells)),
        key=lambda i: cells[i] - cells[i - 1],
    )
    bounds = pairwise([0, *sorted(split_indices), len(cells)])
    range_filter = " OR ".join(
        f"cell BETWEEN {cells[start]} AND {cells[end - 1]}" for start, end in bounds
    )
    return f"cell IN ({', '.join(map(str, cells))}) AND ({range_filter})"


def _find_compaction_start(layers: _Layers) -> int:
    """Return the index of the oldest layer whose newer layers total at least half its size.

    The last two layers are always compacted.
    """
    sizes = [size for _, size in layers]
    return next(
        (i for i, size in enumerate(sizes) if size <= 2 * sum(sizes[i + 1 :])),
        len(sizes) - 2,
    )
