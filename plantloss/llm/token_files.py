"""Store a corpus's token ids in entropy-coded files that any number of tasks can decode in parallel.

A token folder contains ``shards/*.rans`` and a Parquet table ``index`` with one row per block. The shard layout is::

    magic      8 bytes
    frame      the frequency table shared by all blocks in the shard
    frame ...  blocks: the document count, the document ids and lengths, then the rANS stream of their tokens

A frame is the payload's length and CRC-32, followed by the payload. All numbers are little-endian. Blocks contain whole
documents and depend only on the frequency table. The index is written last and all reads go through it, so partial
output from an aborted job and orphaned shards from a lost executor are never read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantloss.distributed.ordering import compute_running_totals
from plantloss.llm import arrays, rans
from plantloss.llm.documents import text_or_empty
from plantloss.llm.execution import ColumnArrays, map_batches, slices, store
from plantloss.llm.tokenizing import Encoder, distributed_encoder, append_end_id
from plantloss.sources import files, scratch

_MAGIC = b"TOKRANS1"
_FRAME_HEADER = struct.Struct("<QI")
_COUNT_STRUCT = struct.Struct("<I")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_BLOCK_SCHEMA = "id_range int, block long, shard string, offset long, n_documents long, n_tokens long, n_bytes long"
_INDEX_SCHEMA = "shard string, offset long, n_documents long, n_tokens long, n_bytes long, start long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, token_ids binary"

_Block = tuple[np.ndarray, np.ndarray]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | Path,
    end_id: int,
    block_tokens: int = 2 << 20,
    shard_tokens: int = 12 << 20,
) -> None:
    """Tokenize each document, append ``end_id`` and write the token ids to a new folder in ascending ``doc_id`` order.

    A null or empty text produces only ``end_id``. Null ``doc_id`` values sort first, and ties are broken by text.
    The texts are shuffled once; each task keeps one shard's token ids in memory at a time, at four bytes per token.
    """
    spark = docs.sparkSession
    if files.exists(spark, files.join(folder, "index", "_SUCCESS")):
        raise FileExistsError(f"{folder} already holds token files")
    encode = distributed_encoder(spark, tokenizer_file)
    shards_dir = files.qualify_path(spark, files.join(folder, "shards"))
    _check_writable(shards_dir)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        partition_id = TaskContext.get().partitionId()
        blocks_written = 0
        for blocks in _group_into_shards(
            _encode_blocks(batches, encode, end_id, block_tokens), shard_tokens
        ):
            shard_name = f"part-{partition_id:06d}-{blocks_written:06d}-{uuid.uuid4().hex[:12]}.rans"
            offsets = _write_shard(files.join(shards_dir, shard_name), blocks)
            yield {
                "id_range": [partition_id] * len(blocks),
                "block": blocks_written + np.arange(len(blocks)),
                "shard": [shard_name] * len(blocks),
                "offset": offsets[:-1],
                "n_documents": [len(documents) for documents, _ in blocks],
                "n_tokens": [len(ids) for _, ids in blocks],
                "n_bytes": np.diff(offsets),
            }
            blocks_written += len(blocks)
            blocks.clear()

    texts_df = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    with scratch.scope(spark):
        blocks_df = store(
            map_batches(sorted_df, write_shards, _BLOCK_SCHEMA), "token_blocks"
        )
        index_df = compute_running_totals(
            blocks_df, ["id_range", "block"], through="n_tokens"
        ).rows
        index_df = index_df.withColumn("start", F.expr("through - n_tokens")).drop(
            "id_range", "block", "through"
        )
        index_df.write.parquet(files.join(folder, "index"))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: one row per block with its location, size and global token offset (``start``)."""
    if not files.exists(spark, files.join(folder, "index", "_SUCCESS")):
        raise FileNotFoundError(f"{folder} holds no finished token files")
    return spark.read.schema(_INDEX_SCHEMA).parquet(files.join(folder, "index"))


def read_token_files(
    spark: SparkSession, folder: str, start: int = 0, end: int = 2**62
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    ``start`` and ``end`` select the documents that begin in that range of token offsets. Only the overlapping blocks
    are fetched, and decoding starts at the nearest checkpoint. A corrupt file fails the read.
    """
    shards_dir = files.qualify_path(spark, files.join(folder, "shards"))

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        for batch in batches:
            for block in batch.to_pylist():
                yield _read_block(
                    files.join(shards_dir, block["shard"]),
                    block["offset"],
                    block["start"],
                    start,
                    end,
                )

    blocks_df = read_index(spark, folder).filter(
        (F.col("start") < end) & (F.expr("start + n_tokens") > start)
    )
    # Each index row represents megabytes of data to decode, so the index's small size must not determine parallelism.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return map_batches(
        blocks_df.select("shard", "offset", "start").repartition(num_partitions),
        read_blocks,
        _DOCUMENT_SCHEMA,
    )


def _encode_blocks(
    batches: Iterator[pa.RecordBatch], encode: Encoder, end_id: int, block_tokens: int
) -> Iterator[_Block]:
    for batch in slices(batches, "text"):
        ids, offsets = append_end_id(encode(batch["text"]), end_id)
        documents = np.zeros(len(batch), _DOCUMENT_DTYPE)
        documents["doc_id"] = batch["doc_id"].fill_null(0).to_numpy()
        documents["has_id"] = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        documents["n_tokens"] = np.diff(offsets)
        for doc_start, doc_end in pairwise(
            arrays.run_offsets(offsets[:-1] // block_tokens)
        ):
            yield documents[doc_start:doc_end], ids[
                offsets[doc_start] : offsets[doc_end]
            ]


def _group_into_shards(
    blocks: Iterable[_Block], shard_tokens: int
) -> Iterator[list[_Block]]:
    shard, token_count = [], 0
    for documents, ids in blocks:
        shard.append((documents, ids))
        token_count += len(ids)
        if token_count >= shard_tokens:
            yield shard
            shard, token_count = [], 0
    if shard:
        yield shard


def _write_shard(uri: str, blocks: list[_Block]) -> list[int]:
    """Write one shard and return the byte offsets of its blocks."""
    alphabet_size = 1 + max(int(ids.max()) for _, ids in blocks)
    table = rans.FrequencyTable.fitted(
        sum(np.bincount(ids, minlength=alphabet_size) for _, ids in blocks)
    )
    file_system, path = _resolve_filesystem(uri)
    file_system.create_dir(path.rpartition("/")[0])
    with file_system.open_output_stream(path) as shard:
        shard.write(_MAGIC + _encode_frame(table.to_bytes()))
        offsets = [shard.tell()]
        for documents, ids in blocks:
            shard.write(
                _encode_frame(
                    _COUNT_STRUCT.pack(len(documents))
                    + documents.tobytes()
                    + rans.encode(ids, table)
                )
            )
            offsets.append(shard.tell())
    return offsets


def _read_block(
    uri: str, offset: int, block_start: int, start: int, end: int
) -> ColumnArrays:
    file_system, path = _resolve_filesystem(uri)
    with file_system.open_input_file(path) as shard:
        if shard.read(len(_MAGIC)) != _MAGIC:
            raise rans.CorruptDataError(f"{uri} is not a token shard")
        table = rans.FrequencyTable.from_bytes(_read_frame(shard, len(_MAGIC), uri))
        payload = _read_frame(shard, offset, uri)
    documents = np.frombuffer(
        payload,
        _DOCUMENT_DTYPE,
        *_COUNT_STRUCT.unpack_from(payload),
        _COUNT_STRUCT.size,
    )
    stream = payload[_COUNT_STRUCT.size + documents.nbytes :]
    offsets = arrays.lengths_to_offsets(documents["n_tokens"])
    doc_start, doc_end = np.searchsorted(
        block_start + offsets[:-1], [start, max(start, end)]
    )
    documents = documents[doc_start:doc_end]
    offsets = offsets[doc_start : doc_end + 1]
    return {
        "doc_id": pa.array(documents["doc_id"].copy(), mask=~documents["has_id"]),
        "start": block_start + offsets[:-1],
        "n_tokens": np.diff(offsets),
        "token_ids": arrays.pack(
            rans.decode(stream, table, int(offsets[0]), int(offsets[-1])),
            offsets - offsets[0],
        ),
    }


def _encode_frame(payload: bytes) -> bytes:
    return _FRAME_HEADER.pack(len(payload), zlib.crc32(payload)) + payload


def _read_frame(shard: pa.NativeFile, offset: int, uri: str) -> bytes:
    remaining_bytes = shard.size() - offset - _FRAME_HEADER.size
    if remaining_bytes >= 0:
        size, checksum = _FRAME_HEADER.unpack(shard.read_at(_FRAME_HEADER.size, offset))
        if (
            size <= remaining_bytes
            and zlib.crc32(payload := shard.read_at(size, offset + _FRAME_HEADER.size))
            == checksum
        ):
            return payload
    raise rans.CorruptDataError(f"{uri} is damaged in the frame at byte {offset}")


def _check_writable(uri: str) -> None:
    """Fail fast, before the shuffle, if the output location is not accessible through Arrow."""
    try:
        file_system, path = _resolve_filesystem(uri)
        file_system.get_file_info(path)
    except (OSError, pa.ArrowException) as exc:
        hint = "shards are written with Arrow's file systems, to which Hadoop's settings and credentials do not apply"
        raise OSError(f"cannot reach {uri}: {hint} ({exc})") from exc


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)
