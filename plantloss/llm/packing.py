"""Pack documents into fixed-length training sequences with little padding and no unnecessary splits.

A document longer than a sequence is split into full-length pieces and one remainder. ``cutting_stock`` turns the
histogram of piece lengths into patterns that define which lengths share a sequence. Pieces are ranked by length, and each
slot of a pattern covers a range of ranks, so a piece's placement depends only on its rank. ``sequence_layout`` splits
pieces further to fill gaps only if the patterns would leave too much padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantloss.distributed.ordering import compute_running_totals
from plantloss.llm import arrays
from plantloss.llm.cutting_stock import plan_patterns
from plantloss.llm.documents import text_or_empty
from plantloss.llm.execution import (
    ColumnArrays,
    hint_shuffle_hash_if_small,
    map_batches,
    slices,
    store,
)
from plantloss.llm.sequence_layout import SequenceLayout
from plantloss.llm.tokenizing import (
    TOKEN_ID,
    distributed_encoder,
    max_token_id,
    append_end_id,
)

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, token_ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    sequence_length: int = 2048,
    length_classes: int = 256,
    max_padding: float = 0.01,
) -> DataFrame:
    """Tokenize documents, split them into pieces and assign each piece to a sequence.

    Returns one row per piece: ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``token_ids``, ``sequence_id``, ``offset``.
    Every token of every row, including the appended ``end_id``, is in exactly one piece; null or empty text yields only
    ``end_id``. Rows with a null id and duplicate rows are packed like any other. Sequences are numbered from 0, and their
    pieces are contiguous from offset 0. For any length distribution, total padding is at most the fraction
    ``max_padding`` of all sequences, or less than one sequence.
    """
    if not 0 <= max_padding < 1:
        raise ValueError("max_padding must be at least 0 and under 1")
    encode = distributed_encoder(docs.sparkSession, tokenizer_file)
    # Store and shuffle token ids in the smallest dtype that fits the vocabulary, usually two bytes.
    storage_dtype = np.min_scalar_type(max(max_token_id(tokenizer_file), end_id))

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        for batch in slices(batches, "text"):
            token_ids, doc_offsets = append_end_id(encode(batch["text"]), end_id)
            piece_counts = -(-np.diff(doc_offsets) // sequence_length)
            row_indices = arrays.segment_ids(piece_counts)
            starts = (
                arrays.concat_ranges(np.zeros_like(piece_counts), piece_counts)
                * sequence_length
            )
            piece_offsets = np.append(doc_offsets[row_indices] + starts, len(token_ids))
            yield {
                "doc_id": batch["doc_id"].take(row_indices),
                "start": starts,
                "length": np.diff(piece_offsets),
                "doc_tokens": np.diff(doc_offsets)[row_indices],
                "token_ids": arrays.pack(
                    token_ids.astype(storage_dtype), piece_offsets
                ),
            }

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    pieces = store(
        map_batches(texts, tokenize_and_split, _PIECE_SCHEMA).withColumn(
            "piece", F.monotonically_increasing_id()
        ),
        "pieces",
    )
    broadcast_layout = docs.sparkSession.sparkContext.broadcast(
        _plan_layout(pieces, sequence_length, length_classes, max_padding)
    )

    def assign_to_sequences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[ColumnArrays]:
        for batch in slices(batches, "token_ids"):
            placements = broadcast_layout.value.place(
                batch["through"].to_numpy() - 1, batch["length"].to_numpy()
            )
            token_ids, _ = arrays.unpack(batch["token_ids"], storage_dtype)
            yield {
                **placements._asdict(),
                "doc_id": batch["doc_id"].take(placements.owner),
                "start": batch["start"].to_numpy()[placements.owner]
                + placements.skipped,
                "doc_tokens": batch["doc_tokens"].take(placements.owner),
                "token_ids": arrays.pack(
                    token_ids.astype(TOKEN_ID),
                    arrays.lengths_to_offsets(placements.length),
                ),
            }

    sort_keys = ["length", "doc_id", "start", "piece"]
    ranks = compute_running_totals(
        pieces.select(*sort_keys), sort_keys, through="1"
    ).rows.select("piece", "through")
    return map_batches(
        pieces.join(hint_shuffle_hash_if_small(ranks), "piece"),
        assign_to_sequences,
        f"{_PIECE_SCHEMA}, sequence_id long, offset long",
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, its pieces' ``doc_ids`` and ``lengths``, and padded ``token_ids``.

    The lengths let a trainer mask attention across document boundaries.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    ).alias("parts")
    concatenated_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    padded_ids = F.rpad(
        concatenated_ids,
        sequence_length * TOKEN_ID.itemsize,
        F.lit(np.array(pad_id, TOKEN_ID).tobytes()),
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
            padded_ids.alias("token_ids"),
        )
    )


def _plan_layout(
    pieces: DataFrame, sequence_length: int, length_classes: int, max_padding: float
) -> SequenceLayout:
    """Plan the sequence layout from the length histogram. Collects one row per distinct length to the driver."""
    histogram = np.zeros(sequence_length + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    return SequenceLayout(
        plan_patterns(histogram, length_classes), histogram, max_padding
    )
