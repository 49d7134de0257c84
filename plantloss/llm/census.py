"""Corpus-wide n-gram aggregation that shuffles about eight bytes per n-gram.

One row per n-gram and document would be several times larger than the text. Instead, documents are hash-partitioned
into blocks. Each block pre-aggregates locally and emits its distinct n-grams as packed messages, one per hash range.
Each range aggregates the entries it receives and responds in the same order, so responses need no keys. An n-gram
that appears in every document produces only one entry per block, which avoids hot keys.
"""

from __future__ import annotations

import math
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantloss.llm import arrays
from plantloss.llm.execution import (
    SLICE_BYTES,
    ColumnArrays,
    arrow_layout,
    to_record_batch,
    ship_library,
)

_REPORT_SCHEMA = "block long, hash_range long, keys binary, notes binary"
_RESPONSE_SCHEMA = "sender long, hash_range long, answers binary"


class NgramAggregator(Protocol):
    """Interface for an aggregation over n-grams. Row order within a block may differ between calls."""

    schema: str

    def report(self, block: pa.Table) -> tuple[np.ndarray, pa.Array]:
        """Return the block's distinct 64-bit n-gram hashes in ascending order, each with a payload of a few bytes."""

    def tally(
        self, payloads: np.ndarray, order: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Reduce concatenated payloads to a 32-bit value per n-gram. Each ``order`` segment indexes one n-gram's payloads."""

    def conclude(self, block: pa.Table, aggregates: np.ndarray) -> ColumnArrays:
        """Return the block's output rows, given the aggregates in the same order as the hashes from ``report``."""


def aggregate_ngrams(texts: DataFrame, aggregator: NgramAggregator) -> DataFrame:
    """Run an n-gram aggregation over ``doc_id`` and ``text``. Rows with the same id go to the same block.

    Within a hash range, n-grams are keyed by 32 bits. A few in ten thousand therefore collide and are aggregated
    together, consistently across blocks. The aggregator must remain correct under such collisions.
    """
    spark = texts.sparkSession
    ship_library(spark)
    num_blocks = _estimate_num_blocks(texts)
    report_schema, response_schema, result_schema = map(
        arrow_layout, (_REPORT_SCHEMA, _RESPONSE_SCHEMA, aggregator.schema)
    )

    def map_block(block: pa.Table) -> pa.Table:
        hashes, payloads = aggregator.report(block)
        payloads, payload_offsets = arrays.unpack(payloads)
        hash_ranges = (hashes >> 32) * np.uint64(num_blocks) >> 32
        offsets = arrays.run_offsets(hash_ranges)
        messages = {
            "block": np.full(len(offsets) - 1, block["block"][0].as_py()),
            "hash_range": hash_ranges[offsets[:-1]],
            "keys": arrays.pack(hashes.astype(np.uint32), offsets),
            "notes": arrays.pack(payloads, payload_offsets[offsets]),
        }
        return pa.table(to_record_batch(messages, report_schema))

    def reduce_range(messages: pa.Table) -> pa.Table:
        keys, offsets = arrays.unpack(messages["keys"], np.uint32)
        entries = np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys)))
        order = entries & 0xFFFFFFFF
        ngram_offsets = arrays.run_offsets(entries >> 32)
        ngram_aggregates = aggregator.tally(
            arrays.unpack(messages["notes"])[0], order, ngram_offsets
        )
        aggregates = np.empty(len(keys), np.uint32)
        aggregates[order] = np.repeat(ngram_aggregates, np.diff(ngram_offsets))
        routing = {"sender": messages["block"], "hash_range": messages["hash_range"]}
        return pa.table(
            to_record_batch(
                {**routing, "answers": arrays.pack(aggregates, offsets)},
                response_schema,
            )
        )

    def finalize_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        aggregates, _ = arrays.unpack(
            block_responses.sort_by("hash_range")["answers"], np.uint32
        )
        return pa.table(
            to_record_batch(aggregator.conclude(block, aggregates), result_schema)
        )

    blocks = texts.withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.lit(num_blocks))
    ).groupBy("block")
    responses = (
        blocks.applyInArrow(map_block, _REPORT_SCHEMA)
        .groupBy("hash_range")
        .applyInArrow(reduce_range, _RESPONSE_SCHEMA)
    )
    return blocks.cogroup(responses.groupBy("sender")).applyInArrow(
        finalize_block, aggregator.schema
    )


def _estimate_num_blocks(texts: DataFrame) -> int:
    """Estimate the number of blocks, which is also the number of hash ranges.

    Block size grows with the square root of the corpus size, reaching 100 MB for 100 TB of text. This keeps about
    sixteen entries in each message, whereas fixed-size blocks would degrade to one entry per message.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    block_bytes = max(SLICE_BYTES, 10 * math.isqrt(total_bytes))
    return max(
        math.ceil(total_bytes / block_bytes),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
