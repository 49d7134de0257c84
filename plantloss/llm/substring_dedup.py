"""Substring deduplication across documents, using prefix-partitioned suffix trees (Mansour et al., 2011).

The suffix tree of a corpus does not fit on one machine, but its subtrees can be built independently. Suffixes are
partitioned by a word prefix, which is extended wherever a group is too large for one task. In each group's subtree, an
internal node at least ``min_words`` deep is a maximal repeat, which is removed from all but its earliest document.
Identical suffixes are merged into one leaf before the shuffle, so even a passage shared by a third of the corpus does
not become a hot key.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantloss.distributed.skew import join_lookup
from plantloss.llm import arrays
from plantloss.llm.census import aggregate_ngrams
from plantloss.llm.documents import select_versioned_texts, join_findings
from plantloss.llm.execution import (
    ColumnArrays,
    map_batches,
    slices,
    store,
    materialize,
)
from plantloss.llm.suffix_trees import SuffixCensus, find_earlier_matches
from plantloss.llm.words import Words

COUNTS = ("n_words", "n_removed")

_FIRST_PREFIX_WORDS = 3
# Memory overhead per leaf, excluding its path.
_LEAF_BYTES = 400


@dataclass(frozen=True)
class PassageDedupConfig:
    """``min_words`` is the minimum repeat length. ``subtree_bytes`` caps a suffix group's size and does not affect results."""

    min_words: int = 50
    subtree_bytes: int = 32 << 20

    def __post_init__(self) -> None:
        if self.min_words < 1:
            raise ValueError("a repeat has at least one word")


def remove_repeated_passages(
    docs: DataFrame, config: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove the words covered by ``find_repeated_passages``, and add ``n_words`` and ``n_removed`` columns.

    Each word is removed with its trailing whitespace, and all other text is preserved. Null texts stay null, rows with
    a null id are unchanged, and rows with the same id are not deduplicated against each other.
    """

    def collect_passages() -> DataFrame:
        passages = find_repeated_passages(docs, config).groupBy("doc_id", "version")
        return passages.agg(
            F.collect_list(F.struct("start", "length")).alias("finding")
        )

    joined, passages_col = join_findings(
        docs.drop(*COUNTS),
        materialize(docs.sparkSession, "passage_findings", collect_passages),
    )

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[ColumnArrays]:
        for batch in slices(batches, "text"):
            yield {
                **dict(zip(batch.column_names, batch.columns)),
                **_remove_passages(batch["text"], batch[passages_col]),
            }

    counts_schema = StructType.fromDDL("n_words long, n_removed long")
    return map_batches(
        joined,
        deduplicate_batches,
        StructType([*joined.drop(passages_col).schema, *counts_schema]),
    )


def find_repeated_passages(
    docs: DataFrame, config: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Find spans of ``length`` words at word offset ``start`` that also occur in ``source``, a document with a smaller id.

    Each row includes ``doc_id`` and the text's ``version``. Spans may overlap, and their union covers exactly the
    windows of ``min_words`` words that occur in an earlier document. In periodic text, overlapping occurrences of the
    same passage are merged into one span.
    """
    suffixes = aggregate_ngrams(
        select_versioned_texts(docs), SuffixCensus(config.min_words)
    )
    suffixes = store(suffixes.withColumn("leaf", _leaf_id()), "suffixes")
    first_doc = F.min(F.array_min("places.doc_id")).alias("first_doc")
    leaves = suffixes.groupBy("path").agg(first_doc).withColumn("leaf", _leaf_id())
    matches = store(
        _match_in_subtrees(
            _partition_leaves(store(leaves, "leaves"), config), config.min_words
        ),
        "matches",
    )
    is_duplicate = F.col("doc_id") > F.col("first_doc")
    return (
        join_lookup(suffixes.drop("path"), matches, ["leaf"])
        .select("length", "first_doc", "depth", "source", F.inline("places"))
        .filter(is_duplicate | F.col("depth").isNotNull())
        .select(
            "doc_id",
            "version",
            "start",
            (
                F.col("run")
                + F.when(is_duplicate, F.col("length")).otherwise(F.col("depth"))
            ).alias("length"),
            F.when(is_duplicate, F.col("first_doc"))
            .otherwise(F.col("source"))
            .alias("source"),
        )
    )


def _leaf_id() -> Column:
    return F.unhex(F.left(F.sha2("path", 256), F.lit(32)))


def _partition_leaves(leaves: DataFrame, config: PassageDedupConfig) -> DataFrame:
    """Assign each leaf a ``prefix`` partition key so that every group fits in one task.

    An oversized group corresponds to an internal node above the subtrees, where its first and last paths diverge. Its
    leaves are matched at that node, which sets ``depth`` and ``source``, and regrouped by a prefix one word longer.
    At depths less than ``min_words``, where nodes are not matches, the prefix length doubles instead.
    """
    null_long = F.lit(None).cast("long")
    pending = leaves.withColumns(
        {
            "words": F.lit(min(_FIRST_PREFIX_WORDS, config.min_words)),
            "depth": null_long,
            "source": null_long,
        }
    )
    assigned_dfs = []
    while True:
        pending = pending.withColumn(
            "prefix", F.xxhash64("words", F.expr("substring_index(path, ' ', words)"))
        )
        estimated_bytes = F.sum(F.octet_length("path") + _LEAF_BYTES).alias("bytes")
        sizes = pending.groupBy("prefix").agg(
            estimated_bytes, F.count("*").alias("leaves")
        )
        oversized_groups = store(
            sizes.filter(f"bytes > {config.subtree_bytes} AND leaves > 1").select(
                "prefix"
            ),
            "large_groups",
        )
        if oversized_groups.count() == 0:
            return reduce(DataFrame.unionByName, assigned_dfs, pending)
        assigned_dfs.append(
            join_lookup(pending, oversized_groups, ["prefix"], "left_anti")
        )
        leaves_to_regroup = store(
            join_lookup(pending, oversized_groups, ["prefix"], "left_semi"),
            "crowded_leaves",
        )
        pending = store(
            _descend_one_level(leaves_to_regroup, config.min_words), "regrouped_leaves"
        )


def _descend_one_level(leaves: DataFrame, min_words: int) -> DataFrame:
    words_equal = F.zip_with(
        F.split(F.min("path"), " "),
        F.split(F.max("path"), " "),
        lambda left, right: left == right,
    )
    nodes = leaves.groupBy("prefix").agg(
        (F.array_position(words_equal, False) - 1).alias("node_depth"),
        F.min("first_doc").alias("node_doc"),
    )
    is_match = (F.col("node_depth") >= min_words) & (
        F.col("node_doc") < F.col("first_doc")
    )
    updated_cols = {
        "words": F.greatest(
            F.col("node_depth") + 1, F.least(2 * F.col("words"), F.lit(min_words))
        ).cast("int"),
        "depth": F.when(is_match, F.col("node_depth")).otherwise(F.col("depth")),
        "source": F.when(is_match, F.col("node_doc")).otherwise(F.col("source")),
    }
    return (
        join_lookup(leaves, nodes, ["prefix"])
        .withColumns(updated_cols)
        .drop("prefix", "node_depth", "node_doc")
    )


def _match_in_subtrees(leaves: DataFrame, min_words: int) -> DataFrame:
    """Return each ``leaf`` with its ``first_doc`` and the ``depth`` and ``source`` of its longest match in an earlier document."""
    output_cols = ["leaf", "first_doc", "depth", "source"]

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        rows = (
            row
            for batch in slices(batches, "path")
            for row in zip(*batch.to_pydict().values())
        )
        buffer = []
        for _, group in groupby(rows, itemgetter(0)):
            group, group_start = list(group), len(buffer)
            buffer += [row[2:] for row in group]
            for leaf, depth, source in find_earlier_matches(
                (row[1].split(), row[3]) for row in group
            ):
                if depth >= min_words:
                    buffer[group_start + leaf] = (
                        *buffer[group_start + leaf][:2],
                        depth,
                        source,
                    )
            if len(buffer) >= 10_000:
                yield dict(zip(output_cols, zip(*buffer)))
                buffer = []
        if buffer:
            yield dict(zip(output_cols, zip(*buffer)))

    partitioned = leaves.select(
        "prefix", F.col("path").cast("binary"), *output_cols
    ).repartition("prefix")
    sorted_leaves = partitioned.sortWithinPartitions("prefix", "path")
    return map_batches(
        sorted_leaves,
        match_partition,
        "leaf binary, first_doc long, depth long, source long",
    )


def _remove_passages(texts: pa.Array, passages: pa.ListArray) -> ColumnArrays:
    words, spans = Words.of(texts), passages.flatten()
    rows = arrays.segment_ids(passages.value_lengths().fill_null(0).to_numpy())
    span_starts = words.offsets[rows] + spans.field("start").to_numpy()
    coverage_deltas = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(coverage_deltas, span_starts, 1)
    np.add.at(coverage_deltas, span_starts + spans.field("length").to_numpy(), -1)
    removed = np.flatnonzero(np.cumsum(coverage_deltas))

    word_rows = np.searchsorted(words.offsets, removed, "right") - 1
    ends = np.minimum(
        np.append(words.starts, len(words.data))[removed + 1],
        words.text_offsets[word_rows + 1],
    )
    byte_lengths = ends - words.starts[removed]
    remaining_bytes = np.delete(
        words.data, arrays.concat_ranges(words.starts[removed], byte_lengths)
    )
    removed_offsets = np.searchsorted(removed, words.offsets)
    deduped_texts = arrays.pack(
        remaining_bytes,
        words.text_offsets - arrays.lengths_to_offsets(byte_lengths)[removed_offsets],
    )
    return {
        "text": pc.if_else(texts.is_valid(), deduped_texts, None),
        "n_words": words.counts,
        "n_removed": np.diff(removed_offsets),
    }
