"""Collocation mining: find phrases whose words co-occur far more often than by chance, using exact corpus counts.

Counts come from a suffix tree truncated at the maximum phrase length and partitioned vertically as in ERA (Mansour et
al., 2011). A word prefix whose suffixes do not fit in memory is split by its next word until every prefix fits. Prefixes
are then grouped within the same memory budget, and each group's subtrees are built independently by one task.
A phrase's count is the sum of the leaf counts under its node. Tasks merge identical suffixes into one leaf before the
shuffle, so even a phrase that makes up a third of the corpus does not become a hot key.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantloss.distributed.ordering import compute_running_totals
from plantloss.distributed.skew import join_lookup
from plantloss.llm.documents import text_or_empty
from plantloss.llm.execution import (
    ColumnArrays,
    arrow_layout,
    to_record_batch,
    map_batches,
    slices,
    store,
    materialize,
)
from plantloss.llm.language_id import UNDETERMINED
from plantloss.llm.phrase_trees import (
    LEAF_BYTES,
    LEAVES,
    NODES,
    SAMPLE,
    PrefixPartitioning,
    Subtrees,
    Suffixes,
)
from plantloss.llm.ranking import with_positions
from plantloss.sources import scratch

# The partitioning is broadcast. It holds at most one value per group and level, and in practice about one per group.
_MAX_GROUPS = 1 << 22
_SAMPLES_PER_GROUP = 100
_MIN_GROUP_SIZE = 1 << 20


@dataclass(frozen=True)
class CollocationConfig:
    """Collocation mining settings. A candidate has 2 to ``max_words`` words and occurs at least ``min_count`` times.

    A candidate is absorbed (dropped) if a longer one containing it has at least ``absorbed_percent`` of its occurrences.
    ``group_bytes`` is the memory budget per group of subtrees and does not affect results. If a corpus could need over
    four million groups, the group size is increased, to about 1 GB for 100 TB of text.
    """

    max_words: int = 5
    min_count: int = 100
    absorbed_percent: int = 100
    group_bytes: int = 128 << 20

    def __post_init__(self) -> None:
        if (
            not 2 <= self.max_words <= 100
            or min(self.min_count, self.absorbed_percent, self.group_bytes) < 1
        ):
            raise ValueError(
                "max_words must be from 2 to 100, and the other settings positive"
            )


def find_collocations(
    docs: DataFrame,
    config: CollocationConfig = CollocationConfig(),
    top: int | None = None,
) -> DataFrame:
    """Return each language's unabsorbed candidates with a 1-based ``rank``, optionally limited to the ``top`` ranks.

    A phrase that occurs ``a`` times among ``n`` words is split at its lowest-scoring position into two parts that occur
    ``l`` and ``r`` times. Its ``score`` is ``1000 * a * n / (l * r)``, rounded down and exact at any scale. Ties between
    splits go to the earliest. Phrases are ranked by score, then by ``a``, then by byte order.
    Text is tokenized as described in ``find_frequent_phrases``. Languages without candidates produce no rows.
    """
    counts = materialize(
        docs.sparkSession, "phrase_counts", lambda: find_frequent_phrases(docs, config)
    )
    ranked = with_positions(
        score_phrases(counts, config), "lang", [F.desc("score"), F.desc("a"), "phrase"]
    )
    ranked = ranked.selectExpr(
        "lang", "position + 1 AS rank", "phrase", "a", "l", "r", "n", "score"
    )
    return ranked if top is None else ranked.filter(F.col("rank") <= top)


def find_frequent_phrases(
    docs: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return, per ``lang``, each ``phrase`` of up to ``max_words`` words with at least ``min_count`` ``occurrences``.

    A-Z are lower-cased, and phrases never span a line break or any of ``.,;:!?``. Overlapping occurrences and duplicate
    rows are all counted. A null language is treated as ``und``, null text as empty, and other columns are ignored. The
    empty phrase, with ``n_words`` 0, holds the language's total word count.
    """
    spark = docs.sparkSession
    language = F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED))
    texts = docs.select(language.alias("lang"), text_or_empty().alias("text"))
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    node_schema = arrow_layout(NODES)
    partitioning = spark.sparkContext.broadcast(
        partition_prefixes(texts, config, num_partitions)
    )

    def emit_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        return (
            suffixes.leaves(partitioning.value)
            for suffixes in _iter_suffixes(batches, config)
        )

    def build_subtrees(leaves: pa.Table) -> pa.Table:
        return pa.table(
            to_record_batch(
                Subtrees(leaves).frequent_nodes(config.min_count), node_schema
            )
        )

    # Groups are similar in size, so round-robin assignment balances tasks better than hash partitioning.
    groups = (
        map_batches(texts, emit_leaves, LEAVES)
        .repartitionById(num_partitions, "group")
        .groupBy("group")
    )
    nodes = groups.applyInArrow(build_subtrees, NODES).groupBy(
        "lang", "phrase", "n_words"
    )
    counts = nodes.agg(F.sum("occurrences").alias("occurrences"))
    return counts.filter(f"occurrences >= {config.min_count} OR n_words = 0")


def partition_prefixes(
    texts: DataFrame, config: CollocationConfig, num_partitions: int = 1
) -> PrefixPartitioning:
    """Choose which prefixes to split, and assign the rest to enough groups to fill ``num_partitions``.

    Sizes are estimated from a sample, which only affects how suffixes are routed. A prefix may use up to half the
    memory budget and a group is closed once it reaches half, so no group exceeds the full budget.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    max_memory = total_bytes * (config.max_words + LEAF_BYTES // 2)
    half_budget = min(
        config.group_bytes // 2,
        max(max_memory // (8 * num_partitions), _MIN_GROUP_SIZE),
    )
    half_budget = max(half_budget, max_memory // _MAX_GROUPS + 1)

    def sample_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        return (
            suffixes.sample(half_budget // _SAMPLES_PER_GROUP, rng)
            for suffixes in _iter_suffixes(batches, config)
        )

    with scratch.scope(texts.sparkSession):
        sizes = (
            map_batches(texts, sample_suffixes, SAMPLE)
            .groupBy("prefix", "parent")
            .agg(F.sum("bytes").alias("bytes"))
        )
        sizes = store(sizes, "prefix_sizes")
        oversized = sizes.filter(F.col("bytes") > half_budget).select("prefix")
        parents = oversized.toDF("parent").union(
            texts.sparkSession.sql("SELECT bigint(NULL)")
        )
        within_budget = join_lookup(
            sizes.filter(F.col("bytes") <= half_budget),
            parents,
            ["parent"],
            "left_semi",
        )
        running_totals = compute_running_totals(
            within_budget, ["prefix", "parent"], through="bytes"
        ).rows
        group_starts = running_totals.groupBy(
            F.expr(f"(through - bytes) DIV {half_budget}")
        ).agg(F.min("prefix").alias("prefix"))
        return PrefixPartitioning(
            *(
                np.sort(df.toArrow()["prefix"].to_numpy())
                for df in (oversized, group_starts)
            )
        )


def score_phrases(
    counts: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return the ``find_collocations`` result without ranks, given materialized ``find_frequent_phrases`` output."""
    splits = counts.filter("n_words > 1").selectExpr(
        "*", "explode(sequence(1, n_words - 1)) AS k"
    )
    splits = splits.selectExpr(
        "lang",
        "phrase",
        "k",
        "occurrences AS a",
        "substring_index(phrase, ' ', k) AS opening",
        "substring_index(phrase, ' ', k - n_words) AS rest",
    )
    for part_col, count_col in (("opening", "l"), ("rest", "r")):
        splits = join_lookup(
            splits,
            counts.selectExpr(
                "lang", f"phrase AS {part_col}", f"occurrences AS {count_col}"
            ),
            ["lang", part_col],
        )
    splits = join_lookup(
        splits,
        counts.filter("n_words = 0").selectExpr("lang", "occurrences AS n"),
        ["lang"],
    )

    def as_decimal(product: str) -> str:
        return f"(CAST(1 AS decimal(38, 0)) * {product})"

    def is_absorbed(part_count: str) -> str:
        return f"{as_decimal('100 * a')} >= {as_decimal(f'{config.absorbed_percent} * {part_count}')}"

    split_expr = f"struct({as_decimal('1000 * a * n')} DIV {as_decimal('l * r')} AS score, k, a, l, r, n)"
    # Counts never increase as a phrase grows, so checking the two parts of each split finds every absorbed phrase.
    inline_expr = f"""inline(array(
        (phrase, {split_expr} AS cut, false AS absorbed),
        (opening AS phrase, NULL AS cut, {is_absorbed("l")} AS absorbed),
        (rest AS phrase, NULL AS cut, {is_absorbed("r")} AS absorbed)))"""
    return (
        splits.selectExpr("lang", inline_expr)
        .filter("cut IS NOT NULL OR absorbed")
        .groupBy("lang", "phrase")
        .agg(F.min("cut").alias("cut"), F.bool_or("absorbed").alias("absorbed"))
        .filter("NOT absorbed")
        .select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score")
    )


def _iter_suffixes(
    batches: Iterator[pa.RecordBatch], config: CollocationConfig
) -> Iterator[Suffixes]:
    return (
        suffixes
        for batch in slices(batches, "text")
        for suffixes in Suffixes.of(batch, config.max_words)
    )
