"""Exact near-duplicate clustering by a grouped prefix join on word shingles (Bouros, Ge and Mamoulis, 2012).

1. Order each document's shingles by corpus frequency. Prune documents whose prefix has only private (unshared)
   shingles, and deduplicate identical shingle sets.
2. Sets with the same size and prefix form a *group*, which passes or fails each filter as a unit. Similar groups are
   packed into size-bounded *bundles*, so a large cluster costs one row per bundle pair instead of per document pair.
3. Join bundles on their prefix shingles, splitting hot shingles into bounded *tiles*. For each candidate pair, filter
   the groups, expand them to their members and verify the matches.
4. For a hot anchor (one with many bundles), first compare each bundle with the most central one. Sets connected in
   this pass are not compared again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantloss.distributed.skew import join_lookup
from plantloss.llm.census import aggregate_ngrams
from plantloss.llm.components import connected_components
from plantloss.llm.documents import select_versioned_texts, exclude_ids
from plantloss.llm.execution import (
    ColumnArrays,
    map_batches,
    store,
    materialize,
    with_computed_columns,
)
from plantloss.llm.shingle_sets import (
    BUNDLE_SCHEMA,
    Bundle,
    ShingleAggregator,
    SimilarityConfig,
    bundle_sets,
    link_bundles,
)

_UPPER_BOUNDS = ("max_size", "reach", "indexed")


@dataclass(frozen=True)
class BundleConfig:
    """Partitioning settings for the join. They affect performance only, never the result.

    An anchor with more than ``crowd`` bundles is hot and is linked first. Bundles that share a prefix shingle are
    joined in tiles of about ``tile`` by ``tile``.
    """

    max_members: int = 256
    max_shingles: int = 1 << 17
    crowd: int = 32
    tile: int = 512


def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    bundling: BundleConfig = BundleConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its near-duplicate cluster.

    Clusters are the connected components of similar pairs. A-Z are lower-cased. A text shorter than one shingle counts
    as a single shingle, and a text without words matches nothing. Rows that share an id are treated as one document
    with several texts. Rows with a null id have no component.
    """
    profiles = store(_build_shingle_profiles(docs, similarity), "shingle_sets")
    compute_sizes = ShingleAggregator(similarity).sizes
    clusters = profiles.select("doc_id", "size").join(
        _find_duplicate_clusters(profiles, similarity, bundling), "doc_id", "left"
    )
    null_id_docs = with_computed_columns(
        docs.filter("doc_id IS NULL").select("text"), "text", compute_sizes, "size long"
    )
    return (
        clusters.withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .unionByName(null_id_docs.select("size"), allowMissingColumns=True)
        .withColumnRenamed("size", "n_shingles")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    bundling: BundleConfig = BundleConfig(),
    other_edition: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Drop the documents returned by ``later_duplicates``, leaving the rest unchanged. Rows with a null id are kept."""
    find_duplicates = partial(
        later_duplicates, docs, similarity, bundling, other_edition
    )
    return exclude_ids(
        docs, materialize(docs.sparkSession, "duplicates", find_duplicates)
    )


def later_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    bundling: BundleConfig = BundleConfig(),
    other_edition: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Return the ``doc_id`` of every document that does not have the minimum id in its cluster.

    ``other_edition`` builds an alternative ``text`` for any of the documents, such as the text before cleaning. Two
    documents then match if they are similar in either edition; texts from different editions are never compared.
    Shingles are counted separately per edition, so only one is shuffled at a time, and a single join covers both.
    """
    spark = docs.sparkSession

    def build_other_profiles() -> DataFrame:
        return _build_shingle_profiles(
            materialize(spark, "other_edition", other_edition), similarity, edition=1
        )

    edition_profiles = (
        []
        if other_edition is None
        else [materialize(spark, "shingle_sets", build_other_profiles)]
    )
    edition_profiles.append(
        store(_build_shingle_profiles(docs, similarity), "shingle_sets")
    )
    return _find_duplicate_clusters(
        reduce(DataFrame.union, edition_profiles), similarity, bundling
    ).select("doc_id")


def _build_shingle_profiles(
    docs: DataFrame, similarity: SimilarityConfig, edition: int = 0
) -> DataFrame:
    return aggregate_ngrams(
        select_versioned_texts(docs).drop("version"),
        ShingleAggregator(similarity, edition),
    )


def _find_duplicate_clusters(
    profiles: DataFrame, similarity: SimilarityConfig, bundling: BundleConfig
) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for documents that do not have the minimum id in their cluster."""
    candidate_sets = profiles.filter("shingles IS NOT NULL")
    first_values = [
        F.first(name).alias(name)
        for name in ("size", "private", "group", "anchor", "shingles")
    ]
    sets = store(
        candidate_sets.groupBy("digest").agg(
            F.min("doc_id").alias("set_id"), *first_values
        ),
        "distinct_sets",
    )
    edges = join_lookup(
        profiles.select("doc_id", "digest"), sets.select("digest", "set_id"), ["digest"]
    ).drop("digest")

    bundles = _build_bundles(
        sets.withColumn("linked", F.lit(False)), similarity, bundling
    )
    hot_anchors = bundles.groupBy("anchor").agg(
        F.min("bundle").alias("lead"), F.count("*").alias("bundles")
    )
    hot_anchors = hot_anchors.filter(F.col("bundles") > bundling.crowd)
    if hot_anchors.count():
        hot_components = _link_hot_anchors(
            bundles, store(hot_anchors, "crowds"), similarity, bundling
        )
        bundles = _build_bundles(
            _mark_linked_components(sets, hot_components, bundling),
            similarity,
            bundling,
        )
        edges = edges.union(hot_components)
    edges = edges.union(
        _verify(_candidate_pairs(bundles, similarity, bundling), bundles, similarity)
    )
    return connected_components(edges).toDF("doc_id", "component_id")


def _build_bundles(
    sets: DataFrame, similarity: SimilarityConfig, bundling: BundleConfig
) -> DataFrame:
    """Pack sets into bundles numbered in sort order, so an anchor's sets with the fewest private shingles come first."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        return (
            bundle_sets(batch, similarity, bundling.max_members, bundling.max_shingles)
            for batch in batches
        )

    sort_keys = ["anchor", "private", "group", "set_id"]
    packed = map_batches(
        sets.drop("digest")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys),
        pack_batches,
        BUNDLE_SCHEMA,
    )
    return store(
        packed.withColumn("bundle", F.monotonically_increasing_id()), "bundles"
    )


def _candidate_pairs(
    bundles: DataFrame, similarity: SimilarityConfig, bundling: BundleConfig
) -> DataFrame:
    """Return the bundle pairs (``first``, ``second``) that could contain a match not yet found.

    The self-join pairs ``side`` ids rather than bundles. All bundles of an already connected component share one side
    id, so they are never paired with each other. Every other bundle has its own side id.
    """
    side_id = F.when(F.col("linked"), F.col("anchor").bitwiseOR(-(2**63))).otherwise(
        F.col("bundle")
    )
    bundles_with_side = bundles.withColumn("side", side_id)
    prefixes = (
        bundles_with_side.select("side", "min_size", "max_size", F.inline("prefix"))
        .groupBy("shingle", "side")
        .agg(
            F.min("min_size").alias("min_size"),
            *[F.max(name).alias(name) for name in _UPPER_BOUNDS],
        )
    )
    prefixes = _with_bands(prefixes, bundles.count(), bundling.tile)
    min_total_size = F.col("small.min_size") + F.greatest(
        "small.min_size", "large.min_size"
    )
    is_candidate = (
        F.col("small.min_size") <= F.col("large.max_size")
    ) & similarity.is_enough(F.least("small.reach", "large.reach"), min_total_size)
    pairs = (
        _in_tiles(prefixes.filter("indexed"), "row", "column")
        .alias("small")
        .join(
            _in_tiles(prefixes, "column", "row").alias("large"),
            ["shingle", "row", "column"],
        )
        .filter(is_candidate & (F.col("small.side") != F.col("large.side")))
        .select(
            F.least("small.side", "large.side").alias("one"),
            F.greatest("small.side", "large.side").alias("other"),
        )
        .distinct()
    )
    for side_column, bundle_column in (("one", "first"), ("other", "second")):
        pairs = join_lookup(
            pairs,
            bundles_with_side.select("side", "bundle").toDF(side_column, bundle_column),
            [side_column],
        )
    self_pairs = bundles.filter("n_members > 1 AND NOT linked").select(
        "bundle", "bundle"
    )
    return pairs.select("first", "second").union(self_pairs)


def _with_bands(prefixes: DataFrame, n_bundles: int, tile: int) -> DataFrame:
    """Add ``bands``, the number of hash buckets each shingle needs to hold about ``tile`` sides per bucket."""
    if n_bundles <= tile:
        return prefixes.withColumn("bands", F.lit(1))
    band_counts = prefixes.groupBy("shingle").agg(
        F.ceil(F.count("*") / tile).alias("bands")
    )
    return join_lookup(
        prefixes,
        store(band_counts.filter("bands > 1"), "common_shingles"),
        ["shingle"],
        "left",
    ).fillna(1, "bands")


def _in_tiles(prefixes: DataFrame, own: str, opposite: str) -> DataFrame:
    """Hash each side to its ``own`` band and replicate it to every ``opposite`` band, so each pair joins in one tile."""
    bucketed = prefixes.withColumn(own, F.pmod(F.xxhash64("side"), "bands").cast("int"))
    return bucketed.withColumn(
        opposite, F.explode(F.expr("sequence(0, int(bands) - 1)"))
    ).drop("bands")


def _verify(
    pairs: DataFrame, bundles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def compare_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        for batch in batches:
            rows = zip(*batch.columns)
            edges = [
                link_bundles(
                    Bundle.unpacked(*row[:2]), Bundle.unpacked(*row[2:]), similarity
                )
                for row in rows
            ]
            yield dict(zip(("set_id", "least_id"), map(np.concatenate, zip(*edges))))

    for key in ("first", "second"):
        bundle_data = bundles.select("bundle", "members", "shingles").toDF(
            key, f"{key}_members", f"{key}_shingles"
        )
        pairs = join_lookup(pairs, bundle_data, [key])
    return map_batches(
        pairs.drop("first", "second"), compare_bundles, "set_id long, least_id long"
    )


def _link_hot_anchors(
    bundles: DataFrame,
    hot_anchors: DataFrame,
    similarity: SimilarityConfig,
    bundling: BundleConfig,
) -> DataFrame:
    """Compare each hot anchor's bundles with its lead bundle, and the leads with each other. Return the components."""
    lead_pairs = join_lookup(
        bundles.select("anchor", "bundle"), hot_anchors, ["anchor"]
    ).select("lead", "bundle")
    lead_bundles = bundles.join(
        hot_anchors.select(F.col("lead").alias("bundle")), "bundle", "left_semi"
    )
    pairs = _candidate_pairs(lead_bundles, similarity, bundling).union(lead_pairs)
    return connected_components(_verify(pairs, bundles, similarity))


def _mark_linked_components(
    sets: DataFrame, components: DataFrame, bundling: BundleConfig
) -> DataFrame:
    """Mark the sets in components large enough to fill a bundle as ``linked``, with a new anchor per component."""
    large_components = (
        components.groupBy("component")
        .count()
        .filter(F.col("count") >= bundling.max_members)
        .select("component")
    )
    members = join_lookup(
        components, large_components, ["component"], "left_semi"
    ).union(large_components.select("component", "component"))
    is_linked = F.col("component").isNotNull()
    # The lowest bit prevents collisions between linked and unlinked anchors.
    anchor = F.when(is_linked, F.xxhash64("component").bitwiseOR(1)).otherwise(
        F.col("anchor").bitwiseAND(-2)
    )
    joined = sets.join(members.toDF("set_id", "component"), "set_id", "left")
    return joined.withColumns({"linked": is_linked, "anchor": anchor}).drop("component")
