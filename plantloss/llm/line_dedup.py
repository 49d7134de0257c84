"""Corpus-wide line deduplication, by exact match or within a small character edit distance.

Near duplicates are found by a segment-partition join (Li, Deng, Wang and Feng, 2011). Each line is split into
``max_edits + 1`` segments, so any matching line contains one of those segments unchanged, at a similar offset.
Lines are indexed by segment and length bucket, and probe the index with the few substrings that could be a segment
of a line of similar length. Candidates are verified by banded bit-parallel edit distance.

Lines generated from one template share a segment without being near duplicates, which creates hot keys. Their lines are
re-segmented where they differ until the groups are small. Only built-in Spark expressions are used.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantloss.distributed.skew import join_lookup
from plantloss.llm.documents import (
    WHITE_SPACE,
    select_versioned_texts,
    let,
    join_findings,
)
from plantloss.llm.edit_distance import (
    bigram_parities,
    passes_bigram_filter,
    within_edit_distance,
)
from plantloss.llm.execution import hint_shuffle_hash_if_small, store, materialize
from plantloss.llm.line_crowds import find_hot_key_splits, segment_keys_sql

COUNTS = ("n_lines", "n_exact_repeats", "n_near_repeats")

# Width of a length bucket. Lines in a bucket are segmented identically, so most lines probe a single bucket.
_LENGTH_CLASS = 16
# Maximum rounds of re-segmentation. Any hot keys that remain are searched without further splitting.
_MAX_RECUTS = 8
_PLACE = ["doc_id", "version", "line_no"]
_DIGEST = ["digest_high", "digest_low"]


@dataclass(frozen=True)
class LineDedupConfig:
    """Line matching settings. Lines shorter than ``min_length`` only match exactly, to avoid spurious near matches.

    ``tile_bytes`` is the approximate limit on how much text under one index key a probe is compared with at a time.
    A key with more than ``recut_lines`` lines is re-segmented if that helps, and one that still has more than ``crowd``
    tiles is searched in two passes. These three settings affect performance only.
    """

    max_edits: int = 2
    min_length: int = 32
    tile_bytes: int = 64 << 10
    crowd: int = 8
    recut_lines: int = 500

    def __post_init__(self) -> None:
        if not 0 <= 2 * self.max_edits < min(_LENGTH_CLASS, self.min_length):
            raise ValueError(
                f"max_edits must be under half of min_length and under {_LENGTH_CLASS // 2}"
            )


def remove_repeated_lines(
    docs: DataFrame, matching: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove duplicate lines from the documents and add ``n_lines``, ``n_exact_repeats`` and ``n_near_repeats``.

    Lines are delimited by line feeds. A line is removed if it matches one in a document with a smaller id or earlier in
    the same document, even if that line is also removed. Blank lines are always kept. Null text stays null, rows with
    a null id are unchanged, and duplicate rows are not deduplicated against each other.
    """
    joined, finding_col = join_findings(
        docs,
        materialize(
            docs.sparkSession,
            "line_findings",
            lambda: _duplicate_lines_by_document(docs, matching),
        ),
    )
    removed_indices = F.col(finding_col)["line_numbers"]
    near_count = F.coalesce(F.col(finding_col)["near"], F.lit(0))
    newline_count = F.octet_length("text") - F.octet_length(
        F.replace("text", F.lit("\n"))
    )

    def drop_duplicate_lines(all_lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), removed_indices
        )
        return F.concat_ws(
            "\n", F.transform(kept_indices, lambda index: all_lines[index])
        )

    columns = {
        "text": F.when(removed_indices.isNull(), F.col("text")).otherwise(
            let(F.split("text", "\n"), drop_duplicate_lines)
        ),
        "n_lines": F.coalesce(newline_count + 1, F.lit(0)).cast("long"),
        "n_exact_repeats": F.coalesce(F.array_size(removed_indices), F.lit(0))
        - near_count,
        "n_near_repeats": near_count,
    }
    return joined.withColumns(columns).drop(finding_col)


def find_duplicate_lines(
    docs: DataFrame, matching: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return one row per duplicate line: ``doc_id``, text ``version``, zero-based ``line_no`` and an ``exact`` flag.

    Most lines share no index key with another. They are filtered out on narrow rows, so only candidates' text is fetched.
    """
    sketches = store(_build_line_sketches(docs, matching), "line_sketches")
    flagged_lines = _find_exact_duplicates(sketches).unionByName(
        _find_index_hits(sketches), allowMissingColumns=True
    )
    flagged_lines = flagged_lines.groupBy(*_PLACE).agg(
        F.expr("any(key IS NULL) AS exact"), F.collect_set("key").alias("hits")
    )
    flagged_lines = store(flagged_lines, "marked_lines")
    candidates = store(
        _with_line_text(flagged_lines.filter("NOT exact"), docs), "suspect_lines"
    )
    near_duplicates = (
        _verify_candidates(candidates, matching).select("place.*").distinct()
    )
    return (
        flagged_lines.filter("exact")
        .drop("hits")
        .union(near_duplicates.withColumn("exact", F.lit(False)))
    )


def get_original_texts(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` of the originals that ``docs`` were derived from by removing zero or more lines.

    An original matches only if it has the document's id and contains all of its lines.
    """
    line_hashes = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line))
    remaining_lines = store(
        docs.select(F.col("doc_id").alias("left_id"), line_hashes.alias("left_lines")),
        "remaining_lines",
    )
    contains_all_lines = (F.col("doc_id") == F.col("left_id")) & (
        F.array_size(F.array_except("left_lines", line_hashes)) == 0
    )
    return originals.select("doc_id", "text").join(
        hint_shuffle_hash_if_small(remaining_lines), contains_all_lines, "left_semi"
    )


def _duplicate_lines_by_document(
    docs: DataFrame, matching: LineDedupConfig
) -> DataFrame:
    finding = F.struct(
        F.collect_list("line_no").alias("line_numbers"),
        F.count_if(~F.col("exact")).alias("near"),
    )
    return (
        find_duplicate_lines(docs, matching)
        .groupBy("doc_id", "version")
        .agg(finding.alias("finding"))
    )


def _build_line_sketches(docs: DataFrame, matching: LineDedupConfig) -> DataFrame:
    """Return each non-blank line's location, the two halves of its 128-bit digest, and its index ``keys``."""
    exploded_lines = F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    is_non_blank = F.ltrim("line", F.lit(WHITE_SPACE)) != ""
    lines = (
        select_versioned_texts(docs)
        .select("doc_id", "version", exploded_lines)
        .filter(is_non_blank)
    )
    digest_exprs = [
        f"xxhash64({seed}, line) AS {name}" for seed, name in enumerate(_DIGEST)
    ]
    return _with_index_keys(lines, matching).selectExpr(*_PLACE, *digest_exprs, "keys")


def _with_index_keys(lines: DataFrame, matching: LineDedupConfig) -> DataFrame:
    """Add the ``keys`` used both to index a line and to probe the index.

    Matching segment ``i`` can be assumed to have at most ``i`` edits before it and the rest after it. The first segment
    is therefore probed only at the start, the last only at the end, and the others within ``i`` characters of their
    offset. Both lines of a pair probe, so right shifts are sufficient. A key covers no more bytes than its segment has
    characters, because bytes can be sliced without scanning the line.
    """
    max_edits = matching.max_edits
    min_length = matching.min_length

    def length_bucket_sql(length: str) -> str:
        return f"({length} - ({length} - {min_length}) % {_LENGTH_CLASS})"

    def bucket_keys_sql(bucket: str) -> str:
        def key_sql(
            segment: int, source: str, start: int | str = 1, max_shift: int = 0
        ) -> str:
            return f"xxhash64({bucket}, {segment}, substr(binary({source}), {start}, {bucket}_width - {max_shift}))"

        inner_keys = [
            key_sql(
                segment, f"substr({bucket}_{segment}, {shift + 1})", max_shift=segment
            )
            for segment in range(1, max_edits)
            for shift in range(segment + 1)
        ]
        return f"array({', '.join([key_sql(0, 'line'), *inner_keys, key_sql(max_edits, 'line', f'-{bucket}_width')])})"

    # A line near the lower bound of its length bucket also gets keys for the bucket below.
    lower_bucket = length_bucket_sql(f"greatest(length - {max_edits}, {min_length})")
    lines = lines.selectExpr("*", "length(line) AS length").selectExpr(
        "*", f"{length_bucket_sql('length')} AS own"
    )
    lines = lines.selectExpr("*", f"nullif({lower_bucket}, own) AS below")
    for bucket in ("own", "below"):
        segments = [
            f"substr(line, {i} * {bucket}_width + 1, {bucket}_width) AS {bucket}_{i}"
            for i in range(1, max_edits)
        ]
        lines = lines.selectExpr(
            "*", f"int({bucket} DIV {max_edits + 1}) AS {bucket}_width"
        ).selectExpr("*", *segments)
    all_keys = f"concat({bucket_keys_sql('own')}, IF(below IS NULL, array(), {bucket_keys_sql('below')}))"
    return lines.withColumn(
        "keys", F.expr(f"IF(length < {min_length}, array(), {all_keys})")
    )


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return the locations of lines that are exact duplicates of an earlier line."""
    location = F.struct(*_PLACE)
    digest_stats = sketches.groupBy(*_DIGEST).agg(
        F.min(location).alias("first"), F.count("*").alias("copies")
    )
    duplicate_digests = store(
        digest_stats.filter("copies > 1").drop("copies"), "copied_lines"
    )
    return (
        join_lookup(sketches, hint_shuffle_hash_if_small(duplicate_digests), _DIGEST)
        .filter(location > F.col("first"))
        .select(*_PLACE)
    )


def _find_index_hits(sketches: DataFrame) -> DataFrame:
    """Return the location and ``key`` for each index key that a line shares with a non-identical line."""
    postings = sketches.select(*_PLACE, _DIGEST[0], F.explode("keys").alias("key"))
    digest_bounds = postings.groupBy("key").agg(
        F.min(_DIGEST[0]).alias("one"), F.max(_DIGEST[0]).alias("other")
    )
    shared_keys = store(
        digest_bounds.filter("one < other").select("key"), "shared_keys"
    )
    return postings.join(
        hint_shuffle_hash_if_small(shared_keys), "key", "left_semi"
    ).select(*_PLACE, "key")


def _with_line_text(flagged_lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Return each flagged line's ``hits`` and an ``entry`` struct with the text and metadata needed for verification."""
    flagged_by_doc = flagged_lines.groupBy("doc_id", "version").agg(
        F.collect_list(F.struct("line_no", "hits")).alias("wanted")
    )

    def attach_text(lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda flagged: flagged.withField("line", lines[flagged["line_no"]]),
        )

    matched_docs = select_versioned_texts(docs).join(
        hint_shuffle_hash_if_small(flagged_by_doc), ["doc_id", "version"]
    )
    lines = matched_docs.select(
        "doc_id", "version", F.inline(let(F.split("text", "\n"), attach_text))
    )
    prefilter_cols = [
        F.length("line").alias("length"),
        bigram_parities(F.col("line")).alias("parities"),
    ]
    return lines.select(
        F.struct(F.struct(*_PLACE).alias("place"), *prefilter_cols, "line").alias(
            "entry"
        ),
        "hits",
    )


def _small_groups(
    suspects: DataFrame, matching: LineDedupConfig
) -> list[tuple[DataFrame, DataFrame]]:
    """Split hot keys. Return, per level, the ``entry`` and ``key`` rows and the ``tiles`` count of each key to search.

    Any two matching lines share one of those keys. The first level uses the candidates' original keys, and each later
    level re-keys the lines that the previous one left under hot keys. Hot keys from one template have nearly the same
    lines, and so usually the same MinHash. That hash identifies their ``family``, which is split only once.
    """
    levels = []
    while True:
        entries = suspects.select("entry", F.explode("hits").alias("key"))
        sample_hash = F.xxhash64(F.lit(len(levels)), "entry.place")
        tile_count = F.ceil(
            F.sum(F.col("entry.length") + 64) / matching.tile_bytes
        ).alias("tiles")
        key_sizes = entries.groupBy("key").agg(
            tile_count, F.count("*").alias("lines"), F.min(sample_hash).alias("family")
        )
        key_sizes = store(key_sizes.filter("lines > 1"), "key_sizes")
        hot_keys = store(
            key_sizes.filter(F.col("lines") > matching.recut_lines), "crowds"
        )
        if len(levels) == _MAX_RECUTS or hot_keys.count() == 0:
            break
        hot_key_lines = join_lookup(entries, hot_keys, ["key"]).select(
            "key", "lines", "family", "entry.line", sample_hash.alias("draw")
        )
        splits = store(find_hot_key_splits(hot_key_lines, matching.max_edits), "cuts")
        if splits.count() == 0:
            break
        levels.append(
            (entries, key_sizes.join(splits, "key", "left_anti").select("key", "tiles"))
        )
        entries_to_split = join_lookup(entries, splits, ["key"]).drop("key").distinct()
        new_keys = F.expr(segment_keys_sql("entry.line", matching.max_edits)).alias(
            "hits"
        )
        suspects = store(entries_to_split.select("entry", new_keys), "recut_lines")
    return [*levels, (entries, key_sizes.select("key", "tiles"))]


def _verify_candidates(suspects: DataFrame, matching: LineDedupConfig) -> DataFrame:
    """Return the location (``place``) of each line that matches an earlier line indexed under one of its keys.

    Each key's lines are split into tiles distributed across the cluster, and line pairs are never materialized as rows.
    In a large group of near duplicates almost every line has a match in any single tile, so only the lines left
    unmatched by the first tile probe the rest.
    """
    levels = _small_groups(suspects, matching)
    key_sizes = reduce(DataFrame.union, [level_sizes for _, level_sizes in levels])
    probes = reduce(DataFrame.union, [join_lookup(*level, ["key"]) for level in levels])
    tiles = probes.groupBy(
        "key", "tiles", F.pmod(F.xxhash64("entry.place"), "tiles").alias("tile")
    ).agg(
        F.collect_list("entry").alias("others"), F.min("entry.place").alias("earliest")
    )
    if key_sizes.filter(F.col("tiles") > matching.crowd).count() == 0:
        return _probe_tiles(probes, "sequence(0, tiles - 1)", tiles, matching.max_edits)
    first_matches = store(
        _probe_tiles(probes, "array(0L)", tiles, matching.max_edits), "first_matches"
    )
    unmatched_probes = probes.filter("tiles > 1").join(
        first_matches, F.col("entry.place") == F.col("place"), "left_anti"
    )
    return first_matches.union(
        _probe_tiles(
            unmatched_probes, "sequence(1, tiles - 1)", tiles, matching.max_edits
        )
    )


def _probe_tiles(
    probes: DataFrame, tile_ids_sql: str, tiles: DataFrame, max_edits: int
) -> DataFrame:
    probe = F.col("entry")

    def is_earlier_match(candidate: Column) -> Column:
        passes_prefilter = (
            (F.abs(probe["length"] - candidate["length"]) <= max_edits)
            & passes_bigram_filter(probe["parities"], candidate["parities"], max_edits)
            & (candidate["place"] < probe["place"])
        )
        return F.when(
            passes_prefilter,
            within_edit_distance(probe["line"], candidate["line"], max_edits),
        ).otherwise(False)

    has_match = F.when(
        F.col("earliest") < probe["place"], F.exists("others", is_earlier_match)
    )
    # Salt the probe side into as many buckets as the key has tiles, so that no task receives all of either side.
    salted_probes = probes.selectExpr(
        "entry",
        "key",
        "pmod(xxhash64(entry.place), tiles) AS lane",
        f"explode({tile_ids_sql}) AS tile",
    )
    replicated_tiles = tiles.selectExpr("*", "explode(sequence(0, tiles - 1)) AS lane")
    return (
        salted_probes.join(replicated_tiles, ["key", "tile", "lane"])
        .filter(has_match)
        .select(probe["place"].alias("place"))
    )
