"""Document fingerprinting with closed syncmers (Edgar, 2021).

A k-mer is ``k`` consecutive bytes of UTF-8 text. It is a closed syncmer if its first or last s-mer (substring of ``s``
bytes) has the minimum CRC-32 of all its s-mers. Selection depends only on the k-mer itself, so a passage yields the same
anchors at any position, and every passage of ``2k - s`` bytes has at least one. About two in ``k - s + 1`` k-mers
are selected. The module uses only built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantloss.llm.documents import text_or_empty

# K-mers per generated row. A much larger value would make the generated method too long for the JVM to optimise.
_STRIDE = 16


@dataclass(frozen=True)
class SyncmerScheme:
    k: int = 32
    s: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError("the inner substring must be shorter than the k-mer")


def extract_anchors(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    scheme: SyncmerScheme = SyncmerScheme(),
) -> DataFrame:
    """Return one row per closed syncmer with the keys, its zero-based byte ``position`` and its 64-bit ``anchor`` hash.

    A text too short to guarantee a syncmer, including an empty or null one, also gets a whole-text anchor at position 0.
    Duplicate rows produce duplicate anchors. No shuffle is required.
    """
    return _compute_anchors(
        docs.select(*_alias_by_position(keys), _text_bytes()), scheme
    ).toDF(*keys, "position", "anchor")


def fingerprints(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    keep: Sequence[str] = (),
    scheme: SyncmerScheme = SyncmerScheme(),
) -> DataFrame:
    """Return each row's ``keys``, ``keep`` columns and ``fingerprint``, a sorted array of its distinct 32-bit anchors.

    Identical texts have identical fingerprints, and a fingerprint is never empty. Keys may be null or duplicated. Only
    aggregated fingerprints are shuffled, and there is no shuffle if the input is already partitioned by a subset of the keys.
    """
    id_cols = [*_alias_by_position(keys), F.monotonically_increasing_id().alias("_row")]
    group_cols = docs.select(*id_cols).columns
    input_df = docs.select(*id_cols, *_alias_by_position(keep, "_kept"), _text_bytes())
    passthrough_cols = [name for name in input_df.columns if name.startswith("_kept")]
    fingerprint = F.sort_array(
        F.array_distinct(F.collect_list(F.shiftright("anchor", 32).cast("int")))
    )
    # Also group by the text hash, so each fingerprint stays intact even if a retried task assigns different row ids.
    anchors = _compute_anchors(
        input_df.withColumn("_version", F.xxhash64("_bytes")),
        scheme,
        once=passthrough_cols,
    )
    aggregated = anchors.groupBy(*group_cols, "_version").agg(
        *[F.first(name, ignorenulls=True) for name in passthrough_cols], fingerprint
    )
    return aggregated.drop("_row", "_version").toDF(*keys, *keep, "fingerprint")


def serialize_fingerprint(fingerprint: Column) -> Column:
    """Serialize a fingerprint as a JSON array of its anchors in decimal."""
    return F.to_json(fingerprint)


def dice_similarity(left: Column, right: Column) -> Column:
    """Return the Dice similarity of two fingerprints (0 to 1), which approximates the fraction of shared text."""
    return 2 * F.size(F.array_intersect(left, right)) / (F.size(left) + F.size(right))


def find_matching_passages(
    docs: DataFrame, pairs: DataFrame, scheme: SyncmerScheme = SyncmerScheme()
) -> DataFrame:
    """Locate the shared text of each document pair (``doc_id``, ``other_id``), with one row per pair and byte ``shift``.

    The byte range from ``start`` to ``end`` covers the ``n_anchors`` anchors that occur ``shift`` bytes later in the
    other document. The n-th occurrence of an anchor joins only to its n-th occurrence in the other document, which keeps
    the join size linear for repetitive text.
    """
    pairs = pairs.select("doc_id", "other_id").distinct()
    paired_ids = pairs.select(F.explode(F.array("doc_id", "other_id")).alias("doc_id"))
    anchors = extract_anchors(
        docs.select("doc_id", "text").join(paired_ids, "doc_id", "left_semi"),
        scheme=scheme,
    ).distinct()
    anchors = anchors.withColumn(
        "nth",
        F.row_number().over(Window.partitionBy("doc_id", "anchor").orderBy("position")),
    )
    other_anchors = anchors.withColumnsRenamed(
        {"doc_id": "other_id", "position": "other_position"}
    )
    matches = pairs.join(anchors, "doc_id").join(
        other_anchors, ["other_id", "anchor", "nth"]
    )
    return matches.groupBy(
        "doc_id", "other_id", F.expr("other_position - position AS shift")
    ).agg(
        F.min("position").alias("start"),
        (F.max("position") + scheme.k).alias("end"),
        F.count("*").alias("n_anchors"),
    )


def _alias_by_position(names: Sequence[str], prefix: str = "_key") -> list[Column]:
    return [F.col(name).alias(f"{prefix}{index}") for index, name in enumerate(names)]


def _text_bytes() -> Column:
    return text_or_empty().cast("binary").alias("_bytes")


def _compute_anchors(
    df: DataFrame, scheme: SyncmerScheme, once: Sequence[str] = ()
) -> DataFrame:
    """Compute the anchors of ``_bytes`` and pass other columns through. Those in ``once`` are null after a text's first anchors.

    Higher-order array functions are interpreted and would be several times slower, so this uses generators, which Spark
    compiles into nested loops. Each outer row covers one stride of k-mers and hashes their s-mers once. The minimum hash
    of the s-mers common to all k-mers in the stride rejects most of those k-mers with a single comparison.
    """
    k = scheme.k
    s = scheme.s
    n_smers = scheme.k - scheme.s + 1
    stride = min(_STRIDE, n_smers)
    smer_hashes = ", ".join(
        f"crc32(substring(_span, {offset + 1}, {s}))"
        for offset in range(stride + n_smers - 1)
    )
    n_kmers = f"greatest(length(_span) - {k - 1}, 0)"
    n_candidates = f"{n_kmers} + int(_at = 0 AND length(_bytes) < {2 * k - s})"
    common_min = f"array_min(slice(_orders, {stride}, {n_smers - stride + 1}))"
    edge_min = f"least(get(_orders, _place), get(_orders, _place + {n_smers - 1}))"
    is_whole_text = f"_place = {n_kmers}"
    passthrough_exprs = [
        f"IF(_at < {n_smers}, {name}, NULL) AS {name}" if name in once else name
        for name in df.columns
    ]
    return (
        # Force evaluation of the input columns here. Codegen otherwise defers each to its first use, once per anchor.
        df.selectExpr("*", "explode(array(struct(*))) AS _forced")
        .selectExpr(
            "*",
            f"explode(sequence(0, greatest(length(_bytes) - {k}, 0), {stride})) AS _at",
        )
        .selectExpr("*", f"substring(_bytes, _at + 1, {stride + k - 1}) AS _span")
        .selectExpr("*", f"array({smer_hashes}) AS _orders")
        .selectExpr(
            "*",
            f"posexplode(array_repeat({common_min}, {n_candidates})) AS (_place, _least)",
        )
        .filter(
            f"{is_whole_text} OR {edge_min} <= _least AND {edge_min} = array_min(slice(_orders, _place + 1, {n_smers}))"
        )
        .selectExpr(
            *passthrough_exprs,
            f"IF({is_whole_text}, 0, _at + _place) AS position",
            f"xxhash64(IF({is_whole_text}, _bytes, substring(_span, _place + 1, {k}))) AS anchor",
        )
        .drop("_bytes")
    )
