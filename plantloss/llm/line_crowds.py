"""New segments for a crowd of lines that share one, placed where the lines differ. All are built-in expressions.

Any cuts will do for the segment-partition join, as long as the two lines of a pair use the same. So a sample may choose
them, and a poor choice costs time but loses no match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SAMPLE_LINES = 48
# New cuts are taken if two lines of the sample share less than this many of the new keys on average.
_MAX_SHARED_KEY_RATIO = 0.75

# The three characters ahead, at every position except the middle of a surrogate pair.
_TRIGRAM_PATTERN = r"(?s)(?=([^\uDC00-\uDFFF]..))"


def find_hot_key_splits(members: DataFrame, edits: int) -> DataFrame:
    """``key``, ``family`` and ``cuts`` for the crowded keys whose lines those cuts tell apart.

    ``members`` has each ``line`` of such a key, with the key's number of ``lines`` and ``family`` and the line's hash
    ``draw``. Where a sampled line has characters that the most similar one lacks, it is not the template speaking.
    The cuts give each segment an equal share of those places.
    """
    sampled = members.filter(f"(draw / {2**64}D + 0.5D) * lines < {_SAMPLE_LINES}")
    families = sampled.groupBy("family").agg(
        F.collect_set("key").alias("keys"),
        F.expr("sort_array(collect_set(struct(draw, line))).line AS sample"),
    )
    own, others = (
        f"regexp_extract_all({line}, r'{_TRIGRAM_PATTERN}')"
        for line in ("one", "other")
    )
    differences = f"transform(array_except({own}, {others}), gram -> instr(one, gram))"
    cuts = [
        "0",
        *(
            f"places[int(size(places) * {part}L DIV {edits + 1})]"
            for part in range(1, edits + 1)
        ),
    ]
    shared = _flat_map_adjacent_sql("sample_keys", "array_intersect(one, other)")
    return (
        families.withColumn("alike", F.sort_array("sample"))
        .withColumn(
            "places", F.sort_array(F.expr(_flat_map_adjacent_sql("alike", differences)))
        )
        .withColumn(
            "cuts", F.expr(f"IF(size(places) > 0, array({', '.join(cuts)}), NULL)")
        )
        .withColumn(
            "sample_keys",
            F.expr(f"transform(sample, line -> {segment_keys_sql('line', edits)})"),
        )
        .withColumn(
            "helps",
            F.expr(
                f"cuts IS NOT NULL AND size({shared}) < {_MAX_SHARED_KEY_RATIO} * (size(sample) - 1)"
            ),
        )
        .selectExpr("explode(IF(helps, keys, NULL)) AS key", "family", "cuts")
    )


def segment_keys_sql(line: str, edits: int) -> str:
    """SQL for the keys of a line of a ``family`` whose segments start at ``cuts``.

    The first segment is sought at the start and each inner one near its own place. The last runs to the end of the
    shorter line of a pair, so a line has that key for each length that its partner could have.
    """
    keys = [
        f"xxhash64(family, {part}, substr({line}, cuts[{part}] + {shift + 1}, cuts[{part + 1}] - cuts[{part}]))"
        for part in range(edits)
        for shift in range(-part, part + 1)
    ]
    keys += [
        f"xxhash64(family, {edits}, length({line}) - {longer_by}, substr({line}, cuts[{edits}] + {longer_by + 1}))"
        for longer_by in range(edits + 1)
    ]
    return f"array_distinct(array({', '.join(keys)}))"


def _flat_map_adjacent_sql(items: str, results: str) -> str:
    """SQL for the arrays that ``results`` gives for each item ``one`` and the next, ``other``, end to end."""
    pairs = f"slice({items}, 1, size({items}) - 1), slice({items}, 2, size({items}))"
    return f"flatten(zip_with({pairs}, (one, other) -> {results}))"
