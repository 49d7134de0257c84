"""Merkle manifests: a single root digest for the corpus and a short inclusion proof for each document.

Digests are lowercase hexadecimal SHA-256, and a parent node is the digest of its children's concatenated hex digests.
Each language has a tree over its documents, whose root is its *subroot*. The subroots are the leaves of a top-level tree.

Proofs are built as incremental witnesses. Leaves are appended in order, and a subtree whose sibling group is incomplete
holds the partial witnesses of its leaves; once the group is complete, each witness is extended by one step. Tasks do this
for aligned blocks of leaves. The same procedure is applied recursively to the block roots until one remains, and then
to the subroots. No task holds more than one block, and only the size of the largest tree is collected to the driver.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantloss.distributed.skew import join_lookup
from plantloss.llm.execution import (
    arrow_layout,
    to_record_batch,
    ship_library,
    store,
    materialize,
)
from plantloss.llm.ranking import with_positions
from plantloss.sources import scratch

DEFAULT_LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
MANIFEST_COLUMNS = ("doc_id", "lang", "position", "leaf", "subroot", "root", "proof")

# Each proof step is the concatenated sibling digests, with this placeholder at the position of the node being proven.
PROOF_PLACEHOLDER = "*"


@dataclass(frozen=True)
class TreeShape:
    """``arity`` is the branching factor. ``block_levels`` is the block height, which does not affect the result."""

    arity: int = 2
    block_levels: int = 10

    def __post_init__(self) -> None:
        if self.arity < 2 or self.block_levels < 1 or self.block_size > 1 << 16:
            raise ValueError(
                "the arity must be at least 2, and a block must have 2 to 65,536 leaves"
            )

    @property
    def block_size(self) -> int:
        return self.arity**self.block_levels

    def block_height(self, tree_size: int) -> int:
        """Return the number of levels in each block of a tree. A partial last block has the same height as the others."""
        return sum(self.arity**level < tree_size for level in range(self.block_levels))


class _Subtree(NamedTuple):
    digest: str
    witnesses: list[list[str]]


class IncrementalMerkleTree:
    """An append-only Merkle tree that extends each leaf's witness as its subtrees are completed."""

    def __init__(self, arity: int):
        self.witnesses: list[list[str]] = []
        self._arity = arity
        self._open: defaultdict[int, list[_Subtree]] = defaultdict(list)

    def append(self, leaf: str) -> None:
        self.witnesses.append([])
        self._add(0, _Subtree(leaf, self.witnesses[-1:]))

    def close(self, height: int) -> str:
        """Finalize the partial sibling group at each level and return the root digest at ``height``."""
        for level in range(height):
            if self._open[level]:
                self._complete(level)
        (root,) = self._open[height]
        return root.digest

    def _add(self, level: int, subtree: _Subtree) -> None:
        self._open[level].append(subtree)
        if len(self._open[level]) == self._arity:
            self._complete(level)

    def _complete(self, level: int) -> None:
        siblings = self._open.pop(level)
        digests = [sibling.digest for sibling in siblings]
        merged_witnesses = []
        for index, sibling in enumerate(siblings):
            step = "".join([*digests[:index], PROOF_PLACEHOLDER, *digests[index + 1 :]])
            for witness in sibling.witnesses:
                witness.append(step)
            merged_witnesses += sibling.witnesses
        self._add(
            level + 1,
            _Subtree(
                hashlib.sha256("".join(digests).encode()).hexdigest(), merged_witnesses
            ),
        )


def leaf_digest(fields: Sequence[str | Column] = DEFAULT_LEAF_FIELDS) -> Column:
    """Hash a row. Null fields are encoded as ``-``, and all others as their UTF-8 byte length, a colon and the value."""
    values = [
        (F.col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    length_prefixed = [
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    ]
    return F.sha2(
        F.concat(*[F.coalesce(value, F.lit("-")) for value in length_prefixed]), 256
    )


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. It matches the manifest's root only if neither was altered."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.replace(step, F.lit(PROOF_PLACEHOLDER), node), 256),
    )


def proof_siblings(proof: Column) -> Column:
    """Concatenate the sibling digests of a proof, from leaf to root and from left to right."""
    return F.replace(F.concat_ws("", proof), F.lit(PROOF_PLACEHOLDER))


def build_manifest(
    docs: DataFrame,
    shape: TreeShape = TreeShape(),
    fields: Sequence[str] = DEFAULT_LEAF_FIELDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build a manifest with one row per input row.

    Columns are ``doc_id``, ``lang``, ``position``, ``leaf``, ``subroot``, ``root``, ``proof`` and those in ``keep``.
    Languages are sorted bytewise and their leaves by id, both ascending with nulls first. Ties on id are broken by
    digest, and duplicate rows each get a leaf. A trailing node without siblings still gets a parent, but the root of a
    single-leaf tree is that leaf. Null and empty fields hash differently. Empty input produces no rows, and so no root.
    """
    return _with_proofs(_build_leaves(docs, leaf_digest(fields), keep), shape)


def extend_manifest(
    manifest: DataFrame,
    docs: DataFrame,
    shape: TreeShape = TreeShape(),
    fields: Sequence[str] = DEFAULT_LEAF_FIELDS,
) -> DataFrame:
    """Add documents to a manifest without rereading earlier texts. Equivalent to ``build_manifest`` on the union.

    New documents may have any ids and languages, and must include the manifest's ``keep`` columns. A document that is
    already listed gets a second leaf. The root changes, as does every proof.
    """
    existing_leaves = _build_leaves(manifest, F.col("leaf"), manifest.columns)
    return _with_proofs(
        existing_leaves.union(
            _build_leaves(docs, leaf_digest(fields), manifest.columns)
        ),
        shape,
    )


def is_complete(manifest: DataFrame, root: str, shape: TreeShape = TreeShape()) -> bool:
    """Check that the manifest lists exactly the leaves under a trusted root, including duplicates. False if it is empty.

    Proofs show inclusion, not completeness, so ``audit_documents`` cannot detect a document that was removed or
    duplicated along with its manifest entry. Recomputing the root from the listed leaves does detect this.
    """
    with scratch.scope(manifest.sparkSession):
        return _with_proofs(_build_leaves(manifest, F.col("leaf"), ()), shape).select(
            "root"
        ).first() == (root,)


def audit_documents(
    docs: DataFrame,
    manifest: DataFrame,
    root: str,
    fields: Sequence[str] = DEFAULT_LEAF_FIELDS,
) -> DataFrame:
    """Return a ``status`` for each ``doc_id`` in the documents or the manifest, verified against a trusted root.

    The status is ``unproven`` if the entry's proof fails, and otherwise ``added``, ``missing``, ``changed`` or
    ``intact``. Rows with a duplicate or null id are intact only if each occurs as many times as it is listed.
    The corpus is unmodified if all documents are intact and the manifest passes ``is_complete``.
    """
    is_proven = root_from_proof(F.col("leaf"), F.col("proof")).eqNullSafe(root)
    expected_leaves = manifest.select(
        "doc_id", "leaf", F.lit(True).alias("is_listed"), is_proven.alias("is_proven")
    )
    actual_leaves = docs.select(
        "doc_id", leaf_digest(fields), F.lit(False), F.lit(True)
    )
    agg_exprs = [
        "count_if(is_listed) AS listed",
        "count_if(NOT is_listed) AS found",
        "every(is_proven) AS is_proven",
    ]
    status = F.expr("""
        CASE
            WHEN NOT every(is_proven) THEN 'unproven'
            WHEN sum(listed) = 0 THEN 'added'
            WHEN sum(found) = 0 THEN 'missing'
            WHEN any(listed != found) THEN 'changed'
            ELSE 'intact'
        END AS status""")
    return (
        expected_leaves.union(actual_leaves)
        .groupBy("doc_id", "leaf")
        .agg(*map(F.expr, agg_exprs))
        .groupBy("doc_id")
        .agg(status)
    )


def _build_leaves(df: DataFrame, digest: Column, keep: Sequence[str]) -> DataFrame:
    entry = F.struct(
        "doc_id",
        "lang",
        *[name for name in keep if name.lower() not in MANIFEST_COLUMNS],
    )
    return df.select("lang", "doc_id", entry.alias("entry"), digest.alias("node"))


def _with_proofs(leaves: DataFrame, shape: TreeShape) -> DataFrame:
    ship_library(leaves.sparkSession)

    def build_leaf_blocks() -> DataFrame:
        leaves_with_id = store(leaves, "leaves").withColumn(
            "row", F.monotonically_increasing_id()
        )
        ranked_leaves = with_positions(
            leaves_with_id, "lang", ["doc_id", "node", "row"]
        )
        return _build_block_witnesses(
            ranked_leaves.drop("lang", "doc_id", "row"), shape
        )

    language_trees = _build_upper_levels(
        materialize(leaves.sparkSession, "leaf_blocks", build_leaf_blocks), shape
    )
    subroots = language_trees.tops.selectExpr(
        "0 AS corpus", "group_start AS language", "top AS node"
    )
    subroots = store(
        _build_block_witnesses(with_positions(subroots, "corpus", ["language"]), shape),
        "subroot_blocks",
    )
    subroots = _build_upper_levels(subroots, shape).leaves
    subroot_proofs = subroots.selectExpr(
        "language AS group_start", "top AS root", "witness AS rest"
    )
    return join_lookup(language_trees.leaves, subroot_proofs, ["group_start"]).select(
        "entry.*",
        "position",
        F.col("node").alias("leaf"),
        F.col("top").alias("subroot"),
        "root",
        F.concat("witness", "rest").alias("proof"),
    )


class _MerkleForest(NamedTuple):
    """``leaves`` has each leaf's full ``witness`` and tree root (``top``); ``tops`` has one row per tree with its root."""

    leaves: DataFrame
    tops: DataFrame


def _build_block_witnesses(nodes: DataFrame, shape: TreeShape) -> DataFrame:
    """Add each positioned node's ``witness`` within its block, and the block root as ``top``."""
    schema = StructType(
        [
            *nodes.schema,
            *StructType.fromDDL("block long, top string, witness array<string>"),
        ]
    )
    arrow_schema = arrow_layout(schema)

    def build_block_tree(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        tree = IncrementalMerkleTree(shape.arity)
        for node in block["node"].to_pylist():
            tree.append(node)
        block_root = tree.close(shape.block_height(block["group_size"][0].as_py()))
        columns = dict(
            zip(block.column_names, block.columns),
            top=[block_root] * len(block),
            witness=tree.witnesses,
        )
        return pa.table(to_record_batch(columns, arrow_schema))

    blocks = nodes.withColumn(
        "block", F.expr(f"position DIV {shape.block_size}")
    ).groupBy("group_start", "block")
    return blocks.applyInArrow(build_block_tree, schema)


def _build_upper_levels(blocks: DataFrame, shape: TreeShape) -> _MerkleForest:
    """Recursively build the upper levels from the roots of stored blocks, and extend each witness to its tree's root."""
    block_roots = blocks.filter(f"position % {shape.block_size} = 0")
    if (block_roots.agg(F.max("group_size")).first()[0] or 0) <= shape.block_size:
        return _MerkleForest(blocks, block_roots.select("group_start", "top"))
    block_count = f"(group_size - 1) DIV {shape.block_size} + 1"
    block_roots = block_roots.selectExpr(
        "group_start",
        f"{block_count} AS group_size",
        "block AS position",
        "top AS node",
    )
    upper_forest = _build_upper_levels(
        store(_build_block_witnesses(block_roots, shape), "upper_blocks"), shape
    )
    upper_witnesses = upper_forest.leaves.selectExpr(
        "group_start", "position AS block", "top", "witness AS rest"
    )
    joined = blocks.drop("top").join(upper_witnesses, ["group_start", "block"])
    return _MerkleForest(
        joined.withColumn("witness", F.concat("witness", "rest")).drop("rest"),
        upper_forest.tops,
    )
