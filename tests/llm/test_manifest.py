import random

import pytest
from pyspark.sql import functions as F

from plantloss.llm.manifest import (
    TreeShape,
    IncrementalMerkleTree,
    audit_documents,
    build_manifest,
    extend_manifest,
    root_from_proof,
    is_complete,
    proof_siblings,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    make_df,
    generate_text,
    assert_same_rows,
    with_conflicting_columns,
    make_rows_with_edge_cases,
)

DOCUMENTS_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    texts = make_rows_with_edge_cases(
        [*(generate_text(rng, 5) for _ in range(60)), "long " * 400_000]
    )
    languages = ["en"] * 12 + [None, "", "Z", "\uffff", "😀"]
    rows = [
        (
            i,
            rng.choice(["web", "-", None]),
            rng.choice(languages),
            t and len(t) or None,
            t,
        )
        for i, t in texts
    ]
    return [*rows, rows[5], (1000, "web", "alone", -1, "1:x")]


@pytest.mark.parametrize("arity", [2, 3])
def test_incremental_tree_matches_brute_force_root_and_witnesses(arity):
    for size in range(1, 40):
        leaves, tree = [
            brute_force.sha256(str(i)) for i in range(size)
        ], IncrementalMerkleTree(arity)
        for leaf in leaves:
            tree.append(leaf)
        root = tree.close(TreeShape(arity).block_height(size))
        siblings = ["".join(witness).replace("*", "") for witness in tree.witnesses]
        assert (root, siblings) == brute_force.merkle_tree(leaves, arity)


def test_witness_is_extended_when_sibling_subtree_completes():
    tree, lengths = IncrementalMerkleTree(2), []
    for leaf in "abcde":
        tree.append(leaf)
        lengths.append([len(witness) for witness in tree.witnesses])
    assert lengths == [[0], [1, 1], [1, 1, 0], [2, 2, 2, 2], [2, 2, 2, 2, 0]]


@pytest.mark.parametrize(
    "shape", [TreeShape(), TreeShape(2, 2), TreeShape(3, 1)], ids=str
)
def test_manifest_matches_brute_force_for_each_tree_shape(spark, rows, shape):
    manifest_df = build_manifest(
        with_conflicting_columns(make_df(spark, rows, DOCUMENTS_SCHEMA)),
        shape,
        keep=["block", "leaf"],
    )
    recomputed_root = root_from_proof(F.col("leaf"), F.col("proof"))
    actual_df = manifest_df.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_siblings(F.col("proof")),
        recomputed_root,
        "block",
    )
    assert assert_same_rows(
        actual_df,
        [
            (*row, row[3], "my block")
            for row in brute_force.merkle_manifest(rows, shape.arity)
        ],
    )


def test_manifest_handles_single_document_and_empty_input(spark, rows):
    (entry,) = build_manifest(make_df(spark, rows[:1], DOCUMENTS_SCHEMA)).collect()
    assert (entry.subroot, entry.root, entry.proof) == (entry.leaf, entry.leaf, [])
    assert build_manifest(make_df(spark, [], DOCUMENTS_SCHEMA)).collect() == []


def test_extended_manifest_matches_brute_force_on_all_documents(spark, rows):
    is_initial = [i % 3 > 0 and row[2] != "Z" for i, row in enumerate(rows)]
    initial_rows, new_rows = (
        [row for row, flag in zip(rows, is_initial) if flag == target]
        for target in (True, False)
    )
    initial_df = build_manifest(
        with_conflicting_columns(make_df(spark, initial_rows, DOCUMENTS_SCHEMA)),
        keep=["block"],
    )
    extended_df = extend_manifest(
        initial_df, with_conflicting_columns(make_df(spark, new_rows, DOCUMENTS_SCHEMA))
    )
    actual_df = extended_df.select(
        "doc_id", "leaf", "subroot", "root", proof_siblings(F.col("proof")), "block"
    )
    assert assert_same_rows(
        actual_df, [(*row, "my block") for row in brute_force.merkle_manifest(rows, 2)]
    )


def test_deleting_document_and_its_entry_passes_audit_but_fails_completeness_check(
    spark,
):
    docs_df = make_df(
        spark,
        [(doc_id, "web", "en", 4, "text") for doc_id in range(5)],
        DOCUMENTS_SCHEMA,
    )
    manifest_df = build_manifest(docs_df)
    root = manifest_df.first().root
    partial_df = manifest_df.filter("doc_id != 4")
    assert {
        row.status
        for row in audit_documents(
            docs_df.filter("doc_id != 4"), partial_df, root
        ).collect()
    } == {"intact"}
    assert [
        is_complete(df, root) for df in (manifest_df, partial_df, manifest_df.limit(0))
    ] == [True, False, False]


def test_audit_reports_status_of_each_document(spark):
    original_rows = [(doc_id, "web", "en", 4, "text") for doc_id in [*range(6), None]]
    manifest_df = build_manifest(make_df(spark, original_rows, DOCUMENTS_SCHEMA))
    # Simulate tampering: an updated row, a deleted row, a duplicate, an inserted row and a forged proof.
    current_rows = [
        original_rows[0],
        (1, "web", "en", 4, "Text"),
        original_rows[3],
        *original_rows[3:],
        (9, None, None, None, None),
    ]
    forged_df = manifest_df.withColumn(
        "proof", F.expr("IF(doc_id = 4, reverse(proof), proof)")
    )
    assert dict(
        audit_documents(
            make_df(spark, current_rows, DOCUMENTS_SCHEMA),
            forged_df,
            manifest_df.first().root,
        ).collect()
    ) == {
        0: "intact",
        1: "changed",
        2: "missing",
        3: "changed",
        4: "unproven",
        5: "intact",
        9: "added",
        None: "intact",
    }
