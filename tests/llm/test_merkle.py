"""Compare the manifest with a reference Merkle tree built in memory, level by level."""

import hashlib
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from slopewise.llm import jobs, merkle
from slopewise.llm.merkle import (
    build_manifest,
    leaf_digest,
    proof_digest,
    verify_proofs,
)
from slopewise.llm.settings import MANIFEST_FIELDS
from tests.llm.support import frame, random_text, sorted_rows, with_conflicting_columns

ROWS = "doc_id long, lang string, text string"
FIELDS = ("doc_id", "lang", "text")


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(values):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def reference_merkle_tree(nodes, arity):
    """Return the root hash and each node's inclusion proof as a list of `(left, right)` sibling hashes."""
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for proof, position in zip(proofs, positions):
            start = position - position % arity
            proof.append(
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + arity]),
                )
            )
        nodes = [
            digest(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ]
        positions = [position // arity for position in positions]
    return nodes[0], proofs


def reference_manifest(leaves, arity=2):
    """Return `(lang, doc_id, leaf, subroot, root, proof)` for each `(lang, doc_id, leaf)`."""
    languages = sorted(
        {lang for lang, _, _ in leaves},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    sorted_leaves = sorted(
        leaves, key=lambda leaf: (leaf[1] is not None, leaf[1] or 0, leaf[2])
    )
    leaf_groups = [
        [leaf for leaf in sorted_leaves if leaf[0] == lang] for lang in languages
    ]
    subtrees = [
        reference_merkle_tree([leaf[2] for leaf in group], arity)
        for group in leaf_groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        (*leaf, subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            leaf_groups, subtrees, subroot_proofs
        )
        for leaf, proof in zip(group, proofs)
    ]


def collect_manifest(manifest_df):
    return sorted_rows(
        (*row[:5], [tuple(step) for step in row.proof]) for row in manifest_df.collect()
    )


def assert_matches_reference_manifest(df, rows, arity=2):
    expected = reference_manifest(
        [(row[1], row[0], reference_leaf_hash(row)) for row in rows], arity
    )
    manifest_df = verify_proofs(
        build_manifest(df, FIELDS, "lang", "doc_id", arity=arity), col("leaf")
    )
    assert collect_manifest(manifest_df.where("verified")) == sorted_rows(expected)


@pytest.mark.parametrize(("arity", "block_nodes"), [(2, 4), (3, 10), (2, 1_024)])
def test_group_sizes_around_block_boundaries(
    spark, many_partitions, monkeypatch, arity, block_nodes
):
    monkeypatch.setattr(merkle, "BLOCK_NODES", block_nodes)
    sizes = [1, 2, 3, 4, 5, 8, 9, 10, 16, 17, 27, 65, 82]
    rows = [
        (7 * i - 30, f"group {size}", f"text {i}")
        for size in sizes
        for i in range(size)
    ]
    assert_matches_reference_manifest(frame(spark, rows, ROWS), rows, arity)


def test_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(merkle, "BLOCK_NODES", 8)
    rows = [
        *[
            (1, None, None),
            (2, None, ""),
            (3, "", "-"),
            (None, "é", "ñ"),
            (4, "z", random_text(1, 200_000)),
        ],
        *[(5, "￿", "b"), (5, "￿", "a"), (6, "😀", "1:a")],
        *[(7, "z", "a repeated row")] * 20,
    ]
    df = with_conflicting_columns(
        frame(spark, rows, ROWS), "leaf", "tree", "digest", "rank", "n", "proof"
    )
    assert_matches_reference_manifest(df, rows)


def test_single_row_root_equals_leaf_hash(spark):
    (row,) = build_manifest(
        frame(spark, [(1, "en", "é")], ROWS), FIELDS, "lang", "doc_id"
    ).collect()
    assert (
        row.leaf == row.subroot == row.root == digest("1:12:en2:é") and row.proof == []
    )


def test_only_tampered_rows_fail_verification(spark):
    df = with_conflicting_columns(
        frame(spark, [(i, "en", f"text {i}") for i in range(9)], ROWS), "root"
    )
    manifest_df = build_manifest(df, FIELDS, "lang", "doc_id", keep=["text", "root"])
    # Simulate tampering by changing one row's text.
    verification_df = verify_proofs(
        manifest_df.replace("text 4", "forged", "text"), leaf_digest(*map(col, FIELDS))
    )
    rows = verification_df.withColumn("siblings", proof_digest(col("proof"))).collect()
    assert [row.doc_id for row in rows if not row.verified] == [4]
    assert all(
        row.siblings == digest(*(side for step in row.proof for side in step))
        for row in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        build_manifest(frame(spark, [], ROWS), FIELDS, "lang", "doc_id").collect() == []
    )


def test_dataset_manifest_matches_reference_without_python_udfs(spark, given_dir):
    docs = pq.read_table(f"{given_dir}/documents.parquet").to_pylist()
    leaves = [
        (
            doc["lang"],
            doc["doc_id"],
            reference_leaf_hash(doc[name] for name in MANIFEST_FIELDS),
        )
        for doc in docs
    ]
    manifest_df = jobs.dataset_manifest(spark, given_dir)
    assert collect_manifest(manifest_df) == sorted_rows(reference_manifest(leaves))
    assert not re.search(
        "Python|Arrow|Pandas",
        manifest_df._jdf.queryExecution().executedPlan().toString(),
    )
