"""Test manifest building and auditing against a reference Merkle tree, using tampered synthetic documents."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reelkin.llm.merkle import audit, build_manifest, root_from_proof, get_root_digest
from reelkin.llm.midstates import ParentNode
from reelkin.llm.queries import audit_report
from reelkin.runtime.limits import ROWS_PER_TASK
from tests.helpers import configured
from tests.llm.samples import (
    to_sorted_tuples,
    make_edge_case_documents,
    table,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(nodes):
    """Return the root hash and each leaf's inclusion proof, as (left, right) sibling hashes per level."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        for leaf_idx, proof in enumerate(proofs):
            idx = leaf_idx // span
            proof.append(
                (
                    "".join(nodes[idx - idx % 16 : idx]),
                    "".join(nodes[idx + 1 : idx - idx % 16 + 16]),
                )
            )
        nodes, span = [
            digest(*nodes[start : start + 16]) for start in range(0, len(nodes), 16)
        ], span * 16
    return nodes[0], proofs


def compute_expected_report(rows, tamper):
    by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], compute_leaf_hash(row))
    ):
        by_source[row[1]].append(row)
    sources = sorted(
        by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    trees = [
        build_merkle_tree([compute_leaf_hash(row) for row in by_source[source]])
        for source in sources
    ]
    root, source_proofs = build_merkle_tree([subroot for subroot, _ in trees])
    for source, (subroot, proofs), source_proof in zip(sources, trees, source_proofs):
        for row, proof in zip(by_source[source], proofs):
            computed_root = compute_leaf_hash(tamper(row))
            for left, right in proof + source_proof:
                computed_root = digest(left, computed_root, right)
            proof_digest = digest(
                *(left + right for left, right in proof + source_proof)
            )
            yield row[0], compute_leaf_hash(
                row
            ), subroot, root, proof_digest, computed_root, computed_root == root


def test_parent_node_rehashes_any_slot_and_is_reusable():
    children = [digest(str(n)) for n in range(16)]
    parent = ParentNode(children)
    for slot in [*range(16)] * 2:
        assert parent.fold(slot, digest("other")) == digest(
            *children[:slot], digest("other"), *children[slot + 1 :]
        )


EDGE_CASE_ROWS = [
    (n, source, lang, len(text or "") or None, text)
    for n, text, lang, source in make_edge_case_documents()
]
ROW_COUNTS_BY_SOURCE = {
    "hot": 9_000,
    "": 4_097,
    "top": 256,
    "\uffff": 17,
    "\U0001f600": 16,
    "é": 2,
}
ROW_COUNTS_BY_SOURCE |= {f"s{n}": 1 for n in range(260)}
MANY_ROWS = [
    (hash((idx, n)), source, "en", 3, f"T{n}")
    for idx, source in enumerate(ROW_COUNTS_BY_SOURCE)
    for n in range(ROW_COUNTS_BY_SOURCE[source])
]


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_ROWS + MANY_ROWS + [MANY_ROWS[1]] * 500, MANY_ROWS[:1], MANY_ROWS[:40]],
    ids=["many sources", "one leaf", "one source"],
)
def test_proofs_and_recomputed_roots_match_reference_tree(
    spark, split_everything, rows
):
    def tamper(row):
        return (*row[:4], row[4].lower()) if row[3] == 3 and row[0] % 5 == 0 else row

    original_df, tampered_df = (
        with_conflicting_columns(table(spark, data, DOCUMENTS_SCHEMA))
        for data in (rows, map(tamper, rows))
    )
    with configured(spark, {ROWS_PER_TASK.setting: 100_000}):
        assert to_sorted_tuples(
            audit_report(original_df, tampered_df).collect()
        ) == to_sorted_tuples(compute_expected_report(rows, tamper))


def test_stored_manifest_detects_changed_and_missing_documents_and_has_self_contained_proofs(
    spark, tmp_path
):
    rows = [(n, "ab"[n % 2], "en", 1, "x") for n in range(40)]
    build_manifest(table(spark, rows, DOCUMENTS_SCHEMA)).write.parquet(
        f"{tmp_path}/manifest"
    )
    manifest_df = spark.read.parquet(f"{tmp_path}/manifest")
    tampered_rows = [
        (1, "moved", "en", 1, "x"),
        (2, "a", "en", 1, "twin"),
        (99, "a", "en", 1, "added"),
        *rows[2:],
    ]
    audit_df = audit(manifest_df, table(spark, tampered_rows, DOCUMENTS_SCHEMA))
    failed_df = audit_df.filter(~F.col("verified")).select(
        "doc_id", "source", F.isnull("folded_root")
    )
    assert to_sorted_tuples(failed_df.collect()) == [(0, "a", True), (1, "b", False)]
    assert (
        to_sorted_tuples(audit_df.select(root_from_proof("leaf", "proof")).collect())
        == [(get_root_digest(manifest_df),)] * 40
    )


def test_empty_corpus_has_no_root_or_audit_rows(spark):
    docs_df = table(spark, [], DOCUMENTS_SCHEMA)
    manifest_df = build_manifest(docs_df)
    assert (
        get_root_digest(manifest_df) is None
        and audit(manifest_df, docs_df).collect() == []
    )
