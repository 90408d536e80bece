"""Recompute Merkle roots from leaves within a task, using cached SHA-256 midstates."""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A parent's height is its level in a source tree, or this offset plus its level in the top tree over all sources.
TOP_TREE_LEVEL_OFFSET = 100
PROOF_SCHEMA = pa.schema(
    {
        "subroot": pa.string(),
        "root": pa.string(),
        "proof": pa.list_(pa.struct({"left": pa.string(), "right": pa.string()})),
        "folded_root": pa.string(),
    }
)
PASSTHROUGH_COLUMNS = ["doc_id", "tree", "digest"]

_ROWS_PER_BATCH = 1_024


class ParentNode:
    """An internal node that caches the hash state preceding each child."""

    def __init__(self, children: list[str]):
        state = hashlib.sha256()
        child_bytes = "".join(children).encode()
        end = 0
        self._states, self.siblings = [], []
        for child in children:
            start, end = end, end + len(child)
            self._states.append(state.copy())
            self.siblings.append((child_bytes[:start], child_bytes[end:]))
            state.update(child_bytes[start:end])

    def fold(self, slot: int, replacement: str) -> str:
        """Return this node's digest with the child at ``slot`` replaced, without rehashing its left siblings."""
        state = self._states[slot].copy()
        state.update(replacement.encode() + self.siblings[slot][1])
        return state.hexdigest()


def fold_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the ``PROOF_SCHEMA`` columns for each leaf. Every parent must precede its descendants in the input.

    Only the current parent at each height is kept in memory, and its hash states are reused for all its leaves.
    """
    columns = (
        "tree",
        "tile",
        "first",
        "height",
        "span",
        "slot",
        "digest",
        "children",
        "found",
    )
    current_tile, path = None, {}
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            rows, proof_rows = batch.slice(start, _ROWS_PER_BATCH), []
            for (
                *tile,
                first_leaf,
                height,
                span,
                slot,
                digest,
                children,
                actual_digest,
            ) in zip(*(rows[c].to_pylist() for c in columns)):
                if tile != current_tile:
                    current_tile, path = tile, {}
                if height:
                    path[height] = ParentNode(children), first_leaf, span, slot, digest
                else:
                    proof_rows.append(
                        _compute_proof(path, first_leaf, digest, actual_digest)
                    )
            leaves = rows.filter(pc.equal(rows["height"], 0)).select(
                PASSTHROUGH_COLUMNS
            )
            proof_cols = pa.array(proof_rows, pa.struct(list(PROOF_SCHEMA))).flatten()
            yield pa.record_batch(
                [*leaves.columns, *proof_cols],
                [*PASSTHROUGH_COLUMNS, *PROOF_SCHEMA.names],
            )


def _compute_proof(
    path: dict[int, tuple], leaf_index: int, leaf_digest: str, actual_digest: str | None
) -> tuple:
    subroot = leaf_digest
    root = leaf_digest
    proof = []
    for height, (parent, first_leaf, span, first_slot, root) in reversed(path.items()):
        slot = first_slot + (leaf_index - first_leaf) // span
        subroot = root if height < TOP_TREE_LEVEL_OFFSET else subroot
        actual_digest = actual_digest and parent.fold(slot, actual_digest)
        proof.append(parent.siblings[slot])
    return subroot, root, proof, actual_digest
