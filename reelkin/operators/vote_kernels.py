"""NumPy kernels for label propagation over matrix entries, run in Spark tasks on one bounded partition at a time."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from reelkin.operators.kernels import (
    factorize_ids,
    find_run_starts,
    squeezed,
    stable_argsort,
    decompress_array,
)

# Pickle these functions by value so executors only need numpy and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A vote is a message along an edge (matrix entry): the destination id, and the source's id, label and degree.
VOTE_COLUMNS = ("ids", "voters", "labels", "sizes")

# Ignore votes from vertices above this degree, since their labels would dominate all others.
_MAX_VOTES = 1_024


def _hash_ids(ids: np.ndarray) -> np.ndarray:
    """Return a collision-free 64-bit hash of each id."""
    bits = ids.view(np.uint64)
    for _ in range(2):
        bits = bits * np.uint64(0xD6E8FEB86659FD93)
        bits ^= bits >> np.uint64(32)
    return bits.view(np.int64)


def _unpack_votes(batches: list[pa.RecordBatch]) -> list[np.ndarray]:
    """Return the ``VOTE_COLUMNS`` arrays from compressed votes, or from raw edges labelled with their first id."""
    table = pa.Table.from_batches(batches)
    if table.num_columns > 2:
        return [decompress_array(table[name]) for name in VOTE_COLUMNS]
    ids, voters = (column.to_numpy() for column in table.columns)
    return [ids, voters, ids, np.ones_like(ids)]


def _select_most_common_labels(
    ids: np.ndarray, labels: np.ndarray, degrees: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the unique ids, each vote's index into them, and each id's most common label (ties by label hash)."""
    (unique_ids, id_indices), (hashes, label_indices) = factorize_ids(
        ids
    ), factorize_ids(_hash_ids(labels))
    unique_labels = np.empty_like(hashes)
    unique_labels[label_indices] = labels
    vote_keys, counts = np.unique(
        (id_indices * len(hashes) + label_indices)[degrees <= _MAX_VOTES],
        return_counts=True,
    )
    best_scores = np.full(len(unique_ids), -1)
    np.maximum.at(
        best_scores,
        vote_keys // len(hashes),
        counts * len(hashes) + vote_keys % len(hashes),
    )
    return (
        unique_ids,
        id_indices,
        np.where(best_scores < 0, unique_ids, unique_labels[best_scores % len(hashes)]),
    )


def cast_votes(
    batches: Iterator[pa.RecordBatch], n_parts: int
) -> Iterator[pa.RecordBatch]:
    """Propagate each id's new label back to its voters, yielding one compressed row per destination ``part``.

    The input must contain all votes for each of its ids.
    """
    non_empty_batches = list(filter(len, batches))
    if not non_empty_batches:
        return
    ids, voters, labels, degrees = _unpack_votes(non_empty_batches)
    unique_ids, id_indices, new_labels = _select_most_common_labels(
        ids, labels, degrees
    )
    partition_ids = _hash_ids(voters) % n_parts
    n_edges = np.bincount(id_indices)
    order = stable_argsort(partition_ids * len(unique_ids) + id_indices)
    for start, end in pairwise([*find_run_starts(partition_ids[order]), len(order)]):
        rows = order[start:end]
        payload = (
            voters[rows],
            ids[rows],
            new_labels[id_indices[rows]],
            n_edges[id_indices[rows]],
        )
        columns = [
            partition_ids[rows[:1]].astype(np.int32),
            *[[squeezed(values)] for values in payload],
        ]
        yield pa.record_batch(columns, ["part", *VOTE_COLUMNS])


def count_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each id's most common ``label`` and the sum of its voters' degrees as ``n_terms``.

    The input must contain all votes for each of its ids.
    """
    non_empty_batches = list(filter(len, batches))
    if non_empty_batches:
        ids, _, labels, degrees = _unpack_votes(non_empty_batches)
        unique_ids, id_indices, new_labels = _select_most_common_labels(
            ids, labels, degrees
        )
        n_terms = np.bincount(id_indices, degrees).astype(np.int64)
        yield pa.record_batch(
            {"id": unique_ids, "label": new_labels, "n_terms": n_terms}
        )
