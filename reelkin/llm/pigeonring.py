"""Bitwise operations for SimHash near-deduplication, run on executors one Arrow batch at a time."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BITS = 64
_HASH_SEED = 42
_SHINGLES_PER_BATCH = 60_000


def fingerprint(text: bytes, shingle_size: int) -> int:
    """Return the SimHash as a signed integer: the bits set in more than half of the word shingles' XXH64 hashes."""
    words = text.lower().split()
    shifted = [
        islice(words, start, None) for start in range(min(shingle_size, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED)
    )
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


@dataclass(frozen=True)
class Ring:
    """A partitioning of the fingerprint bits into a ring of segments.

    If two fingerprints are within Hamming distance ``max_distance``, there is a starting segment from which
    every chain of consecutive segments contains at most its proportional share of the differing bits (the
    pigeonring principle; Qin and Xiao, VLDB 2018).

    Attributes:
        keyed_segments: length of the chain used to build shuffle keys. A longer chain produces
            more and longer keys; the defaults produce 24 keys of 32 bits. Does not affect the result.
    """

    max_distance: int = 3
    segments: int = 8
    keyed_segments: int = 5

    def __post_init__(self):
        if not (
            0 <= self.max_distance < self.segments <= BITS
            and 1 <= self.keyed_segments <= self.segments
        ):
            raise ValueError(
                "a ring needs more segments than differing bits, and a keyed chain that fits into it"
            )

    def _chains(self, bits: list[int]) -> tuple[list[list[int]], list[int]]:
        """Return every rotation of the segment masks over ``bits``, and the distance threshold per chain length."""
        n = min(self.segments, len(bits))
        masks = [
            sum(1 << bit for bit in bits[len(bits) * i // n : len(bits) * (i + 1) // n])
            for i in range(n)
        ]
        thresholds = [length * self.max_distance // n for length in range(1, n + 1)]
        return [masks[start:] + masks[:start] for start in range(n)], thresholds

    def keys(self, matched_mask: int = 0) -> list[tuple[int, int]]:
        """Return (chain start, signed bit mask) pairs such that near-duplicates match under at least one mask.

        There is one mask per combination of differing segments that the keyed chain's thresholds allow. For
        fingerprints already known to match under ``matched_mask``, the ring covers only the remaining bits.
        """
        chains, thresholds = self._chains(
            [bit for bit in range(BITS) if not matched_mask >> bit & 1]
        )
        key_positions = range(min(self.keyed_segments, len(thresholds)))
        mismatch_patterns = [
            mismatches
            for mismatches in combinations(key_positions, thresholds[key_positions[-1]])
            if all(
                n_mismatches <= thresholds[pos]
                for n_mismatches, pos in enumerate(mismatches, 1)
            )
        ]
        return [
            (
                start,
                matched_mask
                | _to_signed(
                    sum(chain[pos] for pos in key_positions if pos not in mismatches)
                ),
            )
            for start, chain in enumerate(chains)
            for mismatches in mismatch_patterns
        ]

    def chain_budgets(self) -> list[tuple[np.ndarray, int]]:
        """Return (masks by start, threshold) for the longest chain at each threshold, excluding the full ring."""
        chains, thresholds = self._chains(list(range(BITS)))
        prefix_masks = np.array(
            [list(accumulate(chain)) for chain in chains], np.uint64
        )
        last_pos_by_threshold = {
            threshold: pos for pos, threshold in enumerate(thresholds[:-1])
        }
        return [
            (prefix_masks[:, pos], threshold)
            for threshold, pos in last_pos_by_threshold.items()
        ]


def _to_signed(mask: int) -> int:
    return mask - (mask >> (BITS - 1) << BITS)


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find over the node pairs in ``left`` and ``right``, and return every node's root."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _spanning_forest(
    rows: np.ndarray, buckets: np.ndarray, ring: Ring
) -> pa.RecordBatch:
    """Return a spanning forest of the near-duplicate pairs within buckets, with at most one edge per fingerprint."""
    starts, _, fingerprints = rows
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    n_following = (
        np.searchsorted(buckets, buckets, side="right") - np.arange(len(buckets)) - 1
    )
    chain_thresholds = ring.chain_budgets()
    active = np.arange(len(buckets))
    for offset in range(1, n_following.max(initial=0) + 1):
        active = active[n_following[active] >= offset]
        candidates = active[
            roots[node_indices[active]] != roots[node_indices[active + offset]]
        ]
        diff_bits = (fingerprints[candidates] ^ fingerprints[candidates + offset]).view(
            np.uint64
        )
        for masks, threshold in chain_thresholds:
            within_threshold = (
                np.bitwise_count(diff_bits & masks[starts[candidates]]) <= threshold
            )
            candidates = candidates[within_threshold]
            diff_bits = diff_bits[within_threshold]
        matches = candidates[np.bitwise_count(diff_bits) <= ring.max_distance]
        roots = _union_roots(
            roots, node_indices[matches], node_indices[matches + offset]
        )
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[roots[has_parent]], "peer": nodes[has_parent]}
    )


def link_buckets(
    batches: Iterator[pa.RecordBatch], ring: Ring
) -> Iterator[pa.RecordBatch]:
    """Yield edges ``node < peer`` from (``start``, ``mask``, ``fingerprint``) rows. Buckets must be contiguous."""
    pending_rows = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [pending_rows, np.stack([column.to_numpy() for column in batch.columns])]
        )
        keys = np.stack([rows[0], rows[1], rows[1] & rows[2]])
        buckets = np.cumsum(np.append(False, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
        is_complete = buckets < buckets[-1]
        yield _spanning_forest(rows[:, is_complete], buckets[is_complete], ring)
        pending_rows = rows[:, ~is_complete]
    yield _spanning_forest(
        pending_rows, np.zeros(pending_rows.shape[1], np.int64), ring
    )
