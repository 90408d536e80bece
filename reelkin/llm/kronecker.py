"""Compute exact integer inner products by Kronecker substitution, for one bounded tile of vectors within a task."""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MATCH_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("anchor_id", "band_id", "match_id", "score")}
)
MAX_SCORE = 2**63 - 1

_WORD_BITS = 64
_FIELDS_PER_BIG_INTEGER = 16
_SCORES_PER_BATCH = 1 << 18


def _max_norm(vectors: np.ndarray) -> float:
    with np.errstate(over="ignore"):
        return max(1.0, float(np.linalg.norm(vectors, axis=1).max()))


class PackedCandidates:
    """Integer vectors, packed in groups into the bit fields of one integer per component.

    A bias makes every component non-negative, so no field borrows from the next. Each field is wide enough
    for any score against ``anchors``, bounded by the product of the two sides' largest norms. Partial sums
    may overflow a field or the word itself; the overflows cancel because the final sums fit.

    Uses machine words when a field fits in one, and Python's arbitrary-precision integers otherwise.
    """

    def __init__(self, candidates: np.ndarray, anchors: np.ndarray):
        score_bound = _max_norm(anchors) * _max_norm(candidates) * (1 + 1e-9)
        self._fits_word = score_bound < 2 ** (_WORD_BITS - 3)
        (self._n_candidates, n_dims), self._bias = candidates.shape, int(
            np.abs(candidates).max()
        )
        self._bound = (
            math.ceil(score_bound)
            if self._fits_word
            else n_dims * self._bias * int(np.abs(anchors).max()) + 1
        )
        self.field_bits = (2 * self._bound).bit_length()
        self.fields = (
            _WORD_BITS // self.field_bits
            if self._fits_word
            else _FIELDS_PER_BIG_INTEGER
        )
        self._shifts = self._integers(np.arange(self.fields) * self.field_bits)
        padded = self._integers(
            np.pad(candidates, [(0, -len(candidates) % self.fields), (0, 0)])
        )
        self._words = (
            (padded + self._bias).reshape(-1, self.fields, n_dims)
            << self._shifts[:, None]
        ).sum(axis=1)

    def _integers(self, values: np.ndarray) -> np.ndarray:
        return (
            values.astype(np.int64)
            if self._fits_word
            else np.frompyfunc(int, 1, 1)(values)
        )

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Return each anchor's inner product with each candidate, using one multiplication per component and word."""
        anchors = self._integers(anchors)
        sums = np.einsum("ac,wc->aw", anchors, self._words)
        # Each field holds score + bias * sum(anchor). Replace the bias term with the score bound.
        sums += (self._bound - self._bias * anchors.sum(axis=1, keepdims=True)) * (
            1 << self._shifts
        ).sum()
        fields = (sums[:, :, None] >> self._shifts) & ((1 << self.field_bits) - 1)
        scores = fields.reshape(len(anchors), -1)[:, : self._n_candidates] - self._bound
        return (
            scores
            if self._fits_word
            else scores.clip(-MAX_SCORE, MAX_SCORE).astype(np.int64)
        )


def _quantise(vectors: pa.ChunkedArray, scale: float, n_dims: int) -> np.ndarray:
    codes = np.zeros((len(vectors), n_dims))
    is_present = np.arange(n_dims) < pc.list_value_length(vectors).to_numpy()[:, None]
    codes[is_present] = np.floor(
        pc.list_flatten(vectors).to_numpy().astype(np.float64) * scale
    )
    return codes


def _top_n_indices(
    scores: np.ndarray, is_eligible: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of each row's top ``n`` eligible scores, breaking ties by lowest column index."""
    masked = np.where(is_eligible, scores, -MAX_SCORE - 1)
    n = min(n, scores.shape[1])
    threshold = np.partition(masked, -n, axis=1)[:, -n, None]
    is_above = masked > threshold
    is_tied = is_eligible & (masked == threshold)
    return np.nonzero(
        is_above
        | is_tied & (is_tied.cumsum(axis=1) <= n - is_above.sum(axis=1, keepdims=True))
    )


def top_matches_per_band(
    anchors: pa.Table, candidates: pa.Table, scale: float, n: int, same_label: bool
) -> pa.Table:
    """Return the top ``n`` candidates per anchor and score band as a ``MATCH_SCHEMA`` table, excluding self-matches."""
    if not len(anchors) or not len(candidates):
        return MATCH_SCHEMA.empty_table()
    tables = anchors, candidates.sort_by("vec_id")
    n_dims = max(
        1,
        *(pc.max(pc.list_value_length(table["embedding"])).as_py() for table in tables),
    )
    anchor_codes, candidate_codes = (
        _quantise(table["embedding"], scale, n_dims) for table in tables
    )
    anchor_labels, candidate_labels = (
        pc.index_in(table["label"], anchors["label"]).fill_null(-1).to_numpy()
        for table in tables
    )
    anchor_ids, candidate_ids = (table["vec_id"].to_numpy() for table in tables)
    band_anchor_indices = pc.list_parent_indices(
        anchors["bands"].combine_chunks()
    ).to_numpy()
    band_ids, lower_bounds, upper_bounds = (
        field.to_numpy() for field in pc.list_flatten(anchors["bands"]).flatten()
    )

    packed = PackedCandidates(candidate_codes, anchor_codes)
    batch_size = math.ceil(_SCORES_PER_BATCH / len(candidate_ids))
    matches = []
    for batch_start in range(0, len(anchors), batch_size):
        band_indices = np.arange(
            *np.searchsorted(
                band_anchor_indices, [batch_start, batch_start + batch_size]
            )
        )
        anchor_indices = band_anchor_indices[band_indices]
        scores = packed.scores(anchor_codes[batch_start : batch_start + batch_size])[
            anchor_indices - batch_start
        ]
        is_eligible = (
            (anchor_labels[anchor_indices, None] == candidate_labels) == same_label
        ) & (anchor_ids[anchor_indices, None] != candidate_ids)
        in_band = (lower_bounds[band_indices, None] <= scores) & (
            scores <= upper_bounds[band_indices, None]
        )
        rows, columns = _top_n_indices(scores, is_eligible & in_band, n)
        matches.append(
            [
                anchor_ids[anchor_indices[rows]],
                band_ids[band_indices[rows]],
                candidate_ids[columns],
                scores[rows, columns],
            ]
        )
    return pa.table(list(np.concatenate(matches, axis=1)), schema=MATCH_SCHEMA)
