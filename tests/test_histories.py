"""Tests for the packed encoding used to shuffle neighbours' rating histories."""

import numpy as np
import pyarrow as pa
import pytest

from reelkin.operators.pair_kernels import pack_histories, sum_histories


def make_packed_batch(movie_ids, ratings, means):
    user_stats = {
        "user_id": range(len(means)),
        "mean_rating": means,
        "n_movies": [*map(len, ratings)],
    }
    (batch,) = pack_histories(
        [pa.record_batch({**user_stats, "movie_ids": movie_ids, "ratings": ratings})]
    )
    return batch


def test_packed_histories_are_compact_and_lossless():
    movie_ids = [
        [*range(7, 900_000, 900)],
        [-(2**63), -1, 0, 255, 511, 2**40, 2**63 - 1],
        [0],
        [4],
    ]
    ratings = [[(1 + i % 10) / 2 for i in range(len(movies))] for movies in movie_ids]
    means = [2.75, 10 / 3, 1.0, 0.0]
    batch = make_packed_batch(movie_ids, ratings, means)
    assert batch.nbytes < 3.5 * len(movie_ids[0])
    sums = pa.Table.from_batches(sum_histories([batch], None)).to_pydict()
    assert sums["movie_ids"] == movie_ids
    expected = [
        [100 * (rating - mean) / mean for rating in history]
        for history, mean in zip(ratings, means[:3])
    ]
    assert sums["pct_sums"][:3] == expected and np.isnan(sums["pct_sums"][3]).all()


def test_pack_histories_rejects_non_half_star_ratings():
    with pytest.raises(ValueError, match="half stars"):
        make_packed_batch([[1]], [[3.7]], [3.7])
