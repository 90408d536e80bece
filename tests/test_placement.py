"""Tests that locality-aware partitioning reduces shuffle volume, balances blocks and preserves results."""

import numpy as np
import pyarrow as pa
import pytest

from reelkin.operators import overlap
from reelkin.operators.factors import FactorTrainer
from reelkin.operators.kernels import (
    to_list_array,
    pack_compressed_messages,
    decompress_array,
)
from reelkin.operators.neighbours import find_nearest_neighbours
from reelkin.operators.placement import partition_into_blocks
from reelkin.operators.ratings import RatingMatrix
from reelkin.runtime.limits import ROWS_PER_TASK
from reelkin.runtime.scratch import materialize
from tests.helpers import configured, collect_sorted_rows


@pytest.fixture(scope="module")
def clubs(spark):
    """Ratings for 40 clusters of 40 users and 30 movies, each about 50% dense. Hashed IDs hide cluster membership."""
    pairs_sql = "SELECT xxhash64(id DIV 30) AS user_id, xxhash64(id DIV 1200, id % 30) AS movie_id FROM range(48000)"
    ratings_sql = f"SELECT *, (pmod(xxhash64(*), 10) + 1) / 2 AS rating FROM ({pairs_sql}) WHERE hash(user_id, movie_id) > 0"
    return materialize(spark.sql(ratings_sql))


def test_vector_replication_stays_low_with_many_blocks(spark, clubs):
    with configured(spark, {ROWS_PER_TASK.setting: 2_000}):
        blocks = FactorTrainer(clubs).blocks
    for side, n_ids in {"user": 1_600, "movie": 1_200}.items():
        target_blocks = [
            block_ids
            for (block_ids,) in collect_sorted_rows(blocks.routes(side), "readers")
        ]
        assert len(target_blocks) == n_ids and len(set().union(*target_blocks)) >= 12
        assert sum(map(len, target_blocks)) < 1.5 * n_ids


def test_rater_list_replication_stays_low_and_preserves_neighbours(
    spark, clubs, monkeypatch
):
    matrix = RatingMatrix(clubs)
    shuffled_counts = []
    original_fn = overlap.audience_parcels
    expected = collect_sorted_rows(find_nearest_neighbours(matrix))

    def counting_wrapper(*args):
        messages_df = materialize(original_fn(*args))
        shuffled_counts.append(decompress_array(messages_df.toArrow()["sizes"]).sum())
        return messages_df

    monkeypatch.setattr(overlap, "audience_parcels", counting_wrapper)
    with configured(spark, {ROWS_PER_TASK.setting: 5_000}):
        assert collect_sorted_rows(find_nearest_neighbours(matrix)) == expected
    assert clubs.count() <= sum(shuffled_counts) < 1.5 * clubs.count()


def test_blocks_stay_balanced_with_skewed_labels(spark):
    loads_df = spark.sql(
        "SELECT 'user' AS side, id, if(id % 9 = 0, id, 1) AS label, 1 + id % 7 AS load FROM range(7000)"
    )
    block_loads = collect_sorted_rows(
        partition_into_blocks(loads_df, 10)
        .join(loads_df, "id")
        .groupBy("block")
        .sum("load")
    )
    assert block_loads == [(block, pytest.approx(2_800, abs=7)) for block in range(10)]


def test_compressed_messages_are_smaller_and_lossless():
    ids = np.arange(-1_000, 1_000) * 2**40
    vectors = np.random.default_rng(0).normal(size=(2_000, 10))
    messages = pack_compressed_messages(
        pa.table(
            {
                "entity_id": ids,
                "factors": to_list_array(vectors),
                "readers": [[3]] * 2_000,
            }
        )
    )
    assert messages.nbytes < 0.9 * (ids.nbytes + vectors.nbytes)
    assert [
        decompress_array(messages[name]).tobytes() for name in ("ids", "vectors")
    ] == [ids.tobytes(), vectors.tobytes()]
