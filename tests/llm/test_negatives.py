"""Test packed dot products and hard-negative mining against exact integer arithmetic on synthetic vectors."""

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelkin.llm.kronecker import MAX_SCORE, PackedCandidates
from reelkin.llm.negatives import MiningSettings, mine_hard_negatives
from tests.llm.samples import to_sorted_tuples, table, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, label int, embedding array<double>"


def product(left, right):
    return max(
        -MAX_SCORE, min(MAX_SCORE, sum(int(x) * int(y) for x, y in zip(left, right)))
    )


@given(
    st.integers(0, 90),
    st.integers(0, 90),
    st.integers(1, 40),
    st.integers(1, 9),
    st.integers(0, 2**32),
)
@settings(deadline=None, max_examples=300, database=None)
def test_packed_scores_are_exact_at_any_magnitude(
    anchor_bits, candidate_bits, n_candidates, dim, seed
):
    rng = np.random.default_rng(seed)
    anchors = np.floor(rng.uniform(-1, 1, (3, dim)) * 2.0 ** (anchor_bits / 2))
    candidates = np.floor(
        rng.uniform(-1, 1, (n_candidates, dim)) * 2.0 ** (candidate_bits / 2)
    )
    # Add the anchors and their negations to exercise the upper and lower bounds of a packed bit field.
    candidates = np.vstack([candidates, anchors, -anchors])
    expected = [
        [product(anchor, candidate) for candidate in candidates] for anchor in anchors
    ]
    assert PackedCandidates(candidates, anchors).scores(anchors).tolist() == expected


def test_packs_three_unit_vectors_per_machine_word():
    vectors = np.random.default_rng(0).normal(size=(50, 768))
    quantized = np.floor(256 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    assert PackedCandidates(quantized, quantized).fields == 3


def compute_expected_negatives(rows, config):
    valid = {}
    for vec_id, label, vector in rows:
        if None not in (vec_id, label, vector) and all(
            x is not None and math.isfinite(x) for x in vector
        ):
            valid[vec_id] = min(valid.get(vec_id, (label, vector)), (label, vector))
    quantized = {
        vec_id: [math.floor(config.scale * x) for x in vector]
        for vec_id, (_, vector) in valid.items()
    }
    for anchor in (vec_id for vec_id in valid if vec_id % 10 == 0):
        scores = {
            candidate: product(quantized[anchor], quantized[candidate])
            for candidate in valid
            if candidate != anchor
        }
        ranked = sorted(scores, key=lambda candidate: (-scores[candidate], candidate))
        for positive in [
            candidate for candidate in ranked if valid[candidate][0] == valid[anchor][0]
        ][: config.positives]:
            low, high = (
                config.least_percent * scores[positive],
                config.most_percent * scores[positive],
            )
            eligible = [
                n
                for n in ranked
                if valid[n][0] != valid[anchor][0] and low <= 100 * scores[n] <= high
            ]
            for rank, negative in enumerate(eligible[: config.negatives], 1):
                yield anchor, positive, rank, negative, scores[positive], scores[
                    negative
                ]


def make_edge_case_embeddings():
    rng = random.Random(5)
    rows = [
        (n, rng.randrange(4), [rng.randint(-3, 3) / 7 for _ in range(4)])
        for n in range(-40, 200)
    ]
    rows += [(n, n % 3, [0.25, -0.5, 0.125, 0.0]) for n in range(200, 320)]
    rows += [
        (400, None, [1.0] * 4),
        (410, 1, None),
        (None, 1, [1.0] * 4),
        (420, 1, [1.0, None, 1.0, 1.0]),
    ]
    rows += [
        (430, 1, [math.nan] * 4),
        (440, 1, [-math.inf, 0.0, 0.0, 0.0]),
        (450, 2, []),
        (460, 2, [0.5] * 9),
    ]
    rows += [
        (470, 0, [0.0] * 4),
        (480, 7, [0.3] * 4),
        (490, 1, [3e9, -2e9, 0.1]),
        (491, 1, [1e30, 0.0]),
    ]
    rows += [
        (500, 8, [0.5, 0.0]),
        (501, 8, [-0.5, 0.0]),
        (10, 0, [0.9] * 4),
        (2**63 - 8, 3, [0.4] * 4),
    ]
    return rows + rows[:30]


@pytest.mark.parametrize(
    "mining",
    [
        MiningSettings(),
        MiningSettings(
            positives=2,
            negatives=40,
            least_percent=0,
            most_percent=100,
            scale=16,
            block_numbers=200,
        ),
    ],
    ids=["one tile", "many tiles"],
)
def test_triplets_match_brute_force_on_edge_cases(spark, split_everything, mining):
    rows = make_edge_case_embeddings()
    embeddings_df = with_conflicting_columns(
        table(spark, rows, EMBEDDINGS_SCHEMA)
    ).withColumn("is_anchor", F.lit("clash"))
    expected = to_sorted_tuples(compute_expected_negatives(rows, mining))
    assert len(expected) > 1_000 and {450, 490} <= {row[0] for row in expected}
    assert (
        to_sorted_tuples(
            mine_hard_negatives(
                embeddings_df, F.col("vec_id") % 10 == 0, mining
            ).collect()
        )
        == expected
    )


@pytest.mark.parametrize(
    "rows", [[], [(0, 1, [1.0])], [(1, 1, [1.0]), (2, 1, [1.0])]], ids=len
)
def test_too_few_rows_return_empty_result_with_expected_schema(spark, rows):
    triplets_df = mine_hard_negatives(
        table(spark, rows, EMBEDDINGS_SCHEMA), F.col("vec_id") == 0
    )
    assert triplets_df.collect() == []
    assert [dtype for _, dtype in triplets_df.dtypes] == [
        "bigint",
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
    ]
