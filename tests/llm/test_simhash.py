"""Test SimHash connected components against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from reelkin.llm.pigeonring import Ring
from reelkin.llm.queries import read_table, simhash_components
from reelkin.llm.simhash import (
    SimHashSettings,
    bucket_entries,
    drop_near_duplicates,
    fingerprint_components,
    find_near_duplicates,
)
from tests.helpers import configured
from tests.llm.samples import (
    to_sorted_tuples,
    documents,
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)


def compute_expected_fingerprint(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def compute_expected_components(fingerprints, max_distance=3):
    groups = {fp: frozenset([fp]) for fp in fingerprints}
    for a, b in combinations(list(groups), 2):
        if ((a ^ b) % 2**64).bit_count() <= max_distance and groups[a] is not groups[b]:
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return groups


def compute_expected_rows(rows):
    fingerprints = [
        (doc_id, compute_expected_fingerprint(text)) for doc_id, text, *_ in rows
    ]
    groups = compute_expected_components(fp for _, fp in fingerprints)
    ids_by_group = {
        group: [i for i, fp in fingerprints if fp in group and i is not None]
        for group in set(groups.values())
    }
    return [
        (doc_id, fp, min(ids_by_group[groups[fp]], default=None))
        for doc_id, fp in fingerprints
    ]


def generate_similar_fingerprints(rng, size, max_flips):
    base = rng.getrandbits(64)
    flips = (rng.sample(range(64), rng.randint(0, max_flips)) for _ in range(size))
    return {(base ^ sum(1 << bit for bit in bits)) - 2**63 for bits in flips}


@pytest.mark.parametrize("ring", [Ring(), Ring(3, 7, 6), Ring(2, 5, 1), Ring(0, 1, 1)])
def test_pairs_within_max_distance_share_a_key_and_satisfy_its_chain_budgets(ring):
    flips = [
        bits
        for n in range(ring.max_distance + 1)
        for bits in combinations(range(64), n)
    ]
    differences = np.array([sum(1 << bit for bit in bits) for bits in flips], np.uint64)
    matched = np.zeros(len(differences), bool)
    for start, mask in ring.keys():
        checks = [
            np.bitwise_count(differences & masks[start]) <= budget
            for masks, budget in ring.chain_budgets()
        ]
        matched |= np.all([differences & np.uint64(mask % 2**64) == 0, *checks], axis=0)
    assert matched.all()


def test_default_keys_are_32_bits():
    assert [(mask % 2**64).bit_count() for _, mask in Ring().keys()] == [32] * 24


@pytest.mark.parametrize(
    "settings",
    [
        SimHashSettings(),
        SimHashSettings(bucket_size=30),
        SimHashSettings(ring=Ring(5, 8, 4), bucket_size=64),
    ],
)
def test_components_match_brute_force_with_oversized_buckets(spark, settings):
    rng = random.Random(5)
    fingerprints = generate_similar_fingerprints(rng, 400, 7).union(
        *[generate_similar_fingerprints(rng, 4, 4) for _ in range(100)]
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 100}):
        components_df = fingerprint_components(
            table(spark, [(fp,) for fp in fingerprints], "fingerprint long"), settings
        )
    groups = {
        frozenset(row[1])
        for row in components_df.groupBy("leader")
        .agg(F.collect_list("fingerprint"))
        .collect()
    }
    assert groups == {
        group
        for group in compute_expected_components(
            fingerprints, settings.ring.max_distance
        ).values()
        if len(group) > 1
    }


def test_buckets_do_not_exceed_size_limit(spark):
    fingerprints_df = table(
        spark,
        [(fp,) for fp in generate_similar_fingerprints(random.Random(6), 400, 5)],
        "fingerprint long",
    )
    bucket_sizes_df = (
        bucket_entries(fingerprints_df, SimHashSettings(bucket_size=30))
        .groupBy("start", "mask", "bits")
        .count()
    )
    assert bucket_sizes_df.agg(F.max("count")).first()[0] <= 30


def test_groups_and_deduplicates_edge_case_rows(spark, split_everything):
    original = generate_text("original", 2_000)
    rows = make_edge_case_documents() + documents(
        [original] * 60 + [original.replace("a", "A"), f"{original} postscript"]
    )
    docs_df = with_conflicting_columns(table(spark, rows))
    expected = compute_expected_rows(rows)
    actual = find_near_duplicates(docs_df).collect()
    assert to_sorted_tuples(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == to_sorted_tuples(expected)
    assert {row.component_size for row in actual if row.component_id == 0} == {62}

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id").collect()
    ) == to_sorted_tuples(
        (i,) for i in (-3, -4, -5, -6, -7, -8, -8, None, None, 2**63 - 1, 0)
    )


def test_dropping_few_duplicates_does_not_shuffle_text(spark):
    texts = [generate_text(seed, 50) for seed in range(40)]
    deduplicated_df = drop_near_duplicates(table(spark, documents(texts + texts[:5])))
    assert (
        "hashpartitioning"
        not in deduplicated_df._jdf.queryExecution().executedPlan().toString()
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [*range(40)]


def test_empty_table_has_no_components(spark):
    assert (
        find_near_duplicates(table(spark, [])).collect()
        == drop_near_duplicates(table(spark, [])).collect()
        == []
    )


def test_report_matches_brute_force_on_sample_corpus(spark, medium_dir):
    expected = compute_expected_rows(
        read_table(spark, medium_dir, "documents").collect()
    )
    actual = simhash_components(spark, medium_dir).drop("component_size").collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, f"{fp:016x}", component_id) for doc_id, fp, component_id in expected
    )
