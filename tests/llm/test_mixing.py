"""Test Poisson resampling against the expected distribution and target source shares."""

import math
from collections import Counter
from itertools import accumulate, count

import pytest
import xxhash
from pyspark.sql import functions as F

from reelkin.llm.mixing import MixtureSettings, mix, source_rates
from reelkin.llm.queries import read_table, source_mixture
from reelkin.runtime.scratch import materialize
from tests.llm.samples import (
    to_sorted_tuples,
    make_edge_case_documents,
    table,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def docs(spark):
    source = (
        F.when(F.col("id") < 16_000, "web")
        .when(F.col("id") < 20_000, "books")
        .when(F.col("id") < 20_004, "tiny")
    )
    return materialize(
        spark.range(21_000).select(
            F.col("id").alias("doc_id"),
            F.lit("123456789").alias("text"),
            source.alias("source"),
        )
    )


def test_copy_counts_are_poisson_distributed_and_match_weights(docs, split_everything):
    mixed_pdf = mix(
        docs, MixtureSettings({"web": 1, "books": 2, None: 1, "absent": 5})
    ).toPandas()
    assert Counter(mixed_pdf.source.fillna("none")) == pytest.approx(
        {"web": 5_250, "books": 10_500, "none": 5_250}, rel=0.05
    )
    rate = 10_500 / 4_000
    book_copies = mixed_pdf[mixed_pdf.source == "books"].groupby("doc_id")["copy"]
    assert (book_copies.max() + 1 == book_copies.nunique()).all() and (
        book_copies.size() == book_copies.nunique()
    ).all()
    for n_copies in range(1, 7):
        expected = 4_000 * math.exp(-rate) * rate**n_copies / math.factorial(n_copies)
        assert abs((book_copies.size() == n_copies).sum() - expected) < 4 * math.sqrt(
            expected
        )


def test_upsamples_small_source_to_half_of_mixture(docs):
    copies_by_doc = (
        mix(docs, MixtureSettings({"web": 1, "tiny": 1}))
        .where("source = 'tiny'")
        .groupBy("doc_id")
    )
    for _, n, n_distinct, max_copy in copies_by_doc.agg(
        F.count("*"), F.count_distinct("copy"), F.max("copy")
    ).collect():
        assert n == n_distinct == max_copy + 1 == pytest.approx(10_500 / 4, rel=0.08)


def test_order_is_shuffled_and_deterministic_per_seed(docs):
    def get_row_order(df, seed):
        return [
            tuple(row)
            for row in mix(df, MixtureSettings(seed=seed))
            .select("doc_id", "copy")
            .collect()
        ]

    order = get_row_order(docs, 1)
    assert order == get_row_order(docs.repartition(5), 1) != get_row_order(docs, 2)
    assert 0.48 < sum(a < b for a, b in zip(order, order[1:])) / len(order) < 0.52


def test_temperature_flattens_source_shares(docs):
    shares = dict(
        source_rates(docs, MixtureSettings(temperature=2))
        .select("source", "target_share")
        .collect()
    )
    assert shares["web"] == pytest.approx(2 * shares["books"]) and sum(
        shares.values()
    ) == pytest.approx(1)


def test_mix_preserves_edge_case_rows_and_handles_empty_input(spark):
    edge_case_df = with_conflicting_columns(table(spark, make_edge_case_documents()))
    mixed_df = mix(edge_case_df, MixtureSettings(temperature=1, epochs=15))
    assert mixed_df.columns == [
        *edge_case_df.drop("rate").columns,
        "copy",
        "target_share",
        "rate",
        "shuffle_key",
    ]
    assert to_sorted_tuples(
        row[:-4] for row in mixed_df.where("copy = 0").collect()
    ) == to_sorted_tuples(edge_case_df.drop("rate").collect())
    assert (
        mix(edge_case_df.limit(0)).collect()
        == mix(edge_case_df, MixtureSettings({"absent": 1})).collect()
        == []
    )


def test_sample_mixture_size_approximates_corpus_size(spark, medium_dir):
    corpus_df = read_table(spark, medium_dir, "documents")
    mixed_df = source_mixture(spark, medium_dir)
    assert mixed_df.count() == pytest.approx(corpus_df.count(), rel=0.15)
    assert mixed_df.select(corpus_df.columns).subtract(corpus_df).isEmpty()


def test_copy_count_is_inverse_poisson_cdf_of_document_hash(docs):
    def compute_copy_count(doc_id, text, source):
        row_hash = 42
        for part in filter(
            None,
            [
                bytes(4),
                doc_id.to_bytes(8, "little"),
                text.encode(),
                source and source.encode(),
            ],
        ):
            row_hash = xxhash.xxh64_intdigest(part, row_hash)
        rate = (
            math.sqrt(sizes[source])
            / sum(map(math.sqrt, sizes.values()))
            * sizes.total()
            / sizes[source]
        )
        pmf = (
            math.exp(n * math.log(rate) - rate - math.lgamma(n + 1)) for n in count()
        )
        return next(
            n for n, cdf in enumerate(accumulate(pmf)) if cdf > (row_hash >> 11) / 2**53
        )

    rows = docs.collect()
    sizes = Counter(row.source for row in rows)
    assert Counter(row.doc_id for row in mix(docs).collect()) == Counter(
        {row.doc_id: compute_copy_count(*row) for row in rows}
    )
