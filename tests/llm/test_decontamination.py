"""Tests for benchmark decontamination, checked against a brute-force match of every window at every position."""

import pytest
from pyspark.sql import functions as F

from reelkin.llm.decontamination import (
    MatchSettings,
    candidates,
    drop_contaminated,
    find_contamination,
    apply_bloom_filter,
)
from reelkin.llm.words import normalised_words
from tests.llm.samples import (
    to_sorted_tuples,
    documents,
    make_edge_case_documents,
    tokenize,
    generate_text,
    table,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION_WORDS = generate_text("question", 30).split()
# Synthetic benchmark items.
BENCHMARK_ITEMS = [
    (10, " ".join(QUESTION_WORDS)),
    (9, " ".join(QUESTION_WORDS[5:20])),
    (9, "Two, WORDS"),
    (8, "ÉCOLE"),
    (7, "la " * 12),
    (None, "an item without any id"),
    (6, None),
    (5, "?!"),
    (4, " ".join(generate_text("long", 70_000).split()[-10:])),
]
ROWS = (
    make_edge_case_documents()
    + documents(
        [
            " ".join(QUESTION_WORDS),
            "intro: " + ", ".join(QUESTION_WORDS[3:13]).replace("a", "A") + " outro",
            " ".join(QUESTION_WORDS[:9]),
            " ".join(QUESTION_WORDS[:5] + ["changed"] + QUESTION_WORDS[6:10]),
            " ".join(reversed(QUESTION_WORDS)),
            "words two",
            "two two words words",
            "école",
            "la " * 9,
            "la " * 5_000,
            "this has an item without any id in it",
        ]
    )
    + [(None, "two words", None, None)] * 2
)


def compute_expected_contamination(text):
    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text))
        for item_id, item_text in BENCHMARK_ITEMS
        if tokenize(item_text)
    ):
        window_size = min(10, len(item_words))
        windows = {
            tuple(item_words[start : start + window_size])
            for start in range(len(item_words) - window_size + 1)
        }
        for start in range(len(words)):
            if tuple(words[start : start + window_size]) in windows:
                matched_positions.update(range(start, start + window_size))
                matched_item_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(matched_item_ids - {None})


@pytest.mark.parametrize(
    "matching", [MatchSettings(), MatchSettings(shingle_words=1, broadcast_bytes=0)]
)
def test_flags_exactly_the_words_in_matching_windows(spark, split_everything, matching):
    docs, benchmark = (
        with_conflicting_columns(df)
        for df in (table(spark, ROWS), table(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA))
    )
    result = find_contamination(docs, benchmark, matching)
    assert to_sorted_tuples(result.collect()) == to_sorted_tuples(
        (doc_id, *compute_expected_contamination(text)) for doc_id, text, *_ in ROWS
    )


def test_scans_documents_twice(spark):
    n_rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_rows_read.add(len(batch))
            yield batch

    docs = table(spark, ROWS[-10:])
    result = find_contamination(
        docs.mapInArrow(count_rows, docs.schema),
        table(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA),
    )
    assert len(result.collect()) == 10 and n_rows_read.value == 2 * 10


def test_splits_words_only_on_non_alphanumeric_ascii(spark):
    text = " ".join(
        f"a{chr(code_point)}Z" for code_point in [*range(0x250), 0x2028, 0x1F600]
    )
    assert table(spark, documents([text])).select(normalised_words("text")).first()[
        0
    ] == tokenize(text)


def test_drop_contaminated_keeps_clean_rows_unchanged(spark):
    docs = with_conflicting_columns(table(spark, ROWS))
    clean_docs = drop_contaminated(
        docs, table(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    )
    assert to_sorted_tuples(clean_docs.collect()) == to_sorted_tuples(
        row for row in docs.collect() if not compute_expected_contamination(row.text)[1]
    )


def test_lower_containment_threshold_matches_any_single_word_substitution(spark):
    window = QUESTION_WORDS[:10]
    one_edit_texts = [
        " ".join([*window[:i], "changed", *window[i + 1 :]]) for i in range(10)
    ]
    two_edit_text = " ".join(
        "changed" if i in (2, 7) else word for i, word in enumerate(window)
    )
    docs = table(spark, documents([*one_edit_texts, two_edit_text]))
    benchmark = table(spark, [(1, " ".join(window))], BENCHMARK_SCHEMA)
    assert [
        row.text
        for row in drop_contaminated(
            docs, benchmark, MatchSettings(containment=0.6)
        ).collect()
    ] == [two_edit_text]


def test_phrase_common_to_all_documents_adds_no_candidates(spark):
    common_prefix = "which of the following statements is true about the"
    docs = table(
        spark,
        documents(
            f"{common_prefix} topic{n} {generate_text(n, 20)}" for n in range(300)
        ),
    )
    assert (
        candidates(
            docs, table(spark, [(1, f"{common_prefix} topic7")], BENCHMARK_SCHEMA)
        ).count()
        == 1
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = spark.range(200_000).select("id", F.xxhash64("id").alias("token"))
    filtered = apply_bloom_filter(hashes, hashes.filter("id < 4000"), "token", 1_000)
    n_true_positives, n_false_positives = filtered.agg(
        F.count_if(F.col("id") < 4_000), F.count_if(F.col("id") >= 4_000)
    ).first()
    assert n_true_positives == 4_000 and n_false_positives < 0.01 * 196_000


def test_handles_empty_documents_or_benchmark(spark):
    docs = table(spark, ROWS[-5:])
    benchmark = table(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    assert find_contamination(docs.limit(0), benchmark).collect() == []
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 5
