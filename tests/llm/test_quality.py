"""Test quality metrics against a reference implementation and check the adaptive thresholds."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from reelkin.llm.quality import (
    QualityRules,
    Signal,
    assess_quality,
    filter_by_quality,
    build_sketches,
)
from reelkin.llm.queries import quality_verdicts, read_table
from tests.llm.samples import (
    to_sorted_tuples,
    documents,
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)

RULES = QualityRules(min_documents=30)


def compute_expected_metrics(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    counts = (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def generate_text_with_symbols(seed):
    return generate_text(seed, 60).replace(" ", "# ")


def test_metrics_are_exact_on_edge_case_and_repetitive_texts(spark):
    passage = generate_text("passage", 15)
    repetitive_texts = [
        *["a " * n for n in (7, 8, 9, 50_000)],
        *[f"{passage} {generate_text(n, n)} {passage}" for n in (69, 70, 71)],
        "x\n\n \nx\nx\r\n \n<y>\n<y>",
        "ab c d e f g h i a bc d e f g h i",
    ]
    rows = make_edge_case_documents() + documents(repetitive_texts)
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    actual = assess_quality(table(spark, rows)).collect()
    assert to_sorted_tuples(
        [row[name] for name in columns] for row in actual
    ) == to_sorted_tuples(
        (doc_id, *compute_expected_metrics(text or "")) for doc_id, text, *_ in rows
    )
    assert all(row.kept is not row.base_failed for row in actual)


def test_outliers_use_per_group_thresholds(spark, split_everything):
    rows = [
        *documents([generate_text(seed, 60) for seed in range(200)], source="news"),
        *documents(
            [generate_text_with_symbols(seed) for seed in range(40)], 200, source="code"
        ),
        *documents(
            [generate_text_with_symbols(seed) for seed in range(40)],
            300,
            lang=None,
            source=None,
        ),
        (1000, generate_text_with_symbols("same"), "en", "news"),
        (1001, generate_text_with_symbols("same"), "en", "code"),
        (1002, generate_text_with_symbols("same"), "en", "too small to judge"),
        (1003, generate_text_with_symbols("same"), None, "too small to judge"),
        (1004, generate_text("loud", 60).upper(), "rare language", "news"),
    ]
    rejected_df = (
        assess_quality(table(spark, rows), RULES)
        .filter("NOT kept")
        .select("doc_id", "outliers")
    )
    assert dict(rejected_df.collect()) == {
        1000: ["symbols"],
        1002: ["symbols"],
        1004: ["capitals"],
    }


def test_rejects_text_with_every_word_repeated(spark):
    # The low-quality texts have repeats too short to trigger the base rule. One valid text has a single doubled word.
    low_quality_texts = [
        " ".join(word for word in generate_text(n, 40).split() for _ in range(n))
        for n in (2, 5, 8)
    ]
    valid_texts = [
        *[generate_text(seed, 60) for seed in range(100)],
        f"{generate_text('sound', 20)} had had",
    ]
    rejected = (
        assess_quality(
            table(spark, documents(valid_texts) + documents(low_quality_texts, 1000)),
            RULES,
        )
        .filter("NOT kept")
        .collect()
    )
    assert to_sorted_tuples(
        (row.doc_id, *row.outliers) for row in rejected
    ) == to_sorted_tuples((1000 + n, "echoed_words") for n in range(3))


def test_prior_sketches_merge_with_new_batch(spark):
    prior_sketches = build_sketches(
        assess_quality(
            table(spark, documents([generate_text(seed, 60) for seed in range(100)])),
            RULES,
        ),
        RULES,
    )
    batch_df = table(
        spark, documents([generate_text_with_symbols(seed) for seed in range(5)])
    )
    assert filter_by_quality(batch_df, RULES).count() == 5
    assert filter_by_quality(batch_df, RULES, prior_sketches).isEmpty()


def test_filter_preserves_columns_and_handles_empty_input(spark):
    docs_df = with_conflicting_columns(table(spark, make_edge_case_documents()))
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert to_sorted_tuples(filtered_df.collect()) == to_sorted_tuples(
        docs_df.filter(F.length("text") > 100).collect()
    )
    assert (
        filter_by_quality(docs_df.limit(0)).collect()
        == assess_quality(docs_df.limit(0)).collect()
        == []
    )


def test_verdicts_agree_with_quality_labels(spark, medium_dir):
    labels_df = read_table(spark, medium_dir, "labels")
    verdicts_df = (
        quality_verdicts(spark, medium_dir)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    pass_rates = dict(
        verdicts_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1


def test_iqr_bounds_are_per_group_and_inclusive(spark):
    def compute_upper_bound(values):
        sorted_values = sorted(
            1.02 ** math.ceil(math.log(value, 1.02)) for value in values
        )
        q1, q3 = (
            sorted_values[math.ceil(quantile * len(sorted_values)) - 1]
            for quantile in (0.25, 0.75)
        )
        return q3 + max(q3 - q1, 0.25)

    rng, means = random.Random(2), enumerate((4, 60))
    symbol_counts = {
        source: [1 + int(rng.expovariate(1 / mean)) for _ in range(150)]
        for source, mean in means
    }
    symbol_counts[2] = [40] * 50 + [50, 51]
    rows = [
        (n, "#" * n + generate_text(n, 40), "en", str(source))
        for source, counts in symbol_counts.items()
        for n in counts
    ]
    rules = QualityRules(
        fence=1,
        min_documents=30,
        signals=(Signal("symbols", "n_symbols", "n_words", 0.25),),
    )
    upper_bounds = {
        str(source): compute_upper_bound([n / 40 for n in counts])
        for source, counts in symbol_counts.items()
    }
    assert upper_bounds["2"] == 50 / 40 and upper_bounds["1"] > 5 * upper_bounds["0"]
    expected = [(n, source, n / 40 <= upper_bounds[source]) for n, _, _, source in rows]
    assert to_sorted_tuples(
        assess_quality(table(spark, rows), rules)
        .select("doc_id", "source", "kept")
        .collect()
    ) == to_sorted_tuples(expected)
