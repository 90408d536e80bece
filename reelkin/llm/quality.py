"""Quality filtering with adaptive thresholds per language and source.

The acceptable symbol ratio differs between a forum and a code site, and typical word length differs
between languages. Each signal is therefore summarised in a mergeable quantile sketch per language and
source. Outlier bounds (Tukey fences) are derived from each group's quartiles and joined back to its
documents. Unlike a percentile cutoff, these bounds reject nothing in a group that has no outliers.

The sketch is a histogram with logarithmic buckets (DDSketch; Masson, Rim and Lee, VLDB 2019), stored as
rows. Sketches merge by summing counts, so they do not depend on partitioning or retries, and sketches
from several crawls can be stored and combined with ``unionByName``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkin.llm.arrays import let
from reelkin.llm.rows import pack_row
from reelkin.llm.words import NOT_BLANK, or_empty, split_on_whitespace
from reelkin.operators.joins import skew_join
from reelkin.runtime.scratch import materialize

REPEAT_WINDOW = 8
# Sketches have a relative error of at most 2%, and values below 1e-6 are clamped to 1e-6.
BUCKET_RATIO = 1.02
MIN_VALUE = 1e-6


@dataclass(frozen=True)
class Signal:
    """A ratio of two counts that is flagged when unusually high or, if ``two_sided``, unusually low.

    ``least_spread`` is a floor on the interquartile range. Without it, a single symbol could make
    a document an outlier in a group with almost no variance.
    """

    name: str
    count: str
    per: str
    least_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        return F.try_divide(self.count, self.per)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.75, two_sided=True),
    Signal("symbols", "n_symbols", "n_words", 0.035),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", 0.125),
    Signal("capitals", "n_capitals", "word_chars", 0.1),
    Signal("punctuation", "n_punctuation", "word_chars", 0.06),
    Signal("echoed_words", "n_echoed_words", "n_words", 0.05),
)


@dataclass(frozen=True)
class QualityRules:
    """Quality criteria that a document must meet.

    Attributes:
        min_words, max_repeat_percent: base rules that apply to every group. Documents that fail them
            are rejected outright and excluded from both the sketches and the outlier checks.
        fence: IQR multiplier; how many interquartile ranges beyond a quartile a signal may lie.
        min_documents: minimum group size. Smaller groups fall back to the language sketch, then the global one.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    fence: float = 3.0
    min_documents: int = 100
    signals: tuple[Signal, ...] = SIGNALS


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams. A hash check rules out most texts; the rest are compared exactly."""
    starts = F.sequence(F.lit(1), F.size(words) - (REPEAT_WINDOW - 1))

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def build_ngram_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", get_ngram(start)).alias("text"), start.alias("start")
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram.text.isin(
                F.get(sorted_ngrams, i - 1).text, F.get(sorted_ngrams, i + 1).text
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(sorted_starts: Column) -> Column:
        gaps = F.transform(
            sorted_starts, lambda start, i: start - F.get(sorted_starts, i - 1)
        )
        return F.aggregate(
            gaps,
            F.lit(0),
            lambda total, gap: total + F.least(gap, F.lit(REPEAT_WINDOW)),
        )

    hashes = F.transform(starts, lambda start: F.xxhash64(get_ngram(start)))
    ngrams = F.transform(starts, build_ngram_struct)
    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(
            F.size(F.array_distinct(hashes)) == F.size(words) - (REPEAT_WINDOW - 1), 0
        )
        .otherwise(
            let(let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words)
        )
    )


def _text_counts(text: Column) -> Column:
    """Return a struct of the word, line and character counts for a text."""

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_punctuation": F.regexp_count(text, F.lit(r"\p{P}")),
            "n_echoed_words": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
        }
        return F.struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_BLANK))
    return let(
        split_on_whitespace(text),
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _compute_metrics(
    docs: DataFrame, rules: QualityRules, passthrough_col: Column | str
) -> DataFrame:
    counts = docs.select(
        passthrough_col,
        "lang",
        "source",
        _text_counts(or_empty("text")).alias("counts"),
    )
    too_short = F.col("n_words") < max(rules.min_words, 1)
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return materialize(
        counts.select("*", "counts.*")
        .drop("counts")
        .withColumn("base_failed", too_short | too_repetitive)
    )


def build_sketches(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate ``assess_quality`` output into document counts ``n`` by ``lang``, ``source``, ``signal`` and ``bucket``."""

    def bucketize(signal: Signal) -> Column:
        bucket = F.ceil(
            F.ln(F.greatest(signal.value, F.lit(MIN_VALUE))) / math.log(BUCKET_RATIO)
        )
        return F.struct(F.lit(signal.name).alias("signal"), bucket.alias("bucket"))

    valid_df = metrics.filter(~F.col("base_failed"))
    entries = valid_df.select(
        "lang", "source", F.inline(F.array(*map(bucketize, rules.signals)))
    )
    return entries.groupBy(entries.columns).agg(F.count("*").alias("n"))


def _scopes() -> Column:
    """Explode each row into three ``scope`` levels: language and source, language only, and global."""
    group_key = F.array(F.col("lang").cast("string"), F.col("source").cast("string"))
    return F.explode(
        F.array(*[F.slice(group_key, 1, depth) for depth in (2, 1, 0)])
    ).alias("scope")


def _compute_outlier_bounds(sketches: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute a ``fences`` map from signal to ``low`` and ``high`` bounds for each ``scope`` with enough documents."""
    scoped = sketches.select(_scopes(), "signal", "bucket", "n")
    merged = scoped.groupBy("scope", "signal", "bucket").agg(F.sum("n").alias("n"))
    window = Window.partitionBy("scope", "signal")
    ranked = merged.withColumn(
        "rank", F.sum("n").over(window.orderBy("bucket")) / F.sum("n").over(window)
    )

    def quantile(rank: float) -> Column:
        return F.pow(
            F.lit(BUCKET_RATIO), F.min(F.when(F.col("rank") >= rank, F.col("bucket")))
        )

    min_iqr = F.coalesce(
        *[
            F.when(F.col("signal") == signal.name, signal.least_spread)
            for signal in rules.signals
        ]
    )
    margin = rules.fence * F.greatest(quantile(0.75) - quantile(0.25), min_iqr)
    bounds = F.struct(
        (quantile(0.25) - margin).alias("low"), (quantile(0.75) + margin).alias("high")
    )
    return (
        ranked.groupBy("scope", "signal")
        .agg(bounds.alias("bounds"), F.sum("n").alias("n"))
        .filter((F.col("n") >= rules.min_documents) | (F.size("scope") == 0))
        .groupBy("scope")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("signal", "bounds"))).alias(
                "fences"
            )
        )
    )


def _flag_outliers(
    metrics: DataFrame, rules: QualityRules, prior_sketches: DataFrame | None
) -> DataFrame:
    sketches = (
        build_sketches(metrics, rules)
        if prior_sketches is None
        else build_sketches(metrics, rules).unionByName(prior_sketches)
    )
    group_key = F.struct("lang", "source").alias("group")
    group_scopes = (
        metrics.select("lang", "source").distinct().select(group_key, _scopes())
    )
    candidate_bounds = skew_join(
        group_scopes, materialize(_compute_outlier_bounds(sketches, rules)), "scope"
    )
    group_bounds = materialize(
        candidate_bounds.groupBy("group").agg(
            F.max_by("fences", F.size("scope")).alias("fences")
        )
    )

    def flag_signal(signal: Signal) -> Column:
        bounds = F.col("fences")[signal.name]
        is_outlier = (signal.value > bounds.high) | (
            (signal.value < bounds.low) & F.lit(signal.two_sided)
        )
        return F.when(~F.col("base_failed") & is_outlier, signal.name)

    return (
        skew_join(metrics.select("*", group_key), group_bounds, "group", "left")
        .select(
            *metrics.columns,
            F.array_compact(F.array(*map(flag_signal, rules.signals))).alias(
                "outliers"
            ),
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("outliers") == 0))
    )


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    prior_sketches: DataFrame | None = None,
) -> DataFrame:
    """Evaluate each document against the quality rules.

    Returns ``doc_id``, ``lang``, ``source``, the counts, ``base_failed``, ``outliers`` (signal names) and ``kept``.
    Texts are read once and never shuffled. ``prior_sketches`` is stored output of ``build_sketches``, which
    is merged with the sketches of ``docs``.

    Null or empty text has no words and fails the base rules. A null language or source forms its own group.
    Duplicate rows are counted and returned individually, and the outlier bounds are inclusive. Texts are
    processed in full regardless of length, other columns are ignored, and empty input returns no rows.
    """
    return _flag_outliers(
        _compute_metrics(docs, rules, "doc_id"), rules, prior_sketches
    )


def filter_by_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    prior_sketches: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving all input columns regardless of their names."""
    return (
        _flag_outliers(_compute_metrics(docs, rules, pack_row()), rules, prior_sketches)
        .filter("kept")
        .select("row.*")
    )
