"""Mix sources to target weights using Poisson resampling.

Each source's sampling rate is its target size in bytes divided by its actual size. Each document's copy
count is drawn from a Poisson distribution with that mean, so one rule both downsamples large sources and
upsamples small ones without coordination between tasks. The draw is derived from a hash of the document,
so the mixture is deterministic across task retries and repartitioning.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.llm.arrays import let, prefix_scan
from reelkin.llm.rows import pack_row
from reelkin.llm.words import stored_bytes
from reelkin.operators.joins import skew_join
from reelkin.runtime.scratch import materialize

_DRAW_BITS = 53
# Counts more than _TAIL * (stddev + 1) from the mean have a probability below the resolution of the uniform draw.
_TAIL = 12
_COPIES_PER_RUN = 256


@dataclass(frozen=True)
class MixtureSettings:
    """Settings for the target mixture. Sizes are measured with ``stored_bytes``.

    Attributes:
        weights: per-source weights, normalised over the sources present in the input. Unlisted sources
            are excluded; the key ``None`` matches documents with a null source.
        temperature: if ``weights`` is unset, each source's weight is its size to the power ``1 / temperature``.
            1 preserves the input proportions, and higher values make them more uniform.
        epochs: the expected size of the mixture, as a multiple of the input size.
    """

    weights: Mapping[str | None, float] | None = None
    temperature: float = 2.0
    epochs: float = 1.0
    seed: int = 0

    def __post_init__(self):
        if (
            self.temperature <= 0
            or self.epochs <= 0
            or any(weight < 0 for weight in (self.weights or {}).values())
        ):
            raise ValueError(
                "temperature and epochs must be positive, and no weight may be negative"
            )


def _weight(mixture: MixtureSettings) -> Column:
    if mixture.weights is None:
        return F.pow("source_bytes", F.lit(1 / mixture.temperature))
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in mixture.weights.items()
    ]
    return F.coalesce(*cases, F.lit(0.0))


def source_rates(
    docs: DataFrame, mixture: MixtureSettings = MixtureSettings()
) -> DataFrame:
    """Compute ``source_bytes``, ``target_share`` of the mixture and sampling ``rate`` for each ``source``."""
    sizes = docs.groupBy("source").agg(
        F.sum(stored_bytes("text")).alias("source_bytes")
    )
    weights = materialize(sizes.withColumn("weight", _weight(mixture)))
    total_bytes, total_weight = weights.agg(
        F.sum("source_bytes"), F.sum(F.col("weight").cast("decimal(38, 18)"))
    ).first()
    share = F.col("weight") / float(total_weight or 1)
    rate = share * (mixture.epochs * (total_bytes or 0)) / F.col("source_bytes")
    return weights.select(
        "source", "source_bytes", share.alias("target_share"), rate.alias("rate")
    )


def _with_poisson_cdf(rates: DataFrame) -> DataFrame:
    """Add ``cdf``, the Poisson cumulative distribution function for counts starting at ``fewest``.

    Each probability mass is ``rate / count`` times the previous one. Accumulating in log space from the
    lower tail and normalising at the end avoids ``exp(-rate)``, which underflows to zero at high rates.
    """
    rate = F.col("rate")
    half_width = _TAIL * (F.sqrt("rate") + 1)
    min_count = F.greatest(F.floor(rate - half_width), F.lit(0))
    counts = F.sequence(min_count, F.ceil(rate + half_width))
    log_ratios = F.transform(
        counts, lambda count, i: F.when(i > 0, F.ln(rate / count)).otherwise(0.0)
    )
    cumulative_masses = prefix_scan(
        F.transform(
            prefix_scan(log_ratios, operator.add), lambda log_mass: F.exp(log_mass)
        ),
        operator.add,
    )
    cdf = let(
        cumulative_masses,
        lambda sums: F.transform(sums, lambda mass: mass / F.element_at(sums, -1)),
    )
    return rates.withColumns({"fewest": min_count, "cdf": cdf})


def _replicate(sampled_docs: DataFrame, has_long_runs: bool) -> DataFrame:
    """Explode to one row per zero-based ``copy``, spreading heavily replicated documents across tasks."""
    runs = sampled_docs.withColumn("first", F.lit(0).cast("long"))
    if has_long_runs:
        is_long = F.col("rate") > _COPIES_PER_RUN
        run_starts = F.explode(
            F.sequence(F.lit(0), F.col("copies") - 1, F.lit(_COPIES_PER_RUN))
        )
        runs = runs.filter(~is_long).union(
            runs.filter(is_long)
            .withColumn("first", run_starts)
            .repartition("draw", "first")
        )
    last_copy = F.least(F.col("first") + _COPIES_PER_RUN, "copies") - 1
    return runs.withColumn("copy", F.explode(F.sequence("first", last_copy)))


def mix(docs: DataFrame, mixture: MixtureSettings = MixtureSettings()) -> DataFrame:
    """Resample and shuffle documents, adding zero-based ``copy``, ``target_share``, ``rate`` and ``shuffle_key``.

    Target shares are met in expectation, and more closely for sources with more documents. A null source
    is treated as its own source, and null or empty text has size 1. The draw depends on id, text and
    source, so rows with null or duplicate ids are sampled independently, while exact duplicates get the
    same draw. Text is copied in full regardless of length. Other columns pass through unless an output
    column of the same name replaces them. Empty input returns an empty mixture.
    """
    positive_rates = source_rates(docs, mixture).filter(F.col("rate") > 0)
    rates = materialize(
        _with_poisson_cdf(positive_rates).withColumn("source", F.struct("source"))
    )
    hashed_docs = docs.select(
        pack_row("copy", "target_share", "rate", "shuffle_key"),
        F.struct("source").alias("source"),
        F.xxhash64(F.lit(mixture.seed), "doc_id", "text", "source").alias("draw"),
    )
    uniform = F.shiftrightunsigned("draw", 64 - _DRAW_BITS) / float(1 << _DRAW_BITS)
    copies = F.col("fewest") + F.size(
        F.filter("cdf", lambda probability: probability <= uniform)
    )
    sampled_docs = (
        skew_join(hashed_docs, rates, "source")
        .withColumn("copies", copies)
        .filter(F.col("copies") > 0)
    )
    # Exact duplicates have the same shuffle keys. The second sort key spreads them across tasks to avoid skew.
    return (
        _replicate(
            sampled_docs,
            has_long_runs=not rates.filter(F.col("rate") > _COPIES_PER_RUN).isEmpty(),
        )
        .withColumn("shuffle_key", F.xxhash64("draw", "copy"))
        .orderBy("shuffle_key", F.spark_partition_id())
        .select("row.*", "copy", "target_share", "rate", "shuffle_key")
    )
