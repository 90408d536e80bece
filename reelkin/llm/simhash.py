"""Near-duplicate detection using SimHash fingerprints and pigeonring filtering.

Fingerprints are deduplicated first, so exact duplicates collapse to a single row. The distinct fingerprints
are shuffled into buckets by their ``Ring`` keys. Within a bucket, a pair must satisfy every chain threshold
before its full Hamming distance is computed. Each task returns a spanning forest instead of all matching
pairs, and the forests are merged using distributed connected components.

Oversized buckets, such as those caused by large clusters of near-duplicates, are split recursively by
applying the ring to the bits outside the bucket's mask until they are small enough. Splitting loses no matches.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.llm.pigeonring import Ring, fingerprint, link_buckets
from reelkin.llm.rows import KEY_COLUMNS, content_key, deduplicate_by_key, pack_row
from reelkin.llm.words import or_empty
from reelkin.operators.graph import connected_components
from reelkin.operators.joins import skew_join
from reelkin.runtime.scratch import materialize, materialize_with_metrics

_BUCKET_KEY = ["start", "mask", "bits"]
_SAMPLED_PER_FULL_BUCKET = 32


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for SimHash near-duplicate detection.

    Attributes:
        ring: the maximum Hamming distance for a match and the candidate generation scheme.
        bucket_size: approximate fingerprint count above which a bucket is split. Affects the plan, not the results.
    """

    shingle_words: int = 3
    ring: Ring = Ring()
    bucket_size: int = 2_048

    def __post_init__(self):
        if self.shingle_words < 1 or self.bucket_size < 2**self.ring.max_distance:
            raise ValueError(
                "a shingle needs a word, and a bucket room for 2 ** max_distance fingerprints"
            )


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash fingerprint, tokenizing on ASCII whitespace and lowercasing A to Z.

    Text with fewer than ``shingle_words`` words forms a single shingle. Null text or text without words hashes to zero.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(value.as_py(), shingle_words) for value in texts], pa.int64()
        )

    return compute_fingerprints(or_empty(text).cast("binary"))


def _find_oversized_buckets(entries: DataFrame, bucket_size: int) -> DataFrame:
    """Return the buckets to split. A hash-based sample is enough, since splitting does not change the matches."""
    sample_modulus = max(1, bucket_size // _SAMPLED_PER_FULL_BUCKET)
    sample = entries.filter(
        F.pmod(F.xxhash64("fingerprint"), F.lit(sample_modulus)) == 0
    )
    max_cardinality = F.pow(F.lit(2), F.bit_count(F.bitwise_not("mask")))
    estimated_sizes = sample.groupBy(_BUCKET_KEY).agg(
        F.least(F.count("*") * sample_modulus, max_cardinality).alias("size")
    )
    return materialize(
        estimated_sizes.filter(F.col("size") > bucket_size).select(_BUCKET_KEY)
    )


def bucket_entries(fingerprints: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Assign each distinct ``fingerprint`` to all its buckets, keyed by chain ``start``, ``mask`` and masked ``bits``."""
    masked_bits = F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bits")
    keys = [
        F.struct(F.lit(start).alias("start"), F.lit(mask).cast("long").alias("mask"))
        for start, mask in settings.ring.keys()
    ]
    entries = fingerprints.select(F.inline(F.array(*keys)), "fingerprint").select(
        "*", masked_bits
    )
    finalized_entries = []
    while not (
        oversized_buckets := _find_oversized_buckets(entries, settings.bucket_size)
    ).isEmpty():
        finalized_entries.append(
            skew_join(entries, oversized_buckets, _BUCKET_KEY, "left_anti")
        )
        # Safe to collect: the number of masks is bounded by the ring, not by the data size.
        masks = [
            row.mask for row in oversized_buckets.select("mask").distinct().collect()
        ]
        mask_pairs = {
            (mask, refined_mask)
            for mask in masks
            for _, refined_mask in settings.ring.keys(mask)
        }
        mask_lookup = fingerprints.sparkSession.createDataFrame(
            sorted(mask_pairs), "mask long, finer long"
        )
        expanded_entries = skew_join(
            entries, oversized_buckets, _BUCKET_KEY, "left_semi"
        ).join(F.broadcast(mask_lookup), "mask")
        rebucketed_entries = expanded_entries.select(
            "start", F.col("finer").alias("mask"), "fingerprint"
        ).distinct()
        entries = materialize(rebucketed_entries).select("*", masked_bits)
    return reduce(DataFrame.unionByName, finalized_entries, entries)


def fingerprint_components(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Map each distinct ``fingerprint`` that has a near match to the ``leader`` of its connected component."""
    edges = (
        bucket_entries(fingerprints, settings)
        .repartition(*_BUCKET_KEY)
        .sortWithinPartitions("bits", "mask", "start")
        .select("start", "mask", "fingerprint")
        .mapInArrow(partial(link_buckets, ring=settings.ring), "node long, peer long")
    )
    return connected_components(materialize(edges.distinct())).withColumnRenamed(
        "node", "fingerprint"
    )


def _assign_components(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    fingerprint_column = simhash("text", settings.shingle_words).alias("fingerprint")
    doc_fingerprints = materialize(
        docs.select("doc_id", *content_key("doc_id", "text"), fingerprint_column)
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", *KEY_COLUMNS)
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("n")
        )
    )
    members = materialize(
        distinct_fingerprints.join(
            fingerprint_components(distinct_fingerprints, settings),
            "fingerprint",
            "left",
        )
        .filter(F.col("leader").isNotNull() | (F.col("n") > 1))
        .withColumn("leader", F.coalesce("leader", "fingerprint"))
    )
    components = members.groupBy("leader").agg(
        F.min("first").alias("first"), F.sum("n").alias("n")
    )
    component_lookup = materialize(
        skew_join(
            members.select("fingerprint", "leader"), materialize(components), "leader"
        )
    )
    representative = F.coalesce("first", sort_key)
    return skew_join(doc_fingerprints, component_lookup, "fingerprint", "left").select(
        *doc_fingerprints.columns,
        representative.doc_id.alias("component_id"),
        F.coalesce("n", F.lit(1)).alias("component_size"),
        (representative == sort_key).alias("is_first"),
    )


def find_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size``.

    A component contains rows that are transitively connected by similar fingerprints. Its id is their
    smallest ``doc_id`` (null if all are null). Null and empty texts hash to zero and are matched like any
    other text. Duplicate rows each produce a result, and a shared id alone does not connect two rows.
    Text is never truncated before hashing, other columns are ignored, and empty input returns no rows.
    """
    return _assign_components(docs, settings).drop(*KEY_COLUMNS, "is_first")


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row per component: the one with the smallest id (nulls last), breaking ties by hash.

    Components are defined as in ``find_near_duplicates``. All input columns are preserved, regardless of name.
    Only the keys of dropped or duplicated rows are joined, so no text is shuffled as long as they can be broadcast.
    """
    duplicate_counts = (
        _assign_components(docs, settings)
        .filter(F.col("component_size") > 1)
        .groupBy(*KEY_COLUMNS, "is_first")
        .count()
    )
    duplicate_keys, (n_repeated_representatives,) = materialize_with_metrics(
        duplicate_counts.filter(~F.col("is_first") | (F.col("count") > 1)),
        n=F.count_if("is_first"),
    )
    keyed_docs = docs.select(pack_row(), *content_key("doc_id", "text"))
    unique_docs = skew_join(
        keyed_docs, duplicate_keys.select(KEY_COLUMNS), KEY_COLUMNS, "left_anti"
    ).select("row.*")
    if not n_repeated_representatives:
        return unique_docs
    repeated_representatives = skew_join(
        keyed_docs,
        duplicate_keys.filter("is_first").select(KEY_COLUMNS),
        KEY_COLUMNS,
        "left_semi",
    ).select("row.*")
    return unique_docs.union(
        deduplicate_by_key(repeated_representatives, "doc_id", "text").select("row.*")
    )
