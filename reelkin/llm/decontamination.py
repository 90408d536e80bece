"""Find benchmark passages in training documents using a prefix-filtered set similarity join.

Each window of a benchmark item is a set of shingles with their offsets in the window. A document span
that contains ``needed`` of a window's ``n`` shingles must contain at least one of any
``n - needed + 1``. Only a prefix of that size is therefore indexed, using the shingles that are rarest in
the corpus, so even a phrase shared by a third of all documents produces almost no candidates
(Chaudhuri, Ganti and Kaushik, ICDE 2006; Xiao, Wang, Lin and Yu, WWW 2008).

The corpus is scanned once to count the benchmark's shingles, and once to probe the index and count each text's words.
An index within the size threshold is broadcast, so no text is shuffled. A larger index uses a shuffle
join, with a fixed-size Bloom filter to drop non-matching shingles and texts before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkin.llm.rows import KEY_COLUMNS, content_key, deduplicate_by_key, pack_row
from reelkin.llm.words import normalised_words
from reelkin.operators.joins import skew_join
from reelkin.runtime.scratch import materialize

# Conservative size estimates for a broadcast hash table, excluding string contents.
_BYTES_PER_ROW = 96
_BYTES_PER_ELEMENT = 16
# Offsets of the 6-bit hash fields that select which bits to set in a Bloom filter block.
_BLOOM_SHIFTS = (40, 46, 52, 58)
_DOCUMENT_COLUMNS = ["doc_id", *KEY_COLUMNS, "n_words", "is_first"]
_WINDOW_COLUMNS = ["passage", "item_ids", "width", "n_shingles", "needed"]


@dataclass(frozen=True)
class MatchSettings:
    """Settings for matching benchmark passages against documents.

    Attributes:
        window_words: number of consecutive words per window. A shorter item forms a single window.
        containment: fraction of a window's shingles that a document span of equal length must
            contain at the same offsets. 1 requires an exact match; lower values allow word substitutions.
        broadcast_bytes: index size above which a shuffle join is used. Affects only the query plan.
        sieve_blocks: number of 64-bit blocks in the Bloom filter broadcast for the shuffle join. Affects only
            the query plan: one block per four benchmark words gives a false positive rate of about 1%.
    """

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0
    broadcast_bytes: int = 64 << 20
    sieve_blocks: int = 1 << 20

    def __post_init__(self):
        if not (
            1 <= self.shingle_words <= self.window_words and 0 < self.containment <= 1
        ):
            raise ValueError(
                "a shingle must fit into a window, and containment must be above 0 and at most 1"
            )
        if self.sieve_blocks < 1:
            raise ValueError("the sieve needs a block")


def _shingle_hash(words_col: str, start_col: str, settings: MatchSettings) -> Column:
    """Hash the ``width`` words starting at ``start_col``. A collision only adds a candidate."""
    shingle_words = [
        F.when(F.col("width") > i, F.get(words_col, F.col(start_col) + i))
        for i in range(settings.shingle_words)
    ]
    return F.xxhash64(*shingle_words).alias("token")


def _window_shingles(benchmark: DataFrame, settings: MatchSettings) -> DataFrame:
    """Return one row per shingle of each distinct benchmark window."""
    last_start = F.greatest(F.size("words") - (settings.window_words - 1), F.lit(1))
    return (
        benchmark.select("item_id", normalised_words("text").alias("words"))
        .filter(F.size("words") > 0)
        .select("*", F.explode(F.sequence(F.lit(1), last_start)).alias("start"))
        .select(
            "item_id", F.slice("words", "start", settings.window_words).alias("passage")
        )
        .groupBy("passage")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        .withColumn("width", F.least(F.size("passage"), F.lit(settings.shingle_words)))
        .withColumn("n_shingles", F.size("passage") - F.col("width") + 1)
        .withColumn(
            "needed", F.ceil(F.round(F.col("n_shingles") * settings.containment, 9))
        )
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("n_shingles") - 1)))
        .select("*", _shingle_hash("passage", "offset", settings))
    )


def _document_shingles(
    docs: DataFrame, widths: list[int], settings: MatchSettings
) -> DataFrame:
    """Return each shingle's hash (``token``) and position (``place``). ``words`` is passed by reference, not copied.

    Every row of ``docs``, even one with no words, yields exactly one row flagged ``is_first``.
    """
    is_first = (F.col("width") == widths[0]) & (F.coalesce("place", F.lit(0)) == 0)
    document_cols = (
        "doc_id",
        *KEY_COLUMNS,
        F.size("words").alias("n_words"),
        is_first.alias("is_first"),
    )
    # An inner explode would make Spark add a filter on the words and tokenise each text twice.
    return (
        docs.select(
            "doc_id",
            *content_key("doc_id", "text"),
            normalised_words("text").alias("words"),
        )
        .withColumn("width", F.explode(F.lit(widths)))
        .select("*", F.posexplode_outer("words").alias("place", "word"))
        .select(
            *document_cols, "words", "place", _shingle_hash("words", "place", settings)
        )
    )


def apply_bloom_filter(
    df: DataFrame,
    keys_df: DataFrame,
    hash_col: str,
    n_blocks: int,
    exempt: Column | bool = False,
) -> DataFrame:
    """Keep rows whose ``hash_col`` value occurs in ``keys_df``, plus some false positives, without shuffling ``df``.

    Uses a blocked Bloom filter stored as a table. At most ``n_blocks`` rows are broadcast, regardless of key count.
    Rows that satisfy ``exempt`` are always kept.
    """
    block = F.pmod(hash_col, F.lit(n_blocks)).alias("block")
    bit_positions = [
        F.shiftrightunsigned(hash_col, shift).bitwiseAND(63).cast("int")
        for shift in _BLOOM_SHIFTS
    ]
    bit_masks = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    ]
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    bloom_filter = keys_df.groupBy(block).agg(F.bit_or(key_mask).alias("bits"))
    joined = df.select("*", block).join(F.broadcast(bloom_filter), "block", "left")
    return joined.filter(
        (F.col("bits").bitwiseAND(key_mask) == key_mask) | exempt
    ).select(df.columns)


def _build_prefix_index(
    benchmark_shingles: DataFrame,
    n_shingles: int,
    doc_shingles: DataFrame,
    settings: MatchSettings,
) -> DataFrame:
    """Index each window's rarest shingles, one of which any match must contain. Omit those absent from the corpus."""
    vocabulary = benchmark_shingles.select("token").distinct()
    if n_shingles * _BYTES_PER_ROW <= settings.broadcast_bytes:
        counts = (
            doc_shingles.join(F.broadcast(vocabulary), "token", "left_semi")
            .groupBy("token")
            .count()
        )
    else:
        prefiltered = apply_bloom_filter(
            doc_shingles.select("token"),
            benchmark_shingles,
            "token",
            settings.sieve_blocks,
        )
        counts = (
            prefiltered.groupBy("token").count().join(vocabulary, "token", "left_semi")
        )
    rarity_rank = F.row_number().over(
        Window.partitionBy("passage").orderBy(
            F.asc_nulls_first("count"), "token", "offset"
        )
    )
    ranked = skew_join(
        benchmark_shingles, materialize(counts), "token", "left"
    ).withColumn("rarity", rarity_rank)
    in_prefix = F.col("rarity") <= F.col("n_shingles") - F.col("needed") + 1
    return materialize(
        ranked.filter(in_prefix & F.col("count").isNotNull()).select(
            benchmark_shingles.columns
        )
    )


def _extract_candidate_contexts(joined: DataFrame) -> DataFrame:
    """Extract the context (``stretch``) of each shingle match whose window is in bounds. Always keep ``is_first`` rows."""
    start = F.col("place") - F.col("offset")
    length = F.size("passage")
    is_long_enough = length <= F.col("n_words")
    in_bounds = start.between(0, F.col("n_words") - length)
    is_candidate = F.isnotnull("offset") & is_long_enough & in_bounds
    context = F.when(is_candidate, F.slice("words", start + 1, length)).alias("stretch")
    return joined.filter(is_candidate | F.col("is_first")).select(
        *_DOCUMENT_COLUMNS, *_WINDOW_COLUMNS, start.alias("start"), context
    )


def _probe_by_shuffle(
    docs: DataFrame, doc_shingles: DataFrame, index: DataFrame, n_blocks: int
) -> DataFrame:
    """Extract candidate contexts for an index of any size. Shuffle shingles without ``words``, then join it back."""
    prefiltered = materialize(
        apply_bloom_filter(
            doc_shingles.drop("words"),
            index,
            "token",
            n_blocks,
            exempt=F.col("is_first"),
        )
    )
    index_hits = materialize(
        skew_join(prefiltered, index, "token").withColumn("is_first", F.lit(False))
    )
    keyed_docs = docs.select("doc_id", "text", *content_key("doc_id", "text"))
    candidate_docs = apply_bloom_filter(
        keyed_docs, index_hits, KEY_COLUMNS[0], n_blocks
    ).drop(*KEY_COLUMNS)
    unique_docs = deduplicate_by_key(candidate_docs, "doc_id", "text")
    joined = unique_docs.select(
        *KEY_COLUMNS, normalised_words("row.text").alias("words")
    ).join(index_hits, KEY_COLUMNS)
    return _extract_candidate_contexts(joined).unionByName(
        prefiltered.filter("is_first").select(_DOCUMENT_COLUMNS),
        allowMissingColumns=True,
    )


def _probe(docs: DataFrame, benchmark: DataFrame, settings: MatchSettings) -> DataFrame:
    """Return the ``candidates`` and one ``is_first`` row per row of ``docs``, whether or not it is a candidate."""
    benchmark_shingles = materialize(_window_shingles(benchmark, settings))
    n_shingles, widths = benchmark_shingles.agg(
        F.count("*"), F.collect_set("width")
    ).first()
    doc_shingles = _document_shingles(
        docs, widths or [settings.shingle_words], settings
    )
    index = _build_prefix_index(benchmark_shingles, n_shingles, doc_shingles, settings)

    elements = F.concat("passage", F.col("item_ids").cast("array<string>"))
    row_bytes = (
        _BYTES_PER_ROW
        + _BYTES_PER_ELEMENT * F.size(elements)
        + F.octet_length(F.concat_ws("", elements))
    )
    if (index.agg(F.sum(row_bytes)).first()[0] or 0) <= settings.broadcast_bytes:
        return _extract_candidate_contexts(
            doc_shingles.join(F.broadcast(index), "token", "left")
        )
    return _probe_by_shuffle(docs, doc_shingles, index, settings.sieve_blocks)


def candidates(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return document spans that share a prefix shingle with a window and cover its full length."""
    return (
        _probe(docs, benchmark, settings)
        .filter(F.isnotnull("stretch"))
        .drop("is_first")
    )


def _verified_span() -> Column:
    """Verify a candidate word for word. Return an array of one span (``start`` to ``last``), or null if it fails."""
    matching_positions = F.filter(
        F.sequence(F.lit(1), "n_shingles"),
        lambda i: F.slice("stretch", i, "width") == F.slice("passage", i, "width"),
    )
    span = F.struct("start", (F.col("start") + F.size("passage") - 1).alias("last"))
    return F.when(F.size(matching_positions) >= F.col("needed"), F.array(span))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words``, ``hit_words`` (0-based positions) and matching ``item_ids``.

    ``benchmark`` must have ``item_id`` and ``text``. Texts are compared using ``normalised_words``. A null or
    empty text has no words: such a document is clean and such an item has no window. Item ids are
    deduplicated, and an item with a null id contributes to ``hit_words`` but is not listed. Duplicate documents
    each get a result row, and all documents are clean if the benchmark is empty. Texts are never truncated,
    extra columns are ignored, and an empty corpus returns no rows.
    """
    spans = F.explode_outer(_verified_span()).alias("span")
    verified = _probe(docs, benchmark, settings).select(
        *_DOCUMENT_COLUMNS, "item_ids", spans
    )
    probe_results = materialize(
        verified.filter(F.col("is_first") | F.isnotnull("span"))
    )
    positions = F.transform(
        F.collect_set("span"), lambda span: F.sequence(span.start, span.last)
    )
    aggregations = [
        F.sort_array(F.array_distinct(F.flatten(arrays))).alias(name)
        for name, arrays in {
            "hit_words": positions,
            "item_ids": F.collect_set("item_ids"),
        }.items()
    ]
    hits = materialize(
        probe_results.filter(F.isnotnull("span"))
        .groupBy(KEY_COLUMNS)
        .agg(*aggregations)
    )
    doc_lengths = probe_results.filter("is_first").select(_DOCUMENT_COLUMNS)
    hit_cols = [
        F.coalesce(name, F.array()).alias(name) for name in ("hit_words", "item_ids")
    ]
    return doc_lengths.join(hits, KEY_COLUMNS, "left").select(
        "doc_id", "n_words", *hit_cols
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the rows with no ``find_contamination`` hits, preserving all columns regardless of their names."""
    hits = candidates(docs, benchmark, settings).select(
        *KEY_COLUMNS, F.explode(_verified_span())
    )
    contaminated_keys = materialize(hits.select(KEY_COLUMNS).distinct())
    return (
        docs.select(pack_row(), *content_key("doc_id", "text"))
        .join(contaminated_keys, KEY_COLUMNS, "left_anti")
        .select("row.*")
    )
