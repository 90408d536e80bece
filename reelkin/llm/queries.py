"""Queries that run the operators with production parameters, as functions of ``(spark, data_dir)``.

``data_dir`` contains ``documents.parquet``, ``benchmark.parquet`` and ``pages.parquet``. Reports
replace long lists with digests so that two runs can be compared row by row. Where a result can be
expressed in SQL, a DuckDB reference query follows the Spark query, and the tests compare the two.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.llm.chat import (
    TURNS_PER_PART,
    reconstruct_messages,
    format_conversations,
    part_for_turn,
    extract_loss_texts,
    parse_turns,
    render,
)
from reelkin.llm.decontamination import find_contamination
from reelkin.llm.deobfuscation import KINDS
from reelkin.llm.licenses import scan_licenses
from reelkin.llm.merkle import audit, build_manifest
from reelkin.llm.mixing import mix
from reelkin.llm.pieces import PieceTokenizer, resolve_model_path
from reelkin.llm.pii import find_personal_data
from reelkin.llm.quality import assess_quality
from reelkin.llm.sharding import ShardSettings, plan_shards
from reelkin.llm.simhash import find_near_duplicates
from reelkin.llm.warc import index_captures, read_archives, fail_on_gaps, write_archives
from reelkin.operators.joins import skew_join
from reelkin.runtime.files import escape_glob
from reelkin.runtime.scratch import materialize, new_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def _parse_rendered(rendered: DataFrame) -> DataFrame:
    """Parse each rendered row back into its transcript, loss text and counts."""
    parts = rendered.withColumn("turns", parse_turns("formatted"))
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    return parts.select(
        "conv_id",
        F.struct(F.isnull("part"), "part", "piece").alias("place"),
        F.size("turns").cast("long").alias("n_turns"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        F.concat_ws("", lines).alias("transcript"),
        F.concat_ws("", extract_loss_texts("formatted", "loss_spans")).alias("loss"),
    )


def conversation_digests(events: DataFrame) -> DataFrame:
    """Compute counts and digests for each conversation in an event log from its rendered text and loss mask.

    Irregular events are handled as in ``reconstruct_messages``. A SHA-256 over a whole conversation cannot be
    distributed, so the parts of a long conversation are collected into one row for that final step. That row
    must fit in task memory and within 2 GB. Other conversations are hashed without a further shuffle.
    """
    events = events.withColumn("conversation", F.struct("conv_id"))
    is_long = (F.count_distinct(F.struct(part_for_turn("turn"))) > 1) | (
        F.count("*") > TURNS_PER_PART
    )
    long_keys = materialize(
        events.groupBy("conversation").agg(is_long.alias("is_long")).filter("is_long")
    )
    short_events, long_events = (
        skew_join(events, long_keys, "conversation", how)
        for how in ("left_anti", "left_semi")
    )
    short_df = _parse_rendered(render(reconstruct_messages(short_events)))
    long_df = _parse_rendered(format_conversations(long_events))
    sorted_parts = F.sort_array(F.collect_list(F.struct("place", "transcript", "loss")))
    merged_df = long_df.groupBy("conv_id").agg(
        *[F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")],
        *[
            F.concat_ws("", sorted_parts[name]).alias(name)
            for name in ("transcript", "loss")
        ],
    )
    return merged_df.unionByName(short_df.drop("place")).select(
        "conv_id",
        "n_turns",
        F.sha2("transcript", 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a shuffled mixture the size of the corpus, weighting each source by the square root of its size."""
    return mix(read_table(spark, data_dir, "documents"))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a slot in one of 16 shards of roughly equal byte size.

    ``law`` is the metric used to balance the shards. ``grown_shard`` is null because the tree is
    rebuilt when the shard count changes.
    """
    manifest = plan_shards(
        read_table(spark, data_dir, "documents"),
        ShardSettings(target_bytes=None, min_shards=16),
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return manifest.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate cluster."""
    components = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return components.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document are covered by benchmark 10-grams, and which items match."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        F.col("n_words").cast("long"),
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


CONTAMINATED_WORDS_SQL = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS n, id, is_item,
           regexp_extract_all(translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id AS id, text, false AS is_item FROM documents
          UNION ALL SELECT item_id, text, true FROM benchmark)
),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0),
stretches AS (
    SELECT n, id, is_item, width, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM texts JOIN widths ON NOT is_item OR width = least(len(words), 10)
),
hits AS (
    SELECT n, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM (
        SELECT own.n, other.id::VARCHAR AS item, unnest(range(own.start, own.start + own.width)) AS place
        FROM stretches own JOIN stretches other USING (passage) WHERE other.is_item AND NOT own.is_item
    )
    GROUP BY n
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits ON hits.n = texts.n WHERE NOT is_item
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts, whether it passes, and the signals on which it is an outlier in its group."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results = assess_quality(read_table(spark, data_dir, "documents"))
    return results.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        F.array_join("outliers", ",").alias("outliers"),
    )


QUALITY_VERDICTS_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS n, *, regexp_extract_all(text, '[^ \t-\r]+') AS words,
           [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^ \t-\r]')] AS lines
    FROM (SELECT doc_id, lang, source, coalesce(text, '') AS text FROM documents)
),
twins AS (
    FROM (SELECT n, unnest(range(1, len(words) - 6)) AS start,
                 unnest([array_to_string(words[i:i + 7], ' ') FOR i IN range(1, len(words) - 6)]) AS passage FROM texts)
    QUALIFY count(*) OVER (PARTITION BY n, passage) > 1
),
repeats AS (
    SELECT n, count(DISTINCT place) AS covered FROM (SELECT n, unnest(range(start, start + 8)) AS place FROM twins)
    GROUP BY n
),
counts AS (
    SELECT n, doc_id, lang, source, len(words) AS n_words, len(regexp_replace(text, '[ \t-\r]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
           n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
           [word_chars / n_words, n_symbols / n_words, n_dup_lines / len(lines),
            len(regexp_extract_all(text, '\p{Lu}')) / word_chars,
            len(regexp_extract_all(text, '\p{P}')) / word_chars,
            len([i FOR i IN range(2, len(words) + 1) IF words[i] = words[i - 1]]) / n_words] AS ratios
    FROM texts LEFT JOIN repeats USING (n)
),
signals AS (
    SELECT *, unnest([[lang, source], [lang], []]) AS scope, ceil(ln(greatest(ratio, 1e-6)) / ln(1.02)) AS bucket
    FROM (
        SELECT n, lang, source, unnest(ratios) AS ratio, unnest(range(6)) AS place,
               unnest(['word_length', 'symbols', 'duplicate_lines', 'capitals', 'punctuation', 'echoed_words']) AS signal,
               unnest([0.75, 0.035, 0.125, 0.1, 0.06, 0.05]) AS least_spread
        FROM counts WHERE NOT base_failed
    )
),
fences AS (
    SELECT scope, signal, pow(1.02, quantile_disc(bucket, 0.25)) AS q1, pow(1.02, quantile_disc(bucket, 0.75)) AS q3,
           3 * greatest(q3 - q1, max(least_spread)) AS margin
    FROM signals GROUP BY scope, signal HAVING count(*) >= 100 OR len(scope) = 0
),
outside AS (
    SELECT n, string_agg(signal, ',' ORDER BY place) AS names
    FROM (FROM signals JOIN fences USING (scope, signal) QUALIFY len(scope) = max(len(scope)) OVER (PARTITION BY n))
    WHERE ratio > q3 + margin OR signal = 'word_length' AND ratio < q1 - margin GROUP BY n
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND names IS NULL AS kept, coalesce(names, '') AS outliers
FROM counts LEFT JOIN outside USING (n)
"""


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's unobfuscated PII counts by kind and digest, plus all ``spans``, obfuscated or not."""

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(plain_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plain_spans = F.filter("spans", lambda span: ~span.disguised)
    pii_df = find_personal_data(read_table(spark, data_dir, "documents"))
    digest = F.sha2(format_spans(plain_spans), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id", *map(count_spans, KINDS), digest, format_spans("spans").alias("spans")
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in a new directory, read them back and return each page's metadata. Fail on any gap."""
    archive_dir = new_folder(spark)
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    captures = index_captures(
        fail_on_gaps(read_archives(spark, escape_glob(archive_dir)))
    )
    return captures.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


RESPONSES_AND_REVISITS_SQL = """
SELECT page_id, payload_bytes, payload_digest, if(is_revisit, 'revisit', 'response') AS record_type,
       if(is_revisit, first_id, NULL) AS refers_to
FROM (
    SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
           min(page_id) OVER (PARTITION BY payload) AS first_id,
           payload_bytes >= 100 AND page_id IS DISTINCT FROM first_id AS is_revisit
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
"""


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license labels and score, with the positions and labels of the pinned base phrases."""
    base_detections = F.filter("detections", lambda detection: detection.pinned)
    return scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("long").alias("n_base"),
        F.array_min(base_detections.first_word).cast("long").alias("first_word"),
        F.array_max(base_detections.first_word).cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base_detections.label)), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SentencePiece token count (including EOS) and digests of its ids and decoded text."""
    tokenizer = PieceTokenizer(resolve_model_path("piece_bpe_32k.model"))
    return tokenizer.round_trip(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def audit_report(originals: DataFrame, copies: DataFrame) -> DataFrame:
    """Build a Merkle manifest and report each original's leaf, proof digest and whether its copy yields the same root."""
    siblings = F.transform("proof", lambda step: F.concat(step["left"], step["right"]))
    proof_digest = F.sha2(F.concat_ws("", siblings), 256).alias("proof_sha256")
    audited = audit(build_manifest(originals), copies)
    return audited.select(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )
