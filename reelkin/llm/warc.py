"""Web archive (WARC 1.1) I/O: a deduplicating writer and a reader that recovers records from corrupt files.

The reader validates each record's gzip checksum, header, declared length and block digest. When a
check fails, it scans ahead to the next gzip member or version line that starts a valid record, so a
corrupt byte loses one record rather than the rest of the file. Skipped bytes are reported as a gap.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelkin.llm.arrays import let
from reelkin.llm.salvage import ENTRY_SCHEMA, pack_archives, salvage_files
from reelkin.llm.words import or_empty
from reelkin.operators.joins import skew_join
from reelkin.runtime.files import escape_glob, resolve_hadoop_path
from reelkin.runtime.scratch import materialize

# Standard WARC profile for a revisit whose payload is identical to that of an earlier record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PAGE_ID_FIELD = "WARC-Page-ID"
# Percent-encodings for URI substrings that would break a header line or be mistaken for the start of a record.
_URI_ESCAPES = {"\r": "%0D", "\n": "%0A", "\t": "%09", " ": "%20", "WARC/": "%57ARC/"}


def _build_captures(pages: DataFrame) -> DataFrame:
    """Compute each page's payload, digest and record id. Ids are content-based, so they are stable across retries."""
    uri = F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank"))
    for raw, escaped in _URI_ESCAPES.items():
        uri = F.replace(uri, F.lit(raw), F.lit(escaped))
    name_hash = F.md5(F.concat_ws(" ", "digest", "uri", "page_id"))
    record_id = F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    return (
        pages.select(
            "page_id",
            uri.alias("uri"),
            or_empty("html").cast("binary").alias("payload"),
        )
        .withColumn("digest", F.sha2("payload", 256))
        .withColumn("record_id", record_id)
    )


def _find_originals(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the ``original`` for each duplicated ``digest``: the page with the smallest id, nulls last."""
    original = F.min(F.struct(F.isnull("page_id"), "page_id", "record_id")).alias(
        "original"
    )
    eligible = captures.where(F.length("payload") >= min_revisit_bytes)
    digest_groups = eligible.groupBy("digest").agg(original, F.count("*").alias("n"))
    return materialize(digest_groups.where(F.col("n") > 1).drop("n"))


def _serialise_record(date: str) -> Column:
    """Serialise a capture as a binary WARC record."""
    is_revisit = F.col("original").isNotNull() & ~F.col("original.page_id").eqNullSafe(
        F.col("page_id")
    )
    http_header = F.format_string(_HTTP_HEAD, F.length("payload")).cast("binary")

    def build_record(block: Column) -> Column:
        fields = {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": F.col("record_id"),
            "WARC-Date": F.lit(date),
            "WARC-Target-URI": F.col("uri"),
            _PAGE_ID_FIELD: F.col("page_id"),
            "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": F.when(is_revisit, F.col("original.record_id")),
            "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
            "WARC-Block-Digest": F.concat(F.lit("sha256:"), F.sha2(block, 256)),
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": F.length(block),
        }
        lines = [
            F.concat(F.lit(f"{name}: "), value.cast("string"))
            for name, value in fields.items()
        ]
        header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit("\r\n"))
        return F.concat(header.cast("binary"), block, F.lit(b"\r\n\r\n"))

    return let(
        F.when(is_revisit, http_header).otherwise(F.concat(http_header, "payload")),
        build_record,
    )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 100,
    records_per_archive: int = 20_000,
    bytes_per_archive: int = 1 << 25,
    suffix: str | None = ".warc.gz",
) -> None:
    """Write one gzipped WARC record per page to archives in ``output_dir``, which must not already exist.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id
    is written as a response and the rest as revisits of it. Rows tied for the smallest id are all
    responses, and exact duplicate rows share a record id. Null HTML becomes an empty payload, a null or
    empty URL becomes ``about:blank``, and a null id is omitted from the header. Pages are never split
    across records, extra columns are ignored, and empty input produces a directory with no records.

    Each archive is limited to ``records_per_archive`` records and, unless it holds a single record, to
    ``bytes_per_archive``. It is written as one row by Spark's text writer, with the line separator
    supplying its trailing zero byte. This works on any file system, and failed or retried tasks leave no
    partial output. The files are then renamed to end in ``suffix``; pass ``None`` to skip this step
    where a rename requires a copy, as on object stores.
    """
    captures = _build_captures(pages)
    joined = skew_join(
        captures, _find_originals(captures, min_revisit_bytes), "digest", "left"
    )
    pack = partial(
        pack_archives, most_records=records_per_archive, most_bytes=bytes_per_archive
    )
    archives = joined.select(_serialise_record(date).alias("record")).mapInArrow(
        pack, "archive binary"
    )
    writer = archives.select(F.col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(output_dir, compression="none", lineSep="\0")
    if suffix:
        _rename_archives(pages.sparkSession, output_dir, suffix)


def _rename_archives(spark: SparkSession, output_dir: str, suffix: str) -> None:
    fs, part_glob = resolve_hadoop_path(spark, f"{escape_glob(output_dir)}/part-*.txt")

    def rename(part_file) -> None:
        _, target_path = resolve_hadoop_path(
            spark, part_file.getPath().toString().removesuffix(".txt") + suffix
        )
        if not fs.rename(part_file.getPath(), target_path):
            raise OSError(f"could not name the archive {target_path.toString()}")

    with ThreadPoolExecutor() as pool:
        list(pool.map(rename, fs.globStatus(part_glob)))


def _field(name: str) -> Column:
    return F.nullif(
        F.trim(F.regexp_extract("header", rf"(?i)\n{name}:[ \t]*([^\r]*)", 1)),
        F.lit(""),
    )


def read_archives(
    spark: SparkSession,
    path: str,
    max_record_bytes: int = 1 << 28,
    stream_above_bytes: int | None = None,
) -> DataFrame:
    """Read the archives in a directory or glob, returning one row per record or gap.

    Archives may be gzipped per record, gzipped as a whole, or uncompressed. Every row has ``archive``,
    ``offset`` and ``length``. For gaps, ``damage`` names the first failed check. Records have a null
    ``damage`` plus ``header``, ``payload`` (without the HTTP header), ``record_type``, ``record_id``,
    ``refers_to_record``, ``url`` and ``page_id``; missing fields are null. Empty files and directories
    produce no rows.

    Args:
        max_record_bytes: records that declare a larger size are reported as gaps. Gzip members have no size limit.
        stream_above_bytes: stream files larger than this, holding only one record in memory at a time.
            They must be accessible through ``pyarrow.fs``. By default Spark loads each file whole, which
            works on any file system it supports but fails for files above 2 GB.
    """
    files = spark.read.format("binaryFile").load(path)
    is_large = (
        F.lit(False)
        if stream_above_bytes is None
        else F.col("length") > stream_above_bytes
    )
    in_memory_files = files.where(~is_large).select("path", "content")
    streamed_files = files.where(is_large).select(
        "path", F.lit(None).cast("binary").alias("content")
    )
    read = partial(salvage_files, most_bytes=max_record_bytes)
    entries = in_memory_files.union(streamed_files).mapInArrow(
        read, from_arrow_schema(ENTRY_SCHEMA)
    )
    return entries.withColumns(
        {
            "record_type": _field("WARC-Type"),
            "record_id": _field("WARC-Record-ID"),
            "refers_to_record": _field("WARC-Refers-To"),
            "url": _field("WARC-Target-URI"),
            "page_id": _field(_PAGE_ID_FIELD).try_cast("long"),
        }
    )


def quarantine_log(entries: DataFrame) -> DataFrame:
    """Return the ``archive``, ``offset``, ``length`` and ``damage`` of each gap found by ``read_archives``."""
    return entries.where(F.col("damage").isNotNull()).select(
        "archive", "offset", "length", "damage"
    )


def fail_on_gaps(entries: DataFrame) -> DataFrame:
    """Pass through the entries from ``read_archives``, failing the job as soon as a gap is read."""
    message = F.format_string("gap in %s at byte %d: %s", "archive", "offset", "damage")
    return entries.where(F.assert_true(F.col("damage").isNull(), message).isNull())


def index_captures(entries: DataFrame) -> DataFrame:
    """Index the responses and revisits from ``read_archives`` with the size and SHA-256 of their full payloads.

    A revisit inherits ``payload_bytes`` and ``payload_digest`` from the response it references, and
    ``refers_to`` holds that response's page id. All three are null if the response is missing.
    """
    stats = [
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    ]
    captures = materialize(
        entries.where(F.col("record_type").isin("response", "revisit"))
        .select("*", *stats)
        .drop("header", "payload")
    )
    is_revisit = F.col("record_type") == "revisit"
    responses = captures.where(~is_revisit)
    originals = (
        responses.select("record_id", "page_id", "payload_bytes", "payload_digest")
        .dropDuplicates(["record_id"])
        .withColumnsRenamed({"record_id": "refers_to_record", "page_id": "refers_to"})
    )
    revisits = skew_join(
        captures.where(is_revisit).drop("payload_bytes", "payload_digest"),
        originals,
        "refers_to_record",
        "left",
    )
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "archive",
        "offset",
        "length",
    )
