"""Tests for WARC round trips and record recovery from deliberately corrupted files."""

import base64
import gzip
import hashlib
import io
from functools import partial
from itertools import accumulate

import pytest
from pyspark.errors import AnalysisException, PySparkException

from reelkin.llm import queries
from reelkin.llm.salvage import recover_records
from reelkin.llm.warc import (
    index_captures,
    quarantine_log,
    read_archives,
    write_archives,
)
from tests.llm.samples import (
    to_sorted_tuples,
    generate_text,
    table,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def record(payload):
    digest = base64.b32encode(hashlib.sha1(payload).digest())
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Block-Digest: sha1:%s\r\nContent-Length: %d\r\n\r\n"
    return header % (digest, len(payload)) + payload + b"\r\n\r\n"


def salvage_and_split_entries(content, most_bytes=1 << 20):
    entries = list(recover_records(io.BytesIO(content), most_bytes))
    assert [entry[0] for entry in entries] + [len(content)] == list(
        accumulate([0, *(entry[1] for entry in entries)])
    )
    return [payload for *_, error, _, payload in entries if not error], [
        entry[:3] for entry in entries if entry[2]
    ]


@pytest.mark.parametrize("pack", [gzip.compress, bytes])
def test_corruption_at_any_byte_loses_at_most_the_affected_record(pack):
    payloads = [generate_text(seed, 12).encode() for seed in range(3)]
    first, middle, last = (pack(record(payload)) for payload in payloads)
    for offset in range(len(middle)):
        flipped = (
            middle[:offset] + bytes([middle[offset] ^ 0x55]) + middle[offset + 1 :]
        )
        for corrupted in (flipped, middle[: offset + 1]):
            expected_if_lost = (
                [payloads[0], payloads[2]],
                [(len(first), len(corrupted))],
            )
            recovered, gaps = salvage_and_split_entries(first + corrupted + last)
            assert (recovered, [gap[:2] for gap in gaps]) in (
                expected_if_lost,
                (payloads, []),
            )


def test_quarantines_garbage_bytes_gzip_bomb_and_truncated_member():
    valid_member = gzip.compress(record(b"good"))
    gzip_bomb = gzip.compress(record(bytes(5 << 20)))
    garbage = b"\x1f\x8b\x08 WARC/1.1\r\n" * 10 + b"?" * 50_000
    recovered, gaps = salvage_and_split_entries(
        b"junk"
        + garbage
        + valid_member
        + gzip_bomb
        + record(b"plain")
        + valid_member[:-3]
    )
    assert recovered == [b"good", b"plain"]
    assert [gap[2] for gap in gaps] == [
        "no record start",
        "oversized record",
        "truncated member",
    ]


def salvage_payloads_or_errors(content, most_bytes=1 << 20):
    return [
        error or payload
        for _, _, error, _, payload in recover_records(io.BytesIO(content), most_bytes)
    ]


@pytest.mark.parametrize("n_bytes", [10, 500_000])
def test_single_member_gzip_archive_loses_only_invalid_records(n_bytes):
    payloads = [bytes([65 + n]) * n_bytes for n in range(20)]
    records = [record(payload) for payload in payloads]
    assert salvage_payloads_or_errors(gzip.compress(b"".join(records))) == payloads
    # Inject one truncated record and one that exceeds the size limit.
    records[3], payloads[3] = records[3][:-9], "wrong content length"
    records[9], payloads[9] = record(bytes(2 << 20)), "oversized record"
    assert salvage_payloads_or_errors(gzip.compress(b"".join(records))) == payloads


@pytest.mark.parametrize("level", [0, 9])
def test_records_before_corruption_in_gzip_member_are_recovered_exactly_once(level):
    payloads = [generate_text(seed, 200).encode() for seed in range(40)]
    archive = gzip.compress(b"".join(map(record, payloads)), level)
    # Simulate truncation and corruption within the last record.
    assert salvage_payloads_or_errors(archive[:-100]) == [
        *payloads[:-1],
        "truncated member",
    ]
    *recovered, error = salvage_payloads_or_errors(archive[:-100] + b"\xff" * 100)
    assert recovered == payloads[:-1] and error.endswith(" member")


def test_round_trip_raises_instead_of_dropping_a_page(spark, tmp_path, monkeypatch):
    table(
        spark, [(1, None, "short"), (2, None, "x" * 2_000)], PAGES_SCHEMA
    ).write.parquet(f"{tmp_path}/pages.parquet")
    monkeypatch.setattr(
        queries, "read_archives", partial(read_archives, max_record_bytes=1_000)
    )
    with pytest.raises(PySparkException, match="gap in .* oversized record"):
        queries.archive_round_trip(spark, tmp_path).collect()


def test_round_trip_preserves_pages_and_writes_duplicates_as_revisits(
    spark, split_everything, tmp_path
):
    duplicate_html = "é" * 50
    short_html = "x" * 99
    large_html = "0123456789abcdef" * (1 << 20) + "!"
    responses = [
        (3, "https://a.example/", duplicate_html),
        (3, "https://a.example/", duplicate_html),
        (1, None, short_html),
        (2, "", short_html),
        (4, "https://a.example/\r\nWARC-Type: revisit\r\n\r\nWARC/1.1", None),
        (None, None, None),
        (
            5,
            "https://a.example/nested",
            "\r\n\r\n" + record(b"inner").decode() + "\x00\U0001f600",
        ),
        (6, "https://a.example/" + "long/" * 50_000, large_html),
    ]
    revisits = [
        (page_id, "https://b.example/", duplicate_html)
        for page_id in (None, *range(10, 70))
    ]
    archive_dir = tmp_path / "archives"
    write_archives(
        with_conflicting_columns(table(spark, responses + revisits, PAGES_SCHEMA)),
        str(archive_dir),
        records_per_archive=10,
    )

    def fingerprint_page(page_id, _, html):
        payload = (html or "").encode()
        return page_id, len(payload), hashlib.sha256(payload).hexdigest()

    expected = [(*fingerprint_page(*row), "response", None) for row in responses] + [
        (*fingerprint_page(*row), "revisit", 3) for row in revisits
    ]
    entries_df = read_archives(spark, str(archive_dir))
    assert to_sorted_tuples(
        row[:5] for row in index_captures(entries_df).collect()
    ) == to_sorted_tuples(expected)
    assert quarantine_log(entries_df).isEmpty()
    contents = [
        gzip.decompress(path.read_bytes()) for path in archive_dir.glob("*.warc.gz")
    ]
    assert len(contents) >= 7 and b"".join(contents).count(
        b"WARC/1.1\r\nWARC-Type: "
    ) == len(expected)


@pytest.mark.parametrize("stream_above_bytes", [0, None])
def test_corrupt_response_is_quarantined_and_its_revisit_is_unresolved(
    spark, tmp_path, stream_above_bytes
):
    pages_df = table(
        spark,
        [(n, f"https://a.example/{n}", generate_text(n % 3, 100)) for n in range(4)],
        PAGES_SCHEMA,
    )
    write_archives(pages_df.coalesce(1), str(tmp_path / "whole"))
    target_record = (
        read_archives(spark, str(tmp_path / "whole")).filter("page_id = 0").first()
    )
    content = bytearray(next((tmp_path / "whole").glob("*.warc.gz")).read_bytes())
    content[target_record.offset + target_record.length // 2] ^= 0xFF
    (tmp_path / "damaged copy.warc.gz").write_bytes(content)

    entries_df = read_archives(
        spark, str(tmp_path / "*.warc.gz"), stream_above_bytes=stream_above_bytes
    )
    assert to_sorted_tuples(
        quarantine_log(entries_df).select("offset", "length").collect()
    ) == [(target_record.offset, target_record.length)]
    unresolved_flags_df = index_captures(entries_df).selectExpr(
        "page_id", "payload_bytes IS NULL"
    )
    assert to_sorted_tuples(unresolved_flags_df.collect()) == [
        (1, False),
        (2, False),
        (3, True),
    ]


def test_archive_files_respect_size_limit(spark, tmp_path):
    pages_df = table(
        spark,
        [(n, f"https://a.example/{n}", generate_text(n, 300)) for n in range(60)],
        PAGES_SCHEMA,
    ).coalesce(1)
    write_archives(pages_df, str(tmp_path / "archives"), bytes_per_archive=10_000)
    sizes = sorted(
        path.stat().st_size for path in (tmp_path / "archives").glob("*.warc.gz")
    )
    assert 8_000 < sizes[1] <= sizes[-1] <= 10_000
    assert to_sorted_tuples(
        read_archives(spark, str(tmp_path / "archives")).select("page_id").collect()
    ) == to_sorted_tuples(zip(range(60)))


def test_empty_input_writes_no_records_and_existing_directory_is_rejected(
    spark, tmp_path
):
    pages_df = table(spark, [], PAGES_SCHEMA)
    archive_dir = str(tmp_path / "archives")
    write_archives(pages_df, archive_dir)
    assert index_captures(read_archives(spark, archive_dir)).collect() == []
    with pytest.raises(AnalysisException):
        write_archives(pages_df, archive_dir)
