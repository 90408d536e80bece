"""Test PII detection and redaction. All addresses and numbers in this file are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelkin.llm.deobfuscation import KINDS, find_spans, redact
from reelkin.llm.pii import find_personal_data, redact_personal_data
from reelkin.llm.queries import personal_data_report, read_table
from tests.llm.samples import (
    to_sorted_tuples,
    documents,
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)


def compute_expected_plain_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(digits):
        return (
            sum(digits[::-2])
            + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
        ) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: all(int(octet) <= 255 for octet in match.split(".")),
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 13 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


FRAGMENTS = (
    "a|B.c|@|@d.e|.|-|_|+1| |(|0|00000|25.6|1.0.|é|\u200b| dot |[at]|nine ".split("|")
)


@settings(max_examples=3_000, derandomize=True, database=None, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8, max_size=30).map("".join))
def test_unobfuscated_spans_match_reference_regexes(text):
    spans = find_spans(text)
    assert [span[:3] for span in spans if not span[3]] == compute_expected_plain_spans(
        text
    )
    assert all(0 <= start < end <= len(text) for _, start, end, _ in spans)


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "jane [at] mail [dot] example"),
        ("email", "Jane DOT Roe AT mail DOT example"),
        ("email", "jane(at)mail.example"),
        ("email", "jane @ mail.example"),
        ("email", "juana arroba correo punto example"),
        ("email", "jane&#64;mail&#x2e;example"),
        ("email", "jane%40mail.example"),
        ("email", "jаnе＠mаil．ехаmplе"),
        ("email", "ja\u200bne@\u00admail.exampl\U0001d41e"),
        ("ip", "192[.]0[.]2[.]55"),
        ("ip", "one nine two dot zero dot two dot five five"),
        ("ip", "192 dot 168 dot one dot 20"),
        ("ip", "192[.]168[.]eins[.]20"),
        ("ip", "192 dot 0 dot 2 dot one"),
        ("ip", "one dot 20 dot 30 dot 40"),
        ("card", "4111 1111 one 111 1111"),
        ("phone", "+1 202 555 zero 143"),
        ("phone", "plus one 202 555 0143"),
        ("card", "４１１１ １１１１ １１１１ １１１１"),
        ("card", "four triple one 1111 1111 one one double one"),
        ("phone", "plus one two zero two five five five zero one four three"),
        ("phone", "+vier neun 30 fünf fünf fünf ٠١٤٣"),
    ],
)
def test_detects_and_redacts_obfuscated_pii_at_original_offsets(kind, disguise):
    text = f"\U0001f600 ﬁrst\u200b two (dot) notes: {disguise}, then more"
    matches = [
        (span_kind, text[start:end])
        for span_kind, start, end, is_obfuscated in find_spans(text)
        if is_obfuscated
    ]
    assert (kind, disguise) in matches
    assert redact(text) == text.replace(disguise, f"[{kind.upper()}]")


def test_ordinary_text_has_no_false_positives():
    assert not find_spans(
        "Meet at noon. Look at example.com, one or two plus three. The dot com years, version 1.2.3"
    )
    assert redact("Call +1 202 555 0143 one day") == "Call [PHONE] one day"


def test_single_spelled_out_digit_requires_validation_and_does_not_suppress_matches():
    assert not find_spans(
        "300 dot 168 dot one dot 20, 4111 1111 two 111 1111, +1 two 3"
    )
    assert redact("４１１１ １１１１ １１１１ １１１１ one 2") == "[CARD] one 2"


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "1",
        "1 ",
        "1.",
        "a@",
        "+1",
        " at ",
        " at a",
        "one ",
        "[",
        "ж",
        "one.",
        "1.un.",
    ],
)
def test_scans_long_repetitive_input_in_linear_time(unit):
    start = time.process_time()
    find_spans(unit * 200_000)
    assert time.process_time() - start < 10


def test_preserves_columns_of_edge_case_rows(spark):
    long_text = generate_text("long", 70_000)
    docs_df = with_conflicting_columns(
        table(
            spark,
            make_edge_case_documents()
            + documents([f"{long_text} jane [at] mail.example"]),
        )
    )
    result_df = find_personal_data(docs_df)
    assert to_sorted_tuples(result_df.drop("spans").collect()) == to_sorted_tuples(
        docs_df.drop("spans").collect()
    )
    assert [row.spans for row in result_df.collect() if row.spans] == [
        [("email", len(long_text) + 1, len(long_text) + 23, True)]
    ]
    changed_df = (
        redact_personal_data(docs_df).select("text").exceptAll(docs_df.select("text"))
    )
    assert [row.text for row in changed_df.collect()] == [f"{long_text} [EMAIL]"]
    assert find_personal_data(docs_df.limit(0)).collect() == []


def test_report_matches_reference_regexes_on_sample_corpus(spark, medium_dir):
    def compute_expected_row(doc_id, text):
        spans = compute_expected_plain_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in KINDS]
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    rows = read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    assert to_sorted_tuples(
        personal_data_report(spark, medium_dir).collect()
    ) == to_sorted_tuples(compute_expected_row(*row) for row in rows)
