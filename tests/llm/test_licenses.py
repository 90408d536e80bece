"""Tests for the license scan, checked against running every rule on every text. The notices are synthetic."""

import random
import re

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from reelkin.llm.license_rules import SIGNATURES, Signature
from reelkin.llm.licenses import scan_licenses
from reelkin.llm.queries import license_report, read_table
from tests.llm.samples import (
    to_sorted_tuples,
    documents,
    make_edge_case_documents,
    tokenize,
    table,
    with_conflicting_columns,
)

SIGNATURE_PATTERNS = [
    re.compile(rf"(?<= )(?:{rule.regex})(?= )") for rule in SIGNATURES
]


def compute_expected_matches(text):
    """Return ``(first_word, last_word, priority, suppressed)`` for each match, without prefiltering."""
    padded_text = f" {' '.join(tokenize(text))} "
    matches = [
        (
            padded_text.count(" ", 0, match.start()) - 1,
            padded_text.count(" ", 0, match.end()) - 1,
            priority,
        )
        for priority, pattern in enumerate(SIGNATURE_PATTERNS)
        for match in pattern.finditer(padded_text)
    ]

    def contains(a, b):
        return a[0] <= b[0] and b[1] <= a[1] and (a[:2] != b[:2] or a[2] < b[2])

    outermost = [
        match
        for match in matches
        if not any(contains(other, match) for other in matches)
    ]
    unsuppressed = [
        b
        for b in outermost
        if not any(a[2] < b[2] and a[0] <= b[1] and b[0] <= a[1] for a in outermost)
    ]
    return sorted((*match, match not in unsuppressed) for match in matches)


def generate_rule_phrases(rule):
    phrases = set()

    @settings(
        max_examples=8,
        derandomize=True,
        database=None,
        deadline=None,
        phases=[Phase.generate],
    )
    @given(st.from_regex(rule.regex.replace(r"\S++", "word"), fullmatch=True))
    def collect_phrase(text):
        phrases.add(text)

    collect_phrase()
    return sorted(phrases)


def test_every_rule_passes_prefilter_and_overlap_resolution_matches_reference(spark):
    rng = random.Random(1)
    phrases = [text for rule in SIGNATURES for text in generate_rule_phrases(rule)]
    texts = phrases + [" ".join(rng.choices(phrases, k=6)).title() for _ in range(200)]
    rows = scan_licenses(table(spark, documents(texts))).orderBy("doc_id").collect()
    for row in rows:
        detections = [
            (
                detection.first_word,
                detection.last_word,
                detection.priority,
                detection.suppressed,
            )
            for detection in row.detections
        ]
        assert sorted(detections) == compute_expected_matches(row.text)
    assert (
        len({detection.priority for row in rows for detection in row.detections})
        == len(SIGNATURES)
        > 200
    )


def test_notices_get_their_most_specific_label(spark):
    notices = {
        "Released under the MIT License.": (["mit"], 0.8),
        "// SPDX-License-Identifier: GPL-2.0-or-later": (["gpl-2+"], 0.95),
        "Uses the GNU Lesser General Public License, version 2.1.": (["lgpl-2.1"], 0.9),
        "Photo: CC BY-SA 4.0. Text: all rights reserved.": (
            ["all-rights-reserved", "cc-by-sa-4"],
            0.9,
        ),
        "CC BY-NC-ND 4.0": (["cc-by-nc", "cc-by-nc-nd-4"], 0.9),
        "This is not licensed under the GPL.": ([], 0.0),
        "Kaffee mit Milch, submit license forms": ([], 0.0),
    }
    rows = scan_licenses(table(spark, documents(notices))).collect()
    assert {row.text: (row.labels, row.score) for row in rows} == notices


def test_earlier_rule_takes_precedence_when_detections_overlap(spark):
    left = Signature("left", "A b", 0.5)
    right = Signature("right", "b C", 0.5)
    docs = table(spark, documents(["a b c"]))
    assert [
        scan_licenses(docs, rules).first().labels
        for rules in ([left, right], [right, left])
    ] == [["left"], ["right"]]


def test_handles_edge_case_rows_and_repeated_notices(spark):
    docs = with_conflicting_columns(
        table(
            spark,
            make_edge_case_documents() + documents(["under the MIT license " * 30_000]),
        )
    )
    result = scan_licenses(docs)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "from_json" not in plan
    rows = result.collect()
    assert to_sorted_tuples(row[:-4] for row in rows) == to_sorted_tuples(
        docs.drop("n_words", "labels", "score").collect()
    )
    assert all(row.n_words == len(tokenize(row.text)) for row in rows)
    assert [(len(row.detections), row.labels) for row in rows if row.score] == [
        (60_000, ["mit"])
    ]
    assert scan_licenses(docs.limit(0)).collect() == []


def test_report_includes_every_occurrence_of_base_phrases(spark, medium_dir):
    phrases = {
        "under the mit license": "mit",
        "apache license version 2": "apache-2",
        "cc by nc": "cc-by-nc",
    }

    def compute_expected_row(doc_id, text):
        words = tokenize(text)
        hits = {
            start: label
            for phrase, label in phrases.items()
            for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        }
        labels = ",".join(sorted(set(hits.values())))
        return (
            doc_id,
            len(words),
            len(hits),
            min(hits, default=None),
            max(hits, default=None),
            labels,
        )

    report = license_report(spark, medium_dir).collect()
    docs = read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    assert to_sorted_tuples(row[:6] for row in report) == to_sorted_tuples(
        compute_expected_row(*row) for row in docs
    )
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in report
    )
