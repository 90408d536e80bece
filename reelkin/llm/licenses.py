"""Detect license statements using prioritised signature rules.

Documents are prefiltered by intersecting their words with the rule keywords. Most contain no keyword
and are skipped; for the rest, only rules with a matching keyword run. Overlapping detections are then
resolved: a detection contained in another is suppressed (``cc by`` inside ``cc by nc sa 4 0``, or a
license name inside a negation), and for any remaining overlap the earlier rule takes precedence.

The whole scan is a single per-row expression, so it needs no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.llm.arrays import let, prefix_scan
from reelkin.llm.license_rules import SIGNATURES, Signature
from reelkin.llm.rows import pack_row
from reelkin.llm.words import normalised_words

_RULE_SCHEMA = "priority: int, label: string, confidence: double, pinned: boolean, keywords: array<string>, regex: string"
_WORD_NUMBER = "(?: [0-9]++:)"


def _rule_table(signatures: Sequence[Signature]) -> Column:
    """Build a constant array of rules. Each ``regex`` expects every word to be prefixed with `` <index>:``."""
    rules = [
        {
            "priority": priority,
            "label": rule.label,
            "confidence": rule.confidence,
            "pinned": rule.pinned,
            "keywords": rule.keywords,
            "regex": f"{_WORD_NUMBER}(?:{rule.regex.replace(' ', _WORD_NUMBER)})(?= )",
        }
        for priority, rule in enumerate(signatures)
    ]
    return F.from_json(F.lit(json.dumps(rules)), f"array<struct<{_RULE_SCHEMA}>>")


def _find_matches(words: Column, rules: Column) -> Column:
    """Return all rule matches, sorted by start position, then descending length, then rule order."""
    indexed_words = F.transform(
        words, lambda word, i: F.concat(i.cast("string"), F.lit(":"), word)
    )

    def parse_match(match: Column, rule: Column) -> Column:
        first = F.trim(F.substring_index(match, ":", 1)).cast("int")
        last = F.substring_index(F.substring_index(match, " ", -1), ":", 1).cast("int")
        rule_fields = [
            rule[name].alias(name)
            for name in ("priority", "label", "confidence", "pinned")
        ]
        return F.struct(
            first.alias("first_word"),
            (-last).alias("order"),
            last.alias("last_word"),
            *rule_fields,
        )

    def match_rule(text: Column, rule: Column) -> Column:
        return F.transform(
            F.regexp_extract_all(text, rule.regex, 0),
            lambda match: parse_match(match, rule),
        )

    return let(
        F.concat_ws(" ", F.lit(""), indexed_words, F.lit("")),
        lambda text: F.sort_array(
            F.flatten(F.transform(rules, lambda rule: match_rule(text, rule)))
        ),
    )


def _mark_suppressed(matches: Column) -> Column:
    """Add a ``suppressed`` flag to each match. The matches must already be sorted."""

    def mark(match: Column, suppressed: Column) -> Column:
        return match.dropFields("order").withField("suppressed", suppressed)

    def suppress_by_priority(outermost: Column) -> Column:
        # Outermost matches have distinct starts and ends, so an n-word match overlaps fewer than n on either side.
        def is_outranked(match: Column, i: Column) -> Column:
            n_words = match.last_word - match.first_word + 1
            return F.exists(
                F.slice(
                    outermost, F.greatest(i + 1 - n_words, F.lit(1)), 2 * n_words + 1
                ),
                lambda other: (other.priority < match.priority)
                & (other.first_word <= match.last_word)
                & (match.first_word <= other.last_word),
            )

        return F.transform(
            outermost, lambda match, i: mark(match, is_outranked(match, i))
        )

    def resolve_overlaps(running_max_end: Column) -> Column:
        def is_contained(match: Column, i: Column) -> Column:
            return (i > 0) & (match.last_word <= F.get(running_max_end, i - 1))

        contained = F.transform(
            F.filter(matches, is_contained), lambda match: mark(match, F.lit(True))
        )
        outermost = F.filter(matches, lambda match, i: ~is_contained(match, i))
        return F.sort_array(F.concat(contained, let(outermost, suppress_by_priority)))

    return let(prefix_scan(matches.last_word, F.greatest), resolve_overlaps)


def _detect_licenses(words: Column, signatures: Sequence[Signature]) -> Column:
    keywords = F.split(
        F.lit(
            " ".join(sorted({word for rule in signatures for word in rule.keywords}))
        ),
        " ",
    )

    def apply_candidate_rules(hits: Column) -> Column:
        rules = F.filter(
            _rule_table(signatures), lambda rule: F.arrays_overlap(rule.keywords, hits)
        )
        return F.when(
            F.size(hits) > 0, let(_find_matches(words, rules), _mark_suppressed)
        ).otherwise(F.array())

    return let(F.array_intersect(words, keywords), apply_candidate_rules)


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Scan documents for licenses, adding ``n_words``, ``detections``, sorted ``labels`` and ``score``.

    Each detection has ``first_word`` and ``last_word`` (zero-based indices into ``normalised_words``), its
    rule's ``priority``, ``label``, ``confidence`` and ``pinned``, and a ``suppressed`` flag. Labels come
    from detections that are pinned or not suppressed, and the score is their highest confidence, or 0
    if there are none. When two detections cover the same words, the earlier rule takes precedence.

    Null or empty text has no detections, and duplicate rows each get a result. Text is searched in full
    regardless of length. Other columns pass through unless an output column of the same name replaces
    them. Empty input returns no rows.
    """

    def scan(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            _detect_licenses(words, signatures).alias("detections"),
        )

    scan_result = let(normalised_words("text"), scan)
    reported = F.filter(
        "scan.detections",
        lambda match: match.label.isNotNull() & (match.pinned | ~match.suppressed),
    )
    return docs.select(
        pack_row("n_words", "detections", "labels", "score"), scan_result.alias("scan")
    ).select(
        "row.*",
        "scan.*",
        F.sort_array(F.array_distinct(reported.label)).alias("labels"),
        F.coalesce(F.array_max(reported.confidence), F.lit(0.0)).alias("score"),
    )
