"""Detect plain or obfuscated personal identifiers (PII) in a single text. Runs on executors.

Every pattern is designed to run in linear time, even on long runs of digits or letters.
"""

from __future__ import annotations

import html
import re
import sys
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from string import ascii_letters, digits
from urllib.parse import unquote

from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KINDS = ("email", "ip", "card", "phone")

# Maps ASCII characters to their Cyrillic, Greek or punctuation homoglyphs.
_HOMOGLYPHS = {
    "a": "аАαΑ",
    "b": "ВΒ",
    "c": "сС",
    "d": "ԁ",
    "e": "еЕΕ",
    "h": "һНΗ",
    "i": "іІιΙ",
    "j": "јЈ",
    "k": "КκΚ",
    "l": "ӏ",
    "m": "МΜ",
    "n": "Ν",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "ТΤ",
    "u": "υ",
    "v": "ν",
    "x": "хХΧ",
    "y": "уУΥ",
    "z": "Ζ",
    "-": "‐‑‒–—−",
    ".": "。·•",
}
_HOMOGLYPH_TO_ASCII = {
    homoglyph: ascii_char
    for ascii_char, homoglyphs in _HOMOGLYPHS.items()
    for homoglyph in homoglyphs
}

# The digits from zero to nine in English, German, Spanish and French.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
    "zéro un deux trois quatre cinq six sept huit neuf",
)
_WORD_TO_DIGIT = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_NUMBER_WORD = rf"(?:{'|'.join(_WORD_TO_DIGIT)}|double|triple)\b"

_AT = "(?:at|arroba|arobase)"
_DOT = "(?:dot|punkt|punto)"
_OPEN, _CLOSE = r"[\[({<] ?", r" ?[\])}>]"
_LABEL = "[a-z0-9-]++"
_DIGIT_WORD = rf"(?:{'|'.join(_WORD_TO_DIGIT)})\b"
_LOCAL_CHARACTERS = ascii_letters + digits + "._%+-"

_DOMAIN = re.compile(r"@(?:[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _normalise_character(match: re.Match) -> str:
    character = match[0]
    if unicodedata.category(character) in ("Cf", "Mn", "Me"):
        return ""
    normalised = _HOMOGLYPH_TO_ASCII.get(character) or str(
        unicodedata.digit(character, unicodedata.normalize("NFKC", character))
    )
    return normalised.lower() if normalised.isascii() else character


def _words_to_digits(match: re.Match) -> str:
    return re.sub(r"\w+", lambda word: _WORD_TO_DIGIT.get(word[0], word[0]), match[0])


# Transducers as (pattern, rewrite function) pairs, applied in order.
_TRANSDUCERS: list[tuple[re.Pattern, Callable[[re.Match], str]]] = [
    (re.compile(pattern), rewrite)
    for pattern, rewrite in (
        (
            r"&(?:#[0-9]{2,5}|#x[0-9a-f]{2,4}|commat|period);",
            lambda match: html.unescape(match[0]).lower(),
        ),
        (r"%(?:40|2e|2b)", lambda match: unquote(match[0])),
        (r"[^\x00-\x7fÀ-ſ]", _normalise_character),
        # An isolated "one" or "un" may be an ordinary word, so ``_LONE_DIGITS`` handles it separately.
        (
            rf"\b{_NUMBER_WORD}(?:[ -](?:(?:{_DOT}|[0-9]++)[ -])*+{_NUMBER_WORD})++",
            _words_to_digits,
        ),
        (
            r"(double|triple) ([0-9])\b",
            lambda match: " ".join(match[2] * (2 if match[1] == "double" else 3)),
        ),
        (r"[0-9](?<!\w[0-9])(?: [0-9]\b)++", lambda match: match[0].replace(" ", "")),
        (r"plus(?<!\wplus) (?=[0-9])", lambda match: "+"),
        (
            rf" ?{_OPEN}(?:({_AT}|@)|{_DOT}|point|\.){_CLOSE} ?",
            lambda match: "@" if match[1] else ".",
        ),
        # Treat a bare "at" as an ordinary word unless the following domain also spells out a dot.
        (
            rf" (?:@ (?={_LABEL}(?:\.| {_DOT} )[a-z])|{_AT} (?=[a-z0-9.-]++ {_DOT} [a-z]))",
            lambda match: "@",
        ),
        (rf" {_DOT} (?=[a-z0-9])", lambda match: "."),
    )
]

# Isolated digit words that may be part of an identifier once the transducers have normalised its dots:
# between digits, as the last or first octet of an IP address, or as a country code.
_LONE_DIGITS = re.compile(
    rf"[0-9](?:[ .-]|\) ?| ?\(){_DIGIT_WORD}(?:\.{_DIGIT_WORD})*+(?=(?:[ .-]|\) ?| ?\()[0-9])"
    rf"|\.(?<=[0-9]\.){_DIGIT_WORD}"
    rf"|\b{_DIGIT_WORD}(?=\.[0-9])"
    rf"|(?:\+|\bplus ){_DIGIT_WORD}(?=[ .-]\(?[0-9])"
)


class RewrittenText:
    """The output of one transducer, with a mapping from character offsets back to the source text."""

    def __init__(
        self, source: str, pattern: re.Pattern, rewrite: Callable[[re.Match], str]
    ):
        # Each edit is (output start, output end, source start, source end).
        self._edits = [(0, 0, 0, 0)]

        def replace(match: re.Match) -> str:
            replacement = rewrite(match)
            if not len(replacement) == len(match[0]) == 1:
                _, last_end, _, last_source_end = self._edits[-1]
                start = last_end + match.start() - last_source_end
                self._edits.append((start, start + len(replacement), *match.span()))
            return replacement

        self.text = pattern.sub(replace, source)

    def origin(self, position: int) -> tuple[int, int]:
        """Return the source span that produced the character at ``position``."""
        next_edit_index = bisect_right(self._edits, position, key=lambda edit: edit[0])
        _, end, source_start, source_end = self._edits[next_edit_index - 1]
        source_position = source_end + position - end
        return (
            (source_start, source_end)
            if position < end
            else (source_position, source_position + 1)
        )


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by extending each ``@domain`` left over its local part, without overlapping the previous one."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_CHARACTERS)
        )
        is_address = start < domain.start() and len(domain[0]) > 1
        if is_address:
            yield start, domain.end()
        min_start = domain.end() if is_address else domain.start() + 1


def _extract_digits(candidate: str) -> str:
    return re.sub("[^0-9]", "", candidate)


def _is_ip(candidate: str) -> bool:
    return all(
        len(value := octet.lstrip("0")) <= 3 and int(value or 0) <= 255
        for octet in candidate.split(".")
    )


def _is_card(candidate: str) -> bool:
    number = _extract_digits(candidate)
    luhn_terms = (
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(number))
    )
    return 13 <= len(number) <= 19 and sum(luhn_terms) % 10 == 0


def _detect(text: str) -> list[list[tuple[int, int]]]:
    """Return the leftmost non-overlapping matches for each of ``KINDS``, excluding those that fail validation."""
    return [
        list(_find_emails(text)),
        [match.span() for match in _IP.finditer(text) if _is_ip(match[0])],
        [match.span() for match in _CARD.finditer(text) if _is_card(match[0])],
        [
            match.span()
            for match in _PHONE.finditer(text)
            if 9 <= len(_extract_digits(match[0])) <= 15
        ],
    ]


def _is_inside(span: tuple[int, int], sorted_spans: list[tuple[int, int]]) -> bool:
    index = bisect_right(sorted_spans, span[0], key=lambda other: other[0])
    return index > 0 and span[1] <= sorted_spans[index - 1][1]


def find_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """Return ``(kind, start, end, is_obfuscated)`` for every identifier, ordered by kind and then position."""
    normalised = lowered = text.encode().lower().decode()
    steps = []
    for pattern, rewrite in _TRANSDUCERS:
        steps.append(RewrittenText(normalised, pattern, rewrite))
        normalised = steps[-1].text

    def map_to_source(start: int, end: int) -> tuple[int, int]:
        for step in reversed(steps):
            start = step.origin(start)[0]
            end = step.origin(end - 1)[1]
        return start, end

    def detect_obfuscated(searched_text: str) -> list[list[tuple[int, int]]]:
        spans_by_kind = (
            [[]] * len(KINDS)
            if steps[-1].text == searched_text
            else _detect(steps[-1].text)
        )
        return [
            sorted({map_to_source(*span) for span in kind_spans})
            for kind_spans in spans_by_kind
        ]

    # Converting an isolated digit word may merge an identifier with an unrelated number, so search before and after.
    word_matches = detect_obfuscated(lowered)
    steps.append(
        RewrittenText(
            normalised,
            _LONE_DIGITS,
            lambda match: _words_to_digits(match).replace("plus ", "+"),
        )
    )
    digit_matches = detect_obfuscated(normalised)
    spans = []
    for kind, plain_spans, word_spans, digit_spans in zip(
        KINDS, _detect(text), word_matches, digit_matches
    ):
        mapped_spans = digit_spans + [
            span for span in word_spans if not _is_inside(span, digit_spans)
        ]
        obfuscated_spans = [
            (kind, *span, True)
            for span in mapped_spans
            if not _is_inside(span, plain_spans)
        ]
        spans += sorted(
            [(kind, *span, False) for span in plain_spans] + obfuscated_spans
        )
    return spans


def redact(text: str) -> str:
    """Replace each identifier with a placeholder for its kind, such as ``[EMAIL]``. Overlapping spans are merged."""
    segments, cursor = [], 0
    for kind, start, end, _ in sorted(
        find_spans(text), key=lambda span: (span[1], -span[2])
    ):
        if start >= cursor:
            segments += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(segments) + text[cursor:]
