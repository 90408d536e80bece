"""Column expressions for normalising, tokenising and measuring text."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_BLANK = r"[^\x20\x09-\x0D]"
# Matches a run of ASCII alphanumeric or non-ASCII characters. Excluded characters are listed individually
# because Java's regex engine uses a lookup table for single characters but tests ranges one at a time.
_PLAIN_WORD = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)


def or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only, using the much faster ``lower`` when the text is all ASCII."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def split_on_whitespace(text: Column | str) -> Column:
    """Split text on ASCII whitespace, preserving case and punctuation."""
    return F.regexp_extract_all(or_empty(text), F.lit(f"{NOT_BLANK}+"), 0)


def normalised_words(text: Column | str) -> Column:
    """Tokenise text into words, dropping ASCII punctuation and lowercasing A-Z so that matching ignores formatting."""
    return F.regexp_extract_all(ascii_lower(or_empty(text)), F.lit(_PLAIN_WORD), 0)


def stored_bytes(text: Column | str) -> Column:
    """Return a document's size in UTF-8 bytes, plus one byte for the trailing separator."""
    return F.octet_length(or_empty(text)).cast("long") + 1
