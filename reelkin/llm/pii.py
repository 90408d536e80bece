"""PII detection and redaction for e-mail addresses, IP addresses, card numbers and phone numbers.

PII is often obfuscated to evade filters: ``jane [at] mail [dot] example``, spelled-out digits,
homoglyphs. A chain of transducers normalises the text while tracking offsets. The same detectors run
on the original and the normalised text, and matches found only in the latter are mapped back to source
offsets, so that redaction removes the entire obfuscated value and changes nothing else.

Processing takes a single pass over the texts, with no shuffle.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.llm.deobfuscation import find_spans, redact
from reelkin.llm.words import or_empty


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add PII ``spans`` with ``kind``, ``start``, ``end`` (exclusive, in code points) and ``disguised``.

    Every unobfuscated match is reported. An obfuscated match is added unless an unobfuscated match of the
    same kind contains it, so spans may overlap. Null or empty text has no spans, and duplicate rows are
    processed independently. Texts are scanned in full regardless of length. Other columns are preserved,
    an existing ``spans`` column is replaced, and empty input returns no rows.
    """
    span_type = pa.struct(
        [
            ("kind", pa.string()),
            ("start", pa.int32()),
            ("end", pa.int32()),
            ("disguised", pa.bool_()),
        ]
    )

    @F.arrow_udf(
        "array<struct<kind: string, start: int, end: int, disguised: boolean>>"
    )
    def find_spans_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_spans(text.as_py()) for text in texts], pa.list_(span_type)
        )

    return docs.withColumn("spans", find_spans_udf(F.make_valid_utf8(or_empty("text"))))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``.

    Null text stays null, and texts are scanned in full regardless of length. Duplicate rows and all other
    columns are preserved, and empty input returns no rows.
    """

    @F.arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [redact(text.as_py()) if text.is_valid else None for text in texts],
            pa.string(),
        )

    return docs.withColumn("text", redact_udf(F.make_valid_utf8("text")))
