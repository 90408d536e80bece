"""Synthetic documents for testing the corpus operators."""

import random
import re

from pyspark.sql import functions as F

from reelkin.runtime.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally, and names that need quoting.
CONFLICTING_COLUMNS = (
    "row key_high key_low rest counts n_words kept group scope fences fingerprint leader first n words place token "
    "width start draw rate copies cdf size shard slot serial position axis_0 spans scan labels score host path "
    "shape node part history digest payload original _salt rank count"
).split() + ["with.dot", "with`tick"]


def table(spark, rows, schema=DOCUMENTS_SCHEMA):
    return materialize(spark.createDataFrame(rows, schema).coalesce(3))


def with_conflicting_columns(df):
    extra_columns = [F.lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    return materialize(
        df.select(
            "*", *extra_columns, F.create_map(F.lit("k"), F.lit(1)).alias("unhashable")
        )
    )


def generate_text(seed, n_words):
    """Generate ``n_words`` random words, twelve per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(2, 8)))
        for _ in range(n_words)
    ]
    return "".join(
        word + ("\n" if i % 12 == 11 else " ") for i, word in enumerate(words)
    ).strip()


def tokenize(text):
    """Split text into words on non-alphanumeric ASCII characters, lowercasing only A to Z."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def documents(texts, first_id=0, lang="en", source="web"):
    return [(doc_id, text, lang, source) for doc_id, text in enumerate(texts, first_id)]


def make_edge_case_documents():
    """Return rows covering nulls in every column, empty and very long texts, duplicate IDs and duplicate rows."""
    return [
        (-1, None, "en", "web"),
        (-2, "", "en", None),
        (-3, " \t\n\x0b\x0c\r ", None, "web"),
        (-4, "one", None, None),
        (-5, "ÉCOLE İstanbul\u00a0ΣΟΦΟΣ \U0001f600 \x00\x1c\x85 K\u212a", "fr", "web"),
        (-6, generate_text("long", 70_000), "en", "books"),
        (-7, generate_text("twice", 40), "en", "web"),
        (-7, generate_text("twice", 40), "en", "web"),
        (-8, generate_text("this", 40), "en", "web"),
        (-8, generate_text("that", 40), "en", "web"),
        (None, generate_text("unnamed", 40), "en", "web"),
        (None, generate_text("also unnamed", 40), None, None),
        (None, None, None, None),
        (2**63 - 1, generate_text("last", 40), "en", "web"),
    ]


def to_sorted_tuples(rows):
    """Convert rows to plain tuples and sort them with a null-safe key."""
    return sorted((tuple(row) for row in rows), key=repr)
