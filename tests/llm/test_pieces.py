"""Test the BPE tokenizer against the sentencepiece library on synthetic texts and token ID lists."""

import hashlib
import random
import subprocess
import sys
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.errors import PythonException

from reelkin.llm import pieces, queries
from reelkin.llm.agenda import Vocabulary
from reelkin.llm.pieces import PieceTokenizer, resolve_model_path
from tests.llm.samples import (
    to_sorted_tuples,
    documents,
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)

FRAGMENTS = [
    " ",
    "  ",
    " " * 19,
    "▁",
    "\n",
    "\r",
    "the",
    "in",
    "a",
    "=",
    ");",
    "é",
    "映",
    "\U0001f9a4",
    "<s>",
    "7",
]


@pytest.fixture(scope="module")
def model_file():
    return resolve_model_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def vocabulary(model_file):
    return Vocabulary(Path(model_file).read_bytes())


@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=5,
    )
)
@settings(deadline=None, max_examples=300, database=None)
def test_encode_matches_sentencepiece_on_arbitrary_text(vocabulary, texts):
    assert [
        ids.tolist() for ids in vocabulary.encode(texts)
    ] == vocabulary.library.encode(texts)


def test_encode_matches_sentencepiece_on_all_pieces_and_tied_merges(vocabulary):
    processor = vocabulary.library
    rng = random.Random(1)
    texts = processor.id_to_piece(list(range(len(processor))))
    texts += ["".join(rng.choices(texts, k=4)) for _ in range(5_000)]
    texts += [
        unit * n
        for unit in (" ", "a", "=", "ab", "the")
        for n in (*range(1, 70), 5_001)
    ]
    texts += ["".join(generate_text(n, 300).split()) for n in range(20)]
    assert [ids.tolist() for ids in vocabulary.encode(texts)] == processor.encode(texts)


@given(
    st.lists(
        st.integers(0, 300)
        | st.integers(0, 31_999)
        | st.sampled_from([1, 2, 198, 172, 28_705])
    )
)
@settings(deadline=None, max_examples=500, database=None)
def test_decode_matches_sentencepiece_on_arbitrary_ids(vocabulary, ids):
    assert vocabulary.decode(
        np.array(ids, dtype=np.int32)
    ) == vocabulary.library.decode(ids)


def test_round_trip_preserves_edge_case_documents(spark, model_file, vocabulary):
    rows = make_edge_case_documents() + documents(
        [generate_text("slices", 400_000), "x" * 100_000, "</s> <0x41>"]
    )
    docs_df = with_conflicting_columns(table(spark, rows)).selectExpr(
        "*", "0 AS ids", "1 AS given", "2 AS length"
    )
    tokenizer = PieceTokenizer(model_file, begin=True, checked=False)
    decoded_df = tokenizer.decode(tokenizer.encode(docs_df))
    expected = [
        (n, [1, *vocabulary.library.encode(text or ""), 2], text or "")
        for n, text, *_ in rows
    ]
    assert to_sorted_tuples(
        decoded_df.select("doc_id", "ids", "decoded").collect()
    ) == to_sorted_tuples(expected)
    assert decoded_df.columns == [name for name in docs_df.columns if name != "ids"] + [
        "ids",
        "decoded",
    ]
    assert tokenizer.round_trip(docs_df.limit(0)).collect() == []


def test_null_and_out_of_range_ids_decode_to_unknown_token(
    spark, model_file, vocabulary
):
    ids_df = table(
        spark,
        [(0, None), (1, []), (2, [264, None, -5, 32_000])],
        "n int, ids array<long>",
    )
    decoded_df = PieceTokenizer(model_file).decode(ids_df).select("n", "decoded")
    assert to_sorted_tuples(decoded_df.collect()) == [
        (0, ""),
        (1, ""),
        (2, vocabulary.library.decode([264, 0, 0, 0])),
    ]


def test_mismatch_with_sentencepiece_fails_job(spark, model_file, monkeypatch):
    # Deliberately corrupt the vocabulary so that no pair is ever merged.
    corrupt_vocab = Vocabulary(Path(model_file).read_bytes())
    corrupt_vocab._is_cut[:] = True
    monkeypatch.setattr(pieces, "Vocabulary", lambda _: corrupt_vocab)
    with pytest.raises(PythonException, match="sentencepiece gives other ids"):
        PieceTokenizer(model_file).encode(table(spark, documents(["the"]))).collect()


def test_udf_runs_without_reelkin_installed(spark, model_file):
    docs_df = table(spark, documents(["the"]))
    with patch.object(type(docs_df), "mapInArrow") as map_in_arrow:
        PieceTokenizer(model_file).encode(docs_df)
    worker_script = """import pickle, sys, pyarrow
sys.modules["reelkin"] = None
batch = pyarrow.record_batch({"row": [0], "given": ["the"], "length": [3]})
print(next(pickle.load(sys.stdin.buffer)([batch]))["ids"].to_pylist())"""
    pickled_udf = cloudpickle.dumps(map_in_arrow.call_args.args[0])
    assert (
        subprocess.check_output(
            [sys.executable, "-c", worker_script], input=pickled_udf
        ).strip()
        == b"[[272, 2]]"
    )


def test_report_hashes_match_sentencepiece_output(spark, small_dir, vocabulary):
    def compute_expected_row(doc_id, text):
        ids = vocabulary.library.encode(text or "", add_eos=True)
        hash_inputs = " ".join(map(str, ids)), vocabulary.library.decode(ids)
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    rows = (
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert to_sorted_tuples(
        queries.piece_round_trip(spark, small_dir).collect()
    ) == to_sorted_tuples(compute_expected_row(*row) for row in rows)
