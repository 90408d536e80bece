"""SentencePiece encoding and decoding of whole texts, for BPE vocabularies with byte fallback.

``agenda`` implements the merges. A wrong token id would silently corrupt a training run, so by default each
batch is verified against the sentencepiece library, and any mismatch fails the job. There is no shuffle, and
a task holds a few megabytes of text at a time, or a single text if that is larger.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.llm.agenda import Vocabulary
from reelkin.llm.rows import pack_row
from reelkin.llm.words import or_empty

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TYPES = {"ids": "array<int>", "decoded": "string"}
_SLICE_LENGTH = 1 << 21

Step = Callable[[pa.Array], pa.Array]


def resolve_model_path(name: str, model_dir: str | None = None) -> str:
    """Return the path of a model in ``model_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(model_dir or os.environ["TOKENIZER_DIR"]) / name)


def _check_sentencepiece_parity(matches: Iterator[bool], output_name: str) -> None:
    if not all(matches):
        raise ValueError(
            f"sentencepiece gives other {output_name}; the model may not be a plain merge-type one"
        )


def _encode(
    vocabulary: Vocabulary, column: pa.Array, begin: bool, end: bool, checked: bool
) -> pa.Array:
    texts = column.to_pylist()
    processor = vocabulary.library
    sequences = vocabulary.encode(texts)
    if checked:
        _check_sentencepiece_parity(
            map(
                np.array_equal,
                sequences,
                processor.encode(texts, out_type="numpy", num_threads=1),
            ),
            "ids",
        )
    bos = np.full(int(begin), processor.bos_id())
    eos = np.full(int(end), processor.eos_id())
    flat_ids = np.concatenate(
        [part for ids in sequences for part in (bos, ids, eos)], dtype=np.int32
    )
    return pa.ListArray.from_arrays(
        np.cumsum([0, *(begin + len(ids) + end for ids in sequences)]), flat_ids
    )


def _decode(vocabulary: Vocabulary, column: pa.Array, checked: bool) -> pa.Array:
    flat_ids = column.flatten().fill_null(-1).to_numpy()
    processor = vocabulary.library
    valid_ids = np.where(
        (flat_ids >= 0) & (flat_ids < vocabulary.size), flat_ids, processor.unk_id()
    )
    sequences = np.split(
        valid_ids, pc.list_value_length(column).to_numpy().cumsum()[:-1]
    )
    texts = list(map(vocabulary.decode, sequences))
    if checked:
        _check_sentencepiece_parity(
            (
                text == processor.decode(ids)
                for text, ids in zip(texts, sequences)
                if len(ids)
            ),
            "texts",
        )
    return pa.array(texts, pa.string())


def _apply_steps(
    batches: Iterator[pa.RecordBatch], steps: dict[str, Step]
) -> Iterator[pa.RecordBatch]:
    """Chain the steps over the ``given`` column, one slice of rows at a time, appending each output as a column."""
    for batch in filter(len, batches):
        _, slice_starts = np.unique(
            batch["length"].to_numpy().cumsum() // _SLICE_LENGTH, return_index=True
        )
        for start, end in pairwise([*slice_starts, len(batch)]):
            output_batch = batch[start:end].select(["row"])
            column = batch["given"][start:end]
            for name, step in steps.items():
                output_batch = output_batch.append_column(name, column := step(column))
            yield output_batch


@dataclass(frozen=True)
class PieceTokenizer:
    """A SentencePiece tokenizer for DataFrames.

    Each method returns its input rows, including duplicates, with output columns added. Existing columns
    with the same names are replaced. Empty input returns no rows.

    Attributes:
        model_file: read only on the driver. Its lookup tables are sent to tasks and do not grow with the corpus.
        begin: prepend the model's BOS id to each sequence.
        end: append the model's EOS id to each sequence.
        checked: verify every result against the sentencepiece library.
    """

    model_file: str
    begin: bool = False
    end: bool = True
    checked: bool = True

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode each full ``text`` into ``ids``. Null text is treated as empty and gets only the enabled BOS/EOS ids."""
        return self._from_text(docs, "ids")

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode each ``ids`` array into a ``decoded`` column.

        A null array is treated as empty. Null and out-of-vocabulary ids map to the unknown token.
        """
        ids = F.coalesce(F.col("ids").cast(_TYPES["ids"]), F.array())
        return self._through(df, ids, F.size(ids), "decoded")

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Run ``encode`` and then ``decode`` in a single pass."""
        return self._from_text(docs, "ids", "decoded")

    def _from_text(self, docs: DataFrame, *output_cols: str) -> DataFrame:
        return self._through(
            docs, or_empty("text"), F.octet_length(or_empty("text")), *output_cols
        )

    def _through(
        self, df: DataFrame, input_col: Column, length: Column, *output_cols: str
    ) -> DataFrame:
        # Serialise the vocabulary in the task closure. A broadcast variable would need its class on the executors.
        vocabulary = Vocabulary(Path(self.model_file).read_bytes())
        steps = {
            "ids": partial(
                _encode,
                vocabulary,
                begin=self.begin,
                end=self.end,
                checked=self.checked,
            ),
            "decoded": partial(_decode, vocabulary, checked=self.checked),
        }
        inputs = df.select(
            pack_row(*output_cols), input_col.alias("given"), length.alias("length")
        )
        schema = inputs.select(
            "row", *[F.lit(None).cast(_TYPES[name]).alias(name) for name in output_cols]
        ).schema
        process_batches = partial(
            _apply_steps, steps={name: steps[name] for name in output_cols}
        )
        return inputs.mapInArrow(process_batches, schema).select("row.*", *output_cols)
