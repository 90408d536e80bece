"""Byte-pair encoding (BPE) with a SentencePiece vocabulary, applied to one batch of texts within a task.

A text starts as one symbol per character. A priority queue holds the adjacent pairs that form a vocabulary
piece, ordered by that piece's score and then from left to right. The top pair is merged and the newly adjacent
pairs are enqueued, repeating until the queue is empty.

A merge cannot span two characters that are never adjacent in any piece. Texts are split at these boundaries
into *chunks*, roughly words, and each distinct chunk in a batch is encoded only once.
"""

from __future__ import annotations

import heapq
import re
import sys
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from sentencepiece import SentencePieceProcessor

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPACE_MARK = "▁"
_CODE_POINTS = 0x110000
_REMOVED = -1
_NO_MERGE = np.iinfo(np.int32).max
_MAX_SHORT_CHUNK_LENGTH = 48
_INVALID_BYTE = re.compile("[\udc80-\udcff]")


def _decode_utf8(encoded: bytes) -> str:
    """Decode UTF-8, emitting one replacement character per invalid byte."""
    try:
        return encoded.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE.sub("\ufffd", encoded.decode(errors="surrogateescape"))


class Vocabulary:
    """Lookup tables for a BPE model with byte fallback. ``library`` parses the model and normalises text."""

    def __init__(self, model: bytes):
        self.library = processor = SentencePieceProcessor(model_proto=model)
        self.size = len(processor)
        pieces = processor.id_to_piece(list(range(len(processor))))
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        if not all(processor.is_byte(self._byte_ids)):
            raise ValueError("the vocabulary must have a piece for every byte")
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        piece_ids = {
            piece: i
            for i, piece in enumerate(pieces)
            if not any(check(i) for check in special_checks)
        }
        self._learn_merges(piece_ids)
        self._learn_cuts(piece_ids)

        self._is_control = np.array(processor.is_control(list(range(self.size))))
        adds_space = processor.normalize("a").startswith(_SPACE_MARK)
        self._opens_with_space = [
            adds_space and piece in piece_ids and piece[0] == _SPACE_MARK
            for piece in pieces
        ]
        self._surfaces = np.array(
            [piece.replace(_SPACE_MARK, " ").encode() for piece in pieces], dtype=object
        )
        self._surfaces[processor.unk_id()] = processor.decode(
            [processor.unk_id()]
        ).encode()
        for byte, piece_id in enumerate(self._byte_ids):
            self._surfaces[piece_id] = bytes([byte])

    def _learn_merges(self, piece_ids: dict[str, int]) -> None:
        """Build the merge tables. A symbol is a piece id, or vocabulary size + code point for an unknown character."""
        symbols = {
            character: self.size + ord(character)
            for piece in piece_ids
            for character in piece
        } | piece_ids
        self._symbols = np.arange(self.size, self.size + _CODE_POINTS, dtype=np.int32)
        for character in filter(lambda piece: len(piece) == 1, piece_ids):
            self._symbols[ord(character)] = piece_ids[character]
        merges = {
            symbols[piece[:split]] << 32 | symbols[piece[split:]]: piece_id
            for piece, piece_id in piece_ids.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        }
        _, ranks = np.unique(
            -np.array(self.library.get_score(list(merges.values()))),
            return_inverse=True,
        )
        self._merges, self._pairs = dict(
            zip(merges, zip(ranks.tolist(), merges.values()))
        ), pd.Index(list(merges))
        # Looking up an unmergeable pair returns -1, which indexes the trailing _NO_MERGE sentinel.
        self._ranks, self._merged = np.append(ranks, _NO_MERGE).astype(
            np.int32
        ), np.array(list(merges.values()))

    def _learn_cuts(self, piece_ids: dict[str, int]) -> None:
        bigrams = np.array(
            [
                [ord(left), ord(right)]
                for piece in piece_ids
                for left, right in pairwise(piece)
            ]
        )
        alphabet = np.unique(bigrams)
        self._letters = np.zeros(_CODE_POINTS, dtype=np.int32)
        self._letters[alphabet] = 1 + np.arange(len(alphabet))
        self._is_cut = np.ones((len(alphabet) + 1,) * 2, dtype=bool)
        self._is_cut[*self._letters[bigrams.T]] = False

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(
            (left.astype(np.int64) << 32 | right).ravel()
        ).reshape(left.shape)

    def _merge_short(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply vectorised BPE merges to many chunks in place. Each chunk's queue is a row of pair ranks.

        A merge shortens a chunk by one symbol, so the next iteration batches it with the chunks of that length.
        """
        offsets = starts[:0]
        rows = symbols[:0]
        ranks = self._ranks[:0]
        for length in range(lengths.max(initial=0), 1, -1):
            indices = starts[lengths == length, None] + np.arange(length)
            new_rows, symbols[indices] = symbols[indices], _REMOVED
            offsets = np.append(offsets, indices[:, 0])
            rows = np.append(rows, new_rows).reshape(-1, length)
            ranks = np.append(
                ranks, self._ranks[self._find(new_rows[:, :-1], new_rows[:, 1:])]
            ).reshape(-1, length - 1)

            best_pos = ranks.argmin(axis=1)[:, None]
            can_merge = np.take_along_axis(ranks, best_pos, axis=1) != _NO_MERGE
            is_done = ~can_merge[:, 0]
            symbols[offsets[is_done, None] + np.arange(length)] = rows[is_done]
            offsets = offsets[~is_done]
            merge_pos = best_pos[can_merge]
            merged = self._merged[
                self._find(rows[~is_done, merge_pos], rows[~is_done, merge_pos + 1])
            ]
            keep = can_merge & (np.arange(length) != best_pos)
            rows = rows[keep].reshape(-1, length - 1)
            ranks = ranks[keep[:, :-1]].reshape(len(merge_pos), length - 2)
            rows[np.arange(len(merge_pos)), merge_pos] = merged
            for pos in (merge_pos - 1, merge_pos):
                valid = np.flatnonzero((pos >= 0) & (pos < length - 2))
                ranks[valid, pos[valid]] = self._ranks[
                    self._find(rows[valid, pos[valid]], rows[valid, pos[valid] + 1])
                ]
        symbols[offsets] = rows.ravel()

    def _merge_long(self, chunk: np.ndarray) -> None:
        """Apply BPE merges to one chunk in place using a heap. Stale entries are skipped when popped."""
        symbols, heap = [*chunk.tolist(), _REMOVED], []
        prev_pos = list(range(-1, len(chunk)))
        next_pos = list(range(1, len(symbols) + 1))

        def enqueue_pair(left: int, right: int) -> None:
            if merge := self._merges.get(pair := symbols[left] << 32 | symbols[right]):
                heapq.heappush(heap, (merge[0], left, right, pair, merge[1]))

        for left in range(len(chunk)):
            enqueue_pair(left, left + 1)
        while heap:
            _, left, right, pair, merged = heapq.heappop(heap)
            if pair == symbols[left] << 32 | symbols[right]:
                symbols[left], symbols[right] = merged, _REMOVED
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                enqueue_pair(prev_pos[left], left)
                enqueue_pair(left, next_pos[left])
        chunk[:] = symbols[:-1]

    def _encode_chunks(self, chunks: pa.LargeBinaryArray) -> pa.LargeListArray:
        """Return the token ids for each UTF-32 chunk."""
        offsets = np.frombuffer(chunks.buffers()[1], np.int64, len(chunks) + 1) // 4
        symbols = self._symbols[
            np.frombuffer(chunks.buffers()[2], np.int32, offsets[-1])
        ]
        starts, lengths = offsets[:-1], np.diff(offsets)
        is_short = lengths <= _MAX_SHORT_CHUNK_LENGTH
        self._merge_short(symbols, starts[is_short], lengths[is_short])
        for start, length in zip(starts[~is_short], lengths[~is_short]):
            self._merge_long(symbols[start : start + length])

        is_oov = symbols >= self.size
        counts = (symbols != _REMOVED).astype(np.int64)
        oov_bytes = [
            chr(symbol - self.size).encode() for symbol in symbols[is_oov].tolist()
        ]
        counts[is_oov] = list(map(len, oov_bytes))
        ids = np.repeat(symbols, counts)
        ids[ids >= self.size] = np.take(
            self._byte_ids, np.frombuffer(b"".join(oov_bytes), np.uint8)
        )
        return pa.LargeListArray.from_arrays(
            np.append(0, counts.cumsum())[offsets], ids
        )

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Return the token ids for each text, without BOS or EOS tokens."""
        normalised = self.library.normalize(texts)
        text_offsets = np.cumsum([0, *map(len, normalised)])
        joined = "".join(normalised).encode("utf-32-le")
        char_ids = self._letters[np.frombuffer(joined, np.int32)]
        is_boundary = np.ones(len(char_ids) + 1, dtype=bool)
        is_boundary[1:-1] = self._is_cut.ravel()[
            char_ids[:-1] * len(self._is_cut) + char_ids[1:]
        ]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(4 * boundaries), pa.py_buffer(joined)]
        chunks = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        ids = self._encode_chunks(chunks.dictionary).take(chunks.indices)
        return np.split(
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets[1:-1])],
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text. Control tokens produce no output but terminate the current byte sequence."""
        is_control = self._is_control[ids]
        spans = pairwise([-1, *np.flatnonzero(is_control), len(ids)])
        text = "".join(
            _decode_utf8(b"".join(self._surfaces[ids[pos + 1 : end]].tolist()))
            for pos, end in spans
        )
        return (
            text[1:]
            if text and self._opens_with_space[ids[is_control.argmin()]]
            else text
        )
