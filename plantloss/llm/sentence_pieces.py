"""SentencePiece encoding and decoding, by matching the vocabulary against a suffix array of each batch.

The words in a batch that miss the worker's cache are concatenated and indexed. A binary search for each piece finds
all its occurrences, which form the edges of a lattice. The edges are sorted by end position and relaxed in that order.
BPE scores are only merge ranks, so relaxation does not sum them. Instead, a sequence of pieces is the BPE encoding if
and only if every adjacent pair is compatible (Berglund and van der Merwe, 2023), so each position selects the one edge
compatible with the piece already chosen at that edge's start. The resulting ids match those of SentencePiece.

Long runs without spaces are indexed in windows that overlap by the maximum piece length, and relaxation continues
across windows. Only the text, its ids and the chosen piece per position are ever held in memory in full.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from plantloss.llm import arrays
from plantloss.llm.execution import (
    SLICE_BYTES,
    ColumnArrays,
    slices,
    with_computed_columns,
)
from plantloss.llm.piece_model import SPACE_MARK, PieceModel
from plantloss.llm.suffix_array import END_MARKER, SuffixArray
from plantloss.llm.tokenizing import TOKEN_ID, WordCache

# The suffix array and lattice use a few hundred bytes of memory per byte of text.
_LATTICE_BYTES = 1 << 17
_WORD_BYTES = _LATTICE_BYTES - 1000
_IDS_AT_ONCE = 1 << 20
_MAX_KNOWN_SEAMS = 500_000
_SPACE = ord(" ")


def encode_pieces(
    docs: DataFrame, model_file: str | Path, verify: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns. Null and empty texts produce no tokens.

    With ``verify``, also add ``round_trip``, indicating whether the ids decode to the original text. This is true
    unless the text contains SentencePiece's space marker, which decodes to a plain space.
    """
    model_broadcast = _broadcast_model(docs, model_file)

    def encode(texts: pa.Array) -> ColumnArrays:
        codec = load_codec(model_broadcast.value)
        ids = codec.encode(texts)
        columns = {
            "token_ids": ids,
            "n_tokens": pc.binary_length(ids).to_numpy() // TOKEN_ID.itemsize,
        }
        if verify:
            columns["round_trip"] = pc.equal(
                codec.decode(ids), texts.cast(pa.large_string()).fill_null("")
            )
        return columns

    return with_computed_columns(
        docs,
        "text",
        encode,
        "token_ids binary, n_tokens long" + verify * ", round_trip boolean",
    )


def decode_pieces(encoded_df: DataFrame, model_file: str | Path) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column. Null ids decode to an empty string; unknown ids raise an error."""
    model_broadcast = _broadcast_model(encoded_df, model_file)

    def decode(ids: pa.Array) -> ColumnArrays:
        return {"text": load_codec(model_broadcast.value).decode(ids)}

    return with_computed_columns(encoded_df, "token_ids", decode, "text string")


@lru_cache(maxsize=1)
def load_codec(content: bytes) -> PieceCodec:
    """Return the codec, cached per worker process so that its word cache is reused across tasks."""
    return PieceCodec(PieceModel(content))


class PieceCodec:
    def __init__(self, model: PieceModel):
        self._model, self._seams = model, {}
        self._surfaces = pa.array(model.surfaces, pa.large_binary())
        self._widths = pc.binary_length(self._surfaces).to_numpy()
        self._piece_ids = np.array(list(filter(model.is_reachable, model.ids.values())))
        self._patterns = arrays.unpack(self._surfaces.take(self._piece_ids))
        self._byte_ids = np.array(
            [model.byte_ids[bytes([byte])] for byte in range(256)]
        )
        self._opens_with_space = np.zeros(len(model.surfaces), bool)
        self._opens_with_space[
            [i for text, i in model.ids.items() if text.startswith(b" ")]
        ] = True
        self._pieces_span_words = any(b" " in text.lstrip(b" ") for text in model.ids)
        self._narrow_id = np.min_scalar_type(-len(model.surfaces))
        self._cache = WordCache(self._word_edges, self._encode_words)

    def encode(self, texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(
            texts.cast(pa.string()).fill_null(""), SPACE_MARK, " "
        )
        if self._model.adds_space:
            texts = pc.binary_join_element_wise(
                pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
            )
        data, offsets = arrays.unpack(texts)
        split_offsets = np.union1d(offsets, self._part_edges(data))
        ids = bytearray()
        sizes = [np.zeros(0, np.int64)]
        for batch in slices(
            [pa.record_batch({"part": arrays.pack(data, split_offsets)})], "part"
        ):
            # Bypass the cache for multi-megabyte words, where caching would only add copies.
            encode_fn = (
                self._encode_together if batch.nbytes > 2 * SLICE_BYTES else self._cache
            )
            encoded, id_offsets = arrays.unpack(encode_fn(batch["part"]))
            ids += encoded.data
            sizes.append(np.diff(id_offsets))
        id_offsets = arrays.lengths_to_offsets(np.concatenate(sizes))
        return arrays.pack(
            np.frombuffer(ids, np.uint8),
            id_offsets[np.searchsorted(split_offsets, offsets)],
        )

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode ids to text. Invalid UTF-8, which a model may generate, becomes replacement characters."""
        ids, offsets = arrays.unpack(encoded, TOKEN_ID)
        data = bytearray()
        text_offsets = np.zeros_like(offsets)
        for id_offset in range(0, len(ids), _IDS_AT_ONCE):
            piece_bytes, piece_offsets = arrays.unpack(
                self._surfaces.take(ids[id_offset : id_offset + _IDS_AT_ONCE])
            )
            data += piece_bytes.data
            text_offsets += piece_offsets[
                np.clip(offsets - id_offset, 0, len(piece_offsets) - 1)
            ]
        is_nonempty, texts = (self._widths > 0)[ids], []
        for id_offset, (start, end) in zip(
            offsets.tolist(), pairwise(text_offsets.tolist())
        ):
            if self._model.adds_space and end > start:
                start += self._opens_with_space[
                    ids[id_offset + is_nonempty[id_offset:].argmax()]
                ]
            texts.append(str(memoryview(data)[start:end], "utf-8", "replace"))
        return pa.array(texts, pa.large_string())

    def _part_edges(self, data: np.ndarray) -> np.ndarray:
        """Return split offsets for long input: the first word boundary, if any, in each slice after the first."""
        boundaries = []
        for start in range(SLICE_BYTES, len(data) - SLICE_BYTES // 2, SLICE_BYTES):
            boundaries += (
                start
                + np.flatnonzero(self._word_edges(data[start : start + SLICE_BYTES]))[
                    :1
                ]
            ).tolist()
        return np.array(boundaries, np.int64)

    def _word_edges(self, data: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self._pieces_span_words:
            is_boundary[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        return is_boundary

    def _encode_words(self, words: pa.Array) -> pa.Array:
        batches = slices([pa.record_batch({"word": words})], "word", _WORD_BYTES)
        return pa.concat_arrays(
            [self._encode_together(batch["word"]) for batch in batches]
        )

    def _encode_together(self, words: pa.Array) -> pa.Array:
        data, offsets = arrays.unpack(words)
        ids = self._best_path(np.insert(data, offsets[1:], END_MARKER))
        is_end_marker = ids == self._byte_ids[END_MARKER]
        id_offsets = np.append(0, np.flatnonzero(is_end_marker) - np.arange(len(words)))
        return arrays.pack(ids[~is_end_marker].astype(TOKEN_ID), id_offsets)

    def _best_path(self, text: np.ndarray) -> np.ndarray:
        """Return the ids of a text by relaxing its lattice one window at a time, then backtracking from the end."""
        backpointers = np.full(len(text) + 1, -1, self._narrow_id)
        for offset in range(0, len(text), _LATTICE_BYTES):
            start = max(offset - int(self._widths.max()), 0)
            end = offset + _LATTICE_BYTES
            backpointers[start : end + 1] = self._relax(
                backpointers[start : end + 1].tolist(), *self._edges(text[start:end])
            )
        segments, end = [], len(text)
        while end:
            start = max(end - _LATTICE_BYTES, 0)
            # Byte fallback: where no piece ends, use the id of the preceding byte.
            ids = backpointers[start + 1 : end + 1]
            ids = np.where(ids >= 0, ids, self._byte_ids[text[start:end]])
            widths = self._widths[ids].tolist()
            path = []
            position = len(ids) - 1
            while position >= 0:
                path.append(position)
                position -= widths[position]
            segments.append(ids[path[::-1]].astype(self._narrow_id))
            end = start + position + 1
        return np.concatenate(segments[::-1])

    def _edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and id of every piece occurrence, sorted by end and then by descending length."""
        max_piece_bytes = int(self._widths.max())
        index = SuffixArray(text, max_piece_bytes)
        first_ranks, counts = index.find(*self._patterns)
        starts = index.positions[arrays.concat_ranges(first_ranks, counts)]
        ids = np.repeat(self._piece_ids, counts)
        ends = starts + self._widths[ids]
        order = np.argsort(ends * max_piece_bytes + starts)
        return starts[order], ends[order], ids[order]

    def _relax(
        self,
        backpointers: list[int],
        starts: np.ndarray,
        ends: np.ndarray,
        ids: np.ndarray,
    ) -> list[int]:
        """Set each unassigned (-1) backpointer to the last piece in the encoding of the prefix that ends there."""
        if len(self._seams) > _MAX_KNOWN_SEAMS:
            self._seams.clear()
        pair_cache = self._seams
        vocab_size = len(self._widths)
        for start, end, piece_id in zip(
            memoryview(starts), memoryview(ends), memoryview(ids)
        ):
            if backpointers[end] >= 0:
                continue
            previous_id = backpointers[start]
            is_compatible = previous_id < 0 or pair_cache.get(
                pair_key := previous_id * vocab_size + piece_id
            )
            if is_compatible is None:
                is_compatible = pair_cache[pair_key] = self._model.can_follow(
                    previous_id, piece_id
                )
            if is_compatible:
                backpointers[end] = piece_id
        return backpointers


def _broadcast_model(rows: DataFrame, model_file: str | Path) -> Broadcast[bytes]:
    """Validate the model file on the driver, then broadcast its contents to the executors."""
    content = Path(model_file).read_bytes()
    PieceModel(content)
    return rows.sparkSession.sparkContext.broadcast(content)
