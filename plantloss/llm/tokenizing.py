"""Tokenize batches of texts. Most words repeat, so each worker encodes a word once and caches its token ids.

Token ids are stored in binary columns as little-endian uint32 values, which ``numpy.frombuffer`` can read directly.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from plantloss.llm import arrays
from plantloss.llm.words import IS_SPACE

BYTE_LEVEL_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

TOKEN_ID = np.dtype("<u4")
Encoder = Callable[[pa.Array], pa.Array]

_IS_LETTER = np.array(
    [chr(byte).isascii() and chr(byte).isalpha() for byte in range(256)]
)
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_IS_UNICODE_SPACE_BYTE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])
_WORDS_PER_CALL = 16


def vocabulary_path(name: str) -> Path:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(os.environ["TOKENIZER_DIR"], name)


def max_token_id(tokenizer_file: str | Path) -> int:
    return max(Tokenizer.from_file(str(tokenizer_file)).get_vocab().values())


def distributed_encoder(spark: SparkSession, tokenizer_file: str | Path) -> Encoder:
    """Return an executor-side function that encodes texts with a ``tokenizers`` file, without adding special tokens.

    The file is read on the driver and broadcast, so executors do not need a local copy.
    """
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    return lambda texts: load_encoder(definition.value)(texts)


@lru_cache(maxsize=1)
def load_encoder(definition: str) -> Encoder:
    """Load the encoder once per worker process, so that its word cache is reused across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _splits_at_word_boundaries(tokenizer):
        return WordCache(_word_edges, _word_encoder(tokenizer))

    def encode_uncached(texts: pa.Array) -> pa.Array:
        ids = (
            np.array(_encode(tokenizer, text or ""), TOKEN_ID).tobytes()
            for text in texts.to_pylist()
        )
        return pa.array(ids, pa.large_binary())

    return encode_uncached


def append_end_id(encoded: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each encoded text and return the flattened token ids and their offsets."""
    ids, offsets = arrays.unpack(encoded, TOKEN_ID)
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


class WordCache:
    """Caching encoder that splits texts at boundaries no token can span and encodes only uncached words.

    ``find_boundaries`` returns a mask of the byte positions where splitting is safe. When the cache exceeds
    ``max_bytes``, its newer half is evicted, because the most frequent words tend to be seen first.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        encode_words: Encoder,
        max_bytes: int = 48 << 20,
    ):
        self._edges = find_boundaries
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = self._ids = pa.array([], pa.large_binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = arrays.unpack(texts)
        is_boundary = self._edges(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = arrays.pack(data, word_offsets).dictionary_encode()
        ids, offsets = arrays.unpack(
            self._look_up(words.dictionary).take(words.indices)
        )
        return arrays.pack(ids, offsets[np.searchsorted(word_offsets, text_offsets)])

    def _look_up(self, words: pa.Array) -> pa.Array:
        while (
            len(self._words) and self._words.nbytes + self._ids.nbytes > self._max_bytes
        ):
            self._words, self._ids = (
                column.slice(0, len(column) // 2) for column in (self._words, self._ids)
            )
        # Building the hash table on the batch and probing it with the cached words is cheaper than the reverse.
        batch_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = words.take(misses)
            self._ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
            self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices)


def _word_edges(data: np.ndarray) -> np.ndarray:
    """Mark where the byte-level pre-tokenizer always splits: before whitespace runs and punctuation after a letter."""
    is_space = IS_SPACE[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[2:-1] &= ~(_IS_UNICODE_SPACE_BYTE[data[:-2]] & (data[1:-1] >= 0x80))
    is_boundary[1:-1] |= _IS_PUNCTUATION[data[1:]] & _IS_LETTER[data[:-1]]
    return is_boundary


def _splits_at_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or any(map(" \t\n\r.,;:!?".count, token.content))
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _word_encoder(tokenizer: Tokenizer) -> Encoder:
    """Return an encoder that batches words per tokenizer call, halving the cost, then splits the ids by byte length."""
    vocabulary = tokenizer.get_vocab()
    byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        byte_lengths[token_id] = len(token.content.encode())

    def encode_words(words: pa.Array) -> pa.Array:
        data, offsets = arrays.unpack(words)
        is_chunk_boundary = ~_word_edges(data)[offsets]
        is_chunk_boundary[::_WORDS_PER_CALL] = True
        text = data.tobytes()
        chunks = (
            _encode(tokenizer, text[start:end].decode())
            for start, end in pairwise(offsets[is_chunk_boundary].tolist())
        )
        ids = np.fromiter(chain.from_iterable(chunks), TOKEN_ID)
        return arrays.pack(
            ids, np.searchsorted(arrays.lengths_to_offsets(byte_lengths[ids]), offsets)
        )

    return encode_words


def _encode(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
