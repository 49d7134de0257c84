"""Vectorized word splitting and word n-gram hashing for batches of texts, using NumPy arrays."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from plantloss.llm import arrays
from plantloss.llm.documents import WHITE_SPACE

IS_SPACE = np.isin(np.arange(256), list(WHITE_SPACE.encode()))
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Words in a batch of texts. Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` starts at word ``offsets[t]``."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> Words:
        data, text_offsets = arrays.unpack(texts)
        is_word_byte = ~IS_SPACE[data]
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate all words, each followed by a single space, and return the bytes and the word offsets."""
        offsets = arrays.lengths_to_offsets(self.ends - self.starts + 1)
        is_word_byte = np.ones(offsets[-1], bool)
        is_word_byte[offsets[1:] - 1] = False
        text = np.full(offsets[-1], ord(" "), np.uint8)
        text[is_word_byte] = self.data[~IS_SPACE[self.data]]
        return text, offsets

    def windows(
        self, ngram_size: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of every word n-gram within each text, and the number of n-grams per text.

        With ``keep_short``, a text with at least one word but fewer than ``ngram_size`` produces a single n-gram.
        """
        ngram_counts = np.maximum(
            self.counts - ngram_size + 1, keep_short & (self.counts > 0)
        )
        padded_lengths = np.where(
            ngram_counts > 0, ngram_counts + ngram_size - 1, self.counts
        )
        padded_offsets = arrays.lengths_to_offsets(padded_lengths)
        word_hashes = np.zeros(padded_offsets[-1] + ngram_size, np.uint64)
        word_hashes[arrays.concat_ranges(padded_offsets[:-1], self.counts)] = (
            self._hashes()
        )
        ngram_hashes = np.zeros(padded_offsets[-1], np.uint64)
        for i in range(ngram_size):
            ngram_hashes *= _HASH_MULTIPLIER
            ngram_hashes += word_hashes[i : i + len(ngram_hashes)]
        return (
            arrays.mix64(
                ngram_hashes[arrays.concat_ranges(padded_offsets[:-1], ngram_counts)]
            ),
            ngram_counts,
        )

    @cached_property
    def coded(self) -> pa.DictionaryArray:
        """The words as a dictionary-encoded array."""
        word_bytes = self.data[~IS_SPACE[self.data]]
        return arrays.pack(
            word_bytes, arrays.lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()

    def _hashes(self) -> np.ndarray:
        distinct_words = self.coded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )
        return hashes[self.coded.indices.to_numpy()]
