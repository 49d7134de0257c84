"""Executor-side phrase counting: partition suffixes into groups and build their suffix subtrees.

The trees are word-level. A suffix runs from a word to the end of its text segment, truncated at a fixed depth, and is
encoded as a *path* in which every word is followed by one space. Each language has its own root.
Hashes only determine a suffix's group. Words are always compared for equality by their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from plantloss.llm import arrays
from plantloss.llm.execution import ColumnArrays
from plantloss.llm.words import Words

# Segment delimiters. A phrase never spans one of these characters.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"

# Memory overhead per leaf, excluding its path, while its subtree is built.
LEAF_BYTES = 90

SAMPLE = "prefix long, parent long, bytes long"
LEAVES = (
    "group int, lang string, paths binary, depths binary, above binary, totals binary"
)
NODES = "lang string, phrase string, n_words int, occurrences long"

_ENDS_PIECE = np.isin(np.arange(256), list(PIECE_ENDS))
_FOLDED = bytes.maketrans(PIECE_ENDS, b" " * len(PIECE_ENDS)).lower()
_SUFFIXES_AT_ONCE = 1 << 19
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# The high bits of a prefix hash determine the group, leaving these low bits to sort equal paths together.
_PATH_BITS = 24


class PrefixPartitioning(NamedTuple):
    """Hashes of the prefixes that are ``split`` by their next word, and of the first prefix in each group."""

    split: np.ndarray
    group_starts: np.ndarray


@dataclass(frozen=True)
class Suffixes:
    """A batch of suffixes. Suffix ``i`` is ``depths[i]`` words starting at ``symbols[i]``, under ``languages[roots[i]]``."""

    vocabulary: pa.Array
    symbols: np.ndarray
    depths: np.ndarray
    languages: pa.Array
    roots: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, max_depth: int) -> Iterator[Suffixes]:
        """Yield all suffixes of a batch of ``lang`` and ``text``, in chunks of bounded size."""
        data, text_offsets = arrays.unpack(batch["text"])
        normalized = np.frombuffer(data.tobytes().translate(_FOLDED), np.uint8)
        segments = Words.of(
            arrays.pack(
                normalized,
                np.sort(np.append(np.flatnonzero(_ENDS_PIECE[data]), text_offsets)),
            )
        )
        words = arrays.pack(*segments.spaced())
        languages = batch["lang"].dictionary_encode()
        words_remaining = np.repeat(segments.offsets[1:], segments.counts) - np.arange(
            len(words)
        )
        depths = np.minimum(words_remaining, max_depth).astype(np.uint8)
        roots = np.repeat(
            languages.indices.to_numpy(),
            np.diff(np.searchsorted(segments.starts, text_offsets)),
        )
        for start in range(0, len(words), _SUFFIXES_AT_ONCE):
            chunk = slice(start, start + _SUFFIXES_AT_ONCE)
            encoded = words.slice(
                start, _SUFFIXES_AT_ONCE + max_depth
            ).dictionary_encode()
            symbols = np.pad(encoded.indices.to_numpy(), (0, max_depth))
            yield cls(
                encoded.dictionary,
                symbols,
                depths[chunk],
                languages.dictionary,
                roots[chunk],
            )

    def sample(self, bytes_per_sample: int, rng: np.random.Generator) -> ColumnArrays:
        """Sample about one suffix per ``bytes_per_sample`` of memory and return all its prefixes, weighted in bytes."""
        offsets = arrays.lengths_to_offsets(
            pc.binary_length(self.vocabulary).to_numpy()[self.symbols]
        )
        starts = np.arange(len(self.depths))
        sizes = offsets[starts + self.depths] - offsets[starts] + LEAF_BYTES
        sampled = np.flatnonzero(rng.random(len(sizes)) * bytes_per_sample < sizes)
        hashes = self._prefix_hashes(sampled)
        depths = self.depths[sampled]
        suffixes = arrays.segment_ids(depths)
        levels = arrays.concat_ranges(np.zeros_like(sampled), depths)
        return {
            "prefix": hashes[levels, suffixes],
            "parent": pa.array(hashes[levels - 1, suffixes], mask=levels == 0),
            "bytes": np.maximum(sizes[sampled], bytes_per_sample)[suffixes],
        }

    def leaves(self, partitioning: PrefixPartitioning) -> ColumnArrays:
        """Return the distinct suffixes and their counts, packed into one row per group and language.

        ``above`` is the number of a leaf's prefixes that are split, whose nodes also have leaves in other groups.
        """
        all_indices = np.arange(len(self.depths))
        hashes = self._prefix_hashes(all_indices)
        split_depths = np.zeros_like(self.depths)
        active = all_indices
        for level, prefixes in enumerate(hashes):
            is_split = pc.is_in(
                prefixes[active], pa.array(partitioning.split)
            ).to_numpy(zero_copy_only=False)
            active = active[is_split & (self.depths[active] > level)]
            split_depths[active] += 1
        partition_keys = (
            hashes[np.minimum(split_depths, len(hashes) - 1), all_indices] >> _PATH_BITS
        )
        sort_keys = partition_keys << _PATH_BITS | hashes[-1] & (1 << _PATH_BITS) - 1
        order = np.argsort(sort_keys)
        order = order[
            np.argsort(
                self.roots[order].astype(np.min_scalar_type(len(self.languages))),
                kind="stable",
            )
        ]

        run_offsets = self._runs_of_copies(order, sort_keys[order])
        leaves = order[run_offsets[:-1]]
        groups = np.searchsorted(
            partitioning.group_starts >> _PATH_BITS, partition_keys[leaves], "right"
        )
        row_offsets = arrays.run_offsets(
            groups * len(self.languages) + self.roots[leaves]
        )
        depths = self.depths[leaves]
        paths, word_offsets = arrays.unpack(
            self.vocabulary.take(self.symbols[arrays.concat_ranges(leaves, depths)])
        )
        return {
            "group": groups[row_offsets[:-1]],
            "lang": self.languages.take(self.roots[leaves[row_offsets[:-1]]]),
            "paths": arrays.pack(
                paths, word_offsets[arrays.lengths_to_offsets(depths)[row_offsets]]
            ),
            "depths": arrays.pack(depths, row_offsets),
            "above": arrays.pack(split_depths[leaves], row_offsets),
            "totals": arrays.pack(np.diff(run_offsets).astype(np.uint32), row_offsets),
        }

    def _prefix_hashes(self, suffixes: np.ndarray) -> np.ndarray:
        """Return a matrix whose row ``n`` hashes each suffix's first ``n + 1`` words, or all of them if it has fewer."""
        word_hashes = _hashes(self.vocabulary)[self.symbols]
        depths = self.depths[suffixes]
        running_hash = _hashes(self.languages.cast(pa.binary()))[self.roots[suffixes]]
        hashes = np.empty((self.depths.max(), len(suffixes)), np.uint64)
        for level in range(len(hashes)):
            hashes[level] = running_hash = np.where(
                depths > level,
                running_hash * _MULTIPLIER + word_hashes[suffixes + level],
                running_hash,
            )
        return hashes.view(np.int64)

    def _runs_of_copies(self, order: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return the offsets of runs of equal suffixes in ``order``. Only adjacent suffixes with equal keys can match."""
        candidates = np.flatnonzero(keys[1:] == keys[:-1]) + 1
        left = order[candidates - 1]
        right = order[candidates]
        is_equal = (self.roots[left] == self.roots[right]) & (
            self.depths[left] == self.depths[right]
        )
        for level in range(self.depths.max()):
            is_equal &= (self.depths[left] <= level) | (
                self.symbols[left + level] == self.symbols[right + level]
            )
        return np.delete(np.arange(len(order) + 1), candidates[is_equal])


class _TreeLevel(NamedTuple):
    """The nodes at one depth of a group's subtrees, each with a representative leaf and the total count of its leaves."""

    leaves: np.ndarray
    depths: np.ndarray
    totals: np.ndarray


class Subtrees:
    """The subtrees of one group, built together from that group's ``Suffixes.leaves`` rows."""

    def __init__(self, rows: pa.Table):
        self._text, _ = arrays.unpack(rows["paths"])
        self._word_offsets = np.append(0, np.flatnonzero(self._text == ord(" ")) + 1)
        self._depths, row_offsets = arrays.unpack(rows["depths"])
        self._first_words = arrays.lengths_to_offsets(self._depths)
        self._above, _ = arrays.unpack(rows["above"])
        self._totals, _ = arrays.unpack(rows["totals"], np.uint32)
        self._languages = rows["lang"].combine_chunks().dictionary_encode()
        self._roots = np.repeat(
            self._languages.indices.to_numpy(), np.diff(row_offsets)
        )

    def frequent_nodes(self, min_count: int) -> ColumnArrays:
        """Return nodes with at least ``min_count`` occurrences, plus this group's partial counts for shared ancestors."""
        leaves, depths, totals = map(np.concatenate, zip(*self._grow(min_count)))
        starts = self._word_offsets[self._first_words[leaves]]
        lengths = np.maximum(
            self._word_offsets[self._first_words[leaves] + depths] - starts - 1, 0
        )
        return {
            "lang": self._languages.dictionary.take(self._roots[leaves]),
            "phrase": arrays.pack(
                self._text[arrays.concat_ranges(starts, lengths)],
                arrays.lengths_to_offsets(lengths),
            ),
            "n_words": depths,
            "occurrences": totals,
        }

    def _grow(self, min_count: int) -> Iterator[_TreeLevel]:
        """Expand the trees breadth-first, one word per level. Infrequent nodes are pruned, as no descendant is frequent."""
        words = arrays.pack(self._text, self._word_offsets)
        leaves = np.arange(len(self._depths))
        nodes = self._roots
        for depth in count():
            totals = np.bincount(nodes, self._totals[leaves]).astype(np.int64)
            representative_leaves = np.empty(len(totals), np.int64)
            representative_leaves[nodes] = leaves
            keep_mask = (totals >= min_count) | (
                self._above[representative_leaves] >= depth
            )
            yield _TreeLevel(
                representative_leaves[keep_mask],
                np.full(keep_mask.sum(), depth),
                totals[keep_mask],
            )
            expand_mask = keep_mask[nodes] & (self._depths[leaves] > depth)
            if not expand_mask.any():
                return
            leaves = leaves[expand_mask]
            parents = nodes[expand_mask].astype(np.int64)
            edges = (
                words.take(self._first_words[leaves] + depth)
                .dictionary_encode()
                .indices.to_numpy()
            )
            nodes = (
                pa.array(parents << 32 | edges).dictionary_encode().indices.to_numpy()
            )


def _hashes(values: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )
