"""Task-level operations of substring deduplication: selecting suffixes and building their subtrees.

The trees use words as symbols. A suffix is represented by its ``path``, in which every word is followed by one space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plantloss.llm import arrays
from plantloss.llm.execution import ColumnArrays
from plantloss.llm.words import Words

# Per-window bit flags: the window occurs in multiple documents; the window is preceded by different words.
_SHARED, _LEFT_DIVERSE = 1, 2

# A block's partial aggregate for a window is the word that always precedes it in that block, if any, followed by one of
# these terminator bytes, which never occur in a word. The second means that multiple documents in the block have the window.
_ENDS_PRIVATE, _ENDS_SHARED = b" \n"


@dataclass(frozen=True)
class SuffixCensus:
    """Selects the suffixes at which a maximal repeat of at least ``min_words`` words can start.

    Shuffling every suffix would move many times the size of the text, so two kinds are skipped. A suffix whose first
    window occurs in no other document cannot have a long enough match, and one whose window always follows the same
    word only continues the previous suffix's repeat. Each selected suffix extends until the next one starts or its
    windows stop being shared, so together they contain each repeated passage about once. Preceding words are compared
    by value, so window hash collisions can only select extra suffixes. That is harmless, because the trees compare the
    actual words.

    Each block emits one row per distinct path, with its occurrences in ``places``. In periodic text a path recurs
    before its first window ends. Such occurrences are merged into one entry, whose ``run`` is the distance in words
    from the first start to the last.
    """

    min_words: int
    schema = "path string, length long, places array<struct<doc_id long, version long, start long, run long>>"

    def report(self, block: pa.Table) -> tuple[np.ndarray, pa.Array]:
        words = Words.of(block["text"])
        hashes, counts = words.windows(self.min_words)
        vocabulary = words.coded.dictionary.cast(pa.binary())
        sentinel_id = len(vocabulary)
        prev_words = words.coded.indices.to_numpy()[
            arrays.concat_ranges(words.offsets[:-1] - 1, counts)
        ]
        prev_words[arrays.lengths_to_offsets(counts)[:-1][counts > 0]] = sentinel_id
        order = np.argsort(hashes)
        hashes = hashes[order]
        prev_words = prev_words[order]
        doc_ids = np.repeat(block["doc_id"].to_numpy(), counts)[order]
        run_starts = arrays.run_offsets(hashes)[:-1]
        contexts = pa.concat_arrays([vocabulary, pa.array([b""])])
        partials = [
            pc.binary_join_element_wise(contexts, bytes([end]), b"")
            for end in (_ENDS_PRIVATE, _ENDS_SHARED)
        ]
        context_ids = np.where(
            _has_multiple_values(prev_words, run_starts),
            sentinel_id,
            prev_words[run_starts],
        )
        return hashes[run_starts], pa.concat_arrays(partials).take(
            context_ids + len(contexts) * _has_multiple_values(doc_ids, run_starts)
        )

    def tally(
        self, partials: np.ndarray, order: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        ends = np.append(
            -1, np.flatnonzero((partials == _ENDS_PRIVATE) | (partials == _ENDS_SHARED))
        )
        n_blocks = np.diff(offsets)
        shared = np.flatnonzero(
            (n_blocks > 1) | (partials[ends[1:]] == _ENDS_SHARED)[order[offsets[:-1]]]
        )
        indices = order[arrays.concat_ranges(offsets[shared], n_blocks[shared])]
        run_starts = arrays.lengths_to_offsets(n_blocks[shared])[:-1]
        starts = ends[indices] + 1
        lengths = ends[indices + 1] - ends[indices] - 1
        prev_words = arrays.pack(
            partials[arrays.concat_ranges(starts, lengths)],
            arrays.lengths_to_offsets(lengths),
        ).dictionary_encode()
        flags = np.zeros(len(n_blocks), np.uint32)
        flags[shared] = _SHARED | _LEFT_DIVERSE * (
            _has_multiple_values(prev_words.indices.to_numpy(), run_starts)
            | (lengths[run_starts] == 0)
        )
        return flags

    def conclude(self, block: pa.Table, flags_by_hash: np.ndarray) -> ColumnArrays:
        words = Words.of(block["text"])
        hashes, counts = words.windows(self.min_words)
        flags = np.append(
            flags_by_hash[np.unique(hashes, return_inverse=True)[1]], np.uint32(0)
        )
        is_shared = flags & _SHARED > 0
        window_offsets = arrays.lengths_to_offsets(counts)
        boundaries = (flags != _SHARED) | ~np.roll(is_shared, 1)
        boundaries[window_offsets] = True
        boundaries = np.flatnonzero(boundaries)
        selected = np.flatnonzero(is_shared[boundaries])
        windows = boundaries[selected]
        lengths = boundaries[selected + 1] - boundaries[selected] + self.min_words - 1

        rows = np.searchsorted(window_offsets, windows, "right") - 1
        starts = windows - window_offsets[rows]
        text, offsets = words.spaced()
        start_words, text = words.offsets[rows] + starts, text.tobytes()
        spans = zip(
            memoryview(offsets[start_words]), memoryview(offsets[start_words + lengths])
        )
        path_ids = {}
        leaves = np.fromiter(
            (
                path_ids.setdefault(text[start:end], len(path_ids))
                for start, end in spans
            ),
            np.int64,
        )
        order = np.argsort(leaves, kind="stable")
        leaves, rows, starts = leaves[order], rows[order], starts[order]
        is_run_boundary = np.ones(len(leaves) + 1, bool)
        is_run_boundary[1:-1] = (
            (np.diff(leaves) > 0)
            | (np.diff(rows) > 0)
            | (np.diff(starts) > self.min_words)
        )
        run_starts = np.flatnonzero(is_run_boundary[:-1])
        run_ends = np.flatnonzero(is_run_boundary[1:])
        doc_keys = [
            block[name].take(rows[run_starts]).combine_chunks()
            for name in ("doc_id", "version")
        ]
        occurrences = pa.StructArray.from_arrays(
            [*doc_keys, starts[run_starts], starts[run_ends] - starts[run_starts]],
            ["doc_id", "version", "start", "run"],
        )
        leaf_offsets = arrays.run_offsets(leaves[run_starts])
        return {
            "path": pa.array(list(path_ids), pa.string()),
            "length": lengths[order[run_starts[leaf_offsets[:-1]]]],
            "places": pa.ListArray.from_arrays(
                leaf_offsets.astype(np.int32), occurrences
            ),
        }


class Match(NamedTuple):
    """A match of the first ``depth`` words of a leaf's path. ``source`` is the earliest document that contains them."""

    leaf: int
    depth: int
    source: int


@dataclass
class Node:
    """A suffix tree node ``depth`` words below the root.

    ``leaders`` holds the leaves of the earliest document in its subtree. ``beaten`` holds the leaves that were earliest
    in a child's subtree but not in this one, which makes this node their deepest match in an earlier document.
    """

    depth: int
    first_doc: int | None = None
    leaders: list[int] = field(default_factory=list)
    beaten: list[int] = field(default_factory=list)

    def adopt(self, child: Node) -> None:
        if self.first_doc is None or child.first_doc < self.first_doc:
            self.beaten += self.leaders
            self.first_doc, self.leaders = child.first_doc, child.leaders
        elif child.first_doc == self.first_doc:
            self.leaders += child.leaders
        else:
            self.beaten += child.leaders


def find_earlier_matches(leaves: Iterator[tuple[list[bytes], int]]) -> Iterator[Match]:
    """Yield, for each leaf, the deepest ancestor that also has a leaf from an earlier document, if there is one.

    ``leaves`` must be (words, doc_id) pairs with distinct paths, sorted by path. The tree is built from left to right,
    keeping its rightmost path on a stack. Each new leaf branches off where it diverges from the previous leaf, which
    finalizes the nodes below that point.
    """
    stack, prev_words = [Node(0)], []
    for leaf, (words, doc_id) in enumerate(leaves):
        yield from _pop_deeper_nodes(stack, _common_prefix_length(prev_words, words))
        # Count the end of a path as an extra symbol, so that a leaf is deeper than any internal node with the same words.
        stack.append(Node(len(words) + 1, doc_id, [leaf]))
        prev_words = words
    yield from _pop_deeper_nodes(stack, 0)


def _pop_deeper_nodes(stack: list[Node], depth: int) -> Iterator[Match]:
    while stack[-1].depth > depth:
        child = stack.pop()
        if stack[-1].depth < depth:
            stack.append(Node(depth))
        stack[-1].adopt(child)
        yield from (Match(leaf, child.depth, child.first_doc) for leaf in child.beaten)


def _common_prefix_length(left: list[bytes], right: list[bytes]) -> int:
    for index, (left_word, right_word) in enumerate(zip(left, right)):
        if left_word != right_word:
            return index
    return min(len(left), len(right))


def _has_multiple_values(values: np.ndarray, run_starts: np.ndarray) -> np.ndarray:
    """Return whether each run, delimited by ``run_starts``, contains more than one distinct value."""
    changes = np.zeros(len(values), bool)
    changes[1:] = values[1:] != values[:-1]
    changes[run_starts] = False
    has_multiple = np.zeros(len(run_starts), bool)
    has_multiple[np.searchsorted(run_starts, np.flatnonzero(changes)) - 1] = True
    return has_multiple
