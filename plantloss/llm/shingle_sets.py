"""Task-level operations of the Jaccard similarity join: sorting shingle sets, bundling them and comparing bundles.

All sets sort their shingles in the same global order, by ascending document frequency. Shingles that occur in only one
document are *private*: they sort first and cannot match, so only their count is stored. Two sets can reach the
threshold only if their *prefixes* (their first few shingles) overlap.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plantloss.llm import arrays
from plantloss.llm.execution import ColumnArrays
from plantloss.llm.words import Words

BUNDLE_SCHEMA = (
    "anchor long, linked boolean, members binary, shingles binary, n_members int, min_size long, max_size long, "
    "prefix array<struct<shingle long, reach long, indexed boolean>>"
)
_MEMBER_DTYPE = np.dtype(
    [(name, "<i8") for name in ("set_id", "size", "private", "group")]
)
_COLUMNS_PER_BATCH = 2048
_EDITION_SALT = 0x9E3779B97F4A7C15

_Number = TypeVar("_Number")


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in words (``shingle_words``) and the minimum Jaccard similarity (``threshold``) for two sets to match."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, which avoids rounding errors for pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    def is_enough(self, overlap: _Number, size_sum: _Number) -> _Number:
        """Return whether ``overlap`` meets the threshold for two sets of total size ``size_sum``. Accepts arrays or columns."""
        numerator, denominator = self.ratio
        return overlap * (numerator + denominator) >= size_sum * numerator

    def prefix_length(self, size: np.ndarray) -> np.ndarray:
        numerator, denominator = self.ratio
        return size * (denominator - numerator) // denominator + 1


@dataclass(frozen=True)
class ShingleAggregator:
    """Computes the document frequency of each shingle, then emits one row per document describing its shingle set.

    Identical sets have the same ``digest``, and sets with the same size and prefix have the same ``group``. ``anchor``
    is the minimum hash of a set's shared shingles, so similar sets usually have the same one. ``shingles`` holds the
    sorted shared shingles, or null if the prefix is entirely private. ``edition`` salts the shingle hashes so that sets
    from different editions do not overlap.
    """

    similarity: SimilarityConfig
    edition: int = 0
    schema = "doc_id long, size long, private long, digest binary, group long, anchor long, shingles binary"

    def report(self, block: pa.Table) -> tuple[np.ndarray, pa.Array]:
        hashes, _, shingles = self._sets(block["text"])
        doc_counts = np.bincount(shingles, minlength=len(hashes)).astype(np.uint32)
        return hashes, arrays.pack(doc_counts, np.arange(len(hashes) + 1))

    def tally(
        self, partials: np.ndarray, order: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        return np.minimum(
            arrays.segment_sums(
                partials.view(np.uint32)[order].astype(np.int64), offsets
            ),
            2**32 - 1,
        )

    def conclude(self, block: pa.Table, doc_freqs: np.ndarray) -> ColumnArrays:
        hashes, rows, shingles = self._sets(block["text"])
        sizes = np.bincount(rows, minlength=len(block))
        hash_pairs = np.stack([hashes, arrays.mix64(~hashes)], axis=1)
        digests = arrays.segment_sums(
            hash_pairs[shingles], arrays.lengths_to_offsets(sizes)
        )

        is_shared = doc_freqs[shingles] > 1
        n_private = sizes - np.bincount(rows[is_shared], minlength=len(block))
        n_shared_in_prefix = np.maximum(
            np.minimum(self.similarity.prefix_length(sizes), sizes) - n_private, 0
        )
        can_match = n_shared_in_prefix > 0
        rows, shingles = (
            values[is_shared & can_match[rows]] for values in (rows, shingles)
        )
        sorted_hashes = hashes[
            shingles[np.argsort(rows << 32 | doc_freqs[shingles], kind="stable")]
        ]
        offsets = arrays.lengths_to_offsets(can_match * (sizes - n_private))

        prefix_hashes = arrays.segment_sums(
            sorted_hashes[arrays.concat_ranges(offsets[:-1], n_shared_in_prefix)],
            arrays.lengths_to_offsets(n_shared_in_prefix),
        )
        anchors = np.zeros(len(block), np.uint64)
        anchors[can_match] = np.minimum.reduceat(sorted_hashes, offsets[:-1][can_match])
        return {
            "doc_id": block["doc_id"],
            "size": sizes,
            "private": n_private,
            "digest": arrays.pack(digests.ravel(), 2 * np.arange(len(block) + 1)),
            "group": (prefix_hashes + arrays.mix64(sizes.astype(np.uint64))).view(
                np.int64
            ),
            "anchor": anchors.view(np.int64),
            "shingles": pc.if_else(
                can_match, arrays.pack(sorted_hashes, offsets), None
            ),
        }

    def sizes(self, texts: pa.Array) -> ColumnArrays:
        return {"size": np.bincount(self._sets(texts)[1], minlength=len(texts))}

    def _sets(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct shingle hashes and the distinct (row, hash index) pairs, sorted by row and then hash."""
        words = Words.of(pc.ascii_lower(texts))
        windows, counts = words.windows(self.similarity.shingle_words, keep_short=True)
        hashes, shingles = np.unique(
            windows ^ np.uint64(self.edition * _EDITION_SALT % 2**64),
            return_inverse=True,
        )
        pairs = np.sort(arrays.segment_ids(counts) << 32 | shingles)
        pairs = pairs[arrays.run_offsets(pairs)[:-1]]
        return hashes, pairs >> 32, pairs & 0xFFFFFFFF


class Bundle(NamedTuple):
    """A size-limited batch of consecutive groups with the same anchor: its members and their concatenated shared shingles."""

    members: np.ndarray
    shingles: np.ndarray

    @classmethod
    def unpacked(cls, members: pa.Scalar, shingles: pa.Scalar) -> Bundle:
        return cls(
            np.frombuffer(members.as_buffer(), _MEMBER_DTYPE),
            np.frombuffer(shingles.as_buffer(), np.int64),
        )

    def shingles_of(
        self, member_indices: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected members' shared shingles up to position ``ends`` in each set, and the count per member."""
        starts = arrays.lengths_to_offsets(
            self.members["size"] - self.members["private"]
        )[member_indices]
        counts = ends - self.members["private"][member_indices]
        return self.shingles[arrays.concat_ranges(starts, counts)], counts


def bundle_sets(
    sets: pa.RecordBatch,
    similarity: SimilarityConfig,
    max_members: int,
    max_shingles: int,
) -> ColumnArrays:
    """Pack consecutive sets into ``BUNDLE_SCHEMA`` rows, each listing the prefix shingles of its members.

    A shingle's ``reach`` is the maximum number of shingles any member has from that shingle onward, an upper bound on
    an overlap that starts there. A shingle is ``indexed`` if that bound can meet the threshold against a set at least
    as large as the member.
    """
    members = np.empty(len(sets), _MEMBER_DTYPE)
    for name in _MEMBER_DTYPE.names:
        members[name] = sets[name].to_numpy()
    shingles, offsets = arrays.unpack(sets["shingles"], np.int64)
    sizes = members["size"]
    anchor_offsets = arrays.run_offsets(sets["anchor"].to_numpy())
    cum_weights = arrays.lengths_to_offsets(
        np.maximum(np.diff(offsets), max_shingles // max_members)
    )
    chunk_ids = (
        cum_weights[:-1]
        - np.repeat(cum_weights[anchor_offsets[:-1]], np.diff(anchor_offsets))
    ) // max_shingles
    bounds = np.union1d(anchor_offsets, arrays.run_offsets(chunk_ids))

    prefix, counts = Bundle(members, shingles).shingles_of(
        np.arange(len(sets)), similarity.prefix_length(sizes)
    )
    rows = arrays.segment_ids(counts)
    reach = sizes[rows] - arrays.concat_ranges(members["private"], counts)
    bundle_ids = arrays.segment_ids(np.diff(bounds))[rows]
    order = np.lexsort((prefix, bundle_ids))
    run_starts = np.union1d(
        arrays.run_offsets(prefix[order]), arrays.run_offsets(bundle_ids)
    )[:-1]
    entries = {
        "shingle": prefix[order][run_starts],
        "reach": np.maximum.reduceat(reach[order], run_starts),
        "indexed": np.logical_or.reduceat(
            similarity.is_enough(reach, 2 * sizes[rows])[order], run_starts
        ),
    }
    return {
        "anchor": sets["anchor"].take(bounds[:-1]),
        "linked": sets["linked"].take(bounds[:-1]),
        "members": arrays.pack(members, bounds),
        "shingles": arrays.pack(shingles, offsets[bounds]),
        "n_members": np.diff(bounds),
        "min_size": np.minimum.reduceat(sizes, bounds[:-1]),
        "max_size": np.maximum.reduceat(sizes, bounds[:-1]),
        "prefix": pa.ListArray.from_arrays(
            np.searchsorted(bundle_ids[run_starts], np.arange(len(bounds))),
            pa.record_batch(entries).to_struct_array(),
        ),
    }


def link_bundles(
    left: Bundle, right: Bundle, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges, at most one per set, with the same connected components as all similar pairs across the two bundles."""
    candidates = _candidate_members(left, right, similarity)
    rows = np.flatnonzero(candidates.any(axis=1))
    columns = np.flatnonzero(candidates.any(axis=0))
    left_sets = left.members[rows]
    right_sets = right.members[columns]
    overlaps = _intersection_sizes(
        left.shingles_of(rows, left_sets["size"]),
        right.shingles_of(columns, right_sets["size"]),
    )
    is_similar = similarity.is_enough(
        overlaps, left_sets["size"][:, None] + right_sets["size"]
    )
    return _spanning_links(
        left_sets["set_id"],
        right_sets["set_id"],
        is_similar & candidates[np.ix_(rows, columns)],
    )


def _candidate_members(
    left: Bundle, right: Bundle, similarity: SimilarityConfig
) -> np.ndarray:
    """Apply prefix, size and positional filters to one representative per group, and expand the mask to all members."""
    prefixes = []
    representatives = []
    group_indices = []
    for bundle in (left, right):
        _, first_indices, inverse = np.unique(
            bundle.members["group"], return_index=True, return_inverse=True
        )
        prefixes.append(
            bundle.shingles_of(
                first_indices,
                similarity.prefix_length(bundle.members["size"][first_indices]),
            )
        )
        representatives.append(bundle.members[first_indices])
        group_indices.append(inverse)
    left_reps, right_reps = representatives
    max_overlap = np.minimum.outer(
        left_reps["size"] - left_reps["private"],
        right_reps["size"] - right_reps["private"],
    )
    mask = (_intersection_sizes(*prefixes) > 0) & similarity.is_enough(
        max_overlap, left_reps["size"][:, None] + right_reps["size"]
    )
    return mask[np.ix_(*group_indices)]


def _intersection_sizes(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Compute the intersection size of each left set with each right set by multiplying incidence matrices."""
    distinct, columns = np.unique(
        np.concatenate([left[0], right[0]]), return_inverse=True
    )
    sides = np.split(columns, [len(left[0])])
    in_both = np.logical_and(
        *[np.bincount(side, minlength=len(distinct)) for side in sides]
    )
    matrices = [
        _iter_incidence_matrices(counts, side, in_both)
        for (_, counts), side in zip((left, right), sides)
    ]
    overlaps = np.zeros((len(left[1]), len(right[1])), np.int64)
    for left_matrix, right_matrix in zip(*matrices):
        overlaps += (left_matrix @ right_matrix.T).astype(np.int64)
    return overlaps


def _iter_incidence_matrices(
    counts: np.ndarray, columns: np.ndarray, column_mask: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the set-by-shingle incidence matrix for the shingles in ``column_mask``, in bounded batches of columns."""
    selected = column_mask[columns]
    rows = arrays.segment_ids(counts)[selected]
    columns = (np.cumsum(column_mask) - 1)[columns[selected]]
    total = int(column_mask.sum())
    for start in range(0, total, _COLUMNS_PER_BATCH):
        in_batch = columns // _COLUMNS_PER_BATCH == start // _COLUMNS_PER_BATCH
        matrix = np.zeros(
            (len(counts), min(_COLUMNS_PER_BATCH, total - start)), np.float32
        )
        matrix[rows[in_batch], columns[in_batch] - start] = 1
        yield matrix


def _spanning_links(
    left_ids: np.ndarray, right_ids: np.ndarray, adjacency: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each id to the minimum id in its connected component, excluding self-loops."""
    ids, nodes = np.unique(np.concatenate([left_ids, right_ids]), return_inverse=True)
    rows, columns = np.split(nodes, [len(left_ids)])
    labels = np.arange(len(ids))
    while True:
        prev_labels = labels.copy()
        np.minimum.at(
            labels,
            rows,
            np.where(adjacency, labels[columns], len(ids)).min(
                axis=1, initial=len(ids)
            ),
        )
        np.minimum.at(
            labels,
            columns,
            np.where(adjacency.T, labels[rows], len(ids)).min(axis=1, initial=len(ids)),
        )
        labels = labels[labels]
        if np.array_equal(labels, prev_labels):
            non_root = labels != np.arange(len(ids))
            return ids[non_root], ids[labels[non_root]]
