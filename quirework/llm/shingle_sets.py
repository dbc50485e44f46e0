"""Task-local word shingle sets: MinHash signatures and exact Jaccard similarity between blocks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quirework.llm.arrays import (
    slice_by_size,
    lengths_to_offsets,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
    sum_segments,
)
from quirework.llm.words import Words
from quirework.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Each position in a MinHash signature holds a 16-bit hash of one shingle sampled from the set.
SIGNATURE_PLACES = 128
SIGNATURE_TYPE = np.dtype("<u2")

SHINGLES_PER_STEP = 1 << 16
PAIRS_PER_STEP = 1 << 21
DENSE_CELLS_PER_STEP = 1 << 22

# Shingles shared by more than 1 / DENSE_PAIR_SHARE of pairs are counted by a dense matrix product.
DENSE_PAIR_SHARE = 500

_ORDERS = mix64(np.arange(SIGNATURE_PLACES)).astype(np.uint32) | 1


@dataclass(frozen=True)
class ShingleSets:
    """The distinct 64-bit shingle hashes of each text, stored as a flat array with set offsets."""

    members: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> ShingleSets:
        hashes, offsets = Words(pc.utf8_lower(texts)).shingles(shingle_size)
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        return cls(
            hashes[is_first[:-1]],
            lengths_to_offsets(sum_segments(is_first[:-1], offsets)),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each set."""
        return sum_segments(self.members.view(np.int64), self.bounds)

    def signatures(self) -> np.ndarray:
        """Return MinHash signatures, one row per set.

        Two sets match at a given position with probability equal to their Jaccard similarity.
        """
        signatures = np.zeros((len(self.sizes), SIGNATURE_PLACES), SIGNATURE_TYPE)
        non_empty_ids = np.flatnonzero(self.sizes)
        for chunk in slice_by_size(self.sizes[non_empty_ids], SHINGLES_PER_STEP):
            set_ids = non_empty_ids[chunk]
            starts = self.bounds[set_ids]
            hashes = self.members[starts[0] : self.bounds[set_ids[-1] + 1]].astype(
                np.uint32
            )
            min_hashes = [
                np.minimum.reduceat(hashes * multiplier, starts - starts[0])
                for multiplier in _ORDERS
            ]
            signatures[set_ids] = mix64(np.array(min_hashes)).T.astype(SIGNATURE_TYPE)
        return signatures

    def likeness_to_majority(self) -> tuple[int, np.ndarray]:
        """Return the majority set's fingerprint and each set's Jaccard similarity to that set.

        The majority set contains the shingles that occur in more than half of the sets.
        """
        unique_hashes, shingle_ids = np.unique(
            self.members.view(np.int64), return_inverse=True
        )
        is_majority = 2 * np.bincount(shingle_ids) > len(self.sizes)
        overlap = sum_segments(is_majority[shingle_ids], self.bounds)
        return int(unique_hashes[is_majority].sum()), overlap / (
            self.sizes + is_majority.sum() - overlap
        )

    def similarities(self, left: slice, right: slice) -> np.ndarray:
        """Return the pairwise Jaccard similarities between the ``left`` and ``right`` sets."""
        unique_hashes, shingle_ids = np.unique(self.members, return_inverse=True)
        left_index, right_index = (
            _InvertedIndex(self, side, shingle_ids, len(unique_hashes))
            for side in (left, right)
        )
        overlap = np.zeros((left_index.sets, right_index.sets))
        pair_counts = left_index.counts * right_index.counts
        is_dense = pair_counts * DENSE_PAIR_SHARE > overlap.size

        dense_ids = np.flatnonzero(is_dense)
        chunk_size = max(1, DENSE_CELLS_PER_STEP // max(overlap.shape))
        for start in range(0, len(dense_ids), chunk_size):
            chunk_ids = dense_ids[start : start + chunk_size]
            overlap += left_index.indicators(chunk_ids).T @ right_index.indicators(
                chunk_ids
            )

        sparse_ids = np.flatnonzero(~is_dense & (pair_counts > 0))
        for chunk in slice_by_size(pair_counts[sparse_ids], PAIRS_PER_STEP):
            repeated_ids = np.repeat(
                sparse_ids[chunk], left_index.counts[sparse_ids[chunk]]
            )
            rows = np.repeat(
                left_index.of(sparse_ids[chunk]), right_index.counts[repeated_ids]
            )
            cell_counts = np.bincount(
                rows * right_index.sets + right_index.of(repeated_ids),
                minlength=overlap.size,
            )
            overlap += cell_counts.reshape(overlap.shape)
        return overlap / (self.sizes[left, None] + self.sizes[right] - overlap)


class _InvertedIndex:
    """Maps each shingle id to the sets that contain it, for one side of a comparison."""

    def __init__(
        self, sets: ShingleSets, side: slice, shingle_ids: np.ndarray, n_distinct: int
    ) -> None:
        offsets = sets.bounds[side.start : side.stop + 1]
        side_shingle_ids = shingle_ids[offsets[0] : offsets[-1]]
        self.sets = len(offsets) - 1
        self.counts = np.bincount(side_shingle_ids, minlength=n_distinct)
        self._starts = lengths_to_offsets(self.counts)
        self._holders = offsets_to_segment_ids(offsets)[np.argsort(side_shingle_ids)]

    def of(self, shingle_ids: np.ndarray) -> np.ndarray:
        return self._holders[
            concat_ranges(self._starts[shingle_ids], self.counts[shingle_ids])
        ]

    def indicators(self, shingle_ids: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(shingle_ids), self.sets), np.float32)
        matrix[
            offsets_to_segment_ids(lengths_to_offsets(self.counts[shingle_ids])),
            self.of(shingle_ids),
        ] = 1
        return matrix
