"""Vectorized word tokenization and hashing, without allocating a string per word."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quirework.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
)
from quirework.llm.batches import flatten_binary_array
from quirework.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Word separators: ASCII whitespace, and all non-alphanumeric ASCII bytes.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# A feature id is the high bits of a hash, so it can be packed with its text index into 64 bits.
FEATURE_BITS = 40

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """A tokenized batch of texts, where a word is a maximal run of bytes not in ``separators``.

    ``bounds`` holds each text's word offsets, and ``byte_bounds`` its byte offsets into ``data``.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE) -> None:
        space_terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        self.data, self.byte_bounds = flatten_binary_array(space_terminated)
        padded = self.data.tobytes() + b" " * 8
        word_mask = padded.translate(
            bytes(code not in separators for code in range(256))
        )
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(word_mask, bool), prepend=False)
        )
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.lengths = self.ends - self.starts
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.per_text = np.diff(self.bounds)
        self._eight_bytes_at = np.ndarray(
            len(self.data) + 1, "<u8", padded, strides=(1,)
        )

    @cached_property
    def texts(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_segment_ids(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all its bytes."""
        hashes = mix64(self.prefixes(8) + self.lengths.view(np.uint64) * GOLDEN_GAMMA)
        long_words = np.flatnonzero(self.lengths > 8)
        num_extra_chunks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, num_extra_chunks)
        offsets = 8 * concat_ranges(1, num_extra_chunks)
        chunks = self._packed(
            self.starts[word_indices] + offsets, self.lengths[word_indices] - offsets
        )
        hashes[long_words] += np.add.reduceat(
            mix64(chunks ^ mix64(offsets)), lengths_to_offsets(num_extra_chunks)[:-1]
        )
        return hashes

    def prefixes(self, num_bytes: int) -> np.ndarray:
        """Pack the first ``num_bytes`` bytes of each word, at most eight, into an integer."""
        return self._packed(self.starts, np.minimum(self.lengths, num_bytes))

    def suffixes(self, num_bytes: int) -> np.ndarray:
        """Pack the last ``num_bytes`` bytes of each word, at most eight, into an integer."""
        suffix_lengths = np.minimum(self.lengths, num_bytes)
        return self._packed(self.ends - suffix_lengths, suffix_lengths)

    def shingles(self, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``shingle_size``-word shingles and each text's offsets into them.

        A shorter text yields one shingle of all its words, and a text without words yields none.
        """
        counts = np.maximum(self.per_text - shingle_size + 1, self.per_text > 0)
        padded_hashes = np.zeros(
            len(self.hashes) + shingle_size * (len(counts) + 1), np.uint64
        )
        text_starts = self.bounds[:-1] + shingle_size * np.arange(len(counts))
        padded_hashes[concat_ranges(text_starts, self.per_text)] = self.hashes
        rolling_hashes = np.zeros(len(padded_hashes) - shingle_size, np.uint64)
        for offset in range(shingle_size):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded_hashes[offset : offset + len(rolling_hashes)]
        return mix64(
            rolling_hashes[concat_ranges(text_starts, counts)]
        ), lengths_to_offsets(counts)

    def _packed(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._eight_bytes_at[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def count_features(
    text_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text indices, feature ids and counts for each distinct (text, feature) pair, sorted."""
    keys = text_indices.astype(np.uint64) << FEATURE_BITS | hashes >> (
        64 - FEATURE_BITS
    )
    keys, counts = np.unique(keys.view(np.int64), return_counts=True)
    return keys >> FEATURE_BITS, keys & ((1 << FEATURE_BITS) - 1), counts
