"""Multi-pattern approximate string matching using a q-gram filter and banded alignment.

A passage of m characters that matches with at most k edits shares at least m + 1 - q(k + 1)
q-grams with the text, all within k + 1 adjacent diagonals of the alignment matrix. Each q-gram of
an item is indexed once, and hits are counted in a sliding window along each diagonal band. Only
regions that reach the threshold are locally aligned, with no false negatives. See Rasmussen, Stoye
and Myers, "Efficient q-Gram Filters for Finding All Epsilon-Matches over a Given Length" (2006).
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from quirework.llm.arrays import lengths_to_offsets, concat_ranges
from quirework.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

SPACE = ord(" ")

# Separator between texts; never matches a character in a passage.
WALL = 0

CHARACTERS_PER_STEP = 1 << 17
HITS_PER_STEP = 1 << 21
BANDS_PER_STEP = 1 << 12

_MULTIPLIER = np.uint32(0x9E3779B1)

_ROW_BITS = 32
_ROW_MASK = (1 << _ROW_BITS) - 1


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds for matching an item, ignoring case and punctuation.

    A passage is any substring of an item with at least ``passage_chars`` characters, or the whole
    item if it is shorter. The default is the length of thirteen short words. An item matches
    where one of its passages matches with at most ``error_rate`` edits per character.
    Items shorter than ``min_chars`` would match by chance, so they are never reported.
    """

    passage_chars: int = 50
    error_rate: float = 0.1
    q: int = 8
    min_chars: int = 24

    def __post_init__(self) -> None:
        if (
            self.q * self.error_rate >= 1
            or not self.q <= self.min_chars <= self.passage_chars
        ):
            raise ValueError(
                "Needs q * error_rate < 1 and q <= min_chars <= passage_chars"
            )

    def edits_allowed(self, length: int) -> int:
        """Return a passage's maximum edit distance, capped to leave at least one q-gram intact."""
        return min(math.floor(self.error_rate * length + 1e-9), length // self.q - 1)

    def grams_needed(self, item_length: int) -> int:
        """Return the minimum number of intact q-grams in any match of an item of this length."""
        lengths = range(
            min(item_length, self.passage_chars), min(item_length, self.reach) + 1
        )
        return min(n + 1 - self.q * (self.edits_allowed(n) + 1) for n in lengths)

    @property
    def reach(self) -> int:
        """The maximum passage length that needs to be checked.

        A longer passage splits into two, at least one of which has an equal or lower error rate.
        """
        return 2 * self.passage_chars - 1


@dataclass(frozen=True)
class Matches:
    """The best match of each item in each text, sorted by text and item."""

    texts: np.ndarray
    items: np.ndarray
    edits: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _build_casefold_table() -> np.ndarray:
    """Build a lookup table that casefolds alphanumerics and maps other code points to a space."""
    table = np.full(sys.maxunicode + 1, SPACE, np.uint32)
    codes = np.flatnonzero(
        np.strings.isalnum(np.arange(len(table), dtype="<u4").view("<U1"))
    )
    table[codes] = [ord(chr(code).casefold()[0]) for code in codes.tolist()]
    return table


def _hash_qgrams(symbols: np.ndarray, q: int, num_bits: int) -> np.ndarray:
    hashes = np.zeros(max(len(symbols) - q + 1, 0), np.uint32)
    for offset in range(q):
        hashes += symbols[offset : offset + len(hashes)]
        hashes *= _MULTIPLIER
    return hashes >> (32 - num_bits)


def _merge_intervals(intervals: np.ndarray) -> np.ndarray:
    """Merge overlapping intervals, given as a row of starts and a row of ends."""
    starts, ends = np.sort(intervals, axis=1)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return np.stack([starts[is_boundary[:-1]], ends[is_boundary[1:]]])


class PassageIndex:
    """A q-gram index over items whose concatenated symbols form the rows of one alignment matrix.

    A coordinate in a diagonal band is packed into one integer: band in the high bits, row in the low.
    """

    def __init__(
        self, items: Sequence[str], tolerance: MatchTolerance = MatchTolerance()
    ) -> None:
        self._q = tolerance.q
        self._reach = tolerance.reach
        self._passage_chars = tolerance.passage_chars
        self._folding = _build_casefold_table()
        self._budgets = np.array(
            [tolerance.edits_allowed(n) for n in range(self._reach + 1)]
        )
        self._most_edits = tolerance.edits_allowed(self._reach)
        self._length_for_edits = np.searchsorted(
            self._budgets, np.arange(self._most_edits + 1)
        )
        self._bin_bits = max(self._most_edits - 1, 1).bit_length()

        self._rows, source_offsets, item_starts, item_ends = self._folded(items)
        alnum_rows = np.flatnonzero(self._rows > SPACE)
        starts, ends = np.searchsorted(
            source_offsets[alnum_rows], [item_starts, item_ends]
        )
        non_empty = np.flatnonzero(starts < ends)
        spans = np.stack(
            [
                non_empty,
                alnum_rows[starts[non_empty]],
                alnum_rows[ends[non_empty] - 1] + 1,
            ]
        )
        spans = spans[:, spans[2] - spans[1] >= tolerance.min_chars]
        self._items, self._tops, self._bottoms = spans
        lengths = self._bottoms - self._tops
        self._shortest = np.minimum(lengths, tolerance.passage_chars)
        self._needed = np.array(
            [tolerance.grams_needed(n) for n in lengths.tolist()], np.int64
        )

        rows = concat_ranges(self._tops, lengths - self._q + 1)
        self._slot_bits = len(rows).bit_length() + 3
        slots = self._slots(self._rows)[rows]
        slot_counts = np.bincount(slots, minlength=1 << self._slot_bits)
        self._occupied = slot_counts > 0
        self._bounds = lengths_to_offsets(slot_counts).astype(np.int32)
        self._entries = rows[np.argsort(slots)]
        self._half_q = (self._q + 1) // 2
        self._half_grams = _hash_qgrams(self._rows, self._half_q, 16).astype(np.uint16)

    def search(self, texts: Sequence[str]) -> Matches:
        """Search the full texts for the items. Spans are character offsets in the original text."""
        symbols, source_offsets, text_starts, text_ends = self._folded(texts)
        alignments = [np.empty((5, 0), np.int64)]
        for regions in self._promising_parts(symbols):
            alignments.append(self._aligned(symbols, *regions))
        items, edits, neg_lengths, starts, ends = np.concatenate(alignments, axis=1)

        text_idx = (
            np.searchsorted(text_starts, source_offsets[(starts + ends) // 2], "right")
            - 1
        )
        starts = np.maximum(source_offsets[starts] - text_starts[text_idx], 0)
        ends = (
            np.minimum(source_offsets[ends - 1] + 1, text_ends[text_idx])
            - text_starts[text_idx]
        )
        matches = np.unique(
            np.stack([text_idx, items, edits, neg_lengths, starts, ends]), axis=1
        )
        best = matches[:, np.diff(matches[:2], prepend=-1).any(axis=0)]
        return Matches(*np.delete(best, 3, axis=0))

    def _folded(self, texts: Sequence[str]) -> tuple[np.ndarray, ...]:
        """Normalise the texts and concatenate them with separators that no match can cross.

        Return the symbols, their offsets before normalisation, and each text's start and end.
        """
        sep_length = self._most_edits + 1
        joined = (" " * sep_length).join(["", *texts, ""])
        symbols = self._folding.take(np.frombuffer(joined.encode("utf-32-le"), "<u4"))
        sep_offsets = lengths_to_offsets(
            np.array([len(text) + sep_length for text in texts], np.int64)
        )
        symbols[concat_ranges(sep_offsets, np.full(len(sep_offsets), sep_length))] = (
            WALL
        )
        keep_mask = symbols != SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        source_offsets = np.flatnonzero(keep_mask)
        return (
            symbols.take(source_offsets),
            source_offsets,
            sep_offsets[:-1] + sep_length,
            sep_offsets[1:],
        )

    def _slots(self, symbols: np.ndarray) -> np.ndarray:
        return _hash_qgrams(symbols, self._q, self._slot_bits).astype(np.intp)

    def _items_at(self, coords: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._tops, coords & _ROW_MASK, "right") - 1

    def _corners(self, coords: np.ndarray) -> np.ndarray:
        """Convert each coordinate to its text offset on the first diagonal of its band."""
        return (coords >> _ROW_BITS << self._bin_bits) + (coords & _ROW_MASK)

    def _promising_parts(self, symbols: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the band regions that pass the filter, longest first, in bounded batches."""
        regions = [np.empty((2, 0), np.int64)]
        for start in range(0, len(symbols), CHARACTERS_PER_STEP):
            regions.extend(self._count_bands(symbols, start, CHARACTERS_PER_STEP))
        regions = _merge_intervals(np.concatenate(regions, axis=1))
        regions = regions[:, np.argsort(regions[0] - regions[1])]
        regions = regions[:, self._pass_recount(symbols, *regions)]
        for start in range(0, regions.shape[1], BANDS_PER_STEP):
            yield regions[:, start : start + BANDS_PER_STEP]

    def _count_bands(
        self, symbols: np.ndarray, start: int, length: int
    ) -> Iterator[np.ndarray]:
        """Yield band regions covering every match that begins in ``[start, start + length)``."""
        overlap = self._reach + self._most_edits
        slots = self._slots(symbols[start : start + length + overlap])
        positions = np.flatnonzero(self._occupied.take(slots))
        slots = slots.take(positions)
        entry_starts = self._bounds.take(slots)
        hit_counts = self._bounds.take(slots + 1) - entry_starts
        if hit_counts.sum() > HITS_PER_STEP and length > overlap:
            yield from self._count_bands(symbols, start, length // 2)
            yield from self._count_bands(
                symbols, start + length // 2, length - length // 2
            )
            return
        rows = self._entries.take(concat_ranges(entry_starts, hit_counts))
        bins = (np.repeat(positions + start, hit_counts) - rows) >> self._bin_bits
        # A band spans two adjacent bins, so the overlap covers an alignment's maximum drift.
        coords = bins << _ROW_BITS | rows
        bin_stride = 1 << _ROW_BITS
        yield self._dense_parts(np.sort(coords & ~bin_stride))
        yield self._dense_parts(np.sort((coords - bin_stride) | bin_stride))

    def _dense_parts(self, hits: np.ndarray) -> np.ndarray:
        """Return the regions where a window of the sorted hits reaches the q-gram threshold."""
        span = self._reach - self._q
        lookahead = hits[self._needed.min(initial=self._reach) - 1 :]
        first_idx = np.flatnonzero(lookahead - hits[: len(lookahead)] <= span)
        items = self._items_at(hits[first_idx])
        last_idx = first_idx + self._needed[items] - 1
        first_hits = hits[first_idx]
        last_hits = hits.take(last_idx, mode="clip")
        band = first_hits & ~_ROW_MASK
        starts = np.maximum(last_hits - span, band + self._tops[items])
        ends = np.minimum(first_hits + self._reach, band + self._bottoms[items])
        return _merge_intervals(
            np.stack([starts, ends])[
                :, (last_idx < len(hits)) & (last_hits + self._q <= ends)
            ]
        )

    def _pass_recount(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Check whether each region also reaches the threshold for half-length q-grams.

        True matches always pass. A single shared word does not, even if it has enough q-grams.
        """
        q = self._half_q
        width = 2 << self._bin_bits
        heights = ends - starts
        padding = heights.max(initial=0) + width
        text_hashes = np.pad(_hash_qgrams(symbols, q, 16).astype(np.uint16), padding)
        item_hashes = np.pad(self._half_grams, (0, padding))
        min_lengths = self._shortest[self._items_at(starts)]
        passed = np.zeros(len(starts), bool)
        batch_start = 0
        while batch_start < len(starts):
            size = heights[batch_start] + width
            batch = slice(batch_start, batch_start + CHARACTERS_PER_STEP // size + 1)
            text_windows = sliding_window_view(text_hashes, size)[
                self._corners(starts[batch]) + padding
            ].ravel()
            item_windows = sliding_window_view(item_hashes, size)[
                starts[batch] & _ROW_MASK
            ].ravel()[:-width]
            has_hit = np.zeros(len(text_windows), bool)
            for diagonal in range(width):
                has_hit[1 : 1 - width] |= (
                    text_windows[diagonal : diagonal - width] == item_windows
                )
            prefix_sums = has_hit.cumsum(dtype=np.int32).reshape(-1, size)
            passed[batch] = self._reach_count(prefix_sums, min_lengths[batch], q)
            batch_start = batch.stop
        return passed

    def _reach_count(
        self, prefix_sums: np.ndarray, min_lengths: np.ndarray, q: int
    ) -> np.ndarray:
        """Check each region against the threshold, given its running count of rows with a hit."""
        passed = min_lengths < self._passage_chars
        for length in np.unique(
            np.maximum(self._length_for_edits, self._passage_chars)
        ).tolist():
            num_grams = length - q + 1
            max_hits = (prefix_sums[:, num_grams:] - prefix_sums[:, :-num_grams]).max(
                axis=1, initial=0
            )
            passed |= max_hits >= num_grams - q * self._budgets[length]
        min_hits = min_lengths + 1 - q * (self._budgets[min_lengths] + 1)
        return passed & (prefix_sums[:, -1] - prefix_sums[:, 0] >= min_hits)

    def _aligned(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return item, edits, negated length, start and end of each region's best match, if any.

        The dynamic programming table has a cell per edit count and diagonal. Each stores the start
        of the longest alignment ending there, encoded as ``row * width + diagonal``.
        """
        width = 2 << self._bin_bits
        heights = ends - starts
        start_rows = starts & _ROW_MASK
        items = self._items_at(starts)
        text_offsets = self._corners(starts)
        min_lengths = np.maximum(self._length_for_edits[:, None], self._shortest[items])
        diagonals = np.arange(
            width, dtype=np.min_scalar_type((heights[0] + 1) * width)
        )[:, None]
        cells = np.tile(diagonals, (self._most_edits + 1, 1, len(starts)))
        best = np.full((4, len(starts)), self._most_edits + 1)
        for row in range(1, heights[0] + 1):
            num_active = np.count_nonzero(heights >= row)
            text_symbols = symbols.take(
                text_offsets[:num_active] + (row - 1) + diagonals, mode="clip"
            )
            is_mismatch = text_symbols != self._rows.take(
                start_rows[:num_active] + (row - 1)
            )
            cells = self._next_row(
                cells[..., :num_active], is_mismatch * (diagonals + row * width)
            )
            earliest_starts = cells.min(axis=1)
            long_enough = row - earliest_starts // width >= min_lengths[:, :num_active]
            region_idx = np.flatnonzero(long_enough.any(axis=0))
            edits = long_enough[:, region_idx].argmax(axis=0)
            first_row, first_diag = np.divmod(
                earliest_starts[edits, region_idx].astype(np.int64), width
            )
            last_diag = cells[edits, :, region_idx].argmin(axis=1)
            offset = text_offsets[region_idx]
            candidates = np.stack(
                [
                    edits,
                    first_row - row,
                    offset + first_row + first_diag,
                    offset + row + last_diag,
                ]
            )
            delta = candidates - best[:, region_idx]
            is_better = (
                delta[(delta != 0).argmax(axis=0), np.arange(len(region_idx))] < 0
            )
            best[:, region_idx[is_better]] = candidates[:, is_better]
        return np.vstack([self._items[items], best])[:, best[0] <= self._most_edits]

    def _next_row(self, cells: np.ndarray, restarts: np.ndarray) -> np.ndarray:
        """Advance one row using match (or restart), substitution, deletion and insertion."""
        next_cells = np.maximum(cells, restarts)
        np.minimum(next_cells[1:], cells[:-1], out=next_cells[1:])
        np.minimum(next_cells[1:, :-1], cells[:-1, 1:], out=next_cells[1:, :-1])
        for prev_level, level in zip(next_cells, next_cells[1:]):
            np.minimum(level[1:], prev_level[:-1], out=level[1:])
        return next_cells
