"""Per-task cosine similarity computation between two bounded blocks of sparse unit vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quirework.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

CELLS_PER_SLAB = 1 << 19

# Dense multiplication is cheaper for terms that contribute to more than this fraction of cells.
DENSE_SHARE = 1 / 256

# Below this ratio of products to cells, sorting the products is cheaper than filling dense slabs.
SPARSE_SHARE = 1 / 32
PRODUCTS_PER_SORT = 1 << 18


class Tile:
    """A block of the similarity matrix between two tables of ``id``, ``terms`` and ``weights``.

    If ``right`` is omitted, ``left`` is compared with itself.
    """

    def __init__(self, left: pa.Table, right: pa.Table | None = None) -> None:
        self.is_square = right is None
        self.left = _sort_by_id(left)
        self.right = self.left if right is None else _sort_by_id(right)

    @cached_property
    def _codes(self) -> tuple[np.ndarray, ...]:
        """Dictionary-encoded left and right terms, followed by each side's count per code."""
        left, right = (
            side["terms"].combine_chunks().flatten() for side in (self.left, self.right)
        )
        encoded = pa.concat_arrays([left, right]).dictionary_encode()
        codes = np.split(encoded.indices.to_numpy(), [len(left)])
        return *codes, *(
            np.bincount(code, minlength=len(encoded.dictionary)) for code in codes
        )

    @property
    def is_sparse(self) -> bool:
        """Whether there are few enough term matches for ``sums`` to be faster than ``slabs``."""
        *_, left_counts, right_counts = self._codes
        return (
            left_counts @ right_counts
            < SPARSE_SHARE * self.left.num_rows * self.right.num_rows
        )

    def slabs(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the cosine matrix in slabs of consecutive rows, as ``(start_row, slab)``."""
        height = self.left.num_rows
        width = self.right.num_rows
        if not height or not width:
            return
        (row, left_weight), (column, right_weight) = _entries(self.left), _entries(
            self.right
        )
        left_code, right_code, left_counts, right_counts = self._codes

        is_dense = left_counts * right_counts > DENSE_SHARE * height * width
        left_dense = _build_dense_matrix(height, row, left_code, left_weight, is_dense)
        right_dense = _build_dense_matrix(
            width, column, right_code, right_weight, is_dense
        )

        term_order = _stable_argsort(right_code)
        column = column[term_order]
        right_weight = right_weight[term_order]
        posting_offsets = (np.cumsum(right_counts) - right_counts)[left_code]
        posting_counts = np.where(is_dense, 0, right_counts)[left_code]

        rows_per_slab = max(1, CELLS_PER_SLAB // width)
        for start_row in range(0, height, rows_per_slab):
            slab = left_dense[start_row : start_row + rows_per_slab] @ right_dense.T
            left_slice = slice(
                *np.searchsorted(row, [start_row, start_row + rows_per_slab])
            )
            repeats = posting_counts[left_slice]
            right_idx = _concat_ranges(posting_offsets[left_slice], repeats)
            cell_idx = (
                np.repeat((row[left_slice] - start_row) * width, repeats)
                + column[right_idx]
            )
            products = (
                np.repeat(left_weight[left_slice], repeats) * right_weight[right_idx]
            )
            np.add.at(slab.reshape(-1), cell_idx, products)
            yield start_row, np.minimum(slab, 1.0, out=slab)

    def sums(
        self, match_filter: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield rows, columns and cosines for cells with a shared term, skipping all other cells.

        ``match_filter``, if given, takes the left and right entry indices of the term matches
        and selects which ones to include.
        """
        (row, left_weight), (column, right_weight) = _entries(self.left), _entries(
            self.right
        )
        left_code, right_code, _, right_counts = self._codes
        term_order = _stable_argsort(right_code)
        width = self.right.num_rows
        posting_offsets = (np.cumsum(right_counts) - right_counts)[left_code]
        posting_counts = right_counts[left_code]

        batch_ids = (np.cumsum(np.bincount(row, posting_counts)) // PRODUCTS_PER_SORT)[
            row
        ]
        for batch in np.split(
            np.arange(len(row)), np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            left_idx = np.repeat(batch, posting_counts[batch])
            right_idx = term_order[
                _concat_ranges(posting_offsets[batch], posting_counts[batch])
            ]
            if match_filter is not None:
                selected = match_filter(left_idx, right_idx)
                left_idx = left_idx[selected]
                right_idx = right_idx[selected]
            cells, cell_idx = np.unique(
                row[left_idx] * width + column[right_idx], return_inverse=True
            )
            totals = np.bincount(
                cell_idx, left_weight[left_idx] * right_weight[right_idx]
            )
            yield *np.divmod(cells, width), np.minimum(totals, 1.0)

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield left rows, right rows and cosines for the distinct pairs that share a term."""
        for start_row, slab in self.slabs():
            rows, columns = np.nonzero(
                np.triu(slab, start_row + 1) if self.is_square else slab
            )
            yield rows + start_row, columns, slab[rows, columns]


def _sort_by_id(vectors: pa.Table) -> pa.Table:
    order = pc.sort_indices(vectors["id"]).to_numpy()
    return (
        vectors if np.array_equal(order, np.arange(len(order))) else vectors.take(order)
    )


def _entries(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    weights = vectors["weights"].combine_chunks()
    return pc.list_parent_indices(weights).to_numpy(), weights.flatten().to_numpy()


def _stable_argsort(codes: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort``, packing each code's index into the low bits for speed."""
    return np.sort(codes.astype(np.int64) << 32 | np.arange(len(codes))) & 0xFFFFFFFF


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    indices = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    indices += np.arange(len(indices))
    return indices


def _build_dense_matrix(
    height: int,
    row: np.ndarray,
    code: np.ndarray,
    weight: np.ndarray,
    is_dense: np.ndarray,
) -> np.ndarray:
    mask = is_dense[code]
    matrix = np.zeros((height, np.count_nonzero(is_dense)))
    cell_idx = row[mask] * matrix.shape[1] + (np.cumsum(is_dense) - 1)[code[mask]]
    np.add.at(matrix.reshape(-1), cell_idx, weight[mask])
    return matrix
