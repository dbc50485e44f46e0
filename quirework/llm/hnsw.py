"""A hierarchical navigable small-world (HNSW) index for inner-product search over one shard.

See Malkov and Yashunin, "Efficient and Robust Approximate Nearest Neighbor Search Using
Hierarchical Navigable Small World Graphs" (2018). Searches and inserts are batched so that they
can be vectorized with numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from quirework.llm.arrays import lengths_to_offsets, concat_ranges
from quirework.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

NO_NODE = -1
SEARCH_BATCH_SIZE = 256
EXPANSIONS_PER_STEP = 8
FLOATS_PER_CHUNK = 1 << 17


@dataclass(frozen=True)
class HnswGraph:
    """An HNSW graph. ``neighbours`` has one adjacency row per node per layer, bottom layer first.

    Layer ``i`` holds the first ``layer_sizes[i]`` vectors, which must be in random order. The top
    layer contains only node 0. Short rows are padded with ``NO_NODE``.
    """

    vectors: np.ndarray
    layer_sizes: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, links: int, beam: int) -> HnswGraph:
        """Connect each vector to ``links`` of its ``beam`` nearest neighbours.

        Each node keeps up to ``2 * links`` neighbours.
        """
        sizes = [len(vectors)]
        while sizes[-1] > 1:
            sizes.append(max(1, sizes[-1] // links))
        graph = cls(
            vectors,
            np.array(sizes),
            np.full((sum(sizes), 2 * links + 1), NO_NODE, "i4"),
        )
        inserted = 1
        for top_level in reversed(range(len(sizes))):
            while inserted < sizes[top_level]:
                stop = min(sizes[top_level], 2 * inserted, inserted + SEARCH_BATCH_SIZE)
                graph._insert(np.arange(inserted, stop), top_level, links, beam)
                inserted = stop
        # The last column links all nodes in a ring, so every node stays reachable after pruning.
        bottom = graph._layer(0)
        successors = np.roll(np.arange(len(vectors)), -1)
        bottom[:, -1] = np.where(
            (bottom == successors[:, None]).any(axis=1), NO_NODE, successors
        )
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the ``beam`` approximate nearest neighbours of each query, nearest first."""
        nearest = np.zeros((len(queries), 1), np.int64)
        for level in reversed(range(len(self.layer_sizes))):
            nearest = self._search_layer(level, queries, nearest, 1 if level else beam)
        return nearest

    def _layer(self, level: int) -> np.ndarray:
        start, stop = lengths_to_offsets(self.layer_sizes)[level : level + 2]
        return self.neighbours[start:stop]

    def _insert(self, nodes: np.ndarray, top_level: int, links: int, beam: int) -> None:
        queries = self.vectors[nodes]
        # The batch is not in the graph yet, so find neighbours within it by brute force.
        batch_scores = queries @ queries.T
        np.fill_diagonal(batch_scores, -np.inf)
        batch_nearest = nodes[
            np.argsort(-batch_scores, axis=1)[:, : min(links, len(nodes) - 1)]
        ]
        nearest = np.zeros((len(nodes), 1), np.int64)
        selected = {}
        for level in reversed(range(len(self.layer_sizes))):
            nearest = self._search_layer(
                level, queries, nearest, beam if level <= top_level else 1
            )
            if level <= top_level:
                selected[level] = self._diverse(
                    nodes, np.hstack([nearest, batch_nearest]), links
                )
        for level, neighbours in selected.items():
            self._link(self._layer(level)[:, :-1], nodes, neighbours)

    def _link(
        self, layer: np.ndarray, nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add bidirectional edges, pruning overflowing rows enough to leave spare capacity."""
        layer[nodes, : neighbours.shape[1]] = neighbours
        sources = np.repeat(nodes, neighbours.shape[1])
        targets = neighbours.ravel()
        is_new = (targets != NO_NODE) & (layer[targets] != sources[:, None]).all(axis=1)
        sources = sources[is_new]
        targets = targets[is_new]
        scores = _paired_inner_products(self.vectors, sources, self.vectors, targets)
        nearest_first = np.lexsort((-scores, targets))
        rows, counts = np.unique(targets, return_counts=True)
        max_degree = layer.shape[1]
        row = np.repeat(np.arange(len(rows)), counts)
        column = concat_ranges(max_degree, counts)
        in_bounds = column < 2 * max_degree
        merged = np.pad(layer[rows], ((0, 0), (0, max_degree)), constant_values=NO_NODE)
        merged[row[in_bounds], column[in_bounds]] = sources[nearest_first][in_bounds]
        merged = -np.sort(-merged, axis=1)
        overflows = merged[:, max_degree] != NO_NODE
        candidates = merged[overflows][:, (merged[overflows] != NO_NODE).any(axis=0)]
        pruned = self._diverse(
            rows[overflows], candidates, max_degree - max_degree // 8
        )
        merged[overflows] = NO_NODE
        merged[overflows, : pruned.shape[1]] = pruned
        layer[rows] = merged[:, :max_degree]

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select up to ``count`` neighbours per node with the HNSW diversity heuristic.

        Candidates closer to the node than to any already selected candidate take priority.
        """
        scores = self._nearness(self.vectors[nodes], candidates)
        order = np.argsort(-scores, axis=1)
        candidates, scores = (
            np.take_along_axis(x, order, 1) for x in (candidates, scores)
        )
        vectors = self.vectors[candidates]
        dominates = vectors @ vectors.transpose(0, 2, 1).copy() > scores[:, None, :]
        is_pruned = candidates == NO_NODE
        for rank in range(candidates.shape[1]):
            remaining = slice(rank + 1, None)
            is_pruned[:, remaining] |= (
                dominates[:, rank, remaining] & ~is_pruned[:, rank, None]
            )
        order = np.argsort(is_pruned, axis=1, kind="stable")
        return np.take_along_axis(candidates, order[:, :count], 1)

    def _search_layer(
        self, level: int, queries: np.ndarray, entries: np.ndarray, beam: int
    ) -> np.ndarray:
        """Run beam search on one layer until each query's top ``beam`` nodes are all expanded."""
        layer = self._layer(level)
        # ``NO_NODE`` indexes a trailing sentinel column, which is marked as visited up front.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, NO_NODE] = True
        rows = np.arange(len(queries))[:, None]
        visited[rows, entries] = True
        entries = np.pad(
            entries, ((0, 0), (0, beam - entries.shape[1])), constant_values=NO_NODE
        )
        best_keys = np.sort(
            _encode_sort_keys(self._nearness(queries, entries), entries), axis=1
        )
        while len(active := np.flatnonzero((best_keys & 1).any(axis=1))):
            keys, rows = best_keys[active], active[:, None]
            positions = np.argsort((keys & 1) == 0, axis=1, kind="stable")[
                :, :EXPANSIONS_PER_STEP
            ]
            expanded = np.take_along_axis(keys, positions, 1)
            np.put_along_axis(keys, positions, expanded & ~1, 1)
            candidates = []
            for key in expanded.T:
                neighbours = layer[_decode_node_ids(key)]
                neighbours[visited[rows, neighbours] | (key[:, None] & 1 == 0)] = (
                    NO_NODE
                )
                visited[rows, neighbours] = True
                candidates.append(neighbours)
            candidates = np.hstack(candidates)
            new_keys = _encode_sort_keys(
                self._nearness(queries[active], candidates), candidates
            )
            best_keys[active] = np.sort(np.hstack([keys, new_keys]), axis=1)[:, :beam]
        return _decode_node_ids(best_keys)

    def _nearness(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        scores = np.full(nodes.size, -np.inf, np.float32)
        valid = np.flatnonzero(nodes != NO_NODE)
        rows = valid // max(nodes.shape[1], 1)
        scores[valid] = _paired_inner_products(
            queries, rows, self.vectors, nodes.ravel()[valid]
        )
        return scores.reshape(nodes.shape)


def _paired_inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute inner products of row pairs, in chunks small enough to fit in the CPU cache."""
    products = np.empty(len(left_rows), np.float32)
    chunk_size = max(1, FLOATS_PER_CHUNK // left.shape[1])
    for start in range(0, len(products), chunk_size):
        chunk = slice(start, start + chunk_size)
        pair = left.take(left_rows[chunk], axis=0), right.take(
            right_rows[chunk], axis=0
        )
        products[chunk] = np.einsum("ij,ij->i", *pair)
    return products


def _encode_sort_keys(scores: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Pack scores and node ids into integer keys that sort nearest first.

    The lowest bit is set until the node is expanded.
    """
    bits = (-scores).view(np.int32)
    sortable_bits = bits ^ (bits >> 31 & 0x7FFFFFFF)
    return sortable_bits.astype(np.int64) << 32 | (
        (nodes + 1) << 1 | (nodes != NO_NODE)
    )


def _decode_node_ids(keys: np.ndarray) -> np.ndarray:
    return ((keys & 0xFFFFFFFF) >> 1) - 1
