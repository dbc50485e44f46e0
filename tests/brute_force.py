"""Brute-force Python reference implementations, written for clarity rather than speed."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from functools import cache, cached_property

import numpy as np

from quirework.functions.text import END_MARKER, START_MARKER
from tests.archives import read_rows


def terms(text: str | None, stop_words: set[str]) -> list[str]:
    _, _, after_marker = (text or "").partition(START_MARKER)
    body = after_marker.split("\n", 1)[1] if "\n" in after_marker else text or ""
    tokens = re.findall("[a-z]+", body.partition(END_MARKER)[0].lower())
    return [token for token in tokens if len(token) >= 3 and token not in stop_words]


class Corpus:
    """An archive's books with term counts, TF-IDF vectors and pairwise cosine similarities."""

    def __init__(self, folder: str) -> None:
        stop_words = {word for (word,) in read_rows(folder, "stop_words")}
        self.texts = dict(read_rows(folder, "ebooks"))
        self.counts = {
            name: Counter(terms(text, stop_words)) for name, text in self.texts.items()
        }
        self.names = sorted(name for name, counts in self.counts.items() if counts)
        self.index = {name: position for position, name in enumerate(self.names)}

    @cached_property
    def vectors(self) -> dict[str, dict[str, float]]:
        doc_freq = Counter(word for counts in self.counts.values() for word in counts)
        vectors = {}
        for name in self.names:
            weights = {
                word: count
                * (math.log((len(self.texts) + 1) / (doc_freq[word] + 1)) + 1)
                for word, count in self.counts[name].items()
            }
            top_terms = sorted(
                weights.items(), key=lambda entry: (-entry[1], entry[0])
            )[:200]
            norm = math.hypot(*(weight for _, weight in top_terms))
            vectors[name] = {word: weight / norm for word, weight in top_terms}
        return vectors

    @cached_property
    def cosines(self) -> np.ndarray:
        inverted_index = defaultdict(dict)
        for name, vector in self.vectors.items():
            for word, weight in vector.items():
                inverted_index[word][self.index[name]] = weight
        matrix = np.zeros((len(self.names), len(self.names)))
        for postings in inverted_index.values():
            rows = list(postings)
            weights = list(postings.values())
            matrix[np.ix_(rows, rows)] += np.outer(weights, weights)
        return matrix

    def cosine(self, left: str, right: str) -> float:
        return float(self.cosines[self.index[left], self.index[right]])

    def nearest(self, name: str, k: int = 5) -> list[str]:
        scores = self.cosines[self.index[name]]
        ranked = (
            self.names[i]
            for i in np.argsort(-scores.round(6), kind="stable")
            if scores[i] > 0
        )
        return [neighbour for neighbour in ranked if neighbour != name][:k]

    def nearest_links(self) -> dict[str, set[str]]:
        return build_undirected_graph(
            (name, neighbour) for name in self.names for neighbour in self.nearest(name)
        )


@cache
def corpus(folder: str) -> Corpus:
    return Corpus(folder)


def build_undirected_graph(edges: Iterable[tuple[str, str]]) -> dict[str, set[str]]:
    graph = defaultdict(set)
    for src, dst in edges:
        graph[src].add(dst)
        graph[dst].add(src)
    return graph


def shortest_path_lengths(graph: dict[str, set[str]], source: str) -> dict[str, int]:
    distances, queue = {source: 0}, [source]
    for vertex in queue:
        for neighbour in graph[vertex] - distances.keys():
            distances[neighbour] = distances[vertex] + 1
            queue.append(neighbour)
    return distances


def pagerank(
    vertices: list[str], weights: dict[tuple[str, str], float]
) -> dict[str, float]:
    """Solve PageRank as a linear system. Dangling vertices distribute their score uniformly."""
    n = len(vertices)
    transitions = np.zeros((n, n))
    for (src, dst), weight in weights.items():
        transitions[vertices.index(dst), vertices.index(src)] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    scores = np.linalg.solve(
        np.eye(n) - 0.85 * transitions / transitions.sum(axis=0), np.full(n, 0.15 / n)
    )
    return dict(zip(vertices, scores.tolist()))
