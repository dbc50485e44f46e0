"""Detects benchmark contamination in documents by exact or approximate matching.

The benchmark is indexed in blocks of bounded size. Each block takes one pass over the corpus,
without shuffling any text. ``MatchTolerance`` defines what counts as a match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    flatten,
    length,
    lit,
    pmod,
    size,
    sort_array,
    when,
    xxhash64,
)

from quirework.llm.batches import filter_texts, to_list_array, map_texts, sanitized_text
from quirework.llm.qgrams import PassageIndex, MatchTolerance
from quirework.scratch import materialize
from quirework.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

BENCHMARK_CHARS_PER_PASS = 1_000_000
MATCH_FIELDS = ("item_id", "edits", "start", "end")


class Benchmark:
    """Benchmark items (``item_id``, ``text``) to exclude from the training data.

    Null, empty and very short items never match, and null or empty documents are clean. Items are
    deduplicated and hash-partitioned into blocks of roughly ``chars_per_pass`` characters.
    """

    def __init__(
        self,
        items: DataFrame,
        tolerance: MatchTolerance = MatchTolerance(),
        chars_per_pass: int = BENCHMARK_CHARS_PER_PASS,
    ) -> None:
        self._items = items.select("item_id", sanitized_text()).distinct()
        self._tolerance = tolerance
        (total_chars,) = self._items.agg(F.sum(length("text"))).first()
        self._passes = max(1, math.ceil((total_chars or 0) / chars_per_pass))

    def find_in(self, documents: DataFrame) -> DataFrame:
        """Return a ``contaminated`` flag and the ``matches`` for each ``doc_id``.

        A match is the passage with the fewest ``edits`` for an ``item_id``. Ties go to the longest
        passage, then the earliest. ``start`` and ``end`` are its zero-based character offsets, with
        ``end`` exclusive. Rows with the same id, including null, are aggregated together.
        """
        id_type = self._items.schema["item_id"].dataType.simpleString()
        schema = f"matches array<struct<item_id: {id_type}, edits: long, start: long, end: long>>"
        pass_results = [
            materialize(
                map_texts(documents, partial(_matches, ids, index), schema), "matches"
            )
            for ids, index in self._blocks()
        ]
        matches = collect_set(when(size("matches") > 0, col("matches")))
        merged = reduce(lambda left, right: left.union(right), pass_results).groupBy(
            "doc_id"
        )
        merged = merged.agg(
            sort_array(array_distinct(flatten(matches))).alias("matches")
        )
        return merged.select(
            "doc_id", (size("matches") > 0).alias("contaminated"), "matches"
        )

    def keep_clean(self, documents: DataFrame) -> DataFrame:
        """Return uncontaminated rows with all their columns. Each row is checked independently."""
        for pass_index, (_, index) in enumerate(self._blocks()):
            if pass_index:
                documents = materialize(documents, "clean")
            documents = filter_texts(documents, partial(_is_clean, index))
        return documents

    def _blocks(self) -> Iterator[tuple[pa.Array, PassageIndex]]:
        block_id = pmod(xxhash64("item_id", "text"), lit(self._passes))
        for pass_index in range(self._passes):
            ids, texts = self._items.filter(block_id == pass_index).toArrow().columns
            yield ids.combine_chunks(), PassageIndex(texts.to_pylist(), self._tolerance)


def _matches(
    item_ids: pa.Array, index: PassageIndex, texts: pa.Array
) -> list[pa.Array]:
    matches = index.search(texts.to_pylist())
    fields = [item_ids.take(matches.items), matches.edits, matches.starts, matches.ends]
    offsets = np.searchsorted(matches.texts, np.arange(len(texts) + 1))
    return [to_list_array(pa.StructArray.from_arrays(fields, MATCH_FIELDS), offsets)]


def _is_clean(index: PassageIndex, texts: pa.Array) -> np.ndarray:
    return np.bincount(index.search(texts.to_pylist()).texts, minlength=len(texts)) == 0
