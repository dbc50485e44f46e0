"""Links near-duplicate documents by word-shingle similarity and clusters them into classes.

Identical sets are deduplicated first. The chosen-path search then generates candidate groups
(cells). Sets that share cells are partitioned into the same blocks, and each pair of blocks (a
tile) is compared exactly in one task. Every pair of sets belongs to one tile, so links are counted
there instead of being emitted: a tile outputs one row per set, with its link count and one edge of
a spanning forest.

A large group that spans many blocks usually has a core of sets so close to its consensus that the
triangle inequality guarantees they are all linked. Those links are counted without comparison.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from quirework.llm.arrays import find_component_roots
from quirework.llm.batches import to_binary_array, map_texts, sanitized_text
from quirework.llm.chosen_paths import ChosenPathSearch
from quirework.llm.shingle_sets import SIGNATURE_PLACES, ShingleSets
from quirework.operators.graphs import connected_components
from quirework.operators.joins import HotKeys, LookupTable, broadcast_if_small
from quirework.scratch import materialize
from quirework.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

SETS_PER_BLOCK = 1_000
SHINGLES_PER_BLOCK = 1_000_000


class JaccardJoin:
    """A similarity self-join of documents, computed and materialized on construction.

    Texts are lowercased and split into words on ASCII whitespace. Two documents are linked if the
    Jaccard similarity of their ``width``-word shingle sets meets the search threshold. Every link
    is verified on the full texts. A text with fewer than ``width`` words is a single shingle.

    Null, empty and blank texts are never linked. Rows with a null id are ignored. Rows that share
    an id are treated as one document, represented by one of their texts.
    """

    def __init__(
        self,
        documents: DataFrame,
        search: ChosenPathSearch = ChosenPathSearch(),
        width: int = 5,
        sets_per_block: int = SETS_PER_BLOCK,
    ) -> None:
        self._documents = documents
        texts = documents.select(
            col("doc_id").cast("long"), _text_version(), sanitized_text()
        )
        self._sketches = materialize(_sketches(texts.dropna(), width), "sketches")
        self._sets = materialize(_deduplicate_sets(self._sketches), "sets")
        cells = _CellAggregator(search.cells(self._sets))
        members = _get_group_members(cells.homes(), self._sets, texts)
        cores = _cores(_assign_blocks(members, sets_per_block), search.threshold, width)
        tiles = _build_tiles(cells, members, cores, sets_per_block)
        links = _count_tile_links(tiles, search.threshold, width).union(
            _count_core_links(cores)
        )
        self._linked = _classes_of(materialize(links, "links"))

    def classes(self) -> DataFrame:
        """Return the ``class_id`` and link count (``n_links``) for each ``doc_id``.

        A class is a connected component of the link graph, identified by its minimum id.
        """
        return self._classified().select("doc_id", "class_id", "n_links")

    def keep_one_per_class(self) -> DataFrame:
        """Deduplicate to one row per class, keeping the lowest id. Null-id rows pass through."""
        is_first = col("doc_id") == col("class_id")
        has_duplicates = col("rows") > 1
        duplicates = (
            self._classified()
            .filter(~is_first | has_duplicates)
            .select("doc_id", is_first.alias("first"))
        )
        duplicates = materialize(duplicates, "copies")

        def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
            keys = broadcast_if_small(ids.select("doc_id"))
            return self._documents.join(
                keys, self._documents["doc_id"] == keys["doc_id"], how
            )

        deduplicated = filter_by_ids(duplicates.filter("first"), "semi").dropDuplicates(
            ["doc_id"]
        )
        return filter_by_ids(duplicates, "anti").union(deduplicated)

    def _classified(self) -> DataFrame:
        set_classes = self._sets.join(self._linked, "id", "left").select(
            "fingerprint",
            "copies",
            coalesce("class_id", "id").alias("class_id"),
            (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
        )
        lookup = LookupTable(
            set_classes.filter("n_links > 0"), ["fingerprint"], uses="copies"
        )
        return lookup.attach(self._sketches, "left").withColumns(
            {
                "class_id": coalesce("class_id", "doc_id"),
                "n_links": zeroifnull("n_links"),
            }
        )


def _text_version() -> Column:
    """Return a content hash that distinguishes the texts of rows with the same id."""
    return xxhash64(sanitized_text()).alias("version")


def _sketches(texts: DataFrame, width: int) -> DataFrame:
    """Return one row per id with its shingle set's ``size``, ``signature`` and ``fingerprint``."""

    def sketch(texts: pa.Array) -> list:
        sets = ShingleSets.of(texts, width)
        offsets = SIGNATURE_PLACES * np.arange(len(texts) + 1)
        return [
            sets.sizes,
            sets.fingerprints(),
            to_binary_array(sets.signatures().ravel(), offsets),
        ]

    rows = map_texts(
        texts, sketch, "size long, sum long, signature binary", ["doc_id", "version"]
    )
    representative = F.min(struct("version", "size", "sum", "signature")).alias(
        "chosen"
    )
    deduplicated = rows.groupBy("doc_id").agg(count("*").alias("rows"), representative)
    fingerprint = struct("sum", xxhash64("signature").alias("sample"))
    return deduplicated.select("doc_id", "rows", "chosen.*").withColumn(
        "fingerprint", fingerprint
    )


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return each distinct non-empty set with its minimum ``id`` and number of ``copies``."""
    representative = F.min(
        struct(col("doc_id").alias("id"), "version", "size", "signature")
    )
    sets = sketches.filter("size > 0").groupBy("fingerprint")
    sets = sets.agg(representative.alias("first"), count("*").alias("copies"))
    return sets.select("first.*", "fingerprint", "copies")


class _CellAggregator:
    """Aggregates values across sets that share a cell, in time linear in the cell sizes."""

    def __init__(self, memberships: DataFrame) -> None:
        self._rows = memberships
        self._hot = HotKeys.of(memberships, ["cell"], at_most=memberships.count())

    def around(self, values: DataFrame, cell_agg: Column, set_agg: Column) -> DataFrame:
        """Aggregate ``values`` by cell, then aggregate the results over each set's cells."""
        cell_values = self._rows.join(values, "id").groupBy("cell").agg(cell_agg)
        return self._hot.join(self._rows, cell_values).groupBy("id").agg(set_agg)

    def homes(self) -> DataFrame:
        """Return each set's group key (``home``): the minimum id within two hops via shared cells.

        The grouping does not affect the links. Co-locating similar sets just reduces the tile count.
        """
        min_home = F.min("home").alias("home")
        one_hop = (
            self._rows.withColumnRenamed("first", "home").groupBy("id").agg(min_home)
        )
        return self.around(one_hop, min_home, min_home)


def _get_group_members(
    groups: DataFrame, sets: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return the sets assigned to a group, each joined to one ``text``."""
    members = groups.join(sets.select("id", "version", "size", "copies"), "id")
    with_text = LookupTable(members, ["id", "version"]).attach(
        texts.withColumnRenamed("doc_id", "id")
    )
    return materialize(with_text.drop("version").distinct(), "members")


def _assign_blocks(members: DataFrame, sets_per_block: int) -> DataFrame:
    """Hash-partition each group, adding its block count (``blocks``) and each set's ``block``."""
    load = greatest(count("*") / sets_per_block, F.sum("size") / SHINGLES_PER_BLOCK)
    sizes = members.groupBy("home").agg(
        ceil(load).alias("blocks"), count("*").alias("sets")
    )
    with_sizes = LookupTable(sizes.filter("blocks > 1"), ["home"], uses="sets").attach(
        members, "left"
    )
    block_id = xxhash64("home", pmod(xxhash64("id"), "blocks"))
    return with_sizes.fillna({"blocks": 1}).withColumn("block", block_id)


def _cores(blocks: DataFrame, threshold: float, width: int) -> DataFrame:
    """Find sets in multi-block groups that are within half the allowed distance of a consensus.

    Each block computes its own consensus, which identifies the ``core``. Blocks are random samples
    of their group, so blocks from the same cluster of near-duplicates agree on it.
    """

    def find_core(block: pa.Table) -> pa.Table:
        sets = ShingleSets.of(block["text"].combine_chunks(), width)
        consensus, similarity = sets.likeness_to_majority()
        core_sets = block.select(["id", "copies"]).filter(
            similarity > (1 + threshold) / 2
        )
        return core_sets.append_column("core", [np.full(len(core_sets), consensus)])

    by_block = blocks.filter("blocks > 1").groupBy("block")
    return materialize(
        by_block.applyInArrow(find_core, "id long, copies long, core long"), "cores"
    )


def _count_core_links(cores: DataFrame) -> DataFrame:
    totals = cores.groupBy("core").agg(
        F.sum("copies").alias("total"), F.min("id").alias("other")
    )
    with_totals = LookupTable(totals, ["core"], uses="total").attach(cores)
    return with_totals.selectExpr("id", "other", "total - copies AS links").filter(
        "links > 0"
    )


def _build_tiles(
    cells: _CellAggregator, members: DataFrame, cores: DataFrame, sets_per_block: int
) -> DataFrame:
    """Replicate each set to every block of the groups in its cells, except its own core's."""
    with_core = LookupTable(cores.drop("copies"), ["id"]).attach(members, "left")
    blocks = _assign_blocks(
        with_core.withColumn("home", coalesce("core", "home")), sets_per_block
    )
    candidate_groups = cells.around(
        blocks,
        collect_set(struct("home", "blocks")).alias("homes"),
        array_distinct(flatten(collect_set("homes"))).alias("homes"),
    )
    replicated = (
        blocks.join(candidate_groups, "id")
        .select("*", inline("homes").alias("other_home", "other_blocks"))
        .filter(~col("other_home").eqNullSafe(col("core")))
        .withColumn("part", explode(sequence(lit(0), col("other_blocks") - 1)))
    )
    block_pair = col("block"), xxhash64("other_home", "part")
    tile_key = least(*block_pair).alias("low"), greatest(*block_pair).alias("high")
    return replicated.select(*tile_key, "block", "id", "copies", "text")


def _count_tile_links(tiles: DataFrame, threshold: float, width: int) -> DataFrame:
    """Count the ``links`` of each linked set within each tile.

    ``other`` is the minimum ``id`` in the set's connected component within that tile.
    """

    def compare(key: tuple[pa.Scalar, pa.Scalar], tile: pa.Table) -> pa.Table:
        low, high = (block.as_py() for block in key)
        tile = tile.sort_by("block")
        ids = tile["id"].to_numpy()
        copies = tile["copies"].to_numpy()
        left = slice(0, np.count_nonzero(tile["block"].to_numpy() == low))
        right = left if low == high else slice(left.stop, len(ids))

        sets = ShingleSets.of(tile["text"].combine_chunks(), width)
        is_linked = sets.similarities(left, right) >= threshold
        if low == high:
            is_linked = np.triu(is_linked, 1)
        links = np.zeros(len(ids), np.int64)
        links[left] += is_linked @ copies[right]
        links[right] += copies[left] @ is_linked
        left_indices, right_indices = np.nonzero(is_linked)
        roots = find_component_roots(
            len(ids), left_indices, right_indices + right.start
        )
        min_ids = ids.copy()
        np.minimum.at(min_ids, roots, ids)
        return pa.table({"id": ids, "other": min_ids[roots], "links": links}).filter(
            links > 0
        )

    return tiles.groupBy("low", "high").applyInArrow(
        compare, "id long, other long, links long"
    )


def _classes_of(compared: DataFrame) -> DataFrame:
    """Return the ``class_id`` and total ``links`` for each set with at least one link."""
    labels = connected_components(compared.filter("id != other").select("id", "other"))
    classes = labels.groupBy("label").agg(
        F.min("id").alias("class_id"), count("*").alias("sets")
    )
    class_ids = (
        LookupTable(classes, ["label"], uses="sets")
        .attach(labels)
        .select("id", "class_id")
    )
    return class_ids.join(
        compared.groupBy("id").agg(F.sum("links").alias("links")), "id"
    )
