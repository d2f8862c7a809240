"""Cluster similar texts using blocking keys, without enumerating every pair in a block.

Documents with the same digest form one *node*. Nodes that share a blocking key are assigned to the
smallest of them, their *leader*, so a cluster of duplicates forms one *block* however many keys it
shares. Blocks are split into *tiles*, and texts are compared in bounded *cells* of up to two tiles:

1. Each node is assigned to one cell of its smallest leader, which is replicated to all its cells.
   This connects a cluster of near-duplicates in linear time, however large it is.
2. A block is resolved if it is connected or all its nodes shared a cell. In the other blocks, nodes
   outside the leader's component are compared with the rest in a grid of cells. This step is
   exhaustive, so it is quadratic in the number of dissimilar nodes that share keys, but the work is
   distributed across tasks.

The calling operator defines similarity by supplying a ``Matcher``.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from gessolake.llm.arrays import sizes_to_offsets
from gessolake.llm.corpus import to_valid_utf8, document_key, spread
from gessolake.operators.graph import label_connected_components
from gessolake.operators.skew import lookup_join
from gessolake.workspace import materialise, partitions_for

# Target tile size in words. Each text counts as at least 1 / TEXTS_PER_TILE of a tile.
TILE_WORDS, TEXTS_PER_TILE = 200_000, 100

EDGE_SCHEMA = "a long, b long"


class Matcher(Protocol):
    """Finds matches among the texts of one cell, which are referenced by index."""

    def candidates(self, text: int, mask: np.ndarray) -> np.ndarray:
        """Return the indices of the texts selected by ``mask`` that pass the vectorised filters."""

    def confirms(self, text: int, other: int) -> bool:
        """Return whether the candidate ``other`` matches ``text``."""


class OverlapCounter:
    """Computes the intersection size of one set with every set. All sets must be non-empty."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self.offsets = sizes_to_offsets([len(items) for items in sets])
        distinct, self.codes = np.unique(np.concatenate(sets), return_inverse=True)
        self.n_items = len(distinct)

    def __call__(self, index: int) -> np.ndarray:
        in_set = np.zeros(self.n_items, bool)
        in_set[self.codes[self.offsets[index] : self.offsets[index + 1]]] = True
        return np.add.reduceat(in_set[self.codes], self.offsets[:-1], dtype=np.int64)


class Corpus(NamedTuple):
    """Document ``texts`` by ``key``, with their materialised signatures and ``nodes``."""

    texts: DataFrame
    signed: DataFrame
    nodes: DataFrame

    @classmethod
    def sign(cls, docs: DataFrame, signature: Callable[[str], Column]) -> "Corpus":
        """Compute each text's ``signature``, a struct of ``digest``, ``size`` and ``keys``."""
        texts = docs.select(document_key().alias("key"), to_valid_utf8().alias("text"))
        signatures = spread(texts).select("key", signature("text").alias("signature"))
        signatures = materialise(signatures.select("key", "signature.*"))
        nodes = signatures.groupBy("digest", "size").agg(
            F.min("key").alias("key"),
            F.count("*").alias("copies"),
            first("keys").alias("keys"),
        )
        # Materialise the generated ids immediately so all downstream tasks see the same values.
        nodes_with_ids = nodes.withColumn("node", monotonically_increasing_id())
        return cls(texts, signatures, materialise(nodes_with_ids))

    def with_texts(self, members: DataFrame) -> DataFrame:
        """Add a representative ``text`` to each node in ``members``. Nodes must be distinct."""
        keyed = self.nodes.select("node", "key").join(members, "node")
        # The join reuses the deduplication shuffle.
        texts = self.texts.withColumn(
            "key", col("key").cast(keyed.schema["key"].dataType)
        )
        return (
            texts.dropDuplicates(["key"]).join(keyed.hint("merge"), "key").drop("key")
        )

    def classes(self, labels: DataFrame) -> DataFrame:
        """Return each distinct document's ``key`` and ``size``, with its component's aggregates.

        ``first`` is the component's smallest key and ``class_size`` is its row count. ``labels``
        maps every ``node`` that has an edge to its component label, ``name``.
        """
        labelled = self.nodes.drop("keys").join(labels, "node", "left")
        labelled = materialise(labelled.withColumn("name", coalesce("name", "node")))
        totals = labelled.groupBy("name").agg(
            F.min("key").alias("first"), F.sum("copies").alias("class_size")
        )
        clusters = lookup_join(
            labelled, materialise(totals.filter(col("class_size") > 1)), "name"
        )
        clusters = materialise(clusters.select("digest", "first", "class_size"))
        documents = self.signed.select("key", "digest", "size").distinct()
        return lookup_join(
            documents, clusters, "digest", "left", profile=self.signed
        ).select(
            "key",
            "size",
            coalesce("first", "key").alias("first"),
            coalesce("class_size", lit(1)).alias("class_size"),
        )


def assign_leaders(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` with shared ``keys``, with its ``size`` and those keys' ``leaders``."""
    node_keys = nodes.select("node", "size", explode("keys").alias("shared"))
    leaders = (
        node_keys.groupBy("shared")
        .agg(F.min("node").alias("leader"), F.count("*").alias("n"))
        .filter(col("n") > 1)
        .drop("n")
    )
    # Both sides come directly from a shuffle, so adaptive query execution can split skewed keys.
    members = node_keys.join(materialise(leaders).hint("shuffle_hash"), "shared")
    by_node = members.groupBy("node", "size")
    return materialise(by_node.agg(collect_set("leader").alias("leaders")))


def find_components(
    members: DataFrame,
    texts: DataFrame,
    judge: Callable[[pa.Array], Matcher],
    tile_words: int = TILE_WORDS,
) -> DataFrame:
    """Return each ``node``'s component label, ``name``, based on all matches within blocks."""
    assigned = _with_load(members, tile_words).withColumn("block", array_min("leaders"))
    blocks = (
        assigned.filter("node != block")
        .groupBy("block")
        .agg(_count_tiles(lit(True)).alias("tiles"))
    )
    assigned = lookup_join(assigned, blocks, "block", "left").withColumn(
        "row", _assign_tile("tiles")
    )
    leader_replicas = blocks.select(
        col("block").alias("node"), "block", _explode_range("tiles").alias("row")
    )
    cells = (
        assigned.filter("node != block")
        .select(*leader_replicas.columns)
        .union(leader_replicas)
    )
    cells = cells.withColumns({"column": col("row"), "tile": col("row")})
    cells = cells.withColumns({"name": col("node"), "met_in": col("node")})
    labels = _resolve_roots(
        _compare_cells(cells, texts, partial(_span, judge)).toDF("node", "name")
    )

    def with_label(rows: DataFrame, node_col: str, label_col: str) -> DataFrame:
        joined = lookup_join(
            rows,
            labels.toDF(node_col, label_col),
            node_col,
            "left",
            profile=_explode_leaders(members),
        )
        return joined.withColumn(label_col, coalesce(label_col, node_col))

    memberships = _explode_leaders(
        assigned.withColumn("met_in", xxhash64("block", "row")).drop("block")
    )
    nodes = with_label(with_label(memberships, "node", "name"), "leader", "block")
    nodes = materialise(
        nodes.select("block", "node", "name", "load", "met_in").distinct()
    )
    merged = materialise(
        label_connected_components(
            _compare_cells(_build_comparison_grid(nodes), texts, partial(_span, judge))
        )
    )
    relabelled = lookup_join(labels, merged.toDF("name", "final"), "name", "left")
    return relabelled.select("node", coalesce("final", "name").alias("name")).union(
        merged
    )


def find_all_edges(
    members: DataFrame,
    texts: DataFrame,
    judge: Callable[[pa.Array], Matcher],
    tile_words: int = TILE_WORDS,
) -> DataFrame:
    """Return the distinct edges (``a``, ``b``) between matching nodes that share a leader."""
    nodes = _explode_leaders(_with_load(members, tile_words)).withColumnRenamed(
        "leader", "block"
    )
    nodes = nodes.withColumns({"name": col("node"), "met_in": col("node")})
    return _compare_cells(
        _build_comparison_grid(nodes), texts, partial(_span, judge, every_link=True)
    ).distinct()


def _with_load(members: DataFrame, tile_words: int) -> DataFrame:
    """Replace ``size`` with ``load``, the fraction of a tile that the text occupies."""
    load = greatest(col("size") / tile_words, lit(1 / TEXTS_PER_TILE))
    return members.select("leaders", "node", least(load, lit(0.5)).alias("load"))


def _explode_leaders(members: DataFrame) -> DataFrame:
    return members.withColumn("leader", explode("leaders")).drop("leaders")


def _resolve_roots(forest: DataFrame) -> DataFrame:
    """Replace each ``node``'s parent, ``name``, with its root using pointer jumping.

    Each iteration halves every path.
    """
    while True:
        ancestors = lookup_join(forest, forest.toDF("name", "above"), "name", "left")
        if ancestors.dropna().isEmpty():
            return forest
        forest = materialise(
            ancestors.select("node", coalesce("above", "name").alias("name"))
        )


def _count_tiles(condition: Column) -> Column:
    return ceil(F.sum(when(condition, col("load")).otherwise(0)))


def _assign_tile(tile_count_col: str) -> Column:
    return pmod(xxhash64("node"), col(tile_count_col))


def _explode_range(count: Column | str) -> Column:
    return explode(
        sequence(lit(0), (col(count) if isinstance(count, str) else count) - 1)
    )


def _build_comparison_grid(nodes: DataFrame) -> DataFrame:
    """Build cells that pair nodes outside the leader's component with their whole ``block`` once.

    These outside nodes occupy the first tiles. Each such tile is a grid ``row``, with one cell for
    itself and one for each later tile. A block that fits in one tile becomes a single cell.
    """
    is_outside = col("name") != col("block")
    fits_one_tile = _count_tiles(lit(True)) == 1
    is_unresolved = (F.min("name") != F.max("name")) & (
        F.min("met_in") != F.max("met_in")
    )
    blocks = nodes.groupBy("block").agg(
        when(fits_one_tile, 1).otherwise(_count_tiles(is_outside)).alias("outer"),
        when(fits_one_tile, 0).otherwise(_count_tiles(~is_outside)).alias("inner"),
        is_unresolved.alias("is_unsettled"),
    )
    outer = col("outer")
    inner = col("inner")
    tile = col("tile")
    node_tile = when(is_outside | (inner == 0), _assign_tile("outer")).otherwise(
        outer + _assign_tile("inner")
    )
    return (
        lookup_join(nodes, blocks.filter("is_unsettled"), "block")
        .withColumn("tile", node_tile)
        .withColumn(
            "other", _explode_range(when(tile < outer, outer + inner).otherwise(outer))
        )
        .withColumns(
            {"row": least("tile", "other"), "column": greatest("tile", "other")}
        )
    )


def _compare_cells(
    cells: DataFrame, texts: DataFrame, compare: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    cell_cols = ["block", "row", "column"]
    cell_nodes = cells.select(*cell_cols, "node", "tile", "name", "met_in")
    cell_texts = cell_nodes.join(
        texts.select("node", "text").hint("shuffle_hash"), "node"
    )
    # An explicit partition count stops AQE from coalescing these small but expensive partitions.
    grouped = cell_texts.repartition(partitions_for(texts), *cell_cols).groupBy(
        *cell_cols
    )
    return materialise(grouped.applyInArrow(lambda rows: compare(rows), EDGE_SCHEMA))


def _span(
    judge: Callable[[pa.Array], Matcher], rows: pa.Table, *, every_link: bool = False
) -> pa.Table:
    """Return an edge from each component label in a cell to the smallest label connected to it.

    With ``every_link``, return all matching pairs instead. Pairs that already shared a cell are
    skipped, as are pairs from the same tile in a two-tile cell.
    """
    rows = rows.sort_by([("tile", "ascending"), ("node", "ascending")])
    labels, tiles, previous_cells = (
        rows[name].to_numpy() for name in ("name", "tile", "met_in")
    )
    is_diagonal = rows["row"][0] == rows["column"][0]
    matcher = judge(rows["text"].combine_chunks())
    roots = labels.copy()
    edges = []
    for i in range(len(rows) - 1):
        mask = (roots != roots[i]) & (previous_cells != previous_cells[i])
        mask &= is_diagonal | (tiles != tiles[i])
        mask[: i + 1] = False
        for j in matcher.candidates(i, mask) if mask.any() else ():
            if roots[i] != roots[j] and matcher.confirms(i, j):
                if every_link:
                    edges.append(sorted((labels[i], labels[j])))
                else:
                    roots[roots == max(roots[[i, j]])] = min(roots[[i, j]])
    edges += {
        (label, root)
        for label, root in zip(labels, roots, strict=True)
        if label != root
    }
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"a": endpoints[:, 0], "b": endpoints[:, 1]})
