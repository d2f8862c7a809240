"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Uses prefix filtering: given a global ordering of shingles, two sets that meet the threshold must
share one of their first few shingles, their *prefix*. This holds for any ordering, so a pair is a
candidate only if it shares a prefix shingle under each of several (multiple global orderings; Rong
et al., 2013). False positives under one ordering rarely pass all of them.

1. One scan builds a fixed-size shingle frequency sketch. Every ordering puts frequent shingles last
   to keep boilerplate out of prefixes. The frequencies affect only performance, never the result.
2. Documents with identical sets are deduplicated. Sets of similar size that share a prefix shingle
   under the first ordering are grouped, and each additional ordering refines the previous groups.
3. Only texts that remain in a group are co-located (see ``linking``). Pairs that pass every prefix
   filter are verified by computing their intersection size.

Shingles are identified by 64 bits combining hash and length, and sets by 128-bit hashes.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    greatest,
    least,
    transform,
    when,
    xxhash64,
)

from gessolake.llm.arrays import (
    GOLDEN,
    iter_text_slices,
    mix_hashes,
    rolling_hashes,
    run_starts,
    split_words,
    stacked,
)
from gessolake.llm.commonness import sketch_buckets, build_frequency_sketch
from gessolake.llm.corpus import to_valid_utf8, spread
from gessolake.llm.linking import (
    TILE_WORDS,
    Corpus,
    OverlapCounter,
    find_all_edges,
    find_components,
    assign_leaders,
)
from gessolake.operators.skew import lookup_join
from gessolake.workspace import materialise, releasing_shuffles

# The low bits of a shingle hash store its length in bytes, capped at LENGTH_MASK.
LENGTH_BITS = 6
LENGTH_MASK = np.uint64((1 << LENGTH_BITS) - 1)


class JaccardConfig(NamedTuple):
    """Join settings. Documents match if their Jaccard similarity is at least ``percent`` / 100.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A document's shingle set holds
    its distinct n-grams of ``shingle_words`` words. A shorter text yields one shingle, and a text
    with no words yields the empty set, which matches nothing. ``orders`` is the number of global
    orderings and affects only performance.
    """

    shingle_words: int = 5
    percent: int = 80
    orders: int = 3

    def least_size(self, size: int) -> int:
        """Return the minimum number of shingles a set of this size must share with a match."""
        return -(-size * self.percent // 100)


def jaccard_components(
    docs: DataFrame,
    resemblance: JaccardConfig = JaccardConfig(),
    *,
    tile_words: int = TILE_WORDS,
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles`` and ``component_id``.

    The component id is the smallest id in the document's connected component. Null and empty texts
    form singleton components, and long texts are never truncated. The threshold is inclusive. Null
    ids sort first, and rows with the same id and text are deduplicated. Empty input gives empty
    output, and extra columns are ignored.
    """
    with releasing_shuffles(docs.sparkSession):
        corpus, *candidates = _apply_prefix_filters(docs, resemblance)
        components = corpus.classes(find_components(*candidates, tile_words))
    min_key = when(col("size") > 0, col("first")).otherwise(col("key"))
    return components.select(
        "key.doc_id",
        col("size").alias("n_shingles"),
        min_key["doc_id"].alias("component_id"),
    )


def jaccard_pairs(
    docs: DataFrame,
    resemblance: JaccardConfig = JaccardConfig(),
    *,
    tile_words: int = TILE_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and a document-to-set mapping.

    A set is identified by its smallest document id. The first DataFrame has ``set_id`` and the
    larger ``other_id``. The second maps each ``doc_id`` to its ``set_id``, which is null for a text
    with no words. Edge cases are handled as in ``jaccard_components``, which is far cheaper when
    large clusters of near-duplicates would make this output quadratic.
    """
    with releasing_shuffles(docs.sparkSession):
        corpus, *candidates = _apply_prefix_filters(docs, resemblance)
        edges = materialise(find_all_edges(*candidates, tile_words))
    sets = corpus.nodes.filter(col("size") > 0)
    pairs = edges
    for side in ("a", "b"):
        keys = sets.select(col("node").alias(side), col("key").alias(f"key_{side}"))
        pairs = lookup_join(pairs, keys, side, profile=edges)
    pairs = pairs.select(
        least("key_a", "key_b")["doc_id"].alias("set_id"),
        greatest("key_a", "key_b")["doc_id"].alias("other_id"),
    )
    ids = sets.select("digest", col("key.doc_id").alias("set_id"))
    members = (
        lookup_join(corpus.signed, ids, "digest", "left")
        .select("key", "set_id")
        .distinct()
    )
    return pairs, members.select("key.doc_id", "set_id")


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order."""
    words = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    # Pad with empty words so that short texts get a shingle and no shingle spans two texts.
    positions = np.arange(len(words.codes)) + words.rows().astype(np.int64) * (
        width - 1
    )
    hashes, lengths = np.zeros(
        (2, len(positions) + (len(word_counts) + 1) * width), np.uint64
    )
    hashes[positions] = words.hashes()
    lengths[positions + 1] = pc.binary_length(words.vocabulary).to_numpy()[words.codes]
    byte_offsets = lengths.cumsum()
    shingle_lengths = np.minimum(
        byte_offsets[width:] - byte_offsets[:-width], LENGTH_MASK
    )
    shingles = rolling_hashes(hashes, width)[:-1] & ~LENGTH_MASK | shingle_lengths
    starts = words.offsets[:-1] + np.arange(len(word_counts)) * (width - 1)
    counts = np.maximum(word_counts - (width - 1), np.minimum(word_counts, 1))
    sorted_shingles = (
        np.sort(shingles[i : i + n]) for i, n in zip(starts, counts, strict=True)
    )
    return [s[run_starts(s)] for s in sorted_shingles]


def prefix(
    shingles: np.ndarray, order: int, commonness: np.ndarray, resemblance: JaccardConfig
) -> np.ndarray:
    """Return a set's prefix under the given ordering, long enough to overlap any matching set.

    Ordering 0 breaks frequency ties in favour of longer shingles, which are rare even when the
    sketch is too coarse to show it. Every other ordering uses its own pseudorandom tie-break.
    """
    if not len(shingles):
        return shingles
    sort_keys = mix_hashes(shingles + np.uint64(order * GOLDEN % 2**64))
    if order == 0:
        sort_keys = ~shingles << np.uint64(64 - LENGTH_BITS) | sort_keys >> np.uint64(
            LENGTH_BITS
        )
    frequency_levels = commonness[sketch_buckets(shingles)].astype(np.uint64)
    sort_keys = frequency_levels << np.uint64(56) | sort_keys >> np.uint64(8)
    last_index = len(shingles) - resemblance.least_size(len(shingles))
    return shingles[sort_keys <= np.partition(sort_keys, last_index)[last_index]]


class PrefixMatcher:
    """Applies every prefix filter to the texts in a cell, then verifies Jaccard similarity."""

    def __init__(
        self, commonness: Broadcast, resemblance: JaccardConfig, texts: pa.Array
    ):
        sets = shingle_sets(texts, resemblance.shingle_words)
        self.percent = resemblance.percent
        self.sizes = np.array([len(s) for s in sets])
        self.intersections = OverlapCounter(sets)
        self.filters = [
            OverlapCounter(
                [prefix(s, order, commonness.value, resemblance) for s in sets]
            )
            for order in range(resemblance.orders)
        ]

    def candidates(self, text: int, mask: np.ndarray) -> np.ndarray:
        for prefix_overlap in self.filters:
            mask = mask & (prefix_overlap(text) > 0)
        if mask.any():
            overlap = self.intersections(text)
            mask &= 100 * overlap >= self.percent * (
                self.sizes + self.sizes[text] - overlap
            )
        return np.flatnonzero(mask)

    def confirms(self, text: int, other: int) -> bool:
        return True


def _apply_prefix_filters(docs: DataFrame, resemblance: JaccardConfig) -> tuple:
    """Return the corpus, the groups passing all filters, candidate texts and a matcher factory."""
    if min(resemblance) < 1 or resemblance.percent > 100:
        raise ValueError(
            "a join needs a word per shingle, an order, and from 1 to 100 percent"
        )
    texts = spread(docs.select(to_valid_utf8().alias("text")))
    sketch = build_frequency_sketch(
        texts, partial(shingle_sets, width=resemblance.shingle_words)
    )
    commonness = docs.sparkSession.sparkContext.broadcast(sketch)

    corpus = Corpus.sign(docs, partial(_signature, commonness, resemblance))
    members = assign_leaders(corpus.nodes)
    prefixes = _additional_prefixes(commonness, resemblance, "text")
    keyed = candidates = materialise(
        corpus.with_texts(members).withColumn("prefixes", prefixes)
    )
    for i in range(resemblance.orders - 1):
        if i:
            node_prefixes = candidates.select("node", "prefixes")
            keyed = materialise(
                node_prefixes.join(members.hint("shuffle_hash"), "node")
            )
        subgroup_keys = transform(col("prefixes")[i], lambda x: xxhash64("leader", x))
        memberships = keyed.withColumn("leader", explode("leaders"))
        members = assign_leaders(memberships.withColumn("keys", subgroup_keys))
    return corpus, members, candidates, partial(PrefixMatcher, commonness, resemblance)


def _signature(commonness: Broadcast, resemblance: JaccardConfig, text: str) -> Column:
    """Compute the digest, size and blocking keys of a text's shingle set.

    The keys combine the prefix under ordering 0 with a size band. Each set is indexed in its own
    band and in the band of its smallest possible match.
    """
    band_width = max(math.log(2), 2 * math.log(100 / resemblance.percent))

    def build_blocking_keys(shingles: np.ndarray) -> np.ndarray:
        sizes = len(shingles), resemblance.least_size(len(shingles))
        bands = {int(math.log(max(size, 1)) / band_width) for size in sizes}
        first_prefix = prefix(shingles, 0, commonness.value, resemblance).view(np.int64)
        return np.concatenate([first_prefix ^ band for band in bands])

    @arrow_udf("digest binary, size long, keys array<long>")
    def shingle_signature(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            sets = shingle_sets(texts, resemblance.shingle_words)
            fields = {
                "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                "size": pa.array(map(len, sets), pa.int64()),
                "keys": stacked([build_blocking_keys(s) for s in sets]),
            }
            yield pa.StructArray.from_arrays(fields.values(), list(fields))

    return shingle_signature(text)


def _additional_prefixes(
    commonness: Broadcast, resemblance: JaccardConfig, text: str
) -> Column:
    orders = range(1, resemblance.orders)

    @arrow_udf("array<array<long>>")
    def compute_prefixes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            prefixes = [
                [
                    prefix(s, order, commonness.value, resemblance).view(np.int64)
                    for order in orders
                ]
                for s in shingle_sets(texts, resemblance.shingle_words)
            ]
            yield pa.array(prefixes, pa.list_(pa.list_(pa.int64())))

    return compute_prefixes(text)
