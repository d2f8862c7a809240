"""Cluster near-duplicate documents using Order MinHash and banded alignment.

1. Texts with identical words are deduplicated, and each distinct text is sketched. Texts that share
   a sketch entry are candidates. An entry sampled from boilerplate is used only if that boilerplate
   may make up enough of the text, so a shared passage does not pair up unrelated documents.
2. Candidates are grouped into cells of bounded size (see ``linking``). No group is truncated, and a
   cluster of close copies takes time linear in its size.
3. Within a cell, exact bounds prune pairs with too few unigrams and bigrams at similar positions,
   such as texts whose sections were only reordered. The remaining pairs are verified by alignment.
4. The connected components of the linked pairs form the clusters.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct

from gessolake.llm.arrays import hash_words, iter_text_slices, stacked
from gessolake.llm.commonness import sketch_buckets, build_frequency_sketch
from gessolake.llm.corpus import to_valid_utf8, document_key, keep_documents, spread
from gessolake.llm.linking import TILE_WORDS, Corpus, find_components, assign_leaders
from gessolake.llm.order_minhash import (
    BandMatchCounter,
    entries,
    hash_functions,
    occurrence_shingles,
    minhash_positions,
    within_edit_distance,
)
from gessolake.workspace import materialise, releasing_shuffles

# Prevents floating-point error from pushing a product such as 0.2 * 5 just below an integer.
EPSILON = 1e-9

# Shingles belong to the same boilerplate if their log2 counts differ by at most this much.
BOILERPLATE_LEVEL_RANGE = 3


class NearDuplicateConfig(NamedTuple):
    """Similarity threshold and recall settings for near-duplicate detection.

    Texts are lower-cased and split on ASCII whitespace. Two texts are linked if their word-level
    edit similarity, ``1 - distance / max_length``, is at least ``min_similarity``.

    The sketch is sized so that a pair exactly at the threshold, with randomly placed edits, is
    found with probability ``recall``. More similar pairs have higher recall: by default 99.999% at
    a similarity of 0.9. A pair with no shingle in common is never found.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    picks: int = 2
    recall: float = 0.9

    def sketches(self) -> int:
        """Return the number of sketch entries needed to reach the target recall."""
        intact_prob = self.min_similarity**self.shingle_words
        collision_prob = min(
            (intact_prob / (2 - intact_prob)) ** self.picks, self.recall
        )
        return math.ceil(math.log1p(-self.recall) / math.log1p(-collision_prob))

    def edits(self, length: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance allowed when the longer text has ``length`` words."""
        return np.int64((1 - self.min_similarity) * length + EPSILON)


def near_duplicate_classes(
    docs: DataFrame,
    likeness: NearDuplicateConfig = NearDuplicateConfig(),
    *,
    tile_words: int = TILE_WORDS
) -> DataFrame:
    """Return each document's ``doc_id``, ``class_id``, ``class_size``, ``kept`` and ``text_hash``.

    A class is a connected component of linked documents. Its id is its smallest document id, and
    that document is the one kept. Ties are broken by the smallest ``text_hash``.

    Null and empty texts form one class, and texts are never truncated. A pair exactly at the
    threshold is linked. Null ids sort first. Rows with the same id and text all count towards
    ``class_size`` but are reported once. Empty input gives empty output; other columns are ignored.
    """
    if not (0 < likeness.min_similarity <= 1 and 0 < likeness.recall < 1):
        raise ValueError(
            "the similarity must be above 0 and up to 1, and the recall below 1"
        )
    with releasing_shuffles(docs.sparkSession):
        texts = spread(docs.select(to_valid_utf8().alias("text")))
        frequency_sketch = build_frequency_sketch(
            texts, partial(_shingle_texts, likeness)
        )
        commonness = docs.sparkSession.sparkContext.broadcast(frequency_sketch)
        corpus = Corpus.sign(docs, partial(_sketch, commonness, likeness))
        members = assign_leaders(corpus.nodes)
        candidates = materialise(corpus.with_texts(members))
        components = find_components(
            members, candidates, partial(AlignmentJudge, likeness), tile_words
        )
        classes = corpus.classes(components)
    return classes.select(
        "key.doc_id",
        col("first.doc_id").alias("class_id"),
        "class_size",
        (col("key") == col("first")).alias("kept"),
        "key.text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping one full row per class from ``near_duplicate_classes``."""
    canonical = near_duplicate_classes(docs, likeness).filter("kept")
    return keep_documents(
        docs, canonical.select(struct("doc_id", "text_hash")), document_key()
    )


class AlignmentJudge:
    """Prunes a cell's pairs with an exact bound on their matches, then aligns the remaining ones.

    An edit changes at most one unigram and two bigrams, and unchanged n-grams stay within the band.
    """

    def __init__(self, likeness: NearDuplicateConfig, texts: pa.Array):
        self.likeness = likeness
        self.words = _word_hashes(texts)
        self.sizes = np.array([len(words) for words in self.words])
        self.matches = {width: BandMatchCounter(self.words, width) for width in (2, 1)}

    def candidates(self, text: int, is_candidate: np.ndarray) -> np.ndarray:
        max_sizes = np.maximum(self.sizes, self.sizes[text])
        size_diffs = abs(self.sizes - self.sizes[text])
        max_edits = self.likeness.edits(max_sizes)
        is_candidate = is_candidate & (size_diffs <= max_edits)
        # An alignment must return to the final diagonal, which halves its maximum drift.
        drifts = (max_edits + size_diffs) / (2 * max_sizes)
        for width, count_matches in self.matches.items():
            if is_candidate.any():
                is_candidate &= (
                    count_matches(text, drifts[is_candidate].max())
                    >= max_sizes - width * max_edits
                )
        return np.flatnonzero(is_candidate)

    def confirms(self, text: int, other: int) -> bool:
        max_edits = self.likeness.edits(self.sizes[[text, other]].max())
        return within_edit_distance(self.words[text], self.words[other], int(max_edits))


def _word_hashes(texts: pa.Array) -> list[np.ndarray]:
    """Hash the lower-cased words of each text. A text with no words gets a single zero hash."""
    hashes, offsets = hash_words(pc.utf8_lower(texts))
    placeholder = np.zeros(1, np.uint64)
    return [
        hashes[start:end] if start < end else placeholder
        for start, end in pairwise(offsets)
    ]


def _shingle_texts(likeness: NearDuplicateConfig, texts: pa.Array) -> list[np.ndarray]:
    return [
        occurrence_shingles(words, likeness.shingle_words)
        for words in _word_hashes(texts)
    ]


def _sketch(commonness: Broadcast, likeness: NearDuplicateConfig, text: str) -> Column:
    multipliers = hash_functions(likeness.sketches())

    def compute_keys(words: np.ndarray) -> np.ndarray:
        shingles = occurrence_shingles(words, likeness.shingle_words)
        positions = minhash_positions(shingles, multipliers, likeness.picks)
        levels = commonness.value[sketch_buckets(shingles)]
        entry_levels = levels[positions].min(axis=1)
        too_common = (
            n
            for n in sorted(set(entry_levels.tolist()))
            if _has_enough_content(levels, n, likeness)
        )
        is_informative = entry_levels < next(too_common, math.inf)
        return entries(shingles[positions], multipliers)[is_informative].view(np.int64)

    @arrow_udf("digest binary, size long, keys array<long>")
    def order_minhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            word_hashes = _word_hashes(texts)
            fields = {
                "digest": pa.array(
                    map(xxhash.xxh3_128_digest, word_hashes), pa.binary()
                ),
                "size": pa.array(map(len, word_hashes), pa.int64()),
                "keys": stacked([compute_keys(words) for words in word_hashes]),
            }
            yield pa.StructArray.from_arrays(fields.values(), list(fields))

    return order_minhash(text)


def _has_enough_content(
    levels: np.ndarray, level: int, likeness: NearDuplicateConfig
) -> bool:
    """Check whether the word count outside boilerplate at ``level`` exceeds the edit limit.

    Up to two shingle widths of each gap are ignored, as they may result from just one or two edits.
    """
    if not level:
        return False
    boilerplate_positions = np.flatnonzero(
        levels >= max(level - BOILERPLATE_LEVEL_RANGE, 1)
    )
    gap_lengths = np.diff(boilerplate_positions, prepend=-1, append=len(levels)) - 1
    n_content_words = np.maximum(gap_lengths - 2 * likeness.shingle_words, 0).sum()
    return n_content_words > likeness.edits(len(levels) + likeness.shingle_words - 1)
