"""Language identification for any number of languages, using naive Bayes on hashed byte trigrams.

The model is a sparse table with one row per language and observed trigram, so its size depends on
the data rather than the number of languages. It is broadcast in shards (pages) of bounded size,
each requiring one pass over the texts. One shard holds a few hundred languages.

Two fallback classes handle texts that match none of the declared languages:

- ``mis`` models an undeclared language as an equal mixture of the corpus-wide trigram distribution
  and a uniform one. A declared language outscores it only on texts that it models well.
- ``und`` models non-linguistic text as random sequences of the letters a to z.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, concat, count, lit

from gessolake.llm.arrays import (
    GOLDEN,
    STRETCH,
    to_list_array,
    iter_text_slices,
    sizes_to_offsets,
    slice_ranges,
)
from gessolake.workspace import materialise

# ISO 639 codes for undetermined and uncoded languages.
UNDETERMINED, MISCELLANEOUS = "und", "mis"

# ASCII trigrams hash to the lower half of the buckets (the cell column), others to the upper half.
TRIGRAM_BITS = 16
TRIGRAMS = 1 << TRIGRAM_BITS

# Each byte appears in three trigrams, so treating them as independent would triple-count it.
OVERLAP = 3

# Smoothing: the probability mass spread uniformly over all buckets. Declared languages use the
# Witten-Bell estimate (Witten and Bell, 1991), capped below the mass of an unknown language.
UNSEEN_MASS = {MISCELLANEOUS: 0.5, UNDETERMINED: 0.001}
MAX_UNSEEN_MASS = 0.25

# Maximum number of counts per shard, and approximate element limit for intermediate arrays.
PAGE_COUNTS, MAX_ITEMS = 1 << 22, 1 << 20

# Prune languages whose log likelihood is this far below the best, as no prior can close the gap.
PRUNING_MARGIN = 200.0

FITS_SCHEMA = "array<struct<no: int, fit: double>>"


class ModelShard(NamedTuple):
    """Model parameters for a subset of the languages.

    ``floors`` holds each language's log probability for an unseen trigram, and ``boosts`` holds the
    increments over that baseline, grouped by hash bucket.
    """

    floors: np.ndarray
    offsets: np.ndarray
    languages: np.ndarray
    boosts: np.ndarray

    def fits(self, texts: pa.Array) -> np.ndarray:
        """Return the log likelihood of each text (rows) under each language (columns)."""
        n_languages = len(self.floors)
        scores = np.zeros(len(texts) * n_languages)
        lengths = np.zeros(len(texts))
        for rows, trigrams in iter_trigrams(texts):
            lengths += np.bincount(rows, minlength=len(texts))
            pairs, counts = np.unique(
                rows << TRIGRAM_BITS | trigrams, return_counts=True
            )
            rows = pairs >> TRIGRAM_BITS
            trigrams = pairs & (TRIGRAMS - 1)
            sizes = self.offsets[trigrams + 1] - self.offsets[trigrams]
            starts = sizes_to_offsets(sizes)
            chunk_starts = np.searchsorted(starts, np.arange(0, starts[-1], MAX_ITEMS))
            for lo, hi in pairwise([*chunk_starts, len(sizes)]):
                pair_idx = np.repeat(np.arange(lo, hi), sizes[lo:hi])
                entry_idx = (
                    np.arange(starts[lo], starts[hi])
                    + (self.offsets[trigrams] - starts[:-1])[pair_idx]
                )
                score_idx = rows[pair_idx] * n_languages + self.languages[entry_idx]
                scores += np.bincount(
                    score_idx, counts[pair_idx] * self.boosts[entry_idx], len(scores)
                )
        return (
            scores.reshape(-1, n_languages) + np.outer(lengths, self.floors)
        ) / OVERLAP


class TrigramModel(NamedTuple):
    """A fitted trigram model.

    Holds the ``languages`` by descending text volume, their materialised trigram ``counts``, and
    the range of language indices in each shard (``pages``).
    """

    languages: list[str]
    counts: DataFrame
    pages: list[range]

    def with_fits(self, rows: DataFrame) -> DataFrame:
        """Score ``text`` and add ``fits``: each candidate language's index and log likelihood."""
        rows = rows.withColumn("fits", self._fits(self.pages[0]))
        for language_ids in self.pages[1:]:
            rows = materialise(rows).withColumn(
                "fits", concat("fits", self._fits(language_ids))
            )
        return rows

    def _fits(self, language_ids: range) -> Column:
        shard = self.counts.sparkSession.sparkContext.broadcast(
            self._page(language_ids)
        )
        first_id = language_ids.start
        chunk_size = max(1, MAX_ITEMS // len(language_ids))

        @arrow_udf(FITS_SCHEMA)
        def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in iter_text_slices(batches):
                for start in range(0, len(texts), chunk_size):
                    scores = shard.value.fits(texts[start : start + chunk_size])
                    is_candidate = (
                        scores > scores.max(axis=1, keepdims=True) - PRUNING_MARGIN
                    )
                    ids = (first_id + np.nonzero(is_candidate)[1]).astype(np.int32)
                    candidates = pa.StructArray.from_arrays(
                        [ids, scores[is_candidate]], ["no", "fit"]
                    )
                    yield to_list_array(
                        candidates, sizes_to_offsets(is_candidate.sum(axis=1))
                    )

        return score_texts("text")

    def _page(self, language_ids: range) -> ModelShard:
        names = self.languages[language_ids.start : language_ids.stop]
        table = (
            self.counts.filter(col("language").isin(names)).toArrow().sort_by("cell")
        )
        languages = pc.index_in(table["language"], pa.array(names)).to_numpy()
        buckets = table["cell"].to_numpy()
        counts = table["n"].to_numpy()
        totals = np.bincount(languages, counts)
        n_distinct = np.bincount(languages)
        estimates = np.minimum(n_distinct / (totals + n_distinct), MAX_UNSEEN_MASS)
        unseen_mass = np.array(
            [
                UNSEEN_MASS.get(name, mass)
                for name, mass in zip(names, estimates, strict=True)
            ]
        )
        boosts = np.log1p(
            counts * ((1 - unseen_mass) / totals * TRIGRAMS / unseen_mass)[languages]
        )
        offsets = np.searchsorted(buckets, np.arange(TRIGRAMS + 1))
        return ModelShard(
            np.log(unseen_mass / TRIGRAMS),
            offsets,
            languages,
            boosts.astype(np.float32),
        )


def fit_trigram_model(rows: DataFrame, page_counts: int = PAGE_COUNTS) -> TrigramModel:
    """Fit a model by counting the trigrams in ``text``, grouped by ``declared`` language if set.

    The driver collects one row per language: at most 18,252 for two- and three-letter codes.
    """

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["declared"].dictionary_encode(null_encoding="encode")
            for chunk in slice_ranges(batch["text"]):
                label_bits = (
                    labels.indices[chunk].to_numpy().astype(np.int64) << TRIGRAM_BITS
                )
                keys, counts = np.zeros((2, 0), np.int64)
                for text_idx, trigrams in iter_trigrams(batch["text"][chunk]):
                    new_keys, new_counts = np.unique(
                        label_bits[text_idx] | trigrams, return_counts=True
                    )
                    keys, inverse = np.unique(
                        np.append(keys, new_keys), return_inverse=True
                    )
                    counts = np.bincount(inverse, np.append(counts, new_counts)).astype(
                        np.int64
                    )
                language = labels.dictionary.take(keys >> TRIGRAM_BITS)
                yield pa.record_batch(
                    {"language": language, "cell": keys % TRIGRAMS, "n": counts}
                )

    partial_counts = rows.select("declared", "text").mapInArrow(
        count_trigrams, "language string, cell long, n long"
    )
    observed_counts = materialise(
        partial_counts.groupBy("language", "cell").agg(F.sum("n").alias("n"))
    )
    corpus_counts = observed_counts.groupBy(lit(MISCELLANEOUS), "cell").sum("n")
    noise_counts = rows.sparkSession.range(TRIGRAMS // 2).select(
        lit(UNDETERMINED), "id", lit(1)
    )
    counts = materialise(
        observed_counts.dropna().union(corpus_counts).union(noise_counts)
    )

    stats = counts.groupBy("language").agg(F.sum("n"), count("*")).toArrow().to_pydict()
    ranked = sorted(
        zip(*stats.values()), key=lambda row: (row[0] in UNSEEN_MASS, -row[1], row[0])
    )
    shard_starts, shard_size = [0], 0
    for language_id, (_, _, size) in enumerate(ranked):
        if language_id and shard_size + size > page_counts:
            shard_starts, shard_size = [*shard_starts, language_id], 0
        shard_size += size
    shard_ranges = [range(*bounds) for bounds in pairwise([*shard_starts, len(ranked)])]
    return TrigramModel([name for name, *_ in ranked], counts, shard_ranges)


def iter_trigrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and hash buckets of the trigrams centred on each byte of a word.

    Bytes are processed in fixed-size chunks, so working memory does not grow with text length.
    """
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts).cast(pa.string()), " ", ""
    )
    offsets = sizes_to_offsets(pc.binary_length(padded).to_numpy())
    buffer = np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1])
    for start in range(0, len(buffer) - 2, STRETCH):
        chunk = buffer[start : start + STRETCH + 2]
        in_word = (chunk >= 0x80) | (chunk >= ord("a")) & (chunk <= ord("z"))
        chunk = (chunk * in_word).astype(np.uint32)
        mask = in_word[1:-1]
        trigrams = (chunk[:-2] << 16 | chunk[1:-1] << 8 | chunk[2:])[mask]
        row_offsets = sizes_to_offsets(mask)[
            np.clip(offsets - (start + 1), 0, len(mask))
        ]
        rows = np.repeat(np.arange(len(texts)), np.diff(row_offsets))
        hashed = trigrams * np.uint32(GOLDEN >> 32) >> (33 - TRIGRAM_BITS)
        yield rows, hashed + (trigrams & 0x808080 > 0) * (TRIGRAMS // 2)
