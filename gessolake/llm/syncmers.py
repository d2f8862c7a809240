"""Document fingerprints from closed syncmers (Edgar, 2021).

A k-mer is ``k`` consecutive code points. It is an anchor if its s-mer with the minimum hash is at
its start or end. This depends only on the k-mer, so a passage has the same anchors in every
document that contains it. About ``2 / (k - s + 1)`` of all k-mers are anchors, and neighbouring
anchors are at most ``k - s`` apart, so texts that share ``2k - s - 1`` code points share an anchor.

All operators here are column expressions: they need no shuffle, duplicate rows get identical
results, empty tables stay empty, and other columns are unaffected.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    arrow_udf,
    lower,
    lpad,
    size,
    struct,
    xxhash64,
)

from gessolake.llm.arrays import (
    STRETCH,
    mix_hashes,
    rolling_extreme,
    rolling_hashes,
    run_starts,
    slice_ranges,
    stacked,
)
from gessolake.llm.corpus import to_valid_utf8

KMER, SMER = 24, 8
FINGERPRINT_SCHEMA = "struct<hashes: array<bigint>, positions: array<int>>"


def fingerprint(text: Column | str, k: int = KMER, s: int = SMER) -> Column:
    """Return the ``hashes`` and ``positions`` of all anchors in a text, in text order.

    A text with no anchors, such as an empty or null one, is hashed whole as a single anchor at
    position 0. If several s-mers tie for the minimum, one at either end of the k-mer is enough.
    """
    return fingerprints({"text": text}, k, s)["text"]


def fingerprints(
    texts: dict[str, Column | str], k: int = KMER, s: int = SMER
) -> Column:
    """Return a struct with the ``fingerprint`` of each named text, computed in a single pass."""
    if not 0 < s < k:
        raise ValueError("s must be positive and less than k")
    names = list(texts)

    @arrow_udf(", ".join(f"`{name}` {FINGERPRINT_SCHEMA}" for name in names))
    def closed_syncmers(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in slice_ranges(*columns):
                fingerprint_arrays = [
                    _fingerprint_column(column[row_slice], k, s) for column in columns
                ]
                yield pa.StructArray.from_arrays(fingerprint_arrays, names)

    return closed_syncmers(
        struct(*[to_valid_utf8(texts[name]).alias(name) for name in names])
    )


def likeness(first: Column, second: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' anchor hashes, from 0 to 1."""
    a, b = first["hashes"], second["hashes"]
    return size(array_intersect(a, b)) / size(array_union(a, b))


def digest(fingerprint_col: Column) -> Column:
    """Hash a fingerprint to 16 hexadecimal digits for equality checks."""
    return lower(lpad(F.hex(xxhash64(fingerprint_col)), 16, "0"))


def shared_passages(first: Column, second: Column, k: int = KMER) -> Column:
    """Find passages two fingerprints share, as ``first_start``, ``second_start`` and ``length``.

    A passage is a chain of two or more adjacent or overlapping anchors with the same spacing in
    both texts. An anchor that repeats in the second text is matched to its first occurrence there.
    """

    @arrow_udf("array<struct<first_start: int, second_start: int, length: int>>")
    def chained_anchors(first_batch: pa.Array, second_batch: pa.Array) -> pa.Array:
        fields = [
            (name, pa.int32()) for name in ("first_start", "second_start", "length")
        ]
        passages = [
            _chain_anchors(*_unpack(a), *_unpack(b), k)
            for a, b in zip(first_batch, second_batch)
        ]
        return pa.array(passages, pa.list_(pa.struct(fields)))

    return chained_anchors(first, second)


def find_anchors(
    text: str, k: int, s: int, chunk_size: int = STRETCH
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and positions of a single text's closed syncmers.

    Anchors are context-independent, so long texts are processed ``chunk_size`` k-mers at a time.
    """
    chunk_anchors = [
        _find_chunk_anchors(text[start : start + chunk_size + k - 1], start, k, s)
        for start in range(0, len(text) - k + 1, chunk_size)
    ]
    if not any(len(hashes) for hashes, _ in chunk_anchors):
        return np.array([xxhash.xxh3_64_intdigest(text)], np.uint64), np.zeros(
            1, np.int32
        )
    return tuple(map(np.concatenate, zip(*chunk_anchors)))


def _find_chunk_anchors(
    text: str, start: int, k: int, s: int
) -> tuple[np.ndarray, np.ndarray]:
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    smers = rolling_hashes(code_points, s)
    min_hashes = rolling_extreme(smers, k - s + 1, np.minimum)
    positions = np.flatnonzero(
        (min_hashes == smers[: len(min_hashes)]) | (min_hashes == smers[k - s :])
    )
    hashes = smers[positions + (k - s)]
    for offset in range(0, k - s, s):
        hashes = mix_hashes(hashes) + smers[positions + offset]
    return hashes, (positions + start).astype(np.int32)


def _fingerprint_column(texts: pa.Array, k: int, s: int) -> pa.StructArray:
    hashes, positions = zip(*[find_anchors(text, k, s) for text in texts.to_pylist()])
    fields = [
        stacked([row_hashes.view(np.int64) for row_hashes in hashes]),
        stacked(positions),
    ]
    return pa.StructArray.from_arrays(fields, ["hashes", "positions"])


def _unpack(anchors: pa.StructScalar) -> list[np.ndarray]:
    if not anchors.is_valid:
        return [np.empty(0, np.int64)] * 2
    return [anchors[field].values.to_numpy() for field in ("hashes", "positions")]


def _chain_anchors(
    hashes: np.ndarray,
    positions: np.ndarray,
    other_hashes: np.ndarray,
    other_positions: np.ndarray,
    k: int,
) -> list[tuple[int, int, int]]:
    unique_hashes, first_occurrences = np.unique(other_hashes, return_index=True)
    is_shared = np.isin(hashes, unique_hashes)
    first_pos = positions[is_shared]
    second_pos = other_positions[
        first_occurrences[np.searchsorted(unique_hashes, hashes[is_shared])]
    ]
    starts = np.flatnonzero(
        run_starts(first_pos - second_pos) | (np.diff(first_pos, prepend=0) > k)
    )
    ends = np.append(starts[1:], len(first_pos)) - 1
    return [
        (first_pos[a], second_pos[a], first_pos[b] + k - first_pos[a])
        for a, b in zip(starts, ends)
        if a < b
    ]
