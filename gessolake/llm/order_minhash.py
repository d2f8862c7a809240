"""Order MinHash sketches (Marçais, DeBlasio, Pandey and Kingsford, 2019) and banded alignment.

These helpers operate on one text or a small batch, each represented as an array of word hashes.
"""

import math

import numpy as np

from gessolake.llm.arrays import (
    GOLDEN,
    mix_hashes,
    sizes_to_offsets,
    rolling_hashes,
    run_starts,
)

# Approximate cap on the elements in an intermediate matrix, unless a single row is longer.
MAX_ITEMS = 1 << 20

UNREACHED = -(1 << 40)

# Up to this many diagonals, a plain loop is faster than the vectorised path.
FEW_DIAGONALS = 6

# Number of equal zones per text, chosen so that a set of zones fits in one 64-bit mask.
ZONES = 64


def occurrence_shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hash each shingle of ``width`` words together with its occurrence index, in text order.

    The index makes all shingles of a text distinct. A shorter or empty text is padded to one shingle.
    """
    if len(words) < width:
        words = np.concatenate([words, np.zeros(width - len(words), np.uint64)])
    shingles = rolling_hashes(words, width)
    if not run_starts(np.sort(shingles)).all():
        order = np.argsort(shingles, kind="stable")
        positions = np.arange(len(shingles))
        occurrences = positions - np.maximum.accumulate(
            positions * run_starts(shingles[order])
        )
        shingles[order] += mix_hashes(occurrences.astype(np.uint64))
    return shingles


def hash_functions(count: int) -> np.ndarray:
    """Return ``count`` odd multipliers, each a different permutation of well-mixed hashes."""
    return mix_hashes(
        np.arange(1, count + 1, dtype=np.uint64) * np.uint64(GOLDEN)
    ) | np.uint64(1)


def minhash_positions(
    shingles: np.ndarray, multipliers: np.ndarray, k: int
) -> np.ndarray:
    """Return the positions of each hash function's ``k`` smallest shingles, in text order."""
    positions = np.zeros((len(multipliers), min(k, len(shingles))), np.int64)
    batch_size = max(1, MAX_ITEMS // len(shingles))
    for start in range(0, len(multipliers), batch_size):
        ranks = multipliers[start : start + batch_size, None] * shingles
        for i in range(positions.shape[1]):
            min_positions = positions[start : start + batch_size, i] = ranks.argmin(
                axis=1
            )
            ranks[np.arange(len(ranks)), min_positions] = ~np.uint64(0)
    return np.sort(positions)


def entries(selected_shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Combine the shingles selected by each hash function into one sketch entry.

    Two texts share an entry if they have the same selected shingles in the same order.
    """
    keys = multipliers
    for shingles in selected_shingles.T:
        keys = (keys ^ shingles) * np.uint64(GOLDEN)
    return keys


class BandMatchCounter:
    """Counts each text's ``width``-word n-grams that a query text has at a similar position.

    A text has one n-gram per word; the trailing n-grams are zero-padded.
    """

    def __init__(self, texts: list[np.ndarray], width: int):
        sizes = [len(words) for words in texts]
        padding = np.zeros(width - 1, np.uint64)
        self.offsets = sizes_to_offsets(sizes)
        text_ids = np.repeat(np.arange(len(texts)), sizes)
        positions = np.arange(self.offsets[-1])
        padded = np.concatenate([part for words in texts for part in (words, padding)])
        ngrams = rolling_hashes(padded, width)[positions + text_ids * (width - 1)]
        distinct, self.codes = np.unique(ngrams, return_inverse=True)
        zones = (
            (positions - self.offsets[text_ids]) * ZONES // np.array(sizes)[text_ids]
        )
        self.zones = np.uint64(1) << zones.astype(np.uint64)
        self.n_runs = len(distinct)

    def __call__(self, query_id: int, drift: float) -> np.ndarray:
        """Count matches against text ``query_id``, allowing shifts of ``drift`` times the length."""
        query_slice = slice(self.offsets[query_id], self.offsets[query_id + 1])
        mask = self.zones[query_slice]
        radius = 0
        max_radius = math.floor(drift * ZONES) + 1
        while radius < max_radius:
            step = min(radius + 1, max_radius - radius)
            mask = mask | mask << np.uint64(step) | mask >> np.uint64(step)
            radius = radius + step
        allowed_zones = np.zeros(self.n_runs, np.uint64)
        np.bitwise_or.at(allowed_zones, self.codes[query_slice], mask)
        is_matched = allowed_zones[self.codes] & self.zones > 0
        return np.add.reduceat(is_matched, self.offsets[:-1], dtype=np.int64)


def within_edit_distance(a: np.ndarray, b: np.ndarray, max_edits: int) -> bool:
    """Check whether the Levenshtein distance between ``a`` and ``b`` is at most ``max_edits``.

    Only the band of diagonals that can still reach the end is searched. For each edit count, the
    furthest aligned position in ``a`` is tracked per diagonal (Ukkonen, 1985), so the cost is
    quadratic in the distance but only linear in the length.
    """
    target_diagonal = len(b) - len(a)
    if abs(target_diagonal) > max_edits:
        return False
    if max(len(a), len(b)) <= max_edits:
        return True
    centre = max_edits + 1
    diagonals = np.arange(-centre, centre + 1)
    ends = np.minimum(len(a), len(b) - diagonals)
    furthest = np.full(len(diagonals), UNREACHED)
    furthest[centre] = -1
    for edits in range(max_edits + 1):
        remaining = max_edits - edits
        low = max(-edits, target_diagonal - remaining, -len(a))
        high = min(edits, target_diagonal + remaining, len(b))
        band = slice(centre + low, centre + high + 1)
        previous = furthest[band.start - 1 : band.stop + 1]
        rows = np.maximum(np.maximum(previous[1:-1], previous[2:]) + 1, previous[:-2])
        furthest[band] = _extend_diagonals(a, b, rows, diagonals[band], ends[band])
        if furthest[centre + target_diagonal] == len(a):
            return True
    return False


def _extend_diagonals(
    a: np.ndarray,
    b: np.ndarray,
    rows: np.ndarray,
    diagonals: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Extend each diagonal while the words match. Most diagonals mismatch on the first word."""
    rows, lookahead = np.minimum(rows, ends), 4
    (active,) = (
        a.take(rows, mode="clip") == b.take(rows + diagonals, mode="clip")
    ).nonzero()
    while len(active) > FEW_DIAGONALS:
        indices = rows[active, None] + np.arange(lookahead)
        is_match = a.take(indices, mode="clip") == b.take(
            indices + diagonals[active, None], mode="clip"
        )
        is_match &= indices < ends[active, None]
        all_match = is_match.all(axis=1)
        rows[active] += np.where(all_match, lookahead, is_match.argmin(axis=1))
        active = active[all_match]
        lookahead = max(1, min(8 * lookahead, MAX_ITEMS // max(len(active), 1)))
    for i in active.tolist():
        row = rows.item(i)
        rows[i] = row + _common_prefix_length(a[row:], b[row + diagonals.item(i) :])
    return rows


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    """Return the length of the common prefix, in time proportional to that length."""
    start, end = 0, min(len(a), len(b))
    while start < end:
        stop = min(8 * start + 128, end)
        differs = a[start:stop] != b[start:stop]
        if differs[first := differs.argmax()]:
            return start + first
        start = stop
    return end
