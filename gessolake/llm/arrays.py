"""NumPy and Arrow helpers for processing text batches on executors."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays are tens of times larger than the text, so batches are processed in slices.
SLICE_BYTES = 1 << 20
ROW_BYTES = 64

# Chunk size for byte-level and character-level processing of a text.
STRETCH = 1 << 17

# The odd constants of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
MIX_A = 0xBF58476D1CE4E5B9
MIX_B = 0x94D049BB133111EB


def slice_ranges(*columns: pa.Array) -> Iterator[slice]:
    """Yield consecutive row ranges of about ``SLICE_BYTES`` each, never splitting a text."""
    sizes = sum(
        pc.binary_length(texts).to_numpy().astype(np.int64) for texts in columns
    )
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(sizes + ROW_BYTES) // SLICE_BYTES)) + 1
    )
    return (
        slice(a, b) for a, b in pairwise([0, *boundaries.tolist(), len(sizes)]) if a < b
    )


def iter_text_slices(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Yield the texts of each batch in slices of about ``SLICE_BYTES``."""
    return (texts[rows] for texts in batches for rows in slice_ranges(texts))


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a batch. Text ``i`` is ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def rows(self) -> np.ndarray:
        """Return the row index of the text that each word belongs to."""
        return np.repeat(
            np.arange(len(self.offsets) - 1, dtype=np.int32), np.diff(self.offsets)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return string_hashes(self.vocabulary)[self.codes]


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on runs of ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    offsets = sizes_to_offsets(is_word)[token_lists.offsets.to_numpy()]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word that ``split_words`` finds, and each text's word offset.

    Words are read directly from the buffer in 8-byte blocks, which avoids building a vocabulary.
    """
    encoded = texts.cast(pa.large_binary()).to_pylist()
    buffer = np.frombuffer(b" ".join([b"", *encoded, b" " * 7]), np.uint8)
    is_space = (buffer == ord(" ")) | (buffer >= ord("\t")) & (buffer <= ord("\r"))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[::2]
    sizes = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=1)

    def hash_blocks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        excess_bits = 8 * np.maximum(8 - bytes_left, 0)
        blocks = uint64_view[positions] << excess_bits.view(np.uint64)
        return mix_hashes(blocks + bytes_left.view(np.uint64) * np.uint64(GOLDEN))

    hashes = hash_blocks(starts, sizes)
    long_words = np.flatnonzero(sizes > 8)
    extra_blocks = (sizes[long_words] - 1) // 8
    word_idx = np.repeat(long_words, extra_blocks)
    offsets = 8 * (
        np.arange(1, len(word_idx) + 1)
        - np.repeat(sizes_to_offsets(extra_blocks)[:-1], extra_blocks)
    )
    np.add.at(
        hashes,
        word_idx,
        hash_blocks(starts[word_idx] + offsets, sizes[word_idx] - offsets),
    )
    return hashes, np.searchsorted(
        starts, sizes_to_offsets([len(text) + 1 for text in encoded])
    )


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def stacked(parts: Sequence[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list array with one list per input array. ``parts`` must not be empty."""
    return to_list_array(
        np.concatenate(parts), sizes_to_offsets([len(part) for part in parts])
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return is_start


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection whose output bits depend on all input bits."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(MIX_A)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(MIX_B)
    return hashes ^ (hashes >> np.uint64(31))


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values, in O(log ``width``) passes."""
    hashes = values.astype(np.uint64, copy=False)
    span = 1
    while span < width:
        step = min(span, width - span)
        hashes = hashes[:-step] * np.uint64(pow(GOLDEN, span, 1 << 64)) + hashes[step:]
        span += step
    return mix_hashes(hashes)


def rolling_extreme(values: np.ndarray, width: int, reducer: np.ufunc) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``np.minimum`` or ``np.maximum``."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = reducer(values[:-step], values[step:])
        span += step
    return values
