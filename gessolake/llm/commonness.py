"""Detect boilerplate by counting all shingles in a fixed-size frequency sketch.

Each task counts its shingles into hash buckets, and the partial counts are summed page by page. The
driver collects one byte per bucket: 4 MB, regardless of corpus size.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gessolake.llm.arrays import iter_text_slices

COUNTER_BITS, PAGES = 22, 256

# A bucket is frequent if its count exceeds the median by this many Poisson standard deviations.
CHANCE_MARGIN = 4


def build_frequency_sketch(
    texts: DataFrame, shingle_fn: Callable[[pa.Array], list[np.ndarray]]
) -> np.ndarray:
    """Return log2 of each bucket's excess count over the median, or 0 if it is not significant."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.int32)
        for text_slice in iter_text_slices(batch["text"] for batch in batches):
            np.add.at(
                counts,
                sketch_buckets(np.concatenate(shingle_fn(text_slice))),
                np.int32(1),
            )
        pages = [
            pa.compress(page, "zstd", asbytes=True)
            for page in counts.reshape(PAGES, -1)
        ]
        yield pa.record_batch({"page": np.arange(PAGES), "counts": pages})

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((1 << COUNTER_BITS) // PAGES, np.int64)
        for batch in batches:
            for compressed in batch["counts"]:
                page = pa.decompress(compressed.as_buffer(), 4 * len(totals), "zstd")
                totals += np.frombuffer(page, np.int32)
        median = np.median(totals)
        excess = np.where(
            totals - median > CHANCE_MARGIN * (median + 1) ** 0.5, totals - median, 1
        )
        levels = np.log2(excess).astype(np.uint8).tobytes()
        yield pa.record_batch({"page": batch["page"][:1], "levels": [levels]})

    pages = texts.mapInArrow(count_shingles, "page long, counts binary").groupBy("page")
    sketch = np.zeros((PAGES, (1 << COUNTER_BITS) // PAGES), np.uint8)
    for page in (
        pages.applyInArrow(merge_counts, "page long, levels binary")
        .toArrow()
        .to_pylist()
    ):
        sketch[page["page"]] = np.frombuffer(page["levels"], np.uint8)
    return sketch.ravel()


def sketch_buckets(shingles: np.ndarray) -> np.ndarray:
    """Return the sketch bucket index of each shingle hash."""
    return (shingles >> np.uint64(64 - COUNTER_BITS)).view(np.int64)
