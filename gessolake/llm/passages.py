"""Passage-level deduplication of a corpus, using fixed-size blocks as anchors.

Each document is split into non-overlapping blocks of half a window, and only these are indexed.
Every window contains a full block, so the first occurrence of a passage is always indexed, and
probing the index at every word finds the later ones. The job makes three passes over the same
chunks:

1. Probe. Match probes to indexed blocks by hash and return the hits to their source chunks.
2. Extend. Extend each hit in both directions to the windows that contain it. Group these windows by
   hash and mark all but the earliest as duplicates. A passage in a million documents therefore
   costs a million comparisons with its first occurrence, rather than one per pair.
3. Remove. Merge overlapping or adjacent duplicate windows into maximal spans and remove them.

Texts are shuffled once, into chunks. Hashes are shuffled as arrays, one per chunk and bucket, and
are deduplicated within each chunk first. Nothing is broadcast or collected, and every step can be
recomputed from the input.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from gessolake.llm.arrays import (
    to_list_array,
    mix_hashes,
    sizes_to_offsets,
    rolling_extreme,
    rolling_hashes,
    run_starts,
    split_words,
)
from gessolake.llm.corpus import text_or_empty
from gessolake.operators.skew import SALT, hot_key_condition, add_salt
from gessolake.workspace import partitions_for

# A task processes one chunk, or one bucket with the hashes of this many chunks' worth of text.
CHUNK_BYTES = 4 << 20
CHUNKS_PER_BUCKET = 3

# A probe packs 30 hash bits (in addition to those that select its bucket) and these two flags. A
# false positive only costs an extension, which is checked using the hashes of both window halves.
INDEXED, SEVERAL = 1, 2
FLAGS = INDEXED | SEVERAL

# Sentinel that replaces a window's hash when the window occurs earlier in the same chunk.
SETTLED = 0

LOWEST_ID = -(1 << 63)

PROBES_SCHEMA = "bucket int, chunk int, probes array<int>"
HITS_SCHEMA = "chunk int, bucket int, probes array<int>"
EXTENSIONS_SCHEMA = (
    "bucket int, chunk int, hashes array<long>, ids array<long>, places array<int>"
)
REPEATS_SCHEMA = "chunk int, bucket int, places array<int>"
RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long,"
    " removed array<struct<start: long, end: long>>, kept_text string"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, *, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs earlier in the corpus.

    An occurrence is earlier if its document has a smaller id, or if it starts at a lower position
    in the same document. Words are split on ASCII whitespace and compared exactly. Returns one row
    per input row with ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` spans (word offsets,
    end exclusive) and ``kept_text`` joined with single spaces.

    Null text is treated as empty, and text is never truncated. Null ids sort first. Rows that share
    an id are ordered deterministically by hash, so one of a set of duplicate rows keeps its text.
    Empty input produces empty output, and extra columns are ignored.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    total_bytes = texts.agg(F.sum(octet_length("text") + 16)).first()[0] or 0
    num_chunks = max(partitions_for(docs), -(-total_bytes // chunk_bytes))
    num_buckets = -(-num_chunks // CHUNKS_PER_BUCKET)
    chunked = _assign_chunks(texts, num_chunks).groupBy("chunk")

    probes = chunked.applyInArrow(
        lambda rows: _emit_probes(rows, window, num_buckets), PROBES_SCHEMA
    )
    hits = probes.groupBy("bucket").applyInArrow(_find_hits, HITS_SCHEMA)
    extensions = chunked.cogroup(hits.groupBy("chunk")).applyInArrow(
        lambda rows, chunk_hits: _extend_hits(rows, chunk_hits, window, num_buckets),
        EXTENSIONS_SCHEMA,
    )
    repeats = extensions.groupBy("bucket").applyInArrow(_find_repeats, REPEATS_SCHEMA)
    return chunked.cogroup(repeats.groupBy("chunk")).applyInArrow(
        lambda rows, chunk_repeats: _remove_repeats(rows, chunk_repeats, window),
        RESULT_SCHEMA,
    )


def _assign_chunks(texts: DataFrame, num_chunks: int) -> DataFrame:
    """Range-partition rows into chunks by a salted hash (``lot``), so both sort rows consistently."""
    is_hot = hot_key_condition(texts, ["doc_id"])
    salted = add_salt(texts, lit(False) if is_hot is None else is_hot)
    row_hash = shiftrightunsigned(xxhash64("doc_id", "text", SALT), 1)
    chunk_id = shiftright(shiftright("lot", 31) * num_chunks, 32).cast("int")
    return salted.select("doc_id", "text", row_hash.alias("lot")).withColumn(
        "chunk", chunk_id
    )


class _Chunk:
    """A batch of documents as one flat word array in corpus order. Positions index this array."""

    def __init__(self, rows: pa.Table):
        self.number = rows["chunk"][0].as_py()
        self.rows = rows.sort_by(
            [("doc_id", "ascending"), ("lot", "ascending")], null_placement="at_start"
        )
        self.words = split_words(self.rows["text"].combine_chunks())
        self.owners = self.words.rows()
        self.size = len(self.owners)

    def fitting(self, width: int) -> np.ndarray:
        """Return a mask of the start positions where ``width`` words fit within one document."""
        return (
            np.arange(width, self.size + width) <= self.words.offsets[1:][self.owners]
        )


def _block_width(window: int) -> int:
    return (window + 1) // 2


def _pack_probe_keys(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Pack each hash into a key: bucket in the high 32 bits, probe without flags in the low 32."""
    bucket_bits = (hashes >> np.uint64(32)) * np.uint64(num_buckets) & np.uint64(
        0xFFFFFFFF00000000
    )
    return (bucket_bits | hashes & np.uint64(0xFFFFFFFF - FLAGS)).view(np.int64)


def _emit_probes(rows: pa.Table, window: int, num_buckets: int) -> pa.Table:
    chunk = _Chunk(rows)
    block_width = _block_width(window)
    positions = np.flatnonzero(chunk.fitting(block_width))
    probe_keys = _pack_probe_keys(
        rolling_hashes(chunk.words.hashes(), block_width)[positions], num_buckets
    )
    is_block_start = (
        positions - chunk.words.offsets[chunk.owners[positions]]
    ) % block_width == 0
    probes = _merge_probes(probe_keys | is_block_start * INDEXED)
    return _pack_messages(
        "bucket", probes >> 32, "chunk", chunk.number, probes=probes.astype(np.int32)
    )


def _merge_probes(probes: np.ndarray) -> np.ndarray:
    """Deduplicate probes, combining their flags and setting ``SEVERAL`` on those that repeat."""
    probes = np.sort(probes)
    starts = np.flatnonzero(run_starts(probes & ~FLAGS))
    merged = np.bitwise_or.reduceat(probes, starts)
    merged[np.diff(starts, append=len(probes)) > 1] |= SEVERAL
    return merged


def _find_hits(parcels: pa.Table) -> pa.Table:
    probes = _flatten_payload(parcels, "probes")
    merged = _merge_probes(probes)
    probes = probes & ~FLAGS
    is_hit = _is_in(probes, merged[merged & FLAGS == FLAGS] & ~FLAGS)
    chunk_ids = _payload_labels(parcels, "chunk", "probes")[is_hit]
    return _pack_messages(
        "chunk",
        chunk_ids,
        "bucket",
        parcels["bucket"][0].as_py(),
        probes=probes[is_hit],
    )


def _extend_hits(
    rows: pa.Table, hits: pa.Table, window: int, num_buckets: int
) -> pa.Table:
    chunk = _Chunk(rows)
    block_width = _block_width(window)
    block_hashes = rolling_hashes(chunk.words.hashes(), block_width)
    bucket_bits = _payload_labels(hits, "bucket", "probes").astype(np.int64) << 32
    is_hit = _is_in(
        _pack_probe_keys(block_hashes, num_buckets),
        bucket_bits | _flatten_payload(hits, "probes").view(np.uint32),
    )
    contains_hit = rolling_extreme(is_hit, window - block_width + 1, np.maximum)
    positions = np.flatnonzero(
        contains_hit & chunk.fitting(window)[: len(contains_hit)]
    )

    head_hashes = block_hashes[positions]
    tail_hashes = block_hashes[positions + (window - block_width)]
    hashes = mix_hashes(head_hashes) + tail_hashes | np.uint64(1)
    bucket_keys = head_hashes ^ mix_hashes(tail_hashes)
    order = np.argsort(hashes, kind="stable")
    duplicate_indices = order[~run_starts(hashes[order], bucket_keys[order])]
    hashes[duplicate_indices], bucket_keys[duplicate_indices] = SETTLED, chunk.number
    return _pack_messages(
        "bucket",
        bucket_keys % np.uint64(num_buckets),
        "chunk",
        chunk.number,
        hashes=hashes.view(np.int64),
        ids=chunk.rows["doc_id"]
        .fill_null(LOWEST_ID)
        .to_numpy()[chunk.owners[positions]],
        places=positions.astype(np.int32),
    )


def _find_repeats(parcels: pa.Table) -> pa.Table:
    hashes = _flatten_payload(parcels, "hashes")
    chunk_ids = _payload_labels(parcels, "chunk", "hashes")
    order = np.lexsort((chunk_ids, _flatten_payload(parcels, "ids"), hashes))
    duplicate_indices = order[~run_starts(hashes[order]) | (hashes[order] == SETTLED)]
    positions = _flatten_payload(parcels, "places")[duplicate_indices]
    return _pack_messages(
        "chunk",
        chunk_ids[duplicate_indices],
        "bucket",
        parcels["bucket"][0].as_py(),
        places=positions,
    )


def _remove_repeats(rows: pa.Table, repeats: pa.Table, window: int) -> pa.Table:
    chunk = _Chunk(rows)
    offsets = chunk.words.offsets
    doc_indices = chunk.owners
    is_repeat = np.zeros(chunk.size + window - 1, bool)
    is_repeat[_flatten_payload(repeats, "places") + (window - 1)] = True
    is_removed = rolling_extreme(is_repeat, window, np.maximum)

    boundaries = np.append(
        np.flatnonzero(run_starts(is_removed, doc_indices)), chunk.size
    )
    removed_runs = np.flatnonzero(is_removed[boundaries[:-1]])
    starts = boundaries[removed_runs]
    ends = boundaries[removed_runs + 1]
    doc_starts = offsets[doc_indices[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )

    kept_offsets = sizes_to_offsets(~is_removed)[offsets]
    kept_words = chunk.words.vocabulary.take(chunk.words.codes[~is_removed])
    return pa.table(
        {
            "doc_id": chunk.rows["doc_id"],
            "n_words": np.diff(offsets),
            "n_removed": np.diff(offsets - kept_offsets),
            "removed": to_list_array(spans, np.searchsorted(starts, offsets)),
            "kept_text": pc.binary_join(
                to_list_array(kept_words, kept_offsets), pa.scalar(" ", kept_words.type)
            ),
        }
    )


def _pack_messages(
    target_col: str,
    target_ids: np.ndarray,
    source_col: str,
    source_id: int,
    **payloads: np.ndarray
) -> pa.Table:
    """Group ``payloads`` by target, returning one row per target and one array column per payload."""
    order = np.argsort(target_ids, kind="stable")
    starts = np.flatnonzero(run_starts(target_ids[order]))
    offsets = np.append(starts, len(order))
    return pa.table(
        {
            target_col: target_ids[order[starts]].astype(np.int32),
            source_col: np.full(len(starts), source_id, np.int32),
        }
        | {
            name: to_list_array(values[order], offsets)
            for name, values in payloads.items()
        }
    )


def _flatten_payload(parcels: pa.Table, payload_col: str) -> np.ndarray:
    return parcels[payload_col].combine_chunks().flatten().to_numpy()


def _payload_labels(parcels: pa.Table, label_col: str, payload_col: str) -> np.ndarray:
    """Repeat each row's ``label_col`` value to align with the output of ``_flatten_payload``."""
    return np.repeat(
        parcels[label_col].to_numpy(),
        pc.list_value_length(parcels[payload_col]).to_numpy(),
    )


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )
