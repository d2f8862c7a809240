import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array_max, col, lit, unhex

from gessolake.llm.arrays import rolling_hashes
from gessolake.llm.syncmers import (
    KMER,
    SMER,
    find_anchors,
    digest,
    fingerprint,
    fingerprints,
    likeness,
    shared_passages,
)
from tests.llm.samples import peak_memory, generate_text, texts
from tests.support import frame


def closed_syncmers(text, k, s):
    def hash_smer(smer):
        return rolling_hashes(np.array([ord(c) for c in smer]), s)[0]

    smer_hashes = [
        [hash_smer(text[j : j + s]) for j in range(i, i + k - s + 1)]
        for i in range(len(text) - k + 1)
    ]
    return [
        i
        for i, hashes in enumerate(smer_hashes)
        if min(hashes) in (hashes[0], hashes[-1])
    ]


@given(st.text("abé😀", max_size=30), st.integers(1, 5), st.integers(1, 6))
def test_anchors_are_closed_syncmers(text, s, extra_len):
    hashes, positions = find_anchors(text, s + extra_len, s)
    expected = closed_syncmers(text, s + extra_len, s)
    assert positions.tolist() == (expected or [0])
    kmers = [text[pos : pos + s + extra_len] for pos in positions]
    assert len(set(kmers)) == len(set(hashes)) == len(set(zip(kmers, hashes)))


@given(st.text("abé😀", max_size=60), st.integers(1, 9))
def test_anchors_are_independent_of_chunk_size(text, chunk_size):
    assert list(zip(*find_anchors(text, 6, 2, chunk_size))) == list(
        zip(*find_anchors(text, 6, 2))
    )


def test_peak_memory_is_bounded_for_long_text():
    text = generate_text(1, 20_000) * 60
    with peak_memory() as peak:
        find_anchors(text, KMER, SMER)
        assert peak() < 5 * len(text)


def test_anchors_are_context_independent_with_bounded_gaps():
    passage = generate_text(1, 2000)
    hashes, positions = find_anchors(passage, KMER, SMER)
    embedded = set(
        zip(*find_anchors("12345" + passage + generate_text(2, 20), KMER, SMER))
    )
    assert set(zip(hashes, positions + 5)) <= embedded
    assert np.diff(positions).max() <= KMER - SMER
    assert len(hashes) / len(passage) == pytest.approx(2 / (KMER - SMER + 1), rel=0.1)


def test_similarity_and_offsets_of_moved_passage(spark):
    shared = generate_text(1, 300)
    unique_a = generate_text(2, 300)
    unique_b = generate_text(3, 300)
    cases = [
        (unique_a + shared, shared + unique_b),
        (unique_a, unique_b),
        (unique_a, unique_a),
        (None, ""),
    ]
    pairs_df = frame(spark, "a string, b string", cases).select(
        fingerprints({"a": "a", "b": "b"}).alias("of")
    )
    a, b = col("of.a"), col("of.b")
    moved, unrelated, identical, empty = pairs_df.select(
        likeness(a, b), shared_passages(a, b)
    ).collect()
    assert moved[0] == pytest.approx(1 / 3, abs=0.05)
    [(start_a, start_b, length)] = moved[1]
    assert (
        start_a - start_b == len(unique_a)
        and len(shared) - 2 * KMER <= length <= len(shared) - start_b
    )
    assert (
        tuple(unrelated) == (0.0, [])
        and identical[0] == 1.0
        and tuple(empty) == (1.0, [])
    )


def test_handles_edge_case_rows(spark):
    records = [
        (1, None),
        (None, ""),
        (3, "a" * 100),
        (3, "a" * 100),
        (4, generate_text(1, 300_000)),
        (5, "b"),
    ]
    docs = texts(spark, records).withColumn("hashes", lit("mine"))
    fingerprinted_df = docs.withColumn("print", fingerprint("text"))
    rows = fingerprinted_df.select(
        digest(col("print")), array_max("print.positions"), "hashes"
    ).collect()
    assert rows[0] == rows[1] and rows[2] == rows[3] and len(set(rows)) == 4
    assert rows[2][1:] == (100 - KMER, "mine")
    assert rows[4][1] > len(records[4][1]) - 2 * KMER
    assert texts(spark, []).select(fingerprint("text")).collect() == []


def test_replaces_invalid_utf8_bytes(spark):
    # The 0xFF byte is intentionally invalid UTF-8.
    malformed_df = spark.range(1).select(
        unhex(lit("61FF62")).cast("string").alias("text")
    )
    assert malformed_df.select(fingerprint("text") == fingerprint(lit("a�b"))).first()[
        0
    ]
