from itertools import chain

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gessolake.llm.arrays import hash_words, mix_hashes
from gessolake.llm.order_minhash import (
    entries,
    hash_functions,
    occurrence_shingles,
    minhash_positions,
    within_edit_distance,
)
from tests.llm.samples import edit_distance, apply_random_edits

SEQUENCES = st.lists(st.integers(0, 2), max_size=14)
PIECES = st.sampled_from([*"ab \t\n\v\f\r\0\x08\x0e\xa0é語", "12345678", "87654321"])


def hash_tokens(token_ids):
    return mix_hashes(np.array(token_ids, np.uint64) + np.uint64(1))


def signature_agreement(a, b):
    hash_fns = hash_functions(4000)
    shingles = (occurrence_shingles(hash_tokens(x), 1) for x in (a, b))
    signature_a, signature_b = (
        entries(x[minhash_positions(x, hash_fns, 3)], hash_fns) for x in shingles
    )
    return np.mean(signature_a == signature_b)


@settings(max_examples=500, deadline=None)
@given(SEQUENCES, SEQUENCES, st.integers(0, 15))
def test_banded_alignment_matches_full_edit_distance(a, b, max_distance):
    assert within_edit_distance(hash_tokens(a), hash_tokens(b), max_distance) == (
        edit_distance(a, b) <= max_distance
    )


@pytest.mark.parametrize("period", [1, 2, 7, 2_000])
@pytest.mark.parametrize("edits", [1, 12, 150])
def test_edit_distance_threshold_is_exact_for_long_repetitive_texts(period, edits):
    original = " ".join(str(i % period) for i in range(2_000))
    a, b = (
        hash_words(pa.array([text]))[0]
        for text in (original, apply_random_edits(original, period, edits))
    )
    distance = int(edit_distance(a, b))
    assert within_edit_distance(a, b, distance) and within_edit_distance(
        b, a, distance + 40
    )
    assert not within_edit_distance(a, b, distance - 1) and not within_edit_distance(
        b, a, distance - 1
    )


@settings(max_examples=500, deadline=None)
@given(st.lists(st.lists(PIECES, max_size=30).map("".join), min_size=1, max_size=6))
def test_word_hashes_are_consistent_and_collision_free(corpus):
    hashes, offsets = hash_words(pa.array(["sliced off", *corpus])[1:])
    words = [text.encode().split() for text in corpus]
    assert np.diff(offsets).tolist() == [len(doc_words) for doc_words in words]
    pairs = set(zip(chain(*words), hashes.tolist(), strict=True))
    assert len(pairs) == len(set(chain(*words))) == len(set(hashes.tolist()))


def test_repeated_shingles_get_distinct_occurrence_labels():
    short, long = (
        occurrence_shingles(hash_tokens([1, 2] * n), 2).tolist() for n in (3, 10)
    )
    assert len(set(long)) == 19 and long[:5] == short


def test_signature_agreement_reflects_shingle_overlap_and_order():
    assert signature_agreement(range(900), range(100, 1000)) == pytest.approx(
        0.8**3, abs=0.03
    )
    # The three sampled shingles keep their order only if they all come from the same half.
    assert signature_agreement(
        range(1000), [*range(500, 1000), *range(500)]
    ) == pytest.approx(0.25, abs=0.03)
    assert signature_agreement(range(500), range(500, 1000)) == 0
