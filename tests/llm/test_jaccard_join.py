from functools import partial
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from gessolake.definitions import get_sql_definition
from gessolake.llm.arrays import mix_hashes
from gessolake.llm.commonness import COUNTER_BITS, build_frequency_sketch
from gessolake.llm.jaccard_join import (
    PrefixMatcher,
    JaccardConfig,
    jaccard_components,
    jaccard_pairs,
    prefix,
    shingle_sets,
)
from gessolake.llm.queries import shingle_components
from tests.llm.samples import apply_random_edits, generate_text, texts
from tests.support import (
    assert_same_table,
    to_multiset,
    reference_components,
    rows,
    run_sql,
)

pytestmark = pytest.mark.usefixtures("python_tasks")

STRICT_SIMILARITY = JaccardConfig(shingle_words=3, percent=90)
RANDOM_FREQUENCIES = np.random.default_rng(0).integers(
    0, 3, 1 << COUNTER_BITS, np.uint8
)
SETS = st.sets(st.integers(1, 14), min_size=1)


def shingles_of(text):
    tokens = text.encode().lower().split()
    return frozenset(
        tuple(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    )


def brute_force_pairs(sets, percent):
    pairs = combinations(sorted(sets.items()), 2)
    return [
        (a, b)
        for (a, x), (b, y) in pairs
        if x and 100 * len(x & y) >= percent * len(x | y)
    ]


def mixed_corpus():
    base_text = generate_text(1, 120)
    boilerplate = generate_text(2, 100)
    chain = [generate_text(3, 200)]
    for step in range(12):
        chain.append(apply_random_edits(chain[-1], step, 3))
    variants = [
        apply_random_edits(base_text, seed, 1 + seed % 4) for seed in range(150)
    ]
    templated = [
        f"{boilerplate} {generate_text(100 + seed, 2 + seed % 20)}"
        for seed in range(80)
    ]
    truncated = [generate_text(4, length) for length in range(1, 140, 3)]
    return list(
        enumerate(
            [*variants, *templated, *chain, *truncated, chain[0].upper(), "", " "]
        )
    )


@settings(max_examples=500, deadline=None)
@given(SETS, SETS, st.integers(1, 100), st.integers(0, 3))
def test_similar_sets_share_prefix_shingle_under_every_ordering(a, b, percent, order):
    hashed = (mix_hashes(np.array(list(shingles), np.uint64)) for shingles in (a, b))
    prefix_a, prefix_b = (
        prefix(x, order, RANDOM_FREQUENCIES, JaccardConfig(3, percent)) for x in hashed
    )
    assert set(prefix_a) & set(prefix_b) or 100 * len(a & b) < percent * len(a | b)


def test_each_additional_ordering_reduces_false_positives():
    doc_texts = [
        f"{generate_text(i, 100)} {'wordiness ' * 3}{generate_text(i % 30 + 999, 4)}"
        for i in range(90)
    ]
    empty_sketch = SimpleNamespace(value=np.zeros(1 << COUNTER_BITS, np.uint8))
    filters = PrefixMatcher(
        empty_sketch, STRICT_SIMILARITY, pa.array(doc_texts)
    ).filters
    is_candidate = np.array(
        [[overlap(i) > 0 for i in range(90)] for overlap in filters]
    )
    after_one, after_two, after_three = (
        np.logical_and.accumulate(is_candidate).sum(axis=(1, 2)) - 90
    )
    assert after_one > after_two > after_three


def test_prefixes_exclude_boilerplate(spark):
    boilerplate = generate_text(0, 80)
    doc_texts = [f"{boilerplate} {generate_text(seed, 20)}" for seed in range(1, 50)]
    sketch = build_frequency_sketch(
        texts(spark, enumerate(doc_texts)), partial(shingle_sets, width=3)
    )
    boilerplate_shingles, *sets = shingle_sets(pa.array([boilerplate, *doc_texts]), 3)
    prefixes = [
        prefix(shingles, order, sketch, STRICT_SIMILARITY)
        for shingles in sets
        for order in range(3)
    ]
    assert not np.isin(np.concatenate(prefixes), boilerplate_shingles).any()


@pytest.mark.parametrize(
    ("session", "percent", "orders"), [("large_scale", 90, 3), ("spark", 60, 1)]
)
def test_connected_components_match_brute_force(request, session, percent, orders):
    records = mixed_corpus()
    sets = {doc_id: shingles_of(text) for doc_id, text in records}
    expected = reference_components(sets, brute_force_pairs(sets, percent))
    docs = texts(request.getfixturevalue(session), records)
    result_df = jaccard_components(
        docs, JaccardConfig(3, percent, orders), tile_words=1_500
    )
    assert rows(result_df) == to_multiset(
        (doc_id, len(sets[doc_id]), min_id) for doc_id, min_id, _ in expected
    )


def test_pairs_match_brute_force_over_distinct_shingle_sets(spark):
    records = mixed_corpus()
    ids = {
        shingles_of(text): doc_id for doc_id, text in reversed(records) if text.strip()
    }
    pairs, members = jaccard_pairs(
        texts(spark, records), STRICT_SIMILARITY, tile_words=1_500
    )
    assert rows(pairs) == to_multiset(
        brute_force_pairs({doc_id: shingles for shingles, doc_id in ids.items()}, 90)
    )
    assert rows(members) == to_multiset(
        (doc_id, ids.get(shingles_of(text))) for doc_id, text in records
    )


def test_shingle_components_matches_sql_definition(spark, sample_dataset):
    expected = run_sql(sample_dataset, get_sql_definition(shingle_components))
    assert_same_table(shingle_components(spark, sample_dataset).toArrow(), expected)


def test_handles_edge_case_rows(spark):
    long_text = " ".join(f"w{n}" for n in range(200_000))
    twelve_words = "a b c d e f g h i j k l"
    cases = [
        (1, None, 0, 1),
        (2, "", 0, 2),
        (None, "two words", 1, None),
        (4, "Two\x0bWORDS ", 1, None),
        (5, "É", 1, 5),
        (6, "é", 1, 6),
        (7, long_text, 199_998, 7),
        (8, f"{long_text} and more", 200_000, 7),
        (9, twelve_words, 10, 9),
        (10, twelve_words[:-2], 9, 9),
        (11, "la la la", 1, 11),
        (12, "la la la la la", 1, 11),
        (12, "la la", 1, 12),
    ]
    docs = texts(spark, [case[:2] for case in cases] * 2)
    docs = docs.withColumns(
        {name: lit(0) for name in ("key", "node", "size", "digest")}
    )
    assert rows(jaccard_components(docs, STRICT_SIMILARITY)) == to_multiset(
        (c[0], *c[2:]) for c in cases
    )
    assert jaccard_components(texts(spark, [])).collect() == []
    with pytest.raises(ValueError, match="percent"):
        jaccard_components(docs, JaccardConfig(percent=0))
