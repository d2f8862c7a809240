import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from gessolake.llm import near_duplicates
from gessolake.llm.near_duplicates import (
    AlignmentJudge,
    NearDuplicateConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from gessolake.llm.queries import near_copies
from tests.llm.samples import edit_distance, apply_random_edits, generate_text, texts
from tests.support import to_multiset, reference_components, rows, stored

pytestmark = pytest.mark.usefixtures("python_tasks")


def reference_match_predicate(records):
    """Return a predicate that checks whether two documents are near-duplicates.

    The full edit distance is skipped only for pairs that share too few words to match.
    """
    tokens = {
        doc_id: [hash(word) for word in text.lower().split()]
        for doc_id, text in records
    }
    bags = {
        i: {w + k for w, n in Counter(tokens[i]).items() for k in range(n)}
        for i in tokens
    }

    def is_match(a, b):
        min_len, max_len = sorted([len(tokens[a]), len(tokens[b])])
        is_candidate = (
            5 * min_len >= 4 * max_len and 5 * len(bags[a] & bags[b]) >= 4 * max_len
        )
        return is_candidate and 5 * edit_distance(tokens[a], tokens[b]) <= max_len

    return is_match


def brute_force_clusters(records):
    is_match, clusters = reference_match_predicate(records), {
        doc_id: {doc_id} for doc_id, _ in records
    }
    for a, b in combinations(clusters, 2):
        if clusters[a] is not clusters[b] and is_match(a, b):
            clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    return to_multiset(
        (doc_id, min(members), len(members)) for doc_id, members in clusters.items()
    )


def count_texts_and_alignments(spark, monkeypatch, corpus):
    """Return the number of texts assigned to comparison cells and the number of pairs aligned."""
    text_count, alignment_count = (spark.sparkContext.accumulator(0) for _ in range(2))

    class CountingJudge(AlignmentJudge):
        def __init__(self, config, cell):
            text_count.add(len(cell))
            super().__init__(config, cell)

        def confirms(self, text, other):
            alignment_count.add(1)
            return super().confirms(text, other)

    monkeypatch.setattr(near_duplicates, "AlignmentJudge", CountingJudge)
    near_duplicate_classes(texts(spark, enumerate(corpus)))
    return text_count.value, alignment_count.value


def test_clusters_match_brute_force(any_scale):
    template = generate_text(1, 120)
    boilerplate = generate_text(2, 100)
    chain = [generate_text(3, 200)]
    for step in range(12):
        chain.append(apply_random_edits(chain[-1], step, 3))
    variants = [apply_random_edits(template, seed, seed % 16) for seed in range(150)]
    edited_variants = [apply_random_edits(text, "again", 1) for text in variants[::7]]
    prefixed = [
        f"{boilerplate} {generate_text(100 + seed, 10 + seed % 40)}"
        for seed in range(80)
    ]
    swapped = [
        f"{generate_text(4, 100)} {generate_text(5, 100)}",
        f"{generate_text(5, 100)} {generate_text(4, 100)}",
    ]
    records = list(
        enumerate(
            [*variants, *edited_variants, *prefixed, *chain, *swapped, template.upper()]
        )
    )
    actual = near_duplicate_classes(
        texts(any_scale, records), tile_words=2_000
    ).collect()
    assert to_multiset(row[:3] for row in actual) == brute_force_clusters(records)
    assert all(row.kept == (row.doc_id == row.class_id) for row in actual)


def test_recall_against_pairwise_edit_similarity(spark, sample_dataset):
    records = [row[:2] for row in stored(sample_dataset, "documents")]
    is_match = reference_match_predicate(records)
    edges = [pair for pair in combinations(dict(records), 2) if is_match(*pair)]
    expected = {
        doc_id: min_id
        for doc_id, min_id, _ in reference_components(dict(records), edges)
    }
    actual = dict(
        near_copies(spark, sample_dataset).select("doc_id", "class_id").collect()
    )
    assert all(
        expected[doc_id] == expected[class_id] for doc_id, class_id in actual.items()
    )
    tokens = {doc_id: text.lower().split() for doc_id, text in records}
    assert (
        np.mean([actual[a] == actual[b] for a, b in edges if tokens[a] != tokens[b]])
        >= 0.95
    )


def test_detects_isolated_pairs_at_similarity_threshold(spark):
    originals = [generate_text(seed, 100) for seed in range(200)]
    corpus = [
        *originals,
        *[apply_random_edits(text, seed, 20) for seed, text in enumerate(originals)],
    ]
    assert (
        near_duplicate_classes(texts(spark, enumerate(corpus)))
        .filter("NOT kept")
        .count()
        >= 180
    )


@settings(max_examples=300, deadline=None)
@given(st.integers(1, 150), st.integers(0, 20), st.integers(0, 30), st.integers(0, 30))
def test_candidate_pruning_keeps_matching_pairs(length, edits, n_dropped, n_added):
    text = generate_text(length, length)
    edited = " ".join(
        f"{apply_random_edits(text + ' end' * edits, n_dropped, edits)} {generate_text(0, n_added)}".split()[
            n_dropped:
        ]
    )
    max_len = max(len(text.split()), len(edited.split()))
    similarity = 1 - edit_distance(text.split(), edited.split() or [""]) / max_len
    judge = AlignmentJudge(
        NearDuplicateConfig(min_similarity=similarity), pa.array([text, edited])
    )
    for index in (0, 1):
        assert list(judge.candidates(index, np.arange(2) != index)) == [1 - index]
    assert judge.confirms(0, 1)


def test_texts_with_reordered_paragraphs_are_pruned_before_alignment(
    spark, monkeypatch
):
    paragraphs = [generate_text(seed, 50) for seed in range(16)]
    corpus = [
        " ".join(random.Random(seed).sample(paragraphs, 16)) for seed in range(640)
    ]
    text_count, alignment_count = count_texts_and_alignments(spark, monkeypatch, corpus)
    assert text_count >= len(corpus) > 10 * alignment_count


def test_texts_sharing_only_boilerplate_are_not_aligned(spark, monkeypatch):
    corpus = [
        f"{generate_text(0, 60)} {generate_text(seed, 45)}" for seed in range(1, 1_000)
    ]
    text_count, alignment_count = count_texts_and_alignments(
        spark, monkeypatch, [*corpus, apply_random_edits(corpus[0], 0, 5)]
    )
    assert text_count < len(corpus) / 4 and alignment_count == 1


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    records = [
        (1, None),
        (2, ""),
        (3, " "),
        (None, "two words"),
        (4, "Two\twords"),
        (5, "two"),
    ]
    records += [
        (6, long_text),
        (7, apply_random_edits(long_text, 1, 300)),
        (8, f"{long_text[:500_000]} {generate_text(2, 100_000)}"),
    ]
    records += [(9, "again"), (9, "again"), (9, "other")]
    docs = texts(spark, records).withColumns({"node": lit(1), "_key": lit(2)})
    expected = [(*records[i], 1, 2) for i in (0, 3, 5, 6, 8, 9, 11)]
    assert rows(drop_near_duplicates(docs)) == to_multiset(expected)
    assert near_duplicate_classes(texts(spark, [])).collect() == []
