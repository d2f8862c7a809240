"""Test graph and similarity jobs against brute-force reference implementations."""

import random
import re
import unicodedata
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, combinations_with_replacement, pairwise

import pytest

from gessolake.operators.baskets import ITEMS_PER_TILE, count_cooccurrences
from gessolake.operators.graph import assign_clusters
from gessolake.operators.similarity import similar_sets
from gessolake.plans.matching import artist_name_clusters, duplicate_work_clusters
from gessolake.plans.network import network_popularity
from tests.support import (
    to_multiset,
    catalogue,
    reference_components,
    frame,
    query,
    rows,
    stored,
    within_one_edit,
)


def folded(text):
    return re.sub(r"[ \t\r\n]+", " ", (text or "").lower()).strip(" ")


def clean_works(dataset):
    return query(dataset, "SELECT * FROM clean_artwork")


def expected_name_clusters(artists):
    normalised = [
        (artist_id, folded(unicodedata.normalize("NFC", name or "")))
        for artist_id, name in artists
    ]
    named = [
        (artist_id, name)
        for artist_id, name in normalised
        if artist_id is not None and name
    ]
    edges = [
        (a, b) for (a, x), (b, y) in combinations(named, 2) if within_one_edit(x, y)
    ]
    return reference_components(
        {artist_id for artist_id, _ in normalised} - {None}, edges
    )


def test_clustering_handles_chains_stars_and_isolated_nodes(spark):
    nodes = random.Random(5).sample(range(-1000, 1000), 420)
    edges = [*pairwise(nodes[:300]), *[(nodes[300], leaf) for leaf in nodes[300:400]]]
    nodes_df = frame(spark, "id long", zip(nodes))
    result_df = assign_clusters(nodes_df, "id", frame(spark, "a long, b long", edges))
    assert rows(result_df) == reference_components(nodes, edges)


def test_work_clusters_match_reference(case):
    spark, dataset = case
    works = {work[0]: work for work in clean_works(dataset) if work[0] is not None}
    groups = defaultdict(list)
    for work_id, name, artist_id, _, _ in works.values():
        if artist_id is not None and folded(name):
            groups[artist_id, folded(name)].append(work_id)
    for work_id, url in stored(dataset, "image_link"):
        if work_id in works and url:
            groups[url].append(work_id)
    edges = [edge for group in groups.values() for edge in pairwise(group)]
    assert rows(duplicate_work_clusters(spark, dataset)) == reference_components(
        works, edges
    )


def test_unknown_work_does_not_connect_clusters(spark):
    links = [(1, "a"), (9, "a"), (9, "b"), (2, "b")]
    tables = catalogue(
        spark, artwork=[{"work_id": 1}, {"work_id": 2}], image_link=links
    )
    assert rows(duplicate_work_clusters(spark, tables)) == to_multiset(
        [(1, 1, 1), (2, 2, 1)]
    )


def test_name_clusters_match_reference(case):
    spark, dataset = case
    expected = expected_name_clusters(stored(dataset, "artist"))
    assert rows(artist_name_clusters(spark, dataset)) == expected


def test_names_match_with_single_edit_at_any_position(spark):
    rng = random.Random(7)
    names = ["ab", "ba", "🌙", "x", " ", None, "Zoe\u0308 Q", "ZOË  Qi"]
    for length in [*range(3, 9), 700]:
        for position in range(length + 1) if length < 9 else (0, 349, 350, 699, 700):
            for inserted, n_deleted in [("#", 0), ("#", 1), ("", 1), ("##", 1)]:
                name = "".join(
                    chr(rng.randrange(0x4E00, 0x9000)) for _ in range(length)
                )
                names += [
                    name,
                    name[:position] + inserted + name[position + n_deleted :],
                ]
    artists = list(enumerate(names))
    result_df = artist_name_clusters(spark, catalogue(spark, artist=artists))
    assert rows(result_df) == expected_name_clusters(artists)


@pytest.mark.parametrize(
    ("threshold", "min_weight"),
    [("1/5", 0), ("1/2", 0), ("1", 0), ("1/5", 900), ("1/2", 7000)],
)
def test_similar_sets_matches_brute_force_jaccard(any_scale, threshold, min_weight):
    rng, sets = random.Random(11), []
    for size in [1, 2, 3, 5, 5, 8, 13, 40, 300] * 2:
        base = rng.sample(range(3, 600), size)
        for _ in range(4):
            variant = {x if rng.random() < 0.8 else rng.randrange(600) for x in base}
            sets.append({0, 1} | variant)
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if min(len(x), len(y)) >= 4
        and Fraction(len(x & y), len(x | y)) >= Fraction(threshold)
        if sum(x & y) >= min_weight
    ]
    members = [
        (set_id, item, item) for set_id, items in enumerate(sets) for item in items
    ]
    members = frame(any_scale, "owner long, item long, weight long", members)
    result_df = similar_sets(
        members, float(Fraction(threshold)), 4, min_weight=min_weight
    )
    assert expected and rows(result_df) == to_multiset(expected)


def test_counts_cooccurrences_across_multiple_tiles(any_scale):
    rng = random.Random(13)
    vocabulary = range(3 * ITEMS_PER_TILE)
    baskets = [rng.choices(vocabulary, k=size) for size in [120, *[4] * 900]]
    members = [
        (i, item) for i, basket in enumerate(baskets) for item in [*basket, None]
    ]
    pair_counts = Counter(
        p for b in baskets for p in combinations_with_replacement(sorted(set(b)), 2)
    )
    result_df = count_cooccurrences(
        frame(any_scale, "no int, item int", members), "no", "item"
    )
    assert rows(result_df) == to_multiset((*pair, n) for pair, n in pair_counts.items())


def test_network_popularity_matches_reference_pagerank(case):
    spark, dataset = case
    weights = defaultdict(Counter)
    for _, _, artist, _, museum in clean_works(dataset):
        if artist is not None and museum is not None:
            weights["artist", artist]["museum", museum] += 1
            weights["museum", museum]["artist", artist] += 1
    scores = {node: 1 / len(weights) for node in weights}
    for _ in range(20):
        contributions = Counter()
        for node, neighbours in weights.items():
            for neighbour, weight in neighbours.items():
                contributions[neighbour] += scores[node] * weight / neighbours.total()
        scores = {
            node: 0.15 / len(weights) + 0.85 * contributions[node] for node in weights
        }
    actual = network_popularity(spark, dataset).collect()
    assert len(actual) == len(scores)
    assert {(kind, node_id): score for kind, node_id, score in actual} == pytest.approx(
        scores, rel=1e-9
    )
