"""Tests for model output, accuracy on held-out works and absence of label leakage."""

import math
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, reverse, when

from gessolake import Catalogue
from gessolake.learning.price_model import predict_regular_price
from gessolake.learning.recommendations import recommend_artists_to_museums
from gessolake.learning.segments import museum_segments
from gessolake.learning.style_model import predict_work_style
from gessolake.learning.subject_model import suggest_work_subjects
from tests.support import (
    to_multiset,
    catalogue,
    column,
    counting_rows,
    frame,
    query,
    rows,
)

TAGS = """SELECT work_id, subject FROM clean_work_subject SEMI JOIN artwork USING (work_id)
          WHERE subject IS NOT NULL"""
HOLDINGS = """SELECT DISTINCT museum_id, artist_id FROM artwork
              WHERE museum_id IS NOT NULL AND artist_id IS NOT NULL ORDER BY ALL"""


def expected_split(work_id, is_labelled, unlabelled_split="unlabelled"):
    return unlabelled_split if not is_labelled else "train" if work_id % 5 else "test"


def with_test_labels_changed(spark, dataset, table, label_col, corrupt_fn):
    """Return a clean catalogue with corrupted labels for the held-out works."""
    tables = Catalogue.open(spark, dataset)
    corrupted_label = when(
        col("work_id") % 5 == 0, corrupt_fn(col(label_col))
    ).otherwise(col(label_col))

    def read_table(name):
        return tables.clean(name).withColumns(
            {label_col: corrupted_label} if name == table else {}
        )

    return Catalogue(spark, read_table, is_clean=True)


def test_style_model_predicts_a_training_label_for_every_work(case):
    spark, dataset = case
    works = query(
        dataset, "SELECT work_id, style FROM clean_artwork WHERE work_id IS NOT NULL"
    )
    predictions = predict_work_style(spark, dataset).collect()
    expected = [
        (work, expected_split(work, style is not None), style) for work, style in works
    ]
    assert to_multiset(row[:3] for row in predictions) == to_multiset(expected)
    assert {row.predicted_style for row in predictions} <= {
        r.style for r in predictions if r.split == "train"
    }


def test_style_model_beats_baseline_without_label_leakage(spark, sample_dataset):
    predictions = predict_work_style(spark, sample_dataset).collect()
    ((majority_style, _),) = Counter(
        r.style for r in predictions if r.split == "train"
    ).most_common(1)
    test_rows = [row for row in predictions if row.split == "test"]
    baseline_accuracy = fmean(row.style == majority_style for row in test_rows)
    assert (
        fmean(row.style == row.predicted_style for row in test_rows)
        > baseline_accuracy + 0.4
    )

    corrupted_tables = with_test_labels_changed(
        spark, sample_dataset, "artwork", "style", reverse
    )
    rerun_df = predict_work_style(spark, corrupted_tables).select(
        "work_id", "predicted_style"
    )
    assert rows(rerun_df) == to_multiset(
        (row.work_id, row.predicted_style) for row in predictions
    )


def test_style_model_supports_high_cardinality_labels(spark):
    works = [
        {"work_id": i, "artist_id": i // 10, "style": f"s{i // 10}"} for i in range(700)
    ]
    predictions = predict_work_style(spark, catalogue(spark, artwork=works)).collect()
    assert len(predictions) == 700 and all(
        row.predicted_style == row.style for row in predictions
    )


def test_price_model_predicts_a_price_for_every_offer(case):
    spark, dataset = case
    offers = query(
        dataset, "FROM clean_product_size WHERE work_id NOTNULL AND size_id NOTNULL"
    )
    predictions = predict_regular_price(spark, dataset).collect()
    expected = [
        (work, size, expected_split(work, (price or 0) > 0), price)
        for work, size, _, price in offers
    ]
    assert to_multiset(row[:4] for row in predictions) == to_multiset(expected)
    assert all(0 < row.predicted_price < math.inf for row in predictions)


def test_price_model_beats_baseline_without_label_leakage(spark, sample_dataset):
    predictions = sorted(predict_regular_price(spark, sample_dataset).collect())
    log_prices_by_size = defaultdict(list)
    for row in predictions:
        if row.split == "train":
            log_prices_by_size[row.size_id].append(math.log(row.regular_price))
    mean_log_prices = {
        size: fmean(values) for size, values in log_prices_by_size.items()
    }
    test_rows = [
        row
        for row in predictions
        if row.split == "test" and row.size_id in mean_log_prices
    ]
    baseline_error = fmean(
        abs(math.log(row.regular_price) - mean_log_prices[row.size_id])
        for row in test_rows
    )
    model_error = fmean(
        abs(math.log(float(row.regular_price) / row.predicted_price))
        for row in test_rows
    )
    assert model_error < 0.6 * baseline_error

    corrupted_tables = with_test_labels_changed(
        spark, sample_dataset, "product_size", "regular_price", lambda price: price * 9
    )
    rerun_predictions = sorted(predict_regular_price(spark, corrupted_tables).collect())
    assert np.allclose(
        [row[-1] for row in rerun_predictions],
        [row[-1] for row in predictions],
        rtol=1e-9,
    )


def test_empty_training_set_produces_no_predictions(spark):
    tables = catalogue(
        spark,
        artwork=[{"work_id": 5, "style": "Drift"}],
        product_size=[(5, 1, 2, 3)],
        work_subject=[(5, "Boats")],
    )
    assert column(predict_work_style(spark, tables), "predicted_style") == [None]
    assert column(predict_regular_price(spark, tables), "predicted_price") == [None]
    assert suggest_work_subjects(spark, tables).isEmpty()


def test_subject_model_suggests_three_distinct_training_labels(case):
    spark, dataset = case
    tags = query(dataset, TAGS)
    tagged_works = {work for work, _ in tags}
    works = query(
        dataset, "SELECT DISTINCT work_id FROM artwork WHERE work_id IS NOT NULL"
    )
    splits = {
        work: expected_split(work, work in tagged_works, "untagged")
        for (work,) in works
    }
    suggestions = suggest_work_subjects(spark, dataset).collect()
    expected = [
        (work, rank, split)
        for work, split in splits.items()
        if split != "train"
        for rank in (1, 2, 3)
    ]
    assert to_multiset(row[:3] for row in suggestions) == to_multiset(expected)
    assert len({(row.work_id, row.subject) for row in suggestions}) == len(suggestions)
    assert {row.subject for row in suggestions} <= {
        subject for work, subject in tags if work % 5
    }


def test_subject_model_beats_baseline_without_label_leakage(spark, sample_dataset):
    tags = set(query(sample_dataset, TAGS))
    top_subjects = dict(
        Counter(subject for work, subject in tags if work % 5).most_common(3)
    )
    baseline_hits = sum(
        subject in top_subjects for work, subject in tags if work % 5 == 0
    )
    suggestions = suggest_work_subjects(spark, sample_dataset).collect()
    assert (
        sum((row.work_id, row.subject) in tags for row in suggestions)
        > 1.25 * baseline_hits
    )

    corrupted_tables = with_test_labels_changed(
        spark, sample_dataset, "work_subject", "subject", reverse
    )
    assert rows(suggest_work_subjects(spark, corrupted_tables)) == to_multiset(
        suggestions
    )


def style_profiles(dataset):
    works = query(
        dataset, "FROM clean_artwork WHERE museum_id NOTNULL AND style NOTNULL"
    )
    style_counts_by_museum = defaultdict(Counter)
    styles = sorted({work[3] for work in works})
    for *_, style, museum in works:
        style_counts_by_museum[museum][style] += 1
    return {
        museum: (
            counts.total(),
            np.array([counts[style] for style in styles]) / counts.total(),
        )
        for museum, counts in style_counts_by_museum.items()
        if counts.total() >= 5
    }


def test_distances_are_measured_from_segment_centroid(case):
    spark, dataset = case
    profiles = style_profiles(dataset)
    assignments = museum_segments(spark, dataset).collect()
    assert to_multiset(row[:2] for row in assignments) == to_multiset(
        (museum, n) for museum, (n, _) in profiles.items()
    )
    for row in assignments:
        member_vectors = [
            profiles[other.museum_id][1]
            for other in assignments
            if other.segment == row.segment
        ]
        centroid = np.mean(member_vectors, axis=0)
        distance = np.linalg.norm(profiles[row.museum_id][1] - centroid)
        assert row.segment in range(6) and row.distance == pytest.approx(
            distance, abs=1e-7
        )


def test_segments_explain_at_least_a_quarter_of_variance(spark, sample_dataset):
    vectors = np.array(
        [shares for _, shares in style_profiles(sample_dataset).values()]
    )
    assignments = museum_segments(spark, sample_dataset).collect()
    assert {row.segment for row in assignments} == set(range(6))
    total_sum_of_squares = ((vectors - vectors.mean(axis=0)) ** 2).sum()
    assert sum(row.distance**2 for row in assignments) <= 0.75 * total_sum_of_squares


def test_segments_separate_museums_by_rare_styles(spark):
    common_styles = [f"common {i}" for i in range(150)]
    museum_styles = [
        (museum, style)
        for museum in range(60)
        for style in common_styles + [f"rare {museum % 6}"] * (30 + museum // 6)
    ]
    works = [
        {"work_id": i, "museum_id": m, "style": s}
        for i, (m, s) in enumerate(museum_styles)
    ]
    assignments = museum_segments(spark, catalogue(spark, artwork=works)).collect()
    assert len({row.segment for row in assignments}) == 6
    assert len({(row.segment, row.museum_id % 6) for row in assignments}) == 6


def as_works(holdings):
    return [{"museum_id": museum, "artist_id": artist} for museum, artist in holdings]


def test_recommendations_match_brute_force_scoring(case):
    spark, dataset = case
    holdings = query(dataset, HOLDINGS)
    artists_by_museum = defaultdict(set)
    for museum, artist in holdings:
        artists_by_museum[museum].add(artist)
    museum_counts = Counter(artist for _, artist in holdings)
    popularity = {
        artist: n / len(artists_by_museum) for artist, n in museum_counts.items()
    }
    hashes_expr = "transform(sequence(1, 32), draw -> xxhash64(a, draw))"
    hashed_df = frame(spark, "m long, a long", holdings).selectExpr(
        "*", "xxhash64(m, a)", hashes_expr
    )
    sort_keys, weighted_hashes = {}, {}
    for museum, artist, sort_keys[museum, artist], hashes in hashed_df.collect():
        weighted_hashes[artist] = [
            (h % 2, -np.log(h % 2**64 / 2**64) * museum_counts[artist] ** 0.5)
            for h in hashes
        ]
    lsh_buckets = defaultdict(set)
    cooccurrence = defaultdict(Counter)
    expected = []
    for museum, artists in artists_by_museum.items():
        for hash_index in range(32):
            candidates = sorted(
                (
                    (*weighted_hashes[a][hash_index], a)
                    for a in artists
                    if museum_counts[a] > 1
                ),
                reverse=True,
            )
            if (
                len(
                    minhash_artists := {
                        hash_bin: artist for hash_bin, _, artist in candidates
                    }
                )
                == 2
            ):
                lsh_buckets[frozenset(minhash_artists.values())].add(museum)
        ordered_artists = sorted(artists, key=lambda artist: sort_keys[museum, artist])
        for i, artist in enumerate(ordered_artists):
            window = (ordered_artists[i + 1 :] + ordered_artists[:i])[:24]
            for other in window:
                cooccurrence[artist][other] += (
                    len(window) / (len(artists) - 1) / (museum_counts[artist] + 20)
                )
    top_neighbours = {
        artist: sorted(
            (-round(weight, 12), -museum_counts[b], b) for b, weight in weights.items()
        )[:24]
        for artist, weights in cooccurrence.items()
    }
    for museum, artists in artists_by_museum.items():
        scores = {
            artist: share
            for artist, share in popularity.items()
            if artist not in artists
        }
        for negated_weight, _, neighbour in (
            entry for a in artists for entry in top_neighbours.get(a, [])
        ):
            if neighbour not in artists:
                scores[neighbour] -= negated_weight / len(artists) ** 0.5
        for bucket in lsh_buckets.values():
            if museum in bucket and (
                peer_sets := [artists_by_museum[m] for m in bucket - {museum}]
            ):
                similarity = sum(len(artists & peer) - 1 for peer in peer_sets) / sum(
                    len(artists | peer) for peer in peer_sets
                )
                for artist in set().union(*peer_sets) - artists:
                    candidate_score = (
                        sum(artist in peer for peer in peer_sets) / len(peer_sets)
                        + popularity[artist]
                    )
                    scores[artist] = max(scores[artist], similarity * candidate_score)
        top_artists = sorted(
            (-round(score, 12), artist) for artist, score in scores.items()
        )[:5]
        expected += [
            (museum, rank, artist) for rank, (_, artist) in enumerate(top_artists, 1)
        ]
    recommendations = recommend_artists_to_museums(spark, dataset).collect()
    assert to_multiset(row[:3] for row in recommendations) == to_multiset(expected)


def test_recommendations_do_not_rely_only_on_rarest_artists(spark):
    rare_holdings = [
        (museum, artist) for artist in range(60) for museum in (0, 100 + artist)
    ]
    common_holdings = [
        (museum, artist) for museum in (0, 1, 2) for artist in (70, 71, 72)
    ]
    peer_holdings = [(1, 80), (2, 80)]
    popular_holdings = [(museum, 90) for museum in (3, 4, 5)]
    tables = catalogue(
        spark,
        artwork=as_works(
            rare_holdings + common_holdings + peer_holdings + popular_holdings
        ),
    )
    recommendations = (
        recommend_artists_to_museums(spark, tables).filter("museum_id = 0").collect()
    )
    assert sorted(
        (row.recommendation_no, row.artist_id) for row in recommendations
    ) == [(1, 80), (2, 90)]


def test_recommendations_beat_popularity_baseline_on_held_out_data(
    spark, sample_dataset
):
    holdings = query(sample_dataset, HOLDINGS)
    test_mask = np.random.default_rng(0).random(len(holdings)) < 0.2
    test_holdings = {
        holding for holding, is_test in zip(holdings, test_mask, strict=True) if is_test
    }
    train_holdings = set(holdings) - test_holdings
    ranked_artists = [
        artist
        for artist, _ in Counter(
            artist for _, artist in sorted(train_holdings)
        ).most_common()
    ]
    baseline_recommendations = [
        (museum, artist)
        for museum in {museum for museum, _ in train_holdings}
        for artist in [
            artist
            for artist in ranked_artists
            if (museum, artist) not in train_holdings
        ][:5]
    ]
    recommendations = recommend_artists_to_museums(
        spark, catalogue(spark, artwork=as_works(train_holdings))
    ).collect()
    hits = len(
        test_holdings & {(row.museum_id, row.artist_id) for row in recommendations}
    )
    assert hits > 1.15 * len(test_holdings.intersection(baseline_recommendations))


def test_recommendations_scale_linearly_for_near_duplicate_museums(spark, tmp_path):
    def count_processed_rows(num_museums):
        holdings = [(m, a) for m in range(num_museums) for a in [*range(10), 100 + m]]
        tables = catalogue(spark, artwork=as_works(holdings))
        with counting_rows(spark, tmp_path) as metrics:
            assert (
                recommend_artists_to_museums(spark, tables).count() == 5 * num_museums
            )
        return metrics["written"] + metrics["shuffled"]

    assert count_processed_rows(800) < 4.5 * count_processed_rows(200)
