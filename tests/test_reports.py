"""Hand-computed tests for audits, rankings and summaries on small tables."""

from datetime import datetime

from gessolake.jobs.publishing import publish_database
from gessolake.plans import (
    artists,
    canvases,
    history,
    hours,
    hours_quality,
    integrity,
    matching,
    museums,
    overview,
    places,
    prices,
    styles,
    subjects,
)
from gessolake.plans.works import incomplete_works, undisplayed_works
from tests.support import to_multiset, catalogue, column, rows
from tests.test_questions import works

OFFERS = [
    (1, 1, 10, 30),
    (2, 1, 10, 5),
    (3, 1, 200, 200),
    (None, 1, None, 1),
    (None, None, 7, 7),
]
MUSEUMS = [
    (1, "A", "Rome", None, "Italy"),
    (2, "B", "Lyon", "ARA", "France"),
    (3, "C", None, None, None),
]
COLLECTION_ROWS = [
    (1, "a", 1, "Cubism", 1),
    (1, "z", 9, "Dada", 2),
    (2, "b", 1, "Baroque", 1),
    (3, "c", 2, None, 1),
    (4, "d", 1, "Dada", 2),
    (5, "e", None, None, 8),
]


def test_null_aware_empty_museums_returns_rows_without_null_foreign_keys(any_scale):
    tables = catalogue(any_scale, museum=[*MUSEUMS, {}], artwork=COLLECTION_ROWS)
    assert rows(museums.empty_museums_null_aware(any_scale, tables)) == to_multiset(
        MUSEUMS[2:]
    )


def test_unreferenced_null_aware_follows_not_in_semantics(spark):
    tables = catalogue(
        spark,
        museum=MUSEUMS,
        artwork=COLLECTION_ROWS,
        artist=[(1, "x"), (7, "y")],
        image_link=[{}],
    )
    assert rows(integrity.unreferenced_null_aware(spark, tables)) == to_multiset(
        [
            ("museum_without_work", 3, 1),
            ("unknown_artist", 2, 1),
            ("unknown_artist", 9, 1),
            ("unknown_museum", 8, 1),
        ]
    )


def test_reference_audit_duplicate_key_report_and_column_profile(spark):
    tables = catalogue(
        spark,
        artwork=COLLECTION_ROWS + COLLECTION_ROWS[3:4],
        artist=[(1, "é😀"), (7, ""), {}],
    )
    audit = rows(integrity.reference_audit(spark, tables))
    assert ("artwork", "artist_id", 7, 1, 3, 2, 1) in audit and audit.total() == 7
    assert ("image_link", "work_id", 0, 0, 0, 0, 5) in audit
    key_report = rows(integrity.duplicate_key_report(spark, tables))
    assert {
        ("artwork", 5, 2, 1, 2, 2),
        ("artist", 3, 0, 0, 0, 1),
        ("museum", 0, 0, 0, 0, 0),
    } < set(key_report)
    profile = rows(overview.column_profile(spark, tables))
    assert {
        ("artist", "full_name", 3, 2, 2, 2),
        ("artwork", "artist_id", 7, 6, 3, None),
    } < set(profile)
    assert profile.total() == 26


def test_city_filters_distinguish_numeric_values_from_embedded_digits(spark):
    cities = ["1,200", " $5", "7 Quay", "Nan", ".", "٣", "", None]
    tables = catalogue(spark, museum=[{"city": city} for city in cities])
    assert column(places.non_numeric_cities(spark, tables), "city") == [
        None,
        "",
        ".",
        "7 Quay",
        "Nan",
        "٣",
    ]
    assert column(places.cities_with_digits(spark, tables), "city") == [
        " $5",
        "1,200",
        "7 Quay",
    ]


def test_subject_frequency_and_cooccurrence(spark):
    tags = [
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (1, "b"),
        (2, None),
        (77, "b"),
        (78, "b"),
        (None, "b"),
    ]
    tables = catalogue(spark, artwork=COLLECTION_ROWS, work_subject=tags)
    assert rows(subjects.top_subjects(spark, tables)) == to_multiset(
        [("a", 2, 1), ("b", 1, 2), (None, 1, 2)]
    )
    assert rows(subjects.frequent_subjects(spark, tables, above=2)) == to_multiset(
        [("b", 4)]
    )
    assert rows(subjects.subject_pairs(spark, tables)) == to_multiset(
        [("a", "b", 1, 4 / (2 * 3))]
    )


def test_tie_for_last_rank_can_yield_no_least_popular_style(spark):
    def get_popularity_labels(*counts):
        groups = [(count, {"style": "abcdefg"[i]}) for i, count in enumerate(counts)]
        result_df = styles.style_popularity(
            spark, catalogue(spark, artwork=works(*groups, (9, {})))
        )
        return "".join(style + label[0] for style, label in sorted(result_df.collect()))

    assert get_popularity_labels(7, 6, 5, 4, 3, 2, 1) == "aMbMcMeLfLgL"
    assert get_popularity_labels(7, 6, 5, 1, 1, 1, 1) == "aMbMcM"


def test_unknown_museum_takes_dense_rank_but_is_excluded_from_output(spark):
    artwork_rows = works(
        *[(count, {"museum_id": i}) for i, count in {8: 3, 1: 2, 2: 2, 3: 1}.items()]
    )
    result_df = museums.top_museums_dense(
        spark, catalogue(spark, museum=MUSEUMS, artwork=artwork_rows), k=2
    )
    assert rows(result_df) == to_multiset([(1, "A", 2, 2), (2, "B", 2, 2)])


def test_ranks_all_offers_with_null_prices_lowest(any_scale):
    tables = catalogue(any_scale, product_size=OFFERS)
    ranks = [(2, 3, 2), (2, 3, 2), (1, 5, 1), (5, 1, 4), (4, 2, 3)]
    expected = to_multiset(
        (*offer, *rank, 5, 7, 200) for offer, rank in zip(OFFERS, ranks)
    )
    assert rows(prices.rank_all_offers(any_scale, tables)) == expected
    tiers = [(2, 3, 200), (2, 3, 200), (3, 3, 200), (1, 3, 200), (1, 1, 7)]
    expected = to_multiset((*offer[:3], *tier) for offer, tier in zip(OFFERS, tiers))
    assert rows(canvases.price_tiers_within_size(any_scale, tables)) == expected


def test_offers_with_null_work_id_are_retained_and_share_top_price(any_scale):
    result_df = prices.offers_with_work_top_price(
        any_scale, catalogue(any_scale, product_size=OFFERS)
    )
    assert rows(result_df) == to_multiset(
        (*offer[:3], top_price) for offer, top_price in zip(OFFERS, [10, 10, 200, 7, 7])
    )


def test_price_statistics_by_size_and_museum(spark):
    tables = catalogue(spark, product_size=OFFERS, artwork=COLLECTION_ROWS)
    assert rows(canvases.offer_price_outliers(spark, tables)) == to_multiset(
        [(3, 1, 200, 10, "high")]
    )
    assert rows(canvases.size_price_summary(spark, tables)) == to_multiset(
        [(1, 4, 1, 1, 10, 10, 200), (None, 1, 0, 0, 7, 7, 7)]
    )
    assert rows(prices.museum_price_extremes(spark, tables)) == to_multiset(
        [
            (1, 1, 1, 10, "INEXPENSIVE"),
            (1, 2, 1, 10, "INEXPENSIVE"),
            (1, 3, 1, 200, "EXPENSIVE"),
        ]
    )


def test_opening_hours_durations_and_defects(spark):
    valid = (1, "MONDAY", "12:00:AM", "05:30 pm")
    overnight = (1, "Friday", "13:00:PM", "01:00AM")
    invalid = (None, "Mon", "9:30:AM", None)
    tables = catalogue(
        spark, museum=MUSEUMS, museum_hours=[valid, overnight, invalid, invalid]
    )
    assert rows(hours.opening_durations(spark, tables)) == to_multiset(
        [(*valid, 0, 1050, 1050, 1050), (*overnight, 780, 60, -720, 720)]
        + [(*invalid, *[None] * 4)] * 2
    )
    defects = ["repeated_day", "bad_day", "bad_clock", "unknown_museum"] * 2
    assert rows(hours_quality.hours_defects(spark, tables)) == to_multiset(
        [(*overnight, "closes_first"), *[(*invalid, defect) for defect in defects]]
    )


def test_summaries_by_museum_place_and_country(spark):
    days = [
        {"museum_id": 1, "day": day}
        for day in ("Monday", "MONDAY", " Friday", "sunday")
    ]
    tables = catalogue(
        spark, museum=MUSEUMS + MUSEUMS[:1], artwork=COLLECTION_ROWS, museum_hours=days
    )
    assert rows(museums.museum_scorecard(spark, tables)) == to_multiset(
        [
            (1, 3, 2, 2, "Baroque", 2, 1),
            (2, 1, 1, 1, "Dada", 0, 2),
            (3, 0, 0, 0, None, 0, 3),
        ]
    )
    assert rows(places.works_by_place(spark, tables)) == to_multiset(
        [
            ("all", None, None, None, 3, 4),
            ("country", "Italy", None, None, 1, 3),
            ("state", "Italy", None, None, 1, 3),
            ("city", "Italy", None, "Rome", 1, 3),
            ("country", "France", None, None, 1, 1),
            ("state", "France", "ARA", None, 1, 1),
            ("city", "France", "ARA", "Lyon", 1, 1),
            *[
                (level, None, None, None, 1, 0)
                for level in ("country", "state", "city")
            ],
        ]
    )
    assert rows(artists.top_artists_per_country(spark, tables)) == to_multiset(
        [("Italy", 1, 2, 1), ("Italy", 2, 1, 2), ("France", 1, 1, 1)]
    )
    assert rows(places.countries_sharing_artists(spark, tables)) == to_multiset(
        [("France", "Italy", 1)]
    )


def test_similar_museums_applies_jaccard_and_artist_count_thresholds(spark):
    artists_by_museum = {1: range(6), 2: range(2, 8), 3: range(4), 4: range(5, 12)}
    artwork_rows = [
        {"museum_id": museum, "artist_id": artist}
        for museum, artist_ids in artists_by_museum.items()
        for artist in artist_ids
    ]
    assert rows(
        matching.similar_museums(spark, catalogue(spark, artwork=artwork_rows))
    ) == to_multiset([(1, 2, 4, 0.5)])


def test_subjects_are_sorted_by_frequency_then_name(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    expected = [
        ("Sky", 40),
        ("Sea", 10),
        (None, 9),
        ("", 9),
        ("Zoo", 9),
        ("apple", 9),
        ("é", 9),
    ]
    expected += [(f"rare {i:02}", 8 - i // 5) for i in range(40)]
    tags = [
        (work_id, subject)
        for subject, count in expected[::-1]
        for work_id in range(count)
    ]
    tables = catalogue(session, work_subject=tags + [(0, "rare 39")] * 50)
    assert subjects.subjects_by_use(session, tables).collect() == expected


def test_undisplayed_works_retains_duplicates_and_missing_names(spark):
    undisplayed = [(1, "A", 1, None, None)] * 2 + [
        (2, "", 1, None, None),
        (None, None, None, None, None),
    ]
    tables = catalogue(
        spark, artwork=[*undisplayed, (1, "A", 1, None, 404), (3, "B", 1, None, 404)]
    )
    assert column(undisplayed_works(spark, tables), "paintings") == [None, "", "A", "A"]


def test_duplicate_offers_are_numbered_with_surviving_row_first(any_scale):
    expected = [
        (1, 1, None, 9, 1, 4),
        (1, 1, 5, 8, 2, 4),
        (1, 1, 5, 9, 3, 4),
        (1, 1, 5, 9, 4, 4),
    ]
    expected += [(None, None, 2, None, 1, 2), (None, None, 2, 1, 2, 2)]
    offers = [row[:4] for row in expected[::-1]] + [(1, 2, 5, 9), (None, 1, 5, 9)]
    tables = catalogue(any_scale, product_size=offers)
    assert rows(integrity.number_repeated_offers(any_scale, tables)) == to_multiset(
        expected
    )


def test_subject_lists_are_deduplicated_and_sorted(spark):
    tags = [
        (1, "sea"),
        (1, "Sky"),
        (1, "sea"),
        (1, None),
        (2, None),
        (3, "a"),
        (3, ""),
        (None, ""),
    ]
    result_df = subjects.work_subject_lists(spark, catalogue(spark, work_subject=tags))
    assert rows(result_df) == to_multiset(
        [(1, "Sky, sea", 2), (2, None, 0), (3, ", a", 2)]
    )


def test_complete_work_requires_image_subject_and_price(spark):
    tables = catalogue(
        spark,
        artwork=[{"work_id": i} for i in (1, 2, 2, 3, 4, None)],
        image_link=[(1, "u"), (1, None), (2, ""), (3, " "), (None, "u")],
        work_subject=[(1, "s"), (2, "s"), (3, ""), (3, None)],
        product_size=[(1, None, 0, None), (2, 1, 5, 9), (3, 1, None, 9), (9, 1, 5, 9)],
    )
    assert rows(incomplete_works(spark, tables)) == to_multiset(
        [(2, False, True, True), (3, True, False, False), (4, False, False, False)]
    )


def test_price_is_effective_until_next_valid_change(any_scale):
    jan_1, jan_2, jan_3, jan_9 = (datetime(2025, 1, day) for day in (1, 2, 3, 9))
    changes = [
        (5, 1, 1, "upsert", 8, 9, jan_3, jan_3),
        (4, 1, 1, "delete", None, None, jan_2, jan_2),
        *[(3, 1, 1, "upsert", 7, 9, jan_2, jan_2)] * 2,
        (9, 1, 1, "upsert", 6, 9, jan_1, jan_9),
        (6, 1, 1, "UPSERT", 1, 9, jan_9, jan_9),
        (7, 1, 1, "upsert", 1, 9, None, jan_9),
        (8, 1, 2, "upsert", None, 9, jan_2, jan_2),
    ]
    tables = catalogue(any_scale, offer_change=changes)
    assert rows(history.offer_price_history(any_scale, tables)) == to_multiset(
        [
            (9, 1, 1, 6, None, jan_1, jan_2),
            (3, 1, 1, 7, 6, jan_2, jan_2),
            (5, 1, 1, 8, None, jan_3, None),
            (8, 1, 2, None, None, jan_2, None),
        ]
    )


def test_artist_reach_and_published_work_summary(any_scale):
    clean_works = [(1, "a", 1, None, 1), (2, "b", 1, None, 2), (3, "c", 1, None, 404)]
    clean_works += [(4, "d", 1, None, None), (None, "e", 9, None, 1)]
    tables = catalogue(
        any_scale,
        artist=[(1, "Ana"), (1, "Ana"), (2, "Bo"), (None, "Nobody")],
        artwork=[*clean_works, (1, "z", 2, None, 3)],
        museum=[*MUSEUMS, (1, "A", "Rome", None, "Vatican")],
        product_size=[(1, 1, 5, 9), (1, 1, 99, 9), (1, None, 7, 9), (None, 1, 500, 9)],
        work_subject=[(2, "Sea"), (2, "Sea"), (2, None), (None, "Sky")],
        image_link=[
            (1, "b.jpg"),
            (1, "a.jpg"),
            (2, "c.jpg"),
            (2, None),
            (None, "d.jpg"),
        ],
    )
    assert rows(artists.artist_reach(any_scale, tables)) == to_multiset(
        [(1, 4, 1, 3, "France, Italy, Vatican", 7), (2, 0, 0, 0, None, None)]
    )
    child_summaries = [
        (2, 0, "a.jpg"),
        (0, 2, None),
        (0, 0, None),
        (0, 0, None),
        (0, 0, None),
    ]
    assert rows(publish_database(any_scale, tables, database="by_hand")) == to_multiset(
        (*work, *summary)
        for work, summary in zip(clean_works, child_summaries, strict=True)
    )
