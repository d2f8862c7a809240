"""Hand-computed edge cases where similar queries differ on ties, nulls or duplicates."""

import pytest

from gessolake.plans import (
    artists,
    canvases,
    discounts,
    hours,
    museums,
    places,
    prices,
    styles,
)
from tests.support import to_multiset, catalogue, column, rows

WEEK = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def works(*groups):
    """Build artwork rows with unique IDs from (row count, shared column values) pairs."""
    records = [values for count, values in groups for _ in range(count)]
    return [{"work_id": work_id, **values} for work_id, values in enumerate(records)]


def test_null_aware_empty_museums_returns_no_rows_with_null_foreign_key(spark):
    museum_rows = [{"museum_id": 1}, {"museum_id": 2}]
    tables = catalogue(
        spark, museum=museum_rows, artwork=works((1, {"museum_id": 1}), (1, {}))
    )
    assert column(museums.empty_museums(spark, tables), "museum_id") == [2]
    assert museums.empty_museums_null_aware(spark, tables).isEmpty()


def test_marked_up_count_distinguishes_offers_from_works(spark):
    tables = catalogue(
        spark, product_size=[(1, 1, 9, 5), (1, 2, 9, 5), (None, 1, 9, 5)]
    )
    assert rows(discounts.marked_up_count(spark, tables)) == to_multiset([(2, 1)])


def test_deep_discount_threshold_is_exclusive(spark):
    offers = [
        (1, 1, "49.99", 100),
        (2, 1, 50, 100),
        (3, 1, None, 100),
        (4, 1, "0.01", "0.03"),
    ]
    tables = catalogue(spark, product_size=offers)
    assert column(discounts.deep_discounts(spark, tables), "work_id") == [1, 4]
    assert column(discounts.deep_discounts(spark, tables, ratio=0.4999), "work_id") == [
        4
    ]


def test_priciest_canvas_queries_include_ties(spark):
    offers = [(1, 1, 9, 9), (2, 1, 9, 9), (3, 2, 9, 9), (4, 3, 8, 8)]
    tables = catalogue(
        spark, product_size=offers, canvas_size=[(1, "a"), (2, "b"), (3, "c")]
    )
    assert column(canvases.priciest_canvas(spark, tables), "label") == ["a", "b"]
    assert column(canvases.priciest_canvas_offers(spark, tables), "canva_size") == [
        "a",
        "a",
        "b",
    ]


def test_day_names_are_case_sensitive_only_in_exact_variant(spark):
    entries = [{"museum_id": 1, "day": day} for day in ("SUNDAY", "monday")]
    tables = catalogue(spark, museum=[{"museum_id": 1}], museum_hours=entries)
    assert column(hours.open_both_days(spark, tables), "day") == ["monday"]
    assert hours.open_both_days_exact(spark, tables).isEmpty()


def test_open_daily_counts_reports_all_three_definitions(spark):
    schedules = {1: WEEK, 2: WEEK[:6] + ["SUNDAY"], 3: WEEK + ["SUNDAY"]}
    entries = [
        {"museum_id": museum, "day": day}
        for museum, days in schedules.items()
        for day in days
    ]
    counts_df = hours.open_daily_counts(spark, catalogue(spark, museum_hours=entries))
    assert rows(counts_df) == to_multiset([(2, 3, 2)])


def test_null_artist_id_counts_towards_top_k(spark):
    tables = catalogue(
        spark, artist=[(1, "Ana")], artwork=works((3, {}), (2, {"artist_id": 1}))
    )
    assert artists.top_artists(spark, tables, k=1).isEmpty()
    assert rows(artists.top_artists(spark, tables, k=2)) == to_multiset([(1, "Ana", 2)])


def test_rarest_canvas_sizes_excludes_unused_sizes(spark):
    usage_counts = [0, 1, 1, 2, 3, 4]
    tables = catalogue(
        spark,
        artwork=works((4, {})),
        canvas_size=[(size, "label") for size in range(6)],
        product_size=[
            (work, size, 1, 1)
            for size, n in enumerate(usage_counts)
            for work in range(n)
        ],
    )
    assert column(canvases.rarest_canvas_sizes(spark, tables), "no_of_paintings") == [
        1,
        1,
        2,
        3,
    ]


def test_longest_opening_spans_midnight_only_with_wrap(spark):
    entries = [
        (1, "Friday", "08:00:PM", "01:00:AM"),
        (1, "Monday", "09:00:AM", "10:20:AM"),
    ]
    tables = catalogue(
        spark, museum=[(1, "Hall", None, "North", None)], museum_hours=entries
    )
    assert rows(hours.longest_opening(spark, tables)) == to_multiset(
        [("Hall", "North", 1.333333, "Monday", "09:00:00", "10:20:00")]
    )
    assert column(hours.longest_opening(spark, tables, wrap=True), "hr_open") == [5.0]


def test_overnight_hours_wrap_from_saturday_to_sunday(spark):
    entries = [
        (1, "saturday", "10:30:PM", "01:00:AM"),
        (1, "Sunday", "12:00:AM", "12:01:AM"),
    ]
    tables = catalogue(
        spark, museum_hours=entries, artwork=works((2, {"museum_id": 1}))
    )
    open_hours_df = hours.works_on_view_by_hour(spark, tables).filter("n_museums > 0")
    assert rows(open_hours_df) == to_multiset(
        [("Saturday", 23, 1, 2), ("Sunday", 0, 1, 2)]
    )


def test_top_style_can_differ_from_top_museum_style_pair(spark):
    holdings = [(2, "X", 1), (2, "X", 2), (3, "Y", 3)]
    tables = catalogue(
        spark,
        museum=[{"museum_id": i, "name": f"Hall {i}"} for i in (1, 2, 3)],
        artwork=works(
            *[
                (n, {"style": style, "museum_id": museum})
                for n, style, museum in holdings
            ]
        ),
    )
    assert styles.top_style_pair(spark, tables).isEmpty()
    assert column(styles.top_style_museum(spark, tables), "museum_name") == [
        "Hall 1",
        "Hall 2",
    ]


def test_multi_country_queries_with_duplicate_names_and_null_countries(spark):
    artist_museum_pairs = [(1, 1), (2, 2), (3, 1), (3, 3)]
    tables = catalogue(
        spark,
        artist=[(1, "Ana"), (2, "Ana"), (3, "Bo")],
        museum=[
            {"museum_id": i, "country": name}
            for i, name in enumerate(["A", "B", None], 1)
        ],
        artwork=works(
            *[
                (1, {"artist_id": artist, "museum_id": museum})
                for artist, museum in artist_museum_pairs
            ]
        ),
    )
    assert rows(artists.multi_country_artists(spark, tables)) == to_multiset(
        [(3, "Bo", 2)]
    )
    assert rows(artists.multi_country_names(spark, tables)) == to_multiset(
        [("Ana", 2), ("Bo", 2)]
    )


@pytest.mark.parametrize(
    "ask", [artists.multi_country_artists, artists.multi_country_names]
)
def test_multi_country_queries_sort_by_country_count_descending(
    spark, sample_dataset, ask
):
    counts = [row[-1] for row in ask(spark, sample_dataset).collect()]
    assert len(set(counts)) > 1 and counts == sorted(counts, reverse=True)


def test_top_country_differs_by_city_count_and_museum_count(spark):
    locations = [("A", "P")] * 3 + [("B", "R"), ("B", "Q")]
    museum_rows = [{"country": country, "city": city} for country, city in locations]
    tables = catalogue(spark, museum=museum_rows)
    assert rows(places.country_with_most_cities(spark, tables)) == to_multiset(
        [("B", "Q, R", 2)]
    )
    assert rows(places.top_country_and_city(spark, tables)) == to_multiset([("A", "P")])


def test_null_price_is_lowest_only_in_ranked_variant(any_scale):
    offers = [
        (0, 1, None, 1),
        (1, 1, 5, 1),
        (2, 1, 9, 1),
        (2, 1, 99999, 1),
        (0, 1, 1, 1),
    ]
    tables = catalogue(
        any_scale,
        product_size=offers,
        artwork=works((3, {"artist_id": 1, "museum_id": 1})),
        artist=[(1, "Ana")],
        museum=[{"museum_id": 1}],
        canvas_size=[(1, "small")],
    )
    assert column(prices.price_extremes_flagged(any_scale, tables), "sale_price") == [
        5,
        9,
    ]
    assert column(prices.price_extremes_ranked(any_scale, tables), "sale_price") == [
        None,
        9,
    ]


def test_unmatched_top_offer_is_not_replaced_by_next_highest(any_scale):
    tables = catalogue(
        any_scale,
        product_size=[
            (0, 1, 5, 1),
            (1, 1, 7, 1),
            (2, 1, 9, 1),
            (None, 1, 50, 1),
            (None, 1, 60, 1),
        ],
        artwork=works((3, {"artist_id": 1, "museum_id": 1})),
        artist=[(1, "Ana")],
        museum=[{"museum_id": 1}],
        canvas_size=[(1, "small")],
    )
    assert column(prices.price_extremes_flagged(any_scale, tables), "sale_price") == [5]


def test_tie_skips_fifth_rank_unless_ranking_is_dense(spark):
    tables = catalogue(
        spark,
        museum=[{"museum_id": i, "country": name} for i, name in enumerate("ABCDEF")],
        artwork=works(
            *[(n, {"museum_id": i}) for i, n in enumerate([9, 8, 7, 6, 6, 5])]
        ),
    )
    assert places.nth_country(spark, tables).isEmpty()
    assert rows(places.nth_country(spark, tables, ties="dense")) == to_multiset(
        [("F", 5)]
    )
