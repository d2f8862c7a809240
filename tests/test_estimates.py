"""Validate sketch estimates and table previews against exact results."""

import json
from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import product

import pytest

from gessolake import Catalogue
from gessolake.plans import estimates
from gessolake.plans.overview import preview_tables
from gessolake.sources.schemas import CATALOGUE_SCHEMAS
from tests.support import to_multiset, stored


def test_artists_per_country(case):
    spark, dataset = case
    countries_by_museum = defaultdict(set)
    artists_by_group = defaultdict(set)
    for museum, *_, country in stored(dataset, "museum"):
        if museum is not None and country is not None:
            countries_by_museum[museum].add(country)
    for _, _, artist, style, museum in stored(dataset, "artwork"):
        if artist is not None:
            for group in product(countries_by_museum[museum], [style, None]):
                artists_by_group[group].add(artist)
    actual = estimates.approx_artists_per_country(spark, dataset).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(artists_by_group)
    for country, style, estimated in actual:
        assert estimated == pytest.approx(
            len(artists_by_group[country, style]), rel=0.05, abs=2
        )


def test_price_quantiles(case):
    spark, dataset = case
    prices_by_size = defaultdict(list)
    for _, size, price, _ in stored(dataset, "product_size"):
        if size is not None and price is not None:
            insort(prices_by_size[size], price)
    actual = sorted(estimates.approx_price_quantiles(spark, dataset).collect())
    percentiles = (1, 25, 50, 75, 99)
    assert [row[:2] for row in actual] == [
        (size, pct) for size in sorted(prices_by_size) for pct in percentiles
    ]
    assert actual == sorted(actual, key=lambda row: (row.size_id, row.price))
    for size, pct, n, price in actual:
        min_rank = bisect_left(prices_by_size[size], price) + 1
        max_rank = bisect_right(prices_by_size[size], price)
        assert n == len(prices_by_size[size]) and min_rank <= max_rank
        assert min_rank - (0.01 * n + 1) <= pct / 100 * n <= max_rank + (0.01 * n + 1)


def test_prolific_artists(case):
    spark, dataset = case
    exact_counts = Counter(
        work[2] for work in stored(dataset, "artwork") if work[2] is not None
    )
    total = exact_counts.total()
    actual = estimates.approx_prolific_artists(spark, dataset).collect()
    assert {row.artist_id for row in actual} >= {
        a for a, n in exact_counts.items() if n >= 0.005 * total
    }
    for artist, estimated, n_total in actual:
        assert n_total == total and exact_counts[artist] >= 0.004 * total
        assert abs(estimated - exact_counts[artist]) <= 0.001 * total


def test_sketches_stay_accurate_over_capacity_and_with_empty_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    ids_df = session.range(0, 1_000_000, 1, 5)
    artist_expr = (
        "CASE WHEN id % 1000 < 5 THEN -1 WHEN id % 1000 < 8 THEN -2 ELSE id END"
    )
    works_df = ids_df.selectExpr("id", "''", artist_expr, "''", "1").toDF(
        *CATALOGUE_SCHEMAS["artwork"].names
    )
    offers_df = ids_df.selectExpr("id", "1", "id", "id").toDF(
        *CATALOGUE_SCHEMAS["product_size"].names
    )
    tables = Catalogue.from_frames(
        session, {"artwork": works_df, "product_size": offers_df}
    )

    ((artist_id, estimated, total),) = estimates.approx_prolific_artists(
        session, tables
    ).collect()
    assert (artist_id, total) == (-1, 1_000_000) and abs(estimated - 5_000) <= 1_000
    for row in estimates.approx_price_quantiles(session, tables).collect():
        assert abs(row.price - row.pct * 10_000) <= 10_000


def test_previews_are_subsets_of_source_rows(case):
    spark, dataset = case
    previews = preview_tables(spark, dataset).collect()
    for table, schema in CATALOGUE_SCHEMAS.items():
        source_rows = stored(dataset, table)
        preview_rows = sorted(row[1:] for row in previews if row.table_name == table)
        assert [row_number for row_number, _ in preview_rows] == list(
            range(1, min(10, len(source_rows)) + 1)
        )
        records = [json.loads(text, parse_float=Decimal) for _, text in preview_rows]
        assert to_multiset(
            map(record.get, schema.names) for record in records
        ) <= to_multiset(source_rows)
