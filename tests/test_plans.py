"""Test query plans for predicate pushdown, column pruning and shuffle reuse on a shared key."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, rank

from gessolake import Catalogue
from gessolake.jobs.cleaning import clean_catalogue
from gessolake.jobs.publishing import publish_database
from gessolake.operators.relations import union_by_name
from gessolake.operators.skew import MIN_ROWS_SETTING
from gessolake.plans import (
    artists,
    canvases,
    history,
    hours,
    integrity,
    subjects,
    works,
)
from gessolake.sources.schemas import CATALOGUE_SCHEMAS, KEYS
from gessolake.workspace import materialise
from tests.plan_rules import plan_text, assert_scalable
from tests.support import counting_rows, expected_rows_from_sql, rows


@pytest.fixture
def shuffling(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def shuffle_keys(df):
    keys = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan_text(df))
    return sorted(re.sub(r"#\w+", "", key) for key in keys)


def test_plan_rules_reject_unscalable_plans(spark):
    ids_df = spark.range(9)
    for unscalable_df in (
        ids_df.crossJoin(ids_df),
        ids_df.select(rank().over(Window.orderBy(desc("id")))),
        ids_df.select(F.sum("id").over(Window.partitionBy())),
        ids_df.mapInPandas(lambda batches: batches, ids_df.schema),
    ):
        with pytest.raises(AssertionError):
            assert_scalable(unscalable_df)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dataset):
    plan = plan_text(works.undisplayed_works(spark, tiny_dataset))
    assert "PushedFilters: [IsNull(museum_id)]" in plan
    assert "ReadSchema: struct<name:string,museum_id:bigint>" in plan


def test_priciest_canvas_offers_avoids_shuffle(spark, tiny_dataset):
    assert shuffle_keys(canvases.priciest_canvas_offers(spark, tiny_dataset)) == []


@pytest.mark.parametrize(
    ("ask", "keys"),
    [
        (works.incomplete_works, "work_id"),
        (integrity.number_repeated_offers, "work_id, size_id"),
        (history.offer_price_history, "work_id, size_id"),
        (subjects.work_subject_lists, "work_id"),
    ],
)
def test_query_uses_single_shuffle(shuffling, tiny_dataset, ask, keys):
    assert shuffle_keys(ask(shuffling, tiny_dataset)) == [keys]


def test_offer_deduplication_and_artwork_join_share_shuffle(shuffling, tiny_dataset):
    tables = Catalogue.open(shuffling, tiny_dataset)
    joined_df = tables.clean("product_size").join(tables.clean("artwork"), "work_id")
    assert shuffle_keys(joined_df) == ["work_id", "work_id"]


def test_no_broadcast_when_auto_broadcast_is_disabled(shuffling, tiny_dataset):
    for query_fn in (
        works.works_by_unknown_artists,
        works.wall_labels,
        artists.multi_country_names,
    ):
        assert "Broadcast" not in plan_text(query_fn(shuffling, tiny_dataset))


def test_clean_snapshot_aggregation_reads_single_column(spark, tiny_dataset, target):
    clean_catalogue(spark, tiny_dataset, target)
    result_df = artists.top_artists(spark, target)
    assert set(shuffle_keys(result_df)) == {"artist_id"}
    assert "ReadSchema: struct<artist_id:bigint>" in plan_text(result_df)


@pytest.mark.parametrize(
    ("ask", "table"),
    [
        (canvases.rarest_canvas_sizes, "product_size"),
        (hours.longest_opening, "museum_hours"),
    ],
)
def test_ranking_scans_large_table_once(spark, tiny_dataset, tmp_path, ask, table):
    session = spark.newSession()
    session.conf.set(MIN_ROWS_SETTING, "1000000")
    tables = Catalogue.open(session, tiny_dataset)
    keys = [
        col("id").cast(CATALOGUE_SCHEMAS[table][key].dataType).alias(key)
        for key in KEYS[table]
    ]
    large_df = materialise(
        union_by_name([tables.raw(table), session.range(-100_000, 0).select(*keys)])
    )
    scaled_tables = Catalogue(
        session, lambda name: large_df if name == table else tables.raw(name)
    )
    with counting_rows(session, tmp_path) as row_counts:
        ask(session, scaled_tables).collect()
    assert large_df.count() <= row_counts["read"] < 1.5 * large_df.count()


def test_published_tables_join_without_shuffle(shuffling, odd_dataset, tiny_dataset):
    for dataset in (odd_dataset, tiny_dataset):
        publish_database(shuffling, dataset, database="published")
    tables = Catalogue.from_database(shuffling, "published", is_clean=True)
    assert (
        shuffle_keys(
            tables.clean("product_size").join(tables.clean("artwork"), "work_id")
        )
        == []
    )
    expected = expected_rows_from_sql(artists.artist_reach, tiny_dataset)
    assert rows(artists.artist_reach(shuffling, tables)) == expected
