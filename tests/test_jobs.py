"""Tests for job output, input validation, crash recovery and idempotency."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from gessolake import Catalogue
from gessolake.commands import discover_commands
from gessolake.jobs import cleaning, loading, merging, publishing, spellings, study
from gessolake.sources.schemas import CATALOGUE_SCHEMAS
from gessolake.sources.sinks import Versions
from tests.support import (
    SimulatedCrash,
    to_multiset,
    catalogue,
    column,
    expected_rows_from_sql,
    files_under,
    query,
    rows,
    crash_before_commit,
    stored,
    to_tuples,
)

TABLE_JOBS = [
    cleaning.dedupe_work,
    cleaning.dedupe_product_size,
    cleaning.dedupe_subject,
    cleaning.dedupe_image_link,
    cleaning.repair_hours,
    cleaning.delete_marked_up_offers,
]


def with_extra_column(spark, dataset, column_name="note"):
    tables = Catalogue.open(spark, dataset)
    return Catalogue(
        spark, lambda table: tables.raw(table).withColumn(column_name, lit("kept"))
    )


@pytest.mark.parametrize("job", TABLE_JOBS)
def test_extra_columns_are_preserved(spark, odd_dataset, job):
    expected = to_multiset(
        (*row, "kept") for row in expected_rows_from_sql(job, odd_dataset).elements()
    )
    assert rows(job(spark, with_extra_column(spark, odd_dataset))) == expected


@pytest.mark.parametrize(
    "job", [*TABLE_JOBS, cleaning.clean_catalogue, study.run_catalogue_study]
)
def test_job_rejects_target_inside_source(spark, odd_dataset, job):
    files_before = files_under(odd_dataset)
    table_path_templates = ["{}/product_size.parquet", "{}/artwork.parquet/x"]
    for path_template in ["{}", "file://{}/", "{}/x/..", *table_path_templates]:
        with pytest.raises(ValueError, match="source"):
            job(spark, odd_dataset, path_template.format(odd_dataset))
    assert files_under(odd_dataset) == files_before


def test_existing_table_is_not_overwritten(spark, tiny_dataset, target):
    publishing.sorted_price_list(spark, tiny_dataset, target)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        publishing.sorted_price_list(spark, tiny_dataset, target)


def test_update_writes_only_changed_table_and_preserves_existing_files(
    spark, odd_dataset, target
):
    repaired_rows = rows(cleaning.repair_hours(spark, odd_dataset, target))
    files_before = files_under(target)
    cleaning.dedupe_work(spark, target, target)
    assert files_before.items() < files_under(target).items()
    written_tables = sorted(path.name for path in Path(target).glob("v*/*.parquet"))
    assert written_tables == [
        "artwork.parquet",
        "museum_hours.parquet",
        "removed.parquet",
    ]
    assert (
        rows(Catalogue.open(spark, target).check().clean("museum_hours"))
        == repaired_rows
    )


@pytest.mark.parametrize("name", ["copy_no", "n_copies", "Reason"])
def test_columns_colliding_with_internal_names_are_preserved(large_scale, target, name):
    hours = [(1, "Monday", "a", "b"), (1, "Monday", "c", "d"), (2, "Monday", "e", "f")]
    tables = catalogue(large_scale, museum=[{"museum_id": 1}], museum_hours=hours)
    tables = with_extra_column(large_scale, tables, name)
    hours_with_extra = [(*row, "kept") for row in hours]
    assert rows(cleaning.repair_hours(large_scale, tables)) == to_multiset(
        hours_with_extra[::2]
    )
    assert rows(tables.clean("museum_hours")) == to_multiset(hours_with_extra[::2])
    cleaning.purge_orphan_rows(large_scale, tables, target)
    assert to_multiset(stored(target, "museum_hours")) == to_multiset(
        hours_with_extra[:2]
    )
    assert stored(target, "quarantine/museum_hours") == [
        (*hours_with_extra[2], "unknown_museum_id")
    ]


def test_dedupe_image_link_logs_output_row_count(spark, caplog):
    caplog.set_level("INFO", "gessolake")
    cleaning.dedupe_image_link(
        spark, catalogue(spark, image_link=[(1, "a"), (1, "b"), (2, "c")])
    )
    assert "saved 2 image links" in caplog.text


def test_repair_hours_writes_removed_rows(spark, odd_dataset, target):
    cleaning.repair_hours(spark, odd_dataset, target)
    output_rows = stored(target, "museum_hours") + stored(target, "removed")
    assert to_multiset(output_rows) == to_multiset(stored(odd_dataset, "museum_hours"))


def test_delete_rows_keeps_row_when_condition_is_null(spark):
    tables = catalogue(spark, artist=[(1, "Ana"), (2, "Bo"), (3, None)])
    remaining_df = cleaning.delete_rows(
        spark, tables, table="artist", condition="full_name = 'Bo'"
    )
    assert column(remaining_df, "artist_id") == [1, 3]


def test_clean_snapshot_commits_atomically_and_is_not_cleaned_twice(
    spark, odd_dataset, target
):
    with crash_before_commit(target), pytest.raises(SimulatedCrash):
        cleaning.clean_catalogue(spark, odd_dataset, target)
    with pytest.raises(FileNotFoundError):
        Catalogue.open(spark, target).raw("artist")

    cleaning.clean_catalogue(spark, with_extra_column(spark, odd_dataset), target)
    snapshot = Catalogue.open(spark, target)
    assert all(snapshot.raw(table).columns[-1] == "note" for table in CATALOGUE_SCHEMAS)
    expected = expected_rows_from_sql(cleaning.repair_hours, odd_dataset)
    assert rows(snapshot.clean("museum_hours").drop("note")) == expected
    assert rows(cleaning.repair_hours(spark, target).drop("note")) == expected
    with pytest.raises(ValueError, match="source"):
        cleaning.clean_catalogue(spark, target, Versions(spark, target).latest())


def test_orphan_rows_are_quarantined_once_with_all_reasons(spark, target):
    offers = [(1, 1, 5, 5), (1, 9, 5, 5), (None, 9, 5, 5)]
    works = [{"work_id": 1}, {"work_id": 1}, {}]
    tables = catalogue(
        spark, artwork=works, canvas_size=[(1, "small")], product_size=offers
    )
    cleaning.purge_orphan_rows(spark, tables, target)
    assert stored(target, "product_size") == offers[:1]
    assert to_multiset(stored(target, "quarantine/product_size")) == to_multiset(
        [
            (*offers[1], "unknown_size_id"),
            (*offers[2], "unknown_work_id, unknown_size_id"),
        ]
    )


def test_unify_spellings_uses_most_frequent_variant(any_scale, target):
    tags = [
        (1, "Sea"),
        (2, "Sea"),
        (2, "SEA "),
        (3, " Sea"),
        (4, None),
        (5, "b"),
        (6, "B"),
    ]
    spellings.unify_spellings(
        any_scale, catalogue(any_scale, work_subject=tags), target
    )
    unified_df = Catalogue.open(any_scale, target).check().clean("work_subject")
    assert column(unified_df, "subject") == [None, " Sea", "B", "B", "Sea", "Sea"]


def test_load_applies_schemas_and_quarantines_raw_invalid_lines(
    spark, odd_dataset, target
):
    loading.load_catalogue(spark, odd_dataset, target)
    for table, schema in CATALOGUE_SCHEMAS.items():
        assert spark.read.parquet(f"{target}/{table}.parquet").schema == schema
    invalid_lines_sql = """SELECT l.*, status FROM import_line l JOIN checked_lines USING (line_id)
                   WHERE status IN ('malformed', 'bad_value')"""
    assert to_multiset(stored(target, "quarantine")) == to_multiset(
        query(odd_dataset, invalid_lines_sql)
    )
    artists_sql = """SELECT try_cast(fields[1] AS BIGINT), fields[2] FROM checked_lines
                 WHERE table_name = 'artist' AND status = 'loaded'"""
    assert to_multiset(stored(target, "artist")) == to_multiset(
        query(odd_dataset, artists_sql)
    )


def test_resumed_load_ingests_each_file_exactly_once(spark, odd_dataset, target):
    loader = loading.ResumableLoad(spark, target)
    source = Catalogue.open(spark, odd_dataset)
    loader.run(source.raw("import_line"), max_files=7)
    with crash_before_commit(target), pytest.raises(SimulatedCrash):
        loader.run(source.raw("import_line"))
    assert loader.ledger().count() == 7

    resume = partial(loading.load_catalogue_resumable, spark, odd_dataset, target)
    assert rows(resume()) == expected_rows_from_sql(
        loading.load_catalogue_resumable, odd_dataset
    )
    loaded_keys = [
        (name, row[0])
        for name in CATALOGUE_SCHEMAS
        for row in loader.table(name).collect()
    ]
    loaded_keys += [
        ("quarantine", line_id)
        for line_id in column(loader.table("quarantine"), "line_id")
    ]
    expected_keys_sql = """SELECT if(status = 'loaded', table_name, 'quarantine'),
                    if(status = 'loaded', try_cast(fields[1] AS BIGINT), line_id)
             FROM checked_lines WHERE status <> 'header'"""
    assert to_multiset(loaded_keys) == to_multiset(
        query(odd_dataset, expected_keys_sql)
    )
    assert loader.catalogue().raw("artist").count() == loader.table("artist").count()

    files_before = files_under(target)
    resume()
    assert files_under(target) == files_before


def test_upsert_imported_works_is_idempotent(spark, odd_dataset, target):
    merged_df = merging.upsert_imported_works(spark, odd_dataset, target).drop("action")
    expected_df = merged_df.withColumn("action", lit("unchanged"))
    assert rows(
        merging.upsert_imported_works(spark, target, feeds=odd_dataset)
    ) == rows(expected_df)
    reasons = {
        line[-1] for line in stored(Versions(spark, target).latest(), "quarantine")
    }
    assert reasons == {"malformed", "bad_value", "missing_work_id"}


def test_merge_offer_changes_is_idempotent(spark, odd_dataset, target):
    merged_df = merging.merge_offer_changes(spark, odd_dataset, target)
    assert rows(merging.merge_offer_changes(spark, target, feeds=odd_dataset)) == rows(
        merged_df
    )
    quarantined = stored(Versions(spark, target).latest(), "quarantine")
    invalid_changes = query(
        odd_dataset, "FROM offer_change ANTI JOIN usable_changes USING (change_id)"
    )
    assert to_multiset(change[:-1] for change in quarantined) == to_multiset(
        invalid_changes
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (merging.upsert_imported_works, "artwork"),
        (merging.merge_offer_changes, "product_size"),
    ],
)
def test_failed_merge_preserves_previous_snapshot(
    spark, tiny_dataset, odd_dataset, target, job, table
):
    job(spark, tiny_dataset, target)
    with crash_before_commit(target), pytest.raises(SimulatedCrash):
        job(spark, odd_dataset, target)
    snapshot_df = Catalogue.open(spark, target).raw(table)
    assert snapshot_df.schema == CATALOGUE_SCHEMAS[table]
    assert rows(snapshot_df) == to_multiset(
        row[:-1] for row in expected_rows_from_sql(job, tiny_dataset).elements()
    )


def test_republishing_replaces_table(spark, tiny_dataset, odd_dataset, target):
    for dataset in (odd_dataset, tiny_dataset):
        publishing.publish_offer_catalogue(spark, dataset, target)
    expected = expected_rows_from_sql(publishing.publish_offer_catalogue, tiny_dataset)
    assert rows(Versions(spark, target).read_latest()) == expected


def test_price_list_is_sorted_across_output_files(spark, sample_dataset, target):
    result_rows = publishing.sorted_price_list(spark, sample_dataset, target).collect()
    assert [row.list_position for row in result_rows] == list(
        range(1, len(result_rows) + 1)
    )
    files = sorted(Path(target).glob("*.parquet"))
    assert len(files) > 1
    assert [
        row for file in files for row in to_tuples(pq.read_table(file))
    ] == result_rows


def test_study_validates_schemas_before_writing(spark, tiny_dataset, target):
    tables = Catalogue.open(spark, tiny_dataset)
    with pytest.raises(ValueError, match="lacks required columns: url"):
        tables_without_url = Catalogue(
            spark, lambda table: tables.raw(table).drop("url")
        )
        study.run_catalogue_study(spark, tables_without_url, target)
    assert not Path(target).exists()


def test_resumed_study_matches_sql_definitions(
    spark, odd_dataset, tiny_dataset, target
):
    with crash_before_commit("open_daily_counts", "top_artists"), pytest.raises(
        SimulatedCrash
    ):
        study.run_catalogue_study(spark, odd_dataset, target)
    files_before = files_under(target)
    with pytest.raises(ValueError, match="another source"):
        study.run_catalogue_study(spark, tiny_dataset, target)
    report = study.run_catalogue_study(spark, odd_dataset, target).collect()

    files_after = files_under(target)
    assert files_before.items() <= files_after.items()
    rerun_queries = {
        path.relative_to(target).parts[0]
        for path in files_after.keys() - files_before.keys()
    }
    assert rerun_queries == {"open_daily_counts", "top_artists"}
    assert to_multiset(zip(row.stage for row in report)) == {
        ("raw",): 9,
        ("cleaning",): 5,
        ("clean",): 20,
    }
    for query_name, _, n_rows in report:
        expected = expected_rows_from_sql(discover_commands()[query_name], odd_dataset)
        assert (
            rows(study.read_query_result(spark, target, query_name)) == expected
        ), query_name
        assert n_rows == expected.total()
