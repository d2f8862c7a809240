"""Hand-computed tests for chained maintenance jobs, work merges, CSV loads and snapshot diffs."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from gessolake import Catalogue
from gessolake.jobs import cleaning, loading, merging, study
from gessolake.jobs.consolidation import merge_duplicate_works
from gessolake.jobs.maintenance import maintain_catalogue
from gessolake.plans.comparison import diff_catalogues
from gessolake.plans.integrity import duplicate_key_report
from gessolake.sources.csv_folder import read_lines
from gessolake.sources.schemas import CATALOGUE_SCHEMAS
from tests.support import to_multiset, catalogue, frame, rows, stored, write_dataset

NOON = datetime(2025, 1, 1, 12)


def make_import_lines(**lines_by_table):
    lines = [
        (table, f"{table}.csv", line_no, text)
        for table, table_lines in lines_by_table.items()
        for line_no, text in enumerate(["header", *table_lines], 1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def test_each_maintenance_step_reads_previous_output(spark, tmp_path, target):
    dataset = write_dataset(
        tmp_path / "raw",
        artist=[(1, "Ana")],
        museum=[{"museum_id": 1}],
        canvas_size=[(1, "small")],
        artwork=[(1, "A", 1, None, 1)] * 2,
        product_size=[(1, 1, 5, 9), (7, 1, 5, 9)],
        work_subject=[(1, "Sea")],
        museum_hours=[(1, "Monday", "a", "b")] * 3,
        import_line=make_import_lines(
            artwork=["2,B,1,,"], work_subject=["1,Sea", "2,Sea", "8,Sea", "x,y"]
        ),
        offer_change=[
            (1, 1, 1, "upsert", 20, 9, NOON, NOON),
            (2, 2, 1, "upsert", 3, 9, NOON, NOON),
        ],
    )
    assert sorted(map(tuple, maintain_catalogue(spark, dataset, target).collect())) == [
        (0, "raw", 2, 2, 1, 0, 3, 0, 1, 1),
        (1, "load", 2, 2, 4, 0, 3, 0, 1, 1),
        (2, "clean", 1, 2, 3, 0, 2, 0, 1, 1),
        (3, "upsert", 2, 2, 3, 0, 2, 0, 2, 2),
        (4, "merge", 2, 3, 3, 0, 2, 1, 2, 2),
        (5, "delete", 2, 2, 3, 0, 2, 0, 2, 2),
        (6, "purge", 2, 1, 2, 0, 2, 0, 2, 2),
    ]
    final = Catalogue.open(spark, target)
    assert all(
        final.raw(table).schema == schema for table, schema in CATALOGUE_SCHEMAS.items()
    )
    assert not list(Path(target).glob("*/artist.parquet"))


def test_loaded_catalogue_supports_downstream_jobs(spark, tmp_path, target):
    lines = make_import_lines(
        artist=["1,Ana"],
        canvas_size=["1,small"],
        artwork=["1,A,1,,"] * 2,
        product_size=["1,1,10,9", "5,1,1,9"],
    )
    initial_dataset = write_dataset(tmp_path / "first", import_line=lines)
    loading.load_catalogue(spark, initial_dataset, tmp_path / "loaded")
    assert ("artwork", 1, 1, 0, 1, 2) in rows(
        duplicate_key_report(spark, tmp_path / "loaded")
    )

    cleaning.delete_marked_up_offers(spark, tmp_path / "loaded", target)
    cleaning.purge_orphan_rows(spark, target, target)
    for line in ("2,B,1,,", "3,C,1,,"):
        feeds = catalogue(spark, import_line=make_import_lines(artwork=[line]))
        merging.upsert_imported_works(spark, target, target, feeds=feeds)
    study.run_catalogue_study(spark, target, tmp_path / "study")
    assert rows(
        study.read_query_result(spark, tmp_path / "study", "top_artists")
    ) == to_multiset([(1, "Ana", 3)])
    assert study.read_query_result(
        spark, tmp_path / "study", "dedupe_product_size"
    ).isEmpty()


def test_artwork_load_reports_status_per_line(spark, target):
    lines = make_import_lines(artwork=['1," A, ""B""",,"",7', "x,A,1,,", '2,A"B,1,,'])
    status_df = loading.load_artwork_rows(
        spark, catalogue(spark, import_line=lines), target
    )
    work = (1, ' A, "B"', None, None, 7)
    null_row = (None,) * 5
    assert rows(status_df) == to_multiset(
        [(1, "loaded", *work), (2, "bad_value", *null_row), (3, "malformed", *null_row)]
    )
    assert stored(target, "artwork") == [work]


def test_csv_load_splits_large_file_and_quarantines_invalid_lines(
    spark, tmp_path, target
):
    session = spark.newSession()
    folder = tmp_path / "files 100%"
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    (folder / "artist").mkdir(parents=True)
    lines = [
        "artist_id,full_name",
        *[f"{i},Name {i}" for i in range(3000)],
        "",
        "x,y",
        "x,y",
    ]
    (folder / "artist" / "a+b é.csv").write_text(
        "\r\n".join(lines), encoding="utf-8", newline=""
    )
    (folder / "canvas_size.csv").write_text('size_id,label\n1,"24"" wide"\n')
    (folder / "notes.txt").write_text("no\ntable\n")
    assert len(read_lines(session, str(folder)).inputFiles()) > 10

    loaded_counts = {table: 0 for table in CATALOGUE_SCHEMAS} | {
        "artist": 3000,
        "canvas_size": 1,
    }
    rejected = [
        ("malformed", "artist/a+b é.csv", "", 1),
        ("bad_value", "artist/a+b é.csv", "x,y", 2),
    ]
    assert rows(loading.load_csv_folder(session, folder, target)) == to_multiset(
        [(table, "loaded", None, None, n) for table, n in loaded_counts.items()]
        + [("artist", *row) for row in rejected]
    )
    assert stored(target, "canvas_size") == [(1, '24" wide')]
    assert sorted(line[3] for line in stored(target, "quarantine")) == [
        3002,
        3003,
        3004,
    ]
    with pytest.raises(ValueError, match="source"):
        loading.load_csv_folder(session, folder, folder / "out")


def test_merge_reassigns_child_rows_to_surviving_work(any_scale, target):
    tables = catalogue(
        any_scale,
        artwork=[
            (1, "Sea", 1, None, 4),
            (2, " SEA", 1, None, 5),
            (3, "Sky", 1, None, None),
            {},
        ],
        product_size=[
            (1, 1, 50, 9),
            (2, 1, 99, 9),
            (2, None, 70, 9),
            (2, None, 60, 9),
            (8, 1, 1, 1),
        ],
        work_subject=[(1, "a"), (2, "a"), (2, None), (None, "a")],
        image_link=[(2, "two.jpg")],
    )
    merged_df = merge_duplicate_works(any_scale, tables, target)
    assert rows(merged_df) == to_multiset(
        [(1, 2, 2, 2, 60, "two.jpg"), (3, 1, 0, 0, None, None)]
    )
    assert to_multiset(stored(target, "product_size")) == to_multiset(
        [(1, 1, 50, 9), (1, None, 60, 9), (8, 1, 1, 1)]
    )
    assert (
        stored(target, "replaced") == [(2, 1)] and len(stored(target, "artwork")) == 3
    )

    reviewed_df = frame(any_scale, "work_id long, cluster_id long", [(1, 3)])
    merged_df = merge_duplicate_works(any_scale, tables, groups=reviewed_df)
    assert rows(merged_df) == to_multiset(
        [(2, 1, 2, 2, 99, "two.jpg"), (3, 2, 1, 1, 50, None)]
    )


@pytest.mark.parametrize(
    ("groups", "replaced"),
    [
        ([(4, 3), (3, 2), (2, 1), (1, 1)], {2: 1, 3: 1, 4: 1}),
        ([(1, 2), (2, 4), (None, 3), (3, None)], {1: 4, 2: 4}),
        ([(2, 3), (3, 4), (4, 2)], {3: 2, 4: 2}),
        ([(1, 4), (1, 3), (1, 0)], {1: 3, 4: 3}),
        ([(1, 99), (99, 2), (97, 98)], {1: 2}),
    ],
    ids=["chain", "upward chain and nulls", "circle", "several ends", "unknown ids"],
)
def test_merging_reviewed_groups_creates_no_orphan_rows(
    spark, target, groups, replaced
):
    offers = [(work_id, work_id, 5, 9) for work_id in (1, 2, 3, 4, 99)]
    tables = catalogue(
        spark, artwork=[{"work_id": i} for i in (1, 2, 3, 4)], product_size=offers
    )
    reviewed_df = frame(spark, "work_id int, cluster_id int", groups)
    merged = merge_duplicate_works(spark, tables, target, groups=reviewed_df).collect()
    assert to_multiset(stored(target, "replaced")) == to_multiset(replaced.items())
    assert {row.work_id for row in merged} == {1, 2, 3, 4} - set(replaced)
    assert (
        sum(row.n_records for row in merged) == sum(row.n_offers for row in merged) == 4
    )
    remapped_offers = [
        (replaced.get(work_id, work_id), *rest) for work_id, *rest in offers
    ]
    assert to_multiset(stored(target, "product_size")) == to_multiset(remapped_offers)


def test_merge_into_unknown_work_raises_before_writing(any_scale, target):
    tables = catalogue(any_scale, artwork=[{"work_id": 1}, {"work_id": 2}])
    reviewed_df = frame(any_scale, "work_id long, cluster_id long", [(1, 99), (2, 1)])
    with pytest.raises(ValueError, match="artwork lacks: 99"):
        merge_duplicate_works(any_scale, tables, target, groups=reviewed_df)
    assert not Path(target).exists()


def test_snapshot_diff_reports_added_removed_and_changed_keys(any_scale):
    old_works = [
        (1, "a", 1, "x", None),
        (1, "b", 2, "x", None),
        (None, "c", 1, None, 1),
    ]
    new_works = [(1, "a", 2, "x", None), (1, "b", 1, "x", None), (None, "C", 1, "", 1)]
    old = catalogue(
        any_scale,
        artwork=old_works,
        artist=[(1, "A"), (2, "B")],
        work_subject=[(1, None)] * 2,
    )
    new = catalogue(
        any_scale,
        artwork=new_works,
        artist=[(1, "A")],
        work_subject=[(1, None)],
        product_size=[(1, 2, 3, 4)],
    )
    assert rows(diff_catalogues(any_scale, old, newer=new)) == to_multiset(
        [
            ("artwork", 1, None, "changed", 2, 2, ""),
            ("artwork", None, None, "changed", 1, 1, "name,style"),
            ("artist", 2, None, "removed", 1, 0, None),
            ("work_subject", 1, None, "changed", 2, 1, ""),
            ("product_size", 1, "2", "added", 0, 1, None),
        ]
    )
    with_null_column = Catalogue(
        any_scale, lambda table: old.raw(table).withColumn("note", lit(None))
    )
    assert diff_catalogues(any_scale, old, newer=with_null_column).isEmpty()
