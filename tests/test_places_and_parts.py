"""Hand-computed tests for museum location repair and partitioning by country."""

from pathlib import Path

import pytest
from pyspark.sql.functions import desc, lit

from gessolake import Catalogue
from gessolake.__main__ import main
from gessolake.jobs.cleaning import delete_marked_up_offers
from gessolake.jobs.place_repair import repair_museum_places
from gessolake.jobs.splitting import split_catalogue_by_country
from gessolake.jobs.study import read_query_result, run_catalogue_study
from gessolake.sources.parts import open_partition
from gessolake.sources.schemas import CATALOGUE_SCHEMAS, FOREIGN_KEYS
from tests.support import (
    SimulatedCrash,
    to_multiset,
    catalogue,
    query,
    rows,
    crash_before_commit,
    stored,
)


def with_extra_columns(tables, *column_names):
    extra_columns = {name: lit(name) for name in column_names}
    return Catalogue(
        tables.spark, lambda table: tables.raw(table).withColumns(extra_columns)
    )


def test_repair_extracts_city_codes_and_fills_unambiguous_countries(any_scale, target):
    # Input city and country, followed by the expected city, country, code and country-filled flag.
    cases = [
        ("75 North  Quay ", None, "North Quay", "Ys", "75", True),
        ("North Quay", "Ys", "North Quay", "Ys", None, False),
        ("A1 North 2b Quay", "Ys", "North Quay", "Ys", "A1 2b", False),
        (" North Quay", None, " North Quay", None, None, False),
        ("Twin", "Ys", "Twin", "Ys", None, False),
        ("Twin", "", "Twin", "", None, False),
        ("Twin 9", None, "Twin", None, "9", False),
        ("123", "Ys", None, "Ys", "123", False),
        ("4\tLow", None, None, None, "4\tLow", False),
        ("", "Ys", "", "Ys", None, False),
        ("", None, "", None, None, False),
        ("٣ Wells", None, "٣ Wells", None, None, False),
    ]
    museums = [
        (i, "M", city, "S", country) for i, (city, country, *_) in enumerate(cases)
    ]
    tables = with_extra_columns(
        catalogue(any_scale, museum=museums), "town", "city_code"
    )
    assert rows(repair_museum_places(any_scale, tables, target)) == to_multiset(
        (i, "M", city, "S", *rest) for i, (_, _, city, *rest) in enumerate(cases)
    )
    saved_rows = to_multiset(stored(target, "museum"))
    assert saved_rows == to_multiset(
        (i, "M", case[2], "S", case[3], "town", "city_code")
        for i, case in enumerate(cases)
    )
    repairs_by_id = {row[0]: row[3:] for row in stored(target, "repaired_places")}
    assert sorted(repairs_by_id) == [0, 2, 6, 7, 8]
    assert repairs_by_id[0] == ("75 North  Quay ", "North Quay", None, "Ys", "75")

    repair_museum_places(any_scale, target, target)
    assert to_multiset(stored(target, "museum")) == saved_rows and not stored(
        target, "repaired_places"
    )


def test_rows_are_partitioned_with_their_museum_and_work(any_scale, tmp_path, target):
    long_name = "a/b=c%" * 80
    tables = catalogue(
        any_scale,
        artist=[(1, "Ana"), (1, "Ana"), (2, "Bo"), (3, "Unused"), (None, "Nobody")],
        museum=[
            {"museum_id": museum_id, "country": country}
            for museum_id, country in [
                (1, "ys"),
                (1, "Ys"),
                (2, ""),
                (3, long_name),
                (None, "Oz"),
            ]
        ],
        museum_hours=[(1, "Monday", "a", "b")] * 2 + [(8, "Monday", "a", "b")],
        canvas_size=[(1, "small"), (2, "large")],
        artwork=[
            (1, "A", 1, None, 1),
            (1, "B", 2, None, 2),
            (2, "C", 1, None, 2),
            {"artist_id": 2},
        ],
        product_size=[(1, 1, 20, 9), (1, 1, 5, 9), (2, 1, 5, 9), (None, 2, 5, 9)],
        work_subject=[(2, "Sea"), (9, "Sea")],
    )
    report_df = split_catalogue_by_country(
        any_scale, with_extra_columns(tables, "part"), target
    )
    row_counts = {
        "Ys": [2, 2, 2, 1, 1, 2, 0, 0],
        "": [2, 1, 0, 1, 1, 1, 1, 0],
        long_name: [0, 1, 0, 0, 0, 0, 0, 0],
        None: [3, 1, 1, 1, 1, 1, 1, 0],
    }
    assert rows(report_df) == to_multiset(
        (country, *entry)
        for country in row_counts
        for entry in zip(CATALOGUE_SCHEMAS, row_counts[country])
    )
    for country, expected in row_counts.items():
        partition = open_partition(any_scale, target, country)
        assert [partition.raw(table).count() for table in CATALOGUE_SCHEMAS] == expected
        assert all(
            partition.raw(t).columns == [*CATALOGUE_SCHEMAS[t].names, "part"]
            for t in CATALOGUE_SCHEMAS
        )
    with pytest.raises(FileNotFoundError, match="no part 'ys'"):
        open_partition(any_scale, target, "ys")

    delete_marked_up_offers(
        any_scale, open_partition(any_scale, target, "Ys"), tmp_path / "changed"
    )
    updated = Catalogue.open(any_scale, tmp_path / "changed").check()
    assert rows(updated.raw("product_size")) == to_multiset([(1, 1, 5, 9, "part")])
    assert rows(updated.raw("artwork")) == to_multiset([(1, "A", 1, None, 1, "part")])


def test_partition_is_written_atomically_and_self_contained(
    spark, tiny_dataset, tmp_path, target, capsys
):
    split_catalogue_by_country(spark, catalogue(spark, artist=[(1, "Earlier")]), target)
    with crash_before_commit(target), pytest.raises(SimulatedCrash):
        split_catalogue_by_country(spark, tiny_dataset, target)
    assert rows(open_partition(spark, target, None).raw("artist")) == to_multiset(
        [(1, "Earlier")]
    )

    report_df = split_catalogue_by_country(spark, tiny_dataset, target).dropna()
    country = (
        report_df.filter("table_name = 'artwork'")
        .orderBy(desc("n_rows"))
        .first()
        .country
    )
    partition = open_partition(spark, target, country)
    files = [
        file
        for table in CATALOGUE_SCHEMAS
        for file in partition.raw(table).inputFiles()
    ]
    assert len({Path(file).parent.name for file in files}) == 1
    for child, key, parent in FOREIGN_KEYS:
        child_keys, parent_keys = (
            {row[key] for row in partition.raw(table).collect()}
            for table in (child, parent)
        )
        source_keys = {
            value for [value] in query(tiny_dataset, f"SELECT {key} FROM {parent}")
        } - {None}
        assert child_keys & source_keys <= parent_keys

    assert run_catalogue_study(spark, partition, tmp_path / "study").count() == 34
    assert read_query_result(spark, tmp_path / "study", "undisplayed_works").isEmpty()
    main(["run", "museum_places", target, "--part", country])
    assert country in capsys.readouterr().out
