from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, spark_partition_id

from gessolake import Catalogue
from gessolake.jobs.transfer import export_tables, load_tables
from gessolake.plans.artists import top_artists
from gessolake.sources.files import read_files, write_files
from gessolake.sources.schemas import CATALOGUE_SCHEMAS
from gessolake.sources.sinks import Versions
from gessolake.workspace import materialise, get_checkpoint_dir
from tests.support import (
    to_multiset,
    column,
    expected_rows_from_sql,
    frame,
    query,
    rows,
    stored,
    write_dataset,
)

# Synthetic strings that exercise CSV parsing edge cases.
EDGE_CASE_STRINGS = [
    *['"', '""', '"a', 'a"', '","', "\\", '\\"', "a\\", '"\\'],
    *[" a ", " ", "\t", "#a", "null", "\\N"],
    *["\n", "a\r\nb", "a\rb", "a\n", "\r", '"\n"', "\ufeffa", "a\0b", "\u2028", "🌙"],
    "x" * 2_000_000,
]


def replace_empty_strings_with_null(records):
    return [
        tuple(None if value == "" else value for value in record) for record in records
    ]


@pytest.mark.parametrize("file_format", ["csv", "json", "orc", "parquet"])
def test_round_trip_preserves_all_tables(spark, odd_dataset, tmp_path, file_format):
    export_tables(spark, odd_dataset, tmp_path / "files", file_format=file_format)
    load_tables(spark, tmp_path / "files", tmp_path / "loaded", file_format=file_format)
    for table in CATALOGUE_SCHEMAS:
        original = stored(odd_dataset, table)
        expected = (
            replace_empty_strings_with_null(original)
            if file_format == "csv"
            else original
        )
        assert to_multiset(stored(tmp_path / "loaded", table)) == to_multiset(
            expected
        ), table


@pytest.mark.parametrize("file_format", ["csv", "json"])
@pytest.mark.parametrize("texts", [EDGE_CASE_STRINGS, []], ids=["awkward", "none"])
def test_round_trip_preserves_edge_case_strings(spark, target, file_format, texts):
    artists = list(enumerate(texts)) + [(None, text) for text in texts]
    write_files(frame(spark, CATALOGUE_SCHEMAS["artist"], artists), target, file_format)
    assert rows(read_files(spark, "artist", target, file_format)) == to_multiset(
        artists
    )


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_gzip_export_reduces_size_and_preserves_data(spark, tmp_path, file_format):
    artists = list(enumerate(EDGE_CASE_STRINGS))
    export_dir = tmp_path / "files"
    dataset = write_dataset(tmp_path / "raw", artist=artists)
    export_tables(
        spark, dataset, export_dir, file_format=file_format, compression="gzip"
    )
    bytes_written = sum(path.stat().st_size for path in export_dir.glob("*/part-*"))
    assert 0 < bytes_written < sum(map(len, EDGE_CASE_STRINGS)) / 10
    load_tables(spark, export_dir, tmp_path / "loaded", file_format=file_format)
    assert to_multiset(stored(tmp_path / "loaded", "artist")) == to_multiset(artists)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_columns_are_matched_by_header(spark, tmp_path, line_end):
    lines = ["born,full_name,artist_id", '1900,"Bo ""B"", Jr",', "1901,Cy,7", ""]
    (tmp_path / "a.csv").write_text(line_end.join(lines), newline="")
    artists_df = read_files(spark, "artist", str(tmp_path), "csv")
    assert rows(artists_df) == to_multiset(
        [(None, 'Bo "B", Jr', "1900"), (7, "Cy", "1901")]
    )


def test_extra_json_fields_are_read_as_strings(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        '{"artist_id": 1, "full_name": "Bo"}\n{"born": 1900}\n'
    )
    artists_df = read_files(spark, "artist", str(tmp_path), "json")
    assert rows(artists_df) == to_multiset([(1, "Bo", None), (None, None, "1900")])


def test_csv_is_splittable_when_multiline_is_disabled(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    (tmp_path / "a.csv").write_text("artist_id,full_name\n" + "1,Bo\n" * 5_000)
    artists_df = read_files(session, "artist", str(tmp_path), "csv", multi_line=False)
    assert artists_df.select(spark_partition_id()).distinct().count() > 5
    assert rows(artists_df) == {(1, "Bo"): 5_000}


def test_omitted_json_fields_are_read_as_null(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"artist_id": 1}\n{"full_name": "Bo"}\n')
    artists_df = read_files(spark, "artist", str(tmp_path), "json")
    assert rows(artists_df) == to_multiset([(1, None), (None, "Bo")])


@pytest.mark.parametrize(
    ("file_format", "text"), [("csv", "artist_id\n1\n"), ("json", '{"artist_id": 1}\n')]
)
def test_read_fails_on_missing_required_column(spark, tmp_path, file_format, text):
    (tmp_path / "part").write_text(text)
    with pytest.raises(ValueError, match="lacks required columns: full_name"):
        read_files(spark, "artist", str(tmp_path), file_format)


@pytest.mark.parametrize(
    ("file_format", "text"),
    [
        ("csv", "artist_id,full_name\nx,Bo\n"),
        ("json", '{"artist_id": "x", "full_name": "Bo"}\n'),
    ],
)
def test_read_fails_on_malformed_record(spark, tmp_path, file_format, text):
    (tmp_path / "part").write_text(text)
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_files(spark, "artist", str(tmp_path), file_format).collect()


def test_catalogue_rejects_unknown_and_missing_tables(spark, tiny_dataset, tmp_path):
    with pytest.raises(ValueError, match="unknown table 'sculpture'"):
        Catalogue.open(spark, tiny_dataset).raw("sculpture")
    with pytest.raises(FileNotFoundError, match="no table 'artist'"):
        Catalogue.open(spark, tmp_path).check()


def test_schema_is_revalidated_after_table_overwrite(spark, tmp_path):
    path = str(tmp_path / "artist.parquet")
    frame(spark, "full_name string, artist_id int", [("Bo", 1)]).write.parquet(path)
    assert (
        Catalogue.open(spark, tmp_path).raw("artist").schema
        == CATALOGUE_SCHEMAS["artist"]
    )
    frame(spark, "artist_id long", [(1,)]).write.mode("overwrite").parquet(path)
    with pytest.raises(ValueError, match="lacks required columns: full_name"):
        Catalogue.open(spark, tmp_path).raw("artist")


def test_catalogue_reads_tables_from_database(spark, tiny_dataset):
    spark.sql("CREATE DATABASE gallery")
    for table in ("artist", "artwork"):
        Catalogue.open(spark, tiny_dataset).raw(table).write.saveAsTable(
            f"gallery.{table}"
        )
    result_df = top_artists(spark, Catalogue.from_database(spark, "gallery"))
    assert rows(result_df) == expected_rows_from_sql(top_artists, tiny_dataset)


def test_catalogue_views_are_queryable_with_spark_sql(spark, tiny_dataset):
    session = spark.newSession()
    statement = "SELECT style, count(*) FROM clean_artwork GROUP BY 1"
    Catalogue.open(session, tiny_dataset).create_views()
    assert rows(session.sql(statement)) == to_multiset(query(tiny_dataset, statement))


def test_version_store_reads_only_committed_versions(spark, target):
    store = Versions(spark, target, spark.range(0).schema)
    assert store.read_latest().isEmpty()
    store.add(spark.range(0, 1))
    with pytest.raises(KeyboardInterrupt), store.adding() as version_dir:
        spark.range(7, 9).write.parquet(version_dir)
        raise KeyboardInterrupt
    assert column(store.read_latest(), "id") == [0]
    store.add(spark.range(1, 2))
    assert column(store.read_latest(), "id") == [1]
    assert column(store.read_all(), "id") == [0, 1]


def test_materialise_writes_to_checkpoint_dir(spark):
    files = materialise(spark.range(3).select(col("id") + 1)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
