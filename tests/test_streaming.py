"""Test that streaming results are correct regardless of arrival order, batching and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from gessolake.operators.duplicates import dedupe
from gessolake.sources import paths
from gessolake.sources.schemas import CATALOGUE_SCHEMAS
from gessolake.sources.sinks import Versions
from gessolake.streaming import fetching, offer_streams, work_streams
from gessolake.streaming.fetching import FETCH_SETTINGS, HashedRows, fetch_matching_rows
from gessolake.streaming.keyed_table import KeyedTable
from gessolake.streaming.runner import STATE_SETTINGS, TriggerConfig
from gessolake.workspace import get_checkpoint_dir
from tests.odd_catalogue import generate_edge_case_tables
from tests.support import (
    to_multiset,
    counting_rows,
    expected_rows_from_sql,
    frame,
    query,
    rows,
    write_dataset,
)

# Maps each streaming job to the last table it writes in a micro-batch.
STREAM_OUTPUTS = {
    offer_streams.stream_load_offers: "quarantine",
    offer_streams.stream_latest_offers: "edits",
    offer_streams.stream_discount_alerts: "alerts",
    offer_streams.stream_daily_price_activity: "daily",
    work_streams.stream_dedupe_subjects: "tags",
    work_streams.stream_museum_leaderboard: "leaderboard",
    work_streams.stream_match_images: "matches",
}


def make_micro_batches(num_batches, static_tables=()):
    """Randomly split the edge-case tables into batches. Static tables go entirely in the first."""
    batches = [{} for _ in range(num_batches)]
    for table, records in generate_edge_case_tables(seed=2).items():
        random.Random(0).shuffle(records)
        num_splits = 1 if table in static_tables else num_batches
        for i in range(num_splits):
            batches[i][table] = records[i::num_splits]
    return batches


@pytest.mark.parametrize(
    "job",
    [
        work_streams.stream_match_images,
        work_streams.stream_museum_leaderboard,
        offer_streams.stream_discount_alerts,
    ],
)
def test_sparse_key_lookups_avoid_full_table_scan(spark, tmp_path, target, job):
    num_rows = 1_000_000
    dataset = write_dataset(tmp_path / "dataset")
    noon = datetime(2025, 1, 1, 12)
    columns = ["id", lit("title"), "id", lit("style"), col("id") % 3]
    artworks_df = (
        spark.range(num_rows, numPartitions=2)
        .select(*columns)
        .toDF(*CATALOGUE_SCHEMAS["artwork"].names)
    )
    artworks_df.write.mode("append").parquet(f"{dataset}/artwork.parquet")
    with counting_rows(spark, tmp_path) as initial_metrics:
        job(spark, dataset, target)
    # The alerts job cleans the static artwork table again on every start.
    is_artwork_static = job is offer_streams.stream_discount_alerts
    for ids in ([7], range(11, num_rows, 9_973)):
        write_dataset(
            dataset,
            artwork=(
                []
                if is_artwork_static
                else [(work_id, "a", 1, None, 5) for work_id in ids]
            ),
            image_link=[(work_id, f"{work_id}.jpg") for work_id in ids],
            offer_change=[
                (work_id, work_id, 1, "upsert", 1, 9, noon, noon) for work_id in ids
            ],
        )
        with counting_rows(spark, tmp_path) as metrics:
            result_df = job(spark, dataset, target)
        assert (
            metrics["read"] - initial_metrics["read"] * is_artwork_static < num_rows / 8
        )
        assert rows(result_df) == expected_rows_from_sql(job, dataset)


@pytest.mark.parametrize(
    "wanted", [[], [None, 3, 3], [None, *range(-90, 90, 3)], range(0, 900, 3)]
)
def test_fetch_returns_only_rows_matching_batch_keys(
    spark, target, monkeypatch, wanted
):
    overrides = {
        "BUCKET_ROWS": 100,
        "PAGE_ROWS": 10,
        "KEYS_PER_SCAN": 16,
        "MAX_LISTED_KEYS": 100,
    }
    for name, value in overrides.items():
        monkeypatch.setattr(fetching, name, value)
    records = [(key, i) for key in [None, *range(-100, 900)] for i in range(2)]
    hashed_rows = HashedRows.save(
        frame(spark, "key long, bucket int", records), target, len(records)
    )
    matched_df = fetch_matching_rows(
        [hashed_rows],
        frame(spark, "key int", [(key,) for key in wanted]),
        hashed_rows.schema,
    )
    assert rows(matched_df) == to_multiset(row for row in records if row[0] in wanted)
    assert len({Path(file).parent for file in matched_df.inputFiles()}) <= len(
        set(wanted)
    )


def test_large_fetch_reads_about_one_page_per_key(spark, tmp_path, target):
    session, num_rows = spark.newSession(), 3_000_000
    session.conf.set(*FETCH_SETTINGS, *FETCH_SETTINGS.values())
    hashed_rows = HashedRows.save(session.range(num_rows), target, num_rows)
    batch_df = session.range(0, num_rows, 1_000)
    with counting_rows(session, tmp_path) as metrics:
        assert (
            fetch_matching_rows([hashed_rows], batch_df, hashed_rows.schema).count()
            == 3_000
        )
    assert metrics["read"] < 1.1 * 3_000 * fetching.PAGE_ROWS


def test_running_stream_ingests_new_files(spark, tmp_path, target):
    session = spark.newSession()
    dataset = write_dataset(tmp_path / "in", work_subject=[(1, "a")])
    tags_store = Versions(session, f"{target}/tags")
    job = partial(
        work_streams.stream_dedupe_subjects,
        pace=TriggerConfig(every="200 milliseconds"),
    )

    def await_batch(batch_id):
        deadline = time.monotonic() + 120
        while not tags_store.has(batch_id):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, session, dataset, target)
        try:
            await_batch(0)
            write_dataset(dataset, work_subject=[(1, "a"), (2, "b")])
            await_batch(1)
            session.streams.active[0].processAllAvailable()
        finally:
            for stream in session.streams.active:
                stream.stop()
    assert rows(future.result()) == to_multiset([(1, "a"), (2, "b")])


def test_stream_rejects_missing_source_dir_but_accepts_empty_dir(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="work_subject"):
        work_streams.stream_dedupe_subjects(spark, tmp_path)
    (tmp_path / "work_subject.parquet").mkdir()
    assert work_streams.stream_dedupe_subjects(spark, tmp_path).isEmpty()


def test_invalid_changes_are_quarantined(spark, odd_dataset, target):
    offer_streams.stream_latest_offers(spark, odd_dataset, target)
    invalid_rows = query(
        odd_dataset, "FROM offer_change ANTI JOIN usable_changes USING (change_id)"
    )
    assert rows(
        Versions(spark, f"{target}/quarantine").read_all().drop("reason")
    ) == to_multiset(invalid_rows)


def test_stream_stops_queries_and_restores_session_config(spark, tiny_dataset):
    session = spark.newSession()
    work_streams.stream_dedupe_subjects(session, tiny_dataset)
    assert not session.streams.active
    assert all(session.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_keyed_table_preserves_state_across_compactions(spark, target):
    schema = frame(spark, "key int, value int", []).schema
    rng = random.Random(1)
    min_by_key = {}
    table = KeyedTable(
        Versions(spark, target, schema), partial(dedupe, keys=["key"]), 2
    )
    for batch_id in range(9):
        batch = [(rng.choice([None, *range(9)]), rng.randrange(50)) for _ in range(6)]
        previous_rows = to_multiset(
            item for item in min_by_key.items() if item[0] in dict(batch)
        )
        for key, value in batch:
            min_by_key[key] = min(value, min_by_key.get(key, value))
        table.apply(frame(spark, schema, batch), batch_id)
        assert (
            rows(table.before(frame(spark, schema, batch), batch_id)) == previous_rows
        )
        assert rows(table.read()) == to_multiset(min_by_key.items())
        scanned_dirs = {Path(file).parents[1] for file in table.read().inputFiles()}
        assert len(scanned_dirs) == (batch_id + 1).bit_count()


def test_alerts_leave_one_intermediate_table_regardless_of_batch_count(
    spark, tmp_path, target
):
    job = offer_streams.stream_discount_alerts
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    for batch in make_micro_batches(3, ["artwork"]):
        dataset = write_dataset(tmp_path / "dataset", **batch)
    existing_paths = set(checkpoint_dir.iterdir())
    alerts_df = job(spark, dataset, target, pace=TriggerConfig(files_per_batch=1))
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    assert rows(alerts_df) == expected_rows_from_sql(job, dataset)


def test_recent_version_lookup_avoids_listing_all_versions(spark, target, monkeypatch):
    store = Versions(spark, target)
    version_dirs = {}
    listed_paths = []
    original_matching = paths.matching
    for version in [*range(105), 120]:
        with store.adding(version) as version_dir:
            version_dirs[version] = paths.qualify_path(spark, version_dir)

    def spy_on_matching(session, pattern):
        matched_paths = original_matching(session, pattern)
        listed_paths.extend(matched_paths)
        return matched_paths

    monkeypatch.setattr(paths, "matching", spy_on_matching)
    assert store.latest(before=100) == version_dirs[99]
    assert list(store.finished(87, since=80)) == [*range(80, 87)]
    assert len(listed_paths) <= 11
    assert list(store.finished(102, since=96)) == [*range(96, 102)]
    assert (
        store.latest(before=120) == version_dirs[104] and store.latest(before=0) is None
    )
    assert store.finished() == version_dirs
