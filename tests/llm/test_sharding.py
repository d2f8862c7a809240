from collections import Counter
from math import comb, prod
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import lit

from gessolake.llm.queries import shuffled_shards
from gessolake.llm.sharding import (
    communication_matrix,
    sample_hypergeometric,
    shard_rows,
    write_shards,
)
from tests.llm.samples import save, texts
from tests.plan_rules import assert_scalable
from tests.support import to_multiset, frame, rows


def test_samples_follow_multivariate_hypergeometric_distribution():
    group_sizes = np.array([3, 0, 2, 4])
    rng = np.random.default_rng(0)
    trials = 20_000
    observed = Counter(
        tuple(sample_hypergeometric(rng, group_sizes, 4)) for _ in range(trials)
    )
    for outcome, count in observed.items():
        probability = prod(map(comb, group_sizes, outcome)) / comb(9, 4)
        assert sum(outcome) == 4 and count / trials == pytest.approx(
            probability, abs=0.01
        )


def test_communication_matrix_has_exact_marginals_for_a_trillion_rows():
    sizes = [10**12 // 3, 0, 7, 2 * 10**12 // 3]
    matrix = np.array(list(communication_matrix(sizes, 24, seed=1)))
    assert matrix.sum(axis=1).tolist() == sizes and matrix.min() >= 0
    assert np.ptp(matrix.sum(axis=0)) <= 1


@pytest.mark.parametrize(("count", "shards"), [(1003, 24), (5, 8), (40, 1), (0, 3)])
def test_rows_get_unique_contiguous_slots_in_balanced_shards(spark, count, shards):
    sharded_rows = assert_scalable(
        shard_rows(spark.range(count, numPartitions=7), shards)
    ).collect()
    assert sorted(row.id for row in sharded_rows) == list(range(count))
    assert {row[1:] for row in sharded_rows} == {
        (n % shards, n // shards) for n in range(count)
    }


def test_shuffle_is_uniform_and_reproducible(spark):
    source_df = spark.range(20_000, numPartitions=5)
    sharded_df = shard_rows(source_df, 4, seed=1)
    ids, shard, slot = np.array(sorted(sharded_df.collect())).T
    bin_counts = np.bincount(ids // 2000 * 20 + shard * 5 + slot // 1000)
    # Chi-squared test, 171 degrees of freedom; only a few in 10,000 uniform shuffles fail it.
    assert 110 < ((bin_counts - 100) ** 2 / 100).sum() < 250
    assert np.mean(shard[1:] == shard[:-1]) == pytest.approx(0.25, abs=0.015)
    assert (
        rows(sharded_df)
        == rows(shard_rows(source_df, 4, seed=1))
        != rows(shard_rows(source_df, 4, seed=2))
    )


def test_shard_assignment_is_independent_of_shuffle_partition_count(spark):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "19")
    first, second = (
        shard_rows(s.range(1_000, numPartitions=3), 4) for s in (spark, other_session)
    )
    assert rows(first) == rows(second)


def test_write_shards_handles_duplicate_rows_and_column_name_collisions(spark, target):
    schema = "row int, origin int, place int, lot int, Shard string"
    write_shards(frame(spark, schema, [(None, 1, 2, 3, "old")] * 10), target, 3)
    written_df = spark.read.parquet(target)
    assert rows(written_df) == to_multiset(
        (None, 1, 2, 3, n // 3, n % 3) for n in range(10)
    )
    assert shard_rows(texts(spark, []).withColumn("a.b", lit(1)), 2).collect() == []


def test_report_size_and_checksum_cover_full_text(spark, tmp_path):
    records = [(1, None), (None, "é"), (3, "a" * 3_000_000)]
    report = shuffled_shards(
        spark, save(tmp_path, "documents", "doc_id long, text string", records)
    )
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in records]
    assert rows(report.drop("shard")) == to_multiset(
        (i, len(b) + 8, crc32(b), "rows", 0, None) for i, b in encoded
    )


def test_report_reads_from_shuffled_texts(spark, tmp_path):
    records = [(i, f"text {i}") for i in range(10)]
    report = shuffled_shards(
        spark, save(tmp_path, "documents", "doc_id long, text string", records)
    )
    shuffled_df = spark.read.parquet(*report.inputFiles())
    assert rows(shuffled_df.select("row.*")) == to_multiset(records)
