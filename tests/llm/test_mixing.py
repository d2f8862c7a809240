import random
from collections import Counter
from fractions import Fraction
from math import ceil, floor

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, format_string, lit, when

from gessolake.llm import pfair
from gessolake.llm.mixing import mix_sources, schedule, tempered_quota
from gessolake.llm.pfair import build_pfair_schedule
from gessolake.llm.queries import source_mix
from tests.plan_rules import assert_scalable
from tests.support import frame, rows

COLUMNS = "doc_id long, text string, source string"


def make_corpus(spark, **source_sizes):
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    return frame(
        spark, COLUMNS, [(i, f"text {i}", source) for i, source in enumerate(sources)]
    )


def earliest_deadline_first(weights, num_slots):
    shares = [Fraction(weight, sum(weights)) for weight in weights]
    counts = [0] * len(weights)
    for slot in range(num_slots):
        released = [
            s for s, share in enumerate(shares) if share and counts[s] // share <= slot
        ]
        next_source = min(released, key=lambda s: ceil((counts[s] + 1) / shares[s]))
        counts[next_source] += 1
        yield next_source


def max_lag(order, weights):
    counts = Counter()
    total = sum(weights.values())
    peak = 0
    for length, source in enumerate(order, 1):
        counts[source] += 1
        peak = max(
            peak, *(abs(counts[s] * total - w * length) for s, w in weights.items())
        )
    return peak / total


def sources_in_order(spark, weights, num_slots, **options):
    sources = frame(spark, "source_no long, part long", enumerate(weights))
    assignments = build_pfair_schedule(
        sources, sum(weights), num_slots, **options
    ).collect()
    assignments.sort(key=lambda row: row.slot)
    assert [row.slot for row in assignments] == list(range(num_slots))
    assert all(row.release <= row.slot < row.deadline for row in assignments)
    return [row.source_no for row in assignments]


@settings(deadline=None, max_examples=20)
@given(parts=st.lists(st.integers(1, 25), min_size=1, max_size=7))
def test_pfair_schedule_matches_edf_with_lag_below_one_block(spark, parts):
    order = sources_in_order(spark, parts, 1_000)
    assert order == list(earliest_deadline_first(parts, 1_000))
    assert max_lag(order, dict(enumerate(parts))) < 1


@pytest.mark.parametrize("seed", range(6))
def test_schedule_with_skewed_weights_matches_edf_across_frames(spark, seed):
    rng = random.Random(seed)
    weights = [
        10**11,
        0,
        10**14 + 1,
        1,
        *[int(10 ** rng.uniform(11, 14)) for _ in range(3 * seed)],
    ]
    order = sources_in_order(spark, weights, 9_000)
    assert order == list(earliest_deadline_first(weights, 9_000))
    assert max_lag(order, dict(enumerate(weights))) < 1


@pytest.mark.parametrize(("bits", "most"), [(2, 1_000), (7, 0)])
def test_frame_size_does_not_change_low_weight_source_slots(
    large_scale, monkeypatch, bits, most
):
    monkeypatch.setattr(pfair, "MAX_FRAME_ROWS", most)
    order = sources_in_order(large_scale, [1, 200, 300, 500], 1_001, frame_bits=bits)
    assert order == list(earliest_deadline_first([1, 200, 300, 500], 1_001))


def test_schedules_over_100k_sources_from_weights_dataframe(spark):
    num_hosts = 100_001
    source = when(col("id") < num_hosts, format_string("host%06d", "id")).otherwise(
        "web"
    )
    docs = spark.range(2 * num_hosts).select(
        col("id").alias("doc_id"), source.alias("source")
    )
    weights = docs.groupBy("source").agg(count("*").alias("weight"))
    actual = (
        schedule(docs, weights, order=col("doc_id"))
        .select("position", "source")
        .toArrow()
    )
    # "web" has a deadline every second slot. Hosts, all due at the end, fill gaps in name order.
    expected = [name for i in range(num_hosts) for name in ("web", f"host{i:06}")]
    assert (
        actual.sort_by("position")["source"].to_pylist()
        == expected[:-2] + expected[:-3:-1]
    )


def test_mix_follows_schedule_until_a_source_is_exhausted(any_scale):
    docs = make_corpus(any_scale, a=200, b=31, c=90, unwanted=5)
    weights = {"a": 7, "b": 3, "c": 1}
    mixed = assert_scalable(mix_sources(docs, weights | {"absent": 4})).collect()
    edf_order = [
        "abc"[source] for source in earliest_deadline_first([7, 3, 1], len(mixed) + 1)
    ]
    assert [row.source for row in mixed] == edf_order[:-1]
    assert edf_order[-1] == "b" and edf_order.count("b") == 32
    assert len({row.doc_id for row in mixed}) == len(mixed)


def test_blocks_are_scheduled_within_windows_regardless_of_partitioning(
    spark, large_scale
):
    def build_schedule(session, num_partitions, slots=10**12):
        docs = make_corpus(session, a=100, b=41).repartition(num_partitions)
        return schedule(docs, {"a": 0.7, "b": 0.3}, block_size=4, slots=slots)

    full_schedule = build_schedule(spark, 1).collect()
    assert len({row.position for row in full_schedule}) == 141
    truncated_schedule = build_schedule(spark, 1, slots=20).collect()
    assert sorted(row.position for row in truncated_schedule if row.selected) == list(
        range(80)
    )
    assert {row for row in truncated_schedule if row.selected} < set(full_schedule)
    assert [row.slot for row in truncated_schedule if not row.selected] == [None] * 61
    for row in full_schedule:
        share = Fraction(7 if row.source == "a" else 3, 10)
        assert (row.release, row.deadline) == (
            floor(row.block / share),
            ceil((row.block + 1) / share),
        )
        assert row.release <= row.slot == row.position // 4 < row.deadline
    assert rows(build_schedule(spark, 1)) == rows(build_schedule(large_scale, 5))


def test_default_weights_downsample_only_oversized_sources(spark):
    assert spark.range(1).select(tempered_quota(lit(400), 100)).first()[0] == 200
    order = [
        row.source
        for row in mix_sources(make_corpus(spark, a=225, b=74, c=1)).collect()
    ]
    assert (
        Counter(order) == {"a": 150, "b": 74, "c": 1}
        and max_lag(order, Counter(order)) < 1
    )


def test_long_schedule_fully_retains_small_sources_with_bounded_lag(spark):
    source = (
        when(col("id") < 3, "tiny").when(col("id") < 15_000, "small").otherwise("large")
    )
    docs = spark.range(60_000).select(col("id").alias("doc_id"), source.alias("source"))
    selected_df = schedule(docs, order=col("doc_id")).filter("selected")
    positions, order = zip(*sorted(selected_df.select("position", "source").collect()))
    assert Counter(order) == {"tiny": 3, "small": 14_997, "large": 30_000}
    assert positions == tuple(range(45_000)) and max_lag(order, Counter(order)) < 1


def test_handles_edge_case_rows(any_scale):
    records = [(None, None, None)] * 3 + [
        (1, "x" * 2_000_000, "a"),
        (2, "", "a"),
        (2, "", "a"),
    ]
    docs = frame(any_scale, COLUMNS, records).withColumns(
        {"slot": lit("mine"), "lot": lit(1)}
    )
    mixed = mix_sources(docs)
    assert [row.source for row in mixed.collect()] == [None, "a"] * 3 and rows(
        mixed
    ) == rows(docs)
    only_a_df = schedule(docs, {"a": 1, None: 0}).select("source", "slot", "selected")
    assert set(rows(only_a_df)) == {
        (None, None, False),
        *[("a", slot, True) for slot in range(3)],
    }
    assert (
        mix_sources(make_corpus(any_scale)).collect()
        == mix_sources(docs, {}).collect()
        == []
    )
    for weight in (-1, float("inf"), float("nan")):
        with pytest.raises(ValueError, match="finite"):
            schedule(docs, {"a": weight})


def test_source_mix_covers_every_document(spark, tiny_dataset):
    assignments = source_mix(spark, tiny_dataset).orderBy("position").collect()
    assert (
        len(assignments)
        == spark.read.parquet(f"{tiny_dataset}/documents.parquet").count()
    )
    order = [row.source for row in assignments if row.selected]
    assert max_lag(order, {row.source: row.weight for row in assignments}) < 1
