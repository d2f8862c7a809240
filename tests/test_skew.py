import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collate,
    count_distinct,
    lit,
    spark_partition_id,
    when,
)

from gessolake.operators.relations import null_aware_anti_join, semi_join, anti_join
from gessolake.operators.skew import (
    MIN_ROWS_SETTING,
    balanced_join,
    repartition_unless_skewed,
    hot_key_condition,
    lookup_join,
)
from gessolake.operators.windows import number_rows
from gessolake.workspace import materialise
from tests.support import column, frame, rows

SKEWED_FACT_ROWS = [
    (key, i) for i, key in enumerate([1] * 40 + [None] * 30 + list(range(2, 30)))
]
DIMENSION_ROWS = [(1, "one"), (1, "uno"), (2, "two"), (None, "none"), (99, "unused")]


def get_largest_partition_fraction(df):
    partition_sizes = column(df.groupBy(spark_partition_id()).count(), "count")
    return partition_sizes[-1] / sum(partition_sizes)


@pytest.fixture
def uncoalesced(spark):
    """Return a session with default hot-key settings and no auto-broadcast or AQE coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


def make_skewed_df(session, hot_key):
    key = when(col("id") % 3 == 0, hot_key).otherwise(col("id"))
    return session.range(0, 1_200_000, 1, 32).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_lookup_join_matches_native_join(any_scale, how, nulls_match):
    fact_df = frame(any_scale, "key long, no int", SKEWED_FACT_ROWS)
    dim_df = frame(any_scale, "key int, word string", DIMENSION_ROWS)
    condition = (
        fact_df["key"].eqNullSafe(dim_df["key"])
        if nulls_match
        else fact_df["key"] == dim_df["key"]
    )
    expected = rows(fact_df.join(dim_df, condition, how).drop(dim_df["key"]))
    assert (
        rows(lookup_join(fact_df, dim_df, "key", how, nulls_match=nulls_match))
        == expected
    )


def test_lookup_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        lookup_join(spark.range(1), spark.range(1), "id", "full")


def test_balanced_join_matches_native_join(any_scale):
    left = frame(any_scale, "key long, no int", SKEWED_FACT_ROWS)
    right = frame(
        any_scale,
        "key long, word string",
        DIMENSION_ROWS + [(2, str(i)) for i in range(20)],
    )
    assert rows(balanced_join(left, right, "key")) == rows(left.join(right, "key"))


def test_number_rows_respects_partition_key_collation(large_scale):
    days_df = frame(
        large_scale, "id int, day string", [(1, "monday")] * 40 + [(1, "MONDAY")]
    )
    days_df = days_df.withColumn("day", collate("day", "UTF8_LCASE"))
    for keys in (["day"], ["id", "day"]):
        assert column(number_rows(days_df, keys, ["id"]), "row_no") == list(
            range(1, 42)
        )


def test_uniform_distribution_has_no_hot_keys(uncoalesced):
    assert hot_key_condition(uncoalesced.range(1_200_000), ["id"]) is None


@pytest.mark.parametrize("hot", [1, None])
def test_lookup_join_distributes_hot_key_across_partitions(uncoalesced, hot):
    fact_df = make_skewed_df(uncoalesced, hot)
    dim_df = uncoalesced.range(10).select(col("id").alias("key"), "id")
    assert get_largest_partition_fraction(fact_df.join(dim_df, "key", "left")) > 1 / 3
    assert (
        get_largest_partition_fraction(lookup_join(fact_df, dim_df, "key", "left"))
        < 0.1
    )


def test_balanced_join_distributes_output_when_both_sides_are_skewed(spark):
    titles_df = spark.range(3_000, numPartitions=1).select(lit(1).alias("key"), "id")
    joined_df = balanced_join(
        materialise(titles_df), materialise(titles_df.toDF("key", "url")), "key"
    )
    assert (
        joined_df.count() == 9_000_000
        and get_largest_partition_fraction(joined_df) < 0.3
    )


def test_hot_key_limit_scales_with_shuffle_partitions(large_scale):
    session = large_scale.newSession()
    session.conf.set(MIN_ROWS_SETTING, "1")
    session.conf.set("spark.sql.shuffle.partitions", "3000")
    keys_df = session.range(4_500, numPartitions=1).select(
        (col("id") % 1_500).alias("key")
    )
    assert keys_df.filter(hot_key_condition(keys_df, ["key"])).count() == 4_500


def test_number_rows_distributes_identical_rows_across_partitions(uncoalesced):
    numbered_df = number_rows(make_skewed_df(uncoalesced, -1), ["key"], ["key"])
    hot_key_df = numbered_df.filter(col("key") == -1)
    assert get_largest_partition_fraction(hot_key_df) < 0.5
    assert tuple(hot_key_df.agg(count_distinct("row_no"), F.max("row_no")).first()) == (
        400_000,
        400_000,
    )


def test_repartition_is_skipped_for_skewed_keys(uncoalesced):
    assert (
        get_largest_partition_fraction(
            repartition_unless_skewed(make_skewed_df(uncoalesced, 1), ["key"])
        )
        < 0.1
    )


@pytest.mark.parametrize(
    ("right", "matched", "unmatched", "absent"),
    [
        ([], [], [None, 1, 1, 2], [None, 1, 1, 2]),
        ([1, 1], [1, 1], [None, 2], [2]),
        ([1, None], [1, 1], [None, 2], []),
    ],
)
def test_semi_and_anti_joins_handle_nulls_and_duplicates(
    any_scale, right, matched, unmatched, absent
):
    left = frame(any_scale, "key long", [(1,), (1,), (2,), (None,)])
    right = frame(any_scale, "key long", [(key,) for key in right])
    assert column(semi_join(left, right, "key"), "key") == matched
    assert column(anti_join(left, right, "key"), "key") == unmatched
    assert column(null_aware_anti_join(left, right, "key"), "key") == absent
