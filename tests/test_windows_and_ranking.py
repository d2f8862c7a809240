"""Compare distributed window and ranking operators with Spark's native single-task windows."""

import random

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    dense_rank,
    desc,
    expr,
    lag,
    lead,
    row_number,
    struct,
)

from gessolake.operators import ranking
from gessolake.operators.duplicates import dedupe, drop_nth_duplicate
from gessolake.operators.windows import number_rows, with_neighbours
from tests.support import to_multiset, column, frame, rows


@pytest.fixture
def scores(any_scale):
    rng = random.Random(3)
    teams = ["hot"] * 6 + [None] * 4 + list("abcdefgh")
    points = [None, 7, 7, 7, *range(-5, 20)]
    records = [(rng.choice(teams), rng.choice(points), i) for i in range(400)]
    return frame(any_scale, "team string, points long, no long", records)


def compute_expected_rank(value, values):
    return 1 + sum(
        other is not None and (value is None or other > value) for other in values
    )


@pytest.mark.parametrize("keys", [[], ["team"]])
class TestAgainstPlainWindows:
    def test_number_rows(self, scores, keys):
        order_by = [desc("points"), "no"]
        window = Window.partitionBy(*keys)
        expected_df = scores.select(
            "*", row_number().over(window.orderBy(*order_by)), count("*").over(window)
        )
        assert rows(number_rows(scores, keys, order_by, total="n")) == rows(expected_df)

    def test_neighbours(self, scores, keys):
        window = Window.partitionBy(*keys).orderBy("points", "no")
        value_struct = struct("points", "no")
        expected_df = scores.select(
            "*", lag(value_struct).over(window), lead(value_struct).over(window)
        )
        actual_df = with_neighbours(scores, keys, ["points", "no"], ["points", "no"])
        assert rows(actual_df) == rows(expected_df)

    def test_ranks(self, scores, keys):
        window = Window.partitionBy(*keys)
        asc_window = window.orderBy("points")
        desc_window = window.orderBy(desc("points"))
        window_exprs = {
            "rank_asc": F.rank().over(asc_window),
            "rank_desc": F.rank().over(desc_window),
            "dense_rank_asc": dense_rank().over(asc_window),
            "dense_rank_desc": dense_rank().over(desc_window),
            "n_rows": count("*").over(window),
            "min_value": F.min("points").over(window),
            "max_value": F.max("points").over(window),
        }
        actual_df = ranking.with_ranks(
            scores, "points", keys, **{name: name for name in window_exprs}
        )
        assert rows(actual_df) == rows(scores.withColumns(window_exprs))


def test_medians_are_exact(scores):
    histogram_df = ranking.histogram(scores, "points", ["team"])
    median = expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY points)")
    expected_df = scores.groupBy("team").agg(median.cast("long"))
    assert rows(ranking.lower_medians(histogram_df, "points", ["team"])) == rows(
        expected_df
    )


@settings(max_examples=12, deadline=None, database=None)
@given(st.lists(st.none() | st.integers(0, 5), max_size=9), st.integers(1, 4))
@example([9, 9, 9, 7, 5], 2)
@example([9, 8, 7, 1, 1, 1, 1], 3)
@example([None, None, 1], 2)
def test_top_k_operators_match_reference_implementation(spark, values, k):
    df = frame(spark, "no int, value int", list(enumerate(values)))
    for rank_method, comparison_values in [("rank", values), ("dense", set(values))]:
        ranked_rows = [
            (i, value, compute_expected_rank(value, comparison_values))
            for i, value in enumerate(values)
        ]
        expected_with_ties = [row for row in ranked_rows if row[2] <= k]
        assert rows(ranking.top_with_ties(df, "value", k, rank_method)) == to_multiset(
            expected_with_ties
        )
    ranked_rows = [
        (i, value, compute_expected_rank(value, values))
        for i, value in enumerate(values)
    ]
    expected_top_and_bottom = [
        (i, value, rank <= k)
        for i, value, rank in ranked_rows
        if not k < rank <= len(values) - k
    ]
    assert rows(ranking.top_and_bottom_k(df, "value", k)) == to_multiset(
        expected_top_and_bottom
    )
    expected_top_k = sorted(ranked_rows, key=lambda row: (row[2], row[0]))[:k]
    assert rows(ranking.top_k(df, "value", k, ["no"])) == to_multiset(
        row[:2] for row in expected_top_k
    )


@pytest.mark.parametrize(
    ("values", "ignoring_null", "null_lowest"),
    [
        (
            [None, 5, 7, 9, 9],
            [(5, False), (9, True), (9, True)],
            [(None, False), (9, True), (9, True)],
        ),
        ([4], [(4, True)], [(4, True)]),
        ([None], [], [(None, True)]),
    ],
)
def test_rows_at_min_max_handles_ties_and_nulls(
    spark, values, ignoring_null, null_lowest
):
    df = frame(spark, "value int", [(value,) for value in values])
    assert rows(ranking.rows_at_min_max(df, "value")) == to_multiset(ignoring_null)
    assert rows(
        ranking.rows_at_min_max(df, "value", null_is_lowest=True)
    ) == to_multiset(null_lowest)


def test_dedupe_is_idempotent_and_ignores_partitioning(scores):
    deduped_df = dedupe(scores, ["team"])
    assert rows(dedupe(deduped_df, ["team"])) == rows(deduped_df)
    assert rows(dedupe(scores.repartition(7), ["team"])) == rows(deduped_df)


def test_dedupe_keeps_one_whole_row_per_key(spark):
    records = [(1, 2, 0), (1, 1, 9), (None, 5, 5), (None, None, 7)]
    df = frame(spark, "key int, a int, b int", records)
    assert rows(dedupe(df, ["key"])) == to_multiset([(1, 1, 9), (None, None, 7)])
    assert rows(dedupe(df, ["key"], ["b"])) == to_multiset([(1, 2, 0), (None, 5, 5)])
    assert rows(dedupe(df, ["key"], ["b"], keep_last=True)) == to_multiset(
        [(1, 1, 9), (None, None, 7)]
    )


def test_dedupe_preserves_map_columns_and_special_character_names(any_scale):
    records = [(1, "x", [("k", 2)]), (1, "x", [("k", 1)])]
    df = frame(any_scale, "key int, `a.b c` string, tags map<string, int>", records)
    for deduped_df in (dedupe(df, ["key"]), drop_nth_duplicate(df, ["key"])):
        assert deduped_df.columns == df.columns and deduped_df.collect() == [
            (1, "x", {"k": 1})
        ]


def test_drop_nth_duplicate_removes_only_nth_occurrence(any_scale):
    df = frame(any_scale, "key int", [(1,), (2,), (2,), (3,), (3,), (3,)])
    assert column(drop_nth_duplicate(df, ["key"]), "key") == [1, 2, 3, 3]
    assert column(drop_nth_duplicate(df, ["key"], n=3), "key") == [1, 2, 2, 3, 3]
