"""Ranking, top-k and min/max operators that avoid single-partition sorts.

These operators first compute the top values or a histogram of all values, then match the result
back to the rows. Tied rows therefore stay distributed, however many there are.
Nulls rank below all other values.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    shiftright,
    sort_array,
    struct,
    when,
)

from gessolake.operators.skew import lookup_join
from gessolake.operators.windows import running_totals
from gessolake.workspace import materialise, materialise_if_large

RankMethod = Literal["rank", "dense"]


def top_k(df: DataFrame, column: str, k: int, tie_break: Sequence[str]) -> DataFrame:
    """Return the top ``k`` rows, or all if there are fewer. Ties sort by ascending ``tie_break``."""
    return df.orderBy(desc(column), *tie_break).limit(k)


def top_with_ties(
    df: DataFrame,
    column: str,
    k: int = 1,
    ties: RankMethod = "rank",
    *,
    lowest: bool = False,
) -> DataFrame:
    """Return all rows whose rank or dense rank is at most ``k``, adding the rank as ``rnk``.

    ``df`` is scanned twice, for the top values and then their rows, so materialise it first if it
    is expensive to compute.
    """
    if ties not in ("rank", "dense"):
        raise ValueError(f"ties must be 'rank' or 'dense', not {ties!r}")
    values = df.select(column).distinct() if ties == "dense" else df.select(column)
    # Wrap in a struct so that collect_list and array_position treat null like any other value.
    value = struct(column)
    top_values = (
        values.orderBy(column, ascending=lowest)
        .limit(k)
        .agg(sort_array(collect_list(value), asc=lowest))
    )
    ranked = df.withColumn("rnk", array_position(top_values.scalar(), value))
    return materialise_if_large(ranked.filter(col("rnk") > 0))


def rows_at_rank(
    df: DataFrame, column: str, n: int, ties: RankMethod = "rank"
) -> DataFrame:
    """Return the rows with descending rank ``n``, or no rows if an earlier tie skips that rank."""
    return top_with_ties(df, column, n, ties).filter(col("rnk") == n).drop("rnk")


def top_and_bottom_k(df: DataFrame, column: str, k: int) -> DataFrame:
    """Return the rows whose descending rank, out of n rows, is at most ``k`` or exceeds ``n - k``.

    ``in_head`` is true for top rows, including those that qualify at both ends. A rank exceeds
    ``n - k`` exactly when at most ``k`` rows have an equal or lower value, so a large tie at the
    bottom is excluded entirely.
    """
    value = struct(column)
    head_cutoff = df.select(column).orderBy(desc(column)).limit(k).agg(F.min(value))
    tail_cutoff = (
        df.select(column)
        .orderBy(column)
        .limit(k + 1)
        .agg(when(count("*") > k, F.max(value)))
    )
    in_head = coalesce(value >= head_cutoff.scalar(), lit(False))
    in_tail = value < tail_cutoff.scalar()
    return df.withColumn("in_head", in_head).filter(col("in_head") | in_tail)


def rows_at_max(df: DataFrame, column: str) -> DataFrame:
    """Return all rows with the maximum value, which is null only if all values are null."""
    return df.filter(col(column).eqNullSafe(df.agg(F.max(column)).scalar()))


def rows_at_min_max(
    df: DataFrame, column: str, *, null_is_lowest: bool = False
) -> DataFrame:
    """Return all rows with the minimum or maximum value, flagging the maximum as ``is_highest``.

    Nulls are ignored unless ``null_is_lowest`` is set, in which case they count as the minimum.
    """
    value, min_value = col(column), F.min(column)
    if null_is_lowest:
        min_value = when(count(column) == count("*"), min_value)
    else:
        df = df.filter(value.isNotNull())
    bounds = df.agg(
        struct(min_value.alias("low"), F.max(column).alias("high"))
    ).scalar()
    flagged = df.withColumn("is_highest", value.eqNullSafe(bounds["high"]))
    return materialise(
        flagged.filter(col("is_highest") | value.eqNullSafe(bounds["low"]))
    )


def rows_at_min_max_per_group(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return the rows with each group's non-null min or max, flagging the max as ``is_highest``."""
    df = materialise_if_large(df)
    bounds = df.groupBy(*keys).agg(
        F.min(column).alias("_low"), F.max(column).alias("_high")
    )
    return (
        lookup_join(df, materialise_if_large(bounds), keys, nulls_match=True)
        .withColumn("is_highest", col(column) == col("_high"))
        .filter(col("is_highest") | (col(column) == col("_low")))
        .drop("_low", "_high")
    )


def histogram(
    df: DataFrame, column: str, keys: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Materialise the row count ``n`` and any ``extra_aggs`` for each key and value."""
    return materialise(
        df.groupBy(*keys, column).agg(count("*").alias("n"), *extra_aggs)
    )


def rank_values(counts: DataFrame, column: str, keys: Sequence[str] = ()) -> DataFrame:
    """Rank each value of a ``histogram`` among the rows of its group.

    Adds ``rank_asc``, ``rank_desc``, ``dense_rank_asc`` and ``dense_rank_desc``, plus the per-group
    ``n_rows``, ``n_values`` (distinct count, including null), ``min_value`` and ``max_value``.
    """
    n, value = col("n"), col(column)
    totals = running_totals(
        counts,
        keys,
        [column],
        running={"_rows_so_far": n, "dense_rank_asc": lit(1)},
        overall={
            "n_rows": (F.sum, n),
            "n_values": (F.sum, lit(1)),
            "min_value": (F.min, value),
            "max_value": (F.max, value),
        },
    )
    ranks = {
        "rank_asc": col("_rows_so_far") - n + 1,
        "rank_desc": col("n_rows") - col("_rows_so_far") + 1,
        "dense_rank_desc": col("n_values") - col("dense_rank_asc") + 1,
    }
    return totals.withColumns(ranks).drop("_rows_so_far", "n")


def with_ranks(
    df: DataFrame, column: str, keys: Sequence[str] = (), **metrics: str
) -> DataFrame:
    """Add ``rank_values`` metrics to every row, each aliased by keyword, e.g. ``rnk="rank_desc"``.

    ``df`` is scanned twice, so call ``materialise_if_large`` first if it is expensive to compute.
    """
    ranks = rank_values(histogram(df, column, keys), column, keys).select(
        *keys, column, *[col(metric).alias(name) for name, metric in metrics.items()]
    )
    return lookup_join(
        df, materialise_if_large(ranks), [*keys, column], nulls_match=True
    )


def top_with_ties_per_group(
    df: DataFrame, keys: Sequence[str], column: str, k: int
) -> DataFrame:
    """Return each group's rows with descending rank at most ``k``, adding the rank as ``rnk``."""
    return with_ranks(materialise_if_large(df), column, keys, rnk="rank_desc").filter(
        col("rnk") <= k
    )


def lower_medians(counts: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Compute each group's exact lower ``median`` from a ``histogram``."""
    n = col("n")
    totals = running_totals(
        counts.filter(col(column).isNotNull()).select(*keys, column, "n"),
        keys,
        [column],
        running={"last_place": n},
        overall={"n_rows": (F.sum, n)},
    )
    median_pos = shiftright(col("n_rows") + 1, 1)
    is_median = median_pos.between(col("last_place") - n + 1, col("last_place"))
    return totals.filter(is_median).select(*keys, col(column).alias("median"))
