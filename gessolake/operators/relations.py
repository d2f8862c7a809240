"""Semi joins, anti joins and unions.

The right side is reduced to its distinct join keys first, so duplicates add no cost to the join.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from gessolake.operators.skew import lookup_join
from gessolake.workspace import is_broadcastable, materialise


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def constant_rows(spark: SparkSession, *columns: Column) -> DataFrame:
    """Build a DataFrame from constant expressions: one row, unless a generator is used."""
    return spark.sql("SELECT 1").select(*columns)


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that totals are produced even for empty input."""
    return union_by_name([df, constant_rows(df.sparkSession)])


def pad_groups(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Append one row per value, with other columns null, so that reports include empty groups."""
    return union_by_name(
        [df, constant_rows(df.sparkSession, explode(lit(list(values))).alias(column))]
    )


def distinct_ids(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of the ``key`` column."""
    return df.select(key).filter(col(key).isNotNull()).distinct()


def semi_join(
    left: DataFrame, right: DataFrame, key: str, *, profile: DataFrame | None = None
) -> DataFrame:
    """Return the rows of ``left`` whose key exists in ``right`` (SQL ``IN`` or ``EXISTS``)."""
    return lookup_join(
        left, distinct_ids(right, key), key, "left_semi", profile=profile
    )


def anti_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``left`` whose key is null or not in ``right`` (SQL ``NOT EXISTS``)."""
    return lookup_join(left, distinct_ids(right, key), key, "left_anti")


def flag_matches(
    left: DataFrame,
    right: DataFrame,
    key: str,
    flag_col: str,
    *,
    stored: DataFrame | None = None
) -> DataFrame:
    """Flag the rows of ``left`` whose key exists in ``right``. Optimised for a high match rate.

    If the keys of ``right`` are too large to broadcast, the unmatched keys are computed from the
    key columns alone and joined instead. Full rows are shuffled only if that set is also too large.
    ``left`` is scanned twice unless a ``stored`` table with exactly the same keys is provided.
    """
    stored = left if stored is None else stored
    ids = distinct_ids(right, key)
    can_broadcast = is_broadcastable(ids)
    if not can_broadcast:
        ids = materialise(distinct_ids(stored, key).join(ids, key, "left_anti"))
    joined = lookup_join(
        left, ids.withColumn(flag_col, lit(True)), key, "left", profile=stored
    )
    in_lookup = col(flag_col).isNotNull()
    return joined.withColumn(
        flag_col, in_lookup if can_broadcast else col(key).isNotNull() & ~in_lookup
    )


def null_aware_anti_join(
    left: DataFrame, right: DataFrame, key: str, *, profile: DataFrame | None = None
) -> DataFrame:
    """Anti join with SQL ``NOT IN`` semantics, where null is unknown and could match any key.

    Returns all rows of ``left`` if ``right`` is empty, none if ``right`` contains a null key, and
    otherwise those with a non-null key missing from ``right``. Spark's native ``NOT IN`` broadcasts
    ``right`` regardless of size. This handles the two special cases first, each with a single-row
    existence check, and then runs a regular anti join.
    """
    right_keys = right.select(key)
    if not right_keys.filter(col(key).isNull()).isEmpty():
        return left.limit(0)
    if right_keys.isEmpty():
        return left
    non_null_left = left.filter(col(key).isNotNull())
    return lookup_join(
        non_null_left, right_keys.distinct(), key, "left_anti", profile=profile
    )
