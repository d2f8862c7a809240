"""Change detection between two catalogue snapshots."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    lit,
    posexplode_outer,
    when,
)

from gessolake.functions.columns import named
from gessolake.operators.relations import union_by_name
from gessolake.operators.skew import split_hot_keys
from gessolake.session import run_concurrently
from gessolake.sources.catalogue import Catalogue, Dataset
from gessolake.sources.schemas import CATALOGUE_SCHEMAS, KEYS
from gessolake.workspace import materialise

COUNT_COLUMNS = ["n_old", "n_new"]


def diff_catalogues(
    spark: SparkSession, dataset: Dataset, *, newer: Dataset
) -> DataFrame:
    """Return every key whose rows were added, removed or changed in the ``newer`` dataset.

    The comparison is null-safe, counts duplicates and ignores row order. For a changed key,
    ``changed_columns`` lists the columns whose value sets differ. Missing columns compare as null.
    """
    old = Catalogue.open(spark, dataset).check()
    new = Catalogue.open(spark, newer).check()
    comparisons = [partial(_diff_table, old, new, table) for table in CATALOGUE_SCHEMAS]
    return materialise(union_by_name(run_concurrently(spark, comparisons)))


def _diff_table(old: Catalogue, new: Catalogue, table: str) -> DataFrame:
    """Diff one table, using a single shuffle to co-locate and compare the rows of non-hot keys."""
    keys = KEYS[table]
    compare_cols = _compared_columns(old, new, table)
    snapshots = _prepare_snapshot(old, table, compare_cols, False).union(
        _prepare_snapshot(new, table, compare_cols, True)
    )
    non_hot_counts, *hot_counts = (
        _count_rows_by_side(part, keys) for part in split_hot_keys(snapshots, keys)
    )
    # Most keys are unchanged, so filter them out before exploding rows by column.
    non_hot_counts = non_hot_counts.withColumn(
        "differs", F.max("differs").over(Window.partitionBy(*keys))
    )
    return union_by_name(
        _summarise_changes(part, table, compare_cols)
        for part in [non_hot_counts.filter("differs"), *hot_counts]
    )


def _compared_columns(old: Catalogue, new: Catalogue, table: str) -> list[str]:
    all_cols = dict.fromkeys(old.raw(table).columns + new.raw(table).columns)
    return [name for name in all_cols if name not in KEYS[table]]


def _prepare_snapshot(
    catalogue: Catalogue, table: str, compare_cols: list[str], is_new: bool
) -> DataFrame:
    """Select a snapshot's rows, casting non-schema columns to string as their types may differ."""
    df = catalogue.raw(table)
    values = []
    for index, name in enumerate(compare_cols):
        value = named(name) if name in df.columns else lit(None)
        value = (
            value if name in CATALOGUE_SCHEMAS[table].names else value.cast("string")
        )
        values.append(value.alias(f"value_{index}"))
    return df.select(*KEYS[table], *values, lit(is_new).alias("is_new"))


def _count_rows_by_side(df: DataFrame, keys: list[str]) -> DataFrame:
    """Count each distinct row per snapshot, with its non-key ``values`` as a string array."""
    value_cols = [name for name in df.columns if name not in (*keys, "is_new")]
    string_values = array(*[col(name).cast("string") for name in value_cols]).cast(
        "array<string>"
    )
    differs = col("n_old") != col("n_new")
    return (
        df.groupBy(*keys, *value_cols)
        .agg(count_if(~col("is_new")).alias("n_old"), count_if("is_new").alias("n_new"))
        .select(
            *keys,
            *COUNT_COLUMNS,
            string_values.alias("values"),
            differs.alias("differs"),
        )
    )


def _summarise_changes(
    row_counts: DataFrame, table: str, compare_cols: list[str]
) -> DataFrame:
    """Return one report row for each key that has a row flagged as ``differs``."""
    keys, position = KEYS[table], col("pos")
    key_id, *key_detail = keys
    n_old, n_new = map(col, COUNT_COLUMNS)
    differs = F.max("differs").alias("differs")
    is_first_column = position.isNull() | (position == 0)
    is_one_sided = (n_old == 0) | (n_new == 0)
    changed_cols = [
        when(F.max((position == index) & is_one_sided), name)
        for index, name in enumerate(compare_cols)
    ]
    change_type = (
        when(n_old == 0, "added").when(n_new == 0, "removed").otherwise("changed")
    )
    return (
        row_counts.select(*keys, *COUNT_COLUMNS, "differs", posexplode_outer("values"))
        .groupBy(*keys, "pos", "col")
        .agg(
            *[F.sum(count_col).alias(count_col) for count_col in COUNT_COLUMNS], differs
        )
        .groupBy(*keys)
        .agg(
            *[
                F.sum(when(is_first_column, col(count_col))).alias(count_col)
                for count_col in COUNT_COLUMNS
            ],
            differs,
            concat_ws(",", *changed_cols).alias("names"),
        )
        .filter("differs")
        .select(
            lit(table).alias("table_name"),
            col(key_id).alias("key_id"),
            (col(*key_detail) if key_detail else lit(None))
            .cast("string")
            .alias("key_detail"),
            change_type.alias("change"),
            *COUNT_COLUMNS,
            when(change_type == "changed", col("names")).alias("changed_columns"),
        )
    )
