"""Dataset profiling: sample rows, row counts and column statistics."""

from collections import defaultdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    length,
    lit,
    posexplode,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StringType

from gessolake.functions.columns import coalesce_zero, sort_key
from gessolake.operators.relations import constant_rows, union_by_name, pad_groups
from gessolake.session import run_concurrently
from gessolake.sources.catalogue import Catalogue, Dataset
from gessolake.sources.schemas import CATALOGUE_SCHEMAS


def preview_tables(spark: SparkSession, dataset: Dataset, *, n: int = 10) -> DataFrame:
    """Return up to ``n`` arbitrary rows from each table as numbered JSON objects.

    ``take`` stops at the first file that has enough rows, whereas ``limit`` would open every file.
    """
    catalogue = Catalogue.open(spark, dataset)

    def preview_table(table: str) -> DataFrame:
        json_rows = [
            row[0] for row in catalogue.raw(table).select(to_json(struct("*"))).take(n)
        ]
        exploded = posexplode(lit(json_rows).cast("array<string>")).alias(
            "place", "row_json"
        )
        row_no = (col("place") + 1).cast("long").alias("row_no")
        preview = constant_rows(spark, lit(table).alias("table_name"), exploded)
        return preview.select("table_name", row_no, "row_json")

    return union_by_name(
        run_concurrently(
            spark, [partial(preview_table, table) for table in CATALOGUE_SCHEMAS]
        )
    )


def first_works(spark: SparkSession, dataset: Dataset, *, n: int = 10) -> DataFrame:
    """Return the ``n`` artwork records with the lowest ids as a deterministic preview."""
    works = Catalogue.open(spark, dataset).raw("artwork")
    return works.orderBy(
        *[asc_nulls_last(name) for name in CATALOGUE_SCHEMAS["artwork"].names]
    ).limit(n)


def table_sizes(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return the row count of each raw table."""
    catalogue = Catalogue.open(spark, dataset).check()
    return union_by_name(
        catalogue.raw(table).select(
            lit(table).alias("table_name"), count("*").alias("n_rows")
        )
        for table in CATALOGUE_SCHEMAS
    )


def artwork_completeness(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return the artwork row count and the non-null count of each column."""
    works = Catalogue.open(spark, dataset).raw("artwork")
    non_null_counts = [
        count(name).alias(f"with_{name}") for name in CATALOGUE_SCHEMAS["artwork"].names
    ]
    return works.agg(count("*").alias("n_rows"), *non_null_counts)


def column_profile(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return row, non-null and exact distinct counts and maximum string length per raw column.

    Each column is scanned separately and pre-aggregated to value counts before the shuffle.
    Columns of the same data type share one shuffle.
    """
    catalogue = Catalogue.open(spark, dataset).check()
    qualified_names = []
    dfs_by_type = defaultdict(list)
    for table in CATALOGUE_SCHEMAS:
        for field in catalogue.raw(table).schema:
            projection = [
                lit(len(qualified_names)).alias("column_no"),
                sort_key(field).alias("value"),
            ]
            dfs_by_type[field.dataType].append(catalogue.raw(table).select(*projection))
            qualified_names.append([table, field.name])

    value = col("value")
    value_counts = union_by_name(
        union_by_name(column_dfs)
        .groupBy("column_no", "value")
        .count()
        .select(
            "column_no",
            "count",
            value.isNotNull().alias("filled"),
            (length(value) if isinstance(data_type, StringType) else lit(None)).alias(
                "length"
            ),
        )
        for data_type, column_dfs in dfs_by_type.items()
    )
    qualified_name = lit(qualified_names)[col("column_no").cast("int")]
    return (
        pad_groups(value_counts, "column_no", range(len(qualified_names)))
        .groupBy("column_no")
        .agg(
            qualified_name[0].alias("table_name"),
            qualified_name[1].alias("column_name"),
            coalesce_zero(F.sum("count")).alias("n_rows"),
            coalesce_zero(F.sum(when(col("filled"), col("count")))).alias("n_values"),
            count_if("filled").alias("n_distinct"),
            F.max("length").alias("max_length"),
        )
        .drop("column_no")
    )
