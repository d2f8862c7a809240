"""Normalise text values that differ only in case or trailing spaces."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower, rtrim, struct

from gessolake.operators.relations import union_by_name
from gessolake.operators.skew import lookup_join
from gessolake.session import run_concurrently
from gessolake.sources.catalogue import Catalogue, Dataset, Target
from gessolake.sources.schemas import CATALOGUE_SCHEMAS
from gessolake.workspace import materialise

# Text columns that queries use to group and match rows.
SPELLING_COLUMNS = [
    ("artist", "full_name"),
    ("museum", "city"),
    ("museum", "state"),
    ("museum", "country"),
    ("museum_hours", "day"),
    ("artwork", "style"),
    ("work_subject", "subject"),
]


def unify_spellings(
    spark: SparkSession, dataset: Dataset, target: Target = None
) -> DataFrame:
    """Save a dataset with one spelling per name, place, day, style and subject; return the changes.

    Queries compare text exactly, while many databases ignore case and trailing spaces. To match
    their grouping, query the saved dataset, where the most frequent spelling replaces its variants.
    The dataset is marked raw again because rows that differed only in spelling are now duplicates.
    """
    catalogue = Catalogue.open(spark, dataset).check()
    destination = catalogue.destination(target, "unified")
    jobs = [
        partial(_find_spelling_variants, catalogue.raw(table), column)
        for table, column in SPELLING_COLUMNS
    ]
    changes = dict(zip(SPELLING_COLUMNS, run_concurrently(spark, jobs), strict=True))

    normalised = {table: catalogue.raw(table) for table in CATALOGUE_SCHEMAS}
    for (table, column), variants in changes.items():
        replacements = variants.select("spelling", "replaced_by").toDF(column, "_usual")
        joined = lookup_join(
            normalised[table],
            replacements,
            column,
            "left",
            profile=catalogue.raw(table),
        )
        normalised[table] = joined.withColumn(column, coalesce("_usual", column)).drop(
            "_usual"
        )
    catalogue.save_change(destination, normalised, clean=[])
    return union_by_name(
        variants.select(
            lit(table).alias("table_name"), lit(column).alias("column_name"), "*"
        )
        for (table, column), variants in changes.items()
    )


def _find_spelling_variants(rows: DataFrame, column: str) -> DataFrame:
    """Map each non-canonical spelling to the most frequent one, breaking ties by sort order."""
    counts = rows.groupBy(col(column).alias("spelling")).agg(count("*").alias("n_rows"))
    counts = counts.dropna().withColumn("folded", lower(rtrim("spelling")))
    canonical = F.min(struct(-col("n_rows"), "spelling"))["spelling"].alias(
        "replaced_by"
    )
    return (
        counts.join(counts.groupBy("folded").agg(canonical), "folded")
        .filter(col("spelling") != col("replaced_by"))
        .select("spelling", "replaced_by", "n_rows")
        .transform(materialise)
    )
